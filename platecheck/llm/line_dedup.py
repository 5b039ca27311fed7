"""Removing boilerplate lines that many sites share.

How far a line has spread is the number of distinct sites it occurs on.
HyperLogLog sketches of the sites, one for each line's hash, are merged by
aggregation, so that a very common line reaches its task as one small sketch
from each part of the input.  Only lines whose estimate lies near the
threshold get an exact distinct count.  Where lines are joined to what was
found about them, a very common line is dealt over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platecheck.llm.hot_keys import join_evenly
from platecheck.llm.storage import stored

MIN_SITES = 10
_LOG_REGISTERS = 12
#: Three standard errors of a sketch with 4096 registers.
_MARGIN = 3 * 1.04 / 2 ** (_LOG_REGISTERS / 2)


def _row() -> Column:
    """A key of a document's row that repeated rows share."""
    return F.xxhash64("doc_id", "text")


def widespread_lines(lines: DataFrame, total: int, min_sites: int = MIN_SITES) -> DataFrame:
    """The ``line`` hashes of ``lines`` (``line``, ``site``, ``doc_id``,
    ``row``; ``total`` rows) that occur on ``min_sites`` distinct sites or
    more, with the smallest ``doc_id`` as ``first`` and their number of
    occurrences ``n``.  Null sites count as none."""
    sketch = F.hll_sketch_agg("site", F.lit(_LOG_REGISTERS))
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(sketch).alias("sites"), F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    margin = max(1.0, _MARGIN * min_sites)
    spread = stored(spread.where(F.col("sites") >= min_sites - margin), "line-spread")
    near = spread.where(F.col("sites") <= min_sites + margin).select("line", "first", "n")
    exact = join_evenly(lines, near, ["line"], "row", total).groupBy("line", "first")
    exact = exact.agg(F.countDistinct("site").alias("sites"), F.count("*").alias("n"))
    sure = spread.where(F.col("sites") > min_sites + margin)
    return sure.select("line", "first", "n").union(exact.where(F.col("sites") >= min_sites).select("line", "first", "n"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, removed: str | None = None) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source`` as the site, any further
    columns) without the lines that occur on ``min_sites`` sites or more.
    The document of smallest ``doc_id`` keeps such a line, so that no passage
    is lost to the corpus.  Lines are compared without outer blanks; blank
    lines, null texts and texts without such lines stay as they are.  A text
    of nothing else becomes empty.  ``removed`` names a column to be added
    with the number of lines taken out."""
    split = F.split("text", "\n")
    lines = docs.select(_row().alias("row"), "doc_id", F.col("source").cast("string").alias("site"), F.posexplode(split).alias("at", "line"))
    lines = lines.where("trim(line) <> ''").withColumn("line", F.xxhash64(F.trim("line")))
    lines = stored(lines, "lines")
    total = lines.count()
    common = stored(widespread_lines(lines, total, min_sites), "common-lines")
    taken = join_evenly(lines, common, ["line"], "row", total).where(~F.col("doc_id").eqNullSafe(F.col("first")))
    taken = taken.groupBy("row").agg(F.collect_set("at").alias("taken"))

    # Names of the caller's columns can't clash with these: they stay in one struct.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), _row().alias("row")).join(taken, "row", "left")
    parts = F.split("doc.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "taken")
    text = F.when(F.col("taken").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(parts, i)), "\n")
    )
    columns = [text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]
    if removed:
        columns.append(F.coalesce(F.array_size("taken"), F.lit(0)).alias(removed))
    return rows.select(*columns)
