"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a task may get: this many, or this share of them all.
TASK_ROWS = 500
TASK_SHARE = 1 / 500


def join_evenly(rows: DataFrame, table: DataFrame, keys: list[str], spread: str, total: int, how: str = "inner") -> DataFrame:
    """Join ``rows``, of which there are about ``total``, to ``table``, which
    has one row for each of the ``keys`` and in ``n`` how many of ``rows``
    have it.  The rows of a frequent key are dealt into parts by a hash of
    their ``spread`` column, and the table's row is repeated for each part.
    The list of such keys is broadcast; it can't be longer than a few times
    ``1 / TASK_SHARE``.  Returns the columns of both but ``n``."""
    most = max(TASK_ROWS, int(total * TASK_SHARE))
    parts = F.ceil(F.col("n") / most).cast("int")
    hot = F.broadcast(table.where(F.col("n") > most).select(*keys, parts.alias("_parts")))
    part = F.pmod(F.xxhash64(spread), F.coalesce("_parts", F.lit(1))).cast("int")
    dealt = rows.join(hot, keys, "left").withColumn("_part", part).drop("_parts")
    copies = table.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("n")
    return dealt.join(copies, [*keys, "_part"], how).drop("_part")
