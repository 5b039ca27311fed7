"""Rearranged documents that teach a model to fill in the middle of a text.

A document is cut between two of its units, words of ASCII letters or single
other characters, and its parts are put in the order prefix, suffix, middle or
suffix, prefix, middle, each behind a marker.  Where a unit ends is looked up
in a learned index over the unit boundaries of many texts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platecheck.llm.rank_index import RankIndex
from platecheck.llm.words import by_size, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_LETTER = np.zeros(256, bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True
_CUTS = T.StructType([T.StructField(name, T.LongType()) for name in ("n", "prefix_chars", "middle_chars")])


def cut_texts(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of units of each text and the lengths in characters of the
    two parts that end after ``first`` and ``second`` modulo that number plus
    one, in rising order."""
    data, ends = text_bytes(texts)
    character = (data & 0xC0) != 0x80
    letter = _LETTER[data]
    begins = character.copy()
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[ends[:-1][ends[:-1] < len(data)]] = True
    boundaries = np.append(np.flatnonzero(begins), len(data))
    units = np.searchsorted(boundaries[:-1], ends)
    n = np.diff(units)
    index = RankIndex(boundaries)
    cuts = np.sort([first % (n + 1), second % (n + 1)], axis=0)
    characters = np.concatenate([[0], np.cumsum(character)])
    prefix, middle = (characters[index[units[:-1] + cut]] - characters[ends[:-1]] for cut in cuts)
    return n, prefix, middle - prefix


def _cut_column(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    batch = pa.RecordBatch.from_arrays([texts, first, second], ["text", "first", "second"])
    parts = []
    for part in by_size([batch]):
        ranks = (part[name].to_numpy(zero_copy_only=False) for name in ("first", "second"))
        columns = [pa.array(column.astype(np.int64)) for column in cut_texts(part["text"], *ranks)]
        parts.append(pa.StructArray.from_arrays(columns, names=_CUTS.names))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(name, pa.int64()) for name in _CUTS.names]))


def _draw(seed: int, number: int) -> Column:
    """The ``number``-th 32-bit value drawn for a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substr(digest, F.lit(8 * number - 7), F.lit(8)), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with its number of units
    ``n``, its ``form``, the lengths of prefix and middle in characters and
    the rearranged ``output``.

    So many percent stay plain; of the others, so many have the suffix first.
    Null and empty texts, and those that hold a marker, always stay plain; a
    null gives an empty output.  Draws depend on the ``doc_id`` alone, so
    repeated rows give equal results, and so do rows without one."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    cuts = F.arrow_udf(_cut_column, _CUTS)(text, _draw(seed, 1), _draw(seed, 2))
    marked = F.greatest(*[F.contains(text, F.lit(marker)) for marker in (PREFIX, SUFFIX, MIDDLE)])
    plain = (text == "") | marked | (_draw(seed, 3) % 100 >= 100 - plain_percent)
    form = F.when(plain, PLAIN).when(_draw(seed, 4) % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    rows = docs.select("doc_id", text.alias("text"), form.alias("form"), cuts.alias("cuts"))
    start, length = F.col("cuts.prefix_chars").cast("int"), F.col("cuts.middle_chars").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substr("text", F.lit(1), start))
    suffix = F.concat(F.lit(SUFFIX), F.substr("text", start + length + 1))
    middle = F.concat(F.lit(MIDDLE), F.substr("text", start + 1, length))
    output = (
        F.when(F.col("form") == PREFIX_FIRST, F.concat(prefix, suffix, middle))
        .when(F.col("form") == SUFFIX_FIRST, F.concat(suffix, prefix, middle))
        .otherwise(F.col("text"))
    )
    changed = F.col("form") != PLAIN
    return rows.select(
        "doc_id",
        F.col("cuts.n").alias("n"),
        "form",
        F.when(changed, F.col("cuts.prefix_chars")).alias("prefix_chars"),
        F.when(changed, F.col("cuts.middle_chars")).alias("middle_chars"),
        output.alias("output"),
    )


def restore_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output."""
    parts = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
        .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
