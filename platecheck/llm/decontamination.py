"""Finding benchmark passages in training documents and removing them.

Training documents are dealt into shards by Spark.  Each shard's words form a
suffix array, in which every suffix of every benchmark item is looked up by
binary search.  Only suffixes that begin like some benchmark suffix are kept
in the array, since no other can be found.  Suffixes that begin alike are
looked up once.  Hits at neighbouring words make one longest match.

A benchmark of any size is used in blocks of bounded size, one after another,
with a pass over the documents for each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.llm.storage import stored
from platecheck.llm.words import NOT_ALPHANUMERIC, Words, by_size, hash_windows, hash_words

WINDOW = 10
#: Text of one block; its search arrays take some thirty times as much.
BLOCK_BYTES = 2 << 20
_HEAD = 4
_FILTER_BITS = 20
_ROWS_AT_ONCE = 1 << 20

MATCH = "item_id string, item_start int, doc_start int, n_words int"


class SuffixSearch:
    """Benchmark suffixes to be looked up in shards of documents.  An item
    with fewer words than ``window`` is looked up as a whole."""

    def __init__(self, item_ids: list[str | None], texts: list[str | None], window: int = WINDOW):
        words = hash_words(pa.array(texts, pa.large_string()), NOT_ALPHANUMERIC)
        self.item_ids, self.window = item_ids, window
        size = np.minimum(words.counts, window)
        first = [np.arange(b, e - n + 1) if n else np.arange(0) for b, e, n in zip(words.bounds, words.bounds[1:], size, strict=False)]
        at = np.concatenate([np.zeros(0, np.int64), *first]).astype(np.int64)
        item = np.repeat(np.arange(len(texts)), [len(f) for f in first])
        self.low, example, window_of = np.unique(
            _sort_keys(words.hashes, at, at + size[item], window, 0), return_index=True, return_inverse=True
        )
        # Each different window, and the items that have it with its first place there.
        self.at, self.size = at[example], size[item[example]]
        self.high = _sort_keys(words.hashes, self.at, self.at + self.size, window, 2**64 - 1)
        pairs, place = np.unique(window_of * len(texts) + item, return_index=True)
        self.item, self.start = item[place], (at - words.bounds[item])[place]
        self.items_of = np.searchsorted(pairs, np.arange(len(self.low) + 1) * len(texts))
        # For each head length a bitmap of the hashes that begin a suffix.
        self.heads = {}
        for n in np.unique(np.minimum(self.size, _HEAD)).tolist():
            marks = np.zeros(1 << _FILTER_BITS, bool)
            begins = self.at[np.minimum(self.size, _HEAD) == n]
            marks[hash_windows(words.hashes, n)[begins] >> np.uint64(64 - _FILTER_BITS)] = True
            self.heads[n] = marks

    def suffix_array(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The positions in a shard at which a benchmark suffix can begin, in
        the order of the words that follow them in their document, and those
        words as sort keys."""
        keep = np.zeros(len(words.hashes), bool)
        for n, marks in self.heads.items():
            heads = hash_windows(words.hashes, n)
            keep[: len(heads)] |= marks[heads >> np.uint64(64 - _FILTER_BITS)]
        at = np.flatnonzero(keep)
        end = words.bounds[np.searchsorted(words.bounds, at, side="right")]
        keys = _sort_keys(words.hashes, at, end, self.window, 0)
        order = np.argsort(keys, kind="stable")
        return at[order], keys[order]

    def matches(self, words: Words) -> np.ndarray:
        """Longest matches as rows of document, item, start in the item, start
        in the document and number of words.

        A match is a run of document words at each of which a window of the
        item begins.  Runs of one repeated window count as one before items
        are looked at, and these are taken a bounded number at a time."""
        at, keys = self.suffix_array(words)
        low, high = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        window = np.repeat(np.arange(len(low)), high - low)
        place = at[np.arange(len(window)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[window]]
        owner = np.searchsorted(words.bounds, place, side="right") - 1
        runs = _join_runs(np.stack([owner, window, window, place, np.ones_like(place)], 1))
        runs = runs[np.argsort(runs[:, 3], kind="stable")]
        items = self.items_of[runs[:, 1] + 1] - self.items_of[runs[:, 1]]
        share = np.cumsum(items) // _ROWS_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(runs)]
        parts = [np.zeros((0, 5), np.int64)]
        for a, b in zip(edges, edges[1:], strict=False):
            rows = np.repeat(runs[a:b], items[a:b], axis=0)
            pair = np.arange(len(rows)) - np.repeat(np.cumsum(items[a:b]) - items[a:b], items[a:b]) + self.items_of[rows[:, 1]]
            rows[:, 2] = self.start[pair]
            # All windows of an item have the same size, one more than the words that a match adds to its runs.
            sizes = self.size[rows[:, 1]]
            rows[:, 1] = self.item[pair] * (self.window + 1) + sizes
            parts.append(_join_runs(rows))
        found = _join_runs(np.concatenate(parts))
        found[:, 4] += found[:, 1] % (self.window + 1) - 1
        found[:, 1] //= self.window + 1
        found[:, 3] -= words.bounds[found[:, 0]]
        return found


def _join_runs(rows: np.ndarray) -> np.ndarray:
    """Join rows of document, subject, start there, position and length that
    follow each other in the same document with the same subject."""
    rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
    new = np.ones(len(rows), bool)
    new[1:] = (np.diff(rows[:, :2], axis=0) != 0).any(1) | (rows[1:, 3] != rows[:-1, 3] + rows[:-1, 4])
    begins = np.flatnonzero(new)
    joined = rows[begins]
    if len(begins):
        joined[:, 4] = np.add.reduceat(rows[:, 4], begins)
    return joined


def _sort_keys(hashes: np.ndarray, at: np.ndarray, end: np.ndarray, depth: int, rest: int) -> np.ndarray:
    """The first ``depth`` words from each position as byte strings whose
    order is that of the words; ``rest`` stands for those past the end."""
    if not len(at):
        return np.zeros(0, f"S{8 * depth}")
    columns = at[:, None] + np.arange(depth)
    inside = columns < end[:, None]
    keys = np.where(inside, hashes[np.minimum(columns, len(hashes) - 1)], np.uint64(rest))
    return np.ascontiguousarray(keys.astype(">u8")).view(f"S{8 * depth}").ravel()


def _search_blocks(rows: DataFrame, benchmark: DataFrame, window: int, block_bytes: int, apply: Callable) -> DataFrame:
    """``apply`` a search to the rows for each block of the benchmark.  With
    several blocks, the rows are stored after each, so that only one block at
    a time is on the driver and in the tasks."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for i in range(blocks):
        own = items.where(block == i).collect()
        rows = apply(rows, SuffixSearch([r.item_id for r in own], [r.text for r in own], window))
        rows = stored(rows, "searched") if blocks > 1 else rows
    return rows


def _pass(find: Callable[[pa.RecordBatch, Words], pa.RecordBatch]) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            yield find(batch, hash_words(batch["text"], NOT_ALPHANUMERIC))

    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) its ``n_words`` and
    the ``matches`` with items of ``benchmark`` (``item_id``, ``text``): the
    item, the first word there and in the document, and the number of words.
    Words are runs of letters, digits and non-ASCII characters, compared
    without regard to ASCII case.  Null texts have no words and match
    nothing; repeated rows are reported each for itself."""

    def find_block(search: SuffixSearch) -> Callable:
        def find(batch: pa.RecordBatch, words: Words) -> pa.RecordBatch:
            found = [*(row or [] for row in batch["matches"].to_pylist())]
            for doc, item, item_start, doc_start, n_words in search.matches(words).tolist():
                found[doc].append((search.item_ids[item], item_start, doc_start, n_words))
            kind = batch.schema.field("matches").type
            names = [f.name for f in kind.value_type]
            rows = [[dict(zip(names, m, strict=True)) if isinstance(m, tuple) else m for m in row] for row in found]
            arrays = {"doc_id": batch["doc_id"], "text": batch["text"], "n_words": pa.array(words.counts)}
            return pa.RecordBatch.from_pydict(arrays | {"matches": pa.array(rows, kind)})

        return _pass(find)

    schema = f"doc_id long, text string, n_words long, matches array<struct<{MATCH.replace(' ', ':').replace(',:', ',')}>>"
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.withColumns({"n_words": F.lit(0).cast("long"), "matches": F.from_json(F.lit("[]"), schema.split("matches ")[1])})
    found = _search_blocks(
        rows, benchmark, window, block_bytes, lambda df, search: df.mapInArrow(find_block(search), schema)
    )
    return found.drop("text")


def summarize_passages(found: DataFrame) -> DataFrame:
    """One row per document of ``find_passages``: words inside any match,
    the number of items matched and a digest of their ids."""
    spans = F.transform("matches", lambda m: F.struct(m["doc_start"].alias("a"), (m["doc_start"] + m["n_words"]).alias("b")))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit"))

    def cover(state, span):
        more = F.greatest(span["b"] - F.greatest(span["a"], state["end"]), F.lit(0))
        return F.struct(F.greatest(state["end"], span["b"]).alias("end"), (state["hit"] + more).alias("hit"))

    hit = F.aggregate(F.sort_array(spans), start, cover, lambda state: state["hit"]).cast("long")
    items = F.array_sort(F.array_compact(F.array_distinct(F.transform("matches", lambda m: m["item_id"]))))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` holds no
    benchmark passage of ``window`` words and no whole shorter item."""

    def keep_clean(search: SuffixSearch) -> Callable:
        def find(batch: pa.RecordBatch, words: Words) -> pa.RecordBatch:
            clean = np.ones(len(batch), bool)
            clean[search.matches(words)[:, 0]] = False
            return pc.filter(batch, pa.array(clean))

        return _pass(find)

    return _search_blocks(
        docs, benchmark, window, block_bytes, lambda df, search: df.mapInArrow(keep_clean(search), docs.schema)
    )
