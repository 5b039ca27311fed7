"""Packing documents into training sequences of a fixed number of tokens.

Pieces of documents are packed by length alone, so the plan follows from a
histogram with at most one count per length.  The configuration linear
program asks for the smallest total of sequence layouts that cover the
histogram.  Multiplicative weights solve it: each length has a price that
falls as it gets covered, and one knapsack over the prices finds for every
length the layout with it that is worth most.  The layouts' totals are rounded
down as they are found, and best fit packs the few pieces that remain.  The plan doesn't grow with the corpus; Spark numbers the pieces of
each length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platecheck.llm.bpe import encoder
from platecheck.llm.storage import stored

SEQUENCE_TOKENS = 2048


class Layout(NamedTuple):
    """``copies`` sequences that each hold pieces of ``lengths``."""

    lengths: np.ndarray
    copies: int


def best_fillings(prices: np.ndarray, gap: float = 1.0) -> np.ndarray:
    """For every room up to a sequence, which piece to put first so that the
    pieces filling it have the largest total price, or 0 to leave a token
    empty, which costs ``gap``.  ``prices[l]`` is the price of length ``l``, 0
    if there is none; the last index is the capacity.  Of equal choices the
    longer piece is taken."""
    capacity = len(prices) - 1
    best, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    descending = np.where(prices > 0, prices, -np.inf)[::-1].copy()
    for room in range(1, capacity + 1):
        worth = descending[capacity - room : capacity] + best[:room]
        k = int(worth.argmax())
        if worth[k] >= best[room - 1] - gap:
            best[room], first[room] = worth[k], room - k
        else:
            best[room] = best[room - 1] - gap
    return first


def _filled(length: int, first: np.ndarray) -> np.ndarray:
    """A layout of a piece of ``length`` and the best filling beside it."""
    lengths, room = [length], len(first) - 1 - length
    while room > 0:
        if first[room]:
            lengths.append(int(first[room]))
        room -= max(1, first[room])
    return np.array(lengths, np.int64)


def solve_configurations(counts: np.ndarray, rounds: int = 400, step: float = 0.5, rate: float = 4.0) -> list[Layout]:
    """A cover of the histogram by layouts, found by multiplicative weights on
    the lengths, with prices in proportion to length at first.

    Each round takes a ``step`` of every length's layout, in whole copies,
    leaving out those that waste more tokens than others of the round.  It
    ends when each piece has its place or, at the latest, after ``rounds``.
    Lengths with too few pieces for any layout are left to best fit."""
    capacity = len(counts) - 1
    size = np.arange(capacity + 1) / capacity
    left, layouts = counts.astype(np.int64).copy(), []
    rare = np.zeros(capacity + 1, bool)
    for _ in range(rounds):
        open_ = np.flatnonzero((left > 0) & ~rare)
        if not len(open_):
            break
        prices = np.zeros(capacity + 1)
        prices[open_] = size[open_] * np.exp(rate * (left[open_] / counts[open_] - 1))
        first = best_fillings(prices)
        found = [_filled(int(length), first) for length in open_[::-1]]
        possible, lacking = [], np.zeros(capacity + 1, bool)
        for lengths in found:
            kinds, times = np.unique(lengths, return_counts=True)
            enough = left[kinds] >= times
            if enough.all():
                possible.append((capacity - int(lengths.sum()), lengths, kinds, times))
            lacking[kinds[~enough]] = True
        if not possible:
            rare |= lacking
            continue
        least = min(waste for waste, *_ in possible)
        for waste, lengths, kinds, times in possible:
            most = int((left[kinds] // times).min())
            if waste == least and most > 0:
                copies = max(1, int(most * step))
                layouts.append(Layout(lengths, copies))
                left[kinds] -= copies * times
    return layouts


def plan_layouts(counts: np.ndarray, rounds: int = 400) -> list[Layout]:
    """Layouts that hold every piece of the histogram exactly once, in as few
    sequences as the rounded program or best fit alone gives.  ``counts[l]``
    is the number of pieces of length ``l``."""
    plans = [_completed(counts, solve_configurations(counts, rounds)), _completed(counts, [])]
    return min(plans, key=lambda plan: sum(layout.copies for layout in plan))


def _completed(counts: np.ndarray, layouts: list[Layout]) -> list[Layout]:
    """The layouts, and others by best fit for the pieces that they lack."""
    left, plan = counts.astype(np.int64).copy(), list(layouts)
    for lengths, copies in layouts:
        np.subtract.at(left, lengths, copies)
    while left.any():
        lengths = _best_fit(left)
        kinds, times = np.unique(lengths, return_counts=True)
        copies = int((left[kinds] // times).min())
        plan.append(Layout(lengths, copies))
        left[kinds] -= copies * times
    return plan


def _best_fit(left: np.ndarray) -> np.ndarray:
    """One sequence from the remaining pieces: always the longest that fits."""
    lengths, room = [], len(left) - 1
    kinds = np.flatnonzero(left)[::-1]
    for kind in kinds:
        times = min(room // kind, left[kind])
        lengths += [kind] * int(times)
        room -= times * kind
        if room < kinds[-1]:
            break
    return np.array(lengths, np.int64)


def cut_documents(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Encode the texts of ``docs`` (``doc_id``, ``text``) and cut them into
    pieces of at most ``tokens`` ids.  A document ends with an id 0 and is cut
    only if it is longer than a sequence; then the first piece takes the odd
    length.  Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before
    it), ``length``, ``ids_crc32`` (over little-endian 32-bit ids) and, if
    asked for, ``token_ids``.  A null text counts as empty, so that its
    document is the id 0 alone; repeated rows give repeated pieces."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows, ids_of = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.append(encode(text or ""), 0).astype("<u4")
                edges = [0, *range(len(ids) % tokens or tokens, len(ids) + 1, tokens)] if len(ids) > tokens else [0, len(ids)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b])))
                    if with_ids:
                        ids_of.append(ids[a:b].astype(np.int32))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            arrays = [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
            if with_ids:
                flat = np.concatenate([np.zeros(0, np.int32), *ids_of])
                arrays.append(pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids_of)], dtype=np.int32), flat))
            yield pa.RecordBatch.from_arrays(arrays, names)

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["token_ids"] * with_ids
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", token_ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every row of ``pieces`` (``doc_id``, ``piece``, ``length`` from 1
    to ``tokens``, any further columns) a ``sequence_id`` and its ``offset``
    there.  Sequences are filled from 0 without gaps.  An empty table gives
    an empty table."""
    pieces = stored(pieces, "pieces")
    names = pieces.columns
    histogram = pieces.groupBy("length").count().collect()  # at most one row per length
    counts = np.zeros(tokens + 1, np.int64)
    for row in histogram:
        if not 1 <= row["length"] <= tokens:
            raise ValueError(f"a piece of {row['length']} tokens doesn't fit in {tokens}")
        counts[row["length"]] = row["count"]
    slots = _slots(plan_layouts(counts), tokens)

    # Pieces of one length may be a third of all rows, so each length is
    # numbered in shares, which start where the shares before them end.
    shares = max(64, int(counts.sum()) // 200_000)
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "_share").agg(F.count("*").alias("_n"))
    starts = starts.select("length", "_share", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_share").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("_rank", F.row_number().over(inside) - 1).join(starts, ["length", "_share"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_share", "_before")

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, first, sequence, offset = slots
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "_rank"))
            at = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
            columns = {c: batch[c] for c in names}
            columns |= {"sequence_id": pa.array(sequence[at] + rank - first[at]), "offset": pa.array(offset[at])}
            yield pa.RecordBatch.from_pydict(columns)

    schema = ranked.drop("_rank").select(*names).schema.add("sequence_id", "long").add("offset", "long")
    return ranked.select(*names, "_rank").mapInArrow(place, schema)


def _slots(plan: list[Layout], tokens: int) -> tuple[np.ndarray, ...]:
    """The places of each length in rank order: a sort key of length and
    first rank, that rank, the sequence it goes to and the offset there.
    Later ranks go to the following sequences."""
    used, sequence, rows = np.zeros(tokens + 1, np.int64), 0, []
    for lengths, copies in plan:
        offset = 0
        for length in lengths.tolist():
            rows.append((length, used[length], sequence, offset))
            used[length] += copies
            offset += length
        sequence += copies
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return (table[:, 0] << 48) + table[:, 1], table[:, 1], table[:, 2], table[:, 3]


def build_sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its ``token_ids``
    in order.  ``packed`` is the result of ``pack_pieces`` with token ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["token_ids"])).alias("token_ids"))
