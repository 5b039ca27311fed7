"""Association rules between the violation codes of a visit."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORDS_AT_ONCE = 1 << 22


def _bitmaps(batch: pa.RecordBatch, codes: pa.Array) -> np.ndarray:
    """For each of ``codes``, a bit for every visit of the batch."""
    lists = batch["codes"]
    visit = pc.list_parent_indices(lists).to_numpy()
    place = pc.index_in(pc.list_flatten(lists), value_set=codes)
    known = pc.is_valid(place).to_numpy(zero_copy_only=False)
    cited = np.zeros((len(codes), -(-len(batch) // 64) * 64), bool)
    cited[place.drop_null().to_numpy(), visit[known]] = True
    return np.packbits(cited, axis=1).view(np.uint64)


def _count_sets(visits: DataFrame, codes: list[str], sets: np.ndarray) -> np.ndarray:
    """How many visits cite each of ``sets``, rows of places in ``codes``.
    Each task adds up its visits, so the shuffle depends on the sets alone."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sets), np.int64)
        names = pa.array(codes, pa.string())
        for batch in batches:
            if len(batch) == 0:
                continue
            bits = _bitmaps(batch, names)
            step = max(1, _WORDS_AT_ONCE // bits.shape[1])
            for a in range(0, len(sets), step):
                together = np.bitwise_and.reduce(bits[sets[a : a + step]], axis=1)
                total[a : a + step] += np.bitwise_count(together).sum(axis=1, dtype=np.int64)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at])], ["at", "visits"])

    counts = np.zeros(len(sets), np.int64)
    for at, n in visits.select("codes").mapInArrow(count, "at long, visits long").groupBy("at").sum("visits").collect():
        counts[at] = n
    return counts


def _larger_sets(sets: set[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets of one more item whose parts are all in ``sets``."""
    by_start: dict[tuple[int, ...], list[int]] = {}
    for s in sorted(sets):
        by_start.setdefault(s[:-1], []).append(s[-1])
    joined = (start + pair for start, ends in by_start.items() for pair in combinations(ends, 2))
    return [s for s in joined if all(part in sets for part in combinations(s, len(s) - 1))]


def frequent_sets(visits: DataFrame, least: int, largest: int) -> dict[tuple[str, ...], int]:
    """Sets of up to ``largest`` codes that at least ``least`` visits cite
    together, with their numbers of visits.

    ``visits`` has the distinct ``codes`` of each visit and is read once for
    each size.  A set can only be frequent if its parts are, so sizes are
    counted one after another, by bitmaps over the visits.  With ``least`` a
    share of all visits, the number of such sets doesn't grow with them."""
    single = visits.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("visits"))
    found = {r.code: r.visits for r in single.where(F.col("visits") >= least).collect()}
    codes = sorted(found)
    frequent = {(code,): found[code] for code in codes}
    candidates = list(combinations(range(len(codes)), 2))
    while candidates and len(candidates[0]) <= largest:
        counts = _count_sets(visits, codes, np.array(candidates))
        kept = {s: int(n) for s, n in zip(candidates, counts) if n >= least}
        frequent |= {tuple(codes[i] for i in s): n for s, n in kept.items()}
        candidates = _larger_sets(set(kept))
    return frequent


def violation_rules(visits: DataFrame, one_in: int = 150) -> DataFrame:
    """For every set of three or four codes that at least one in ``one_in``
    visits cite together, and each code in it: how often that code is cited
    when the others are, and how much more often than chance (``lift``)."""
    n = visits.count()
    sets = frequent_sets(visits, max(1, -(-n // one_in)), 4)
    rules = []
    for codes, together in sets.items():
        for code in codes if len(codes) > 2 else ():
            given = tuple(c for c in codes if c != code)
            confidence = together / sets[given]
            rules.append(("+".join(given), code, sets[given], together, confidence, confidence * n / sets[code,]))
    return visits.sparkSession.createDataFrame(
        rules,
        "given_codes string, then_code string, visits_given long, visits_all long, confidence double, lift double",
    )
