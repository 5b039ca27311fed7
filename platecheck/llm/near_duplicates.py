"""Groups of documents that share most of their word shingles.

Documents that could be similar enough are first brought together: texts with
one and the same shingle set count once, and min-hashes of the sets give keys
that a similar pair shares except with a chance of about 2e-8 at the
threshold.  The documents tied by keys form candidate groups, in which all
pairs of possible sizes are compared exactly.

A small group is one tile.  A large one is dealt into tiles by size band,
since sets of very different size can't be similar.  In a tile each set has a
hashed bitmap; the bits that two bitmaps share bound the sets' overlap from
above, and only pairs that pass have their sorted shingles intersected.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.llm.components import connected_components
from platecheck.llm.hot_keys import join_evenly
from platecheck.llm.storage import stored
from platecheck.llm.words import by_size, hash_windows, hash_words, mix

SHINGLE_WORDS = 5
PERCENT = 75
TILE_ROWS = 1024
_KEYS, _PER_KEY = 32, 3
_MULTIPLIERS = (mix(np.arange(1, _KEYS * _PER_KEY + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in rising order, one text after another,
    and their bounds.  A text of fewer than ``size`` words has its whole
    sequence as one shingle."""
    words = hash_words(texts)
    windows = hash_windows(words.hashes, size)
    sets = []
    for a, b in zip(words.bounds.tolist(), words.bounds[1:].tolist(), strict=False):
        if 0 < b - a < size:
            short = hash_windows(words.hashes[a:b], b - a)
            sets.append(mix(short + np.uint64(b - a)))
        else:
            own = np.sort(windows[a : max(a, b - size + 1)])
            sets.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The size, a 128-bit fingerprint and the min-hash keys of each set."""
    for batch in by_size(batches):
        shingles, bounds = shingle_sets(batch["text"])
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        starts = bounds[:-1][full]
        prints, keys = np.zeros((2, len(batch)), np.uint64), np.zeros((len(batch), _KEYS), np.uint64)
        if len(full):
            prints[0, full] = np.add.reduceat(shingles, starts)
            prints[1, full] = np.add.reduceat(mix(shingles + np.uint64(1)), starts)
            low = shingles.astype(np.uint32)
            for k, multiplier in enumerate(_MULTIPLIERS):
                least = np.minimum.reduceat(low * multiplier, starts)
                keys[full, k // _PER_KEY] = mix(keys[full, k // _PER_KEY] + least + np.uint64(k + 1))
        keys = keys.view(np.int64).ravel()
        keys = pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, _KEYS, dtype=np.int32), pa.array(keys))
        values = [batch["doc_id"], pa.array(sizes), *(pa.array(p.view(np.int64)) for p in prints), keys]
        yield pa.RecordBatch.from_arrays(values, ["doc_id", "n_shingles", "print_1", "print_2", "keys"])


def _with_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches):
        shingles, bounds = shingle_sets(batch["text"])
        sets = [shingles[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
        yield pa.RecordBatch.from_pydict(
            {"doc_id": batch["doc_id"], "tile": batch["tile"], "members": batch["members"], "shingles": pa.array(sets, pa.binary())}
        )


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 64-bit words for each set, with room for four times the
    largest set up to 4096 bits."""
    bits = min(4096, 1 << max(6, (4 * max(map(len, sets)) - 1).bit_length()))
    marks = np.zeros((len(sets), bits), np.uint8)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    marks[rows, (np.concatenate(sets) >> np.uint64(20)).astype(np.int64) % bits] = 1
    return np.packbits(marks, axis=1).view(np.uint64)


def _compare(table: pa.Table, percent: int) -> pa.Table:
    """Links that join all similar sets of a tile.  Pairs that are joined
    already aren't compared."""
    ids, side = table["doc_id"].to_numpy(), table["side"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, side, sets = ids[order], side[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    maps = _bitmaps(sets)
    ones = np.bitwise_count(maps).sum(1, dtype=np.int64)
    group, links = np.arange(len(ids)), []
    across = table["x"][0] != table["y"][0]
    for i in range(len(ids)):
        upto = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        if upto <= i + 1:
            continue
        others = slice(i + 1, upto)
        shared = np.bitwise_count(maps[others] & maps[i]).sum(1, dtype=np.int64)
        most = np.minimum(sizes[i] - ones[i], sizes[others] - ones[others]) + shared
        likely = 100 * most >= percent * (sizes[i] + sizes[others] - most)
        if across:
            likely &= side[others] != side[i]
        for j in (np.flatnonzero(likely) + i + 1).tolist():
            if group[i] == group[j]:
                continue
            both = sizes[i] + sizes[j] - len(np.union1d(sets[i], sets[j]))
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """Each document with the tiles of its group in which it is compared.

    In a group of several tiles a size band has ``n`` own blocks, 0 to n - 1,
    and the next band's blocks as n to 2n - 1.  A tile joins an own block with
    itself or with a later one."""
    band = F.floor(F.log(F.octet_length("shingles") / 8) / math.log(100 / percent) + 1e-9).cast("int")
    n = F.ceil(F.col("members") / TILE_ROWS).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), n).cast("int")

    def tile(band, x, y, side):
        return F.struct(band.alias("band"), x.alias("x"), y.alias("y"), side.cast("int").alias("side"))

    own = F.transform(
        F.sequence(F.lit(0), 2 * n - 1), lambda y: tile(band, F.least(block, y), F.greatest(block, y), y < block)
    )
    next_to = F.transform(F.sequence(F.lit(0), n - 1), lambda x: tile(band - 1, x, n + block, F.lit(1)))
    zero = F.lit(0)
    whole = F.array(tile(zero, zero, zero, zero))
    places = F.when(n <= 1, whole).otherwise(F.concat(own, next_to))
    return members.select("tile", "doc_id", "shingles", F.explode(places).alias("p")).select("tile", "doc_id", "shingles", "p.*")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) the size of its set of
    five-word shingles, ``n_shingles``, and its ``component_id``: the smallest
    ``doc_id`` that it reaches over pairs whose sets overlap by ``percent`` of
    their union or more.  Words are those between white space, in ASCII lower
    case.  Null and empty texts have no shingles and stay alone.  Rows that
    share a ``doc_id`` are grouped each by its own text; those without one get
    no component."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    kinds = "doc_id long, n_shingles long, print_1 long, print_2 long, keys array<long>"
    signed = stored(texts.mapInArrow(_signatures, kinds), "signatures")
    same = ["print_1", "print_2"]
    sets = signed.where("n_shingles > 0 and doc_id is not null").groupBy(same).agg(
        F.min("doc_id").alias("id"), F.first("keys").alias("keys"), F.count("*").alias("n")
    )
    sets = stored(sets, "sets")

    keyed = sets.select("id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a <> b").select("key", "a")
    groups = connected_components(keyed.join(shared, "key").select("a", F.col("id").alias("b")))
    groups = groups.withColumnRenamed("component", "tile")
    sizes = groups.groupBy("tile").agg(F.count("*").alias("members")).withColumn("n", F.col("members"))
    groups = join_evenly(groups, sizes, ["tile"], "id", groups.count())
    # The grouped documents grow with the corpus, so they are never broadcast.
    members = texts.join(groups.withColumnRenamed("id", "doc_id").hint("merge"), "doc_id")
    members = members.mapInArrow(_with_shingles, "doc_id long, tile long, members long, shingles binary")
    tiles = _tiles(members.where(F.octet_length("shingles") > 0), percent)

    links = tiles.groupBy("tile", "band", "x", "y").applyInArrow(lambda t: _compare(t, percent), "a long, b long")
    found = connected_components(links).withColumnRenamed("component", "component_id")
    named = sets.select(*same, "n", "id").join(found, "id", "left")
    named = named.select(*same, "n", F.coalesce("component_id", "id").alias("component_id"))
    rows = signed.select("doc_id", "n_shingles", *same)
    full = join_evenly(rows.where("n_shingles > 0"), named, same, "doc_id", signed.count(), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    alone = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return full.select("doc_id", "n_shingles", component.alias("component_id")).union(alone)


def _unique_rows(docs: DataFrame) -> DataFrame:
    """One row for each ``doc_id`` and text, as the struct ``doc`` with an
    ``id`` of its own.  That is the ``doc_id`` where it names one text only;
    otherwise it is made from a hash and larger than those."""
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("print"), F.struct(*docs.columns).alias("doc"))
    named, unnamed = rows.where("id is not null"), rows.where("id is null")
    shared = named.groupBy("id").agg(F.count("*").alias("n"), (F.min("print") != F.max("print")).alias("mixed"))
    shared = stored(shared.where("n > 1").select("id", "mixed"), "shared-ids")
    if shared.isEmpty() and unnamed.isEmpty():
        return rows.select("id", "doc")
    named = named.join(shared, "id", "left")
    made = F.lit(1 << 62).bitwiseOR(F.shiftrightunsigned(F.xxhash64("id", "print"), 2))
    again = named.where("mixed is not null").select(F.when(F.col("mixed"), made).otherwise(F.col("id")).alias("id"), "doc")
    again = again.union(unnamed.select(made.alias("id"), "doc")).dropDuplicates(["id"])
    return named.where("mixed is null").select("id", "doc").union(again)


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with all their columns, but one row only of each group that
    similar pairs tie together: the one of smallest ``doc_id``.  Rows without
    a ``doc_id``, and those that share one with another text, come after all
    others.  Of rows that repeat a ``doc_id`` and its text one stays, too."""
    rows = _unique_rows(docs)
    found = near_duplicates(rows.select(F.col("id").alias("doc_id"), F.col("doc.text").alias("text")), percent)
    others = found.where("component_id < doc_id").select(F.col("doc_id").alias("id"))
    return rows.join(others, "id", "left_anti").select("doc.*")
