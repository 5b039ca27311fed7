"""Near-duplicate vectors by spherical k-means cells.

Vectors of a label are dealt to the cells of their nearest centres, and
cosines are computed as blocked matrix products within cells.  Equal vectors
count once, with their number.  A full cell is dealt into blocks, whose pairs
are separate tasks.  A pair that shares several cells counts in the first.
Rows are joined to what was found about their vector by its hash, and those of
a very frequent vector are dealt over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.llm.components import connected_components, local_roots
from platecheck.llm.hot_keys import join_evenly
from platecheck.llm.storage import stored

LEAST_COSINE = 0.93
SAMPLE_ROWS = 20_000
CELL_ROWS = 2000
MOST_CELLS = 1024
BLOCK_ROWS = 2048
NEAREST = 3


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Rows of equal dimension scaled to length 1 in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that no square over- or underflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Unit centres of ``cells`` clusters of unit vectors, by cosine."""
    centres = vectors[np.random.default_rng(seed).permutation(len(vectors))[:cells]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres


def _compare(table: pa.Table, least: float) -> pa.Table:
    """For each vector of a tile the links found there, and the smallest
    vector of the tile that it reaches."""
    ids, copies, across = table["id"].to_numpy(), table["copies"].to_numpy(), table["x"][0] != table["y"][0]
    cell, side = table["cell"][0].as_py(), table["side"].to_numpy()
    units = unit_vectors(table["embedding"].combine_chunks())
    cells = np.stack(table["cells"].to_pylist())
    order = np.argsort(ids)
    ids, copies, side, units, cells = ids[order], copies[order], side[order], units[order], cells[order]
    n_links, pairs = np.zeros(len(ids), np.int64), []
    for start in range(0, len(ids), 256):
        rows = slice(start, start + 256)
        a, b = np.nonzero(units[rows] @ units.T >= least)
        a += start
        valid = (a != b) & ((side[a] != side[b]) if across else True)
        a, b = a[valid], b[valid]
        earlier = np.zeros(len(a), bool)  # the pair shares a cell that comes before this one
        for k in range(cells.shape[1]):
            own = cells[a, k]
            earlier |= (own < cell) & (cells[b] == own[:, None]).any(1)
        a, b = a[~earlier], b[~earlier]
        n_links += np.bincount(a, copies[b], minlength=len(ids)).astype(np.int64)
        pairs.append((a[a < b], b[a < b]))
    a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
    return pa.table({"id": ids, "links": n_links, "root": ids[local_roots(a, b, len(ids))]})


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """For every row of ``vectors`` (``vec_id``, ``embedding``, ``label``) the
    number of other rows of its label at a cosine of ``least`` or more,
    ``n_links``; the smallest ``vec_id`` that it reaches over such links,
    ``component_id``; and whether it is ``kept`` as its group's
    representative.  Rows without a label, and vectors that are null, empty or
    zero or have null or non-finite components, have no links.  Only vectors
    that share one of their three nearest cells are compared, which finds
    nearly all pairs at such cosines.  The centres are fitted on at most
    ``SAMPLE_ROWS`` vectors."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    usable = F.col("label").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    ) & F.exists("embedding", lambda x: x != 0)
    usable &= F.col("vec_id").isNotNull()
    # 128 bits of hash stand for a vector, so that copies needn't carry it.
    prints = [F.xxhash64("embedding").alias("print_1"), F.xxhash64(F.lit(1), "embedding").alias("print_2")]
    distinct = rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = stored(distinct.select("*", F.size("embedding").alias("size"), *prints), "vectors")

    common = distinct.groupBy("size").count().orderBy(F.desc("count")).limit(1).collect()
    centres = np.zeros((1, 0))
    if common:
        share = min(1.0, SAMPLE_ROWS / common[0]["count"])
        hashed = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)
        sample = distinct.where(hashed & (F.col("size") == common[0]["size"])).select("embedding").limit(SAMPLE_ROWS).toArrow()
        if len(sample):
            cells = int(np.clip(common[0]["count"] // CELL_ROWS, 1, MOST_CELLS))
            centres = spherical_kmeans(unit_vectors(sample["embedding"].combine_chunks()), cells)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                own = batch.filter(pa.array(sizes == size))
                cells = np.zeros((len(own), 1), np.int32)  # other dimensions share one cell
                if size == centres.shape[1]:
                    cosines = unit_vectors(own["embedding"]) @ centres.T
                    cells = np.argsort(-cosines, axis=1, kind="stable")[:, :NEAREST].astype(np.int32)
                yield own.append_column("cells", pa.array(list(cells), pa.list_(pa.int32())))

    unplaced = distinct.drop("print_1", "print_2")
    kinds = unplaced.withColumn("cells", F.array(F.lit(0))).schema
    placed = unplaced.mapInArrow(assign, kinds).withColumn("cell", F.explode("cells"))
    where = ["label", "size", "cell"]
    filled = placed.groupBy(where).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("n"))
    block = F.pmod(F.xxhash64("id"), F.col("n")).cast("int")
    places = F.transform(
        F.sequence(F.lit(0), F.col("n") - 1),
        lambda y: F.struct(F.least(block, y).alias("x"), F.greatest(block, y).alias("y"), (y < block).cast("int").alias("side")),
    )
    tiles = placed.join(filled, where).withColumn("p", F.explode(places)).select(*where, "id", "copies", "embedding", "cells", "p.*")
    compared = tiles.groupBy(*where, "x", "y").applyInArrow(lambda t: _compare(t, least), "id long, links long, root long")
    compared = stored(compared.where("links > 0 or root <> id"), "vector-links")

    counts = compared.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    key = ["label", "print_1", "print_2"]
    links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    found = distinct.select(*key, "id", "copies").join(counts, "id", "left").join(groups, "id", "left").select(
        *key, F.col("copies").alias("n"), links.alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    total = distinct.agg(F.sum("copies")).first()[0] or 0
    linked = join_evenly(rows.where(usable).select("vec_id", "label", *prints), found, key, "vec_id", total)
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long"), "vec_id")
    result = linked.select("vec_id", "n_links", "component_id").union(alone)
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
