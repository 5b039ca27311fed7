"""Broadcasting a join side only behind a proven size bound."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.operators.partitioning import in_gathered_parts

# Rows of a lot-side projection (a few fixed-width columns) that may be
# shipped to every executor; about 50 MB at this bound.
MAX_BROADCAST_ROWS = 1_000_000

# A join key holding more than this share of the rows counts as hot.
HOT_KEY_SHARE = 0.001


def broadcast_if_bounded(
    small: DataFrame, row_bound: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Mark ``small`` for a broadcast join when ``row_bound`` -- a proven
    upper bound of its row count, such as the row count of the table it is
    derived from by filters, projections and deduplication -- fits within
    ``max_rows``.  Otherwise the join stays a shuffled join, which AQE can
    still convert or split for skew from measured sizes."""
    return F.broadcast(small) if row_bound <= max_rows else small


def hot_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Values of ``key`` held by more than ``min_rows`` rows of ``df`` (NULL
    keys aside).  With ``min_rows`` set to a share of a known row total,
    fewer than ``total / min_rows`` values can qualify, so the result has a
    proven size bound and may be broadcast.  One aggregation with map-side
    partial counts."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > min_rows)
        .select(key)
    )


def skew_split_left_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    hot: DataFrame,
    splits: int = 64,
    spread_by: list[str] | None = None,
    prepare: Callable[[DataFrame, list[str]], DataFrame] | None = None,
    big_rows: int = 0,
) -> DataFrame:
    """``big`` left-joined to ``small`` on ``key`` with hot keys split.

    Rows of ``big`` whose key is in ``hot`` (a broadcastable list) are
    spread over ``splits`` salt values by a hash of ``spread_by`` (so a
    retried task salts the same way); the rows of ``small`` with a hot key
    are copied once per salt.  Every other key joins with salt 0, so only
    the hot keys' small-side rows are multiplied.  The result equals the
    plain left join.

    ``prepare``, a step that compares whole rows of ``big`` (of which there are
    ``big_rows``), is done in the shuffle of the join.  It gets the rows and the
    names of the columns that it must keep for the join.
    """
    flags = F.broadcast(hot.select(key).distinct().withColumn("_hot", F.lit(True)))
    spread = [F.col(c) for c in (spread_by or big.columns)]
    salted_big = big.join(flags, on=key, how="left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(*spread), F.lit(splits))).otherwise(F.lit(0)),
    ).drop("_hot")
    salted_small = small.join(flags, on=key, how="left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(splits - 1))).otherwise(
                F.array(F.lit(0))
            )
        ),
    ).drop("_hot")
    keys = [key, "_salt"]

    def joined(df: DataFrame) -> DataFrame:
        return df.join(salted_small, on=keys, how="left").drop("_salt")

    if prepare is None:
        return joined(salted_big)
    partitions = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return in_gathered_parts(
        salted_big, keys, big_rows, lambda df: joined(prepare(df, keys)), min_tasks=partitions
    )


def left_join_small_side(
    big: DataFrame,
    small: DataFrame,
    key: str,
    row_bound: int | None = None,
    hot: DataFrame | None = None,
    spread_by: list[str] | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """``big`` left-joined to a smaller side on ``key``, choosing the plan
    from what is proven: a broadcast when ``row_bound`` bounds the small
    side within ``max_broadcast_rows``; else, given the ``hot`` keys of
    ``big``, a join that splits them over salts; else a plain shuffled join
    left to AQE."""
    if row_bound is not None and row_bound <= max_broadcast_rows:
        return big.join(F.broadcast(small), on=key, how="left")
    if hot is not None:
        return skew_split_left_join(big, small, key, hot, spread_by=spread_by)
    return big.join(small, on=key, how="left")
