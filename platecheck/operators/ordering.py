"""Deterministic orderings and top-1-per-group selection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending(columns: Iterable[str]) -> list[Column]:
    """Ascending sort keys with NULLs last (Spark's default puts them first)."""
    return [F.col(c).asc_nulls_last() for c in columns]


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each group under ``order``.

    A ``row_number() == 1`` filter lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so even a group holding a large
    share of all rows reaches the exchange as one row per map task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")
