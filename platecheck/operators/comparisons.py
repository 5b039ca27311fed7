"""Comparisons that hold other causes equal, and lasting shifts in trends."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platecheck.functions.columns import value_band

_TIE = 1e-9


def adjusted_value_gap(visits: DataFrame, age_step: int = 10) -> DataFrame:
    """How far each value band's mean score is from that of other buildings,
    as it is (``raw_gap``) and among buildings of the same borough, cuisine
    and age (``adjusted_gap``).

    The rows are added up once per group and band; everything else works on
    these sums."""
    known = visits.dropna(
        subset=["score", "property_value", "borough", "cuisine_description", "building_age_at_inspection"]
    )
    group = ["borough", "cuisine_description", "age_decade"]
    cells = (
        known.withColumn("age_decade", F.floor(F.col("building_age_at_inspection") / age_step))
        .groupBy(*group, value_band(F.col("property_value")).alias("property_value_range"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    )
    own = Window.partitionBy(*group)
    others = F.sum("n").over(own) - F.col("n")
    rest = F.sum("total").over(own) - F.col("total")
    gap = F.col("total") / F.col("n") - F.try_divide("rest", "others")
    bands = (
        cells.withColumn("others", others)
        .withColumn("rest", rest)
        .groupBy("property_value_range")
        .agg(
            F.sum("n").alias("num_rows"),
            F.sum("total").alias("total"),
            F.sum(F.when(F.col("others") > 0, F.col("n")).otherwise(0)).alias("compared_rows"),
            F.sum(gap * F.col("n")).alias("gaps"),
        )
    )
    everything = Window.partitionBy(F.lit(0))
    other_rows = F.sum("num_rows").over(everything) - F.col("num_rows")
    other_total = F.sum("total").over(everything) - F.col("total")
    return bands.select(
        "property_value_range",
        "num_rows",
        (F.col("total") / F.col("num_rows") - F.try_divide(other_total, other_rows)).alias("raw_gap"),
        "compared_rows",
        F.try_divide("gaps", "compared_rows").alias("adjusted_gap"),
    )


def cut_series(values: np.ndarray, shortest: int = 12) -> list[int]:
    """Where the segments of a series begin, the first at 0.

    The cuts make the squared deviations from the segments' means, plus a
    penalty for each cut, as small as possible.  The penalty is twice the
    noise, taken from the steps between neighbours, times the logarithm of the
    length.  Of equal totals the one with the fewest, then the earliest cuts
    wins."""
    n = len(values)
    if n < 2 * shortest:
        return [0]
    centred = values - values.mean()
    penalty = np.mean(np.diff(values) ** 2) * math.log(n)
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred**2)])

    def deviation(start: int, end: np.ndarray) -> np.ndarray:
        return squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)

    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    for start in range(n - shortest, -1, -1):
        ends = np.array([*range(start + shortest, n - shortest + 1), n])
        more = ends < n
        totals = deviation(start, ends) + np.where(more, penalty + np.where(more, cost[ends], 0), 0)
        counts = np.where(more, cuts[ends] + 1, 0)
        equal = np.flatnonzero(totals <= totals.min() + _TIE)
        best = equal[np.argmin(counts[equal])]
        cost[start], cuts[start], following[start] = totals[best], counts[best], ends[best]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def trend_breaks(analysis: DataFrame) -> DataFrame:
    """Each cuisine's monthly mean scores cut where they shifted lastingly.

    Months are averaged by Spark; a cuisine's series has at most one value a
    month, and the series are dealt out over the tasks."""
    known = analysis.where(F.col("cuisine_description").isNotNull() & F.col("score").isNotNull())
    monthly = known.groupBy("cuisine_description", "inspection_year", "inspection_month").agg(
        F.avg("score").alias("avg_score")
    )
    month = F.make_date("inspection_year", "inspection_month", F.lit(1))
    series = monthly.groupBy("cuisine_description").agg(
        F.array_sort(F.collect_list(F.struct(month.alias("month"), "avg_score"))).alias("months")
    )

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for cuisine, months in zip(frame["cuisine_description"], frame["months"]):
                values = np.array([m["avg_score"] for m in months])
                starts = cut_series(values)
                before = None
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(values)])):
                    mean = float(values[a:b].mean())
                    change = None if before is None else mean - before
                    rows.append((cuisine, k + 1, months[a]["month"], months[b - 1]["month"], b - a, mean, change))
                    before = mean
            yield pd.DataFrame(rows, columns=_SEGMENT_COLUMNS)

    return series.mapInPandas(
        cut,
        "cuisine_description string, segment int, first_month date, last_month date, "
        "num_months int, avg_score double, change double",
    )


_SEGMENT_COLUMNS = [
    "cuisine_description", "segment", "first_month", "last_month", "num_months", "avg_score", "change",
]
