"""Small daily summaries that answer questions about any period.

A summary holds a row count, a HyperLogLog sketch of the restaurants and a
KLL sketch of the scores.  Sketches have a fixed largest size and can be
merged, so a period costs as much as its days, however many rows these had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Standard error of a restaurant count is 1.04 / sqrt(2 ** 14), 0.8 %.
RESTAURANT_SKETCH_LOG = 14
#: The rank of a score is off by less than 0.5 % in 99 of 100 sketches.
SCORE_SKETCH_SIZE = 800


def daily_summaries(analysis: DataFrame) -> DataFrame:
    """One summary for each borough and day."""
    return (
        analysis.where(F.col("borough").isNotNull())
        .groupBy("borough", F.col("inspection_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count("score").alias("num_scores"),
            F.hll_sketch_agg("camis", RESTAURANT_SKETCH_LOG).alias("restaurants"),
            F.kll_sketch_agg_bigint(F.col("score").cast("bigint"), SCORE_SKETCH_SIZE).alias("scores"),
        )
    )


def _merged() -> list[Column]:
    return [
        F.sum("num_rows").alias("num_rows"),
        F.sum("num_scores").alias("num_scores"),
        F.hll_union_agg("restaurants").alias("restaurants"),
        F.kll_merge_agg_bigint("scores").alias("scores"),
    ]


def rolling_overview(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Rows, restaurants and median score per borough over the ``months``
    up to each month's end, from stored ``daily_summaries`` alone.

    Days are merged to months first, so a day isn't merged once for each
    period that it belongs to."""
    monthly = summaries.groupBy("borough", F.trunc("day", "month").alias("month")).agg(*_merged())
    last = summaries.agg(F.trunc(F.max("day"), "month")).first()[0]
    ends = F.expr(f"sequence(month, add_months(month, {months - 1}), interval 1 month)")
    periods = (
        monthly.withColumn("period", F.explode(ends))
        .where(F.col("period") <= F.lit(last).cast("date"))
        .groupBy("period", "borough")
        .agg(*_merged())
    )
    median = F.when(F.col("num_scores") > 0, F.kll_sketch_get_quantile_bigint("scores", F.lit(0.5)))
    return periods.select(
        F.last_day("period").alias("month_end"),
        "borough",
        "num_rows",
        F.hll_sketch_estimate("restaurants").cast("double").alias("approx_restaurants"),
        median.cast("int").alias("approx_median_score"),
    )
