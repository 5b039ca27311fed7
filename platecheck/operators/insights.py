"""Chart tables and headline findings derived from the reports.

Inputs here are reports, so their size is bounded by the number of
boroughs, value bands, cuisines or years, never by the number of
inspections.  Whole-report statistics (minimum, maximum, median, first and
last year) are taken with window functions over one constant group, which
keeps each chart table a single plan without joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platecheck.functions.columns import (
    HIGH_VOLATILITY,
    VALUE_BANDS,
    title_case,
    value_band_position,
)

def _whole(group: str | None = None):
    """The whole report (one constant group), or one group per ``group``."""
    return Window.partitionBy(group if group else F.lit(0))


def min_max_scaled(value: Column, group: str | None = None) -> Column:
    """``(x - min) / (max - min)`` over the whole frame (or per ``group``);
    NULL when all values are equal or ``x`` is NULL."""
    low = F.min(value).over(_whole(group))
    high = F.max(value).over(_whole(group))
    return F.when(high != low, (value - low) / (high - low))


def ranked(order: list[Column], group: str | None = None) -> Column:
    """1..n without gaps under ``order``."""
    window = Window.partitionBy(group if group else F.lit(0)).orderBy(*order)
    return F.row_number().over(window)


def borough_grade_mix(borough_report: DataFrame) -> DataFrame:
    """One row per borough and letter grade with the grade's share of rows;
    shares are not rescaled, so they may sum to less than 1."""
    shares = borough_report.select(
        "borough",
        title_case(F.col("borough")).alias("borough_label"),
        F.col("grade_a_pct").alias("A"),
        F.col("grade_b_pct").alias("B"),
        F.col("grade_c_pct").alias("C"),
    )
    return shares.unpivot(
        ["borough", "borough_label"], ["A", "B", "C"], "grade", "share"
    )


def worst_cuisines(cuisine_report: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` cuisines with the highest (worst) mean score."""
    top = cuisine_report.orderBy(
        F.col("avg_score").desc_nulls_last(), F.col("cuisine").asc_nulls_last()
    ).limit(n)
    return top.select(
        ranked([F.col("avg_score").desc_nulls_last(), F.col("cuisine").asc_nulls_last()])
        .cast("int")
        .alias("position"),
        "cuisine",
        title_case(F.col("cuisine")).alias("cuisine_label"),
        "avg_score",
        "num_restaurants",
        "critical_violation_rate",
    )


def cuisine_chart_data(cuisine_report: DataFrame, n: int = 15) -> DataFrame:
    """The worst cuisines with min-max scaled mean scores."""
    return worst_cuisines(cuisine_report, n).select(
        "position",
        "cuisine",
        "cuisine_label",
        "avg_score",
        min_max_scaled(F.col("avg_score")).alias("scaled_score"),
    )


def _numbered_violations(violation_counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` most frequent violation texts numbered from 1; the input
    carries the full text in ``violation_text`` for the tie-break."""
    order = [F.col("frequency").desc(), F.col("violation_text").asc()]
    return (
        violation_counts.orderBy(*order)
        .limit(n)
        .select(
            ranked(order).cast("int").alias("position"),
            "violation_category",
            "frequency",
            "restaurants_affected",
            "is_critical_rate",
        )
    )


def top_violations(violation_counts: DataFrame, n: int = 10) -> DataFrame:
    """The ten most frequent violation texts, numbered, with restaurants affected."""
    return _numbered_violations(violation_counts, n).drop("is_critical_rate")


def borough_rankings(borough_report: DataFrame) -> DataFrame:
    """Boroughs ranked by mean score (lowest first), critical percentage
    (highest first) and restaurant count (most first); ties by name."""
    values = borough_report.select(
        "borough",
        title_case(F.col("borough")).alias("borough_label"),
        F.col("avg_score").cast("double").alias("avg_score"),
        (F.col("critical_violation_rate") * 100).alias("critical_pct"),
        F.col("num_restaurants").cast("double").alias("num_restaurants"),
    )
    long = values.unpivot(
        ["borough", "borough_label"],
        ["avg_score", "critical_pct", "num_restaurants"],
        "metric",
        "value",
    )
    ascending_value = F.when(F.col("metric") == "avg_score", F.col("value")).otherwise(
        -F.col("value")
    )
    order = [ascending_value.asc_nulls_last(), F.col("borough").asc()]
    return long.select(
        "metric",
        ranked(order, "metric").cast("int").alias("rank"),
        "borough",
        "borough_label",
        "value",
    )


def borough_chart_data(borough_report: DataFrame) -> DataFrame:
    """Title-cased boroughs with scaled means, critical percentage, grade shares and three ranks."""
    by_name = F.col("borough").asc()
    return borough_report.select(
        "borough",
        title_case(F.col("borough")).alias("borough_label"),
        "avg_score",
        min_max_scaled(F.col("avg_score")).alias("scaled_score"),
        (F.col("critical_violation_rate") * 100).alias("critical_pct"),
        "num_restaurants",
        "grade_a_pct",
        "grade_b_pct",
        "grade_c_pct",
        ranked([F.col("avg_score").asc_nulls_last(), by_name]).cast("int").alias("rank_by_score"),
        ranked([F.col("critical_violation_rate").desc_nulls_last(), by_name])
        .cast("int")
        .alias("rank_by_critical"),
        ranked([F.col("num_restaurants").desc_nulls_last(), by_name])
        .cast("int")
        .alias("rank_by_restaurants"),
    )


def scaled_mean_scores(
    worst: DataFrame, borough_report: DataFrame, property_report: DataFrame
) -> DataFrame:
    """Min-max scaled mean scores within each chart dimension."""
    rows = (
        worst.select(F.lit("cuisine").alias("dimension"), F.col("cuisine").alias("label"), "avg_score")
        .unionByName(
            borough_report.select(
                F.lit("borough").alias("dimension"), F.col("borough").alias("label"), "avg_score"
            )
        )
        .unionByName(
            property_report.select(
                F.lit("value_band").alias("dimension"),
                F.col("property_value_range").alias("label"),
                "avg_score",
            )
        )
    )
    return rows.select(
        "dimension",
        "label",
        "avg_score",
        min_max_scaled(F.col("avg_score"), "dimension").alias("scaled_score"),
    )


def above_median_bands(property_report: DataFrame) -> DataFrame:
    """Value bands whose critical rate is strictly above the median of the
    bands' critical rates."""
    median_rate = F.median("critical_rate").over(_whole())
    return property_report.select(
        "property_value_range",
        "critical_rate",
        median_rate.alias("median_rate"),
    ).withColumn("above_median", F.col("critical_rate") > F.col("median_rate"))


def property_chart_data(property_report: DataFrame) -> DataFrame:
    """Value bands in value order with scaled means and the above-median flag."""
    return property_report.select(
        value_band_position(F.col("property_value_range")).alias("position"),
        "property_value_range",
        "avg_score",
        min_max_scaled(F.col("avg_score")).alias("scaled_score"),
        "critical_rate",
        (F.col("critical_rate") * 100).alias("critical_pct"),
        (F.col("critical_rate") > F.median("critical_rate").over(_whole())).alias("above_median"),
    )


def yearly_trends(monthly: DataFrame) -> DataFrame:
    """Monthly trends rolled up to years with unweighted means of the
    monthly figures (months are not weighted by their row counts)."""
    return (
        monthly.groupBy("inspection_year")
        .agg(
            F.avg("avg_score").alias("avg_score"),
            F.avg("critical_rate").alias("critical_rate"),
            F.sum("num_inspections").cast("bigint").alias("num_inspections"),
        )
        .select(
            "inspection_year",
            "avg_score",
            "critical_rate",
            (F.col("critical_rate") * 100).alias("critical_pct"),
            "num_inspections",
        )
    )


def temporal_chart_data(yearly: DataFrame) -> DataFrame:
    """Yearly trends with the direction drawn on the chart: IMPROVING when
    the last year's mean is below the first year's, else DECLINING."""
    first = F.min_by("avg_score", "inspection_year").over(_whole())
    last = F.max_by("avg_score", "inspection_year").over(_whole())
    return yearly.select(
        "inspection_year",
        "avg_score",
        "critical_rate",
        "critical_pct",
        "num_inspections",
        F.when(last < first, F.lit("IMPROVING")).otherwise(F.lit("DECLINING")).alias("trend"),
    )


def violation_chart_data(violation_counts: DataFrame, n: int = 10) -> DataFrame:
    """The ten most frequent violation texts with all their counts."""
    return _numbered_violations(violation_counts, n)


# ---------------------------------------------------------------- findings


def property_score_gap(property_report: DataFrame) -> DataFrame:
    """Mean score of the cheapest band minus that of the most valuable."""
    cheapest, dearest = VALUE_BANDS[0], VALUE_BANDS[-1]
    band = F.col("property_value_range")
    gap = F.max(F.when(band == cheapest, F.col("avg_score"))) - F.max(
        F.when(band == dearest, F.col("avg_score"))
    )
    return property_report.agg(gap.alias("gap")).where(F.col("gap").isNotNull())


def _extremes(report: DataFrame, label: str, value: str):
    """Labels with the highest and lowest value, ties to the first label."""
    highest = F.min_by(F.col(label), F.struct((-F.col(value)).alias("v"), F.col(label).alias("l")))
    lowest = F.min_by(F.col(label), F.struct(F.col(value).alias("v"), F.col(label).alias("l")))
    return highest, lowest


def borough_disparity(borough_report: DataFrame) -> DataFrame:
    """Upper-cased boroughs with the highest and lowest critical rate, and the gap in points."""
    highest, lowest = _extremes(borough_report, "borough", "critical_violation_rate")
    rate = F.col("critical_violation_rate")
    return (
        borough_report.agg(
            F.upper(highest).alias("highest_borough"),
            F.upper(lowest).alias("lowest_borough"),
            ((F.max(rate) - F.min(rate)) * 100).alias("gap_points"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") > 0)
        .drop("_n")
    )


def cuisine_spread(cuisine_report: DataFrame) -> DataFrame:
    """Upper-cased cuisines with the highest and lowest mean score, and the gap."""
    scored = cuisine_report.where(F.col("avg_score").isNotNull())
    highest, lowest = _extremes(scored, "cuisine", "avg_score")
    return (
        scored.agg(
            F.upper(highest).alias("highest_cuisine"),
            F.upper(lowest).alias("lowest_cuisine"),
            (F.max("avg_score") - F.min("avg_score")).alias("gap"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") > 0)
        .drop("_n")
    )


def trend_direction(yearly: DataFrame) -> DataFrame:
    """IMPROVING when the last year's mean is strictly below the first
    year's, else WORSENING; needs at least two years."""
    first = F.min_by("avg_score", "inspection_year")
    last = F.max_by("avg_score", "inspection_year")
    return (
        yearly.agg(
            first.alias("_first"),
            last.alias("_last"),
            F.min("inspection_year").alias("first_year"),
            F.count(F.lit(1)).alias("_years"),
        )
        .where(F.col("_years") >= 2)
        .select(
            F.when(F.col("_last") < F.col("_first"), F.lit("IMPROVING"))
            .otherwise(F.lit("WORSENING"))
            .alias("direction"),
            F.abs(F.col("_last") - F.col("_first")).alias("change"),
            F.col("first_year").cast("int").alias("first_year"),
        )
    )


def volatile_restaurant_count(anomalies: DataFrame) -> DataFrame:
    """High-volatility restaurants within the capped anomaly list."""
    return (
        anomalies.agg(F.count_if(F.col("anomaly_type") == HIGH_VOLATILITY).alias("count"))
        .where(F.col("count") > 0)
    )


def most_common_violation(violation_counts: DataFrame, label_length: int = 60) -> DataFrame:
    """The most frequent violation text (ties by full text), by the start of
    its label."""
    top = violation_counts.orderBy(F.col("frequency").desc(), F.col("violation_text").asc()).limit(1)
    return top.select(
        F.substr(F.col("violation_category"), F.lit(1), F.lit(label_length)).alias("label"),
        "frequency",
        "restaurants_affected",
    )


def key_findings(
    gap: DataFrame,
    disparity: DataFrame,
    spread: DataFrame,
    trend: DataFrame,
    volatile: DataFrame,
    common: DataFrame,
) -> DataFrame:
    """The six headline findings as one table of numbers; a finding whose
    guard fails has no row."""

    def finding(df: DataFrame, name: str, subject, compared_with, metric: str, value) -> DataFrame:
        return df.select(
            F.lit(name).alias("finding"),
            subject.cast("string").alias("subject"),
            compared_with.cast("string").alias("compared_with"),
            F.lit(metric).alias("metric"),
            value.cast("double").alias("value"),
        )

    none = F.lit(None).cast("string")
    parts = [
        finding(gap, "property_score_gap", F.lit(VALUE_BANDS[0]), F.lit(VALUE_BANDS[-1]),
                "avg_score_gap", F.col("gap")),
        finding(disparity, "borough_disparity", F.col("highest_borough"),
                F.col("lowest_borough"), "critical_rate_gap_points", F.col("gap_points")),
        finding(spread, "cuisine_spread", F.col("highest_cuisine"), F.col("lowest_cuisine"),
                "avg_score_gap", F.col("gap")),
        finding(trend, "trend_direction", F.col("direction"), F.col("first_year"),
                "avg_score_change", F.col("change")),
        finding(volatile, "volatile_restaurant_count", F.lit(HIGH_VOLATILITY), none,
                "restaurants", F.col("count")),
        finding(common, "most_common_violation", F.col("label"), none, "frequency",
                F.col("frequency")),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
