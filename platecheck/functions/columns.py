"""Scalar and aggregate column expressions used across the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Assessed-value bands in value order; each upper bound is exclusive.
VALUE_BANDS = ["$0-100K", "$100K-500K", "$500K-1M", "$1M-5M", "$5M+"]
VALUE_BAND_UPPER_BOUNDS = [100_000, 500_000, 1_000_000, 5_000_000]

# Score categories derived from the visit score (a lower score is better).
SCORE_CATEGORY_A = "A (0-13)"
SCORE_CATEGORY_B = "B (14-27)"
SCORE_CATEGORY_C = "C (28+)"
SCORE_CATEGORY_UNKNOWN = "UNKNOWN"

# Anomaly labels, in the order their rules are tried.
HIGH_VOLATILITY = "High Score Volatility"
FREQUENT_CRITICAL = "Frequent Critical Violations"
POOR_SCORES = "Consistently Poor Scores"
EXTREME_SWINGS = "Extreme Score Swings"
NORMAL = "Normal"


def rate(condition: Column) -> Column:
    """Share of rows meeting ``condition``; a NULL condition counts as a miss
    and stays in the denominator."""
    return F.avg(F.when(condition, F.lit(1)).otherwise(F.lit(0)))


def trim_spaces(column: Column) -> Column:
    """Strip U+0020 spaces at both ends; tabs and no-break spaces stay."""
    return F.btrim(column, F.lit(" "))


def title_case(column: Column) -> Column:
    """Upper-case the first letter of each maximal run of letters and
    lower-case the rest of the run; other characters are kept as they are
    (``tex-mex`` -> ``Tex-Mex``)."""
    runs = F.regexp_extract_all(column, F.lit(r"(\p{L}+|\P{L}+)"), F.lit(1))
    cased = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substr(run, F.lit(1), F.lit(1))), F.lower(F.substr(run, F.lit(2)))),
        ).otherwise(run),
    )
    return F.array_join(cased, "")


def score_category(score: Column) -> Column:
    """Letter category implied by a score; NULL gives ``UNKNOWN``."""
    return (
        F.when(score < 14, F.lit(SCORE_CATEGORY_A))
        .when(score < 28, F.lit(SCORE_CATEGORY_B))
        .when(score >= 28, F.lit(SCORE_CATEGORY_C))
        .otherwise(F.lit(SCORE_CATEGORY_UNKNOWN))
    )


def building_age(year_built: Column, on_date: Column) -> Column:
    """Years (days / 365) from 1 January of the build year to ``on_date``.
    A negative age becomes 0; an unknown build year stays NULL."""
    days = F.datediff(on_date, F.make_date(year_built, F.lit(1), F.lit(1)))
    return (
        F.when(year_built.isNull(), F.lit(None).cast("double"))
        .when(days < 0, F.lit(0.0))
        .otherwise(days / F.lit(365.0))
    )


def value_band(value: Column) -> Column:
    """Assessed-value band; NULL gives ``Unknown``."""
    expr = F.when(value.isNull(), F.lit("Unknown"))
    for label, upper in zip(VALUE_BANDS, VALUE_BAND_UPPER_BOUNDS):
        expr = expr.when(value < upper, F.lit(label))
    return expr.otherwise(F.lit(VALUE_BANDS[-1]))


def value_band_position(band: Column) -> Column:
    """1-based value order of a band label; 0 for labels outside the list."""
    return F.array_position(F.array(*[F.lit(b) for b in VALUE_BANDS]), band).cast("int")


def anomaly_type(
    score_std_dev: Column,
    critical_rate: Column,
    avg_score: Column,
    score_range: Column,
    *,
    max_std_dev: float = 10.0,
    max_critical_rate: float = 0.5,
    max_avg_score: float = 50.0,
    max_range: float = 40.0,
) -> Column:
    """Classify a restaurant's score pattern; the first rule met wins and a
    NULL statistic meets no rule."""
    return (
        F.when(score_std_dev > max_std_dev, F.lit(HIGH_VOLATILITY))
        .when(critical_rate > max_critical_rate, F.lit(FREQUENT_CRITICAL))
        .when(avg_score > max_avg_score, F.lit(POOR_SCORES))
        .when(score_range > max_range, F.lit(EXTREME_SWINGS))
        .otherwise(F.lit(NORMAL))
    )


def record_id(columns: list[str]) -> Column:
    """A 32-byte digest of a whole row: equal for rows that are equal in all
    ``columns``, NULLs included."""
    text = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(text, 256))
