"""Deduplication and cleaning of the two landing tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.functions.columns import trim_spaces
from platecheck.operators.ordering import ascending, first_per_group
from platecheck.operators.partitioning import in_gathered_parts
from platecheck.schemas import CLEAN_INSPECTION_FIELDS


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplicates removed (NULLs equal NULLs); this absorbs
    redelivered records.  Idempotent."""
    return df.distinct()


def _by_restaurant(
    inspections: DataFrame, rows: int, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``step``, which compares whole rows, over an inspection table of
    ``rows`` rows.  They are brought together by restaurant first; those
    without one, which would all meet in one task, are not."""
    known = in_gathered_parts(inspections.where(F.col("camis").isNotNull()), "camis", rows, step)
    return known.union(step(inspections.where(F.col("camis").isNull())))


def distinct_inspections(inspections: DataFrame, rows: int) -> DataFrame:
    """``distinct_rows`` of an inspection table of ``rows`` rows, in which a
    restaurant's rows follow each other: most of their values are the same, so
    they take less room when stored and in later shuffles."""

    def sorted_distinct(df: DataFrame) -> DataFrame:
        return distinct_rows(df).sortWithinPartitions("camis", "inspection_date")

    return _by_restaurant(inspections, rows, sorted_distinct)


def new_inspections(delivered: DataFrame, stored: DataFrame, rows: int) -> DataFrame:
    """The distinct ``delivered`` rows that are not among the ``stored`` ones;
    both together have ``rows`` rows."""
    columns = delivered.columns
    both = delivered.withColumn("_stored", F.lit(False)).union(
        stored.select(*columns, F.lit(True).alias("_stored"))
    )

    def unseen(df: DataFrame) -> DataFrame:
        seen = df.groupBy(*columns).agg(F.bool_or("_stored").alias("_stored"))
        return seen.where(~F.col("_stored")).select(*columns)

    return _by_restaurant(both, rows, unseen)


def clean_inspections(inspections: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Require restaurant id, name, visit date and score; normalize the text
    columns; map the critical flag to 1 / 0 / NULL; null negative scores.

    The NULL filter sees the raw score, so a score of -1 keeps its row (as
    NULL) and counts in row totals and rates but not in means.  Columns to
    ``keep`` follow as they are.
    """
    required = inspections.dropna(subset=["camis", "dba", "inspection_date", "score"])
    flag = F.col("critical_flag")
    return required.select(
        "camis",
        "dba",
        "boro",
        "zipcode",
        F.lower(trim_spaces(F.col("cuisine_description"))).alias("cuisine_description"),
        "inspection_date",
        F.when(flag == "Critical", F.lit(1))
        .when(flag == "Not Critical", F.lit(0))
        .cast("int")
        .alias("is_critical"),
        F.when(F.col("score") >= 0, F.col("score")).alias("score"),
        F.upper(trim_spaces(F.col("grade"))).alias("grade"),
        "grade_date",
        F.lower(trim_spaces(F.col("violation_description"))).alias("violation_description"),
        F.lower(trim_spaces(F.col("inspection_type"))).alias("inspection_type"),
        "bbl",
        *keep,
    )


def clean_lots(lots: DataFrame, as_of_year: int = 2025) -> DataFrame:
    """Keep lots with a positive id; normalize address and borough; null a
    non-positive assessed value and build years outside (1800, as_of_year]."""
    year = F.col("yearbuilt")
    value = F.col("assesstot")
    return lots.where(F.col("bbl") > 0).select(
        F.lower(trim_spaces(F.col("address"))).alias("address"),
        "zipcode",
        F.lower(trim_spaces(F.col("borough"))).alias("borough"),
        F.when(value > 0, value).alias("assesstot"),
        F.when((year > 1800) & (year <= as_of_year), year).alias("yearbuilt"),
        "sanitboro",
        "policeprct",
        "comarea",
        "retailarea",
        "unitstotal",
        "bbl",
    )


def latest_per_visit(clean: DataFrame) -> DataFrame:
    """One row per restaurant visit ``(camis, inspection_date)``: the latest
    grade date first, then a critical row before a minor one, then the
    remaining columns ascending, NULLs last everywhere.  Idempotent."""
    tie_breaks = [
        c
        for c in CLEAN_INSPECTION_FIELDS
        if c not in ("camis", "inspection_date", "grade_date", "is_critical")
    ]
    order = [
        F.col("grade_date").desc_nulls_last(),
        F.col("is_critical").desc_nulls_last(),
        *ascending(tie_breaks),
    ]
    return first_per_group(clean, ["camis", "inspection_date"], order).select(
        *CLEAN_INSPECTION_FIELDS
    )
