"""Data-quality audits of the landing tables and the lot join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.functions.columns import trim_spaces
from platecheck.operators.enrich import lot_join_key
from platecheck.operators.joins import MAX_BROADCAST_ROWS, left_join_small_side


def lot_bbl_conflicts(distinct_lots: DataFrame) -> DataFrame:
    """Lot ids (positive) carrying two or more distinct lot records; each of
    them multiplies the inspection rows that join to it."""
    return (
        distinct_lots.where(F.col("bbl") > 0)
        .groupBy("bbl")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("assesstot").alias("min_assesstot"),
            F.max("assesstot").alias("max_assesstot"),
            F.count_distinct("yearbuilt").alias("distinct_yearbuilt"),
        )
        .where(F.col("versions") >= 2)
    )


def unmatched_lot_coverage(
    recent_clean_inspections: DataFrame,
    clean_lots: DataFrame,
    lot_row_bound: int | None = None,
    hot_lot_ids: DataFrame | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Per borough value: rows, rows with a lot id, and rows whose lot id
    matches some cleaned lot (each inspection row counted once however many
    lots share its id)."""
    lot_ids = clean_lots.select(F.col("bbl").alias("_lot_key")).distinct()
    lot_ids = lot_ids.withColumn("_matched", F.lit(1))
    keyed = recent_clean_inspections.withColumn(
        "_lot_key", lot_join_key(F.col("bbl"), F.col("camis"), F.col("inspection_date"))
    )
    flagged = left_join_small_side(
        keyed,
        lot_ids,
        "_lot_key",
        row_bound=lot_row_bound,
        hot=None if hot_lot_ids is None else hot_lot_ids.select(F.col("bbl").alias("_lot_key")),
        spread_by=["camis", "inspection_date", "score"],
        max_broadcast_rows=max_broadcast_rows,
    )
    return (
        flagged.groupBy("boro")
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count("bbl").alias("rows_with_bbl"),
            F.count("_matched").alias("rows_matched"),
        )
        .withColumn("match_rate", F.col("rows_matched") / F.col("num_rows"))
    )


def violation_code_texts(distinct_inspections: DataFrame) -> DataFrame:
    """Per violation code: rows, distinct cleaned texts, the most common
    text (ties to the smallest) and the share of critical rows.

    Counted in two aggregation steps, (code, text) then code, so that a code
    holding most of the rows is reduced map-side in both."""
    coded = distinct_inspections.where(F.col("violation_code").isNotNull()).select(
        "violation_code",
        F.lower(trim_spaces(F.col("violation_description"))).alias("text"),
        (F.col("critical_flag") == "Critical").cast("int").alias("_critical"),
    )
    per_text = coded.groupBy("violation_code", "text").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.coalesce(F.col("_critical"), F.lit(0))).alias("_critical_rows"),
    )
    most_common_key = F.struct((-F.col("_rows")).alias("r"), F.col("text").alias("t"))
    return per_text.groupBy("violation_code").agg(
        F.sum("_rows").cast("bigint").alias("num_rows"),
        F.count("text").alias("distinct_texts"),
        F.min_by(F.col("text"), F.when(F.col("text").isNotNull(), most_common_key)).alias(
            "top_text"
        ),
        (F.sum("_critical_rows") / F.sum("_rows")).alias("critical_share"),
    )


#: What cleaning drops and blanks: (table, rule, effect, condition).
CLEANING_RULES = [
    ("inspections", "missing_camis", "dropped", "camis is null"),
    ("inspections", "missing_dba", "dropped", "dba is null"),
    ("inspections", "missing_inspection_date", "dropped", "inspection_date is null"),
    ("inspections", "missing_score", "dropped", "score is null"),
    ("inspections", "before_2015", "dropped", "inspection_date < date'2015-01-01'"),
    ("inspections", "negative_score", "blanked", "score < 0"),
    ("inspections", "unknown_critical_flag", "blanked", "critical_flag not in ('Critical', 'Not Critical')"),
    ("lots", "bad_bbl", "dropped", "bbl is null or bbl <= 0"),
    ("lots", "bad_assesstot", "blanked", "assesstot <= 0"),
    ("lots", "bad_yearbuilt", "blanked", "yearbuilt not between 1801 and 2025"),
]


def broken_rules(rows: DataFrame, table: str) -> DataFrame:
    """Rows of a table with the names of all dropping rules that they break;
    rows that break none are left out."""
    names = [F.when(F.expr(broken), F.lit(rule)) for t, rule, effect, broken in CLEANING_RULES if t == table and effect == "dropped"]
    return rows.withColumn("rules", F.array_compact(F.array(*names))).where(F.size("rules") > 0)


def cleaning_audit(rows: DataFrame, table: str) -> DataFrame:
    """How many distinct rows of a table break each cleaning rule, counted in
    one scan."""
    own = [(rule, effect, broken) for t, rule, effect, broken in CLEANING_RULES if t == table]
    counts = rows.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(F.expr(broken)).alias(rule) for rule, _, broken in own])
    entries = [
        F.struct(F.lit(rule).alias("rule"), F.lit(effect).alias("effect"), F.col(rule).alias("num_rows"))
        for rule, effect, _ in own
    ]
    return counts.select("total", F.inline(F.array(*entries))).select(
        F.lit(table).alias("table_name"),
        "rule",
        "effect",
        "num_rows",
        F.try_divide("num_rows", "total").alias("share"),
    )
