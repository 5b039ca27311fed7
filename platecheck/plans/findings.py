"""Findings and chart tables of a finished run, from its exported files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platecheck.operators import insights
from platecheck.plans.complete import load_reports, run_analysis
from platecheck.sources.landing import new_location, replace_table

# Table -> the column that names its rows.
KEYS = {
    "key_findings": "finding",
    "cuisine_chart_data": "position",
    "borough_chart_data": "borough",
    "temporal_chart_data": "inspection_year",
    "property_chart_data": "property_value_range",
    "violation_chart_data": "position",
}


def insight_tables(reports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The key findings and the five chart tables from loaded reports."""
    cuisines, boroughs = reports["cuisine_analysis"], reports["borough_analysis"]
    values, yearly = reports["property_value_analysis"], insights.yearly_trends(reports["temporal_trends"])
    # The export is one small file in the order of the report; its row
    # numbers stand for the full texts, by which ties go.
    row = F.lpad(F.monotonically_increasing_id().cast("string"), 20, "0")
    violations = reports["violation_frequency"].withColumn("violation_text", row)
    return {
        "key_findings": insights.key_findings(
            insights.property_score_gap(values),
            insights.borough_disparity(boroughs),
            insights.cuisine_spread(cuisines),
            insights.trend_direction(yearly),
            insights.volatile_restaurant_count(reports["anomalies_detected"]),
            insights.most_common_violation(violations),
        ),
        "cuisine_chart_data": insights.cuisine_chart_data(cuisines),
        "borough_chart_data": insights.borough_chart_data(boroughs),
        "temporal_chart_data": insights.temporal_chart_data(yearly),
        "property_chart_data": insights.property_chart_data(values),
        "violation_chart_data": insights.violation_chart_data(violations),
    }


def as_measures(table: DataFrame, name: str, key: str) -> DataFrame:
    """A table as one row per row and column: text goes to ``label``, numbers
    and booleans to ``value``; empty text counts as NULL."""

    def measure(field: T.StructField):
        text = isinstance(field.dataType, T.StringType)
        column = F.col(field.name)
        return F.struct(
            F.lit(field.name).alias("measure"),
            (F.nullif(column, F.lit("")) if text else F.lit(None).cast("string")).alias("label"),
            (F.lit(None) if text else column).cast("double").alias("value"),
        )

    measures = F.array(*[measure(f) for f in table.schema.fields if f.name != key])
    return table.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("item"), F.inline(measures))


def write_insights(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Derive the findings and chart tables from the exports of the run under
    ``root`` and write each under ``out``."""
    tables = insight_tables(load_reports(spark, root))
    return {name: replace_table(table, f"{out}/{name}") for name, table in tables.items()}


def insights_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish a run, then derive everything shown from its exported files."""
    run = run_analysis(spark, tables_dir, new_location(spark, "complete_analysis"))
    written = write_insights(spark, run.root, f"{run.root}/insights")
    parts = [as_measures(table, name, KEYS[name]) for name, table in written.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
