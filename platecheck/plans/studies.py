"""Studies that go beyond the reports, each as a function of
``(spark, tables_dir)``: risks, rules, comparisons and breaks in trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platecheck.operators import audits, clean, comparisons, enrich, history, reports, rules, summaries
from platecheck.plans.store import VISIT_GRAIN, analysis_table, cleaned_inspections, distinct_table
from platecheck.sources.landing import new_location, read_inspections, replace_table


def next_visit_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each visit from 2024 on was to go badly, judged before it."""
    visits = history.visits_with_history(analysis_table(spark, tables_dir))
    return history.next_visit_risk(replace_table(visits, new_location(spark, "visit_history")))


def time_to_next_poor_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long restaurants go after a poor visit before the next, per borough."""
    visits = clean.latest_per_visit(enrich.recent_inspections(cleaned_inspections(spark, tables_dir)))
    return history.time_to_next_poor_visit(visits)


def violation_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which violation code to expect once two or three others are cited."""
    visits = reports.codes_per_visit(enrich.recent_inspections(read_inspections(spark, tables_dir)))
    return rules.violation_rules(replace_table(visits.select("codes"), new_location(spark, "visit_codes")))


def adjusted_value_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score gaps between value bands among otherwise similar buildings."""
    return comparisons.adjusted_value_gap(analysis_table(spark, tables_dir, VISIT_GRAIN))


def trend_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each cuisine's monthly mean score shifted lastingly."""
    return comparisons.trend_breaks(analysis_table(spark, tables_dir))


def rolling_year_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants and median score per borough over the year up to each
    month's end, answered from stored daily summaries."""
    daily = summaries.daily_summaries(analysis_table(spark, tables_dir))
    return summaries.rolling_overview(replace_table(daily, new_location(spark, "daily_summaries")))




def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What cleaning drops or blanks, by rule.  The dropped rows are written
    to a quarantine table for each landing table, with the rules they break."""
    audit = None
    for name in ("inspections", "lots"):
        rows = distinct_table(spark, tables_dir, name)
        replace_table(audits.broken_rules(rows, name), new_location(spark, f"dropped_{name}"))
        counted = audits.cleaning_audit(rows, name)
        audit = counted if audit is None else audit.union(counted)
    return audit
