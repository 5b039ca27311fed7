"""Analysis queries: cleaning, the analysis table, reports, chart tables and
findings, each as a function of ``(spark, tables_dir)``.

Reports read the stored analysis table (see ``store``), so the
deduplication, cleaning and lot join run once per session however many
reports follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platecheck.operators import audits, clean, enrich, estimates, insights, reports
from platecheck.plans.store import (
    VISIT_GRAIN,
    analysis_table,
    cleaned_inspections,
    cleaned_lots,
    distinct_table,
    hot_lot_ids,
    lot_row_bound,
    max_broadcast_rows,
    stored_report,
)
from platecheck.sources.landing import read_inspections, read_lots

# ------------------------------------------------------------ landing tables


def distinct_inspections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inspection landing rows without whole-row duplicates."""
    return distinct_table(spark, tables_dir, "inspections")


def distinct_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lot landing rows without whole-row duplicates."""
    return distinct_table(spark, tables_dir, "lots")


def clean_inspections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned inspection rows, as given (no deduplication)."""
    return clean.clean_inspections(read_inspections(spark, tables_dir))


def clean_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lot rows, as given (no deduplication)."""
    return clean.clean_lots(read_lots(spark, tables_dir))


def latest_per_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned row per restaurant visit."""
    return clean.latest_per_visit(cleaned_inspections(spark, tables_dir))


def analysis_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis table at violation grain."""
    return analysis_table(spark, tables_dir)


def analysis_data_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis table at visit grain."""
    return analysis_table(spark, tables_dir, VISIT_GRAIN)


# ------------------------------------------------------------------ reports


def cuisine_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuisines with at least twenty restaurants: mean score, critical rate, grade mix and
    spread."""
    return reports.cuisine_performance(analysis_table(spark, tables_dir))


def borough_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boroughs by restaurants, rows, mean and median score, critical rate and grade shares."""
    return reports.borough_comparison(analysis_table(spark, tables_dir))


def borough_comparison_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The borough comparison with each visit counted once."""
    return reports.borough_comparison(analysis_table(spark, tables_dir, VISIT_GRAIN))


def monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mean score, critical rate and restaurants per calendar month."""
    return reports.monthly_trends(analysis_table(spark, tables_dir))


def restaurant_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants with at least five rows: score statistics and anomaly type."""
    return reports.restaurant_stats(analysis_table(spark, tables_dir))


def top_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 500 most critical restaurants whose scores meet an anomaly rule."""
    return reports.top_anomalies(reports.restaurant_stats(analysis_table(spark, tables_dir)))


def top_anomalies_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The anomaly list with each visit counted once."""
    stats = reports.restaurant_stats(analysis_table(spark, tables_dir, VISIT_GRAIN))
    return reports.top_anomalies(stats)


def anomaly_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants and mean critical rate per anomaly type, Normal included."""
    return reports.anomaly_type_counts(reports.restaurant_stats(analysis_table(spark, tables_dir)))


def property_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inspection outcomes per assessed property value band."""
    return reports.property_value_report(analysis_table(spark, tables_dir))


def violation_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirty most frequent violation texts, labelled by their first 100 characters."""
    return reports.violation_frequency(analysis_table(spark, tables_dir))


def borough_monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes per borough and calendar month."""
    return reports.borough_monthly_trends(analysis_table(spark, tables_dir))


def zipcode_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes per postal code."""
    return reports.zipcode_report(analysis_table(spark, tables_dir))


def cuisine_borough_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes per cuisine and borough."""
    return reports.cuisine_borough_matrix(analysis_table(spark, tables_dir))


def building_age_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes per ten-year step of building age at the visit."""
    return reports.building_age_report(analysis_table(spark, tables_dir))


def precinct_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes per police precinct of the building's lot."""
    return reports.precinct_report(analysis_table(spark, tables_dir))


def chain_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names shared by several restaurant ids, with their outcomes."""
    return reports.chain_report(analysis_table(spark, tables_dir))


def inspection_type_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes per kind of visit."""
    return reports.inspection_type_report(analysis_table(spark, tables_dir))


def grade_score_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded letter grades against the grade the score implies."""
    return reports.grade_score_mismatch(analysis_table(spark, tables_dir))


def restaurant_latest_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each restaurant's most recent letter grade."""
    return reports.restaurant_latest_grade(analysis_table(spark, tables_dir))


def visit_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visit's score beside the restaurant's previous visit."""
    return reports.visit_score_history(analysis_table(spark, tables_dir))


def violations_cited_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of violation codes cited at one visit, against chance."""
    return reports.violations_cited_together(
        enrich.recent_inspections(read_inspections(spark, tables_dir))
    )


def grades_on_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants holding an A, B or C at each month's end, per borough."""
    return reports.grades_on_display(analysis_table(spark, tables_dir))


# ------------------------------------------------------------------- audits


def lot_bbl_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lot ids with more than one distinct lot record."""
    return audits.lot_bbl_conflicts(distinct_lots(spark, tables_dir))


def unmatched_lot_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per borough, inspection rows without a lot id or a matching lot."""
    recent = enrich.recent_inspections(cleaned_inspections(spark, tables_dir))
    bound = lot_row_bound(spark, tables_dir)
    return audits.unmatched_lot_coverage(
        recent,
        cleaned_lots(spark, tables_dir),
        bound,
        hot_lot_ids(spark, tables_dir, bound),
        max_broadcast_rows(spark),
    )


def violation_code_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation codes audited against the texts they carry."""
    return audits.violation_code_texts(distinct_inspections(spark, tables_dir))


# -------------------------------------------------------- charts, findings


def violation_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation text with its label and counts."""
    return reports.violation_label(reports.violation_counts(analysis_table(spark, tables_dir)))


def yearly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trends rolled up to years with unweighted monthly means."""
    return insights.yearly_trends(monthly_trends(spark, tables_dir))


def borough_grade_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each borough's A, B and C shares as rows."""
    return insights.borough_grade_mix(stored_report(spark, tables_dir, borough_comparison))


def worst_cuisines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen cuisines with the highest (worst) mean score."""
    return insights.worst_cuisines(stored_report(spark, tables_dir, cuisine_performance))


def top_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent violation texts, numbered."""
    return insights.top_violations(stored_report(spark, tables_dir, violation_texts))


def borough_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boroughs ranked by mean score, critical rate and restaurant count."""
    return insights.borough_rankings(stored_report(spark, tables_dir, borough_comparison))


def scaled_mean_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-max scaled mean scores per chart dimension."""
    return insights.scaled_mean_scores(
        worst_cuisines(spark, tables_dir),
        stored_report(spark, tables_dir, borough_comparison),
        stored_report(spark, tables_dir, property_value_report),
    )


def above_median_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value bands whose critical rate is above the bands' median."""
    return insights.above_median_bands(stored_report(spark, tables_dir, property_value_report))


def property_score_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score of the cheapest value band minus that of the most valuable."""
    return insights.property_score_gap(stored_report(spark, tables_dir, property_value_report))


def borough_disparity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boroughs with the highest and lowest critical rate and the gap in points."""
    return insights.borough_disparity(stored_report(spark, tables_dir, borough_comparison))


def cuisine_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuisines with the highest and lowest mean score and the gap."""
    return insights.cuisine_spread(stored_report(spark, tables_dir, cuisine_performance))


def trend_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether mean scores improved from the first to the last year, and by how much."""
    return insights.trend_direction(stored_report(spark, tables_dir, yearly_trends))


def volatile_restaurant_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-volatility restaurants within the capped anomaly list."""
    return insights.volatile_restaurant_count(stored_report(spark, tables_dir, top_anomalies))


def most_common_violation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single most frequent violation text."""
    return insights.most_common_violation(stored_report(spark, tables_dir, violation_texts))


def key_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six headline findings as one table of numbers."""
    return insights.key_findings(
        property_score_gap(spark, tables_dir),
        borough_disparity(spark, tables_dir),
        cuisine_spread(spark, tables_dir),
        trend_direction(spark, tables_dir),
        volatile_restaurant_count(spark, tables_dir),
        most_common_violation(spark, tables_dir),
    )


def cuisine_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart table of the fifteen worst cuisines."""
    return insights.cuisine_chart_data(stored_report(spark, tables_dir, cuisine_performance))


def borough_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart table of the boroughs."""
    return insights.borough_chart_data(stored_report(spark, tables_dir, borough_comparison))


def temporal_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart table of the yearly trend with its direction."""
    return insights.temporal_chart_data(stored_report(spark, tables_dir, yearly_trends))


def property_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart table of the value bands."""
    return insights.property_chart_data(stored_report(spark, tables_dir, property_value_report))


def violation_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart table of the ten most frequent violation texts."""
    return insights.violation_chart_data(stored_report(spark, tables_dir, violation_texts))


# ------------------------------------------------------ estimates, statistics


def approx_distinct_restaurants_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct restaurants per borough."""
    return estimates.approx_distinct_restaurants(analysis_table(spark, tables_dir))


def approx_median_score_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An approximate median score per borough."""
    return estimates.approx_median_score(analysis_table(spark, tables_dir))


def approx_top_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirty most frequent violation texts with their frequencies, in one scan."""
    return estimates.top_violation_texts(analysis_table(spark, tables_dir))


def score_value_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of score with log10 of assessed value, per borough and overall."""
    return estimates.score_value_correlation(analysis_table(spark, tables_dir))


def score_value_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of visit score on log10 of assessed value, per borough."""
    return estimates.score_value_regression(analysis_table(spark, tables_dir, VISIT_GRAIN))


def repeat_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations cited again at a restaurant's next visit."""
    return reports.repeat_violations(analysis_table(spark, tables_dir))


def grade_change_after_reinspection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade changes from one graded visit to the next, per borough and year."""
    return reports.grade_change_after_reinspection(analysis_table(spark, tables_dir, VISIT_GRAIN))


def reinspection_interval_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from a visit scored 28 or more to the restaurant's next visit."""
    return reports.reinspection_interval_report(analysis_table(spark, tables_dir, VISIT_GRAIN))
