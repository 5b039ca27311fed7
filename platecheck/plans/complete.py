"""The complete analysis job: clean and join the landing tables once, write
the analysis table, derive the six reports from the written table, store
them and export all seven as CSV.  Any failing step raises, so no stale
table is ever reported."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platecheck import schemas
from platecheck.functions.columns import value_band_position
from platecheck.operators import reports
from platecheck.operators.ordering import ascending
from platecheck.plans.store import (
    DEFAULT_AS_OF_YEAR,
    VIOLATION_GRAIN,
    analysis_table_path,
    build_analysis,
    write_analysis,
)
from platecheck.sources.csv_io import compare_rows, export_csv, read_csv
from platecheck.sources.landing import new_location, replace_table


def _anomalies(df: DataFrame) -> DataFrame:
    return reports.top_anomalies(reports.restaurant_stats(df))


# Report name -> (report over the analysis table, declared schema).
REPORTS: dict[str, tuple[Callable[[DataFrame], DataFrame], T.StructType]] = {
    "cuisine_analysis": (reports.cuisine_performance, schemas.CUISINE_REPORT),
    "borough_analysis": (reports.borough_comparison, schemas.BOROUGH_REPORT),
    "temporal_trends": (reports.monthly_trends, schemas.MONTHLY_REPORT),
    "anomalies_detected": (_anomalies, schemas.ANOMALY_REPORT),
    "property_value_analysis": (reports.property_value_report, schemas.PROPERTY_REPORT),
    "violation_frequency": (reports.violation_frequency, schemas.VIOLATION_REPORT),
}

def export_order(name: str) -> list[Column]:
    """Row order of an exported report file.  Violations keep the order of
    their report, whose ties go by the full text that the export lacks."""
    orders = {
        "cuisine_analysis": [F.col("avg_score").desc_nulls_last(), F.col("cuisine")],
        "borough_analysis": [F.col("critical_violation_rate").desc_nulls_last(), F.col("borough")],
        "temporal_trends": [F.col("inspection_year"), F.col("inspection_month")],
        "anomalies_detected": [
            F.col("critical_rate").desc_nulls_last(),
            F.col("avg_score").desc_nulls_last(),
            *ascending(reports.RESTAURANT_KEYS),
        ],
        "property_value_analysis": [value_band_position(F.col("property_value_range"))],
        "violation_frequency": [],
    }
    return orders[name]
ANALYSIS_EXPORT = "analysis_data"


@dataclass(frozen=True)
class AnalysisRun:
    """Where one run keeps its analysis table, reports and CSV exports."""

    root: str
    stored_analysis: str | None = None

    @property
    def analysis(self) -> str:
        return self.stored_analysis or f"{self.root}/{ANALYSIS_EXPORT}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def csv(self, name: str) -> str:
        return f"{self.root}/csv/{name}"


def run_analysis(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    grain: str = VIOLATION_GRAIN,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
    stored_analysis: str | None = None,
) -> AnalysisRun:
    """Write the analysis table (unless ``stored_analysis`` names one that
    is already written), the six reports derived from the written table,
    and the CSV exports."""
    run = AnalysisRun(root, stored_analysis)
    if stored_analysis is None:
        analysis = write_analysis(build_analysis(spark, tables_dir, grain, as_of_year), run.analysis)
    else:
        analysis = spark.read.schema(schemas.ANALYSIS).parquet(stored_analysis)

    def store_and_export(name: str) -> None:
        report, schema = REPORTS[name]
        stored = replace_table(report(analysis).select(*schema.fieldNames()), run.report(name))
        export_csv(stored, run.csv(name), single_file=True, order=export_order(name))

    # The reports are independent small jobs over the stored table; running
    # them from separate threads lets Spark schedule their tasks side by side.
    with ThreadPoolExecutor(max_workers=len(REPORTS) + 1) as pool:
        jobs = [pool.submit(store_and_export, name) for name in REPORTS]
        jobs.append(pool.submit(export_csv, analysis, run.csv(ANALYSIS_EXPORT)))
        for job in jobs:
            job.result()
    return run


def load_reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven CSV exports of a run read back with their declared schemas
    (the analysis table under ``analysis_data``).  A missing export raises
    here and a malformed record when read, so nothing downstream works from
    a partial run."""
    run = AnalysisRun(root)
    loaded = {ANALYSIS_EXPORT: read_csv(spark, run.csv(ANALYSIS_EXPORT), schemas.ANALYSIS)}
    for name, (_, schema) in REPORTS.items():
        loaded[name] = read_csv(spark, run.csv(name), schema)
    for name in loaded:
        loaded[name].inputFiles()
    return loaded


def report_row_counts(spark: SparkSession, run: AnalysisRun) -> DataFrame:
    """Row counts of a run's six stored reports."""
    counts = [
        spark.read.parquet(run.report(name)).agg(
            F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count")
        )
        for name in REPORTS
    ]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def run_complete_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole analysis and return each report's row count."""
    run = run_analysis(spark, tables_dir, new_location(spark, "complete_analysis"))
    return report_row_counts(spark, run)


def export_reports_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the analysis table and the six reports, read each back with
    its declared schema and check that the rows survived."""
    run = run_analysis(
        spark,
        tables_dir,
        new_location(spark, "exports"),
        stored_analysis=analysis_table_path(spark, tables_dir),
    )
    exports = [(ANALYSIS_EXPORT, run.analysis, schemas.ANALYSIS)] + [
        (name, run.report(name), schema) for name, (_, schema) in REPORTS.items()
    ]
    checks = [
        compare_rows(
            spark.read.schema(schema).parquet(stored_path), read_csv(spark, run.csv(name), schema)
        ).select(F.lit(name).alias("export"), "*")
        for name, stored_path, schema in exports
    ]
    result = checks[0]
    for check in checks[1:]:
        result = result.unionByName(check)
    return result
