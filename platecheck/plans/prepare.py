"""The prepare job: deduplicate both landing tables, join inspections to
assessed lots and keep the newest row per restaurant name, with a preview
and the join's coverage.  Also the row counts of every stage table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platecheck.operators import enrich
from platecheck.operators.ordering import ascending
from platecheck.plans.store import (
    analysis_table,
    cleaned_inspections,
    cleaned_lots,
    deduplicated,
    distinct_table,
    hot_lot_ids,
    max_broadcast_rows,
    source_version,
)
from platecheck.sources.landing import new_location, replace_table

_prepared: dict[tuple, "Prepared"] = {}


@dataclass(frozen=True)
class Prepared:
    """Where the prepare job wrote its tables."""

    root: str

    @property
    def inspections(self) -> str:
        return f"{self.root}/inspections"

    @property
    def lots(self) -> str:
        return f"{self.root}/lots"

    @property
    def joined_names(self) -> str:
        return f"{self.root}/joined_names"


def prepare(spark: SparkSession, tables_dir: str, root: str) -> Prepared:
    """Write the distinct landing tables and the joined table under
    ``root``; later steps scan the written copies."""
    out = Prepared(root)
    inspections = replace_table(deduplicated(spark, tables_dir, "inspections"), out.inspections)
    lots = replace_table(deduplicated(spark, tables_dir, "lots"), out.lots)
    hot = hot_lot_ids(spark, tables_dir, lots.count())
    join_names(inspections, lots, out.joined_names, hot)
    return out


def join_names(
    distinct_inspections: DataFrame,
    distinct_lots: DataFrame,
    path: str,
    hot_lot_ids: DataFrame | None = None,
) -> None:
    """Write the newest assessed-lot join row per restaurant name to ``path``."""
    joined = enrich.latest_joined_per_name(
        distinct_inspections,
        distinct_lots,
        lot_row_bound=distinct_lots.count(),
        hot_lot_ids=hot_lot_ids,
        max_broadcast_rows=max_broadcast_rows(distinct_lots.sparkSession),
        inspection_rows=distinct_inspections.count(),
    )
    replace_table(joined, path)


def prepared(spark: SparkSession, tables_dir: str) -> Prepared:
    """The prepare job's output for this session, run on first use; it
    shares the session's stored distinct landing tables."""
    key = (
        spark.sparkContext.applicationId,
        tables_dir.rstrip("/"),
        source_version(spark, tables_dir, ("inspections", "lots")),
    )
    if key not in _prepared:
        out = Prepared(new_location(spark, "prepared"))
        inspections = distinct_table(spark, tables_dir, "inspections")
        lots = distinct_table(spark, tables_dir, "lots")
        hot = hot_lot_ids(spark, tables_dir, lots.count())
        join_names(inspections, lots, out.joined_names, hot)
        _prepared[key] = out
    return _prepared[key]


def preview(joined: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest names (NULL last)."""
    return joined.orderBy(*ascending(["dba"])).limit(n)


def join_coverage(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Rows with a non-NULL ``column`` and all rows, in one pass."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(column).alias("with_value"),
        F.count(F.lit(1)).alias("total_rows"),
    ).withColumn("coverage", F.try_divide(F.col("with_value"), F.col("total_rows")))


def prepare_joined_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest assessed-lot join row per restaurant name."""
    return spark.read.parquet(prepared(spark, tables_dir).joined_names)


def preview_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five rows of the joined table, smallest names first."""
    return preview(prepare_joined_names(spark, tables_dir))


def join_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage of the assessed value in the joined table and the analysis table."""
    names = join_coverage(prepare_joined_names(spark, tables_dir), "assesstot", "joined_names")
    analysis = join_coverage(analysis_table(spark, tables_dir), "property_value", "analysis_data")
    return names.unionByName(analysis)


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of both deduplicated inputs, the joined table and the
    derived tables, each counted on the executors."""
    out = prepared(spark, tables_dir)
    tables = [
        ("inspections", distinct_table(spark, tables_dir, "inspections")),
        ("lots", distinct_table(spark, tables_dir, "lots")),
        ("joined_names", spark.read.parquet(out.joined_names)),
        ("inspections_cleaned", cleaned_inspections(spark, tables_dir)),
        ("lots_cleaned", cleaned_lots(spark, tables_dir)),
        ("analysis_data", analysis_table(spark, tables_dir)),
    ]
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name, df in tables
    ]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
