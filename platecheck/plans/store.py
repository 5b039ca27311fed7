"""Cleaned and joined tables that many reports reuse.

The distinct landing tables and the analysis table are built once per
session (per tables folder, and for the analysis table per grain and
reference year), written under the shared working folder, and every report
then scans the stored copy.  Writing it cuts the
lineage (deduplication, cleaning, join) so that later reports neither
recompute it nor depend on executors that may since have been lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platecheck import schemas
from platecheck.operators import clean, enrich
from platecheck.operators.joins import HOT_KEY_SHARE, MAX_BROADCAST_ROWS, hot_keys
from platecheck.operators.partitioning import in_gathered_parts
from platecheck.sources.landing import (
    new_location,
    read_inspections,
    read_lots,
    table_path,
)

VIOLATION_GRAIN = "violation"
VISIT_GRAIN = "visit"
DEFAULT_AS_OF_YEAR = 2025

_stored: dict[tuple, str] = {}


def _table_version(spark: SparkSession, path: str) -> str:
    """The length and modification time of a single file; for a folder of
    part files, which may be many, a digest that the executors compute."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location)
    if status.isFile():
        return f"{status.getLen()} {status.getModificationTime()}"
    files = spark.read.format("binaryFile").load(path)
    entry = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return str(files.agg(F.count(F.lit(1)), F.sum(entry)).first())


def source_version(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> str:
    """A digest of the files that currently make up the named landing tables,
    so that a stored result keyed by it is rebuilt once a file is added or
    replaced.  No file is read."""
    return ", ".join(_table_version(spark, table_path(tables_dir, name)) for name in names)


def _key(spark: SparkSession, tables_dir: str, names: tuple[str, ...], *rest) -> tuple:
    return (
        spark.sparkContext.applicationId,
        tables_dir.rstrip("/"),
        source_version(spark, tables_dir, names),
        *rest,
    )


_LANDING_SCHEMAS = {"inspections": schemas.INSPECTIONS, "lots": schemas.LOTS}


def deduplicated(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landing table without whole-row duplicates, as a lazy plan."""
    if name == "lots":
        return clean.distinct_rows(read_lots(spark, tables_dir))
    inspections = read_inspections(spark, tables_dir)
    return clean.distinct_inspections(inspections, inspections.count())


def _distinct_key(spark: SparkSession, tables_dir: str, name: str) -> tuple:
    return _key(spark, tables_dir, (name,), "distinct", name)


def distinct_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landing table without whole-row duplicates, written on first use in
    this session; every later step scans the stored rows instead of
    repeating the deduplication shuffle."""
    key = _distinct_key(spark, tables_dir, name)
    path = _stored.get(key)
    if path is None:
        path = new_location(spark, f"distinct_{name}")
        deduplicated(spark, tables_dir, name).write.parquet(path)
        _stored[key] = path
    return spark.read.schema(_LANDING_SCHEMAS[name]).parquet(path)


def cleaned_inspections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``clean_inspections`` over distinct landing rows."""
    return clean.clean_inspections(distinct_table(spark, tables_dir, "inspections"))


def cleaned_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned row per restaurant visit.  Deduplication, cleaning and the
    choice of the row share one shuffle by restaurant, so no task sorts more
    than its restaurants' rows."""
    landed = read_inspections(spark, tables_dir)
    known = landed.where(F.col("camis").isNotNull())

    def visits(df: DataFrame) -> DataFrame:
        return clean.latest_per_visit(clean.clean_inspections(clean.distinct_rows(df)))

    return in_gathered_parts(known, "camis", landed.count(), visits)


def cleaned_lots(
    spark: SparkSession, tables_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """``clean_lots`` over distinct landing rows."""
    return clean.clean_lots(distinct_table(spark, tables_dir, "lots"), as_of_year)


def lot_row_bound(spark: SparkSession, tables_dir: str) -> int:
    """Rows of the lots landing table, an upper bound of every lot table
    derived from it; Parquet answers it from file footers."""
    return read_lots(spark, tables_dir).count()


# Session setting that overrides how many lot rows may be broadcast.
MAX_BROADCAST_ROWS_SETTING = "platecheck.join.maxBroadcastRows"


def max_broadcast_rows(spark: SparkSession) -> int:
    """The broadcast bound for lot-side joins: the session setting
    ``platecheck.join.maxBroadcastRows`` when given, else the default."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS)))


def hot_lot_ids(spark: SparkSession, tables_dir: str, row_bound: int) -> DataFrame | None:
    """Lot ids held by more than a small share of the inspection rows, for
    joins whose lot side is too large to broadcast; ``None`` when the lots
    fit a broadcast and no split is needed.  Counted on the raw table, whose
    counts bound those of every cleaned subset."""
    if row_bound <= max_broadcast_rows(spark):
        return None
    raw = read_inspections(spark, tables_dir)
    threshold = max(1, int(raw.count() * HOT_KEY_SHARE))
    return hot_keys(raw.where(F.col("bbl") > 0), "bbl", threshold)


def build_analysis(
    spark: SparkSession,
    tables_dir: str,
    grain: str = VIOLATION_GRAIN,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
) -> DataFrame:
    """The analysis table as a lazy plan.  At ``violation`` grain every
    cited violation is a row; at ``visit`` grain each visit keeps one row.

    With lots to broadcast, the distinct inspections are stored for later steps
    and joined without a shuffle.  With more lots, unless they are stored already,
    they are found in the shuffle of the join."""
    if grain not in (VIOLATION_GRAIN, VISIT_GRAIN):
        raise ValueError(f"unknown grain {grain!r}")
    lots = cleaned_lots(spark, tables_dir, as_of_year)
    bound = lot_row_bound(spark, tables_dir)
    hot = hot_lot_ids(spark, tables_dir, bound)
    distinct_key = _distinct_key(spark, tables_dir, "inspections")
    if grain == VIOLATION_GRAIN and hot is not None and distinct_key not in _stored:
        landed = read_inspections(spark, tables_dir)
        return enrich.analysis_of_landed(landed, landed.count(), lots, hot)
    rows_of = cleaned_visits if grain == VISIT_GRAIN else cleaned_inspections
    return enrich.analysis_dataset(
        rows_of(spark, tables_dir),
        lots,
        lot_row_bound=bound,
        hot_lot_ids=hot,
        max_broadcast_rows=max_broadcast_rows(spark),
    )


def write_analysis(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(schemas.ANALYSIS).parquet(path)


def analysis_table_path(
    spark: SparkSession,
    tables_dir: str,
    grain: str = VIOLATION_GRAIN,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
) -> str:
    """Where the analysis table is stored, writing it on first use in this
    session."""
    key = _key(spark, tables_dir, ("inspections", "lots"), grain, as_of_year)
    path = _stored.get(key)
    if path is None:
        path = new_location(spark, f"analysis_data_{grain}")
        write_analysis(build_analysis(spark, tables_dir, grain, as_of_year), path)
        _stored[key] = path
    return path


def analysis_table(
    spark: SparkSession,
    tables_dir: str,
    grain: str = VIOLATION_GRAIN,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
) -> DataFrame:
    """The stored analysis table, written on first use in this session."""
    path = analysis_table_path(spark, tables_dir, grain, as_of_year)
    return spark.read.schema(schemas.ANALYSIS).parquet(path)


def stored_report(
    spark: SparkSession, tables_dir: str, report: Callable[[SparkSession, str], DataFrame]
) -> DataFrame:
    """The result of ``report``, written on first use in this session, so
    that findings and charts drawn from it don't scan the analysis table."""
    key = _key(spark, tables_dir, ("inspections", "lots"), "report", report.__name__)
    path = _stored.get(key)
    if path is None:
        path = new_location(spark, report.__name__)
        report(spark, tables_dir).write.parquet(path)
        _stored[key] = path
    return spark.read.parquet(path)
