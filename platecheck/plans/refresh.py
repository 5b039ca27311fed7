"""The whole job from crawled feed pages to reports and findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platecheck import schemas
from platecheck.plans.complete import AnalysisRun, run_analysis
from platecheck.plans.findings import write_insights
from platecheck.plans.prepare import prepare
from platecheck.sources.landing import new_location, replace_table, table_path
from platecheck.streaming.feeds import FeedLocation, ingest_pages, stored_pages


def refresh(spark: SparkSession, pages_dir: str, root: str) -> AnalysisRun:
    """Ingest the feed pages stored in ``pages_dir``, then prepare, analyse
    and export what landed.  Everything is written under ``root``."""
    pages, bound = stored_pages(spark, pages_dir)
    landed = ingest_pages(pages, FeedLocation(f"{root}/feeds"), bound)
    tables = f"{root}/tables"
    for name, table in landed.items():
        replace_table(table, table_path(tables, name))
    prepare(spark, tables, f"{root}/prepared")
    run = run_analysis(spark, tables, f"{root}/analysis")
    write_insights(spark, run.root, f"{root}/insights")
    return run


def refresh_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis table of a refresh in a new folder."""
    run = refresh(spark, tables_dir, new_location(spark, "refresh"))
    return spark.read.schema(schemas.ANALYSIS).parquet(run.analysis)
