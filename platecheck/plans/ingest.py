"""Batch ingest jobs over stored messages and stored feed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platecheck.operators import feed, messages
from platecheck.operators.partitioning import spread_for_parsing
from platecheck.sources.landing import new_location, read_table, replace_table
from platecheck.sources.topics import publish_files

MAX_FEED_ROWS = 500_000


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of both topics that fails validation, with its reason,
    written to a quarantine table so bad input is kept rather than lost."""
    both = read_table(spark, tables_dir, "inspection_messages").unionByName(
        read_table(spark, tables_dir, "lot_messages")
    )
    quarantined = messages.quarantine(spread_for_parsing(both))
    return replace_table(quarantined, new_location(spark, "quarantine"))


def decode_inspection_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted inspection messages as typed landing rows with their position."""
    stored = read_table(spark, tables_dir, "inspection_messages")
    return messages.decode_inspections(spread_for_parsing(stored))


def decode_lot_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lot messages as typed landing rows with their position."""
    return messages.decode_lots(spread_for_parsing(read_table(spark, tables_dir, "lot_messages")))


def _feed_pages(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """The stored pages spread for parsing, and their row count (answered
    from Parquet footers) as a bound on every per-page table."""
    stored = read_table(spark, tables_dir, "feed_pages")
    return spread_for_parsing(stored), stored.count()


def paged_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element of the stored feed pages with its feed position."""
    pages, bound = _feed_pages(spark, tables_dir)
    elements = feed.feed_elements(pages, MAX_FEED_ROWS, bound)
    return elements.select("dataset", "run_id", "position", "element")


def feed_crawl_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl of the stored feed: pages, records, objects, retries and how it ended."""
    pages, bound = _feed_pages(spark, tables_dir)
    return feed.crawl_summary(pages, MAX_FEED_ROWS, bound)


def _feed_to_topic(
    spark: SparkSession, tables_dir: str, dataset: str, key_field: str | None
) -> DataFrame:
    pages, bound = _feed_pages(spark, tables_dir)
    pages = pages.where(F.col("dataset") == dataset)
    records = feed.topic_records(feed.feed_elements(pages, MAX_FEED_ROWS, bound), key_field)
    topic = new_location(spark, f"{dataset}_topic")
    publish_files(records, topic)
    return spark.read.parquet(topic)


def feed_inspections_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl the stored inspections feed and publish each record object as
    one message keyed by restaurant id."""
    return _feed_to_topic(spark, tables_dir, "inspections", "camis")


def feed_lots_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl the stored lots feed and publish each record object unkeyed."""
    return _feed_to_topic(spark, tables_dir, "lots", None)
