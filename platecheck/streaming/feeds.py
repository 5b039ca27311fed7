"""From the paged feeds over message topics to typed landing tables.

Each feed has its own topic and landing table under one location.  Publishing
adds messages behind those already in the topic; landing takes up where the
checkpoint of the landing table ends, so both can be repeated as new crawls
arrive and after a restart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from platecheck import schemas
from platecheck.functions.columns import record_id
from platecheck.operators import feed
from platecheck.operators.messages import decode_inspections, decode_lots
from platecheck.operators.partitioning import spread_for_parsing
from platecheck.sources.feed_reader import read_paged_feed
from platecheck.sources.landing import new_location, read_table, replace_table
from platecheck.sources.topics import MAX_BATCH_BYTES, as_messages, file_topic_stream, publish_files
from platecheck.streaming.ingest import (
    IngestLocation,
    landed_rows,
    run_to_completion,
    running_counts,
    start_ingest,
)
from platecheck.streaming.jobs import landing_inspections, landing_lots
from platecheck.streaming.sinks import require_missing

# Feed -> (field that keys its messages, decoder, landing table schema).
FEEDS = {
    "inspections": ("camis", landing_inspections, schemas.INSPECTIONS),
    "lots": (None, landing_lots, schemas.LOTS),
}


@dataclass(frozen=True)
class FeedLocation:
    """Topics and landing tables of both feeds."""

    root: str

    def topic(self, dataset: str) -> str:
        return f"{self.root}/topics/{dataset}"

    def landing(self, dataset: str) -> IngestLocation:
        return IngestLocation(f"{self.root}/landing/{dataset}")


def topic_messages(spark: SparkSession, location: FeedLocation, dataset: str) -> DataFrame:
    """All messages of a feed's topic; none before the first publication."""
    try:
        return spark.read.schema(schemas.MESSAGES).parquet(location.topic(dataset))
    except AnalysisException as error:
        require_missing(error)
        return spark.createDataFrame([], schemas.MESSAGES)


def publish_elements(elements: DataFrame, location: FeedLocation, dataset: str) -> None:
    """Publish the objects among feed elements behind the topic's last message."""
    spark = elements.sparkSession
    last = topic_messages(spark, location, dataset).agg(F.max("offset")).first()[0]
    records = feed.topic_records(elements, FEEDS[dataset][0])
    messages = as_messages(records, dataset, 0 if last is None else last + 1)
    publish_files(messages, location.topic(dataset))


def publish_crawl(spark: SparkSession, url: str, location: FeedLocation, dataset: str, **options) -> None:
    """Crawl a live feed to its end and publish its records.  ``options`` are
    those of ``read_paged_feed``."""
    elements = read_paged_feed(spark, url, **options).withColumns(
        {"run_id": F.lit(None).cast("bigint"), "is_object": F.startswith("element", F.lit("{"))}
    )
    publish_elements(elements, location, dataset)


def land_topic(spark: SparkSession, location: FeedLocation, dataset: str) -> DataFrame:
    """Land the topic's new messages and return the whole landing table."""
    _, decoder, schema = FEEDS[dataset]
    stream = file_topic_stream(spark, location.topic(dataset), max_bytes_per_trigger=MAX_BATCH_BYTES)
    run_to_completion(start_ingest(stream, decoder, location.landing(dataset)))
    return landed_rows(spark, location.landing(dataset), schema)


def ingest_pages(pages: DataFrame, location: FeedLocation, page_row_bound: int | None = None) -> dict[str, DataFrame]:
    """Publish every crawl in stored ``pages`` and land both topics.  Returns
    the landing tables."""
    landed = {}
    for dataset in FEEDS:
        own = pages.where(F.col("dataset") == dataset)
        publish_elements(feed.feed_elements(own, None, page_row_bound), location, dataset)
        landed[dataset] = land_topic(pages.sparkSession, location, dataset)
    return landed


def stored_pages(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """The stored feed pages and their number."""
    stored = read_table(spark, tables_dir, "feed_pages")
    return spread_for_parsing(stored), stored.count()


def ingest_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest both feeds and reconcile what was read, published and landed."""
    pages, bound = stored_pages(spark, tables_dir)
    location = FeedLocation(new_location(spark, "feeds"))
    landed = ingest_pages(pages, location, bound)
    elements = {r.dataset: r.elements for r in feed.element_counts(pages, bound).collect()}
    rows = []
    for dataset, table in landed.items():
        read = elements.get(dataset) or 0
        published = topic_messages(spark, location, dataset).count()
        counts = running_counts(spark, location.landing(dataset)).first()
        copies = table.groupBy(record_id(table.columns)).agg(F.count(F.lit(1)).alias("n"))
        total, distinct = copies.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
        rejected = counts.rejected if counts else 0
        rows.append((dataset, read, read - published, published, rejected, total, distinct))
    return spark.createDataFrame(
        rows,
        "dataset string, elements bigint, skipped bigint, published bigint, rejected bigint, "
        "landed bigint, distinct_landed bigint",
    )


def crawl_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each crawl added, removed and kept of the crawl before.  The added
    and removed records are written to a change table for each feed."""
    pages, bound = stored_pages(spark, tables_dir)
    crawls = replace_table(feed.crawl_order(pages), new_location(spark, "crawls"))
    report = None
    for dataset, decode in (("inspections", decode_inspections), ("lots", decode_lots)):
        own = crawls.where(F.col("dataset") == dataset)
        last = own.count()
        elements = feed.feed_elements(pages.where(F.col("dataset") == dataset), None, bound)
        objects = elements.where("is_object").select("run_id", F.encode("element", "UTF-8").alias("value"))
        records = decode(objects, keep=["run_id"]).join(F.broadcast(own.select("run_id", "crawl")), "run_id")
        records = replace_table(records.drop("run_id").distinct(), new_location(spark, f"{dataset}_records"))
        changes = replace_table(feed.record_changes(records, last), new_location(spark, f"{dataset}_changes"))
        counts = changes.groupBy("crawl").agg(*[F.count_if(F.col("change") == c).alias(c) for c in ("added", "removed")])
        sizes = records.groupBy("crawl").agg(F.count(F.lit(1)).alias("records"))
        counted = own.join(sizes, "crawl", "left").join(counts, "crawl", "left").na.fill(0, ["records", "added", "removed"])
        counted = counted.select(
            "dataset", "run_id", "previous_run_id", "records", "added", "removed",
            (F.col("records") - F.col("added")).alias("kept"),
        )
        report = counted if report is None else report.union(counted)
    return report
