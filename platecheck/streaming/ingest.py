"""Continuous ingestion of a message topic into a typed landing table.

Each micro-batch is validated once; accepted messages are decoded and land
in the table, rejected ones land in a quarantine table with their reason,
and the batch's accepted and rejected counts per topic are recorded, so the
size of every micro-batch and the running totals can be read at any time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from platecheck.operators.messages import with_rejection_reason
from platecheck.operators.partitioning import spread_for_parsing
from platecheck.schemas import MESSAGE_POSITION, MESSAGES
from platecheck.streaming.sinks import compact_batches, read_batches, write_batches

BATCH_COUNTS = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("accepted", T.LongType(), True),
        T.StructField("rejected", T.LongType(), True),
    ]
)
QUARANTINE = T.StructType(
    [
        *[MESSAGES[name] for name in MESSAGE_POSITION],
        T.StructField("reason", T.StringType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)


@dataclass(frozen=True)
class IngestLocation:
    """Folders of one ingestion: landing table, quarantine, per-batch
    counts and the query checkpoint.  Reusing a location resumes from its
    checkpoint; starting afresh (a reset) means using a new location."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def batches(self) -> str:
        return f"{self.root}/batches"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def start_ingest(
    messages: DataFrame,
    decoder: Callable[[DataFrame], DataFrame] | None,
    location: IngestLocation,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start validating, decoding and landing a stream of messages.

    ``decoder`` maps accepted messages to landing rows; without one only
    the quarantine and the counts are kept.  With
    ``available_now`` the query drains what is available, the last partial
    batch included, and stops; otherwise it runs every ``processing_time``.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        classified = with_rejection_reason(spread_for_parsing(batch)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            rejected = classified.where(F.col("reason").isNotNull())
            counts = classified.groupBy("topic").agg(
                F.count_if(F.col("reason").isNull()).alias("accepted"),
                F.count_if(F.col("reason").isNotNull()).alias("rejected"),
            )
            outputs = [
                (rejected.select(*MESSAGE_POSITION, "reason", "value"), location.quarantine, None),
                (counts, location.batches, None),
            ]
            if decoder is not None:
                accepted = classified.where(F.col("reason").isNull()).drop("reason")
                outputs.insert(0, (decoder(accepted), location.table, None))
            write_batches(location.root, batch_id, outputs)
        finally:
            classified.unpersist()

    writer = messages.writeStream.foreachBatch(land).option(
        "checkpointLocation", location.checkpoint
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_completion(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain and stop; re-raise its
    failure if it had one."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def landed_rows(spark: SparkSession, location: IngestLocation, schema: T.StructType) -> DataFrame:
    """Rows landed so far (the ``batch_id`` column dropped)."""
    return read_batches(spark, location.table, schema, location.root).drop("batch_id")


def compact_landing(spark: SparkSession, location: IngestLocation, schema: T.StructType) -> None:
    """Merge the small files of a landing table between two runs of its
    stream, which goes on from its checkpoint afterwards."""
    compact_batches(spark, location.table, schema, location.root)


def quarantined(spark: SparkSession, location: IngestLocation) -> DataFrame:
    """Rejected messages landed so far, with their reasons."""
    return read_batches(spark, location.quarantine, QUARANTINE, location.root).drop("batch_id")


def batch_sizes(spark: SparkSession, location: IngestLocation) -> DataFrame:
    """Accepted and rejected messages per micro-batch and topic."""
    return read_batches(spark, location.batches, BATCH_COUNTS, location.root)


def running_counts(spark: SparkSession, location: IngestLocation) -> DataFrame:
    """Accepted, rejected and total messages per topic so far."""
    return (
        batch_sizes(spark, location)
        .groupBy("topic")
        .agg(
            F.sum("accepted").cast("bigint").alias("accepted"),
            F.sum("rejected").cast("bigint").alias("rejected"),
        )
        .withColumn("total", F.col("accepted") + F.col("rejected"))
    )
