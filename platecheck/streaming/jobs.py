"""Streaming jobs over the message tables of a tables folder, each as a
function of ``(spark, tables_dir)``.

The message tables are consumed with a file stream source, the stand-in for
the Kafka topics they were recorded from; each call starts a new ingestion
in a fresh folder under the shared working folder, drains what is
available and returns what landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platecheck import schemas
from platecheck.operators.messages import decode_inspections, decode_lots
from platecheck.plans.store import max_broadcast_rows
from platecheck.sources.landing import new_location, read_lots, table_path
from platecheck.sources.topics import MAX_BATCH_BYTES, file_topic_stream
from platecheck.streaming import alerts, reports
from platecheck.streaming.ingest import (
    IngestLocation,
    landed_rows,
    run_to_completion,
    running_counts,
    start_ingest,
)

INSPECTION_MESSAGES = "inspection_messages"
LOT_MESSAGES = "lot_messages"


def _message_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    # A file source lists the folder it is given; through a pattern it takes
    # a table that is a single file as well as a folder of part files.
    return file_topic_stream(
        spark,
        table_path(tables_dir, name)[:-1] + "[t]",
        file_pattern=None,
        max_bytes_per_trigger=MAX_BATCH_BYTES,
        spread_to=spark.sparkContext.defaultParallelism,
    )


def inspection_message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored inspection messages as a file stream, spread over all cores."""
    return _message_stream(spark, tables_dir, INSPECTION_MESSAGES)


def lot_message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored lot messages as a file stream, spread over all cores."""
    return _message_stream(spark, tables_dir, LOT_MESSAGES)


def landing_inspections(messages: DataFrame) -> DataFrame:
    """Accepted inspection messages as typed landing rows."""
    return decode_inspections(messages, keep=[])


def landing_lots(messages: DataFrame) -> DataFrame:
    """Accepted lot messages as typed landing rows."""
    return decode_lots(messages, keep=[])


def stream_inspections_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the inspections topic into the typed landing table."""
    location = IngestLocation(new_location(spark, "inspections_landing"))
    stream = inspection_message_stream(spark, tables_dir)
    run_to_completion(start_ingest(stream, landing_inspections, location))
    return landed_rows(spark, location, schemas.INSPECTIONS)


def stream_lots_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the lots topic into the typed landing table."""
    location = IngestLocation(new_location(spark, "lots_landing"))
    stream = lot_message_stream(spark, tables_dir)
    run_to_completion(start_ingest(stream, landing_lots, location))
    return landed_rows(spark, location, schemas.LOTS)


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, rejected and total messages per topic while both topics are
    consumed as one stream; sizes of each micro-batch are kept as well."""
    location = IngestLocation(new_location(spark, "ingest_counts"))
    both = inspection_message_stream(spark, tables_dir).unionByName(
        lot_message_stream(spark, tables_dir)
    )
    run_to_completion(start_ingest(both, None, location))
    return running_counts(spark, location)


def streaming_borough_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running decoded-row counts per borough while the inspections topic is consumed."""
    location = reports.ReportLocation(new_location(spark, "borough_counts"))
    stream = inspection_message_stream(spark, tables_dir)
    run_to_completion(reports.start_borough_counts(stream, location))
    return reports.borough_counts(spark, location)


def streaming_dedup_inspections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct decoded inspection record once, with its earliest message."""
    landing = reports.ReportLocation(new_location(spark, "dedup_inspections"))
    positions = reports.ReportLocation(new_location(spark, "first_positions"))
    stream = inspection_message_stream(spark, tables_dir)
    queries = [
        reports.start_deduplicated_landing(stream, landing),
        reports.start_first_positions(stream, positions),
    ]
    for query in queries:
        run_to_completion(query)
    return reports.deduplicated(spark, landing, positions)


def streaming_monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly trend report kept current while inspection messages arrive."""
    location = reports.ReportLocation(new_location(spark, "monthly_trends"))
    stream = inspection_message_stream(spark, tables_dir)
    lots = read_lots(spark, tables_dir)
    run_to_completion(
        reports.start_monthly_trends(stream, lots, location, max_broadcast_rows=max_broadcast_rows(spark))
    )
    return reports.monthly_trends(spark, location)


def lot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tax lot's current record and its earlier ones, from the lots topic."""
    location = reports.ReportLocation(new_location(spark, "lot_history"))
    run_to_completion(reports.start_lot_history(lot_message_stream(spark, tables_dir), location))
    return reports.lot_history(spark, location)


def grade_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants whose letter grade got worse, from the inspections topic."""
    location = reports.ReportLocation(new_location(spark, "grade_alerts"))
    run_to_completion(alerts.start_grade_alerts(inspection_message_stream(spark, tables_dir), location))
    return alerts.grade_alerts(spark, location)
