"""Streaming over several micro-batches: the messages are split over four
files (redelivered copies land in other files than their originals) and
read one file per trigger."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from platecheck.operators import clean, enrich, reports
from platecheck.operators.messages import decode_inspections
from platecheck.operators.ordering import first_per_group
from platecheck.schemas import INSPECTION_FIELDS, INSPECTIONS, MESSAGES
from platecheck.sources.landing import read_lots, read_table
from platecheck.sources.topics import file_topic_stream
from platecheck.streaming import reports as streaming_reports
from platecheck.streaming.ingest import (
    IngestLocation,
    batch_sizes,
    landed_rows,
    run_to_completion,
    running_counts,
    start_ingest,
)
from platecheck.streaming.jobs import landing_inspections
from platecheck.streaming.sinks import read_batches
from tests.compare import assert_same_rows

FOLDER = "odd"
FILES = 4


@pytest.fixture(scope="module")
def topic(spark, data_dir):
    messages = read_table(spark, f"{data_dir}/{FOLDER}", "inspection_messages")
    folder = tempfile.mkdtemp(prefix="platecheck-topic-")
    for part in range(FILES):
        chunk = messages.where(F.pmod(F.col("offset"), F.lit(FILES)) == part).coalesce(1)
        chunk.write.mode("append").parquet(folder)
    return folder, messages


def _stream(spark, folder):
    return file_topic_stream(spark, folder, "*.parquet", max_files_per_trigger=1)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_landing_over_batches(spark, topic):
    folder, messages = topic
    location = IngestLocation(tempfile.mkdtemp(prefix="platecheck-landing-"))
    run_to_completion(start_ingest(_stream(spark, folder), landing_inspections, location))
    assert batch_sizes(spark, location).select("batch_id").distinct().count() == FILES
    expected = decode_inspections(messages, keep=[])
    assert_same_rows(_rows(landed_rows(spark, location, expected.schema)), _rows(expected))
    counts = running_counts(spark, location).collect()[0]
    assert counts.total == messages.count()


def test_dedup_over_batches_keeps_earliest(spark, topic):
    folder, messages = topic
    landing, positions = (
        streaming_reports.ReportLocation(tempfile.mkdtemp(prefix="platecheck-dedup-")) for _ in range(2)
    )
    run_to_completion(streaming_reports.start_deduplicated_landing(_stream(spark, folder), landing))
    run_to_completion(streaming_reports.start_first_positions(_stream(spark, folder), positions))
    decoded = decode_inspections(messages, keep=["timestamp", "partition", "offset"])
    expected = first_per_group(
        decoded, INSPECTION_FIELDS, [F.col("timestamp"), F.col("partition"), F.col("offset")]
    ).select(*INSPECTION_FIELDS, "partition", "offset")
    assert_same_rows(_rows(streaming_reports.deduplicated(spark, landing, positions)), _rows(expected))
    # Copies in later batches were not written again.
    assert read_batches(spark, landing.output, INSPECTIONS).count() == expected.count()


def test_lot_history_over_batches(spark):
    # Made-up lot messages: a revision, a redelivery, and a late older record.
    def message(offset, day, **lot):
        at = dt.datetime(2025, 6, day)
        return (None, json.dumps(lot).encode(), "lots", 0, offset, at)

    folder = tempfile.mkdtemp(prefix="platecheck-lots-")
    batches = [
        [message(0, 3, bbl=1, assesstot=10), message(1, 4, bbl=2), message(2, 4, bbl=0), message(3, 4)],
        [message(4, 9, bbl=1, assesstot=20), message(5, 9, bbl=1, assesstot=10)],
        [message(6, 1, bbl=1, assesstot=5)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(folder)
    location = streaming_reports.ReportLocation(tempfile.mkdtemp(prefix="platecheck-history-"))
    run_to_completion(streaming_reports.start_lot_history(_stream(spark, folder), location))
    found = streaming_reports.lot_history(spark, location)

    def day(d):
        return dt.datetime(2025, 6, d)

    assert sorted(_rows(found.select("bbl", "version", "assesstot", "valid_from", "valid_to", "is_current"))) == [
        (1, 1, 5.0, day(1), day(3), False),
        (1, 2, 10.0, day(3), day(9), False),
        (1, 3, 20.0, day(9), None, True),
        (2, 1, None, day(4), None, True),
    ]


def test_monthly_trends_over_batches(spark, data_dir, topic):
    folder, messages = topic
    lots = read_lots(spark, f"{data_dir}/{FOLDER}")
    location = streaming_reports.ReportLocation(tempfile.mkdtemp(prefix="platecheck-monthly-"))
    run_to_completion(streaming_reports.start_monthly_trends(_stream(spark, folder), lots, location))
    decoded = decode_inspections(messages, keep=[]).distinct()
    analysis = enrich.analysis_dataset(
        clean.clean_inspections(decoded), clean.clean_lots(clean.distinct_rows(lots))
    )
    expected = reports.monthly_trends(analysis)
    assert_same_rows(_rows(streaming_reports.monthly_trends(spark, location)), _rows(expected))


def test_borough_counts_over_batches(spark, topic):
    folder, messages = topic
    location = streaming_reports.ReportLocation(tempfile.mkdtemp(prefix="platecheck-boro-"))
    run_to_completion(streaming_reports.start_borough_counts(_stream(spark, folder), location))
    decoded = decode_inspections(messages, keep=[])
    expected = decoded.groupBy("boro").agg(F.count(F.lit(1)), F.count("score"))
    assert_same_rows(_rows(streaming_reports.borough_counts(spark, location)), _rows(expected))
    assert MESSAGES.fieldNames()[0] == "key"
