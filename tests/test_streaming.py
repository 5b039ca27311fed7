"""Streaming jobs land what the batch decoders and reports compute."""

from __future__ import annotations

from pyspark.sql import functions as F

from platecheck.operators import clean, enrich, reports
from platecheck.operators.messages import acceptance_counts, decode_inspections
from platecheck.operators.ordering import first_per_group
from platecheck.plans import ingest
from platecheck.schemas import INSPECTION_FIELDS
from platecheck.sources.landing import read_lots, read_table
from platecheck.streaming import jobs
from tests.compare import assert_same_rows

FOLDER = "sf0.01"


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_stream_to_table_equals_batch_decode(spark, data_dir):
    tables = f"{data_dir}/{FOLDER}"
    streamed = jobs.stream_inspections_to_table(spark, tables)
    batch = ingest.decode_inspection_messages(spark, tables).drop("topic", "partition", "offset")
    assert streamed.columns == batch.columns
    assert_same_rows(_rows(streamed), _rows(batch))
    lots = jobs.stream_lots_to_table(spark, tables)
    lots_batch = ingest.decode_lot_messages(spark, tables).drop("topic", "partition", "offset")
    assert_same_rows(_rows(lots), _rows(lots_batch))


def test_ingest_counts_equal_batch_counts(spark, data_dir):
    tables = f"{data_dir}/{FOLDER}"
    both = read_table(spark, tables, "inspection_messages").unionByName(
        read_table(spark, tables, "lot_messages")
    )
    expected = acceptance_counts(both).withColumn("total", F.col("accepted") + F.col("rejected"))
    assert_same_rows(_rows(jobs.ingest_counts(spark, tables)), _rows(expected))


def test_streaming_borough_counts(spark, data_dir):
    tables = f"{data_dir}/{FOLDER}"
    decoded = ingest.decode_inspection_messages(spark, tables)
    expected = decoded.groupBy("boro").agg(F.count(F.lit(1)), F.count("score"))
    assert_same_rows(_rows(jobs.streaming_borough_counts(spark, tables)), _rows(expected))


def test_streaming_dedup(spark, data_dir):
    tables = f"{data_dir}/{FOLDER}"
    decoded = decode_inspections(
        read_table(spark, tables, "inspection_messages"), keep=["timestamp", "partition", "offset"]
    )
    earliest = first_per_group(
        decoded, INSPECTION_FIELDS, [F.col("timestamp"), F.col("partition"), F.col("offset")]
    ).select(*INSPECTION_FIELDS, "partition", "offset")
    got = jobs.streaming_dedup_inspections(spark, tables)
    assert got.count() == decoded.select(*INSPECTION_FIELDS).distinct().count()
    assert_same_rows(_rows(got), _rows(earliest))


def test_streaming_monthly_trends(spark, data_dir):
    tables = f"{data_dir}/{FOLDER}"
    decoded = ingest.decode_inspection_messages(spark, tables).drop("topic", "partition", "offset")
    lots = clean.clean_lots(clean.distinct_rows(read_lots(spark, tables)))
    analysis = enrich.analysis_dataset(clean.clean_inspections(decoded.distinct()), lots)
    expected = reports.monthly_trends(analysis)
    assert_same_rows(_rows(jobs.streaming_monthly_trends(spark, tables)), _rows(expected))
