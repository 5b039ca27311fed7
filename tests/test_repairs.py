"""Inputs that are stored in parts, replaced in place or damaged."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException

from platecheck import schemas
from platecheck.functions.json import rejection_reason
from platecheck.operators import feed
from platecheck.operators.messages import decode_inspections, decode_lots
from platecheck.plans import analysis, ingest
from platecheck.streaming import jobs


def test_streams_read_tables_in_part_files(spark, data_dir, tmp_path):
    for name in ("inspection_messages", "lot_messages", "lots"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    whole = f"{data_dir}/sf0.001"
    for job in (jobs.stream_lots_to_table, jobs.streaming_borough_counts, jobs.ingest_counts, jobs.streaming_monthly_trends):
        parts, single = job(spark, str(tmp_path)), job(spark, whole)
        assert single.count() > 0
        assert parts.exceptAll(single).isEmpty() and single.exceptAll(parts).isEmpty(), job.__name__
    landed = jobs.stream_inspections_to_table(spark, str(tmp_path))
    assert landed.count() == ingest.decode_inspection_messages(spark, whole).count()


def test_replaced_table_is_read_anew(spark, data_dir, tmp_path):
    table = tmp_path / "inspections.parquet"
    for size in ("sf0.001", "sf0.01"):
        with open(f"{data_dir}/{size}/inspections.parquet", "rb") as source:
            table.write_bytes(source.read())
        os.utime(table)
        expected = spark.read.parquet(f"{data_dir}/{size}/inspections.parquet").distinct().count()
        assert analysis.distinct_inspections(spark, str(tmp_path)).count() == expected


def _messages(spark, values):
    rows = [(None, bytearray(v, "utf-8"), "t", 0, i, dt.datetime(2025, 6, 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.MESSAGES)


@pytest.mark.parametrize("value", ['{"a":1}]', '{"a":1}],[2', '{"a":1}] junk', '{"a":1},"b":{"c":2}', '{"a":1} x', ""])
def test_text_around_an_object_is_malformed(spark, value):
    df = _messages(spark, [value])
    assert df.select(rejection_reason(df["value"])).first()[0] == "malformed_json"


def test_numbers_are_kept_as_written(spark):
    values = ['{"camis": 12.50, "score": "12d"}', '{"camis":1e5,"score":"1f"}', '{"camis":50000001.0,"score":" 12.6 "}', '{"camis":"12.50","score":1e1}']
    got = [(r.camis, r.score) for r in decode_inspections(_messages(spark, values)).orderBy("offset").collect()]
    assert got == [("12.50", None), ("1e5", None), ("50000001.0", 13), ("12.50", 10)]
    lot = decode_lots(_messages(spark, ['{"assesstot":"12d","bbl":"3000010001.00000000"}'])).first()
    assert (lot.assesstot, lot.bbl) == (None, 3000010001)


@pytest.mark.parametrize("body", ['[{"camis":"1"},', "<html></html>", '{"error":true}', None])
def test_damaged_feed_page_fails_the_job(spark, body):
    kinds = schemas.FEED_PAGES
    rows = [("lots", 1, offset, 5000, 1, 200, dt.datetime(2025, 6, 1), text) for offset, text in ((0, '[{"a":1}]'), (5000, body))]
    pages = spark.createDataFrame(rows, kinds)
    with pytest.raises(PySparkException, match="not a JSON array"):
        feed.feed_elements(pages).collect()
    with pytest.raises(PySparkException, match="not a JSON array"):
        feed.crawl_summary(pages).collect()
