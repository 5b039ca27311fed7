"""From feed pages over topics to landing tables, reports and findings."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from platecheck.operators import feed
from platecheck.plans import analysis, findings, refresh
from platecheck.sources.landing import read_table
from platecheck.streaming.feeds import FeedLocation, ingest_feeds, land_topic, publish_crawl, topic_messages
from platecheck.streaming.ingest import running_counts
from tests.compare import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_reconciles(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    elements = feed.feed_elements(read_table(spark, tables, "feed_pages"))
    expected = {
        r.dataset: (r.n, r.objects)
        for r in elements.groupBy("dataset")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_object").alias("objects")).collect()
    }
    rows = ingest_feeds(spark, tables).collect()
    assert {r.dataset for r in rows} == {"inspections", "lots"}
    for r in rows:
        assert (r.elements, r.published) == expected.get(r.dataset, (0, 0))
        assert r.elements == r.skipped + r.published
        assert r.published == r.rejected + r.landed and r.distinct_landed <= r.landed


def test_live_crawls_land_once(spark):
    # Made-up feed records; one element is not an object.
    folder = Path(tempfile.mkdtemp(prefix="platecheck-pages-"))
    pages = [[{"camis": "1", "score": "12"}, 7], [{"camis": "2"}], []]
    for i, page in enumerate(pages):
        (folder / f"{i * 2}.json").write_text(json.dumps(page), encoding="utf-8")
    location = FeedLocation(tempfile.mkdtemp(prefix="platecheck-feeds-"))
    for crawl in (1, 2):
        publish_crawl(
            spark, f"file://{folder}/{{offset}}.json", location, "inspections",
            page_size=2, concurrency=1, pause_seconds=0,
        )
        landed = land_topic(spark, location, "inspections")
        assert sorted((r.camis, r.score) for r in landed.collect()) == sorted([("1", 12), ("2", None)] * crawl)
    messages = topic_messages(spark, location, "inspections")
    assert messages.select("partition", "offset").distinct().count() == 4
    assert messages.groupBy("key").agg(F.count_distinct("partition").alias("n")).where("n > 1").count() == 0
    counts = running_counts(spark, location.landing("inspections")).first()
    assert (counts.topic, counts.accepted, counts.rejected) == ("inspections", 4, 0)


def test_refresh_equals_the_analysis_of_what_landed(spark, data_dir):
    root = tempfile.mkdtemp(prefix="platecheck-refresh-")
    run = refresh.refresh(spark, f"{data_dir}/odd", root)
    expected = analysis.analysis_data(spark, f"{root}/tables")
    assert_same_rows(_rows(spark.read.parquet(run.analysis)), _rows(expected))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_insights_from_exports_equal_the_direct_queries(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    found = findings.insights_from_exports(spark, tables)
    for name, key in findings.KEYS.items():
        direct = findings.as_measures(getattr(analysis, name)(spark, tables), name, key)
        assert_same_rows(_rows(found.where(F.col("table_name") == name)), _rows(direct), context=name)
