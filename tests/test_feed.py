"""The paged feed scan, topic publishing and crawl summary against a
plain-Python crawl of the stored pages."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from platecheck.operators import feed
from platecheck.plans import ingest
from platecheck.schemas import FEED_PAGES
from tests import brute

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _pages(data_dir, folder):
    return pq.read_table(f"{data_dir}/{folder}/feed_pages.parquet").to_pylist()


def _parsed(rows):
    return sorted((d, r, p, json.dumps(e, sort_keys=True)) for d, r, p, e in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_paged_scan_matches_crawl(spark, data_dir, folder):
    expected = brute.feed_elements(_pages(data_dir, folder))
    actual = [
        (r.dataset, r.run_id, r.position, json.loads(r.element))
        for r in ingest.paged_json_scan(spark, f"{data_dir}/{folder}").collect()
    ]
    assert _parsed(actual) == _parsed(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_to_topic_keys_and_values(spark, data_dir, folder):
    elements = brute.feed_elements(_pages(data_dir, folder))
    for dataset, query, keyed in (
        ("inspections", ingest.feed_inspections_to_topic, True),
        ("lots", ingest.feed_lots_to_topic, False),
    ):
        expected = []
        for d, run, position, element in elements:
            if d != dataset or not isinstance(element, dict):
                continue
            if keyed:
                camis = element.get("camis")
                key = camis.encode("utf-8") if isinstance(camis, str) else b""
            else:
                key = None
            expected.append((run, position, key, json.dumps(element, sort_keys=True)))
        actual = [
            (r.run_id, r.position, None if r.key is None else bytes(r.key),
             json.dumps(json.loads(bytes(r.value).decode("utf-8")), sort_keys=True))
            for r in query(spark, f"{data_dir}/{folder}").collect()
        ]
        assert sorted(actual, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_crawl_summary(spark, data_dir, folder):
    pages = _pages(data_dir, folder)
    read = brute.pages_read(pages)
    expected = {}
    for page in read:
        key = (page["dataset"], page["run_id"])
        s = expected.setdefault(key, {"pages": 0, "records": 0, "objects": 0, "retries": 0, "end": None, "dropped": 0})
        s["pages"] += 1
        s["retries"] += sum(
            1 for p in pages
            if (p["dataset"], p["run_id"], p["page_offset"]) == (*key, page["page_offset"]) and p["attempt"] > 1
        )
        elements = json.loads(page["body"])
        if elements == []:
            s["end"] = "empty_page"
        for i, e in enumerate(elements):
            if page["page_offset"] + i < 500_000:
                s["records"] += 1
                s["objects"] += isinstance(e, dict)
            else:
                s["dropped"] += 1
    rows = {(r.dataset, r.run_id): r for r in ingest.feed_crawl_summary(spark, f"{data_dir}/{folder}").collect()}
    assert set(rows) == set(expected)
    for key, s in expected.items():
        r = rows[key]
        ended = s["end"] or ("cap" if s["dropped"] else "short_page")
        assert (r.pages, r.records, r.objects, r.retries, r.ended_by) == (
            s["pages"], s["records"], s["objects"], s["retries"], ended
        )


def _made_up_pages(spark, rows):
    return spark.createDataFrame(rows, FEED_PAGES)


def test_empty_page_ends_crawl_and_cap_applies(spark):
    # Made-up feed responses: a retried page, an empty page, a page after it.
    rows = [
        ("lots", 1, 0, 2, 1, 503, None, '{"code": "throttled"}'),
        ("lots", 1, 0, 2, 2, 200, None, '[{"a": 1}, 7]'),
        ("lots", 1, 2, 2, 1, 200, None, '[null, "s"]'),
        ("lots", 1, 4, 2, 1, 200, None, "[ \n ]"),
        ("lots", 1, 6, 2, 1, 200, None, '[{"late": true}]'),
    ]
    pages = _made_up_pages(spark, rows)
    got = sorted(
        (r.position, json.loads(r.element)) for r in feed.feed_elements(pages, max_rows=3).collect()
    )
    assert got == [(0, {"a": 1}), (1, 7), (2, None)]
    summary = feed.crawl_summary(pages, max_rows=3).collect()[0]
    assert (summary.pages, summary.records, summary.objects, summary.retries, summary.ended_by) == (
        3, 3, 1, 1, "empty_page"
    )


def test_failed_final_attempt_fails_the_job(spark):
    # Made-up feed responses whose last attempt at offset 2 failed.
    rows = [
        ("lots", 1, 0, 2, 1, 200, None, '[{"a": 1}, {"a": 2}]'),
        ("lots", 1, 2, 2, 1, 503, None, '{"code": "throttled"}'),
    ]
    with pytest.raises((PySparkException, CapturedException)):
        feed.feed_elements(_made_up_pages(spark, rows)).collect()


def test_failed_page_after_the_end_is_never_read(spark):
    # Made-up feed responses: a failure after the empty page does not matter.
    rows = [
        ("lots", 1, 0, 2, 1, 200, None, '[{"a": 1}]'),
        ("lots", 1, 2, 2, 1, 200, None, "[]"),
        ("lots", 1, 4, 2, 1, 500, None, '{"code": "error"}'),
    ]
    assert feed.feed_elements(_made_up_pages(spark, rows)).count() == 1


def test_page_with_a_repeated_key_is_kept_whole(spark):
    # Made-up feed page: one object repeats a key, beside other element kinds.
    body = '[{"camis": "1", "camis": "2", "n": 1.50}, {"camis": 7}, "text", "{not json", 7, null, [1]]'
    rows = [("inspections", 3, 0, 10, 1, 200, None, body), ("inspections", 3, 10, 10, 1, 200, None, "[]")]
    pages = _made_up_pages(spark, rows)
    got = sorted(
        (r.position, json.loads(r.element), r.is_object) for r in feed.feed_elements(pages).collect()
    )
    assert [g[1] for g in got] == [
        {"camis": "2", "n": 1.5}, {"camis": 7}, "text", "{not json", 7, None, [1]
    ]
    assert [g[2] for g in got] == [True, True, False, False, False, False, False]
    records = feed.topic_records(feed.feed_elements(pages), "camis").orderBy("position").collect()
    assert [bytes(r.key) for r in records] == [b"2", b""]
    summary = feed.crawl_summary(pages).collect()[0]
    assert (summary.pages, summary.records, summary.objects, summary.ended_by) == (2, 7, 2, "empty_page")
