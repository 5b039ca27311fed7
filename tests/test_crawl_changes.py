"""Changes between crawls against plain Python, and by hand."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

from platecheck.operators.feed import record_changes
from platecheck.streaming import feeds
from tests import brute
from tests.compare import assert_same_rows


def records_per_crawl(path):
    """The decoded records of each crawl, up to its first empty page."""
    final, began = {}, {}
    for page in pq.read_table(path).to_pylist():
        run = page["dataset"], page["run_id"]
        began[run] = min(began.get(run, page["fetched_at"]), page["fetched_at"])
        key = (*run, page["page_offset"])
        if key not in final or final[key]["attempt"] < page["attempt"]:
            final[key] = page
    crawls, ended = {run: set() for run in began}, set()
    for (dataset, run_id, _), page in sorted(final.items()):
        run = dataset, run_id
        if run in ended:
            continue
        elements = json.loads(page["body"])
        if not elements:
            ended.add(run)
        decode = brute.decode_inspection if dataset == "inspections" else brute.decode_lot
        crawls[run] |= {tuple(decode(e)) for e in elements if isinstance(e, dict)}
    return crawls, began


def test_changes_match_plain_sets(spark, data_dir):
    for folder in ("sf0.001", "sf0.01"):
        crawls, began = records_per_crawl(f"{data_dir}/{folder}/feed_pages.parquet")
        expected, before = [], {}
        for run in sorted(crawls, key=lambda run: (run[0], began[run], run[1])):
            old, old_id = before.get(run[0], (set(), None))
            new = crawls[run]
            expected.append((*run, old_id, len(new), len(new - old), len(old - new), len(new & old)))
            before[run[0]] = new, run[1]
        assert_same_rows([tuple(r) for r in feeds.crawl_changes(spark, f"{data_dir}/{folder}").collect()], expected)


def test_records_that_come_and_go(spark):
    rows = [("a", 1), ("a", 2), ("a", 4), ("b", 2), (None, 1), (None, 1), (None, 4), ("c", 3)]
    changes = record_changes(spark.createDataFrame(rows, "name string, crawl int"), 4).collect()
    assert_same_rows(
        [tuple(r) for r in changes],
        [
            ("a", 1, "added"), ("a", 3, "removed"), ("a", 4, "added"), ("b", 2, "added"), ("b", 3, "removed"),
            (None, 1, "added"), (None, 2, "removed"), (None, 4, "added"), ("c", 3, "added"), ("c", 4, "removed"),
        ],
    )
