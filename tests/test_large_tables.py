"""Aggregations that keep most rows shuffle them first, so that no task holds
all rows of a large file, and give the same rows as the plain ones."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from itertools import takewhile

from platecheck import schemas
from platecheck.operators import clean, enrich, reports
from platecheck.operators import partitioning
from platecheck.operators.partitioning import ROWS_PER_TASK, gather, spread
from platecheck.plans.store import cleaned_visits
from platecheck.sources.csv_io import compare_rows, export_csv, read_csv
from platecheck.streaming.reports import ReportLocation, deduplicated, record_id
from platecheck.streaming.sinks import read_batches, write_batch


def assert_streamed_into_shuffle(df) -> None:
    """The rows go from the scan into a shuffle without being collected."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    shuffle = plan.index("REPARTITION_BY_")
    below = list(takewhile(lambda line: "Scan" not in line, plan[shuffle:].splitlines()))
    assert not re.search("Aggregate|Sort|Window", "\n".join(below)), plan


def _inspections(spark, cited):
    """Rows of (restaurant id, day of January, violation text)."""
    rows = [
        (camis, "CAFE", "Bronx", "10451", "Pizza", dt.date(2020, 1, day), "Critical", 9, "A", None, "10F", text, "Visit", 1)
        for camis, day, text in cited
    ]
    return spark.createDataFrame(rows, schemas.INSPECTIONS)


def test_partitions_follow_the_number_of_rows(spark):
    assert gather(spark.range(10), "id", 100 * ROWS_PER_TASK).rdd.getNumPartitions() == 100


def test_very_large_tables_are_shuffled_without_buffering(spark):
    assert gather(spark.range(10), "id", 800 * ROWS_PER_TASK).rdd.getNumPartitions() == 200


def test_distinct_inspections(spark):
    rows = _inspections(spark, [("1", 1, "a"), ("1", 1, "a"), ("1", 2, "a"), (None, 1, "a"), (None, 1, "a"), (None, 1, None)])
    distinct = clean.distinct_inspections(rows, 6)
    assert_streamed_into_shuffle(distinct)
    assert sorted(map(str, distinct.collect())) == sorted(map(str, rows.distinct().collect()))


def test_very_large_tables_are_taken_in_parts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(partitioning, "UNBUFFERED_PARTITIONS", 4)
    rows = _inspections(spark, [(str(i % 30), 1 + i % 3, "ab"[i % 2]) for i in range(60)] + [(None, 1, "a")] * 2)
    rows.write.parquet(f"{tmp_path}/inspections.parquet")
    for whole, expected in (
        (clean.distinct_inspections(rows, 60), rows.distinct()),
        (cleaned_visits(spark, str(tmp_path)), clean.latest_per_visit(clean.clean_inspections(rows))),
    ):
        plan = whole._jdf.queryExecution().executedPlan().toString()
        shuffles = [int(n) for n in re.findall(r"hashpartitioning\(camis#\d+, (\d+)\), REPARTITION_BY_NUM", plan)]
        assert len(shuffles) > 2 and max(shuffles) <= 4, plan
        assert whole.rdd.getNumPartitions() >= sum(shuffles)
        assert sorted(map(str, whole.collect())) == sorted(map(str, expected.collect()))


def test_only_the_newest_rows_of_a_name_are_matched_with_lots(spark):
    rows = _inspections(spark, [("1", 1, "a"), ("1", 2, "b"), ("2", 2, "a"), (None, 1, "a")])
    lots = spark.createDataFrame([{"bbl": 1, "assesstot": 5.0}], schemas.LOTS)
    newest = enrich.latest_joined_per_name(rows, lots, lot_row_bound=1, max_broadcast_rows=0, inspection_rows=4)
    assert [(r.camis, r.violation_description) for r in newest.collect()] == [("1", "b")]
    plan = newest._jdf.queryExecution().optimizedPlan().toString()
    below_joins = plan[plan.rindex("Join ") :]
    assert re.search(r"windowspecdefinition\(dba#\d+, bbl#\d+L, ", below_joins), plan


def test_violation_counts(spark):
    rows = clean.clean_inspections(_inspections(spark, [("1", 1, "a"), ("1", 2, "a"), ("2", 1, "a"), ("2", 1, "b"), ("3", 1, None)]))
    counts = reports.violation_counts(rows)
    assert_streamed_into_shuffle(counts)
    assert [tuple(r) for r in counts.collect()] == [("a", 3, 2, 1.0), ("b", 1, 1, 1.0)]


def test_violation_counts_split_large_tables(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 1)
    rows = clean.clean_inspections(_inspections(spark, [(str(i), 1, "a") for i in range(70)]))
    plan = reports.violation_counts(rows)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(camis#\d+, 70\), REPARTITION_BY_NUM", plan), plan


def test_large_exports_are_compressed(spark):
    rows = spark.createDataFrame([("a, b",), ('say "hi"',), ("two\nlines",)], "violation_category string")
    path = tempfile.mkdtemp(prefix="platecheck-csv-") + "/out"
    export_csv(rows, path)
    exported = read_csv(spark, path, rows.schema)
    assert all(name.endswith(".csv.gz") for name in exported.inputFiles())
    assert sorted(exported.collect()) == sorted(rows.collect())


def test_comparing_exports_shuffles_no_rows(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", None)], "name string, n int")
    compared = compare_rows(rows, rows.orderBy("name"))
    assert "hashpartitioning" not in compared._jdf.queryExecution().executedPlan().toString()
    assert tuple(compared.first()) == (3, 3, True)
    assert tuple(compare_rows(rows, rows.distinct()).first()) == (3, 2, False)
    assert tuple(compare_rows(rows.limit(0), rows.limit(0)).first()) == (0, 0, True)


def test_first_positions_join_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 1)
    root = tempfile.mkdtemp(prefix="platecheck-positions-")
    landing, positions = ReportLocation(f"{root}/landing"), ReportLocation(f"{root}/positions")
    rows = _inspections(spark, [(str(i), 1, "a") for i in range(30)])
    write_batch(rows, landing.output, 0)
    ids = rows.select(record_id(rows.columns).alias("record_id"))
    write_batch(ids.selectExpr("record_id", "0 AS first_partition", "7L AS first_offset"), positions.output, 0)
    joined = deduplicated(spark, landing, positions)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(record_id#\d+, 30\)", plan)) == 2, plan
    assert {(r.camis, r.first_offset) for r in joined.collect()} == {(str(i), 7) for i in range(30)}


def test_grade_changes(spark):
    visits = spark.createDataFrame(
        [("1", "Bronx", dt.date(2020, 1, 1), 2020, "A"), ("1", "Bronx", dt.date(2020, 2, 1), 2020, "B")] * 2,
        "camis string, borough string, inspection_date date, inspection_year int, grade string",
    )
    changes = reports.grade_change_after_reinspection(visits)
    assert_streamed_into_shuffle(changes)
    assert [tuple(r) for r in changes.collect()] == [("Bronx", 2020, "worsened", 1)]


def test_reinspection_intervals(spark):
    visits = spark.createDataFrame(
        [("1", "Bronx", dt.date(2020, 1, 1), 2020, 30), ("1", "Bronx", dt.date(2020, 1, 11), 2020, 5)] * 2,
        "camis string, borough string, inspection_date date, inspection_year int, score int",
    )
    intervals = reports.reinspection_interval_report(visits)
    assert_streamed_into_shuffle(intervals)
    assert [tuple(r) for r in intervals.collect()] == [("Bronx", 2020, 1, 1, 10.0, 10.0)]


def test_visits_share_one_shuffle(spark, tmp_path):
    rows = _inspections(spark, [("1", 1, "a"), ("1", 1, "a"), ("1", 1, "b"), ("1", 2, None), (None, 1, "a")])
    rows.write.parquet(f"{tmp_path}/inspections.parquet")
    visits = cleaned_visits(spark, str(tmp_path))
    assert_streamed_into_shuffle(visits)
    assert visits._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.inspection_date.day, r.violation_description) for r in visits.collect()) == [(1, "a"), (2, None)]


def test_spread_rows_are_not_sorted(spark):
    rows = spark.range(1000).repartition(1)
    dealt = spread(rows.selectExpr("id", "cast(id as string) value"), 4)
    assert "RoundRobin" not in dealt._jdf.queryExecution().executedPlan().toString()
    assert min(len(part) for part in dealt.rdd.glom().collect()) > 150


def test_committed_rows_are_read_without_a_shuffle(spark, tmp_path):
    folder = str(tmp_path / "table")
    write_batch(spark.range(3), folder, 0)
    rows = read_batches(spark, folder, schemas.columns_of("id bigint"))
    assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.count() == 3


def test_new_inspections(spark):
    delivered = _inspections(spark, [("1", 1, "a"), ("1", 1, "b"), ("1", 1, "b"), (None, 1, "a"), (None, 2, None)])
    stored = _inspections(spark, [("1", 1, "a"), (None, 1, "a"), ("2", 1, "a")])
    new = clean.new_inspections(delivered, stored, 8)
    assert_streamed_into_shuffle(new)
    assert sorted(map(str, new.collect())) == sorted(map(str, delivered.subtract(stored).collect()))


def test_names_are_sorted_in_bounded_parts(spark):
    rows = _inspections(spark, [("1", 1, "a"), ("1", 2, "a"), ("2", 1, "b")])
    lots = spark.createDataFrame([{"bbl": 1, "assesstot": 5.0}], schemas.LOTS)
    newest = enrich.latest_joined_per_name(rows, lots, lot_row_bound=1, inspection_rows=3)
    assert_streamed_into_shuffle(newest)
    assert [(r.camis, r.inspection_date.day) for r in newest.collect()] == [("1", 2)]
