"""Alerts for worsened grades: batch by batch, late messages and a restart."""

from __future__ import annotations

from platecheck.operators.messages import decode_inspections
from platecheck.sources.landing import new_location, read_table
from platecheck.sources.topics import file_topic_stream, publish_files
from platecheck.streaming import jobs
from platecheck.streaming.alerts import grade_alerts, start_grade_alerts
from platecheck.streaming.ingest import run_to_completion
from platecheck.streaming.reports import ReportLocation

COLUMNS = ["camis", "inspection_date", "grade_date", "previous_grade", "new_grade", "alerted_at"]


def expected_alerts(spark, tables):
    """The rule applied to all messages in order, one by one."""
    messages = read_table(spark, tables, "inspection_messages")
    decoded = decode_inspections(messages, keep=["timestamp", "topic", "partition", "offset"])
    held, alerts = {}, set()
    for r in sorted(decoded.collect(), key=lambda r: (r.timestamp, r.topic, r.partition, r.offset)):
        grade = (r.grade or "").strip(" ").upper()
        if r.camis is None or r.inspection_date is None or grade not in ("A", "B", "C"):
            continue
        newness = (r.inspection_date.isoformat(), r.grade_date.isoformat() if r.grade_date else "")
        if r.camis in held and newness <= held[r.camis][0]:
            continue
        if r.camis in held and grade > held[r.camis][1]:
            alerts.add((r.camis, r.inspection_date, r.grade_date, held[r.camis][1], grade, r.timestamp))
        held[r.camis] = (newness, grade)
    return alerts


def test_alerts_match_the_rule(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_dir}/{folder}"
        rows = jobs.grade_alerts(spark, tables).select(*COLUMNS).collect()
        assert len(rows) > 20
        assert len(rows) == len(set(map(tuple, rows)))
        assert set(map(tuple, rows)) == expected_alerts(spark, tables)


def test_order_of_delivery_and_restarts_dont_matter(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    messages = read_table(spark, tables, "inspection_messages")
    late = "pmod(xxhash64(offset), 3)"
    topic = new_location(spark, "alert_topic")
    location = ReportLocation(new_location(spark, "alerts"))
    standing = []
    for part in (2, 0, 1, 1):  # the last messages again
        publish_files(messages.where(f"{late} = {part}"), topic)
        run_to_completion(start_grade_alerts(file_topic_stream(spark, topic), location))
        standing.append(set(map(tuple, grade_alerts(spark, location).select(*COLUMNS).collect())))
    assert standing[-1] == standing[-2] == expected_alerts(spark, tables)
    assert standing[0] - standing[-1]  # some were withdrawn
