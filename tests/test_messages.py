"""Message validation, quarantine and decoding against plain-Python rules."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from platecheck.operators import messages as ops
from platecheck.plans import ingest
from tests import brute
from tests.compare import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


def _messages(data_dir, folder, table):
    return pq.read_table(f"{data_dir}/{folder}/{table}.parquet").to_pylist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_matches_reasons(spark, data_dir, folder):
    expected = []
    for table in ("inspection_messages", "lot_messages"):
        for m in _messages(data_dir, folder, table):
            reason = brute.rejection_reason(m["value"])
            if reason:
                expected.append((m["topic"], m["partition"], m["offset"], reason, m["value"]))
    actual = ingest.message_quarantine(spark, f"{data_dir}/{folder}").collect()
    assert_same_rows([tuple(r) for r in actual], expected)
    assert {r.reason for r in actual} >= {"null_value", "invalid_utf8", "malformed_json", "not_object"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_inspections_matches_rules(spark, data_dir, folder):
    expected = []
    for m in _messages(data_dir, folder, "inspection_messages"):
        if brute.rejection_reason(m["value"]) is None:
            obj = brute.parse_strict(m["value"].decode("utf-8"))
            expected.append((m["topic"], m["partition"], m["offset"], *brute.decode_inspection(obj)))
    actual = ingest.decode_inspection_messages(spark, f"{data_dir}/{folder}").collect()
    assert_same_rows([tuple(r) for r in actual], expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_lots_matches_rules(spark, data_dir, folder):
    expected = []
    for m in _messages(data_dir, folder, "lot_messages"):
        if brute.rejection_reason(m["value"]) is None:
            obj = brute.parse_strict(m["value"].decode("utf-8"))
            expected.append((m["topic"], m["partition"], m["offset"], *brute.decode_lot(obj)))
    actual = ingest.decode_lot_messages(spark, f"{data_dir}/{folder}").collect()
    assert_same_rows([tuple(r) for r in actual], expected)


def test_rejection_reasons_on_hand_written_values(spark):
    # Made-up message values covering each rejection rule.
    values = [
        (b'{"a":1}', None),
        (b"{}", None),
        (b'{"camis": "1", "camis": "2"}', None),
        (b'  {"a": [1, {"b": null}]}\n', None),
        (None, "null_value"),
        (b'\xff\xfe{"a":1}', "invalid_utf8"),
        (b"", "malformed_json"),
        (b"{bad", "malformed_json"),
        (b'{"a":1} x', "malformed_json"),
        (b'{"a":1}{"b":2}', "malformed_json"),
        (b'{"a":1},{"b":2}', "malformed_json"),
        (b'{"a":1}]', "malformed_json"),
        (b"{'a':1}", "malformed_json"),
        (b"['a']", "malformed_json"),
        (b'{"a":"x\ny"}', "malformed_json"),
        (b'{"a":"x\ty"}', "malformed_json"),
        (b'[{"a":1}]', "not_object"),
        (b"7", "not_object"),
        (b'"text"', "not_object"),
        (b"null", "not_object"),
        (b"true", "not_object"),
    ]
    df = spark.createDataFrame([(v,) for v, _ in values], "value binary")
    got = [r.reason for r in ops.with_rejection_reason(df).collect()]
    assert got == [reason for _, reason in values]
    for value, reason in values:
        assert brute.rejection_reason(value) == reason


def test_field_conversions_on_hand_written_values(spark):
    # Made-up inspection records with quoted, decimal, bad and missing fields.
    records = [
        {"camis": 40000001, "score": "12.0", "bbl": "3000010001.00000000", "inspection_date": "2024-03-05T00:00:00.000"},
        {"camis": "x", "score": "n/a", "bbl": 12.5, "inspection_date": "2024-02-30", "grade_date": "2024-3-5"},
        {"score": -2.5, "bbl": "-7.5", "grade_date": "2019-07-01", "dba": " Café — ", "extra": [1]},
        {"score": True, "bbl": None, "inspection_date": 20240305, "boro": {"x": 1}},
        {"score": "99999999999", "bbl": "1e3"},
    ]
    df = spark.createDataFrame(
        [(json.dumps(r).encode(), "t", 0, i) for i, r in enumerate(records)],
        "value binary, topic string, partition int, offset bigint",
    )
    got = [tuple(r)[3:] for r in ops.decode_inspections(df).orderBy("offset").collect()]
    expected = [tuple(brute.decode_inspection(r)) for r in records]
    assert_same_rows(got, expected)
    assert got[0][7] == 12 and got[0][13] == 3000010001
    assert got[1][7] is None and got[1][13] == 13 and got[1][5] is None
    assert got[2][7] == -3 and got[2][13] == -8 and got[2][1] == " Café — "
    assert got[3][7] is None and got[3][5] is None and got[3][2] == '{"x":1}'
    assert got[4][7] is None and got[4][13] == 1000


def test_numbers_are_kept_as_written(spark):
    # Made-up messages with numbers that a parser would write anew.
    values = [
        '{"camis":12.50,"x":{"camis":12.5},"bbl":9007199254740993}',
        '{"camis":-0,"bbl":"9007199254740993.5","dba":"No. \\" 1, 2"}',
        '{"camis":{"a":1.50,"b":["2",3]},"bbl":9223372036854775808}',
        '{"camis":1E+2,"bbl":0.4999999999999999999999999}',
    ]
    rows = [(bytearray(v.encode()), "t", 0, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")
    decoded = ops.decode_inspections(df)
    got = [(r.camis, r.bbl, r.dba) for r in decoded.orderBy("offset").collect()]
    assert got == [
        ("12.50", 9007199254740993, None),
        ("-0", 9007199254740994, 'No. " 1, 2'),
        ('{"a":1.50,"b":["2",3]}', None, None),
        ("1E+2", 0, None),
    ]


def test_fields_come_from_one_parse(spark):
    df = spark.createDataFrame([], "value binary, topic string, partition int, offset bigint")
    plan = ops.decode_inspections(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(StructField") == 1


def test_filters_do_not_parse_again(spark):
    messages = spark.createDataFrame([(b'{"camis": "1", "score": 5}', "t", 0, 0)], "value binary, topic string, partition int, offset bigint")
    known = ops.decode_inspections(messages).where("camis IS NOT NULL AND score > 3 AND grade IS NULL")
    plan = known._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(") == 1, plan
    assert [(r.camis, r.score) for r in known.collect()] == [("1", 5)]
