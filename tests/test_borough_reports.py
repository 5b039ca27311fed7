"""Borough and cuisine reports on small tables, with results worked out by hand."""

from __future__ import annotations

import pytest

from platecheck.operators import insights, reports
from platecheck.sources import csv_io

ROWS = [
    # borough, camis, score, is_critical, grade
    ("staten island", "1", 10, 1, "A"),
    ("staten island", "1", 20, 0, "A"),
    ("staten island", "2", None, None, None),
    ("staten island", None, 40, 1, "B"),
    ("0", "3", None, 0, "a"),
    ("bronx", "4", 10, 0, "C"),
    ("bronx", "5", 13, 1, "Z"),
    (None, "6", 99, 1, "A"),
]


@pytest.fixture(scope="module")
def boroughs(spark):
    kinds = "borough string, camis string, score int, is_critical int, grade string"
    return reports.borough_comparison(spark.createDataFrame(ROWS, kinds)).cache()


def test_boroughs_skip_null_scores_and_restaurants(boroughs):
    found = {r["borough"]: tuple(r)[1:] for r in boroughs.collect()}
    assert found == {
        "staten island": (2, 4, pytest.approx(70 / 3), 20.0, 0.5, 0.5, 0.25, 0.0, 1),
        "0": (1, 1, None, None, 0.0, 0.0, 0.0, 0.0, 0),
        "bronx": (2, 2, 11.5, 11.5, 0.5, 0.0, 0.0, 0.5, 1),
    }


def test_borough_ranks_break_ties_by_name(boroughs):
    ranks = {(r["metric"], r["rank"]): (r["borough_label"], r["value"]) for r in insights.borough_rankings(boroughs).collect()}
    assert [ranks["critical_pct", k] for k in (1, 2, 3)] == [("Bronx", 50.0), ("Staten Island", 50.0), ("0", 0.0)]
    assert [ranks["num_restaurants", k] for k in (1, 2, 3)] == [("Bronx", 2.0), ("Staten Island", 2.0), ("0", 1.0)]
    assert ranks["avg_score", 1] == ("Bronx", 11.5) and len(ranks) == 9


def test_grade_mix_is_not_rescaled(boroughs):
    mix = {(r["borough"], r["grade"]): r["share"] for r in insights.borough_grade_mix(boroughs).collect()}
    assert len(mix) == 9 and [mix["staten island", g] for g in "ABC"] == [0.5, 0.25, 0.0]


def test_worst_cuisines_break_ties_by_name(spark):
    cuisines = [(f"c{i:02}", float(i // 2), 20, 0.5) for i in range(18)]
    kinds = "cuisine string, avg_score double, num_restaurants long, critical_violation_rate double"
    worst = insights.worst_cuisines(spark.createDataFrame(cuisines, kinds)).orderBy("position").collect()
    assert [r["cuisine"] for r in worst[:4]] == ["c16", "c17", "c14", "c15"] and worst[-1]["cuisine"] == "c02"


def test_rows_compare_as_multisets_with_empty_text_as_null(spark):
    kinds = "a string, b double"
    one = spark.createDataFrame([("x", 0.1), ("x", 0.1), ("", None)], kinds)
    assert csv_io.same_rows(one, spark.createDataFrame([(None, None), ("x", 0.1), ("x", 0.1)], kinds))
    assert not csv_io.same_rows(one, spark.createDataFrame([(None, None), (None, None), ("x", 0.1)], kinds))
    assert not csv_io.same_rows(one, spark.createDataFrame([("x", None), ("x", 0.1), (None, 0.1)], kinds))
