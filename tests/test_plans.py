"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from platecheck.plans import analysis
from platecheck.plans.store import build_analysis


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(build_analysis(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(inspection_date), GreaterThanOrEqual(inspection_date,2015-01-01)]" in plan


def test_lots_broadcast_behind_bound_and_no_python(spark, data_dir):
    plan = _plan(build_analysis(spark, f"{data_dir}/sf0.01"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    for name in ("cuisine_performance", "borough_comparison", "restaurant_stats", "key_findings",
                 "violation_code_texts", "repeat_violations"):
        report = _plan(getattr(analysis, name)(spark, f"{data_dir}/sf0.01"))
        assert "PythonUDF" not in report and "EvalPython" not in report, name


def test_top_k_is_bounded_and_top_one_is_limited_before_shuffle(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    assert "TakeOrderedAndProject" in _plan(analysis.top_anomalies(spark, tables))
    latest = _plan(analysis.latest_per_visit(spark, tables))
    exchange = latest.index("Exchange hashpartitioning(camis")
    assert "WindowGroupLimit" in latest[exchange:], "partial limit below the shuffle"


def test_reports_read_only_needed_columns(spark, data_dir):
    plan = _plan(analysis.borough_comparison(spark, f"{data_dir}/sf0.01"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "restaurant_name" not in scan and "violation_description" not in scan
