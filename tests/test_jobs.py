"""Composed jobs: the complete analysis, CSV exports and the estimates."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

from pyspark.sql import functions as F

from platecheck import schemas
from platecheck.operators import reports
from platecheck.plans import analysis, complete, prepare
from platecheck.sources.csv_io import export_csv, read_csv, same_rows

FOLDER = "sf0.01"


def test_complete_analysis_counts_match_reports(spark, data_dir):
    tables = f"{data_dir}/{FOLDER}"
    counts = {r.report: r.row_count for r in complete.run_complete_analysis(spark, tables).collect()}
    assert counts == {
        "cuisine_analysis": analysis.cuisine_performance(spark, tables).count(),
        "borough_analysis": analysis.borough_comparison(spark, tables).count(),
        "temporal_trends": analysis.monthly_trends(spark, tables).count(),
        "anomalies_detected": analysis.top_anomalies(spark, tables).count(),
        "property_value_analysis": analysis.property_value_report(spark, tables).count(),
        "violation_frequency": analysis.violation_frequency(spark, tables).count(),
    }


def test_exports_survive_the_round_trip(spark, data_dir):
    rows = complete.export_reports_csv(spark, f"{data_dir}/odd").collect()
    assert {r.export for r in rows} == {"analysis_data", *complete.REPORTS}
    for r in rows:
        assert r.round_trip and r.rows_written == r.rows_read, r


def test_csv_keeps_awkward_values(spark):
    # Made-up report rows with commas, quotes, line breaks and outer spaces.
    texts = ['a, b', 'say "hi"', "two\nlines", " outer ", "41 °F — façade", None, ""]
    df = spark.createDataFrame(
        [(t, float(i) / 3, i) for i, t in enumerate(texts)],
        "violation_category string, is_critical_rate double, frequency bigint",
    )
    path = tempfile.mkdtemp(prefix="platecheck-csv-") + "/out"
    export_csv(df, path, single_file=True)
    back = read_csv(spark, path, df.schema)
    assert same_rows(df, back)
    assert {r.violation_category for r in back.collect()} >= {"two\nlines", " outer ", 'say "hi"'}


def test_prepare_writes_distinct_tables(spark, data_dir):
    tables = f"{data_dir}/odd"
    out = prepare.prepare(spark, tables, tempfile.mkdtemp(prefix="platecheck-prepare-") + "/out")
    written = spark.read.parquet(out.inspections)
    assert written.count() == written.distinct().count() == analysis.distinct_inspections(spark, tables).count()
    assert same_rows(spark.read.parquet(out.lots), analysis.distinct_lots(spark, tables))
    assert same_rows(spark.read.parquet(out.joined_names), prepare.prepare_joined_names(spark, tables))
    assert prepare.preview_joined(spark, tables).count() == 5


def _exact(spark, tables):
    return analysis.analysis_data(spark, tables).where(F.col("borough").isNotNull())


def test_approx_distinct_within_bound(spark, data_dir):
    tables = f"{data_dir}/{FOLDER}"
    exact = {
        r.borough: (r.n, r.d)
        for r in _exact(spark, tables).groupBy("borough")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("camis").alias("d")).collect()
    }
    for r in analysis.approx_distinct_restaurants_by_borough(spark, tables).collect():
        n, d = exact[r.borough]
        assert r.num_rows == n and abs(r.approx_restaurants - d) <= 0.06 * d


def test_approx_median_rank(spark, data_dir):
    tables = f"{data_dir}/{FOLDER}"
    scored = _exact(spark, tables).where(F.col("score").isNotNull())
    for r in analysis.approx_median_score_by_borough(spark, tables).collect():
        scores = sorted(x.score for x in scored.where(F.col("borough") == r.borough).select("score").collect())
        n = len(scores)
        assert r.n == n and r.approx_median_score in scores
        below = sum(1 for s in scores if s < r.approx_median_score)
        at_or_below = sum(1 for s in scores if s <= r.approx_median_score)
        assert below - 0.01 * n <= n / 2 <= at_or_below + 0.01 * n


def test_approx_top_violations_bounds(spark, data_dir):
    tables = f"{data_dir}/{FOLDER}"
    counts = reports.violation_counts(analysis.analysis_data(spark, tables), None).collect()
    exact = {r.violation_text: r.frequency for r in counts}
    total = sum(exact.values())
    thirtieth = sorted(exact.values(), reverse=True)[min(29, len(exact) - 1)]
    got = {r.violation_description: r.approx_frequency for r in analysis.approx_top_violations(spark, tables).collect()}
    assert len(got) <= 30
    for text, f in got.items():
        assert abs(f - exact[text]) <= 0.001 * total
        assert exact[text] >= thirtieth - 0.002 * total
    for text, f in exact.items():
        if f > thirtieth + 0.002 * total:
            assert text in got


def test_correlation_and_regression_against_direct_sums(spark, data_dir):
    tables = f"{data_dir}/{FOLDER}"
    rows = (
        analysis.analysis_data_visits(spark, tables)
        .where("borough IS NOT NULL AND score IS NOT NULL AND property_value IS NOT NULL")
        .select("borough", "property_value", "score").collect()
    )
    fits = {r.borough: r for r in analysis.score_value_regression(spark, tables).collect()}
    for borough, fit in fits.items():
        xs = [math.log10(r.property_value) for r in rows if r.borough == borough]
        ys = [float(r.score) for r in rows if r.borough == borough]
        n = len(xs)
        mx, my = sum(xs) / n, sum(ys) / n
        sxx = sum((x - mx) ** 2 for x in xs)
        sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
        slope = sxy / sxx
        intercept = my - slope * mx
        sse = sum((y - intercept - slope * x) ** 2 for x, y in zip(xs, ys))
        sst = sum((y - my) ** 2 for y in ys)
        assert fit.n == n
        assert math.isclose(fit.slope, slope, rel_tol=1e-6)
        assert math.isclose(fit.intercept, intercept, rel_tol=1e-6)
        assert math.isclose(fit.r2, 1 - sse / sst, rel_tol=1e-6, abs_tol=1e-9)
    totals = [r for r in analysis.score_value_correlation(spark, tables).collect() if r.borough == "ALL"]
    assert len(totals) == 1


def test_analysis_table_is_written_once(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    first = analysis.analysis_data(spark, tables).inputFiles()
    second = analysis.analysis_data(spark, tables).inputFiles()
    assert first == second
    assert analysis.analysis_data(spark, tables).schema == schemas.ANALYSIS
    assert analysis.analysis_data(spark, tables).where(
        F.col("inspection_date") < F.lit(dt.date(2015, 1, 1))
    ).count() == 0


def test_load_reports_reads_every_export(spark, data_dir):
    root = tempfile.mkdtemp(prefix="platecheck-run-") + "/run"
    run = complete.run_analysis(spark, f"{data_dir}/sf0.001", root)
    loaded = complete.load_reports(spark, run.root)
    assert set(loaded) == {"analysis_data", *complete.REPORTS}
    for name, df in loaded.items():
        stored = spark.read.parquet(run.analysis if name == "analysis_data" else run.report(name))
        assert same_rows(stored, df), name


def test_stored_tables_follow_appended_input(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    tables = tempfile.mkdtemp(prefix="platecheck-tables-")
    for name in ("inspections", "lots"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    before = analysis.analysis_data(spark, tables).count()
    # Rows appended under new restaurant ids must show up: the stored
    # tables are rebuilt from the changed input, not reused.
    extra = spark.read.parquet(f"{source}/inspections.parquet").limit(50)
    changed = extra.withColumn("camis", F.concat(F.col("camis"), F.lit("x")))
    changed.write.mode("append").parquet(f"{tables}/inspections.parquet")
    after = analysis.analysis_data(spark, tables)
    assert after.where(F.col("camis").endswith("x")).count() > 0
    assert after.count() > before
