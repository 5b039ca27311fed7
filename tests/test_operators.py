"""Boundary cases of the operators on small frames built here, and the
known answers worked out from published report values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from platecheck import schemas
from platecheck.functions.columns import building_age, score_category, title_case, value_band
from platecheck.operators import clean, enrich, insights, reports
from tests.compare import assert_same_rows

D = dt.date


def _inspection(**values):
    row = {name: None for name in schemas.INSPECTION_FIELDS}
    row.update(values)
    return tuple(row[name] for name in schemas.INSPECTION_FIELDS)


def _lot(**values):
    row = {name: None for name in schemas.LOT_FIELDS}
    row.update(values)
    return tuple(row[name] for name in schemas.LOT_FIELDS)


def test_clean_inspections_boundaries(spark):
    base = dict(camis="1", dba="A", inspection_date=D(2020, 1, 1))
    rows = [
        _inspection(**base, score=None),
        _inspection(**base, score=-1, critical_flag="critical"),
        _inspection(**base, score=0, critical_flag="Critical", grade=" a ",
                    cuisine_description="\tTex-Mex  ", inspection_type=" Cycle / Initial "),
        _inspection(**base, score=5, critical_flag="Not Critical"),
        _inspection(camis=None, dba="A", inspection_date=D(2020, 1, 1), score=1),
    ]
    df = spark.createDataFrame(rows, schemas.INSPECTIONS)
    got = clean.clean_inspections(df).orderBy(F.col("score").asc_nulls_first()).collect()
    assert len(got) == 3
    assert got[0].score is None and got[0].is_critical is None
    assert got[1].score == 0 and got[1].is_critical == 1 and got[1].grade == "A"
    assert got[1].cuisine_description == "\ttex-mex "
    assert got[1].inspection_type == "cycle / initial"
    assert got[2].is_critical == 0
    assert "violation_code" not in clean.clean_inspections(df).columns


def test_clean_lots_boundaries(spark):
    rows = [
        _lot(bbl=1, yearbuilt=1800, assesstot=0.0, address=" 1 MAIN ST", borough="BK "),
        _lot(bbl=2, yearbuilt=1801, assesstot=1.0),
        _lot(bbl=3, yearbuilt=2025),
        _lot(bbl=4, yearbuilt=2026),
        _lot(bbl=0, yearbuilt=1900),
        _lot(bbl=None, yearbuilt=1900),
    ]
    got = clean.clean_lots(spark.createDataFrame(rows, schemas.LOTS)).orderBy("bbl").collect()
    assert [r.bbl for r in got] == [1, 2, 3, 4]
    assert [r.yearbuilt for r in got] == [None, 1801, 2025, None]
    assert got[0].assesstot is None and got[1].assesstot == 1.0
    assert got[0].address == "1 main st" and got[0].borough == "bk"


def test_scalar_rules(spark):
    df = spark.createDataFrame(
        [(13, 100000.0, "tex-mex"), (14, 500000.0, "café crème"), (27, 1000000.0, "STATEN ISLAND"),
         (28, 5000000.0, "o'brien's 2nd"), (None, None, None), (0, 99999.99, "")],
        "score int, value double, label string",
    )
    got = df.select(
        score_category(F.col("score")), value_band(F.col("value")), title_case(F.col("label"))
    ).collect()
    assert [tuple(r) for r in got] == [
        ("A (0-13)", "$100K-500K", "Tex-Mex"),
        ("B (14-27)", "$500K-1M", "Café Crème"),
        ("B (14-27)", "$1M-5M", "Staten Island"),
        ("C (28+)", "$5M+", "O'Brien'S 2Nd"),
        ("UNKNOWN", "Unknown", None),
        ("A (0-13)", "$0-100K", ""),
    ]


def test_building_age(spark):
    df = spark.createDataFrame([(2000,), (2021,), (None,)], "year int")
    got = [r[0] for r in df.select(building_age(F.col("year"), F.lit(D(2020, 1, 1)))).collect()]
    assert got[0] == pytest.approx(7305 / 365) and got[1] == 0.0 and got[2] is None


def _analysis_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.ANALYSIS)


def _analysis(camis, score, critical=1, grade="A", borough="Queens", cuisine="pizza",
              value=None, text="t", date=D(2020, 1, 1), name=None):
    row = {f.name: None for f in schemas.ANALYSIS.fields}
    row.update(camis=camis, restaurant_name=name or f"R{camis}", borough=borough,
               cuisine_description=cuisine, property_value=value, is_critical=critical,
               score=score, grade=grade, inspection_date=date, inspection_year=date.year,
               inspection_month=date.month, violation_description=text)
    return tuple(row[f.name] for f in schemas.ANALYSIS.fields)


def test_restaurant_minimums_and_anomaly_rules(spark):
    rows = []
    for score in (0, 11, 22, 33, 40):  # deviation above 10, rate 1.0: volatility wins
        rows.append(_analysis("a", score))
    for critical in (1, 1, 1, 0, 0, 0):  # rate exactly 0.5 is not above it
        rows.append(_analysis("b", 10, critical=critical))
    for _ in range(4):  # four rows are too few
        rows.append(_analysis("c", 99))
    stats = reports.restaurant_stats(_analysis_rows(spark, rows))
    got = {r.camis: r for r in stats.collect()}
    assert set(got) == {"a", "b"}
    assert got["a"].anomaly_type == "High Score Volatility" and got["a"].score_range == 40
    assert got["b"].anomaly_type == "Normal" and got["b"].critical_rate == 0.5


def test_cuisine_minimum_restaurants(spark):
    rows = [_analysis(str(i), 10, cuisine="kept") for i in range(20)]
    rows += [_analysis(f"x{i}", 10, cuisine="dropped") for i in range(19)]
    got = reports.cuisine_performance(_analysis_rows(spark, rows)).collect()
    assert [r.cuisine for r in got] == ["kept"]


def test_median_and_single_row_deviation(spark):
    rows = [_analysis("a", 1), _analysis("b", 2), _analysis("c", None, value=50.0)]
    borough = reports.borough_comparison(_analysis_rows(spark, rows)).collect()[0]
    assert borough.median_score == 1.5 and borough.total_inspections == 3
    band = reports.property_value_report(_analysis_rows(spark, rows)).collect()[0]
    assert band.total_inspections == 1 and band.score_volatility is None


def test_violation_labels_may_repeat(spark):
    long_a, long_b = "x" * 100 + "a", "x" * 100 + "b"
    rows = [_analysis("1", 1, text=long_a), _analysis("2", 1, text=long_b)]
    got = reports.violation_frequency(_analysis_rows(spark, rows)).collect()
    assert [r.violation_category for r in got] == ["x" * 100, "x" * 100]


def test_latest_per_visit_ties_and_idempotence(spark):
    base = dict(camis="1", dba="A", inspection_date=D(2020, 1, 1), score=10)
    rows = [
        _inspection(**base, grade_date=None, critical_flag="Critical", violation_code="1"),
        _inspection(**base, grade_date=D(2020, 1, 5), critical_flag="Not Critical", violation_code="2"),
        _inspection(**base, grade_date=D(2020, 1, 5), critical_flag="Critical", violation_code="3",
                    violation_description="b"),
        _inspection(**base, grade_date=D(2020, 1, 5), critical_flag="Critical", violation_code="4",
                    violation_description="a"),
    ]
    cleaned = clean.clean_inspections(spark.createDataFrame(rows, schemas.INSPECTIONS))
    once = clean.latest_per_visit(cleaned)
    got = once.collect()
    assert len(got) == 1 and got[0].is_critical == 1 and got[0].violation_description == "a"
    assert [tuple(r) for r in clean.latest_per_visit(once).collect()] == [tuple(got[0])]


def test_joins_keep_fan_out_and_unmatched_rows(spark):
    inspections = spark.createDataFrame(
        [
            _inspection(camis="1", dba="A", inspection_date=D(2020, 1, 1), score=1, bbl=10),
            _inspection(camis="2", dba="B", inspection_date=D(2020, 1, 1), score=1, bbl=None),
            _inspection(camis="3", dba="C", inspection_date=D(2020, 1, 1), score=1, bbl=99),
        ],
        schemas.INSPECTIONS,
    )
    lots = spark.createDataFrame(
        [_lot(bbl=10, assesstot=5.0, yearbuilt=1990), _lot(bbl=10, assesstot=7.0, yearbuilt=1990)],
        schemas.LOTS,
    )
    analysis = enrich.analysis_dataset(clean.clean_inspections(inspections), clean.clean_lots(lots))
    got = sorted((r.camis, r.property_value) for r in analysis.collect())
    assert got == [("1", 5.0), ("1", 7.0), ("2", None), ("3", None)]
    joined = enrich.latest_joined_per_name(inspections, lots).collect()
    assert [(r.camis, r.assesstot) for r in joined] == [("1", 5.0)]


def test_joined_names_without_fan_out_equals_full_join(spark):
    # Many inspections and several lots share one lot id; the newest row per
    # name must equal the one picked from the complete fan-out.
    inspections = spark.createDataFrame(
        [
            _inspection(camis=str(i % 3), dba=f"N{i % 2}", inspection_date=D(2020, 1, 1 + i % 4),
                        score=i, bbl=0 if i % 5 else 7)
            for i in range(40)
        ],
        schemas.INSPECTIONS,
    )
    lots = spark.createDataFrame(
        [_lot(bbl=0, assesstot=float(v), zipcode=str(9 - v)) for v in range(4)]
        + [_lot(bbl=7, assesstot=1.0), _lot(bbl=7, assesstot=None)],
        schemas.LOTS,
    )
    fast = enrich.latest_joined_per_name(inspections, lots)
    full = inspections.join(
        lots.where("assesstot IS NOT NULL").withColumnRenamed("zipcode", "lot_zipcode")
        .drop("address"), "bbl"
    )
    from platecheck.operators.ordering import ascending, first_per_group

    order = [F.col("inspection_date").desc_nulls_last(),
             *ascending([c for c in fast.columns if c not in ("dba", "inspection_date")])]
    slow = first_per_group(full.select(*fast.columns), ["dba"], order)
    assert_same_rows([tuple(r) for r in fast.collect()], [tuple(r) for r in slow.collect()])


def test_partitioning_does_not_change_results(spark, data_dir):
    from platecheck.sources.landing import read_inspections, read_lots

    tables = f"{data_dir}/odd"
    lots = clean.clean_lots(clean.distinct_rows(read_lots(spark, tables)))
    base = clean.clean_inspections(clean.distinct_rows(read_inspections(spark, tables)))
    shuffled = clean.clean_inspections(
        clean.distinct_rows(read_inspections(spark, tables).repartition(13, "score"))
    )
    a = reports.borough_comparison(enrich.analysis_dataset(base, lots))
    b = reports.borough_comparison(enrich.analysis_dataset(shuffled, lots.repartition(3)))
    assert_same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])


# ------------------------------------------------- known answers (published)


def test_known_findings(spark):
    bands = spark.createDataFrame(
        [("$0-100K", 26.920956, 0.558862), ("$100K-500K", 20.0, 0.563516),
         ("$500K-1M", 21.0, 0.556912), ("$1M-5M", 22.0, 0.565789), ("$5M+", 22.639572, 0.545746)],
        "property_value_range string, avg_score double, critical_rate double",
    )
    assert insights.property_score_gap(bands).collect()[0].gap == pytest.approx(4.2814, abs=1e-3)
    flagged = {r.property_value_range for r in insights.above_median_bands(bands).collect() if r.above_median}
    assert flagged == {"$100K-500K", "$1M-5M"}
    boroughs = spark.createDataFrame(
        [("Staten Island", 0.569577), ("Bronx", 0.551924), ("Queens", 0.56)],
        "borough string, critical_violation_rate double",
    )
    d = insights.borough_disparity(boroughs).collect()[0]
    assert (d.highest_borough, d.lowest_borough) == ("STATEN ISLAND", "BRONX")
    assert d.gap_points == pytest.approx(1.7653, abs=1e-3)
    cuisines = spark.createDataFrame(
        [("bangladeshi", 43.569731), ("donuts", 14.600081), ("pizza", 20.0)],
        "cuisine string, avg_score double",
    )
    s = insights.cuisine_spread(cuisines).collect()[0]
    assert (s.highest_cuisine, s.lowest_cuisine) == ("BANGLADESHI", "DONUTS")
    assert s.gap == pytest.approx(28.96965, abs=1e-3)


def test_known_yearly_rollup_and_trend(spark):
    monthly = spark.createDataFrame(
        [(2015, 9, 4, 29.0, 0.5), (2015, 10, 3, 4.0, 0.5), (2015, 11, 5, 10.8, 0.5),
         (2015, 12, 4, 21.0, 0.5), (2025, 1, 10, 27.5475, 0.5)],
        "inspection_year int, inspection_month int, num_inspections bigint, avg_score double, "
        "critical_rate double",
    )
    yearly = insights.yearly_trends(monthly)
    first = yearly.where("inspection_year = 2015").collect()[0]
    assert first.avg_score == pytest.approx(16.2) and first.num_inspections == 16
    trend = insights.trend_direction(yearly).collect()[0]
    assert trend.direction == "WORSENING" and trend.first_year == 2015
    assert trend.change == pytest.approx(11.3475, abs=1e-3)


def test_finding_guards(spark):
    one_year = spark.createDataFrame([(2020, 10.0)], "inspection_year int, avg_score double")
    assert insights.trend_direction(one_year).count() == 0
    assert insights.temporal_chart_data(
        one_year.selectExpr("*", "0.5 AS critical_rate", "50.0 AS critical_pct", "1L AS num_inspections")
    ).collect()[0].trend == "DECLINING"
    flat = spark.createDataFrame([(2020, 10.0), (2021, 10.0)], "inspection_year int, avg_score double")
    assert tuple(insights.trend_direction(flat).collect()[0]) == ("WORSENING", 0.0, 2020)
    no_band = spark.createDataFrame([("$5M+", 1.0)], "property_value_range string, avg_score double")
    assert insights.property_score_gap(no_band).count() == 0
    calm = spark.createDataFrame([("Normal",)], "anomaly_type string")
    assert insights.volatile_restaurant_count(calm).count() == 0
    counts = spark.createDataFrame(
        [("x" * 70, "x" * 70, 5, 2, 0.5)],
        "violation_text string, violation_category string, frequency bigint, "
        "restaurants_affected bigint, is_critical_rate double",
    )
    common = insights.most_common_violation(counts).collect()[0]
    assert common.label == "x" * 60 and common.frequency == 5


def test_min_max_scaling_of_equal_values_is_null(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", 3.0)], "label string, avg_score double")
    assert [r[0] for r in df.select(insights.min_max_scaled(F.col("avg_score"))).collect()] == [None, None]


def test_skew_split_join_equals_plain_join(spark, data_dir):
    from platecheck.operators.joins import hot_keys
    from platecheck.sources.landing import read_inspections, read_lots

    tables = f"{data_dir}/odd"
    raw = read_inspections(spark, tables)
    inspections = clean.clean_inspections(clean.distinct_rows(raw))
    lots = clean.clean_lots(clean.distinct_rows(read_lots(spark, tables)))
    hot = hot_keys(raw.where(F.col("bbl") > 0), "bbl", raw.count() // 200)
    assert hot.count() >= 1  # the shared food-hall lot id
    plain = enrich.analysis_dataset(inspections, lots)
    split = enrich.analysis_dataset(
        inspections, lots, lot_row_bound=10**9, hot_lot_ids=hot, max_broadcast_rows=0
    )
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin LeftOuter" not in plan or "_salt" in plan
    assert_same_rows([tuple(r) for r in split.collect()], [tuple(r) for r in plain.collect()])


def test_fan_out_join_then_newest_per_name(spark, data_dir):
    from platecheck.operators.ordering import ascending, first_per_group
    from platecheck.sources.landing import read_inspections, read_lots

    tables = f"{data_dir}/odd"
    inspections = clean.distinct_rows(read_inspections(spark, tables))
    lots = clean.distinct_rows(read_lots(spark, tables))
    full = enrich.join_assessed_lots(inspections, lots)
    order = [F.col("inspection_date").desc_nulls_last(),
             *ascending([c for c in full.columns if c not in ("dba", "inspection_date")])]
    slow = first_per_group(full, ["dba"], order)
    fast = enrich.latest_joined_per_name(inspections, lots)
    assert_same_rows([tuple(r) for r in fast.collect()], [tuple(r) for r in slow.collect()])


def test_repeat_violations_need_consecutive_visits(spark):
    d1, d2, d3 = D(2020, 1, 1), D(2020, 3, 1), D(2020, 6, 1)
    rows = [
        _analysis("r", 10, text="t", date=d1), _analysis("r", 10, text="t", date=d2),
        _analysis("r", 10, text="t", date=d3), _analysis("r", 10, text="u", date=d1),
        _analysis("r", 10, text="v", date=d2), _analysis("r", 10, text="u", date=d3),
        _analysis("r", 10, text="t", date=d3),  # the same citation twice in one visit
        _analysis("s", 10, text="t", date=d2),
    ]
    got = sorted(tuple(r) for r in reports.repeat_violations(_analysis_rows(spark, rows)).collect())
    assert got == [("r", "t", 2, d2, d3)]


def test_invariants_on_odd_tables(spark, data_dir):
    from platecheck.plans import analysis as plans
    from platecheck.sources.landing import read_inspections, read_lots

    tables = f"{data_dir}/odd"
    table = plans.analysis_data(spark, tables)
    monthly = plans.monthly_trends(spark, tables)
    assert monthly.agg(F.sum("num_inspections")).first()[0] == table.count()
    yearly = plans.yearly_trends(spark, tables)
    assert yearly.agg(F.sum("num_inspections")).first()[0] == table.count()

    distinct = clean.distinct_rows(read_inspections(spark, tables))
    assert clean.distinct_rows(distinct).count() == distinct.count()
    lots = clean.distinct_rows(read_lots(spark, tables))
    once = enrich.latest_joined_per_name(distinct, lots)
    twice = enrich.latest_joined_per_name(once.select(*schemas.INSPECTION_FIELDS), lots)
    assert_same_rows([tuple(r) for r in twice.collect()], [tuple(r) for r in once.collect()])

    reordered = read_inspections(spark, tables).orderBy(F.rand(7)).repartition(5)
    a = reports.restaurant_stats(
        enrich.analysis_dataset(clean.clean_inspections(clean.distinct_rows(reordered)), clean.clean_lots(lots))
    )
    assert_same_rows([tuple(r) for r in a.collect()],
                     [tuple(r) for r in plans.restaurant_stats(spark, tables).collect()])


def test_split_paths_of_name_join_and_coverage_equal_plain(spark, data_dir):
    from platecheck.operators import audits
    from platecheck.operators.joins import hot_keys
    from platecheck.sources.landing import read_inspections, read_lots

    tables = f"{data_dir}/odd"
    raw = read_inspections(spark, tables)
    hot = hot_keys(raw.where(F.col("bbl") > 0), "bbl", raw.count() // 200)
    distinct = clean.distinct_rows(raw)
    lots = clean.distinct_rows(read_lots(spark, tables))
    plain = enrich.latest_joined_per_name(distinct, lots)
    split = enrich.latest_joined_per_name(distinct, lots, lot_row_bound=10**9, hot_lot_ids=hot)
    assert_same_rows([tuple(r) for r in split.collect()], [tuple(r) for r in plain.collect()])
    recent = enrich.recent_inspections(clean.clean_inspections(distinct))
    cleaned = clean.clean_lots(lots)
    a = audits.unmatched_lot_coverage(recent, cleaned)
    b = audits.unmatched_lot_coverage(recent, cleaned, lot_row_bound=10**9, hot_lot_ids=hot)
    assert_same_rows([tuple(r) for r in b.collect()], [tuple(r) for r in a.collect()])


def test_grade_changes_between_graded_visits(spark):
    rows = [
        _analysis("r", 10, grade="B", date=D(2019, 5, 1)),
        _analysis("r", 10, grade="A", date=D(2020, 1, 1)),
        _analysis("r", 10, grade="A", date=D(2020, 1, 1)),  # the same visit joined to two lots
        _analysis("r", 10, grade=None, date=D(2020, 3, 1)),
        _analysis("r", 10, grade="C", date=D(2020, 6, 1)),
        _analysis("s", 10, grade="A", date=D(2020, 2, 1)),
    ]
    got = sorted(tuple(r) for r in reports.grade_change_after_reinspection(_analysis_rows(spark, rows)).collect())
    assert got == [("Queens", 2020, "improved", 1), ("Queens", 2020, "worsened", 1)]


def test_reinspection_intervals(spark):
    rows = [
        _analysis("r", 30, date=D(2020, 1, 1)),
        _analysis("r", 30, date=D(2020, 1, 1)),  # the same visit joined to two lots
        _analysis("r", None, date=D(2020, 1, 11)),
        _analysis("r", 40, date=D(2020, 2, 1)),
        _analysis("s", 28, date=D(2020, 5, 1)),
        _analysis("s", 27, date=D(2020, 5, 5)),
    ]
    got = reports.reinspection_interval_report(_analysis_rows(spark, rows)).collect()
    assert [tuple(r) for r in got] == [("Queens", 2020, 3, 2, 7.0, 7.0)]
