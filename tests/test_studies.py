"""Studies beyond the reports: quality, hand-worked and brute-force cases."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from platecheck import schemas
from platecheck.operators import chains, comparisons, history
from platecheck.plans import analysis, studies
from platecheck.sources.landing import new_location, replace_table
from tests.compare import assert_same_rows


def brier(rows, share=None):
    return sum(((r.risk if share is None else share) - r.is_bad) ** 2 for r in rows) / len(rows)


def test_risk_beats_the_average(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    rows = studies.next_visit_risk(spark, tables).collect()
    past = analysis.visit_score_history(spark, tables).where("inspection_date < '2024-01-01'")
    share = past.agg(F.avg((F.col("score") >= 28).cast("int"))).first()[0]
    assert brier(rows) <= 0.9 * brier(rows, share)
    assert all(0 <= r.risk <= 1 for r in rows)


def test_risk_doesnt_know_the_visit_itself(spark, data_dir):
    table = replace_table(analysis.analysis_data(spark, f"{data_dir}/sf0.001"), new_location(spark, "analysis"))
    day = table.where("score is not null").agg(F.max("inspection_date")).first()[0]
    own = F.col("inspection_date") == F.lit(day)
    changed = table.withColumn("score", F.when(own, 99).otherwise(F.col("score")))
    changed = changed.withColumn("grade", F.when(own, "C").otherwise(F.col("grade")))
    before, after = (
        {(r.camis, r.inspection_date): r for r in history.next_visit_risk(history.visits_with_history(t)).collect()}
        for t in (table, changed)
    )
    assert {k: r.risk for k, r in before.items()} == pytest.approx({k: r.risk for k, r in after.items()})
    assert any(after[k].is_bad != before[k].is_bad for k in before)


def test_risk_without_a_past(spark):
    rows = [("1", dt.date(2024, 5, 1), 30, None)]
    table = spark.createDataFrame([], schemas.ANALYSIS).select("camis", "inspection_date", "score", "grade").union(
        spark.createDataFrame(rows, "camis string, inspection_date date, score int, grade string")
    )
    for name in ("cuisine_description", "property_value", "building_age_at_inspection"):
        table = table.withColumn(name, F.lit(None).cast(schemas.ANALYSIS[name].dataType))
    assert [r.risk for r in history.next_visit_risk(history.visits_with_history(table)).collect()] == [0.5]


def test_waiting_curve_by_hand(spark):
    # One restaurant has its next poor visit after 10 days; one was seen for 4
    # days, one for 20, both without another; one was never seen again.
    days = [("a", 0, 30), ("a", 10, 40), ("b", 0, 28), ("b", 4, 3), ("c", 0, 50), ("c", 20, 27), ("d", 0, 60), ("e", 3, 5)]
    rows = [(c, "Queens", dt.date(2020, 1, 1) + dt.timedelta(d), s) for c, d, s in days]
    visits = spark.createDataFrame(rows, "camis string, boro string, inspection_date date, score int")
    curve = history.time_to_next_poor_visit(visits).collect()
    assert [tuple(r) for r in curve] == [("Queens", 10, 2, 1, 0.5)]


def cheapest_cuts(values, shortest):
    """All ways to cut a series, tried one by one."""
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2
    best = None
    for count in range(n // shortest):
        for cuts in combinations(range(1, n), count):
            edges = [0, *cuts, n]
            parts = list(zip(edges, edges[1:]))
            if min(b - a for a, b in parts) < shortest:
                continue
            total = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in parts) + 2 * noise * np.log(n) * count
            if best is None or total < best[0] - 1e-9:
                best = total, [0, *cuts]
    return best[1]


def test_cuts_are_the_cheapest():
    pick = np.random.default_rng(5)
    for n in (1, 2, 5, 6, 9, 14, 17):
        for shift in (0, 1, 5):
            values = pick.normal(size=n) + shift * (np.arange(n) > n // 2) - shift * (np.arange(n) > 3 * n // 4)
            expected = cheapest_cuts(values, 3) if n >= 6 else [0]
            assert comparisons.cut_series(values, 3) == expected
    assert comparisons.cut_series(np.full(60, 7.3)) == [0]
    assert comparisons.cut_series(np.repeat([10.0, 20.0, 12.0], 20) + np.tile([0.0, 0.5], 30)) == [0, 20, 40]


def test_trend_segments_cover_the_months(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    segments = studies.trend_breaks(spark, tables).collect()
    monthly = analysis.analysis_data(spark, tables).dropna(subset=["cuisine_description", "score"])
    counts = monthly.groupBy("cuisine_description").agg(F.count_distinct("inspection_year", "inspection_month").alias("n"))
    covered = {}
    for r in segments:
        covered[r.cuisine_description] = covered.get(r.cuisine_description, 0) + r.num_months
        assert (r.change is None) == (r.segment == 1)
    assert covered == {r.cuisine_description: r.n for r in counts.collect()}


def test_rolling_years_are_close_to_exact(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    periods = {(r.month_end, r.borough): r for r in studies.rolling_year_overview(spark, tables).collect()}
    rows = analysis.analysis_data(spark, tables).where("borough is not null").select("borough", "camis", "score", "inspection_date")
    exact = {}
    for r in rows.collect():
        month = r.inspection_date.year * 12 + r.inspection_date.month - 1
        for m in range(month, month + 12):
            exact.setdefault((m, r.borough), []).append(r)
    last = max(r.inspection_date for group in exact.values() for r in group)
    exact = {k: v for k, v in exact.items() if k[0] <= last.year * 12 + last.month - 1}
    assert len(periods) == len(exact)
    for (end, borough), r in periods.items():
        group = exact[end.year * 12 + end.month - 1, borough]
        scores = np.array([x.score for x in group if x.score is not None])
        camis = len({x.camis for x in group})
        assert r.num_rows == len(group) and abs(r.approx_restaurants - camis) <= 0.05 * camis
        assert (scores < r.approx_median_score).mean() <= 0.52 and (scores > r.approx_median_score).mean() <= 0.52


def brute_chains(names, shortest):
    core = {n: "".join(c for c in unicodedata.normalize("NFD", n.upper()) if c.isalpha() or c.isdecimal()) for _, n in names}
    core = {n: c for n, c in core.items() if c}

    def near(a, b):
        if a == b:
            return True
        if min(len(a), len(b)) < shortest or abs(len(a) - len(b)) > 1:
            return False
        if len(a) == len(b):
            other = [(x, y) for x, y in zip(a, b) if x != y]
            return len(other) == 1 and other[0][0].isalpha() and other[0][1].isalpha()
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1 :] == short and long[i].isalpha() for i in range(len(long)))

    group = {n: n for n in core}
    for a, b in combinations(core, 2):
        if near(core[a], core[b]):
            old, new = group[a], group[b]
            group = {n: new if g == old else g for n, g in group.items()}
    out = []
    for n, g in group.items():
        chain = [m for m in group if group[m] == g]
        places = {m: len({c for c, x in names if x == m}) for m in chain}
        best = min(chain, key=lambda m: (-places[m], m))
        out.append((n, best, len({c for c, x in names if x in chain})))
    return out


def test_spellings_match_brute_force(spark):
    # Made-up names with planted typing errors.
    pick = random.Random(3)
    names = [("1", None), (None, "Nobody"), ("2", " -- "), ("3", "Café  Olé No 7"), ("4", "CAFE OLE NO7"), ("5", "CAFE OLE NO8")]
    for k in range(250):
        name = pick.choice(["Bean & Bagel Co", "Noodle Bar", "Taco Town", "Old Oven 12", "Grill", "Golden Wok House"])
        at = pick.randrange(len(name))
        name = pick.choice([name, name.lower(), name[:at] + name[at + 1 :], name[:at] + "X" + name[at:], name[:at] + "Q" + name[at + 1 :]])
        names.append((str(pick.randrange(60)), name))
    rows = spark.createDataFrame(names, "camis string, dba string")
    expected = brute_chains([(c, n) for c, n in names if c and n], 8)
    assert_same_rows([tuple(r) for r in chains.chain_name_spellings(rows).collect()], expected)
