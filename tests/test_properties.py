"""Property tests: title case and JSON field conversion against plain
Python statements of the same rules, over generated inputs.  Each example
is a whole batch of values checked in one Spark job."""

from __future__ import annotations

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platecheck.functions.columns import title_case
from platecheck.operators.messages import decode_inspections, with_rejection_reason
from tests import brute

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

def _title_case(text: str) -> str:
    out = []
    for run in re.findall(r"[^\W\d_]+|(?:[\W\d_])+", text):
        out.append(run[0].upper() + run[1:].lower() if run[0].isalpha() else run)
    return "".join(out)


words = st.text(
    alphabet=st.sampled_from(list("abcXYZéçÉ -/'&0123456789")), min_size=0, max_size=20
)


@SETTINGS
@given(st.lists(words, min_size=1, max_size=60))
def test_title_case_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(title_case(F.col("s"))).collect()]
    assert got == [_title_case(v) for v in values]


scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.sampled_from(["12", "12.0", "12.5", "-2.5", " 7 ", "n/a", "", "1e3", "2024-03-05",
                     "2024-03-05T10:00:00.000", "2024-02-30", "3000010001.00000000"]),
    st.text(max_size=8),
)
records = st.dictionaries(
    st.sampled_from(["camis", "dba", "score", "bbl", "inspection_date", "grade_date", "boro", "x"]),
    scalars,
    max_size=8,
)


@SETTINGS
@given(st.lists(records, min_size=1, max_size=60))
def test_decoding_matches_rules(spark, objects):
    rows = [(json.dumps(o).encode("utf-8"), "t", 0, i) for i, o in enumerate(objects)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")
    assert all(r.reason is None for r in with_rejection_reason(df).collect())
    got = {r.offset: tuple(r)[3:] for r in decode_inspections(df).collect()}
    for i, obj in enumerate(objects):
        expected = tuple(brute.decode_inspection(json.loads(json.dumps(obj))))
        for j, (a, b) in enumerate(zip(got[i], expected)):
            if isinstance(b, str) and isinstance(obj.get(brute.INSPECTION_ORDER[j]), float):
                assert float(a) == float(b)
            else:
                assert a == b, (obj, j, a, b)


plain_strings = st.text(alphabet=st.sampled_from(list("xyzXYZé -/")), min_size=0, max_size=6)
elements = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(-1000, 1000), plain_strings),
    lambda inner: st.one_of(
        st.lists(inner, max_size=3),
        st.dictionaries(st.sampled_from(["camis", "a", "b"]), inner, max_size=3),
    ),
    max_leaves=6,
)


@SETTINGS
@given(st.lists(elements, min_size=0, max_size=25), st.booleans())
def test_feed_elements_match_python_with_and_without_repeated_keys(spark, items, repeat_key):
    from platecheck.operators import feed
    from platecheck.schemas import FEED_PAGES

    body = json.dumps(items)
    expected = list(items)
    if repeat_key:
        # A made-up record that repeats a key; the last value wins.
        body = '[{"camis": "1", "camis": "2"}' + ("," if items else "") + body[1:]
        expected = [{"camis": "2"}, *items]
    pages = spark.createDataFrame(
        [("inspections", 1, 0, 100, 1, 200, None, body), ("inspections", 1, 100, 100, 1, 200, None, "[]")],
        FEED_PAGES,
    )
    got = sorted((r.position, r.element, r.is_object) for r in feed.feed_elements(pages).collect())
    assert [json.loads(e) for _, e, _ in got] == expected
    assert [o for _, _, o in got] == [isinstance(x, dict) for x in expected]
