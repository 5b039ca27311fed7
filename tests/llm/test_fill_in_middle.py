"""Rearranged documents against a plain version and an exact round trip."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from platecheck.llm.fill_in_middle import fill_in_middle, restore_text
from platecheck.llm.rank_index import RankIndex


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(units)
    if text == "" or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_rearranged_and_restored(spark, texts):
    odd = ["<P", "S><M", "a<P>b", "<<S", "日本語 und Ännchen", "\x00\n\r\n", "🙂🙂x", "a" * 100_000 + "." * 100_000 + "é" * 50_000, "<<<>>>" * 9]
    rows = [*texts, *((1000 + i, odd[i % len(odd)]) for i in range(300))]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, output string, n int")
    made = fill_in_middle(docs)
    assert Counter(map(tuple, made.collect())) == Counter(plain_version(*r) for r in rows)
    assert {r.form for r in made.select("form").distinct().collect()} == {"plain", "psm", "spm"}
    restored = made.select("doc_id", restore_text(F.col("output"), F.col("form"))).collect()
    assert Counter(map(tuple, restored)) == Counter((i, t or "") for i, t in rows)
    assert fill_in_middle(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("most", [0, 1, 9, 1000, 10**7])
def test_index_is_exact(most):
    pick = np.random.default_rng(most)
    for n in (0, 1, 2, 3, 1000, 70_001):
        values = np.cumsum(pick.integers(0, most + 1, n))
        values[n // 3 :] += 5 * most
        index = RankIndex(values)
        assert (index[np.arange(n)] == values).all()
        assert len(index.starts) <= 1 + n // 500 or most > 9
