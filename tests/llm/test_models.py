"""Trained operations by held-out accuracy; vectors and captures against
results worked out by hand or by brute force."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from platecheck.llm import embeddings, quality, revisits, toxicity
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def judged(spark):
    """Invented documents of which a third is junk and a fifth is abusive."""
    pick, rows = np.random.default_rng(5), []
    for i in range(900):
        text, good, abuse = prose(1000 + i, 60), i % 3 > 0, i % 5 == 0
        if not good:
            text = [text.upper().replace(" ", "!! "), text.replace(" ", "$$$ "), "again " * 60][i // 3 % 3]
        if abuse:
            text += " " + " ".join(pick.choice(["nastyword", "vileword", "foulword"], 2))
        rows.append((i, text, good, abuse, abuse and "nasty" in text))
    rows += [(2000, None, False, False, False), (2001, "", False, False, False)]
    return spark.createDataFrame(rows, "doc_id long, text string, good boolean, abuse boolean, nasty boolean")


def test_quality_without_labels(judged):
    weights = quality.fit_quality(judged.where("doc_id % 2 = 0"))
    scored = quality.score_quality(judged.where("doc_id % 2 = 1"), weights).join(judged, "doc_id")
    right = scored.agg(F.avg(((F.col("quality") >= 0.5) == F.col("good")).cast("int"))).first()[0]
    assert right > 0.97
    kept = quality.keep_good(judged.withColumn("quality", F.lit("clash")), weights)
    assert kept.columns == [*judged.columns, "quality"] and kept.where("doc_id >= 2000").count() == 0


def test_copies_do_not_fill_the_quality_sample(spark, monkeypatch):
    texts = [prose(i, 40) for i in range(30)]
    docs = spark.createDataFrame([(t,) for t in [*texts, *texts[:1] * 300]], "text string")
    learnt, fit = [], quality.fit_logistic
    monkeypatch.setattr(quality, "fit_logistic", lambda features, *a, **k: learnt.append(features) or fit(features, *a, **k))
    quality.fit_quality(docs)
    assert len(learnt[0]) == len(np.unique(learnt[0], axis=0)) == len(texts)


def test_labeller_accuracies():
    """Three labellers that are right in 95, 90 and 80 % of cases."""
    pick = np.random.default_rng(1)
    truth, rates = pick.random(20_000) < 0.7, (0.95, 0.9, 0.8)
    given = np.stack([np.where(pick.random(len(truth)) < r, truth, ~truth) for r in rates], 1).astype(int)
    patterns, counts = np.unique(given, axis=0, return_counts=True)
    _, table = quality.estimate_accuracies(patterns, counts)
    assert table[1, :, quality.GOOD] == pytest.approx(rates, abs=0.03)
    assert table[0, :, quality.BAD] == pytest.approx(rates, abs=0.03)


def test_toxicity_chain(judged):
    chain = toxicity.fit_chain(judged.where("doc_id % 2 = 0"), ["nasty", "abuse"])
    scored = toxicity.score_chain(judged.where("doc_id % 2 = 1"), chain)
    assert scored.columns == ["doc_id", "nasty", "abuse"]
    wanted = {r.doc_id: r for r in judged.collect()}
    assert np.mean([(r.abuse >= 0.5) == wanted[r.doc_id].abuse for r in scored.collect()]) > 0.98
    assert np.mean([(r.nasty >= 0.5) == wanted[r.doc_id].nasty for r in scored.collect()]) > 0.98


def test_kinds_of_toxic_documents(spark):
    """Two made-up vocabularies of abuse, of which only the toxic label is known."""
    pick, rows = np.random.default_rng(6), []
    vocabularies = [[f"nasty{k}x" for k in range(6)], [f"odious{k}x" for k in range(6)]]
    for i in range(3000):
        abuse = " ".join(pick.choice(vocabularies[i % 2], 4)) if i % 3 == 0 else ""
        rows.append((i, prose(9000 + i, 40) + " " + abuse, i % 3 == 0, "clash"))
    docs = spark.createDataFrame([*rows, rows[0], (None, None, None, None)], "doc_id long, text string, toxic boolean, kind_1 string")
    chain = toxicity.fit_chain(docs.where("doc_id < 2000"), ["toxic"], kinds=2)
    scored = toxicity.score_chain(docs, chain)
    assert scored.columns == ["doc_id", "kind_1", "kind_2", "toxic"] and scored.count() == 3002
    unseen = scored.where("doc_id >= 2000").collect()
    assert np.mean([(r.toxic >= 0.5) == (r.doc_id % 3 == 0) for r in unseen]) > 0.97
    first = {r.doc_id % 2: r.kind_1 >= 0.5 for r in unseen if r.doc_id % 3 == 0}
    assert first[0] != first[1]
    assert np.mean([(r.kind_1 >= 0.5, r.kind_2 >= 0.5) == (first[r.doc_id % 2], not first[r.doc_id % 2]) for r in unseen if r.doc_id % 3 == 0]) > 0.95


def test_models_of_empty_tables(judged):
    none = judged.limit(0)
    assert quality.score_quality(judged, quality.fit_quality(none)).count() == judged.count()
    assert toxicity.score_chain(judged, toxicity.fit_chain(none, ["abuse"])).count() == judged.count()


def test_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 40)
    monkeypatch.setattr(embeddings, "CELL_ROWS", 50)
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + pick.normal(size=16) * 0.15 * (i % 4)).tolist(), i % 30 % 2) for i in range(400)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1e200] * 16, [1e200] * 16]
    rows += [(500 + i, v, 0) for i, v in enumerate(odd)] + [(600, rows[0][1], None), (601, rows[0][1], 0), (602, [1.0, 2.0], 0), (603, [2.0, 4.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit(1))
    root, links = {r[0]: r[0] for r in rows}, Counter()
    usable = [(i, np.array(v) / max(map(abs, v)), k) for i, v, k in rows if k is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    pairs = [(a, b) for a, u, k in usable for b, v, m in usable if a != b and k == m and len(u) == len(v) and u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.93]
    for _ in range(20):
        for a, b in pairs:
            root[a] = min(root[a], root[b])
    links.update(a for a, _ in pairs)
    got = embeddings.near_duplicate_vectors(vectors).collect()
    assert len(got) == len(rows)
    assert sum(r.n_links for r in got) >= 0.98 * len(pairs) and all(r.n_links <= links[r.vec_id] for r in got)
    assert np.mean([r.component_id == root[r.vec_id] for r in got]) > 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_frequent_and_unusable_vectors(spark):
    """Half of all rows share one vector, signed zeros and all, and many have none."""
    rows = [(i, [0.0 if i % 4 else -0.0, 1.0], "a") for i in range(0, 4000, 2)] + [(i, None, "a") for i in range(1, 3000, 2)]
    vectors = spark.createDataFrame([*rows, (9000, [1.0, 0.0], "a")], "vec_id long, embedding array<double>, label string")
    got = Counter((r.n_links, r.component_id == 0, r.kept) for r in embeddings.near_duplicate_vectors(vectors).collect())
    assert got == {(1999, True, False): 1999, (1999, True, True): 1, (0, False, True): 1501}
    assert embeddings.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_revisits(spark):
    start = datetime(2025, 1, 1)

    def record(name, kind, url, day, headers, payload=None):
        return name, kind, url, start + timedelta(days=day), headers, payload

    page = "https://www.Site.example/a/?b=2&a=1&utm_source=x#top"
    rows = [
        record("r1", "response", page, 0, {"etag": '"1"', "content-length": "5", "date": "0"}, "first"),
        record("r2", "response", "http://site.example:80/a?a=1&b=2", 10, {"last-modified": "t"}, "second"),
        record("r2", "response", "http://site.example:80/a?a=1&b=2", 10, {"last-modified": "t"}, "second"),
        record("v0", "revisit", page, 0, {}),
        record("v1", "revisit", page, 5, {"etag": 'W/"1"', "content-length": "0", "date": "5"}),
        record("v2", "revisit", page, 6, {"etag": '"2"'}),
        record("v3", "revisit", page, 11, {"etag": '"2"', "last-modified": "t"}),
        record("v4", "revisit", page, 12, None),
        record("v5", "revisit", "http://other.example/a", 12, {}),
        record("v6", "revisit", None, 12, {}),
        record(None, "response", page, 11, {}, "no id"),
    ]
    kinds = "record_id string, kind string, url string, fetched_at timestamp, headers map<string,string>, payload string"
    records = spark.createDataFrame(rows, kinds).withColumn("page", F.lit("clash"))
    got = {r.record_id: (r.outcome, r.response_id, r.headers, r.payload) for r in revisits.resolve_revisits(records).collect()}
    assert got == {
        "v0": ("no earlier response", None, None, None),
        "v1": ("resolved", "r1", {"etag": 'W/"1"', "content-length": "5", "date": "5"}, "first"),
        "v2": ("changed", "r1", None, None),
        "v3": ("resolved", "r2", {"etag": '"2"', "last-modified": "t"}, "second"),
        "v4": ("resolved", "r2", {"last-modified": "t"}, "second"),
        "v5": ("no earlier response", None, None, None),
    }
    assert revisits.resolve_revisits(records.limit(0)).count() == 0


def test_many_revisits_of_one_page(spark):
    # Made-up captures: pages that differ in a parameter, one visited very often.
    kinds = "record_id string, kind string, url string, fetched_at timestamp, headers map<string,string>, payload string"
    urls = ["http://site.example/a?ref=main", "http://site.example/a?ref=dev"]
    rows = [(f"r{k}", "response", url, datetime(2025, 1, 1), {}, url) for k, url in enumerate(urls)]
    rows += [(f"v{k}", "revisit", urls[k % 100 == 0], datetime(2025, 1, 2), {}, None) for k in range(3000)]
    found = revisits.resolve_revisits(spark.createDataFrame(rows, kinds))
    assert found.where("outcome = 'resolved' and payload = url").count() == found.count() == 3000


def test_pipeline_keeps_the_columns(spark, data_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    columns, n = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
        assert docs.columns == columns and 0 < (left := docs.count()) <= n
        n = left
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert packed.select("doc_id").distinct().count() == n
