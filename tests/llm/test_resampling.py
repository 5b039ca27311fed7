"""Resampling toward a target against a plain version."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from platecheck.llm import crc, resampling


def features(text):
    data = re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode())
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", data)
    runs = [b" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run) % 10_000 for run in runs]


def test_checksums_of_runs():
    data = np.frombuffer(np.random.default_rng(1).bytes(300_000), np.uint8)
    lengths = np.array([0, 1, 5, 63, 64, 65, 127, 128, 4_097, 70_000])
    starts = np.arange(10) * 13
    crcs = crc.crc_of_runs(data, starts, lengths)
    assert crcs.tolist() == [zlib.crc32(data[s : s + n]) for s, n in zip(starts, lengths)]
    joined = crc.join_crcs(crcs, crcs[::-1].copy(), lengths[::-1].copy())
    parts = [data[s : s + n].tobytes() for s, n in zip(starts, lengths)]
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in zip(parts, parts[::-1])]


def test_buckets_of_odd_texts():
    texts = ["", None, "One", "a-b C", " x\ty ", "é ß9" + "z" * 200 + " q", "w", "…"]
    buckets, owners, n_words = resampling.feature_buckets(pa.array(texts))
    assert n_words.tolist() == [features(t)[0] for t in texts]
    for i, text in enumerate(texts):
        assert sorted(buckets[owners == i]) == sorted(features(text)[1])


def plain_resample(rows, target, percent, min_words):
    t, s = Counter(), Counter()
    for text in target:
        t.update(features(text)[1])
    for _, text in rows:
        s.update(features(text)[1])
    n_t, n_s = sum(t.values()), sum(s.values())
    scored = []
    for doc_id, text in rows:
        n, buckets = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (n_s + 10_000) / ((s[b] + 1) * (n_t + 10_000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc_id, n, len(buckets), weight, score))
    best = sorted((r for r in scored if r[1] >= min_words), key=lambda r: (-r[4], math.inf if r[0] is None else r[0]))
    drawn = best[: len(best) * percent // 100]
    return Counter([(*r, k + 1) for k, r in enumerate(drawn)] + [(*r, None) for r in best[len(drawn) :]] + [(*r, None) for r in scored if r[1] < min_words])


def test_ranks_match_the_plain_version(spark, docs, texts):
    target = [texts[3][1], texts[9][1], None, "Two words"]
    frame = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (5, 40, 100):
        ranked = resampling.resample(docs, frame, percent)
        got = Counter(map(tuple, ranked.select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()))
        assert got == plain_resample(texts, target, percent, 20)
    assert resampling.drawn_documents(docs, ranked).where("text is null").isEmpty()


def test_ties_and_empty_tables(spark, docs):
    same = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(7).alias("score"), (F.col("id") % 2 == 0).alias("ok"))
    ranked = resampling.rank_best(same, F.col("ok"), 10).where("rank is not null").orderBy("rank").collect()
    assert [(r.doc_id, r["rank"]) for r in ranked] == [(2 * k, k + 1) for k in range(50)]
    assert resampling.resample(docs.limit(0), docs.limit(0)).isEmpty()
