"""Document operations against brute-force versions on small, odd tables."""

from __future__ import annotations

import hashlib
import math
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from platecheck.llm import decontamination, language_model, line_dedup, near_duplicates, packing, token_counts
from platecheck.llm.hot_keys import join_evenly
from platecheck.llm.words import NOT_ALPHANUMERIC, hash_words


def words(text):
    return (text or "").encode().lower().split()


def first_fit(lengths, capacity):
    """The sequences that first fit by falling length takes."""
    room = []
    for length in sorted(lengths, reverse=True):
        at = next((i for i, free in enumerate(room) if free >= length), None)
        if at is None:
            room.append(capacity - length)
        else:
            room[at] -= length
    return len(room)


def test_packing_round_trip(docs, texts, tokenizer):
    packed = packing.pack_pieces(packing.cut_documents(docs, tokenizer, 256), 256)
    rows = packed.collect()
    encode = Tokenizer.from_file(tokenizer).encode
    expected = Counter((i, tuple(encode(t or "", add_special_tokens=False).ids) + (0,)) for i, t in texts)
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id, r.piece].append(r)
    for (doc_id, ids), times in expected.items():
        own = [pieces[doc_id, k] for k in range(math.ceil(len(ids) / 256))]
        assert all(len(p) == times for p in own)
        assert [x for p in own for x in p[0].token_ids] == list(ids)
        assert all(p[0].length == 256 for p in own[1:]) and own[0][0].start == 0
    sequences = packing.build_sequences(packed).collect()
    assert sum(len(s.token_ids) for s in sequences) == sum(r.length for r in rows)
    assert max(len(s.token_ids) for s in sequences) <= 256
    assert len(sequences) <= first_fit([r.length for r in rows], 256)


def test_packing_plan_beats_best_fit_where_that_is_poor():
    counts = np.zeros(2049, np.int64)
    counts[[1044, 553, 532, 471]] = [600, 600, 600, 1200]
    plan = packing.plan_layouts(counts)
    assert sum(np.bincount(p.lengths, minlength=2049) * p.copies for p in plan).tolist() == counts.tolist()
    assert sum(p.copies for p in plan) < 920  # best fit alone takes 1100; 900 are needed


def test_packing_program_places_most_pieces():
    # Made-up lengths: many short documents, few long ones, and whole pieces.
    pick = np.random.default_rng(4)
    lengths = np.minimum(np.exp(pick.normal(5.6, 1.2, 40_000)).astype(int) + 1, 2048)
    for times in (1, 1000):
        counts = np.bincount(lengths, minlength=2049) * times
        program = packing.solve_configurations(counts)
        assert sum(len(layout.lengths) * layout.copies for layout in program) > 0.9 * counts.sum()
        bound = -(-(counts * np.arange(2049)).sum() // 2048)
        assert sum(layout.copies for layout in packing.plan_layouts(counts)) <= bound * 1.0001 + 1
    few = np.zeros(2049, np.int64)
    few[[700, 900, 3]] = [1000, 1001, 7]
    assert sum(len(layout.lengths) * layout.copies for layout in packing.solve_configurations(few)) >= 2000


def test_token_counts(docs, texts, tokenizer):
    encode = Tokenizer.from_file(tokenizer).encode
    got = Counter(tuple(r) for r in token_counts.count_tokens(docs, tokenizer, 100).collect())
    lengths = [(i, len((t or "").encode()), len(encode(t or "", add_special_tokens=False).ids)) for i, t in texts]
    assert got == Counter((*x, x[2] > 100) for x in lengths)


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_passages(spark, docs, texts, block_bytes):
    long = dict(texts)[43]
    items = [(1, " ".join(long.split()[50:90])), (2, "nothing like it"), (3, "TWO-words!"), (4, None), (5, ""), (5, texts[8][1]), (7, " ".join(long.split()[60:75]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    expected = Counter()
    for i, text in texts:
        own, hit, found = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            n = min(10, len(p))
            windows = {tuple(p[k : k + n]) for k in range(len(p) - n + 1)} if n else set()
            for k in range(len(own) - n + 1) if n else []:
                if tuple(own[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found.add(item)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        expected[i, len(own), len(hit), len(found), digest, bool(hit)] += 1
    rows = decontamination.find_passages(docs, benchmark, block_bytes=block_bytes)
    got = decontamination.summarize_passages(rows)
    assert Counter(tuple(r) for r in got.collect()) == expected
    clean = decontamination.remove_contaminated(docs, benchmark, block_bytes=block_bytes)
    assert clean.columns == docs.columns and clean.count() == sum(n for k, n in expected.items() if not k[-1])
    assert rows.where("doc_id = 43").selectExpr("max(matches[0].n_words)").first()[0] == 40


def test_repeated_words_take_little_memory():
    items = [" ".join(["0"] * 400), "0 1 " * 50, *(f"0 0 0 0 0 0 0 0 0 0 {i}" for i in range(2000)), "0"]
    search = decontamination.SuffixSearch([str(i) for i in range(len(items))], items)
    texts = pa.array(["0 " * 1_000_000, "0 1 " * 20_000, "1", "x 0 0 y 0", "0"])
    words = hash_words(texts, NOT_ALPHANUMERIC)
    tracemalloc.start()
    found = search.matches(words)
    assert tracemalloc.get_traced_memory()[1] < 1 << 30
    tracemalloc.stop()
    assert [0, 0, 0, 0, 1_000_000] in found.tolist() and [1, 1, 0, 0, 40_000] in found.tolist()
    own = [row[3:] for row in found.tolist() if row[:2] == [3, 2002]]
    assert own == [[1, 2], [4, 1]] and [4, 2002, 0, 0, 1] in found.tolist()
    assert len(found) < 20_000 + 3000


def test_near_duplicates(docs, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 1)  # deals every group into several tiles
    sets = []
    for _, text in texts:
        w = words(text)
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = {i: i for i, _ in texts if i is not None}
    for _ in texts:
        for (a, _), s in zip(texts, sets, strict=True):
            for (b, _), t in zip(texts, sets, strict=True):
                if s and a is not None and b is not None and 100 * len(s & t) >= 75 * len(s | t):
                    root[a] = root[b] = min(root[a], root[b])
    expected = Counter((i, len(s), root.get(i)) for (i, _), s in zip(texts, sets, strict=True) if i is not None)
    got = near_duplicates.near_duplicates(docs)
    assert Counter(tuple(r) for r in got.where("doc_id is not null").collect()) == expected
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in root if root[i] == i)


def test_one_row_of_each_group_stays(spark):
    """Rows repeated under one id, two texts under one id, and copies without any."""
    near = "a b c d e f g h i j k l m n o p q r s t u v w x y z"
    rows = [(1, "one two three"), (1, "one two three"), (2, near), (2, "four five six"), (3, near + " 1"), (3, near + " 1")]
    rows += [(None, "seven eight"), (None, "seven eight"), (None, near), (None, None), (None, None), (4, None), (5, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, doc string")
    kept = near_duplicates.keep_one_of_each(docs)
    expected = [(1, "one two three"), (2, "four five six"), (3, near + " 1"), (4, None), (5, None), (None, None), (None, "seven eight")]
    assert kept.columns == docs.columns and Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(expected)


def test_language_model_scores(docs, texts):
    docs = docs.withColumn("train", F.when(F.col("doc_id") % 5 != 2, True))
    got = {r.doc_id: r for r in language_model.score_documents(docs, keep=0.1).collect()}
    tokens = [(i, [*words(t), None]) for i, t in texts]
    learnt = [w for i, w in tokens if i is not None and i % 5 != 2]
    one, two, three = (Counter(tuple(w[k : k + n]) for w in learnt for k in range(len(w) - n + 1)) for n in (1, 2, 3))
    total = sum(one.values())
    seen = Counter(g[:2] for g in three)
    for i, w in tokens:
        base = score = 0
        for k, x in enumerate(w):
            p = p1 = (one[x,] + 1) / (total + len(one) + 1)
            if k and (w[k - 1],) in one:
                p = 0.1 * two[w[k - 1], x] / one[w[k - 1],] + 0.9 * p1
            if k > 1 and (pair := (w[k - 2], w[k - 1])) in two:
                p = (three[*pair, x] + seen[pair] * p) / (two[pair] + seen[pair])
            base, score = base + math.log10(p1), score + math.log10(p)
        row = got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(w), sum(one[x,] > 0 for x in w), total)
        assert row.base_score == pytest.approx(base) and row.score == pytest.approx(score, rel=2e-3)


def test_rare_words_keep_their_contexts(spark):
    """Two words that occur once among very many others still predict a third."""
    rows = [(0, "amber basalt cobalt", True), (1, "amber basalt cobalt", False), (2, "basalt amber cobalt", False)]
    rows += [(i, " ".join(f"w{i * k % 997}" for k in range(4000)), True) for i in range(3, 103)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    got = {r.doc_id: r for r in language_model.score_documents(docs).where("doc_id < 3").collect()}
    assert got[1].base_score == pytest.approx(got[2].base_score)
    assert got[1].score > got[2].score + 2


def test_boilerplate_lines(spark):
    lines = [[f"own {i}", "shared by all", " near "[: 6 if i % 2 else 5], "", "few" if i < 4 else f"more {i}"] for i in range(12)]
    rows = [(i, "\n".join(own), f"site{i}", i) for i, own in enumerate(lines)]
    rows += [(20, None, "site1", 0), (21, "", "site2", 0), (22, "shared by all", None, 0), (3, rows[3][1], "site3", 3), (None, "shared by all\nx", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    got = line_dedup.remove_boilerplate(docs, 10, removed="n_removed")
    assert got.columns == [*docs.columns, "n_removed"]
    got = {(r.doc_id, r.text, r.n_removed) for r in got.collect()}
    expected = {(0, rows[0][1], 0), (20, None, 0), (21, "", 0), (22, "", 1), (None, "x", 1)}
    expected |= {(i, f"own {i}\n\n{own[-1]}", 2) for i, own in enumerate(lines) if i}
    assert got == expected


def test_very_common_line_is_shared_by_tasks(spark):
    """A line on half of all rows, where no table is small enough to broadcast."""
    rows = [(i, f"common\nown {i}", f"site{i % 12}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        lines = docs.selectExpr("0L as line", "source as site", "doc_id", "doc_id as row")
        common = line_dedup.widespread_lines(lines, 3000)
        assert common.collect() == [(0, 0, 3000)]
        dealt = join_evenly(lines, common, ["line"], "row", 3000).groupBy(F.spark_partition_id()).count().collect()
        assert len(dealt) > 1 and max(r["count"] for r in dealt) < 2500
        got = {(r.doc_id, r.text) for r in line_dedup.remove_boilerplate(docs).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == {(i, f"own {i}" if i else "common\nown 0") for i in range(3000)}


def test_empty_tables(spark, docs, tokenizer):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert packing.pack_pieces(packing.cut_documents(none, tokenizer)).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert language_model.score_documents(none.withColumn("train", F.lit(True))).count() == 0
    assert line_dedup.remove_boilerplate(none).count() == 0
    assert decontamination.remove_contaminated(docs, benchmark).count() == docs.count()
    assert token_counts.count_tokens(none, tokenizer, 1).count() == 0
