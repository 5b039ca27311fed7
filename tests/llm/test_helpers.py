"""Word hashing, tokenizer files, coded sequences and components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from platecheck.llm.bpe import Encoder
from platecheck.llm.components import connected_components
from platecheck.llm.ngram_trie import ABSENT, EliasFano, NgramTrie
from platecheck.llm.words import hash_words


def test_word_hashes_tell_words_apart(texts):
    column = pa.array([t for _, t in texts])
    words = hash_words(column.slice(2))
    expected = [(t or "").encode().lower().split() for _, t in texts[2:]]
    assert words.counts.tolist() == [len(e) for e in expected]
    flat = [w for e in expected for w in e]
    assert len(set(zip(flat, words.hashes.tolist(), strict=True))) == len(set(flat)) == len(set(words.hashes.tolist()))


@settings(max_examples=60, deadline=None)
@given(st.text(st.sampled_from("ab1 .\n\t é日'<|>\r"), max_size=300))
def test_windows_give_the_ids_of_the_tokenizers_library(tokenizer, text):
    text += "<|endoftext|>" + text
    expected = _library(tokenizer).encode(text, add_special_tokens=False).ids
    assert _narrow(tokenizer).encode(text).tolist() == expected


def test_windows_widen_where_nothing_can_be_joined(tokenizer):
    text = "x" * 700 + " " + "é" * 900 + " z" * 50
    assert _narrow(tokenizer).encode(text).tolist() == _library(tokenizer).encode(text).ids
    assert _narrow(tokenizer).count(text) == len(_library(tokenizer).encode(text).ids)


@pytest.mark.parametrize("sentence", ["今天天气很好，我们去公园散步。", "Сегодня хорошая погода, идём гулять. ", "आज मौसम अच्छा है। "])
def test_long_texts_of_any_script_take_many_windows(tokenizer, sentence):
    text = "".join(sentence[i % 5 :] for i in range(600))
    windows = list(_narrow(tokenizer).encode_windows(text.encode()))
    assert np.concatenate(windows).tolist() == _library(tokenizer).encode(text).ids
    assert max(map(len, windows)) < 300


_OPEN = {}


def _library(path):
    return _OPEN.setdefault("library", Tokenizer.from_file(path))


def _narrow(path):
    if "narrow" not in _OPEN:
        _OPEN["narrow"] = Encoder(path, window=60, overlap=5)
    return _OPEN["narrow"]


@given(st.lists(st.integers(0, 1 << 40), max_size=200))
def test_coded_sequence_round_trip(values):
    values = np.sort(np.array(values, np.int64))
    coded = EliasFano.of(values)
    assert coded[np.arange(len(values))].tolist() == values.tolist()


def test_trie_finds_what_it_holds(tmp_path):
    base, pick = 100, np.random.default_rng(3)
    two = np.unique(pick.integers(0, base**2, 500))
    three = np.unique(pick.choice(two, 300) * base + pick.integers(0, base, 300))
    codes = [np.arange(len(k), dtype=np.uint16) for k in (two, three)]
    NgramTrie.of(base, [(np.unique(two // base), []), (two, [codes[0]]), (three, [codes[1]])]).save(str(tmp_path))
    trie = NgramTrie.open(str(tmp_path), base)
    everything = np.arange(base**2)
    expected = np.full(base**2, ABSENT)
    expected[two] = codes[0]
    assert trie.find(everything, 2)[0].tolist() == expected.tolist()
    assert trie.find(three, 3)[0].tolist() == codes[1].tolist()
    assert (trie.find(np.setdiff1d(np.arange(0, base**3, 77), three), 3)[0] == ABSENT).all()


@pytest.mark.parametrize("shape", ["path", "star", "hubs", "none"])
def test_components(spark, shape):
    links = {"path": [(i, i + 1) for i in range(1, 40)] + [(60, 50), (60, 50)], "star": [(70, i) for i in range(3, 60)], "none": []}
    links["hubs"] = [(1, i) for i in range(10, 1210)] + [(5000, i) for i in range(2000, 3200)]
    found = connected_components(spark.createDataFrame(links[shape], "a long, b long")).collect()
    expected = {"path": {i: 1 for i in range(1, 41)} | {50: 50, 60: 50}, "star": {i: 3 for i in [70, *range(3, 60)]}, "none": {}}
    expected["hubs"] = {i: 1 for i in [1, *range(10, 1210)]} | {i: 2000 for i in [5000, *range(2000, 3200)]}
    assert {r["id"]: r["component"] for r in found} == expected[shape] and len(found) == len(expected[shape])
