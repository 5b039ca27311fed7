"""Scoring documents with a trigram model learnt from the corpus itself.

No task holds the whole model, nor the list of all words.  Texts are turned
into blocks of token ids, each with its own short vocabulary.  Blocks send
their distinct words, with their counts, to the task that owns a range of word
hashes, and get the corpus counts and the words' numbers back; then they do
the same with their distinct n-grams.  So each block sends a common word or
n-gram once, however often it occurs.  The task that owns a share of the
n-grams builds their trie, maps it into memory and answers from it.

Every word and every n-gram of the training texts takes part.  The probability
of a word is

    p1 = (c + 1) / (N + V + 1)
    p2 = keep * c(v w) / c(v) + (1 - keep) * p1     after a word v seen in training
    p3 = (c(u v w) + t * p2) / (c(u v) + t)         after a pair u v seen in training

with ``t`` the different words seen after ``u v``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.llm.ngram_trie import ABSENT, NgramTrie, probability, quantise
from platecheck.llm.storage import stored
from platecheck.llm.words import by_size, hash_words

BLOCK_BYTES = 12 << 20
_END = np.uint64(1)


def _planes(values: np.ndarray) -> bytes:
    """Integers byte by byte, all lowest bytes first, since the mostly empty
    high bytes compress well, after the size of that."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return values.nbytes.to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _from_planes(data: bytes, kind: str) -> np.ndarray:
    planes = pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _rising(keys: np.ndarray) -> bytes:
    """Sorted integers by their gaps, whose high bytes are mostly empty."""
    return _planes(np.diff(keys, prepend=keys.dtype.type(0)))


def _from_rising(data: bytes, kind: str) -> np.ndarray:
    return np.cumsum(_from_planes(data, kind), dtype=kind)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, most=BLOCK_BYTES):
        words = hash_words(batch["text"])
        hashes = np.insert(words.hashes, words.bounds[1:], _END)
        lengths = words.counts + 1
        vocabulary, ids = np.unique(hashes, return_inverse=True)
        learnt = np.repeat(batch["train"].to_numpy(zero_copy_only=False).astype(bool), lengths)
        counts = np.bincount(ids[learnt], minlength=len(vocabulary)).astype(np.int64)
        row = {
            "block": uuid.uuid4().hex,
            "doc_ids": batch["doc_id"].to_pylist(),
            "train": batch["train"].to_pylist(),
            "lengths": lengths.tolist(),
            "n_train": int(learnt.sum()),
            "tokens": _planes(ids.astype(np.int32)),
            "vocabulary": _rising(vocabulary),
            "counts": _planes(counts),
        }
        yield pa.RecordBatch.from_pylist([row])


_BLOCKS = "block string, doc_ids array<long>, train array<boolean>, lengths array<long>, n_train long, tokens binary, vocabulary binary, counts binary"
_WORDS = "part int, block string, keys binary, counts binary"
_NGRAMS = "part int, block string, bigrams binary, n_bigrams binary, trigrams binary, n_trigrams binary"
_ANSWERS = "part int, block string, order int, codes binary, more binary"


def _types(*binary: str, **others: pa.DataType) -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("block", pa.string()), *others.items(), *((name, pa.binary()) for name in binary)])


_WORD_TYPES = _types("keys", "counts")
_NGRAM_TYPES = _types("bigrams", "n_bigrams", "trigrams", "n_trigrams")
_ANSWER_TYPES = _types("codes", "more", order=pa.int32())


def _merged(keys: list[np.ndarray], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys of a part, their total counts, and for each key sent
    its place among them."""
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate([_from_planes(c, "i8") for c in counts])).astype(np.int64), place


def _shares(keys: list[np.ndarray]) -> list[slice]:
    """Where each block's keys lie among those of all blocks."""
    ends = np.cumsum([len(k) for k in keys]).tolist()
    return [slice(a, b) for a, b in zip([0, *ends], ends, strict=False)]


@dataclass
class _Ngrams:
    """The distinct n-grams of a block in the order in which they are sent:
    by part, then rising.  ``at`` are the positions of their last words among
    the tokens, and ``place`` tells which n-gram ends there."""

    at: np.ndarray
    place: np.ndarray
    keys: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, at: np.ndarray, ngrams: np.ndarray, owner, parts: int) -> _Ngrams:
        keys, place = np.unique(ngrams, return_inverse=True)
        own = owner(keys)
        order = np.argsort(own, kind="stable")
        sent = np.empty(len(keys), np.int32)
        sent[order] = np.arange(len(keys))
        return cls(at, sent[place], keys[order], np.searchsorted(own[order], np.arange(parts + 1)))

    def counts(self, learnt: np.ndarray) -> np.ndarray:
        return np.bincount(self.place, learnt[self.at], minlength=len(self.keys)).astype(np.int64)


def _ngrams(ids: np.ndarray, ends: np.ndarray, base: int, parts: int) -> tuple[_Ngrams, _Ngrams]:
    """The bigrams and trigrams of words seen in training.  ``ids`` is -1 for
    other words, ``ends`` marks the last token of each document.  A bigram is
    a number in ``base``; a trigram is the place of its first two words among
    the block's bigrams, times ``base``, plus its last word.  Both belong to
    the part that their first two words are hashed to."""
    pair = (ids[:-1] >= 0) & (ids[1:] >= 0) & ~ends[:-1]
    at, last = np.flatnonzero(pair) + 1, np.flatnonzero(pair[:-1] & pair[1:]) + 2

    def hashed(keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)

    two = _Ngrams.of(at, ids[at - 1] * base + ids[at], hashed, parts)
    ending = np.zeros(len(ids), np.int64)
    ending[at] = two.place
    three = ending[last - 1] * base + ids[last]
    return two, _Ngrams.of(last, three, lambda keys: np.searchsorted(two.edges, keys // base, side="right") - 1, parts)


def _tokens(row: dict, answers: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token of a block how often training has its word and the
    word's number or -1, and the document ends."""
    own = sorted((r for r in answers if r["order"] == 1), key=lambda r: r["part"])
    known, ids = (np.concatenate([_from_planes(r[c], "i8") for r in own]) for c in ("codes", "more"))
    tokens = _from_planes(row["tokens"], "i4")
    ends = np.zeros(len(tokens), bool)
    ends[np.cumsum(row["lengths"]) - 1] = True
    return known[tokens], ids[tokens], ends


def score_documents(docs: DataFrame, keep: float = 0.1) -> DataFrame:
    """Learn from the rows of ``docs`` (``doc_id``, ``text``, ``train``) whose
    ``train`` is true, and score all.  Tokens are the words between white
    space, in ASCII lower case, and one end per document; a null text has only
    the end.  Returns per row ``doc_id``, ``train``, ``n_tokens``, ``n_known``
    (seen in training), ``train_tokens`` (N), ``base_score`` (sum of log10 p1)
    and ``score`` (sum of log10 p3, or of what applies).  A null ``train``
    counts as false."""
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce("train", F.lit(False)).alias("train")
    )
    blocks = stored(rows.mapInArrow(_blocks, _BLOCKS), "token-blocks")
    n_blocks, total = blocks.agg(F.count("*"), F.coalesce(F.sum("n_train"), F.lit(0))).first()
    parts = max(64, n_blocks)

    def send_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = _from_rising(row["vocabulary"], "u8"), _from_planes(row["counts"], "i8")
                owner = ((words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                edges = np.searchsorted(owner, np.arange(parts + 1)).tolist()
                sent = [
                    {"part": part, "block": row["block"], "keys": _rising(words[a:b]), "counts": _planes(counts[a:b])}
                    for part, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
                    if a < b
                ]
                yield from pa.Table.from_pylist(sent, _WORD_TYPES).to_batches()

    def count_words(table: pa.Table) -> pa.Table:
        part, keys = table["part"][0].as_py(), [_from_rising(k, "u8") for k in table["keys"].to_pylist()]
        _, counts, place = _merged(keys, table["counts"].to_pylist())
        # Numbers of different parts interleave, and frequent words get small ones.
        numbers = np.empty(len(counts), np.int64)
        numbers[np.argsort(-counts, kind="stable")] = np.arange(len(counts)) * parts + part
        numbers[counts == 0] = -1
        rows = [{"part": part, "order": 0, "codes": np.int64((counts > 0).sum()).tobytes()}]
        for block, share in zip(table["block"].to_pylist(), _shares(keys), strict=True):
            own = place[share]
            rows.append({"part": part, "block": block, "order": 1, "codes": _planes(counts[own]), "more": _planes(numbers[own])})
        return pa.Table.from_pylist(rows, _ANSWER_TYPES)

    sent = blocks.select("block", "vocabulary", "counts").mapInArrow(send_words, _WORDS)
    unigrams = stored(sent.groupBy("part").applyInArrow(count_words, _ANSWERS), "word-counts")
    seen = [int(np.frombuffer(r["codes"], np.int64)[0]) for r in unigrams.where("order = 0").select("codes").collect()]
    distinct, base = sum(seen), max(seen, default=0) * parts  # pairs of numbers fit 63 bits up to 3 billion words
    words = unigrams.where("order = 1")
    asked = blocks.select("block", "doc_ids", "train", "lengths", "tokens").groupBy("block")

    def send_ngrams(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        _, ids, ends = _tokens(row, answers.to_pylist())
        learnt = np.repeat(np.array(row["train"], bool), row["lengths"])
        two, three = _ngrams(ids, ends, base, parts)
        n_two, n_three = two.counts(learnt), three.counts(learnt)
        rows = []
        for part in np.flatnonzero(np.diff(two.edges)).tolist():
            (a, b), (c, d) = two.edges[part : part + 2], three.edges[part : part + 2]
            row = {"part": part, "block": row["block"], "bigrams": _rising(two.keys[a:b]), "n_bigrams": _planes(n_two[a:b])}
            rows.append(row | {"trigrams": _rising(three.keys[c:d] - a * base), "n_trigrams": _planes(n_three[c:d])})
        return pa.Table.from_pylist(rows, _NGRAM_TYPES)

    def answer_ngrams(table: pa.Table) -> pa.Table:
        part, blocks = table["part"][0].as_py(), table["block"].to_pylist()
        pairs = [_from_rising(k, "i8") for k in table["bigrams"].to_pylist()]
        two, n_two, place = _merged(pairs, table["n_bigrams"].to_pylist())
        shares = _shares(pairs)
        triples = [_from_rising(k, "i8") for k in table["trigrams"].to_pylist()]
        triples = [place[share][k // base] * base + k % base for share, k in zip(shares, triples, strict=True)]
        three, n_three, last = _merged(triples, table["n_trigrams"].to_pylist())
        with tempfile.TemporaryDirectory() as folder:
            _build_trie(two, n_two, three, n_three, base, total).save(folder)
            trie = NgramTrie.open(folder, base)
            node = trie.follow(1, trie.follow(0, np.zeros(len(two), np.int64), two // base), two % base)
            seen, back = trie.codes(1, node)
            (codes,) = trie.codes(2, trie.follow(2, node[three // base], three % base))
            del trie
        rows = []
        for block, a, b in zip(blocks, shares, _shares(triples), strict=True):
            rows.append({"part": part, "block": block, "order": 2, "codes": _planes(seen[place[a]]), "more": _planes(back[place[a]])})
            rows.append({"part": part, "block": block, "order": 3, "codes": _planes(codes[last[b]])})
        return pa.Table.from_pylist(rows, _ANSWER_TYPES)

    sent = asked.cogroup(words.groupBy("block")).applyInArrow(send_ngrams, _NGRAMS)
    answers = words.unionByName(sent.groupBy("part").applyInArrow(answer_ngrams, _ANSWERS))

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        row, answers = block.to_pylist()[0], answers.to_pylist()
        known, ids, ends = _tokens(row, answers)
        two, three = _ngrams(ids, ends, base, parts)
        p = first = (known + 1) / (total + distinct + 1)
        after_known = np.zeros(len(ids), bool)
        after_known[1:] = (ids[:-1] >= 0) & ~ends[:-1]
        p = np.where(after_known, (1 - keep) * p, p)
        p[two.at] += keep * probability(_answers(two, answers, 2, "codes"), 0) * total / known[two.at - 1]
        pair = np.full(len(ids) + 1, ABSENT)
        pair[two.at + 1] = _answers(two, answers, 2, "more")  # what the pair before each token leaves to the shorter context
        pair[1:][ends] = ABSENT
        p *= probability(pair[:-1], 1)
        p[three.at] += probability(_answers(three, answers, 3, "codes"), 0)
        starts = np.cumsum(row["lengths"]) - row["lengths"]
        return pa.table(
            {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "train": row["train"],
                "n_tokens": row["lengths"],
                "n_known": np.add.reduceat((known > 0).astype(np.int64), starts),
                "train_tokens": np.full(len(starts), total),
                "base_score": np.add.reduceat(np.log10(first), starts),
                "score": np.add.reduceat(np.log10(p), starts),
            }
        )

    schema = "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return asked.cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def _answers(ngrams: _Ngrams, answers: list[dict], order: int, column: str) -> np.ndarray:
    """The codes that came back for each n-gram of a block."""
    rows = sorted((r for r in answers if r["order"] == order), key=lambda r: r["part"])
    return np.concatenate([np.zeros(0, np.uint16), *(_from_planes(r[column], "u2") for r in rows)])[ngrams.place]


def _build_trie(two: np.ndarray, n_two: np.ndarray, three: np.ndarray, n_three: np.ndarray, base: int, total: int) -> NgramTrie:
    """The trie of the n-grams that training has, from sorted keys and their
    counts.  A trigram's key has the place of its first two words in ``two``."""
    place = np.cumsum(n_two > 0) - 1
    two, n_two, three, n_three = two[n_two > 0], n_two[n_two > 0], three[n_three > 0], n_three[n_three > 0]
    context = place[three // base]
    different = np.bincount(context, minlength=len(two))
    words, first = np.unique(two // base, return_inverse=True)
    return NgramTrie.linked(
        base,
        [
            (words, []),
            (first * base + two % base, [quantise(n_two / total), quantise(different / (n_two + different))]),
            (context * base + three % base, [quantise(n_three / (n_two + different)[context])]),
        ],
    )
