"""A text quality classifier that needs no labelled documents.

Heuristic labellers vote on every document: good, bad or no opinion.  How
often each vote comes from a good and from a bad document is estimated by
expectation maximisation over the counts of the vote patterns, of which there
are at most ``3 ** labellers`` whatever the size of the corpus.  The posterior
of a document's pattern then serves as its label in training a linear scorer
on hashed character patterns, which also judges what no labeller saw.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.llm.linear import fit_logistic, predict
from platecheck.llm.words import Words, by_size, hash_words, mix, text_bytes

SAMPLE_ROWS = 6000
FEATURES = 256
BAD, GOOD, NONE = 0, 1, 2
#: Each labeller calls a text good up to the first value of its measure and
#: bad from the second.
LABELLERS = {
    "symbols": (0.02, 0.06),
    "doubled marks": (0.05, 0.2),
    "words that end in a symbol": (0.05, 0.2),
    "capitals": (0.1, 0.3),
    "columns": (0.02, 0.2),
    "words repeated at once": (0.05, 0.2),
    "lack of different words": (0.5, 0.8),
    "repeated lines": (0.2, 0.5),
    "words without a sentence end": (60, 150),
}


#: The columns of the measures that tell repetition.
REPETITION = [5, 6, 7]


def _sums(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of set flags in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[ends])


def measures(texts: pa.Array) -> np.ndarray:
    """What each labeller looks at, by column, for each text."""
    data, ends = text_bytes(texts)
    upper = (data >= 0x41) & (data <= 0x5A)
    letters = upper | ((data >= 0x61) & (data <= 0x7A)) | (data >= 0x80)
    mark = ~letters & (data > 0x20) & ~((data >= 0x30) & (data <= 0x39))
    symbol = mark & ~np.isin(data, list(b".,;:'\"!?()-"))
    doubled, closing = np.zeros((2, len(data)), bool)
    doubled[1:] = mark[1:] & (data[1:] == data[:-1])
    closing[:-1] = (symbol[:-1] | (data[:-1] == ord("!"))) & (data[1:] <= 0x20)

    words, lines = hash_words(texts), hash_words(texts, b"\n")
    n_words, n_letters = np.maximum(words.counts, 1), np.maximum(_sums(letters, ends), 1)
    again = np.zeros(len(words.hashes), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    variety = _sums(_first_seen(words), words.bounds) / np.minimum(n_words, 100)
    return np.stack(
        [
            _sums(symbol, ends) / np.maximum(np.diff(ends), 1),
            _sums(doubled, ends) / n_words,
            _sums(closing, ends) / n_words,
            _sums(upper, ends) / n_letters,
            _sums(np.isin(data, list(b"|\t")), ends) / n_words,
            _sums(again, words.bounds) / n_words,
            1 - np.minimum(variety, 1),
            1 - _sums(_first_seen(lines), lines.bounds) / np.maximum(lines.counts, 1),
            n_words / np.maximum(_sums(np.isin(data, list(b".!?")), ends), 0.5),
        ],
        1,
    )


def _first_seen(words: Words) -> np.ndarray:
    """Marks the first occurrence of each word in its text."""
    keys = mix(words.hashes + words.owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    fresh = np.zeros(len(keys), bool)
    fresh[np.unique(keys, return_index=True)[1]] = True
    return fresh


def votes(measured: np.ndarray) -> np.ndarray:
    good, bad = np.array(list(LABELLERS.values())).T
    return np.where(measured <= good, GOOD, np.where(measured >= bad, BAD, NONE))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation for two classes.  Returns the posterior of
    "good" for each pattern, and how often each labeller gives each vote on
    bad and on good documents.  It starts from documents that two labellers call
    bad."""
    bad = (patterns == BAD).sum(1)
    posterior = np.where(bad > 1, 0.05, np.where(bad > 0, 0.5, 0.95))
    for _ in range(rounds):
        weights = np.stack([counts * (1 - posterior), counts * posterior])
        table = np.stack([weights @ (patterns == v) + 1 for v in (BAD, GOOD, NONE)], 2)
        table /= table.sum(2, keepdims=True)
        prior = (weights.sum(1) + 1) / (counts.sum() + 2)
        chosen = np.log(np.take_along_axis(table[:, None], patterns[None, :, :, None], 3)[..., 0]).sum(2)
        odds = chosen[1] - chosen[0] + np.log(prior[1] / prior[0])
        new = 1 / (1 + np.exp(-np.clip(odds, -35, 35)))
        if np.abs(new - posterior).max() < 1e-6:
            break
        posterior = new
    return posterior, table


def _kinds() -> np.ndarray:
    """Bytes by kind: lower- and upper-case letters, digits, other letters
    and blanks count as one each, punctuation marks as themselves."""
    kinds = np.arange(256)
    for low, high, kind in ((0x61, 0x7A, 0x61), (0x41, 0x5A, 0x41), (0x30, 0x39, 0x30), (0x80, 0xFF, 0x61), (0, 9, 9)):
        kinds[low : high + 1] = kind
    return kinds


def pattern_features(texts: pa.Array, measured: np.ndarray) -> np.ndarray:
    """The share of each text's runs of three character kinds that fall in
    each of ``FEATURES`` hash buckets, as a root, so that rare ones count.
    The measures of repetition, which such runs don't show, come last."""
    data, ends = text_bytes(texts)
    kinds = _kinds()[data]
    table = (mix(np.arange(1 << 21, dtype=np.uint64)) % np.uint64(FEATURES)).astype(np.int64)
    runs = table[(kinds[:-2] << 14) | (kinds[1:-1] << 7) | kinds[2:]] if len(data) > 2 else np.zeros(0, np.int64)
    counts = np.maximum(np.diff(ends) - 2, 0)
    starts = np.repeat(ends[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    owners = np.repeat(np.arange(len(counts)), counts)
    found = np.bincount(owners * FEATURES + runs[starts + np.arange(len(starts))], minlength=len(counts) * FEATURES)
    shares = np.sqrt(found.reshape(-1, FEATURES) / np.maximum(counts, 1)[:, None])
    return np.column_stack([shares, measured[:, REPETITION]]).astype(np.float32)


def fit_quality(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights of the linear scorer.  The labellers' accuracies come from all
    of ``docs`` (``text``), the scorer from up to ``sample_rows`` different
    texts, chosen by their hash, so that copies can't fill the sample."""
    powers = 3 ** np.arange(len(LABELLERS))

    def patterns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            yield pa.RecordBatch.from_pydict({"pattern": pa.array(votes(measures(batch["text"])) @ powers), "key": batch["key"]})

    texts = docs.select(F.col("text").cast("string")).where("text <> ''")
    keyed = texts.withColumn("key", F.xxhash64("text")).mapInArrow(patterns, "pattern long, key long")
    counted = keyed.groupBy("pattern").agg(F.count("*").alias("count"), F.approx_count_distinct("key").alias("different")).toPandas()
    if counted.empty:
        return np.append(np.zeros(FEATURES + len(REPETITION)), 1.0)
    table = counted["pattern"].to_numpy()[:, None] // powers % 3
    posterior, _ = estimate_accuracies(table, counted["count"].to_numpy())
    known = dict(zip(counted["pattern"].tolist(), posterior.tolist(), strict=True))

    def examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            measured = measures(batch["text"])
            target = [known[p] for p in (votes(measured) @ powers).tolist()]
            features = [f.tobytes() for f in pattern_features(batch["text"], measured)]
            yield pa.RecordBatch.from_pydict({"target": target, "features": features})

    share = min(1.0, sample_rows / int(counted["different"].sum()))
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).distinct()
    rows = sample.mapInArrow(examples, "target double, features binary").limit(sample_rows).toPandas()
    if rows.empty:
        return np.append(np.zeros(FEATURES + len(REPETITION)), 1.0)
    features = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(len(rows), -1)
    return fit_logistic(features, rows["target"].to_numpy(), penalty=0.1)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) its ``quality``
    between 0 and 1.  Null and empty texts get 0."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "quality": pa.array(_quality(batch["text"], weights))})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, quality double")


def keep_good(docs: DataFrame, weights: np.ndarray, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, of quality ``least`` or
    more."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            yield pc.filter(batch, pa.array(_quality(batch["text"], weights) >= least))

    return docs.mapInArrow(keep, docs.schema)


def _quality(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    empty = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) == 0
    return np.where(empty, 0, predict(pattern_features(texts, measures(texts)), weights))
