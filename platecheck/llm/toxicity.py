"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another.  Each model sees hashed words
and the probabilities of the categories before it.  In training these come
from models that didn't see the document, so that a later model learns how far
the earlier ones can be trusted on new text.

Where labels tell only whether a document is toxic, kinds of toxic documents
can be found by clustering the words that tell these from others, and be
predicted first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.llm.embeddings import spherical_kmeans
from platecheck.llm.linear import fit_logistic, predict
from platecheck.llm.words import NOT_ALPHANUMERIC, by_size, hash_words

SAMPLE_ROWS = 10_000
MOST_WORDS = 256
FOLDS = 3
STEM_BYTES = (4, 5, 6)
PENALTY = 0.02
_BUCKETS = 1 << 20


class Link(NamedTuple):
    """One category's model: the word buckets it looks at, and the weights of
    these, of the earlier categories' log odds and of the intercept."""

    category: str
    buckets: np.ndarray
    weights: np.ndarray


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bucket of each text's distinct words, and of their
    beginnings, which inflected and compound forms share."""
    words = hash_words(texts, NOT_ALPHANUMERIC)
    stems = [hash_words(texts, NOT_ALPHANUMERIC, n).hashes * np.uint64(2 * n + 1) for n in STEM_BYTES]
    buckets = np.stack([words.hashes, *stems]) >> np.uint64(64 - 20)
    pairs = np.unique(words.owners * _BUCKETS + buckets.astype(np.int64))
    return pairs // _BUCKETS, pairs % _BUCKETS


def _presence(owners: np.ndarray, buckets: np.ndarray, rows: int, chosen: np.ndarray) -> np.ndarray:
    column = np.full(_BUCKETS, -1, np.int32)
    column[chosen] = np.arange(len(chosen))
    at = column[buckets]
    table = np.zeros((rows, len(chosen)), np.float32)
    table[owners[at >= 0], at[at >= 0]] = 1
    return table


def _telling_words(owners: np.ndarray, buckets: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The buckets whose presence tells most about the target, by the log
    odds ratio in standard errors; at least 4 of them, which chance hardly
    reaches among a million."""
    inside = np.bincount(buckets[target[owners]], minlength=_BUCKETS) + 0.5
    outside = np.bincount(buckets[~target[owners]], minlength=_BUCKETS) + 0.5
    ratio = np.log(inside / (target.sum() + 1)) - np.log(outside / ((~target).sum() + 1))
    score = np.abs(ratio) / np.sqrt(1 / inside + 1 / outside)
    order = np.argsort(-score, kind="stable")[:MOST_WORDS]
    return order[score[order] >= 4]


def find_kinds(owners: np.ndarray, buckets: np.ndarray, target: np.ndarray, kinds: int) -> np.ndarray:
    """For each document a true or false column for each of the ``kinds`` into
    which the target's documents fall by the words that mark them.  Documents
    without such words belong to none."""
    found = np.zeros((len(target), kinds), bool)
    if target.any() and not target.all():
        table = _presence(owners, buckets, len(target), _telling_words(owners, buckets, target))
        table = table[:, table[target].mean(0) > table[~target].mean(0)]
        rows = np.flatnonzero(target & table.any(1))
        if len(rows):
            units = table[rows] / np.linalg.norm(table[rows], axis=1, keepdims=True)
            found[rows, (units @ spherical_kmeans(units, kinds).T).argmax(1)] = True
    return found


def fit_chain(examples: DataFrame, categories: list[str], kinds: int = 0, sample_rows: int = SAMPLE_ROWS) -> list[Link]:
    """Train on up to ``sample_rows`` rows of ``examples``, which have a
    ``text`` and a true or false column for each category, in the order of
    prediction.  Nulls count as false.  Before these come ``kind_1`` to
    ``kind_n``, the ``kinds`` found among documents of the last category."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            owners, buckets = distinct_words(batch["text"])
            edges = np.searchsorted(owners, np.arange(len(batch) + 1))
            words = [buckets[a:b].astype(np.int32).tobytes() for a, b in zip(edges, edges[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), batch["targets"]], ["words", "targets"])

    targets = F.array(*(F.coalesce(F.col(c).cast("boolean"), F.lit(False)) for c in categories))
    rows = examples.select(F.col("text").cast("string"), targets.alias("targets"))
    rows = rows.mapInArrow(encode, "words binary, targets array<boolean>").limit(sample_rows).toPandas()
    words = [np.frombuffer(w, np.int32) for w in rows["words"]]
    owners = np.repeat(np.arange(len(words)), [len(w) for w in words])
    buckets = np.concatenate([np.zeros(0, np.int32), *words])
    wanted = np.array(rows["targets"].tolist(), bool).reshape(len(rows), len(categories))
    if kinds:
        wanted = np.column_stack([find_kinds(owners, buckets, wanted[:, -1], kinds), wanted])
        categories = [*(f"kind_{k + 1}" for k in range(kinds)), *categories]
    fold = np.random.default_rng(11).integers(0, FOLDS, len(rows))
    earlier, chain = np.zeros((len(rows), 0)), []
    for k, category in enumerate(categories):
        target = wanted[:, k]
        unseen = np.zeros(len(rows))
        for held_out in range(FOLDS):
            train = fold != held_out
            link = _fit_link(category, owners, buckets, earlier, target, train)
            unseen[~train] = _apply(link, owners, buckets, earlier)[~train]
        chain.append(_fit_link(category, owners, buckets, earlier, target, np.ones(len(rows), bool)))
        earlier = np.column_stack([earlier, _log_odds(unseen)])
    return chain


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-3, 1 - 1e-3)
    return np.log(p / (1 - p))


def _fit_link(category: str, owners: np.ndarray, buckets: np.ndarray, earlier: np.ndarray, target: np.ndarray, train: np.ndarray) -> Link:
    own = train[owners]
    place = np.cumsum(train) - 1
    chosen = _telling_words(place[owners[own]], buckets[own], target[train]) if target[train].any() else np.zeros(0, np.int64)
    features = np.column_stack([_presence(owners, buckets, len(target), chosen), earlier])
    return Link(category, chosen, fit_logistic(features[train], target[train].astype(float), PENALTY))


def _apply(link: Link, owners: np.ndarray, buckets: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    return predict(np.column_stack([_presence(owners, buckets, len(earlier), link.buckets), earlier]), link.weights)


def score_chain(docs: DataFrame, chain: list[Link]) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) the probability of
    each category, in a column of its name.  A null text has no words."""
    names = [link.category for link in chain]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            owners, buckets = distinct_words(batch["text"])
            earlier, columns = np.zeros((len(batch), 0)), {"doc_id": batch["doc_id"]}
            for link in chain:
                p = _apply(link, owners, buckets, earlier)
                earlier = np.column_stack([earlier, _log_odds(p)])
                columns[link.category] = pa.array(p)
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, " + ", ".join(f"`{name}` double" for name in names)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, schema)
