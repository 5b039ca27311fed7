"""Draw documents that look like a target collection.

Every run of one to three words is hashed to a bucket.  A bucket's gain says
how much more often the target has it than the documents do, and a document's
weight is the sum of its gains.  With Gumbel noise added, the highest scores
are a weighted sample without replacement.

The bucket counts cover all texts, and only their small table reaches the
driver.  The scores are stored; the score that the last drawn document has is
found by counting stored rows above thresholds, so no global sort takes place,
and only the drawn rows are range-partitioned for their ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platecheck.llm.crc import crc_of_runs, join_crcs
from platecheck.llm.storage import stored
from platecheck.llm.words import NOT_ALPHANUMERIC, by_size, text_bytes, word_places

BUCKETS = 10_000
#: Thresholds whose rows one job counts while a cutoff is narrowed down.
_THRESHOLDS = 15

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPACE = np.uint32(0xE96CCF45)  # the checksum of one space


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of one to three words, the text that each
    belongs to, and every text's number of words."""
    data, ends = text_bytes(texts)
    starts, lengths, owner = word_places(data, ends, NOT_ALPHANUMERIC)
    one = crc_of_runs(_LOWER[data], starts, lengths)
    buckets, owners, before = [one], [owner], one
    for more in (1, 2):
        same = np.flatnonzero(owner[more:] == owner[:-more]) if len(owner) > more else np.zeros(0, np.int64)
        first = join_crcs(before[same], _SPACE, np.ones(len(same), np.int64))
        runs = np.zeros(len(one), np.uint32)
        runs[same] = join_crcs(first, one[same + more], lengths[same + more])
        buckets.append(runs[same])
        owners.append(owner[same])
        before = runs
    n_words = np.bincount(owner, minlength=len(texts))
    return np.concatenate(buckets) % BUCKETS, np.concatenate(owners), n_words


def count_buckets(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts; every task sends one count
    for each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in by_size(batches):
            total += np.bincount(feature_buckets(batch["text"])[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.groupBy("bucket").sum("n").collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    pairs = zip(source.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in pairs])


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Every row's ``n_words``, ``n_features`` and ``weight``."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            buckets, owners, n_words = feature_buckets(batch["text"])
            n_features = np.bincount(owners, minlength=len(batch))
            # Sums of whole numbers below 2 ** 53 are exact.
            weight = np.bincount(owners, gains[buckets], minlength=len(batch)).astype(np.int64)
            columns = [batch["doc_id"], *(pa.array(x.astype(np.int64)) for x in (n_words, n_features, weight))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(add_up, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substr(digest, F.lit(1), F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def _least_reaching(rows: DataFrame, value: Column, need: int) -> int:
    """The least value that at least ``need`` rows don't exceed.  Each job
    counts the rows up to several thresholds between the bounds."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        tries = sorted({low + (high - low) * k // (_THRESHOLDS + 1) for k in range(1, _THRESHOLDS + 1)})
        counts = rows.agg(*[F.count_if(value <= F.lit(t).cast("long")) for t in tries]).first()
        for threshold, count in zip(tries, counts):
            if count >= need:
                high = threshold
                break
            low = threshold + 1
    return low


def rank_best(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """Give the highest ``score`` among ``eligible`` rows a ``rank``: so many
    ``percent`` of them, ties to the smaller ``doc_id``.  ``scored`` must be a
    stored table, since it is counted several times."""
    may, doc_id = scored.where(eligible), F.coalesce("doc_id", F.lit((1 << 63) - 1))
    wanted = may.count() * percent // 100
    if wanted == 0:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    cutoff = -_least_reaching(may, -F.col("score"), wanted)
    above = may.where(F.col("score") > cutoff).count()
    last = _least_reaching(may.where(F.col("score") == cutoff), doc_id, wanted - above)
    drawn = eligible & ((F.col("score") > cutoff) | ((F.col("score") == cutoff) & (doc_id <= last)))
    order = [F.col("score").desc(), doc_id.asc()]
    ranges = scored.where(drawn).repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    ranges = stored(ranges, "drawn")
    before, offsets = 0, []
    for number, n in sorted(map(tuple, ranges.groupBy("range").count().collect())):
        offsets.append((number, before))
        before += n
    offsets = scored.sparkSession.createDataFrame(offsets, "range int, before long")
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order)) + F.col("before")
    # Repeated rows of the last document may exceed the number wanted.
    rank = F.when(place <= wanted, place).cast("long")
    ranked = ranges.join(F.broadcast(offsets), "range").withColumn("rank", rank)
    others = scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return others.unionByName(ranked.select(others.columns))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with its ``n_words``,
    ``n_features``, ``weight``, ``score`` and, if drawn, its ``rank``.

    So many ``percent`` of the documents with at least ``min_words`` words are
    drawn.  Null and empty texts have no features and weight 0.  Repeated rows
    take part each for itself; rows without a ``doc_id`` come last among
    ties.  An empty target makes rare words gain."""
    gains = bucket_gains(count_buckets(docs), count_buckets(target))
    score = (F.col("weight") + noise(seed)).cast("long")
    scored = stored(weigh(docs, gains).withColumn("score", score), "scores")
    return rank_best(scored, F.col("n_words") >= min_words, percent)


def drawn_documents(docs: DataFrame, ranked: DataFrame) -> DataFrame:
    """The drawn rows of ``docs`` with their ``rank``."""
    return docs.join(ranked.where(F.col("rank").isNotNull()).select("doc_id", "rank"), "doc_id")
