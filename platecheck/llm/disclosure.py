"""Personal data in texts, and the words that give it away.

Identifiers have a fixed form (see ``identifiers``).  A word near one can tell
as much: if nearly all uses of a name are next to the same phone number, the
name identifies its owner.  Information theory measures it: of what it takes
to single out an identifier, the bits that a word leaves open are the negative
logarithm of the share of its uses that are near that identifier.  Words that
leave few bits open are removed, those that leave some more are generalised.

Copies of a text don't count as evidence, since only different surroundings of
an identifier are counted, but all uses of a word are.  Statistics cover all
texts.  What the tasks need to know of them is a bitmap of fixed size that
lets other words pass by chance; a join settles which ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platecheck.llm.hot_keys import join_evenly
from platecheck.llm.identifiers import KINDS, find_identifiers, same_identifier
from platecheck.llm.storage import stored
from platecheck.llm.words import NOT_ALPHANUMERIC, by_size, hash_words, text_bytes, word_places

#: Words on each side of an identifier that count as near.
WINDOW = 8
#: Different surroundings of an identifier that a word must be in.
MIN_SURROUNDINGS = 3
#: Words that leave at most so many bits open are removed or generalised.
REMOVE_BITS, GENERALISE_BITS = 0.5, 1.0

REMOVED, GENERALISED = "removed", "generalised"
_LISTED = [*KINDS, GENERALISED, REMOVED]
_SPANS = "array<struct<start: long, kind: int, end: long>>"
_HITS = "array<struct<start: long, end: long, word: long>>"
_FILTER_BITS = 1 << 26
_PAGE_BITS = 1 << 15  # bits of one row of Spark's bitmap functions


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _surroundings(docs: DataFrame, window: int) -> DataFrame:
    """Each ``word`` near an ``identifier`` with the ``surroundings`` that it
    is part of, as hashes."""

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            rows = []
            for text in batch["text"].to_pylist():
                found = find_identifiers(text)
                if not found:
                    continue
                # What is between identifiers, so that their parts aren't words.
                edges = [0, *(x for start, _, end in found for x in (start, end)), len(text)]
                gaps = pa.array([text[a:b] if a < b else "" for a, b in zip(edges[::2], edges[1::2])])
                words = hash_words(gaps, NOT_ALPHANUMERIC)
                for k, (start, _, end) in enumerate(found):
                    middle = words.bounds[k + 1]
                    near = words.hashes[max(0, middle - window) : middle + window]
                    name = same_identifier(text[start:end]).encode()
                    digests = [hashlib.blake2b(x, digest_size=8).digest() for x in (name, near.tobytes())]
                    both = np.repeat(np.frombuffer(b"".join(digests), np.int64)[:, None], len(near), axis=1)
                    rows.append(np.vstack([both, near.view(np.int64)]))
            columns = np.hstack(rows) if rows else np.zeros((3, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["identifier", "surroundings", "word"])

    return docs.select("text").mapInArrow(look, "identifier long, surroundings long, word long")


def _word_filter(words: DataFrame) -> list[tuple[int, bytes]]:
    """A bitmap with a bit for the hash of each ``word``, in pages."""
    bit = F.pmod("word", F.lit(_FILTER_BITS))
    page = F.floor(bit / _PAGE_BITS).cast("int")
    pages = words.groupBy(page.alias("page")).agg(F.bitmap_construct_agg(F.pmod(bit, F.lit(_PAGE_BITS))))
    return [(number, bytes(bits)) for number, bits in pages.collect()]


def _passing(hashes: np.ndarray, pages: list[tuple[int, bytes]]) -> np.ndarray:
    """Places of the hashes whose bit is set."""
    bits = np.zeros(_FILTER_BITS // 8, np.uint8)
    for number, page in pages:
        at = number * (_PAGE_BITS // 8)
        bits[at : at + len(page)] = np.frombuffer(page, np.uint8)
    bit = hashes & np.uint64(_FILTER_BITS - 1)
    return np.flatnonzero((bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1)


def _count_uses(docs: DataFrame, pages: list[tuple[int, bytes]]) -> DataFrame:
    """How often the words that pass the filter occur in all texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            hashes = hash_words(batch["text"], NOT_ALPHANUMERIC).hashes
            words, n = np.unique(hashes[_passing(hashes, pages)], return_counts=True)
            yield pa.RecordBatch.from_arrays([_signed(words), pa.array(n.astype(np.int64))], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def revealing_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Hashes of the words that leave at most ``GENERALISE_BITS`` open, with
    these ``bits`` and the number of their uses ``n``, as a stored table."""
    near = _surroundings(docs, window).distinct().groupBy("identifier", "word").count()
    strongest = near.where(F.col("count") >= MIN_SURROUNDINGS).groupBy("word").agg(F.max("count").alias("near"))
    strongest = stored(strongest, "near_identifiers")
    uses = _count_uses(docs, _word_filter(strongest))
    bits = F.greatest(-F.log2(F.col("near") / F.col("n")), F.lit(0.0))
    found = strongest.join(uses, "word").select("word", "n", bits.alias("bits"))
    return stored(found.where(F.col("bits") <= GENERALISE_BITS), "revealing_words")


def _mark(docs: DataFrame, keep: list[str], pages: list[tuple[int, bytes]]) -> DataFrame:
    """The identifiers of every text, and the words that pass the filter."""
    schema = T.StructType([docs.schema[name] for name in keep])
    schema = schema.add("found", T.DataType.fromDDL(_SPANS)).add("hits", T.DataType.fromDDL(_HITS))
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
    hit = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("word", pa.int64())])

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "_text"):
            found = [find_identifiers(text) for text in batch["_text"].to_pylist()]
            hits: list[list[tuple]] = [[] for _ in found]
            if pages:
                data, ends = text_bytes(batch["_text"])
                starts, lengths, owners = word_places(data, ends, NOT_ALPHANUMERIC)
                hashes = hash_words(batch["_text"], NOT_ALPHANUMERIC).hashes
                at = _passing(hashes, pages)
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                before = characters[ends[owners[at]]]
                first, last = characters[starts[at]] - before, characters[starts[at] + lengths[at]] - before
                for owner, a, b, word in zip(owners[at], first.tolist(), last.tolist(), hashes[at].view(np.int64).tolist()):
                    if all(b <= start or end <= a for start, _, end in found[owner]):
                        hits[owner].append((a, b, word))
            columns = [*(batch[name] for name in keep), pa.array(found, pa.list_(span)), pa.array(hits, pa.list_(hit))]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "found", "hits"])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("_text")
    return docs.select(*keep, text).mapInArrow(mark, schema)


def find_private_spans(docs: DataFrame, keep: list[str] | None = None, window: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` (``text`` and the columns to ``keep``, by default
    ``doc_id``) with its private ``spans``: ``start`` and ``end`` in
    characters and ``kind``, a place in the list of kinds, in order.

    Null and empty texts have none.  Repeated rows have equal spans."""
    keep = ["doc_id"] if keep is None else keep
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words = revealing_words(texts, window)
    marked = _mark(docs, keep, _word_filter(words)).withColumn("_row", F.monotonically_increasing_id())
    marked = stored(marked, "marked_texts")
    hits = marked.select("_row", F.inline("hits")).withColumn("_place", F.struct("_row", "start"))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    kind = F.when(F.col("bits") <= REMOVE_BITS, _LISTED.index(REMOVED)).otherwise(_LISTED.index(GENERALISED))
    revealing = join_evenly(hits, words, ["word"], "_place", total).select(
        "_row", F.struct("start", kind.cast("int").alias("kind"), "end").alias("span")
    )
    more = revealing.groupBy("_row").agg(F.collect_list("span").alias("more"))
    some = F.size("hits") > 0
    spans = F.array_sort(F.concat("found", F.coalesce("more", F.array().cast(_SPANS))))
    with_words = marked.where(some).join(more, "_row", "left").select(*keep, spans.alias("spans"))
    return marked.where(~some).select(*keep, F.col("found").alias("spans")).union(with_words)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(name) for name in _LISTED])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == _LISTED.index(kind))).cast("long")


def identifier_spans(spans: Column) -> Column:
    """The spans that a fixed form gives away."""
    return F.filter(spans, lambda s: s.kind < len(KINDS))


def sanitise(text: Column, spans: Column) -> Column:
    """The text with each span replaced: identifiers by their kind, words to
    generalise by ``[word]``; words to remove are left out.  Of overlapping
    spans the first covers the others."""
    names = F.array(*[F.lit(f"[{name}]") for name in KINDS], F.lit("[word]"), F.lit(""))
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def add(state: Column, span: Column) -> Column:
        between = F.substr(text, (state.at + 1).cast("int"), (span.start - state.at).cast("int"))
        added = F.concat(state.done, between, F.get(names, span.kind)).alias("done")
        covered = span.start < state.at
        return F.when(covered, F.struct(state.done.alias("done"), F.greatest(state.at, span.end).alias("at"))).otherwise(
            F.struct(added, span.end.alias("at"))
        )

    return F.aggregate(spans, start, add, lambda s: F.concat(s.done, F.substr(text, (s.at + 1).cast("int"))))
