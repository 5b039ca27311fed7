"""The corpus operations applied to the tables of a folder, with production
settings.  Each function takes ``(spark, tables_dir)``.  Tokenizer files are
read from the folder that ``TOKENIZER_DIR`` names."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platecheck.llm import (
    decontamination,
    disclosure,
    embeddings,
    fill_in_middle,
    language_model,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    resampling,
    token_counts,
    toxicity,
)
from platecheck.sources.landing import read_table

CONTEXT_TOKENS = 1024
TOXIC_KINDS = 2


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in the training sequences."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack_pieces(packing.cut_documents(docs, tokenizer_file(), with_ids=False))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds the
    context of a small model."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file(), CONTEXT_TOKENS)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and whose."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontamination.summarize_passages(decontamination.find_passages(docs, benchmark))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability under a model of the corpus.  A
    seventh of the documents, chosen by their ids, is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = language_model.score_documents(docs.withColumn("train", ~held_out))
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), *columns)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's near duplicates of the same label, and which vector
    represents their group."""
    return embeddings.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return line_dedup.remove_boilerplate(docs, removed="n_removed").select("doc_id", "text", "n_removed")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, and whether it is good enough to keep."""
    docs = read_table(spark, tables_dir, "documents")
    scored = quality.score_quality(docs, quality.fit_quality(docs))
    return scored.withColumn("keep", F.col("quality") >= 0.5)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of toxicity, and of the kinds into which
    toxic documents fall, learnt from a bounded sample of the labelled ones."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    labels = labels.where("toxic is not null").select("doc_id", "toxic")
    share = min(1.0, toxicity.SAMPLE_ROWS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    chosen = F.broadcast(chosen.limit(toxicity.SAMPLE_ROWS))
    examples = docs.select("doc_id", "text").join(chosen, "doc_id")
    chain = toxicity.fit_chain(examples.withColumn("toxicity", F.col("toxic") == 1), ["toxicity"], TOXIC_KINDS)
    return toxicity.score_chain(docs, chain).withColumn("toxic", F.col("toxicity") >= 0.5)


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark, and which twentieth of them
    is drawn for it."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    ranked = resampling.resample(docs, benchmark)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged to train filling in the middle, with
    digests of the result and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    restored = fill_in_middle.restore_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of identifiers, a digest of
    their places, and the places of all private spans."""
    found = disclosure.find_private_spans(read_table(spark, tables_dir, "documents"))
    spans = F.col("spans")
    return found.select(
        "doc_id",
        *[disclosure.count_kind(spans, kind).alias(f"n_{kind}") for kind in disclosure.KINDS],
        F.sha2(disclosure.span_list(disclosure.identifier_spans(spans)), 256).alias("base_sha256"),
        disclosure.span_list(spans).alias("spans"),
    )
