"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table, which is
written as Parquet and read again as the next stage's documents.  All but the
last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platecheck.llm import decontamination, line_dedup, near_duplicates, packing, quality
from platecheck.llm.queries import tokenizer_file
from platecheck.llm.storage import stored
from platecheck.sources.landing import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, quality.fit_quality(docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many sources share; those made of
    nothing else go, since an earlier document keeps each of their lines."""
    return line_dedup.remove_boilerplate(docs).where("trim(text) <> ''")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids and their places in training sequences."""
    return packing.pack_pieces(packing.cut_documents(docs, tokenizer_file()))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "stage")
    return docs
