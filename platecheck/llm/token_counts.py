"""Token counts of whole documents, however long.

Documents longer than a window are encoded in overlapping windows, whose
tokens are joined at bytes that start a token in both and can't depend on the
text before them (see ``bpe``).  The windows of a text are counted one after
another, so memory stays within a few windows.  This holds for tokenizer files
that ``tiktoken`` can express; with others a text is encoded whole, and memory
grows with its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.llm.bpe import encoder


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) its ``n_bytes`` in
    UTF-8, its ``n_tokens`` and whether these are ``over_limit``.  A null or
    empty text has 0 of both.  Repeated rows are counted each for itself."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = encoder(tokenizer).count
        for batch in batches:
            counts = [length(text) if text else 0 for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.col("text").cast("string")
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long"), n_bytes.alias("n_bytes"), text.alias("text"))
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
