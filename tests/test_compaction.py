"""Merging the small files of a table that micro-batches append to."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from platecheck.sources.landing import new_location
from platecheck.streaming import sinks

SCHEMA = T.StructType([T.StructField("n", T.LongType())])


def rows(spark, folder):
    return sorted(r.n for r in sinks.read_batches(spark, folder, SCHEMA).collect())


def test_compaction_keeps_every_row_once(spark):
    folder = new_location(spark, "compacted")
    sinks.compact_batches(spark, folder, SCHEMA)  # nothing there yet
    for batch in range(3):
        sinks.write_batch(spark.createDataFrame([(batch,), (7,)], SCHEMA), folder, batch)
    before = rows(spark, folder)
    sinks.compact_batches(spark, folder, SCHEMA)
    assert rows(spark, folder) == before == [0, 1, 2, 7, 7, 7]
    assert sinks.data_files(spark, folder)[0] == 1
    # A batch that is replayed after the compaction counts once, later ones are added.
    sinks.write_batch(spark.createDataFrame([(2,), (7,)], SCHEMA), folder, 2)
    sinks.write_batch(spark.createDataFrame([(3,)], SCHEMA), folder, 3)
    assert rows(spark, folder) == [0, 1, 2, 3, 7, 7, 7]
    sinks.compact_batches(spark, folder, SCHEMA)
    assert rows(spark, folder) == [0, 1, 2, 3, 7, 7, 7]


def test_interrupted_compaction_changes_nothing(spark, monkeypatch):
    folder = new_location(spark, "interrupted")
    for batch in range(2):
        sinks.write_batch(spark.createDataFrame([(batch,)], SCHEMA), folder, batch)
    # The copy is written, but the log can't be.
    monkeypatch.setattr(sinks, "COMPACTIONS", "_compactions/\0")
    with pytest.raises(Exception):
        sinks.compact_batches(spark, folder, SCHEMA)
    monkeypatch.undo()
    assert rows(spark, folder) == [0, 1]
    sinks.compact_batches(spark, folder, SCHEMA)
    assert rows(spark, folder) == [0, 1]


def test_files_of_other_processes_stay(spark, monkeypatch):
    folder = new_location(spark, "others")
    sinks.write_batch(spark.createDataFrame([(1,)], SCHEMA).coalesce(1), folder, 0)
    monkeypatch.setattr(sinks, "_own_attempts", set())
    sinks.compact_batches(spark, folder, SCHEMA)
    assert sinks.data_files(spark, folder)[0] == 2 and rows(spark, folder) == [1]
