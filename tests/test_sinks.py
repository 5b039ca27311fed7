"""The append-only batch sinks: uncommitted attempts stay invisible and a
replayed batch adds nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import types as T

from platecheck.streaming.sinks import read_batches, write_batch

SCHEMA = T.StructType([T.StructField("n", T.LongType(), True)])


def test_replays_and_dead_attempts(spark):
    folder = tempfile.mkdtemp(prefix="platecheck-sink-") + "/out"
    assert read_batches(spark, folder, SCHEMA).count() == 0
    write_batch(spark.createDataFrame([(1,), (2,)], SCHEMA), folder, 0)
    # An attempt that wrote rows but died before committing them.
    spark.createDataFrame([(99,)], SCHEMA).write.parquet(f"{folder}/batch_id=1/attempt=dead")
    assert sorted(r.n for r in read_batches(spark, folder, SCHEMA).collect()) == [1, 2]
    # Batch 1 runs again and commits; batch 0 is replayed and commits a
    # second, identical attempt, of which readers keep one.
    write_batch(spark.createDataFrame([(3,)], SCHEMA), folder, 1)
    write_batch(spark.createDataFrame([(1,), (2,)], SCHEMA), folder, 0)
    rows = sorted((r.batch_id, r.n) for r in read_batches(spark, folder, SCHEMA).collect())
    assert rows == [(0, 1), (0, 2), (1, 3)]
