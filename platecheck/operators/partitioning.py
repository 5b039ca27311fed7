"""How many partitions rows are dealt over, and by what."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Landing rows that one task holds in memory at a time, about 150 MB.
ROWS_PER_TASK = 250_000

# Up to so many partitions (Spark's default) a task writes its share of a
# shuffle straight to files; with more it first collects all of it in memory,
# and spills what doesn't fit.  Rather than that, a task gets more rows.
UNBUFFERED_PARTITIONS = 200
MAX_ROWS_PER_TASK = 1_250_000


def spread(df: DataFrame, partitions: int) -> DataFrame:
    """Deal rows out over ``partitions`` by a hash of their values.  Dealing
    them out in turn would sort each task's rows first, to give a retried task
    the same order, and so hold all rows of a large file in memory."""
    return df.repartition(partitions, *df.columns)


def spread_for_parsing(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread ``df`` over ``min_partitions`` partitions (default: the
    cluster's parallelism) when it arrives in fewer, so that per-row JSON
    parsing runs on every core instead of on the few tasks a handful of
    large files give.  Input already split at least that finely is returned
    as it is, without a shuffle."""
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input as it is.
        return df
    if current >= target:
        return df
    return spread(df, target)


def tasks_for(rows: int) -> int:
    """Over how many partitions ``gather`` deals ``rows`` landing rows."""
    wanted = -(-rows // ROWS_PER_TASK)
    return min(wanted, max(UNBUFFERED_PARTITIONS, -(-rows // MAX_ROWS_PER_TASK)))


def gather(df: DataFrame, key: str | Column, rows: int) -> DataFrame:
    """``df`` with the rows of each ``key`` in one of so many partitions that a
    task gets about ``ROWS_PER_TASK`` of its ``rows``, or more in a table so
    large that this would take over ``UNBUFFERED_PARTITIONS``.

    This suits aggregations that keep most rows: Spark would combine them
    before its own shuffle too, where a task holds all rows of a large file and
    spills them.  Rows that belong together also take less room when shuffled
    and stored side by side."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, tasks_for(rows))
    return df.repartition(tasks, key)


def in_gathered_parts(
    df: DataFrame,
    key: str | Column | list[str],
    rows: int,
    step: Callable[[DataFrame], DataFrame],
    min_tasks: int = 1,
) -> DataFrame:
    """``step`` over ``df`` with the rows of each ``key`` gathered in one task,
    for steps that hold whole rows in memory.

    A table too large for ``UNBUFFERED_PARTITIONS`` tasks of ``ROWS_PER_TASK``
    rows is taken in parts by a hash of the key, each with a shuffle of its own.
    It is read once for each part, but its tasks get no more rows.  ``step`` must
    treat keys apart, or its results must allow for being combined.

    A ``step`` that joins by the key needs ``min_tasks`` of at least
    ``spark.sql.shuffle.partitions``: Spark shuffles rows in fewer partitions again."""
    keys = key if isinstance(key, list) else [key]
    parts = -(-rows // (ROWS_PER_TASK * UNBUFFERED_PARTITIONS))
    if parts <= 1:
        tasks = max(df.sparkSession.sparkContext.defaultParallelism, tasks_for(rows), min_tasks)
        return step(df.repartition(tasks, *keys))
    part = F.pmod(F.xxhash64(*keys), F.lit(parts))
    tasks = max(-(-df.sparkSession.sparkContext.defaultParallelism // parts), -(-rows // (parts * ROWS_PER_TASK)))
    # Were all parts dealt over the same number of partitions, Spark's union
    # would give the first partitions of all parts to one task, and so on.
    sizes = [max(min_tasks, tasks - 1), *[max(min_tasks, tasks)] * (parts - 1)]
    done = [step(df.where(part == i).repartition(size, *keys)) for i, size in enumerate(sizes)]
    return reduce(DataFrame.union, done)
