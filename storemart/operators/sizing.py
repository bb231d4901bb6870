"""Size-checked broadcast: replicate a join side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest join side that is replicated to every task, in bytes as the optimizer
# estimates them from file sizes. Beyond it the join is left to Spark, which
# shuffles both sides and splits skewed keys.
BROADCAST_MAX_BYTES = 32 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate for ``df``; runs no job. Unknown sizes are huge."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(df: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast when ``df`` is small, else leave the choice to Spark.

    ``bound`` is an optional frame that ``df`` can't outgrow but whose size is
    better known (for example the file listing for a per-file table); its
    estimate is used instead.
    """
    return F.broadcast(df) if estimated_bytes(df if bound is None else bound) <= BROADCAST_MAX_BYTES else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a small input over every core.

    When a scan yields fewer partitions than the cluster has cores (a small
    input stored in few files), hash-partition it on ``keys`` so the
    per-row work that follows runs in parallel. Large inputs already have
    enough partitions and are left as they are, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)
