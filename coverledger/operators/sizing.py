"""DataFrame size estimates for broadcast and partitioning decisions."""

import math

from pyspark.sql import DataFrame, SparkSession

_TASK_BYTES = 128 * 1024 * 1024
_TINY_BYTES = 8 * 1024 * 1024
_STREAMED_FILES_PER_CORE = 4
# Spark's default size estimate for a source with no statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes. Triggers no Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def count_files(df: DataFrame) -> int:
    """Count the input files without transferring their paths from the JVM."""
    return len(df._jdf.inputFiles())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimate is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the estimated size is within the typical input size of one task."""
    return estimated_bytes(df) <= _TASK_BYTES


def shuffle_partitions(df: DataFrame) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(df: DataFrame, target_bytes: int) -> int:
    """Return a partition count targeting ``target_bytes`` of input each, with at least one per core.

    Uses source sizes because estimates downstream of a join are heavily inflated. Falls back to
    the session's shuffle partition count if any source size is unknown.
    """
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())]
    if _UNKNOWN_BYTES in sizes:
        return shuffle_partitions(df)
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(sum(sizes) / target_bytes),
    )


def files_per_batch(spark: SparkSession) -> int:
    """Return the file limit per micro-batch, so that a backlog is processed incrementally."""
    return _STREAMED_FILES_PER_CORE * spark.sparkContext.defaultParallelism


def use_all_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A small Parquet file has a single row group, which only one task can read. Large inputs are
    returned unchanged.
    """
    if not fits_one_task(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def rebalance_for_write(df: DataFrame, *keys: str) -> DataFrame:
    """Co-locate rows by key to reduce the number of files in a partitioned write.

    Rebalancing splits keys that are too large for one task. Very small inputs have no such keys
    and are dominated by file-open overhead, so they are repartitioned across all cores instead.
    """
    if estimated_bytes(df) <= _TINY_BYTES:
        return use_all_cores(df, *keys)
    return df.hint("rebalance", *keys)
