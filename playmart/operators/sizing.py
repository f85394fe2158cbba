"""Partition and broadcast sizing based on query plan statistics, without running a Spark job."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from playmart.session import session_settings

# By default, Spark scans inputs smaller than this in a single task.
MIN_SPLIT_BYTES = 4 * 2**20
# Input bytes per fact table bucket, and per shard of the much smaller user and song tables.
BUCKET_BYTES, SHARD_BYTES = 2**30, 64 * 2**30
DEFAULT_SHARDS = 8
# Rows take 10-20 times their on-disk size in memory during a sort or aggregation.
TASK_BYTES = 16 * 2**20
# Maximum tasks per stage. Beyond this, the task size increases instead.
MAX_TASKS = 20_000


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(rows: DataFrame) -> int:
    """Sum the known sizes of a DataFrame's inputs. Unlike `estimated_bytes`, this is not inflated by joins."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    # Allow a margin, because a projection slightly reduces the placeholder for an unknown size.
    return sum(size for size in sizes if size < default_size // 1024)


def bounded_tasks(
    *inputs: DataFrame, task_bytes: int | None = None
) -> AbstractContextManager[None]:
    """Return a context manager that caps scan and shuffle partition sizes as the inputs grow.

    This lets tasks sort and aggregate in memory without spilling. Settings that already give smaller tasks are kept.
    """
    spark = inputs[0].sparkSession
    size = sum(map(input_bytes, inputs))
    target_bytes = max(task_bytes or TASK_BYTES, size // MAX_TASKS)
    conf = spark._jsparkSession.sessionState().conf()
    advisory_bytes = conf.getConf(
        spark._jvm.org.apache.spark.sql.internal.SQLConf.ADVISORY_PARTITION_SIZE_IN_BYTES()
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": min(
            target_bytes, conf.filesMaxPartitionBytes()
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": min(
            target_bytes, advisory_bytes
        ),
        "spark.sql.shuffle.partitions": max(
            size // target_bytes + 1, shuffle_partitions(inputs[0])
        ),
    }
    return session_settings(
        spark, {name: str(value) for name, value in settings.items()}
    )


def broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's broadcast threshold."""
    return estimated_bytes(rows) <= broadcast_threshold(rows)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input that is too small to use all cores. Call this before expensive per-row work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if estimated_bytes(rows) < cores * MIN_SPLIT_BYTES
        else rows
    )


def buckets_for(log: DataFrame) -> int:
    """Return a fact table bucket count that lets one task sort each bucket, with at least one bucket per core."""
    limit = int(log.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(
        max(
            estimated_bytes(log) // BUCKET_BYTES + 1,
            log.sparkSession.sparkContext.defaultParallelism,
        ),
        limit,
    )


def estimate_shard_count(log: DataFrame) -> int:
    """Return a shard count that keeps the shard size stable as the log grows."""
    return estimated_bytes(log) // SHARD_BYTES + DEFAULT_SHARDS
