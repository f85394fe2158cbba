"""Replay recorded feeds through a streaming job in delivery order."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery

from playmart.operators.joins import lookup_join
from playmart.operators.sizing import buckets_for, shuffle_partitions
from playmart.schemas import StagingSchema
from playmart.session import run_concurrently, session_settings
from playmart.sources import archive, file_tree, filesystem, raw_files
from playmart.sources.feeds import delivered_before, delivered_since
from playmart.sources.scratch import materialize, new_scratch_path, scratch_scope
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import read_deliveries

NUM_DELIVERIES = 3


def split_into_deliveries(
    df: DataFrame, num_deliveries: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split `df` into `num_deliveries` consecutive `delivered_at` ranges with roughly equal row counts."""
    boundaries = df.agg(
        percentile_approx(
            "delivered_at", [i / num_deliveries for i in range(1, num_deliveries)], 100
        )
    ).first()[0]
    if boundaries is None:
        return [df] * num_deliveries
    deliveries = []
    for boundary in boundaries:
        deliveries.append(delivered_before(df, boundary))
        df = delivered_since(df, boundary)
    return [*deliveries, df]


def _stage_deliveries(spark: SparkSession, deliveries: Sequence[DataFrame]) -> str:
    """Write the deliveries to a new directory and return its path. An underscore prefix hides them from streams."""
    landing_dir = new_scratch_path(spark, "inbox")
    run_concurrently(
        spark,
        *(
            partial(df.write.parquet, f"{landing_dir}/_{i}")
            for i, df in enumerate(deliveries)
        ),
    )
    return landing_dir


def replay(
    warehouse: Warehouse,
    job: Callable[..., StreamingQuery],
    feeds: Mapping[StagingSchema, DataFrame],
) -> None:
    """Replay typed feeds one delivery at a time, running `job(warehouse, *streams)` to completion after each."""
    spark = warehouse.spark
    with scratch_scope(spark):
        landing_dirs = {
            schema: _stage_deliveries(spark, split_into_deliveries(df))
            for schema, df in feeds.items()
        }
        streams = [
            read_deliveries(spark, landing_dir, schema)
            for schema, landing_dir in landing_dirs.items()
        ]
        # Each shuffle partition opens a state store on every restart, so limit small feeds to one partition per core.
        num_partitions = min(
            shuffle_partitions(streams[0]), max(map(buckets_for, feeds.values()))
        )
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            for i in range(NUM_DELIVERIES):
                for landing_dir in landing_dirs.values():
                    filesystem.rename(
                        spark, f"{landing_dir}/_{i}", f"{landing_dir}/{i}"
                    )
                job(warehouse, *streams).awaitTermination()


def replay_files(
    warehouse: Warehouse, job: Callable[..., StreamingQuery], lines_df: DataFrame
) -> None:
    """Replay raw log lines as complete JSON Lines files. Like `replay`, but passes the landing directory to `job`."""
    spark = warehouse.spark
    with scratch_scope(spark), session_settings(
        spark, raw_files.small_file_settings(spark)
    ):
        landing_dir = file_tree.create_scratch_tree(spark, "inbox")
        file_arrivals_df = materialize(
            lines_df.groupBy("file_key").agg(
                F.max("last_modified").alias("delivered_at")
            )
        )
        for files_df in split_into_deliveries(file_arrivals_df):
            archive.unpack_lines(
                lookup_join(lines_df, files_df, ["file_key"], "left_semi"), landing_dir
            )
            job(warehouse, landing_dir).awaitTermination()
