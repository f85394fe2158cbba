"""Shared helpers for streaming jobs: sources, query startup and deduplication of redelivered records."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from playmart.operators.sets import FINGERPRINT_COLUMNS, fingerprint
from playmart.schemas import EVENT_SCHEMA, StagingSchema
from playmart.session import session_settings
from playmart.sources.raw_files import ALL_FILES_OPTIONS
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.warehouse import Table, TableSpec, Warehouse

# State never expires, so store it on disk in RocksDB instead of on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_deliveries(
    spark: SparkSession, landing_dir: str, schema: StagingSchema
) -> DataFrame:
    """Stream typed records and their delivery time from the Parquet files under `landing_dir`."""
    reader = spark.readStream.options(**ALL_FILES_OPTIONS).schema(
        f"{schema.ddl}, delivered_at timestamp_ntz"
    )
    return reader.parquet(landing_dir, recursiveFileLookup=True)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    Streaming deduplication has no map-side aggregation and would send all duplicates of a row to one task.
    To limit skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_arrow_batches(batches):
        for batch in batches:
            yield from pa.Table.from_batches([batch]).group_by(
                batch.schema.names
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema.toNullable()
    ).dropDuplicates()


def deduplicate_events(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate a stream of log records by event fingerprint and return the selected `columns`."""
    return deduplicate_stream(
        log.select(*columns, *fingerprint(EVENT_SCHEMA.names))
    ).drop(*FINGERPRINT_COLUMNS)


def batch_table_spec(name: str, columns: Mapping[str, str]) -> TableSpec:
    """Return the spec for a table partitioned by batch ID; see `write_batch`."""
    return TableSpec(name, {**columns, "batch_id": "bigint"}, {"batch": "batch_id"})


def write_batch(table: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Write a micro-batch idempotently: a retried batch overwrites its own partition."""
    table.replace(batch_df.withColumn("batch_id", lit(batch_id)), clustered=True)


def read_batch(table: Table, batch_id: int) -> DataFrame:
    return table.read([(str(batch_id),)])


def start_job(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    *,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint in the warehouse.

    The query triggers every `interval`, such as "5 minutes". Without one, it processes the available data and stops.
    Micro-batches of a `stateful` stream are materialized to scratch space, since every evaluation would update state.
    """
    spark = warehouse.spark

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(
                materialize(batch_df, reader=spark) if stateful else batch_df, batch_id
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(run_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    with session_settings(spark, STATE_SETTINGS if stateful else {}):
        return writer.start(checkpointLocation=f"{warehouse.location}/_progress/{name}")
