"""Streaming ingestion of raw log files into a typed table, and of raw files or typed events into the star schema."""

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.timestamps import ms_to_timestamp
from playmart.operators.sizing import bounded_tasks
from playmart.plans import load, staging, star
from playmart.schemas import EVENT_SCHEMA
from playmart.session import run_concurrently, session_settings
from playmart.sources import raw_files
from playmart.sources.scratch import materialize
from playmart.sources.validation import VALIDATION_ERRORS_TYPE, screen
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import batch_table_spec, start_job, write_batch

INGESTED_EVENTS = batch_table_spec(
    "ingested_events",
    {**EVENT_SCHEMA.types, "file_key": "string", "delivered_at": "timestamp_ntz"},
)
QUARANTINE = batch_table_spec(
    "quarantine",
    {
        "file_key": "string",
        "line_no": "bigint",
        "last_modified": "timestamp_ntz",
        "raw_record": "string",
        "faults": VALIDATION_ERRORS_TYPE,
    },
)

# The event columns needed to load the star schema.
STAR_INPUT_COLUMNS = [
    *star.USERS.names,
    "ts",
    "song",
    "length",
    "session_id",
    "location",
    "user_agent",
]


def ingest_logs(
    warehouse: Warehouse,
    lines_df: DataFrame,
    json_paths: Sequence[str] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each record from `raw_files.stream_raw_lines` exactly once to the typed table or to quarantine."""
    events_table = warehouse.table(INGESTED_EVENTS)
    quarantine_table = warehouse.table(QUARANTINE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validation_result = screen(batch_df, EVENT_SCHEMA, json_paths)
        write_batch(
            events_table,
            validation_result.accepted("file_key", "last_modified AS delivered_at"),
            batch_id,
        )
        write_batch(quarantine_table, validation_result.rejected(), batch_id)

    return start_job(warehouse, "ingest_logs", lines_df, process_batch, interval)


def build_ingest_report(
    warehouse: Warehouse, by: Column | str = "file_key"
) -> DataFrame:
    """Report accepted and rejected counts, event time range and distinct users per file or file key expression."""
    accepted_df = (
        warehouse.table(INGESTED_EVENTS)
        .read()
        .selectExpr("file_key", "ts", "user_id", "true AS is_good")
    )
    rejected_df = (
        warehouse.table(QUARANTINE).read().selectExpr("file_key", "false AS is_good")
    )
    return (
        accepted_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy(by)
        .agg(
            count_if("is_good").alias("accepted"),
            count_if(~col("is_good")).alias("rejected"),
            ms_to_timestamp(F.min("ts")).alias("first_event"),
            ms_to_timestamp(F.max("ts")).alias("last_event"),
            count_distinct("user_id").alias("users"),
        )
    )


class _StarSchemaAppender:
    """Appends event batches to the star schema, indexing the catalog once and tracking the next songplay id."""

    def __init__(
        self,
        warehouse: Warehouse,
        catalog: DataFrame,
        song_index: DataFrame | None = None,
    ):
        star.create_star(warehouse)
        self.warehouse = warehouse
        self.song_index = (
            materialize(star.song_index(catalog)) if song_index is None else song_index
        )
        self.next_id = load.next_songplay_id(warehouse)

    def append(self, events_df: DataFrame) -> None:
        songplays = self.warehouse.table(star.SONGPLAYS)
        times = self.warehouse.table(star.TIMES)
        metrics = Observation()
        with bounded_tasks(events_df, self.song_index):
            # Count the facts during the write. Spark counts only one attempt per task, so retries are safe.
            new_facts_df = load.unstored_facts(
                songplays, events_df, self.song_index
            ).observe(metrics, count("*").alias("facts"))
            run_concurrently(
                self.warehouse.spark,
                lambda: load.append_facts(
                    self.warehouse, new_facts_df, self.next_id, ranged=True
                ),
                lambda: load.append_users(self.warehouse, events_df),
                lambda: load.retain_plays(self.warehouse, events_df),
                # Only this batch's timestamps are needed, because any failure retries the whole batch.
                lambda: times.append_missing(
                    star.time_rows(star.start_times(events_df))
                ),
            )
        self.next_id += metrics.get["facts"]


def feed_star(
    warehouse: Warehouse,
    log: DataFrame,
    catalog: DataFrame,
    interval: str | None = None,
    *,
    song_index: DataFrame | None = None,
) -> StreamingQuery:
    """Join an event stream to a static song catalog, and append new facts, users and times.

    Callers that restart the stream repeatedly can materialize the catalog's `song_index` once and pass it each time.
    """
    appender = _StarSchemaAppender(warehouse, catalog, song_index)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Persist to avoid rereading and decoding every column on each use. DISK_ONLY leaves memory free for tasks.
        batch_df.persist(StorageLevel.DISK_ONLY)
        try:
            appender.append(batch_df)
        finally:
            batch_df.unpersist()

    return start_job(
        warehouse, "feed_star", log.select(*STAR_INPUT_COLUMNS), process_batch, interval
    )


def follow_files(
    warehouse: Warehouse,
    log_location: str,
    song_location: str,
    event_paths: Sequence[str] | None = None,
    song_paths: Sequence[str] | None = None,
    *,
    interval: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Load the song catalog, then stream each arriving log file into the star schema, regardless of its age.

    Invalid records never fail the stream. Each is logged once in the load error table, even across restarts.
    A restart lists the song files, but reads them only if the catalog has changed.
    """
    spark = warehouse.spark
    validated_songs = staging.validate_catalog(warehouse, song_location, song_paths)
    appender = _StarSchemaAppender(warehouse, validated_songs.accepted())
    run_concurrently(
        spark,
        lambda: staging.log_load_errors(warehouse, validated_songs, only_new=True),
        lambda: load.append_songs(warehouse, validated_songs.accepted()),
        lambda: load.append_artists(warehouse, validated_songs.accepted()),
    )
    # Only the first batch after a start can be a retry.
    is_first_batch = True

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        nonlocal is_first_batch
        validated_events = staging.validate_for_warehouse(
            warehouse, batch_df, EVENT_SCHEMA, event_paths
        )
        staging.log_load_errors(warehouse, validated_events, only_new=is_first_batch)
        appender.append(validated_events.accepted())
        is_first_batch = False

    with session_settings(spark, raw_files.small_file_settings(spark)):
        lines_df = raw_files.stream_raw_lines(spark, log_location, max_files_per_batch)
        return start_job(warehouse, "follow_files", lines_df, process_batch, interval)
