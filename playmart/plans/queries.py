"""Run the load jobs against recorded feeds, using a temporary warehouse."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from playmart.events import all_not_null
from playmart.operators.joins import lookup_join
from playmart.operators.sizing import buckets_for, estimate_shard_count
from playmart.plans import layout, load, staging, star
from playmart.plans.backfill import backfill, list_log_folders
from playmart.schemas import EVENT_SCHEMA, SONG_SCHEMA, Field
from playmart.sources import archive, jsonpaths, raw_files
from playmart.sources.feeds import DEFAULT_CUTOFF, Feeds, delivered_before
from playmart.sources.scratch import scratch_scope, create_local_df
from playmart.sources.validation import ACCEPTED, BLANK, drop_rejected_records
from playmart.sources.warehouse import Warehouse

LOAD_ORDER = ("songs", "songplays", "users", "artists", "times")

# Target columns for the "client" JSONPath list.
CLIENT_FIELDS = (
    Field("session_id", "bigint"),
    Field("app"),
    Field("build_tag"),
    Field("screen_width", "int"),
    Field("first_flag"),
)


def create_loaded_warehouse(feeds: Feeds, buckets: int | None = None) -> Warehouse:
    """Create a temporary warehouse and load the typed feeds into it."""
    warehouse = Warehouse.temporary(
        feeds.spark, buckets, estimate_shard_count(feeds.log)
    )
    load.load_rows(warehouse, feeds.log, feeds.catalog)
    return warehouse


def _per_table_ddl(suffix: str) -> str:
    return ", ".join(f"{table}_{suffix} bigint" for table in LOAD_ORDER)


def run_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files end to end; return each stored fact with its week and its dimension row counts."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with scratch_scope(spark):
        logs, songs = archive.unpack_datasets(feeds.raw_log, feeds.raw_catalog)
        load.load_files(warehouse, logs, songs, quarantine=True)
    return layout.facts_with_fan_out(warehouse)


def load_from_song_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the song files and load the star schema from the archive; return error and row counts per file."""
    feeds = Feeds(spark, data_dir)
    song_archive = Warehouse.temporary(spark)
    warehouse = Warehouse.temporary(spark)
    archive.pack_files(song_archive, feeds.raw_catalog)
    with scratch_scope(spark):
        load.load_files(
            warehouse,
            archive.unpack_lines(feeds.raw_log),
            song_archive.location,
            quarantine=True,
        )

    validated = staging.validate_for_warehouse(
        warehouse, archive.read_song_files(spark, song_archive.location), SONG_SCHEMA
    ).checked
    staged_ids = (
        when(col("verdict") == ACCEPTED, col(name)).alias(name)
        for name in ("song_id", "artist_id")
    )
    files = validated.filter(col("verdict") != BLANK).select("file_key", *staged_ids)
    tables = star.read_star(warehouse)
    row_count = F.count("*")
    errors = (
        warehouse.table(staging.LOAD_ERRORS)
        .read()
        .filter(col("table_name") == SONG_SCHEMA.table)
    )
    for table, key, aggregations in (
        (errors, "file_key", {"faults": row_count}),
        (tables["songs"], "song_id", {"song_rows": row_count}),
        (
            tables["songplays"],
            "song_id",
            {"fact_rows": row_count, "listeners": count_distinct("user_id")},
        ),
        (tables["artists"], "artist_id", {"artist_rows": row_count}),
    ):
        counts = (
            table.filter(all_not_null(key))
            .groupBy(key)
            .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        )
        files = lookup_join(
            files, counts, [key], spread_by=["file_key"], profile=validated
        ).fillna(0, list(aggregations))
    return files.select(
        "file_key",
        "faults",
        "song_id",
        "artist_id",
        "song_rows",
        "artist_rows",
        "fact_rows",
        "listeners",
    )


def run_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on three strict loads: with the raw files, with cleaned logs, and with both inputs cleaned."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    report = []
    with scratch_scope(spark):
        logs, songs = archive.unpack_datasets(feeds.raw_log, feeds.raw_catalog)
        clean_logs, clean_songs = archive.unpack_datasets(
            drop_rejected_records(feeds.raw_log, EVENT_SCHEMA),
            drop_rejected_records(feeds.raw_catalog, SONG_SCHEMA),
        )
        # The cleaned logs and the raw songs are each used by two runs, so validate them only once.
        shared_inputs = raw_files.read_raw_lines(
            spark, clean_logs
        ), archive.read_song_files(spark, songs)
        validation_results = dict(
            zip(
                (clean_logs, songs),
                staging.validate_events_and_songs(warehouse, *shared_inputs),
            )
        )
        for run_no, inputs in enumerate(
            [(logs, songs), (clean_logs, songs), (clean_logs, clean_songs)], 1
        ):
            outcome = (None, 0)
            try:
                load.load_files(warehouse, *inputs, checked=validation_results)
            except load.RejectedRecordsError as error:
                outcome = (error.table, error.records)
            counts = star.count_star_rows(warehouse)
            report.append((run_no, *outcome, *(counts[table] for table in LOAD_ORDER)))
    return create_local_df(
        spark,
        report,
        f"run_no int, failed_table string, rejected_records bigint, {_per_table_ddl('rows')}",
    )


def load_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted records from the raw log files and register them as the staging_events view."""
    lines = raw_files.read_raw_lines(
        spark, archive.unpack_lines(Feeds(spark, data_dir).raw_log)
    )
    result = staging.stage_records(
        Warehouse.temporary(spark), lines, EVENT_SCHEMA, EVENT_SCHEMA.default_paths
    )
    return staging.register_staging_view(result.accepted(), EVENT_SCHEMA)


def load_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted records from the raw song files and register them as the staging_songs view."""
    files = raw_files.read_whole_files(
        spark, archive.unpack_files(Feeds(spark, data_dir).raw_catalog)
    )
    result = staging.stage_records(
        Warehouse.temporary(spark), files, SONG_SCHEMA, SONG_SCHEMA.default_paths
    )
    return staging.register_staging_view(result.accepted(), SONG_SCHEMA)


def load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw records and return all validation errors from the load error table, newest file first."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with scratch_scope(spark):
        staging.stage_events_and_songs(warehouse, feeds.raw_log, feeds.raw_catalog)
    return staging.read_latest_errors(warehouse, by="last_modified").drop("load_time")


def jsonpaths_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract client fields from the raw log using the feeds' "client" JSONPath list."""
    feeds = Feeds(spark, data_dir)
    return jsonpaths.project_fields(
        feeds.raw_log, CLIENT_FIELDS, feeds.path_list("client", len(CLIENT_FIELDS))
    )


def run_incremental_load(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Report the rows added per table by three loads: batches before `cutoff`, all batches, then all batches again."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    full_inputs = (feeds.log, feeds.catalog)
    initial_inputs = tuple(delivered_before(feed, cutoff) for feed in full_inputs)
    report, before = [], star.count_star_rows(warehouse)
    for run_no, inputs in enumerate([initial_inputs, full_inputs, full_inputs], 1):
        load.load_rows(warehouse, *inputs)
        after = star.count_star_rows(warehouse)
        report += [
            (run_no, name, before[name], after[name] - before[name], after[name])
            for name in LOAD_ORDER
        ]
        before = after
    columns = "run_no int, table_name string, rows_before bigint, rows_added bigint, rows_after bigint"
    return create_local_df(spark, report, columns)


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure after the facts are committed, rerun the load, and report the rows added per table."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def interrupt_after_facts(table: str) -> None:
        if table == star.SONGPLAYS.name:
            raise InterruptedError

    with suppress(InterruptedError):
        load.load_rows(
            warehouse, feeds.log, feeds.catalog, on_commit=interrupt_after_facts
        )
    before = star.count_star_rows(warehouse)

    reopened = Warehouse(spark, warehouse.location)
    load.load_rows(reopened, feeds.log, feeds.catalog)
    after = star.count_star_rows(reopened)
    report = [
        (name, before[name], after[name] - before[name], after[name])
        for name in LOAD_ORDER
    ]
    return create_local_df(
        spark,
        report,
        "table_name string, rows_at_stop bigint, rows_added bigint, rows_after bigint",
    )


def backfill_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw files one log folder at a time and report the rows each folder adds to the star schema."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with scratch_scope(spark):
        logs, songs = archive.unpack_datasets(feeds.raw_log, feeds.raw_catalog)
        sorted_folders = (
            list_log_folders(spark, logs)
            .orderBy(archive.original_key("folder"))
            .collect()
        )
        runs = backfill(
            warehouse, logs, songs, folders=[row.folder for row in sorted_folders]
        )
    report = [
        (
            run.folder,
            run.events_staged,
            run.events_rejected,
            *(run.rows_added[table] for table in LOAD_ORDER),
        )
        for run in runs
    ]
    columns = f"folder string, events_staged bigint, events_rejected bigint, {_per_table_ddl('added')}"
    return create_local_df(spark, report, columns).withColumn(
        "folder", archive.original_key("folder")
    )


def reset_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and reset the star schema; list the resulting columns with row counts before and after the reset."""
    warehouse = create_loaded_warehouse(Feeds(spark, data_dir))
    before = star.count_star_rows(warehouse)
    star.reset_star(warehouse)
    after = star.count_star_rows(warehouse)
    report = [
        (*column, before[column.table], after[column.table])
        for column in warehouse.columns()
    ]
    columns = "table_name string, column_no int, column_name string, data_type string"
    return create_local_df(
        spark, report, f"{columns}, rows_before bigint, rows_after bigint"
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the two staging views and five star tables after a load, before the views are dropped."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    views = (EVENT_SCHEMA.table, SONG_SCHEMA.table)
    report = []

    def collect_final_counts(table: str) -> None:
        if table == LOAD_ORDER[-1]:
            tables = {view: spark.table(view) for view in views} | star.read_star(
                warehouse
            )
            report.extend(
                (name, name in views, count)
                for name, count in star.count_table_rows(tables).collect()
            )

    load.load_rows(warehouse, feeds.log, feeds.catalog, on_commit=collect_final_counts)
    return create_local_df(
        spark, report, "table_name string, is_temporary boolean, row_count bigint"
    )


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: match events to songs by title and length, and assign an id to each distinct row."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load.append_songplays(warehouse, feeds.log, feeds.catalog)
    return warehouse.table(star.SONGPLAYS).read()


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension: one row per distinct set of attributes for each signed-in user."""
    warehouse = Warehouse.temporary(spark)
    load.append_users(warehouse, Feeds(spark, data_dir).log)
    return warehouse.table(star.USERS).read()


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the song dimension: one row per distinct set of attributes for each catalogue song."""
    warehouse = Warehouse.temporary(spark)
    load.append_songs(warehouse, Feeds(spark, data_dir).catalog)
    return warehouse.table(star.SONGS).read()


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension: one row per distinct name and location for each artist."""
    warehouse = Warehouse.temporary(spark)
    load.append_artists(warehouse, Feeds(spark, data_dir).catalog)
    return warehouse.table(star.ARTISTS).read()


def build_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: calendar attributes for every start time in the fact table."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load.append_songplays(warehouse, feeds.log, feeds.catalog)
    load.append_times(warehouse)
    return warehouse.table(star.TIMES).read()


def append_new_songplays(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Load the batches before `cutoff`, then all batches; return each fact with the run that added it."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    songplays = warehouse.table(star.SONGPLAYS)
    load.append_songplays(
        warehouse,
        delivered_before(feeds.log, cutoff),
        delivered_before(feeds.catalog, cutoff),
    )
    first_run_count = songplays.read().count()
    load.append_songplays(warehouse, feeds.log, feeds.catalog)
    return songplays.read().withColumn(
        "run_no", when(col("songplay_id") < first_run_count, 1).otherwise(2)
    )


def star_layout_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a bucketed star schema and return each fact with its user, song, artist and calendar attributes."""
    feeds = Feeds(spark, data_dir)
    return layout.wide_facts(create_loaded_warehouse(feeds, buckets_for(feeds.log)))
