"""Individual load and validation steps, each runnable in isolation to inspect its output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, inline_outer, lit, octet_length

from playmart.audits import files
from playmart.functions.timestamps import calendar_parts, ms_to_timestamp
from playmart.operators.ordering import number_rows
from playmart.operators.sets import missing_rows, union_all
from playmart.operators.sizing import buckets_for
from playmart.plans import layout, load, staging, star
from playmart.plans.queries import create_loaded_warehouse
from playmart.schemas import EVENT_SCHEMA, SONG_SCHEMA
from playmart.sources import jsonpaths
from playmart.sources.feeds import (
    DEFAULT_CUTOFF,
    Feeds,
    delivered_before,
    delivered_since,
)
from playmart.sources.scratch import scratch_scope, create_local_df
from playmart.sources.validation import REJECTED, TOO_LONG, validate_records
from playmart.sources.warehouse import Warehouse

PREVIEW_ROWS = 3


def stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw records as a dry run, count accepted and rejected rows, then drop the staging views."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with scratch_scope(spark):
        events, songs = staging.stage_events_and_songs(
            warehouse, feeds.raw_log, feeds.raw_catalog
        )
        with staging.staging_views(events.accepted(), songs.accepted()):
            report = [
                (
                    staged.schema.table,
                    spark.table(staged.schema.table).count(),
                    staged.count(REJECTED),
                )
                for staged in (events, songs)
            ]
    return create_local_df(
        spark, report, "table_name string, row_count bigint, rejected_records bigint"
    )


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw log's numeric columns to their declared types, returning null where a cast fails."""
    numeric_fields = [field for field in EVENT_SCHEMA.fields if not field.is_text]
    return jsonpaths.project_fields(
        Feeds(spark, data_dir).raw_log,
        numeric_fields,
        [field.default_path for field in numeric_fields],
    )


def check_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the violation count and required width in bytes for each staging column with oversized values."""
    feeds = Feeds(spark, data_dir)
    validation_errors = union_all(
        validate_records(records, schema).select(
            lit(schema.table).alias("table_name"), inline_outer("faults")
        )
        for records, schema in (
            (feeds.raw_log, EVENT_SCHEMA),
            (feeds.raw_catalog, SONG_SCHEMA),
        )
    )
    return (
        validation_errors.filter(col("reason") == TOO_LONG)
        .groupBy("table_name", "column_name")
        .agg(
            count("*").alias("long_values"),
            F.max(octet_length("raw_value")).alias("widest_bytes"),
        )
    )


def create_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the star schema, leaving a preloaded song table unchanged, and return row counts per table."""
    warehouse = Warehouse.temporary(spark)
    load.append_songs(warehouse, Feeds(spark, data_dir).catalog)
    star.create_star(warehouse)
    return star.count_table_rows(star.read_star(warehouse))


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables in the warehouse schema after a load, with their row counts."""
    warehouse = create_loaded_warehouse(Feeds(spark, data_dir))
    return star.count_table_rows(
        {
            name: spark.table(f"{warehouse.schema}.{name}")
            for name in warehouse.table_names()
        }
    )


def table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per month using a shuffle-free bucketed join of the fact and time tables."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark, buckets_for(feeds.log))
    load.append_songplays(warehouse, feeds.log, feeds.catalog)
    load.append_times(warehouse)
    return (
        layout.facts_with_calendar(warehouse)
        .groupBy("year", "month")
        .agg(count("*").alias("fact_rows"))
    )


def append_to_table(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Append two batches to the song table and return it. Columns are matched by name and duplicates are kept."""
    catalog = Feeds(spark, data_dir).catalog
    songs_table = Warehouse.temporary(spark).table(star.SONGS)
    songs_table.append(delivered_before(catalog, cutoff))
    songs_table.append(delivered_since(catalog, cutoff))
    return songs_table.read()


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the catalog's artist columns and rename them to match the artist dimension."""
    return star.artist_rows(Feeds(spark, data_dir).catalog)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the user columns from events with a non-null user ID."""
    return star.user_rows(Feeds(spark, data_dir).log)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalog, including redelivered records."""
    return Feeds(spark, data_dir).catalog.select(*SONG_SCHEMA.names).distinct()


def round_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog record's duration and the rounded value used as a join key for plays."""
    return Feeds(spark, data_dir).catalog.select(
        "song_id", "duration", star.match_length("duration")
    )


def match_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join events to songs, returning one row per match, or one row with null IDs if unmatched."""
    feeds = Feeds(spark, data_dir)
    return star.with_song_ids(
        feeds.log.select("ts", "user_id", "session_id", "song", "length"), feeds.catalog
    )


def except_new_rows(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return user rows delivered at or after `cutoff` that are not in earlier batches."""
    log = Feeds(spark, data_dir).log
    return missing_rows(
        star.user_rows(delivered_since(log, cutoff)),
        star.user_rows(delivered_before(log, cutoff)),
    )


def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to facts as an initial load would: starting at 0, ordered by the fact columns."""
    feeds = Feeds(spark, data_dir)
    facts = star.songplay_rows(feeds.log, feeds.catalog).distinct()
    return number_rows(facts, star.FACT_COLUMNS, "songplay_id").select(
        *star.SONGPLAYS.names
    )


def epoch_ms_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's epoch milliseconds and the corresponding UTC start time."""
    return Feeds(spark, data_dir).log.select(
        "ts", ms_to_timestamp("ts").alias("start_time")
    )


def _count_records_by(date_part: str, feeds: Feeds) -> DataFrame:
    group_col = calendar_parts("start_time")[date_part].alias(date_part)
    return (
        star.start_times(feeds.log).groupBy(group_col).agg(count("*").alias("records"))
    )


def extract_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log records per UTC hour of the day."""
    return _count_records_by("hour", Feeds(spark, data_dir))


def extract_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log records per day of the month."""
    return _count_records_by("day", Feeds(spark, data_dir))


def extract_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log records per ISO week number."""
    return _count_records_by("week", Feeds(spark, data_dir))


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log records per month of the year."""
    return _count_records_by("month", Feeds(spark, data_dir))


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log records per calendar year, which exposes timestamps sent in seconds instead of milliseconds."""
    return _count_records_by("year", Feeds(spark, data_dir))


def extract_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log records per weekday (Sunday = 0)."""
    return _count_records_by("weekday", Feeds(spark, data_dir))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the typed log and catalog feeds."""
    feeds = Feeds(spark, data_dir)
    return star.count_table_rows(
        {"log_events": feeds.log, "song_records": feeds.catalog}
    )


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter directory markers and empty files out of the object listing."""
    return files.filter_non_empty_files(Feeds(spark, data_dir).listing)


def source_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total input size in bytes per dataset."""
    input_files = files.input_files(Feeds(spark, data_dir).listing)
    return input_files.groupBy("dataset").agg(F.sum("size_bytes").alias("total_bytes"))


def source_file_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input files per dataset."""
    return (
        files.input_files(Feeds(spark, data_dir).listing)
        .groupBy("dataset")
        .agg(count("*").alias("file_count"))
    )


def sort_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort input files by modification time, newest first."""
    return files.input_files(Feeds(spark, data_dir).listing).orderBy(
        desc("last_modified"), "file_key"
    )


def preview_rows(spark: SparkSession, data_dir: str, offset: int = 0) -> DataFrame:
    """Return up to `PREVIEW_ROWS` input files in key order, starting at `offset`."""
    return (
        files.input_files(Feeds(spark, data_dir).listing)
        .orderBy("file_key")
        .offset(offset)
        .limit(PREVIEW_ROWS)
    )
