"""Replay the maintenance jobs on recorded feeds, processing deliveries before a cutoff first and then the rest."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.functions.timestamps import utc_literal
from playmart.maintenance import (
    artists,
    compaction,
    export,
    facts,
    migration,
    recovery,
    summary,
    users,
    withdrawal,
)
from playmart.operators.sizing import estimate_shard_count
from playmart.plans import load, star
from playmart.plans.queries import LOAD_ORDER, create_loaded_warehouse
from playmart.schemas import EVENT_SCHEMA, SONG_SCHEMA
from playmart.sources import archive
from playmart.sources.feeds import (
    DEFAULT_CUTOFF,
    Feeds,
    delivered_before,
    delivered_since,
)
from playmart.sources.scratch import scratch_scope, create_local_df
from playmart.sources.warehouse import Warehouse

FAULTY_DELIVERY = date(2021, 1, 3)
NEW_FACT_COLUMNS = {"page": "$['page']", "app": "$['client']['app']"}


def compact_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw song files into a few large archive files and return the archived contents."""
    warehouse = Warehouse.temporary(spark)
    archive.pack_files(warehouse, Feeds(spark, data_dir).raw_catalog)
    return archive.read_archive(warehouse)


def compact_songplays(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Compact the fact table after two loads and return the row, file and byte counts of each month partition."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for delivery in (
        delivered_before(feeds.log, cutoff),
        delivered_since(feeds.log, cutoff),
    ):
        load.append_songplays(warehouse, delivery, feeds.catalog)
    songplays = warehouse.table(star.SONGPLAYS)
    compaction.compact(songplays)
    return compaction.get_partition_stats(songplays)


def upsert_current_users(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Upsert two deliveries and return each user's current row, with the action taken by the second upsert."""
    log = Feeds(spark, data_dir).log
    warehouse = Warehouse.temporary(spark, shards=estimate_shard_count(log))
    users.merge_current_users(warehouse, delivered_before(log, cutoff), delivery_no=1)
    users.merge_current_users(warehouse, delivered_since(log, cutoff), delivery_no=2)
    return users.read_current_users(warehouse, delivery_no=2)


def user_level_history(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each user's subscription level history (SCD Type 2) after a second delivery corrects the initial load."""
    log = Feeds(spark, data_dir).log
    warehouse = Warehouse.temporary(spark, shards=estimate_shard_count(log))
    users.merge_level_history(warehouse, delivered_before(log, cutoff))
    users.merge_level_history(warehouse, delivered_since(log, cutoff))
    return users.read_level_history(warehouse)


def merge_artist_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per artist id, with its most frequent name, location and coordinates."""
    warehouse = Warehouse.temporary(spark)
    artists.merge_artists(warehouse, Feeds(spark, data_dir).catalog)
    return warehouse.table(artists.MERGED_ARTISTS).read()


def rematch_late_songs(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the facts inserted and deleted by rematching against songs delivered at or after `cutoff`."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    existing_songs = delivered_before(feeds.catalog, cutoff)
    load.append_songplays(warehouse, feeds.log, existing_songs)
    return facts.rematch(
        warehouse, feeds.log, existing_songs, delivered_since(feeds.catalog, cutoff)
    )


def refresh_daily_summary(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the daily summary after an incremental refresh, flagging the dates that were rewritten."""
    log = Feeds(spark, data_dir).log
    warehouse = Warehouse.temporary(spark)
    summary.refresh_summary(warehouse, delivered_before(log, cutoff))
    summary.refresh_summary(warehouse, log, since=cutoff)
    daily_summary = warehouse.table(summary.DAILY_SUMMARY).read()
    return daily_summary.withColumn(
        "refreshed", col("last_arrival") >= utc_literal(cutoff)
    ).drop("last_arrival")


def export_songplays_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table partitioned by year and month, and return the manifest."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load.append_songplays(warehouse, feeds.log, feeds.catalog)
    return export.export_facts(warehouse, Warehouse.temporary(spark))


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users who closed their accounts and report the number of rows deleted from each star schema table."""
    feeds = Feeds(spark, data_dir)
    warehouse = create_loaded_warehouse(feeds)
    before = star.count_star_rows(warehouse)
    facts.erase_users(warehouse, facts.get_closed_account_ids(feeds.log))
    after = star.count_star_rows(warehouse)
    report = [
        (name, before[name], before[name] - after[name], after[name])
        for name in LOAD_ORDER
    ]
    return create_local_df(
        spark,
        report,
        "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint",
    )


def withdraw_delivery(
    spark: SparkSession, data_dir: str, day: date = FAULTY_DELIVERY
) -> DataFrame:
    """Roll back all deliveries from `day` and report the deleted and inserted row counts per star schema table."""
    feeds = Feeds(spark, data_dir)
    warehouse = create_loaded_warehouse(feeds)
    before = star.count_star_rows(warehouse)
    first_new_id = load.next_songplay_id(warehouse)
    withdrawal.withdraw(warehouse, feeds.log, feeds.catalog, day)
    after = star.count_star_rows(warehouse)
    new_fact_count = (
        warehouse.table(star.SONGPLAYS)
        .read()
        .filter(col("songplay_id") >= first_new_id)
        .count()
    )
    inserted = dict.fromkeys(LOAD_ORDER, 0) | {star.SONGPLAYS.name: new_fact_count}
    report = [
        (name, before[name], before[name] + count - after[name], count, after[name])
        for name, count in inserted.items()
    ]
    schema = "table_name string, rows_before bigint, rows_deleted bigint, rows_inserted bigint, rows_after bigint"
    return create_local_df(spark, report, schema)


def replay_rejected_records(
    spark: SparkSession, data_dir: str, factor: int = 2
) -> DataFrame:
    """Load the raw files, scale all string column widths by `factor`, and report each rejected record's replay result."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load.load_records(
        warehouse, feeds.raw_log, feeds.raw_catalog, quarantine=True, replayable=True
    )
    widths = EVENT_SCHEMA.widths | SONG_SCHEMA.widths
    return recovery.replay_rejected(
        warehouse, {name: factor * width for name, width in widths.items()}
    )


def migrate_fact_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files, backfill the page and client app columns from the same logs, and return the fact table."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with scratch_scope(spark):
        log_location, song_location = archive.unpack_datasets(
            feeds.raw_log, feeds.raw_catalog
        )
        validated_logs = migration.validate_logs(
            warehouse, NEW_FACT_COLUMNS, log_location
        )
        load.load_files(
            warehouse,
            log_location,
            song_location,
            quarantine=True,
            checked={log_location: validated_logs},
        )
        migration.add_fact_columns(
            warehouse, NEW_FACT_COLUMNS, log_location, checked=validated_logs
        )
    return warehouse.table(star.SONGPLAYS).read()
