"""Audit queries that run on a set of recorded feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.audits import deliveries, files, json_shapes, keys
from playmart.audits.profile import profile_columns
from playmart.events import deduplicate_events
from playmart.operators.sets import union_all
from playmart.plans import star
from playmart.schemas import EVENT_SCHEMA, SONG_SCHEMA
from playmart.sources.feeds import (
    DEFAULT_CUTOFF,
    LOG_DATASET,
    SONG_DATASET,
    Feeds,
    delivered_before,
)


def list_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-empty input files of both datasets, numbered in file key order."""
    return files.numbered_input_files(Feeds(spark, data_dir).listing)


def source_file_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute source file counts and sizes, overall and per folder."""
    return files.folder_totals(Feeds(spark, data_dir).listing)


def preview_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three raw records of each dataset."""
    feeds = Feeds(spark, data_dir)
    return files.get_first_records(
        {LOG_DATASET: feeds.raw_log, SONG_DATASET: feeds.raw_catalog}
    )


def reconcile_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files that were not fetched, are not listed, or changed size after being fetched."""
    feeds = Feeds(spark, data_dir)
    return files.reconcile_file_sizes(feeds.listing, feeds.raw_log, feeds.raw_catalog)


def json_infer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema from a full scan of the raw records, showing which keys have mixed types."""
    feeds = Feeds(spark, data_dir)
    return json_shapes.infer_key_types(
        {LOG_DATASET: feeds.raw_log, SONG_DATASET: feeds.raw_catalog}
    )


def mapping_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily schema drift: unmapped keys that the load silently drops and mapped keys missing from records."""
    feeds = Feeds(spark, data_dir)
    return json_shapes.detect_schema_drift(
        {"events": feeds.raw_log, "songs": feeds.raw_catalog}, feeds.path_mappings
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, cardinality, skew, range and width of every staging column."""
    feeds = Feeds(spark, data_dir)
    profiles = {
        "log_events": profile_columns(feeds.log, EVENT_SCHEMA),
        "song_records": profile_columns(feeds.catalog, SONG_SCHEMA),
    }
    return union_all(
        profile.select(lit(table).alias("table_name"), "*")
        for table, profile in profiles.items()
    )


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events with their occurrence count and first delivery time."""
    return deduplicate_events(Feeds(spark, data_dir).log)


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery delays and resends per event date, for sizing a load's lookback window."""
    return deliveries.delivery_delay_stats(Feeds(spark, data_dir).log)


def session_item_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing log records from gaps in each session's item sequence."""
    return deliveries.find_sequence_gaps(Feeds(spark, data_dir).log)


def reconcile_events_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging and fact row counts per event date."""
    feeds = Feeds(spark, data_dir)
    return deliveries.reconcile_staging_to_fact(feeds.log, feeds.catalog)


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the four dimensions."""
    feeds = Feeds(spark, data_dir)
    dimensions = {
        table: df.distinct()
        for table, df in star.dimension_rows(feeds.log, feeds.catalog).items()
    }
    return keys.find_primary_key_violations(dimensions, star.DIMENSION_KEYS)


def foreign_key_audit(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Find orphan keys, simulating a complete load at `cutoff` followed by one that stopped after the fact table."""
    feeds = Feeds(spark, data_dir)
    facts = star.derive_facts(feeds.log, feeds.catalog, *star.DIMENSION_KEYS.values())
    dimensions = star.dimension_rows(
        delivered_before(feeds.log, cutoff), delivered_before(feeds.catalog, cutoff)
    )
    dimensions["songs"] = star.song_rows(feeds.catalog)
    return keys.find_orphan_keys(facts, dimensions, star.DIMENSION_KEYS)
