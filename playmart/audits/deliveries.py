"""Log delivery audits: completeness, latency and staging-to-fact reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from playmart.events import all_not_null
from playmart.functions.columns import floor_div
from playmart.functions.timestamps import DAY_MS, MINUTE_MS, ms_to_date, timestamp_to_ms
from playmart.operators.joins import splittable_join
from playmart.operators.ordering import with_previous
from playmart.operators.quantiles import exact_percentiles
from playmart.operators.sets import fingerprint
from playmart.plans.star import (
    FACT_COLUMNS,
    MATCH_KEY,
    join_on_match_key,
    build_match_index,
)
from playmart.schemas import EVENT_SCHEMA
from playmart.sources.scratch import materialize

DELAY_BIN_MS = 5 * MINUTE_MS
ITEMS_PER_SECTION = 2**16


def delivery_delay_stats(log: DataFrame, late_threshold_ms: int = DAY_MS) -> DataFrame:
    """Compute resent and late event counts and exact delivery delay percentiles per event date."""
    events = materialize(
        log.filter(all_not_null("ts"))
        .groupBy("ts", *fingerprint(EVENT_SCHEMA.names))
        .agg(
            F.min("delivered_at").alias("first_delivery"),
            F.max("delivered_at").alias("last_delivery"),
        )
        .select(
            ms_to_date("ts").alias("event_date"),
            (timestamp_to_ms("first_delivery") - col("ts").cast("bigint")).alias(
                "delay"
            ),
            (col("last_delivery") > col("first_delivery")).alias("resent"),
        )
    )
    counts = events.groupBy("event_date").agg(
        count("*").alias("events"),
        count_if("resent").alias("resent_events"),
        count_if(col("delay") > late_threshold_ms).alias("late_events"),
        F.max("delay").alias("max_delay_ms"),
    )
    percentiles = exact_percentiles(
        events,
        ["event_date"],
        "delay",
        DELAY_BIN_MS,
        median_delay_ms=50,
        p99_delay_ms=99,
    )
    return counts.join(percentiles, "event_date").select(
        "event_date",
        "events",
        "resent_events",
        "late_events",
        "median_delay_ms",
        "p99_delay_ms",
        "max_delay_ms",
    )


def find_sequence_gaps(log: DataFrame) -> DataFrame:
    """Return the missing ranges in each session's zero-based item sequence."""
    items = (
        log.filter(all_not_null("session_id") & (col("item_in_session") >= 0))
        .selectExpr("session_id", "item_in_session AS item")
        .distinct()
    )
    return (
        with_previous(
            items,
            ["session_id"],
            ["item"],
            floor_div("item", ITEMS_PER_SECTION),
            previous="item",
        )
        .selectExpr(
            "session_id",
            "coalesce(previous + 1, 0) AS first_missing",
            "item - 1 AS last_missing",
        )
        .filter("first_missing <= last_missing")
        .withColumn(
            "missing_items", expr("CAST(last_missing AS bigint) - first_missing + 1")
        )
    )


def reconcile_staging_to_fact(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count staged rows, distinct events, rows after the song join and deduplicated facts per event date."""
    dated_events = log.withColumn("event_date", ms_to_date("ts"))
    staging_counts = (
        dated_events.groupBy("event_date", *fingerprint(EVENT_SCHEMA.names))
        .count()
        .groupBy("event_date")
        .agg(F.sum("count").alias("staged_rows"), count("*").alias("distinct_events"))
    )
    # Pre-aggregate duplicate catalogue records into a count so they do not fan out the join.
    index = (
        build_match_index(catalog, "song_id", "artist_id")
        .groupBy(*MATCH_KEY, "song_id", "artist_id")
        .count()
    )
    fact_counts = (
        join_on_match_key(dated_events, index)
        .withColumnRenamed("ts", "start_time")
        .groupBy(
            "event_date",
            all_not_null("song_id").alias("matched"),
            *fingerprint(FACT_COLUMNS)
        )
        .agg(F.sum(coalesce("count", lit(1))).alias("rows"))
        .groupBy("event_date")
        .agg(
            F.sum("rows").alias("joined_rows"),
            count("*").alias("fact_rows"),
            count_if("matched").alias("matched_facts"),
        )
    )
    return splittable_join(staging_counts, fact_counts, ["event_date"])
