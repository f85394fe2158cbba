"""A daily activity summary, partitioned by date so that late-arriving events rewrite only the affected partitions."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, count_if, when

from playmart.events import is_play, all_not_null, total_seconds
from playmart.functions.timestamps import ms_to_date, utc_literal
from playmart.operators.sets import fingerprint
from playmart.schemas import EVENT_SCHEMA
from playmart.sources.feeds import delivered_since
from playmart.sources.warehouse import TableSpec, Warehouse, partition_by_day

DAILY_SUMMARY = TableSpec(
    "daily_summary",
    {
        "event_date": "date",
        "level": "string",
        "events": "bigint",
        "plays": "bigint",
        "users": "bigint",
        "play_seconds": "decimal(24,6)",
        "last_arrival": "timestamp_ntz",
    },
    partition_by_day("event_date"),
)


def _summarize(dated_log: DataFrame) -> DataFrame:
    """Aggregate deduplicated events by date and level, with the arrival time of each date's latest new event."""
    unique_events = dated_log.groupBy(
        "event_date",
        "level",
        "user_id",
        "length",
        is_play().alias("is_play"),
        *fingerprint(EVENT_SCHEMA.names)
    ).agg(F.min("delivered_at").alias("arrival"))
    totals = unique_events.groupBy("event_date", "level").agg(
        count("*").alias("events"),
        count_if("is_play").alias("plays"),
        count_distinct("user_id").alias("users"),
        total_seconds(when(col("is_play"), col("length"))).alias("play_seconds"),
        F.max("arrival").alias("last_arrival"),
    )
    return totals.withColumn(
        "last_arrival", F.max("last_arrival").over(Window.partitionBy("event_date"))
    )


def refresh_summary(
    warehouse: Warehouse, log: DataFrame, since: datetime | None = None
) -> None:
    """Overwrite the date partitions that received new events at or after `since`, or all dates if it is None.

    `log` must contain the full history, because distinct counts are not additive across deliveries. A redelivered
    duplicate of an earlier event does not trigger a rewrite.
    """
    dated_log = log.filter(all_not_null("ts")).withColumn(
        "event_date", ms_to_date("ts")
    )
    if since is None:
        updates = _summarize(dated_log)
    else:
        # Small enough to broadcast: at most one row per calendar day.
        delivered_dates = broadcast(
            delivered_since(dated_log, since).select("event_date").distinct()
        )
        updates = _summarize(dated_log.join(delivered_dates, "event_date", "left_semi"))
        updates = updates.filter(col("last_arrival") >= utc_literal(since))
    warehouse.table(DAILY_SUMMARY).replace(updates)
