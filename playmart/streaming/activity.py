"""Streaming hourly counts. Totals are kept in Spark's state store, and each micro-batch upserts those that changed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, explode, lit
from pyspark.sql.streaming import StreamingQuery

from playmart.events import is_error, is_play, all_not_null
from playmart.functions.timestamps import HOUR_MS, ms_to_timestamp, period_start_ms
from playmart.operators.sets import FINGERPRINT_COLUMNS, fingerprint
from playmart.schemas import EVENT_SCHEMA
from playmart.sources.warehouse import TableSpec, Warehouse, partition_by_month
from playmart.streaming.runner import deduplicate_stream, start_job

HOURLY_ACTIVITY = TableSpec(
    "hourly_activity",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        "events": "bigint",
        "plays": "bigint",
        "errors": "bigint",
        "users": "bigint",
    },
    partition_by_month("hour_start"),
)


def count_hourly(
    warehouse: Warehouse, log: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact counts of events, plays, errors and users per hour and level.

    Structured Streaming does not support distinct aggregations. Each record is therefore exploded into two rows,
    one keyed by event and one by user, which are deduplicated and then counted.
    """
    table = warehouse.table(HOURLY_ACTIVITY)
    events_df = log.filter(all_not_null("ts")).select(
        period_start_ms("ts", HOUR_MS).alias("hour"),
        "level",
        "user_id",
        is_play().alias("is_play"),
        is_error().alias("is_error"),
        *fingerprint(EVENT_SCHEMA.names),
    )
    exploded_df = events_df.withColumn(
        "is_event", explode(lit([True, False]))
    ).selectExpr(
        "hour",
        "level",
        "is_event",
        "if(is_event, NULL, user_id) AS user_id",
        *(
            f"if(is_event, {name}, NULL) AS {name}"
            for name in ("is_play", "is_error", *FINGERPRINT_COLUMNS)
        ),
    )
    totals_df = (
        deduplicate_stream(exploded_df)
        .groupBy("hour", "level")
        .agg(
            count_if("is_event").alias("events"),
            count_if("is_play").alias("plays"),
            count_if("is_error").alias("errors"),
            count("user_id").alias("users"),
        )
        .withColumn("hour_start", ms_to_timestamp("hour"))
        .select(*HOURLY_ACTIVITY.names)
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df, ["hour_start", "level"])

    return start_job(
        warehouse, "count_hourly", totals_df, process_batch, interval, stateful=True
    )
