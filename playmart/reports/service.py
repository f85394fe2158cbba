"""Service health reports: client usage, error rates and peak load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    lit,
    sequence,
)

from playmart.events import is_error, is_play, all_not_null, unique_events
from playmart.functions.text import client_app, client_platform
from playmart.functions.timestamps import (
    HOUR_MS,
    SECOND_MS,
    ms_to_date,
    ms_to_timestamp,
    period_start_ms,
)


def client_usage(log: DataFrame) -> DataFrame:
    """Count events, plays, errors and distinct users by client app and operating system."""
    events = unique_events(
        log,
        "user_agent",
        "user_id",
        is_play().alias("is_play"),
        is_error().alias("is_error"),
    )
    # Pre-aggregate so that each user agent is parsed once per user instead of once per event.
    user_agent_totals = events.groupBy("user_agent", "user_id").agg(
        count("*").alias("events"),
        count_if("is_play").alias("plays"),
        count_if("is_error").alias("errors"),
    )
    return user_agent_totals.groupBy(
        client_app("user_agent").alias("app"),
        client_platform("user_agent").alias("platform"),
    ).agg(
        *(F.sum(name).alias(name) for name in ("events", "plays", "errors")),
        count_distinct("user_id").alias("users"),
    )


def error_spikes(
    log: DataFrame, baseline_days: int = 7, spike_factor: int = 3, min_errors: int = 5
) -> DataFrame:
    """Compute daily error rates and flag those above `spike_factor` times the trailing baseline rate."""
    requests = log.filter(all_not_null("ts", "status"))
    events = unique_events(
        requests, ms_to_date("ts").alias("day"), is_error().alias("is_error")
    )
    daily_totals = events.groupBy("day").agg(
        count("*").alias("requests"), count_if("is_error").alias("errors")
    )
    # Compare rates by cross-multiplying, using decimals because the products can overflow 64 bits.
    spike_condition = f"CAST(errors AS decimal(20,0)) * base_requests > CAST(base_errors AS decimal(20,0)) * requests * {spike_factor}"
    return (
        daily_totals.withColumn("age", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy(date_add("day", "age").alias("event_date"))
        .agg(
            expr("sum(requests) FILTER (WHERE age = 0) AS requests"),
            expr("sum(errors) FILTER (WHERE age = 0) AS errors"),
            expr("sum(requests) FILTER (WHERE age > 0) AS base_requests"),
            expr("sum(errors) FILTER (WHERE age > 0) AS base_errors"),
        )
        .filter(all_not_null("requests"))
        .selectExpr(
            "event_date",
            "requests",
            "errors",
            "errors / requests AS error_rate",
            "base_errors / base_requests AS baseline_rate",
            f"coalesce(errors >= {min_errors} AND {spike_condition}, false) AS is_spike",
        )
    )


def hourly_peaks(log: DataFrame) -> DataFrame:
    """Compute peak concurrent plays per hour and the time each peak is first reached.

    Plays are split at hour boundaries, so the sweep line runs independently per hour over at most one row per
    millisecond.
    """
    start_ms = col("ts").cast("bigint")
    plays = unique_events(
        log.filter(is_play() & all_not_null("ts") & (col("length") > 0)),
        start_ms.alias("begins"),
        (start_ms + ceil(col("length") * SECOND_MS).cast("bigint")).alias("ends"),
    )
    hour_starts = sequence(
        period_start_ms("begins", HOUR_MS), col("ends") - 1, lit(HOUR_MS)
    )
    endpoints_sql = "stack(2, greatest(begins, hour), 1, begins >= hour, ends, -1, false) AS (ts, change, is_new)"
    concurrency_deltas = (
        plays.withColumn("hour", explode(hour_starts))
        .selectExpr("hour", endpoints_sql)
        .filter(col("ts") < col("hour") + HOUR_MS)
        .groupBy("hour", "ts")
        .agg(F.sum("change").alias("change"), count_if("is_new").alias("started"))
    )
    hour_window = Window.partitionBy("hour")
    return (
        concurrency_deltas.withColumn(
            "running", F.sum("change").over(hour_window.orderBy("ts"))
        )
        .withColumn("peak_plays", F.max("running").over(hour_window))
        .groupBy("hour", "peak_plays")
        .agg(
            expr("min(ts) FILTER (WHERE running = peak_plays) AS peak"),
            F.sum("started").alias("started_plays"),
        )
        .select(
            ms_to_timestamp("hour").alias("hour_start"),
            "peak_plays",
            ms_to_timestamp("peak").alias("peak_at"),
            "started_plays",
        )
    )
