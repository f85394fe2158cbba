"""Session reports: summaries, page transitions, guest attribution and concurrent sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from playmart.events import (
    SESSION_KEY,
    is_play,
    all_not_null,
    total_seconds,
    unique_events,
)
from playmart.functions.columns import floor_div
from playmart.functions.timestamps import HOUR_MS, MINUTE_MS, ms_to_timestamp
from playmart.operators.nearest import nearest_join
from playmart.operators.ordering import with_next, with_running_totals
from playmart.sources.scratch import materialize

EVENT_ORDER = ["ts", "item_in_session", "page"]


def summarize_sessions(log: DataFrame) -> DataFrame:
    """Summarize each session's time range, plays, and entry and exit pages. Guest events get a separate row."""
    events = unique_events(
        log.filter(all_not_null("session_id", "ts")),
        *SESSION_KEY,
        *EVENT_ORDER,
        "artist",
        "length",
    )
    session_artist_stats = events.groupBy(
        "session_id", "user_id", when(is_play(), col("artist")).alias("played")
    ).agg(
        count("*").alias("events"),
        count_if(is_play()).alias("plays"),
        F.sum(when(is_play(), col("length"))).alias("seconds"),
        F.min(struct(*EVENT_ORDER)).alias("first"),
        F.max(struct(*EVENT_ORDER)).alias("last"),
    )
    first_event = F.min("first")
    last_event = F.max("last")
    return session_artist_stats.groupBy("session_id", "user_id").agg(
        ms_to_timestamp(first_event["ts"]).alias("started_at"),
        ms_to_timestamp(last_event["ts"]).alias("ended_at"),
        F.sum("events").alias("events"),
        F.sum("plays").alias("plays"),
        count("played").alias("artists"),
        total_seconds("seconds").alias("play_seconds"),
        first_event["page"].alias("entry_page"),
        last_event["page"].alias("exit_page"),
    )


def page_flow(log: DataFrame) -> DataFrame:
    """Compute the count, share and mean time gap of each page transition, including session exits."""
    valid_records = log.filter(all_not_null(*SESSION_KEY, "ts", "page"))
    hour_bucket = floor_div("ts", HOUR_MS)
    events = unique_events(valid_records, *SESSION_KEY, *EVENT_ORDER)
    # Events tied on every sort column are zero-gap self-transitions, so collapse them into one row with a count.
    event_counts = events.groupBy(*SESSION_KEY, *EVENT_ORDER).count()
    events_with_next = with_next(
        event_counts,
        SESSION_KEY,
        EVENT_ORDER,
        hour_bucket,
        profile=valid_records,
        next_page="page",
        next_ts="ts",
    )
    transitions = events_with_next.selectExpr(
        "page AS from_page",
        "stack(2, next_page, 1L, CAST(next_ts - ts AS double), page, count - 1, 0D) AS (to_page, moves, gap)",
    )
    return (
        transitions.filter("moves > 0")
        .groupBy("from_page", "to_page")
        .agg(F.sum("moves").alias("transitions"), F.sum("gap").alias("gaps"))
        .withColumn(
            "share",
            col("transitions")
            / F.sum("transitions").over(Window.partitionBy("from_page")),
        )
        .selectExpr(
            "from_page",
            "to_page",
            "transitions",
            "share",
            "gaps / transitions AS mean_gap_ms",
        )
    )


def attribute_guests(log: DataFrame, tolerance_ms: int = 30 * MINUTE_MS) -> DataFrame:
    """Attribute each guest event timestamp to the session's nearest signed-in user within `tolerance_ms`."""
    valid_records = log.filter(all_not_null("session_id", "ts"))
    key_cols = ["session_id", col("ts").cast("bigint")]
    guest_counts = (
        unique_events(valid_records.filter(~all_not_null("user_id")), *key_cols)
        .groupBy("session_id", "ts")
        .count()
    )
    signed_in = valid_records.filter(all_not_null("user_id")).select(
        *key_cols, "user_id"
    )
    return nearest_join(
        guest_counts,
        signed_in,
        ["session_id"],
        "ts",
        tolerance_ms,
        "user_id",
        prefer_later=True,
    ).select(
        "session_id",
        ms_to_timestamp("ts").alias("event_time"),
        col("count").alias("guest_events"),
        "user_id",
        col("offset").alias("offset_ms"),
    )


def overlapping_accounts(log: DataFrame) -> DataFrame:
    """Find accounts with concurrent sessions and count the sessions that overlap across locations.

    A sweep line avoids a self-join. A session's overlap count is the number of sessions started by its end time
    minus the number ended before its start time. Both are running totals over time, computed in three scopes:
    all of the user's sessions, those with a known location, and those with the same location.
    """
    interval_cols = ["user_id", "place", "begins", "ends"]
    intervals = materialize(
        log.filter(all_not_null(*SESSION_KEY, "ts"))
        .groupBy(*SESSION_KEY)
        .agg(
            expr("min(nullif(location, '')) AS place"),
            expr("CAST(min(ts) AS bigint) AS begins"),
            expr("CAST(max(ts) AS bigint) AS ends"),
        )
        .groupBy(*interval_cols)
        .agg(count("*").alias("sessions"))
    )
    scopes_sql = (
        "if(place IS NULL, array('all'), array('all', 'placed', concat('in ', place)))"
    )
    endpoints = intervals.selectExpr("*", f"explode({scopes_sql}) AS scope").selectExpr(
        "*", "stack(2, begins, false, ends, true) AS (ts, is_end)"
    )
    running_totals = with_running_totals(
        endpoints,
        ["user_id", "scope"],
        ["ts", "is_end"],
        floor_div("ts", HOUR_MS),
        profile=endpoints,
        begun=expr("if(is_end, 0, sessions)"),
        ended=expr("if(is_end, sessions, 0)"),
    )
    return (
        running_totals.withColumn("met", expr("if(is_end, begun, -ended)"))
        .groupBy(*interval_cols, "sessions")
        .agg(
            expr("sum(met) FILTER (WHERE scope = 'all') - 1 AS others"),
            expr(
                "sum(if(scope = 'placed', met, -met)) FILTER (WHERE scope <> 'all') AS others_elsewhere"
            ),
            expr("max(begun - ended) FILTER (WHERE scope = 'all') AS running"),
        )
        .groupBy("user_id")
        .agg(
            expr("sum(sessions) AS sessions"),
            expr("sum(if(others > 0, sessions, 0)) AS overlapping_sessions"),
            expr("sum(if(others_elsewhere > 0, sessions, 0)) AS cross_place_sessions"),
            expr("max(running) AS peak_sessions"),
        )
        .filter("overlapping_sessions > 0")
    )
