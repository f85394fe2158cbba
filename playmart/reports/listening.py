"""Listening reports: artist share of listening time, listener profiles and skip rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    lag,
    struct,
    when,
)

from playmart.events import (
    PAID,
    SESSION_KEY,
    is_play,
    all_not_null,
    total_seconds,
    unique_events,
)
from playmart.functions.columns import floor_div
from playmart.functions.timestamps import HOUR_MS, SECOND_MS, ms_to_date, ms_to_month
from playmart.operators.joins import lookup_join, splittable_join
from playmart.operators.ordering import with_next
from playmart.plans.star import MATCH_KEY, build_match_index, match_length
from playmart.sources.scratch import materialize


def artist_shares(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each artist's monthly share of listening time, both pooled and averaged across listeners.

    A play that matches several artists is split equally among them.
    """
    plays = unique_events(
        log.filter(is_play() & all_not_null("ts", "user_id") & (col("length") > 0)),
        ms_to_month("ts").alias("month_start"),
        "user_id",
        "song",
        "length",
    )
    artist_index = build_match_index(
        catalog.filter(all_not_null("artist_id")), "artist_id"
    ).distinct()
    artist_splits = splittable_join(
        artist_index,
        artist_index.groupBy(*MATCH_KEY).agg(count("*").alias("ways")),
        MATCH_KEY,
    )
    listener_key = ["month_start", "user_id"]
    attributed_seconds = materialize(
        lookup_join(
            plays.select("*", match_length("length")),
            materialize(artist_splits),
            MATCH_KEY,
            "inner",
            spread_by=["user_id"],
            profile=log.select("song", match_length("length"), "user_id"),
        )
        .groupBy(*listener_key, "artist_id")
        .agg(F.sum(col("length").cast("double") / col("ways")).alias("seconds"))
    )
    listener_totals = attributed_seconds.groupBy(*listener_key).agg(
        F.sum("seconds").alias("listener_seconds")
    )
    # Safe to broadcast: one row per calendar month.
    monthly_totals = listener_totals.groupBy("month_start").agg(
        F.sum("listener_seconds").alias("month_seconds"),
        count("*").alias("month_listeners"),
    )
    return (
        splittable_join(attributed_seconds, listener_totals, listener_key)
        .groupBy("month_start", "artist_id")
        .agg(
            F.sum("seconds").alias("seconds"),
            count("*").alias("listeners"),
            F.sum(col("seconds") / col("listener_seconds")).alias("fractions"),
        )
        .join(broadcast(monthly_totals), "month_start")
        .selectExpr(
            "month_start",
            "artist_id",
            "seconds",
            "listeners",
            "seconds / month_seconds AS pooled_share",
            "fractions / month_listeners AS listener_share",
        )
    )


def listener_profiles(log: DataFrame) -> DataFrame:
    """Summarize each user's plays, distinct songs, listening time, longest daily streak and top artist."""
    plays = materialize(
        unique_events(
            log.filter(is_play() & all_not_null("user_id", "ts")),
            "user_id",
            ms_to_date("ts").alias("day"),
            (col("level") == PAID).alias("is_paid"),
            "artist",
            "song",
            "length",
        )
    )
    daily_totals = plays.groupBy("user_id", "day").agg(
        count("*").alias("plays"),
        count_if("is_paid").alias("paid_plays"),
        F.sum("length").alias("seconds"),
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    is_streak_start = ~lag("day").over(user_window).eqNullSafe(date_sub("day", 1))
    activity_stats = (
        daily_totals.withColumn("opened", when(is_streak_start, col("day")))
        .withColumn("streak", datediff("day", F.max("opened").over(user_window)) + 1)
        .groupBy("user_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("paid_plays").alias("paid_plays"),
            total_seconds("seconds").alias("play_seconds"),
            count("*").cast("int").alias("active_days"),
            F.max("streak").alias("longest_streak"),
        )
    )
    top_artist = F.min(when(all_not_null("artist"), struct(-col("plays"), "artist")))[
        "artist"
    ]
    content_stats = (
        plays.groupBy("user_id", "artist")
        .agg(count("*").alias("plays"), count_distinct("song").alias("songs"))
        .groupBy("user_id")
        .agg(F.sum("songs").alias("songs"), top_artist.alias("top_artist"))
    )
    return activity_stats.join(content_stats, "user_id").select(
        "user_id",
        "plays",
        "paid_plays",
        "songs",
        "play_seconds",
        "active_days",
        "longest_streak",
        "top_artist",
    )


def skip_rates(log: DataFrame) -> DataFrame:
    """Compute each song's skip rate. A play is a skip if the session's next play starts before its midpoint."""
    play_records = log.filter(is_play() & all_not_null(*SESSION_KEY, "ts"))
    play_starts = play_records.select(*SESSION_KEY, "ts").distinct()
    hour_bucket = floor_div("ts", HOUR_MS)
    next_starts = with_next(
        play_starts,
        SESSION_KEY,
        ["ts"],
        hour_bucket,
        profile=play_records,
        next_ts="ts",
    ).filter(all_not_null("next_ts"))
    valid_records = play_records.filter(all_not_null("song") & (col("length") > 0))
    plays = unique_events(valid_records, *SESSION_KEY, "ts", "artist", "song", "length")
    is_skip = (col("next_ts") - col("ts")) * 2 < col("length") * SECOND_MS
    return (
        splittable_join(plays, next_starts, [*SESSION_KEY, "ts"])
        .groupBy("artist", "song")
        .agg(count("*").alias("judged_plays"), count_if(is_skip).alias("skips"))
        .withColumn("skip_rate", col("skips") / col("judged_plays"))
    )
