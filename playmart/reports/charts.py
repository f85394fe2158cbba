"""Popularity and play activity reports over fact rows from the stored table or `star.derive_facts`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    grouping,
    lit,
    sequence,
    trunc,
    when,
)

from playmart.events import all_not_null
from playmart.functions.timestamps import calendar_parts
from playmart.operators.joins import splittable_join
from playmart.operators.ordering import top_per_group
from playmart.sources.scratch import materialize


def _compute_weekly_ranks(
    target_songs: DataFrame, weekly_stats: DataFrame
) -> DataFrame:
    """Compute exact ranks in `weekly_stats` for a few (week_start, song_id) keys without sorting each week's songs.

    Higher-scoring songs are counted from a score histogram, and tied songs with a join.
    """
    score_cols = ["week_start", "plays", "listeners"]
    rank_window = Window.partitionBy("week_start").orderBy(
        desc("plays"), desc("listeners")
    )
    histogram = weekly_stats.groupBy(*score_cols).count()
    higher_score_counts = histogram.select(
        *score_cols, (F.sum("count").over(rank_window) - col("count")).alias("better")
    )
    # Both broadcast DataFrames are small: their rows per calendar week are bounded by the chart size.
    target_scores = weekly_stats.join(
        broadcast(target_songs), ["week_start", "song_id"]
    ).join(higher_score_counts, score_cols)
    return (
        weekly_stats.withColumnRenamed("song_id", "rival")
        .join(broadcast(target_scores), score_cols)
        .filter("rival <= song_id")
        .groupBy("week_start", "song_id")
        .agg((F.max("better") + count("*")).cast("int").alias("rank"))
    )


def weekly_chart(facts: DataFrame, songs: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each week's `top_n` songs by plays with their previous week's rank, even if it was outside the chart."""
    weekly_stats = materialize(
        facts.filter(all_not_null("start_time", "song_id"))
        .groupBy(
            trunc(col("start_time").cast("date"), "week").alias("week_start"), "song_id"
        )
        .agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
    )
    order_by = [desc("plays"), desc("listeners"), "song_id"]
    chart = materialize(
        top_per_group(weekly_stats, ["week_start"], order_by, top_n, "chart_rank")
    )
    previous_week_keys = chart.selectExpr(
        "date_sub(week_start, 7) AS week_start", "song_id"
    )
    previous_ranks = _compute_weekly_ranks(previous_week_keys, weekly_stats).selectExpr(
        "date_add(week_start, 7) AS week_start", "song_id", "rank AS previous_rank"
    )
    titles = (
        songs.join(chart, "song_id", "left_semi")
        .groupBy("song_id")
        .agg(F.min("title").alias("title"))
    )
    return (
        chart.join(previous_ranks, ["week_start", "song_id"], "left")
        .join(titles, "song_id", "left")
        .select(
            "week_start",
            "chart_rank",
            "song_id",
            "title",
            "plays",
            "listeners",
            "previous_rank",
        )
    )


def local_favourites(facts: DataFrame, artists: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` artists by plays per listener location, with their lift (local share / overall share)."""
    play_counts = materialize(
        facts.filter(all_not_null("artist_id") & (col("location") != ""))
        .groupBy("location", "artist_id")
        .agg(count("*").alias("plays"))
    )
    top_artists = top_per_group(
        play_counts, ["location"], [desc("plays"), "artist_id"], top_n, "artist_rank"
    )
    location_totals = play_counts.groupBy("location").agg(
        F.sum("plays").alias("location_plays")
    )
    artist_totals = (
        play_counts.groupBy("artist_id")
        .agg(F.sum("plays").alias("artist_plays"))
        .join(
            artists.groupBy("artist_id").agg(F.min("name").alias("name")),
            "artist_id",
            "left",
        )
    )
    share = col("plays") / col("location_plays")
    lift = share / (col("artist_plays") / play_counts.agg(F.sum("plays")).scalar())
    return splittable_join(
        top_artists.join(location_totals, "location"), artist_totals, ["artist_id"]
    ).select(
        "location",
        "artist_rank",
        "artist_id",
        "name",
        "plays",
        share.alias("share"),
        lift.alias("lift"),
    )


def activity_subtotals(facts: DataFrame) -> DataFrame:
    """Count facts, distinct users and distinct songs over a cube of weekday, hour and subscription level.

    Facts are pre-aggregated per cube cell and user, and per cube cell and song. Only these aggregates are
    exploded into the eight grouping sets.
    """
    dimensions = ["weekday", "hour", "level"]
    date_parts = calendar_parts("start_time")
    pre_aggregated = (
        facts.select(
            date_parts["weekday"].alias("weekday"),
            date_parts["hour"].alias("hour"),
            "level",
            "user_id",
            "song_id",
        )
        .groupingSets(
            [[*dimensions, "user_id"], [*dimensions, "song_id"]],
            *dimensions,
            "user_id",
            "song_id"
        )
        .agg(when(grouping("song_id") == 0, count("*")).otherwise(0).alias("facts"))
    )
    rollup_flags = [col("rolled_up").bitwiseAND(bit) > 0 for bit in (4, 2, 1)]
    return (
        pre_aggregated.withColumn("rolled_up", explode(sequence(lit(0), lit(7))))
        .withColumns(
            {
                dim: when(~is_rolled_up, col(dim))
                for dim, is_rolled_up in zip(dimensions, rollup_flags)
            }
        )
        .groupBy("rolled_up", *dimensions, "user_id", "song_id")
        .agg(F.sum("facts").alias("facts"))
        .groupBy("rolled_up", *dimensions)
        .agg(
            F.sum("facts").alias("fact_rows"),
            F.sum(when(all_not_null("song_id"), col("facts")).otherwise(0)).alias(
                "matched_rows"
            ),
            count("user_id").alias("users"),
            count("song_id").alias("songs"),
        )
    )


def reach_by_decade(facts: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute, per release decade, the share of songs played and the fewest songs that account for half the plays."""
    catalog_rows = songs.selectExpr(
        "song_id", "if(year > 0, year, NULL) AS year", "0 AS plays"
    )
    play_rows = facts.selectExpr("song_id", "NULL AS year", "1 AS plays")
    # N plays yield at most about sqrt(2N) distinct play counts, so this histogram stays small.
    histogram = (
        catalog_rows.unionByName(play_rows)
        .filter(all_not_null("song_id"))
        .groupBy("song_id")
        .agg(
            expr("CAST(min(year) div 10 * 10 AS int)").alias("decade"),
            F.sum("plays").alias("plays_each"),
        )
        .groupBy("decade", "plays_each")
        .agg(count("*").alias("songs"), F.sum("plays_each").alias("plays"))
    )
    decade_window = Window.partitionBy("decade")
    higher_ranked_plays = F.sum("plays").over(
        decade_window.orderBy(desc("plays_each"))
    ) - col("plays")
    songs_needed_sql = "if(twice_short > 0, least(songs, (twice_short + 2 * plays_each - 1) div (2 * plays_each)), 0)"
    played_songs = F.sum(when(col("plays_each") > 0, col("songs")).otherwise(0))
    return (
        histogram.withColumn(
            "twice_short", F.sum("plays").over(decade_window) - 2 * higher_ranked_plays
        )
        .groupBy("decade")
        .agg(
            F.sum("songs").alias("songs"),
            played_songs.alias("played_songs"),
            F.sum("plays").alias("plays"),
            (played_songs / F.sum("songs")).alias("reach"),
            F.sum(expr(songs_needed_sql)).alias("songs_for_half"),
        )
    )
