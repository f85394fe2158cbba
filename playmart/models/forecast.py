"""Seasonal forecast of hourly plays: the forecast weekly volume times each hour's share of the week.

All history is used, with exponentially decaying weights. Window functions process one row per level and hour,
regardless of event volume.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    percentile,
    pmod,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from playmart.events import FREE, PAID, is_play, unique_events
from playmart.functions.columns import floor_div
from playmart.functions.timestamps import HOUR_MS, epoch_ms, ms_to_timestamp
from playmart.sources.scratch import materialize

WEEK_HOURS = 168
# Play volume changes faster than its seasonal pattern, so it has a shorter half-life.
SHAPE_HALF_LIFE_WEEKS = 4
VOLUME_HALF_LIFE_WEEKS = 1.5
# At this many standard errors from the smoothed profile, an hour of the week's observed share gets 50% weight.
SHRINKAGE_STANDARD_ERRORS = 3.5
# An hour is a surge if it exceeds this multiple of the highest comparable hour by this many standard deviations.
SURGE_FACTOR, SURGE_DEVIATIONS = 2, 4


def _hourly_plays(log: DataFrame, origin_ms: int, horizon_hours: int) -> DataFrame:
    """Return (level, hour, plays), where `hour` is the offset from the origin, up to `horizon_hours`.

    Missing hours are zero-filled from the week before the origin onward, and in every earlier week that has a play.
    """
    plays = unique_events(
        log.filter(
            is_play()
            & col("level").isin(FREE, PAID)
            & (col("ts") < origin_ms + horizon_hours * HOUR_MS)
        ),
        "level",
        floor_div(col("ts") - origin_ms, HOUR_MS).alias("hour"),
    )
    counts = materialize(plays.groupBy("level", "hour").agg(count("*").alias("plays")))
    active_weeks = (
        counts.filter("hour < 0")
        .selectExpr("level", f"hour - pmod(hour, {WEEK_HOURS}) AS first")
        .distinct()
    )
    history_spine = active_weeks.selectExpr(
        "level", f"explode(sequence(first, first + {WEEK_HOURS - 1}))", "0"
    )
    recent_spine = log.sparkSession.range(-WEEK_HOURS, horizon_hours).select(
        explode(lit([FREE, PAID])), "id", lit(0)
    )
    return (
        counts.union(history_spine)
        .union(recent_spine)
        .groupBy("level", "hour")
        .agg(F.sum("plays").alias("plays"))
    )


def _total(value: Column | str, *partition_by: str) -> Column:
    return F.sum(value).over(Window.partitionBy("level", *partition_by))


def _max_excluding_current_row(value: Column, window: WindowSpec) -> Column:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    return greatest(F.max(value).over(preceding), F.max(value).over(following))


def _is_surge(plays: Column, baseline: Column) -> Column:
    return plays > SURGE_FACTOR * baseline + SURGE_DEVIATIONS * sqrt(
        greatest(baseline, lit(1))
    )


def _with_weighted_history(hourly_df: DataFrame) -> DataFrame:
    """Add each past hour's outlier-capped plays (`usual`), their weekly total (`volume`) and a recency `weight`.

    Surges are capped at the maximum for the same hour in other weeks, so they are not projected onto every week.
    Weekly recurring peaks are not surges, and neither is growth: each week is normalized by its 75th percentile.
    """
    same_hour_window = Window.partitionBy("level", "weekday", "hour_of_day").orderBy(
        "week"
    )
    past_plays = when(col("week") < 0, col("plays"))
    hourly_df = hourly_df.withColumn(
        "typical",
        percentile(past_plays, 0.75).over(Window.partitionBy("level", "week")) + 1,
    )
    baseline = col("typical") * _max_excluding_current_row(
        (past_plays + 1) / col("typical"), same_hour_window
    )
    capped_plays = when(
        _is_surge(past_plays, baseline), greatest(baseline - 1, lit(0))
    ).otherwise(past_plays)
    return hourly_df.withColumn("usual", capped_plays).withColumns(
        {
            "volume": _total("usual", "week"),
            "weight": F.pow(2, col("week") / SHAPE_HALF_LIFE_WEEKS),
        }
    )


def _with_shares(hourly_df: DataFrame) -> DataFrame:
    """Add each hour's share of weekly plays, both as observed (`own`) and from a smoothed profile (`smooth`).

    The profile is an hour-of-day factor times a weekday factor. A peak specific to one weekday would distort both
    factors, so it only contributes to the observed share.
    """

    def weighted_share(weight_col: str, *partition_by: str) -> Column:
        return try_divide(
            _total(expr(f"{weight_col} * usual"), *partition_by),
            _total(expr(f"{weight_col} * volume"), *partition_by),
        )

    hourly_df = hourly_df.withColumn(
        "slot_plays", _total(expr("weight * usual"), "weekday", "hour_of_day")
    )
    baseline = _max_excluding_current_row(
        col("slot_plays"),
        Window.partitionBy("level", "week", "hour_of_day").orderBy("weekday"),
    )
    hourly_df = hourly_df.withColumn(
        "plain",
        when(_is_surge(col("slot_plays"), baseline), 0).otherwise(col("weight")),
    )
    smoothed_share = try_divide(
        weighted_share("plain", "hour_of_day") * weighted_share("plain", "weekday"),
        weighted_share("plain"),
    )
    return hourly_df.withColumns(
        {
            "own": weighted_share("weight", "weekday", "hour_of_day"),
            "smooth": zeroifnull(smoothed_share),
        }
    )


def _forecast_weekly_volume() -> Column:
    """Return the exponentially weighted mean of weekly volume since the first play.

    Weeks without plays have no rows, so the total weight is computed as a geometric series.
    """
    decay = 0.5 ** (1 / VOLUME_HALF_LIFE_WEEKS)
    num_weeks = -F.min(expr("if(usual > 0, week, NULL)")).over(
        Window.partitionBy("level")
    )
    return (
        _total(F.pow(decay, -1 - col("week")) * col("usual"))
        * (1 - decay)
        / (1 - F.pow(decay, num_weeks))
    )


def _blended_share() -> Column:
    """Shrink `own` toward `smooth`, giving `own` more weight the more consistently it differs across weeks."""
    hour_of_week_keys = ("weekday", "hour_of_day")
    exposure = _total(expr("weight * volume"), *hour_of_week_keys)
    # Average the empirical and Poisson variances, since a small sample of weeks may agree by chance.
    variance = expr(
        "(pow(usual - own * volume, 2) + greatest(own, smooth) * volume) / 2"
    )
    total_variance = _total(col("weight") ** 2 * variance, *hour_of_week_keys)
    observed_weight = (
        try_divide(
            F.pow(
                (col("own") - col("smooth")) * exposure / SHRINKAGE_STANDARD_ERRORS, 2
            ),
            total_variance,
        )
        ** 2
    )
    return (col("smooth") + observed_weight * col("own")) / (1 + observed_weight)


def hourly_forecast(log: DataFrame, cutoff: datetime, days: int = 14) -> DataFrame:
    """Forecast hourly plays per level from `cutoff`, alongside actuals and a naive baseline of last week's plays.

    An hour's share is the level's hour-of-day profile times a weekday factor, unless that hour of the week has
    consistently deviated from it.
    """
    hourly_df = _hourly_plays(log, epoch_ms(cutoff), days * 24).withColumns(
        {
            "week": floor_div("hour", WEEK_HOURS),
            "weekday": pmod(floor_div("hour", 24), lit(7)),
            "hour_of_day": pmod("hour", lit(24)),
            "hour_start": ms_to_timestamp(col("hour") * HOUR_MS + epoch_ms(cutoff)),
        }
    )
    last_week_plays = F.max(expr("if(week = -1, plays, NULL)")).over(
        Window.partitionBy("level", "weekday", "hour_of_day")
    )
    return (
        _with_shares(_with_weighted_history(hourly_df))
        .withColumns(
            {
                "naive_plays": last_week_plays,
                "forecast_plays": zeroifnull(
                    _forecast_weekly_volume() * _blended_share()
                ),
            }
        )
        .filter("hour >= 0")
        .selectExpr(
            "level",
            "hour_start",
            "plays AS actual_plays",
            "naive_plays",
            "forecast_plays",
        )
    )
