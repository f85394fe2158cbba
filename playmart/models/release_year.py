"""Release year estimation from other songs by the same artist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, nullifzero, zeroifnull

from playmart.events import all_not_null
from playmart.functions.text import primary_artist
from playmart.operators.joins import splittable_join
from playmart.sources.scratch import materialize

# Prior for the variance of a group's release years, and its strength as a pseudo-count of songs.
PRIOR_VARIANCE, PRIOR_SONGS = 16, 4


def _year_aggregates() -> list[Column]:
    year = col("known_year").cast("decimal(5,0)")
    return [
        count(year).alias("dated"),
        F.sum(year).alias("years"),
        F.sum(year * year).alias("squares"),
    ]


def _with_leave_one_out_estimate(songs: DataFrame, prefix: str) -> DataFrame:
    """Replace a group's `_year_aggregates` with the leave-one-out mean year and a weight that decreases with variance.

    The song's own year is subtracted in exact decimal arithmetic, so it cannot leak through rounding error.
    """
    own_year = zeroifnull(col("known_year").cast("decimal(5,0)"))
    num_others = nullifzero(col("dated") - all_not_null("known_year").cast("int"))
    mean = (col("years") - own_year).cast("double") / num_others
    sum_squared_deviations = (col("squares") - own_year * own_year).cast(
        "double"
    ) - mean * mean * num_others
    predictive_variance = (
        (sum_squared_deviations + PRIOR_VARIANCE * PRIOR_SONGS)
        / (num_others - 1 + PRIOR_SONGS)
        * (1 + 1 / num_others)
    )
    estimate_columns = {
        f"{prefix}_mean": mean,
        f"{prefix}_weight": F.pow(predictive_variance, -2),
    }
    return songs.withColumns(estimate_columns).drop("dated", "years", "squares")


def estimate_years(catalog: DataFrame) -> DataFrame:
    """Return each song's known release year and a leave-one-out estimate.

    The estimate is a weighted mean over three groups of other songs: all songs, those with the same artist id, and
    those with the same artist name. Low-variance groups get more weight, so a catch-all artist has little effect.
    """
    songs = materialize(
        catalog.filter(all_not_null("song_id"))
        .groupBy("song_id")
        .agg(
            expr("min(year) FILTER (WHERE year > 0) AS known_year"),
            F.min("artist_id").alias("artist_id"),
            F.min(primary_artist("artist_name")).alias("artist_name"),
        )
    )
    global_totals = {
        name: lit(value or 0)
        for name, value in songs.agg(*_year_aggregates()).first().asDict().items()
    }
    estimates = _with_leave_one_out_estimate(
        songs.withColumns(global_totals), "overall"
    )
    weighted_offset = lit(0)
    total_weight = col("overall_weight")
    for group_col in ("artist_id", "artist_name"):
        group_totals = (
            songs.filter(all_not_null(group_col))
            .groupBy(group_col)
            .agg(*_year_aggregates())
        )
        estimates = _with_leave_one_out_estimate(
            splittable_join(estimates, group_totals, [group_col], "left"), group_col
        )
        weighted_offset += expr(
            f"zeroifnull({group_col}_weight * ({group_col}_mean - overall_mean))"
        )
        total_weight += zeroifnull(f"{group_col}_weight")
    return estimates.select(
        "song_id",
        "known_year",
        (col("overall_mean") + weighted_offset / total_weight).alias("estimated_year"),
    )
