"""Fuzzy song matching that tolerates differences in spelling and duration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, least, length, lit, struct

from playmart.events import all_not_null
from playmart.functions.columns import floor_div
from playmart.functions.text import normalize_text
from playmart.operators.edit_distance import edit_distance_join
from playmart.operators.nearest import nearest_join
from playmart.operators.ordering import with_running_totals
from playmart.operators.sets import missing_rows
from playmart.sources.scratch import materialize

MICROS_PER_SECOND = 10**6

_NORMALIZED_NAME_COLUMNS = ["plain_title", "plain_artist"]


def _normalize_match_columns(
    title_col: str, artist_col: str, seconds_col: str
) -> list[Column]:
    micros = (col(seconds_col) * MICROS_PER_SECOND).cast("bigint")
    return [
        normalize_text(title_col).alias("plain_title"),
        normalize_text(artist_col).alias("plain_artist"),
        micros.alias("micros"),
    ]


def _with_candidate_counts(
    plays: DataFrame, songs: DataFrame, tolerance: int
) -> DataFrame:
    """Count the distinct songs within `tolerance` of each played length, using a sweep line over the lengths.

    Each catalog record emits +1 at the start of its tolerance interval and -1 at the end. An interval is truncated
    where the same song's next interval starts, so that overlaps are not double-counted.
    """
    next_duration = lead("micros").over(
        Window.partitionBy(*_NORMALIZED_NAME_COLUMNS, "song_id").orderBy("micros")
    )
    boundaries = songs.withColumn(
        "ends", least(col("micros") + tolerance + 1, next_duration - tolerance)
    ).selectExpr(
        *_NORMALIZED_NAME_COLUMNS,
        f"stack(2, micros - {tolerance}, 1, ends, -1) AS (micros, change)",
    )
    sweep_events = plays.withColumn("change", lit(0)).unionByName(
        boundaries, allowMissingColumns=True
    )
    running_counts = with_running_totals(
        sweep_events,
        _NORMALIZED_NAME_COLUMNS,
        ["micros"],
        floor_div("micros", MICROS_PER_SECOND),
        candidates="change",
    )
    return running_counts.filter("change = 0")


def relaxed_matches(
    log: DataFrame, catalog: DataFrame, max_gap_seconds: int = 3
) -> DataFrame:
    """Match each played (artist, song, length) to the song with the same title and artist and the closest duration.

    Names are compared after normalizing case, whitespace and Unicode form.
    """
    tolerance = max_gap_seconds * MICROS_PER_SECOND
    play_columns = ["artist", "song", "length"]
    plays = (
        log.filter(all_not_null(*play_columns))
        .select(*play_columns)
        .distinct()
        .select("*", *_normalize_match_columns("song", "artist", "length"))
    )
    songs = materialize(
        catalog.filter(all_not_null("song_id", "title", "artist_name", "duration"))
        .select(
            "song_id", *_normalize_match_columns("title", "artist_name", "duration")
        )
        .distinct()
    )
    nearest_matches = materialize(
        nearest_join(
            plays, songs, _NORMALIZED_NAME_COLUMNS, "micros", tolerance, "song_id"
        )
    )
    length_gap = (F.abs("offset").cast("decimal(10,0)") / MICROS_PER_SECOND).cast(
        "decimal(10,6)"
    )
    matches_with_counts = _with_candidate_counts(nearest_matches, songs, tolerance)
    return matches_with_counts.select(
        *play_columns, "song_id", length_gap.alias("length_gap"), "candidates"
    )


def title_suggestions(
    log: DataFrame, catalog: DataFrame, min_length: int = 8
) -> DataFrame:
    """Suggest the closest title within edit distance 2 for unknown song names of at least `min_length` characters."""
    titles = catalog.filter(all_not_null("title")).selectExpr("title AS song")
    unknown_titles = materialize(
        missing_rows(log.filter(length("song") >= min_length).select("song"), titles)
    )
    suggestions = (
        edit_distance_join(unknown_titles, titles.distinct())
        .groupBy(col("probe").alias("song"))
        .agg(
            F.min(struct("distance", "target")).alias("best"),
            count("*").alias("candidates"),
        )
    )
    return unknown_titles.join(suggestions, "song", "left").selectExpr(
        "song",
        "best.target AS title",
        "best.distance",
        "coalesce(candidates, 0) AS candidates",
    )
