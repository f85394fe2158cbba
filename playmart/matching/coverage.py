"""Where the load's exact match of title and length fails, or finds several songs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    size,
    sort_array,
)

from playmart.events import is_play, all_not_null, unique_events
from playmart.functions.timestamps import ms_to_date, ms_to_timestamp
from playmart.operators.joins import splittable_join
from playmart.operators.sets import FINGERPRINT_COLUMNS, fingerprint
from playmart.operators.sizing import bounded_tasks
from playmart.plans.star import (
    MATCH_KEY,
    join_on_match_key,
    build_match_index,
    match_length,
)
from playmart.schemas import EVENT_SCHEMA
from playmart.sources.scratch import materialize


def _known_titles(catalog: DataFrame) -> DataFrame:
    return (
        catalog.filter(all_not_null("title"))
        .selectExpr("title AS song", "true AS title_known")
        .distinct()
    )


def daily_match_rates(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per date, the plays that match one song, several, a title alone or nothing, or only another artist's song."""
    played = [
        ms_to_date("ts").alias("event_date"),
        "song",
        match_length("length"),
        "artist",
    ]
    demand = (
        unique_events(log.filter(is_play()), *played)
        .groupBy("event_date", *MATCH_KEY, "artist")
        .count()
    )
    songs = (
        build_match_index(catalog, "song_id", "artist_id")
        .distinct()
        .groupBy(*MATCH_KEY)
        .agg(count("*").alias("songs"))
    )
    credits = build_match_index(
        catalog, col("artist_name").alias("artist"), lit(True).alias("credited")
    ).distinct()
    for lookup, key in (
        (songs, MATCH_KEY),
        (_known_titles(catalog), ["song"]),
        (credits, [*MATCH_KEY, "artist"]),
    ):
        demand = splittable_join(demand, lookup, key, "left")

    kinds = {
        "plays": "true",
        "matched_once": "songs = 1",
        "matched_many": "songs > 1",
        "title_only": "songs IS NULL AND title_known",
        "unknown_title": "title_known IS NULL",
        "other_artist": "songs > 0 AND artist IS NOT NULL AND credited IS NULL",
    }
    return (
        demand.groupBy("event_date")
        .agg(
            *(
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in kinds.items()
            )
        )
        .withColumn("match_rate", expr("(matched_once + matched_many) / plays"))
    )


def ambiguous_keys(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The titles and lengths that several song ids share, with the number of events that they multiply."""
    records = build_match_index(
        catalog.filter(all_not_null("song_id")), "song_id", "artist_id"
    )
    songs = (
        records.groupBy(*MATCH_KEY)
        .agg(sort_array(collect_set("song_id")).alias("song_ids"))
        .filter(size("song_ids") > 1)
    )
    artists = records.groupBy(*MATCH_KEY).agg(
        count_distinct("artist_id").alias("artists")
    )
    shared = materialize(songs.join(artists, MATCH_KEY))

    affected = join_on_match_key(log, shared.select(*MATCH_KEY), "left_semi")
    events = unique_events(affected, *MATCH_KEY).groupBy(*MATCH_KEY).count()
    return shared.join(events, MATCH_KEY, "left").selectExpr(
        "song AS title",
        "match_length AS rounded_duration",
        "CAST(size(song_ids) AS bigint) AS songs",
        "song_ids",
        "artists",
        "coalesce(count, 0) AS events",
    )


def _unmatched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """(artist, song, user_id, ts) once per play that matches no record. Its other columns go as a fingerprint."""
    wanted = ["artist", "song", "user_id", "ts"]
    plays = log.filter(is_play() & all_not_null("song")).select(
        *wanted, "length", *fingerprint(EVENT_SCHEMA.names)
    )
    # An anti join would be pushed below the fingerprint, and shuffle the whole records after all.
    joined = join_on_match_key(
        plays, build_match_index(catalog, lit(True).alias("matched")).distinct()
    )
    return (
        joined.filter("matched IS NULL")
        .select(*wanted, *FINGERPRINT_COLUMNS)
        .distinct()
        .drop(*FINGERPRINT_COLUMNS)
    )


def unmatched_demand(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The played songs that match no record, with their plays and listeners and whether their title is known."""
    measures = (
        count("*").alias("plays"),
        count_distinct("user_id").alias("listeners"),
        ms_to_timestamp(F.max("ts")).alias("last_played"),
    )
    with bounded_tasks(log, catalog):
        demand = materialize(
            _unmatched_plays(log, catalog).groupBy("artist", "song").agg(*measures)
        )
    return splittable_join(demand, _known_titles(catalog), ["song"], "left").fillna(
        {"title_known": False}
    )
