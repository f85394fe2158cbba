"""The star schema: its five tables, their declared keys, and the transformations from staging.

Keys are declared but not enforced. Tables are deduplicated on the full row, so a user seen at both the free and
paid levels has two rows, as does an artist whose name has two spellings.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from playmart.events import all_not_null
from playmart.functions.timestamps import calendar_parts, ms_to_timestamp
from playmart.operators.joins import lookup_join, two_tier_join
from playmart.operators.sets import project_distinct, union_all
from playmart.sources.warehouse import (
    TableSpec,
    Warehouse,
    partition_by_month,
    partition_by_user,
)

SONGPLAYS = TableSpec(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    partition_by_month("start_time"),
    bucket_key="start_time",
    compression="zstd",
)
USERS = TableSpec(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    partition_by_user(),
)
SONGS = TableSpec(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "smallint",
        "duration": "decimal(10,6)",
    },
)
ARTISTS = TableSpec(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "decimal(8,6)",
        "longitude": "decimal(9,6)",
    },
)
TIMES = TableSpec(
    "times",
    {
        "start_time": "timestamp_ntz",
        "hour": "smallint",
        "day": "smallint",
        "week": "smallint",
        "month": "smallint",
        "year": "smallint",
        "weekday": "smallint",
    },
    partition_by_month("start_time"),
    bucket_key="start_time",
    compression="zstd",
)

DIMENSIONS = (USERS, SONGS, ARTISTS, TIMES)
STAR_TABLES = (*DIMENSIONS, SONGPLAYS)

# Each dimension's primary key. The fact table's foreign key has the same name.
DIMENSION_KEYS = {
    "users": "user_id",
    "songs": "song_id",
    "artists": "artist_id",
    "times": "start_time",
}

# The deduplication key for facts: every column except the surrogate key.
FACT_COLUMNS = SONGPLAYS.names[1:]
# The trailing fact columns, which hold long, low-cardinality strings.
FACT_TEXT_COLUMNS = ["location", "user_agent"]

# A play's length matches a song's duration if they are equal when rounded to this many decimal places.
MATCH_DECIMALS = 3
MATCH_KEY = ["song", "match_length"]

# The event columns that a fact is derived from.
FACT_INPUT_COLUMNS = [
    "ts",
    "song",
    "length",
    "user_id",
    "level",
    "session_id",
    "location",
    "user_agent",
]
# A column added to the fact table is populated from the event column of the same name with this prefix.
ADDED_COLUMN_PREFIX = "fact_"

# Warehouse properties: the JSON paths of added fact columns, and the high-water mark below which ids are never reused.
ADDED_PATHS_NOTE = "fact_paths"
SPENT_IDS_NOTE = "spent_fact_ids"


def create_star(warehouse: Warehouse) -> None:
    """Create any missing star tables, the fact table last."""
    for spec in STAR_TABLES:
        warehouse.table(spec)


def reset_star(warehouse: Warehouse) -> None:
    """Drop the star tables and their data, fact table first, and recreate them empty. Other tables are unaffected."""
    for spec in reversed(STAR_TABLES):
        warehouse.drop(spec)
    warehouse.remember(ADDED_PATHS_NOTE, {})
    warehouse.remember(SPENT_IDS_NOTE, 0)
    create_star(warehouse)


def read_star(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {spec.name: warehouse.table(spec).read() for spec in STAR_TABLES}


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one (table_name, row_count) row for each DataFrame in `tables`."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def count_star_rows(warehouse: Warehouse) -> dict[str, int]:
    """Return the row count of each star table."""
    return dict(count_table_rows(read_star(warehouse)).collect())


def match_length(seconds: Column | str) -> Column:
    """Round a length half away from zero for use as a join key. Matching uses equality, not a tolerance."""
    return F.round(seconds, MATCH_DECIMALS).alias("match_length")


def build_match_index(catalog: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `MATCH_KEY` and `columns` from the catalogue records that have a title and duration."""
    matchable = catalog.filter(all_not_null("title", "duration"))
    return matchable.select(
        col("title").alias("song"), match_length("duration"), *columns
    )


def join_on_match_key(
    events: DataFrame, index: DataFrame, how: str = "left"
) -> DataFrame:
    """Join events to `index` on `MATCH_KEY`, mitigating skew from popular songs and events without a song."""
    return lookup_join(
        events.select("*", match_length("length")),
        index,
        MATCH_KEY,
        how,
        spread_by=["ts"],
    )


def match_delivery(events: DataFrame, index: DataFrame) -> DataFrame:
    """Left join like `join_on_match_key`, using scratch storage to avoid shuffling the plays of popular songs."""
    return two_tier_join(
        events.select("*", match_length("length")), index, MATCH_KEY, spread_by=["ts"]
    )


def song_index(catalog: DataFrame) -> DataFrame:
    """Return the distinct (song_id, artist_id) pairs per `MATCH_KEY`. The artist name is not used for matching."""
    return build_match_index(catalog, "song_id", "artist_id").distinct()


def with_song_ids(
    events: DataFrame, catalog: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each event to every (song_id, artist_id) that matches its title and length."""
    return join_on_match_key(events, song_index(catalog), how).drop("match_length")


def select_fact_columns(matched: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the fact columns and `extra_columns` from events already joined to their song and artist ids."""
    return matched.withColumn("start_time", ms_to_timestamp("ts")).select(
        *FACT_COLUMNS, *extra_columns
    )


def as_unmatched(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        dict.fromkeys(("song_id", "artist_id"), lit(None).cast("string"))
    )


def songplay_rows(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build facts from events of every page type, matched or not. Like the other row builders, it keeps duplicates."""
    return select_fact_columns(with_song_ids(events, catalog))


def user_rows(events: DataFrame) -> DataFrame:
    return events.filter(all_not_null("user_id")).select(*USERS.names)


def song_rows(catalog: DataFrame) -> DataFrame:
    return catalog.select(*SONGS.names)


def artist_rows(catalog: DataFrame) -> DataFrame:
    return catalog.selectExpr(
        "artist_id", *(f"artist_{name} AS {name}" for name in ARTISTS.names[1:])
    )


def time_rows(facts: DataFrame) -> DataFrame:
    return facts.select("start_time").withColumns(calendar_parts("start_time"))


def start_times(events: DataFrame) -> DataFrame:
    """Derive fact start times directly from the events, without joining the catalogue."""
    return events.select(ms_to_timestamp("ts").alias("start_time"))


def derive_facts(events: DataFrame, catalog: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` of the facts that a load would store, for reports that run without a warehouse."""
    return project_distinct(songplay_rows(events, catalog), FACT_COLUMNS, *columns)


def dimension_rows(events: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """Return a load's candidate rows for each dimension, before deduplication."""
    return {
        "users": user_rows(events),
        "songs": song_rows(catalog),
        "artists": artist_rows(catalog),
        "times": time_rows(start_times(events)),
    }
