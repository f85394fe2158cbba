"""Denormalize the star schema into one wide table, using its physical layout to reduce shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, count

from playmart.events import all_not_null
from playmart.operators.codes import Codebook
from playmart.operators.joins import hottest_key_share, lookup_join
from playmart.operators.ordering import top_per_group
from playmart.operators.sizing import fits_broadcast
from playmart.plans import star
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import NULL_MONTH_PARTITION, Warehouse


def _deduplicate_by_key(dimension: DataFrame, key: str, **attributes: str) -> DataFrame:
    """Keep the first row per non-null key, ordered by `attributes` (alias="column") ascending, nulls last."""
    df = dimension.filter(all_not_null(key)).selectExpr(
        key, *(f"{column} AS {alias}" for alias, column in attributes.items())
    )
    return top_per_group(
        df, [key], [asc_nulls_last(name) for name in attributes], 1, "_rank"
    ).drop("_rank")


def facts_with_calendar(warehouse: Warehouse) -> DataFrame:
    """Left join the facts to the time dimension.

    In a bucketed warehouse both tables share the same bucketing, so the join needs no shuffle. Each task then
    reads a whole bucket, so the bucketed join is used only if no timestamp has more facts than an average bucket.
    Facts with a null start time cannot match and bypass the join.
    """
    songplays = warehouse.table(star.SONGPLAYS)
    times = warehouse.table(star.TIMES).read()
    timestamped_facts = songplays.read(songplays.partitions() - {NULL_MONTH_PARTITION})
    if (
        warehouse.buckets
        and hottest_key_share(timestamped_facts, ["start_time"])
        <= 1 / warehouse.buckets
    ):
        joined = timestamped_facts.join(times.hint("merge"), "start_time", "left")
    else:
        joined = lookup_join(
            timestamped_facts, times, ["start_time"], spread_by=["songplay_id"]
        )
    return joined.unionByName(
        songplays.read([NULL_MONTH_PARTITION]), allowMissingColumns=True
    )


def _with_dimensions(
    facts: DataFrame, stored_facts: DataFrame, lookups: dict[str, DataFrame]
) -> DataFrame:
    """Join facts to the user, song and artist lookups, each of which has one row per key.

    If neither songs nor artists can be broadcast, both are first joined to the much smaller set of distinct id pairs
    in `stored_facts`, so the facts are shuffled once instead of twice. Long text columns are dictionary-encoded
    whenever the facts have to be shuffled.
    """
    lookups_by_keys = {(key,): lookup for key, lookup in lookups.items()}
    pair_keys = ("song_id", "artist_id")
    if not any(fits_broadcast(lookups[key]) for key in pair_keys):
        pair_lookup = distinct_pairs = materialize(
            stored_facts.select(*pair_keys).distinct()
        )
        for key in pair_keys:
            pair_lookup = lookup_join(
                pair_lookup,
                lookups_by_keys.pop((key,)),
                [key],
                spread_by=pair_keys,
                profile=distinct_pairs,
            )
        lookups_by_keys[pair_keys] = materialize(pair_lookup)
    codebook = (
        Codebook()
        if all(map(fits_broadcast, lookups_by_keys.values()))
        else Codebook.of(stored_facts, star.FACT_TEXT_COLUMNS)
    )
    facts = codebook.encode(facts)
    for keys, lookup in lookups_by_keys.items():
        facts = lookup_join(
            facts, lookup, keys, spread_by=["songplay_id"], profile=stored_facts
        )
    return codebook.decode(facts)


def wide_facts(warehouse: Warehouse) -> DataFrame:
    """Return exactly one row per fact, with its user, song, artist and calendar attributes.

    Dimension keys are not unique, so each dimension is first deduplicated by key. The dimensions grow with the
    data and are broadcast only while they are small.
    """
    tables = star.read_star(warehouse)
    lookups = {
        "user_id": _deduplicate_by_key(
            tables["users"],
            "user_id",
            first_name="first_name",
            last_name="last_name",
            gender="gender",
        ),
        "song_id": _deduplicate_by_key(
            tables["songs"],
            "song_id",
            title="title",
            release_year="year",
            duration="duration",
        ),
        "artist_id": _deduplicate_by_key(
            tables["artists"],
            "artist_id",
            artist_name="name",
            artist_location="location",
        ),
    }
    denormalized = _with_dimensions(
        facts_with_calendar(warehouse), tables["songplays"], lookups
    )
    attributes = [name for lookup in lookups.values() for name in lookup.columns[1:]]
    return denormalized.select(
        *star.FACT_COLUMNS, *attributes, "hour", "week", "weekday"
    )


def facts_with_fan_out(warehouse: Warehouse) -> DataFrame:
    """Return each fact with its week, weekday and the number of matching user, song and artist rows."""
    tables = star.read_star(warehouse)
    facts = facts_with_calendar(warehouse).select(
        *star.SONGPLAYS.names, "week", "weekday"
    )
    count_columns = {
        "users": "user_rows",
        "songs": "song_rows",
        "artists": "artist_rows",
    }
    counts = {}
    for table, count_column in count_columns.items():
        key = star.DIMENSION_KEYS[table]
        counts[key] = (
            tables[table]
            .filter(all_not_null(key))
            .groupBy(key)
            .agg(count("*").alias(count_column))
        )
    return _with_dimensions(facts, tables["songplays"], counts).fillna(
        0, list(count_columns.values())
    )
