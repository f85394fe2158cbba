"""Widen staging columns and load the rejected records that now fit into the star schema, without their source files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, inline, struct

from playmart.operators.joins import lookup_join
from playmart.operators.sets import union_all
from playmart.plans import load, star
from playmart.plans.staging import (
    LOAD_ERRORS,
    RECORD_KEY,
    WIDTHS_PROPERTY,
    validate_for_warehouse,
)
from playmart.schemas import EVENT_SCHEMA, SONG_SCHEMA
from playmart.session import run_concurrently
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.validation import ACCEPTED
from playmart.sources.warehouse import TableSpec, Warehouse

LAST_REPLAY = TableSpec(
    "last_replay",
    {
        "table_name": "string",
        "file_key": "string",
        "line_no": "bigint",
        "faults_before": "bigint",
        "faults_after": "bigint",
        "new_facts": "bigint",
    },
)

_SONG_KEY = [*star.MATCH_KEY, "song_id", "artist_id"]


def widen(warehouse: Warehouse, widths: Mapping[str, int]) -> None:
    """Increase the byte limits of the given string columns for the current and all future loads of the warehouse."""
    current = (
        EVENT_SCHEMA.widths | SONG_SCHEMA.widths | warehouse.recall(WIDTHS_PROPERTY, {})
    )
    if invalid_columns := [
        name
        for name, width in widths.items()
        if name not in current or width < current[name]
    ]:
        raise ValueError(
            f"These columns have no width, or would become narrower: {invalid_columns}"
        )
    warehouse.remember(WIDTHS_PROPERTY, {**current, **widths})


def _get_replay_results(
    records: DataFrame,
    derived_facts: DataFrame,
    new_facts: DataFrame,
    join_key: list[str],
) -> DataFrame:
    """Return each record's validation error counts and new fact count. Facts are counted once per `join_key` value."""
    inserted_facts = lookup_join(
        derived_facts.distinct(), new_facts, star.FACT_COLUMNS, "left_semi"
    )
    with_counts = lookup_join(
        records,
        materialize(inserted_facts.groupBy(*join_key).count()),
        join_key,
        spread_by=RECORD_KEY,
    )
    return with_counts.selectExpr(
        *RECORD_KEY,
        "faults_before",
        "nvl(array_size(faults), 0) AS faults_after",
        f"if(verdict = '{ACCEPTED}', nvl(count, 0), 0) AS new_facts",
    )


def replay_rejected(
    warehouse: Warehouse,
    widths: Mapping[str, int],
    event_paths: Sequence[str] | None = None,
    song_paths: Sequence[str] | None = None,
) -> DataFrame:
    """Revalidate the load error table's records with the new `widths`, load those that pass, and report every result.

    Recovered events are matched against all stored songs. Recovered songs are matched against events from `replayable`
    loads, whose unmatched facts are retained. The error table is overwritten last, so a failed replay can be rerun.
    """
    widen(warehouse, widths)
    errors, songplays, report = (
        warehouse.table(spec) for spec in (LOAD_ERRORS, star.SONGPLAYS, LAST_REPLAY)
    )
    with scratch_scope(warehouse.spark):
        # Count distinct errors, because every load that processed a record logged its errors again.
        error_count = count_distinct(struct("column_name", "reason")).alias(
            "faults_before"
        )
        rejected = (
            errors.read()
            .groupBy(*RECORD_KEY, "raw_record")
            .agg(error_count, F.max("load_time").alias("load_time"))
        )
        rejected = materialize(rejected)
        events, songs = (
            validate_for_warehouse(
                warehouse,
                rejected.filter(col("table_name") == schema.table),
                schema,
                paths,
            )
            for schema, paths in (
                (EVENT_SCHEMA, event_paths),
                (SONG_SCHEMA, song_paths),
            )
        )
        if songs.count(ACCEPTED) and not warehouse.has(load.RETAINED_PLAYS):
            raise ValueError(
                "Songs can be recovered only after replayable loads; load the source files again instead"
            )

        load.append_songs(warehouse, songs.accepted())
        load.retain_plays(warehouse, events.accepted())
        catalog = warehouse.table(star.SONGS).read()
        new_songs = materialize(star.song_index(songs.accepted()))
        plays = (
            warehouse.table(load.RETAINED_PLAYS).read()
            if songs.count(ACCEPTED)
            else events.accepted()
        )
        plays = materialize(
            star.join_on_match_key(plays, new_songs, "left_semi").select(
                *star.FACT_INPUT_COLUMNS
            )
        )
        new_facts = union_all(
            load.append_facts(
                warehouse, load.unstored_facts(songplays, df, song_index), ranged=True
            )
            for df, song_index in (
                (events.accepted(), star.song_index(catalog)),
                (plays, new_songs),
            )
        ).select(*star.FACT_COLUMNS)
        run_concurrently(
            warehouse.spark,
            lambda: load.append_users(warehouse, events.accepted()),
            lambda: load.append_artists(warehouse, songs.accepted()),
            lambda: load.append_times(warehouse),
        )

        new_facts = materialize(new_facts)
        event_facts = star.select_fact_columns(
            star.with_song_ids(events.accepted(), catalog), "ts", "song", "length"
        )
        song_facts = star.select_fact_columns(
            star.join_on_match_key(plays, new_songs), *star.MATCH_KEY
        )
        song_records = songs.checked.select(
            "*", col("title").alias("song"), star.match_length("duration")
        )
        report.replace_all(
            _get_replay_results(
                events.checked, event_facts, new_facts, star.FACT_INPUT_COLUMNS
            ).union(_get_replay_results(song_records, song_facts, new_facts, _SONG_KEY))
        )
        error_columns = [*RECORD_KEY, "raw_record", "load_time", inline("faults")]
        errors.replace_all(
            union_all(
                validation.checked.select(*error_columns)
                for validation in (events, songs)
            )
        )
    return report.read()
