"""Load the star schema: stage events and songs, then append the missing rows to each table.

Loads are append-only, and each table is committed independently. They are also idempotent, so a load that
failed partway can be completed by rerunning it.
"""

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playmart.events import SESSION_KEY, all_not_null
from playmart.operators.codes import Codebook
from playmart.operators.joins import hottest_key_share, lookup_join
from playmart.operators.ordering import number_rows
from playmart.operators.sets import missing_rows
from playmart.operators.sizing import (
    bounded_tasks,
    estimated_bytes,
    fits_broadcast,
    shuffle_partitions,
)
from playmart.plans import star
from playmart.plans.staging import stage_events_and_songs, staging_views
from playmart.schemas import EVENT_SCHEMA
from playmart.session import run_concurrently
from playmart.sources import archive, raw_files
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.validation import REJECTED, ValidationResult
from playmart.sources.warehouse import (
    NULL_MONTH_PARTITION,
    Table,
    TableSpec,
    Warehouse,
    partition_by_month_from_ms,
)

logger = logging.getLogger(__name__)

SMALL_DELIVERY_SHARE = 0.25
# For each month whose time dimension is known to be complete, a hash of its file names in songplays and times.
COMPLETE_MONTHS_PROPERTY = "complete_months"

# Facts do not store title and length. This table keeps them so that events can be matched to songs accepted later.
RETAINED_PLAYS = TableSpec(
    "retained_plays",
    {name: EVENT_SCHEMA.types[name] for name in star.FACT_INPUT_COLUMNS},
    partition_by_month_from_ms("ts"),
)


class RejectedRecordsError(Exception):
    """A strict load found invalid records. They are logged in the load error table; no star table has changed."""

    def __init__(self, table: str, records: int):
        super().__init__(
            f"{records} records for {table} were rejected; see the load_errors table"
        )
        self.table = table
        self.records = records


def raise_if_rejected(*results: ValidationResult) -> None:
    """Raise `RejectedRecordsError` for the first validation result that has rejected records."""
    for result in results:
        if rejected_count := result.count(REJECTED):
            raise RejectedRecordsError(result.schema.table, rejected_count)


def next_songplay_id(warehouse: Warehouse) -> int:
    """Return the id after the highest one ever assigned, including the ids of deleted facts.

    The maximum of n unique ids is at least n - 1. Filtering on that bound lets Parquet statistics skip all but
    the newest rows, and the count itself reads no columns.
    """
    facts = warehouse.table(star.SONGPLAYS).read()
    lower_bound = max(facts.count(), warehouse.recall(star.SPENT_IDS_NOTE, 0))
    return lower_bound and (
        facts.filter(col("songplay_id") >= lower_bound)
        .agg(F.max("songplay_id") + 1)
        .first()[0]
        or lower_bound
    )


def append_facts(
    warehouse: Warehouse,
    new_facts: DataFrame,
    first_id: int | None = None,
    *,
    ranged: bool = False,
) -> DataFrame:
    """Assign consecutive ids in time order to distinct new facts, append them, and return them with their ids.

    Pass `first_id` to skip the lookup if the next id is already known. Set `ranged` if the facts are already
    range-partitioned in sort order, as the output of `unstored_facts` is.
    """
    first_id = next_songplay_id(warehouse) if first_id is None else first_id
    facts_with_ids = number_rows(
        new_facts,
        star.FACT_COLUMNS,
        "songplay_id",
        first_id,
        ranged=ranged,
        compact=True,
    )
    warehouse.table(star.SONGPLAYS).append(facts_with_ids, clustered=True)
    return facts_with_ids


def delete_facts(warehouse: Warehouse, keys: DataFrame) -> None:
    """Delete the facts that match any of `keys`. Their ids are never reused."""
    warehouse.remember(star.SPENT_IDS_NOTE, next_songplay_id(warehouse))
    warehouse.table(star.SONGPLAYS).delete(keys)


def read_facts_for_deduplication(songplays: Table, events: DataFrame) -> DataFrame:
    """Read a superset of the existing facts that the events could duplicate.

    Only the events' month partitions are read. If the batch is small relative to them, the facts are also filtered
    to the batch's timestamps, provided a broadcast or bucketed semi join can do so without shuffling the facts.
    """
    timestamps = star.start_times(events)
    existing_facts = songplays.read_around(timestamps)
    if (
        estimated_bytes(events)
        >= estimated_bytes(existing_facts) * SMALL_DELIVERY_SHARE
    ):
        return existing_facts
    timestamps = materialize(timestamps.distinct())
    if fits_broadcast(timestamps):
        return lookup_join(existing_facts, timestamps, ["start_time"], "left_semi")
    if songplays.buckets:
        return existing_facts.join(timestamps, "start_time", "left_semi").unionByName(
            songplays.read([NULL_MONTH_PARTITION])
        )
    return existing_facts


def _has_duplicate_skew(events: DataFrame) -> bool:
    """Return whether one (timestamp, session) key in a large batch has more rows than an average shuffle partition."""
    return not fits_broadcast(events) and hottest_key_share(
        events, ["ts", *SESSION_KEY]
    ) > 1 / shuffle_partitions(events)


def unstored_facts(
    songplays: Table, events: DataFrame, song_index: DataFrame
) -> DataFrame:
    """Return the events' distinct facts that are not yet in the table, including values for its added columns.

    The result is range-partitioned in sort order. One shuffle both deduplicates and partitions the facts, unless
    duplicates of a single event would overload a task and have to be removed first.
    """
    added_columns = [
        name
        for name in songplays.spec.added
        if star.ADDED_COLUMN_PREFIX + name in events.columns
    ]
    codebook = Codebook.of(events, star.FACT_TEXT_COLUMNS)
    matched = star.match_delivery(codebook.encode(events), song_index)
    facts = star.select_fact_columns(
        matched,
        *(col(star.ADDED_COLUMN_PREFIX + name).alias(name) for name in added_columns),
    )
    existing_facts = codebook.encode(read_facts_for_deduplication(songplays, events))
    if _has_duplicate_skew(events):
        return codebook.decode(
            missing_rows(facts, existing_facts, added_columns)
        ).repartitionByRange(*star.FACT_COLUMNS)
    # Dictionary encoding does not preserve sort order, so range-partition by the columns before the encoded ones.
    return codebook.decode(
        missing_rows(
            facts,
            existing_facts,
            added_columns,
            ranged_by=star.FACT_COLUMNS[: -len(star.FACT_TEXT_COLUMNS)],
        )
    )


def append_songplays(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    song_index: DataFrame | None = None,
) -> None:
    """Append the events' facts that are not stored yet. Pass `song_index` to reuse a prebuilt catalogue index."""
    songplays = warehouse.table(star.SONGPLAYS)
    song_index = star.song_index(catalog) if song_index is None else song_index
    with scratch_scope(warehouse.spark), bounded_tasks(events, catalog):
        append_facts(
            warehouse, unstored_facts(songplays, events, song_index), ranged=True
        )


def retain_plays(warehouse: Warehouse, events: DataFrame) -> None:
    """Append new events that have a song title and length to `RETAINED_PLAYS`, if that table exists."""
    if warehouse.has(RETAINED_PLAYS):
        warehouse.table(RETAINED_PLAYS).append_missing(
            events.filter(all_not_null("song", "length"))
        )


def append_users(warehouse: Warehouse, events: DataFrame) -> None:
    warehouse.table(star.USERS).append_missing(star.user_rows(events))


def append_songs(warehouse: Warehouse, catalog: DataFrame) -> None:
    warehouse.table(star.SONGS).append_missing(star.song_rows(catalog))


def append_artists(warehouse: Warehouse, catalog: DataFrame) -> None:
    warehouse.table(star.ARTISTS).append_missing(star.artist_rows(catalog))


def append_times(warehouse: Warehouse) -> None:
    """Append the missing time dimension rows for the whole fact table, which also repairs an interrupted load.

    A previously completed month is reprocessed only if its files have since changed in either table.
    """
    songplays = warehouse.table(star.SONGPLAYS)
    times = warehouse.table(star.TIMES)
    fact_files = songplays.files()

    def compute_month_digests() -> dict:
        time_files = times.files()
        listings = {
            month: repr((month, file_names, time_files.get(month)))
            for month, file_names in fact_files.items()
        }
        return {
            month: hashlib.sha256(listing.encode()).hexdigest()
            for month, listing in listings.items()
        }

    completed_digests = warehouse.recall(COMPLETE_MONTHS_PROPERTY, [])
    if changed_months := [
        month
        for month, digest in compute_month_digests().items()
        if digest not in completed_digests
    ]:
        times.append(
            star.time_rows(
                missing_rows(
                    songplays.read(changed_months).select("start_time"),
                    times.read(changed_months),
                )
            )
        )
        warehouse.remember(
            COMPLETE_MONTHS_PROPERTY, list(compute_month_digests().values())
        )


def load_rows(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    on_commit: Callable[[str], None] | None = None,
    *,
    song_index: DataFrame | None = None,
) -> None:
    """Load typed events and song records into the star schema.

    Events are matched only against `catalog`, not previously loaded songs. `on_commit` is called with each table's
    name after its rows are committed, while the staging views still exist. Loads that use the same catalogue can
    reuse its `song_index`.
    """
    star.create_star(warehouse)
    with staging_views(events, catalog) as (events, catalog), bounded_tasks(
        events, catalog
    ):
        retain_plays(warehouse, events)
        first_phase = {
            "songs": lambda: append_songs(warehouse, catalog),
            "songplays": lambda: append_songplays(
                warehouse, events, catalog, song_index
            ),
        }
        second_phase = {
            "users": lambda: append_users(warehouse, events),
            "artists": lambda: append_artists(warehouse, catalog),
            "times": lambda: append_times(warehouse),
        }
        for phase in (first_phase, second_phase):
            run_concurrently(warehouse.spark, *phase.values())
            for table in phase:
                logger.info("Loaded %s", table)
                if on_commit:
                    on_commit(table)


def load_records(
    warehouse: Warehouse,
    lines: DataFrame | ValidationResult,
    song_files: DataFrame | ValidationResult,
    event_paths: Sequence[str] | None = None,
    song_paths: Sequence[str] | None = None,
    *,
    quarantine: bool = False,
    replayable: bool = False,
) -> None:
    """Validate raw log lines and song files, unless already validated, and load them into the star schema.

    The path lists map JSON values to staging columns. Invalid records are always logged to the load error
    table. They also fail the load with `RejectedRecordsError`, unless `quarantine` is set to skip them.
    From the first `replayable` load onward, the warehouse retains the data needed to match events to songs that
    are later recovered from the error table.
    """
    with scratch_scope(warehouse.spark):
        events, songs = stage_events_and_songs(
            warehouse, lines, song_files, event_paths, song_paths
        )
        if not quarantine:
            raise_if_rejected(events, songs)
        if replayable:
            warehouse.table(RETAINED_PLAYS)
        load_rows(warehouse, events.accepted(), songs.accepted())


def load_files(
    warehouse: Warehouse,
    log_location: str,
    song_location: str,
    event_paths: Sequence[str] | None = None,
    song_paths: Sequence[str] | None = None,
    *,
    quarantine: bool = False,
    replayable: bool = False,
    checked: Mapping[str, ValidationResult] | None = None,
) -> None:
    """Read JSON Lines logs and song files (or their archive) from the given locations and run `load_records`.

    Loads can reuse validation results: `checked` maps locations to the output of `staging.validate_for_warehouse`.
    Those locations are not read again, so omit any whose files or validation rules have changed. Their validation
    errors still count in every load.
    """
    spark, checked = warehouse.spark, checked or {}
    with scratch_scope(spark):
        lines = checked.get(log_location) or raw_files.read_raw_lines(
            spark, log_location
        )
        songs = checked.get(song_location) or archive.read_song_files(
            spark, song_location
        )
        load_records(
            warehouse,
            lines,
            songs,
            event_paths,
            song_paths,
            quarantine=quarantine,
            replayable=replayable,
        )
