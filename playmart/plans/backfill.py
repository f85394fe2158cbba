"""Backfill historical logs one folder at a time, so that no run stages more than a month of data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.load import load_rows
from playmart.plans.staging import stage_records
from playmart.plans.star import song_index, count_star_rows
from playmart.schemas import EVENT_SCHEMA, SONG_SCHEMA
from playmart.sources import archive, raw_files
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.validation import ACCEPTED, REJECTED
from playmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FolderLoadResult:
    folder: str
    events_staged: int
    events_rejected: int
    rows_added: dict[str, int]


def list_log_folders(spark: SparkSession, location: str) -> DataFrame:
    """List the folders under `location` that directly contain files, such as 2020/11/."""
    return (
        raw_files.list_files(spark, location)
        .select(raw_files.folder_of("file_key").alias("folder"))
        .distinct()
    )


def backfill(
    warehouse: Warehouse,
    log_location: str,
    song_location: str,
    event_paths: Sequence[str] | None = None,
    song_paths: Sequence[str] | None = None,
    *,
    folders: Sequence[str] | None = None,
) -> list[FolderLoadResult]:
    """Load each of `folders` (by default all, in key order), quarantining invalid records.

    The resulting star schema matches that of a single full load. The song catalogue is parsed and indexed once and
    reused for every folder.
    """
    spark = warehouse.spark
    if folders is None:
        folders = sorted(
            row.folder for row in list_log_folders(spark, log_location).collect()
        )
    results = []
    with scratch_scope(spark):
        songs = stage_records(
            warehouse,
            archive.read_song_files(spark, song_location),
            SONG_SCHEMA,
            song_paths,
        )
        index = materialize(song_index(songs.accepted()))
        counts_before = count_star_rows(warehouse)
        for folder in folders:
            with scratch_scope(spark):
                lines = raw_files.read_raw_lines(spark, log_location, folder)
                events = stage_records(warehouse, lines, EVENT_SCHEMA, event_paths)
                load_rows(
                    warehouse, events.accepted(), songs.accepted(), song_index=index
                )
                counts_after = count_star_rows(warehouse)
                rows_added = {
                    table: counts_after[table] - counts_before[table]
                    for table in counts_after
                }
                results.append(
                    FolderLoadResult(
                        folder,
                        events.count(ACCEPTED),
                        events.count(REJECTED),
                        rows_added,
                    )
                )
            counts_before = counts_after
    return results
