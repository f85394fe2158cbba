"""Add string columns to a populated fact table and backfill them from the raw logs."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from playmart.operators.sizing import bounded_tasks
from playmart.plans import star
from playmart.plans.staging import validate_for_warehouse
from playmart.schemas import EVENT_SCHEMA, Field
from playmart.sources import jsonpaths, raw_files
from playmart.sources.scratch import scratch_scope
from playmart.sources.validation import ValidationResult
from playmart.sources.warehouse import Table, Warehouse


def _get_new_column_paths(
    warehouse: Warehouse, column_paths: Mapping[str, str]
) -> dict[str, str]:
    """Return the `column_paths` entries not yet in the warehouse. Raise ValueError for invalid names or JSON paths."""
    existing_paths = warehouse.recall(star.ADDED_PATHS_NOTE, {})
    reserved = [*star.SONGPLAYS.names, *star.SONGPLAYS.partitioning]
    for name, path in column_paths.items():
        if (
            not re.fullmatch("[a-z][a-z0-9_]*", name)
            or name in reserved
            or existing_paths.get(name, path) != path
        ):
            raise ValueError(f"{name!r} is no free column name")
        if not jsonpaths.is_valid_json_path(path):
            raise ValueError(f"Ill-formed JSON path for {name}: {path}")
    return {
        name: path for name, path in column_paths.items() if name not in existing_paths
    }


def _add_string_columns(warehouse: Warehouse, column_paths: Mapping[str, str]) -> Table:
    existing_paths = warehouse.recall(star.ADDED_PATHS_NOTE, {})
    warehouse.remember(
        star.ADDED_PATHS_NOTE,
        existing_paths | _get_new_column_paths(warehouse, column_paths),
    )
    return warehouse.add_columns(star.SONGPLAYS, dict.fromkeys(column_paths, "string"))


def _backfill_columns(
    existing_facts: DataFrame, matched_events: DataFrame, added_columns: Sequence[str]
) -> DataFrame:
    """Return the existing facts with each added column set to the minimum across the fact and its source events.

    A union and a single aggregation replace a join, so duplicates are combined before the shuffle. An unmatched
    fact that no event produces any more, because its song arrived late, is still backfilled from its events.
    """
    value_columns = [
        col(star.ADDED_COLUMN_PREFIX + name).alias(name) for name in added_columns
    ]
    direct = star.select_fact_columns(
        matched_events, *value_columns, lit(True).alias("is_direct")
    )
    fallback = star.select_fact_columns(
        star.as_unmatched(matched_events), *value_columns, lit(False).alias("is_direct")
    )

    def min_value(name: str) -> Column:
        direct_min = F.min(when(~col("is_direct").eqNullSafe(False), col(name)))
        return when(F.max("is_direct"), direct_min).otherwise(F.min(name)).alias(name)

    return (
        existing_facts.unionByName(direct.union(fallback), allowMissingColumns=True)
        .groupBy(*star.FACT_COLUMNS)
        .agg(F.max("songplay_id").alias("songplay_id"), *map(min_value, added_columns))
        .filter("songplay_id IS NOT NULL")
    )


def validate_logs(
    warehouse: Warehouse,
    column_paths: Mapping[str, str],
    log_location: str,
    event_paths: Sequence[str] | None = None,
) -> ValidationResult:
    """Run load validation on the logs and extract the values at `column_paths` in one pass. No table is modified."""
    new_paths = _get_new_column_paths(warehouse, column_paths)
    schema = replace(
        EVENT_SCHEMA,
        fields=(
            *EVENT_SCHEMA.fields,
            *(Field(star.ADDED_COLUMN_PREFIX + name) for name in new_paths),
        ),
    )
    all_paths = [
        *(EVENT_SCHEMA.default_paths if event_paths is None else event_paths),
        *new_paths.values(),
    ]
    return validate_for_warehouse(
        warehouse,
        raw_files.read_raw_lines(warehouse.spark, log_location),
        schema,
        all_paths,
    )


def add_fact_columns(
    warehouse: Warehouse,
    column_paths: Mapping[str, str],
    log_location: str,
    event_paths: Sequence[str] | None = None,
    *,
    checked: ValidationResult | None = None,
) -> None:
    """Add a string fact column per `column_paths` entry, backfilled from that JSON path in the accepted log records.

    Fact ids are preserved, and no rows are added or dropped. The columns are available immediately as nulls, and later
    loads populate them for new facts. The month partitions covered by the logs are then staged and swapped in, so a
    failed migration can be rerun, and a long history can be migrated one folder at a time.

    A job that also loads these logs can avoid parsing them twice by passing the result of `validate_logs` for the same
    arguments as `checked`.
    """
    songplays = _add_string_columns(warehouse, column_paths)
    with scratch_scope(warehouse.spark):
        events = (
            checked or validate_logs(warehouse, column_paths, log_location, event_paths)
        ).accepted()
        songs = warehouse.table(star.SONGS).read()
        existing_facts = songplays.read_around(star.start_times(events))
        with bounded_tasks(events, songs, existing_facts):
            songplays.replace(
                _backfill_columns(
                    existing_facts,
                    star.with_song_ids(events, songs),
                    songplays.spec.added,
                )
            )
