"""Validate raw records, stage the typed rows for a load, and log rejected records."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, desc, inline, lit

from playmart.functions.timestamps import utc_literal
from playmart.operators.sets import FINGERPRINT_COLUMNS, fingerprint, union_all
from playmart.plans.star import ADDED_PATHS_NOTE, ADDED_COLUMN_PREFIX
from playmart.schemas import EVENT_SCHEMA, SONG_SCHEMA, Field, StagingSchema
from playmart.session import run_concurrently, session_settings
from playmart.sources import archive, raw_files
from playmart.sources.scratch import scratch_scope
from playmart.sources.validation import (
    VALIDATION_ERRORS_TYPE,
    REJECTED,
    ValidationResult,
    screen,
    get_validation_settings,
)
from playmart.sources.warehouse import TableSpec, Warehouse

LOAD_ERRORS = TableSpec(
    "load_errors",
    {
        "load_time": "timestamp_ntz",
        "table_name": "string",
        "file_key": "string",
        "line_no": "bigint",
        "column_name": "string",
        "reason": "string",
        "raw_value": "string",
        "raw_record": "string",
        "last_modified": "timestamp_ntz",
    },
)
# Columns that uniquely identify a rejected record.
RECORD_KEY = ["table_name", "file_key", "line_no", "last_modified"]

# Per-warehouse overrides of the declared text widths, keyed by column name.
WIDTHS_PROPERTY = "staging_widths"

# Cached song validation results, and the property that records the files and rules they were computed from.
VALIDATED_SONGS = TableSpec(
    "checked_songs",
    {
        "file_key": "string",
        "line_no": "bigint",
        "last_modified": "timestamp_ntz",
        "raw_record": "string",
        **SONG_SCHEMA.types,
        "verdict": "string",
        "faults": VALIDATION_ERRORS_TYPE,
    },
)
VALIDATED_SONGS_PROPERTY = "checked_songs_source"


def validate_for_warehouse(
    warehouse: Warehouse,
    records: DataFrame,
    schema: StagingSchema,
    paths: Sequence[str] | None = None,
) -> ValidationResult:
    """Validate raw records using the warehouse's column widths. For events, also extract any added fact columns."""
    schema = schema.with_widths(warehouse.recall(WIDTHS_PROPERTY, {}))
    added_paths = (
        warehouse.recall(ADDED_PATHS_NOTE, {})
        if schema.table == EVENT_SCHEMA.table
        else {}
    )
    extended_schema = replace(
        schema,
        fields=(
            *schema.fields,
            *(Field(ADDED_COLUMN_PREFIX + name) for name in added_paths),
        ),
    )
    return screen(
        records,
        extended_schema,
        [*(schema.default_paths if paths is None else paths), *added_paths.values()],
    )


def validate_catalog(
    warehouse: Warehouse, location: str, paths: Sequence[str] | None = None
) -> ValidationResult:
    """Run `validate_for_warehouse` on the song files at `location` and cache the result in the warehouse.

    The files are read and parsed again only if their keys, sizes, modification times or validation rules have changed.
    """
    spark = warehouse.spark
    cache_table = warehouse.table(VALIDATED_SONGS)
    with scratch_scope(spark):
        listing = raw_files.list_files(spark, location)
        digest = (
            listing.select(*fingerprint(listing.columns))
            .agg(count("*"), *map(bit_xor, FINGERPRINT_COLUMNS))
            .first()
        )
        cache_key = {
            "location": location,
            "listing": list(digest),
            "paths": list(SONG_SCHEMA.default_paths if paths is None else paths),
            "widths": SONG_SCHEMA.with_widths(
                warehouse.recall(WIDTHS_PROPERTY, {})
            ).widths,
        }
        if warehouse.recall(VALIDATED_SONGS_PROPERTY, None) != [
            cache_key,
            cache_table.files().get(()),
        ]:
            files = archive.read_song_files(spark, location)
            cache_table.replace_all(
                validate_for_warehouse(warehouse, files, SONG_SCHEMA, paths).checked
            )
            warehouse.remember(
                VALIDATED_SONGS_PROPERTY, [cache_key, cache_table.files().get(())]
            )
    return ValidationResult(
        SONG_SCHEMA.with_widths(cache_key["widths"]), cache_table.read()
    )


def log_load_errors(
    warehouse: Warehouse, *results: ValidationResult, only_new: bool = False
) -> None:
    """Append one row per validation error to the load error table. With `only_new`, skip records already logged."""
    errors = warehouse.table(LOAD_ERRORS)
    if failed_results := [result for result in results if result.count(REJECTED)]:
        rejected = union_all(
            result.rejected().withColumn("table_name", lit(result.schema.table))
            for result in failed_results
        )
        if only_new:
            rejected = rejected.join(errors.read(), RECORD_KEY, "left_anti")
        load_time = utc_literal(datetime.now(UTC).replace(tzinfo=None))
        errors.append(
            rejected.select("*", inline("faults"), load_time.alias("load_time"))
        )


def stage_records(
    warehouse: Warehouse,
    records: DataFrame,
    schema: StagingSchema,
    paths: Sequence[str] | None = None,
) -> ValidationResult:
    """Validate raw records and append one row per validation error to the warehouse's load error table."""
    result = validate_for_warehouse(warehouse, records, schema, paths)
    log_load_errors(warehouse, result)
    return result


def validate_events_and_songs(
    warehouse: Warehouse,
    lines: DataFrame | ValidationResult,
    song_files: DataFrame | ValidationResult,
    event_paths: Sequence[str] | None = None,
    song_paths: Sequence[str] | None = None,
) -> list[ValidationResult]:
    """Validate log lines and song files concurrently. Inputs that are already validated are returned unchanged."""
    spark = warehouse.spark
    inputs = ((lines, EVENT_SCHEMA, event_paths), (song_files, SONG_SCHEMA, song_paths))

    def ensure_validated(
        records: DataFrame | ValidationResult,
        schema: StagingSchema,
        paths: Sequence[str] | None,
    ) -> ValidationResult:
        return (
            records
            if isinstance(records, ValidationResult)
            else validate_for_warehouse(warehouse, records, schema, paths)
        )

    # Apply the settings around both validations, so the first to finish does not reset them while the other runs.
    with session_settings(spark, get_validation_settings(spark)):
        return run_concurrently(
            spark, *(partial(ensure_validated, *args) for args in inputs)
        )


def stage_events_and_songs(
    warehouse: Warehouse,
    lines: DataFrame | ValidationResult,
    song_files: DataFrame | ValidationResult,
    event_paths: Sequence[str] | None = None,
    song_paths: Sequence[str] | None = None,
) -> list[ValidationResult]:
    """Run `validate_events_and_songs` and append one row per validation error to the warehouse's load error table."""
    results = validate_events_and_songs(
        warehouse, lines, song_files, event_paths, song_paths
    )
    log_load_errors(warehouse, *results)
    return results


def read_latest_errors(warehouse: Warehouse, by: str = "load_time") -> DataFrame:
    """Read the load error table, newest first by `load_time` or by the files' `last_modified`."""
    errors = warehouse.table(LOAD_ERRORS).read()
    return errors.orderBy(desc(by), "table_name", "file_key", "line_no", "column_name")


def register_staging_view(rows: DataFrame, schema: StagingSchema) -> DataFrame:
    """Cast rows to a staging schema and register them as a temporary view named after its table."""
    added_columns = [
        name for name in rows.columns if name.startswith(ADDED_COLUMN_PREFIX)
    ]
    typed_rows = rows.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.types.items()),
        *added_columns,
    )
    typed_rows.createOrReplaceTempView(schema.table)
    return typed_rows


@contextmanager
def staging_views(
    events: DataFrame, songs: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Register both staging views for the duration of a `with` block and drop them on exit, even on failure."""
    try:
        yield register_staging_view(events, EVENT_SCHEMA), register_staging_view(
            songs, SONG_SCHEMA
        )
    finally:
        events.sparkSession.catalog.dropTempView(EVENT_SCHEMA.table)
        songs.sparkSession.catalog.dropTempView(SONG_SCHEMA.table)
