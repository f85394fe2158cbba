"""Builders for small test inputs. Rows are dicts, and omitted columns are null unless listed in `_DEFAULTS`."""

import json
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import EVENT_SCHEMA, SONG_SCHEMA

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(8,6)": pa.decimal128(8, 6),
    "decimal(9,6)": pa.decimal128(9, 6),
    "decimal(10,6)": pa.decimal128(10, 6),
    "decimal(13,0)": pa.decimal128(13, 0),
}
FEED_COLUMNS = {
    "log_events": {**EVENT_SCHEMA.types, "delivered_at": "timestamp_ntz"},
    "song_records": {**SONG_SCHEMA.types, "delivered_at": "timestamp_ntz"},
    "log_lines": {
        "file_key": "string",
        "line_no": "bigint",
        "last_modified": "timestamp_ntz",
        "line_text": "string",
    },
    "song_files": {
        "file_key": "string",
        "last_modified": "timestamp_ntz",
        "body": "string",
    },
    "object_listing": {
        "file_key": "string",
        "size_bytes": "bigint",
        "last_modified": "timestamp_ntz",
    },
    "path_mappings": {
        "mapping_name": "string",
        "path_no": "bigint",
        "json_path": "string",
    },
}
_DEFAULTS = {
    "delivered_at": datetime(2020, 12, 1),
    "last_modified": datetime(2020, 12, 1),
}


def make_feed_table(name: str, rows: Iterable[dict]) -> pa.Table:
    rows, columns = [_DEFAULTS | row for row in rows], {}
    for column, data_type in FEED_COLUMNS[name].items():
        values = [row.get(column) for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[column] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def write_feeds(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every feed to `output_dir` as Parquet and return the path. Feeds missing from `tables` are empty."""
    output_dir.mkdir(exist_ok=True)
    for name in FEED_COLUMNS:
        pq.write_table(
            make_feed_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_log_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_feed_table("log_events", rows))


def make_catalog_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_feed_table("song_records", rows))


def make_raw_records_df(spark: SparkSession, texts: Iterable[str]) -> DataFrame:
    """Build a DataFrame of raw records with zero-based line numbers."""
    lines = (
        {"file_key": "a.json", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts)
    )
    return spark.createDataFrame(make_feed_table("log_lines", lines)).withColumnRenamed(
        "line_text", "raw_record"
    )


def write_json(path: Path, *records: dict | str) -> None:
    """Write records to a JSON Lines file. Strings are written verbatim."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            (record if isinstance(record, str) else json.dumps(record)) + "\n"
            for record in records
        )
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
