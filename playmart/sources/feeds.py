"""Recorded feeds: a directory of Parquet tables containing delivered records and their delivery timestamps.

The named queries take this directory as input. The timestamps allow a job to be replayed one delivery
at a time.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.functions.timestamps import utc_literal
from playmart.schemas import EVENT_SCHEMA, SONG_SCHEMA

# Default cutoff for the first batch of a replay and for model training data.
DEFAULT_CUTOFF = datetime(2021, 1, 1)

# Key prefixes of the two raw datasets.
LOG_DATASET = "log_data"
SONG_DATASET = "song_data"


def delivered_before(df: DataFrame, cutoff: datetime) -> DataFrame:
    return df.filter(col("delivered_at") < utc_literal(cutoff))


def delivered_since(df: DataFrame, cutoff: datetime) -> DataFrame:
    return df.filter(col("delivered_at") >= utc_literal(cutoff))


@dataclass(frozen=True)
class Feeds:
    spark: SparkSession
    folder: str

    @property
    def log(self) -> DataFrame:
        """Typed activity records, one row per delivery of a record."""
        return self._read(
            "log_events", f"{EVENT_SCHEMA.ddl}, delivered_at timestamp_ntz"
        )

    @property
    def catalog(self) -> DataFrame:
        """Typed song records, one row per delivery of a record."""
        return self._read(
            "song_records", f"{SONG_SCHEMA.ddl}, delivered_at timestamp_ntz"
        )

    @property
    def raw_log(self) -> DataFrame:
        """Raw log lines as (file_key, line_no, last_modified, raw_record)."""
        ddl = "file_key string, line_no bigint, last_modified timestamp_ntz, line_text string"
        return self._read("log_lines", ddl).withColumnRenamed("line_text", "raw_record")

    @property
    def raw_catalog(self) -> DataFrame:
        """Raw song files with the same schema as `raw_log`: one row per file, with `line_no` set to 1."""
        files = self._read(
            "song_files", "file_key string, last_modified timestamp_ntz, body string"
        )
        return files.selectExpr(
            "file_key", "1L AS line_no", "last_modified", "body AS raw_record"
        )

    @property
    def listing(self) -> DataFrame:
        """The object store listing of the raw files."""
        return self._read(
            "object_listing",
            "file_key string, size_bytes bigint, last_modified timestamp_ntz",
        )

    @property
    def path_mappings(self) -> DataFrame:
        return self._read(
            "path_mappings", "mapping_name string, path_no bigint, json_path string"
        )

    def path_list(self, mapping_name: str, num_columns: int) -> list[str | None]:
        """Return a mapping's JSON paths for the first `num_columns` columns, with None for missing entries."""
        condition = (col("mapping_name") == mapping_name) & col("path_no").between(
            1, num_columns
        )
        paths = dict(
            self.path_mappings.filter(condition)
            .select("path_no", "json_path")
            .collect()
        )
        return [paths.get(path_no) for path_no in range(1, num_columns + 1)]

    def _read(self, table: str, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(f"{self.folder}/{table}.parquet")
