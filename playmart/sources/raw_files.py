"""Recursively read and list the raw files under a location.

A file's key is its path relative to the location. Like all Spark scans, these functions skip empty files and
names that start with an underscore or a dot.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    unix_millis,
    url_decode,
)

from playmart.functions.timestamps import ms_to_timestamp
from playmart.session import session_settings
from playmart.sources import file_tree, filesystem
from playmart.sources.scratch import materialize

# By default, a stream silently skips files more than a week older than the newest one it has seen. Raising
# maxFileAge includes every file, at the cost of tracking all file names.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}

_SCHEME_AND_HOST = r"^[^/]*:(?://[^/]*)?"
# Splits names that are too long for the file system into subdirectories. Stripped from keys on read.
_NAME_CHUNK_SEPARATOR = "~+/+"
_LONG_NAME = re.compile("[^/]{200}(?=[^/])")


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for reading many small files. By default, a task reads at most 32 files or lists one path."""
    return {
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
    }


def folder_of(file_key: Column | str) -> Column:
    """Return the key prefix up to and including the last slash, or an empty string if there is none."""
    return regexp_extract(file_key, r"(?s)^(.*/)", 1)


def path_for(file_key: str) -> str:
    """Return the relative storage path for an ASCII key, splitting long names into subdirectories."""
    return _LONG_NAME.sub(rf"\g<0>{_NAME_CHUNK_SEPARATOR}", file_key)


def _file_key(spark: SparkSession, location: str) -> Column:
    root = re.sub(_SCHEME_AND_HOST, "", filesystem.qualify_path(spark, location))
    encoded_path = regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "")
    # The scan returns URIs, where a plus sign is literal and must not be decoded as a space.
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return replace(substr(path, lit(len(root) + 2)), lit(_NAME_CHUNK_SEPARATOR)).alias(
        "file_key"
    )


def _last_modified() -> Column:
    return ms_to_timestamp(unix_millis("_metadata.file_modification_time")).alias(
        "last_modified"
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark treats `path` literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _to_line_records(text: DataFrame, location: str) -> DataFrame:
    return text.select(
        _file_key(text.sparkSession, location),
        col("_metadata.file_block_start").alias("block_start"),
        _last_modified(),
        col("value").alias("raw_record"),
    )


def read_raw_lines(
    spark: SparkSession, location: str, folder: str | None = None
) -> DataFrame:
    """Read one record per line from all files, or only from the files directly in `folder`.

    Large files are split across tasks, so line numbers are not included; see `with_line_numbers`.
    """
    path = f"{location}/{folder or ''}"
    if folder and not filesystem.exists(spark, path):
        path = f"{location}/{path_for(folder)}"
    lines = _to_line_records(
        spark.read.text(_escape_glob(path), lineSep="\n", recursiveFileLookup=True),
        location,
    )
    return lines if folder is None else lines.filter(folder_of("file_key") == folder)


def stream_raw_lines(
    spark: SparkSession, location: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same records as `read_raw_lines` as files arrive. Runs faster with `small_file_settings`."""
    reader = spark.readStream.options(**ALL_FILES_OPTIONS)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _to_line_records(
        reader.text(_escape_glob(location), lineSep="\n", recursiveFileLookup=True),
        location,
    )


def _binary_files(spark: SparkSession, location: str) -> DataFrame:
    with session_settings(spark, small_file_settings(spark)):
        return spark.read.format("binaryFile").load(
            _escape_glob(location), recursiveFileLookup=True
        )


def _with_file_metadata(listing: DataFrame) -> DataFrame:
    file_key = replace("path", lit(_NAME_CHUNK_SEPARATOR))
    return listing.withColumns(
        {"file_key": file_key, "last_modified": ms_to_timestamp("modified_ms")}
    )


def read_whole_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each file as a single record, even if it spans multiple lines.

    Files are listed on the executors, falling back to a driver-side listing if PyArrow cannot access the storage.
    """
    root = filesystem.qualify_path(spark, location)
    if file_tree.is_walkable(root):
        files = _with_file_metadata(file_tree.fetch(file_tree.walk(spark, root), root))
    else:
        # Use binaryFile because the text source takes ten times as long to open a file.
        files = _binary_files(spark, location).select(
            _file_key(spark, location), _last_modified(), "content"
        )
    return files.selectExpr(
        "file_key",
        "1L AS line_no",
        "last_modified",
        "CAST(content AS string) AS raw_record",
    )


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List the key, size and modification time of every file without opening it."""
    root = filesystem.qualify_path(spark, location)
    if file_tree.is_walkable(root):
        return _with_file_metadata(file_tree.walk(spark, root)).select(
            "file_key", "size_bytes", "last_modified"
        )
    files = _binary_files(spark, location)
    listing = files.select(
        _file_key(spark, location), col("length").alias("size_bytes"), _last_modified()
    )
    # The settings are read at execution time, so materialize the scan while they are active.
    with session_settings(spark, small_file_settings(spark)):
        return materialize(listing)


def with_scan_order(lines: DataFrame) -> DataFrame:
    """Add a `reading_order` ID that is consecutive within each file block. Apply directly after the scan."""
    return lines.withColumn("reading_order", monotonically_increasing_id())


def with_line_numbers(subset: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `line_no` to a `subset` of the materialized `lines`, offset by the line counts of preceding file blocks."""
    block_window = Window.partitionBy("file_key").orderBy("block_start")
    block_offsets = (
        lines.groupBy("file_key", "block_start")
        .agg(count("*").alias("size"), F.min("reading_order").alias("first"))
        .withColumn(
            "shift", F.sum("size").over(block_window) - col("size") - col("first") + 1
        )
    )
    joined = subset.join(block_offsets, ["file_key", "block_start"])
    return joined.selectExpr(*subset.columns, "reading_order + shift AS line_no")
