"""Compact small raw files into an archive table, and unpack table rows back into files."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    format_string,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    url_decode,
    url_encode,
    when,
)

from playmart.functions.columns import floor_div
from playmart.operators.joins import splittable_join
from playmart.operators.sizing import TASK_BYTES, input_bytes
from playmart.session import run_concurrently, session_settings
from playmart.shipping import ship_package
from playmart.sources import file_tree, filesystem, raw_files, scratch
from playmart.sources.warehouse import LAYOUT_FILE, TableSpec, Warehouse

ARCHIVE_FILE_BYTES = 256 * 2**20
LINES_PER_CHUNK = 50_000
# Each row holds a whole file, so cap the Arrow batches sent to Python workers below the 64 MB default.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

SONG_ARCHIVE = TableSpec(
    "song_archive",
    {
        "file_key": "string",
        "last_modified": "timestamp_ntz",
        "body": "string",
        "size_bytes": "bigint",
    },
)


def pack_files(
    warehouse: Warehouse, files: DataFrame, file_bytes: int = ARCHIVE_FILE_BYTES
) -> None:
    """Append whole-file records to the song archive, targeting `file_bytes` per output file before compression.

    Skips empty files and files already archived with the same modification time.
    """
    archive = warehouse.table(SONG_ARCHIVE)
    new_files = (
        files.selectExpr(
            "file_key",
            "last_modified",
            "raw_record AS body",
            "octet_length(raw_record) AS size_bytes",
        )
        .filter("size_bytes > 0")
        .join(archive.read(), ["file_key", "last_modified"], "left_anti")
    )
    with scratch.scratch_scope(warehouse.spark):
        new_files = scratch.materialize(new_files)
        if total_bytes := new_files.agg(F.sum("size_bytes")).first()[0]:
            archive.append(
                new_files.repartition(total_bytes // file_bytes + 1, "file_key")
            )


def read_archive(warehouse: Warehouse) -> DataFrame:
    """Read the song archive, adding the name of the archive file that contains each record."""
    return (
        warehouse.table(SONG_ARCHIVE)
        .read()
        .withColumn("archive_file", col("_metadata.file_name"))
    )


def read_song_files(spark: SparkSession, location: str) -> DataFrame:
    """Read whole-file records from either individual song files or a song archive.

    If a file was archived more than once, only its latest version is returned.
    """
    if not filesystem.exists(spark, f"{location}/{LAYOUT_FILE}"):
        return raw_files.read_whole_files(spark, location)
    archived = Warehouse(spark, location).table(SONG_ARCHIVE).read()
    versions = archived.groupBy("file_key").agg(
        F.max("last_modified").alias("latest"), count("*").alias("versions")
    )
    return (
        splittable_join(
            archived,
            scratch.materialize(versions.filter("versions > 1")),
            ["file_key"],
            "left",
        )
        .filter("latest IS NULL OR last_modified = latest")
        .selectExpr("file_key", "1L AS line_no", "last_modified", "body AS raw_record")
    )


def _storage_name(chunk_index: Column) -> Column:
    """Encode `file_key` as a traversal-safe relative path that Spark won't treat as hidden or compressed.

    A plain key such as log_data/2020/11/a.json is unchanged. Otherwise, unsafe characters are URL-encoded and
    a tilde marks anything added: a placeholder for an empty path segment, or a chunk index.
    """
    name = replace(url_encode("file_key"), lit("%2F"), lit("/"))
    for pattern, replacement in (
        (r"\*", "%2A"),
        (r"(?<![^/])_", "%5F"),
        (r"(?<![^/])\.|\.(?=.*/)", "%2E"),
    ):
        name = regexp_replace(name, pattern, replacement)
    name = regexp_replace(name, "(?<![^/])/", "~/")
    omit_suffix = (chunk_index == 0) & col("file_key").rlike(r"[^/]\.json\z")
    return concat(
        name, when(omit_suffix, "").otherwise(format_string("~%d.json", chunk_index))
    )


def original_key(storage_name: Column | str) -> Column:
    """Decode an unpacked file or directory path back to its original key or key prefix."""
    return url_decode(regexp_replace(storage_name, "~[^/]*", ""))


def unpack_files(files: DataFrame, location: str | None = None) -> str:
    """Write whole-file records as individual files under `location` (default: a new scratch directory).

    Range-partitions by key to reduce contention between tasks writing to the same directory.
    """
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        input_bytes(files) // TASK_BYTES,
    )
    repartitioned = files.repartitionByRange(
        num_partitions, "file_key"
    ).sortWithinPartitions("file_key")
    return _write_files(
        repartitioned.select(_storage_name(lit(0)), "raw_record"), location
    )


def unpack_lines(
    lines: DataFrame,
    location: str | None = None,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> str:
    """Write line records as JSON Lines files under `location` (default: a new scratch directory).

    Files longer than `lines_per_piece` lines are split into chunks so no task has to hold one fully in memory.
    """
    chunks = lines.groupBy(
        "file_key", floor_div(col("line_no") - 1, lines_per_piece).alias("piece")
    ).agg(sort_array(collect_list(struct("line_no", "raw_record"))).alias("lines"))
    body = concat(array_join("lines.raw_record", "\n"), lit("\n"))
    return _write_files(chunks.select(_storage_name(col("piece")), body), location)


def unpack_datasets(lines: DataFrame, files: DataFrame) -> list[str]:
    """Unpack log lines and song files into two scratch directories and return their paths."""
    # Wrap both jobs so the first to finish doesn't reset the setting while the other is still running.
    with session_settings(lines.sparkSession, _SMALL_BATCH_SETTINGS):
        return run_concurrently(
            lines.sparkSession, lambda: unpack_lines(lines), lambda: unpack_files(files)
        )


def _write_files(files: DataFrame, location: str | None) -> str:
    """Write (name, body) rows as files from the executors, since Spark's writers don't support custom file names."""
    spark = files.sparkSession
    root = filesystem.qualify_path(
        spark, location or file_tree.create_scratch_tree(spark, "raw")
    )
    filesystem.make_folder(spark, root)
    ship_package(spark)

    def write_partition(batches):
        for batch in batches:
            paths = map(raw_files.path_for, batch["name"].to_pylist())
            filesystem.create_all_in_task(
                root, zip(paths, (body.as_buffer() for body in batch["body"]))
            )
            yield pa.record_batch({"files": [batch.num_rows]})

    with session_settings(spark, _SMALL_BATCH_SETTINGS):
        files.toDF("name", "body").mapInArrow(
            write_partition, "files bigint"
        ).write.format("noop").mode("append").save()
    return root
