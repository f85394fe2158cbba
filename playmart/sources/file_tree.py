"""List, read and delete large numbers of small files on the executors.

Spark's file sources keep an entry for every file on the driver. Here the listing is a distributed DataFrame.
"""

import re
from collections import deque
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playmart.operators.sets import union_all
from playmart.shipping import ship_package
from playmart.sources import filesystem
from playmart.sources.scratch import (
    register_scope_exit_callback,
    materialize,
    new_scratch_path,
    create_local_df,
)

# After listing this many entries under a directory, a task defers the remaining subdirectories to other tasks.
ENTRIES_PER_LISTING = 10_000
# Target bytes per read task, estimated cost in bytes of opening a file, and bytes buffered per output batch.
FETCH_BYTES = 128 * 2**20
OPEN_BYTES = 4096
BATCH_BYTES = 4 * 2**20
# Minimum scratch file count to justify a cleanup job, and concurrent deletes per task (deletion is I/O-bound).
MANY_FILES, REMOVALS_AT_ONCE = 10_000, 8

_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "size_bytes": pa.int64(), "modified_ms": pa.int64()}
)
# Names that Spark's file sources ignore.
_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)


def is_walkable(root: str) -> bool:
    """Return whether `root` is a directory that PyArrow can access without the JVM."""
    try:
        arrow_fs, base_path = filesystem.arrow_store(root)
        return arrow_fs.get_file_info(base_path).type == fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _list_entries(
    arrow_fs: fs.FileSystem, base_path: str, directory: str, max_entries: int
) -> Iterator[tuple]:
    """Yield the files under a directory breadth-first, then any unvisited subdirectories with a null size."""
    pending_dirs, entry_count = deque([directory]), 0
    while pending_dirs and entry_count < max_entries:
        parent = pending_dirs.popleft()
        entries = arrow_fs.get_file_info(
            fs.FileSelector(f"{base_path}/{parent}", allow_not_found=True)
        )
        entry_count += len(entries)
        for entry in entries:
            if _HIDDEN_NAME_PATTERN.fullmatch(entry.base_name):
                continue
            if entry.type == fs.FileType.Directory:
                pending_dirs.append(f"{parent}{entry.base_name}/")
            elif entry.size:
                yield parent + entry.base_name, entry.size, entry.mtime_ns // 10**6
    yield from ((path, None, None) for path in pending_dirs)


def walk(
    spark: SparkSession, root: str, entries_per_visit: int = ENTRIES_PER_LISTING
) -> DataFrame:
    """Recursively list non-hidden, non-empty files as (path, size_bytes, modified_ms), relative to `root`."""
    ship_package(spark)

    def list_dirs(batches):
        arrow_fs, base_path = filesystem.arrow_store(root)
        dirs = (path for batch in batches for path in batch["path"].to_pylist())
        entries = (
            entry
            for path in dirs
            for entry in _list_entries(arrow_fs, base_path, path, entries_per_visit)
        )
        for chunk in batched(entries, ENTRIES_PER_LISTING):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=_ENTRY_SCHEMA)

    dirs_df = create_local_df(spark, [("",)], "path string")
    listings = []
    while True:
        listings.append(
            materialize(
                dirs_df.mapInArrow(
                    list_dirs, "path string, size_bytes bigint, modified_ms bigint"
                )
            )
        )
        dirs_df = listings[-1].filter("size_bytes IS NULL").select("path")
        if not (pending_count := dirs_df.count()):
            return union_all(listings).filter("size_bytes IS NOT NULL")
        dirs_df = dirs_df.repartition(
            min(pending_count, 2 * spark.sparkContext.defaultParallelism)
        )


def fetch(files: DataFrame, root: str) -> DataFrame:
    """Read each file listed by `walk` into a new binary `content` column."""
    spark = files.sparkSession
    ship_package(spark)
    cost = files.agg(F.sum(col("size_bytes") + OPEN_BYTES)).first()[0] or 0
    num_partitions = max(
        cost // FETCH_BYTES + 1,
        min(cost // BATCH_BYTES + 1, spark.sparkContext.defaultParallelism),
    )

    def read_files(batches):
        arrow_fs, base_path = filesystem.arrow_store(root)
        for batch in batches:
            start, contents, buffered_bytes = 0, [], 0
            for end, path in enumerate(batch["path"].to_pylist(), 1):
                with arrow_fs.open_input_file(f"{base_path}/{path}") as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BATCH_BYTES or end == batch.num_rows:
                    yield batch[start:end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    start, contents, buffered_bytes = end, [], 0

    repartitioned = files.repartition(num_partitions, "path").sortWithinPartitions(
        "path"
    )
    return repartitioned.mapInArrow(
        read_files, f"{files.schema.toDDL()}, content binary"
    )


def create_scratch_tree(spark: SparkSession, label: str) -> str:
    """Return a `new_scratch_path` for a large number of files, which the executors delete on scope exit.

    Deleting them sequentially on the driver would take longer than the cluster took to write them.
    """
    root = filesystem.qualify_path(spark, new_scratch_path(spark, label))

    def delete_files(batches):
        arrow_fs, base_path = filesystem.arrow_store(root)

        def delete_paths(paths):
            for path in paths:
                # A previous task attempt may have already deleted the file.
                with suppress(FileNotFoundError):
                    arrow_fs.delete_file(f"{base_path}/{path}")

        with ThreadPoolExecutor(REMOVALS_AT_ONCE) as pool:
            for batch in batches:
                list(
                    pool.map(
                        delete_paths,
                        batched(
                            batch["path"].to_pylist(),
                            batch.num_rows // REMOVALS_AT_ONCE + 1,
                        ),
                    )
                )
                yield pa.record_batch({"files": [batch.num_rows]})

    def cleanup() -> None:
        if (
            is_walkable(root)
            and (files := walk(spark, root).select("path")).count() >= MANY_FILES
        ):
            repartitioned = files.repartitionByRange(
                spark.sparkContext.defaultParallelism, "path"
            )
            repartitioned.mapInArrow(delete_files, "files bigint").write.format(
                "noop"
            ).mode("append").save()

    register_scope_exit_callback(cleanup)
    return root
