"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read.

Python tasks cannot access the JVM, so the executor-side helpers use PyArrow instead.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from urllib.parse import quote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme and without a trailing slash."""
    hadoop_fs, hadoop_path = resolve(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = resolve(spark, path)
    return hadoop_fs.exists(hadoop_path)


def has_entries(spark: SparkSession, folder: str) -> bool:
    hadoop_fs, hadoop_path = resolve(spark, folder)
    return hadoop_fs.exists(hadoop_path) and len(hadoop_fs.listStatus(hadoop_path)) > 0


def make_folder(spark: SparkSession, folder: str) -> None:
    hadoop_fs, hadoop_path = resolve(spark, folder)
    hadoop_fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    hadoop_fs, source_path = resolve(spark, source)
    if not hadoop_fs.rename(source_path, resolve(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small config file as UTF-8 text."""
    hadoop_fs, hadoop_path = resolve(spark, path)
    stream = hadoop_fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if it already exists."""
    hadoop_fs, hadoop_path = resolve(spark, path)
    stream = hadoop_fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small config file. Fails if it already exists."""
    write_bytes(spark, path, text.encode())


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or overwrite a small state file, so a crash leaves either the old or the new content."""
    tmp_path = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, tmp_path, text)
    hadoop, (hadoop_fs, target) = spark._jvm.org.apache.hadoop.fs, resolve(spark, path)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(hadoop_fs.getUri(), hadoop_fs.getConf()).rename(
        hadoop.Path(tmp_path), target, options
    )


def arrow_store(path: str) -> tuple[fs.FileSystem, str]:
    if urlparse(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(path.replace("s3a:", "s3:", 1), safe=":/@"))


def open_in_task(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    arrow_fs, file_path = arrow_store(path)
    return arrow_fs.open_input_file(file_path)


@contextmanager
def create_in_task(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it on success, so readers and retries never see a partial file."""
    arrow_fs, file_path = arrow_store(path)
    parent_dir = file_path.rpartition("/")[0]
    arrow_fs.create_dir(parent_dir)
    tmp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    with arrow_fs.open_output_stream(tmp_path, compression=None) as stream:
        yield stream
    arrow_fs.move(tmp_path, file_path)


def create_all_in_task(root: str, files: Iterable[tuple[str, pa.Buffer]]) -> None:
    """Write (relative path, content) pairs like `create_in_task`, sharing one connection and directory setup."""
    arrow_fs, base_path = arrow_store(root)
    tmp_name = f".{uuid.uuid4().hex}"
    for parent_dir, dir_files in groupby(
        files, lambda file: f"{base_path}/{file[0]}".rpartition("/")[0]
    ):
        arrow_fs.create_dir(parent_dir)
        for path, content in dir_files:
            with arrow_fs.open_output_stream(
                f"{parent_dir}/{tmp_name}", compression=None
            ) as stream:
                stream.write(content)
            arrow_fs.move(f"{parent_dir}/{tmp_name}", f"{base_path}/{path}")
