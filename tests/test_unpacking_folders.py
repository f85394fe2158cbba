"""Unpacking visits each directory about once, regardless of how many files it contains."""

from itertools import groupby
from unittest.mock import Mock

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.functions import spark_partition_id

from playmart.sources import archive, filesystem


def test_file_writes_are_grouped_by_directory(spark, monkeypatch):
    monkeypatch.setattr(
        archive,
        "_write_files",
        lambda df, _: df.select("*", spark_partition_id()).collect(),
    )
    files_df = spark.range(2000).selectExpr(
        "concat(id % 20, '/', id, '.json') AS file_key", "'{}' AS raw_record"
    )
    written_rows = archive.unpack_files(files_df)
    dir_groups = list(
        groupby(
            (partition_id, file_key.partition("/")[0])
            for file_key, _, partition_id in written_rows
        )
    )
    assert len(written_rows) == 2000
    assert len(dir_groups) < 20 + spark.sparkContext.defaultParallelism


def test_directory_is_created_once_for_consecutive_files(tmp_path, monkeypatch):
    mock_fs = Mock(wraps=fs.LocalFileSystem())
    names = ["1.json", "a/1.json", "a/2.json", "a/3.json"]
    monkeypatch.setattr(filesystem, "arrow_store", lambda root: (mock_fs, root))
    filesystem.create_all_in_task(
        str(tmp_path), ((name, pa.py_buffer(name.encode())) for name in names)
    )
    assert mock_fs.create_dir.call_count == 2
    contents = {
        str(path.relative_to(tmp_path)): path.read_text()
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert contents == {name: name for name in names}
