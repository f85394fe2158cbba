"""Tests that executors delete unpacked scratch files and that files in a caller-provided directory are preserved."""

from pathlib import Path

from playmart.sources import archive, file_tree
from playmart.sources.scratch import register_scope_exit_callback, scratch_scope


def test_executors_delete_scratch_files_and_preserve_caller_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_tree, "MANY_FILES", 1)
    files_df = spark.range(40).selectExpr(
        "concat(id % 4, '/', id, '.json') AS file_key", "'{}' AS raw_record"
    )
    remaining_entries = []
    with scratch_scope(spark):
        archive.unpack_files(files_df, str(tmp_path))
        scratch_dir = Path(archive.unpack_files(files_df).removeprefix("file:"))
        assert len(list(scratch_dir.rglob("*.json"))) == 40
        register_scope_exit_callback(
            lambda: remaining_entries.append(
                sorted(path.name for path in scratch_dir.rglob("*"))
            )
        )
    assert remaining_entries == [["0", "1", "2", "3"]]
    assert not scratch_dir.exists()
    assert len(list(tmp_path.rglob("*.json"))) == 40
