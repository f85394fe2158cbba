"""Test reading, listing, packing and unpacking raw files. The corrupt lines are synthetic."""

import gzip
import os
from datetime import datetime

from playmart.schemas import EVENT_SCHEMA
from playmart.session import session_settings
from playmart.sources import archive, raw_files
from playmart.sources.feeds import Feeds
from playmart.sources.validation import screen
from tests.building import make_raw_records_df, collect_sorted, write_json


def test_line_numbers_are_exact_when_files_are_split_across_tasks(spark, tmp_path):
    lines = [
        f"bad {i}" if i % 37 == 0 else "" if i % 5 == 0 else {"ts": i}
        for i in range(1, 400)
    ]
    for name in ("2020/11/a.json", "2020/12/b.json"):
        write_json(tmp_path / name, *lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        validation_result = screen(
            raw_files.read_raw_lines(spark, str(tmp_path)), EVENT_SCHEMA
        )

    assert validation_result.checked.select("block_start").distinct().count() > 5
    rejected_rows = collect_sorted(
        validation_result.rejected().select("line_no", "raw_record")
    )
    assert rejected_rows == sorted([(i, f"bad {i}") for i in range(37, 400, 37)] * 2)


def test_directory_read_excludes_subdirectories(spark, tmp_path):
    root = tmp_path / "logs [1] + 50%"
    for name in ("a.json", "x/b.json", "x/y=1/c.json"):
        write_json(root / name, name)
    assert collect_sorted(
        raw_files.read_raw_lines(spark, str(root), "x/").select(
            "file_key", "raw_record"
        )
    ) == [("x/b.json",) * 2]


def test_compressed_logs_are_read(spark, tmp_path):
    (tmp_path / "a.json.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    assert collect_sorted(
        raw_files.read_raw_lines(spark, str(tmp_path)).select("raw_record")
    ) == [("one",), ("two",)]


def test_listing_returns_sizes_and_utc_timestamps(spark, tmp_path):
    write_json(tmp_path / "a/b.json", "1234")
    os.utime(tmp_path / "a/b.json", (0, 1_609_459_200))
    assert collect_sorted(raw_files.list_files(spark, str(tmp_path))) == [
        ("a/b.json", 5, datetime(2021, 1, 1))
    ]


def test_listing_many_small_files_uses_few_tasks(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for i in range(100 * parallelism):
        write_json(tmp_path / f"{i}.json", "1")
    assert (
        len(raw_files.list_files(spark, str(tmp_path)).inputFiles()) <= parallelism + 1
    )


def test_unpack_preserves_lines_and_keys_and_prevents_path_traversal(
    spark, odd_dir, tmp_path
):
    lines_df = Feeds(spark, odd_dir).raw_log
    location = archive.unpack_lines(
        lines_df.replace("loose", "../../loose"),
        str(tmp_path / "a/b"),
        lines_per_piece=15,
    )

    unpacked_df = raw_files.read_raw_lines(spark, location).select(
        archive.original_key("file_key"), "raw_record"
    )
    assert collect_sorted(unpacked_df) == collect_sorted(
        lines_df.replace("loose", "../../loose").select("file_key", "raw_record")
    )
    output_files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert len(output_files) == 15
    assert all(path.is_relative_to(tmp_path / "a/b") for path in output_files)


def test_unpacked_lines_are_in_order(spark, tmp_path):
    lines_df = make_raw_records_df(spark, ["c", "", "a"]).selectExpr(
        "file_key", "3 - line_no AS line_no", "raw_record"
    )
    archive.unpack_lines(lines_df, str(tmp_path))
    assert (tmp_path / "a.json").read_text() == "a\n\nc\n"


def test_packing_is_lossless_and_idempotent(spark, recorded_dir, warehouse):
    files_df = Feeds(spark, recorded_dir).raw_catalog
    archive.pack_files(warehouse, files_df.filter("file_key < 'song_data/C'"))
    archive.pack_files(warehouse, files_df, file_bytes=50_000)
    archive.pack_files(warehouse, files_df)

    archive_df = archive.read_archive(warehouse)
    source_rows = collect_sorted(files_df.filter("raw_record <> ''").drop("line_no"))
    assert collect_sorted(archive_df.drop("archive_file")) == [
        (*row, len(row[2].encode())) for row in source_rows
    ]
    assert 2 < archive_df.select("archive_file").distinct().count() < 8
