"""Test that executors list and read directory trees of small files, returning the same rows as Spark's native scan."""

import pytest

from playmart.plans import load, star
from playmart.plans.backfill import backfill
from playmart.sources import file_tree, filesystem, raw_files
from playmart.streaming.ingest import follow_files
from tests.building import collect_sorted, write_json

VISIBLE_PATHS = [
    "a.json",
    "b.json.gz",
    "x/b c+%20.json",
    "x/_y=1/c.json",
    "x/y/z/d.json",
    "z/e.json",
    "z/f~+/+g.json",
]
HIDDEN_PATHS = ["_a.json", ".a.json", "_x/a.json", "x/.y/a.json", "x/a.json._COPYING_"]


@pytest.fixture
def tree(tmp_path) -> str:
    root = tmp_path / "songs [1] + 50%"
    for name in VISIBLE_PATHS + HIDDEN_PATHS:
        write_json(root / name, name, "second line")
    write_json(root / "x/empty.json")
    return str(root)


def test_individual_files_are_not_listed_on_driver(spark, tree):
    files_df = raw_files.read_whole_files(spark, tree)
    assert [uri for uri in files_df.inputFiles() if ".json" in uri] == []
    assert files_df.count() == len(VISIBLE_PATHS)


@pytest.mark.parametrize("read", [raw_files.read_whole_files, raw_files.list_files])
def test_native_scan_fallback_returns_same_rows(spark, tree, monkeypatch, read):
    assert not file_tree.is_walkable("unheard-of://host/songs")
    tree_walk_rows = collect_sorted(read(spark, tree))
    monkeypatch.setattr(file_tree, "is_walkable", lambda root: False)
    assert tree_walk_rows == collect_sorted(read(spark, tree))


def test_directories_deferred_by_a_task_are_listed_once(spark, tree):
    files_df = file_tree.walk(
        spark, filesystem.qualify_path(spark, tree), entries_per_visit=1
    )
    assert sorted(row.path for row in files_df.collect()) == sorted(VISIBLE_PATHS)


def test_large_files_are_read_in_full_across_batches(spark, tmp_path):
    sizes = {f"{i}.json": file_tree.BATCH_BYTES // 2 + i for i in range(5)}
    for name, size in sizes.items():
        (tmp_path / name).write_text("x" * size)
    files_df = raw_files.read_whole_files(spark, str(tmp_path))
    assert (
        dict(files_df.selectExpr("file_key", "length(raw_record)").collect()) == sizes
    )


def test_empty_directory_returns_no_records(spark, tmp_path):
    assert raw_files.read_whole_files(spark, str(tmp_path)).count() == 0


@pytest.fixture
def locations(tmp_path, monkeypatch) -> tuple[str, str]:
    """Return paths to a log and a catalog with one match, and fail the test on a driver-side binary file listing."""
    write_json(
        tmp_path / "logs/2020/a.json", {"ts": 1, "userId": 1, "song": "T", "length": 1}
    )
    write_json(
        tmp_path / "songs/A/a.json",
        {"song_id": "S", "artist_id": "A", "title": "T", "duration": 1},
    )
    monkeypatch.setattr(
        raw_files,
        "_binary_files",
        lambda *_: pytest.fail("Files were listed on the driver"),
    )
    return str(tmp_path / "logs"), str(tmp_path / "songs")


def test_stream_starts_without_listing_catalog_on_driver(warehouse, locations):
    follow_files(warehouse, *locations).awaitTermination()
    assert collect_sorted(warehouse.table(star.SONGPLAYS).read().select("song_id")) == [
        ("S",)
    ]


def test_load_does_not_list_catalog_on_driver(warehouse, locations):
    load.load_files(warehouse, *locations)
    assert collect_sorted(warehouse.table(star.SONGPLAYS).read().select("song_id")) == [
        ("S",)
    ]


def test_backfill_lists_directories_and_songs_on_executors(warehouse, locations):
    [run] = backfill(warehouse, *locations)
    assert (run.folder, set(run.rows_added.values())) == ("2020/", {1})
