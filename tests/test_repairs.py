"""Tests for batch rollback, rejected record replay and fact migration, using synthetic data and hand-computed results."""

from datetime import date, datetime

import pytest

from playmart import Warehouse, load_files, load_rows, reset_star
from playmart.cli import main
from playmart.maintenance.migration import add_fact_columns
from playmart.maintenance.recovery import replay_rejected
from playmart.maintenance.withdrawal import withdraw
from playmart.plans import staging, star
from playmart.sources.feeds import Feeds
from playmart.sources.warehouse import Table
from tests.building import collect_sorted, write_feeds, write_json

WIDE_ID = "S" * 20


def facts(warehouse, *columns):
    return collect_sorted(
        warehouse.table(star.SONGPLAYS).read().select("songplay_id", *columns)
    )


def test_withdraw_keeps_rows_from_other_batches_and_does_not_reuse_ids(
    spark, warehouse, tmp_path
):
    jan_3_batch = {"delivered_at": datetime(2021, 1, 3, 23, 59)}
    jan_4_batch = {"delivered_at": datetime(2021, 1, 4)}
    events = [
        {"ts": 1, "user_id": 1, "song": "A", "length": 1},
        {"ts": 2, "user_id": 2} | jan_4_batch,
    ]
    events += [
        {"ts": 2, "user_id": 2} | jan_3_batch,
        {"ts": 3, "user_id": 3} | jan_3_batch,
    ]
    songs = [
        {"song_id": "S1", "artist_id": "X", "title": "A", "duration": 1} | jan_3_batch
    ]
    songs += [{"song_id": "S2", "artist_id": "X"}]
    feeds = Feeds(
        spark, write_feeds(tmp_path / "feeds", log_events=events, song_records=songs)
    )
    load_rows(warehouse, feeds.log, feeds.catalog)

    for _ in range(2):
        withdraw(warehouse, feeds.log, feeds.catalog, date(2021, 1, 3))
        assert facts(warehouse, "user_id", "song_id") == [(1, 2, None), (3, 1, None)]
        assert star.count_star_rows(warehouse) == {
            "songplays": 2,
            "users": 2,
            "times": 2,
            "songs": 1,
            "artists": 1,
        }

    assert (
        main(
            [
                "withdraw",
                "2021-01-04",
                "--warehouse",
                warehouse.location,
                "--feeds",
                feeds.folder,
            ]
        )
        == 0
    )
    assert facts(warehouse, "user_id") == [(3, 1)]


@pytest.fixture
def inputs(tmp_path) -> tuple[str, str]:
    write_json(
        tmp_path / "logs/a.json",
        {"ts": 1, "song": "Wide", "length": 1, "page": "b", "client": {"app": "one"}},
        {
            "ts": 1,
            "song": "Wide",
            "length": 1,
            "page": "a",
            "client": {"App": "another"},
        },
        {
            "ts": 2,
            "song": "Fine",
            "length": 1,
            "userId": 7,
            "gender": "MF",
            "page": "rejected",
        },
        {"ts": "never", "gender": "MF"},
        {"ts": 3, "page": ""},
    )
    write_json(
        tmp_path / "songs/fine.json", {"song_id": "S1", "title": "Fine", "duration": 1}
    )
    write_json(
        tmp_path / "songs/wide.json",
        {"song_id": WIDE_ID, "title": "Wide", "duration": 1},
    )
    return str(tmp_path / "logs"), str(tmp_path / "songs")


def test_replay_recovers_records_that_fit_widened_columns_without_source_files(
    warehouse, inputs, tmp_path
):
    load_files(warehouse, *inputs, quarantine=True, replayable=True)
    for relative_path in ("logs/a.json", "songs/fine.json", "songs/wide.json"):
        write_json(tmp_path / relative_path)

    assert collect_sorted(
        replay_rejected(warehouse, {"gender": 2, "song_id": 20}).drop("table_name")
    ) == [
        ("a.json", 3, 1, 0, 1),
        ("a.json", 4, 2, 1, 0),
        ("wide.json", 1, 1, 0, 1),
    ]
    assert main(["replay", "gender=2", "--warehouse", warehouse.location]) == 0
    assert facts(warehouse, "song_id") == [
        (0, None),
        (1, None),
        (2, "S1"),
        (3, WIDE_ID),
    ]
    assert star.count_star_rows(warehouse) == {
        "songplays": 4,
        "users": 1,
        "times": 3,
        "songs": 2,
        "artists": 1,
    }
    assert collect_sorted(
        staging.read_latest_errors(warehouse).select("line_no", "column_name")
    ) == [(4, "ts")]


def test_replay_rejects_column_narrowing_and_song_recovery_without_replayable_load(
    warehouse, inputs
):
    load_files(warehouse, *inputs, quarantine=True)
    with pytest.raises(ValueError, match="narrower"):
        replay_rejected(warehouse, {"level": 3})
    with pytest.raises(ValueError, match="replayable"):
        replay_rejected(warehouse, {"song_id": 20})


def test_migration_is_retryable_and_later_loads_populate_new_columns(
    spark, warehouse, inputs, tmp_path
):
    json_paths = {"page": "$['page']", "app": "$.client.app"}
    load_files(warehouse, *inputs, quarantine=True)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Table, "replace", None)
        add_fact_columns(warehouse, json_paths, inputs[0])
    assert facts(warehouse, *json_paths) == [(0, None, None), (1, None, None)]

    add_fact_columns(warehouse, json_paths, inputs[0])
    assert (
        main(
            [
                "migrate",
                "app=$.client.app",
                "--warehouse",
                warehouse.location,
                "--logs",
                inputs[0],
            ]
        )
        == 0
    )
    spark.sql(f"DROP TABLE {warehouse.table(star.SONGPLAYS).name}")
    reopened_warehouse = Warehouse(spark, warehouse.location)
    write_json(tmp_path / "logs/b.json", {"ts": 4, "client": {"app": "new"}})
    load_files(reopened_warehouse, *inputs, quarantine=True)
    assert facts(reopened_warehouse, *json_paths) == [
        (0, "a", "one"),
        (1, "", None),
        (2, None, "new"),
    ]

    reset_star(reopened_warehouse)
    assert (
        reopened_warehouse.table(star.SONGPLAYS).read().columns == star.SONGPLAYS.names
    )


@pytest.mark.parametrize("paths", [{"level": "$.a"}, {"a b": "$.a"}, {"a": "a"}])
def test_migration_rejects_invalid_column_definitions(warehouse, paths):
    with pytest.raises(ValueError):
        add_fact_columns(warehouse, paths, "unused")
