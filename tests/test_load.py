"""Test loading files into the star schema, using a small dataset with hand-computed expected results."""

import json
from datetime import datetime

import pytest

from playmart import RejectedRecordsError, Warehouse, load_files, load_rows, reset_star
from playmart.cli import main
from playmart.plans import queries, staging, star
from playmart.plans.backfill import backfill
from playmart.registry import named_queries
from playmart.schemas import EVENT_SCHEMA
from tests.building import (
    make_catalog_df,
    make_log_df,
    collect_sorted,
    write_feeds,
    write_json,
)

SONGS = [
    {
        "song_id": "SO1",
        "title": "Alpha",
        "duration": 200.0004,
        "artist_id": "AR1",
        "artist_name": "Ann",
    },
    {
        "song_id": "SO2",
        "title": "Beta",
        "duration": 180.5,
        "artist_id": "AR2",
        "artist_name": "Bob",
    },
    {
        "song_id": "SO2",
        "title": "Beta",
        "duration": 180.5,
        "artist_id": "AR2",
        "artist_name": "Bob",
    },
    {
        "song_id": "SO3",
        "title": "Beta",
        "duration": 180.5002,
        "artist_id": "AR3",
        "artist_name": "Cy",
    },
    {
        "song_id": "SO4",
        "title": "Gamma",
        "duration": 90,
        "artist_id": "AR1",
        "artist_name": "Ann feat. Bob",
    },
]
EVENTS = [
    {
        "ts": 1541289600123,
        "userId": "1",
        "level": "free",
        "song": "Alpha",
        "length": 200.0001,
        "artist": "Other",
    },
    {
        "ts": 1541289600123,
        "userId": "1",
        "level": "free",
        "song": "Alpha",
        "length": 200.0001,
        "itemInSession": 1,
    },
    {
        "ts": 1541289600456,
        "userId": "1",
        "level": "paid",
        "song": "Alpha",
        "length": 200.0005,
    },
    {
        "ts": 1546214400000,
        "userId": 2,
        "level": "free",
        "song": "Beta",
        "length": 180.5,
    },
    {
        "ts": 1546214400000,
        "userId": "3",
        "level": "free",
        "song": "alpha",
        "length": 200.0,
    },
    {
        "ts": 1609459200000,
        "userId": "",
        "level": "free",
        "page": "Home",
        "account": {"ids": [9]},
    },
]
EXPECTED_FACTS = [
    (0, datetime(2018, 11, 4, 0, 0, 0, 123000), 1, "free", "SO1"),
    (1, datetime(2018, 11, 4, 0, 0, 0, 456000), 1, "paid", None),
    (2, datetime(2018, 12, 31), 2, "free", "SO2"),
    (3, datetime(2018, 12, 31), 2, "free", "SO3"),
    (4, datetime(2018, 12, 31), 3, "free", None),
    (5, datetime(2021, 1, 1), None, "free", None),
]
EXPECTED_COUNTS = {"songs": 4, "songplays": 6, "users": 4, "artists": 4, "times": 4}


@pytest.fixture
def inputs(tmp_path) -> tuple[str, str]:
    write_json(tmp_path / "logs/2018/11/a.json", *EVENTS[:4])
    write_json(tmp_path / "logs/2018/12/b.json", *EVENTS[2:])
    for i, song in enumerate(SONGS):
        write_json(tmp_path / f"songs/A/B/{i}.json", json.dumps(song, indent=2))
    return str(tmp_path / "logs"), str(tmp_path / "songs")


def read_stored_facts(warehouse: Warehouse) -> list[tuple]:
    return [fact[:5] for fact in collect_sorted(warehouse.table(star.SONGPLAYS).read())]


def has_staging_tables(spark) -> bool:
    return spark.catalog.tableExists("staging_events") or spark.catalog.tableExists(
        "staging_songs"
    )


def test_load_builds_star_schema_and_is_idempotent(spark, warehouse, inputs):
    for _ in range(2):
        load_files(warehouse, *inputs)
        assert read_stored_facts(warehouse) == EXPECTED_FACTS
        assert star.count_star_rows(warehouse) == EXPECTED_COUNTS
    assert [row[1:] for row in collect_sorted(warehouse.table(star.TIMES).read())] == [
        (0, 4, 44, 11, 2018, 0),
        (0, 4, 44, 11, 2018, 0),
        (0, 31, 1, 12, 2018, 1),
        (0, 1, 53, 1, 2021, 5),
    ]
    assert not has_staging_tables(spark)


def test_bad_record_fails_load_unless_quarantined(warehouse, inputs, tmp_path):
    # Synthetic record that deliberately fails validation.
    write_json(
        tmp_path / "logs/2018/12/c.json", "", {"userId": "guest", "gender": "MF"}
    )
    with pytest.raises(RejectedRecordsError) as exc_info:
        load_files(warehouse, *inputs)

    assert (exc_info.value.table, exc_info.value.records) == ("staging_events", 1)
    assert not any(star.count_star_rows(warehouse).values())
    assert collect_sorted(
        staging.read_latest_errors(warehouse).select(
            "file_key", "line_no", "column_name", "reason"
        )
    ) == [
        ("2018/12/c.json", 2, "gender", "too_long"),
        ("2018/12/c.json", 2, "user_id", "invalid_value"),
    ]
    load_files(warehouse, *inputs, quarantine=True)
    assert read_stored_facts(warehouse) == EXPECTED_FACTS


def test_interrupted_load_drops_staging_tables_and_next_load_recovers(spark, warehouse):
    def fail_on_commit(_table):
        raise OSError

    with pytest.raises(OSError):
        load_rows(
            warehouse,
            make_log_df(spark, [{"ts": 5, "user_id": 1}]),
            make_catalog_df(spark, []),
            on_commit=fail_on_commit,
        )
    assert not has_staging_tables(spark)
    assert star.count_star_rows(warehouse)["times"] == 0

    load_rows(
        warehouse,
        make_log_df(spark, [{"ts": 1, "user_id": 2}]),
        make_catalog_df(spark, []),
    )
    assert [(fact[0], fact[2]) for fact in read_stored_facts(warehouse)] == [
        (0, 1),
        (1, 2),
    ]
    assert star.count_star_rows(warehouse)["times"] == 2


def test_backfill_matches_full_load_and_is_idempotent(warehouse, inputs):
    runs = backfill(warehouse, *inputs)
    assert [(run.folder, run.rows_added["songplays"]) for run in runs] == [
        ("2018/11/", 4),
        ("2018/12/", 2),
    ]
    assert read_stored_facts(warehouse) == EXPECTED_FACTS

    [rerun] = backfill(warehouse, *inputs, folders=["2018/11/"])
    assert rerun.events_staged == 4
    assert not any(rerun.rows_added.values())


def test_load_from_archive_matches_load_from_individual_files(
    spark, warehouse, inputs, tmp_path
):
    archive_path = str(tmp_path / "archive")
    write_json(tmp_path / "songs/A/B/0.json", {"song_id": "outdated"})
    assert main(["pack", "--songs", inputs[1], "--archive", archive_path]) == 0
    write_json(tmp_path / "songs/A/B/0.json", SONGS[0])
    assert main(["pack", "--songs", inputs[1], "--archive", archive_path]) == 0
    for songs_path in (archive_path, inputs[1]):
        load_files(warehouse, inputs[0], songs_path)
        assert (read_stored_facts(warehouse), star.count_star_rows(warehouse)) == (
            EXPECTED_FACTS,
            EXPECTED_COUNTS,
        )


def test_every_record_is_either_loaded_or_reported(spark, tmp_path):
    # Synthetic edge-case records, rotated so that each is the first line of one file and a later line of the others.
    valid_records = [
        '\ufeff{"ts": 1}',
        '\ufeff\ufeff{"ts": 2}',
        '{"ts": 3, "level": [1e6,1e6]}',
    ]
    invalid_records = ["\ufeffcut", f'{{"ts": {"9" * 1100}}}']
    records = [*valid_records, *invalid_records, "\ufeff"]
    file_names = ["a", "b", "c", "歌" * 30, "_" + "é" * 125, f"{'曲' * 40}/d"]
    lines = [
        {"file_key": f"log_data/{name}.json", "line_no": line_no, "line_text": record}
        for offset, name in enumerate(file_names)
        for line_no, record in enumerate(records[offset:] + records[:offset], 1)
    ]
    data_dir = write_feeds(tmp_path, log_lines=lines)

    loaded_df = queries.load_event_logs(spark, data_dir).groupBy("ts", "level").count()
    assert collect_sorted(loaded_df) == [
        (1, None, 6),
        (2, None, 6),
        (3, "[1e6,1e6]", 6),
    ]
    errors_df = (
        queries.load_errors(spark, data_dir).groupBy("reason", "raw_record").count()
    )
    assert collect_sorted(errors_df) == [
        ("invalid_value", invalid_records[1], 6),
        ("malformed_json", invalid_records[0], 6),
    ]
    run_stats = [
        run[:3] for run in collect_sorted(queries.backfill_by_month(spark, data_dir))
    ]
    assert run_stats == [("log_data/", 15, 10), (f"log_data/{'曲' * 40}/", 3, 2)]


def test_reset_empties_star_schema_and_preserves_other_tables(
    warehouse, inputs, tmp_path
):
    reset_star(warehouse)
    write_json(tmp_path / "logs/c.json", "made-up bad record")
    load_files(warehouse, *inputs, quarantine=True)
    for _ in range(2):
        reset_star(warehouse)
        assert star.count_star_rows(
            Warehouse(warehouse.spark, warehouse.location)
        ) == dict.fromkeys(EXPECTED_COUNTS, 0)
    assert staging.read_latest_errors(warehouse).count() == 1


def test_cli_runs_load_check_erase_and_export(spark, inputs, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "star")]
    write_json(
        tmp_path / "paths.json",
        {"jsonpaths": [*EVENT_SCHEMA.default_paths[:-1], "$.account.ids[0]"]},
    )
    write_json(tmp_path / "logs/c.json", "made-up bad record")
    load_args = [
        "load",
        *warehouse_args,
        "--logs",
        inputs[0],
        "--songs",
        inputs[1],
        "--event-paths",
        str(tmp_path / "paths.json"),
    ]

    assert main(load_args) == 1
    assert main([*load_args, "--quarantine"]) == 0
    warehouse = Warehouse(spark, warehouse_args[1])
    assert collect_sorted(warehouse.table(star.USERS).read().select("user_id")) == [
        (9,)
    ]

    assert main(["check", *warehouse_args]) == 0
    assert "malformed_json" in capsys.readouterr().out

    write_json(tmp_path / "ids.txt", "9")
    assert (
        main(["erase", *warehouse_args, "--user-ids", str(tmp_path / "ids.txt")]) == 0
    )
    assert main(["export", *warehouse_args, "--target", str(tmp_path / "out")]) == 0
    exported_df = spark.read.parquet(str(tmp_path / "out/songplays_by_month"))
    assert collect_sorted(exported_df.groupBy("year", "month").count()) == [
        (2018, 11, 2),
        (2018, 12, 3),
    ]


def test_cli_lists_and_runs_queries(spark, recorded_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(named_queries())
    assert (
        main(
            [
                "query",
                "count_rows",
                "--feeds",
                recorded_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2
