"""Tests that jobs sharing an input parse it only once. All records, including the invalid ones, are synthetic."""

import json
from collections import Counter

import pytest

from playmart import RejectedRecordsError, Warehouse, load_files
from playmart.maintenance.migration import add_fact_columns, validate_logs
from playmart.maintenance.queries import NEW_FACT_COLUMNS, migrate_fact_schema
from playmart.plans import staging, star
from playmart.plans.queries import run_strict_load
from playmart.schemas import SONG_SCHEMA
from playmart.sources import archive, scratch
from tests.building import collect_sorted, write_feeds, write_json

SONG = {"song_id": "S", "artist_id": "A", "title": "T", "duration": 1}
PLAY = {"ts": 1, "userId": 1, "song": "T", "length": 1}


@pytest.fixture
def parses(monkeypatch) -> list[str]:
    """Record the staging table name each time raw records are parsed."""
    parsed_tables = []
    original_screen = staging.screen

    def spy_screen(records, schema, paths):
        parsed_tables.append(schema.table)
        return original_screen(records, schema, paths)

    monkeypatch.setattr(staging, "screen", spy_screen)
    return parsed_tables


def write_raw_feeds(
    output_dir, log_lines: list[dict | str], songs: list[dict | str]
) -> str:
    def enumerate_serialized(records):
        return enumerate(
            (
                record if isinstance(record, str) else json.dumps(record)
                for record in records
            ),
            1,
        )

    return write_feeds(
        output_dir,
        log_lines=[
            {"file_key": "a.json", "line_no": i, "line_text": text}
            for i, text in enumerate_serialized(log_lines)
        ],
        song_files=[
            {"file_key": f"{i}.json", "body": text}
            for i, text in enumerate_serialized(songs)
        ],
    )


def test_strict_loads_parse_each_input_version_once(spark, tmp_path, parses):
    feeds_dir = write_raw_feeds(
        tmp_path / "feeds", [PLAY, PLAY, {}, "", "{", "{"], [SONG, SONG, {}, "", "["]
    )
    assert collect_sorted(run_strict_load(spark, feeds_dir)) == [
        (1, "staging_events", 2, 0, 0, 0, 0, 0),
        (2, "staging_songs", 1, 0, 0, 0, 0, 0),
        (3, None, 0, 2, 2, 1, 2, 2),
    ]
    assert Counter(parses) == {"staging_events": 2, "staging_songs": 2}


def test_each_failed_load_logs_shared_validation_errors_and_cleans_up_staged_files(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path / "scratch"))
    logs_dir = str(tmp_path / "logs")
    songs_dir = str(tmp_path / "songs")
    write_json(tmp_path / "logs/a.json", PLAY)
    write_json(tmp_path / "songs/a.json", "{")
    validated_inputs = {
        songs_dir: staging.validate_for_warehouse(
            warehouse, archive.read_song_files(spark, songs_dir), SONG_SCHEMA
        )
    }
    initial_scratch_paths = set((tmp_path / "scratch").rglob("*"))
    for _ in range(2):
        with pytest.raises(RejectedRecordsError, match="1 records for staging_songs"):
            load_files(warehouse, logs_dir, songs_dir, checked=validated_inputs)
        assert set((tmp_path / "scratch").rglob("*")) == initial_scratch_paths
    assert (
        collect_sorted(
            staging.read_latest_errors(warehouse).select("file_key", "reason")
        )
        == [("a.json", "malformed_json")] * 2
    )
    assert not any(star.count_star_rows(warehouse).values())


def test_load_and_migration_parse_logs_once(spark, tmp_path, parses):
    log_lines = [
        PLAY | {"page": "b", "client": {"app": "one"}},
        PLAY | {"page": "a"},
        PLAY | {"page": "", "gender": "MF"},
    ]
    feeds_dir = write_raw_feeds(
        tmp_path / "feeds",
        [*log_lines, {"page": ""}, {"page": ""}, {}, "", "{"],
        [SONG, SONG],
    )
    facts_df = migrate_fact_schema(spark, feeds_dir).select(
        "songplay_id", "song_id", "page", "app"
    )
    assert collect_sorted(facts_df) == [(0, None, "", None), (1, "S", "a", "one")]
    assert Counter(parses) == {"staging_events": 1, "staging_songs": 1}


def test_shared_and_separate_parsing_produce_identical_star_tables(
    spark, warehouse, tmp_path
):
    logs_dir = str(tmp_path / "logs")
    songs_dir = str(tmp_path / "songs")
    edge_cases = [
        '{"ts": 2e0, "level": 1.50, "client": {"app": 1.50}}',
        {"TS": 3, "location": [1], "client": None},
    ]
    write_json(
        tmp_path / "logs/a.json",
        PLAY,
        PLAY,
        *edge_cases,
        {"ts": "", "userId": "", "Page": "p", "client": "c"},
        "{",
    )
    write_json(tmp_path / "songs/a.json", SONG | {"song_id": None})
    baseline_warehouse = Warehouse(spark, str(tmp_path / "separate"))
    validated_logs = validate_logs(warehouse, NEW_FACT_COLUMNS, logs_dir)

    def collect_tables(mart: Warehouse) -> dict:
        return {name: collect_sorted(df) for name, df in star.read_star(mart).items()}

    load_files(
        warehouse,
        logs_dir,
        songs_dir,
        quarantine=True,
        checked={logs_dir: validated_logs},
    )
    load_files(baseline_warehouse, logs_dir, songs_dir, quarantine=True)
    assert collect_tables(warehouse) == collect_tables(baseline_warehouse)
    add_fact_columns(warehouse, NEW_FACT_COLUMNS, logs_dir, checked=validated_logs)
    add_fact_columns(baseline_warehouse, NEW_FACT_COLUMNS, logs_dir)
    assert collect_tables(warehouse) == collect_tables(baseline_warehouse)
