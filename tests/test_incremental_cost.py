"""Test that a small batch after a large historical load reads and rewrites only a small fraction of the stored files."""

from functools import partial
from pathlib import Path

import pytest

from playmart import Warehouse, load_rows
from playmart.functions.timestamps import DAY_MS
from playmart.maintenance import users
from playmart.plans import load, star
from playmart.schemas import EVENT_SCHEMA, SONG_SCHEMA
from playmart.sources import merged
from playmart.sources.warehouse import Table
from playmart.streaming import ingest, matches, trends, visits
from playmart.streaming.runner import read_deliveries
from playmart.streaming.users import track_users
from tests.building import make_catalog_df, make_log_df, collect_sorted


def make_play(user_id: int, days: int) -> dict:
    song_fields = {
        "page": "NextSong",
        "artist": "A",
        "song": f"S{user_id}",
        "length": 1,
    }
    return {"user_id": user_id, "ts": days * DAY_MS, "level": "free"} | song_fields


HISTORICAL_EVENTS = [make_play(user_id, user_id % 36 * 10) for user_id in range(3000)]
INCREMENTAL_EVENTS = [make_play(35, 350) | {"ts": 350 * DAY_MS + 1, "level": "paid"}]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), shards=16)


def measure_file_io_fractions(directory: Path, operation) -> tuple[float, float]:
    """Run `operation` and return the fractions of existing Parquet files that it reads and replaces."""
    files_before = {path.resolve() for path in directory.rglob("*.parquet")}
    files_read = set()
    original_read = Table.read

    def spy_read(table, partitions=None):
        df = original_read(table, partitions)
        files_read.update(Path(uri.removeprefix("file://")) for uri in df.inputFiles())
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "read", spy_read)
        operation()
    return len(files_read & files_before) / len(files_before), sum(
        not path.exists() for path in files_before
    ) / len(files_before)


@pytest.mark.parametrize(
    "job",
    [track_users, visits.track_visits, trends.chart_trends, matches.match_streams],
)
def test_micro_batch_reads_and_rewrites_few_files(spark, warehouse, tmp_path, job):
    def process_batch(events: list[dict]) -> None:
        feeds = {EVENT_SCHEMA: make_log_df(spark, events)}
        if job is matches.match_streams:
            feeds[SONG_SCHEMA] = make_catalog_df(
                spark, [{"song_id": "X", "title": events[0]["song"], "duration": 1}]
            )
        for schema, df in feeds.items():
            df.write.mode("append").parquet(str(tmp_path / schema.table))
        job(
            warehouse,
            *(
                read_deliveries(spark, str(tmp_path / feed_schema.table), feed_schema)
                for feed_schema in feeds
            ),
        ).awaitTermination()

    process_batch(HISTORICAL_EVENTS)
    assert (
        max(
            measure_file_io_fractions(
                tmp_path / "warehouse", partial(process_batch, INCREMENTAL_EVENTS)
            )
        )
        < 0.15
    )


def test_running_ingest_stream_reads_and_rewrites_few_files(spark, warehouse, tmp_path):
    def process_batch(events: list[dict]) -> None:
        make_log_df(spark, events).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        query.processAllAvailable()

    (tmp_path / "inbox").mkdir()
    stream_df = read_deliveries(spark, str(tmp_path / "inbox"), EVENT_SCHEMA)
    query = ingest.feed_star(
        warehouse, stream_df, make_catalog_df(spark, []), "100 milliseconds"
    )
    try:
        process_batch(HISTORICAL_EVENTS)
        assert (
            max(
                measure_file_io_fractions(
                    tmp_path / "warehouse", partial(process_batch, INCREMENTAL_EVENTS)
                )
            )
            < 0.15
        )
    finally:
        query.stop()
    assert collect_sorted(
        warehouse.table(star.SONGPLAYS).read().filter("level = 'paid'")
    )[0][0] == len(HISTORICAL_EVENTS)


def test_level_change_reads_and_rewrites_few_files(spark, warehouse, tmp_path):
    users.merge_level_history(warehouse, make_log_df(spark, HISTORICAL_EVENTS))
    merge = partial(
        users.merge_level_history, warehouse, make_log_df(spark, INCREMENTAL_EVENTS)
    )
    assert max(measure_file_io_fractions(tmp_path / "warehouse", merge)) < 0.05
    assert [
        row[2]
        for row in collect_sorted(
            users.read_level_history(warehouse).filter("user_id = 35")
        )
    ] == ["free", "paid"]


def test_updates_to_all_shards_are_appended_then_compacted_at_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged, "MAX_PENDING_WRITES", 2)
    warehouse = Warehouse(spark, str(tmp_path), shards=2)
    all_users_df = (
        make_log_df(spark, HISTORICAL_EVENTS[:1])
        .drop("user_id")
        .selectExpr("*", "explode(sequence(1L, 50000L)) AS user_id")
    )
    users.merge_current_users(warehouse, all_users_df, 1)
    for batch_id, expected_rewrite_fraction in ((2, 0), (3, 1)):
        batch_df = make_log_df(
            spark, [make_play(user_id, batch_id) for user_id in range(30)]
        )
        merge = partial(users.merge_current_users, warehouse, batch_df, batch_id)
        assert (
            measure_file_io_fractions(tmp_path, merge)[1] == expected_rewrite_fraction
        )
        assert (
            users.read_current_users(warehouse, batch_id)
            .filter("last_action <> 'unchanged'")
            .count()
            == 30
        )
    assert warehouse.table(users.CURRENT_USERS).read().count() == 50_001


def test_append_times_checks_only_months_changed_in_either_table(
    spark, warehouse, monkeypatch
):
    load_rows(
        warehouse, make_log_df(spark, HISTORICAL_EVENTS), make_catalog_df(spark, [])
    )
    load.append_songplays(
        warehouse, make_log_df(spark, INCREMENTAL_EVENTS), make_catalog_df(spark, [])
    )
    times_table = warehouse.table(star.TIMES)
    captured_dfs = []
    times_table.delete(star.start_times(make_log_df(spark, HISTORICAL_EVENTS[:1])))

    original_missing_rows = load.missing_rows
    monkeypatch.setattr(
        load,
        "missing_rows",
        lambda facts_df, stored_df: captured_dfs.append(facts_df)
        or original_missing_rows(facts_df, stored_df),
    )
    for _ in range(2):
        load.append_times(warehouse)
    [facts_df] = captured_dfs
    assert times_table.partitions_of(facts_df) == {("197001",), ("197012",)}
    assert times_table.read().count() == 37
