"""Streaming jobs produce correct tables when deliveries arrive out of order and a micro-batch is replayed."""

import os
import time
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from playmart.cli import main
from playmart.expected import expected_sql, with_shared_definitions
from playmart.plans import staging, star
from playmart.plans.queries import run_full_load
from playmart.schemas import EVENT_SCHEMA, SONG_SCHEMA
from playmart.sources import raw_files
from playmart.sources.feeds import Feeds
from playmart.streaming import activity, ingest, matches, queries, trends, users, visits
from playmart.streaming.replay import split_into_deliveries
from playmart.streaming.runner import read_deliveries
from tests.building import make_feed_table, collect_sorted, write_json
from tests.comparing import assert_same_table, run_sql


def run_and_crash(start_query) -> None:
    """Let a job write its next micro-batch, then fail it before the batch is committed to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, apply_batch):
        def apply_then_fail(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise OSError("power cut")

        return original_foreach_batch(writer, apply_then_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        start_query().awaitTermination()


@pytest.fixture
def rough_replay(spark, warehouse, odd_dir, tmp_path):
    """Run a job on the later half of the edge-case feeds, then on the earlier half with a crash and a retry."""
    feeds = Feeds(spark, odd_dir)

    def replay(job, schemas=(EVENT_SCHEMA,)):
        deliveries = {
            schema: split_into_deliveries(df, 2)
            for schema, df in zip(schemas, (feeds.log, feeds.catalog))
        }

        def start_query():
            return job(
                warehouse,
                *(read_deliveries(spark, str(tmp_path / s.table), s) for s in schemas),
            )

        for delivery_index in (1, 0):
            for schema in schemas:
                deliveries[schema][delivery_index].write.mode("append").parquet(
                    str(tmp_path / schema.table)
                )
            if delivery_index == 0:
                run_and_crash(start_query)
            start_query().awaitTermination()

    return replay


@pytest.mark.parametrize(
    ("job", "spec", "query"),
    [
        (
            activity.count_hourly,
            activity.HOURLY_ACTIVITY,
            queries.stream_hourly_activity,
        ),
        (trends.chart_trends, trends.TRENDING_SONGS, queries.stream_trending_songs),
        (visits.track_visits, visits.VISITS, queries.stream_user_visits),
        (
            users.attribute_upgrades,
            users.UPGRADE_ADVERTS,
            queries.stream_advert_upgrades,
        ),
    ],
)
def test_live_table_is_correct_after_out_of_order_replay(
    rough_replay, warehouse, odd_dir, job, spec, query
):
    rough_replay(job)
    assert_same_table(
        warehouse.table(spec).read(), run_sql(expected_sql(query), odd_dir)
    )


def test_live_users_are_correct_after_out_of_order_replay(
    rough_replay, warehouse, odd_dir
):
    rough_replay(users.track_users)
    assert_same_table(
        users.read_live_users(warehouse),
        run_sql(expected_sql(queries.stream_current_users), odd_dir),
    )


def test_catalog_matches_are_correct_after_out_of_order_replay(
    rough_replay, warehouse, odd_dir
):
    rough_replay(matches.match_streams, (EVENT_SCHEMA, SONG_SCHEMA))
    assert_same_table(
        matches.build_match_report(warehouse),
        run_sql(expected_sql(queries.stream_catalog_matches), odd_dir),
    )


def test_star_schema_is_correct_after_out_of_order_replay(
    spark, rough_replay, warehouse, odd_dir
):
    rough_replay(partial(ingest.feed_star, catalog=Feeds(spark, odd_dir).catalog))
    tables = star.read_star(warehouse)
    for table, definition in {
        "songplays": "facts",
        "users": "user_dimension",
        "times": "time_dimension",
    }.items():
        assert_same_table(
            tables[table].drop("songplay_id"),
            run_sql(with_shared_definitions(f"FROM {definition}"), odd_dir),
        )
    ids = collect_sorted(tables["songplays"].select("songplay_id"))
    assert ids == [(i,) for i in range(len(ids))]


def test_streamed_facts_match_batch_facts(spark, recorded_dir):
    streamed_df = queries.stream_songplays(spark, recorded_dir).drop("songplay_id")
    assert_same_table(
        streamed_df, run_sql(with_shared_definitions("FROM facts"), recorded_dir)
    )


def test_each_raw_record_is_ingested_exactly_once(spark, warehouse, tmp_path):
    def start_query():
        return ingest.ingest_logs(
            warehouse, raw_files.stream_raw_lines(spark, str(tmp_path / "logs"), 1)
        )

    for name in ("2020/11/a.json", "2020/12/b.json"):
        write_json(
            tmp_path / "logs" / name,
            {"userId": 1},
            {"userId": 1},
            "",
            "made-up bad record",
        )
    run_and_crash(start_query)
    start_query().awaitTermination()

    assert [
        row[1:3] for row in collect_sorted(ingest.build_ingest_report(warehouse))
    ] == [(2, 1), (2, 1)]
    quarantined_df = (
        warehouse.table(ingest.QUARANTINE)
        .read()
        .selectExpr("line_no", "faults[0].reason")
    )
    assert collect_sorted(quarantined_df) == [(4, "malformed_json")] * 2


def backdate_file(path) -> None:
    os.utime(path, (0, time.time() - 30 * 24 * 3600))


def test_delivery_with_old_modification_time_is_not_skipped(spark, warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    for user_id in (1, 2):
        pq.write_table(
            make_feed_table("log_events", [{"user_id": user_id, "ts": 1}]),
            tmp_path / f"inbox/{user_id}.parquet",
        )
        if user_id == 2:
            backdate_file(tmp_path / "inbox/2.parquet")
        query = users.track_users(
            warehouse, read_deliveries(spark, str(tmp_path / "inbox"), EVENT_SCHEMA)
        )
        query.awaitTermination()
        assert [progress.numInputRows for progress in query.recentProgress] == [1]
    assert [row[0] for row in collect_sorted(users.read_live_users(warehouse))] == [
        1,
        2,
    ]


def test_raw_files_are_loaded_exactly_once_despite_old_mtime_and_crash(
    warehouse, tmp_path
):
    logs_dir = str(tmp_path / "logs")
    songs_dir = str(tmp_path / "songs")
    write_json(
        tmp_path / "songs/a.json", {"song_id": "S1", "title": "A", "duration": 1}
    )
    write_json(tmp_path / "songs/b.json", "made-up bad record")
    write_json(
        tmp_path / "logs/2020/12/new.json", {"ts": 2, "userId": 1}, "made-up bad record"
    )
    run_and_crash(lambda: ingest.follow_files(warehouse, logs_dir, songs_dir))

    write_json(
        tmp_path / "logs/2020/11/old.json",
        {"ts": 1, "song": "A", "length": 1},
        {"ts": 2, "userId": 1},
        "[]",
    )
    backdate_file(tmp_path / "logs/2020/11/old.json")
    assert (
        main(
            [
                "follow",
                "--warehouse",
                warehouse.location,
                "--logs",
                logs_dir,
                "--songs",
                songs_dir,
            ]
        )
        == 0
    )

    assert collect_sorted(
        warehouse.table(star.SONGPLAYS).read().select("songplay_id", "song_id")
    ) == [(0, None), (1, "S1")]
    assert star.count_star_rows(warehouse) == {
        "songplays": 2,
        "users": 1,
        "times": 2,
        "songs": 1,
        "artists": 1,
    }
    errors = collect_sorted(
        staging.read_latest_errors(warehouse).select("file_key", "line_no")
    )
    assert errors == [("2020/11/old.json", 3), ("2020/12/new.json", 2), ("b.json", 1)]


def test_streamed_raw_files_match_full_load(spark, odd_dir):
    actual = queries.stream_raw_logs_to_star(spark, odd_dir).toArrow()
    expected = run_sql(expected_sql(run_full_load), odd_dir)
    assert_same_table(
        actual.drop_columns("songplay_id"), expected.drop_columns("songplay_id")
    )
    assert len(actual["songplay_id"].unique()) == actual.num_rows
