"""Test that maintenance jobs update the stored tables correctly and are idempotent."""

from datetime import date, datetime

import pytest

from playmart import Warehouse, load_rows
from playmart.expected import with_shared_definitions
from playmart.functions.timestamps import DAY_MS, epoch_ms
from playmart.maintenance import compaction, export, facts, queries, summary, users
from playmart.plans import load, star
from tests.building import make_catalog_df, make_log_df, collect_sorted
from tests.comparing import assert_same_table, run_sql


def read_stored_facts(warehouse, *columns):
    return collect_sorted(
        warehouse.table(star.SONGPLAYS).read().select("songplay_id", *columns)
    )


def test_late_event_never_overwrites_a_newer_user_row(spark, warehouse):
    first_batch_df = make_log_df(
        spark,
        [{"user_id": user_id, "ts": 10, "level": "paid"} for user_id in (1, 2, 3)],
    )
    second_batch_df = make_log_df(
        spark,
        [
            {"user_id": 1, "ts": 5, "level": "free"},
            {"user_id": 2, "ts": 20},
            {"user_id": 3, "ts": 10, "level": "paid", "item_in_session": 4},
            {"user_id": 4, "level": "free"},
        ],
    )
    users.merge_current_users(warehouse, first_batch_df, 1)
    for _ in range(2):
        users.merge_current_users(warehouse, second_batch_df, 2)
        assert collect_sorted(
            users.read_current_users(warehouse, 2).select(
                "user_id", "level", "last_action"
            )
        ) == [
            (1, "paid", "unchanged"),
            (2, None, "updated"),
            (3, "paid", "unchanged"),
            (4, "free", "inserted"),
        ]


def test_late_events_split_and_merge_level_periods(spark, warehouse):
    def merge(*level_events):
        batch_df = make_log_df(
            spark,
            [
                {"user_id": 1, "ts": day * DAY_MS, "level": level}
                for day, level in level_events
            ],
        )
        users.merge_level_history(warehouse, batch_df)
        periods = collect_sorted(users.read_level_history(warehouse))
        return [
            (level, epoch_ms(start) // DAY_MS, is_current)
            for _, _, level, start, _, is_current in periods
        ]

    assert merge((1, "free"), (4, "free"), (6, "paid")) == [
        ("free", 1, False),
        ("paid", 6, True),
    ]
    assert merge((2, "paid")) == [
        ("free", 1, False),
        ("paid", 2, False),
        ("free", 4, False),
        ("paid", 6, True),
    ]
    assert merge((2, "paid"), (4, "paid")) == [("free", 1, False), ("paid", 2, True)]


def test_rematch_preserves_ids_and_facts_that_remain_unmatched(spark, warehouse):
    events_df = make_log_df(
        spark,
        [
            {"ts": 1, "song": "Old", "length": 100},
            {"ts": 2, "song": "New", "length": 100},
            {"ts": 2, "page": "Home"},
            {"ts": 40 * DAY_MS, "song": "New", "length": 100},
        ],
    )
    initial_catalog_df = make_catalog_df(
        spark, [{"song_id": "S1", "title": "Old", "duration": 100}]
    )
    late_catalog_df = make_catalog_df(
        spark, [{"song_id": "S2", "title": "New", "duration": 100}]
    )
    load.append_songplays(warehouse, events_df, initial_catalog_df)

    for expected_changes in (3, 0):
        assert (
            facts.rematch(
                warehouse, events_df, initial_catalog_df, late_catalog_df
            ).count()
            == expected_changes
        )
        assert read_stored_facts(warehouse, "song_id") == [
            (0, "S1"),
            (1, None),
            (3, "S2"),
            (4, "S2"),
        ]


def test_erasure_removes_user_from_bucketed_table_files_and_export(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "star"), buckets=2)
    export_warehouse = Warehouse(spark, str(tmp_path / "out"))
    events_df = make_log_df(
        spark,
        [
            {"user_id": 1},
            {"user_id": 1, "ts": 1},
            {"user_id": 2, "ts": 1},
            {"ts": 2, "page": "Close Account"},
            {"user_id": 1, "ts": 40 * DAY_MS, "page": "Close Account"},
        ],
    )
    load_rows(warehouse, events_df, make_catalog_df(spark, []))
    assert export.export_facts(warehouse, export_warehouse).count() == 3

    for _ in range(2):
        facts.erase_users(warehouse, facts.get_closed_account_ids(events_df))
        assert read_stored_facts(warehouse, "user_id") == [(2, 2), (3, None)]
        assert star.count_star_rows(warehouse) == {
            "songplays": 2,
            "users": 1,
            "times": 2,
            "songs": 0,
            "artists": 0,
        }

    manifest_df = export.export_facts(warehouse, export_warehouse)
    assert collect_sorted(manifest_df.select("year", "month", "fact_rows")) == [
        (1970, 1, 2)
    ]
    for table_dir in ("star/songplays", "star/users", "out/songplays_by_month"):
        assert (
            spark.read.parquet(str(tmp_path / table_dir))
            .filter("user_id = 1")
            .isEmpty()
        )


def test_erased_fact_ids_are_not_reused(spark, warehouse):
    load_rows(
        warehouse,
        make_log_df(spark, [{"user_id": 1, "ts": 1}, {"user_id": 2, "ts": 2}]),
        make_catalog_df(spark, []),
    )
    facts.erase_users(warehouse, spark.range(2, 3).toDF("user_id"))
    for user_id in (3, 4):
        load.append_songplays(
            warehouse,
            make_log_df(spark, [{"user_id": user_id}]),
            make_catalog_df(spark, []),
        )
    assert read_stored_facts(warehouse, "user_id") == [(0, 1), (2, 3), (3, 4)]


def test_refresh_rewrites_only_date_partitions_with_new_events(
    spark, warehouse, tmp_path
):
    since = datetime(2021, 1, 1)
    first_batch = [{"ts": day * DAY_MS, "user_id": 1} for day in range(3)]
    second_batch = [
        first_batch[0] | {"delivered_at": since},
        {"ts": DAY_MS + 1, "user_id": 1, "delivered_at": since},
    ]
    summary.refresh_summary(warehouse, make_log_df(spark, first_batch))
    files_before = set(tmp_path.rglob("*.parquet"))

    for _ in range(2):
        summary.refresh_summary(
            warehouse, make_log_df(spark, first_batch + second_batch), since
        )
        summary_df = (
            warehouse.table(summary.DAILY_SUMMARY)
            .read()
            .select("event_date", "events", "users")
        )
        assert collect_sorted(summary_df) == [
            (date(1970, 1, 1), 1, 1),
            (date(1970, 1, 2), 2, 1),
            (date(1970, 1, 3), 1, 1),
        ]
    assert {path.parent.name for path in files_before if not path.exists()} == {
        "calendar_day=1970-01-02"
    }


@pytest.mark.parametrize("buckets", [None, 2])
def test_compaction_preserves_facts_and_skips_already_compact_partitions(
    spark, tmp_path, buckets
):
    warehouse = Warehouse(spark, str(tmp_path), buckets=buckets)
    for user_id in range(3):
        events = [
            {"user_id": user_id, "ts": 1},
            {"user_id": user_id},
            {"ts": 40 * DAY_MS},
        ]
        load.append_songplays(
            warehouse, make_log_df(spark, events), make_catalog_df(spark, [])
        )
    table = warehouse.table(star.SONGPLAYS)
    rows_before = collect_sorted(table.read())
    files_before = set(tmp_path.rglob("*.parquet"))

    compaction.compact(table)
    assert collect_sorted(table.read()) == rows_before
    assert collect_sorted(compaction.get_partition_stats(table).drop("bytes")) == [
        (None, 3, 1),
        ("197001", 3, 1),
        ("197002", 1, 1),
    ]
    assert {path.parent.name for path in files_before if path.exists()} == {
        "year_month=197002"
    }


def test_compacted_fact_table_has_one_file_per_month(spark, odd_dir):
    monthly_stats_sql = """SELECT strftime(start_time, '%Y%m') AS year_month, count(*) AS row_count, 1::BIGINT AS files
                FROM facts GROUP BY ALL"""
    expected = run_sql(with_shared_definitions(monthly_stats_sql), odd_dir)
    assert_same_table(queries.compact_songplays(spark, odd_dir).drop("bytes"), expected)
