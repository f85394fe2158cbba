"""Tests for the physical plan properties that let jobs scale to large and skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, spark_partition_id

from playmart import Warehouse
from playmart.matching import coverage
from playmart.operators import sizing
from playmart.operators.joins import lookup_join, splittable_join
from playmart.operators.ordering import top_per_group
from playmart.operators.sets import missing_rows
from playmart.plans import layout, load, star
from playmart.plans.queries import create_loaded_warehouse
from playmart.reports import queries as reports
from playmart.schemas import EVENT_SCHEMA
from playmart.session import session_settings
from playmart.sources.feeds import Feeds
from playmart.sources.validation import drop_rejected_records
from tests.building import make_catalog_df, make_log_df, collect_sorted


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.fixture(scope="module")
def feeds(spark, recorded_dir):
    return Feeds(spark, recorded_dir)


@pytest.fixture(scope="module")
def bucketed(feeds):
    return create_loaded_warehouse(feeds, buckets=4)


def test_catalog_is_broadcast_only_below_threshold(spark, feeds):
    assert "BroadcastHashJoin" in get_executed_plan(
        star.songplay_rows(feeds.log, feeds.catalog)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in get_executed_plan(
            star.songplay_rows(feeds.log, feeds.catalog)
        )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("ts", ["id", "0"])
def test_hot_and_null_song_keys_are_spread_across_partitions(spark, ts):
    song_expr = "CASE id % 3 WHEN 0 THEN 'Hit' WHEN 1 THEN string(id) END AS song"
    events_df = spark.range(0, 90_000, 1, 32).selectExpr(
        f"{ts} AS ts", song_expr, "CAST(100 AS decimal(10,6)) AS length"
    )
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = star.with_song_ids(
            events_df,
            make_catalog_df(spark, [{"title": "Hit", "duration": 100, "song_id": "S"}]),
        )
        partition_counts = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), count("song_id"))
            .collect()
        )
    assert sum(row[2] for row in partition_counts) == 30_000
    assert max(row[1] for row in partition_counts) < 9_000


@pytest.mark.usefixtures("no_broadcasts")
def test_aqe_splits_skewed_partitions_in_join_with_group_totals(spark):
    df = spark.range(0, 60_000, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) AS key"
    )
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, settings):
        assert "skew=true" in get_executed_plan(
            splittable_join(df, df.groupBy("key").count(), ["key"])
        )


@pytest.mark.usefixtures("no_broadcasts")
def test_salted_join_preserves_predicate_pushdown(feeds):
    plan = get_executed_plan(
        star.with_song_ids(feeds.log, feeds.catalog)
        .filter("user_id IS NOT NULL")
        .select("song_id")
    )
    assert "_salt" in plan and "PushedFilters: [IsNotNull(user_id)]" in plan


@pytest.mark.usefixtures("no_broadcasts")
def test_uniformly_distributed_keys_are_not_salted(spark):
    df = spark.range(50_000).selectExpr("id % 100 AS key")
    assert "_salt" not in get_executed_plan(
        lookup_join(df, spark.range(3).toDF("key"), ["key"], "inner")
    )


def test_bucket_and_shard_counts_scale_with_input_size(spark):
    small_df = spark.range(10)
    large_df = spark.range(2**42)
    assert (sizing.buckets_for(small_df), sizing.buckets_for(large_df)) == (
        spark.sparkContext.defaultParallelism,
        2**15 + 1,
    )
    assert (
        sizing.estimate_shard_count(small_df),
        sizing.estimate_shard_count(large_df),
    ) == (8, 520)


def test_missing_rows_shuffles_once_and_prunes_columns(feeds):
    plan = get_executed_plan(
        missing_rows(star.user_rows(feeds.log), feeds.log.filter("status = 200"))
    )
    assert count_shuffles(plan) == 1
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
    assert "user_agent" not in plan


def test_top_per_group_applies_partial_limit_before_ranking(feeds):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(top_per_group(feeds.log, ["level"], ["ts"], 5, "rank")),
    )


def test_subpartitioned_window_scans_log_once(spark, recorded_dir):
    assert (
        get_executed_plan(reports.page_transitions(spark, recorded_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_records_are_parsed_once_without_python_udfs(feeds):
    plan = get_executed_plan(drop_rejected_records(feeds.raw_log, EVENT_SCHEMA))
    assert plan.count("parseJson(concat(") == 1
    assert "Python" not in plan


@pytest.mark.usefixtures("no_broadcasts")
def test_bucketed_facts_join_time_dimension_without_shuffle(bucketed):
    assert count_shuffles(get_executed_plan(layout.facts_with_calendar(bucketed))) == 0


@pytest.mark.parametrize("widen", [layout.wide_facts, layout.facts_with_fan_out])
def test_facts_use_single_join_for_large_song_and_artist_dimensions(
    spark, bucketed, widen
):
    broadcast_rows = collect_sorted(widen(bucketed))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        wide_df = widen(bucketed)
        # One join each for the time dimension, the user dimension, and the combined song and artist dimensions.
        assert get_executed_plan(wide_df).count("SortMergeJoin") == 3
        assert collect_sorted(wide_df) == broadcast_rows


@pytest.mark.usefixtures("no_broadcasts")
def test_bucketed_join_falls_back_to_salting_for_hot_timestamp(spark, feeds, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), buckets=8)
    load.append_songplays(
        warehouse,
        feeds.log.withColumn("ts", expr("if(level = 'free', 0, ts)")),
        feeds.catalog,
    )
    load.append_times(warehouse)
    assert "_salt" in get_executed_plan(layout.facts_with_calendar(warehouse))


def test_existing_facts_are_pruned_to_batch_month_partitions(feeds, bucketed):
    december_df = star.start_times(feeds.log).filter("month(start_time) = 12")
    existing_df = bucketed.table(star.SONGPLAYS).read_around(december_df)
    assert "InMemoryFileIndex(1 paths)" in get_executed_plan(existing_df)


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_small_batch_is_deduplicated_without_shuffling_existing_facts(
    spark, feeds, bucketed, broadcast_threshold
):
    duplicate_rows = feeds.log.filter("ts IS NULL").take(1) + feeds.log.filter(
        "ts IS NOT NULL"
    ).take(3)
    batch_df = make_log_df(spark, [row.asDict() for row in duplicate_rows])
    songplays = bucketed.table(star.SONGPLAYS)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        existing_df = load.read_facts_for_deduplication(songplays, batch_df)
        assert count_shuffles(get_executed_plan(existing_df)) <= 1
        assert existing_df.count() < songplays.read().count() / 100
        assert (
            collect_sorted(
                missing_rows(star.songplay_rows(batch_df, feeds.catalog), existing_df)
            )
            == []
        )


@pytest.mark.usefixtures("no_broadcasts")
def test_unmatched_plays_prunes_columns_before_shuffle(spark, capsys):
    play = {"page": "NextSong", "song": "T", "length": 2, "user_id": 1}
    log_df = make_log_df(
        spark,
        [
            play,
            play,
            play | {"user_agent": "other"},
            play | {"length": 1},
            play | {"length": None},
        ],
    )
    catalog_df = make_catalog_df(spark, [{"title": "T", "duration": 1}] * 2)
    coverage._unmatched_plays(log_df.localCheckpoint(), catalog_df).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\n(Input .*)", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "user_agent" in columns for columns in shuffle_inputs
    )
    assert collect_sorted(coverage.unmatched_demand(log_df, catalog_df)) == [
        (None, "T", 3, 1, None, True)
    ]
