"""Plays of popular songs (hot keys) are joined to a large catalog without a shuffle."""

from functools import partial

import pytest

from playmart.operators.joins import lookup_join, two_tier_join
from playmart.plans import load, star
from playmart.session import session_settings
from tests.building import collect_sorted


@pytest.fixture(autouse=True)
def small_broadcasts(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "16k",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def count_shuffled_rows(plan) -> int:
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_only_rows_with_cold_keys_are_shuffled(spark):
    df = spark.range(0, 20_000, 1, 4).selectExpr(
        "id", "if(id % 10 = 0, id + 10, nullif(id % 4, 3) - 1) AS key"
    )
    lookup_df = spark.range(6000).selectExpr("id DIV 2 AS key", "id AS value")
    joined_df = two_tier_join(df, lookup_df, ["key"], min_bytes=0)
    assert collect_sorted(joined_df) == collect_sorted(
        lookup_join(df, lookup_df, ["key"])
    )
    assert (
        count_shuffled_rows(joined_df._jdf.queryExecution().executedPlan())
        == 2000 + 6000
    )


def test_hot_key_with_too_many_lookup_rows_is_not_broadcast(spark):
    df = spark.range(2000).selectExpr("id", "id % 2 AS key")
    lookup_df = spark.range(20_000).selectExpr("id % 2 AS key", "xxhash64(id) AS value")
    joined_df = two_tier_join(df, lookup_df, ["key"], min_bytes=0)
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_fact_load_is_idempotent_across_both_tiers(spark, warehouse, monkeypatch):
    monkeypatch.setattr(star, "two_tier_join", partial(two_tier_join, min_bytes=0))
    duration_expr = "CAST(1 AS decimal(10,6))"
    events = spark.range(0, 4000, 1, 4).selectExpr(
        "CAST(id DIV 8 AS decimal(13,0)) AS ts",
        "string(if(id % 10 = 0, id, nullif(id % 3, 2))) AS song",
        f"{duration_expr} AS length",
        *(f"1L AS {name}" for name in ("user_id", "session_id")),
        *(f"'x' AS {name}" for name in ("level", "location", "user_agent")),
    )
    catalog = spark.range(4000).selectExpr(
        "string(id DIV 2) AS title",
        f"{duration_expr} AS duration",
        "string(id) AS song_id",
        "'A' AS artist_id",
    )
    expected = collect_sorted(star.songplay_rows(events, catalog).distinct())
    for _ in range(2):
        load.append_songplays(warehouse, events, catalog)
        assert collect_sorted(warehouse.table(star.SONGPLAYS).read()) == [
            (i, *fact) for i, fact in enumerate(expected)
        ]
