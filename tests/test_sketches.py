"""Tests that sketch estimates stay within their stated error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from playmart.expected import with_shared_definitions
from playmart.functions.timestamps import DAY_MS
from playmart.reports import queries, sketches
from tests.building import collect_sorted
from tests.comparing import assert_same_table, run_sql


def test_distinct_listener_counts_are_exact_at_low_cardinality(spark, odd_dir):
    expected_sql = """
        SELECT artist, date_trunc('month', event_date)::DATE AS month_start, count(DISTINCT user_id) AS listeners
        FROM unique_plays WHERE artist IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
        GROUP BY artist, ROLLUP (month_start)
    """
    assert_same_table(
        queries.approx_distinct_listeners(spark, odd_dir),
        run_sql(with_shared_definitions(expected_sql), odd_dir),
    )


def test_sketches_merge_across_batches_and_months_in_bounded_space(spark, warehouse):
    for first_user_id, day in [(0, 0), (50_000, 1), (100_000, 40)]:
        plays_df = spark.range(first_user_id, first_user_id + 100_000).selectExpr(
            "id AS user_id",
            "'Ann' AS artist",
            "'NextSong' AS page",
            f"{day * DAY_MS} AS ts",
        )
        sketches.update_audience_sketches(warehouse, plays_df)

    estimates = [
        row[2] for row in collect_sorted(sketches.audience_estimates(warehouse))
    ]
    assert estimates == pytest.approx([200_000, 150_000, 100_000], rel=0.03)
    assert all(
        len(row.sketch) < 17_000
        for row in warehouse.table(sketches.AUDIENCE_SKETCHES).read().collect()
    )


@pytest.mark.parametrize("feeds", ["recorded_dir", "odd_dir"])
def test_session_quantiles_are_observed_durations_within_rank_error(
    spark, request, feeds
):
    data_dir = request.getfixturevalue(feeds)
    durations_by_week = defaultdict(list)
    sessions_sql = """
        SELECT date_trunc('week', min(event_date))::DATE AS week, (max(ts) - min(ts))::BIGINT AS length
        FROM unique_events WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
        GROUP BY user_id, session_id
    """
    for session in run_sql(with_shared_definitions(sessions_sql), data_dir).to_pylist():
        for week in (session["week"], None):
            durations_by_week[week].append(session["length"])

    rows = queries.approx_session_quantiles(spark, data_dir).collect()
    assert {row.week_start: row.sessions for row in rows} == {
        week: len(values) for week, values in durations_by_week.items()
    }
    for week, _, *estimates in rows:
        values = np.array(durations_by_week[week])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (
                np.mean(values < estimate) - 0.001
                <= quantile
                <= np.mean(values <= estimate) + 0.001
            )


def test_finds_heavy_hitters_in_long_tailed_data(spark):
    value_expr = "CASE WHEN id % 500 = 0 THEN -1 WHEN id > 199000 THEN NULL WHEN id < 300 THEN -2 ELSE id END AS value"
    heavy_hitters_df = sketches.find_heavy_hitters(
        spark.range(0, 200_000, 1, 16).selectExpr(value_expr), ["value"]
    )
    assert collect_sorted(heavy_hitters_df) == [
        ("value", None, 998, 200_000),
        ("value", "-1", 400, 200_000),
    ]
