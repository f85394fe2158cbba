"""Tests that the models beat simple baselines on holdout data, avoid data leakage, and handle edge cases."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from playmart.expected import with_shared_definitions
from playmart.functions.timestamps import DAY_MS, HOUR_MS, epoch_ms
from playmart.models import (
    churn,
    forecast,
    queries,
    recommender,
    release_year,
    segments,
)
from playmart.plans.star import with_song_ids
from playmart.sources.feeds import DEFAULT_CUTOFF, Feeds
from playmart.sources.scratch import create_local_df
from tests.building import make_catalog_df, make_log_df, collect_sorted
from tests.comparing import run_sql

CUTOFF_MS = epoch_ms(DEFAULT_CUTOFF)


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(with_shared_definitions(statement), data_dir).to_pylist()
    ]


def heard(data_dir: str, period_filter: str) -> dict[int, set[str]]:
    songs_by_user = defaultdict(set)
    not_null_filter = "user_id IS NOT NULL AND song_id IS NOT NULL"
    for user_id, song_id in fetch_sql_rows(
        f"SELECT user_id, song_id FROM facts WHERE {not_null_filter} AND {period_filter}",
        data_dir,
    ):
        songs_by_user[user_id].add(song_id)
    return songs_by_user


def compute_roc_auc(positive_scores, negative_scores) -> float:
    """Return the area under the ROC curve."""
    return float(
        np.mean(
            (
                np.sign(
                    np.subtract.outer(
                        np.asarray(positive_scores), np.asarray(negative_scores)
                    )
                )
                + 1
            )
            / 2
        )
    )


def test_recommendations_beat_popularity_baseline(spark, recorded_dir):
    train = heard(recorded_dir, "start_time < '2021-01-01'")
    holdout = heard(recorded_dir, "start_time >= '2021-01-01'")
    listener_counts = Counter(song for songs in train.values() for song in songs)
    popular_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    baseline_hits = sum(
        len(holdout[user] & set([s for s in popular_songs if s not in songs][:10]))
        for user, songs in train.items()
    )

    model_hits = sum(
        row.song_id in holdout[row.user_id]
        for row in queries.recommend_songs(spark, recorded_dir).collect()
    )
    assert model_hits > 2 * baseline_hits


def test_recommends_up_to_ten_unplayed_songs_per_user(spark, odd_dir):
    train = heard(odd_dir, "start_time < '2021-01-01'")
    candidates = set().union(*train.values())
    rows = collect_sorted(queries.recommend_songs(spark, odd_dir))
    assert {row[0] for row in rows} <= set(train)
    for user_id, played_songs in train.items():
        user_recs = [row[1:] for row in rows if row[0] == user_id]
        assert [rank for rank, _, _ in user_recs] == list(
            range(1, min(10, len(candidates - played_songs)) + 1)
        )
        assert len(
            {song for _, song, _ in user_recs} & (candidates - played_songs)
        ) == len(user_recs)
        assert all(
            math.isfinite(a[2]) and a[2] >= b[2]
            for a, b in zip(user_recs, user_recs[1:])
        )


def test_top_recommendation_scores_match_full_ranking(spark, warehouse):
    rng = np.random.default_rng(0)
    songs = rng.zipf(1.3, 600) % 80
    rows = [
        (i % 25, i % 3, i, f"S{song}", f"A{song % 20}" if song % 9 else None)
        for i, song in enumerate(songs)
    ]
    plays_df = create_local_df(
        spark,
        rows,
        "user_id bigint, session_id bigint, ts bigint, song_id string, artist_id string",
    )

    def get_top_scores(count: int) -> list[float]:
        recommender.recommend(warehouse, plays_df, count)
        return [
            row[3]
            for row in collect_sorted(
                warehouse.table(recommender.RECOMMENDATIONS)
                .read()
                .where("song_rank <= 3")
            )
        ]

    assert get_top_scores(count=3) == pytest.approx(get_top_scores(count=80))


def test_recommends_neighbouring_artists_when_many_are_tied(spark, warehouse):
    rows = [
        (i, 1, ts, song, song)
        for i in range(100)
        for ts, song in enumerate(["hub", f"neighbour {i}"])
    ]
    rows += [(100 + i, 1, 0, f"hit {i % 200}", f"hit {i % 200}") for i in range(1000)]
    schema = (
        "user_id bigint, session_id bigint, ts bigint, song_id string, artist_id string"
    )
    recommender.recommend(
        warehouse, create_local_df(spark, [*rows, (-1, 1, 0, "hub", "hub")], schema)
    )
    user_recs = collect_sorted(
        warehouse.table(recommender.RECOMMENDATIONS).read().where("user_id = -1")
    )
    assert [row[2].split()[0] for row in user_recs] == ["neighbour"] * 10


def test_churn_risk_ranks_churned_users_higher_without_data_leakage(
    spark, recorded_dir
):
    scored_rows = collect_sorted(queries.predict_churn(spark, recorded_dir))
    assert [row[:3] for row in scored_rows] == fetch_sql_rows(
        """SELECT user_id, count(DISTINCT event_date) FILTER (event_date < '2021-01-01') AS days,
                  max(event_date) < '2021-01-01' AS churned
           FROM unique_events WHERE user_id IS NOT NULL AND event_date BETWEEN '2020-12-04' AND '2021-01-28'
           GROUP BY ALL HAVING days > 0 ORDER BY user_id""",
        recorded_dir,
    )
    assert (
        compute_roc_auc(
            *(
                [row[3] for row in scored_rows if row[2] is churned]
                for churned in (True, False)
            )
        )
        > 0.7
    )

    train_only_scores_df = churn.churn_risk(
        Feeds(spark, recorded_dir).log.where(col("ts") < CUTOFF_MS), DEFAULT_CUTOFF
    )
    assert [row[3] for row in collect_sorted(train_only_scores_df)] == pytest.approx(
        [row[3] for row in scored_rows]
    )


def test_churn_risk_falls_back_to_recency_without_history(spark):
    log_df = make_log_df(
        spark,
        [{"user_id": days, "ts": CUTOFF_MS - days * DAY_MS} for days in (0, 1, 28)]
        + [{}],
    )
    [recent_user, inactive_user] = collect_sorted(
        churn.churn_risk(log_df, DEFAULT_CUTOFF)
    )
    assert 0 < recent_user[3] < inactive_user[3] < 1


def test_segmentation_converges_to_compact_clusters(spark, recorded_dir):
    users_pdf = queries.segment_listeners(spark, recorded_dir).toPandas()
    features = users_pdf[segments.SHARE_COLUMNS].to_numpy()
    labels = users_pdf["segment"].to_numpy()
    assert set(labels) == set(range(5))
    assert features.sum(axis=1) == pytest.approx(1)

    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        > 0.99
    )
    assert ((features - centroids[labels]) ** 2).sum() < 0.35 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_segmentation_handles_fewer_listeners_than_segments(spark):
    plays = [
        {"user_id": user, "ts": ts, "page": "NextSong"}
        for user, ts in [(1, -1), (1, -1), (2, -2), (3, None)]
    ]
    first_user, second_user = collect_sorted(
        segments.daypart_segments(make_log_df(spark, plays))
    )
    assert first_user[1:] == second_user[1:] == (1, 0, 0, 0, 0, 0, 1, 0)


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, recorded_dir
):
    rows = collect_sorted(queries.forecast_hourly_plays(spark, recorded_dir))
    counts_sql = "SELECT level, epoch_ms(date_trunc('hour', event_time)) AS hour, count(*) FROM unique_plays GROUP BY ALL"
    play_counts = Counter(
        {
            (level, hour): count
            for level, hour, count in fetch_sql_rows(counts_sql, recorded_dir)
        }
    )
    assert len(rows) == 672
    for level, hour, actual, naive, _ in rows:
        last_week_ms = (
            CUTOFF_MS + (epoch_ms(hour) - CUTOFF_MS) % (7 * DAY_MS) - 7 * DAY_MS
        )
        assert (actual, naive) == (
            play_counts[level, epoch_ms(hour)],
            play_counts[level, last_week_ms],
        )

    actual, naive, predicted = np.array([row[2:] for row in rows]).T
    assert np.linalg.norm(predicted - actual) < 0.8 * np.linalg.norm(naive - actual)
    train_only_forecast_df = forecast.hourly_forecast(
        Feeds(spark, recorded_dir).log.where(col("ts") < CUTOFF_MS), DEFAULT_CUTOFF
    )
    assert [row[4] for row in collect_sorted(train_only_forecast_df)] == pytest.approx(
        predicted
    )


def test_forecast_is_robust_to_one_off_spike(spark):
    steady_events = [
        {"ts": CUTOFF_MS - hours * HOUR_MS} for hours in range(1, 4 * 168 + 1)
    ]
    spike_events = [
        {"ts": CUTOFF_MS - DAY_MS, "user_id": user_id} for user_id in range(5000)
    ]
    log_df = make_log_df(
        spark,
        [
            row | {"page": "NextSong", "level": "paid"}
            for row in steady_events + spike_events
        ],
    )
    predicted = [
        row[4]
        for row in collect_sorted(forecast.hourly_forecast(log_df, DEFAULT_CUTOFF))
    ]
    assert predicted == pytest.approx([0] * 336 + [1] * 336, abs=0.1)


def test_forecast_learns_weekly_seasonality_despite_outlier_timestamp(spark):
    hours = np.arange(-10 * 168, 10 * 168)
    counts = np.random.default_rng(0).poisson(np.where(hours % 168 == 50, 200, 3))
    timestamps = [
        1_600_000_000,
        *(
            CUTOFF_MS + hour * HOUR_MS + i
            for hour, n in zip(hours, counts)
            for i in range(n)
        ),
    ]
    log_df = make_log_df(
        spark, [{"ts": ts, "page": "NextSong", "level": "free"} for ts in timestamps]
    )
    rows = collect_sorted(forecast.hourly_forecast(log_df, DEFAULT_CUTOFF, days=70))
    actual, naive, predicted = np.array([row[2:] for row in rows]).T
    assert predicted[50] == pytest.approx(200, rel=0.1)
    assert np.linalg.norm((predicted - actual)[:336]) < np.linalg.norm(
        (naive - actual)[:336]
    )
    # Two weeks contain only two peaks, so measure the improvement on the baseline over ten weeks.
    assert np.linalg.norm(predicted - actual) < 0.9 * np.linalg.norm(naive - actual)


def test_forecast_uses_history_regardless_of_age(spark):
    log_df = make_log_df(
        spark, [{"ts": CUTOFF_MS - 140 * DAY_MS, "page": "NextSong", "level": "free"}]
    )
    assert (
        0
        < collect_sorted(forecast.hourly_forecast(log_df, DEFAULT_CUTOFF))[0][4]
        < 0.01
    )


@pytest.mark.parametrize(
    "artist_id", ["artist_id", "if(pmod(hash(song_id), 3) = 0, 'various', artist_id)"]
)
def test_release_year_estimates_beat_median_baseline_even_with_catch_all_artist(
    spark, recorded_dir, artist_id
):
    catalog_df = Feeds(spark, recorded_dir).catalog.withColumn(
        "artist_id", expr(artist_id)
    )
    songs_pdf = release_year.estimate_years(catalog_df).toPandas()
    actual = songs_pdf["known_year"]
    estimated = songs_pdf["estimated_year"]
    assert estimated.between(actual.min(), actual.max()).all()
    assert (estimated - actual).abs().mean() < (
        actual - actual.median()
    ).abs().mean() / 3


def test_release_year_estimate_ignores_own_label_and_duplicates(spark):
    def estimate_year(known_year: int, num_copies: int) -> float:
        other_songs = [
            {"song_id": "B", "artist_id": "X", "year": 1990}
        ] * num_copies + [{"song_id": "C", "year": 2010}, {}]
        catalog_df = make_catalog_df(
            spark,
            [{"song_id": "A", "artist_id": "X", "year": known_year}, *other_songs],
        )
        return collect_sorted(release_year.estimate_years(catalog_df))[0][2]

    assert 1990 < estimate_year(1950, 1) == estimate_year(0, 5) < 2000
