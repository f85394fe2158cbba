"""Tests that searches with candidate pruning return exactly the same results as a brute-force all-pairs comparison."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from playmart.discovery.sessions import detect_artist_communities, find_similar_songs
from playmart.operators import blocking
from playmart.operators.baskets import (
    FrequentPairMiner,
    find_frequent_itemsets,
    find_equivalence_class_pairs,
)
from playmart.operators.edit_distance import edit_distance_join
from playmart.operators.set_similarity import similar_sets
from playmart.operators.spatial import nearest_points
from playmart.sources.scratch import create_local_df
from tests.building import collect_sorted

# A threshold of 0 treats every block as skewed, so each is subdivided as far as possible.
SKEW_THRESHOLDS = [10**6, 0]


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    monkeypatch.setattr(blocking, "TILE_ROWS", 4)


def levenshtein(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize("pairs_per_row", SKEW_THRESHOLDS)
def test_edit_distance_join_matches_brute_force(spark, pairs_per_row):
    rng = random.Random(0)
    alphabet = "abcAé \U0001f3b5"

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    base_strings = [
        "".join(rng.choices(alphabet, k=rng.randrange(18))) for _ in range(50)
    ]
    targets = {
        "",
        *base_strings,
        *(base[:3] + " (a very long shared ending)" for base in base_strings[:10]),
    }
    probes = {apply_random_edits(target) for target in sorted(targets) * 2}
    distances = (
        (p, t, levenshtein(p.lower(), t.lower())) for p in probes for t in targets
    )

    input_dfs = (
        create_local_df(spark, zip(texts), "text string") for texts in (probes, targets)
    )
    assert collect_sorted(edit_distance_join(*input_dfs, pairs_per_row)) == sorted(
        row for row in distances if row[2] <= 2
    )


@pytest.mark.parametrize("pairs_per_row", SKEW_THRESHOLDS)
@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 10)])
def test_similar_sets_match_brute_force(spark, threshold, pairs_per_row):
    rng = random.Random(0)
    sets = [{0, *rng.sample(range(16), rng.randrange(12))} for _ in range(60)]
    sets += [sets[0], sets[0], set(range(200))]
    members_df = create_local_df(
        spark,
        [(set_id, item) for set_id, items in enumerate(sets) for item in items],
        "a int, b int",
    )
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 2 and Fraction(len(a & b), len(a | b)) >= threshold
    ]
    assert (
        collect_sorted(similar_sets(members_df, threshold, 2, pairs_per_row))
        == expected
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_pairs_of_identical_sets_are_spread_across_all_partitions(spark):
    members_df = spark.range(20_000).selectExpr("id div 10", "id % 10")
    partition_sizes = [
        row[1]
        for row in similar_sets(members_df, Fraction(1, 2))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 2000 * 1999 // 2
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 5


def test_large_identical_sessions_do_not_cause_pair_explosion(spark):
    plays_df = spark.range(40_000).selectExpr(
        "id % 2 AS user_id", "1 AS session_id", "string(10000 + id div 2) AS item"
    )
    assert find_equivalence_class_pairs(plays_df, ["user_id"], 2)[1].isEmpty()

    neighbours = (
        find_similar_songs(plays_df.withColumnRenamed("item", "song_id"))
        .toArrow()
        .to_pylist()
    )
    assert len(neighbours) == 200_000
    song_neighbours = sorted(
        tuple(row.values())[1:] for row in neighbours if row["song_id"] == "10003"
    )
    assert song_neighbours == [
        (rank, str(10000 + i), 2, 1)
        for rank, i in enumerate([0, 1, 2, *range(4, 11)], 1)
    ]

    communities_df = detect_artist_communities(
        plays_df.selectExpr("*", "item AS artist", "'NextSong' AS page")
    )
    assert collect_sorted(
        communities_df.groupBy(communities_df.columns[1:]).count()
    ) == [(2 * 19_999, "10000", 20_000, 20_000)]


def generate_baskets() -> list[list[int]]:
    rng = random.Random(0)
    return [
        sorted(rng.sample(range(20), size))
        for size in [1, 2, 3, 4, 5] * 8 + [9, 9, 12, 15, 20]
    ]


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return create_local_df(spark, rows, "basket int, item int")


@pytest.mark.parametrize(
    ("min_shared", "tile_items"), [(2, 100), (1, 4), (2, 4), (5, 4)]
)
def test_frequent_pairs_are_exact_for_baskets_of_any_size(
    spark, min_shared, tile_items
):
    support_counts = Counter(
        pair for items in generate_baskets() for pair in combinations(items, 2)
    )
    pairs_df = FrequentPairMiner(
        make_basket_items_df(spark, generate_baskets()),
        ["basket"],
        min_shared,
        tile_items=tile_items,
    ).frequent()
    assert collect_sorted(pairs_df) == sorted(
        (*pair, count) for pair, count in support_counts.items() if count >= min_shared
    )


def test_frequent_itemsets_are_exact_for_baskets_of_any_size(spark):
    support_counts = Counter(
        subset
        for items in generate_baskets()
        for size in (2, 3, 4)
        for subset in combinations(items, size)
    )
    itemsets_df = find_frequent_itemsets(
        make_basket_items_df(spark, generate_baskets()), ["basket"], 4, 4, tile_items=4
    )
    assert {tuple(row[0]): row[1] for row in itemsets_df.collect()} == {
        s: n for s, n in support_counts.items() if n >= 4
    }


def test_basket_containing_all_items_does_not_cause_pair_explosion(spark):
    items_df = spark.range(30_000).toDF("item")
    basket_items_df = items_df.withColumn("basket", expr("item div 2")).union(
        items_df.withColumn("basket", lit(-1))
    )
    miner = FrequentPairMiner(basket_items_df, ["basket"], min_shared=2)
    assert miner.listed.count() == miner.frequent().count() == 15_000
    assert miner.occurrences(miner.frequent()).count() == 30_000


def haversine_metres(point_a: tuple[float, float], point_b: tuple[float, float]) -> int:
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    haversine = math.sin((lat_a - lat_b) / 2) ** 2
    haversine += math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(min(1, math.sqrt(haversine))))


def test_nearest_points_match_brute_force_at_every_density(spark):
    rng = random.Random(0)
    points = [(10.0, 10.0)] * 30
    for base_lat, base_lon in [(10, 10), (0, 180), (90, 0), (-45, -60)]:
        for spread in (0.00002, 0.002, 0.1, 1.5):
            for _ in range(14):
                lon = (
                    rng.uniform(0, 360)
                    if base_lat == 90
                    else base_lon + rng.uniform(-spread, spread)
                )
                points.append(
                    (base_lat - rng.uniform(0, spread), (lon + 180) % 360 - 180)
                )
    rng.shuffle(points)

    expected = []
    for i, point in enumerate(points):
        neighbours = sorted(
            (haversine_metres(point, other_point), j)
            for j, other_point in enumerate(points)
            if j != i
        )
        expected += [
            (i, rank, j, distance)
            for rank, (distance, j) in enumerate(neighbours[:5], 1)
            if distance <= 50_000
        ]
    points_df = create_local_df(
        spark,
        [(i, *point) for i, point in enumerate(points)],
        "id int, north double, east double",
    )
    assert collect_sorted(nearest_points(points_df, 5, 50_000)) == expected
