"""Tests that join and ordering operators match built-in Spark and brute-force results on data with one hot key."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lag, lead, lit, nullif, row_number

from playmart.functions.columns import floor_div
from playmart.operators import ordering
from playmart.operators.joins import lookup_join
from playmart.operators.nearest import nearest_join
from playmart.operators.quantiles import exact_percentiles
from playmart.operators.sets import missing_rows, project_distinct
from playmart.session import session_settings
from playmart.sources.scratch import create_local_df
from tests.building import collect_sorted


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that even small inputs span multiple tasks."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def generate_skewed_points(seed: int, count: int) -> list[tuple[int, int, int]]:
    rng = random.Random(seed)
    return sorted(
        {
            (rng.choice([0, 0, 0, 1, 2, 3]), rng.randint(-200, 200), rng.randrange(4))
            for _ in range(count)
        }
    )


@pytest.fixture
def points(spark):
    return create_local_df(
        spark, generate_skewed_points(0, 300), "key int, place bigint, value int"
    )


def test_row_fingerprint_distinguishes_value_positions_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("", "a"),
        ("a", ""),
        (None, None),
        ("", None),
        ("ab", "c"),
        ("a", "bc"),
    ]
    assert project_distinct(
        create_local_df(spark, rows * 2, "x string, y string"), ["x", "y"]
    ).count() == len(rows)


def test_missing_rows_matches_except_distinct(points):
    df = points.select(
        "key",
        nullif("value", lit(0)).alias("value"),
        floor_div("place", 50).alias("place"),
    )
    source_df = df.filter("place < 2")
    target_df = df.filter("place > -2")
    assert collect_sorted(missing_rows(source_df, target_df)) == collect_sorted(
        source_df.subtract(target_df)
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(0, 6000, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 40 END AS key"
    )
    lookup_df = create_local_df(
        spark,
        [(1, "a"), (1, "b"), (None, "c"), (7, "d"), (99, "e")],
        "key bigint, name string",
    )
    expected_df = df.join(
        lookup_df.toDF("wanted", "name"), expr("key <=> wanted"), how
    ).drop("wanted")
    assert collect_sorted(lookup_join(df, lookup_df, ["key"], how)) == collect_sorted(
        expected_df
    )


def test_row_numbers_are_contiguous_across_partitions(points):
    numbered_df = ordering.number_rows(
        points, ["key", "place", "value"], "number", start=2**40
    )
    assert len(numbered_df.inputFiles()) > 4
    assert collect_sorted(numbered_df) == [
        (*row, number) for number, row in enumerate(collect_sorted(points), 2**40)
    ]


def test_row_numbers_restart_for_each_group(points):
    order_by = [desc("place"), "value"]
    expected_df = points.withColumn(
        "number", row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert collect_sorted(
        ordering.number_within(points, ["key"], order_by, "number", start=1)
    ) == collect_sorted(expected_df)


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_subpartitioned_windows_match_single_window(points, width):
    args = (points, ["key"], ["place", "value"], floor_div("place", width))
    window = Window.partitionBy("key").orderBy("place", "value")
    for actual_df, expected_expr in (
        (ordering.with_next(*args, result="place"), lead("place")),
        (ordering.with_previous(*args, result="place"), lag("place")),
        (ordering.with_running_totals(*args, result="value"), F.sum("value")),
    ):
        assert collect_sorted(actual_df) == collect_sorted(
            points.withColumn("result", expected_expr.over(window))
        )


@pytest.mark.usefixtures("no_broadcasts")
def test_skewed_subpartition_is_split_by_size_without_changing_results(spark):
    df = spark.range(12_000).selectExpr(
        "if(id % 3 = 0, id % 500, -1) AS key", "id div 7 AS place", "id AS value"
    )
    unique_args, tied_args = (
        (df, ["key"], order_by, floor_div("place", 10**6), df)
        for order_by in (["value"], ["place"])
    )
    sizes_df = (
        ordering._assign_subpartitions(*unique_args).groupBy("key", "_section").count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 3_000
    window = Window.partitionBy("key")
    for actual_df, expected_expr in (
        (
            ordering.with_next(*unique_args, result="value"),
            lead("value").over(window.orderBy("value")),
        ),
        (
            ordering.with_previous(*unique_args, result="value"),
            lag("value").over(window.orderBy("value")),
        ),
        (
            ordering.with_running_totals(*tied_args, result="value"),
            F.sum("value").over(window.orderBy("place")),
        ),
    ):
        assert collect_sorted(actual_df) == collect_sorted(
            df.withColumn("result", expected_expr)
        )


@pytest.mark.parametrize(
    ("tolerance", "prefer_later"), [(0, False), (3, False), (3, True), (50, True)]
)
def test_nearest_join_matches_brute_force(spark, points, tolerance, prefer_later):
    probes = sorted({point[:2] for point in generate_skewed_points(1, 300)})
    targets = collect_sorted(points)

    def find_nearest(key, probe_pos):
        candidates = [
            (value, pos - probe_pos)
            for group, pos, value in targets
            if group == key and abs(pos - probe_pos) <= tolerance
        ]
        return min(
            candidates,
            key=lambda c: (abs(c[1]), prefer_later and c[1] < 0, *c),
            default=(None, None),
        )

    probes_df = create_local_df(spark, probes, "key int, place bigint")
    joined_df = nearest_join(
        probes_df,
        points,
        ["key"],
        "place",
        tolerance,
        "value",
        prefer_later=prefer_later,
    )
    assert collect_sorted(joined_df) == [
        (*probe, *find_nearest(*probe)) for probe in probes
    ]


@pytest.mark.parametrize("bin_width", [1, 16, 10_000])
def test_percentiles_are_exact(points, bin_width):
    rows = collect_sorted(points)
    positions_by_key = {
        key: [pos for group, pos, _ in rows if group == key] for key in range(4)
    }
    expected = [
        (key, *(v[math.ceil(len(v) * p / 100) - 1] for p in (1, 50, 100)))
        for key, v in positions_by_key.items()
    ]
    assert (
        collect_sorted(
            exact_percentiles(
                points, ["key"], "place", bin_width, low=1, median=50, top=100
            )
        )
        == expected
    )
