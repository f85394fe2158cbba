"""Exact geospatial k-nearest-neighbour search on an adaptive grid, with smaller cells in dense regions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
)

from playmart.functions.geo import chord_to_arc, to_cartesian
from playmart.operators.joins import splittable_join
from playmart.operators.ordering import top_per_group
from playmart.sources.scratch import materialize

MIN_CELL_SIZE_M = 6
# Distances are rounded to whole metres, so a slightly more distant point can still tie.
TIE_MARGIN_M = 1.5

_COORDINATE_COLUMNS = ["latitude", "longitude"]
_AXES = ["x", "y", "z"]
_CELL = ["level", "cell_x", "cell_y", "cell_z"]


def nearest_points(points: DataFrame, k: int, max_distance_m: int) -> DataFrame:
    """Return (id, rank, other, distance_m) for each point's `k` nearest neighbours within `max_distance_m`.

    `points` has columns (id, latitude, longitude). Space is divided into cubic cells whose side halves at each
    level. If a point's cell contains more than `k` points, its neighbours are within one cell diagonal, so the
    smallest such cell sets the search radius. Points with identical coordinates share one search, and only the
    first k + 1 of them are candidate neighbours.
    """
    points = materialize(points.toDF("id", *_COORDINATE_COLUMNS))
    candidates = materialize(
        top_per_group(points, _COORDINATE_COLUMNS, ["id"], k + 1, "rank").withColumns(
            to_cartesian(*_COORDINATE_COLUMNS)
        )
    )

    max_radius = max_distance_m + TIE_MARGIN_M
    finest_level = max(int(math.log2(max_radius / MIN_CELL_SIZE_M)), 0)
    cell_size = max_radius / F.pow(2, "level")
    gridded = candidates.withColumn(
        "level", explode(sequence(lit(0), lit(finest_level)))
    ).withColumns({f"cell_{axis}": floor(col(axis) / cell_size) for axis in _AXES})

    dense_cells = gridded.groupBy(*_CELL).count().filter(col("count") > k)
    queries = (
        splittable_join(gridded, dense_cells.hint("merge"), _CELL, "left")
        .groupBy(*_COORDINATE_COLUMNS, *_AXES)
        .agg(expr("max(if(count IS NULL, 0, level)) AS level"))
        .withColumn(
            "reach", least(cell_size * math.sqrt(3) + TIE_MARGIN_M, lit(max_radius))
        )
        .withColumn("level", greatest(col("level") - 1, lit(0)))
    )
    for axis in _AXES:
        min_cell, max_cell = (
            floor((col(axis) + sign * col("reach")) / cell_size) for sign in (-1, 1)
        )
        queries = queries.withColumn(
            f"cell_{axis}", explode(sequence(min_cell, max_cell))
        )

    neighbours = gridded.selectExpr(
        *_CELL, "id AS other", *(f"{axis} AS other_{axis}" for axis in _AXES)
    )
    chord = sqrt(sum((col(axis) - col(f"other_{axis}")) ** 2 for axis in _AXES))
    within_radius = (
        queries.join(neighbours.hint("merge"), _CELL)
        .filter(chord <= col("reach"))
        .select(
            *_COORDINATE_COLUMNS,
            "other",
            F.round(chord_to_arc(chord)).cast("int").alias("distance_m"),
        )
        .filter(col("distance_m") <= max_distance_m)
    )
    nearest_first = ["distance_m", "other"]
    per_location = top_per_group(
        within_radius, _COORDINATE_COLUMNS, nearest_first, k + 1, "rank"
    )
    per_point = splittable_join(points, per_location, _COORDINATE_COLUMNS).filter(
        "id <> other"
    )
    return top_per_group(per_point, ["id"], nearest_first, k, "rank").select(
        "id", "rank", "other", "distance_m"
    )
