"""Exact candidate generation for similarity joins, where oversized blocks are subdivided instead of capped."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, pmod, xxhash64

from playmart.operators.joins import splittable_join
from playmart.operators.sets import union_all
from playmart.operators.sizing import shuffle_partitions
from playmart.sources.scratch import materialize

# Comparing this many pairs in a join costs about as much as generating and shuffling one more row.
PAIRS_PER_ROW = 4
# Rows per side in each tile when joining a block that cannot be subdivided.
TILE_ROWS = 1024

Refiner = Callable[[DataFrame], DataFrame]


def _find_oversized_blocks(
    left: DataFrame, right: DataFrame, pairs_per_row: float
) -> DataFrame:
    """Return blocks that are cheaper to subdivide than join (`divisible`) or exceed one tile, with bucket counts."""
    combined = left.selectExpr("block", "fan_out", "1 AS is_left").union(
        right.selectExpr("block", "fan_out", "0")
    )
    left_count = F.sum("is_left")
    right_count = F.sum(1 - col("is_left"))
    pair_count = left_count.cast("double") * right_count
    return (
        combined.groupBy("block")
        .agg(
            (
                (count("fan_out") == count("*"))
                & (pair_count > F.sum("fan_out") * pairs_per_row)
            ).alias("divisible"),
            (pair_count > TILE_ROWS**2).alias("is_large"),
            ceil(left_count / TILE_ROWS).alias("_across"),
            ceil(right_count / TILE_ROWS).alias("_down"),
        )
        .filter("divisible OR is_large")
    )


def _replicate_to_tiles(
    rows: DataFrame, blocks: DataFrame, own: str, other: str
) -> DataFrame:
    """Hash each row of the given blocks to one bucket on its `own` side and replicate it to every `other` bucket."""
    tile_columns = {
        own: pmod(xxhash64(*rows.columns), own),
        other: expr(f"explode(sequence(0, {other} - 1))"),
    }
    tiled = splittable_join(
        rows, blocks.select("block", own, other), ["block"]
    ).withColumns(tile_columns)
    return tiled.repartition(shuffle_partitions(rows), "block", "_across", "_down")


def blocked_pairs(
    left: DataFrame,
    right: DataFrame,
    refine_left: Refiner,
    refine_right: Refiner,
    pairs_per_row: float = PAIRS_PER_ROW,
) -> DataFrame:
    """Return the pairs of rows that share a block. The result may contain duplicates.

    A refiner replaces each row with rows in finer blocks, such that every true match in a block shares at least one
    of the finer blocks. It sets `block` and `fan_out`: the number of rows that refining again would yield, or null
    if no further refinement is possible. Large blocks that are not refined are tiled and distributed across tasks.
    """

    def join_on_block(
        left_df: DataFrame, right_df: DataFrame, *tile_keys: str
    ) -> DataFrame:
        # Force a sort-merge join: size estimates ignore the fan-out from refining and could trigger a broadcast.
        return (
            left_df.drop("fan_out")
            .join(right_df.drop("fan_out").hint("merge"), ["block", *tile_keys])
            .drop(*tile_keys)
        )

    pairs = []
    while True:
        left, right = refine_left(left), refine_right(right)
        oversized = materialize(_find_oversized_blocks(left, right, pairs_per_row))
        divisible_flags = {
            row.divisible for row in oversized.select("divisible").distinct().collect()
        }
        if not divisible_flags:
            return union_all([*pairs, join_on_block(left, right)])
        pairs.append(
            join_on_block(
                left.join(oversized, "block", "left_anti"),
                right.join(oversized, "block", "left_anti"),
            )
        )
        if False in divisible_flags:
            blocks_to_tile, tile_keys = oversized.filter("NOT divisible"), (
                "_across",
                "_down",
            )
            pairs.append(
                join_on_block(
                    _replicate_to_tiles(left, blocks_to_tile, *tile_keys),
                    _replicate_to_tiles(right, blocks_to_tile, *tile_keys[::-1]),
                    *tile_keys,
                )
            )
        if True not in divisible_flags:
            return union_all(pairs)
        blocks_to_refine = oversized.filter("divisible")
        left, right = (
            materialize(side.join(blocks_to_refine, "block", "left_semi"))
            for side in (left, right)
        )
