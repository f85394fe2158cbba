"""Find all pairs of sets with a high Jaccard similarity, using prefix filtering (Xiao et al., WWW 2008).

With items sorted by ascending frequency, two similar sets must share an item in their prefixes, so frequent
items generate no candidate pairs. Blocks that are still oversized are subdivided by the next shared item.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    pmod,
    when,
    xxhash64,
)

from playmart.operators.blocking import PAIRS_PER_ROW, Refiner, blocked_pairs
from playmart.operators.joins import splittable_join
from playmart.operators.ordering import number_within
from playmart.operators.sets import group_identical_sets
from playmart.operators.sizing import shuffle_partitions
from playmart.sources.scratch import materialize

MAX_BLOCK_ITEMS = 3
OWNERS_PER_STRIP = 64


def _min_overlap(ratio: Fraction, size: Column) -> Column:
    """Return the minimum required overlap, ceil(`ratio` * `size`)."""
    return ceil(size * ratio.numerator / ratio.denominator)


def _prepare_prefix_blocking(
    ranked: DataFrame, side: str, overlap_ratio: Fraction
) -> tuple[DataFrame, Refiner]:
    """Return the unblocked sets for one side of the join, and a refiner that adds one item to their blocking keys.

    If a set has `spare` items beyond its required overlap, its n-th shared item is among its first spare + n items.
    """
    owner, size, position, depth = (
        f"{side}_{name}" for name in ("owner", "size", "place", "depth")
    )
    items = ranked.withColumn(
        "spare", col("size") - _min_overlap(overlap_ratio, col("size"))
    )
    items = items.filter(
        col("place") <= col("spare") + MAX_BLOCK_ITEMS
    ).withColumnRenamed("owner", owner)

    def refine(df: DataFrame) -> DataFrame:
        prefix_length = col("spare") + col(depth) + 1
        can_refine = (col(depth) + 1 < MAX_BLOCK_ITEMS) & (prefix_length < col(size))
        return (
            df.join(items, owner)
            .filter(col("place").between(col(position) + 1, prefix_length))
            .select(
                owner,
                size,
                col("place").alias(position),
                (col(depth) + 1).alias(depth),
                xxhash64("block", "item").alias("block"),
                when(can_refine, prefix_length + 1 - col("place")).alias("fan_out"),
            )
        )

    initial_blocks = ranked.filter("place = 1").selectExpr(
        f"owner AS {owner}",
        f"size AS {size}",
        f"0L AS {position}",
        f"0 AS {depth}",
        "0L AS block",
    )
    return initial_blocks, refine


def _find_similar_representatives(
    members: DataFrame, threshold: Fraction, pairs_per_row: float
) -> DataFrame:
    item_counts = members.groupBy("item").agg(count("*").alias("owners"))
    ranked = number_within(
        splittable_join(members, item_counts, ["item"]),
        ["owner"],
        ["owners", "item"],
        "place",
        1,
    )
    small, refine_small = _prepare_prefix_blocking(
        ranked, "small", 2 * threshold / (1 + threshold)
    )
    large, refine_large = _prepare_prefix_blocking(ranked, "large", threshold)

    pair_cols = ["small_owner", "small_size", "large_owner", "large_size"]
    min_overlap = _min_overlap(
        threshold / (1 + threshold), col("small_size") + col("large_size")
    )
    candidates = (
        blocked_pairs(small, large, refine_small, refine_large, pairs_per_row)
        .filter("(small_size, small_owner) < (large_size, large_owner)")
        .filter(
            expr(
                "small_depth + least(small_size - small_place, large_size - large_place)"
            )
            >= min_overlap
        )
        .select(*pair_cols)
        .distinct()
    )
    return (
        candidates.join(
            ranked.selectExpr("owner AS small_owner", "item"), "small_owner"
        )
        .join(
            ranked.selectExpr("owner AS large_owner", "item"), ["large_owner", "item"]
        )
        .groupBy(*pair_cols)
        .agg(count("*").alias("shared"))
        .filter(col("shared") >= min_overlap)
        .selectExpr(
            "small_owner",
            "large_owner",
            "shared",
            "shared / (small_size + large_size - shared) AS similarity",
        )
    )


def _expand_to_owner_pairs(rep_pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of representatives to all owner pairs. Owners are bucketed, with one shuffle key per bucket pair."""
    sets = sets.withColumn("strips", ceil(col("twins") / OWNERS_PER_STRIP))
    buckets = sets.groupBy("leader", pmod(xxhash64("owner"), "strips")).agg(
        collect_list("owner")
    )
    pairs = rep_pairs
    partition_cols = ["small_owner", "large_owner"]

    def repartition_pairs(df: DataFrame) -> DataFrame:
        # Fix the partition count, because AQE partition coalescing would not account for the row explosion.
        return df.repartition(shuffle_partitions(df), *partition_cols)

    for side in ("small", "large"):
        bucket_counts = sets.filter("owner = leader").selectExpr(
            f"owner AS {side}_owner", "strips"
        )
        pairs = repartition_pairs(pairs.join(bucket_counts, f"{side}_owner"))
        pairs = pairs.withColumn(
            f"{side}_strip", expr("explode(sequence(0, strips - 1))")
        ).drop("strips")
        partition_cols.append(f"{side}_strip")
    for side in ("small", "large"):
        join_keys = [f"{side}_owner", f"{side}_strip"]
        pairs = splittable_join(
            pairs, buckets.toDF(*join_keys, f"{side}_twins").hint("merge"), join_keys
        )
    return (
        repartition_pairs(pairs)
        .withColumn("one", explode("small_twins"))
        .withColumn("two", explode("large_twins"))
        .filter("small_owner <> large_owner OR one < two")
    )


def similar_sets(
    members: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    pairs_per_row: float = PAIRS_PER_ROW,
) -> DataFrame:
    """Return every (owner, other, shared, similarity) with owner < other and Jaccard similarity >= `threshold`.

    `members` must contain distinct (owner, item) rows. Identical sets are deduplicated before the search.
    """
    members = materialize(members.toDF("owner", "item"))
    sets = materialize(group_identical_sets(members, "owner", ["item"], min_size))
    reps = sets.filter("owner = leader").select("owner", "size")
    self_pairs = reps.selectExpr("owner", "owner", "size", "1D")
    rep_pairs = _find_similar_representatives(
        members.join(reps, "owner"), threshold, pairs_per_row
    ).union(self_pairs)
    pairs = _expand_to_owner_pairs(rep_pairs, sets)
    return pairs.selectExpr(
        "least(one, two) AS owner",
        "greatest(one, two) AS other",
        "shared",
        "similarity",
    )
