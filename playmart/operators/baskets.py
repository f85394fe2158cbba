"""Exact co-occurrence counts for items in baskets of any size, such as songs in sessions.

Regular baskets have few pairs, which are enumerated directly. Oversized baskets are pruned by prefix filtering: two
items that share n baskets must share one that is not among the n - 1 largest of either. Each item therefore defers
its n - 1 largest oversized baskets, which are only probed for candidate pairs found elsewhere. The remainder of
each oversized basket is split into tiles that are distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exp,
    explode,
    expr,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from playmart.operators.joins import splittable_join
from playmart.operators.ordering import number_rows, top_per_group
from playmart.operators.sets import group_identical_sets, union_all
from playmart.operators.sizing import shuffle_partitions
from playmart.sources.scratch import materialize

TILE_ITEMS = 512


def _untiled_pairs(basket_items: DataFrame, basket_keys: Sequence[str]) -> DataFrame:
    # Use an explicit partition count, because AQE coalescing would ignore the fan-out from generating pairs.
    repartitioned = basket_items.repartition(
        shuffle_partitions(basket_items), *basket_keys
    )
    baskets = repartitioned.groupBy(*basket_keys).agg(
        sort_array(collect_list("item")).alias("items")
    )
    exploded = baskets.select(
        *basket_keys, "items", posexplode("items").alias("place", "item")
    )
    return exploded.selectExpr(
        *basket_keys, "item", "explode(slice(items, place + 2, size(items))) AS other"
    )


def _tiled_pairs(
    basket_items: DataFrame, basket_keys: Sequence[str], tile_items: int
) -> DataFrame:
    buckets = (
        basket_items.withColumn("strips", ceil(col("size") / tile_items))
        .groupBy(
            *basket_keys, "strips", pmod(xxhash64("item"), "strips").alias("strip")
        )
        .agg(collect_list("item").alias("items"))
        .withColumn("partner", expr("explode(sequence(0, strips - 1))"))
    )
    left = buckets.selectExpr(*basket_keys, "strip AS x", "partner AS y", "items")
    right = buckets.selectExpr(
        *basket_keys, "partner AS x", "strip AS y", "items AS others"
    )
    tile_keys = [*basket_keys, "x", "y"]
    return (
        left.repartition(shuffle_partitions(basket_items), *tile_keys)
        .join(right.hint("merge"), tile_keys)
        .select(*basket_keys, "others", explode("items").alias("item"))
        .select(*basket_keys, "item", explode("others").alias("other"))
        .filter("item < other")
    )


class FrequentPairMiner:
    """Finds the item pairs, ordered as item < other, that co-occur in at least `min_shared` baskets.

    `basket_items` has one row per basket and `item`, and is scanned several times. Each value of the `scope` columns
    is mined independently. `listed` holds the directly enumerated pairs, with one row per pair and basket.
    """

    def __init__(
        self,
        basket_items: DataFrame,
        basket_keys: Sequence[str],
        min_shared: int,
        scope: Sequence[str] = (),
        tile_items: int = TILE_ITEMS,
    ):
        self.min_shared = min_shared
        self.scope = scope
        self.basket = [*scope, *basket_keys]
        self.pair = [*scope, "item", "other"]
        oversized = (
            basket_items.groupBy(*self.basket)
            .agg(count("*").alias("size"))
            .filter(col("size") > tile_items)
        )
        if oversized.isEmpty():
            self._in_oversized = self._aside = None
            self.listed = _untiled_pairs(basket_items, self.basket)
            return

        oversized = materialize(oversized)
        largest_first = [desc("size"), *self.basket]
        self._in_oversized = materialize(basket_items.join(oversized, self.basket))
        deferred_items = top_per_group(
            self._in_oversized, [*scope, "item"], largest_first, min_shared - 1, "rank"
        )
        self._aside = materialize(deferred_items)
        regular_items = basket_items.join(oversized, self.basket, "left_anti")
        remaining_items = self._in_oversized.join(
            self._aside, [*self.basket, "item"], "left_anti"
        )
        self.listed = _untiled_pairs(regular_items, self.basket).unionByName(
            _tiled_pairs(remaining_items, self.basket, tile_items)
        )

    def frequent(self) -> DataFrame:
        """Return the frequent pairs, with the number of baskets containing each in `shared`."""
        counts = self.listed.groupBy(*self.pair).agg(count("*").alias("shared"))
        if self._aside is not None:
            counts = materialize(counts)
            deferred_counts = self._ask_aside(counts).select(*self.pair, lit(1))
            counts = (
                counts.union(deferred_counts)
                .groupBy(*self.pair)
                .agg(F.sum("shared").alias("shared"))
            )
        return counts.filter(col("shared") >= self.min_shared)

    def occurrences(self, pairs: DataFrame) -> DataFrame:
        """Return one row for each given pair and each basket that contains it."""
        enumerated = self.listed.join(pairs, self.pair, "left_semi").select(
            *self.listed.columns
        )
        return (
            enumerated
            if self._aside is None
            else enumerated.unionByName(self._ask_aside(pairs))
        )

    def _ask_aside(self, pairs: DataFrame) -> DataFrame:
        """Return the occurrences of `pairs` in baskets that were deferred for either item."""
        return union_all(
            pairs.join(
                self._aside.withColumnRenamed("item", deferred_col),
                [*self.scope, deferred_col],
            )
            .join(
                self._in_oversized.withColumnRenamed("item", other_col),
                [*self.basket, other_col],
                "left_semi",
            )
            .select(*self.listed.columns)
            for deferred_col, other_col in (("item", "other"), ("other", "item"))
        ).distinct()


def find_equivalence_class_pairs(
    basket_items: DataFrame, basket_keys: Sequence[str], min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Find frequent pairs between equivalence classes of items that occur in exactly the same baskets.

    Returns (item, size, leader, twins) for every item in at least `min_shared` baskets, and the (item, other, shared)
    pairs of class representatives (`leader`). Items in a class share all `size` of their baskets, so pairs within a
    class are never enumerated.
    """
    item_classes = materialize(
        group_identical_sets(basket_items, "item", basket_keys, min_shared)
    )
    representative_items = splittable_join(
        basket_items,
        item_classes.filter("item = leader").select("item"),
        ["item"],
        "left_semi",
    )
    return (
        item_classes,
        FrequentPairMiner(
            materialize(representative_items), basket_keys, min_shared
        ).frequent(),
    )


def find_frequent_itemsets(
    basket_items: DataFrame,
    basket_keys: Sequence[str],
    min_shared: int,
    max_size: int,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Return (items, shared, lift) for itemsets of size 2 to `max_size` that occur in at least `min_shared` baskets.

    Itemsets grow by one item per pass: two frequent itemsets that differ only in their last item are mined as a pair
    scoped to their common prefix. Items are numbered by ascending support, which keeps those scopes small.
    """
    num_baskets = basket_items.select(*basket_keys).distinct().count()
    support_counts = basket_items.groupBy(col("item").alias("name")).agg(
        count("*").alias("support")
    )
    item_index = materialize(
        number_rows(
            support_counts.filter(col("support") >= min_shared),
            ["support", "name"],
            "item",
        )
    )
    basket_items = (
        basket_items.withColumnRenamed("item", "name")
        .join(item_index, "name")
        .select(*basket_keys, "item")
    )

    itemsets, scope = [], []
    for size in range(2, max_size + 1):
        miner = FrequentPairMiner(
            materialize(basket_items), basket_keys, min_shared, scope, tile_items
        )
        frequent_pairs = materialize(miner.frequent())
        itemsets.append(
            frequent_pairs.select(array(*miner.pair).alias("members"), "shared")
        )
        scope = [*scope, f"item_{size - 1}"]
        basket_items = miner.occurrences(frequent_pairs).withColumnsRenamed(
            {"item": scope[-1], "other": "item"}
        )

    log_expected_support = F.sum(log(col("support") / num_baskets))
    return (
        splittable_join(
            union_all(itemsets).withColumn("item", explode("members")),
            item_index,
            ["item"],
        )
        .groupBy("members", "shared")
        .agg(
            sort_array(collect_list("name")).alias("items"),
            (col("shared") / num_baskets / exp(log_expected_support)).alias("lift"),
        )
        .select("items", "shared", "lift")
    )
