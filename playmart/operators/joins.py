"""Equi-joins that handle data skew. All of them use null-safe equality."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from playmart.functions.columns import row_hash
from playmart.operators.sizing import (
    TASK_BYTES,
    broadcast_threshold,
    estimated_bytes,
    fits_broadcast,
    input_bytes,
    shuffle_partitions,
)
from playmart.sources.scratch import materialize

MAX_HOT_KEYS = 512
PROFILE_FRACTION = 0.01
# Key counts below this may be sampling noise.
MIN_SAMPLE_COUNT = 5
# Maximum number of keys whose lookup rows are broadcast, and the per-key budget within the broadcast threshold.
MAX_POPULAR_KEYS, POPULAR_KEY_BYTES = 100_000, 128


def splittable_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed partitions. Key columns come from `left`.

    Spark splits a partition only if both sides come directly from a shuffle, which is not the case when a side was
    just grouped by the join key. Null-safe keys are hashed differently, so both sides get their own shuffle.
    """
    prefix = "_right_"
    while any(name.lower().startswith(prefix) for name in left.columns):
        prefix += "_"
    key_aliases = {name: prefix + name for name in on}
    condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


class _FrequentKey(NamedTuple):
    key_hash: int
    # Fraction of all rows with this key, and fraction in its largest group of rows with equal `spread_by` values.
    share: float
    alike_share: float


@dataclass(frozen=True)
class _ProfileCacheKey:
    """Cache key that lets DataFrames of hashes with the same plan and size share one key profile."""

    plan: int
    size: int
    hashes: DataFrame = field(compare=False)


@lru_cache(64)
def _compute_key_profile(profiled: _ProfileCacheKey) -> list[_FrequentKey]:
    hash_counts = (
        profiled.hashes.sample(PROFILE_FRACTION, seed=0)
        .groupBy("key_hash", "spread_hash")
        .count()
    )
    counts = hash_counts.rollup("key_hash").agg(
        F.sum("count").alias("rows"), F.max("count").alias("alike")
    )
    top = (
        counts.filter(col("rows") >= MIN_SAMPLE_COUNT)
        .orderBy(desc("rows"), "key_hash")
        .take(MAX_HOT_KEYS + 1)
    )
    # The first row is the rollup's grand total.
    return [
        _FrequentKey(key, count / top[0].rows, (max_group - 1) / top[0].rows)
        for key, count, max_group in top[1:]
    ]


def _frequent_keys(
    rows: DataFrame, on: Sequence[str], spread_by: Sequence[str] = ()
) -> list[_FrequentKey]:
    """Return the most frequent keys in a sample. Sampling errors can affect load balance but never correctness."""
    hashes = rows.select(
        row_hash(on).alias("key_hash"), row_hash(spread_by or on).alias("spread_hash")
    )
    return _compute_key_profile(
        _ProfileCacheKey(hashes.semanticHash(), estimated_bytes(hashes), hashes)
    )


def hottest_key_share(rows: DataFrame, on: Sequence[str]) -> float:
    """Estimate the fraction of rows that have the most frequent key."""
    return max((key.share for key in _frequent_keys(rows, on)), default=0.0)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] = (),
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a `lookup` with few rows per key; `how` is inner, left, left_semi or left_anti.

    A lookup within the broadcast threshold is broadcast. Otherwise, keys with more rows than an average partition
    are salted, and only their lookup rows are replicated for every salt. The salt is a hash of the `spread_by`
    columns (all by default), so it is deterministic across task retries and allows filter pushdown. The input
    partition ID is added to the hash only if rows with equal `spread_by` values would still overload a task.
    Key frequencies are sampled from `profile` if given: a DataFrame with the join keys and `spread_by` columns
    that is cheaper to read than `rows`.
    """
    if fits_broadcast(lookup):
        return splittable_join(rows, broadcast(lookup), on, how)
    salts, spread_by = shuffle_partitions(rows), spread_by or rows.columns
    hot = [
        key
        for key in _frequent_keys(rows if profile is None else profile, on, spread_by)
        if key.share > 1 / salts
    ]
    if not hot:
        return splittable_join(rows, lookup, on, how)
    is_hot = row_hash(on).isin([key.key_hash for key in hot])
    part_id = (
        [spark_partition_id()]
        if any(key.alike_share > 1 / salts for key in hot)
        else []
    )
    salted = rows.withColumn(
        "_salt",
        when(is_hot, pmod(F.hash(*spread_by, *part_id), lit(salts))).otherwise(0),
    )
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, salts - 1).otherwise(0)))
    )
    return splittable_join(salted, replicated, [*on, "_salt"], how).drop("_salt")


def two_tier_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str] = (),
    min_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Run a left `lookup_join` that shuffles only the rows with infrequent keys.

    For a large lookup, the rows for keys that repeat in a sample of `rows` are broadcast if they fit within the
    threshold. Inputs smaller than `min_bytes` skip this optimization, as it would cost more than it saves.
    """
    max_keys = min(broadcast_threshold(rows) // POPULAR_KEY_BYTES, MAX_POPULAR_KEYS)
    if (
        max_keys >= shuffle_partitions(rows)
        and input_bytes(rows) >= min_bytes
        and not fits_broadcast(lookup)
    ):
        counts = (
            rows.select(*on)
            .sample(PROFILE_FRACTION, seed=0)
            .groupBy(*on)
            .agg(F.count("*").alias("_sightings"))
        )
        keys = materialize(
            counts.filter("_sightings > 1")
            .orderBy(desc("_sightings"), *on)
            .limit(max_keys)
            .select(*on)
        )
        if fits_broadcast(keys):
            keys = broadcast(keys)
            hot_lookup = materialize(splittable_join(lookup, keys, on, "left_semi"))
            if fits_broadcast(hot_lookup):
                hot = splittable_join(
                    splittable_join(rows, keys, on, "left_semi"),
                    broadcast(hot_lookup),
                    on,
                    "left",
                )
                # No remaining key has more rows than an average partition, so salting is unnecessary.
                cold = splittable_join(
                    splittable_join(rows, keys, on, "left_anti"), lookup, on, "left"
                )
                return hot.unionByName(cold)
    return lookup_join(rows, lookup, on, spread_by=spread_by)
