"""Null-safe set operations that deduplicate rows before the shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count

from playmart.functions.columns import row_hash
from playmart.operators.joins import splittable_join

FINGERPRINT_COLUMNS = ["_print_0", "_print_1"]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of the columns. For 10**13 rows, the probability of any collision is below 10**-12."""
    return [
        row_hash(columns, seed).alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]


def project_distinct(
    df: DataFrame, key_cols: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Select `columns` once per distinct value of `key_cols`, from which they must be derived.

    Only the selected columns and a fingerprint are shuffled, rather than the wide key.
    """
    return (
        df.select(*columns, *fingerprint(key_cols))
        .distinct()
        .drop(*FINGERPRINT_COLUMNS)
    )


def group_identical_sets(
    members: DataFrame, owner_col: str, item_cols: Sequence[str], min_size: int = 1
) -> DataFrame:
    """Return (`owner_col`, size, leader, twins) for sets with at least `min_size` distinct items.

    Among owners with identical sets, `leader` is the representative (the minimum owner) and `twins` is the total count.
    """
    set_key = ["size", *FINGERPRINT_COLUMNS]
    sets = (
        members.select(owner_col, *fingerprint(item_cols))
        .groupBy(owner_col)
        .agg(
            count("*").alias("size"),
            *(bit_xor(name).alias(name) for name in FINGERPRINT_COLUMNS),
        )
        .filter(col("size") >= min_size)
    )
    representatives = sets.groupBy(*set_key).agg(
        F.min(owner_col).alias("leader"), count("*").alias("twins")
    )
    return splittable_join(sets, representatives, set_key).select(
        owner_col, "size", "leader", "twins"
    )


def missing_rows(
    source: DataFrame,
    target: DataFrame,
    carried: Sequence[str] = (),
    ranged_by: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct rows of `source` that are not in `target`, like SQL EXCEPT.

    Spark plans EXCEPT as an anti join followed by an aggregate, which takes two shuffles and sends all duplicates
    of a row to the same task. Aggregating the union of both sides takes one shuffle of partially aggregated rows.
    The `carried` columns are not compared; each takes its minimum value among rows that are otherwise equal.

    With `ranged_by`, a subset of the compared columns, the shuffle range-partitions the result by those columns.
    Deduplication then happens only after the shuffle, so these columns should not be skewed.
    """
    columns = [f"`{name}`" for name in source.columns if name not in carried]
    combined = source.selectExpr(*columns, *carried, "false AS _stored").union(
        target.selectExpr(*columns, *("NULL" for _ in carried), "true")
    )
    if ranged_by:
        combined = combined.repartitionByRange(*ranged_by)
    aggregates = (
        F.max("_stored").alias("_stored"),
        *(F.min(name).alias(name) for name in carried),
    )
    return (
        combined.groupBy(*columns)
        .agg(*aggregates)
        .filter("NOT _stored")
        .drop("_stored")
    )
