"""Ranking and window operations that avoid sorting a whole group in one task.

A standard window processes each group in a single task. Operators that take a `subpartition` expression instead
split each group into consecutive subpartitions, process each one separately, and combine the results using one
or two rows per subpartition. `subpartition` must be non-decreasing in the sort order; when ordering by time, the
hour is a good choice. `with_next` and `with_previous` require a sort order with no ties within a group.

If a subpartition could be skewed, pass as `profile` a DataFrame that is cheap to read and has the same
distribution as `df`, such as its source log. If it shows skew, range partitioning defines the subpartitions instead.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from playmart.operators.joins import hottest_key_share, lookup_join
from playmart.operators.sizing import fits_broadcast, shuffle_partitions
from playmart.sources.scratch import materialize, create_local_df

# monotonically_increasing_id stores the position within a partition in its low bits.
_POSITION_BITS = 33


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1. Spark applies the group limit before the shuffle."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= k)


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    out_col: str,
    start: int = 0,
    *,
    ranged: bool = False,
    compact: bool = False,
) -> DataFrame:
    """Assign consecutive row numbers from `start`, in the given order.

    Rows are range-partitioned and materialized with their position in the partition, so a task retry cannot
    renumber them. Only one count per partition is collected and broadcast. Set `ranged` to skip the shuffle if
    `df` is already range-partitioned by the leading sort columns. `compact` is passed to `materialize`.
    """
    sorted_df = (df if ranged else df.repartitionByRange(*order)).sortWithinPartitions(
        *order
    )
    materialized = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id()), compact=compact
    )
    indexed = materialized.withColumn("_part", shiftright("_place", _POSITION_BITS))
    sizes = sorted(indexed.groupBy("_part").count().collect())
    first_numbers = accumulate((size for _, size in sizes), initial=start)
    offsets = [
        (part_id, first - (part_id << _POSITION_BITS))
        for (part_id, _), first in zip(sizes, first_numbers)
    ]
    joined = indexed.join(
        broadcast(
            create_local_df(df.sparkSession, offsets, "_part bigint, _shift bigint")
        ),
        "_part",
    )
    return joined.withColumn(out_col, col("_place") + col("_shift")).drop(
        "_part", "_place", "_shift"
    )


def number_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    out_col: str,
    start: int = 0,
) -> DataFrame:
    """Assign consecutive row numbers from `start` within each group, regardless of group size."""
    numbered = number_rows(df, [*by, *order], out_col)
    offsets = materialize(numbered.groupBy(*by).agg(F.min(out_col).alias("_first")))
    return (
        lookup_join(numbered, offsets, by)
        .withColumn(out_col, col(out_col) - col("_first") + start)
        .drop("_first")
    )


def _assign_subpartitions(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    subpartition: Column,
    profile: DataFrame | None,
) -> DataFrame:
    """Add the subpartition ID as `_section`, falling back to range partitioning if `profile` shows skew.

    Range boundaries are sampled, so the result is materialized to keep them consistent across reads and task retries.
    """
    if profile is not None and not fits_broadcast(profile):
        if hottest_key_share(
            profile.withColumn("_section", subpartition), [*by, "_section"]
        ) > 1 / shuffle_partitions(df):
            return materialize(
                df.repartitionByRange(*by, *order).withColumn(
                    "_section", spark_partition_id()
                )
            )
    return df.withColumn("_section", subpartition)


def _with_adjacent_row(
    partitioned: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, str],
    offset: int,
) -> DataFrame:
    local_window = Window.partitionBy(*by, "_section").orderBy(*order)
    group_window = Window.partitionBy(*by).orderBy(*order)
    flagged = partitioned.withColumns(
        {
            **{
                name: lead(source, offset).over(local_window)
                for name, source in values.items()
            },
            "_looks_out": lead(lit(False), offset, True).over(local_window),
            "_seen_from_outside": lag(lit(False), offset, True).over(local_window),
        }
    )
    boundary_rows = flagged.filter("_looks_out OR _seen_from_outside").withColumns(
        {
            name: lead(source, offset).over(group_window)
            for name, source in values.items()
        }
    )
    combined = flagged.filter("NOT _looks_out").unionByName(
        boundary_rows.filter("_looks_out")
    )
    return combined.drop("_section", "_looks_out", "_seen_from_outside")


def with_next(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    subpartition: Column,
    profile: DataFrame | None = None,
    **values: str,
) -> DataFrame:
    """Add columns from the next row (lead), given as new_name="column". They are null in each group's last row."""
    return _with_adjacent_row(
        _assign_subpartitions(df, by, order, subpartition, profile),
        by,
        order,
        values,
        1,
    )


def with_previous(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    subpartition: Column,
    profile: DataFrame | None = None,
    **values: str,
) -> DataFrame:
    """Add columns from the previous row (lag), given as new_name="column". They are null in each group's first row."""
    return _with_adjacent_row(
        _assign_subpartitions(df, by, order, subpartition, profile),
        by,
        order,
        values,
        -1,
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    subpartition: Column,
    profile: DataFrame | None = None,
    **totals: Column | str,
) -> DataFrame:
    """Add cumulative sums per group, including the current row and its ties, given as new_name=amount.

    The columns in `by` and the amounts must not be null.
    """
    keys = [*by, "_section"]
    partitioned = _assign_subpartitions(df, by, order, subpartition, profile)
    local_window = Window.partitionBy(*keys).orderBy(*order)
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_section")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in totals.items()))
        .select(
            *keys,
            *(
                coalesce(F.sum(name).over(preceding), lit(0)).alias(f"_{name}")
                for name in totals
            ),
        )
    )
    local_sums = partitioned.withColumns(
        {name: F.sum(amount).over(local_window) for name, amount in totals.items()}
    )
    return local_sums.join(offsets, keys).selectExpr(
        *df.columns, *(f"{name} + _{name} AS {name}" for name in totals)
    )
