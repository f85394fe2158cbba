"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from playmart.functions.columns import floor_div
from playmart.operators.joins import splittable_join


def exact_percentiles(
    df: DataFrame, by: Sequence[str], column: str, bin_width: int, **percentiles: int
) -> DataFrame:
    """Compute nearest-rank percentiles of an integer `column` for each group, given as name=percent.

    A histogram locates the bin that contains each percentile. Only those bins, with at most `bin_width` distinct
    values each, are then sorted.
    """

    def reaches_rank(count: Column, percent: int) -> Column:
        return count * 100 >= col("_total") * percent

    binned = df.select(*by, column, floor_div(column, bin_width).alias("_bin"))
    group_window = Window.partitionBy(*by)
    histogram = (
        binned.groupBy(*by, "_bin")
        .agg(F.count("*").alias("_size"))
        .withColumn(
            "_below", F.sum("_size").over(group_window.orderBy("_bin")) - col("_size")
        )
        .withColumn("_total", F.sum("_size").over(group_window))
    )
    start = col("_below")
    end = col("_below") + col("_size")
    bins = histogram.filter(
        reduce(
            or_,
            (
                ~reaches_rank(start, p) & reaches_rank(end, p)
                for p in percentiles.values()
            ),
        )
    )

    counts = (
        splittable_join(binned, bins, [*by, "_bin"])
        .groupBy(*by, "_below", "_total", column)
        .count()
    )
    ranked = counts.withColumn(
        "_rank",
        start + F.sum("count").over(Window.partitionBy(*by, "_below").orderBy(column)),
    )
    return ranked.groupBy(*by).agg(
        *(
            F.min(when(reaches_rank(col("_rank"), p), col(column))).alias(name)
            for name, p in percentiles.items()
        )
    )
