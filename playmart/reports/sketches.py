"""Approximate aggregations with bounded error, using sketches whose size does not grow with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from playmart.events import SESSION_KEY, is_play, all_not_null
from playmart.functions.timestamps import ms_to_month, ms_to_week
from playmart.operators.sizing import buckets_for
from playmart.sources.warehouse import TableSpec, Warehouse, partition_by_month

# 2**14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

AUDIENCE_SKETCHES = TableSpec(
    "audience_sketches",
    {"artist": "string", "month_start": "date", "sketch": "binary"},
    partition_by_month("month_start"),
)


def update_audience_sketches(warehouse: Warehouse, log: DataFrame) -> None:
    """Merge plays into the stored HyperLogLog sketch for each artist and month. The update is idempotent."""
    table = warehouse.table(AUDIENCE_SKETCHES)
    plays = log.filter(is_play() & all_not_null("artist", "user_id", "ts")).withColumn(
        "month_start", ms_to_month("ts")
    )
    new_sketches = plays.groupBy("artist", "month_start").agg(
        hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch")
    )
    combined_sketches = new_sketches.unionByName(table.read_around(plays))
    table.replace(
        combined_sketches.groupBy("artist", "month_start").agg(
            hll_union_agg("sketch").alias("sketch")
        )
    )


def audience_estimates(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct listeners per artist and month from the stored sketches. All-time rows have a null month."""
    monthly_sketches = warehouse.table(AUDIENCE_SKETCHES).read()
    all_time_sketches = monthly_sketches.groupBy("artist").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    combined_sketches = monthly_sketches.unionByName(
        all_time_sketches, allowMissingColumns=True
    )
    return combined_sketches.select(
        "artist", "month_start", hll_sketch_estimate("sketch").alias("listeners")
    )


def session_length_quantiles(log: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 session lengths by session start week. The overall row has a null week."""
    sessions = (
        log.filter(all_not_null(*SESSION_KEY, "ts"))
        .groupBy(*SESSION_KEY)
        .agg(
            ms_to_week(F.min("ts")).alias("week_start"),
            (F.max("ts") - F.min("ts")).cast("bigint").alias("length"),
        )
    )
    quantiles = percentile_approx("length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return sessions.rollup("week_start").agg(
        count("*").alias("sessions"),
        *(
            quantiles[i].alias(name)
            for i, name in enumerate(["p50_ms", "p90_ms", "p99_ms"])
        ),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Find the values in each column, including null, that occur in at least `min_share` of the rows.

    The first pass finds candidates with a fixed number of counters per column and has no false negatives. The
    second pass counts only those candidates, so the long tail is never shuffled.
    """
    string_df = df.select(*(col(name).cast("string") for name in columns))
    # Counters from all tasks are merged on a single node, so coalesce into fewer, larger partitions.
    frequent_items = string_df.coalesce(buckets_for(df)).freqItems(
        list(columns), min_share / 2
    )
    candidates = (
        frequent_items.toDF(*columns)
        .unpivot([], list(columns), "candidate_column", "values")
        .select("candidate_column", explode("values").alias("candidate"))
    )
    is_candidate = expr("column_name = candidate_column AND key_value <=> candidate")
    return (
        string_df.unpivot([], list(columns), "column_name", "key_value")
        .join(broadcast(candidates), is_candidate, "left_semi")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", lit(df.count()).cast("bigint"))
        .filter(col("estimated_rows") >= floor(col("total_rows") * min_share))
    )
