"""As-of join that matches each row to the nearest row of another DataFrame on an ordered column, such as time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, last, least, lit, sequence, struct, when

from playmart.functions.columns import floor_div


def nearest_join(
    probes: DataFrame,
    targets: DataFrame,
    by: Sequence[str],
    order_col: str,
    tolerance: int,
    value_col: str,
    *,
    prefer_later: bool = False,
) -> DataFrame:
    """For each distinct probe, add `value_col` and the signed `offset` of the nearest target in its group.

    Both are null if no target is within `tolerance` on the integer column `order_col`. Ties are broken by the
    smallest value. With `prefer_later`, the later target takes precedence before values are compared.

    To avoid pairing probes with targets, `order_col` is split into bins of twice the tolerance. Each probe is
    replicated to the two bins in range, and a sorted window over each bin finds the preceding and following target.
    """
    bin_width = max(2 * tolerance, 1)
    position = col(order_col)
    points = targets.groupBy(*by, order_col).agg(
        struct(order_col, F.min(value_col).alias(value_col)).alias("_target")
    )
    probe_bins = sequence(
        floor_div(position - tolerance, bin_width),
        floor_div(position + tolerance, bin_width),
    )
    combined = probes.withColumn("_stretch", explode(probe_bins)).unionByName(
        points.withColumn("_stretch", floor_div(order_col, bin_width)),
        allowMissingColumns=True,
    )

    is_probe = col("_target").isNull()
    candidates = []
    for sort_order in (position.asc(), position.desc()):
        window = Window.partitionBy(*by, "_stretch").orderBy(sort_order, is_probe)
        target = last("_target", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        offset = target[order_col] - position
        ranking = struct(
            F.abs(offset).alias("distance"),
            ((offset < 0) & lit(prefer_later)).alias("is_second_choice"),
            target[value_col].alias("value"),
            offset.alias("offset"),
        )
        candidates.append(when(F.abs(offset) <= tolerance, ranking))

    best_match = F.min("_candidate")
    return (
        combined.withColumn("_candidate", least(*candidates))
        .filter(is_probe)
        .groupBy(*probes.columns)
        .agg(best_match["value"].alias(value_col), best_match["offset"].alias("offset"))
    )
