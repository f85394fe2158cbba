"""Listener segmentation by time of day, using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, pmod

from playmart.events import is_play, all_not_null, unique_events
from playmart.functions.columns import floor_div
from playmart.functions.timestamps import HOUR_MS
from playmart.sources.scratch import materialize

DAYPART_HOURS = 4
MAX_ITERATIONS = 100
SHARE_COLUMNS = [f"share_{hour:02}" for hour in range(0, 24, DAYPART_HOURS)]


def daypart_shares(log: DataFrame) -> DataFrame:
    """Return each user's play count and share of plays in each four-hour UTC daypart."""
    daypart = pmod(
        floor_div("ts", DAYPART_HOURS * HOUR_MS), lit(len(SHARE_COLUMNS))
    ).alias("daypart")
    plays = unique_events(
        log.filter(is_play() & all_not_null("user_id", "ts")), "user_id", daypart
    )
    return plays.groupBy("user_id").agg(
        count("*").alias("plays"),
        *(
            (count_if(col("daypart") == i) / count("*")).alias(name)
            for i, name in enumerate(SHARE_COLUMNS)
        ),
    )


def daypart_segments(
    log: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Return `daypart_shares` with each user's segment, from the lowest-cost of `num_runs` k-means runs."""
    user_shares = materialize(daypart_shares(log))
    if user_shares.select(*SHARE_COLUMNS).distinct().count() < 2:
        return user_shares.withColumn("segment", lit(0))
    features_df = user_shares.withColumn(
        "features", array_to_vector(array(*SHARE_COLUMNS))
    )
    models = (
        KMeans(
            k=num_segments,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=1e-3,
            predictionCol="segment",
        ).fit(features_df)
        for seed in range(num_runs)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
