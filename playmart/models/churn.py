"""Churn prediction for recently active users, using logistic regression trained on the previous period."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, log1p

from playmart.events import CLOSE_ACCOUNT_PAGE, PAID, all_not_null
from playmart.functions.columns import floor_div
from playmart.functions.timestamps import DAY_MS, epoch_ms
from playmart.sources.scratch import materialize

PERIOD_DAYS = 28
REGULARIZATION = 0.01
MAX_ITERATIONS = 25


def _user_periods(log: DataFrame, cutoff_ms: int) -> DataFrame:
    """Build features for users active in the period before `cutoff_ms`, with churn labels from the period after."""
    period_ms = PERIOD_DAYS * DAY_MS
    daily_activity = (
        log.filter(
            all_not_null("user_id")
            & col("ts").between(cutoff_ms - period_ms, cutoff_ms + period_ms - 1)
        )
        .groupBy("user_id", floor_div(col("ts") - cutoff_ms, DAY_MS).alias("day"))
        .agg(
            F.max(col("level").eqNullSafe(PAID).cast("int")).alias("paid"),
            F.max(col("page").eqNullSafe(CLOSE_ACCOUNT_PAGE).cast("int")).alias(
                "closed"
            ),
        )
    )
    user_stats = daily_activity.groupBy("user_id").agg(
        expr("CAST(count_if(day < 0) AS int) AS active_days"),
        expr("count_if(day BETWEEN -7 AND -1) AS recent_days"),
        expr("-max(day) FILTER (WHERE day < 0) AS idle_days"),
        expr("-min(day) AS known_days"),
        expr("avg(paid) FILTER (WHERE day < 0) AS paid_share"),
        expr("max(closed) FILTER (WHERE day < 0) AS closed"),
        expr("max(day) < 0 AS churned"),
    )
    # Expected number of visits since the last one, at the user's historical visit rate.
    missed_visits = expr("(idle_days - 1) * active_days / (known_days - idle_days + 7)")
    features = array(
        F.log("active_days"),
        log1p("recent_days"),
        F.log("idle_days"),
        col("idle_days") / PERIOD_DAYS,
        log1p(missed_visits),
        "paid_share",
        "closed",
    )
    return user_stats.filter("active_days > 0").select(
        "user_id", "active_days", "idle_days", "churned", features.alias("features")
    )


def churn_risk(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict, as of midnight at `cutoff`, the probability that each active user has no events in the next 28 days.

    The model is trained with a cutoff 28 days earlier, so no data after `cutoff` leaks into it. If the training
    set lacks either class, the risk falls back to the fraction of the period spent idle. `churned` holds the
    actual outcome, for evaluation.
    """
    scoring_df = _user_periods(log, epoch_ms(cutoff))
    training_df = materialize(
        _user_periods(log, epoch_ms(cutoff) - PERIOD_DAYS * DAY_MS)
    )
    if training_df.select("churned").distinct().count() < 2:
        predictions = scoring_df.withColumn(
            "risk", col("idle_days") / (PERIOD_DAYS + 1)
        )
    else:
        feature_vector = array_to_vector(col("features"))
        examples = training_df.select(
            feature_vector.alias("features"),
            col("churned").cast("double").alias("label"),
        )
        model = LogisticRegression(
            regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, tol=1e-4
        ).fit(examples)
        predictions = model.transform(scoring_df.withColumn("features", feature_vector))
        predictions = predictions.withColumn(
            "risk", vector_to_array(col("probability"))[1]
        )
    return predictions.select("user_id", "active_days", "churned", "risk")
