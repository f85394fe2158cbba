"""Active user, retention, conversion and subscription reports.

Events are aggregated to one row per user per day or week before any window function runs. Window partition size
is therefore bounded by the date range, regardless of how many events a user has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    lag,
    lead,
    least,
    lit,
    pmod,
    row_number,
    when,
)

from playmart.events import (
    ADVERT_PAGE,
    CONFIRM_UPGRADE_PAGE,
    FREE,
    OFFER_PAGE,
    PAID,
    all_not_null,
)
from playmart.functions.timestamps import SECOND_MS, WEEK_MS, ms_to_date, ms_to_week
from playmart.operators.joins import lookup_join
from playmart.sources.scratch import materialize

WEEK_DAYS, MONTH_DAYS = 7, 28


def rolling_active_users(log: DataFrame) -> DataFrame:
    """Compute exact 1-day, 7-day and 28-day rolling active user counts for each date.

    Each active day covers the dates until the user's next active day, capped at 28 days. These intervals never
    overlap, so a user is counted at most once per date and no distinct count is needed.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    activity_intervals = (
        log.filter(all_not_null("user_id", "ts"))
        .select("user_id", ms_to_date("ts").alias("day"))
        .distinct()
        .withColumn(
            "lasts",
            least(datediff(lead("day").over(user_window), "day"), lit(MONTH_DAYS)),
        )
        .withColumn("is_new", lag("day").over(user_window).isNull())
        .groupBy("day", "lasts")
        .agg(count("*").alias("users"), count_if("is_new").alias("new_users"))
    )
    return (
        activity_intervals.withColumn("age", expr("explode(sequence(0, lasts - 1))"))
        .groupBy(date_add("day", "age").alias("event_date"))
        .agg(
            expr("sum(users) FILTER (WHERE age = 0) AS users_1d"),
            expr(f"sum(users) FILTER (WHERE age < {WEEK_DAYS}) AS users_7d"),
            expr("sum(users) AS users_28d"),
            expr("sum(new_users) FILTER (WHERE age = 0) AS new_users"),
        )
        .filter(all_not_null("users_1d"))
        .withColumn("stickiness", col("users_1d") / col("users_28d"))
    )


def weekly_retention(log: DataFrame) -> DataFrame:
    """Compute the share of each weekly registration cohort that is active in each week from registration onward."""
    user_window = Window.partitionBy("user_id")
    user_weeks = (
        log.filter(all_not_null("user_id"))
        .groupBy("user_id", ms_to_week("ts").alias("week"))
        .agg(F.min("registration").alias("registration"))
        .withColumn("cohort_week", ms_to_week(F.min("registration").over(user_window)))
        .withColumn("counts_user", row_number().over(user_window.orderBy("week")) == 1)
    )
    return (
        user_weeks.filter(all_not_null("cohort_week"))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / WEEK_DAYS).cast("int").alias("week_no"),
        )
        .agg(
            count_if("counts_user").alias("cohort_users"),
            count("*").alias("active_users"),
        )
        .withColumn(
            "cohort_users",
            F.sum("cohort_users").over(Window.partitionBy("cohort_week")),
        )
        .filter("week_no >= 0")
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def advert_funnel(log: DataFrame, conversion_window_ms: int = WEEK_MS) -> DataFrame:
    """Compute the ad-to-offer-to-upgrade funnel within the conversion window, by week of each user's first ad."""

    def get_page_views(page: str) -> DataFrame:
        return log.filter(
            all_not_null("user_id", "ts") & (col("page") == page)
        ).selectExpr("user_id", "CAST(ts AS bigint)")

    def build_next_stage(previous_stage: DataFrame, page: str) -> DataFrame:
        return (
            lookup_join(get_page_views(page), previous_stage, ["user_id"], "inner")
            .filter(
                col("ts").between(col("reached"), col("entered") + conversion_window_ms)
            )
            .groupBy("user_id", "entered")
            .agg(F.min("ts").alias("reached"))
        )

    entered = materialize(
        get_page_views(ADVERT_PAGE)
        .groupBy("user_id")
        .agg(F.min("ts").alias("entered"), F.min("ts").alias("reached"))
    )
    viewed_offer = materialize(build_next_stage(entered, OFFER_PAGE))
    converted = build_next_stage(viewed_offer, CONFIRM_UPGRADE_PAGE)
    stages = (
        entered.withColumn("stage", lit("entered"))
        .unionByName(viewed_offer.withColumn("stage", lit("offer")))
        .unionByName(converted.withColumn("stage", lit("converted")))
    )
    seconds_to_convert = when(
        col("stage") == "converted", (col("reached") - col("entered")) / SECOND_MS
    )
    return stages.groupBy(ms_to_week("entered").alias("entry_week")).agg(
        *(
            count_if(col("stage") == stage).alias(f"{stage}_users")
            for stage in ("entered", "offer", "converted")
        ),
        avg(seconds_to_convert).alias("mean_seconds_to_convert"),
    )


def daily_subscribers(log: DataFrame) -> DataFrame:
    """Compute end-of-day paid and free user counts as running totals of daily subscription level changes."""
    # Pack the timestamp and level into one bigint, which aggregates faster than a struct. Ties resolve to paid.
    latest_packed_level = F.max(
        col("ts").cast("bigint") * 2 + (col("level") == PAID).cast("int")
    )
    daily_changes = (
        log.filter(all_not_null("user_id", "ts") & col("level").isin(FREE, PAID))
        .groupBy("user_id", ms_to_date("ts").alias("event_date"))
        .agg((pmod(latest_packed_level, lit(2)) == 1).alias("is_paid"))
        .withColumn(
            "was_paid",
            lag("is_paid").over(Window.partitionBy("user_id").orderBy("event_date")),
        )
        .groupBy("event_date")
        .agg(
            expr("count_if(is_paid AND NOT was_paid) AS upgrades"),
            expr("count_if(was_paid AND NOT is_paid) AS downgrades"),
            expr("count_if(was_paid IS NULL AND is_paid) AS new_paid"),
            expr("count_if(was_paid IS NULL AND NOT is_paid) AS new_free"),
        )
    )
    # An unpartitioned window is safe here because the input has only one row per date.
    cumulative_window = Window.orderBy("event_date")
    return daily_changes.select(
        "event_date",
        F.sum(expr("new_paid + upgrades - downgrades"))
        .over(cumulative_window)
        .alias("paid_users"),
        F.sum(expr("new_free + downgrades - upgrades"))
        .over(cumulative_window)
        .alias("free_users"),
        "upgrades",
        "downgrades",
        "new_paid",
    )
