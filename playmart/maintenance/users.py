"""User tables that complement the append-only dimension: current state (SCD Type 1) and level history (SCD Type 2)."""

import math
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, struct, when

from playmart.events import all_not_null
from playmart.functions.columns import floor_div
from playmart.functions.timestamps import HOUR_MS, ms_to_timestamp, timestamp_to_ms
from playmart.operators.joins import lookup_join, splittable_join
from playmart.operators.ordering import with_next, with_previous, with_running_totals
from playmart.sources.merged import MergedTable
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.warehouse import (
    Table,
    TableSpec,
    Warehouse,
    partition_by_month_from_ms,
    partition_by_user,
)

CURRENT_USERS = TableSpec(
    "current_users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
        "ts": "decimal(13,0)",
        "item_in_session": "int",
        "inserted_by": "bigint",
        "changed_by": "bigint",
    },
    partition_by_user(),
)
LEVEL_OBSERVATIONS = TableSpec(
    "level_sightings",
    {"user_id": "bigint", "ts": "bigint", "level": "string"},
    partition_by_month_from_ms("ts") | partition_by_user(),
)
LEVEL_HISTORY = TableSpec(
    "level_history",
    {
        "user_id": "bigint",
        "version_no": "int",
        "level": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
        "revision": "bigint",
    },
    partition_by_user(),
)

# Warehouse property holding the number of level history merges started so far.
REVISION_PROPERTY = "level_history_revision"

USER_DETAILS = ["first_name", "last_name", "gender", "level"]
# A user's current row is the maximum by these columns. The trailing columns are only tie-breakers.
RECENCY_ORDER = ["ts", "item_in_session", "level", "last_name", "first_name", "gender"]


def _get_latest_user_records(versions: DataFrame) -> DataFrame:
    """Return each user's latest record and the last delivery that changed its values. Assumes few versions per user."""
    running_window = Window.partitionBy("user_id").orderBy("changed_by", *RECENCY_ORDER)
    with_latest = versions.withColumn(
        "winner", F.max(struct(*RECENCY_ORDER)).over(running_window)
    )
    values = col("winner").dropFields("item_in_session")
    return (
        with_latest.withColumn(
            "change",
            when(
                ~values.eqNullSafe(lag(values).over(running_window)), col("changed_by")
            ),
        )
        .groupBy("user_id")
        .agg(
            F.max("winner").alias("winner"),
            F.min("inserted_by").alias("first"),
            F.max("change").alias("last"),
        )
        .selectExpr("user_id", "winner.*", "first AS inserted_by", "last AS changed_by")
    )


def current_users(warehouse: Warehouse) -> MergedTable:
    return MergedTable(warehouse.table(CURRENT_USERS), _get_latest_user_records)


def merge_current_users(
    warehouse: Warehouse, delivery: DataFrame, delivery_no: int
) -> None:
    """Upsert a delivery of events into the current users table. An older record never overwrites a newer one."""
    updates = (
        delivery.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(F.max(struct(*RECENCY_ORDER)).alias("latest"))
    )
    audit_columns = (
        lit(delivery_no).cast("bigint").alias(name)
        for name in ("inserted_by", "changed_by")
    )
    current_users(warehouse).upsert(
        updates.select("user_id", "latest.*", *audit_columns)
    )


def read_current_users(warehouse: Warehouse, delivery_no: int) -> DataFrame:
    """Return the current users, each marked as inserted, updated or unchanged by the latest delivery, `delivery_no`."""
    action = (
        when(col("inserted_by") == delivery_no, "inserted")
        .when(col("changed_by") == delivery_no, "updated")
        .otherwise("unchanged")
    )
    users = current_users(warehouse).read()
    return users.select(
        "user_id",
        *USER_DETAILS,
        ms_to_timestamp("ts").alias("last_seen"),
        action.alias("last_action")
    )


def level_periods(observations: DataFrame) -> DataFrame:
    """Collapse (user_id, ts, level) rows into versioned periods of constant level. Ties on `ts` take the maximum level."""
    partition_by = ["user_id"]
    order_by = ["ts"]
    hour = floor_div("ts", HOUR_MS)
    deduplicated = materialize(
        observations.groupBy("user_id", "ts").agg(F.max("level").alias("level"))
    )
    lagged = with_previous(
        deduplicated,
        partition_by,
        order_by,
        hour,
        profile=deduplicated,
        earlier="level",
    )
    changes = materialize(lagged.filter("NOT level <=> earlier").drop("earlier"))
    versioned = with_running_totals(
        changes, partition_by, order_by, hour, profile=changes, version_no=lit(1)
    )
    return with_next(
        versioned, partition_by, order_by, hour, profile=changes, until="ts"
    ).select(
        "user_id",
        "version_no",
        "level",
        ms_to_timestamp("ts").alias("valid_from"),
        ms_to_timestamp("until").alias("valid_to"),
        col("until").isNull().alias("is_current"),
    )


def _latest_revisions(periods: DataFrame) -> DataFrame:
    latest = periods.groupBy("user_id").agg(F.max("revision").alias("revision"))
    return splittable_join(periods, latest, ["user_id", "revision"], "left_semi")


def read_level_history(warehouse: Warehouse) -> DataFrame:
    return _latest_revisions(warehouse.table(LEVEL_HISTORY).read()).drop("revision")


def _find_users_to_recompute(users: DataFrame, history: DataFrame) -> DataFrame:
    """Return (user_id, since) for users whose history may change, where `since` is their earliest incoming timestamp.

    Users whose incoming observations all fall within their current period and match its level are excluded.
    """
    is_unchanged = (col("only_level") == col("level")) & (
        col("since") >= timestamp_to_ms("valid_from")
    )
    with_current_period = users.join(history.filter("is_current"), "user_id", "left")
    return with_current_period.filter(~is_unchanged.eqNullSafe(True)).select(
        "user_id", "since"
    )


def _read_observations_since(
    observations: Table, affected_users: DataFrame
) -> DataFrame:
    """Read each user's observations at or after `since`, pruning months before each shard's earliest `since`."""
    min_month_by_shard = defaultdict(lambda: math.inf)
    for month, shard in observations.partitions_of(
        affected_users.withColumnRenamed("since", "ts")
    ):
        min_month_by_shard[shard] = min(int(month), min_month_by_shard[shard])
    partitions = [
        (month, shard)
        for month, shard in observations.partitions()
        if int(month) >= min_month_by_shard[shard]
    ]
    return lookup_join(
        observations.read(partitions),
        affected_users,
        ["user_id"],
        "inner",
        spread_by=["ts"],
    ).filter("ts >= since")


def merge_level_history(warehouse: Warehouse, delivery: DataFrame) -> None:
    """Merge a delivery of events into the level history, closing, splitting and inserting validity periods.

    The periods alone do not show when a level resumes after a late-arriving event splits one, so every observation
    is stored in a narrow auxiliary table. A user's existing periods are preserved up to the earliest incoming event
    and recomputed from the observations after that. Only users whose history may change get a new revision.
    """
    observations = warehouse.table(LEVEL_OBSERVATIONS)
    history = warehouse.table(LEVEL_HISTORY)
    incoming = delivery.filter(all_not_null("user_id", "ts", "level")).selectExpr(
        "user_id", "CAST(ts AS bigint)", "level"
    )
    only_level = expr("if(min(level) = max(level), min(level), NULL) AS only_level")
    revision = warehouse.recall(REVISION_PROPERTY, 0) + 1
    warehouse.remember(REVISION_PROPERTY, revision)
    with scratch_scope(warehouse.spark):
        users = materialize(
            incoming.groupBy("user_id").agg(F.min("ts").alias("since"), only_level)
        )
        existing_periods = lookup_join(
            history.read_around(users),
            users.select("user_id"),
            ["user_id"],
            "left_semi",
        )
        existing_periods = materialize(_latest_revisions(existing_periods))
        affected_users = materialize(_find_users_to_recompute(users, existing_periods))
        observations.append_missing(incoming)

        period_starts = existing_periods.select(
            "user_id", timestamp_to_ms("valid_from").alias("ts"), "level"
        )
        unchanged_starts = lookup_join(
            period_starts, affected_users, ["user_id"], "inner"
        ).filter("ts < since")
        periods = level_periods(
            unchanged_starts.unionByName(
                _read_observations_since(observations, affected_users)
            )
        )
        MergedTable(history, _latest_revisions).upsert(
            periods.withColumn("revision", lit(revision))
        )
