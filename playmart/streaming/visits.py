"""Sessionize user activity into visits, merging stored visits when a late event closes the gap between them.

Spark's session windows require a watermark and would drop late events, so the visits table holds the state instead.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from playmart.events import is_play, all_not_null
from playmart.functions.columns import floor_div
from playmart.functions.timestamps import MINUTE_MS, ms_to_timestamp
from playmart.operators.joins import lookup_join
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Table, TableSpec, Warehouse, partition_by_day
from playmart.streaming.runner import (
    batch_table_spec,
    deduplicate_events,
    read_batch,
    start_job,
)

SESSION_GAP_MINUTES = 30
_SESSION_GAP_INTERVAL = f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"

# Partitioned by start date. Visits lasting a day or more can overlap any batch, so they go in the null partition.
VISITS = TableSpec(
    "visits",
    {
        "user_id": "bigint",
        "visit_start": "timestamp_ntz",
        "visit_end": "timestamp_ntz",
        "events": "bigint",
        "plays": "bigint",
    },
    partition_by_day("if(visit_end < visit_start + INTERVAL 1 DAY, visit_start, NULL)"),
)
LONG_VISITS_PARTITION = (None,)
_VISIT_INTERVAL_TYPE = "struct<visit_start: timestamp_ntz, visit_end: timestamp_ntz>"
VISIT_CHANGES = batch_table_spec(
    "visit_changes", {**VISITS.columns, "replaces": f"array<{_VISIT_INTERVAL_TYPE}>"}
)


def _aggregate_partial_visits(events_df: DataFrame) -> DataFrame:
    """Pre-aggregate events into time slots too short to contain a session gap.

    The number of rows per user is bounded by the time range, regardless of event volume.
    """
    events_by_slot = events_df.groupBy(
        "user_id", floor_div("ts", SESSION_GAP_MINUTES * MINUTE_MS)
    )
    return events_by_slot.agg(
        ms_to_timestamp(F.min("ts")).alias("visit_start"),
        ms_to_timestamp(F.max("ts")).alias("visit_end"),
        count("*").alias("events"),
        count_if("is_play").alias("plays"),
    ).select(*VISITS.names)


def _read_candidate_visits(
    visits_table: Table, partial_visits_df: DataFrame
) -> DataFrame:
    """Read only the partitions whose stored visits could merge with the new partial visits."""
    days_expr = f"explode(sequence(date(visit_start - {_SESSION_GAP_INTERVAL}) - 1, date(visit_end + {_SESSION_GAP_INTERVAL})))"
    start_dates_df = partial_visits_df.selectExpr(f"{days_expr} AS day").selectExpr(
        "CAST(day AS timestamp_ntz) AS visit_start"
    )
    return visits_table.read(
        {
            LONG_VISITS_PARTITION,
            *visits_table.partitions_of(
                start_dates_df.withColumn("visit_end", col("visit_start"))
            ),
        }
    )


def _compute_changed_visits(
    stored_visits_df: DataFrame, partial_visits_df: DataFrame
) -> DataFrame:
    """Return new and updated visits, with the intervals of the stored visits they supersede in `replaces`."""
    user_bounds_df = partial_visits_df.groupBy("user_id").agg(
        expr(f"min(visit_start) - {_SESSION_GAP_INTERVAL} AS earliest"),
        expr(f"max(visit_end) + {_SESSION_GAP_INTERVAL} AS latest"),
    )
    candidates_df = lookup_join(
        stored_visits_df, user_bounds_df, ["user_id"], "inner"
    ).filter("visit_end >= earliest AND visit_start <= latest")
    intervals_df = candidates_df.selectExpr(*VISITS.names, "false AS is_new").union(
        partial_visits_df.selectExpr(*VISITS.names, "true")
    )

    user_window = Window.partitionBy("user_id").orderBy("visit_start", "is_new")
    return (
        intervals_df.withColumn(
            "active_until",
            F.max("visit_end").over(
                user_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "visit_no",
            count_if(
                expr(f"visit_start > active_until + {_SESSION_GAP_INTERVAL}")
            ).over(user_window),
        )
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("events").alias("events"),
            F.sum("plays").alias("plays"),
            collect_list(
                when(~col("is_new"), struct("visit_start", "visit_end"))
            ).alias("replaces"),
            F.max("is_new").alias("is_new"),
        )
        .filter("is_new")
    )


def track_visits(
    warehouse: Warehouse, log: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain each user's visits. A visit ends after more than 30 minutes of inactivity.

    Merging a batch twice would double-count its events. To keep retries idempotent, its changes are first written
    to a write-ahead log, overwriting those of the previous batch. A retried batch reapplies the logged changes.
    """
    visits_table = warehouse.table(VISITS)
    changes_table = warehouse.table(VISIT_CHANGES)
    events_df = deduplicate_events(
        log.filter(all_not_null("user_id", "ts")),
        "user_id",
        col("ts").cast("bigint"),
        is_play().alias("is_play"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if read_batch(changes_table, batch_id).isEmpty():
            partial_visits_df = materialize(_aggregate_partial_visits(batch_df))
            changed_visits_df = materialize(
                _compute_changed_visits(
                    _read_candidate_visits(visits_table, partial_visits_df),
                    partial_visits_df,
                )
            )
            changes_table.replace_all(
                changed_visits_df.withColumn("batch_id", lit(batch_id)), clustered=True
            )
        changes_df = read_batch(changes_table, batch_id)
        delete_keys_df = changes_df.selectExpr(
            "user_id", "inline(array_append(replaces, struct(visit_start, visit_end)))"
        )
        affected_partitions = visits_table.partitions_of(delete_keys_df)
        unchanged_df = lookup_join(
            visits_table.read(affected_partitions),
            delete_keys_df,
            delete_keys_df.columns,
            "left_anti",
        )
        visits_table.replace(
            unchanged_df.unionByName(changes_df.select(*VISITS.names)),
            affected_partitions,
        )

    return start_job(
        warehouse, "track_visits", events_df, process_batch, interval, stateful=True
    )
