"""Streaming jobs that track each user's current state and attribute upgrades to preceding adverts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence, when
from pyspark.sql.streaming import StreamingQuery

from playmart.events import ADVERT_PAGE, CONFIRM_UPGRADE_PAGE, is_play, all_not_null
from playmart.functions.columns import floor_div
from playmart.functions.timestamps import MINUTE_MS, ms_to_timestamp
from playmart.operators.sets import missing_rows
from playmart.sources.merged import MergedTable
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import (
    TableSpec,
    Warehouse,
    partition_by_month,
    partition_by_month_from_ms,
    partition_by_user,
)
from playmart.streaming.runner import start_job

_TIMESTAMPED_VALUE_TYPE = (
    "struct<ts: decimal(13,0), item_in_session: int, value: string>"
)
LIVE_USERS = TableSpec(
    "live_users",
    {
        "user_id": "bigint",
        "first_ts": "bigint",
        "last_ts": "bigint",
        "level": _TIMESTAMPED_VALUE_TYPE,
        "last_song": _TIMESTAMPED_VALUE_TYPE,
    },
    partition_by_user(),
)
UPGRADE_SIGNALS = TableSpec(
    "upgrade_signals",
    {"user_id": "bigint", "ts": "bigint", "is_upgrade": "boolean"},
    partition_by_month_from_ms("ts"),
)
UPGRADE_ADVERTS = TableSpec(
    "upgrade_adverts",
    {
        "user_id": "bigint",
        "upgraded_at": "timestamp_ntz",
        "adverts": "bigint",
        "last_advert_at": "timestamp_ntz",
    },
    partition_by_month("upgraded_at"),
)

ATTRIBUTION_WINDOW_MS = 30 * MINUTE_MS


def _get_latest_user_state(rows: DataFrame) -> DataFrame:
    latest_exprs = (
        F.max(name).alias(name) for name in ("last_ts", "level", "last_song")
    )
    return rows.groupBy("user_id").agg(
        F.min("first_ts").alias("first_ts"), *latest_exprs
    )


def live_users(warehouse: Warehouse) -> MergedTable:
    return MergedTable(warehouse.table(LIVE_USERS), _get_latest_user_state)


def track_users(
    warehouse: Warehouse, log: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain each user's first and last activity times, current level and last played song.

    Values are stored with their event time and merged using min and max, so the upsert is idempotent and
    independent of arrival order.
    """
    users_table = live_users(warehouse)
    updates_df = log.filter(all_not_null("user_id", "ts")).select(
        "user_id",
        col("ts").cast("bigint").alias("first_ts"),
        col("ts").cast("bigint").alias("last_ts"),
        when(
            all_not_null("level"), expr("struct(ts, item_in_session, level AS value)")
        ).alias("level"),
        when(
            is_play() & all_not_null("song"),
            expr("struct(ts, item_in_session, song AS value)"),
        ).alias("last_song"),
    )
    return start_job(
        warehouse,
        "track_users",
        updates_df,
        lambda batch_df, _: users_table.upsert(_get_latest_user_state(batch_df)),
        interval,
    )


def read_live_users(warehouse: Warehouse) -> DataFrame:
    users_df = live_users(warehouse).read()
    return users_df.select(
        "user_id",
        ms_to_timestamp("first_ts").alias("first_seen"),
        ms_to_timestamp("last_ts").alias("last_seen"),
        col("level.value").alias("level"),
        col("last_song.value").alias("last_song"),
    )


def _assign_time_slots(signals_df: DataFrame) -> DataFrame:
    """Assign events to 30-minute slots. Adverts also go in the next slot, as their attribution window overlaps it."""
    slot = floor_div("ts", ATTRIBUTION_WINDOW_MS)
    return signals_df.withColumn(
        "slot", explode(sequence(slot, slot + (~col("is_upgrade")).cast("int")))
    )


def _count_attributed_adverts(slotted_signals_df: DataFrame) -> DataFrame:
    """Count the adverts in each upgrade's attribution window with a running sum: +1 per advert, -1 on expiry."""
    deltas_df = slotted_signals_df.selectExpr(
        "user_id",
        "slot",
        f"""inline(if(is_upgrade,
            array(struct(ts AS at, 0 AS change)),
            array(struct(ts AS at, 1 AS change), struct(ts + {ATTRIBUTION_WINDOW_MS + 1} AS at, -1 AS change))))""",
    )
    running_window = Window.partitionBy("user_id", "slot").orderBy("at")
    advert_count = F.sum("change").over(running_window)
    last_advert_ts = F.max(expr("if(change = 1, at, NULL)")).over(running_window)
    running_counts_df = deltas_df.withColumns(
        {"adverts": advert_count, "last_advert": when(advert_count > 0, last_advert_ts)}
    )
    return running_counts_df.filter("change = 0").select(
        "user_id",
        ms_to_timestamp("at").alias("upgraded_at"),
        "adverts",
        ms_to_timestamp("last_advert").alias("last_advert_at"),
    )


def attribute_upgrades(
    warehouse: Warehouse, log: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Attribute each confirmed upgrade to the adverts served to that user in the preceding 30 minutes.

    Adverts and upgrades are stored on arrival, and only the time slots affected by a batch are recomputed.
    """
    signals_table = warehouse.table(UPGRADE_SIGNALS)
    attribution_table = warehouse.table(UPGRADE_ADVERTS)
    stream_df = log.filter(
        all_not_null("user_id", "ts")
        & col("page").isin(ADVERT_PAGE, CONFIRM_UPGRADE_PAGE)
    ).select(
        "user_id",
        col("ts").cast("bigint"),
        (col("page") == CONFIRM_UPGRADE_PAGE).alias("is_upgrade"),
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        time_bounds_df = batch_df.selectExpr(
            f"explode(array(ts - {2 * ATTRIBUTION_WINDOW_MS}, ts + {2 * ATTRIBUTION_WINDOW_MS})) AS ts"
        )
        month_partitions = signals_table.partitions_of(time_bounds_df)
        signals_table.append(
            missing_rows(batch_df, signals_table.read(month_partitions))
        )
        affected_slots_df = (
            _assign_time_slots(batch_df).select("user_id", "slot").distinct()
        )
        slotted_signals_df = _assign_time_slots(
            signals_table.read(month_partitions)
        ).join(affected_slots_df, ["user_id", "slot"], "left_semi")
        attribution_table.upsert(
            materialize(_count_attributed_adverts(slotted_signals_df)),
            ["user_id", "upgraded_at"],
        )

    return start_job(
        warehouse, "attribute_upgrades", stream_df, process_batch, interval
    )
