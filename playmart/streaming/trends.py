"""Streaming chart of the top songs by distinct listeners, over 24-hour windows that slide every 6 hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, expr
from pyspark.sql.streaming import StreamingQuery

from playmart.events import is_play, all_not_null
from playmart.functions.timestamps import (
    DAY_MS,
    HOUR_MS,
    ms_to_timestamp,
    period_start_ms,
)
from playmart.operators.joins import lookup_join
from playmart.operators.ordering import top_per_group
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import (
    Table,
    TableSpec,
    Warehouse,
    partition_by_day,
    ms_to_date_sql,
)
from playmart.streaming.runner import start_job

PERIOD_MS = DAY_MS
STEP_MS = 6 * HOUR_MS
CHART_LENGTH = 10
# Maximum distance between two time slots in the same window.
_WINDOW_OVERLAP_MS = PERIOD_MS - STEP_MS
_SONG_KEY = ["artist", "song"]

LISTENS = TableSpec(
    "listens",
    {"slot": "bigint", "artist": "string", "song": "string", "user_id": "bigint"},
    partition_by_day(ms_to_date_sql("slot")),
)
TRENDING_SONGS = TableSpec(
    "trending_songs",
    {
        "period_start": "timestamp_ntz",
        "chart_rank": "int",
        "artist": "string",
        "song": "string",
        "listeners": "bigint",
    },
    partition_by_day("period_start"),
)


def _recount_listeners(listens_table: Table, batch_df: DataFrame) -> DataFrame:
    """Recount distinct listeners per window for the songs in the batch.

    Counts are exact for windows in which the batch contains the song, and lower bounds for other windows.
    """
    slot_ranges_df = materialize(
        batch_df.groupBy(*_SONG_KEY).agg(
            (F.min("slot") - _WINDOW_OVERLAP_MS).alias("first"),
            (F.max("slot") + _WINDOW_OVERLAP_MS).alias("last"),
        )
    )
    lookup_slots_df = batch_df.selectExpr(
        f"explode(array(slot - {_WINDOW_OVERLAP_MS}, slot, slot + {_WINDOW_OVERLAP_MS})) AS slot"
    )
    return (
        lookup_join(
            listens_table.read_around(lookup_slots_df),
            slot_ranges_df,
            _SONG_KEY,
            "inner",
            spread_by=["user_id"],
        )
        .filter("slot BETWEEN first AND last")
        .withColumn(
            "period",
            expr(f"explode(sequence(slot - {_WINDOW_OVERLAP_MS}, slot, {STEP_MS}))"),
        )
        .groupBy("period", *_SONG_KEY)
        .agg(count_distinct("user_id").alias("listeners"))
        .select(
            ms_to_timestamp("period").alias("period_start"), *_SONG_KEY, "listeners"
        )
    )


def _rank_top_songs(listener_counts_df: DataFrame) -> DataFrame:
    return top_per_group(
        listener_counts_df,
        ["period_start"],
        [desc("listeners"), *_SONG_KEY],
        CHART_LENGTH,
        "chart_rank",
    )


def chart_trends(
    warehouse: Warehouse, log: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the top ten songs by distinct listeners for each window.

    Each listen is stored once, not once per window. Counts never decrease, so only the previous top ten and the
    songs in the batch need to be ranked. Only daily partitions within one window length of the batch are read.
    """
    listens_table = warehouse.table(LISTENS)
    charts_table = warehouse.table(TRENDING_SONGS)
    plays_df = log.filter(is_play() & all_not_null("user_id", "ts", *_SONG_KEY))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = materialize(batch_df.distinct())
        listens_table.append_missing(batch_df)
        batch_top_songs_df = materialize(
            _rank_top_songs(_recount_listeners(listens_table, batch_df))
        )
        candidates_df = charts_table.read_around(batch_top_songs_df).unionByName(
            batch_top_songs_df
        )
        charts_table.replace(
            _rank_top_songs(
                candidates_df.groupBy("period_start", *_SONG_KEY).agg(
                    F.max("listeners").alias("listeners")
                )
            )
        )

    stream_df = plays_df.select(
        period_start_ms("ts", STEP_MS).alias("slot"), *_SONG_KEY, "user_id"
    )
    return start_job(warehouse, "chart_trends", stream_df, process_batch, interval)
