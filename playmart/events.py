"""Helpers for classifying activity log events as plays or errors and deduplicating them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from playmart.operators.sets import project_distinct
from playmart.operators.sizing import bounded_tasks
from playmart.schemas import EVENT_SCHEMA
from playmart.sources.scratch import materialize

PLAY_PAGE = "NextSong"
ADVERT_PAGE = "Advert"
OFFER_PAGE = "Upgrade"
CONFIRM_UPGRADE_PAGE = "Confirm Upgrade"
CLOSE_ACCOUNT_PAGE = "Close Account"

FREE, PAID = "free", "paid"
FIRST_ERROR_STATUS = 400

# Session ids are not unique across users, so sessions need a composite key.
SESSION_KEY = ["user_id", "session_id"]


def is_play() -> Column:
    return col("page") == PLAY_PAGE


def is_error() -> Column:
    return col("status") >= FIRST_ERROR_STATUS


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all `columns` are non-null. Unlike `dropna`, it is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def total_seconds(duration: Column | str) -> Column:
    """Return an aggregate expression that sums song durations, defaulting to 0 if there are none."""
    return coalesce(F.sum(duration), lit(0)).cast("decimal(24,6)")


def unique_events(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` once per distinct event, ignoring duplicate and resent records."""
    return project_distinct(log, EVENT_SCHEMA.names, *columns)


def deduplicate_events(log: DataFrame) -> DataFrame:
    """Return one full row per distinct event, with its occurrence count and first delivery time."""
    events = log.groupBy(*EVENT_SCHEMA.names).agg(
        count("*").alias("copies"), F.min("delivered_at").alias("first_delivered_at")
    )
    # Each task buffers nearly all its rows at full width. Tasks are sized at execution time, so materialize here.
    with bounded_tasks(log):
        return materialize(events)
