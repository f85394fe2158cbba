"""UTC calendar arithmetic on epoch milliseconds, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    expr,
    floor,
    hour,
    month,
    trunc,
    weekofyear,
    year,
)

from playmart.functions.columns import as_column, floor_div

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

EPOCH = datetime(1970, 1, 1)


def epoch_ms(dt: datetime) -> int:
    """Convert a naive UTC datetime to epoch milliseconds."""
    return (dt - EPOCH) // timedelta(milliseconds=1)


def utc_literal(dt: datetime) -> Column:
    """Convert a naive UTC datetime to a TIMESTAMP_NTZ literal. `F.lit` would interpret it as local time."""
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat(sep=' ')}'")


def ms_to_timestamp(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC TIMESTAMP_NTZ, preserving millisecond precision."""
    return utc_literal(EPOCH) + as_column(ms).cast("bigint") * expr(
        "INTERVAL '0.001' SECOND"
    )


def timestamp_to_ms(timestamp: Column | str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to epoch milliseconds, rounding down."""
    seconds = (as_column(timestamp) - utc_literal(EPOCH)).cast("decimal(18,6)")
    return floor(seconds * SECOND_MS).cast("bigint")


def ms_to_date(ms: Column | str) -> Column:
    return date_from_unix_date(floor_div(ms, DAY_MS).cast("int"))


def ms_to_week(ms: Column | str) -> Column:
    """Return the Monday of the UTC week containing `ms`."""
    return trunc(ms_to_date(ms), "week")


def ms_to_month(ms: Column | str) -> Column:
    """Return the first day of the UTC month containing `ms`."""
    return trunc(ms_to_date(ms), "month")


def period_start_ms(ms: Column | str, period_ms: int) -> Column:
    """Return the start of the epoch-aligned period containing `ms`."""
    return floor_div(ms, period_ms) * period_ms


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the time dimension attributes, using ISO week, calendar year, and Sunday as weekday 0."""
    parts = {
        "hour": hour(timestamp),
        "day": dayofmonth(timestamp),
        "week": weekofyear(timestamp),
        "month": month(timestamp),
        "year": year(timestamp),
        "weekday": dayofweek(timestamp) - 1,
    }
    return {name: part.cast("smallint") for name, part in parts.items()}
