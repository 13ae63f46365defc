"""Date and time helpers. All timestamps are timezone-naive UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    day,
    expr,
    format_string,
    hour,
    lit,
    make_date,
    make_dt_interval,
    minute,
    month,
    second,
    when,
    year,
)

_EPOCH = datetime(1970, 1, 1)


def resolve_as_of(as_of: datetime | None = None) -> datetime:
    """Return the run timestamp as naive UTC: ``as_of`` if given, otherwise the current time."""
    timestamp = as_of or datetime.now(UTC)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def at(as_of: datetime | None = None) -> Column:
    """Return the run timestamp as a literal column, so it is the same across all rows and retries."""
    return expr(f"TIMESTAMP_NTZ '{resolve_as_of(as_of).isoformat(' ')}'")


def add_days(time: Column, days: int) -> Column:
    """Add whole days to a timestamp, preserving the time of day."""
    return time + make_dt_interval(days=lit(days))


def format_time(time: Column) -> Column:
    """Format a timestamp as ``dd-MM-yyyy HH:mm:ss``.

    Avoids ``date_format``, which uses the session time zone and would shift times in a daylight-saving gap.
    """
    extractors = (day, month, year, hour, minute, second)
    formatted = format_string(
        "%02d-%02d-%04d %02d:%02d:%02d", *(extract(time) for extract in extractors)
    )
    return when(time.isNotNull(), formatted)


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes."""
    return make_dt_interval(mins=lit(count))


def floor_time(time: Column, step_minutes: int) -> Column:
    """Round ``time`` down to a multiple of ``step_minutes``."""
    whole_steps = ((time - at(_EPOCH)).cast("long") / (60 * step_minutes)).cast("long")
    truncated = at(_EPOCH) + minutes(step_minutes) * whole_steps
    return when(truncated > time, truncated - minutes(step_minutes)).otherwise(
        truncated
    )


def interval_index(time: Column, step_minutes: int) -> Column:
    """Return the epoch-based index of the ``step_minutes`` interval containing ``time``; negative before 1970."""
    return (
        (floor_time(time, step_minutes) - at(_EPOCH)).cast("long") / (60 * step_minutes)
    ).cast("long")


def ceil_time(time: Column, step_minutes: int) -> Column:
    """Round ``time`` up to a multiple of ``step_minutes``."""
    return floor_time(time - expr("INTERVAL 1 MICROSECOND"), step_minutes) + minutes(
        step_minutes
    )


def sale_year(alias: str = "yearly") -> Column:
    """Return the calendar year of the sale date."""
    return year("date").alias(alias)


def sold_in_years(first_year: int, last_year: int | None = None) -> Column:
    """Return whether the sale date is in a year or inclusive range of years; null if the date is null.

    Uses a date range for predicate pushdown, since Parquet cannot skip row groups by ``year(date)``.
    """
    first_day = make_date(lit(first_year), lit(1), lit(1))
    last_day = make_date(
        lit(first_year if last_year is None else last_year), lit(12), lit(31)
    )
    return col("date").between(first_day, last_day)
