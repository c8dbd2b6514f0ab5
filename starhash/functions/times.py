"""Half-hour slots, calendar fields and evaluation periods."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhash.config import Periods
from starhash.vocabulary import BLIND_TEST, CALIBRATION, KNOWN_INCIDENT

SLOT_SECONDS = 1800
HOUR_SECONDS = 3600
DAY_SECONDS = 86400
SLOTS_PER_DAY = DAY_SECONDS // SLOT_SECONDS
SLOT_HOURS = SLOT_SECONDS / HOUR_SECONDS


def timestamp_literal(text: str) -> Column:
    """Parse a configured timestamp in the session time zone, regardless of Python's time zone."""
    return F.lit(str(text)).cast("timestamp")


def floor_time(time_col: str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds``."""
    epoch = F.unix_seconds(time_col)
    return F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(seconds)))


def event_slot() -> Column:
    """Return the start of the event's half-hour slot."""
    return floor_time("event_time", SLOT_SECONDS).alias("slot")


def slot_number(time_col: str) -> Column:
    """Return the number of complete half-hour slots since the Unix epoch."""
    return F.floor(F.unix_seconds(time_col) / SLOT_SECONDS)


def event_date() -> Column:
    """Return the UTC date of an event."""
    return F.to_date("event_time").alias("event_date")


def distinct_dates(time_col: Column | str) -> Column:
    """Aggregate function: collect distinct dates as strings, which Python handles for any year."""
    return F.collect_set(F.to_date(time_col)).cast("array<string>")


def event_date_in(dates: Iterable[str]) -> Column:
    """Check whether ``event_date`` is in ``dates``, in a form that lets scans prune other dates."""
    return F.col("event_date").isin([F.lit(str(date)).cast("date") for date in dates])


def format_iso_timestamp(time_col: Column | str) -> Column:
    """Format a timestamp as ISO 8601 for document ids and JSON documents."""
    return F.date_format(time_col, "yyyy-MM-dd'T'HH:mm:ss")


def calendar_fields(time_col: str) -> dict[str, Column]:
    """Return the hour, day of week (Monday is 0) and weekend flag columns."""
    weekday = F.weekday(time_col)
    return {
        "hour_of_day": F.hour(time_col),
        "day_of_week": weekday,
        "is_weekend": (weekday >= 5).cast("int"),
    }


def in_any_period(time_col: str, periods: Iterable[tuple[str, str]]) -> Column:
    """Check whether a timestamp falls in any of a small number of inclusive ranges."""
    predicate = F.lit(False)
    for start, end in periods:
        predicate |= F.col(time_col).between(
            timestamp_literal(start), timestamp_literal(end)
        )
    return predicate


def period_type(time_col: str, periods: Periods) -> Column:
    """Return a timestamp's evaluation period. Known incidents take precedence over the cutoff."""
    return (
        F.when(in_any_period(time_col, periods.incidents), KNOWN_INCIDENT)
        .when(
            F.col(time_col) <= timestamp_literal(periods.calibration_end), CALIBRATION
        )
        .otherwise(BLIND_TEST)
    )
