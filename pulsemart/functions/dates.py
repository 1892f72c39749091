"""Calendar arithmetic and strict parsing for dates and timezone-naive timestamps.

``date_trunc``, ``date_format`` and ``timestamp_diff`` interpret a ``timestamp_ntz`` in the session
time zone, which shifts wall clock times that fall in a DST transition. These helpers avoid those functions.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
CLOCK_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

SECONDS_PER_WEEK = 7 * 24 * 3600
_EPOCH = date(1970, 1, 1)


def start_of_week(day: date) -> date:
    """Return the Monday of the week containing ``day``."""
    return day - timedelta(days=day.weekday())


def trailing_window_start(as_of: date, days: int) -> date:
    """Return the first date of a trailing window of ``days`` days ending on ``as_of``, inclusive."""
    return as_of - timedelta(days=days - 1)


def timestamp_literal(moment: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def date_of(moment: Column | str) -> Column:
    """Cast a date or timestamp column to a date."""
    return (F.col(moment) if isinstance(moment, str) else moment).cast("date")


def week_start(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(date_of(moment), "week")


def start_of_month(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_of(moment), "month")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return date_of(moment).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def timestamp_from_day_offset(day: Column, offset: timedelta) -> Column:
    """Return the timestamp at ``offset`` from the start of ``day``."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.lit(int(offset.total_seconds()))
    )


def in_date_range(moment: Column, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp falls on a date from ``start_date`` to ``end_date``, inclusive."""
    return (moment >= timestamp_literal(start_date)) & (
        moment < timestamp_literal(end_date + timedelta(days=1))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact, signed number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the signed number of seconds from ``start`` to ``end``, truncated towards zero."""
    return (end - start).cast("bigint")


def epoch_seconds(moment: Column) -> Column:
    """Return the exact number of seconds since the Unix epoch as a decimal."""
    return seconds_between(timestamp_literal(_EPOCH), moment)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a ``timestamp_ntz`` in UTC."""
    return timestamp_literal(_EPOCH) + F.expr("INTERVAL 1 MILLISECOND") * millis


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{DATE_PATTERN}\z"), text).try_cast("date")


def parse_time(text: Column) -> Column:
    """Parse a 'yyyy-MM-dd HH:mm:ss' timestamp (space or T separator, optional fractional seconds); null if invalid."""
    pattern = rf"\A{DATE_PATTERN}[ T]{CLOCK_PATTERN}(?:\.\d+)?\z"
    return F.when(text.rlike(pattern), text).try_cast("timestamp_ntz")


def format_timestamp(moment: Column) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss', dropping fractional seconds."""
    return F.substring_index(moment.cast("string"), ".", 1)


def format_iso_timestamp(moment: Column) -> Column:
    """Format a timestamp as 'yyyy-MM-ddTHH:mm:ss', dropping fractional seconds."""
    return F.translate(format_timestamp(moment), " ", "T")
