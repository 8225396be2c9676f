"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert their input using the session time
zone, which shifts wall-clock times that fall into a daylight-saving gap. These functions do not.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    datediff,
    hour,
    lit,
    month,
    pmod,
    substring,
    translate,
    trunc,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def time_literal(dt: datetime) -> Column:
    """Convert a naive Python datetime to a ``timestamp_ntz`` literal."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def day_of(time: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return time.cast("date")


def month_of(time: Column) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(day_of(time), "month")


def hour_of(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(time).cast("timestamp_ntz") + lit(timedelta(hours=1)) * hour(time)


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact, signed number of microseconds from ``start`` to ``end``."""
    return call_function("div", end - start, lit(timedelta(microseconds=1)))


def whole_units_between(start: Column, end: Column, unit_micros: int) -> Column:
    """Return the elapsed time floored to whole units, e.g. -1 minute floors to -1 day."""
    micros = micros_between(start, end)
    return call_function(
        "div", micros - pmod(micros, lit(unit_micros)), lit(unit_micros)
    )


def calendar_days_between(start: Column, end: Column) -> Column:
    """Return the signed number of calendar days from ``start`` to ``end``."""
    return datediff(day_of(end), day_of(start))


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the signed number of month boundaries between two dates."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def time_slot(time: Column, width_micros: int) -> Column:
    """Return the index of the fixed-width bucket containing ``time``, counted from the epoch."""
    return whole_units_between(time_literal(datetime(1970, 1, 1)), time, width_micros)


def month_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return substring(day_of(time).cast("string"), 1, 7)


def compact_text(time: Column) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss``."""
    return translate(substring(time.cast("string"), 1, 19), "-: ", "")
