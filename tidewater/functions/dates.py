"""Calendar arithmetic on wall-clock (``timestamp_ntz``) values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import _col

EPOCH_NTZ = "1970-01-01 00:00:00"


def strict_timestamp(c: Column | str, label: str = "timestamp") -> Column:
    """Cast to ``timestamp_ntz``: null stays null, malformed text fails the job.

    The check does not depend on ANSI mode: a non-null value whose cast is
    null raises an error inside the task.
    """
    src = _col(c)
    cast = src.try_cast("timestamp_ntz")
    return F.when(src.isNotNull() & cast.isNull(),
                  F.raise_error(F.concat(F.lit(f"malformed {label}: "), src.cast("string")))
                  ).otherwise(cast).cast("timestamp_ntz")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed count of calendar-day boundaries from ``start`` to ``end`` (bigint).

    Only the dates matter: 23:50 to 00:10 the next day is one day.
    """
    return F.datediff(_col(end).cast("date"), _col(start).cast("date")).cast("long")


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a wall-clock time, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def epoch_micros_utc(c: Column | str) -> Column:
    """Microseconds since the epoch of a wall-clock time read as UTC.

    Independent of the session time zone: the difference of two
    ``timestamp_ntz`` values involves no zone.
    """
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), _col(c))


def as_utc_instant(c: Column | str) -> Column:
    """Read a wall-clock time as a UTC instant (``timestamp``)."""
    return F.timestamp_micros(epoch_micros_utc(c))
