"""Arithmetic on ``timestamp_ntz`` columns interpreted as UTC.

Casting between Spark's two timestamp types uses the session time zone, which shifts window boundaries and
merges the hours around a daylight-saving transition. These functions use epoch microseconds instead.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowtable.functions.columns import ColumnOrName, as_column
from flowtable.functions.numbers import truncated_divide

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{to_micros(duration)} microseconds"


def to_interval(duration: timedelta) -> Column:
    """Convert a duration to an interval column that can be added to a timestamp."""
    return F.expr(f"INTERVAL {to_interval_string(duration)}")


def epoch_micros(time: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return truncated_divide(
        as_column(time) - F.expr(_EPOCH), to_interval(timedelta(microseconds=1))
    )


def from_epoch_micros(micros: Column | int) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``. Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", F.lit(micros), F.expr(_EPOCH))


def to_instant(time: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``, the only type that watermarks accept."""
    return F.timestamp_micros(epoch_micros(time))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``. Inverse of :func:`to_instant`."""
    return from_epoch_micros(F.unix_micros(instant))
