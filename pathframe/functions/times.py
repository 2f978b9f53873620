"""Time parsing and time-of-day encoding as native Spark expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trackers write event times as yyyy-MM-dd HH:mm:ss; anything else is unusable.
FIX_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def trim_blanks(col: Column) -> Column:
    """Remove surrounding spaces and tabs."""
    return F.btrim(col, F.lit(" \t"))


def parse_fix_time(col: Column) -> Column:
    """Parse a tracker time string into TIMESTAMP_NTZ, or null.

    The trimmed text must be exactly ``yyyy-MM-dd HH:mm:ss`` and a real
    calendar date-time; ``try_cast`` rejects impossible days and hours, the
    pattern rejects other layouts (epoch seconds, day-first, no seconds).
    The cast is zone-free, so the result does not depend on the session zone.
    """
    s = trim_blanks(col)
    return F.when(s.rlike(FIX_TIME_PATTERN), s.try_cast("timestamp_ntz"))


def seconds_since_midnight(time: Column) -> Column:
    """3600 hour + 60 minute + second, fractions of a second ignored."""
    return (F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)).cast("int")


def day_fraction(time: Column) -> Column:
    return seconds_since_midnight(time) / F.lit(86400.0)


def sin_time(time: Column) -> Column:
    return F.sin(F.lit(2.0 * math.pi) * day_fraction(time))


def cos_time(time: Column) -> Column:
    return F.cos(F.lit(2.0 * math.pi) * day_fraction(time))


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, with microseconds, as a double."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)


_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def ntz_to_instant(col: Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ as the TIMESTAMP instant of that clock in UTC.

    Zone-free (no session-zone cast), so event-time windows built on it align
    to whole hours of the wall clock whatever the session zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), col))


def instant_to_ntz(col: Column) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    micros = F.unix_micros(col)
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))
