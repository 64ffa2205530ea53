"""Time expressions.

Buckets, minute and hour marks are computed on the epoch microsecond line, so
they are aligned to UTC whatever the session time zone is (a session in a
zone with a half-hour offset would otherwise shift every hour bucket).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded toward minus infinity."""
    return F.unix_seconds(_col(ts))


def from_epoch_seconds(seconds) -> Column:
    """Timestamp from epoch seconds (whole or fractional)."""
    return F.timestamp_seconds(_col(seconds))


def floor_time(ts, micros: int) -> Column:
    """Floor a timestamp to a multiple of ``micros`` on the UTC epoch line."""
    u = F.unix_micros(_col(ts))
    return F.timestamp_micros(u - F.pmod(u, F.lit(micros)))


def truncate_minute(ts) -> Column:
    """``ts`` with seconds and fractions set to zero (UTC)."""
    return floor_time(ts, MICROS_PER_MINUTE)


def truncate_hour(ts) -> Column:
    """``ts`` with minutes, seconds and fractions set to zero (UTC)."""
    return floor_time(ts, MICROS_PER_HOUR)


def minute_bucket(ts, minutes: int = 10) -> Column:
    """Index of the ``minutes``-wide bucket within the UTC hour (0-5 for 10)."""
    if 60 % minutes:
        raise ValueError("minutes must divide 60")
    u = F.unix_micros(_col(ts))
    return F.floor(F.pmod(u, F.lit(MICROS_PER_HOUR)) / F.lit(minutes * MICROS_PER_MINUTE)).cast("int")


def bucket_start(ts, minutes: int = 10) -> Column:
    """Start of the half-open ``minutes`` bucket holding ``ts``, aligned to the UTC hour."""
    if 60 % minutes:
        raise ValueError("minutes must divide 60")
    return floor_time(ts, minutes * MICROS_PER_MINUTE)


def next_mark(ts, minutes: int) -> Column:
    """The first time at or after ``ts`` that is a multiple of ``minutes`` on the UTC epoch line."""
    micros = minutes * MICROS_PER_MINUTE
    return floor_time(_col(ts) + F.make_dt_interval(secs=F.lit((micros - 1) / MICROS_PER_SECOND).cast("decimal(18,6)")), micros)


def shift_minutes(ts, n: int) -> Column:
    """``ts`` plus ``n`` minutes, exactly ``n * 60`` seconds on the time line."""
    return _col(ts) + F.make_dt_interval(mins=F.lit(n))


def utc_date(ts) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def wall_clock(ts, zone: str = "UTC") -> Column:
    """Wall-clock time of the instant ``ts`` in ``zone``, as TIMESTAMP_NTZ.

    The UTC wall clock is rebuilt from epoch microseconds, so the result does
    not depend on the session zone; daylight-saving rules of ``zone`` apply.
    """
    u = F.unix_micros(_col(ts))
    utc_wall = F.timestamp_add("MICROSECOND", u, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
