"""Arithmetic on epoch millisecond timestamps.

Sensors can report any 64-bit value as a timestamp, so these expressions are overflow-safe. They
are also independent of the session time zone.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The last millisecond of the year 9999.
LAST_CALENDAR_MS = 253_402_300_799_999


def time_bucket(time_col: str, width_ms: int) -> Column:
    """Return the index of a timestamp's ``width_ms``-wide bucket, using exact floor division."""
    quotient = F.call_function("div", F.col(time_col), F.lit(width_ms))
    return quotient - (F.col(time_col) % width_ms < 0).cast("long")


def bucket_start(time_col: str, width_ms: int) -> Column:
    """Return the start of a timestamp's bucket, or null if it is below the 64-bit range."""
    return F.try_subtract(F.col(time_col), F.pmod(time_col, F.lit(width_ms)))


def truncate_time(time_col: str, width_ms: int) -> Column:
    """Round a timestamp towards zero to a multiple of ``width_ms``. Always fits in 64 bits."""
    return F.col(time_col) - F.col(time_col) % width_ms


def buckets_in_range(
    time_col: str, width_ms: int, lookback_ms: int, lookahead_ms: int
) -> Column:
    """Return an array of the buckets overlapping ``[time - lookback_ms, time + lookahead_ms]``.

    Neither ``lookback_ms`` nor ``lookahead_ms`` may exceed ``width_ms``.
    """
    bucket = time_bucket(time_col, width_ms)
    offset = F.pmod(time_col, F.lit(width_ms))
    return F.sequence(
        bucket - (offset < lookback_ms).cast("long"),
        bucket + (offset >= width_ms - lookahead_ms).cast("long"),
    )


def follows_within(earlier: Column, later: Column, max_gap_ms: int) -> Column:
    """Check that ``later`` is at most ``max_gap_ms`` after ``earlier``; false if either is null."""
    return F.coalesce(F.try_subtract(later, earlier) <= max_gap_ms, F.lit(False))


def utc_date(time_col: str) -> Column:
    """Return the UTC date of a timestamp, or null outside the years 1970 to 9999."""
    date = F.date_from_unix_date(time_bucket(time_col, DAY_MS).try_cast("int"))
    return F.when(F.col(time_col).between(0, LAST_CALENDAR_MS), date)


def on_date(time_col: str, date: datetime.date) -> Column:
    """Match timestamps on a UTC date, using a range filter to allow predicate pushdown."""
    start_ms = (date - datetime.date(1970, 1, 1)).days * DAY_MS
    return F.col(time_col).between(start_ms, start_ms + DAY_MS - 1)
