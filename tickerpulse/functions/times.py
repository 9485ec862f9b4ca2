"""Time expressions: parse post times, derive UTC and session days, count gaps.

Days are derived from epoch seconds, never through the session time zone, so a
user's ``spark.sql.session.timeZone`` cannot move a post to another day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw post times look like 'Mon, 05 Jun 2017 12:00:00 -0000': English weekday and
# month abbreviations, four-digit year, signed four-digit UTC offset.
WEEKDAY_PREFIX = r"(?i)^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (.+)\z"
TIME_PATTERN = "dd MMM yyyy HH:mm:ss Z"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_created_at(created_at: Column | str) -> Column:
    """Parse a raw post time to an instant, honouring its offset.

    The weekday name is required but not checked against the date (Spark's
    parser cannot read weekday names, so it is cut off first).  Text that does
    not parse - ISO strings, empty text, impossible dates such as 31 Feb - gives
    NULL instead of failing the job.
    """
    rest = F.regexp_extract(_col(created_at), WEEKDAY_PREFIX, 1)
    return F.try_to_timestamp(F.nullif(rest, F.lit("")), F.lit(TIME_PATTERN))


def utc_day(ts: Column | str, cutoff_hour: int = 0) -> Column:
    """The UTC date of an instant shifted back by ``cutoff_hour`` hours.

    With ``cutoff_hour=0`` this is the calendar day; with 12 it is the session
    day that runs from 12:00 UTC to 12:00 UTC (12:00:00 belongs to its own
    date, 11:59:59 to the previous one).  There is no daylight saving.
    """
    seconds = F.unix_seconds(_col(ts)) - F.lit(cutoff_hour * 3600)
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def calendar_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return utc_day(ts, 0)


def session_day(ts: Column | str, cutoff_hour: int = 12) -> Column:
    """The session day of an instant: the UTC date of ``ts - cutoff_hour`` hours."""
    return utc_day(ts, cutoff_hour)


def elapsed_days(newer: Column | str, older: Column | str) -> Column:
    """Whole 24-hour periods from ``older`` to ``newer``, rounded down.

    2 days 23 hours gives 2 and minus one second gives -1: this is elapsed time,
    not a count of date boundaries.
    """
    diff = F.unix_micros(_col(newer)) - F.unix_micros(_col(older))
    return F.floor(diff / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("long")
