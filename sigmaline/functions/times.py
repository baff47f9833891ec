"""Parsing and formatting of plant-local wall-clock times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from sigmaline.config import DEFAULT_RULES

# A valid reading time: exactly yyyy-MM-dd HH:mm:ss, nothing before or after.
_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_event_time(text: Column, pattern: str = DEFAULT_RULES.time_pattern) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into a timestamp, or null.

    Anything else is null: empty text, a 'T' separator, fractional seconds,
    a missing time, or an impossible date such as February 30. The parse
    never raises, so one bad record cannot fail a job. Times carry no zone;
    with the session in UTC they read back unchanged.
    """
    # The length rules out a line end, which "$" lets pass.
    shaped = text.rlike(_TIME_SHAPE) & (F.length(text) == 19)
    if pattern == DEFAULT_RULES.time_pattern:
        # Once the shape is exact, a plain cast parses the same text (and
        # rejects the same impossible dates and times) at a fraction of the
        # cost of a pattern-driven parse.
        return F.when(shaped, text.try_cast("timestamp"))
    return F.when(shaped, F.try_to_timestamp(text, F.lit(pattern)))


def wall_clock(time: dt.datetime) -> Column:
    """A plant-local time as a timestamp, whatever zone this machine is in.

    A datetime literal would be read in the zone of the machine that builds
    the query; text is read in the session's zone, like the stored times.
    """
    return F.lit(time.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def day_key(ts: Column, pattern: str = DEFAULT_RULES.date_pattern) -> Column:
    """The calendar day of a timestamp as ``yyyy-MM-dd`` text."""
    return F.date_format(ts, pattern)


def time_text(ts: Column, pattern: str = DEFAULT_RULES.time_pattern) -> Column:
    """A timestamp written as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(ts, pattern)
