"""Date and time expressions.

Posting times are wall-clock values without a zone. Reading ``created`` as
``timestamp_ntz`` drops a trailing ``Z`` or offset and keeps the printed clock time, so a
posting's calendar day never moves with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions import as_col


ISO_8601 = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"


def wall_clock(text) -> Column:
    """ISO-8601 text as a zone-less timestamp: offset dropped, a date alone is midnight.

    Text that is not a date or date-time gives NULL.
    """
    return as_col(text).try_cast("timestamp_ntz")


def is_bad_datetime(text) -> Column:
    """True when the text is present but is not an ISO-8601 date or date-time."""
    t = as_col(text)
    return t.isNotNull() & (wall_clock(t).isNull() | ~t.rlike(ISO_8601))


def posting_day(ts) -> Column:
    """Calendar day of a zone-less timestamp."""
    return F.to_date(as_col(ts))


def week_start(ts) -> Column:
    """The Monday on or before the calendar day."""
    return F.to_date(F.date_trunc("week", as_col(ts)))


def month_start(ts) -> Column:
    """The first day of the calendar month."""
    return F.to_date(F.date_trunc("month", as_col(ts)))


def date_key(day) -> Column:
    """Date key text ``yyyyMMdd``."""
    return F.date_format(as_col(day), "yyyyMMdd")


def day_name(day) -> Column:
    """English three-letter weekday, ``Mon`` ... ``Sun``."""
    return F.date_format(as_col(day), "EEE")


def month_name(day) -> Column:
    """Full English month name, ``January`` ..."""
    return F.date_format(as_col(day), "MMMM")


def iso_week(day) -> Column:
    """ISO-8601 week number (weeks start on Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(as_col(day))
