"""Date and time column expressions.

Parsing uses the ``try_`` forms: under ANSI mode a plain ``to_date`` fails the
whole job on one bad text, while these give null for that row.  Timestamps are
zone-less (``timestamp_ntz``) throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_timestamp(as_of: str) -> Column:
    """A zone-less timestamp literal: ``'2025-01-15'`` means midnight of that day."""
    return F.to_timestamp_ntz(F.lit(as_of))


def calendar_days(start: Column, end: Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(end), F.to_date(start))


def whole_units(unit: str, start: Column, end: Column) -> Column:
    """Complete units (DAY, MONTH, ...) elapsed from ``start`` to ``end``.

    A month is complete when the day of month and time of day are reached.
    """
    return F.timestamp_diff(unit, start, end)


def fractional_months(start: Column, end: Column) -> Column:
    """Months on a 31-day basis, whole when both days match or both are month
    ends, rounded to 8 decimals."""
    return F.months_between(end, start, roundOff=True)


def parse_date(text: Column, pattern: str | None = None) -> Column:
    """Parse a date, null when the text does not match or is not a real date."""
    return F.try_to_date(text, pattern) if pattern else F.try_to_date(text)


def parse_timestamp(text: Column, pattern: str) -> Column:
    """Parse a zone-less timestamp, null when the text does not match.

    The text is read as UTC and its seconds are counted from a zone-less epoch, so a clock time
    that the session's zone skips in spring stays as written.
    """
    moment = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(pattern + " X"))
    seconds = F.make_dt_interval(secs=moment.cast("bigint").cast("decimal(18,6)"))
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + seconds


# Pattern of unpadded US date-times in exports, e.g. 9/24/2024 11:54.
US_DATETIME = "M/d/yyyy H:mm"


def stamp_now(as_of: str | None = None) -> tuple[Column, Column]:
    """(date, timestamp) of the query, or of ``as_of`` for repeatable runs."""
    if as_of is None:
        return F.current_date(), F.current_timestamp()
    ts = as_of_timestamp(as_of)
    return F.to_date(ts), ts
