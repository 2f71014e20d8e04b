"""Parsing of the export's date text into minute-precision timestamps.

The export writes times as ``M/d/yyyy H:mm``, sometimes with ``:ss`` or
``:ss.fff``. Cleaning turns them into a zoneless timestamp rounded to the
nearest minute, where 29.999 seconds and more round up. Text that does not
have this exact form or names no real calendar time is invalid; NULL stays
NULL. Everything is done with built-in expressions (one pattern match, one
split and ``try_make_timestamp_ntz``), so no Python runs per row and no session time
zone is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export time text: month/day/year hour:minute, optional :seconds, optional .milliseconds.
EXPORT_TS_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{3}))?)?\z"

# Seconds (in milliseconds) at and above which a time rounds up to the next minute.
ROUND_UP_MILLIS = 29999


def _parts(c: Column):
    """Date and time fields of text already known to match the pattern.

    One split on the separators replaces a regex match per field; a missing
    seconds or milliseconds part reads as 0."""
    fields = F.split(c, "[/ :.]")

    def field(i: int) -> Column:
        return F.get(fields, i).try_cast("int")

    year, month, day, hour, minute = field(2), field(0), field(1), field(3), field(4)
    second = F.coalesce(field(5), F.lit(0))
    milli = F.coalesce(field(6), F.lit(0))
    return year, month, day, hour, minute, second, milli


def _truncated(c: Column) -> Column:
    """Timestamp of the text's minute (seconds dropped), NULL unless valid."""
    year, month, day, hour, minute, second, _ = _parts(c)
    ok = (
        c.rlike(EXPORT_TS_PATTERN)
        & (hour <= 23)
        & (minute <= 59)
        & (second <= 59)
    )
    return F.when(
        ok, F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    )


def export_ts_is_valid(text: Column | str) -> Column:
    """True when the text is NULL or a real time in the export format."""
    c = F.col(text) if isinstance(text, str) else text
    return c.isNull() | _truncated(c).isNotNull()


def parse_export_ts(text: Column | str) -> Column:
    """Minute-rounded ``timestamp_ntz`` of export time text; NULL for NULL or
    invalid text (pair with :func:`export_ts_is_valid` to tell them apart)."""
    c = F.col(text) if isinstance(text, str) else text
    _, _, _, _, _, second, milli = _parts(c)
    base = _truncated(c)
    up = (second * 1000 + milli) >= ROUND_UP_MILLIS
    return F.when(up, base + F.expr("INTERVAL 1 MINUTE")).otherwise(base)
