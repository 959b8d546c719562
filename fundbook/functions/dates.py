"""Date and time display.

Order timestamps are stored as UTC wall-clock values.  They are shown in
the shop's local zone with daylight saving applied.  Ledger dates are
plain calendar dates and are never shifted by a zone: converting a date
would move it back a day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHOP_ZONE = "America/Los_Angeles"

# Display patterns: date and time, date only, ISO date key, short and long
# calendar labels (English month and weekday names, no leading zeros).
DATETIME_PATTERN = "MMM d, yyyy h:mm a"
CLOCK_PATTERN = "h:mm a"
DATE_PATTERN = "MMM d, yyyy"
ISO_DATE_PATTERN = "yyyy-MM-dd"
LONG_DATE_PATTERN = "EEEE, MMMM d, yyyy"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_to_local(col: str | Column, zone: str = SHOP_ZONE) -> Column:
    """A UTC wall-clock ``timestamp_ntz`` as local wall-clock time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _c(col).cast("timestamp_ntz"))


def _wall_clock_text(local: Column, pattern: str) -> Column:
    """Format a zone-free time; the time of day, if any, is the pattern's end."""
    day, clock, _ = pattern.partition(CLOCK_PATTERN)
    shown = F.date_format(local.cast("date"), day)
    if not clock:
        return shown
    hour, minute = (F.hour(local) + 11) % 12 + 1, F.lpad(F.minute(local).cast("string"), 2, "0")
    half = F.when(F.hour(local) < 12, " AM").otherwise(" PM")
    return F.concat(shown, hour.cast("string"), F.lit(":"), minute, half)


def local_text(col: str | Column, pattern: str = DATETIME_PATTERN, zone: str = SHOP_ZONE) -> Column:
    """Local date/time text such as ``Apr 15, 2026 10:30 PM``; NULL gives ''.

    The time of day is taken from the zone-free time itself: ``date_format``
    reads it in the session's zone, where that hour may be missing.
    """
    return F.coalesce(_wall_clock_text(utc_to_local(col, zone), pattern), F.lit(""))


def calendar_text(col: str | Column, pattern: str) -> Column:
    """A calendar date as text, with no zone shift; NULL stays NULL."""
    return F.date_format(_c(col).cast("date"), pattern)
