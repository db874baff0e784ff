"""Helpers for dates and timezone-naive timestamps.

``date_trunc`` and ``timestampdiff`` convert through the session time zone and shift values around
daylight-saving transitions, so these helpers avoid them.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_MONTH = "unknown"
DAY_FIRST_PATTERN = r"\A\d\d-\d\d-(?!0000)\d{4}\z"


def instant(moment: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(moment and moment.isoformat()).cast("timestamp_ntz")


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return instant(datetime(day.year, day.month, day.day))


def parse_day_first(text: Column) -> Column:
    """Parse a strict DD-MM-YYYY string, returning null if the format or date is invalid."""
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(text.rlike(DAY_FIRST_PATTERN), iso_date.try_cast("date"))


def parse_year_first(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string, returning null if the format or date is invalid."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def month_label(column: str) -> Column:
    """Format a date or timestamp column as YYYY-MM, mapping null to ``UNKNOWN_MONTH``."""
    return F.coalesce(F.col(column).cast("string").substr(1, 7), F.lit(UNKNOWN_MONTH))


def day_label(column: str) -> Column:
    """Format a date column as YYYY-MM-DD, using the same null placeholder as ``month_label``."""
    return F.coalesce(F.col(column).cast("string"), F.lit(UNKNOWN_MONTH))


def list_month_labels(start: date, end: date) -> list[str]:
    """Return the YYYY-MM labels of the months that overlap ``[start, end)``."""
    if start >= end:
        return []
    last_day = end - timedelta(days=1)
    months = range(
        start.year * 12 + start.month - 1, last_day.year * 12 + last_day.month
    )
    return [f"{month // 12:04d}-{month % 12 + 1:02d}" for month in months]


def in_date_range(column: str, start: date, end: date) -> Column:
    """Check whether the date is in ``[start, end)``. Null dates evaluate to false."""
    day = F.col(column)
    return day.isNotNull() & (day >= F.lit(start)) & (day < F.lit(end))


def start_of_hour(moment: Column) -> Column:
    return moment.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to a later ``end``."""
    return F.try_subtract(end, start).cast("long")


def loaded_before(moment: datetime | None) -> Column:
    """Return a predicate for rows loaded before ``moment``. None matches all rows."""
    return F.col("loaded_at") < instant(moment) if moment else F.lit(True)
