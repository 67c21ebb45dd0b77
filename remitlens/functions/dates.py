"""Date arithmetic. Billing timestamps are timezone-naive, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitlens.functions.columns import ColumnOrName, as_column


def to_day(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(to_day(timestamp), "month")


def month_index(date: ColumnOrName) -> Column:
    """Return an index that increases by one each calendar month."""
    return F.year(date) * 12 + F.month(date)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar days from ``start`` to ``end``; 23:00 to 01:00 the next morning counts as one day."""
    return F.datediff(to_day(end), to_day(start)).cast("long")


def start_of_day(iso_date: str) -> Column:
    """Return midnight at the start of an ISO date as ``timestamp_ntz``, matching the tables' timestamps."""
    return F.lit(iso_date).cast("timestamp_ntz")


def days_after(timestamp: ColumnOrName, days: Column) -> Column:
    """Add ``days`` days to ``timestamp`` and truncate to midnight."""
    return F.date_add(to_day(timestamp), days.cast("int")).cast("timestamp_ntz")
