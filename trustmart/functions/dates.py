"""Date expressions that do not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = Column | str | date

YOY_LAG_DAYS = 364


def day_of(moment: DateLike) -> Column:
    """Convert a column, column name or Python date to a date column."""
    if isinstance(moment, date):
        moment = F.lit(moment.isoformat())
    return (F.col(moment) if isinstance(moment, str) else moment).cast("date")


def month_of(moment: DateLike) -> Column:
    """Truncate to the first day of the month."""
    return F.trunc(day_of(moment), "month")


def days_between(start: DateLike, end: DateLike) -> Column:
    """Return the number of calendar days from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.datediff(day_of(end), day_of(start)).cast("long")


def months_between(start: DateLike, end: DateLike) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    start, end = day_of(start), day_of(end)
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
