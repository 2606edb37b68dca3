"""Date expressions for the trailing year ending on a run date."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_before(as_of: date) -> Column:
    """Return the date one year before ``as_of``; 29 February maps to 28 February."""
    return F.add_months(F.lit(as_of), -12)


def date_spine(as_of: date, lead_in_days: int = 0) -> Column:
    """Return an array of dates from one year plus ``lead_in_days`` before ``as_of`` to ``as_of``, inclusive."""
    return F.sequence(F.date_sub(year_before(as_of), lead_in_days), F.lit(as_of))


def is_weekday(day: Column | str) -> Column:
    """Return true for Monday through Friday."""
    return F.weekday(day) < 5


def order_month() -> Column:
    """Truncate ``order_date`` to the first day of the month."""
    return F.trunc("order_date", "month").alias("order_month")
