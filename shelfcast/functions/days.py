"""Conversions between day numbers, day labels and dates."""

import datetime
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.arrays import constant_array
from shelfcast.timeline import FIRST_DATE, DaySpan, day_to_date

MAX_MONTH_NUMBER = 600


def day_number_to_date(day_no: Column | str) -> Column:
    return F.date_add(F.lit(day_to_date(0)), day_no)


def date_to_day_number(date: Column | str) -> Column:
    return F.datediff(date, F.lit(day_to_date(0)))


def day_label(day_no: Column | str) -> Column:
    return F.concat(F.lit("d_"), day_no)


def date_in_range(date: str, days: DaySpan) -> Column:
    """Check whether a date column is within ``days``, in a form that allows predicate pushdown."""
    return F.col(date).between(*days.dates)


def month_number(date: str) -> Column:
    """Return the number of months since the month of day 1, clamped between -1 and 600 (50 years)
    so that mistyped dates cannot inflate the cardinality."""
    months = 12 * (F.year(date) - FIRST_DATE.year) + F.month(date) - FIRST_DATE.month
    return F.least(F.greatest(months, F.lit(-1)), F.lit(MAX_MONTH_NUMBER))


def lookup_date_field(
    days: DaySpan, get_field: Callable[[datetime.date], int]
) -> Column:
    """Look up a precomputed date field by ``day_no``, which is far cheaper than date arithmetic."""
    values_by_day = constant_array((get_field(day_to_date(day)) for day in days), "int")
    return values_by_day[F.col("day_no") - days.first]


def date_parts(date: Column | str) -> dict[str, Column]:
    """Extract the model's date features from a date or a ``yyyy-MM-dd`` string.

    ``week`` is the ISO week, but ``year`` is the calendar year. ``dayofweek`` is 0 for Monday.
    """
    date = F.to_date(date)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "week": F.weekofyear(date),
        "day": F.dayofmonth(date),
        "dayofweek": F.weekday(date),
    }
