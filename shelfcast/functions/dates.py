"""Date parts and retail weeks."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import flag

DAYS_PER_WEEK = 7
SATURDAY = 5


def date_literal(date: datetime.date | None) -> Column:
    return F.lit(date).cast("date")


def date_parts(date: Column) -> dict[str, Column]:
    """Return the calendar columns derived from a date. Weekdays are numbered from Monday = 0."""
    return {
        "weekday": F.weekday(date),
        "weekday_name": F.date_format(date, "EEEE"),
        "month": F.month(date),
        "year": F.year(date),
        "quarter": F.quarter(date),
        "is_weekend": flag(F.weekday(date) >= SATURDAY),
        "is_month_end": flag(date == F.last_day(date)),
        "is_month_start": flag(F.dayofmonth(date) == 1),
    }


def week_start(date: Column | str) -> Column:
    """Return the Saturday that starts the date's retail week."""
    return F.date_sub(date, F.pmod(F.weekday(date) - SATURDAY, F.lit(DAYS_PER_WEEK)))


def dates_after(anchor_date: Column, num_days: int) -> Column:
    """Return an array of the ``num_days`` dates after ``anchor_date``."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(num_days)),
        lambda offset: F.date_add(anchor_date, offset),
    )


def in_trailing_window(
    end_date: Column, num_days: int, date: Column | None = None
) -> Column:
    """Check whether ``date`` (default: the ``date`` column) is in the ``num_days`` days ending on ``end_date``."""
    return (F.col("date") if date is None else date).between(
        F.date_sub(end_date, num_days - 1), end_date
    )
