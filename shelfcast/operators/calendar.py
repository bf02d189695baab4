"""The calendar dimension and its joins.

The calendar has one narrow row per day regardless of sales volume, so these joins broadcast it. Shuffling sales by
date instead would limit the join key cardinality to the number of days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_parts
from shelfcast.functions.numeric import flag, zero_if_null
from shelfcast.schemas import SNAP_PREFIX

# Event types that get an indicator column, spelled as in the calendar.
EVENT_TYPES = ("Cultural", "National", "Religious", "Sporting")
EVENT_FEATURES = [f"is_{event_type.lower()}_event" for event_type in EVENT_TYPES]
DATE_FEATURES = [
    "weekday",
    "month",
    "year",
    "quarter",
    "is_weekend",
    "is_month_end",
    "is_month_start",
    "has_event",
]


def get_snap_columns(df: DataFrame) -> list[str]:
    """Return the names of the SNAP benefit-day flag columns, one per state."""
    return [name for name in df.columns if name.startswith(SNAP_PREFIX)]


def calendar_dimension(calendar: DataFrame) -> DataFrame:
    """Add date parts and ``has_event``, and fill null SNAP flags with 0. Only each day's first event is used."""
    snap_flags = {
        name: zero_if_null(name).cast("int") for name in get_snap_columns(calendar)
    }
    has_event = flag(F.col("event_name_1").isNotNull())
    return calendar.withColumns(
        {**snap_flags, **date_parts(F.col("date")), "has_event": has_event}
    )


def event_type_flags() -> dict[str, Column]:
    return {
        name: flag(F.col("event_type_1") == kind)
        for name, kind in zip(EVENT_FEATURES, EVENT_TYPES, strict=True)
    }


def join_day_to_date(
    df: DataFrame, calendar: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up the date for the day label ``d``. By default, rows with no calendar match are dropped."""
    return df.join(F.broadcast(calendar.select("d", "date")), "d", how)


def join_date_to_week(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Look up the day label and retail week for ``date``. Both are null for dates missing from the calendar."""
    return df.join(
        F.broadcast(_deduplicate_by_date(calendar, ["d", "wm_yr_wk"])), "date", "left"
    )


def join_calendar_features(df: DataFrame, calendar_dim: DataFrame) -> DataFrame:
    """Join the calendar features on ``date``. For unmatched dates, event-type flags are 0 and the rest are null."""
    feature_columns = [*DATE_FEATURES, *get_snap_columns(calendar_dim), *EVENT_FEATURES]
    date_features = _deduplicate_by_date(
        calendar_dim.withColumns(event_type_flags()), feature_columns
    )
    return df.join(F.broadcast(date_features), "date", "left").fillna(0, EVENT_FEATURES)


def join_week_start(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the retail week's start date as a sort key for its opaque id. Rows with unmatched weeks are dropped."""
    weeks = calendar.groupBy("wm_yr_wk").agg(F.min("date").alias("week_start"))
    return df.join(F.broadcast(weeks), "wm_yr_wk")


def _deduplicate_by_date(calendar: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the row with the lowest day number for each date, so that joins do not fan out sales rows."""
    first_row = F.min_by(F.struct(*columns), F.struct(F.length("d"), "d"))
    return calendar.groupBy("date").agg(first_row.alias("day")).select("date", "day.*")
