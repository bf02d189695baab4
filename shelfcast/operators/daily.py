"""Cleaning, filtering and time-based splitting of the long-format daily sales panel."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_literal
from shelfcast.functions.numeric import flag, zero_if_null
from shelfcast.schemas import SERIES_KEY, SERIES_DATE_KEY
from shelfcast.settings import ForecastSettings


def series_date_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date. Expressions over it share one shuffle and sort."""
    return Window.partitionBy(*SERIES_KEY).orderBy("date")


def select_reported_sales(
    feed: DataFrame, columns: Sequence[str] = ("units_sold",)
) -> DataFrame:
    """Select the key and the given columns from a store feed, filling null units with 0. Duplicates are kept."""
    value_columns = [
        zero_if_null(name).cast("bigint").alias(name) if name == "units_sold" else name
        for name in columns
    ]
    return feed.select(*SERIES_DATE_KEY, *value_columns)


def clean_sales(feed: DataFrame, columns: Sequence[str] = ("units_sold",)) -> DataFrame:
    """Return one row per series and date with the given columns, dropping exact duplicates. Null units become 0.

    Duplicates are combined map-side, and later filters on ids or dates are still pushed down to the scan. Spark
    eliminates the shuffle before duplicate-insensitive steps such as ``get_latest_date`` or ``deduplicate_by_series``.
    """
    return select_reported_sales(feed, columns).distinct()


def filter_by_scope(
    df: DataFrame,
    store: str | None = None,
    category: str | None = None,
    item: str | None = None,
) -> DataFrame:
    """Keep the rows that exactly match every given id."""
    for column, value in (("store_id", store), ("cat_id", category), ("item_id", item)):
        if value is not None:
            df = df.filter(F.col(column) == value)
    return df


def get_date_range(df: DataFrame, column: str = "date") -> tuple[Column, Column]:
    """Return the earliest and latest date, or nulls if ``df`` is empty.

    The dates are collected eagerly and returned as literals, so that filters on them can skip whole files.
    """
    first_date, last_date = df.agg(F.min(column), F.max(column)).first()
    return date_literal(first_date), date_literal(last_date)


def collect_distinct_dates(df: DataFrame, column: str = "date") -> list[datetime.date]:
    """Collect the sorted distinct dates. The result size is bounded by the number of days, not the row count."""
    return sorted(row[0] for row in df.select(column).distinct().dropna().collect())


def get_latest_date(df: DataFrame) -> Column:
    return get_date_range(df)[1]


def filter_through_date(df: DataFrame, last_date: Column) -> DataFrame:
    return df.filter(F.col("date") <= last_date)


def filter_trailing_days(df: DataFrame, anchor_date: Column, days: int) -> DataFrame:
    """Keep the rows in the ``days`` calendar days ending on ``anchor_date``, plus any later rows."""
    return df.filter(F.col("date") > F.date_sub(anchor_date, days))


def series_tail(sales: DataFrame, num_rows: int) -> DataFrame:
    """Return the latest ``num_rows`` rows of each series, regardless of their age."""
    return add_recency_rank(sales).filter(F.col("recency") <= num_rows).drop("recency")


def add_recency_rank(sales: DataFrame) -> DataFrame:
    """Add ``recency``, the row number within each series by descending date (1 is the latest)."""
    return sales.withColumn(
        "recency",
        F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy(F.desc("date"))),
    )


def fill_missing_days(sales: DataFrame, through: Column | None = None) -> DataFrame:
    """Fill date gaps in each series from its first date onward, so that row lags equal day lags.

    Series extend to ``through`` if given, otherwise to their own last date. Added rows have ``is_filled`` 1, zero units
    and nulls in other value columns. Each row is exploded over the gap that follows it, avoiding a date spine and join.
    """
    date = F.col("date")
    gap_end = F.coalesce(
        F.date_sub(F.lead(date).over(series_date_window()), 1),
        date if through is None else through,
    )
    exploded = sales.withColumn(
        "gap", F.greatest(F.datediff(gap_end, date), F.lit(0))
    ).withColumn("offset", F.explode(F.sequence(F.lit(0), "gap")))
    is_filled = F.col("offset") > 0
    value_columns = [
        F.when(is_filled, 0 if name == "units_sold" else None)
        .otherwise(F.col(name))
        .alias(name)
        for name in sales.columns
        if name not in SERIES_DATE_KEY
    ]
    output_date = F.date_add(date, "offset").alias("date")
    return exploded.select(
        *SERIES_KEY, output_date, *value_columns, flag(is_filled).alias("is_filled")
    )


@dataclass(frozen=True)
class TimeSplit:
    """Training, validation and test periods, counted back from the latest date in the whole table.

    ``train_cutoff`` is the last training date present in the data, whereas ``train_end`` may have no rows.
    """

    train_cutoff: Column
    train_end: Column
    validation_end: Column

    @classmethod
    def of(
        cls, df: DataFrame, settings: ForecastSettings = ForecastSettings()
    ) -> "TimeSplit":
        dates = collect_distinct_dates(df)
        holdout_days = settings.horizon_days + settings.validation_days
        last_date = date_literal(max(dates, default=None))
        cutoff = max(
            (date for date in dates if (dates[-1] - date).days >= holdout_days),
            default=None,
        )
        return cls(
            date_literal(cutoff),
            F.date_sub(last_date, holdout_days),
            F.date_sub(last_date, settings.horizon_days),
        )

    def train(self, df: DataFrame) -> DataFrame:
        return filter_through_date(df, self.train_end)

    def validation(self, df: DataFrame) -> DataFrame:
        return filter_through_date(df, self.validation_end).filter(
            F.col("date") > self.train_end
        )

    def test(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("date") > self.validation_end)

    def label(self) -> Column:
        """Return the name of the period that each row's date falls in."""
        date = F.col("date")
        return (
            F.when(date <= self.train_end, "train")
            .when(date <= self.validation_end, "validation")
            .otherwise("test")
        )
