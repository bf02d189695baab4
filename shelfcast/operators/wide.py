"""Convert wide sales exports (one row per series, one column per day) to long format.

Unpivoting multiplies the row count by the number of days. Every shuffle here (deduplication, price joins and
sorting) therefore runs while a series is still one row with an array of units; exploded rows are never shuffled.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.concurrency import run_concurrently
from shelfcast.functions.columns import array_literal, quoted
from shelfcast.functions.dates import date_literal
from shelfcast.functions.numeric import zero_if_null
from shelfcast.functions.stock import revenue_estimate
from shelfcast.operators.calendar import join_day_to_date
from shelfcast.operators.joins import hint_sort_merge
from shelfcast.schemas import (
    DAY_PREFIX,
    FACT_COLUMNS,
    ID_COLUMNS,
    SERIES_KEY,
    WIDE_ID_COLUMNS,
)
from shelfcast.session import codegen_suited_to, get_shuffle_partitions
from shelfcast.sources.scratch import materialize


def get_day_columns(wide_df: DataFrame) -> list[str]:
    return [name for name in wide_df.columns if name.startswith(DAY_PREFIX)]


def get_last_n_day_columns(wide_df: DataFrame, n: int | None) -> list[str]:
    """Return the last ``n`` day columns by position, or all of them if ``n`` is None or 0."""
    return get_day_columns(wide_df)[-n:] if n else get_day_columns(wide_df)


def days_after(wide_df: DataFrame, day_number: int) -> list[str]:
    """Return the day columns whose numeric suffix is greater than ``day_number``."""
    suffixes = {
        name: name.removeprefix(DAY_PREFIX) for name in get_day_columns(wide_df)
    }
    return [
        name
        for name, suffix in suffixes.items()
        if suffix.isdecimal() and int(suffix) > day_number
    ]


@dataclass(frozen=True)
class DayAxis:
    """An export's day columns that exist in the calendar, sorted by date, with their dates and retail weeks."""

    labels: list[str]
    dates: list[datetime.date]
    weeks: list[int]

    @classmethod
    def of(cls, calendar: DataFrame, labels: Sequence[str]) -> "DayAxis":
        """Build the axis, collecting at most one calendar row per label, so the export's width bounds the result."""
        matched = calendar.filter(
            F.array_contains(array_literal(labels, "string"), F.col("d"))
        )
        first_rows = matched.groupBy("d").agg(
            F.min(F.struct("date", "wm_yr_wk")).alias("day")
        )
        days = sorted(first_rows.select("day.*", "d").dropna(subset="date").collect())
        return cls(
            [day.d for day in days],
            [day.date for day in days],
            [day.wm_yr_wk for day in days],
        )

    @property
    def first_date(self) -> Column:
        return date_literal(min(self.dates, default=None))

    @property
    def last_date(self) -> Column:
        return date_literal(max(self.dates, default=None))

    def columns(self) -> dict[str, Column]:
        """Return expressions that look up the day label, date and week by the ``position`` column."""
        return {
            "d": _lookup_by_position(self.labels, "string"),
            "date": _lookup_by_position(self.dates, "date"),
            "wm_yr_wk": _lookup_by_position(self.weeks, "bigint"),
        }


def unpivot_sales(wide_df: DataFrame, day_cols: Sequence[str]) -> DataFrame:
    """Unpivot to one row per series and day label ``d``, deduplicating series and replacing null units with 0."""
    long_df = _explode_units(_pack_series(wide_df, day_cols, WIDE_ID_COLUMNS))
    return long_df.select(
        *WIDE_ID_COLUMNS,
        _lookup_by_position(day_cols, "string").alias("d"),
        "units_sold",
    )


def unpivot_sales_with_dates(
    wide_df: DataFrame, axis: DayAxis, id_cols: Sequence[str] = tuple(SERIES_KEY)
) -> DataFrame:
    """Unpivot to one row per series and day of ``axis``, partitioned by series."""
    long_df = _explode_units(_pack_series(wide_df, axis.labels, id_cols)).withColumns(
        axis.columns()
    )
    return long_df.select(*id_cols, "d", "date", "units_sold")


def later_actuals(
    holdout: DataFrame, calendar: DataFrame, last_training_day: int
) -> DataFrame:
    """Return the holdout export's sales after ``last_training_day`` in long format."""
    return unpivot_sales_with_dates(
        holdout,
        DayAxis.of(calendar, days_after(holdout, last_training_day)),
        WIDE_ID_COLUMNS,
    )


def daily_fact(
    wide_df: DataFrame, axis: DayAxis, prices: DataFrame, ordered: bool = False
) -> DataFrame:
    """Build the daily sales fact table with each day's week, price and revenue. Prices are not forward-filled.

    With ``ordered``, rows are sorted by store, item and date to enable file skipping by store. Range partitioning
    reads its input twice, so the per-series unit and price arrays are materialized first.
    """
    week_index = {week: index for index, week in enumerate(dict.fromkeys(axis.weeks))}
    if ordered:
        units, weekly_prices = run_concurrently(
            wide_df.sparkSession,
            lambda: _materialize_units_array(wide_df, axis.labels, ID_COLUMNS),
            lambda: materialize(
                _build_weekly_price_arrays(prices, list(week_index)), "weekly-prices"
            ),
        )
    else:
        units = _select_units_array(wide_df, axis.labels, ID_COLUMNS)
        weekly_prices = _build_weekly_price_arrays(prices, list(week_index))
    series = units.dropDuplicates(SERIES_KEY).join(
        hint_sort_merge(weekly_prices), SERIES_KEY, "left"
    )
    if ordered:
        sort_cols = ["store_id", "item_id"]
        series = series.repartitionByRange(
            get_shuffle_partitions(wide_df), *sort_cols
        ).sortWithinPartitions(*sort_cols)
    price = F.get(
        "weekly_prices",
        _lookup_by_position([week_index[week] for week in axis.weeks], "int"),
    )
    long_df = _explode_units(series).withColumns(
        {**axis.columns(), "sell_price": price}
    )
    return long_df.withColumn("revenue_estimate", revenue_estimate()).select(
        *FACT_COLUMNS
    )


def find_restated_cells(
    old_df: DataFrame, new_df: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the cells that differ between two exports, for series and days present in both. Nulls compare as 0."""
    new_cols = set(new_df.columns)
    day_cols = [name for name in get_day_columns(old_df) if name in new_cols]
    old_series = _pack_series(old_df, day_cols, SERIES_KEY).withColumnRenamed(
        "units", "earlier_units"
    )
    changed = (
        _pack_series(new_df, day_cols, SERIES_KEY)
        .join(hint_sort_merge(old_series), SERIES_KEY)
        .filter(F.col("units") != F.col("earlier_units"))
    )
    cells = _explode_units(changed).select(
        *SERIES_KEY,
        _lookup_by_position(day_cols, "string").alias("d"),
        zero_if_null(F.get("earlier_units", "position"))
        .cast("bigint")
        .alias("old_units"),
        F.col("units_sold").alias("new_units"),
    )
    unit_change = (F.col("new_units") - F.col("old_units")).alias("unit_change")
    restated = join_day_to_date(
        cells.filter(F.col("new_units") != F.col("old_units")), calendar, "left"
    )
    return restated.select(
        *SERIES_KEY, "d", "date", "old_units", "new_units", unit_change
    )


def _pack_series(
    wide_df: DataFrame, day_cols: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Pack the day columns into a ``units`` array and deduplicate by series key."""
    return _select_units_array(wide_df, day_cols, id_cols).dropDuplicates(SERIES_KEY)


def _select_units_array(
    wide_df: DataFrame, day_cols: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    array_expr = (
        f"array({', '.join(map(quoted, day_cols))})"
        if day_cols
        else "cast(array() as array<int>)"
    )
    return wide_df.selectExpr(*id_cols, f"{array_expr} as units")


def _materialize_units_array(
    wide_df: DataFrame, day_cols: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Materialize ``units`` in a shuffle-free job, as shuffle planning time is quadratic in the columns scanned."""
    with codegen_suited_to(wide_df):
        return materialize(_select_units_array(wide_df, day_cols, id_cols), "units")


def _explode_units(series: DataFrame) -> DataFrame:
    exploded = series.select("*", F.posexplode("units").alias("position", "cell"))
    return exploded.withColumn("units_sold", zero_if_null("cell").cast("bigint"))


def _lookup_by_position(values: Sequence, element_type: str) -> Column:
    return F.get(array_literal(values, element_type), "position")


def _build_weekly_price_arrays(prices: DataFrame, weeks: Sequence[int]) -> DataFrame:
    """Return one row per series with a ``weekly_prices`` array aligned to ``weeks``, ending at its last priced week.

    Earlier weeks without a price are padded with nulls. A map from week to price would be simpler, but Spark map
    lookups are linear scans. If a week has multiple prices, the lowest is used.
    """
    week_position = F.array_position(
        array_literal(weeks, "bigint"), F.col("wm_yr_wk")
    ).cast("int")
    matched = prices.withColumn("slot", week_position).filter(
        (F.col("slot") > 0) & F.col("sell_price").isNotNull()
    )
    series = matched.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_set(F.struct("slot", "sell_price"))).alias("priced")
    )

    def pad_with_nulls(week: Column, index: Column) -> Column:
        gap_size = week["slot"] - zero_if_null(F.get("priced", index - 1)["slot"]) - 1
        padded = F.array_append(
            F.array_repeat(F.lit(None).cast("double"), gap_size), week["sell_price"]
        )
        return F.when(gap_size >= 0, padded).otherwise(F.array())

    return series.select(
        *SERIES_KEY,
        F.flatten(F.transform("priced", pad_with_nulls)).alias("weekly_prices"),
    )
