"""Builders for small test DataFrames used in cases with hand-computed results."""

import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas

POLICY_SCHEMA = (
    "item_id string, store_id string, avg_daily_demand double, safety_stock double, reorder_point double, "
    "order_up_to double, initial_inventory double"
)
PRICES_SCHEMA = "store_id string, item_id string, wm_yr_wk bigint, sell_price double"
CALENDAR_SCHEMA = "d string, date date, wm_yr_wk bigint, event_name_1 string, event_type_1 string, snap_nr int"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(day_number: int) -> datetime.date:
    """Convert a day number to a date, where day 1 is Monday, 1 January 2024."""
    return datetime.date(2023, 12, 31) + datetime.timedelta(days=day_number)


def day_literal(day_number: int):
    return F.lit(day(day_number))


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from a single Arrow table, so that evaluating it does not start a Python worker."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in (column.split() for column in schema.split(","))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row, strict=True)) for row in rows], pa.schema(fields)
    )


def sales(spark: SparkSession, **units_by_item: list | dict) -> DataFrame:
    """Build daily units for store S. Each item takes a list starting at day 1 or a dict of day number to units."""
    rows = [
        (item, "S", day(n), units)
        for item, days in units_by_item.items()
        for n, units in _enumerate_days(days)
    ]
    return table(spark, rows, schemas.DAILY_UNITS)


def forecast(
    spark: SparkSession, model: str = "gbt", **units_by_item: list | dict
) -> DataFrame:
    rows = [
        (item, "S", day(n), units, model, day(0))
        for item, days in units_by_item.items()
        for n, units in _enumerate_days(days)
    ]
    return table(spark, rows, schemas.FORECAST)


def policy(
    spark: SparkSession,
    reorder_point,
    order_up_to,
    initial=None,
    average=1.0,
    safety=0.0,
) -> DataFrame:
    """Build an inventory policy for item A in store S."""
    return table(
        spark,
        [("A", "S", average, safety, reorder_point, order_up_to, initial)],
        POLICY_SCHEMA,
    )


def calendar(spark: SparkSession, num_days: int) -> DataFrame:
    return table(
        spark,
        [
            (f"d_{n}", day(n), (n + 1) // 7, None, None, 0)
            for n in range(1, num_days + 1)
        ],
        CALENDAR_SCHEMA,
    )


def column(df: DataFrame, name: str, order_by: str | list[str] = "date") -> list:
    return [row[name] for row in df.orderBy(order_by).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by the selected columns from left to right."""
    selected_df = df.select(*(columns or df.columns))
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def _enumerate_days(days: list | dict):
    return days.items() if isinstance(days, dict) else enumerate(days, 1)
