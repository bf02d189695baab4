"""Readers for the raw exports: calendar, wide-format sales, weekly prices and optional holdout sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from shelfcast.schemas import DAY_PREFIX, PRICE_KEY, SNAP_PREFIX, WIDE_ID_COLUMNS
from shelfcast.settings import RawFiles
from shelfcast.sources import files
from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.tables import create_empty_table, read_table, require_columns

_COLUMN_TYPES = {"date": DateType(), "wm_yr_wk": LongType(), "sell_price": DoubleType()}


def read_calendar(spark: SparkSession, raw: RawFiles) -> DataFrame:
    return _read(
        spark,
        raw,
        raw.calendar,
        ["d", "date", "wm_yr_wk", "event_name_1", "event_type_1"],
    )


def read_sales(spark: SparkSession, raw: RawFiles) -> DataFrame:
    """Read the wide-format sales export, which has six ID columns and any number of day columns."""
    return _read(spark, raw, raw.sales, WIDE_ID_COLUMNS)


def read_prices(spark: SparkSession, raw: RawFiles) -> DataFrame:
    return _read(spark, raw, raw.prices, [*PRICE_KEY, "sell_price"])


def read_holdout(spark: SparkSession, raw: RawFiles) -> DataFrame:
    """Read the wide-format holdout export, or return an empty DataFrame of ID columns if it is unset or missing."""
    if not raw.holdout or not files.exists(spark, f"{raw.folder}/{raw.holdout}"):
        return create_empty_table(
            spark, ", ".join(f"{name} string" for name in WIDE_ID_COLUMNS)
        )
    return _read(spark, raw, raw.holdout, WIDE_ID_COLUMNS)


def _read(
    spark: SparkSession, raw: RawFiles, name: str, required_columns: list[str]
) -> DataFrame:
    path = f"{raw.folder}/{name}"
    if not name.endswith(".parquet"):
        return read_csv(spark, path, _get_column_type, required_columns, raw.multiline)
    df = read_table(spark, path)
    require_columns(df.columns, required_columns, path)
    return df


def _get_column_type(name: str) -> DataType:
    return (
        IntegerType()
        if name.startswith((DAY_PREFIX, SNAP_PREFIX))
        else _COLUMN_TYPES.get(name, StringType())
    )
