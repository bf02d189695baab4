"""Forecast post-processing: unions, model selection, joins to actuals and rollups."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import unpivot_columns
from shelfcast.functions.hierarchy import CHAIN_TOTAL, unknown_if_null
from shelfcast.operators.daily import get_date_range
from shelfcast.operators.joins import hint_sort_merge
from shelfcast.schemas import (
    FORECAST_COLUMNS,
    SERIES_KEY,
    SERIES_DATE_KEY,
    SERIES_FORECAST_DATE_KEY,
)


def union_forecasts(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName, (table.select(*FORECAST_COLUMNS) for table in tables)
    )


def filter_by_model(forecasts: DataFrame, model: str | None) -> DataFrame:
    return forecasts.filter(F.col("model_name") == model)


def get_preferred_model(
    forecasts: DataFrame, model_priority: Sequence[str]
) -> str | None:
    """Return the first model in ``model_priority`` that has any forecast rows."""
    return next(
        (
            model
            for model in model_priority
            if not filter_by_model(forecasts, model).isEmpty()
        ),
        None,
    )


def select_forecast(forecasts: DataFrame, model_priority: Sequence[str]) -> DataFrame:
    """Return the rows of the preferred model, which is chosen once for the whole table."""
    return filter_by_model(forecasts, get_preferred_model(forecasts, model_priority))


def filter_to_forecast_period(df: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Filter rows to the forecast date range, to avoid joining years of history."""
    return df.filter(F.col("date").between(*get_date_range(forecasts, "forecast_date")))


def join_actuals(
    forecasts: DataFrame, sales: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each forecast to the actual sales for its series and date.

    Deduplicating on the join key replaces any upstream ``distinct`` and shares the join's shuffle.
    """
    actuals = (
        filter_to_forecast_period(sales, forecasts)
        .dropDuplicates(SERIES_DATE_KEY)
        .withColumnRenamed("date", "forecast_date")
    )
    return forecasts.join(hint_sort_merge(actuals), SERIES_FORECAST_DATE_KEY, how)


def forecast_summary(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Return every forecast with that day's category, department and units sold, all null for unreported days."""
    return join_actuals(forecasts, sales, "left").select(
        *FORECAST_COLUMNS, "cat_id", "dept_id", "units_sold"
    )


def roll_up_forecast_volume(forecasts: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Sum each model's forecast units by item, store and category, and overall, using each series' latest category."""
    category_history = raw_sales.groupBy(*SERIES_KEY, "cat_id").agg(
        F.max("date").alias("last_filed")
    )
    latest_category = category_history.groupBy(*SERIES_KEY).agg(
        F.max_by("cat_id", "last_filed").alias("cat_id")
    )
    volumes = forecasts.groupBy("model_name", *SERIES_KEY).agg(
        F.sum("predicted_units").alias("units")
    )
    members = {
        "item": F.col("item_id"),
        "store": F.col("store_id"),
        "category": unknown_if_null("cat_id"),
        "total": F.lit(CHAIN_TOTAL),
    }
    return (
        volumes.join(hint_sort_merge(latest_category), SERIES_KEY, "left")
        .select("model_name", "units", unpivot_columns(members, "level", "member"))
        .groupBy("model_name", "level", "member")
        .agg(
            F.sum("units").alias("predicted_units"), F.count("*").alias("series_count")
        )
    )
