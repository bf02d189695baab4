"""Queries for the planner views: selection lists, charts and drill-downs."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import daily, planner
from shelfcast.operators.forecasts import filter_by_model
from shelfcast.queries.dataset import Dataset
from shelfcast.schemas import BOOSTED


def store_item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct store-item pairs with the sort position of each store and of each item within its store."""
    return planner.store_item_catalog(Dataset(spark, data_dir).read("daily_units"))


def series_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 90 daily sales records for each series."""
    return daily.series_tail(
        Dataset(spark, data_dir).sales_by_series(), planner.LOOKUP_ROWS
    )


def demand_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine recent history, each model's forecast and actuals since the forecast start for every series."""
    data = Dataset(spark, data_dir)
    return planner.demand_timeline(data.sales(), data.read("issued_forecasts"))


def planner_series_lookup(
    spark: SparkSession,
    data_dir: str,
    item: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Return the last 90 days of sales, forecast and inventory for up to three series, filtered by item and store."""
    data = Dataset(spark, data_dir)
    sales_df = data.sales()
    selected_series_df = planner.select_first_n_series(
        daily.filter_by_scope(sales_df, store=store, item=item)
    )
    series_keys = [(row.item_id, row.store_id) for row in selected_series_df.collect()]
    forecast_df = filter_by_model(data.read("issued_forecasts"), BOOSTED)
    return planner.look_up_series(
        series_keys,
        sales_df,
        forecast_df,
        data.read("stock_days"),
        data.read("stock_policies"),
    )
