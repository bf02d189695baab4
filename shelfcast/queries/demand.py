"""Queries that analyse demand drivers."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import assortment, demand_analysis, prices, wide
from shelfcast.operators.daily import get_latest_date
from shelfcast.operators.day_sets import deduplicate_by_series
from shelfcast.queries.dataset import Dataset
from shelfcast.schemas import ID_COLUMNS


def _load_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return wide.daily_fact(*dataset.history(), dataset.read("sell_prices"))


def weekday_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' mean demand by weekday, along with its overall mean."""
    return demand_analysis.weekday_demand_profile(
        wide.unpivot_sales_with_dates(*Dataset(spark, data_dir).history())
    )


def weekly_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly units and revenue to store, state, department, category and chain level."""
    return demand_analysis.weekly_sales_rollup(_load_daily_fact(spark, data_dir))


def demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' demand in the last four weeks with the prior four and the same period a year earlier."""
    sales_df = Dataset(spark, data_dir).sales()
    return demand_analysis.demand_trend(
        deduplicate_by_series(sales_df), get_latest_date(sales_df)
    )


def calendar_demand_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand uplift on weekends, event days and SNAP benefit days, by state and category."""
    dataset = Dataset(spark, data_dir)
    sales_df = wide.unpivot_sales_with_dates(*dataset.history(), ID_COLUMNS)
    return demand_analysis.calendar_demand_uplift(
        sales_df, dataset.calendar_dimension()
    )


def discount_demand_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uplift over each series' trailing mean demand, by department and price band (discount, regular, raised)."""
    return demand_analysis.discount_demand_uplift(
        Dataset(spark, data_dir).sales_by_series("sell_price", "dept_id")
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each item's weekly demand."""
    return demand_analysis.price_elasticity(_load_daily_fact(spark, data_dir))


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per change in a series' weekly price."""
    dataset = Dataset(spark, data_dir)
    return prices.price_change_events(
        dataset.read("sell_prices"), dataset.read("retail_calendar")
    )


def segment_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each series by its share of chain revenue (ABC analysis) and by its demand pattern."""
    dataset = Dataset(spark, data_dir)
    history_df, axis = dataset.history()
    return assortment.segment_assortment(
        wide.daily_fact(history_df, axis, dataset.read("sell_prices")), axis.dates
    )


def approx_active_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of the items, stores and series with sales, by month and category."""
    return demand_analysis.approx_active_assortment(
        Dataset(spark, data_dir).read("daily_units")
    )
