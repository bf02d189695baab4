"""Queries that load, reshape and validate the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import calendar, profiling, wide
from shelfcast.operators.forecasts import filter_to_forecast_period
from shelfcast.plans import dashboard
from shelfcast.queries.dataset import Dataset
from shelfcast.schemas import (
    PRICE_KEY,
    SERIES_KEY,
    SERIES_DATE_KEY,
    SERIES_FORECAST_DATE_KEY,
)
from shelfcast.settings import Settings
from shelfcast.sources import raw
from shelfcast.sources.scratch import new_scratch_path


def scan_calendar_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retail calendar from a CSV export."""
    return raw.read_calendar(
        spark, Dataset(spark, data_dir).export_csv("retail_calendar")
    )


def scan_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide-format sales history from a CSV export."""
    return raw.read_sales(spark, Dataset(spark, data_dir).export_csv("unit_history"))


def scan_prices_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weekly prices from a CSV export."""
    return raw.read_prices(spark, Dataset(spark, data_dir).export_csv("sell_prices"))


def load_holdout_actuals(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Load out-of-sample actuals from the holdout file in long format; the result is empty if the file is missing."""
    data = Dataset(spark, data_dir)
    holdout_df = raw.read_holdout(spark, data.export_csv("unit_holdout"))
    return wide.later_actuals(
        holdout_df, data.read("retail_calendar"), settings.raw.last_training_day
    )


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar dimension with date parts, the event flag and the SNAP benefit-day flags."""
    return Dataset(spark, data_dir).calendar_dimension()


def unpivot_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sales history to one row per series and day, including days missing from the calendar."""
    history_df = Dataset(spark, data_dir).read("unit_history")
    return wide.unpivot_sales(history_df, wide.get_day_columns(history_df))


def join_date_to_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily sales to the calendar to add the day label and retail week."""
    data = Dataset(spark, data_dir)
    return calendar.join_date_to_week(
        data.sales_by_series(), data.read("retail_calendar")
    )


def restated_history_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the series-days whose units sold differ between the sales history and the later holdout export."""
    data = Dataset(spark, data_dir)
    return wide.find_restated_cells(
        data.read("unit_history"),
        data.read("unit_holdout"),
        data.read("retail_calendar"),
    )


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the daily sales feed: row count, column count and null count per column."""
    return profiling.profile_table(Dataset(spark, data_dir).read("daily_units"))


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range and distinct item and store counts of the unpivoted sales history."""
    return profiling.summarize_panel(
        wide.unpivot_sales_with_dates(*Dataset(spark, data_dir).history())
    )


def input_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input table's duplicate keys and keys with no match in the referenced table."""
    data = Dataset(spark, data_dir)
    calendar_df = data.read("retail_calendar")
    prices_df = data.read("sell_prices")
    sales_df = data.read("daily_units")
    forecast_df = data.read("issued_forecasts")
    actual_keys_df = filter_to_forecast_period(sales_df, forecast_df).select(
        *SERIES_KEY, F.col("date").alias("forecast_date")
    )
    return profiling.union_table_summaries(
        {
            "unit_history": profiling.audit_keys(
                data.read("unit_history"), SERIES_KEY, prices_df.select(*SERIES_KEY)
            ),
            "sell_prices": profiling.audit_keys(
                prices_df, PRICE_KEY, calendar_df.select("wm_yr_wk"), is_calendar=True
            ),
            "daily_units": profiling.audit_keys(
                sales_df, SERIES_DATE_KEY, calendar_df.select("date"), is_calendar=True
            ),
            "issued_forecasts": profiling.audit_keys(
                forecast_df, [*SERIES_FORECAST_DATE_KEY, "model_name"], actual_keys_df
            ),
            "stock_policies": profiling.audit_keys(
                data.read("stock_policies"), SERIES_KEY, sales_df.select(*SERIES_KEY)
            ),
        }
    )


def load_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the available dashboard tables, then load them back and summarize them."""
    data = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "dashboard")
    sources = {
        "fact_sales": "daily_units",
        "forecasts": "issued_forecasts",
        "ledger": "stock_days",
    }
    dashboard.publish_tables(
        spark, output_dir, {name: data.read(source) for name, source in sources.items()}
    )
    return dashboard.summarize_tables(dashboard.load(spark, output_dir))
