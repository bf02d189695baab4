"""Streaming job backfills: each replays a stored table in micro-batches and returns the job's final output."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries.dataset import Dataset
from shelfcast.settings import Settings
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.streaming.feeds import replay_table
from shelfcast.streaming.forecasts import ForecastAccuracy, MovingAverage
from shelfcast.streaming.job import StreamJob
from shelfcast.streaming.sales import ActualsMerge, DailyFact, WeeklyStoreTotals
from shelfcast.streaming.stock import StockAlerts, StockBalance


def _backfill(job: StreamJob, data: Dataset, table_name: str) -> DataFrame:
    return job.catch_up(
        replay_table(data.spark, data.path(table_name), job.input_schema)
    )


def stream_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily sales fact table from the stream of store reports."""
    data = Dataset(spark, data_dir)
    job = DailyFact(
        spark, new_scratch_path(spark, "daily-fact"), data.read("retail_calendar")
    )
    return _backfill(job, data, "daily_units")


def stream_weekly_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly units and revenue per store, counting reports over a week late separately."""
    job = WeeklyStoreTotals(spark, new_scratch_path(spark, "weekly-totals"))
    return _backfill(job, Dataset(spark, data_dir), "daily_units")


def stream_actuals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of corrections into the daily unit sales."""
    data = Dataset(spark, data_dir)
    job = ActualsMerge(
        spark, new_scratch_path(spark, "actuals"), data.sales_by_series()
    )
    return _backfill(job, data, "late_actuals")


def stream_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy by forecast horizon from the sales stream."""
    data = Dataset(spark, data_dir)
    job = ForecastAccuracy(
        spark,
        new_scratch_path(spark, "forecast-accuracy"),
        data.read("issued_forecasts"),
    )
    return _backfill(job, data, "daily_units")


def stream_moving_average(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Maintain a moving-average forecast for every series."""
    job = MovingAverage(
        spark,
        new_scratch_path(spark, "moving-average"),
        settings.forecast.average_days,
        settings.tables,
    )
    return _backfill(job, Dataset(spark, data_dir), "daily_units")


def stream_stock_balance(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Track the inventory balance, open order and stockout count for each series."""
    data = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "stock-balance")
    job = StockBalance(
        spark, output_dir, data.read("stock_policies"), settings.policy, settings.tables
    )
    return _backfill(job, data, "daily_units")


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate stockout, low-stock and overstock alerts from the inventory ledger stream."""
    data = Dataset(spark, data_dir)
    job = StockAlerts(
        spark, new_scratch_path(spark, "stock-alerts"), data.read("stock_policies")
    )
    return _backfill(job, data, "stock_days")
