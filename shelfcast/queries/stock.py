"""Reporting queries over the stores' stock ledger."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import stock_reports
from shelfcast.queries.dataset import Dataset
from shelfcast.settings import Settings


def _load_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("stock_days")


def _load_flagged_stock_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_reports.flag_stock_days(
        _load_stock_ledger(spark, data_dir),
        Dataset(spark, data_dir).read("stock_policies"),
    )


def operational_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute service level, stockout and overstock days, on-hand inventory, days of supply and order count."""
    return stock_reports.operational_kpis(_load_flagged_stock_days(spark, data_dir))


def stockout_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stockout rate and average inventory for each series."""
    return stock_reports.count_flagged_days_by_series(
        stock_reports.flag_stockouts(_load_stock_ledger(spark, data_dir)), "stockout"
    )


def stockout_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 series by stockout days."""
    return stock_reports.stockout_risk_ranking(
        stock_reports.flag_stockouts(_load_stock_ledger(spark, data_dir))
    )


def overstock_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 series by overstock days."""
    return stock_reports.overstock_ranking(_load_flagged_stock_days(spark, data_dir))


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive stockout days into episodes, with their duration and unmet demand."""
    return stock_reports.stockout_episodes(_load_stock_ledger(spark, data_dir))


def lost_sales_by_store_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute service level and the units and revenue lost to stockouts, by store and week."""
    return stock_reports.lost_sales_by_store_week(
        _load_stock_ledger(spark, data_dir),
        Dataset(spark, data_dir).read("daily_units"),
    )


def stock_book_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger days whose inventory balance does not reconcile."""
    return stock_reports.stock_book_audit(_load_stock_ledger(spark, data_dir))


def measure_lead_times(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Match each recorded order to its delivery and compute the sales lost while it was overdue."""
    return stock_reports.measure_lead_times(
        _load_stock_ledger(spark, data_dir), settings.policy.lead_time_days
    )


def inventory_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series-days with a reorder or a stockout."""
    return stock_reports.inventory_events(_load_stock_ledger(spark, data_dir))


def inventory_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ledger day to its series' policy levels and compute days of supply."""
    return stock_reports.inventory_position(
        _load_stock_ledger(spark, data_dir),
        Dataset(spark, data_dir).read("stock_policies"),
    )
