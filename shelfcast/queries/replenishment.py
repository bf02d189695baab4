"""Queries for reorder policies, inventory simulation and order planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import (
    forecasts,
    ledger,
    orders,
    policy,
    policy_trials,
    stock_reports,
    transfers,
)
from shelfcast.queries.baselines import moving_average_forecast
from shelfcast.queries.dataset import Dataset
from shelfcast.schemas import BOOSTED, REORDER_PARAMETERS, SERIES_KEY
from shelfcast.settings import Settings
from shelfcast.sources.csv_files import read_report, write_csv
from shelfcast.sources.scratch import materialize, new_scratch_path
from shelfcast.sources.versioned import SnapshotTable


def _load_boosted_forecast(data: Dataset) -> DataFrame:
    return forecasts.filter_by_model(data.read("issued_forecasts"), BOOSTED)


def stockout_risk_top_n(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Run the forecast, policy and ledger steps end to end and return the top 20 series by stockout risk."""
    sales_df = Dataset(spark, data_dir).sales()
    forecast_df = materialize(
        moving_average_forecast(spark, data_dir, settings), "forecast"
    )
    policies_df = policy.reorder_parameters(forecast_df, sales_df, settings.policy)
    return stock_reports.stockout_risk_ranking(
        ledger.inventory_ledger(policies_df, forecast_df, sales_df, settings.policy)
    )


def select_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Select the preferred model's issued forecast for replenishment planning."""
    issued_forecasts_df = Dataset(spark, data_dir).read("issued_forecasts")
    return forecasts.select_forecast(
        issued_forecasts_df, settings.policy.preferred_models
    )


def demand_statistics(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute demand mean and standard deviation per series from the forecast only, as for items with no history."""
    return policy.compute_demand_statistics(select_forecast(spark, data_dir, settings))


def reorder_parameters(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Write each series' safety stock, reorder point and order-up-to level to CSV, and read the report back."""
    forecast_df = select_forecast(spark, data_dir, settings)
    report_path = new_scratch_path(spark, "reorder-parameters")
    write_csv(
        policy.reorder_parameters(
            forecast_df, Dataset(spark, data_dir).sales(), settings.policy
        ),
        report_path,
    )
    return read_report(spark, report_path, REORDER_PARAMETERS)


def resolve_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and demand values used by the ledger for each policy and forecast date."""
    data = Dataset(spark, data_dir)
    demand_df = ledger.resolve_demand(
        data.read("stock_policies"), _load_boosted_forecast(data), data.sales()
    )
    return demand_df.select(*SERIES_KEY, F.inline("days"))


def inventory_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Simulate daily inventory, orders, stockouts and overstock for each series under the current policies."""
    data = Dataset(spark, data_dir)
    return ledger.inventory_ledger(
        data.read("stock_policies"),
        _load_boosted_forecast(data),
        data.sales(),
        settings.policy,
    )


def stock_flag_rates(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute the simulated stockout and overstock rates under the current policies."""
    return stock_reports.compute_stock_flag_rates(
        inventory_ledger(spark, data_dir, settings)
    )


def policy_scenario_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute service level and average inventory for nine combinations of lead time and safety factor."""
    return policy_trials.sweep_policy_scenarios(
        Dataset(spark, data_dir).sales(), settings=settings.policy
    )


def safety_factor_search(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Search for a safety factor per store that keeps 98% of series-days free of stockouts."""
    return policy_trials.safety_factor_search(
        Dataset(spark, data_dir).sales(), settings=settings.policy
    )


def purchase_order_plan(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute the quantity to order now for each series, with its due date and retail value."""
    ledger_df, policies_df, sales_df = map(
        Dataset(spark, data_dir).read, ("stock_days", "stock_policies", "daily_units")
    )
    return orders.purchase_order_plan(
        ledger_df, policies_df, sales_df, settings.policy.lead_time_days
    )


def plan_store_transfers(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Source each order from other stores' surplus of the item first, then purchase the remainder."""
    ledger_df, policies_df = map(
        Dataset(spark, data_dir).read, ("stock_days", "stock_policies")
    )
    positions_df = orders.booked_positions(ledger_df, settings.policy.lead_time_days)
    return transfers.allocate_transfers(
        transfers.compute_needs_and_surpluses(positions_df, policies_df)
    )


def merge_policy_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Upsert reorder levels from the GBT forecast into a stored copy of the current policies and return the result."""
    data = Dataset(spark, data_dir)
    table = SnapshotTable(spark, new_scratch_path(spark, "policies"))
    table.replace(data.read("stock_policies"))
    updates_df = policy.reorder_parameters(
        _load_boosted_forecast(data), data.sales(), settings.policy
    )
    table.merge(updates_df, policy.refresh_policies)
    return table.read().drop("avg_daily_demand")


def reorder_point_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Measure how often historical lead-time demand exceeded each series' current reorder point."""
    data = Dataset(spark, data_dir)
    lead_time_days = settings.policy.lead_time_days
    return policy_trials.reorder_point_coverage(
        data.sales_by_series(), data.read("stock_policies"), lead_time_days
    )


def approx_lead_time_demand(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute approximate quantiles of lead-time demand per item, as a guide for setting reorder points."""
    sales_df = Dataset(spark, data_dir).sales_by_series()
    return policy_trials.approx_lead_time_demand(
        sales_df, settings.policy.lead_time_days
    )
