"""Reorder policies: the safety stock, reorder point and order-up-to level of each series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import round_half_even
from shelfcast.operators.daily import (
    get_date_range,
    filter_trailing_days,
    filter_through_date,
)
from shelfcast.operators.day_sets import deduplicate_by_series
from shelfcast.operators.joins import hint_sort_merge
from shelfcast.schemas import SERIES_KEY, SERIES_DATE_KEY
from shelfcast.settings import PolicySettings

STOCK_LEVEL_COLUMNS = ["safety_stock", "reorder_point", "order_up_to"]


def reorder_level_exprs(
    lead_time: Column, service_level_z: Column, coverage_days: int
) -> dict[str, Column]:
    """Build the policy level expressions from ``avg_daily_demand`` and ``demand_std``, rounding only the results."""
    daily_demand = F.col("avg_daily_demand")
    lead_time_demand = daily_demand * lead_time
    safety_stock = service_level_z * F.col("demand_std") * F.sqrt(lead_time)
    levels = {
        "lead_time_demand": lead_time_demand,
        "safety_stock": safety_stock,
        "reorder_point": lead_time_demand + safety_stock,
        "order_up_to": lead_time_demand + safety_stock + daily_demand * coverage_days,
    }
    return {name: round_half_even(level, 1) for name, level in levels.items()}


def select_variability_history(
    sales: DataFrame, forecast: DataFrame, settings: PolicySettings
) -> DataFrame:
    """Return the deduplicated sales history used to measure demand variability."""
    cutoff_date = F.date_sub(get_date_range(forecast, "forecast_date")[0], 1)
    history = filter_trailing_days(
        sales.select(*SERIES_DATE_KEY, "units_sold"), cutoff_date, settings.history_days
    )
    return deduplicate_by_series(
        history if settings.look_ahead else filter_through_date(history, cutoff_date)
    )


def compute_demand_statistics(
    forecast: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Compute each series' mean prediction and the larger of its forecast and historical sample standard deviations.

    Forecasts are smoother than sales, so their standard deviation alone would underestimate safety stock.
    """
    stats = forecast.groupBy(*SERIES_KEY).agg(
        F.avg("predicted_units").alias("avg_daily_demand"),
        F.stddev_samp("predicted_units").alias("forecast_std"),
    )
    stddevs = [F.lit(0.0), F.col("forecast_std")]
    if history is not None:
        history_stats = history.groupBy(*SERIES_KEY).agg(
            F.stddev_samp("units_sold").alias("history_std")
        )
        stats = stats.join(hint_sort_merge(history_stats), SERIES_KEY, "left")
        stddevs.append(F.col("history_std"))
    return stats.select(
        *SERIES_KEY, "avg_daily_demand", F.greatest(*stddevs).alias("demand_std")
    )


def reorder_parameters(
    forecast: DataFrame,
    sales: DataFrame | None = None,
    settings: PolicySettings = PolicySettings(),
) -> DataFrame:
    """Compute the reorder policy for every series in a single model's ``forecast``."""
    history = (
        None if sales is None else select_variability_history(sales, forecast, settings)
    )
    levels = reorder_level_exprs(
        F.lit(settings.lead_time_days),
        F.lit(settings.service_level_z),
        settings.coverage_days,
    )
    return compute_demand_statistics(forecast, history).withColumns(levels)


def refresh_policies(in_force: DataFrame, computed: DataFrame) -> DataFrame:
    """Upsert newly computed levels into the current policies, recording the ``action`` taken for each series.

    A series without new levels keeps its existing ones. Initial inventory is never computed, so it is always preserved.
    """
    update_cols = ["avg_daily_demand", *STOCK_LEVEL_COLUMNS]
    old, new = F.col("old"), F.col("new")
    joined = in_force.select(
        *SERIES_KEY, F.struct(*update_cols).alias("old"), "initial_inventory"
    ).join(
        computed.select(*SERIES_KEY, F.struct(*update_cols).alias("new")),
        SERIES_KEY,
        "full",
    )
    return joined.select(
        *SERIES_KEY,
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .otherwise("updated")
        .alias("action"),
        *[F.coalesce(new, old)[name].alias(name) for name in update_cols],
        old["reorder_point"].alias("previous_reorder_point"),
        "initial_inventory",
    )
