"""Simulations of reorder policies on historical sales, used to choose lead times and safety factors."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import record
from shelfcast.functions.numeric import floor_at_zero, percent
from shelfcast.functions.replay import (
    closing_balance,
    collect_daily_demand,
    opening_balance,
)
from shelfcast.operators.daily import (
    fill_missing_days,
    series_date_window,
    get_latest_date,
    filter_trailing_days,
)
from shelfcast.operators.day_sets import deduplicate_by_series
from shelfcast.operators.joins import broadcast_if_small, hint_sort_merge
from shelfcast.operators.policy import reorder_level_exprs
from shelfcast.operators.profiling import approx_quantiles
from shelfcast.schemas import SERIES_KEY
from shelfcast.settings import PolicySettings
from shelfcast.sources.scratch import materialize

# Each pass over the series evaluates every safety factor that this many bisection steps could reach.
_BISECTIONS_PER_PASS = 3


def build_simulation_inputs(
    sales: DataFrame, history_days: int, simulation_days: int = 28
) -> DataFrame:
    """Return one row per series, with its demand statistics and the daily demand to simulate.

    The ``days`` array covers the last ``simulation_days``, and the statistics cover the ``history_days`` before them.
    A series needs at least two rows of history, for a standard deviation, and one in the simulation period.
    """
    cutoff_date = F.date_sub(get_latest_date(sales), simulation_days)
    history_units = F.when(F.col("date") <= cutoff_date, F.col("units_sold"))
    series = (
        deduplicate_by_series(filter_trailing_days(sales, cutoff_date, history_days))
        .groupBy(*SERIES_KEY)
        .agg(
            floor_at_zero(F.avg(history_units)).alias("avg_daily_demand"),
            F.stddev_samp(history_units).alias("demand_std"),
            collect_daily_demand(F.col("date") > cutoff_date).alias("days"),
        )
    )
    return series.filter(F.col("demand_std").isNotNull() & (F.size("days") > 0))


def _run_simulations(
    inputs: DataFrame, group_cols: Sequence[str], coverage_days: int
) -> DataFrame:
    """Simulate each row from ``build_simulation_inputs`` and sum the outcomes by ``group_cols``.

    Each row must also provide its own ``lead_time_days`` and ``service_level_z``.
    """
    lead_time = F.col("lead_time_days")
    levels = reorder_level_exprs(lead_time, F.col("service_level_z"), coverage_days)
    policies = inputs.withColumns(
        {**levels, "initial_inventory": F.lit(None).cast("double")}
    )
    balance = closing_balance(opening_balance(), F.col("days"), lead_time)
    outcomes = policies.select(
        *group_cols,
        F.size("days").alias("series_days"),
        F.inline_outer(F.array(balance)),
    )
    metric_cols = ("series_days", "stockout_days", "orders_placed", "stock_held")
    return outcomes.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in metric_cols]
    )


def sweep_policy_scenarios(
    sales: DataFrame,
    lead_times: Sequence[int] = (3, 7, 14),
    safety_factors: Sequence[float] = (1.28, 1.65, 2.33),
    settings: PolicySettings = PolicySettings(),
) -> DataFrame:
    """Compute service level, orders and average inventory over all series, for each lead time and safety factor pair."""
    scenarios = [
        record(lead_time_days=F.lit(lead_time), service_level_z=F.lit(float(factor)))
        for lead_time, factor in itertools.product(lead_times, safety_factors)
    ]
    group_cols = ["lead_time_days", "service_level_z"]
    inputs = build_simulation_inputs(sales, settings.history_days).select(
        "*", F.inline(F.array(*scenarios))
    )
    series_days = F.col("series_days")
    return _run_simulations(inputs, group_cols, settings.coverage_days).select(
        *group_cols,
        series_days,
        "stockout_days",
        F.col("orders_placed").alias("total_reorder_events"),
        percent(series_days - F.col("stockout_days"), series_days).alias(
            "service_level_pct"
        ),
        (F.col("stock_held") / series_days).alias("avg_closing_inventory"),
    )


def safety_factor_search(
    sales: DataFrame,
    max_stockout_pct: float = 2.0,
    max_factor: float = 4.0,
    num_bisections: int = 6,
    settings: PolicySettings = PolicySettings(),
) -> DataFrame:
    """Binary search ``[0, max_factor]`` for a safety factor that meets the stockout target, for all stores in parallel.

    A midpoint that meets the target becomes the upper bound, and one that misses it becomes the lower bound.
    The result is each store's final upper bound.
    """

    def meets_target(stockout_days: Column) -> Column:
        return 100 * stockout_days <= max_stockout_pct * F.col("series_days")

    series = materialize(
        build_simulation_inputs(sales, settings.history_days).drop("item_id"), "trials"
    )
    series_with_bounds = series.withColumn("upper", F.lit(float(max_factor)))
    for completed in range(0, max(num_bisections, 1), _BISECTIONS_PER_PASS):
        depth = min(_BISECTIONS_PER_PASS, num_bisections - completed)
        step = max_factor / 2 ** (completed + depth)
        stores = _count_stockouts_below_upper_bound(
            series_with_bounds, step, 2**depth, settings
        ).withColumn("steps_down", F.lit(0))
        for stride in (2**level for level in reversed(range(depth))):
            midpoint = F.col("steps_down") + stride
            steps_down = F.when(
                meets_target(F.element_at("stockouts", midpoint)), midpoint
            ).otherwise(F.col("steps_down"))
            stores = stores.withColumn("steps_down", steps_down)
        stores = stores.withColumn("upper", F.col("upper") - step * F.col("steps_down"))
        if completed + depth < num_bisections:
            upper_bounds = materialize(stores.select("store_id", "upper"), "upper-ends")
            series_with_bounds = series.join(
                broadcast_if_small(upper_bounds), "store_id"
            )
    stockout_days = F.element_at("stockouts", F.col("steps_down"))
    return stores.select(
        "store_id",
        F.col("upper").alias("service_level_z"),
        "series_days",
        stockout_days.alias("stockout_days"),
        meets_target(stockout_days).alias("target_met"),
    )


def _count_stockouts_below_upper_bound(
    series: DataFrame, step: float, num_steps: int, settings: PolicySettings
) -> DataFrame:
    """Build a ``stockouts`` map per store, from steps below ``upper`` (0 to ``num_steps - 1``) to stockout days."""
    inputs = series.withColumn(
        "steps_down", F.explode(F.sequence(F.lit(0), F.lit(num_steps - 1)))
    ).withColumns(
        {
            "service_level_z": F.col("upper") - step * F.col("steps_down"),
            "lead_time_days": F.lit(settings.lead_time_days),
        }
    )
    totals = _run_simulations(
        inputs, ["store_id", "upper", "steps_down"], settings.coverage_days
    )
    stockouts = F.map_from_entries(
        F.collect_list(F.struct("steps_down", "stockout_days"))
    )
    return totals.groupBy("store_id", "upper", "series_days").agg(
        stockouts.alias("stockouts")
    )


def reorder_point_coverage(
    sales: DataFrame, policies: DataFrame, lead_time_days: int = 7
) -> DataFrame:
    """Measure how often demand exceeded each reorder point, over rolling windows of ``lead_time_days`` calendar days."""
    window = series_date_window()
    rolling_demand = fill_missing_days(sales).select(
        *SERIES_KEY,
        F.row_number().over(window).alias("day_number"),
        F.sum("units_sold")
        .over(window.rowsBetween(1 - lead_time_days, 0))
        .alias("span_demand"),
    )
    reorder_points = hint_sort_merge(policies.select(*SERIES_KEY, "reorder_point"))
    full_windows = rolling_demand.filter(F.col("day_number") >= lead_time_days).join(
        reorder_points, SERIES_KEY
    )
    exceeded_count = F.count_if(F.col("span_demand") > F.col("reorder_point"))
    return full_windows.groupBy(*SERIES_KEY, "reorder_point").agg(
        F.count("*").alias("span_count"),
        exceeded_count.alias("exceeded_spans"),
        percent(F.count("*") - exceeded_count, F.count("*")).alias("coverage_pct"),
        F.max("span_demand").alias("max_lead_time_demand"),
    )


def approx_lead_time_demand(sales: DataFrame, window_size: int = 7) -> DataFrame:
    """Compute approximate quantiles of demand over ``window_size`` consecutive rows, per item across its stores."""
    window = series_date_window()
    rolling_demand = sales.select(
        "item_id",
        F.row_number().over(window).alias("row_number"),
        F.sum("units_sold").over(window.rowsBetween(-window_size, -1)).alias("demand"),
    )
    return approx_quantiles(
        rolling_demand.filter(F.col("row_number") > window_size),
        ["item_id"],
        F.col("demand"),
        (50, 95, 99),
    )
