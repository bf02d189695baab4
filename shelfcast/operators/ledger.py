"""Inventory ledger: each series' simulated daily balance under its reorder policy, over the forecast dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import array_literal, record
from shelfcast.functions.numeric import flag, round_half_even
from shelfcast.functions.replay import simulate_daily_positions
from shelfcast.functions.stock import is_overstock, is_stockout
from shelfcast.operators.daily import collect_distinct_dates
from shelfcast.operators.joins import hint_sort_merge
from shelfcast.schemas import SERIES_KEY, SERIES_DATE_KEY
from shelfcast.settings import PolicySettings


def fill_initial_inventory(policies: DataFrame, settings: PolicySettings) -> DataFrame:
    """Fill a missing or null ``initial_inventory`` with the default from ``settings``."""
    existing_cols = (
        ["initial_inventory"] if "initial_inventory" in policies.columns else []
    )
    return policies.withColumn(
        "initial_inventory",
        F.coalesce(*existing_cols, F.lit(settings.initial_inventory).cast("double")),
    )


def resolve_demand(
    policies: DataFrame, forecast: DataFrame, sales: DataFrame
) -> DataFrame:
    """Add a ``days`` array to each policy, with an entry for every date that any series has a forecast for.

    An entry's ``forecast`` is the series' prediction, falling back to its average demand. Its ``demand`` is the
    units sold, falling back to that forecast. The distinct dates (at most one row per day) are collected to the
    driver and used to prune the sales scan.
    """
    dates = collect_distinct_dates(forecast, "forecast_date")
    predictions = _collect_date_map(
        forecast, "forecast_date", "predicted_units", "predicted_on"
    )
    actuals = _collect_date_map(
        sales.filter(F.col("date").isin(dates)), "date", "units_sold", "sold_on"
    )

    def resolve_day(date: Column) -> Column:
        expected = F.coalesce(
            F.try_element_at("predicted_on", date), "avg_daily_demand"
        )
        return record(
            date=date,
            forecast=expected,
            demand=F.coalesce(F.try_element_at("sold_on", date), expected),
        )

    joined = policies.join(hint_sort_merge(predictions), SERIES_KEY, "left").join(
        hint_sort_merge(actuals), SERIES_KEY, "left"
    )
    return joined.select(
        *policies.columns,
        F.transform(array_literal(dates, "date"), resolve_day).alias("days"),
    )


def inventory_ledger(
    policies: DataFrame,
    forecast: DataFrame,
    sales: DataFrame,
    settings: PolicySettings = PolicySettings(),
) -> DataFrame:
    """Return one row per policy and forecast date, with inventory, orders and the stockout and overstock flags.

    Inventory and order quantities are rounded to two decimals on output. The simulation and flags use unrounded values.
    """
    simulated = resolve_demand(
        fill_initial_inventory(policies, settings), forecast, sales
    ).withColumn(
        "positions",
        simulate_daily_positions(F.col("days"), F.lit(settings.lead_time_days)),
    )
    policy_cols = [*SERIES_KEY, "reorder_point", "order_up_to"]
    daily_rows = simulated.select(
        *policy_cols, F.inline_outer(F.arrays_zip("days", "positions"))
    ).dropna(subset="days")

    def round_column(name: str) -> Column:
        return round_half_even(F.col(name), 2).alias(name)

    return daily_rows.select(*policy_cols, "days.*", "positions.*").select(
        *SERIES_DATE_KEY,
        round_column("opening_inventory"),
        "demand",
        "forecast",
        "reorder_point",
        round_column("reorder_qty"),
        round_column("closing_inventory"),
        flag(is_stockout()).alias("stockout_flag"),
        flag(is_overstock()).alias("overstock_flag"),
    )


def _collect_date_map(
    df: DataFrame, date_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Build a date-to-value map per series. ``collect_set`` lets Spark skip the shuffle of an upstream ``distinct``."""
    return df.groupBy(*SERIES_KEY).agg(
        F.map_from_entries(F.collect_set(F.struct(date_col, value_col))).alias(
            output_col
        )
    )
