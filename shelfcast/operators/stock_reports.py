"""Reports on daily inventory records or a ledger.

``inventory`` has one row per series and date, with opening stock, demand, reorder quantity and closing stock.
``flagged`` also has ``stockout_flag`` and ``overstock_flag``: it is a ledger or the output of ``flag_stock_days``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import unpivot_columns, record
from shelfcast.functions.dates import week_start
from shelfcast.functions.numeric import (
    flag,
    percent,
    safe_divide,
    round_half_even,
    zero_if_null,
)
from shelfcast.functions.stock import (
    days_of_supply,
    is_overstock,
    is_stockout,
    lost_units,
)
from shelfcast.operators.daily import get_date_range, series_date_window
from shelfcast.operators.joins import broadcast_if_small, hint_sort_merge
from shelfcast.operators.policy import STOCK_LEVEL_COLUMNS
from shelfcast.operators.prices import join_asof_price
from shelfcast.operators.ranking import get_top_n
from shelfcast.schemas import SERIES_KEY, SERIES_DATE_KEY

# Quantities are stored with two decimals, so this is the maximum combined rounding error of three values.
LEDGER_TOLERANCE = 0.015


def _join_policy_levels(
    inventory: DataFrame, policies: DataFrame, cols: list[str]
) -> DataFrame:
    return inventory.drop(*cols).join(
        broadcast_if_small(policies.select(*SERIES_KEY, *cols)), SERIES_KEY, "left"
    )


def flag_stockouts(inventory: DataFrame) -> DataFrame:
    return inventory.withColumn("stockout_flag", flag(is_stockout()))


def flag_stock_days(inventory: DataFrame, policies: DataFrame | None) -> DataFrame:
    """Add ``stockout_flag`` and ``overstock_flag``. A series without a policy is never flagged as overstocked."""
    if policies is None:
        return flag_stockouts(inventory).withColumn("overstock_flag", F.lit(0))
    with_policy = _join_policy_levels(
        flag_stockouts(inventory), policies, ["order_up_to"]
    )
    return with_policy.withColumn("overstock_flag", flag(is_overstock())).drop(
        "order_up_to"
    )


def _flag_rate_pct(flag_col: Column) -> Column:
    return round_half_even(100 * F.avg(flag_col), 2)


def operational_kpis(flagged: DataFrame) -> DataFrame:
    """Return the executive KPIs as a single row. Days of supply is the mean of the daily ratios."""
    stockout = F.col("stockout_flag")
    overstock = F.col("overstock_flag")
    return flagged.agg(
        _flag_rate_pct(1 - stockout).alias("service_level_pct"),
        F.count_if(stockout == 1).alias("stockout_days"),
        F.count_if(overstock == 1).alias("overstock_days"),
        _flag_rate_pct(stockout).alias("stockout_rate_pct"),
        _flag_rate_pct(overstock).alias("overstock_rate_pct"),
        round_half_even(F.avg("closing_inventory"), 2).alias("avg_closing_inventory"),
        round_half_even(F.avg(days_of_supply()), 2).alias("avg_days_of_supply"),
        F.count_if(F.col("reorder_qty") > 0).alias("total_reorder_events"),
    )


def compute_stock_flag_rates(flagged: DataFrame) -> DataFrame:
    return operational_kpis(flagged).select("stockout_rate_pct", "overstock_rate_pct")


def count_flagged_days_by_series(flagged: DataFrame, flag_type: str) -> DataFrame:
    """Return the count and rate of ``stockout`` or ``overstock`` days per series, with its mean closing stock."""
    flag_col = F.col(f"{flag_type}_flag")
    return flagged.groupBy(*SERIES_KEY).agg(
        F.sum(flag_col).alias(f"{flag_type}_days"),
        F.count("*").alias("total_days"),
        F.avg("closing_inventory").alias("avg_closing_inv"),
        _flag_rate_pct(flag_col).alias(f"{flag_type}_rate_pct"),
    )


def stockout_risk_ranking(flagged: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` series with the most stockout days, breaking ties by item, then store."""
    series_stats = count_flagged_days_by_series(flagged, "stockout")
    return get_top_n(
        series_stats, [F.desc("stockout_days"), *SERIES_KEY], n, "risk_rank"
    )


def overstock_ranking(flagged: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` series with the most overstock days, breaking ties by item, then store."""
    series_stats = count_flagged_days_by_series(flagged, "overstock")
    return get_top_n(
        series_stats, [F.desc("overstock_days"), *SERIES_KEY], n, "overstock_rank"
    )


def stockout_episodes(inventory: DataFrame) -> DataFrame:
    """Group consecutive stockout days into episodes.

    Uses the gaps-and-islands technique: date minus row number is constant within an episode.
    """
    episode_key = F.date_sub("date", F.row_number().over(series_date_window()))
    return (
        inventory.filter(is_stockout())
        .withColumn("run", episode_key)
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("stockout_days"),
            F.sum(lost_units()).alias("lost_units"),
        )
        .drop("run")
    )


def lost_sales_by_store_week(inventory: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute service level, fill rate and lost revenue per store and week, using as-of prices from ``feed``."""
    store_week_key = ["store_id", "week_start"]
    daily = inventory.withColumns(
        {"week_start": week_start("date"), "lost": lost_units()}
    )
    weekly = daily.groupBy(*store_week_key).agg(
        F.count("*").alias("series_days"),
        percent(F.count_if(~is_stockout()), F.count("*")).alias("service_level_pct"),
        F.sum("demand").alias("demand_units"),
        F.sum("lost").alias("lost_units"),
        (100 * (1 - safe_divide(F.sum("lost"), F.sum("demand")))).alias(
            "fill_rate_pct"
        ),
    )
    lost_sales = daily.filter(F.col("lost") > 0).select(
        *SERIES_DATE_KEY, "week_start", "lost"
    )
    with_price = join_asof_price(lost_sales, feed, *get_date_range(inventory))
    revenue = with_price.groupBy(*store_week_key).agg(
        F.sum(F.col("lost") * F.col("sell_price")).alias("lost_revenue")
    )
    with_revenue = weekly.join(hint_sort_merge(revenue), store_week_key, "left")
    return with_revenue.withColumn("lost_revenue", zero_if_null("lost_revenue"))


def stock_book_audit(inventory: DataFrame) -> DataFrame:
    """Find days whose closing stock does not reconcile with demand, or that open below the previous day's close."""
    window = series_date_window()
    opening = F.col("opening_inventory")
    closing = F.col("closing_inventory")
    prev_closing = F.when(
        F.datediff("date", F.lag("date").over(window)) == 1, F.lag(closing).over(window)
    )
    expected_closing = F.greatest(opening - F.col("demand"), F.lit(0.0))
    checks = F.array(
        record(
            issue=F.lit("closing_mismatch"), expected=expected_closing, recorded=closing
        ),
        record(
            issue=F.lit("overnight_loss"),
            expected=F.col("last_night"),
            recorded=opening,
        ),
    )
    check_rows = inventory.withColumn("last_night", prev_closing).select(
        *SERIES_DATE_KEY, F.inline(checks)
    )
    difference = F.col("recorded") - F.col("expected")
    discrepancy = F.when(F.col("issue") == "overnight_loss", -difference).otherwise(
        F.abs(difference)
    )
    return check_rows.filter(discrepancy > LEDGER_TOLERANCE).withColumn(
        "difference", difference
    )


def measure_lead_times(inventory: DataFrame, lead_time_days: int = 7) -> DataFrame:
    """Match each order to its delivery, inferred from opening stock exceeding the previous closing stock.

    An order is pending from the next recorded day until a delivery, another order or the end of the data. Its status
    is ``on_time``, ``late``, ``superseded`` or ``open``. ``overdue_lost_units`` is the unmet demand on days when the
    order was pending and undelivered, on or after its due date.
    """
    preceding_window = series_date_window().rowsBetween(Window.unboundedPreceding, -1)
    increase = F.col("opening_inventory") - F.lag("closing_inventory").over(
        series_date_window()
    )
    order = F.when(
        F.col("reorder_qty") > 0,
        record(order_date=F.col("date"), order_qty=F.col("reorder_qty")),
    )
    daily = inventory.withColumns(
        {
            "placed": order,
            "delivered_qty": F.when(increase > LEDGER_TOLERANCE, increase),
        }
    )

    delivery_date = F.when(F.col("delivered_qty").isNotNull(), F.col("date"))
    last_order = F.last("placed", ignorenulls=True).over(preceding_window)
    is_delivered = F.max(delivery_date).over(preceding_window) > last_order.order_date
    # Each day maps to at most two orders: the one still pending and the one placed that day.
    active_orders = F.array(
        F.when(~is_delivered.eqNullSafe(True), last_order), F.col("placed")
    )
    order_days = daily.withColumn("orders", F.array_compact(active_orders)).select(
        "*", F.inline("orders")
    )

    days_pending = F.datediff("date", "order_date")
    is_overdue = (days_pending >= lead_time_days) & delivery_date.isNull()
    orders = order_days.groupBy(*SERIES_KEY, "order_date", "order_qty").agg(
        F.max(F.when(days_pending > 0, delivery_date)).alias("delivery_date"),
        F.max(F.when(days_pending > 0, F.col("delivered_qty"))).alias("delivered_qty"),
        F.bool_or((days_pending > 0) & F.col("placed").isNotNull()).alias(
            "is_superseded"
        ),
        F.sum(F.when(is_overdue, lost_units()).otherwise(0.0)).alias(
            "overdue_lost_units"
        ),
    )
    lead_days = F.datediff("delivery_date", "order_date")
    status = (
        F.when(lead_days <= lead_time_days, "on_time")
        .when(lead_days > lead_time_days, "late")
        .when(F.col("is_superseded"), "superseded")
        .otherwise("open")
    )
    delivery_cols = ["delivery_date", "delivered_qty", lead_days.alias("lead_days")]
    return orders.select(
        *SERIES_KEY,
        "order_date",
        "order_qty",
        status.alias("status"),
        *delivery_cols,
        "overdue_lost_units",
    )


def inventory_events(inventory: DataFrame) -> DataFrame:
    """Return one row per reorder or stockout event."""
    conditions = {"reorder": F.col("reorder_qty") > 0, "stockout": is_stockout()}
    events = inventory.select(
        "*", unpivot_columns(conditions, "event_type", "happened")
    ).filter("happened")
    return events.select(
        *SERIES_DATE_KEY, "event_type", "demand", "reorder_qty", "closing_inventory"
    )


def inventory_position(inventory: DataFrame, policies: DataFrame) -> DataFrame:
    """Add days of supply and the series' policy columns, which are null if the series has no policy."""
    policy_cols = [
        "avg_daily_demand",
        "demand_std",
        "lead_time_demand",
        *STOCK_LEVEL_COLUMNS,
    ]
    with_policy = _join_policy_levels(
        inventory, policies, [name for name in policy_cols if name in policies.columns]
    )
    return with_policy.withColumn("days_of_supply", days_of_supply())


def stock_alerts(inventory: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the highest-priority alert for each series and day that has one.

    Rows are evaluated independently, so ``inventory`` may be a streaming DataFrame.
    """
    alert = (
        F.when(is_stockout(), "stockout")
        .when(F.col("closing_inventory") < F.col("safety_stock"), "below_safety_stock")
        .when(is_overstock(), "overstock")
    )
    with_policy = _join_policy_levels(
        inventory, policies, ["safety_stock", "order_up_to"]
    )
    return with_policy.select(
        *SERIES_DATE_KEY, alert.alias("alert"), "closing_inventory", "demand"
    ).dropna(subset="alert")
