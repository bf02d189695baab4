"""Daily inventory simulation, implemented as folds over the days of one series.

Each day's order depends on stock, which depends on earlier orders, so a window function cannot express it. These
expressions fold an array of ``(date, demand)`` structs in date order, inside the JVM. They read the policy from
the row's ``reorder_point``, ``order_up_to``, ``avg_daily_demand`` and ``initial_inventory``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.columns import record
from shelfcast.functions.numeric import flag
from shelfcast.functions.stock import stockout_condition

# A series without a valid order-up-to level starts with this many days of demand, and at least one unit.
_FALLBACK_COVER_DAYS = 14

BALANCE_TYPE = (
    "struct<closing_inventory: double, on_order: double, due_date: date, "
    "stockout_days: bigint, orders_placed: bigint, stock_held: double>"
)


def initial_stock() -> Column:
    """Return ``initial_inventory`` if set (even to 0), else the order-up-to level if positive, else the fallback."""
    order_up_to = F.col("order_up_to")
    fallback = F.greatest(_FALLBACK_COVER_DAYS * F.col("avg_daily_demand"), F.lit(1.0))
    return F.coalesce(
        "initial_inventory", F.when(order_up_to > 0, order_up_to), fallback
    )


def _inventory_position(
    stock: Column, on_order: Column, due_date: Column
) -> dict[str, Column]:
    return {
        "closing_inventory": stock,
        "on_order": on_order,
        "due_date": due_date.cast("date"),
    }


def _initial_position() -> dict[str, Column]:
    return _inventory_position(initial_stock(), F.lit(0.0), F.lit(None))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in a fold."""
    return F.get(F.transform(F.array(value), func), 0)


def _simulate_day(
    state: Column,
    day: Column,
    lead_time: Column,
    get_extras: Callable[..., dict[str, Column]],
) -> Column:
    """Simulate one day: receive any order that is due, fulfil demand, and reorder if low with no open order.

    Returns the new position, followed by the fields of ``get_extras(opening, closing, order_qty)``. Its
    ``due_date`` is null if and only if nothing is on order. Unmet demand is lost, not backordered.
    """
    stock = state["closing_inventory"]
    on_order = state["on_order"]
    due_date = state["due_date"]
    opening = F.when(due_date <= day["date"], stock + on_order).otherwise(stock)
    zero = F.lit(0.0)

    def apply_reorder_policy(closing: Column) -> Column:
        def build_state(order_qty: Column, open_qty: Column, due: Column) -> Column:
            return record(
                **_inventory_position(closing, open_qty, due),
                **get_extras(opening, closing, order_qty)
            )

        reorder_qty = F.col("order_up_to") - closing
        needs_reorder = (closing <= F.col("reorder_point")) & (reorder_qty > 0)
        return (
            F.when(due_date > day["date"], build_state(zero, on_order, due_date))
            .when(
                needs_reorder,
                build_state(
                    reorder_qty, reorder_qty, F.date_add(day["date"], lead_time)
                ),
            )
            .otherwise(build_state(zero, zero, F.lit(None)))
        )

    return _bind_once(F.greatest(opening - day["demand"], zero), apply_reorder_policy)


def simulate_daily_positions(days: Column, lead_time: Column) -> Column:
    """Return an array, aligned with ``days``, of unrounded opening stock, order quantity and closing stock."""

    def daily_fields(
        opening: Column, _closing: Column, order_qty: Column
    ) -> dict[str, Column]:
        return {"opening_inventory": opening, "reorder_qty": order_qty}

    def append_day(positions: Column, day: Column) -> Column:
        current = F.transform(
            F.slice(positions, -1, 1),
            lambda prev: _simulate_day(prev, day, lead_time, daily_fields),
        )
        return F.concat(positions, current)

    initial = record(
        **_initial_position(), opening_inventory=F.lit(0.0), reorder_qty=F.lit(0.0)
    )
    return F.aggregate(
        days,
        F.array(initial),
        append_day,
        lambda positions: F.slice(positions, 2, F.size(days)),
    )


def opening_balance() -> Column:
    """Return the balance of a series before its first day."""
    counts = dict.fromkeys(("stockout_days", "orders_placed"), F.lit(0).cast("bigint"))
    return record(**_initial_position(), **counts, stock_held=F.lit(0.0))


def closing_balance(balance: Column, days: Column, lead_time: Column) -> Column:
    """Roll a balance through ``days``, returning the final position and totals of stockouts, orders and stock held."""

    def advance_day(state: Column, day: Column) -> Column:
        def update_totals(
            _opening: Column, closing: Column, order_qty: Column
        ) -> dict[str, Column]:
            return {
                "stockout_days": state["stockout_days"]
                + flag(stockout_condition(closing, day["demand"])),
                "orders_placed": state["orders_placed"] + flag(order_qty > 0),
                "stock_held": state["stock_held"] + closing,
            }

        return _simulate_day(state, day, lead_time, update_totals)

    return F.aggregate(days, balance, advance_day)


def collect_daily_demand(condition: Column) -> Column:
    """Aggregate the sales rows matching ``condition`` into a sorted array of ``(date, demand)`` structs."""
    day = record(date=F.col("date"), demand=F.col("units_sold").cast("double"))
    return F.sort_array(F.collect_list(F.when(condition, day)))
