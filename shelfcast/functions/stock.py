"""Daily sales and inventory measures: revenue, stockouts, overstock and days of supply."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import zero_if_null

# Stock above this multiple of the order-up-to level is overstock.
OVERSTOCK_MULTIPLE = 2


def revenue_estimate() -> Column:
    """Return units sold times sell price, treating a null price as 0."""
    return F.col("units_sold") * zero_if_null("sell_price") + 0.0


def stockout_condition(closing_stock: Column, demand: Column) -> Column:
    """Check for zero closing stock on a day with demand. Selling exactly the last unit counts as a stockout."""
    return (closing_stock == 0) & (demand > 0)


def is_stockout() -> Column:
    return stockout_condition(F.col("closing_inventory"), F.col("demand"))


def is_overstock() -> Column:
    """Check for overstock. Null for a series without a policy, which counts and filters treat as false."""
    order_up_to = F.col("order_up_to")
    return (F.col("closing_inventory") > OVERSTOCK_MULTIPLE * order_up_to) & (
        order_up_to > 0
    )


def lost_units() -> Column:
    """Return the demand in excess of opening stock."""
    return F.greatest(F.col("demand") - F.col("opening_inventory"), F.lit(0.0))


def days_of_supply() -> Column:
    """Return closing stock divided by the day's demand, treating zero demand as 1."""
    demand = F.col("demand")
    return F.col("closing_inventory") / F.when(demand == 0, 1.0).otherwise(demand)
