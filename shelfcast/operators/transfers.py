"""Inter-store transfers: fill orders from other stores' surplus stock and purchase only the remainder."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import zero_if_null
from shelfcast.operators.joins import hint_sort_merge
from shelfcast.operators.orders import order_quantity
from shelfcast.schemas import SERIES_KEY

TRANSFER, PURCHASE = "transfer", "purchase"

# Quantities are cast to decimal once, so that running totals are exact and leave no floating-point residue.
_QUANTITY_TYPE = "decimal(38,4)"


def compute_needs_and_surpluses(positions: DataFrame, policies: DataFrame) -> DataFrame:
    """Compute the order quantity (``need``) and surplus (``offer``) for each position that has a policy.

    Surplus is the stock above the greater of the order-up-to level and the reorder point.
    """
    stock = F.col("closing_inventory")
    need = order_quantity(stock)
    surplus = stock - F.greatest("order_up_to", "reorder_point")
    return positions.join(hint_sort_merge(policies), SERIES_KEY).select(
        *SERIES_KEY, need.alias("need"), surplus.alias("offer")
    )


def allocate_transfers(df: DataFrame) -> DataFrame:
    """Allocate surpluses to needs, returning one row per ``leg`` with ``source``, ``from_store_id`` and ``quantity``.

    Allocation is greedy within each item: the largest need is filled first from the largest surplus, with ties broken
    by store. Each surplus is exhausted before the next is used, and any unfilled need becomes a final purchase leg.
    A series with a need supplies no stock.

    Needs and surpluses are converted to cumulative sums, and each interval between consecutive boundaries is a leg.
    This avoids a cross join of stores and yields at most one leg per store of an item. A task processes one row per
    store of an item.
    """
    need, surplus = (F.col(name).cast(_QUANTITY_TYPE) for name in ("need", "offer"))
    is_need = zero_if_null(need) > 0
    amounts = df.select(
        *SERIES_KEY,
        is_need.alias("is_need"),
        F.when(is_need, need).otherwise(surplus).alias("amount"),
    )
    cumulative_window = Window.partitionBy("item_id", "is_need").orderBy(
        F.desc("amount"), "store_id"
    )
    boundaries = (
        amounts.filter("amount > 0")
        .repartition("item_id")
        .withColumn("end", F.sum("amount").over(cumulative_window))
        .groupBy("item_id", "end")
        .agg(
            F.max(F.when(F.col("is_need"), F.col("store_id"))).alias("taker"),
            F.max(F.when(~F.col("is_need"), F.col("store_id"))).alias("giver"),
        )
    )
    backfill_window = Window.partitionBy("item_id").orderBy(F.desc("end"))
    legs = boundaries.select(
        "item_id",
        "end",
        F.last("taker", ignorenulls=True).over(backfill_window).alias("store_id"),
        F.last("giver", ignorenulls=True).over(backfill_window).alias("from_store_id"),
        (F.col("end") - zero_if_null(F.lead("end").over(backfill_window)))
        .cast("double")
        .alias("quantity"),
    )
    return legs.dropna(subset="store_id").select(
        *SERIES_KEY,
        F.row_number()
        .over(Window.partitionBy(*SERIES_KEY).orderBy("end"))
        .alias("leg"),
        F.when(F.col("from_store_id").isNull(), PURCHASE)
        .otherwise(TRANSFER)
        .alias("source"),
        "from_store_id",
        "quantity",
    )
