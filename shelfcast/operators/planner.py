"""Tables that back the planner dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.daily import get_date_range, series_tail
from shelfcast.operators.day_sets import deduplicate_recent_by_series
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.operators.ranking import add_row_number
from shelfcast.schemas import SERIES_KEY, SERIES_DATE_KEY

# Number of rows shown per series in a drill-down.
LOOKUP_ROWS = 90


def store_item_catalog(df: DataFrame) -> DataFrame:
    """Return the store and item selector options, with each store's sort position and each item's within its store."""
    items = add_row_number(
        df.select("store_id", "item_id").distinct(),
        ["store_id"],
        "item_id",
        "item_position",
    )
    stores = items.select("store_id", F.lit(0).alias("chain")).distinct()
    store_positions = broadcast_if_small(
        add_row_number(stores, ["chain"], "store_id", "store_position")
    )
    return items.join(store_positions, "store_id").select(
        "store_id", "item_id", "store_position", "item_position"
    )


def select_first_n_series(df: DataFrame, n: int = 3) -> DataFrame:
    return df.select(*SERIES_KEY).distinct().orderBy(*SERIES_KEY).limit(n)


def demand_timeline(
    sales: DataFrame, forecasts: DataFrame, history_rows: int = 60
) -> DataFrame:
    """Return the demand chart lines for all series: recent history, each model's forecast and subsequent actuals."""

    def to_chart_line(
        df: DataFrame, label: Column, date_col: str, units_col: str
    ) -> DataFrame:
        line_cols = [
            label.alias("line"),
            F.col(date_col).alias("date"),
            F.col(units_col).cast("double").alias("units"),
        ]
        return df.select(*SERIES_KEY, *line_cols)

    is_history = F.col("date") < get_date_range(forecasts, "forecast_date")[0]
    recent_sales = series_tail(
        deduplicate_recent_by_series(sales.filter(is_history), history_rows),
        history_rows,
    )
    history = to_chart_line(recent_sales, F.lit("history"), "date", "units_sold")
    actuals = to_chart_line(
        sales.filter(~is_history), F.lit("actual"), "date", "units_sold"
    )
    predictions = to_chart_line(
        forecasts,
        F.concat(F.lit("forecast:"), "model_name"),
        "forecast_date",
        "predicted_units",
    )
    return history.unionByName(actuals).unionByName(predictions)


def look_up_series(
    series_keys: list[tuple[str, str]],
    sales: DataFrame,
    forecast: DataFrame,
    ledger: DataFrame,
    policies: DataFrame,
    num_rows: int = LOOKUP_ROWS,
) -> DataFrame:
    """Return the last ``num_rows`` days of a few (item, store) pairs, with forecast, inventory and reorder point.

    The key filter is pushed down to all four scans to minimize the data read.
    """
    is_selected = F.lit(False)
    for item_id, store_id in series_keys:
        is_selected |= (F.col("item_id") == item_id) & (F.col("store_id") == store_id)
    predictions = forecast.filter(is_selected).select(
        *SERIES_KEY, F.col("forecast_date").alias("date"), "predicted_units"
    )
    return (
        series_tail(sales.filter(is_selected), num_rows)
        .join(predictions, SERIES_DATE_KEY, "left")
        .join(
            ledger.filter(is_selected).select(*SERIES_DATE_KEY, "closing_inventory"),
            SERIES_DATE_KEY,
            "left",
        )
        .join(
            policies.filter(is_selected).select(*SERIES_KEY, "reorder_point"),
            SERIES_KEY,
            "left",
        )
        .select(
            *SERIES_DATE_KEY,
            "units_sold",
            "predicted_units",
            "closing_inventory",
            "reorder_point"
        )
    )
