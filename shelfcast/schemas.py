"""Key columns, model names and DDL schemas shared by all jobs."""

SERIES_KEY = ["item_id", "store_id"]
SERIES_DATE_KEY = [*SERIES_KEY, "date"]
SERIES_FORECAST_DATE_KEY = [*SERIES_KEY, "forecast_date"]
PRICE_KEY = ["store_id", "item_id", "wm_yr_wk"]
HIERARCHY_COLUMNS = ["state_id", "cat_id", "dept_id"]
ID_COLUMNS = [*SERIES_KEY, *HIERARCHY_COLUMNS]

# Identifier columns that precede the day columns in a wide-format sales export.
WIDE_ID_COLUMNS = ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"]

# Column name prefixes for the day columns of a wide-format export and each state's SNAP benefit-day flag.
DAY_PREFIX = "d_"
SNAP_PREFIX = "snap_"

# Values of ``model_name``.
BOOSTED = "gbt"
MOVING_AVERAGE = "moving_average"
SEASONAL_NAIVE = "seasonal_naive"

FACT_COLUMNS = [
    *ID_COLUMNS,
    "date",
    "d",
    "wm_yr_wk",
    "units_sold",
    "sell_price",
    "revenue_estimate",
]
FORECAST_COLUMNS = [
    *SERIES_FORECAST_DATE_KEY,
    "predicted_units",
    "model_name",
    "train_cutoff",
]

TABLE_PROFILE = "table_name string, column_name string, row_count bigint, column_count int, null_count bigint"
DAILY_SALES = (
    "item_id string, store_id string, state_id string, cat_id string, dept_id string, "
    "date date, units_sold bigint, sell_price double"
)
DAILY_UNITS = "item_id string, store_id string, date date, units_sold bigint"
CORRECTION = "actual_id bigint, item_id string, store_id string, date date, units_sold bigint, received_at timestamp_ntz"
FORECAST = "item_id string, store_id string, forecast_date date, predicted_units double, model_name string, train_cutoff date"
FORECAST_SUMMARY = f"{FORECAST}, cat_id string, dept_id string, units_sold bigint"
MODEL_COMPARISON = (
    "model string, rmse double, mae double, mape double, bias double, n_obs bigint"
)
CATEGORY_ACCURACY = (
    "model string, category string, rmse double, mae double, mape double"
)
OPERATIONAL_KPIS = (
    "service_level_pct double, stockout_days bigint, overstock_days bigint, stockout_rate_pct double, "
    "overstock_rate_pct double, avg_closing_inventory double, avg_days_of_supply double, total_reorder_events bigint"
)
STOCKOUT_RISK = (
    "item_id string, store_id string, stockout_days bigint, total_days bigint, "
    "avg_closing_inv double, stockout_rate_pct double"
)
REORDER_PARAMETERS = (
    "item_id string, store_id string, avg_daily_demand double, demand_std double, "
    "lead_time_demand double, safety_stock double, reorder_point double, order_up_to double"
)
STOCK_DAY = (
    "item_id string, store_id string, date date, "
    "opening_inventory double, demand double, reorder_qty double, closing_inventory double"
)
STOCK_COUNT = "item_id string, store_id string, date date, closing_inventory double, booked_at timestamp_ntz"
STORE_ORDER = (
    "order_id bigint, item_id string, store_id string, date date, quantity double, due_date date, "
    "booked_at timestamp_ntz"
)
