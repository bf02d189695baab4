"""Shared DuckDB SQL fragments for the reference queries, mostly common table expressions (CTEs)."""

SALES = """sales AS (
    SELECT DISTINCT item_id, store_id, date, state_id, cat_id, dept_id,
        coalesce(units_sold, 0) AS units_sold, sell_price
    FROM daily_units
)"""

LAST_DATE = "(SELECT max(date) FROM daily_units)"

SERIES_WINDOW_SPEC = "PARTITION BY item_id, store_id ORDER BY date"

WEEK_START = "date - ((isodow(date) + 1) % 7)::INTEGER"

IS_STOCKOUT = "(closing_inventory = 0 AND demand > 0)"

IS_OVERSTOCK = (
    "coalesce(closing_inventory > 2 * order_up_to AND order_up_to > 0, false)"
)

CORRECTIONS_CTE = """corrections AS (
    SELECT item_id, store_id, date, coalesce(units_sold, 0) AS units_sold, actual_id
    FROM late_actuals
    QUALIFY row_number() OVER (PARTITION BY item_id, store_id, date ORDER BY received_at DESC, actual_id DESC) = 1
)"""

FORECAST_ACTUALS_CTE = f"""{SALES}, matched AS (
    SELECT f.*, s.state_id, s.cat_id, s.dept_id, s.units_sold, f.predicted_units - s.units_sold AS error
    FROM issued_forecasts f
    JOIN sales s ON s.item_id = f.item_id AND s.store_id = f.store_id AND s.date = f.forecast_date
)"""

BOOSTED_FORECAST_CTE = (
    "forecast AS (SELECT * FROM issued_forecasts WHERE model_name = 'gbt')"
)

PREFERRED_FORECAST_CTE = """forecast AS (
    SELECT * FROM issued_forecasts
    WHERE model_name = if(EXISTS (FROM issued_forecasts WHERE model_name = 'gbt'), 'gbt', 'moving_average')
)"""

RMSE = "sqrt(avg(error * error))"
MAE = "avg(abs(error))"
MAPE = "avg(100 * abs(error) / units_sold) FILTER (units_sold > 0)"
METRICS = f"{RMSE} AS rmse, {MAE} AS mae, {MAPE} AS mape, avg(error) AS bias, count(*) AS n_obs"
METRICS_WITHOUT_BIAS = (
    f"{RMSE} AS rmse, {MAE} AS mae, {MAPE} AS mape, count(*) AS n_obs"
)


def round_half_even_sql(expr: str, decimals: int) -> str:
    return (
        f"round_even(round(({expr})::DOUBLE * {10**decimals}, 6), 0) / {10**decimals}"
    )


ROUNDED_ERROR_METRICS = f"{round_half_even_sql(RMSE, 4)} AS rmse, {round_half_even_sql(MAE, 4)} AS mae, {round_half_even_sql(MAPE, 2)} AS mape"
ROUNDED_METRICS = f"{ROUNDED_ERROR_METRICS}, {round_half_even_sql('avg(error)', 4)} AS bias, count(*) AS n_obs"


def cells(wide_table: str) -> str:
    """Build a subquery that unpivots ``wide_table`` to one row per series and day."""
    return f"""(
        SELECT DISTINCT id, item_id, dept_id, cat_id, store_id, state_id, d, coalesce(cell, 0)::BIGINT AS units_sold
        FROM {wide_table} UNPIVOT INCLUDE NULLS (cell FOR d IN (COLUMNS('^d_')))
    )"""


PANEL_CTE = f"""panel AS MATERIALIZED (
    SELECT c.*, k.date, k.wm_yr_wk FROM {cells("unit_history")} c JOIN retail_calendar k USING (d)
)"""

HOLDOUT_DAYS_CTE = f"""later_days AS MATERIALIZED (
    SELECT c.*, k.date, k.wm_yr_wk
    FROM {cells("unit_holdout")} c JOIN retail_calendar k USING (d)
    WHERE d[3:]::INTEGER > 1913
)"""


def priced(sales_table: str) -> str:
    """Build the daily fact query by joining weekly prices to long-format sales, which must include ``wm_yr_wk``."""
    return f"""
    SELECT item_id, store_id, state_id, cat_id, dept_id, date, d, wm_yr_wk, units_sold, sell_price,
        units_sold * coalesce(sell_price, 0) AS revenue_estimate
    FROM {sales_table} LEFT JOIN (SELECT DISTINCT * FROM sell_prices) USING (item_id, store_id, wm_yr_wk)"""


def before(window_size: int) -> str:
    return f"OVER ({SERIES_WINDOW_SPEC} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"


DEMAND_FEATURES = ", ".join(
    [
        *[
            f"(lag(units_sold, {lag}) OVER ({SERIES_WINDOW_SPEC}))::DOUBLE AS lag_{lag}"
            for lag in (1, 2, 7, 14, 28)
        ],
        *[
            f"avg(units_sold) {before(window_size)} AS rolling_mean_{window_size}d, "
            f"coalesce(stddev_samp(units_sold) {before(window_size)}, 0) AS rolling_std_{window_size}d"
            for window_size in (7, 28, 56)
        ],
        f"(sum(units_sold) {before(7)})::DOUBLE AS units_sold_7d_sum",
    ]
)

WARMUP_FILTER = f"QUALIFY row_number() OVER ({SERIES_WINDOW_SPEC}) > 28"


def baseline_forecasts(origin: str) -> str:
    """Build the ``baselines`` CTE: 28-day moving-average and seasonal-naive forecasts from ``sales`` to ``origin``."""
    return f"""train AS (SELECT *, max(date) OVER () AS train_cutoff FROM sales WHERE date <= {origin}),
    means AS (
        SELECT item_id, store_id, forecast_date, train_cutoff,
            avg(units_sold) FILTER (date > train_cutoff - 28) AS moving_average,
            coalesce(
                avg(units_sold) FILTER (date > train_cutoff - 28 AND isodow(date) = isodow(forecast_date)),
                avg(units_sold)
            ) AS seasonal_naive
        FROM (SELECT *, {origin} + unnest(range(1, 29))::INTEGER AS forecast_date FROM train)
        GROUP BY ALL
    ),
    baselines AS (
        SELECT item_id, store_id, forecast_date, greatest(mean, 0) AS predicted_units, model_name, train_cutoff
        FROM means UNPIVOT (mean FOR model_name IN (moving_average, seasonal_naive))
    )"""


def reorder_levels_sql(lead_time: str = "7", safety_factor: str = "1.65") -> str:
    """Build expressions for the four reorder policy columns from ``avg_daily_demand`` and ``demand_std``."""
    lead_time_demand = f"avg_daily_demand * {lead_time}"
    safety_stock = f"{safety_factor}::DOUBLE * demand_std * sqrt({lead_time})"
    return f"""{round_half_even_sql(lead_time_demand, 1)} AS lead_time_demand, {round_half_even_sql(safety_stock, 1)} AS safety_stock,
        {round_half_even_sql(f"{lead_time_demand} + {safety_stock}", 1)} AS reorder_point,
        {round_half_even_sql(f"{lead_time_demand} + {safety_stock} + 14 * avg_daily_demand", 1)} AS order_up_to"""


COMPUTED_POLICIES_CTE = f"""computed AS (
    SELECT *, {reorder_levels_sql()}
    FROM (
        SELECT item_id, store_id, avg_daily_demand, greatest(predicted_std, sold_std, 0) AS demand_std
        FROM (
            SELECT item_id, store_id, avg(predicted_units) AS avg_daily_demand,
                stddev_samp(predicted_units) AS predicted_std
            FROM forecast GROUP BY ALL
        )
        LEFT JOIN (
            SELECT item_id, store_id, stddev_samp(units_sold) AS sold_std
            FROM sales WHERE date >= (SELECT min(forecast_date) FROM forecast) - 90 GROUP BY ALL
        ) USING (item_id, store_id)
    )
)"""


def stock_replay_cte(partition_key: str = "item_id, store_id") -> str:
    """Build the ``replayed`` CTE, which adds simulated inventory to ``days``. Must be used in ``WITH RECURSIVE``.

    ``days`` needs date, demand, lead_time_days, reorder_point, order_up_to, avg_daily_demand and initial_inventory.
    """
    return f"""steps AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY {partition_key}) AS run,
            row_number() OVER (PARTITION BY {partition_key} ORDER BY date) AS step
        FROM days
    ),
    stock(run, step, opening_inventory, closing_inventory, reorder_qty, on_order, ordered_on) AS (
        SELECT run, 0::BIGINT, 0::DOUBLE,
            coalesce(initial_inventory, if(order_up_to > 0, order_up_to, greatest(14 * avg_daily_demand, 1))),
            0::DOUBLE, 0::DOUBLE, NULL::DATE
        FROM steps WHERE step = 1
        UNION ALL
        SELECT run, step, opening, closing, ordered, if(is_open, on_order, ordered), if(is_open, ordered_on, date)
        FROM (
            SELECT d.run, d.step, d.date, p.on_order, p.ordered_on,
                p.on_order > 0 AND d.date - p.ordered_on < d.lead_time_days AS is_open,
                p.closing_inventory + if(is_open, 0, p.on_order) AS opening,
                greatest(opening - d.demand, 0) AS closing,
                if(NOT is_open AND closing <= d.reorder_point, greatest(d.order_up_to - closing, 0), 0) AS ordered
            FROM stock p JOIN steps d ON d.run = p.run AND d.step = p.step + 1
        )
    ),
    replayed AS (SELECT * FROM steps JOIN stock USING (run, step))"""


RESOLVED_DEMAND_CTE = """days AS (
    SELECT p.*, 7 AS lead_time_days, coalesce(f.predicted_units, p.avg_daily_demand) AS forecast,
        coalesce(s.units_sold, f.predicted_units, p.avg_daily_demand) AS demand
    FROM (SELECT *, unnest((SELECT list(DISTINCT forecast_date) FROM forecast)) AS date FROM policies) p
    LEFT JOIN forecast f ON f.item_id = p.item_id AND f.store_id = p.store_id AND f.forecast_date = p.date
    LEFT JOIN sales s ON s.item_id = p.item_id AND s.store_id = p.store_id AND s.date = p.date
)"""

LEDGER_CTE = f"""{RESOLVED_DEMAND_CTE}, {stock_replay_cte()},
ledger AS (
    SELECT item_id, store_id, date, {round_half_even_sql("opening_inventory", 2)} AS opening_inventory, demand, forecast,
        reorder_point, {round_half_even_sql("reorder_qty", 2)} AS reorder_qty,
        {round_half_even_sql("closing_inventory", 2)} AS closing_inventory,
        {IS_STOCKOUT}::INTEGER AS stockout_flag, {IS_OVERSTOCK}::INTEGER AS overstock_flag
    FROM replayed
)"""

PLANNED_LEDGER_CTE = f"""{COMPUTED_POLICIES_CTE},
policies AS (SELECT *, NULL::DOUBLE AS initial_inventory FROM computed), {LEDGER_CTE}"""


def flagged_days_sql(flag_name: str, condition: str, source: str) -> str:
    """Build a per-series query for the count and rate of days matching ``condition``, plus mean closing inventory."""
    return f"""
    SELECT item_id, store_id, count(*) FILTER ({condition}) AS {flag_name}_days, count(*) AS total_days,
        avg(closing_inventory) AS avg_closing_inv, {round_half_even_sql(f"100 * {flag_name}_days / total_days", 2)} AS {flag_name}_rate_pct
    FROM {source} GROUP BY item_id, store_id"""


def top_twenty_sql(flag_name: str, rank_col: str, series_sql: str) -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY {flag_name}_days DESC, item_id, store_id))::INTEGER AS {rank_col}, *
    FROM ({series_sql}) QUALIFY {rank_col} <= 20"""
