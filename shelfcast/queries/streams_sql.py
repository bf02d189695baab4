"""Expected output of the streaming jobs after all input is processed, in DuckDB SQL."""

from shelfcast.queries.shared_sql import (
    CORRECTIONS_CTE,
    FORECAST_ACTUALS_CTE,
    METRICS,
    IS_OVERSTOCK,
    SALES,
    IS_STOCKOUT,
    WEEK_START,
    round_half_even_sql,
    stock_replay_cte,
)

STREAM_DAILY_FACT = f"""
WITH {SALES}
SELECT item_id, store_id, state_id, cat_id, dept_id, date, d, wm_yr_wk, units_sold, sell_price,
    units_sold * coalesce(sell_price, 0) AS revenue_estimate
FROM sales LEFT JOIN retail_calendar USING (date)
"""

STREAM_WEEKLY_STORE_TOTALS = f"""
SELECT store_id, {WEEK_START} AS week_start, count(*) FILTER (NOT is_late) AS series_days,
    coalesce(sum(units_sold) FILTER (NOT is_late), 0)::BIGINT AS units_sold,
    coalesce(sum(units_sold * sell_price) FILTER (NOT is_late), 0) AS revenue_estimate,
    count(*) FILTER (is_late) AS late_rows, coalesce(sum(units_sold) FILTER (is_late), 0)::BIGINT AS late_units
FROM (SELECT DISTINCT *, reported_at::DATE - date > 7 AS is_late FROM daily_units)
GROUP BY store_id, week_start
"""

STREAM_ACTUALS_MERGE = f"""
WITH {SALES}, {CORRECTIONS_CTE}
SELECT item_id, store_id, date, coalesce(c.units_sold, s.units_sold) AS units_sold, actual_id
FROM sales s FULL JOIN corrections c USING (item_id, store_id, date)
"""

STREAM_FORECAST_ACCURACY = f"""
WITH {FORECAST_ACTUALS_CTE}
SELECT model_name, (forecast_date - train_cutoff)::INTEGER AS days_ahead, {METRICS}
FROM matched GROUP BY model_name, days_ahead
"""

STREAM_MOVING_AVERAGE = f"""
WITH {SALES}
SELECT item_id, store_id, as_of_date, count(*) AS n_days, greatest(avg(units_sold), 0) AS predicted_units,
    coalesce(stddev_samp(units_sold), 0) AS demand_std
FROM (SELECT *, max(date) OVER (PARTITION BY item_id, store_id) AS as_of_date FROM sales)
WHERE date > as_of_date - 28 GROUP BY item_id, store_id, as_of_date
"""

STREAM_STOCK_BALANCE = f"""
WITH RECURSIVE {SALES},
days AS (
    SELECT p.*, s.date, s.units_sold::DOUBLE AS demand, 7 AS lead_time_days
    FROM stock_policies p JOIN sales s USING (item_id, store_id)
), {stock_replay_cte()}
SELECT item_id, store_id, max(date) AS as_of_date,
    {round_half_even_sql("arg_max(closing_inventory, date)", 2)} AS closing_inventory,
    {round_half_even_sql("arg_max(on_order, date)", 2)} AS on_order, count(*) AS total_days,
    count(*) FILTER ({IS_STOCKOUT}) AS stockout_days, count(*) FILTER (reorder_qty > 0) AS orders_placed
FROM replayed GROUP BY item_id, store_id
"""

STREAM_STOCK_ALERTS = f"""
SELECT item_id, store_id, date,
    CASE WHEN {IS_STOCKOUT} THEN 'stockout' WHEN closing_inventory < safety_stock THEN 'below_safety_stock'
        WHEN {IS_OVERSTOCK} THEN 'overstock' END AS alert,
    closing_inventory, demand
FROM stock_days LEFT JOIN stock_policies USING (item_id, store_id) WHERE alert IS NOT NULL
"""
