"""DuckDB reference SQL for the planner queries."""

from shelfcast.queries.shared_sql import BOOSTED_FORECAST_CTE, SERIES_WINDOW_SPEC, SALES

_FORECAST_START = "(SELECT min(forecast_date) FROM issued_forecasts)"

STORE_ITEM_CATALOG = """
SELECT *, (dense_rank() OVER (ORDER BY store_id))::INTEGER AS store_position,
    (row_number() OVER (PARTITION BY store_id ORDER BY item_id))::INTEGER AS item_position
FROM (SELECT DISTINCT store_id, item_id FROM daily_units)
"""

SERIES_TAIL = f"""
WITH {SALES}
SELECT item_id, store_id, date, units_sold FROM sales QUALIFY row_number() OVER ({SERIES_WINDOW_SPEC} DESC) <= 90
"""

DEMAND_TIMELINE = f"""
WITH {SALES}
SELECT item_id, store_id, 'history' AS line, date, units_sold::DOUBLE AS units
FROM sales WHERE date < {_FORECAST_START} QUALIFY row_number() OVER ({SERIES_WINDOW_SPEC} DESC) <= 60
UNION ALL SELECT item_id, store_id, 'actual', date, units_sold FROM sales WHERE date >= {_FORECAST_START}
UNION ALL SELECT item_id, store_id, 'forecast:' || model_name, forecast_date, predicted_units FROM issued_forecasts
"""

PLANNER_SERIES_LOOKUP = f"""
WITH {BOOSTED_FORECAST_CTE}
SELECT item_id, store_id, date, units_sold, predicted_units, closing_inventory, reorder_point
FROM ({SERIES_TAIL})
JOIN (SELECT DISTINCT item_id, store_id FROM daily_units ORDER BY item_id, store_id LIMIT 3) USING (item_id, store_id)
LEFT JOIN (SELECT *, forecast_date AS date FROM forecast) USING (item_id, store_id, date)
LEFT JOIN stock_days USING (item_id, store_id, date)
LEFT JOIN stock_policies USING (item_id, store_id)
"""
