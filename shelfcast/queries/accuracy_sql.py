"""DuckDB reference SQL for the accuracy queries."""

from shelfcast.queries.shared_sql import (
    MAE,
    FORECAST_ACTUALS_CTE,
    METRICS,
    RMSE,
    ROUNDED_ERROR_METRICS,
    ROUNDED_METRICS,
    SALES,
)

_ERROR_COLUMNS = """error, abs(error) AS abs_error, error * error AS sq_error,
    if(units_sold > 0, 100 * abs(error) / units_sold, NULL) AS pct_error"""

FORECAST_SUMMARY = f"""
WITH {SALES}
SELECT f.*, s.cat_id, s.dept_id, s.units_sold
FROM issued_forecasts f
LEFT JOIN sales s ON s.item_id = f.item_id AND s.store_id = f.store_id AND s.date = f.forecast_date
"""

FORECAST_VOLUME_ROLLUP = """
WITH latest AS (
    SELECT item_id, store_id, cat_id FROM daily_units
    QUALIFY row_number() OVER (PARTITION BY item_id, store_id ORDER BY date DESC) = 1
)
SELECT model_name, level, member, sum(predicted_units) AS predicted_units,
    count(DISTINCT (item_id, store_id)) AS series_count
FROM (
    SELECT *, unnest(['item', 'store', 'category', 'total']) AS level,
        unnest([item_id, store_id, coalesce(cat_id, 'unknown'), 'all']) AS member
    FROM issued_forecasts LEFT JOIN latest USING (item_id, store_id)
)
GROUP BY model_name, level, member
"""

FORECAST_ERRORS = f"WITH {FORECAST_ACTUALS_CTE} SELECT * EXCLUDE (state_id, cat_id, dept_id, error), {_ERROR_COLUMNS} FROM matched"

ACCURACY_BY_MODEL = f"WITH {FORECAST_ACTUALS_CTE} SELECT model_name AS model, {ROUNDED_METRICS} FROM matched GROUP BY model_name"

ACCURACY_BY_CATEGORY = f"""
WITH {FORECAST_ACTUALS_CTE}
SELECT model_name AS model, cat_id AS category, {ROUNDED_ERROR_METRICS}
FROM matched WHERE cat_id IS NOT NULL GROUP BY model_name, cat_id
"""

ACCURACY_BY_STORE = f"""
WITH {FORECAST_ACTUALS_CTE} SELECT model_name AS model, store_id, {METRICS} FROM matched GROUP BY model_name, store_id
"""

ACCURACY_BY_SERIES = f"""
WITH {FORECAST_ACTUALS_CTE}
SELECT model_name AS model, item_id, store_id, {METRICS},
    count(*) FILTER (error > 0) AS over_days, count(*) FILTER (error < 0) AS under_days
FROM matched GROUP BY model_name, item_id, store_id
"""

ACCURACY_BY_HIERARCHY_LEVEL = f"""
WITH {FORECAST_ACTUALS_CTE},
summed AS (
    SELECT model_name, level, sum(predicted_units) - sum(units_sold) AS error
    FROM (
        SELECT *, unnest(['store', 'department', 'category', 'state', 'total']) AS level,
            unnest([store_id, dept_id, cat_id, state_id, NULL]) AS member
        FROM matched
    )
    GROUP BY model_name, level, member, forecast_date
)
SELECT model_name AS model, level, {RMSE} AS rmse, {MAE} AS mae, count(*) AS n_obs
FROM summed GROUP BY model_name, level
"""

BEST_MODEL_PER_METRIC = f"""
SELECT metric, model, metric_value, (rank() OVER (PARTITION BY metric ORDER BY metric_value) = 1)::INTEGER AS is_best
FROM ({ACCURACY_BY_MODEL}) UNPIVOT (metric_value FOR metric IN (rmse, mae, mape))
"""

CHAMPION_MODEL_PER_SERIES = f"""
WITH {FORECAST_ACTUALS_CTE},
shared AS (
    SELECT *, (count(DISTINCT model_name) OVER (PARTITION BY item_id, store_id))::INTEGER AS n_models
    FROM matched QUALIFY count(*) OVER (PARTITION BY item_id, store_id, forecast_date) = n_models
),
scored AS (SELECT item_id, store_id, model_name, {RMSE} AS rmse, count(*) AS n_obs, n_models FROM shared GROUP BY ALL)
SELECT * FROM (SELECT * FROM scored QUALIFY rmse <= min(rmse) OVER (PARTITION BY item_id, store_id) + 1e-9)
QUALIFY model_name = min(model_name) OVER (PARTITION BY item_id, store_id)
"""

LARGEST_FORECAST_MISSES = f"""
WITH {FORECAST_ACTUALS_CTE}
SELECT model_name, store_id,
    (row_number() OVER (PARTITION BY model_name, store_id ORDER BY abs(error) DESC, item_id, forecast_date))::INTEGER
        AS miss_rank,
    item_id, forecast_date, predicted_units, units_sold, {_ERROR_COLUMNS}
FROM matched QUALIFY miss_rank <= 20
"""
