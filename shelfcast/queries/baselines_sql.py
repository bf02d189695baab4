"""DuckDB reference SQL for the baseline queries."""

from shelfcast.queries.shared_sql import (
    LAST_DATE,
    HOLDOUT_DAYS_CTE,
    METRICS,
    METRICS_WITHOUT_BIAS,
    PANEL_CTE,
    SALES,
    baseline_forecasts,
)

VALIDATION_FORECASTS_CTE = f"{SALES}, {baseline_forecasts(f'{LAST_DATE} - 56')}"

MOVING_AVERAGE_FORECAST = f"WITH {VALIDATION_FORECASTS_CTE} SELECT * FROM baselines WHERE model_name = 'moving_average'"

SEASONAL_NAIVE_FORECAST = f"WITH {VALIDATION_FORECASTS_CTE} SELECT * FROM baselines WHERE model_name = 'seasonal_naive'"

BASELINE_ACCURACY = f"""
WITH {VALIDATION_FORECASTS_CTE}
SELECT model_name, {METRICS_WITHOUT_BIAS}
FROM (
    SELECT model_name, units_sold, predicted_units - units_sold AS error
    FROM baselines f JOIN sales s ON s.item_id = f.item_id AND s.store_id = f.store_id AND s.date = f.forecast_date
)
GROUP BY model_name
"""

FORWARD_BASELINE_FORECAST = (
    f"WITH {SALES}, {baseline_forecasts(LAST_DATE)} SELECT * FROM baselines"
)

# Computes the errors of both baselines against ``actuals``, where each row has its own ``train_cutoff``.
_BACKTEST_ERRORS_CTE = """origins AS (SELECT DISTINCT item_id, store_id, train_cutoff FROM actuals),
known AS (SELECT * FROM origins JOIN panel USING (item_id, store_id) WHERE date <= train_cutoff),
levels AS (
    SELECT item_id, store_id, train_cutoff, avg(units_sold) AS overall,
        avg(units_sold) FILTER (date > train_cutoff - 28) AS moving_average
    FROM known GROUP BY ALL
),
weekdays AS (
    SELECT item_id, store_id, train_cutoff, isodow(date) AS weekday, avg(units_sold) AS same_weekday
    FROM known WHERE date > train_cutoff - 28 GROUP BY ALL
),
errors AS (
    SELECT *, greatest(mean, 0) - units_sold AS error
    FROM (
        SELECT store_id, train_cutoff, units_sold, moving_average, coalesce(same_weekday, overall) AS seasonal_naive
        FROM (SELECT *, isodow(date) AS weekday FROM actuals)
        JOIN levels USING (item_id, store_id, train_cutoff)
        LEFT JOIN weekdays USING (item_id, store_id, train_cutoff, weekday)
    ) UNPIVOT (mean FOR model_name IN (moving_average, seasonal_naive))
)"""

HOLDOUT_BACKTEST = f"""
WITH {PANEL_CTE}, {HOLDOUT_DAYS_CTE},
actuals AS (SELECT *, (SELECT max(date) FROM panel) AS train_cutoff FROM later_days), {_BACKTEST_ERRORS_CTE}
SELECT model_name, store_id, {METRICS} FROM errors GROUP BY model_name, store_id
"""

ROLLING_ORIGIN_BACKTEST = f"""
WITH {PANEL_CTE},
actuals AS (
    SELECT *, max(date) OVER () - (((max(date) OVER () - date) // 28 + 1) * 28)::INTEGER AS train_cutoff
    FROM panel QUALIFY train_cutoff >= min(date) OVER () + 27
), {_BACKTEST_ERRORS_CTE}
SELECT train_cutoff, model_name, {METRICS_WITHOUT_BIAS} FROM errors GROUP BY train_cutoff, model_name
"""

BEST_AVERAGE_WINDOW = f"""
WITH {SALES},
dated AS (SELECT *, date - ({LAST_DATE} - 56) AS days_after FROM sales),
candidates AS (
    SELECT item_id, store_id, window_days, greatest(avg(units_sold), 0) AS predicted_units
    FROM (SELECT *, unnest([7, 28, 56]) AS window_days FROM dated)
    WHERE days_after <= 0 AND days_after > -window_days GROUP BY ALL
),
scored AS (
    SELECT item_id, store_id, window_days, predicted_units,
        sqrt(avg((predicted_units - units_sold) ** 2)) AS rmse, count(*) AS n_obs
    FROM candidates JOIN dated USING (item_id, store_id) WHERE days_after BETWEEN 1 AND 28 GROUP BY ALL
)
SELECT * FROM (SELECT * FROM scored QUALIFY rmse <= min(rmse) OVER (PARTITION BY item_id, store_id) + 1e-9)
QUALIFY window_days = max(window_days) OVER (PARTITION BY item_id, store_id)
"""
