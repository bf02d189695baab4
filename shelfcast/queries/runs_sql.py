"""DuckDB reference SQL for the planning pipeline stages."""

from shelfcast.queries.accuracy_sql import ACCURACY_BY_CATEGORY, ACCURACY_BY_MODEL
from shelfcast.queries.features_sql import FEATURE_ROWS
from shelfcast.queries.loading_sql import column_profile_sql
from shelfcast.queries.shared_sql import (
    COMPUTED_POLICIES_CTE,
    LAST_DATE,
    PANEL_CTE,
    PLANNED_LEDGER_CTE,
    PREFERRED_FORECAST_CTE,
    ROUNDED_METRICS,
    SALES,
    baseline_forecasts,
    flagged_days_sql,
    priced,
)
from shelfcast.queries.stock_sql import OPERATIONAL_KPIS, STOCKOUT_RISK_RANKING
from shelfcast.queries.updates_sql import UPSERT_ACTUALS

INGEST_RAW_FILES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, * FROM ({column_profile_sql(table)})"
    for table in ("retail_calendar", "unit_history", "sell_prices")
)

BUILD_DAILY_FACT = f"WITH {PANEL_CTE} {priced('panel')}"

BUILD_FEATURE_TABLE = FEATURE_ROWS

RUN_BASELINE_FORECASTS = (
    f"WITH {SALES}, {baseline_forecasts(f'{LAST_DATE} - 56')} SELECT * FROM baselines"
)

PLAN_REPLENISHMENT = f"WITH RECURSIVE {SALES}, {PREFERRED_FORECAST_CTE}, {PLANNED_LEDGER_CTE} SELECT * FROM ledger"

EVALUATE_FORECASTS = f"""
SELECT model_name AS model, {ROUNDED_METRICS}
FROM (
    SELECT model_name, units_sold, predicted_units - units_sold AS error
    FROM issued_forecasts f
    JOIN ({UPSERT_ACTUALS}) a ON a.item_id = f.item_id AND a.store_id = f.store_id AND a.date = f.forecast_date
)
GROUP BY model_name
"""

_PANEL_MOVING_AVERAGE_CTE = f"""{PANEL_CTE},
sales AS (SELECT *, max(date) OVER () - 56 AS cutoff FROM panel),
forecast AS (
    SELECT item_id, store_id, predicted_units, cutoff + unnest(range(1, 29))::INTEGER AS forecast_date
    FROM (
        SELECT item_id, store_id, cutoff, greatest(avg(units_sold), 0) AS predicted_units
        FROM sales WHERE date BETWEEN cutoff - 27 AND cutoff GROUP BY ALL
    )
)"""

RUN_WITHOUT_BOOSTING = f"""
WITH RECURSIVE {_PANEL_MOVING_AVERAGE_CTE}, {PLANNED_LEDGER_CTE}
{flagged_days_sql("stockout", "stockout_flag = 1", "ledger")}
ORDER BY stockout_days DESC, item_id, store_id LIMIT 20
"""

RESUME_STOPPED_RUN = (
    f"WITH {_PANEL_MOVING_AVERAGE_CTE}, {COMPUTED_POLICIES_CTE} SELECT * FROM computed"
)

RUN_PILOT_SCOPE = f"""
SELECT * FROM ({BUILD_DAILY_FACT})
WHERE store_id = 'NR_1' AND cat_id = 'PANTRY' AND d IN (
    SELECT name FROM pragma_table_info('unit_history') WHERE starts_with(name, 'd_') ORDER BY cid DESC LIMIT 730
)
"""


def _view_section_sql(
    section: str, report_sql: str, subject_expr: str, detail_expr: str, metrics: str
) -> str:
    metric_values = ", ".join(f"{metric}::DOUBLE" for metric in metrics.split())
    return f"""SELECT '{section}' AS section, {subject_expr} AS subject, {detail_expr} AS detail,
        unnest({metrics.split()}) AS metric, unnest([{metric_values}]) AS metric_value FROM ({report_sql})"""


_TOP_RISKS = f"FROM ({STOCKOUT_RISK_RANKING}) WHERE risk_rank <= 10"
_KPI_METRICS = "service_level_pct stockout_days overstock_days avg_days_of_supply"
_RISK_METRICS = "risk_rank stockout_days stockout_rate_pct avg_closing_inv"

SERVE_REPORT_VIEWS = f"""
WITH figures AS (
    {_view_section_sql("models", ACCURACY_BY_MODEL, "model", "'all'", "rmse mae mape bias n_obs")}
    UNION ALL {_view_section_sql("categories", ACCURACY_BY_CATEGORY, "model", "category", "rmse mae mape")}
    UNION ALL {_view_section_sql("kpis", OPERATIONAL_KPIS, "'all'", "'all'", _KPI_METRICS)}
    UNION ALL {_view_section_sql("risk", _TOP_RISKS, "item_id", "store_id", _RISK_METRICS)}
)
SELECT unnest(if(section IN ('kpis', 'risk'), ['full'], ['full', 'no_stock'])) AS run_name, *,
    coalesce(
        section = 'models' AND metric IN ('rmse', 'mae', 'mape')
        AND metric_value = min(metric_value) OVER (PARTITION BY section, metric), false
    )::INTEGER AS is_best
FROM figures
"""
