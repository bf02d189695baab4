"""DuckDB reference SQL for the loading queries."""

from shelfcast.queries.shared_sql import HOLDOUT_DAYS_CTE, PANEL_CTE, SALES, cells

SCAN_CALENDAR_CSV = "SELECT * FROM retail_calendar"

SCAN_SALES_CSV = "SELECT * FROM unit_history"

SCAN_PRICES_CSV = "SELECT * FROM sell_prices"

LOAD_HOLDOUT_ACTUALS = f"""
WITH {HOLDOUT_DAYS_CTE} SELECT id, item_id, dept_id, cat_id, store_id, state_id, d, date, units_sold FROM later_days
"""

CALENDAR_DIMENSION = """
SELECT * REPLACE (coalesce(snap_nr, 0) AS snap_nr, coalesce(snap_sv, 0) AS snap_sv, coalesce(snap_ek, 0) AS snap_ek),
    (isodow(date) - 1)::INTEGER AS weekday, dayname(date) AS weekday_name, month(date)::INTEGER AS month,
    year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter, (isodow(date) >= 6)::INTEGER AS is_weekend,
    (day(date + 1) = 1)::INTEGER AS is_month_end, (day(date) = 1)::INTEGER AS is_month_start,
    (event_name_1 IS NOT NULL)::INTEGER AS has_event
FROM retail_calendar
"""

UNPIVOT_SALES = f"SELECT * FROM {cells('unit_history')}"

JOIN_DATE_TO_WEEK = f"""
WITH {SALES}
SELECT date, item_id, store_id, units_sold, d, wm_yr_wk FROM sales LEFT JOIN retail_calendar USING (date)
"""

RESTATED_HISTORY_CELLS = f"""
SELECT item_id, store_id, d, date, earlier.units_sold AS old_units, later.units_sold AS new_units,
    new_units - old_units AS unit_change
FROM {cells("unit_history")} earlier
JOIN {cells("unit_holdout")} later USING (item_id, store_id, d)
LEFT JOIN retail_calendar USING (d)
WHERE earlier.units_sold <> later.units_sold
"""


def column_profile_sql(table: str) -> str:
    return f"""
    SELECT column_name, (SELECT count(*) FROM {table}) AS row_count,
        (SELECT count(*) FROM (DESCRIBE {table}))::INTEGER AS column_count,
        (SELECT count(*) FROM {table}) - filled AS null_count
    FROM (SELECT count(COLUMNS('^([^d]|d$|d[^_])')) FROM {table}) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))"""


PROFILE_TABLE = column_profile_sql("daily_units")


def _summary_sql(table: str, date_col: str = "date") -> str:
    return f"""count(*) AS row_count, min({date_col}) AS first_date, max({date_col}) AS last_date,
        count(DISTINCT item_id) AS item_count, count(DISTINCT store_id) AS store_count FROM {table}"""


PANEL_SUMMARY = f"WITH {PANEL_CTE} SELECT {_summary_sql('panel')}"

LOAD_DASHBOARD_TABLES = f"""
SELECT 'fact_sales' AS table_name, {_summary_sql("daily_units")}
UNION ALL SELECT 'forecasts', {_summary_sql("issued_forecasts", "forecast_date")}
UNION ALL SELECT 'ledger', {_summary_sql("stock_days")}
UNION ALL SELECT 'forecast_summary', 0, NULL, NULL, 0, 0
"""


def _key_audit_sql(
    table: str, key: str, reference_table: str, join_condition: str
) -> str:
    return f"""
    SELECT '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(*) AS key_count,
        count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (NOT is_matched) AS unmatched_keys
    FROM (
        SELECT copies, EXISTS (FROM {reference_table} o WHERE {join_condition}) AS is_matched
        FROM (SELECT {key}, count(*) AS copies FROM {table} GROUP BY ALL) k
    )"""


_SERIES_JOIN_CONDITION = "o.item_id = k.item_id AND o.store_id = k.store_id"

INPUT_KEY_AUDIT = " UNION ALL ".join(
    [
        _key_audit_sql(
            "unit_history", "item_id, store_id", "sell_prices", _SERIES_JOIN_CONDITION
        ),
        _key_audit_sql(
            "sell_prices",
            "store_id, item_id, wm_yr_wk",
            "retail_calendar",
            "o.wm_yr_wk = k.wm_yr_wk",
        ),
        _key_audit_sql(
            "daily_units",
            "item_id, store_id, date",
            "retail_calendar",
            "o.date = k.date",
        ),
        _key_audit_sql(
            "issued_forecasts",
            "item_id, store_id, forecast_date, model_name",
            "daily_units",
            f"{_SERIES_JOIN_CONDITION} AND o.date = k.forecast_date",
        ),
        _key_audit_sql(
            "stock_policies", "item_id, store_id", "daily_units", _SERIES_JOIN_CONDITION
        ),
    ]
)
