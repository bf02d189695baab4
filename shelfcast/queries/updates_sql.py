"""Expected results of the update queries, in DuckDB SQL."""

from shelfcast.queries.shared_sql import (
    CORRECTIONS_CTE,
    DEMAND_FEATURES,
    HOLDOUT_DAYS_CTE,
    PANEL_CTE,
    WARMUP_FILTER,
    SALES,
    priced,
)

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_QUOTE = '"'

VALIDATE_PRICE_FILES = f"""
WITH split AS (
    SELECT file_id, line_no,
        if(regexp_full_match(',' || line, '(?:,(?:{_CSV_FIELD_PATTERN}))+'),
            [if(field[1] = '{_QUOTE}', replace(field[2:-2], '{_QUOTE * 2}', '{_QUOTE}'), field)
                FOR field IN regexp_extract_all(',' || line, ',({_CSV_FIELD_PATTERN})', 1)],
            NULL) AS fields
    FROM price_lines
),
texts AS (
    SELECT l.file_id, l.line_no, h.fields AS names, l.fields,
        l.fields[list_position(names, 'store_id')] AS store, l.fields[list_position(names, 'item_id')] AS item,
        l.fields[list_position(names, 'wm_yr_wk')] AS week, l.fields[list_position(names, 'sell_price')] AS price
    FROM split l LEFT JOIN split h ON h.file_id = l.file_id AND h.line_no = 1
    WHERE l.line_no <> 1
),
verdicts AS (
    SELECT *, CASE
        WHEN names IS NULL OR NOT list_has_all(names, ['store_id', 'item_id', 'wm_yr_wk', 'sell_price'])
            THEN 'bad_header'
        WHEN fields IS NULL OR len(fields) <> len(names) THEN 'bad_fields'
        WHEN '' IN (store, item, week) THEN 'missing_key'
        WHEN NOT regexp_full_match(week, '[0-9]{{1,18}}') OR NOT regexp_full_match(price, '([0-9]+([.][0-9]+)?)?')
            THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM texts
)
SELECT file_id, line_no, status, if(status = 'ok', store, NULL) AS store_id, if(status = 'ok', item, NULL) AS item_id,
    if(status = 'ok', week, NULL)::BIGINT AS wm_yr_wk, if(status = 'ok', nullif(price, ''), NULL)::DOUBLE AS sell_price
FROM verdicts
"""

MERGE_PRICE_FILES = f"""
SELECT store_id, item_id, wm_yr_wk, sell_price, file_id
FROM (SELECT * FROM sell_prices UNION ALL BY NAME SELECT * FROM ({VALIDATE_PRICE_FILES}) WHERE status = 'ok')
QUALIFY row_number() OVER (PARTITION BY store_id, item_id, wm_yr_wk ORDER BY file_id DESC NULLS LAST, line_no DESC) = 1
"""

UPSERT_LATE_ACTUALS = f"""
WITH {SALES}, {CORRECTIONS_CTE}
SELECT *, 'base' AS source FROM sales ANTI JOIN corrections USING (item_id, store_id, date)
UNION ALL BY NAME
SELECT * EXCLUDE (actual_id), 'late' AS source FROM corrections
"""

UPSERT_ACTUALS = f"""
WITH {SALES}, {HOLDOUT_DAYS_CTE}
SELECT item_id, store_id, date, units_sold, cat_id, dept_id
FROM sales ANTI JOIN later_days USING (item_id, store_id, date)
UNION ALL BY NAME
SELECT item_id, store_id, date, units_sold FROM later_days
"""

APPEND_NEW_DAYS = f"""
WITH {PANEL_CTE}, {HOLDOUT_DAYS_CTE}
SELECT store_id, wm_yr_wk, count(*) AS fact_rows, sum(units_sold)::BIGINT AS units_sold,
    count(*) FILTER (sell_price IS NULL) AS unpriced_rows, sum(revenue_estimate) AS revenue_estimate,
    max(date) AS last_date
FROM ({priced("(FROM panel UNION ALL FROM later_days)")})
GROUP BY store_id, wm_yr_wk
"""

REFRESH_CORRECTED_FEATURES = f"""
SELECT item_id, store_id, date, units_sold, {DEMAND_FEATURES} FROM ({UPSERT_LATE_ACTUALS}) {WARMUP_FILTER}
"""
