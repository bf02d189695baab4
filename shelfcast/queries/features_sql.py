"""DuckDB reference SQL for the feature engineering queries."""

from shelfcast.queries.loading_sql import CALENDAR_DIMENSION
from shelfcast.queries.shared_sql import (
    DEMAND_FEATURES,
    SERIES_WINDOW_SPEC,
    LAST_DATE,
    WARMUP_FILTER,
    SALES,
    before,
    round_half_even_sql,
)

_ID_COLUMNS = ("item_id", "store_id", "state_id", "cat_id", "dept_id")

_HISTORY_CTE = (
    f"{SALES}, history AS (SELECT * FROM sales WHERE date <= {LAST_DATE} - 56)"
)

_PRICE_FEATURES = f"""coalesce(lag(sales.sell_price) OVER ({SERIES_WINDOW_SPEC}), 0) AS price_lag1,
    coalesce(sales.sell_price - lag(sales.sell_price) OVER ({SERIES_WINDOW_SPEC}), 0) AS price_change,
    coalesce(avg(sales.sell_price) {before(28)}, 0) AS price_rolling_mean_4wk,
    coalesce(sales.sell_price / nullif(avg(sales.sell_price) {before(28)}, 0), 1) AS price_discount_proxy"""

_ENCODED_ID_COLUMNS = ", ".join(
    f"if({column} IS NULL, -1, dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1)::INTEGER AS {column}_enc"
    for column in _ID_COLUMNS
)

_DATE_FEATURES = (
    "weekday, month, year, quarter, is_weekend, is_month_end, is_month_start, has_event"
)

_CALENDAR_FEATURES = f"{_DATE_FEATURES}, snap_nr, snap_sv, snap_ek, " + ", ".join(
    f"coalesce(event_type_1 = '{event_type}', false)::INTEGER AS is_{event_type.lower()}_event"
    for event_type in ("Cultural", "National", "Religious", "Sporting")
)

FEATURE_ROWS = f"""
WITH {SALES}
SELECT {", ".join(_ID_COLUMNS)}, date, units_sold, coalesce(sales.sell_price, 0) AS sell_price,
    {DEMAND_FEATURES}, {_CALENDAR_FEATURES}, {_PRICE_FEATURES}, {_ENCODED_ID_COLUMNS}
FROM sales LEFT JOIN ({CALENDAR_DIMENSION}) USING (date)
{WARMUP_FILTER}
"""


def _zero_if_null(columns: str) -> str:
    return ", ".join(
        f"coalesce({column}, 0) AS {column}" for column in columns.split(", ")
    )


FEATURE_MATRIX = f"""
SELECT item_id, store_id, date, units_sold, COLUMNS('^(lag_|rolling_|units_sold_)'), {_zero_if_null(_DATE_FEATURES)},
    COLUMNS('^is_.*_event$'), {_zero_if_null("snap_nr, snap_sv, snap_ek")}, sell_price, COLUMNS('^price_'),
    COLUMNS('_enc$')
FROM ({FEATURE_ROWS})
"""

DEMAND_WINDOW_FEATURES = f"WITH {SALES} SELECT item_id, store_id, date, units_sold, {DEMAND_FEATURES} FROM sales"

PRICE_FEATURES = f"""
WITH {SALES}
SELECT item_id, store_id, date, coalesce(sales.sell_price, 0) AS sell_price, {_PRICE_FEATURES} FROM sales
"""

JOIN_CALENDAR_FEATURES = f"""
WITH {SALES}
SELECT date, item_id, store_id, units_sold, {_CALENDAR_FEATURES}
FROM sales LEFT JOIN ({CALENDAR_DIMENSION}) USING (date)
"""

SERIES_CODES = f"SELECT *, {_ENCODED_ID_COLUMNS} FROM (SELECT DISTINCT {', '.join(_ID_COLUMNS)} FROM daily_units)"

FILL_MISSING_DAYS = f"""
WITH {SALES},
grid AS (
    SELECT item_id, store_id, first_date + unnest(range({LAST_DATE} - first_date + 1))::INTEGER AS date
    FROM (SELECT item_id, store_id, min(date) AS first_date FROM sales GROUP BY ALL)
)
SELECT item_id, store_id, date, coalesce(sales.units_sold, 0) AS units_sold, sell_price,
    (sales.units_sold IS NULL)::INTEGER AS is_filled
FROM grid LEFT JOIN sales USING (item_id, store_id, date)
"""

TIME_SPLIT = f"""
WITH {SALES}
SELECT item_id, store_id, date, units_sold,
    CASE WHEN date <= {LAST_DATE} - 56 THEN 'train' WHEN date <= {LAST_DATE} - 28 THEN 'validation' ELSE 'test' END
        AS split
FROM sales
"""

_LAG_LOOKUP_COLUMNS = ", ".join(
    f"coalesce(max(units_sold) FILTER (date = forecast_date - {lag}), avg(units_sold)) AS lag_{lag}"
    for lag in (1, 2, 7, 14, 28)
)

HORIZON_LAG_LOOKUP = f"""
WITH {_HISTORY_CTE}
SELECT item_id, store_id, forecast_date, {_LAG_LOOKUP_COLUMNS}
FROM (SELECT *, {LAST_DATE} - 56 + unnest(range(1, 29))::INTEGER AS forecast_date FROM history)
GROUP BY item_id, store_id, forecast_date
"""

_TRAILING_WINDOW_STATS = ", ".join(
    f"avg(units_sold) FILTER (recency <= {window_size}) AS rolling_mean_{window_size}d, "
    f"stddev_pop(units_sold) FILTER (recency <= {window_size}) AS rolling_std_{window_size}d"
    for window_size in (7, 28, 56)
)

CUTOFF_WINDOW_STATS = f"""
WITH {_HISTORY_CTE}
SELECT item_id, store_id, count(*) AS history_rows, {_TRAILING_WINDOW_STATS}
FROM (SELECT *, row_number() OVER ({SERIES_WINDOW_SPEC} DESC) AS recency FROM history)
GROUP BY item_id, store_id
"""

ASOF_LAST_PRICE = f"""
WITH {_HISTORY_CTE}
SELECT item_id, store_id, price_date, price AS sell_price, price AS price_lag1, 0::DOUBLE AS price_change,
    price AS price_rolling_mean_4wk, 1::DOUBLE AS price_discount_proxy
FROM (
    SELECT item_id, store_id, max(date) FILTER (sell_price IS NOT NULL) AS price_date,
        coalesce(arg_max(sell_price, date) FILTER (sell_price IS NOT NULL), 0) AS price
    FROM history GROUP BY item_id, store_id
)
"""

MONITOR_FEATURE_DRIFT = f"""
WITH aged AS (SELECT *, max(date) OVER () - date AS age FROM ({FEATURE_ROWS})),
cells AS MATERIALIZED (
    SELECT feature, age >= 56 AS is_train, {round_half_even_sql("cell", 6)} AS value
    FROM (SELECT age, COLUMNS('^(lag_|rolling_|units_sold_|price_|sell_price)') FROM aged WHERE age >= 56 OR age < 28)
    UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (age))))
),
deciles AS (
    SELECT feature, len(sorted) AS train_rows, recent_rows,
        list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS cuts
    FROM (
        SELECT feature, list_sort(list(value) FILTER (is_train)) AS sorted,
            count(*) FILTER (NOT is_train) AS recent_rows
        FROM cells GROUP BY feature
    )
),
bins AS (
    SELECT feature, train_rows, recent_rows, len(cuts) + 1 AS n_bins, len([c FOR c IN cuts IF c < value]) AS bin,
        greatest(count(*) FILTER (is_train) / train_rows, 0.0001) AS t,
        greatest(count(*) FILTER (NOT is_train) / recent_rows, 0.0001) AS r
    FROM cells JOIN deciles USING (feature) WHERE train_rows > 0 AND recent_rows > 0
    GROUP BY feature, train_rows, recent_rows, n_bins, bin
)
SELECT feature, train_rows, recent_rows, n_bins::INTEGER AS n_bins, sum((r - t) * ln(r / t)) AS psi
FROM bins GROUP BY ALL
"""
