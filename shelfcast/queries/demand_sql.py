"""DuckDB reference SQL for the demand queries."""

from shelfcast.queries.shared_sql import (
    LAST_DATE,
    PANEL_CTE,
    WARMUP_FILTER,
    SALES,
    before,
    round_half_even_sql,
    priced,
)

WEEKDAY_DEMAND_PROFILE = f"""
WITH {PANEL_CTE}
SELECT *, if(series_mean > 0, weekday_mean / series_mean, NULL) AS weekday_index
FROM (
    SELECT item_id, store_id, (isodow(date) - 1)::INTEGER AS weekday, count(*) AS n_days,
        avg(units_sold) AS weekday_mean
    FROM panel GROUP BY ALL
)
JOIN (SELECT item_id, store_id, avg(units_sold) AS series_mean FROM panel GROUP BY ALL) USING (item_id, store_id)
"""

WEEKLY_SALES_ROLLUP = f"""
WITH {PANEL_CTE}
SELECT wm_yr_wk, level, coalesce(filed_under, 'unknown') AS member, count(*) AS series_days,
    sum(units_sold)::BIGINT AS units_sold, sum(revenue_estimate) AS revenue_estimate
FROM (
    SELECT *, unnest(['store', 'state', 'department', 'category', 'total']) AS level,
        unnest([store_id, state_id, dept_id, cat_id, 'all']) AS filed_under
    FROM ({priced("panel")})
)
GROUP BY wm_yr_wk, level, member
"""

DEMAND_TREND = f"""
WITH {SALES}
SELECT item_id, store_id, avg(units_sold) FILTER (age <= 27) AS recent_mean,
    avg(units_sold) FILTER (age BETWEEN 28 AND 55) AS prior_mean,
    avg(units_sold) FILTER (age BETWEEN 364 AND 391) AS year_ago_mean,
    if(prior_mean > 0, recent_mean / prior_mean, NULL) AS trend_ratio,
    if(year_ago_mean > 0, recent_mean / year_ago_mean, NULL) AS year_ratio
FROM (SELECT *, {LAST_DATE} - date AS age FROM sales) GROUP BY item_id, store_id
"""

CALENDAR_DEMAND_UPLIFT = f"""
WITH {PANEL_CTE}
SELECT state_id, cat_id, signal, count(*) FILTER (is_on) AS signal_days, avg(units_sold) FILTER (is_on) AS signal_mean,
    avg(units_sold) FILTER (is_on IS NOT TRUE) AS other_mean,
    if(other_mean > 0, signal_mean / other_mean, NULL) AS uplift
FROM (
    SELECT state_id, cat_id, units_sold,
        unnest(['weekend', 'cultural', 'national', 'religious', 'sporting', 'snap_nr', 'snap_sv', 'snap_ek']) AS signal,
        unnest([
            isodow(date) >= 6, event_type_1 = 'Cultural', event_type_1 = 'National', event_type_1 = 'Religious',
            event_type_1 = 'Sporting', snap_nr = 1, snap_sv = 1, snap_ek = 1
        ]) AS is_on
    FROM panel JOIN retail_calendar USING (d, date) WHERE state_id IS NOT NULL AND cat_id IS NOT NULL
)
GROUP BY state_id, cat_id, signal
"""

DISCOUNT_DEMAND_UPLIFT = f"""
WITH {SALES},
compared AS (
    SELECT *, avg(sell_price) {before(28)} AS usual_price, avg(units_sold) {before(28)} AS usual_units
    FROM sales {WARMUP_FILTER}
),
shares AS (
    SELECT *, round(sell_price / usual_price, 9) AS share FROM compared
    WHERE dept_id IS NOT NULL AND sell_price IS NOT NULL AND usual_price > 0
)
SELECT dept_id, CASE WHEN share < 0.9 THEN 'discount' WHEN share > 1.1 THEN 'raised' ELSE 'regular' END AS price_band,
    count(*) AS series_days, sum(units_sold)::BIGINT AS units_sold, sum(usual_units) AS expected_units,
    if(expected_units > 0.001, sum(units_sold) / expected_units, NULL) AS uplift
FROM shares GROUP BY dept_id, price_band
"""

PRICE_ELASTICITY = f"""
WITH {PANEL_CTE},
weeks AS (
    SELECT item_id, store_id, sell_price, sum(units_sold) AS units FROM ({priced("panel")})
    GROUP BY item_id, store_id, wm_yr_wk, sell_price HAVING count(*) = 7 AND units > 0 AND sell_price > 0
),
centred AS (
    SELECT item_id, store_id, ln(sell_price) - avg(ln(sell_price)) OVER series AS x,
        ln(units) - avg(ln(units)) OVER series AS y, sell_price <> min(sell_price) OVER series AS varies
    FROM weeks WINDOW series AS (PARTITION BY item_id, store_id)
)
SELECT item_id, count(*) AS n_obs, count(DISTINCT store_id) AS store_count,
    if(bool_or(varies), round(sum(x * y) / sum(x * x), 6), NULL) AS elasticity
FROM centred GROUP BY item_id
"""

PRICE_CHANGE_EVENTS = """
SELECT *, sell_price - previous_price AS price_change, 100 * price_change / nullif(previous_price, 0) AS change_pct
FROM (
    SELECT item_id, store_id, wm_yr_wk, week_start,
        lag(sell_price) OVER (PARTITION BY item_id, store_id ORDER BY week_start) AS previous_price, sell_price
    FROM (SELECT DISTINCT * FROM sell_prices WHERE sell_price IS NOT NULL)
    JOIN (SELECT wm_yr_wk, min(date) AS week_start FROM retail_calendar GROUP BY ALL) USING (wm_yr_wk)
)
WHERE sell_price <> previous_price
"""

SEGMENT_ASSORTMENT = f"""
WITH {PANEL_CTE},
fact AS (SELECT *, dense_rank() OVER (ORDER BY date) AS panel_day FROM ({priced("panel")})),
series AS (
    SELECT item_id, store_id, ({round_half_even_sql("sum(revenue_estimate)", 2)})::DECIMAL(18, 2) AS amount,
        count(*) FILTER (units_sold > 0) AS selling_days,
        max(panel_day) FILTER (units_sold > 0) - min(panel_day) FILTER (units_sold > 0) + 1 AS span,
        var_pop(units_sold) FILTER (units_sold > 0) / avg(units_sold) FILTER (units_sold > 0) ** 2 AS spread
    FROM fact GROUP BY item_id, store_id
)
SELECT item_id, store_id, amount::DOUBLE AS revenue, row_number() OVER ranking AS revenue_rank,
    CASE WHEN sum(amount) OVER ranking - amount < 0.8 * sum(amount) OVER () THEN 'A'
        WHEN sum(amount) OVER ranking - amount < 0.95 * sum(amount) OVER () THEN 'B' ELSE 'C' END AS value_class,
    selling_days, round(span / selling_days, 9) AS mean_interval, round(spread, 9) AS size_cv2,
    CASE WHEN selling_days = 0 THEN 'unsold' WHEN mean_interval >= 1.32 AND size_cv2 >= 0.49 THEN 'lumpy'
        WHEN mean_interval >= 1.32 THEN 'intermittent' WHEN size_cv2 >= 0.49 THEN 'erratic' ELSE 'smooth' END AS pattern
FROM series WINDOW ranking AS (ORDER BY amount DESC, item_id, store_id)
"""
