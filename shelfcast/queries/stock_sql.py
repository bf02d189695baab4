"""Expected results of the inventory ledger queries, in DuckDB SQL."""

from shelfcast.queries.shared_sql import (
    IS_OVERSTOCK,
    SALES,
    IS_STOCKOUT,
    WEEK_START,
    flagged_days_sql,
    round_half_even_sql,
    top_twenty_sql,
)

_STOCK_POLICY_JOIN = "stock_days LEFT JOIN stock_policies USING (item_id, store_id)"
_DAYS_OF_SUPPLY = "closing_inventory / if(demand = 0, 1, demand)"
_LOST_UNITS = "greatest(demand - opening_inventory, 0)"

OPERATIONAL_KPIS = f"""
SELECT {round_half_even_sql(f"100 * count(*) FILTER (NOT {IS_STOCKOUT}) / nullif(count(*), 0)", 2)} AS service_level_pct,
    count(*) FILTER ({IS_STOCKOUT}) AS stockout_days, count(*) FILTER ({IS_OVERSTOCK}) AS overstock_days,
    {round_half_even_sql("100 * stockout_days / nullif(count(*), 0)", 2)} AS stockout_rate_pct,
    {round_half_even_sql("100 * overstock_days / nullif(count(*), 0)", 2)} AS overstock_rate_pct,
    {round_half_even_sql("avg(closing_inventory)", 2)} AS avg_closing_inventory,
    {round_half_even_sql(f"avg({_DAYS_OF_SUPPLY})", 2)} AS avg_days_of_supply,
    count(*) FILTER (reorder_qty > 0) AS total_reorder_events
FROM {_STOCK_POLICY_JOIN}
"""

STOCKOUT_BY_SERIES = flagged_days_sql("stockout", IS_STOCKOUT, "stock_days")

STOCKOUT_RISK_RANKING = top_twenty_sql("stockout", "risk_rank", STOCKOUT_BY_SERIES)

OVERSTOCK_RANKING = top_twenty_sql(
    "overstock",
    "overstock_rank",
    flagged_days_sql("overstock", IS_OVERSTOCK, _STOCK_POLICY_JOIN),
)

STOCKOUT_EPISODES = f"""
WITH empty_days AS (SELECT * FROM stock_days WHERE {IS_STOCKOUT}),
starts AS (
    SELECT item_id, store_id, date AS start_date FROM empty_days d
    WHERE NOT EXISTS (FROM empty_days p WHERE p.item_id = d.item_id AND p.store_id = d.store_id AND p.date = d.date - 1)
)
SELECT d.item_id, d.store_id, start_date, max(date) AS end_date, count(*) AS stockout_days, sum({_LOST_UNITS}) AS lost_units
FROM empty_days d ASOF JOIN starts s ON s.item_id = d.item_id AND s.store_id = d.store_id AND s.start_date <= d.date
GROUP BY ALL
"""

LOST_SALES_BY_STORE_WEEK = f"""
WITH {SALES}
SELECT store_id, {WEEK_START} AS week_start, count(*) AS series_days,
    100 * count(*) FILTER (NOT {IS_STOCKOUT}) / count(*) AS service_level_pct, sum(demand) AS demand_units,
    sum({_LOST_UNITS}) AS lost_units, if(demand_units > 0, 100 * (1 - lost_units / demand_units), NULL) AS fill_rate_pct,
    sum({_LOST_UNITS} * coalesce(sell_price, 0)) AS lost_revenue
FROM stock_days ASOF LEFT JOIN (FROM sales WHERE sell_price IS NOT NULL) USING (item_id, store_id, date)
GROUP BY store_id, week_start
"""

STOCK_BOOK_AUDIT = """
SELECT *, recorded - expected AS difference
FROM (
    SELECT item_id, store_id, date, 'closing_mismatch' AS issue, greatest(opening_inventory - demand, 0) AS expected,
        closing_inventory AS recorded
    FROM stock_days WHERE abs(recorded - expected) > 0.015
    UNION ALL
    SELECT d.item_id, d.store_id, d.date, 'overnight_loss', p.closing_inventory, d.opening_inventory
    FROM stock_days d JOIN stock_days p ON p.item_id = d.item_id AND p.store_id = d.store_id AND p.date = d.date - 1
    WHERE p.closing_inventory - d.opening_inventory > 0.015
)
"""

MEASURE_LEAD_TIMES = f"""
WITH days AS (
    SELECT *, opening_inventory - lag(closing_inventory) OVER (PARTITION BY item_id, store_id ORDER BY date) AS rise,
        coalesce(rise > 0.015, false) AS is_delivery, {_LOST_UNITS} AS lost
    FROM stock_days
),
orders AS (
    SELECT o.item_id, o.store_id, o.date AS order_date, o.reorder_qty AS order_qty, e.date AS end_date,
        if(e.is_delivery, e.date, NULL) AS delivery_date, if(e.is_delivery, e.rise, NULL) AS delivered_qty
    FROM (FROM days WHERE reorder_qty > 0) o
    ASOF LEFT JOIN (FROM days WHERE is_delivery OR reorder_qty > 0) e
        ON e.item_id = o.item_id AND e.store_id = o.store_id AND o.date < e.date
)
SELECT item_id, store_id, order_date, order_qty,
    CASE WHEN delivery_date <= order_date + 7 THEN 'on_time' WHEN delivery_date IS NOT NULL THEN 'late'
        WHEN end_date IS NOT NULL THEN 'superseded' ELSE 'open' END AS status,
    delivery_date, delivered_qty, (delivery_date - order_date)::INTEGER AS lead_days,
    (
        SELECT coalesce(sum(lost), 0) FROM days d
        WHERE d.item_id = o.item_id AND d.store_id = o.store_id AND NOT d.is_delivery
            AND d.date BETWEEN o.order_date + 7 AND coalesce(o.end_date, d.date)
    ) AS overdue_lost_units
FROM orders o
"""

INVENTORY_EVENTS = f"""
SELECT item_id, store_id, date, 'reorder' AS event_type, demand, reorder_qty, closing_inventory
FROM stock_days WHERE reorder_qty > 0
UNION ALL
SELECT item_id, store_id, date, 'stockout', demand, reorder_qty, closing_inventory FROM stock_days WHERE {IS_STOCKOUT}
"""

INVENTORY_POSITION = f"SELECT * EXCLUDE (initial_inventory), {_DAYS_OF_SUPPLY} AS days_of_supply FROM {_STOCK_POLICY_JOIN}"
