"""DuckDB reference SQL for the replenishment queries."""

from shelfcast.queries.baselines_sql import VALIDATION_FORECASTS_CTE
from shelfcast.queries.shared_sql import (
    BOOSTED_FORECAST_CTE,
    COMPUTED_POLICIES_CTE,
    LAST_DATE,
    LEDGER_CTE,
    PLANNED_LEDGER_CTE,
    PREFERRED_FORECAST_CTE,
    RESOLVED_DEMAND_CTE,
    SALES,
    IS_STOCKOUT,
    flagged_days_sql,
    round_half_even_sql,
    reorder_levels_sql,
    stock_replay_cte,
    top_twenty_sql,
)

_CURRENT_POLICY_INPUTS_CTE = (
    f"{SALES}, {BOOSTED_FORECAST_CTE}, policies AS (SELECT * FROM stock_policies)"
)

STOCKOUT_RISK_TOP_N = f"""
WITH RECURSIVE {VALIDATION_FORECASTS_CTE},
forecast AS (SELECT * FROM baselines WHERE model_name = 'moving_average'), {PLANNED_LEDGER_CTE}
{top_twenty_sql("stockout", "risk_rank", flagged_days_sql("stockout", "stockout_flag = 1", "ledger"))}
"""

SELECT_FORECAST = f"WITH {PREFERRED_FORECAST_CTE} SELECT * FROM forecast"

DEMAND_STATISTICS = f"""
WITH {PREFERRED_FORECAST_CTE}
SELECT item_id, store_id, avg(predicted_units) AS avg_daily_demand,
    coalesce(stddev_samp(predicted_units), 0) AS demand_std
FROM forecast GROUP BY ALL
"""

REORDER_PARAMETERS = f"WITH {SALES}, {PREFERRED_FORECAST_CTE}, {COMPUTED_POLICIES_CTE} SELECT * FROM computed"

RESOLVE_DEMAND = f"WITH {_CURRENT_POLICY_INPUTS_CTE}, {RESOLVED_DEMAND_CTE} SELECT item_id, store_id, date, days.forecast, demand FROM days"

INVENTORY_LEDGER = (
    f"WITH RECURSIVE {_CURRENT_POLICY_INPUTS_CTE}, {LEDGER_CTE} SELECT * FROM ledger"
)

STOCK_FLAG_RATES = f"""
SELECT {round_half_even_sql("100 * avg(stockout_flag)", 2)} AS stockout_rate_pct,
    {round_half_even_sql("100 * avg(overstock_flag)", 2)} AS overstock_rate_pct
FROM ({INVENTORY_LEDGER})
"""


def _policy_simulation_cte(lead_times: str, safety_factors: str) -> str:
    """Build the ``replayed`` CTE, which simulates each series' last 28 days for every lead time and safety factor."""
    return f"""{SALES},
    known AS (
        SELECT item_id, store_id, greatest(avg(units_sold), 0) AS avg_daily_demand,
            stddev_samp(units_sold) AS demand_std
        FROM sales WHERE date BETWEEN {LAST_DATE} - 117 AND {LAST_DATE} - 28
        GROUP BY item_id, store_id HAVING count(*) >= 2
    ),
    days AS (
        SELECT t.*, {reorder_levels_sql("lead_time_days", "service_level_z")}, NULL::DOUBLE AS initial_inventory,
            s.date, s.units_sold::DOUBLE AS demand
        FROM (
            SELECT *, unnest({safety_factors})::DOUBLE AS service_level_z
            FROM (SELECT *, unnest({lead_times}) AS lead_time_days FROM known)
        ) t
        JOIN sales s USING (item_id, store_id) WHERE s.date > {LAST_DATE} - 28
    ), {stock_replay_cte("item_id, store_id, lead_time_days, service_level_z")}"""


POLICY_SCENARIO_SWEEP = f"""
WITH RECURSIVE {_policy_simulation_cte("[3, 7, 14]", "[1.28, 1.65, 2.33]")}
SELECT lead_time_days, service_level_z, count(*) AS series_days, count(*) FILTER ({IS_STOCKOUT}) AS stockout_days,
    count(*) FILTER (reorder_qty > 0) AS total_reorder_events,
    100 * (1 - stockout_days / series_days) AS service_level_pct, avg(closing_inventory) AS avg_closing_inventory
FROM replayed GROUP BY lead_time_days, service_level_z
"""

SAFETY_FACTOR_SEARCH = f"""
WITH RECURSIVE {_policy_simulation_cte("[7]", "[sixteenths / 16 FOR sixteenths IN range(1, 65)]")},
outcomes AS MATERIALIZED (
    SELECT store_id, service_level_z, count(*) AS series_days, count(*) FILTER ({IS_STOCKOUT}) AS stockout_days,
        50 * stockout_days <= series_days AS target_met
    FROM replayed GROUP BY store_id, service_level_z
),
halved(store_id, halvings, low, high) AS (
    SELECT DISTINCT store_id, 0, 0::DOUBLE, 4::DOUBLE FROM outcomes
    UNION ALL
    SELECT h.store_id, halvings + 1, if(target_met, low, service_level_z), if(target_met, service_level_z, high)
    FROM halved h JOIN outcomes o ON o.store_id = h.store_id AND o.service_level_z = (low + high) / 2
    WHERE halvings < 6
)
SELECT o.* FROM halved h JOIN outcomes o ON o.store_id = h.store_id AND o.service_level_z = h.high WHERE halvings = 6
"""

PURCHASE_ORDER_PLAN = f"""
WITH {SALES},
positions AS (
    SELECT item_id, store_id, date AS stock_date, closing_inventory,
        sum(greatest(reorder_qty, 0)) OVER (
            PARTITION BY item_id, store_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
        ) AS on_order
    FROM stock_days QUALIFY date = max(date) OVER (PARTITION BY item_id, store_id)
),
needed AS (
    SELECT p.*,
        if(closing_inventory <= reorder_point AND on_order = 0, greatest(order_up_to - closing_inventory, 0), 0)
            AS order_qty
    FROM positions p JOIN stock_policies USING (item_id, store_id)
)
SELECT n.*, if(order_qty > 0, stock_date + 7, NULL) AS due_date, order_qty * coalesce(sell_price, 0) AS order_value
FROM needed n
ASOF LEFT JOIN (FROM sales WHERE sell_price IS NOT NULL) s
    ON s.item_id = n.item_id AND s.store_id = n.store_id AND s.date <= n.stock_date
"""

PLAN_STORE_TRANSFERS = f"""
WITH amounts AS MATERIALIZED (
    SELECT item_id, store_id, order_qty::DECIMAL(38, 4) AS need,
        (closing_inventory - greatest(order_up_to, reorder_point))::DECIMAL(38, 4) AS offer
    FROM ({PURCHASE_ORDER_PLAN}) JOIN stock_policies USING (item_id, store_id)
),
needs AS (
    SELECT item_id, store_id, sum(need) OVER (PARTITION BY item_id ORDER BY need DESC, store_id) AS high,
        high - need AS low
    FROM amounts WHERE need > 0
),
origins AS (
    SELECT item_id, store_id, sum(offer) OVER (PARTITION BY item_id ORDER BY offer DESC, store_id) AS high,
        high - offer AS low
    FROM amounts WHERE offer > 0
    UNION ALL SELECT item_id, NULL, sum(need), sum(greatest(offer, 0)) FROM amounts GROUP BY item_id
)
SELECT item_id, n.store_id, (row_number() OVER (PARTITION BY item_id, n.store_id ORDER BY o.low))::INTEGER AS leg,
    if(o.store_id IS NULL, 'purchase', 'transfer') AS source, o.store_id AS from_store_id,
    (least(n.high, o.high) - greatest(n.low, o.low))::DOUBLE AS quantity
FROM needs n JOIN origins o USING (item_id) WHERE least(n.high, o.high) > greatest(n.low, o.low)
"""

MERGE_POLICY_REFRESH = f"""
WITH {SALES}, {BOOSTED_FORECAST_CTE}, {COMPUTED_POLICIES_CTE}
SELECT item_id, store_id,
    CASE WHEN p.reorder_point IS NULL THEN 'inserted' WHEN c.reorder_point IS NULL THEN 'kept' ELSE 'updated' END
        AS action,
    coalesce(c.safety_stock, p.safety_stock) AS safety_stock,
    coalesce(c.reorder_point, p.reorder_point) AS reorder_point,
    coalesce(c.order_up_to, p.order_up_to) AS order_up_to, p.reorder_point AS previous_reorder_point, initial_inventory
FROM stock_policies p FULL JOIN computed c USING (item_id, store_id)
"""

REORDER_POINT_COVERAGE = f"""
WITH {SALES},
starts AS (
    SELECT item_id, store_id, first_date + unnest(range(last_date - first_date - 5))::INTEGER AS span_start
    FROM (SELECT item_id, store_id, min(date) AS first_date, max(date) AS last_date FROM sales GROUP BY ALL)
),
spans AS (
    SELECT item_id, store_id, coalesce(sum(units_sold), 0)::BIGINT AS demand
    FROM (SELECT *, span_start + unnest(range(7))::INTEGER AS date FROM starts)
    LEFT JOIN sales USING (item_id, store_id, date)
    GROUP BY item_id, store_id, span_start
)
SELECT item_id, store_id, reorder_point, count(*) AS span_count,
    count(*) FILTER (demand > reorder_point) AS exceeded_spans, 100 * (1 - exceeded_spans / span_count) AS coverage_pct,
    max(demand) AS max_lead_time_demand
FROM spans JOIN stock_policies USING (item_id, store_id) GROUP BY item_id, store_id, reorder_point
"""
