"""Check that sketch-based approximations match exact results within their error bounds."""

import math

import pytest

from shelfcast.queries import accuracy, demand, replenishment
from shelfcast.queries.shared_sql import (
    SERIES_WINDOW_SPEC,
    FORECAST_ACTUALS_CTE,
    SALES,
    before,
)
from tests.comparison import run_sql


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward, samples):
    return awkward if request.param == "awkward" else str(samples / request.param)


def assert_quantiles(approx_df, exact_table, key, percentiles):
    values_by_key = {
        tuple(group[name] for name in key): sorted(group["values"])
        for group in exact_table.to_pylist()
    }
    rows = approx_df.collect()
    assert len(rows) == len(values_by_key)
    for row in rows:
        values = values_by_key[tuple(row[name] for name in key)]
        assert row.n_obs == len(values)
        for percentile in percentiles:
            min_rank = max(1, math.floor((percentile / 100 - 0.005) * len(values)))
            max_rank = min(
                len(values), math.ceil((percentile / 100 + 0.005) * len(values))
            )
            assert values[min_rank - 1] <= row[f"p{percentile}"] <= values[max_rank - 1]


def test_error_quantiles(spark, folder):
    exact_sql = f"""WITH {FORECAST_ACTUALS_CTE}
        SELECT model_name, forecast_date - train_cutoff AS days_ahead, list(abs(error)) AS values
        FROM matched GROUP BY ALL"""
    approx_df = accuracy.approx_error_quantiles(spark, folder)
    assert_quantiles(
        approx_df,
        run_sql(folder, exact_sql),
        ["model_name", "days_ahead"],
        (50, 90, 99),
    )


def test_lead_time_demand_quantiles(spark, folder):
    exact_sql = f"""WITH {SALES}
        SELECT item_id, list(units::DOUBLE) AS values
        FROM (
            SELECT item_id, sum(units_sold) {before(7)} AS units
            FROM sales QUALIFY row_number() OVER ({SERIES_WINDOW_SPEC}) > 7
        )
        GROUP BY ALL"""
    approx_df = replenishment.approx_lead_time_demand(spark, folder)
    assert_quantiles(approx_df, run_sql(folder, exact_sql), ["item_id"], (50, 95, 99))


def test_active_assortment(spark, folder):
    exact_sql = """SELECT date_trunc('month', date)::DATE AS month_start, coalesce(cat_id, 'unknown') AS category,
            count(DISTINCT item_id) AS item_count, count(DISTINCT store_id) AS store_count,
            count(DISTINCT (item_id, store_id)) AS series_count, min(date) AS first_date, max(date) AS last_date
        FROM daily_units WHERE units_sold > 0 GROUP BY ALL ORDER BY ALL"""
    rows = (
        demand.approx_active_assortment(spark, folder)
        .orderBy("month_start", "category")
        .collect()
    )
    for row, expected in zip(rows, run_sql(folder, exact_sql).to_pylist(), strict=True):
        for name, value in expected.items():
            assert row[name] == (
                pytest.approx(value, rel=0.05, abs=2)
                if name.endswith("_count")
                else value
            )
