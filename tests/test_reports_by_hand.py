"""Test the report queries on small inputs against manually calculated values."""

from math import sqrt

import pyarrow.parquet as pq
import pytest
from pytest import approx

from shelfcast import schemas
from shelfcast.queries.catalog import get_all_queries
from shelfcast.settings import RawFiles, Settings
from tests.builders import (
    CALENDAR_SCHEMA,
    POLICY_SCHEMA,
    PRICES_SCHEMA,
    make_arrow_table,
    day,
    collect_sorted_tuples,
)

SCHEMAS = {
    "daily_units": schemas.DAILY_SALES,
    "issued_forecasts": schemas.FORECAST,
    "stock_days": schemas.STOCK_DAY,
    "stock_policies": POLICY_SCHEMA,
    "sell_prices": PRICES_SCHEMA,
    "retail_calendar": CALENDAR_SCHEMA,
}


def make_sales_row(item, day_number, units, store="S", category="X", price=None):
    return item, store, "N", category, category, day(day_number), units, price


def forecast(model, item, day_number, units, store="S"):
    return item, store, day(day_number), units, model, day(0)


def make_stock_row(item, day_number, opening, demand, order_qty, closing):
    return item, "S", day(day_number), opening, demand, order_qty, closing


def policy(item, reorder_point, order_up_to, initial_inventory=None):
    return item, "S", 1, 0.5, reorder_point, order_up_to, initial_inventory


def days(num_days, missing=(), events=None, benefit_days=()):
    """Build calendar rows with weeks starting on days 6, 13 and so on.

    Week IDs decrease from 90 so that sorting by ID does not give chronological order.
    """
    return [
        (
            f"d_{n}",
            day(n),
            90 - (n + 1) // 7,
            None,
            (events or {}).get(n),
            1 if n in benefit_days else None,
        )
        for n in range(1, num_days + 1)
        if n not in missing
    ]


def make_wide_export(*series):
    """Build a wide-format sales table from ``(item, store, category, daily units from day 1)`` tuples."""
    rows = [
        (item + store, item, category, category, store, "N", *units)
        for item, store, category, units in series
    ]
    id_fields = [f"{name} string" for name in schemas.WIDE_ID_COLUMNS]
    return make_arrow_table(
        rows,
        ", ".join(
            [*id_fields, *[f"d_{n} int" for n in range(1, len(series[0][3]) + 1)]]
        ),
    )


def near(*rows):
    return [approx(row) for row in rows]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, columns="", where="true", settings=None, **tables):
        for table_name, rows in tables.items():
            arrow_table = (
                make_arrow_table(rows, SCHEMAS[table_name])
                if table_name in SCHEMAS
                else rows
            )
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        result_df = get_all_queries()[name](
            spark, str(tmp_path), *([settings] if settings else [])
        )
        return collect_sorted_tuples(result_df.filter(where), *columns.split())

    return run_query


class TestAccuracy:
    """Model m has errors of +1, +2, -2 and 0, and one unmatched day. Model n is off by 1.5 on a zero-sales day."""

    TABLES = {
        "daily_units": [
            *[make_sales_row("A", 1, 4)] * 2,
            make_sales_row("A", 2, None),
            make_sales_row("B", 1, 2, category=None),
            make_sales_row("A", 1, 10, "T", "Y"),
        ],
        "issued_forecasts": [
            *[forecast("m", "A", n, units) for n, units in ((1, 5), (2, 2), (3, 9))],
            forecast("m", "B", 1, 0),
            forecast("m", "A", 1, 10, "T"),
            forecast("n", "A", 2, 1.5),
        ],
    }

    def test_by_category(self, run):
        expected = [
            ("m", "X", 1.5811, 1.5, 25),
            ("m", "Y", 0, 0, 0),
            ("n", "X", 1.5, 1.5, None),
        ]
        assert run("accuracy_by_category", **self.TABLES) == expected

    def test_by_store(self, run):
        assert run("accuracy_by_store", **self.TABLES) == near(
            ("m", "S", sqrt(3), 5 / 3, 62.5, 1 / 3, 3),
            ("m", "T", 0, 0, 0, 0, 1),
            ("n", "S", 1.5, 1.5, None, 1.5, 1),
        )

    def test_by_series(self, run):
        assert run("accuracy_by_series", where="model = 'm'", **self.TABLES) == near(
            ("m", "A", "S", sqrt(2.5), 1.5, 25, 1.5, 2, 2, 0),
            ("m", "A", "T", 0, 0, 0, 0, 1, 0, 0),
            ("m", "B", "S", 2, 2, 100, -2, 1, 0, 1),
        )

    def test_errors_cancel_out_at_higher_hierarchy_levels(self, run):
        assert run(
            "accuracy_by_hierarchy_level",
            "level rmse mae n_obs",
            "model = 'm'",
            **self.TABLES,
        ) == near(
            ("category", 1.5, 1.25, 4),
            ("department", 1.5, 1.25, 4),
            ("state", sqrt(2.5), 1.5, 2),
            ("store", sqrt(5 / 3), 1, 3),
            ("total", sqrt(2.5), 1.5, 2),
        )

    def test_best_model_includes_ties_and_excludes_null_metrics(self, run):
        assert run("best_model_per_metric", **self.TABLES) == [
            ("mae", "m", 1.25, 1),
            ("mae", "n", 1.5, 0),
            ("mape", "m", 41.67, 1),
            ("rmse", "m", 1.5, 1),
            ("rmse", "n", 1.5, 1),
        ]

    def test_error_ranking_breaks_ties_by_item(self, run):
        columns = "miss_rank item_id error sq_error pct_error"
        where = "model_name = 'm' and store_id = 'S'"
        expected = [(1, "A", 2, 4, None), (2, "B", -2, 4, 100), (3, "A", 1, 1, 25)]
        assert run("largest_forecast_misses", columns, where, **self.TABLES) == expected

    def test_summary_keeps_unmatched_forecasts(self, run):
        where = "model_name = 'm' and item_id = 'A' and store_id = 'S'"
        summary = run(
            "forecast_summary", "forecast_date cat_id units_sold", where, **self.TABLES
        )
        assert summary == [(day(1), "X", 4), (day(2), "X", 0), (day(3), None, None)]

    def test_forecast_volume_rollup(self, run):
        columns = "level member predicted_units series_count"
        assert run(
            "forecast_volume_rollup", columns, "model_name = 'm'", **self.TABLES
        ) == [
            ("category", "X", 16, 1),
            ("category", "Y", 10, 1),
            ("category", "unknown", 0, 1),
            ("item", "A", 26, 2),
            ("item", "B", 0, 1),
            ("store", "S", 16, 2),
            ("store", "T", 10, 1),
            ("total", "all", 26, 3),
        ]


class TestBacktests:
    def test_holdout(self, run):
        monday_only_sales = [7, 0, 0, 0, 0, 0, None] * 4
        assert run(
            "holdout_backtest",
            "model_name rmse mae mape bias n_obs",
            settings=Settings(raw=RawFiles(last_training_day=28)),
            retail_calendar=days(30),
            unit_history=make_wide_export(("A", "S", "X", monday_only_sales)),
            unit_holdout=make_wide_export(
                ("A", "S", "X", [99] * 28 + [8, None]), ("new", "S", "X", [5] * 30)
            ),
        ) == near(
            ("moving_average", 5, 4, 87.5, -3, 2),
            ("seasonal_naive", sqrt(0.5), 0.5, 12.5, -0.5, 2),
        )

    def test_rolling_origin_requires_four_weeks_of_history(self, run):
        history = make_wide_export(("A", "S", "X", [100] * 4 + [2] * 28 + [5] * 28))
        assert run(
            "rolling_origin_backtest",
            retail_calendar=days(60, missing=[40]),
            unit_history=history,
        ) == near(
            (day(32), "moving_average", 3, 3, 60, 27),
            (day(32), "seasonal_naive", 3, 3, 60, 27),
        )

    def test_best_average_window_prefers_longest_on_ties(self, run):
        rising_sales = [
            make_sales_row("A", n, 8 * (n >= 50)) for n in [*range(1, 59), 112]
        ]
        other_sales = [
            make_sales_row("B", 56, 3),
            make_sales_row("B", 57, 1),
            make_sales_row("unscored", 56, 3),
            make_sales_row("untrained", 57, 3),
        ]
        assert run(
            "best_average_window", daily_units=rising_sales + other_sales
        ) == near(("A", "S", 7, 8, 0, 2), ("B", "S", 56, 3, 2, 1))


class TestPolicies:
    def test_longer_lead_time_increases_average_inventory(self, run):
        sales = [
            make_sales_row("A", n, units)
            for n, units in ((1, 1), (2, 1), (4, 20), (11, 1), (31, 1))
        ]
        assert run(
            "policy_scenario_sweep", where="service_level_z = 1.65d", daily_units=sales
        ) == near(
            (3, 1.65, 3, 1, 1, 200 / 3, (0 + 16 + 15) / 3),
            (7, 1.65, 3, 0, 1, 100, (1 + 20 + 19) / 3),
            (14, 1.65, 3, 0, 1, 100, (8 + 7 + 26) / 3),
        )

    def test_order_stays_open_for_seven_days(self, run):
        stock_rows = [
            make_stock_row("due", 1, 9, 0, 6, 9),
            make_stock_row("open", 2, 9, 0, 6, 9),
        ]
        stock_rows += [
            make_stock_row(item, 8, 9, 4, 0, 5) for item in ("due", "open", "unplanned")
        ]
        assert run(
            "purchase_order_plan",
            "item_id closing_inventory on_order order_qty due_date order_value",
            stock_days=stock_rows,
            stock_policies=[policy("due", 5, 20), policy("open", 5, 20)],
            daily_units=[
                make_sales_row("due", n, 1, price=price)
                for n, price in ((3, 2.0), (8, None), (9, 7.0))
            ],
        ) == [("due", 5, 0, 15, day(15), 30), ("open", 5, 6, 0, None, 0)]

    def test_refresh_upserts_policies(self, run):
        assert run(
            "merge_policy_refresh",
            issued_forecasts=[
                forecast("gbt", "A", 1, 2),
                forecast("gbt", "B", 1, 1),
                forecast("other", "C", 1, 9),
            ],
            daily_units=[
                make_sales_row("A", n, units)
                for n, units in ((-90, 500), (-89, 0), (0, 2), (1, 4))
            ],
            stock_policies=[policy("A", 5, 3, 9), policy("C", 6, 7)],
        ) == [
            ("A", "S", "updated", 8.7, 22.7, 50.7, 5, 9),
            ("B", "S", "inserted", 0, 7, 21, None, None),
            ("C", "S", "kept", 0.5, 6, 7, 6, None),
        ]

    def test_demand_equal_to_reorder_point_is_covered(self, run):
        sales = [
            make_sales_row("A", 1, 5),
            make_sales_row("A", 2, 1),
            make_sales_row("A", 8, 5),
            make_sales_row("A", 9, None),
            make_sales_row("short", 1, 9),
        ]
        policies = [policy("A", 5, 9), policy("short", 5, 9)]
        coverage = run(
            "reorder_point_coverage", daily_units=sales, stock_policies=policies
        )
        assert coverage == near(("A", "S", 5, 3, 2, 100 / 3, 6))


class TestStockBooks:
    """Item A sells out on day 1, has no record for day 3 and is restocked on day 6. B and C have no policy."""

    TABLES = {
        "stock_days": [
            make_stock_row("A", 1, 2, 2, 10, 0),
            make_stock_row("A", 2, 0, 3, 0, 0),
            make_stock_row("A", 4, 0, 1, 0, 0),
            make_stock_row("A", 5, 0, 0, 0, 0),
            make_stock_row("A", 6, 10, 1, 0, 8),
            make_stock_row("A", 7, 7, 1, 0, 6),
            make_stock_row("C", 1, 50, 0, 0, 50),
            make_stock_row("B", 1, 50, 0, 0, 50),
            make_stock_row("B", 3, 40, 0, 0, 40.01),
        ],
        "stock_policies": [policy("A", 5, 3), policy("unbooked", 5, 3)],
        "daily_units": [
            make_sales_row("A", n, 0, price=price)
            for n, price in ((3, 2.0), (4, None), (5, 9.0))
        ],
    }

    def test_stockouts_by_series(self, run):
        assert run("stockout_by_series", **self.TABLES) == near(
            ("A", "S", 3, 6, 14 / 6, 50),
            ("B", "S", 0, 2, 45.005, 0),
            ("C", "S", 0, 1, 50, 0),
        )

    def test_stockout_risk_ranking_breaks_ties_by_item(self, run):
        ranking = run(
            "stockout_risk_ranking", "risk_rank item_id stockout_days", **self.TABLES
        )
        assert ranking == [(1, "A", 3), (2, "B", 0), (3, "C", 0)]

    def test_overstock_is_more_than_twice_order_up_to_level(self, run):
        ranking = run(
            "overstock_ranking",
            "overstock_rank item_id overstock_days overstock_rate_pct",
            **self.TABLES,
        )
        assert ranking == [(1, "A", 1, 16.67), (2, "B", 0, 0), (3, "C", 0, 0)]

    def test_missing_day_ends_stockout_episode(self, run):
        expected = [("A", "S", day(1), day(2), 2, 3), ("A", "S", day(4), day(4), 1, 1)]
        assert run("stockout_episodes", **self.TABLES) == expected

    def test_lost_sales_are_valued_at_last_known_price(self, run):
        assert run("lost_sales_by_store_week", **self.TABLES) == near(
            ("S", day(-1), 7, 400 / 7, 6, 4, 100 / 3, 2),
            ("S", day(6), 2, 100, 2, 0, 100, 0),
        )

    def test_audit_tolerates_rounding_and_skips_date_gaps(self, run):
        assert run("stock_book_audit", **self.TABLES) == [
            ("A", "S", day(6), "closing_mismatch", 9, 8, -1),
            ("A", "S", day(7), "overnight_loss", 8, 7, -1),
        ]

    def test_reorder_and_stockout_can_occur_on_same_day(self, run):
        events = run("inventory_events", "date event_type", **self.TABLES)
        assert events == [
            (day(1), "reorder"),
            (day(1), "stockout"),
            (day(2), "stockout"),
            (day(4), "stockout"),
        ]

    def test_inventory_position(self, run):
        columns = "item_id closing_inventory order_up_to days_of_supply"
        positions = run(
            "inventory_position", columns, "closing_inventory in (8, 50)", **self.TABLES
        )
        assert positions == [("A", 8, 3, 8), ("B", 50, None, 50), ("C", 50, None, 50)]

    def test_lead_times(self, run):
        stock_rows = [
            make_stock_row("A", 1, 5, 0, 10, 5),
            make_stock_row("A", 8, 15, 15, 20, 0),
            make_stock_row("A", 14, 0, 9, 0, 0),
            make_stock_row("A", 15, 0.01, 2.01, 0, 0),
            make_stock_row("A", 17, 18, 30, 0, 0),
            make_stock_row("A", 18, 4, 4, 30, 0),
            make_stock_row("A", 25, 0, 3, 40, 0),
            make_stock_row("B", 1, 0, 0, 50, 0),
        ]
        columns = "order_qty status delivered_qty lead_days overdue_lost_units"
        assert run("measure_lead_times", columns, stock_days=stock_rows) == near(
            (10, "on_time", 10, 7, 0),
            (20, "late", 18, 9, 2),
            (30, "superseded", None, None, 3),
            (40, "open", None, None, 0),
            (50, "open", None, None, 0),
        )


class TestPlannerViews:
    SALES = [
        *[make_sales_row("A", 2 * n, n or None) for n in range(100)] * 2,
        make_sales_row("B", 1, 7),
    ]

    def test_timeline_keeps_sixty_history_rows_regardless_of_age(self, run):
        tables = {
            "daily_units": self.SALES,
            "issued_forecasts": [forecast("m", "new", 196, 0.5)],
        }
        assert run("demand_timeline", "line item_id units", **tables) == [
            ("actual", "A", 98),
            ("actual", "A", 99),
            ("forecast:m", "new", 0.5),
            *[("history", "A", n) for n in range(38, 98)],
            ("history", "B", 7),
        ]

    def test_series_tail_returns_latest_rows(self, run):
        latest_rows = run("series_tail", "item_id units_sold", daily_units=self.SALES)
        assert latest_rows == [*[("A", n) for n in range(10, 100)], ("B", 7)]

    def test_catalog_sorts_by_code_point(self, run):
        sales = [
            make_sales_row(item, 1, None, store)
            for item, store in (("a", "S2"), ("B", "S2"), ("B", "S2"), ("a", "S10"))
        ]
        catalog = run("store_item_catalog", daily_units=sales)
        assert catalog == [("S10", "a", 1, 1), ("S2", "B", 2, 1), ("S2", "a", 2, 2)]


class TestDemand:
    """The shared calendar spans eight days starting on a Monday, with the Wednesday missing."""

    TABLES = {
        "retail_calendar": days(
            8, missing=[3], events={1: "Sporting", 2: "sporting"}, benefit_days=[8]
        ),
        "unit_history": make_wide_export(
            *[("A", "S", "X", [2, None, 99, 1, -1, 4, 4, 4])] * 2,
            ("B", "T", None, [0] * 8),
        ),
        "sell_prices": [("S", "A", 90, 1.5)] * 2,
    }

    def test_weekday_profile(self, run):
        assert run(
            "weekday_demand_profile", where="weekday in (0, 2, 4)", **self.TABLES
        ) == [
            ("A", "S", 0, 2, 3, 2, 1.5),
            ("A", "S", 4, 1, -1, 2, -0.5),
            ("B", "T", 0, 2, 0, 0, None),
            ("B", "T", 4, 1, 0, 0, None),
        ]

    def test_weekly_rollup(self, run):
        assert run(
            "weekly_sales_rollup", where="level in ('category', 'total')", **self.TABLES
        ) == [
            (89, "category", "X", 3, 12, 0),
            (89, "category", "unknown", 3, 0, 0),
            (89, "total", "all", 6, 12, 0),
            (90, "category", "X", 4, 2, 3),
            (90, "category", "unknown", 4, 0, 0),
            (90, "total", "all", 8, 2, 3),
        ]

    def test_calendar_uplift(self, run):
        where = "signal in ('national', 'snap_nr', 'sporting', 'weekend')"
        assert run("calendar_demand_uplift", where=where, **self.TABLES) == near(
            ("N", "X", "national", 0, None, 2, None),
            ("N", "X", "snap_nr", 1, 4, 10 / 6, 2.4),
            ("N", "X", "sporting", 1, 2, 2, 1),
            ("N", "X", "weekend", 2, 4, 1.2, 10 / 3),
        )

    def test_trend(self, run):
        units_by_day = {
            8: 99,
            9: 2,
            36: 4,
            37: 99,
            344: 99,
            345: None,
            372: 8,
            373: 5,
            400: 7,
        }
        sales = [
            *[make_sales_row("A", n, units) for n, units in units_by_day.items()],
            make_sales_row("B", 372, 0),
            make_sales_row("B", 373, 1),
        ]
        expected = [("A", "S", 6, 4, 3, 1.5, 2), ("B", "S", 1, 0, None, None, None)]
        assert run("demand_trend", daily_units=sales) == expected

    def test_ten_percent_discount_counts_as_regular_price(self, run):
        offers = {
            "A": (9.0, 3),
            "B": (8.9, 6),
            "C": (11.5, None),
            "unpriced": (None, 50),
        }
        sales = [
            make_sales_row(item, n, 2, price=10.0)
            for item in offers
            for n in range(1, 29)
        ]
        sales += [
            make_sales_row(item, 40, units, price=price)
            for item, (price, units) in offers.items()
        ]
        assert run("discount_demand_uplift", daily_units=sales) == [
            ("X", "discount", 1, 6, 2, 3),
            ("X", "raised", 1, 0, 2, 0),
            ("X", "regular", 1, 3, 2, 1.5),
        ]

    def test_elasticity_is_minus_two_when_doubling_price_quarters_demand(self, run):
        units = [9] * 5 + [4] * 7 + [1] * 7
        prices = [
            ("S", "A", 90, 5.0),
            ("S", "A", 89, 1.0),
            ("S", "A", 88, 2.0),
            ("T", "A", 89, 7.0),
        ]
        assert run(
            "price_elasticity",
            retail_calendar=days(19),
            unit_history=make_wide_export(
                ("A", "S", "X", units), ("A", "T", "X", units), ("B", "S", "X", units)
            ),
            sell_prices=[*prices, ("S", "B", 89, 3.0), ("S", "B", 88, 3.0)],
        ) == [("A", 3, 2, -2), ("B", 2, 1, None)]

    def test_price_changes_use_calendar_order_and_skip_null_prices(self, run):
        prices = [
            ("S", "A", week, price)
            for week, price in {90: 0, 89: 2, 88: None, 87: 2, 86: 3, 5: 9}.items()
        ]
        assert run(
            "price_change_events",
            retail_calendar=days(30, missing=[6]),
            sell_prices=prices * 2,
        ) == [
            ("A", "S", 86, day(27), 2, 3, 1, 50),
            ("A", "S", 89, day(7), 0, 2, 2, None),
        ]

    def test_assortment_segmentation(self, run):
        units_by_item = {
            "A": [20, 20, 99, 20, 20],
            "B": [1, 0, 0, 0, 14],
            "C": [1, 0, 0, 1, 0],
            "D": [1, 9, 0, -8, 0],
        }
        history = make_wide_export(
            *[
                (item, "S", "X", units)
                for item, units in (units_by_item | {"E": [0] * 5}).items()
            ]
        )
        assert run(
            "segment_assortment",
            retail_calendar=days(5, missing=[3]),
            unit_history=history,
            sell_prices=[
                ("S", item, 90, 1.25 if item in "CD" else 1.0) for item in units_by_item
            ],
        ) == near(
            ("A", "S", 80, 1, "A", 4, 1, 0, "smooth"),
            ("B", "S", 15, 2, "B", 2, 2, 6.5**2 / 7.5**2, "lumpy"),
            ("C", "S", 2.5, 3, "C", 2, 1.5, 0, "intermittent"),
            ("D", "S", 2.5, 4, "C", 2, 1, 0.64, "erratic"),
            ("E", "S", 0, 5, "C", 0, None, None, "unsold"),
        )


class TestInputChecks:
    def test_restated_cells(self, run):
        assert run(
            "restated_history_cells",
            retail_calendar=days(2),
            unit_history=make_wide_export(
                ("A", "S", "X", [None, 3, 1]), ("gone", "S", "X", [1, 1, 1])
            ),
            unit_holdout=make_wide_export(*[("A", "S", "Y", [0, None, 5, 9])] * 2),
        ) == [("A", "S", "d_2", day(2), 3, 0, -3), ("A", "S", "d_3", None, 1, 5, 4)]

    def test_key_audit(self, run):
        assert run(
            "input_key_audit",
            retail_calendar=days(2),
            unit_history=make_wide_export(
                ("A", "S", "X", [1]), *[("A ", "S", "X", [1])] * 3
            ),
            sell_prices=[("S", "A", 90, None), ("S", "A", 5, 1.0)],
            daily_units=[
                make_sales_row("A", 1, 1),
                make_sales_row("A", 1, 1),
                make_sales_row("A", 3, 1),
            ],
            issued_forecasts=[
                forecast("m", "A", 1, 1),
                forecast("m", "A", 2, 1),
                forecast("n", "A", 2, 1),
            ],
            stock_policies=[],
        ) == [
            ("daily_units", 3, 2, 1, 1),
            ("issued_forecasts", 3, 3, 0, 2),
            ("sell_prices", 2, 2, 0, 1),
            ("stock_policies", 0, 0, 0, 0),
            ("unit_history", 4, 2, 1, 1),
        ]

    def test_profile(self, run):
        sales = [
            make_sales_row("A", 1, None),
            make_sales_row("A", 1, None),
            make_sales_row("A", 2, 0, price=1.0),
        ]
        profile = run(
            "profile_table",
            where="null_count > 0 or column_name = 'date'",
            daily_units=sales,
        )
        assert profile == [
            ("date", 3, 8, 0),
            ("sell_price", 3, 8, 2),
            ("units_sold", 3, 8, 2),
        ]


def test_transfers_use_surplus_above_both_policy_levels_and_skip_recipients_with_open_orders(
    run,
):
    stores = {
        "low": (1, 0, 4, 10),
        "ordered": (0, 5, 4, 10),
        "full": (14, 0, 4, 10),
        "odd": (14, 0, 12, 10),
    }
    stock_rows = [
        ("A", store, day(1), 0, 0, order_qty, stock)
        for store, (stock, order_qty, _, _) in stores.items()
    ]
    policies = [
        ("A", store, 1, 0, reorder_point, order_up_to, None)
        for store, (_, _, reorder_point, order_up_to) in stores.items()
    ]
    assert run(
        "plan_store_transfers", stock_days=stock_rows, stock_policies=policies
    ) == [
        ("A", "low", 1, "transfer", "full", 4),
        ("A", "low", 2, "transfer", "odd", 2),
        ("A", "low", 3, "purchase", None, 3),
    ]
