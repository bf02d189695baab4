import random
import statistics

import pytest
from pytest import approx

from shelfcast import schemas
from shelfcast.operators import codes
from shelfcast.operators.calendar import calendar_dimension
from shelfcast.operators.features import (
    add_demand_features,
    add_price_features,
    drop_warmup_rows,
    build_feature_table,
)
from shelfcast.settings import FeatureSettings
from tests.builders import calendar, column, day, sales, table, collect_sorted_tuples

SHORT_WINDOW_SETTINGS = FeatureSettings(lags=(1,), windows=(3,))
ID_SCHEMA = (
    "item_id string, store_id string, state_id string, cat_id string, dept_id string"
)


def test_demand_features_match_expected_values_per_series(spark):
    features_df = add_demand_features(
        sales(spark, A=[100] * 5, B=[2, 0, 4, 6, 8]), SHORT_WINDOW_SETTINGS
    ).filter("item_id = 'B'")
    assert column(features_df, "lag_1") == [None, 2, 0, 4, 6]
    assert column(features_df, "rolling_mean_3d") == [None, 2, 1, 2, approx(10 / 3)]
    assert column(features_df, "rolling_std_3d") == approx(
        [0, 0, 1.4142, 2, 3.0551], abs=1e-4
    )
    assert column(features_df, "units_sold_7d_sum") == [None, 2, 2, 6, 12]


@pytest.mark.parametrize("freak", [100_000, 100_001, -4_006_381_333_931])
def test_rolling_std_is_numerically_stable_after_outliers(spark, freak):
    units = [3, 1, freak, freak, freak, freak + 1, 2, 2, 2, 5, 0]
    expected = [
        statistics.stdev(units[max(0, n - 3) : n]) for n in range(2, len(units))
    ]
    actual = column(
        add_demand_features(sales(spark, A=units), SHORT_WINDOW_SETTINGS),
        "rolling_std_3d",
    )[2:]
    assert actual == approx(expected, rel=1e-12, abs=0)


@pytest.mark.parametrize(
    ("largest", "has_decimals"), [(100_000, False), (-4_006_381_333_931, True)]
)
def test_feature_table_uses_decimal_sums_only_when_sales_have_outliers(
    spark, capsys, largest, has_decimals
):
    units = [3, 1, largest, largest, None, 2, 2, 5]
    rows = [
        ("A", "S", "N", "C", "D", day(n), units_sold, 1.0)
        for n, units_sold in enumerate(units, 1)
    ]
    features_df = build_feature_table(
        table(spark, rows, schemas.DAILY_SALES),
        calendar_dimension(calendar(spark, 8)),
        SHORT_WINDOW_SETTINGS,
    )
    features_df.explain("formatted")
    assert ("decimal" in capsys.readouterr().out) == has_decimals
    expected = [
        statistics.stdev(units_sold or 0 for units_sold in units[max(0, n - 3) : n])
        for n in range(2, len(units))
    ]
    assert column(features_df, "rolling_std_3d")[1:] == approx(
        expected, rel=1e-12, abs=0
    )


def test_demand_features_do_not_leak_current_or_future_sales(spark):
    units = random.Random(1).choices(range(9), k=70)
    original_rows, perturbed_rows = (
        collect_sorted_tuples(
            add_demand_features(sales(spark, A=daily_units)).drop("units_sold")
        )
        for daily_units in (units, [*units[:60], 500, *units[61:]])
    )
    assert original_rows[:61] == perturbed_rows[:61]
    assert original_rows[61] != perturbed_rows[61]


def test_warmup_period_equals_max_lag(spark):
    settings = FeatureSettings(lags=(3, 2), windows=(2,))
    features_df = drop_warmup_rows(
        add_demand_features(sales(spark, A=[1] * 5, B=[1] * 3), settings), settings
    )
    assert collect_sorted_tuples(features_df, "item_id", "date") == [
        ("A", day(4)),
        ("A", day(5)),
    ]


def test_price_features_match_expected_values(spark):
    rows = [
        ("A", "S", day(n), price) for n, price in enumerate([None, 2, 2, 1, None], 1)
    ]
    features_df = add_price_features(
        table(
            spark, rows, "item_id string, store_id string, date date, sell_price double"
        )
    )
    assert [row[3:] for row in collect_sorted_tuples(features_df)] == [
        (0, 0, 0, 0, 1),
        (2, 0, 0, 0, 1),
        (2, 2, 0, 2, 1),
        (1, 2, -1, 2, 0.5),
        (0, 1, 0, approx(5 / 3), 1),
    ]


def test_ids_are_encoded_lexicographically_with_sentinel_for_unknowns(spark):
    known_ids_df = table(
        spark, [(item, "S", "N", None, "D") for item in ("B", "A10", "A2")], ID_SCHEMA
    )
    all_ids_df = known_ids_df.union(
        table(spark, [("new", "S", "N", None, "D")], ID_SCHEMA)
    )
    encoded_df = codes.join_codes(all_ids_df, codes.build_id_dictionary(known_ids_df))
    assert collect_sorted_tuples(
        encoded_df, "item_id", "item_id_enc", "cat_id_enc"
    ) == [
        ("A10", 0, -1),
        ("A2", 1, -1),
        ("B", 2, -1),
        ("new", -1, -1),
    ]
