from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators import wide
from shelfcast.operators.calendar import calendar_dimension, join_calendar_features
from shelfcast.operators.daily import clean_sales, fill_missing_days, filter_by_scope
from shelfcast.operators.day_sets import deduplicate_by_series, find_new_daily_rows
from shelfcast.operators.ranking import add_row_number
from tests.builders import (
    CALENDAR_SCHEMA,
    PRICES_SCHEMA,
    column,
    day,
    day_literal,
    sales,
    table,
    collect_sorted_tuples,
)

ID_SCHEMA = ", ".join(f"{name} string" for name in schemas.WIDE_ID_COLUMNS)


def export(spark, **units_by_day):
    return table(
        spark,
        [("x", "A", "D", "C", "S", "N", *units_by_day.values())] * 2,
        f"{ID_SCHEMA}, {' int, '.join(units_by_day)} int",
    )


def test_daily_fact_matches_expected_values(spark):
    history_df = export(spark, d_5=9, d_3=4, d_1=2, d_2=None, d_4=6)
    calendar_df = table(
        spark,
        [(f"d_{n}", day(n), (n + 1) // 2, None, None, 0) for n in range(1, 5)],
        CALENDAR_SCHEMA,
    )
    prices_df = table(
        spark,
        [
            ("S", "A", 2, 2.5),
            ("S", "A", 2, 2.5),
            ("S", "A ", 1, 9.0),
            ("S", "A", 3, 9.0),
        ],
        PRICES_SCHEMA,
    )
    fact_df = wide.daily_fact(
        history_df,
        wide.DayAxis.of(calendar_df, wide.get_day_columns(history_df)),
        prices_df,
        ordered=True,
    )
    assert [
        tuple(row)
        for row in fact_df.select(
            "d", "units_sold", "sell_price", "revenue_estimate"
        ).collect()
    ] == [
        ("d_1", 2, None, 0),
        ("d_2", 0, None, 0),
        ("d_3", 4, 2.5, 10),
        ("d_4", 6, 2.5, 15),
    ]


def test_conflicting_prices_do_not_misalign_later_weeks(spark):
    history_df = export(spark, d_1=1, d_2=1, d_3=1)
    calendar_df = table(
        spark,
        [(f"d_{n}", day(n), n, None, None, 0) for n in (1, 2, 3)],
        CALENDAR_SCHEMA,
    )
    prices_df = table(
        spark,
        [("S", "A", 1, 4.0), ("S", "A", 1, 2.0), ("S", "A", 3, 9.0)],
        PRICES_SCHEMA,
    )
    fact_df = wide.daily_fact(
        history_df,
        wide.DayAxis.of(calendar_df, wide.get_day_columns(history_df)),
        prices_df,
    )
    assert column(fact_df, "sell_price") == [2, None, 9]


def test_selects_day_columns_by_position_or_day_number(spark):
    history_df = export(spark, d_1914=1, d_200=1, d_x=1, d_1913=1)
    assert wide.get_last_n_day_columns(history_df, 2) == ["d_x", "d_1913"]
    assert (
        wide.get_last_n_day_columns(history_df, 9)
        == wide.get_last_n_day_columns(history_df, None)
        == wide.get_day_columns(history_df)
    )
    assert wide.days_after(history_df, 1913) == ["d_1914"]


def test_clean_sales_deduplicates_and_fills_null_units_with_zero(spark):
    sales_df = sales(spark, A=[1, None, -2], a=[5])
    assert collect_sorted_tuples(
        clean_sales(sales_df.union(sales_df))
    ) == collect_sorted_tuples(sales(spark, A=[1, 0, -2], a=[5]))


def test_day_sets_preserve_all_dates_in_block_including_pre_epoch(spark):
    day_numbers = [*range(-19_800, -19_650), *range(1, 200, 3)]
    sales_df = sales(
        spark,
        A={n: n % 2 or None for n in day_numbers},
        B=dict.fromkeys(day_numbers, 4),
    )
    assert collect_sorted_tuples(
        deduplicate_by_series(sales_df.union(sales_df))
    ) == collect_sorted_tuples(sales_df)
    existing_df = sales(spark, A=dict.fromkeys(day_numbers[::3], 99))
    new_df = find_new_daily_rows(
        sales_df.union(sales_df),
        existing_df,
        day_literal(day_numbers[0]),
        day_literal(day_numbers[-1]),
    )
    assert collect_sorted_tuples(new_df) == collect_sorted_tuples(
        sales_df.join(existing_df, schemas.SERIES_DATE_KEY, "left_anti")
    )


def test_scope_filter_uses_exact_match(spark):
    assert collect_sorted_tuples(
        filter_by_scope(sales(spark, A=[1], a=[2]), store="S", item="a"), "units_sold"
    ) == [(2,)]


def test_fills_missing_days_through_given_date_or_series_end(spark):
    sparse_df = sales(spark, A={2: 5, 4: 7})
    assert column(fill_missing_days(sparse_df), "units_sold") == [5, 0, 7]
    assert column(fill_missing_days(sparse_df, day_literal(6)), "is_filled") == [
        0,
        1,
        0,
        1,
        1,
    ]


def test_duplicate_calendar_date_does_not_duplicate_sales(spark):
    calendar_df = table(
        spark,
        [
            ("d_10", day(1), 1, None, None, 0),
            ("d_9", day(1), 1, "Fair", "Cultural", None),
        ],
        CALENDAR_SCHEMA,
    )
    joined_df = join_calendar_features(
        sales(spark, A=[1, 2]), calendar_dimension(calendar_df)
    )
    assert collect_sorted_tuples(
        joined_df, "date", "has_event", "is_cultural_event", "snap_nr"
    ) == [
        (day(1), 1, 1, 0),
        (day(2), None, 0, None),
    ]


def test_row_numbers_are_consecutive_across_partitions_of_skewed_group(
    spark, many_tasks
):
    df = spark.range(3000).select(
        (F.col("id") % 10 == 0).alias("rare"),
        (F.col("id") * 7919 % 3001).alias("value"),
    )
    numbered_df = add_row_number(df, ["rare"], "value", "number")
    assert len(numbered_df.inputFiles()) > 4
    assert column(numbered_df, "number", ["rare", "value"]) == [
        *range(1, 2701),
        *range(1, 301),
    ]
