"""Selecting the latest rows of each series must not explode its full history."""

import pytest

from shelfcast.operators.daily import series_tail
from shelfcast.operators.day_sets import (
    deduplicate_by_series,
    deduplicate_recent_by_series,
)
from tests.builders import sales, collect_sorted_tuples


@pytest.mark.parametrize("count", [1, 56, 130])
def test_deduplicate_recent_keeps_full_tail_with_bounded_extra_rows(spark, count):
    sales_df = sales(
        spark,
        dense=[n % 5 for n in range(900)],
        sparse={n * n: n % 2 for n in range(70)},
        short=[None, 2],
    )
    recent_df = deduplicate_recent_by_series(sales_df.union(sales_df), count)
    assert collect_sorted_tuples(
        series_tail(recent_df, count)
    ) == collect_sorted_tuples(series_tail(deduplicate_by_series(sales_df), count))
    assert recent_df.filter("item_id = 'dense'").count() < count + 64
