"""Updating a large table must not shuffle the whole table."""

import pytest

from shelfcast.operators.joins import join_changes
from shelfcast.sources.scratch import materialize
from tests.builders import sales, collect_sorted_tuples


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_join_changes_shuffles_only_candidate_rows(
    spark, limit_broadcasts, monkeypatch, how
):
    target_df = spark.range(5000).selectExpr(
        "id as units", "nullif(id div 2, 9) as code"
    )
    changes_df = spark.range(100).selectExpr(
        "int(nullif(id div 2 * 9, 0)) as code", "id as change"
    )
    expected = collect_sorted_tuples(target_df.join(changes_df, "code", how))
    original_repartition = type(target_df).repartition
    shuffled_row_counts = []

    def repartition_spy(df, *args):
        shuffled_row_counts.append(df.count())
        return original_repartition(df, *args)

    limit_broadcasts(1000)
    monkeypatch.setattr(type(target_df), "repartition", repartition_spy)
    assert (
        collect_sorted_tuples(join_changes(target_df, changes_df, ["code"], how))
        == expected
    )
    assert 100 <= max(shuffled_row_counts) < 250
