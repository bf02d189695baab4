"""Tests for the physical plan properties that large-scale runs depend on."""

import re

import pytest

from shelfcast.errors import SettingsError
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.operators.profiling import write_and_profile, profile_table
from shelfcast.operators.upserts import upsert
from shelfcast.operators.wide import daily_fact
from shelfcast.queries import accuracy, baselines, demand, replenishment, stock
from shelfcast.queries.catalog import get_all_queries
from shelfcast.queries.dataset import Dataset
from shelfcast.schemas import SERIES_DATE_KEY
from shelfcast.session import get_shuffle_partitions
from tests.builders import sales

pytestmark = pytest.mark.usefixtures("many_tasks")

MODULES_WITH_JOINS = {
    module.__name__ for module in (accuracy, baselines, demand, replenishment, stock)
}
QUERIES_WITH_JOINS = [
    name
    for name, query in get_all_queries().items()
    if query.__module__ in MODULES_WITH_JOINS
]


@pytest.fixture
def plan_of(spark, awkward, capsys):
    def explain(query, mode="simple"):
        df = (
            get_all_queries()[query](spark, awkward)
            if isinstance(query, str)
            else query
        )
        df.explain(mode)
        plan = capsys.readouterr().out
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
        return plan

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "demand_window_features",
        "price_features",
        "fill_missing_days",
        "cutoff_window_stats",
        "weekday_demand_profile",
    ],
)
def test_full_series_are_packed_and_deduplicated_before_shuffle(plan_of, name):
    exploded_plan, packed_plan = plan_of(name).rsplit("Generate", 1)
    assert "Exchange" not in exploded_plan
    assert re.search(r"partial_(bit_or|first)", packed_plan.rsplit("Exchange", 1)[1])


def test_feature_matrix_has_no_shuffle_after_window(plan_of):
    post_window_plan = plan_of("feature_matrix").split("Window")[0]
    assert "Exchange" not in post_window_plan


def test_feature_matrix_uses_single_window_operator(plan_of):
    assert plan_of("feature_matrix").count("Window [") == 1


def test_feature_matrix_has_no_extra_shuffle_with_default_partitions(
    spark, awkward, plan_of
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    assert (
        "Exchange"
        not in plan_of(get_all_queries()["feature_matrix"](session, awkward)).split(
            "Window"
        )[0]
    )


def test_timeline_filters_old_blocks_before_explode(plan_of):
    packed_plan = plan_of("demand_timeline").rsplit("Generate", 1)[1]
    assert (
        packed_plan.index("Filter")
        < packed_plan.index("Window")
        < packed_plan.index("Exchange")
    )


def test_unpivoted_rows_are_never_shuffled(spark, awkward, plan_of):
    dataset = Dataset(spark, awkward)
    plan = plan_of(
        daily_fact(*dataset.history(), dataset.read("sell_prices"), ordered=True)
    )
    assert plan.index("Generate") < plan.index("Exchange")


@pytest.mark.parametrize(
    "name", ["accuracy_by_store", "moving_average_forecast", "policy_scenario_sweep"]
)
def test_scan_pushes_down_date_filter_and_prunes_columns(plan_of, name):
    plan = plan_of(name, "formatted")
    assert re.search(r"PushedFilters: .*GreaterThan(OrEqual)?\(date,", plan)
    assert (
        "ReadSchema: struct<item_id:string,store_id:string,date:date,units_sold:bigint>"
        in plan
    )


@pytest.mark.parametrize(
    ("name", "tables"), [("forecast_errors", 2), ("inventory_ledger", 3)]
)
def test_each_table_is_shuffled_once(plan_of, name, tables):
    assert plan_of(name).count("Exchange") == tables


def test_write_and_profile_adds_no_projection_to_wide_table(spark, awkward, plan_of):
    def write(df):
        assert "Project" not in plan_of(df)
        df.write.format("noop").mode("overwrite").save()

    wide_df = Dataset(spark, awkward).read("unit_history")
    assert write_and_profile(wide_df, write) == [
        row.asDict() for row in profile_table(wide_df).collect()
    ]


def test_key_audit_avoids_sort_merge_join_with_calendar(plan_of):
    assert not re.search(
        r"SortMergeJoin \[(date|wm_yr_wk)#\d+L?\]", plan_of("input_key_audit")
    )


def test_largest_forecast_misses_uses_partial_window_group_limit(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("largest_forecast_misses"))


def test_ranking_uses_top_n_without_single_partition_shuffle(plan_of):
    plan = plan_of("stockout_risk_ranking")
    assert "TakeOrderedAndProject" in plan
    assert "Exchange SinglePartition" not in plan


def test_series_lookup_pushes_filter_down_to_every_scan(plan_of):
    filters = re.findall(
        r"PushedFilters: .*", plan_of("planner_series_lookup", "formatted")
    )
    assert len(filters) == 4
    assert all("EqualTo(item_id" in scan_filters for scan_filters in filters)


def test_small_upsert_does_not_shuffle_existing_rows(spark, plan_of):
    assert "hashpartitioning" not in plan_of(
        upsert(sales(spark, A=[1, 2]), sales(spark, A=[3]))
    )


def test_dataframe_over_size_limit_is_not_broadcast(spark, plan_of):
    right_df = broadcast_if_small(sales(spark, A=[3] * 10), limit_bytes=500)
    assert "SortMergeJoin" in plan_of(
        sales(spark, A=[1, 2]).join(right_df, SERIES_DATE_KEY, "left_anti")
    )


@pytest.mark.parametrize("name", [*QUERIES_WITH_JOINS, "input_key_audit"])
def test_tables_are_not_auto_broadcast_based_on_file_size(
    spark, awkward, plan_of, name
):
    """Spark's default threshold adds no broadcasts beyond the explicit hints, even for these tiny tables."""
    df = get_all_queries()[name](spark, awkward)
    explicit_broadcast_count = plan_of(df.alias("without_threshold")).count(
        "BroadcastExchange"
    )
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (
        plan_of(df.alias("with_threshold")).count("BroadcastExchange")
        == explicit_broadcast_count
    )


def test_shuffle_partitions_use_configured_value_or_scale_with_input_size(
    spark, awkward, monkeypatch
):
    session = spark.newSession()
    df = Dataset(session, awkward).read("daily_units")
    session.conf.set("spark.sql.shuffle.partitions", "200")
    assert get_shuffle_partitions(df) == 200
    session.conf.unset("spark.sql.shuffle.partitions")
    assert get_shuffle_partitions(df) == spark.sparkContext.defaultParallelism
    monkeypatch.setattr("shelfcast.sources.files.size", lambda *_: 2**40)
    assert get_shuffle_partitions(df) == 2**15


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_broadcast_limit_is_read_from_session_config(
    spark, plan_of, limit_broadcasts, limit, join
):
    limit_broadcasts(limit)
    assert join in plan_of(
        spark.range(100).join(broadcast_if_small(spark.range(10)), "id")
    )


def test_rejects_non_numeric_broadcast_limit(spark, limit_broadcasts):
    limit_broadcasts("64m")
    with pytest.raises(SettingsError, match="number of bytes"):
        broadcast_if_small(spark.range(10))
