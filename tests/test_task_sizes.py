"""Test that the number of rows sorted per task stays bounded as tables grow."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from shelfcast import session
from shelfcast.operators import day_sets
from shelfcast.operators.day_sets import deduplicate_by_series
from shelfcast.operators.upserts import upsert
from shelfcast.queries.catalog import get_all_queries
from shelfcast.queries.dataset import Dataset
from shelfcast.sources.scratch import materialize
from tests import awkward_chain
from tests.builders import sales, collect_sorted_tuples


@pytest.fixture
def stored(spark, monkeypatch):
    monkeypatch.setattr(session, "_SORTED_ROWS_PER_TASK", 100, raising=False)
    return materialize(
        sales(spark, **{f"I{i}": [1, 2, 3] for i in range(800)}), "sales"
    )


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_deduplication_scales_partitions_beyond_configured_count(stored):
    assert get_max_partition_rows(deduplicate_by_series(stored)) < 200
    assert collect_sorted_tuples(
        deduplicate_by_series(stored)
    ) == collect_sorted_tuples(stored)


@pytest.mark.parametrize(
    "name",
    [
        "reorder_point_coverage",
        "discount_demand_uplift",
        "demand_window_features",
        "fill_missing_days",
        "approx_lead_time_demand",
        "series_tail",
        "demand_timeline",
        "price_features",
    ],
)
def test_window_shuffle_partitions_scale_with_input_rows(
    spark, awkward, monkeypatch, capsys, name
):
    row_count = Dataset(spark, awkward).read("daily_units").count()
    monkeypatch.setattr(
        session, "_SORTED_ROWS_PER_TASK", row_count // 20, raising=False
    )
    get_all_queries()[name](spark, awkward).explain()
    window_subplan = capsys.readouterr().out.split("Window", 1)[1]
    assert (
        re.search(r"Exchange hashpartitioning\(.*, (\d+)\)", window_subplan)[1] == "24"
    )


@pytest.fixture
def filed(spark, tmp_path, monkeypatch):
    """Build a dataset with four ``daily_units`` files per core, each sized for one scan task."""
    monkeypatch.setattr(session, "_SCANNED_ROWS_PER_TASK", 100, raising=False)
    file_count = 4 * spark.sparkContext.defaultParallelism
    awkward_chain.write(tmp_path)
    daily_units_df = spark.range(100 * file_count, numPartitions=file_count).selectExpr(
        "concat('I', id div 100) as item_id",
        *[f"'S' as {name}" for name in ("store_id", "state_id", "cat_id", "dept_id")],
        "date_add(date'2024-01-01', int(id % 100)) as date",
        "id % 7 as units_sold",
        "2d as sell_price",
    )
    daily_units_df.write.mode("overwrite").parquet(f"{tmp_path}/daily_units.parquet")
    return Dataset(spark, str(tmp_path))


def test_scan_splits_by_row_count_and_preserves_session_config(spark, filed):
    conf_before = spark.conf.getAll
    daily_units_df = filed.read("daily_units")
    assert get_max_partition_rows(daily_units_df) == 100
    assert spark.conf.getAll == conf_before
    daily_units_df.createOrReplaceTempView("filed_feed")
    assert collect_sorted_tuples(spark.table("filed_feed")) == collect_sorted_tuples(
        spark.read.parquet(filed.path("daily_units"))
    )
    assert spark.catalog.dropTempView("filed_feed")


def test_split_scan_preserves_predicate_pushdown_and_column_pruning(filed, capsys):
    filed.read("daily_units").filter("date > date'2024-02-01'").select("date").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert re.search(r"PushedFilters: .*GreaterThan\(date,", plan)
    assert "ReadSchema: struct<date:date>" in plan
    assert "Union" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "reorder_point_coverage",
        "monitor_feature_drift",
        "stream_actuals_merge",
        "discount_demand_uplift",
        "demand_window_features",
        "fill_missing_days",
        "approx_lead_time_demand",
        "price_features",
        "demand_timeline",
    ],
)
def test_aggregation_respects_row_limit_per_scan_task(spark, filed, monkeypatch, name):
    original_collapse = day_sets._collapse
    task_counts = []

    def collapse_spy(df):
        task_counts.append(count_scan_tasks(original_collapse(df)))
        return original_collapse(df)

    monkeypatch.setattr(day_sets, "_collapse", collapse_spy)
    get_all_queries()[name](spark, filed.folder)
    assert task_counts == [4 * spark.sparkContext.defaultParallelism]


def count_scan_tasks(df):
    """Collect ``df`` and return the number of tasks in its first stage."""
    sc = df.sparkSession.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    df.collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    return tracker.getStageInfo(
        min(tracker.getJobInfo(min(tracker.getJobIdsForGroup(job_group))).stageIds)
    ).numTasks
