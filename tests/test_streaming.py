"""Test that streaming jobs match batch results regardless of arrival order or interruptions."""

import random
import re

import pyarrow.parquet as pq
import pytest
from shelfcast.queries import streams_sql
from shelfcast.queries.dataset import Dataset
from shelfcast.settings import Settings, TableSettings
from shelfcast.streaming.feeds import replay_table
from shelfcast.streaming.forecasts import MovingAverage
from shelfcast.streaming.job import DeduplicatedDailyLog
from shelfcast.streaming.sales import ActualsMerge, WeeklyStoreTotals
from shelfcast.streaming.stock import StockBalance
from tests.builders import column, policy, sales, collect_sorted_tuples
from tests.comparison import assert_tables_equal, run_sql

SOURCES = {"actuals_merge": "late_actuals", "stock_alerts": "stock_days"}
ALWAYS_COMPACT_SETTINGS = Settings(tables=TableSettings(max_layers=1, series_buckets=2))


class SimulatedCrash(Exception):
    pass


def fail_once(monkeypatch, target, method_name, after):
    """Make the next call to ``method_name`` raise ``SimulatedCrash``, before or after the original method runs."""
    original = getattr(target, method_name)

    def crash(*args):
        monkeypatch.setattr(target, method_name, original)
        if after:
            original(*args)
        raise SimulatedCrash

    monkeypatch.setattr(target, method_name, crash)


def test_compacting_corrections_preserves_rows(spark, awkward, tmp_path):
    dataset = Dataset(spark, awkward)
    job = ActualsMerge(
        spark, str(tmp_path), dataset.sales(), ALWAYS_COMPACT_SETTINGS.tables
    )
    merged_df = job.catch_up(
        replay_table(spark, dataset.path("late_actuals"), job.input_schema)
    )
    assert job.units.versions() == [0, 1, 2, 3]
    assert f"{job.units.path}/version=1/rows" in job.units.superseded_folders()
    assert_tables_equal(
        merged_df.toArrow(), run_sql(awkward, streams_sql.STREAM_ACTUALS_MERGE)
    )


def test_in_order_batches_resume_from_stored_balance(spark, tmp_path):
    units_by_day = dict(enumerate([3, 3, 5, 2, 4, 0, 1, 1, 2, 6], 1))
    batch_job, incremental_job = (
        StockBalance(spark, str(tmp_path / name), policy(spark, 4, 10))
        for name in ("once", "steps")
    )
    batch_job.apply(sales(spark, A=units_by_day), 1)
    for version, day_numbers in enumerate([range(1, 4), range(4, 11)], 1):
        incremental_job.apply(
            sales(spark, A={n: units_by_day[n] for n in day_numbers}), version
        )
    assert collect_sorted_tuples(incremental_job.result()) == collect_sorted_tuples(
        batch_job.result()
    )
    assert collect_sorted_tuples(incremental_job.result())[0][3:] == (0, 6, 10, 6, 2)


def test_replay_runs_multiple_batches_and_stores_late_rows_separately(
    spark, awkward, tmp_path
):
    job = WeeklyStoreTotals(spark, str(tmp_path))
    totals_df = job.catch_up(
        replay_table(spark, f"{awkward}/daily_units.parquet", job.input_schema)
    )
    assert job.totals.versions() == [1, 2, 3]
    assert (
        job.late_reports.read().count()
        == sum(row.late_rows for row in totals_df.collect())
        > 0
    )


def test_input_file_count_stays_bounded_over_fifty_batches(spark, tmp_path):
    log = DeduplicatedDailyLog(
        spark, str(tmp_path), TableSettings(max_layers=5, series_buckets=2)
    )
    file_counts = []
    for version in range(1, 51):
        batch_df = sales(
            spark, **dict.fromkeys("ABCD", {3 * version: version})
        ).coalesce(1)
        file_counts.append(len(log.first_deliveries(batch_df).inputFiles()))
        log.append(batch_df, version)
    assert max(file_counts[25:]) <= max(file_counts[:25]) < 10
    replayed_df = log.rows_of(sales(spark, A=[0]).select("item_id", "store_id"))
    assert column(replayed_df, "units_sold") == list(range(1, 51))
    assert len(replayed_df.inputFiles()) < len(log.read().inputFiles())


def test_batch_writes_state_only_for_updated_series(spark, tmp_path):
    job = MovingAverage(spark, str(tmp_path))
    job.apply(sales(spark, A=[1, 3], B=[5]), 1)
    job.apply(sales(spark, A={3: 8}), 2)
    assert collect_sorted_tuples(job.result(), "item_id", "predicted_units") == [
        ("A", 4),
        ("B", 5),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{job.averages.path}/version=2/rows"), "item_id"
    ) == [("A",)]


def test_series_with_late_arriving_policy_is_replayed_from_first_day(spark, tmp_path):
    policy_df = policy(spark, 4, 10)
    StockBalance(spark, str(tmp_path), policy_df.limit(0)).apply(
        sales(spark, A=[3, 1]), 1
    )
    job = StockBalance(spark, str(tmp_path), policy_df)
    assert job.result().count() == 0
    job.apply(sales(spark, A={3: 1}), 2)
    assert collect_sorted_tuples(job.result(), "closing_inventory", "total_days") == [
        (5, 3)
    ]


def test_late_data_replays_from_affected_month_and_matches_full_replay(
    spark, tmp_path, monkeypatch
):
    """Day 330 (November) arrives ten days late. A has daily rows since January; B has no other November rows."""
    rng, policy_df = random.Random(8), policy(spark, 20, 60)
    policy_df = policy_df.union(policy_df.replace("A", "B", "item_id"))
    days = {"A": range(1, 341), "B": [*range(1, 200), 330, 339]}
    units = {
        item: {n: rng.randint(0, 9) for n in day_numbers}
        for item, day_numbers in days.items()
    }
    batch_job, job = (
        StockBalance(
            spark,
            str(tmp_path / name),
            policy_df,
            tables=ALWAYS_COMPACT_SETTINGS.tables,
        )
        for name in "ab"
    )
    batch_job.apply(sales(spark, **units), 1)
    late_units = {
        item: {330: units_by_day.pop(330)} for item, units_by_day in units.items()
    }
    job.apply(sales(spark, **units), 1)

    original_rows_of = job.sales.rows_of
    replayed_dfs = []
    monkeypatch.setattr(
        job.sales,
        "rows_of",
        lambda *args: replayed_dfs.append(original_rows_of(*args)) or replayed_dfs[-1],
    )
    job.apply(sales(spark, **late_units), 2)
    assert set(re.findall(r"month_id-(\d+)", str(replayed_dfs[0].inputFiles()))) == {
        "202411",
        "202412",
    }
    assert collect_sorted_tuples(job.balances.read()) == collect_sorted_tuples(
        batch_job.balances.read()
    )
