"""Tests for all-reduce sums across the tasks of a single barrier stage."""

from pathlib import Path

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError

from shelfcast.models.lockstep import run_barrier_stage
from shelfcast.sources import files
from shelfcast.sources.scratch import get_scratch_root


def make_one_task_per_element_rdd(spark, beyond_cores=0):
    num_tasks = spark.sparkContext.defaultParallelism + beyond_cores
    return spark.sparkContext.parallelize(range(1, num_tasks + 1), num_tasks)


def test_all_reduce_returns_sums_to_every_task_and_cleans_up_files(spark):
    rdd = make_one_task_per_element_rdd(spark)
    scratch_dir = Path(files.mounted_path(spark, get_scratch_root(spark)))
    total = rdd.sum()

    def run_task(partition, all_reduce):
        (multiplier,) = partition
        for width in range(1, 40):
            values = np.arange(3.0 * width).reshape(3, width).T
            assert np.array_equal(all_reduce(multiplier * values), total * values)
        return len(list(scratch_dir.glob("sums-*/*")))

    assert 0 < run_barrier_stage(spark, rdd, run_task) <= 2 * rdd.getNumPartitions()
    assert not list(scratch_dir.glob("sums-*"))


def test_stage_is_skipped_when_tasks_exceed_cores(spark):
    assert (
        run_barrier_stage(
            spark,
            make_one_task_per_element_rdd(spark, beyond_cores=1),
            lambda *_: "ran",
        )
        is None
    )


def test_stage_is_skipped_when_scratch_dir_is_unreachable(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(files, "mounted_path", lambda *_: str(tmp_path / "unmounted"))
    assert (
        run_barrier_stage(spark, make_one_task_per_element_rdd(spark), lambda *_: "ran")
        is None
    )


def test_task_failure_does_not_block_other_tasks(spark, caplog):
    def run_task(partition, all_reduce):
        if list(partition) == [1]:
            raise ValueError("the first task failed")
        return all_reduce(np.ones(4))

    assert (
        run_barrier_stage(spark, make_one_task_per_element_rdd(spark), run_task) is None
    )
    assert "the first task failed" in caplog.text
    assert run_barrier_stage(
        spark,
        make_one_task_per_element_rdd(spark),
        lambda partition, _: list(partition),
    ) == [1]


def test_cancelled_job_raises_instead_of_falling_back(spark):
    sc = spark.sparkContext
    sc._jsc.sc().cancelJobGroupAndFutureJobs("unwanted")
    sc.setLocalProperty("spark.jobGroup.id", "unwanted")
    try:
        with pytest.raises(Py4JJavaError, match="cancelled"):
            run_barrier_stage(
                spark, make_one_task_per_element_rdd(spark), lambda *_: "ran"
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
