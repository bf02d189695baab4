"""Run iterative computations in one barrier stage, where tasks keep their rows in memory and all-reduce their results.

Running one job per pass would relaunch the tasks and copy every row to them again. Arrays are exchanged through files
in the shared directory, because ``BarrierTaskContext.allGather`` takes one second per call.
"""

import logging
import os
import time
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import TypeVar

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark import RDD, BarrierTaskContext
from pyspark.sql import SparkSession

from shelfcast.sources import files
from shelfcast.sources.scratch import create_temp_dir, working_scope

logger = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

# Takes one task's float64 array and returns the element-wise sum across all tasks.
AllReduceFn = Callable[[np.ndarray], np.ndarray]

# Limit the task count, since each all-reduce makes every task open two files from every other task.
_MAX_TASKS = 128

_POLL_SECONDS = 0.0005
_MAX_WAIT_SECONDS = 1800


def run_barrier_stage(
    spark: SparkSession,
    rdd: RDD[Item],
    partition_fn: Callable[[Iterable[Item], AllReduceFn], Result],
) -> Result | None:
    """Run ``partition_fn`` on all partitions concurrently.

    Every task must make the same sequence of all-reduce calls and return the same result.

    Returns None if the tasks cannot all be scheduled at once, if a task does not have the shared directory mounted, or
    if a task fails, which Spark does not retry in a barrier stage. The caller must then fall back to regular jobs.
    """
    if rdd.getNumPartitions() > min(_count_barrier_slots(spark), _MAX_TASKS):
        return None
    with working_scope(spark):
        shared_dir = files.mounted_path(spark, create_temp_dir(spark, "sums"))
        if shared_dir is None:
            return None

        def run_task(partition: Iterable[Item]) -> list[Result]:
            context = BarrierTaskContext.get()
            attempt_ids = context.allGather(
                str(context.taskAttemptId()) if os.access(shared_dir, os.W_OK) else ""
            )
            if not all(attempt_ids):
                return []
            result = partition_fn(
                partition,
                _AllReducer(
                    Path(shared_dir), attempt_ids, context.partitionId()
                ).add_up,
            )
            return [result] if context.partitionId() == 0 else []

        try:
            return next(iter(rdd.barrier().mapPartitions(run_task).collect()), None)
        except Py4JJavaError as error:
            # Only the error message distinguishes a failed barrier stage from a cancelled job.
            reason = error.java_exception.getMessage() or ""
            if "barrier" not in reason:
                raise
            logger.warning("tasks could not be kept in step: %s", reason)
            return None


def _count_barrier_slots(spark: SparkSession) -> int:
    """Return the maximum number of tasks in a barrier stage, or 0 under dynamic allocation, where Spark runs none."""
    if (
        spark.sparkContext.getConf()
        .get("spark.dynamicAllocation.enabled", "false")
        .lower()
        == "true"
    ):
        return 0
    context = spark._jsc.sc()
    return context.maxNumConcurrentTasks(
        context.resourceProfileManager().defaultResourceProfile()
    )


class _AllReducer:
    """File-based all-reduce: each task sums one slice of all arrays (reduce-scatter), then reads the rest (all-gather)."""

    def __init__(self, shared_dir: Path, attempt_ids: list[str], place: int) -> None:
        self.folder = shared_dir
        self.attempts = attempt_ids
        self.place = place
        self.step, self.last_written = 0, None

    def add_up(self, local_array: np.ndarray) -> np.ndarray:
        start, end = (
            local_array.size * rank // len(self.attempts)
            for rank in (self.place, self.place + 1)
        )
        slice_sum = sum(
            np.fromfile(path, count=end - start, offset=start * local_array.itemsize)
            for path in self._swap(local_array)
        )
        return np.concatenate(
            [np.fromfile(path) for path in self._swap(slice_sum)]
        ).reshape(local_array.shape)

    def _swap(self, local_array: np.ndarray) -> list[Path]:
        """Publish this task's array, wait for all other tasks to publish theirs, and return the file paths.

        By then every task has read the previous step's files, so this task can safely delete its previous one.
        """
        self.step += 1
        paths = [
            self.folder / f"{self.step}-{attempt_id}" for attempt_id in self.attempts
        ]
        temp_path = paths[self.place].with_suffix(".pending")
        local_array.tofile(temp_path)
        published_path = temp_path.rename(paths[self.place])
        start_time = time.monotonic()
        while not {path.name for path in paths} <= set(os.listdir(self.folder)):
            elapsed = time.monotonic() - start_time
            if elapsed > _MAX_WAIT_SECONDS:
                raise TimeoutError(
                    f"not all tasks have left their sums in {self.folder}"
                )
            time.sleep(_POLL_SECONDS + elapsed / 50)
        if self.last_written:
            self.last_written.unlink()
        self.last_written = published_path
        return paths
