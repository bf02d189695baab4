"""Scratch storage in the shared checkpoint directory, which survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import SettingsError
from shelfcast.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_temp_dirs: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a session that runs on one machine may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    root_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise SettingsError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root_dir = tempfile.mkdtemp(prefix="shelfcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root_dir)
    return root_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, label: str, scoped: bool = True) -> str:
    """Create a scratch directory that is deleted on application exit or, if ``scoped``, on ``working_scope`` exit."""
    temp_dir = new_scratch_path(spark, label)
    fs, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if scoped:
        _scoped_temp_dirs.get([]).append(temp_dir)
    return temp_dir


@contextmanager
def working_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scoped temporary directories on exit, so long-running streams do not accumulate them."""
    temp_dirs: list[str] = []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            fs, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def materialize(rows: DataFrame, label: str, scoped: bool = True) -> DataFrame:
    """Materialize ``rows`` as a temporary table to truncate lineage and give joins accurate size statistics."""
    return _write_and_reload(rows, create_temp_dir(rows.sparkSession, label, scoped))


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate temporary tables it created."""
    temp_dir = create_temp_dir(spark, label)
    with working_scope(spark):
        return _write_and_reload(build_df(), temp_dir)


def _write_and_reload(rows: DataFrame, temp_dir: str) -> DataFrame:
    rows.write.parquet(f"{temp_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{temp_dir}/rows")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage while preserving partitioning and the sort order within partitions."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()
