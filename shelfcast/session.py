"""SparkSession setup for the CLI, and partition and codegen tuning based on input size."""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources import files

# Adaptive query execution (AQE) broadcasts a join side only once its runtime size is known. Otherwise it splits
# skewed partitions (a hot store, item or file), even if that adds a shuffle downstream.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# 32 MiB of Parquet holds a few million daily rows. Table size is estimated from a sample of up to 50 files.
_FILE_BYTES_PER_TASK = 32 * 2**20
_MEASURED_FILES = 50

# Sorting this many daily rows takes 100 to 300 MB, depending on row width.
_SORTED_ROWS_PER_TASK = 1_000_000

# Aggregating this many daily rows takes up to 200 MB. Every table read estimates a row count, so sample few files.
_SCANNED_ROWS_PER_TASK = 1_000_000
_FILES_MEASURED_ON_OPENING = 8
_LEAST_SPLITS = "spark.sql.files.minPartitionNum"

CODEGEN_MODE = "spark.sql.codegen.factoryMode"

# At this column count or above, codegen is only worth its compilation cost if each core gets this much input.
WIDE_COLUMNS = 500
_CODEGEN_BYTES_PER_CORE = 8 * 2**20


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**SESSION_DEFAULTS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the configured shuffle partition count, or derive one from input size (at least the default parallelism).

    Use this to repartition explicitly before exploding compact rows. AQE would size partitions from the unexpanded
    data and leave the downstream work to only a few tasks.
    """
    spark = rows.sparkSession
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    if configured and configured.isdecimal():
        return int(configured)
    return max(
        spark.sparkContext.defaultParallelism,
        _estimate_input_bytes(rows) // _FILE_BYTES_PER_TASK,
    )


def get_sort_partitions(rows: DataFrame) -> int:
    """Return ``get_shuffle_partitions``, scaled up if a task would otherwise sort over a million input rows.

    File size is a poor proxy here, since a stored daily row takes from under one byte to dozens. The count is scaled
    by a whole multiple so that the last wave of tasks leaves no cores idle.
    """
    min_partitions = get_shuffle_partitions(rows)
    return min_partitions * max(
        1,
        math.ceil(estimate_input_rows(rows) / (min_partitions * _SORTED_ROWS_PER_TASK)),
    )


def read_with_small_partitions(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Load a Parquet table with ``read``, in partitions of about a million rows where its row groups allow.

    Spark splits files by size in bytes, which can give one task tens of millions of daily rows to aggregate or sort
    for a shuffle. The split count is a session-level setting, so large tables are read in a separate session.
    """
    df = read(spark)
    num_partitions = math.ceil(
        estimate_input_rows(df, _FILES_MEASURED_ON_OPENING) / _SCANNED_ROWS_PER_TASK
    )
    if num_partitions <= int(
        spark.conf.get(_LEAST_SPLITS, None) or spark.sparkContext.defaultParallelism
    ):
        return df
    scan_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        _LEAST_SPLITS: str(num_partitions),
    }.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    # Keep the result in the caller's session: a union uses its left side's session, and the empty side is pruned.
    return df.filter(F.lit(False)).union(read(scan_session))


@contextmanager
def codegen_suited_to(source: DataFrame) -> Iterator[None]:
    """Use interpreted projections instead of codegen for this thread's jobs if ``source`` is small and very wide.

    Spark generates code for every column, and with thousands of columns JIT compilation takes seconds. Only tasks
    see the setting, so stages with few columns still use whole-stage codegen. Results are unaffected.
    """
    sc = source.sparkSession.sparkContext
    previous_mode = sc.getLocalProperty(CODEGEN_MODE)
    is_wide = len(source.columns) >= WIDE_COLUMNS
    if (
        is_wide
        and _estimate_input_bytes(source)
        < _CODEGEN_BYTES_PER_CORE * sc.defaultParallelism
    ):
        sc.setLocalProperty(CODEGEN_MODE, "NO_CODEGEN")
    try:
        yield
    finally:
        sc.setLocalProperty(CODEGEN_MODE, previous_mode)


def estimate_input_rows(
    rows: DataFrame, max_sampled_files: int = _MEASURED_FILES
) -> int:
    """Estimate the total row count of the Parquet input files of ``rows`` from a sample of their footers."""

    def count_file_rows(spark: SparkSession, path: str) -> int:
        return files.count_parquet_rows(spark, path) if path.endswith(".parquet") else 0

    return _estimate_input_total(rows, count_file_rows, max_sampled_files)


def _estimate_input_bytes(rows: DataFrame) -> int:
    return _estimate_input_total(rows, files.size, _MEASURED_FILES)


def _estimate_input_total(
    rows: DataFrame,
    measure_file: Callable[[SparkSession, str], int],
    max_sampled_files: int,
) -> int:
    paths = sorted(rows.inputFiles())
    step = len(paths) // max_sampled_files + 1
    return step * sum(
        measure_file(rows.sparkSession, unquote(path)) for path in paths[::step]
    )
