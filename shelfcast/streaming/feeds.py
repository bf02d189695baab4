"""Parquet file sources for Structured Streaming."""

import math
import time

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files
from shelfcast.sources.scratch import create_temp_dir

_ROWS_PER_REPLAY_FILE = 250_000


def read_file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving files from a landing directory."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def replay_table(
    spark: SparkSession, path: str, schema: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of about ``num_batches`` micro-batches to backfill a job.

    A micro-batch consists of whole files, so a table with too few files is first copied into smaller ones.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < max(num_batches, 2):
        path = f"{create_temp_dir(spark, 'replay')}/rows"
        rows_per_file = min(math.ceil(df.count() / num_batches), _ROWS_PER_REPLAY_FILE)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        _set_mtimes_in_name_order(spark, path)
        df = spark.read.schema(schema).parquet(path)
    return read_file_stream(
        spark, path, schema, max(1, round(len(df.inputFiles()) / num_batches))
    )


def _set_mtimes_in_name_order(spark: SparkSession, table_dir: str) -> None:
    """Set part-file modification times to preserve stored row order, since file streams read the oldest files first."""
    now = time.time()
    for age_seconds, name in enumerate(
        reversed(files.list_child_names(spark, table_dir, "part-"))
    ):
        fs, part_path = files.resolve_hadoop_path(spark, f"{table_dir}/{name}")
        fs.setTimes(part_path, int(1000 * (now - age_seconds)), -1)
