"""Helpers for reading and writing plain Parquet tables."""

import secrets
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import MissingInputError
from shelfcast.functions.columns import array_literal
from shelfcast.session import codegen_suited_to, read_with_small_partitions
from shelfcast.sources import files

# Date columns that other tools often store as timestamps or strings.
_DATE_COLUMNS = ("date", "forecast_date", "train_cutoff")


def require_columns(
    columns: Iterable[str], required_columns: Iterable[str], path: str
) -> None:
    missing = sorted(set(required_columns) - set(columns))
    if missing:
        raise MissingInputError(
            f"{path} lacks the required column(s) {', '.join(missing)}"
        )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a required table, casting its date columns to ``date``."""
    if not files.exists(spark, path):
        raise MissingInputError(f"required table {path} does not exist")
    df = read_with_small_partitions(spark, lambda session: session.read.parquet(path))
    columns_to_cast = [
        name for name, dtype in df.dtypes if name in _DATE_COLUMNS and dtype != "date"
    ]
    return (
        df.withColumns({name: F.col(name).cast("date") for name in columns_to_cast})
        if columns_to_cast
        else df
    )


def read_optional_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table, or return an empty DataFrame with ``schema`` if it is missing. An unreadable table still fails."""
    return (
        read_table(spark, path)
        if files.exists(spark, path)
        else create_empty_table(spark, schema)
    )


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).filter(F.lit(False))


def create_literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so it needs one task and no Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(array_literal(rows, f"struct<{schema}>"))
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads the written data."""
    with codegen_suited_to(df):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Append rows to a table, using the session's compression codec by default.

    Each append stages its files under a random attempt ID. With the default ID, it would also commit
    task output left behind by an interrupted append.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    df.write.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
        path, "append", compression=compression
    )
