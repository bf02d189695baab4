"""CSV I/O with headers that preserves text exactly: no trimming, doubled quotes, and only empty fields read as null."""

import csv
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StringType, StructField, StructType

from shelfcast.errors import MissingInputError
from shelfcast.session import codegen_suited_to
from shelfcast.sources import files
from shelfcast.sources.tables import require_columns

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV part files, each with a header. Sort order is preserved across the files."""
    with codegen_suited_to(df):
        df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header line of a file or directory, rejecting empty or duplicate names."""
    if not files.exists(spark, path):
        raise MissingInputError(f"required file {path} does not exist")
    header_row = spark.read.text(path).filter("trim(value) != ''").first()
    columns = next(csv.reader([header_row.value])) if header_row else []
    if invalid_names := [
        name
        for name, count in Counter(map(str.lower, columns)).items()
        if count > 1 or not name
    ]:
        raise MissingInputError(
            f"{path} has empty or repeated column names: {', '.join(map(repr, invalid_names))}"
        )
    return columns


def read_csv(
    spark: SparkSession,
    path: str,
    get_type: Callable[[str], DataType],
    required_columns: Iterable[str],
    multiline: bool = False,
) -> DataFrame:
    """Read a plain or compressed CSV file or directory, looking up each column's type by its header name.

    There is no schema inference, so the data is scanned once. The read fails if a value cannot be parsed as its
    column's type or if the part files have different headers.
    """
    header = read_header(spark, path)
    require_columns(header, required_columns, path)
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, mode="FAILFAST", enforceSchema=False
    )
    return reader.schema(
        StructType([StructField(name, get_type(name)) for name in header])
    ).csv(path)


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from a report written by ``write_csv``."""
    column_types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    return read_csv(
        spark,
        path,
        lambda name: column_types.get(name, StringType()),
        column_types,
        multiline=True,
    ).select(*column_types)
