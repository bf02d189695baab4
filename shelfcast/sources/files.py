"""Path and small-file utilities built on the Hadoop FileSystem API."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark creates this marker in an output directory if and only if the write has completed.
SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path for ``path``, or None if it is only accessible through Hadoop."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_child_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted names in ``folder`` that start with ``prefix``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_parquet_rows(spark: SparkSession, path: str) -> int:
    """Return the row count from a Parquet file's footer."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    parquet = spark._jvm.org.apache.parquet
    hadoop_conf = fs.getConf()
    input_file = parquet.hadoop.util.HadoopInputFile.fromPath(hadoop_path, hadoop_conf)
    options = parquet.HadoopReadOptions.builder(hadoop_conf, hadoop_path).build()
    with closing(parquet.hadoop.ParquetFileReader.open(input_file, options)) as reader:
        return reader.getRecordCount()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file. The write is not atomic, so a crash may leave the file truncated."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small new file atomically by writing a temporary file and renaming it."""
    write_text(spark, f"{path}.pending", text)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.rename(resolve_hadoop_path(spark, f"{path}.pending")[1], hadoop_path):
        raise OSError(f"cannot publish {path}")
