"""Row numbering, running totals and top-N queries that avoid moving a whole table or group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import broadcast_if_small
from shelfcast.sources.scratch import materialize


def _materialize_sort_positions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-sort ``df`` and add each row's partition ID (``block``) and monotonically increasing ID (``place``).

    The result is materialized so that task retries cannot change the IDs.
    """
    position_cols = {
        "block": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_cols), "sorted")


def add_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``order_by``, which must be unique within the group.

    Large groups span multiple partitions, and the window processes only one count per partition and group.
    """
    indexed = _materialize_sort_positions(df, [*group_cols, order_by])
    counts = indexed.groupBy(*group_cols, "block").agg(
        F.count("*").alias("size"), F.max("place").alias("last_place")
    )
    running_count = F.sum("size").over(Window.partitionBy(*group_cols).orderBy("block"))
    offsets = counts.select(
        *group_cols, "block", (running_count - F.col("last_place")).alias("shift")
    )
    row_num = (F.col("place") + F.col("shift")).cast("int")
    return indexed.join(broadcast_if_small(offsets), [*group_cols, "block"]).select(
        *df.columns, row_num.alias(output_col)
    )


def add_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add a 1-based ``rank``, the exclusive running sum ``total_before`` and the grand ``total`` of ``value_col``.

    ``order_by`` must be unique. Only one row per partition goes through the global window and is broadcast.
    """
    indexed = _materialize_sort_positions(df, order_by)
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    partition_totals = indexed.groupBy("block").agg(
        F.count("*").alias("size"), F.sum(value_col).alias("sum")
    )
    offsets = partition_totals.select(
        "block",
        F.zeroifnull(F.sum("size").over(preceding_window.orderBy("block"))).alias(
            "rows_before"
        ),
        F.zeroifnull(F.sum("sum").over(preceding_window.orderBy("block"))).alias(
            "sum_before"
        ),
        F.sum("sum").over(Window.partitionBy()).alias("total"),
    )
    partition_window = preceding_window.partitionBy("block").orderBy("place")
    return indexed.join(F.broadcast(offsets), "block").select(
        *df.columns,
        (F.col("rows_before") + F.count("*").over(partition_window) + 1).alias("rank"),
        (
            F.col("sum_before") + F.zeroifnull(F.sum(value_col).over(partition_window))
        ).alias("total_before"),
        "total",
    )


def get_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a 1-based rank in ``rank_col``.

    Each task emits only its local top ``n``. The limit produces a single partition, so row IDs are consecutive from 0.
    """
    top_rows = df.orderBy(*order_by).limit(n).sortWithinPartitions(*order_by)
    return top_rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias(rank_col), "*"
    )


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order_by``, with a 1-based rank in ``rank_col``.

    Spark applies the limit in every task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so a skewed group shuffles few rows.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)
