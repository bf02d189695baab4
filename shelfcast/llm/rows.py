"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import broadcast_if_small, hint_sort_merge
from shelfcast.sources.scratch import materialize


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id.

    Rows with a null id are dropped, since no result could reference them. Among duplicates, the row with the greatest
    ``content_col`` is kept, with ties broken by the other columns. Duplicates are detected from the id column alone.
    If the duplicate ids are small enough to broadcast, only their rows are shuffled.
    """
    valid_df = df.filter(F.col(key).isNotNull())
    duplicate_ids = (
        valid_df.groupBy(F.col(key).alias("repeated_id"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    if not duplicate_ids.count():
        return valid_df
    ids = broadcast_if_small(materialize(duplicate_ids, "repeated-ids"))
    is_duplicate = valid_df[key] == ids.repeated_id
    max_row = F.max_by(F.struct("*"), F.struct(content_col, F.to_json(F.struct("*"))))
    deduped_df = (
        valid_df.join(ids, is_duplicate, "left_semi")
        .groupBy(key)
        .agg(max_row.alias("row"))
        .select("row.*")
    )
    return valid_df.join(ids, is_duplicate, "left_anti").union(deduped_df)


def select_document_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra text columns, deduplicated by id. Null texts become empty strings."""
    text_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("text", *extra_cols)
    ]
    return deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), *text_cols))


def exclude_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` and anti-join with ``ids``, a materialized single-column table. The schema is unchanged."""
    deduped_df = deduplicate_by_id(docs)
    excluded_ids = ids.toDF("dropped_id")
    return deduped_df.join(
        broadcast_if_small(excluded_ids),
        deduped_df.doc_id == excluded_ids.dropped_id,
        "left_anti",
    )


def hash_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample the ``size`` rows with the lowest key hash (``draw``). A pre-filter limits the sort to about 2x that."""
    fraction = (2 * size + 100) / max(df.count(), 1)
    hashed_df = df.withColumn("draw", F.xxhash64(key, F.lit(seed)))
    return (
        hashed_df.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction)
        .orderBy("draw")
        .limit(size)
    )


def join_summary(
    df: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, with a ``summary`` that has one row per key.

    The summary is materialized first, and broadcast if it is small. Otherwise AQE splits skewed partitions across
    tasks, which it could not do with the aggregation in the same stage as the join.
    """
    return df.join(broadcast_if_small(materialize(summary, "summary")), key, how)


def with_exclusive_cumsum(
    df: DataFrame,
    group_col: str,
    block_col: str,
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of each group, without shuffling a whole group to one task.

    ``block_col`` subdivides each group and must be non-decreasing in ``order_by`` order. Neither it nor ``group_col``
    may be null. Rows are summed within their block, so the group-level window only processes one total per block.
    """
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    block_totals = df.groupBy(group_col, block_col).agg(
        F.sum(value).alias("block_total")
    )
    block_cumsum = F.sum("block_total").over(
        preceding.partitionBy(group_col).orderBy(block_col)
    )
    row_cumsum = F.sum(value).over(
        preceding.partitionBy(group_col, block_col).orderBy(*order_by)
    )
    offsets = block_totals.select(
        group_col, block_col, F.zeroifnull(block_cumsum).alias("block_offset")
    )
    cumsum = F.col("block_offset") + F.zeroifnull(row_cumsum)
    return df.join(hint_sort_merge(offsets), [group_col, block_col]).select(
        *df.columns, cumsum.alias(output_col)
    )
