"""Join strategies for inputs whose size grows with the data.

By default, Spark estimates a Parquet table's size from its size on disk. Ids and dates compress so well that millions
of rows fit under the broadcast threshold, yet take hundreds of times as much space in memory.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import SettingsError
from shelfcast.session import get_sort_partitions

BROADCAST_LIMIT_CONF_KEY = "spark.shelfcast.broadcastLimitBytes"
BROADCAST_LIMIT_BYTES = 64 * 2**20

# Size of a row in a broadcast hash table, excluding variable-length data: a fixed overhead plus a slot per column.
_ROW_OVERHEAD_BYTES = 32
_COLUMN_BYTES = 16
_VARIABLE_LENGTH_TYPES = ("string", "binary")

# Number of bits that each key sets in its 64-bit word of the Bloom filter.
_BLOOM_BITS = 3


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk and lets Spark split skewed partitions."""
    return df.hint("merge")


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast, in bytes. 0 forces the large-data plans even on small data."""
    limit = spark.conf.get(BROADCAST_LIMIT_CONF_KEY, str(BROADCAST_LIMIT_BYTES))
    if not limit.isdecimal():
        raise SettingsError(
            f"{BROADCAST_LIMIT_CONF_KEY} must be a number of bytes, not {limit!r}"
        )
    return int(limit)


def broadcast_if_small(df: DataFrame, limit_bytes: int | None = None) -> DataFrame:
    """Broadcast ``df`` if its estimated size is within the limit, otherwise hint a sort-merge join.

    Estimating the size takes an extra scan, so pass a materialized table.
    """
    if limit_bytes is None:
        limit_bytes = get_broadcast_limit(df.sparkSession)
    return (
        F.broadcast(df)
        if _estimate_broadcast_bytes(df) <= limit_bytes
        else hint_sort_merge(df)
    )


def join_changes(
    df: DataFrame, changes: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large table with materialized ``changes`` on a join ``key`` that is not skewed.

    If ``changes`` is too large to broadcast, inner, semi and anti joins broadcast a Bloom filter of its keys instead.
    Only the rows that pass the filter are shuffled, into enough partitions to keep each task's sort small.
    """
    limit_bytes = get_broadcast_limit(df.sparkSession)
    if _estimate_broadcast_bytes(changes) <= limit_bytes:
        return df.join(F.broadcast(changes), list(key), how)
    num_partitions = max(get_sort_partitions(df), get_sort_partitions(changes))

    def sort_merge_join(candidates: DataFrame) -> DataFrame:
        return candidates.repartition(num_partitions, *key).join(
            hint_sort_merge(changes.repartition(num_partitions, *key)), list(key), how
        )

    num_words = limit_bytes // (_ROW_OVERHEAD_BYTES + 2 * _COLUMN_BYTES)
    if not num_words or how not in ("inner", "left_semi", "left_anti"):
        return sort_merge_join(df)
    bloom_filter, may_match = _build_bloom_filter(changes, df, key, num_words)
    joined = sort_merge_join(df.join(bloom_filter, may_match, "left_semi"))
    return (
        joined.unionByName(df.join(bloom_filter, may_match, "left_anti"))
        if how == "left_anti"
        else joined
    )


def _build_bloom_filter(
    changes: DataFrame, df: DataFrame, key: Sequence[str], num_words: int
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter of the keys in ``changes`` and the join condition that probes it.

    The filter has at most ``num_words`` rows of 64 bits. Every row of ``df`` with a changed key matches one of them.
    """
    # Cast to a common type, because equal values of different types can hash differently.
    key_schema = df.select(*key).union(changes.select(*key)).schema
    key_hash = F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in key_schema]
    )
    bit_positions = [
        F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_BITS)
    ]
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        [F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions],
    )
    word_index = F.shiftrightunsigned(key_hash, 6 * _BLOOM_BITS) % num_words
    bloom_filter = changes.groupBy(word_index.alias("bloom_word")).agg(
        F.bit_or(mask).alias("bloom_bits")
    )
    return F.broadcast(bloom_filter), (F.col("bloom_word") == word_index) & (
        F.col("bloom_bits").bitwiseAND(mask) == mask
    )


def _estimate_broadcast_bytes(df: DataFrame) -> int:
    byte_lengths = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype in _VARIABLE_LENGTH_TYPES
    ]
    row_bytes = sum(
        byte_lengths, F.lit(_ROW_OVERHEAD_BYTES + _COLUMN_BYTES * len(df.columns))
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0
