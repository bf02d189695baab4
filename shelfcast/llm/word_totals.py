"""Count the words in a corpus and sum per-word values for each document.

Values that depend only on the word are computed once per distinct word between these two steps. Words are UTF-8 bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import parent_indices, slice_batches_by_bytes
from shelfcast.llm.words import WordRule
from shelfcast.operators.joins import hint_sort_merge

# Limits for the lookup table copied to every task: the number of words, and the bytes per word.
MAX_COMMON_WORDS = 300_000
_MAX_COMMON_WORD_BYTES = 32

_SLICE_BYTES = 4 * 2**20


def count_words(
    texts: DataFrame, rule: WordRule, subset_col: str | None = None
) -> DataFrame:
    """Return each distinct ``word`` in ``text`` with its total ``count`` and its ``subset_count``.

    ``subset_count`` covers the rows where ``subset_col`` is true, or all rows if no column is given.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, max_bytes=_SLICE_BYTES):
            words = rule.split(batch["text"])
            is_flagged = np.repeat(
                batch["flag"].to_numpy(zero_copy_only=False), np.diff(words.bounds)
            )
            yield pa.record_batch(
                {
                    "word": words.distinct,
                    "count": np.bincount(words.codes),
                    "subset_count": np.bincount(
                        words.codes[is_flagged], minlength=len(words.distinct)
                    ),
                }
            )

    flagged = texts.select(
        "text",
        (F.col(subset_col) if subset_col else F.lit(True))
        .eqNullSafe(True)
        .alias("flag"),
    )
    partial_counts = flagged.mapInArrow(
        count_partition, "word binary, count long, subset_count long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("count").alias("count"), F.sum("subset_count").alias("subset_count")
    )


def sum_over_words(
    texts: DataFrame,
    rule: WordRule,
    lexicon: DataFrame,
    value_cols: list[str],
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_words`` and the sum of each of ``value_cols`` over the document's words.

    ``lexicon`` is a materialized table with the ``count`` and ``value_cols`` of every ``word`` in the corpus. The most
    frequent words would skew the join, so they are looked up map-side. All other words are joined, so
    ``max_common_words`` affects performance but not the result.
    """
    common_words = (
        _select_most_frequent_words(lexicon, max_common_words)
        .select("word", *value_cols)
        .toArrow()
        .combine_chunks()
    )

    def sum_common_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup_tables = {
            name: np.append(common_words[name].to_numpy(), 0) for name in value_cols
        }
        for batch in slice_batches_by_bytes(batches, max_bytes=_SLICE_BYTES):
            words = rule.split(batch["text"])
            lookup_indices = (
                pc.index_in(words.distinct, common_words["word"])
                .fill_null(len(common_words))
                .to_numpy()[words.codes]
            )
            doc_indices = parent_indices(words.bounds)
            rare_indices = np.flatnonzero(lookup_indices == len(common_words))
            sums = {
                name: np.zeros(len(batch), table.dtype)
                for name, table in lookup_tables.items()
            }
            for name, table in lookup_tables.items():
                np.add.at(sums[name], doc_indices, table[lookup_indices])
            rare_offsets = np.searchsorted(rare_indices, words.bounds)
            rare_words = pa.ListArray.from_arrays(
                rare_offsets, words.distinct.take(words.codes[rare_indices])
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "rare_words": rare_words,
                    "n_words": np.diff(words.bounds),
                    **sums,
                }
            )

    schema = f"doc_id long, rare_words array<binary>, n_words long, {lexicon.select(value_cols).schema.toDDL()}"
    exploded = (
        texts.select("doc_id", "text")
        .mapInArrow(sum_common_words, schema)
        .select("*", F.posexplode_outer("rare_words"))
    )
    # Attach each document's partial sums to its first rare word. A document with no rare words gets a unique
    # placeholder join key that cannot match any word.
    rare_word_rows = exploded.select(
        "doc_id",
        F.coalesce("col", F.concat(F.lit(" "), "doc_id").cast("binary")).alias("word"),
        F.when(F.zeroifnull("pos") == 0, F.struct("n_words", *value_cols)).alias(
            "so_far"
        ),
    )
    totals = [
        (F.sum(f"so_far.{name}") + F.zeroifnull(F.sum(name))).alias(name)
        for name in value_cols
    ]
    return (
        rare_word_rows.join(
            hint_sort_merge(lexicon.select("word", *value_cols)), "word", "left"
        )
        .groupBy("doc_id")
        .agg(F.sum("so_far.n_words").alias("n_words"), *totals)
    )


def _select_most_frequent_words(lexicon: DataFrame, limit: int) -> DataFrame:
    """Select at most ``limit`` of the most frequent short words. A histogram finds the count cutoff without a sort."""
    short_words = lexicon.filter(F.octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    count_bucket = F.floor(8 * F.log2("count"))
    for bucket, num_words in sorted(
        short_words.groupBy(count_bucket).count().collect(), reverse=True
    ):
        limit -= num_words
        if limit < 0:
            return short_words.filter(count_bucket > bucket)
    return short_words
