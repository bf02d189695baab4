"""Detect benchmark passages in training documents using only DataFrame functions.

Words are runs of letters and digits, with A to Z lower-cased, so matching ignores punctuation and ASCII case.
Each benchmark item is split into word n-grams of length ``ngram_size``; a shorter item forms a single n-gram.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.positional_index import PositionalIndex
from shelfcast.llm.rows import exclude_documents
from shelfcast.llm.words import ALPHANUMERIC_RULE
from shelfcast.operators.joins import broadcast_if_small, hint_sort_merge
from shelfcast.sources.scratch import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5


def find_benchmark_matches(
    index: PositionalIndex,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``first_word``, ``last_word`` and ``is_exact`` for every n-gram match.

    ``slop`` also allows proximity matches, as described in ``PositionalIndex.search``. Items without words match
    nothing, duplicate items count once, and an item with a null id still matches.
    """
    words = F.col("words")
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size(words) - ngram_size + 1, F.lit(1))
    )
    ngrams = (
        benchmark.select(
            "item_id", ALPHANUMERIC_RULE.column(F.col("text")).alias("words")
        )
        .filter(F.size(words) > 0)
        .select("item_id", "words", F.explode(start_positions).alias("first"))
        .select("item_id", F.slice(words, "first", ngram_size).alias("terms"))
        .distinct()
    )
    distinct_ngrams = (
        ngrams.select("terms")
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )
    phrases = materialize(distinct_ngrams, "phrases")
    item_phrases = materialize(
        ngrams.join(hint_sort_merge(phrases), "terms").drop("terms"), "items"
    )
    matches = index.search(phrases, slop).join(
        broadcast_if_small(item_phrases), "phrase_id"
    )
    return matches.select("doc_id", "item_id", "first_word", "last_word", "is_exact")


def build_contamination_report(
    index: PositionalIndex, matches: DataFrame, min_percent: int = MIN_HIT_PERCENT
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``contaminated``, ``n_near`` and ``near_item_ids``.

    There is one row per indexed document, whatever its length. A word covered by an exact match counts as one hit,
    even if matches overlap. A document is contaminated if it has any hits and they cover at least ``min_percent`` of
    its words, without rounding. The last two columns also include proximity matches, and item ids are sorted. Null
    and empty texts are never contaminated, nor is any document if the benchmark is empty. An empty corpus returns no
    rows.
    """
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("first_word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def count_newly_covered_words(last_word: Column) -> Column:
        first_uncovered = F.greatest(
            "first_word", F.max(last_word).over(preceding_window) + 1
        )
        return F.greatest(last_word - first_uncovered + 1, F.lit(0))

    def when_exact(col_name: str) -> Column:
        return F.when(F.col("is_exact"), F.col(col_name))

    hits = (
        matches.withColumns(
            {
                "hit": count_newly_covered_words(when_exact("last_word")),
                "near": count_newly_covered_words(F.col("last_word")),
            }
        )
        .groupBy("doc_id")
        .agg(
            F.sum("hit").alias("n_hit"),
            F.sort_array(F.collect_set(when_exact("item_id"))).alias("item_ids"),
            F.sum("near").alias("n_near"),
            F.sort_array(F.collect_set("item_id")).alias("near_item_ids"),
        )
    )
    n_hit = F.zeroifnull("n_hit")
    return (
        index.document_lengths()
        .join(hint_sort_merge(hits), "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
                "contaminated"
            ),
            F.zeroifnull("n_near").alias("n_near"),
            F.coalesce("near_item_ids", F.array()).alias("near_item_ids"),
        )
    )


def drop_contaminated(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Drop the documents that ``report`` flags as contaminated, preserving all columns."""
    return exclude_documents(
        docs,
        materialize(report.filter("contaminated").select("doc_id"), "contaminated"),
    )
