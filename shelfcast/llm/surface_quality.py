"""A cheap quality score using only built-in DataFrame functions, for corpora not scored by the neural classifier.

The features are per-word rates of bytes, distinct words, consecutive repeated words, and runs of symbols, uppercase
letters and digits. Each feature is binned, and a naive Bayes model fitted to all labeled texts scores the bins.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import array_literal
from shelfcast.llm.rows import select_document_texts
from shelfcast.llm.words import WHITESPACE_RULE
from shelfcast.operators.joins import hint_sort_merge
from shelfcast.sources.scratch import materialize

# Runs of symbols that are rare in prose, of uppercase letters and of digits.
_RUN_PATTERNS = (r"[!#$%&*+<=>@^|~]+", r"[A-Z]{2,}", r"[0-9]+")

# Rates are expressed as percentages and binned on a log scale. The last bin has no upper bound.
_NUM_BINS = 48
_BINS_PER_DOUBLING = 3

# Smoothing pseudo-count per bin, split between the classes by their priors so that an empty bin is neutral.
_PRIOR_TEXTS = 2


def compute_surface_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``score``, each full text's probability of ``quality`` 1 as learned from ``labels``.

    Labels are interpreted as in ``quality.train_classifier``; with no labels, every text scores 0.5. Null texts are
    treated as empty, identical texts get the same score, and empty input returns no rows. Only two counts per bin are
    collected to the driver.
    """
    tokenized_df = select_document_texts(docs).withColumn(
        "words", F.regexp_extract_all("text", F.lit(WHITESPACE_RULE.pattern), 0)
    )
    run_counts = [F.regexp_count("text", F.lit(pattern)) for pattern in _RUN_PATTERNS]
    repeated_words = F.filter("words", lambda word, i: word == F.get("words", i - 1))
    features = [
        F.octet_length("text"),
        F.size(F.array_distinct("words")),
        F.size(repeated_words),
        *run_counts,
    ]
    log_rates = [
        _BINS_PER_DOUBLING * F.log2(1 + 100.0 * feature / (F.size("words") + 1))
        for feature in features
    ]
    bins = [
        i * _NUM_BINS + F.least(log_rate.cast("int"), F.lit(_NUM_BINS - 1))
        for i, log_rate in enumerate(log_rates)
    ]
    binned_df = materialize(
        tokenized_df.select("doc_id", F.array(*bins).alias("bins")), "rates"
    )

    doc_labels = labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("is_good"))
    train_df = binned_df.join(hint_sort_merge(doc_labels), "doc_id").select(
        F.explode("bins").alias("bin"), "is_good"
    )
    bin_counts = (
        train_df.groupBy("bin")
        .agg(F.count_if("is_good"), F.count_if(~F.col("is_good")))
        .collect()
    )
    num_good, num_bad = (
        1 + sum(row[col_idx] for row in bin_counts) / len(bins) for col_idx in (1, 2)
    )
    smoothing = _PRIOR_TEXTS / (num_good + num_bad)
    log_ratios = [0.0] * (len(bins) * _NUM_BINS)
    for bin_id, good_in_bin, bad_in_bin in bin_counts:
        log_ratios[bin_id] = math.log(
            (good_in_bin / num_good + smoothing) / (bad_in_bin / num_bad + smoothing)
        )

    lookup = array_literal(log_ratios, "double")
    log_odds = F.aggregate(
        "bins",
        F.lit(math.log(num_good / num_bad)),
        lambda acc, bin_id: acc + lookup[bin_id],
    )
    return binned_df.select("doc_id", (1 / (1 + F.exp(-log_odds))).alias("score"))
