"""Mixing of data sources to target weights, using only built-in DataFrame functions.

Each source gets a word budget and is first repeated for as many full epochs as fit. The remainder is filled by
weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document gets an exponentially distributed
key divided by its quality weight, and documents are selected in key order until the budget is met.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import SettingsError
from shelfcast.functions.columns import array_literal
from shelfcast.llm.rows import deduplicate_by_id, with_exclusive_cumsum
from shelfcast.llm.words import WHITESPACE_RULE
from shelfcast.operators.joins import broadcast_if_small, hint_sort_merge
from shelfcast.operators.ranking import add_row_number
from shelfcast.sources.scratch import materialize

_LEAST_WEIGHT, _GREATEST_WEIGHT = 1e-30, 1e30


def compute_document_stats(
    docs: DataFrame, scores_df: DataFrame | None = None
) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source``, ``size`` in words and ``weight``, reading the texts once.

    Null and empty texts have size 0, and long texts are counted in full. The weight is the document's minimum
    ``score`` in ``scores_df``. Documents with a missing, NaN or non-positive score are sampled last. Without
    scores, all documents have equal weight.
    """
    size = F.zeroifnull(F.regexp_count("text", F.lit(WHITESPACE_RULE.pattern))).cast(
        "long"
    )
    sizes_df = deduplicate_by_id(docs).select("doc_id", "source", size.alias("size"))
    if scores_df is None:
        return materialize(sizes_df.withColumn("weight", F.lit(1.0)), "sizes")
    min_scores_df = scores_df.groupBy("doc_id").agg(
        F.min(F.nanvl(F.col("score").cast("double"), F.lit(0.0))).alias("weight")
    )
    clamped_weight = F.least(
        F.greatest("weight", F.lit(_LEAST_WEIGHT)), F.lit(_GREATEST_WEIGHT)
    )
    return materialize(
        sizes_df.join(hint_sort_merge(min_scores_df), "doc_id", "left").withColumn(
            "weight", clamped_weight
        ),
        "sizes",
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``source_weight`` from ``weights`` round-robin, in code point order with null last."""
    sort_key = F.struct(F.col("source").isNull().alias("is_null"), "source")
    numbered_df = add_row_number(
        docs.select("source").distinct().withColumn("order", sort_key),
        [],
        "order",
        "number",
    )
    weight = array_literal(weights, "double")[(F.col("number") - 1) % len(weights)]
    return numbered_df.select("source", weight.alias("source_weight"))


def compute_source_targets(
    doc_stats_df: DataFrame,
    source_weights_df: DataFrame,
    fraction: float,
    max_epochs: float,
) -> DataFrame:
    """Allocate ``fraction`` of the total word count across sources in proportion to their weights.

    Each ``target`` is capped at ``max_epochs`` times its ``source_size``, and any excess is redistributed to the other
    sources. Null is treated as a regular source. A source with no weight gets a target of 0; multiple weights for the
    same source are summed.
    """
    if fraction < 0 or max_epochs < 0:
        raise SettingsError("share and max_epochs must not be negative")
    totals_df = (
        doc_stats_df.unionByName(
            source_weights_df.select("source", "source_weight"),
            allowMissingColumns=True,
        )
        .groupBy("source")
        .agg(
            F.min("doc_id").alias("source_id"),
            F.count("doc_id").alias("n_docs"),
            F.sum("size").alias("source_size"),
            F.greatest(F.sum("source_weight").cast("double"), F.lit(0.0)).alias(
                "source_weight"
            ),
        )
    )
    sources_df = materialize(totals_df.filter("n_docs > 0"), "sources")
    weight = F.col("source_weight")
    cap = F.col("source_size") * float(max_epochs)

    # Water-filling: each iteration fixes saturated sources at their cap and redistributes the remaining budget.
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * float(fraction) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_words_per_weight = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", F.least(cap, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def plan_mix(
    doc_stats_df: DataFrame,
    source_weights_df: DataFrame,
    fraction: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 42,
) -> DataFrame:
    """Compute how many copies of each document the mix includes.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (copies times
    size). A document of any length is included in full if more than half of it fits the budget, so a source misses its
    target by at most half a document. Sampling keys are hashed from the id and seed, with ties broken by id, so results
    are deterministic across reruns and task retries. Documents with no words are never selected, and empty input
    returns no rows.
    """
    targets_df = compute_source_targets(
        doc_stats_df, source_weights_df, fraction, max_epochs
    ).withColumnRenamed("source", "target_source")
    docs = doc_stats_df.join(
        broadcast_if_small(targets_df),
        F.col("source").eqNullSafe(F.col("target_source")),
    )

    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    keyed_df = docs.withColumn("key", -F.log(uniform) / F.col("weight"))
    # The density of log(key) is at most 1/e regardless of the weights, so a source with n documents is partitioned
    # into roughly sqrt(n) blocks of up to about sqrt(n) documents each.
    bucketed_df = keyed_df.withColumn(
        "block", F.floor(F.log("key") * F.sqrt("n_docs") / math.e)
    )
    cumulative_df = with_exclusive_cumsum(
        bucketed_df,
        "source_id",
        "block",
        ["key", "doc_id"],
        F.col("size"),
        "words_before",
    )

    full_epochs = F.floor(F.try_divide("target", "source_size"))
    is_sampled = F.col("words_before") + F.col("size") / 2 < F.col(
        "target"
    ) - full_epochs * F.col("source_size")
    copies = F.when(F.col("size") > 0, full_epochs + is_sampled.cast("long")).otherwise(
        0
    )
    plan_df = cumulative_df.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )
    return plan_df.withColumn("taken", F.col("copies") * F.col("size"))


def apply_mix(docs: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return one row per document copy in ``plan_df``, with a zero-based copy index appended as the last column.

    The column is named ``epoch``, with underscores appended as needed to avoid colliding with an existing column.
    """
    epoch_col_name = "epoch"
    while epoch_col_name in map(str.lower, docs.columns):
        epoch_col_name += "_"
    copies_df = materialize(
        plan_df.filter("copies > 0").select("doc_id", "copies"), "copies"
    )
    nested_df = deduplicate_by_id(docs).select(
        "doc_id", F.struct("*").alias("document")
    )
    epoch = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    return nested_df.join(broadcast_if_small(copies_df), "doc_id").select(
        "document.*", epoch.alias(epoch_col_name)
    )
