"""Document quality classification with a byte-level convolutional network."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import slice_batches_by_bytes
from shelfcast.llm.byte_network import ByteNetwork, NetworkSettings
from shelfcast.llm.rows import select_document_texts, hash_sample, exclude_documents
from shelfcast.operators.joins import hint_sort_merge
from shelfcast.sources.scratch import materialize

MIN_SCORE = 0.3


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 32 * 2**20,
    settings: NetworkSettings = NetworkSettings(),
) -> ByteNetwork:
    """Train a network to predict ``labels`` (``doc_id``, ``quality`` 0 or 1) from the text alone.

    The training set is a sample of untruncated labelled texts, selected by a hash of their ids and capped at
    ``max_examples`` texts and ``max_bytes`` in total. Null labels and labels for unknown documents are ignored. If a
    document has several labels, the lowest is used. With no training examples, every text scores 0.5.
    """
    texts = select_document_texts(docs)
    doc_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    sampled_labels = hash_sample(
        doc_labels.join(hint_sort_merge(texts), "doc_id", "left_semi"),
        "doc_id",
        max_examples,
        settings.seed,
    )

    # Apply the byte budget using only the sizes, so that no task collects texts that will be discarded.
    sampled_texts = materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id").withColumn(
            "size", F.octet_length("text")
        ),
        "sample",
    )
    cumulative_bytes = F.sum("size").over(Window.orderBy("draw")).alias("bytes_so_far")
    running_totals = sampled_texts.filter(F.col("size") <= max_bytes).select(
        "doc_id", cumulative_bytes
    )
    within_budget = F.broadcast(
        running_totals.filter(F.col("bytes_so_far") <= max_bytes)
    )
    examples = (
        sampled_texts.join(within_budget, "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )
    return ByteNetwork(settings).fit(
        examples["text"].combine_chunks(), examples["label"].to_numpy() > 0
    )


def quality_score(network: ByteNetwork, text: Column) -> Column:
    """Return the probability that the full text is high quality. Null and empty texts score as one padded chunk."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = slice_batches_by_bytes([pa.record_batch({"text": texts})])
            yield pa.array(
                np.concatenate(
                    [[], *(network.probabilities(batch["text"]) for batch in slices)]
                )
            )

    return score(text.cast("string"))


def score_documents(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return ``doc_id`` and ``score`` per document. Identical texts score the same; an empty input returns no rows."""
    return select_document_texts(docs).select(
        "doc_id", quality_score(network, F.col("text")).alias("score")
    )


def filter_by_quality(
    docs: DataFrame, scores: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop documents whose precomputed score is below ``min_score``. Unscored documents and all columns are kept."""
    return exclude_documents(
        docs, scores.filter(F.col("score") < min_score).select("doc_id")
    )
