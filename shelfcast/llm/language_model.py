"""Document scoring with a unigram subword language model, marginalised over all segmentations.

A text is modelled as its words, each ASCII-lowercased and prefixed with a space, followed by an end token. No piece
spans two words, so a document's lattice is a chain of word lattices and its marginal probability is the product of
theirs. The forward algorithm therefore runs once per distinct word in the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import slice_batches_by_bytes
from shelfcast.llm.lattice import LatticeBuilder
from shelfcast.llm.rows import deduplicate_by_id
from shelfcast.llm.vocabulary import Vocabulary
from shelfcast.llm.word_totals import count_words, sum_over_words
from shelfcast.llm.words import WHITESPACE_RULE
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.scratch import materialize

_LATTICE_BYTES = 2**17


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model that emits the end token with ``end_probability``, and otherwise a piece from ``vocabulary``."""

    vocabulary: Vocabulary
    end_probability: float = 0.001

    def lattice_builder(self) -> LatticeBuilder:
        scores = self.vocabulary.scores + math.log1p(-self.end_probability)
        return LatticeBuilder(replace(self.vocabulary, scores=scores))


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    is_training: Column,
    n_iterations: int = 1,
    prior_tokens: float = 10_000,
) -> DataFrame:
    """Compute the log10 probability of each full text, training only on rows where ``is_training`` is true.

    ``score`` comes from the lattice model, which is initialised with the vocabulary's scores and fitted to the training
    texts by ``n_iterations`` calls to ``run_em_step``; with 0 the scores are used unchanged. ``base_score`` is a
    word-level baseline with add-one smoothing. ``n_tokens`` counts a text's words plus its end token, ``n_known``
    counts those seen in training, and ``train_tokens`` is the total number of training tokens.

    A null or empty text consists of the end token only. Out-of-vocabulary and very long words are segmented like any
    other. Identical texts get identical scores, and empty input returns no rows. Without training rows, the
    vocabulary's scores are kept.
    """
    text = F.col("text").cast("string").alias("text")
    training_flag = is_training.eqNullSafe(True).alias("is_training")
    texts_df = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text, training_flag)
    )
    counts_df = materialize(
        count_words(texts_df, WHITESPACE_RULE, "is_training"), "words"
    )
    n_end_tokens = texts_df.filter("is_training").count()
    n_words, n_distinct = counts_df.agg(
        F.zeroifnull(F.sum("subset_count")), F.count_if(F.col("subset_count") > 0)
    ).first()
    smoothed_total = n_words + n_end_tokens + n_distinct + (n_end_tokens > 0) + 1

    counts_df = counts_df.repartition(get_shuffle_partitions(counts_df), "word")
    model = prior = UnigramModel(vocabulary)
    for _ in range(n_iterations):
        model = run_em_step(
            model,
            prior,
            prior_tokens,
            counts_df.select("word", F.col("subset_count").alias("count")),
            n_end_tokens,
        )

    word_metrics = {
        "n_known": (F.col("subset_count") > 0).cast("long"),
        "base_score": F.log10((F.col("subset_count") + 1) / smoothed_total),
    }
    lexicon_df = materialize(
        with_word_scores(counts_df, model).withColumns(word_metrics), "lexicon"
    )
    return sum_over_words(
        texts_df, WHITESPACE_RULE, lexicon_df, [*word_metrics, "score"]
    ).select(
        "doc_id",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + int(n_end_tokens > 0)).alias("n_known"),
        F.lit(n_words + n_end_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + math.log10((n_end_tokens + 1) / smoothed_total)).alias(
            "base_score"
        ),
        (F.col("score") + math.log10(model.end_probability)).alias("score"),
    )


def run_em_step(
    model: UnigramModel,
    prior: UnigramModel,
    prior_tokens: float,
    counts_df: DataFrame,
    n_end_tokens: int,
) -> UnigramModel:
    """Run one expectation-maximisation (EM) step over the ``count`` of each ``word``. The set of pieces is unchanged.

    ``prior`` contributes ``prior_tokens`` pseudo-counts, so no piece gets zero probability. Only one value per
    piece is collected to the driver.
    """

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        builder = model.lattice_builder()
        counts = np.zeros(len(model.vocabulary.pieces))
        for batch in slice_batches_by_bytes(batches, "word", _LATTICE_BYTES):
            lattice = builder.build(batch["word"])
            np.add.at(
                counts,
                lattice.piece,
                lattice.arc_probabilities() * batch["count"].to_numpy()[lattice.word],
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    partial_counts_df = counts_df.filter("count > 0").mapInArrow(
        compute_expected_counts, "piece long, uses double"
    )
    expected_counts = (
        partial_counts_df.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    mass = prior_tokens * (1 - prior.end_probability) * np.exp(prior.vocabulary.scores)
    mass[expected_counts["piece"].to_numpy()] += expected_counts["uses"].to_numpy()
    end_mass = prior_tokens * prior.end_probability + n_end_tokens
    return UnigramModel(
        replace(prior.vocabulary, scores=np.log(mass / mass.sum())),
        end_mass / (end_mass + mass.sum()),
    )


def with_word_scores(words_df: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``score``, the log10 probability of each ``word`` summed over all its segmentations."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = model.lattice_builder()
        for batch in slice_batches_by_bytes(batches, "word", _LATTICE_BYTES):
            yield batch.append_column(
                "score",
                pa.array(builder.build(batch["word"]).log_likelihoods() / math.log(10)),
            )

    return words_df.mapInArrow(
        score_batches, f"{words_df.schema.toDDL()}, score double"
    )
