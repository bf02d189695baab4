"""Find terms with a high document frequency without counting the long tail of rare terms (an iceberg query).

A term's document frequency is at most that of any of its prefixes. Prefixes are therefore counted first, and only those
that reach the threshold are extended, doubling in byte length at each level, until only complete terms remain.

Distinct document counts are not additive across the terms of a prefix, since one document may contain several of them.
Each document is therefore attributed only to its first such term in byte order, and counted in that term's
``openings``. These counts are additive, so tasks emit partial sums and document ids are never shuffled.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    slice_batches_by_bytes,
)
from shelfcast.llm.words import WordRule, EncodedWords
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.sources.scratch import materialize

# Prefix length in bytes at level 0. Shorter prefixes would rarely be pruned.
FIRST_BYTES = 4

# Approximate bytes of text a task aggregates at a time. Larger batches emit fewer partial rows per term.
_TALLY_BYTES = 16 * 2**20

_TALLIES = "lang string, term binary, levels int, openings array<long>, uses array<struct<source string, count long>>"


def compute_partial_term_counts(docs: DataFrame, rule: WordRule) -> DataFrame:
    """Materialize per-task term counts in one scan of ``lang``, ``source`` and ``text``, which must be non-null.

    For each of a term's ``levels``, ``openings`` counts the documents in which it is the first term with its prefix.
    ``uses`` counts its occurrences by source. A term can have many rows, whose counts are additive. No shuffle is needed.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slice_batches_by_bytes(
            _split_by_language(batches), max_bytes=_TALLY_BYTES
        ):
            words = _encode_sorted_words(rows, rule)
            if len(words.codes):
                yield _build_term_count_batch(rows, words)

    return materialize(
        docs.select("lang", "source", "text").mapInArrow(count_terms, _TALLIES),
        "tallies",
    )


def find_frequent_terms(partial_counts: DataFrame, min_documents: int) -> DataFrame:
    """Return ``lang``, ``term`` and exact ``n_docs`` for terms in at least ``min_documents`` documents of a language."""
    candidates, complete_terms = partial_counts, []
    for level in count():
        prefix_length = FIRST_BYTES << level
        prefix = F.substring("term", 1, prefix_length).alias("prefix")
        prefix_counts = candidates.groupBy("lang", prefix).agg(
            F.sum(F.col("openings")[level]).alias("n_docs")
        )
        frequent_prefixes = materialize(
            prefix_counts.filter(F.col("n_docs") >= min_documents), "prefixes"
        )
        complete_terms.append(
            frequent_prefixes.filter(F.length("prefix") < prefix_length)
        )
        prefixes_to_extend = frequent_prefixes.filter(
            F.length("prefix") == prefix_length
        ).drop("n_docs")
        if prefixes_to_extend.isEmpty():
            return reduce(DataFrame.union, complete_terms).withColumnRenamed(
                "prefix", "term"
            )
        longer_terms = partial_counts.filter(F.col("levels") > level + 1).select(
            "lang", prefix, "term", "openings"
        )
        candidates = longer_terms.join(
            broadcast_if_small(prefixes_to_extend), ["lang", "prefix"], "left_semi"
        ).drop("prefix")


def _split_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode().indices.to_numpy()
        order = np.argsort(languages, kind="stable")
        for start, end in pairwise(lengths_to_offsets(np.bincount(languages))):
            yield batch.take(order[start:end])


def _encode_sorted_words(rows: pa.RecordBatch, rule: WordRule) -> EncodedWords:
    """Dictionary-encode the batch's words in byte order. Texts are tokenized in slices to limit memory use."""
    slices = [rule.split(part["text"]) for part in slice_batches_by_bytes([rows])]
    merged = pa.concat_arrays([words.distinct for words in slices]).dictionary_encode()
    order = pc.sort_indices(merged.dictionary).to_numpy()
    ranks = np.argsort(order)[merged.indices.to_numpy()]
    slice_offsets = lengths_to_offsets([len(words.distinct) for words in slices])
    codes = np.concatenate(
        [ranks[offset + words.codes] for offset, words in zip(slice_offsets, slices)]
    )
    lengths = np.concatenate([np.diff(words.bounds) for words in slices])
    return EncodedWords(
        merged.dictionary.take(order), codes, lengths_to_offsets(lengths)
    )


def _build_term_count_batch(
    rows: pa.RecordBatch, words: EncodedWords
) -> pa.RecordBatch:
    """Build a batch of term counts, sorted by ``levels`` so that deeper levels can skip the pages of short terms."""
    _, exponents = np.frexp(pc.binary_length(words.distinct).to_numpy() // FIRST_BYTES)
    levels = exponents + 1
    columns = {
        "lang": pa.repeat(rows["lang"][0], len(levels)),
        "term": words.distinct,
        "levels": levels,
        "openings": _count_prefix_documents(words, levels),
        "uses": _count_terms_by_source(words, rows["source"].dictionary_encode()),
    }
    return pa.record_batch(columns).sort_by("levels")


def _count_prefix_documents(words: EncodedWords, levels: np.ndarray) -> pa.Array:
    """For each term and level, count the documents in which no earlier term has the same prefix."""
    doc_term_keys = np.sort(parent_indices(words.bounds) * len(levels) + words.codes)
    doc_idx, term_idx = np.divmod(
        doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0], len(levels)
    )
    offsets = lengths_to_offsets(levels)
    doc_counts = np.zeros(offsets[-1], np.int64)
    for level in range(levels.max()):
        reaches_level = levels[term_idx] > level
        doc_idx = doc_idx[reaches_level]
        term_idx = term_idx[reaches_level]
        prefixes = pc.binary_slice(words.distinct, 0, FIRST_BYTES << level)
        prefix_ids = lengths_to_offsets(
            pc.not_equal(prefixes[1:], prefixes[:-1]).to_numpy(zero_copy_only=False)
        )
        is_first_with_prefix = (
            np.diff(doc_idx * len(levels) + prefix_ids[term_idx], prepend=-1) > 0
        )
        doc_counts += np.bincount(
            offsets[term_idx[is_first_with_prefix]] + level, minlength=len(doc_counts)
        )
    return pa.ListArray.from_arrays(offsets, doc_counts)


def _count_terms_by_source(
    words: EncodedWords, sources: pa.DictionaryArray
) -> pa.Array:
    """Count each term's occurrences per source."""
    word_sources = np.repeat(sources.indices.to_numpy(), np.diff(words.bounds))
    term_source_keys, counts = np.unique(
        words.codes * len(sources.dictionary) + word_sources, return_counts=True
    )
    term_idx, source_idx = np.divmod(term_source_keys, len(sources.dictionary))
    source_counts = pa.StructArray.from_arrays(
        [sources.dictionary.take(source_idx), counts], ["source", "count"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(term_idx)), source_counts
    )
