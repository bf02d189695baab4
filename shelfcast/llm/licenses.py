"""License notice detection by exact phrase matching and bigram containment.

Words are runs of letters and digits, ASCII-lowercased. Tokens are word bigrams, so word order matters. Each template
is matched against blocks that are sized for it and overlap by half. A notice of any length therefore fits entirely in
some block, regardless of line breaks, and a short template cannot match words that are far apart.

Blocks are matched to templates with an exact set-similarity join (Xiao et al., 2008). Tokens are ordered by ascending
document frequency. Length, prefix and positional filters then prune only pairs that cannot reach the threshold, and
the remaining candidates are verified. When several templates match the same words, the most specific one wins.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.errors import SettingsError
from shelfcast.functions.columns import array_literal
from shelfcast.llm import license_notices
from shelfcast.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_batches_by_bytes,
)
from shelfcast.llm.rows import select_document_texts
from shelfcast.llm.words import ALPHANUMERIC_RULE
from shelfcast.operators.joins import hint_sort_merge
from shelfcast.sources.scratch import materialize

_SCAN_SCHEMA = (
    "doc_id long, n_words long, places array<struct<first_word long, label string>>, tokens array<long>, "
    "blocks array<struct<stride long, tokens array<long>, starts array<long>>>"
)
_PREFIX_SCHEMA = "stride long, token int, template int, label string, template_tokens array<int>, needed int, template_rest int"

# Minimum block stride in words. The stride must also fit a notice that is longer than its template by this factor.
_MIN_STRIDE = 8
_GROWTH_FACTOR = 1.25


@dataclass(frozen=True)
class NoticeCatalog:
    """Notices to detect, as ``(label, text)``. A block must contain ``min_percent`` of a template's tokens to match."""

    phrases: Sequence[tuple[str, str]] = license_notices.PHRASES
    templates: Sequence[tuple[str, str]] = license_notices.TEMPLATES
    min_percent: int = 85


@dataclass(frozen=True)
class _Template:
    """Encoded template. Blocks start ``stride`` words apart and match if they contain ``needed`` of the ``tokens``."""

    label: str
    tokens: set[int]
    needed: int
    stride: int


@dataclass(frozen=True)
class _CodedNotices:
    """Dictionary-encoded notices: each word is an index into ``words`` and each bigram an index into ``pairs``."""

    words: pa.Array
    pairs: pa.Array
    phrases: list[tuple[str, list[int]]]
    templates: list[_Template]

    @classmethod
    def of(cls, notices: NoticeCatalog) -> "_CodedNotices":
        entries = [*notices.phrases, *notices.templates]
        words = ALPHANUMERIC_RULE.split(
            pa.array([text for _, text in entries], pa.string())
        )
        spans = pairwise(words.bounds)
        encoded = [
            (label, words.codes[start:end].tolist())
            for (label, _), (start, end) in zip(entries, spans)
        ]
        if any(
            len(codes) < 1 + (i >= len(notices.phrases))
            for i, (_, codes) in enumerate(encoded)
        ):
            raise SettingsError("every phrase needs a word, and every template two")
        bigram_ids, templates = {}, []
        for label, codes in encoded[len(notices.phrases) :]:
            tokens = {
                bigram_ids.setdefault(_pair_key(*bigram), len(bigram_ids))
                for bigram in pairwise(codes)
            }
            min_overlap = max(1, math.ceil(notices.min_percent * len(tokens) / 100))
            templates.append(
                _Template(label, tokens, min_overlap, block_stride(len(codes)))
            )
        return cls(
            words.distinct,
            pa.array(list(bigram_ids), pa.int64()),
            encoded[: len(notices.phrases)],
            templates,
        )


def block_stride(n_template_words: int) -> int:
    """Return the block stride, a power of two so that templates can share blocks. A block spans two strides."""
    return max(
        _MIN_STRIDE, 2 ** math.ceil(math.log2(_GROWTH_FACTOR * n_template_words))
    )


def scan_licenses(
    docs: DataFrame, notices: NoticeCatalog = NoticeCatalog()
) -> DataFrame:
    """Scan the full text of each document for license notices, returning one row per document.

    - ``n_words``: the word count. All positions are zero-based word indices.
    - ``places``: the sorted ``(first_word, label)`` of every exact phrase match.
    - ``matches``: the sorted ``(first_word, last_word, label, template, containment, wins)`` of every template match in
      a block. The containment threshold is inclusive. Specificity is matched tokens minus missing tokens, and ``wins``
      is true unless more specific matches cover most of the match's words. Tied matches all win.
    - ``labels``: the sorted, distinct labels of the phrase matches and winning template matches.
    - ``score``: 1 if a phrase matched, otherwise the highest containment of a winning match, otherwise 0.

    Null and empty texts have no words and no matches. Empty input returns no rows.
    """
    encoded_notices = _CodedNotices.of(notices)
    scanned_df = materialize(
        _scan_texts(select_document_texts(docs), encoded_notices), "blocks"
    )
    matches_df = _deduplicate_matches(_containment_join(scanned_df, encoded_notices))
    joined_df = scanned_df.select("doc_id", "n_words", "places").join(
        hint_sort_merge(matches_df), "doc_id", "left"
    )
    winning_matches = F.filter("matches", lambda match: match.wins)
    return joined_df.withColumn(
        "matches", F.coalesce("matches", F.array())
    ).withColumns(
        {
            "labels": F.sort_array(
                F.array_union("places.label", winning_matches.label)
            ),
            "score": F.greatest(
                (F.size("places") > 0).cast("double"),
                F.array_max(winning_matches.containment),
            ),
        }
    )


def _containment_join(scanned_df: DataFrame, notices: _CodedNotices) -> DataFrame:
    """Return the block-template pairs with enough ``common`` tokens.

    Everything collected or broadcast is bounded by the size of the notice catalog.
    """
    doc_frequency = dict(
        scanned_df.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    token_ranks = np.argsort(
        sorted(range(len(notices.pairs)), key=lambda token: doc_frequency.get(token, 0))
    ).tolist()

    prefix_rows = []
    for template_id, template in enumerate(notices.templates):
        ranked = sorted(token_ranks[token] for token in template.tokens)
        min_overlap = template.needed
        for pos, token in enumerate(ranked[: len(ranked) - min_overlap + 1]):
            prefix_rows.append(
                (
                    template.stride,
                    token,
                    template_id,
                    template.label,
                    ranked,
                    min_overlap,
                    len(ranked) - pos,
                )
            )
    prefix_index_df = F.broadcast(
        scanned_df.sparkSession.createDataFrame(prefix_rows, _PREFIX_SCHEMA)
    )

    rank_lookup = array_literal(token_ranks, "int")
    probes_df = (
        scanned_df.select("doc_id", F.inline("blocks"))
        .withColumn(
            "in_text",
            F.transform("tokens", lambda token: rank_lookup[token.cast("int")]),
        )
        .withColumn("tokens", F.sort_array(F.array_distinct("in_text")))
        .select("*", F.posexplode_outer("tokens").alias("place", "token"))
    )
    # Positional filter: from their first shared token onwards, both sides must have enough tokens left.
    can_reach_threshold = F.least(
        F.size("tokens") - F.col("place"), "template_rest"
    ) >= F.col("needed")
    candidates_df = probes_df.join(prefix_index_df, ["stride", "token"]).filter(
        can_reach_threshold
    )
    overlap_df = candidates_df.withColumn(
        "common", F.array_intersect("tokens", "template_tokens")
    )
    return overlap_df.filter(
        (F.size("common") >= F.col("needed"))
        & (F.array_min("common") == F.col("token"))
    )


def _deduplicate_matches(joined_df: DataFrame) -> DataFrame:
    """Aggregate ``matches`` per document, deduplicating any found in two overlapping blocks."""
    overlap = F.size("common")
    template_size = F.size("template_tokens")
    matched_positions = F.filter(
        "starts", lambda _, i: F.array_contains("common", F.col("in_text")[i])
    )
    match_cols = ["first_word", "last_word", "label", "template", "containment"]
    positions_df = (
        joined_df.withColumn("claimed", matched_positions)
        .select(
            "doc_id",
            F.array_min("claimed").alias("first_word"),
            (F.array_max("claimed") + 1).alias("last_word"),
            "label",
            "template",
            (overlap / template_size).alias("containment"),
            (2 * overlap - template_size).alias("specificity"),
            "claimed",
        )
        .repartition("doc_id")
        .withColumn("claimed", F.explode_outer("claimed"))
    )
    is_best = F.col("specificity") == F.max("specificity").over(
        Window.partitionBy("doc_id", "claimed")
    )
    return (
        positions_df.withColumn("is_best", is_best)
        .groupBy("doc_id", *match_cols)
        .agg((2 * F.count_if("is_best") >= F.count("*")).alias("wins"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*match_cols, "wins"))).alias("matches")
        )
    )


def _pair_key(first: int | np.ndarray, second: int | np.ndarray) -> int | np.ndarray:
    return (first << 32) + second


def _scan_texts(texts_df: DataFrame, notices: _CodedNotices) -> DataFrame:
    """Scan the texts in one pass. Bigrams that appear in no template cannot affect containment and are skipped."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            words = ALPHANUMERIC_RULE.split(batch["text"])
            codes = (
                pc.index_in(words.distinct, notices.words)
                .fill_null(-1)
                .to_numpy()[words.codes]
            )
            text_idx, starts, tokens = _find_template_bigrams(
                codes, words.bounds, notices
            )
            unique_text_idx, unique_tokens = np.divmod(
                np.unique(_pair_key(text_idx, tokens)), 2**32
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(words.bounds),
                    "places": _find_phrase_positions(codes, words.bounds, notices),
                    "tokens": pa.ListArray.from_arrays(
                        lengths_to_offsets(
                            np.bincount(unique_text_idx, minlength=len(batch))
                        ),
                        unique_tokens,
                    ),
                    "blocks": _build_candidate_blocks(
                        text_idx, starts, tokens, len(batch), notices
                    ),
                }
            )

    return texts_df.mapInArrow(scan_batches, _SCAN_SCHEMA)


def _find_phrase_positions(
    codes: np.ndarray, offsets: np.ndarray, notices: _CodedNotices
) -> pa.Array:
    """Return the start position and label of every exact phrase match in each text."""
    text_idx = parent_indices(offsets)
    positions = [[] for _ in offsets[1:]]
    for label, phrase in notices.phrases:
        starts = np.flatnonzero(codes == phrase[0])
        starts = starts[starts + len(phrase) <= offsets[text_idx[starts] + 1]]
        for i, code in enumerate(phrase):
            starts = starts[codes[starts + i] == code]
        for start, row_idx in zip(starts, text_idx[starts]):
            positions[row_idx].append((start - offsets[row_idx], label))
    return pa.array(
        map(sorted, positions),
        pa.list_(pa.struct({"first_word": pa.int64(), "label": pa.string()})),
    )


def _find_template_bigrams(
    codes: np.ndarray, offsets: np.ndarray, notices: _CodedNotices
) -> tuple[np.ndarray, ...]:
    """Return the text index, start position and token of every bigram that appears in a template, in text order."""
    starts = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
    keys = _pair_key(codes[starts].astype(np.int64), codes[starts + 1])
    tokens = pc.index_in(keys, notices.pairs).fill_null(-1).to_numpy().astype(np.int64)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    is_valid = (tokens >= 0) & (starts + 1 < offsets[text_idx + 1])
    return text_idx[is_valid], (starts - offsets[text_idx])[is_valid], tokens[is_valid]


def _build_candidate_blocks(
    text_idx: np.ndarray,
    starts: np.ndarray,
    tokens: np.ndarray,
    n_texts: int,
    notices: _CodedNotices,
) -> pa.Array:
    """Return each text's blocks that pass the length filter, i.e. have enough tokens to match some template."""
    blocks_per_stride = [np.empty((3, 0), np.int64)]
    for stride in {template.stride for template in notices.templates}:
        min_overlap = min(
            template.needed
            for template in notices.templates
            if template.stride == stride
        )
        half_block_keys = _pair_key(text_idx, starts // stride)
        block_keys = np.union1d(half_block_keys, half_block_keys[starts >= stride] - 1)
        begin, end = np.searchsorted(half_block_keys, [block_keys, block_keys + 2])
        blocks_per_stride.append(
            np.array([begin, end - begin, np.full_like(begin, stride)])[
                :, end - begin >= min_overlap
            ]
        )
    blocks = np.hstack(blocks_per_stride)
    begin, length, stride = blocks[:, np.argsort(blocks[0])]
    list_arrays = [
        pa.ListArray.from_arrays(
            lengths_to_offsets(length), values[concat_ranges(begin, length)]
        )
        for values in (tokens, starts)
    ]
    block_structs = pa.StructArray.from_arrays(
        [pa.array(stride), *list_arrays], ["stride", "tokens", "starts"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_idx[begin], minlength=n_texts)),
        block_structs,
    )
