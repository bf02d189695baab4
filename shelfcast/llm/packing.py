"""Sequence packing under simultaneous limits on tokens, segments and loss tokens.

Examples are hash-partitioned by id into pools of bounded size, which spreads any source or group of duplicates across
all pools. Each pool is tokenized and packed in one task, so texts are shuffled once and token ids are never shuffled.
The result depends only on the input rows, not on row order, file layout or cluster size.
"""

import math
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import lengths_to_offsets, parent_indices, positions_in_list
from shelfcast.llm.bin_packing import PackingLimits, ExamplePool
from shelfcast.llm.rows import deduplicate_by_id
from shelfcast.llm.token_ids import TokenEncoder

# Token ids are serialized as the raw bytes of an array with this dtype.
ID_TYPE = np.dtype("<u4")

# Target pool size in examples and in bytes of text. Whichever limit is reached first applies.
POOL_EXAMPLES = 4096
POOL_BYTES = 8 * 2**20

_SPANS_TYPE = "array<struct<start long, end long>>"
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, loss_tokens long, doc_tokens long, sequence_id long, offset long, "
    "ids binary, loss_mask binary"
)


def pack_examples(
    examples: DataFrame,
    encoder: TokenEncoder,
    end_id: int,
    limits: PackingLimits = PackingLimits(),
    learned_spans: str | None = None,
    pool_examples: int = POOL_EXAMPLES,
) -> DataFrame:
    """Tokenize examples (``doc_id``, ``text``), append ``end_id`` and pack them, returning one row per piece.

    A piece covers ``length`` of its example's ``doc_tokens`` tokens from ``start``, and is placed at ``offset`` in
    sequence ``sequence_id``. It includes its token ``ids`` and a ``loss_mask`` of one byte per token that sums to
    ``loss_tokens``.

    ``learned_spans`` optionally names a column of ``[start, end)`` character spans to compute loss on, such as the
    assistant turns of a rendered chat. The text is then split at the span boundaries and each chunk is encoded
    separately, so no token crosses a boundary. Spans may overlap, and spans with a null bound are ignored. If the
    column is omitted or its value is null, all tokens contribute to the loss. ``end_id`` always does.

    A null or empty text encodes to just ``end_id``, and long texts are split into as many pieces as needed. Duplicate
    texts with different ids are all packed, ties are broken by a hash of the id, and an empty input returns no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spans = (F.col(learned_spans) if learned_spans else F.lit(None)).cast(_SPANS_TYPE)
    deduplicated = deduplicate_by_id(
        examples.select(
            F.col("doc_id").cast("long"), text.alias("text"), spans.alias("spans")
        )
    )
    num_examples, total_bytes = deduplicated.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    num_pools = math.ceil(
        max(1, num_examples / pool_examples, total_bytes / POOL_BYTES)
    )

    def pack_pool(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
        token_ids, loss_mask, bounds = _encode_examples(table, encoder, end_id)
        pool = ExamplePool(bounds, loss_mask, limits)
        split_points, sequence_indices, offsets = _compute_placements(pool)
        example_indices = np.searchsorted(bounds, split_points[:-1], "right") - 1
        lengths, _, loss_tokens = pool.demand(split_points[:-1], split_points[1:])
        return pa.table(
            {
                "doc_id": table["doc_id"].take(example_indices),
                "start": split_points[:-1] - bounds[example_indices],
                "length": lengths,
                "loss_tokens": loss_tokens,
                "doc_tokens": np.diff(bounds)[example_indices],
                "sequence_id": sequence_indices * num_pools + key[0].as_py(),
                "offset": offsets,
                "ids": _split_to_binary_array(
                    token_ids.astype(ID_TYPE, copy=False), split_points
                ),
                "loss_mask": _split_to_binary_array(loss_mask, split_points),
            }
        )

    pooled = deduplicated.withColumn("draw", F.xxhash64("doc_id")).withColumn(
        "pool", F.pmod("draw", F.lit(num_pools))
    )
    return pooled.groupBy("pool").applyInArrow(pack_pool, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, limits: PackingLimits = PackingLimits()
) -> DataFrame:
    """Assemble pieces into training rows: ``sequence_id``, ``n_tokens``, ``ids``, ``loss_mask`` and ``segments``.

    Each sequence is padded to ``limits.tokens`` unless its length is already a power of two. Padding is masked out
    of the loss.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids", "loss_mask"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    padded_length = F.when(
        F.bit_count("n_tokens") == 1, F.col("n_tokens").cast("int")
    ).otherwise(limits.tokens)

    def concat_and_pad(field: str, pad_bytes: bytes) -> Column:
        concatenated = F.aggregate(
            f"pieces.{field}", F.lit(b""), lambda acc, x: F.concat(acc, x)
        )
        return F.rpad(
            concatenated, padded_length * len(pad_bytes), F.lit(pad_bytes)
        ).alias(field)

    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat_and_pad("ids", np.array(pad_id, ID_TYPE).tobytes()),
        concat_and_pad("loss_mask", bytes(1)),
        F.transform("pieces", lambda piece: piece.dropFields("ids", "loss_mask")).alias(
            "segments"
        ),
    )


def _split_by_loss_spans(text: str, spans: list[dict | None] | None) -> list[str]:
    """Split a text into alternating chunks, where those at odd indices contribute to the loss."""
    if spans is None:
        return ["", text]
    valid_spans = sorted(
        (span["start"], span["end"])
        for span in spans
        if span and None not in span.values()
    )
    split_points = accumulate(
        [0, *[bound for span in valid_spans for bound in span], len(text)], max
    )
    return [text[start:end] for start, end in pairwise(split_points)]


def _encode_examples(
    examples: pa.Table, encoder: TokenEncoder, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all examples, their loss mask and the example boundaries."""
    example_chunks = list(
        map(
            _split_by_loss_spans,
            examples["text"].to_pylist(),
            examples["spans"].to_pylist(),
        )
    )
    chunk_bounds = lengths_to_offsets(list(map(len, example_chunks)))
    token_ids, bounds = encoder.encode(
        pa.array(
            [chunk for chunks in example_chunks for chunk in chunks], pa.large_string()
        )
    )
    loss_mask = np.repeat(positions_in_list(chunk_bounds) % 2 == 1, np.diff(bounds))
    bounds = bounds[chunk_bounds]
    return (
        np.insert(token_ids, bounds[1:], end_id),
        np.insert(loss_mask, bounds[1:], True),
        bounds + np.arange(len(bounds)),
    )


def _compute_placements(pool: ExamplePool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the split points in the pool's tokens, and the sequence index and offset of each resulting piece."""
    sequences = list(pool.sequences())
    bounds = lengths_to_offsets(list(map(len, sequences)))
    starts, ends = np.array([span for spans in sequences for span in spans]).T
    sequence_indices = parent_indices(bounds)
    cumulative_tokens = lengths_to_offsets(ends - starts)
    offsets = cumulative_tokens[:-1] - cumulative_tokens[bounds[sequence_indices]]
    order = np.argsort(starts)
    return (
        np.append(starts[order], pool.bounds[-1]),
        sequence_indices[order],
        offsets[order],
    )


def _split_to_binary_array(values: np.ndarray, split_points: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(split_points * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(split_points) - 1, buffers
    ).cast(pa.binary())
