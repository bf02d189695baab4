"""Binned training matrix: about 35 bytes per row, compared with over 300 for a feature vector.

Tree splits only need a value's bin index, so each feature is encoded as one byte and features with few bins are packed
into the same byte.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import MissingInputError
from shelfcast.functions.columns import quoted
from shelfcast.schemas import SERIES_DATE_KEY

# A batch of rows: packed bin codes (one array per column), sampling hashes, and residuals after the trees fitted so far.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]

DRAWS = 2**32

# Approximate sample size for computing quantile bin edges. All rows are still binned and used for training.
_EDGE_ROWS = 2**16
_BLOCK_ROWS = 2**17

# Up to this many rows are fitted in a single task, where growing a tree level is cheaper than launching a job.
_ONE_TASK_ROWS = 1_000_000
_MIN_ROWS_PER_TASK = 500_000
_MAX_ROWS_PER_TASK = 4_000_000

# Tasks that all run concurrently can cache their rows for the whole fit, which justifies up to about 560 MB per task.
_MAX_KEPT_ROWS = 16_000_000


def feature_array(inputs: Sequence[str]) -> Column:
    """Return the input features, in order, as an array of doubles with nulls replaced by 0."""
    return F.expr(
        f"array({', '.join(f'coalesce(double({quoted(name)}), 0d)' for name in inputs)})"
    )


def example_columns(inputs: Sequence[str]) -> list[Column]:
    """Return the features, target and ``draw``, a key hash that makes all sampling independent of partitioning."""
    key_hash = F.pmod(F.xxhash64(*SERIES_DATE_KEY), F.lit(DRAWS))
    return [
        feature_array(inputs).alias("values"),
        F.col("units_sold"),
        key_hash.alias("draw"),
    ]


def in_binning_sample(draws: Column | np.ndarray, rows: int) -> Column | np.ndarray:
    """Return a mask for the sample used to compute bin edges, given the total row count ``rows``."""
    return draws < DRAWS * _EDGE_ROWS // rows


class Bins:
    """Bin edges and packing layout. Each feature's bin index is a mixed-radix digit located by ``(column, stride)``."""

    def __init__(self, examples: pa.Table, max_bins: int) -> None:
        self.edges = [
            _compute_bin_edges(values, max_bins)
            for values in _to_feature_major(examples)
        ]
        self.sizes = [len(edges) + 1 for edges in self.edges]
        self.codes = max(256, *self.sizes)
        self.places, cardinalities = [], [1]
        for size in self.sizes:
            if min(cardinalities) * size > self.codes:
                cardinalities.append(1)
            column = cardinalities.index(min(cardinalities))
            self.places.append((column, cardinalities[column]))
            cardinalities[column] *= size
        self.columns, self.dtype = len(cardinalities), np.min_scalar_type(
            self.codes - 1
        )

    def encode(self, examples: pa.Table) -> Block:
        codes = np.zeros((self.columns, len(examples)), self.dtype)
        for values, edges, (column, stride) in zip(
            _to_feature_major(examples), self.edges, self.places, strict=True
        ):
            codes[column] += (np.searchsorted(edges, values) * stride).astype(
                self.dtype
            )
        return (
            codes,
            examples["draw"].to_numpy().astype(np.uint32),
            examples["units_sold"].to_numpy().astype(float),
        )

    def empty_block(self) -> Block:
        return (
            np.zeros((self.columns, 0), self.dtype),
            np.zeros(0, np.uint32),
            np.zeros(0),
        )

    def of_input(self, histograms: np.ndarray, feature_index: int) -> np.ndarray:
        """Marginalize histograms indexed by packed column and code into histograms over one feature's bins."""
        (column, stride), size = self.places[feature_index], self.sizes[feature_index]
        outer_size = self.codes // (size * stride)
        column_hist = histograms[..., column, : outer_size * size * stride]
        return column_hist.reshape(
            *column_hist.shape[:-1], outer_size, size, stride
        ).sum(axis=(-3, -1))


@dataclass(frozen=True)
class BinnedMatrix:
    spark: SparkSession
    bins: Bins
    blocks: RDD[Block]


def count_training_rows(train: DataFrame) -> int:
    row_count = train.count()
    if row_count == 0:
        raise MissingInputError(
            "there are no training rows: the history is too short for the warm-up and the split"
        )
    return row_count


def binned_matrix(
    train: DataFrame, inputs: Sequence[str], most_bins: int
) -> BinnedMatrix:
    """Bin every row of ``train`` before the shuffle, then repartition the encoded batches evenly."""
    row_count = count_training_rows(train)
    examples = train.select(example_columns(inputs))
    bins = Bins(
        examples.filter(in_binning_sample(F.col("draw"), row_count)).toArrow(),
        most_bins,
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch["units_sold"].null_count:
                raise ValueError("units_sold must not be null in training rows")
            block = bins.encode(pa.table(batch))
            yield pa.record_batch(
                [[array.tobytes()] for array in block], ["codes", "draws", "units"]
            )

    encoded = examples.mapInArrow(
        encode_batches, "codes binary, draws binary, units binary"
    )
    balanced = encoded.repartition(
        _tasks(row_count, train.sparkSession.sparkContext.defaultParallelism)
    )
    return BinnedMatrix(
        train.sparkSession,
        bins,
        balanced.rdd.mapPartitions(lambda rows: _build_blocks(rows, bins)),
    )


def _tasks(rows: int, cores: int) -> int:
    """Return the task count, limited to a single wave unless the per-task memory limit requires more."""
    if rows <= _ONE_TASK_ROWS:
        return 1
    waves = (
        1
        if rows <= cores * _MAX_KEPT_ROWS
        else math.ceil(rows / (cores * _MAX_ROWS_PER_TASK))
    )
    return min(math.ceil(rows / _MIN_ROWS_PER_TASK), cores * waves)


def _build_blocks(encoded_batches: Iterable[Row], bins: Bins) -> Iterator[Block]:
    buffer, row_count = [], 0
    for codes, draws, units in encoded_batches:
        columns = np.frombuffer(codes, bins.dtype).reshape(bins.columns, -1)
        buffer.append((columns, np.frombuffer(draws, np.uint32), np.frombuffer(units)))
        row_count += columns.shape[1]
        if row_count >= _BLOCK_ROWS:
            yield tuple(map(np.hstack, zip(*buffer, strict=True)))
            buffer, row_count = [], 0
    if buffer:
        yield tuple(map(np.hstack, zip(*buffer, strict=True)))


def _to_feature_major(examples: pa.Table) -> np.ndarray:
    return (
        examples["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
        .T
    )


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return quantile bin edges as midpoints between adjacent distinct values.

    When a frequent value spans several quantiles, the duplicate edges shift to the following values.
    """
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(midpoints) < max_bins:
        return midpoints
    rank = np.arange(1, max_bins)
    indices = (
        np.maximum.accumulate(
            np.searchsorted(counts.cumsum(), rank * counts.sum() / max_bins) - rank
        )
        + rank
    )
    return midpoints[indices[indices < len(midpoints)]]
