"""Histogram-based gradient boosting on a ``BinnedMatrix``, following MLlib's ``GBTRegressor`` with squared error loss.

The first tree fits the target and later trees fit the gradient. Rows are sampled per tree and features per node.
Each tree level takes one pass, in which tasks aggregate row counts and residual sums by node and bin. Only the smaller
child of a split is aggregated; its sibling's histogram is derived by subtraction from the parent's. Models that differ
only in learning rate share the same passes.

A long fit runs all passes in a single barrier stage if the cluster supports it. Otherwise each pass is a separate job.
"""

import math
from collections.abc import Callable, Generator, Iterable, Sequence
from contextlib import closing
from dataclasses import asdict
from functools import partial, reduce
from types import SimpleNamespace

import numpy as np
from pyspark import RDD, StorageLevel

from shelfcast.models.lockstep import AllReduceFn, run_barrier_stage
from shelfcast.models.matrix import DRAWS, Bins, Block, BinnedMatrix
from shelfcast.settings import ModelSettings

# A tree is an array of nodes, with parents before children. Rows whose feature ``input`` exceeds the threshold ``edge``
# go to the right child, at ``left + 1``. In binned form, these are the rows whose code in ``column``, modulo ``span``,
# is at least ``cut``. Leaves have -1 in all of these fields.
Tree = np.ndarray
_NODE = np.dtype(
    [(name, "f8") for name in ("rows", "value", "gain", "edge")]
    + [(name, "i4") for name in ("input", "left", "column", "span", "cut")]
)
_NO_SPLIT = (-1,) * 7

# Residuals are quantized to multiples of this value, so their sums are exact up to 2 ** 35 units and order-independent.
_RESOLUTION = 2.0**-18

# Intervals, in trees, for refreshing the cached residuals and for resetting their RDD lineage.
_TREES_PER_CACHE = 4
_TREES_PER_LINEAGE = 64

_MAX_DIRECT_RESULTS = 64

# Up to this many passes, separate jobs cost little more than synchronizing the tasks of a barrier stage.
_FEW_PASSES = 25

# Summing a run of rows in the same histogram cell costs about as much as adding this many rows individually.
_ROWS_PER_RUN = 12

# Computes a block's histograms, given the trees not yet applied to its residuals.
HistogramFn = Callable[[Block, Sequence[Tree]], np.ndarray]

# Runs one pass over all blocks. The histogram functions and the aggregated histograms are keyed by model index.
AggregateFn = Callable[[dict[int, HistogramFn]], dict[int, np.ndarray]]


def to_executor_settings(settings: ModelSettings) -> SimpleNamespace:
    """Convert the settings to a plain namespace that executors can deserialize without this package."""
    return SimpleNamespace(**asdict(settings))


def fit_trees(matrix: BinnedMatrix, settings: ModelSettings) -> list[Tree]:
    """Fit boosted trees on all rows. The result depends on the rows and the seed, not on the partitioning."""
    return fit_trees_by_rate(matrix, settings, [settings.learning_rate])[0]


def fit_trees_by_rate(
    matrix: BinnedMatrix, settings: ModelSettings, learning_rates: Sequence[float]
) -> list[list[Tree]]:
    """Fit one model per learning rate, as ``fit_trees`` would, sharing the jobs and one cached copy of the bin codes."""
    bins = matrix.bins
    executor_settings = to_executor_settings(settings)
    if matrix.blocks.getNumPartitions() == 1:
        return matrix.blocks.mapPartitions(
            lambda blocks: _fit_local_blocks(
                blocks, bins, executor_settings, learning_rates
            )
        ).collect()
    if settings.trees * settings.max_depth > _FEW_PASSES:
        models = run_barrier_stage(
            matrix.spark,
            matrix.blocks,
            lambda blocks, all_reduce: _fit_local_blocks(
                blocks, bins, executor_settings, learning_rates, all_reduce
            ),
        )
        if models is not None:
            return models
    with closing(_CachedBlocks(matrix.blocks, len(learning_rates))) as cached:
        return _boost(
            cached.total, cached.subtract, bins, executor_settings, learning_rates
        )


def fit_trees_locally(
    blocks: Iterable[Block], bins: Bins, settings: SimpleNamespace
) -> list[Tree]:
    """Fit the same trees as ``fit_trees``, on blocks that fit in local memory."""
    return _fit_local_blocks(blocks, bins, settings, [settings.learning_rate])[0]


def _fit_local_blocks(
    blocks: Iterable[Block],
    bins: Bins,
    settings: SimpleNamespace,
    learning_rates: Sequence[float],
    all_reduce: AllReduceFn = np.asarray,
) -> list[list[Tree]]:
    """Fit on this task's blocks, using ``all_reduce`` to combine histograms with any other participating tasks."""
    local_blocks = [
        [block] * len(learning_rates) for block in list(blocks) or [bins.empty_block()]
    ]

    def aggregate_histograms(measures: dict[int, HistogramFn]) -> dict[int, np.ndarray]:
        local_histograms = reduce(
            _merge_histograms,
            (
                _compute_model_histograms(measures, [], versions)
                for versions in local_blocks
            ),
        )
        return {
            model_idx: all_reduce(histograms)
            for model_idx, histograms in local_histograms.items()
        }

    def update_residuals(trees: Sequence[Tree]) -> None:
        for versions in local_blocks:
            versions[:] = _update_model_residuals([trees], versions)

    return _boost(
        aggregate_histograms, update_residuals, bins, settings, learning_rates
    )


def predict_leaves(tree: Tree, codes: np.ndarray) -> np.ndarray:
    """Return the leaf node index for each row."""
    node_ids = np.zeros(codes.shape[1], np.min_scalar_type(len(tree)))
    for node, (left, column, span, cut) in enumerate(
        tree[["left", "column", "span", "cut"]].tolist()
    ):
        if left >= 0:
            column_codes = codes[column]
            if span <= np.iinfo(codes.dtype).max:
                column_codes = column_codes - column_codes // span * span
            node_ids += (node_ids == node).view(np.uint8) * (
                (column_codes >= cut).view(np.uint8) + node_ids.dtype.type(left - node)
            )
    return node_ids


class _CachedBlocks:
    """Training blocks cached on the executors. Lost blocks are recomputed from the matrix and the trees fitted so far.

    Each model has its own version of every block, with separate residuals, and adds one tree per boosting round.
    """

    def __init__(self, blocks: RDD[Block], models: int) -> None:
        self.source = blocks.map(lambda block: [block] * models)
        self.rounds = []
        self.applied = 0
        self.caches = [self._cache(self.source, [])]

    def total(self, measures: dict[int, HistogramFn]) -> dict[int, np.ndarray]:
        cached = self.caches[-1]
        pending = self.rounds[self.applied :]
        depth = 1 if cached.getNumPartitions() <= _MAX_DIRECT_RESULTS else 2
        histograms = cached.map(
            partial(_compute_model_histograms, measures, pending)
        ).treeReduce(_merge_histograms, depth)
        while len(self.caches) > 1:
            self.caches.pop(0).unpersist()
        return histograms

    def subtract(self, trees: Sequence[Tree]) -> None:
        self.rounds.append(trees)
        if len(self.rounds) % _TREES_PER_CACHE == 0:
            base_rdd, num_applied = (
                (self.caches[-1], self.applied)
                if len(self.rounds) % _TREES_PER_LINEAGE
                else (self.source, 0)
            )
            self.caches.append(self._cache(base_rdd, self.rounds[num_applied:]))
            self.applied = len(self.rounds)

    def close(self) -> None:
        for cached in self.caches:
            cached.unpersist()

    @staticmethod
    def _cache(
        blocks: RDD[list[Block]], rounds: Sequence[Sequence[Tree]]
    ) -> RDD[list[Block]]:
        return blocks.map(partial(_update_model_residuals, rounds)).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )


def _compute_model_histograms(
    measures: dict[int, HistogramFn],
    rounds: Sequence[Sequence[Tree]],
    versions: list[Block],
) -> dict[int, np.ndarray]:
    return {
        model_idx: histogram_fn(
            versions[model_idx], [trees[model_idx] for trees in rounds]
        )
        for model_idx, histogram_fn in measures.items()
    }


def _merge_histograms(
    some: dict[int, np.ndarray], more: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return {
        model_idx: histograms + more[model_idx]
        for model_idx, histograms in some.items()
    }


def _update_model_residuals(
    rounds: Sequence[Sequence[Tree]], versions: list[Block]
) -> list[Block]:
    return [
        _update_residuals([trees[model_idx] for trees in rounds], block)
        for model_idx, block in enumerate(versions)
    ]


def _update_residuals(trees: Sequence[Tree], block: Block) -> Block:
    codes, draws, residuals = block
    for tree in trees:
        residuals = residuals - (
            np.rint(tree["value"] / _RESOLUTION) * _RESOLUTION
        ).take(predict_leaves(tree, codes))
    return codes, draws, residuals


def _compute_histograms(
    tree: Tree,
    nodes: list[int],
    salt: np.ndarray,
    share: float,
    size: int,
    block: Block,
    pending: Sequence[Tree],
) -> np.ndarray:
    """Compute the count and residual sum of the sampled rows in each of ``nodes``, by column and bin code."""
    codes, draws, _ = block
    node_ids = predict_leaves(tree, codes)
    is_sampled = (draws ^ salt[0]) * (salt[1] | 1) <= math.ceil(share * DRAWS) - 1
    row_indices = np.flatnonzero(
        is_sampled & reduce(np.logical_or, (node_ids == node for node in nodes))
    )
    codes, _, residuals = _update_residuals(
        pending, tuple(array.take(row_indices, axis=-1, mode="wrap") for array in block)
    )
    num_cells = len(nodes) * size
    node_offsets = np.zeros(len(tree), np.min_scalar_type(num_cells - 1))
    node_offsets[nodes] = range(0, num_cells, size)
    row_offsets = node_offsets.take(node_ids.take(row_indices))
    histograms = np.zeros((len(codes), num_cells), complex)
    # Pack each row's count (real part) and residual (imaginary part) into a complex number to add both in one step.
    row_stats = np.ones(len(row_indices), complex)
    row_stats.imag = residuals
    for histogram, column_codes in zip(histograms, codes, strict=True):
        np.add.at(histogram, *_merge_runs(row_offsets + column_codes, row_stats))
    return np.ascontiguousarray(
        histograms.view(float)
        .reshape(len(codes), len(nodes), size, 2)
        .transpose(1, 3, 0, 2)
    )


def _merge_runs(
    cells: np.ndarray, row_stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pre-aggregate consecutive rows in the same cell when that is faster. Ids and prices rarely change between rows."""
    is_boundary = cells[1:] != cells[:-1]
    if np.count_nonzero(is_boundary) * _ROWS_PER_RUN >= len(cells):
        return cells, row_stats
    run_starts = np.concatenate([[0], np.flatnonzero(is_boundary) + 1])
    return cells.take(run_starts), np.add.reduceat(row_stats, run_starts)


def _boost(
    total: AggregateFn,
    update_residuals: Callable[[list[Tree]], None],
    bins: Bins,
    settings: SimpleNamespace,
    learning_rates: Sequence[float],
) -> list[list[Tree]]:
    models = [[] for _ in learning_rates]
    for iteration in range(settings.trees):
        trees = _grow_trees_by_level(
            total,
            [
                _grow_tree(
                    bins, settings, np.random.default_rng([settings.seed, iteration])
                )
                for _ in learning_rates
            ],
        )
        for model, tree, rate in zip(models, trees, learning_rates, strict=True):
            # The gradient of the squared error is twice the residual.
            tree["value"] *= 2 * rate if iteration else 1
            model.append(tree)
        update_residuals(trees)
    return models


def _grow_trees_by_level(
    total: AggregateFn, tree_builders: list[Generator[HistogramFn, np.ndarray, Tree]]
) -> list[Tree]:
    """Grow several trees level by level, with one shared pass per level for all unfinished trees."""
    trees = {}
    histograms_by_model = dict.fromkeys(range(len(tree_builders)))
    while histograms_by_model:
        histogram_fns = {}
        for model_idx, histograms in histograms_by_model.items():
            try:
                histogram_fns[model_idx] = tree_builders[model_idx].send(histograms)
            except StopIteration as stop:
                trees[model_idx] = stop.value
        histograms_by_model = total(histogram_fns) if histogram_fns else {}
    return [trees[model_idx] for model_idx in range(len(tree_builders))]


def _grow_tree(
    bins: Bins, settings: SimpleNamespace, rng: np.random.Generator
) -> Generator[HistogramFn, np.ndarray, Tree]:
    """Grow one tree whose node values are mean residuals.

    For each level, this generator yields a histogram function and is sent the aggregated histograms.
    """
    salt, nodes = rng.integers(DRAWS, size=2, dtype=np.uint32), [(0, 0, *_NO_SPLIT)]

    def make_histogram_fn(node_ids: list[int]) -> HistogramFn:
        return partial(
            _compute_histograms,
            np.array(nodes, _NODE),
            node_ids,
            salt,
            settings.row_sample,
            bins.codes,
        )

    def make_leaf(row_count: float, residual_sum: float) -> tuple:
        return row_count, residual_sum / max(row_count, 1), *_NO_SPLIT

    level_nodes, histograms = [0], (yield make_histogram_fn([0]))
    nodes[0] = make_leaf(*histograms[0, :, 0].sum(axis=-1))
    for depth in range(1, settings.max_depth + 1):
        parents = []
        smaller_children = []
        larger_children = []
        for node_pos, (
            gain,
            feature_idx,
            split_bin,
            left_stats,
            right_stats,
        ) in _find_best_splits(histograms, bins, settings, rng).items():
            left, (column, stride) = len(nodes), bins.places[feature_idx]
            routing = (
                left,
                column,
                stride * bins.sizes[feature_idx],
                stride * (split_bin + 1),
            )
            nodes[level_nodes[node_pos]] = (
                *nodes[level_nodes[node_pos]][:2],
                gain,
                bins.edges[feature_idx][split_bin],
                feature_idx,
                *routing,
            )
            nodes += [make_leaf(*left_stats), make_leaf(*right_stats)]
            parents.append(node_pos)
            smaller_children.append(left + int(left_stats[0] > right_stats[0]))
            larger_children.append(left + int(left_stats[0] <= right_stats[0]))
        if not parents or depth == settings.max_depth:
            break
        child_histograms = yield make_histogram_fn(smaller_children)
        level_nodes = smaller_children + larger_children
        histograms = np.concatenate(
            [child_histograms, histograms[parents] - child_histograms]
        )
    return np.array(nodes, _NODE)


def _find_best_splits(
    histograms: np.ndarray,
    bins: Bins,
    settings: SimpleNamespace,
    rng: np.random.Generator,
) -> dict[int, tuple]:
    """Find the best split for each node, omitting nodes where no split reduces the variance.

    Each split holds the gain, the feature index, the last bin of the left child, and both children's row count and
    residual sum. Splits are keyed by the node's position in ``histograms``.
    """
    num_features, best_splits = len(bins.sizes), {}
    is_candidate = rng.random((num_features, len(histograms))).argsort(
        axis=0
    ) < math.ceil(settings.column_sample * num_features)
    best_gains = np.zeros(len(histograms))
    for feature_idx in range(num_features):
        left_stats = bins.of_input(histograms, feature_idx).cumsum(axis=-1)
        right_stats = left_stats[..., -1:] - left_stats
        (left_count, left_sum), (right_count, right_sum) = left_stats.swapaxes(
            0, 1
        ), right_stats.swapaxes(0, 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                left_count
                * right_count
                * (
                    (left_sum / left_count - right_sum / right_count)
                    / (left_count + right_count)
                )
                ** 2
            )
        gains[np.minimum(left_count, right_count) < settings.min_leaf_rows] = 0
        for node_pos in np.flatnonzero(
            is_candidate[feature_idx] & (gains.max(axis=-1) > best_gains)
        ).tolist():
            split_bin = gains[node_pos].argmax()
            best_gains[node_pos] = gains[node_pos, split_bin]
            best_splits[node_pos] = (
                best_gains[node_pos],
                feature_idx,
                split_bin,
                left_stats[node_pos, :, split_bin],
                right_stats[node_pos, :, split_bin],
            )
    return best_splits
