"""Vector bin packing of a pool of examples, using the dot-product heuristic (Panigrahy et al., 2011).

Each example consumes tokens, one segment and loss tokens, and each sequence has a capacity for all three. The
bin-centric pass fills one sequence at a time. Among the examples that fit, it picks the one whose demand has the
largest dot product with the remaining capacity, which pairs long prompts with long answers.

When segments are the bottleneck, this leaves short examples until last, in underfilled sequences. If the packing is
inefficient, an item-centric pass is also tried, which assigns each example to a sequence by the same dot product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shelfcast.errors import SettingsError
from shelfcast.llm.arrays import lengths_to_offsets

Span = tuple[int, int]

# A packing is inefficient if its sequence count exceeds this multiple of the lower bound set by the tightest limit.
_SLACK_FACTOR = 1.02


@dataclass(frozen=True)
class PackingLimits:
    """Capacity limits for one packed sequence.

    An example is split if it cannot fit in an empty sequence. If ``max_gap`` is set, an example is also split to fill
    a gap of more than ``max_gap`` tokens in which no example fits. This suits continuous text better than instructions.
    """

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    max_gap: int | None = None

    def __post_init__(self) -> None:
        if (
            min(self.tokens, self.segments, self.loss_tokens) < 1
            or (self.max_gap or 0) < 0
        ):
            raise SettingsError(
                f"limits must be at least 1 and max_gap at least 0, not {self}"
            )


class ExamplePool:
    """Examples concatenated into one flat token array and delimited by ``offsets``."""

    def __init__(
        self, offsets: np.ndarray, loss_mask: np.ndarray, limits: PackingLimits
    ) -> None:
        self.bounds, self.limits = offsets, limits
        self._loss_before = lengths_to_offsets(loss_mask)
        self._capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])

    def demand(self, start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        """Return the token, segment and loss-token counts of one or more spans."""
        return np.array(
            [
                end - start,
                np.ones_like(start),
                self._loss_before[end] - self._loss_before[start],
            ]
        )

    def sequences(self) -> Iterator[list[Span]]:
        """Yield the spans of each packed sequence. Packing is deterministic and covers every token exactly once."""
        pending = []
        for start, end in pairwise(self.bounds):
            while start < end:
                split_at = min(end, self._furthest_end(start, self._capacity))
                if split_at - start == self.limits.tokens:
                    yield [(start, split_at)]
                else:
                    pending.append((start, split_at))
                start = split_at
        if pending:
            yield from self._combine(np.array(pending))

    def _furthest_end(self, start: int, remaining: np.ndarray) -> int:
        tokens, _, loss_tokens = remaining
        return min(
            start + tokens,
            self._loss_before.searchsorted(
                self._loss_before[start] + loss_tokens, "right"
            )
            - 1,
        )

    def _combine(self, spans: np.ndarray) -> list[list[Span]]:
        demands = self.demand(*spans.T)
        bins_needed = demands.sum(axis=1) / self._capacity
        # Normalize demand and remaining capacity by each limit, and weight it by the sequences it alone would require.
        weights = bins_needed / self._capacity / self._capacity
        min_bins = math.ceil(bins_needed.max())
        packed = list(self._fill_in_turn(spans.copy(), demands.copy(), weights))
        if len(packed) <= _SLACK_FACTOR * min_bins:
            return packed
        return min(
            packed, self._fill_side_by_side(spans, demands, weights, min_bins), key=len
        )

    def _fill_side_by_side(
        self, spans: np.ndarray, demands: np.ndarray, weights: np.ndarray, num_bins: int
    ) -> list[list[Span]]:
        """Pack examples largest first into ``num_bins`` sequences, opening a new one when an example fits in none."""
        remaining = np.repeat(self._capacity[:, None], len(spans), axis=1)
        bins = [[] for _ in spans]
        for span_idx in np.argsort(
            -_dot_products(weights * self._capacity, demands), kind="stable"
        ):
            demand = demands[:, span_idx]
            fits = (demand[:, None] <= remaining[:, :num_bins]).all(axis=0)
            if not fits[
                best := (
                    _dot_products(weights * demand, remaining[:, :num_bins]) * fits
                ).argmax()
            ]:
                best, num_bins = num_bins, num_bins + 1
            remaining[:, best] -= demand
            bins[best].append(tuple(spans[span_idx]))
        return list(filter(None, bins))

    def _fill_in_turn(
        self, spans: np.ndarray, demands: np.ndarray, weights: np.ndarray
    ) -> Iterator[list[Span]]:
        while len(spans):
            remaining, sequence = self._capacity.copy(), []
            while len(spans) and (
                choice := self._choose(spans, demands, weights, remaining)
            ):
                best, split_at = choice
                start, end = spans[best]
                sequence.append((start, split_at))
                remaining -= self.demand(start, split_at)
                if split_at < end:
                    spans[best], demands[:, best] = (split_at, end), self.demand(
                        split_at, end
                    )
                else:
                    spans[best], demands[:, best] = spans[-1], demands[:, -1]
                    spans, demands = spans[:-1], demands[:, :-1]
            yield sequence

    def _choose(
        self,
        spans: np.ndarray,
        demands: np.ndarray,
        weights: np.ndarray,
        remaining: np.ndarray,
    ) -> tuple[int, int] | None:
        """Return the index of the next span to pack and the offset to pack up to, or None to close the sequence."""
        tokens, segments, _ = remaining
        if not tokens or not segments:
            return None
        scores = _dot_products(weights * remaining, demands)
        fits = (demands <= remaining[:, None]).all(axis=0)
        if fits[best := (scores * fits).argmax()]:
            return best, spans[best, 1]
        start = spans[best := scores.argmax(), 0]
        split_at = self._furthest_end(start, remaining)
        return (
            (best, split_at)
            if self.limits.max_gap is not None
            and split_at - start > self.limits.max_gap
            else None
        )


def _dot_products(vector: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Dot ``vector`` with each column. Avoids BLAS, whose machine-dependent rounding could change tie-breaking."""
    return (vector[:, None] * matrix).sum(axis=0)
