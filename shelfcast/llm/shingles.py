"""Word shingle sets, SuperMinHash signatures and exact Jaccard similarity for a batch of texts."""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from shelfcast.llm.arrays import lengths_to_offsets, parent_indices, positions_in_list
from shelfcast.llm.words import WHITESPACE_RULE

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A signature value packs a random fraction into this many low bits, and the rank into the bits above.
_FRACTION_BITS = 48

# Maximum number of elements per chunk of the binary incidence matrix used to count shared shingles.
_MAX_CHUNK_ELEMENTS = 2**22


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct shingles as sorted 64-bit hashes. ``bounds`` holds the per-text offsets into ``hashes``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build the shingle sets. A text under ``shingle_size`` words yields one shingle, or none if it has no words."""
        words = WHITESPACE_RULE.split(texts)
        distinct_words = words.distinct.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )

        # Zero-pad between texts so that a short text's shingle cannot include words from the next text.
        padding = shingle_size - 1
        lengths = np.diff(words.bounds)
        padded_offsets = lengths_to_offsets(lengths + padding)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[np.arange(len(words.codes)) + padding * parent_indices(words.bounds)] = (
            word_hashes[words.codes]
        )

        offsets = lengths_to_offsets(np.maximum(lengths - padding, lengths > 0))
        positions = positions_in_list(offsets)
        starts = np.repeat(padded_offsets[:-1], np.diff(offsets)) + positions
        hashes = np.zeros(len(starts), np.uint64)
        for i in range(shingle_size):
            hashes = hashes * _HASH_MULTIPLIER + padded[starts + i]
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        unique_idx = np.flatnonzero((positions == 0) | (hashes != np.roll(hashes, 1)))
        return cls(hashes[unique_idx], np.searchsorted(unique_idx, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Equal sets have equal digests."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end].tobytes())
            for start, end in pairwise(self.bounds)
        ]

    def signatures(self, length: int) -> np.ndarray:
        """Compute SuperMinHash signatures (Ertl, 2017), whose per-slot collision probability is the Jaccard similarity.

        Each shingle permutes the slots and generates the candidate value j plus a random fraction for the j-th one;
        each slot keeps its minimum. A single shingle thus rarely supplies many minima, which lowers the variance.
        A set terminates early once all its slots are filled, since later candidates cannot be lower. The permutations
        are random strides modulo a prime, which are pairwise independent and need no per-shingle table.
        """
        num_slots = next(
            n
            for n in count(max(length, 2))
            if all(n % divisor for divisor in range(2, n))
        )
        sentinel = np.iinfo(np.uint64).max
        minima = np.full((len(self.sizes), num_slots), sentinel)
        state = _splitmix64(self.hashes)
        set_idx = parent_indices(self.bounds)
        slot = ((state >> 32) % num_slots).astype(np.int64)
        stride = ((state & 0xFFFFFFFF) % (num_slots - 1)).astype(np.int64) + 1
        is_incomplete = self.sizes > 0
        for rank in range(num_slots):
            if not len(set_idx):
                break
            state += _HASH_MULTIPLIER
            candidates = (_splitmix64(state) >> (64 - _FRACTION_BITS)) | np.uint64(
                rank << _FRACTION_BITS
            )
            np.minimum.at(minima.reshape(-1), set_idx * num_slots + slot, candidates)
            slot = (slot + stride) % num_slots
            is_incomplete[is_incomplete] = minima[is_incomplete].max(axis=1) == sentinel
            if not (active := is_incomplete[set_idx]).all():
                state = state[active]
                set_idx = set_idx[active]
                slot = slot[active]
                stride = stride[active]
        return minima[:, :length]

    def band_keys(self, num_bands: int, rows_per_band: int) -> np.ndarray:
        """Return one LSH bucket key per set and band, hashed from the band number and the band's signature values."""
        values = self.signatures(num_bands * rows_per_band).reshape(
            -1, num_bands, rows_per_band
        )
        keys = _splitmix64(np.arange(1, num_bands + 1, dtype=np.uint64))
        for row in range(rows_per_band):
            keys = _splitmix64(keys + values[:, :, row])
        return keys.view(np.int64)

    def similar_pairs(self, min_percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs (i < j) of sets with a Jaccard similarity of at least ``min_percent`` percent."""
        sizes, order = self.sizes, np.argsort(self.hashes)
        sorted_hashes = self.hashes[order]
        is_repeat = np.concatenate(
            [[False], sorted_hashes[1:] == sorted_hashes[:-1], [False]]
        )
        is_shared = is_repeat[:-1] | is_repeat[1:]
        set_idx = parent_indices(self.bounds)[order[is_shared]]
        col_idx = np.cumsum(~is_repeat[:-1][is_shared]) - 1

        intersections = np.zeros((len(sizes), len(sizes)))
        chunk_width = max(1, _MAX_CHUNK_ELEMENTS // len(sizes))
        for start, end in pairwise(
            lengths_to_offsets(np.bincount(col_idx // chunk_width))
        ):
            chunk = np.zeros(
                (len(sizes), col_idx[end - 1] % chunk_width + 1), np.float32
            )
            chunk[set_idx[start:end], col_idx[start:end] % chunk_width] = 1
            intersections += chunk @ chunk.T
        return np.nonzero(
            np.triu(
                100 * intersections
                >= min_percent * (sizes[:, None] + sizes - intersections),
                1,
            )
        )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer with good avalanche behavior."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
