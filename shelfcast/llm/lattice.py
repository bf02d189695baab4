"""Subword segmentation lattices for a batch of words, with the forward-backward algorithm in log space."""

from dataclasses import dataclass
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import lengths_to_offsets, get_utf8_buffers, parent_indices
from shelfcast.llm.vocabulary import WORD_START, Vocabulary


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice with one arc per piece occurrence, from byte ``start`` to byte ``end`` of its ``word``."""

    lengths: np.ndarray
    word: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    score: np.ndarray

    def log_likelihoods(self) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations."""
        return self._forward(self.start, self.end)[self._origins + self.lengths]

    def arc_probabilities(self) -> np.ndarray:
        """Return the posterior probability of each arc given its word."""
        length = self.lengths[self.word]
        offset = self._origins[self.word]
        log_alpha = self._forward(self.start, self.end)
        log_beta = self._forward(length - self.end, length - self.start)
        log_joint = (
            log_alpha[offset + self.start]
            + self.score
            + log_beta[offset + length - self.end]
        )
        return np.exp(log_joint - log_alpha[offset + length])

    @property
    def _origins(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths + 1)[:-1]

    def _forward(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Compute the log-probability of every word prefix, vectorised across words, one byte position at a time."""
        order = np.argsort(end.astype(np.min_scalar_type(end.max())), kind="stable")
        offset = self._origins[self.word]
        source = (offset + start)[order]
        target = (offset + end)[order]
        score = self.score[order]
        log_alpha = np.full(self.lengths.sum() + len(self.lengths), -np.inf)
        log_alpha[self._origins] = 0
        for lo, hi in pairwise(lengths_to_offsets(np.bincount(end))):
            np.logaddexp.at(
                log_alpha, target[lo:hi], log_alpha[source[lo:hi]] + score[lo:hi]
            )
        return log_alpha


class LatticeBuilder:
    """Builds lattices in one Aho-Corasick pass. Decoding as Latin-1 lets the matcher treat each byte as a character."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._scores = vocabulary.scores
        self._piece_lengths = np.array([len(piece) for piece in vocabulary.pieces])
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(vocabulary.pieces):
            self._matcher.add_word(piece.decode("latin-1"), piece_id)
        self._matcher.make_automaton()

    def build(self, words: pa.Array) -> Lattice:
        data, offsets = get_utf8_buffers(words)
        text = np.insert(data, offsets[:-1], WORD_START[0]).tobytes().decode("latin-1")
        offsets = offsets + np.arange(len(offsets))
        last_byte, piece_id = (
            np.fromiter(chain.from_iterable(self._matcher.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        word_idx = parent_indices(offsets)[last_byte]
        end = last_byte + 1 - offsets[word_idx]
        start = end - self._piece_lengths[piece_id]
        word_idx, start, end, piece_id = (
            column[start >= 0] for column in (word_idx, start, end, piece_id)
        )
        return Lattice(
            np.diff(offsets), word_idx, start, end, piece_id, self._scores[piece_id]
        )
