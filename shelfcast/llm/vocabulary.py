"""Load the pieces of a pretrained subword tokenizer, with a probability for each."""

import os
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import sentencepiece

from shelfcast.errors import SettingsError

DEFAULT_MODEL = "piece_bpe_32k.model"

# Words are segmented with a leading space, which SentencePiece models represent as ``_SPACE_MARKER``.
WORD_START = b" "
_SPACE_MARKER = "▁"

# Probability of an out-of-vocabulary byte, relative to the rarest piece.
_FALLBACK_ODDS = 1e-4


@dataclass(frozen=True)
class Vocabulary:
    """Distinct ``pieces`` as bytes, and their natural log-probabilities. All 256 bytes are among the pieces."""

    pieces: list[bytes]
    scores: np.ndarray

    @classmethod
    def of(cls, probabilities: Mapping[bytes, float]) -> "Vocabulary":
        """Build a vocabulary with byte fallback, adding any missing single bytes so that every text can be segmented."""
        fallback_prob = _FALLBACK_ODDS * min(probabilities.values())
        piece_probs = {bytes([byte]): fallback_prob for byte in range(256)} | dict(
            probabilities
        )
        return cls(list(piece_probs), np.log(list(piece_probs.values())))


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model, by default ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``.

    Unigram model scores are log-probabilities and are used as is. BPE model scores are integers that only rank the
    pieces, so their probabilities are derived from Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or get_tokenizer_path(DEFAULT_MODEL)
    )
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    ids.sort(key=model.get_score, reverse=True)
    scores = np.array(model.get_score(ids))
    zipf_weights = 1 / np.arange(1, len(ids) + 1)
    probabilities = (
        zipf_weights / zipf_weights.sum()
        if (scores == scores.round()).all()
        else np.exp(scores)
    )
    pieces = (
        piece.encode().replace(_SPACE_MARKER.encode(), WORD_START)
        for piece in model.id_to_piece(ids)
    )
    return Vocabulary.of(dict(zip(pieces, probabilities)))


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if not os.environ.get("TOKENIZER_DIR"):
        raise SettingsError(
            f"give the path of a tokenizer file, or name the folder of {name} in TOKENIZER_DIR"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
