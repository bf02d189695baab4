"""Word tokenization, with equivalent implementations for Spark columns and Arrow batches."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.arrays import lengths_to_offsets, get_utf8_buffers


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts.

    ``codes`` holds each word's index in ``distinct``, and ``bounds`` holds each text's offsets into ``codes``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class WordRule:
    """A rule for tokenizing text into words.

    ``pattern`` must be a single repeated character class that excludes only ASCII characters. ``fold_case`` lowercases
    only A to Z before matching, so results do not depend on the locale or Unicode version.
    """

    pattern: str
    fold_case: bool = True

    def column(self, text: Column) -> Column:
        """Tokenize a text column into an array of words. Null text gives an empty array."""
        text = F.coalesce(text, F.lit(""))
        if self.fold_case:
            is_ascii = F.length(text) == F.octet_length(text)
            lowercased = F.translate(
                text, string.ascii_uppercase, string.ascii_lowercase
            )
            text = F.when(is_ascii, F.lower(text)).otherwise(lowercased)
        return F.regexp_extract_all(text, F.lit(self.pattern), 0)

    def split(self, texts: pa.Array) -> EncodedWords:
        """Tokenize a batch of texts into dictionary-encoded words, as UTF-8 bytes."""
        data, text_offsets = get_utf8_buffers(texts)
        text_bytes = data.tobytes().lower() if self.fold_case else data.tobytes()
        is_word_byte = bytes(
            re.fullmatch(self.pattern, chr(byte)) is not None for byte in range(256)
        )
        in_word = np.frombuffer(text_bytes.translate(is_word_byte), bool)

        continues_word = np.zeros(len(text_bytes) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

        word_data = text_bytes.translate(
            None, bytes(byte for byte in range(256) if not is_word_byte[byte])
        )
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(word_data),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        distinct = encoded.dictionary.cast(pa.binary())
        return EncodedWords(
            distinct, encoded.indices.to_numpy(), np.searchsorted(starts, text_offsets)
        )


# Whitespace-delimited, alphanumeric and letters-only tokens. Every non-ASCII character is treated as a letter.
WHITESPACE_RULE = WordRule(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC_RULE = WordRule(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LETTERS_RULE = WordRule(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
