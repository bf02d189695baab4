"""Encode batches of texts to token ids that exactly match the output of the ``tokenizers`` library.

Any ``tokenizers`` file is supported. With a plain byte-level BPE, no token crosses the space before a word, so texts
are split there and each distinct chunk is encoded once. Simple chunks take a fast path through ``tiktoken`` with the
file's own merges, which is several times faster.
"""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from shelfcast.llm.arrays import lengths_to_offsets, get_utf8_buffers, concat_ranges
from shelfcast.llm.vocabulary import get_tokenizer_path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The byte-level pre-tokenization regex, and the bytes that map to their own code points in the tokenizer file.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Lookup table of the bytes that can start a UTF-8 encoded whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# A simple chunk is a space plus a short word, in scripts whose letter classification is stable across Unicode versions.
_SIMPLE_CHUNK_PATTERN = r"^ [!-~\x{A1}-\x{52F}][\x00-\x{52F}]*$"
_MAX_SIMPLE_CHUNK_BYTES = 200


class TokenEncoder:
    """Encoder for a tokenizer file, by default ``DEFAULT_TOKENIZER`` in ``TOKENIZER_DIR``.

    The file's content is serialized with the tasks, so executors do not need access to it.
    """

    def __init__(self, path: str | None = None) -> None:
        tokenizer = Tokenizer.from_file(path or get_tokenizer_path(DEFAULT_TOKENIZER))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._definition = tokenizer.to_str()
        self._ranks = _parse_byte_level_ranks(json.loads(self._definition))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, without truncation or added special tokens. Null texts have no ids."""
        if not self._ranks:
            ids, counts = self._encode_each(texts.fill_null(""))
            return ids, lengths_to_offsets(counts)
        chunks, chunk_offsets = _split_into_chunks(texts)
        distinct_chunks = chunks.dictionary
        is_simple = self._is_ordinary(distinct_chunks)
        encoded = self._encode_joined(
            distinct_chunks.filter(is_simple)
        ), self._encode_each(distinct_chunks.filter(~is_simple))
        ids, counts = map(np.concatenate, zip(*encoded))
        encoded_positions = (
            np.where(
                is_simple, np.cumsum(is_simple), is_simple.sum() + np.cumsum(~is_simple)
            )
            - 1
        )
        indices = encoded_positions[chunks.indices.to_numpy()]
        return (
            ids[concat_ranges(lengths_to_offsets(counts)[indices], counts[indices])],
            lengths_to_offsets(counts[indices])[chunk_offsets],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "file",
            pat_str=_PRE_TOKEN_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.bincount(
            list(self._ranks.values()), list(map(len, self._ranks))
        ).astype(np.int64)

    def _is_ordinary(self, chunks: pa.Array) -> np.ndarray:
        is_short = pc.less_equal(pc.binary_length(chunks), _MAX_SIMPLE_CHUNK_BYTES)
        is_simple = pc.and_(
            is_short, pc.match_substring_regex(chunks, _SIMPLE_CHUNK_PATTERN)
        )
        for prefix in {
            token.content[:2]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }:
            is_simple = pc.and_not(is_simple, pc.match_substring(chunks, prefix))
        return is_simple.to_numpy(zero_copy_only=False)

    def _encode_joined(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode simple chunks as one concatenated string, recovering per-chunk counts from the token byte lengths."""
        data, offsets = get_utf8_buffers(chunks)
        ids = np.array(self._merger.encode_ordinary(data.tobytes().decode()), np.uint32)
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        id_arrays = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate([np.empty(0, np.uint32), *id_arrays]), np.array(
            list(map(len, id_arrays)), np.int64
        )


def _parse_byte_level_ranks(definition: dict) -> dict[bytes, int]:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order. Otherwise return an empty dict."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *[
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in definition["added_tokens"]
        ],
    ]
    if (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex")) != (
        "BPE",
        "ByteLevel",
        True,
    ) or any(unsupported_options):
        return {}
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    vocab = model["vocab"]
    if not vocab.keys() >= char_to_byte.keys() or merged_tokens != sorted(
        set(merged_tokens), key=vocab.get
    ):
        return {}
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space followed by non-whitespace. Return dictionary-encoded chunks and per-text offsets."""
    data, text_offsets = get_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_string(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return chunks.dictionary_encode(), np.searchsorted(boundaries, text_offsets)
