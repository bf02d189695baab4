"""All chat turns in this module are synthetic."""

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.errors import SettingsError
from shelfcast.llm.arrays import lengths_to_offsets
from shelfcast.llm.bin_packing import PackingLimits, ExamplePool
from shelfcast.llm.chat import format_conversations
from shelfcast.llm.packing import ID_TYPE, assemble_sequences, pack_examples
from shelfcast.llm.queries import packed_documents
from shelfcast.llm.token_ids import DEFAULT_TOKENIZER, TokenEncoder
from shelfcast.llm.vocabulary import get_tokenizer_path
from tests.builders import table, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
    to_string_array,
)

TEXT_FRAGMENTS = [
    *"  \n\t\x1c\x85\xa0 　aZ7.'éЖ語\U0001f95b\U00010d4a",
    "'s",
    " the",
    "<|",
    "<|endoftext|>",
    "y" * 300,
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
    max_size=5,
)


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder()


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(DEFAULT_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(to_string_array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def packed(examples, limits):
    """Pack examples given as ``(prompt length, answer length)`` in tokens and return the sequences and loss mask."""
    loss_mask = np.array(
        [
            flag
            for prompt_len, answer_len in examples
            for flag in [False] * prompt_len + [True] * answer_len
        ]
    )
    return (
        list(
            ExamplePool(
                lengths_to_offsets(list(map(sum, examples))), loss_mask, limits
            ).sequences()
        ),
        loss_mask,
    )


def group_contiguous_pieces(pieces, key, offset_col):
    """Group pieces by ``key`` and assert that each group is contiguous in ``offset_col``, starting at 0."""
    grouped = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        grouped[piece[key]].append(piece)
    for group in grouped.values():
        assert [piece[offset_col] for piece in group] == [
            0,
            *accumulate(piece.length for piece in group[:-1]),
        ]
    return grouped


def unpack_token_ids(pieces):
    return np.frombuffer(b"".join(piece.ids for piece in pieces), ID_TYPE).tolist()


class TestEncoder:
    @settings(deadline=None, max_examples=300)
    @given(texts=TEXTS_STRATEGY)
    def test_chunked_encoding_matches_full_text_encoding(
        self, encoder, plain_ids, texts
    ):
        assert encode_to_lists(encoder, texts) == list(map(plain_ids, texts))

    def test_matches_reference_tokenizer_on_entire_vocabulary(self, encoder, plain_ids):
        tokenizer = Tokenizer.from_file(get_tokenizer_path(DEFAULT_TOKENIZER))
        text = " .".join(
            tokenizer.decode([token]) for token in range(tokenizer.get_vocab_size())
        )
        assert encode_to_lists(encoder, [text]) == [plain_ids(text)]

    def test_other_tokenizer_types_fall_back_to_full_text_encoding(self):
        path = get_tokenizer_path("word_bpe_49k.json")
        text = "Two  WORDS, été"
        expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        assert encode_to_lists(TokenEncoder(path), [None, text]) == [[], expected]


class TestHeuristic:
    @settings(deadline=None)
    @given(
        examples=st.lists(
            st.tuples(st.integers(0, 30), st.integers(1, 30)), min_size=1, max_size=25
        ),
        limits=st.builds(
            PackingLimits,
            *[st.integers(1, max_value) for max_value in (40, 5, 40)],
            st.none() | st.integers(0, 5),
        ),
    )
    def test_packs_every_token_once_within_all_limits(self, examples, limits):
        sequences, loss_mask = packed(examples, limits)
        token_indices = [
            [token for span in spans for token in range(*span)] for spans in sequences
        ]
        assert sorted(token for indices in token_indices for token in indices) == list(
            range(len(loss_mask))
        )
        assert max(map(len, token_indices)) <= limits.tokens
        assert max(map(len, sequences)) <= limits.segments
        assert (
            max(loss_mask[indices].sum() for indices in token_indices)
            <= limits.loss_tokens
        )

    def test_long_prompts_are_paired_with_long_answers(self):
        """All examples have the same length. Pairing two long prompts would force each long answer into its own sequence."""
        sequences, _ = packed(
            [(40, 10)] * 20 + [(10, 40)] * 20, PackingLimits(tokens=100, loss_tokens=50)
        )
        assert list(map(len, sequences)) == [2] * 20

    def test_sequence_count_is_near_lower_bound_without_splitting_examples(self):
        rng = random.Random(13)
        limits = PackingLimits(tokens=512, segments=6, loss_tokens=256)
        examples = [
            tuple(min(1 + int(rng.expovariate(1 / 50)), 250) for _ in "pa")
            for _ in range(1000)
        ]
        sequences, loss_mask = packed(examples, limits)
        assert sum(map(len, sequences)) == len(examples)
        assert len(sequences) <= 1.07 * max(
            len(loss_mask) / 512, len(examples) / 6, loss_mask.sum() / 256
        )

    def test_examples_over_half_capacity_leave_gaps_unless_splitting_is_allowed(self):
        assert [
            len(packed([(0, 600)] * 128, PackingLimits(max_gap=gap))[0])
            for gap in (None, 0)
        ] == [128, 75]

    def test_rejects_unsatisfiable_limits(self):
        with pytest.raises(SettingsError, match="at least 1"):
            PackingLimits(segments=0)


def test_edge_case_rows_round_trip_through_packing(spark, encoder, plain_ids):
    pieces_by_doc = group_contiguous_pieces(
        pack_examples(make_edge_case_documents(spark), encoder, 0).collect(),
        "doc_id",
        "start",
    )
    assert {
        doc_id: unpack_token_ids(pieces) for doc_id, pieces in pieces_by_doc.items()
    } == {doc_id: [*plain_ids(text), 0] for doc_id, text in EDGE_CASE_TEXTS.items()}
    assert pack_examples(documents(spark, []), encoder, 0).count() == 0


def test_pools_have_disjoint_sequences_and_are_independent_of_row_order(spark, encoder):
    rng = random.Random(3)
    docs = documents(
        spark, [generate_text(rng, rng.randint(0, 30)) for _ in range(60)] * 2
    )
    baseline_df, reordered_df = (
        pack_examples(df, encoder, 0, PackingLimits(tokens=64), pool_examples=25)
        for df in (docs, docs.orderBy("text").coalesce(1))
    )
    assert (
        len(group_contiguous_pieces(baseline_df.collect(), "sequence_id", "offset"))
        > 60
    )
    assert collect_sorted_tuples(baseline_df) == collect_sorted_tuples(reordered_df)


def test_loss_mask_covers_only_assistant_turns_in_padded_sequences(
    spark, encoder, plain_ids
):
    answers = {1: "Milk é", 2: "No."}
    turns = [
        (conv_id, *turn)
        for conv_id, text in answers.items()
        for turn in ((0, "user", "\U0001f95b?"), (1, "assistant", text))
    ]
    chats = format_conversations(
        table(spark, turns, "conv_id bigint, turn int, role string, text string")
    )
    pieces = pack_examples(
        chats.withColumnRenamed("conv_id", "doc_id"),
        encoder,
        0,
        learned_spans="learned_spans",
    )
    (sequence,) = assemble_sequences(pieces, pad_id=50256).collect()
    ids = np.frombuffer(sequence.ids, ID_TYPE)
    loss_mask = np.frombuffer(sequence.loss_mask, bool)
    answer_ids = [
        [*plain_ids(f"{answers[segment.doc_id]}<|im_end|>\n"), 0]
        for segment in sequence.segments
    ]
    assert ids[loss_mask].tolist() == answer_ids[0] + answer_ids[1]
    assert ids[sequence.n_tokens :].tolist() == [50256] * (1024 - sequence.n_tokens)


def test_malformed_spans_preserve_text_and_power_of_two_length_is_not_padded(
    spark, encoder, plain_ids
):
    spans = F.expr(
        "array(struct(11, 99), struct(1, 5), struct(3, 5), struct(null, 9), null, struct(-4, 0))"
    )
    docs = documents(spark, ["a b c d e f g"]).withColumn("answers", spans)
    (sequence,) = assemble_sequences(
        pack_examples(docs, encoder, 0, learned_spans="answers"), pad_id=9
    ).collect()
    assert unpack_token_ids([sequence]) == [*plain_ids("a b c d e f g"), 0]
    assert list(sequence.loss_mask) == [0, 1, 1, 0, 0, 0, 1, 1]


def test_sample_documents_are_packed_losslessly_with_minimal_padding(
    spark, samples, plain_ids
):
    data_dir = samples / "sf0.001"
    pieces = packed_documents(spark, str(data_dir)).collect()
    rows = pq.read_table(data_dir / "documents.parquet").to_pylist()
    ids_by_doc = {
        row["doc_id"]: np.array([*plain_ids(row["text"]), 0], "<u4") for row in rows
    }
    end_offsets = {
        doc_id: group[-1].start + group[-1].length
        for doc_id, group in group_contiguous_pieces(pieces, "doc_id", "start").items()
    }
    assert end_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (checksum, doc_tokens) == (
            zlib.crc32(ids_by_doc[doc_id][start : start + length]),
            len(ids_by_doc[doc_id]),
        )
    lengths = [
        group[-1].offset + group[-1].length
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert max(lengths) == 1024
    assert len(lengths) <= math.ceil(sum(lengths) / 1024) + 1
