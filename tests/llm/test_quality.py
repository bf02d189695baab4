import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from shelfcast.llm import quality
from shelfcast.llm.byte_network import (
    ECHO,
    REPEAT_BYTES,
    ByteNetwork,
    Chunks,
    NetworkSettings,
)
from tests.builders import table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    to_string_array,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
SMALL_NETWORK_SETTINGS = NetworkSettings(
    filters=8, chunk_bytes=32, overlap_bytes=4, steps=80
)


def generate_synthetic_texts(seed, count):
    """Generate clean text at even indices and all-caps or symbol-heavy text at odd indices."""
    rng = random.Random(seed)
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", "$$ | "),
    ]
    texts = [generate_text(rng, rng.randint(5, 40)) for _ in range(count)]
    return [
        rng.choice(corruptions)(text) if i % 2 else text for i, text in enumerate(texts)
    ]


def reference_symbols(text):
    data = text.encode()

    def is_repeat(start):
        end = start + REPEAT_BYTES
        return (
            start > 0
            and data[start:end]
            in data[max(0, start - SMALL_NETWORK_SETTINGS.echo_distance) : end - 1]
        )

    return [
        ECHO if is_repeat(start) else byte
        for start, byte in enumerate(data, 1 - REPEAT_BYTES)
    ]


@pytest.fixture(scope="module")
def network(spark):
    labels = [
        *[(doc_id, 1 - doc_id % 2) for doc_id in range(60)],
        (0, None),
        (1, 1),
        (None, 0),
        (999, 0),
    ]
    docs = documents(spark, generate_synthetic_texts(1, 60))
    return quality.train_classifier(
        docs, table(spark, labels, LABELS_SCHEMA), settings=SMALL_NETWORK_SETTINGS
    )


def test_classifies_unseen_texts_correctly(spark, network):
    docs = documents(spark, generate_synthetic_texts(2, 100))
    filtered_df = quality.filter_by_quality(
        docs, quality.score_documents(docs, network)
    )
    assert sorted(collect_by_id(filtered_df)) == list(range(0, 100, 2))


@pytest.mark.parametrize("length", [0, 1, 32, 33, 60, 61, 500])
def test_chunks_cover_every_convolution_window(length):
    starts = Chunks.covering(
        to_string_array(["x" * length]), SMALL_NETWORK_SETTINGS
    ).starts
    assert (starts[0], starts[-1]) == (
        0,
        max(0, length - SMALL_NETWORK_SETTINGS.chunk_bytes),
    )
    assert (
        np.diff(starts)
        <= SMALL_NETWORK_SETTINGS.chunk_bytes - SMALL_NETWORK_SETTINGS.filter_bytes + 1
    ).all()


def test_score_matches_reference_forward_pass(network):
    text = "é ab!! " * 6
    symbols = reference_symbols(text)
    windows = [
        [chunk[start : start + 3] for start in range(30)]
        for chunk in (symbols[:32], symbols[-32:])
    ]
    pooled = [
        np.max([network.filters[[0, 1, 2], list(w)].sum(axis=0) for w in chunk], axis=0)
        for chunk in windows
    ]
    logit = (
        np.mean(pooled, axis=0) @ network.weights[0]
        + np.max(pooled, axis=0) @ network.weights[1]
    )
    expected = 1 / (1 + np.exp(-logit - network.intercept[0]))
    assert network.probabilities(to_string_array(["before", text, "after"]))[
        1
    ] == approx(expected, rel=1e-4)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.text("ab é", max_size=26), st.integers(0, 12)), max_size=4)
)
def test_repeats_are_detected_within_but_not_across_texts(repeats):
    texts = [text * n_repeats for text, n_repeats in repeats for _ in range(2)]
    symbols = Chunks.covering(to_string_array(texts), SMALL_NETWORK_SETTINGS).data[:-1]
    assert symbols.tolist() == [
        symbol for text in texts for symbol in reference_symbols(text)
    ]


def test_repetition_detection_generalizes_to_unseen_words():
    rng = random.Random(6)
    texts = [
        f"{generate_text(rng, 1)} " * 30 if i % 2 else generate_text(rng, 30)
        for i in range(20)
    ]
    network = ByteNetwork(SMALL_NETWORK_SETTINGS).fit(
        to_string_array(texts), np.arange(20) % 2 == 0
    )
    assert (
        network.probabilities(
            to_string_array([f"{word} " * 30 for word in ("Q", "zyx,", "whizzbang")])
        ).max()
        < 0.3
    )
    assert (
        network.probabilities(
            to_string_array([generate_text(rng, 30) for _ in range(20)])
        ).min()
        >= 0.3
    )


def test_spam_at_end_of_long_text_lowers_score(network):
    text = generate_text(random.Random(3), 20_000)
    clean_score, spam_score = network.probabilities(
        to_string_array([text, text + " BUY!! NOW!! $$ | $$"])
    )
    assert spam_score < clean_score


def test_gradients_match_finite_differences():
    network = ByteNetwork(SMALL_NETWORK_SETTINGS)
    texts = to_string_array([*generate_synthetic_texts(4, 2), ""])
    labels = np.array([1, 0, 1])
    network.filters = network.filters.astype(float)
    network.weights = np.random.default_rng(0).normal(size=network.weights.shape)

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    parameters = (network.filters, network.weights, network.intercept)
    for parameter, gradient in zip(
        parameters, network.gradients(texts, labels), strict=True
    ):
        perturbation = np.random.default_rng(1).normal(0, 1e-8, parameter.shape)
        loss_before = compute_loss()
        parameter += perturbation
        assert compute_loss() - loss_before == approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


@pytest.mark.parametrize(
    ("bounds", "examples"), [({"max_examples": 3}, 3), ({"max_bytes": 25}, 2), ({}, 8)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bounds, examples):
    monkeypatch.setattr(ByteNetwork, "fit", lambda _, texts, labels: texts.to_pylist())
    labels = table(spark, [(doc_id, 1) for doc_id in range(50)], LABELS_SCHEMA)
    assert (
        quality.train_classifier(documents(spark, ["ten bytes!"] * 8), labels, **bounds)
        == ["ten bytes!"] * examples
    )


def test_edge_case_row_scores_match_local_inference(spark, network):
    scores = collect_by_id(
        quality.score_documents(make_edge_case_documents(spark), network)
    )
    assert [scores[doc_id].score for doc_id in EDGE_CASE_TEXTS] == approx(
        network.probabilities(to_string_array(EDGE_CASE_TEXTS.values()))
    )
    assert scores.keys() == EDGE_CASE_TEXTS.keys()
    assert all(0 <= row.score <= 1 for row in scores.values())


def test_empty_training_set_scores_every_text_one_half(spark):
    network = quality.train_classifier(
        documents(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert quality.score_documents(documents(spark, []), network).count() == 0
    assert list(network.probabilities(to_string_array(["text", None]))) == [0.5, 0.5]
