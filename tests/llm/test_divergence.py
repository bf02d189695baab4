import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import divergence, iceberg
from shelfcast.llm.divergence import AuditSettings, audit_sources
from shelfcast.llm.words import LETTERS_RULE
from tests.builders import table, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    reference_tokenize,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id bigint, lang string, source string, text string"


def make_labelled_documents(spark, rows):
    return with_conflicting_columns(
        table(
            spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], LABELLED_SCHEMA
        )
    )


def reference_divergence(rows, min_documents):
    doc_freqs = defaultdict(Counter)
    term_counts = defaultdict(lambda: defaultdict(Counter))
    for lang, source, text in rows:
        doc_freqs[lang or ""].update(set(reference_tokenize(text, LETTERS_RULE)))
        term_counts[lang or ""][source or ""].update(
            reference_tokenize(text, LETTERS_RULE)
        )

    def smoothed_shares(counts, vocabulary):
        total = sum(counts[term] + 2 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}

    def distance(p, q):
        return (p - q) ** 2 // (p + q)

    for lang, source_counts in term_counts.items():
        vocabulary = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        baseline = smoothed_shares(sum(source_counts.values(), Counter()), vocabulary)
        source_shares = {
            source: smoothed_shares(counts, vocabulary)
            for source, counts in source_counts.items()
        }
        for source, p in source_shares.items():
            pair_distances = {
                other: sum(distance(p[t], q[t]) for t in vocabulary)
                for other, q in source_shares.items()
                if other != source
            }
            term_distances = {
                t: distance(p[t], baseline[t])
                for t in vocabulary
                if source_counts[source][t] and p[t] > baseline[t]
            }
            for part, values, top_k in (
                ("pair", pair_distances, None),
                ("term", term_distances, 10),
            ):
                ranked = sorted((-value, item) for item, value in values.items())[
                    :top_k
                ]
                yield from (
                    (lang, source, part, item, -value, rank)
                    for rank, (value, item) in enumerate(ranked, 1)
                )


@pytest.mark.parametrize(
    "audit",
    [AuditSettings(), AuditSettings(min_documents=3, tile_terms=100, block_sources=2)],
)
def test_audit_matches_brute_force(spark, audit):
    """Cover source skew, tied identical sources, a source with no terms, and languages with one source or no vocabulary."""
    rng = random.Random(11)
    shared_texts = [generate_text(rng, 30) for _ in range(6)]
    rows = [
        *[
            (
                "en",
                rng.choices(["hot", "b", None, ""], [6, 1, 1, 1])[0],
                generate_text(rng, 40),
            )
            for _ in range(90)
        ],
        *[
            ("en", source, f"{text} Offer2day, OFFER")
            for text in shared_texts
            for source in ("é", "z")
        ],
        ("en", "digits", "12 34"),
        *[(None, "alone", generate_text(rng, 20)) for _ in range(20)],
        *[("rare", source, "seen twice") for source in "ab"],
    ]
    assert collect_sorted_tuples(
        audit_sources(make_labelled_documents(spark, rows), audit)
    ) == sorted(reference_divergence(rows, audit.min_documents))


class TestPrefixRefinement:
    def test_frequent_terms_and_document_counts_match_brute_force(self, spark):
        """Use terms that are prefixes of each other, with lengths just below, at and just above a level's prefix width."""
        rng = random.Random(1)
        stems = ["a" * 40, "aaab" * 10, "aé" * 20]
        terms = [
            stem[:length]
            for stem in stems
            for length in (1, 2, 3, 4, 5, 7, 8, 9, 16, 17, 40)
        ]
        rows = [
            (rng.choice("xy"), "s", " ".join(rng.choices(terms, k=8)))
            for _ in range(60)
        ]
        counts = Counter(
            (lang, term.encode())
            for lang, _, text in rows
            for term in set(text.split())
        )
        frequent_terms_df = iceberg.find_frequent_terms(
            iceberg.compute_partial_term_counts(
                make_labelled_documents(spark, rows), LETTERS_RULE
            ),
            7,
        )
        assert collect_sorted_tuples(frequent_terms_df) == sorted(
            (*term, count) for term, count in counts.items() if count >= 7
        )

    def test_counts_prefix_once_per_document_and_prunes_rare_prefixes(
        self, spark, monkeypatch
    ):
        original_materialize = iceberg.materialize
        level_dfs = []
        rows = [("en", "s", "rarer rarest rarely common"), ("en", "s", "commas")]
        partial_counts = iceberg.compute_partial_term_counts(
            make_labelled_documents(spark, rows), LETTERS_RULE
        )
        monkeypatch.setattr(
            iceberg,
            "materialize",
            lambda *args: level_dfs.append(original_materialize(*args))
            or level_dfs[-1],
        )
        assert iceberg.find_frequent_terms(partial_counts, 2).count() == 0
        assert [
            collect_sorted_tuples(level_df, "prefix", "n_docs")
            for level_df in level_dfs
        ] == [[(b"comm", 2)], []]


def test_shares_stay_exact_for_counts_in_the_trillions(spark):
    count, total = 7 * 10**12 + 1, 3 * 10**13
    counts_df = table(
        spark, [(count, total, 5)], "count bigint, total bigint, n_terms bigint"
    )
    share = counts_df.select(
        divergence._scaled_share(F.col("count"), "total", AuditSettings())
    ).first()[0]
    assert share == 1 + 10**9 * (count + 2) // (total + 10)


def test_handles_edge_case_rows(spark):
    rows = {
        doc_id: (None, source, text)
        for doc_id, text, source in EDGE_CASE_ROWS
        if doc_id is not None
    }
    audit_df = audit_sources(
        make_edge_case_documents(spark).withColumn("lang", F.lit(None)),
        AuditSettings(min_documents=1),
    )
    assert collect_sorted_tuples(audit_df) == sorted(
        reference_divergence(rows.values(), 1)
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(make_labelled_documents(spark, [])).count() == 0
