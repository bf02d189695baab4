import random
from itertools import combinations

import pytest
from pytest import approx

from shelfcast.llm import near_duplicates
from shelfcast.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from shelfcast.llm.shingles import ShingleSets
from shelfcast.llm.words import WHITESPACE_RULE
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    reference_connected_components,
    reference_tokenize,
    generate_text,
    to_string_array,
)


def reference_duplicate_clusters(
    texts: dict[int, str], shingle_size: int
) -> list[tuple]:
    def to_shingles(words):
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingles = {
        doc_id: to_shingles(reference_tokenize(text, WHITESPACE_RULE))
        for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]) > 0
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in reference_connected_components(shingles, edges).items()
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.random()}"
    return " ".join(words)


def make_numbered_text(prefix, numbers):
    return " ".join(f"{prefix}_{number}" for number in numbers)


class TestSignatures:
    def test_estimates_jaccard_with_lower_variance_than_standard_minhash(self):
        texts = [
            make_numbered_text(pair, numbers)
            for pair in range(400)
            for numbers in (range(30), range(10, 40))
        ]
        signatures = ShingleSets.of(to_string_array(texts), 1).signatures(128)
        jaccard_estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
        assert jaccard_estimates.mean() == approx(0.5, abs=0.01)
        assert jaccard_estimates.var() < 0.7 * 0.5 * 0.5 / 128

    def test_early_termination_does_not_change_signature(self):
        """Singleton sets must fill every slot, so their element-wise minimum is the signature without early termination."""
        singletons = [make_numbered_text("w", [number]) for number in range(200)]
        signatures = ShingleSets.of(
            to_string_array([" ".join(singletons), None, *singletons]), 1
        ).signatures(30)
        assert list(signatures[0]) == list(signatures[2:].min(axis=0))

    @pytest.mark.parametrize("union", [5, 50, 500])
    def test_pairs_at_threshold_share_an_lsh_band(self, union):
        texts = [
            make_numbered_text(pair, range(size))
            for pair in range(300)
            for size in (union, union * 4 // 5)
        ]
        keys = ShingleSets.of(to_string_array(texts), 1).band_keys(
            SimilaritySettings.bands, SimilaritySettings.band_rows
        )
        assert (keys[::2] == keys[1::2]).any(axis=1).all()


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(shingle_words=2, block_documents=6), SimilaritySettings()],
)
def test_clusters_match_brute_force(spark, similarity):
    """Cover exact duplicates, variants near the threshold, a chain of successive edits, and a widely shared passage."""
    rng = random.Random(5)
    base = generate_text(rng, 100)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 80)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        *[base.upper().replace("É", "é"), base.replace(" ", "\n ")] * 10,
        *[apply_random_edits(rng, base, rng.randint(1, 8)) for _ in range(80)],
        *chain,
        *[f"{passage} {generate_text(rng, rng.randint(4, 20))}" for _ in range(40)],
        *[generate_text(rng, rng.randint(1, 3)) for _ in range(60)],
    ]
    rng.shuffle(texts)
    expected = reference_duplicate_clusters(
        dict(enumerate(texts)), similarity.shingle_words
    )
    assert (
        collect_sorted_tuples(
            cluster_near_duplicates(documents(spark, texts), similarity)
        )
        == expected
    )


def test_candidate_rows_scale_linearly_with_templated_pages(spark, monkeypatch):
    """Pages with 70 shared and 15 unique words have similarity 0.7. Every 50th is duplicated with a different last word."""
    original_verify = near_duplicates._verify
    candidate_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_verify",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    template = make_numbered_text("shared", range(70))
    totals = []
    for n_pages in (2000, 4000):
        pages = [
            f"{template} {make_numbered_text(page, range(15))}"
            for page in range(n_pages)
        ]
        clusters_df = cluster_near_duplicates(
            documents(spark, [*pages, *[f"{text}s" for text in pages[::50]]]),
            SimilaritySettings(2),
        )
        assert collect_sorted_tuples(
            clusters_df.filter("not kept"), "component_id"
        ) == [(page,) for page in range(0, n_pages, 50)]
        totals.append(sum(candidate_counts) - sum(totals))
    assert totals[1] <= 2.1 * totals[0] <= 3 * 2000


def test_large_cluster_with_few_outliers_skips_prefix_filtering(spark, monkeypatch):
    template = make_numbered_text("shared", range(70))
    texts = [
        f"{template} {make_numbered_text(page, range(1 if page < 300 else 20))}"
        for page in range(305)
    ]
    monkeypatch.setattr(near_duplicates, "_prefix_buckets", None)
    assert collect_sorted_tuples(
        cluster_near_duplicates(documents(spark, texts))
    ) == reference_duplicate_clusters(dict(enumerate(texts)), 5)


def test_pruning_common_shingles_reduces_shuffle_without_changing_prefixes(
    spark, monkeypatch
):
    pages = [
        (page, 20, page, page, [*range(18), 100 + page // 2, 1000 + page])
        for page in range(30)
    ]
    pages_df = spark.createDataFrame(
        pages, ["doc_id", "n_shingles", "component_id", "tile", "shingles"]
    )
    original_rarer_entries = near_duplicates._rarer_entries
    captured_dfs = []
    monkeypatch.setattr(
        near_duplicates,
        "_rarer_entries",
        lambda *args: captured_dfs.append(original_rarer_entries(*args))
        or captured_dfs[-1],
    )
    expected = [
        (page, shingle) for page in range(30) for shingle in (17, 100 + page // 2)
    ]
    for max_common_shingles, entries_per_page in ((1000, 5), (4, 16)):
        monkeypatch.setattr(near_duplicates, "_COMMON_SHINGLES", max_common_shingles)
        assert (
            collect_sorted_tuples(
                near_duplicates._prefix_buckets(pages_df, 80), "doc_id", "bucket"
            )
            == expected
        )
        assert captured_dfs[-1].count() == 30 * entries_per_page


def test_threshold_is_inclusive_and_smallest_id_is_kept(spark):
    sizes = [("a", 14), ("a", 12), ("b", 104), ("b", 83)]
    docs = documents(
        spark, [make_numbered_text(prefix, range(n_words)) for prefix, n_words in sizes]
    ).select("text", "doc_id")
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        deduplicated_df.columns,
        collect_sorted_tuples(deduplicated_df, "doc_id"),
    ) == (docs.columns, [(0,), (2,), (3,)])


def test_handles_edge_case_rows(spark):
    assert collect_sorted_tuples(
        cluster_near_duplicates(make_edge_case_documents(spark))
    ) == reference_duplicate_clusters(EDGE_CASE_TEXTS, 5)


def test_empty_input_returns_no_clusters(spark):
    assert collect_by_id(cluster_near_duplicates(documents(spark, []))) == {}
