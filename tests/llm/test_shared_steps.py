import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm.arrays import slice_batches_by_bytes
from shelfcast.llm.components import MAX_EDGES_PER_BATCH, connected_components
from shelfcast.llm.rows import (
    select_document_texts,
    deduplicate_by_id,
    with_exclusive_cumsum,
)
from shelfcast.llm.word_totals import count_words, sum_over_words
from shelfcast.llm.words import ALPHANUMERIC_RULE, WHITESPACE_RULE
from tests.builders import column, table, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    reference_connected_components,
    reference_tokenize,
    to_string_array,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aZ9 \n\x0b\x1c_-É \U0001f95b", max_size=12), max_size=6
)


@pytest.mark.parametrize("rule", [WHITESPACE_RULE, ALPHANUMERIC_RULE])
@settings(deadline=None)
@given(texts=TEXTS_STRATEGY)
def test_batch_tokenization_matches_reference(rule, texts):
    words = rule.split(to_string_array(["left out", *texts])[1:])
    decoded_words = [
        word.decode() for word in words.distinct.take(words.codes).to_pylist()
    ]
    actual = [
        decoded_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [reference_tokenize(text, rule) for text in texts]


@pytest.mark.parametrize("rule", [WHITESPACE_RULE, ALPHANUMERIC_RULE])
def test_column_tokenization_matches_reference(spark, rule):
    tokens_df = select_document_texts(make_edge_case_documents(spark)).select(
        "doc_id", rule.column(F.col("text"))
    )
    assert dict(tokens_df.collect()) == {
        doc_id: reference_tokenize(text, rule)
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }


def test_batch_slicing_does_not_split_texts():
    batch = pa.record_batch({"text": ["ab", None, "c", "too long", "d"]})
    slices = [
        chunk["text"].to_pylist()
        for chunk in slice_batches_by_bytes([batch, batch[:0]], max_bytes=3)
    ]
    assert slices == [["ab", None, "c"], ["too long"], ["d"]]


@pytest.mark.parametrize("limit", [0, 10_000])
def test_deduplication_keeps_one_row_per_id_and_all_columns(
    spark, limit_broadcasts, limit
):
    limit_broadcasts(limit)
    docs_df = make_edge_case_documents(spark).withColumns(
        {"repeated_id": F.lit(3), "with.dot": F.lit(1)}
    )
    deduplicated_df = deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        (row.doc_id, row.text or "")
        for row in deduplicated_df.orderBy("doc_id").collect()
    ] == sorted(EDGE_CASE_TEXTS.items())


def test_deduplication_with_few_duplicates_does_not_shuffle_unique_rows(spark, capsys):
    deduplicate_by_id(make_edge_case_documents(spark)).explain()
    plan_above_anti_join, _ = capsys.readouterr().out.split("LeftAnti")
    assert "Exchange" not in plan_above_anti_join
    assert "BroadcastHashJoin" in plan_above_anti_join


def test_exclusive_cumsum_continues_across_blocks(spark):
    df = spark.range(20).withColumns(
        {"group": F.col("id") % 2, "block": F.floor(F.col("id") / 6)}
    )
    cumsum_df = with_exclusive_cumsum(
        df, "group", "block", ["id"], F.col("id"), "before"
    )
    assert column(cumsum_df, "before", "id") == [
        sum(range(row_id % 2, row_id, 2)) for row_id in range(20)
    ]


@pytest.mark.parametrize("common_words", [0, 3, 100_000])
def test_word_sums_are_independent_of_common_word_limit(spark, common_words):
    texts_df = select_document_texts(make_edge_case_documents(spark))
    words_by_doc = {
        doc_id: reference_tokenize(text, WHITESPACE_RULE)
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    counts = Counter(word for words in words_by_doc.values() for word in words)
    vocabulary_df = count_words(texts_df, WHITESPACE_RULE).withColumn(
        "value", F.col("count")
    )
    expected = sorted(
        (doc_id, len(words), sum(map(counts.get, words)))
        for doc_id, words in words_by_doc.items()
    )
    assert (
        collect_sorted_tuples(
            sum_over_words(
                texts_df, WHITESPACE_RULE, vocabulary_df, ["value"], common_words
            )
        )
        == expected
    )


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.usefixtures("many_tasks", "tiny_batches")
@pytest.mark.parametrize("links_at_once", [5, MAX_EDGES_PER_BATCH])
def test_connected_components_match_reference_on_chain_star_and_random_edges(
    spark, links_at_once
):
    rng = random.Random(1)
    chain = rng.sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 600)],
        (700, 700),
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    expected_roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        table(spark, edges * 2, "node bigint, root bigint"), links_at_once
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )
