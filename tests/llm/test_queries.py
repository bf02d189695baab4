"""Test the built-in queries and the pipeline against the sample tables and a synthetic corpus with known cases."""

import random
import re
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfcast.llm import queries
from shelfcast.llm.cli import JOBS
from shelfcast.sources.scratch import materialize, get_scratch_root
from tests.builders import make_arrow_table, table, collect_sorted_tuples
from tests.comparison import assert_tables_equal, run_sql, sql_of
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.01")


@pytest.mark.parametrize("query", list(filter(sql_of, JOBS)))
def test_query_matches_reference_sql(spark, folder, query):
    assert_tables_equal(query(spark, folder).toArrow(), run_sql(folder, sql_of(query)))


def test_quality_classifier_recall_on_held_out_documents(spark, folder):
    scores = collect_by_id(queries.quality_scores(spark, folder))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    labels = [
        row
        for row in spark.read.parquet(f"{folder}/labels.parquet").collect()
        if scores[row.doc_id].held_out
    ]
    for quality, min_recall in ((1, 0.97), (0, 0.7)):
        predicted = [
            scores[row.doc_id].predicted for row in labels if row.quality == quality
        ]
        assert predicted.count(quality) >= min_recall * len(predicted) > 0


@pytest.mark.parametrize(
    ("query", "source", "columns"),
    [
        (
            queries.source_mix,
            "documents",
            "doc_id size source_size target taken source copies",
        ),
        (
            queries.language_model_scores,
            "documents",
            "doc_id held_out n_tokens n_known train_tokens base_score score",
        ),
        (
            queries.near_duplicate_vectors,
            "embeddings",
            "vec_id n_links component_id kept",
        ),
        (queries.document_token_counts, "documents", "doc_id n_pre_tokens n_tokens"),
        (
            queries.document_licenses,
            "documents",
            "doc_id n_words n_base first_word last_word base_labels labels score",
        ),
    ],
)
def test_query_returns_result_for_every_input_row(
    spark, folder, query, source, columns
):
    result = query(spark, folder)
    assert result.columns == columns.split()
    assert sorted(collect_by_id(result)) == sorted(
        pq.read_table(f"{folder}/{source}.parquet")[0].to_pylist()
    )


@pytest.mark.parametrize(
    "query",
    [queries.source_mix, queries.rendered_conversations, queries.infilled_documents],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, folder, capsys, query
):
    query(spark, folder).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition",
        capsys.readouterr().out,
    )


class TestPipeline:
    @pytest.fixture(scope="class")
    @classmethod
    def planted(cls, tmp_path_factory):
        """Write a synthetic corpus: 40 clean texts, 20 spam texts, an exact and a near duplicate, and a contaminated text."""
        rng = random.Random(4)
        data_dir = tmp_path_factory.mktemp("planted")
        clean_texts = [generate_text(rng, 90) for _ in range(40)]
        benchmark_text = generate_text(rng, 20)
        spam_texts = [
            generate_text(rng, 50).upper().replace(" ", "!!! ") for _ in range(20)
        ]
        texts = [
            *clean_texts,
            *spam_texts,
            clean_texts[0],
            f"{clean_texts[1]} mo",
            f"{generate_text(rng, 50)} {benchmark_text}",
        ]
        labels = [(doc_id, int(doc_id < 40)) for doc_id in range(0, 60, 2)]
        docs = [
            (doc_id, text, "ab"[doc_id % 2], "last spring")
            for doc_id, text in enumerate(texts)
        ]
        tables = {
            "documents": make_arrow_table(docs, f"{DOCUMENTS_SCHEMA}, date string"),
            "labels": make_arrow_table(labels, "doc_id bigint, quality int"),
            "benchmark": make_arrow_table(
                [(1, benchmark_text)], "item_id bigint, text string"
            ),
        }
        for name, arrow_table in tables.items():
            pq.write_table(arrow_table, data_dir / f"{name}.parquet")
        return str(data_dir)

    def test_drops_bad_documents_and_mixes_clean_documents_by_score(
        self, spark, planted, monkeypatch
    ):
        """With 3:1 weights, source a is capped at two epochs, which leaves one epoch for source b."""
        original_mix = queries.standard_mix
        captured_scores = []
        scratch_root = Path(get_scratch_root(spark))
        monkeypatch.setattr(
            queries,
            "standard_mix",
            lambda docs, scores: captured_scores.append(scores)
            or original_mix(docs, scores),
        )
        existing_paths = set(scratch_root.iterdir())
        mixed = collect_sorted_tuples(
            corpus_pipeline.run(spark, planted), "doc_id", "epoch", "date"
        )
        assert mixed == [
            (doc_id, epoch, "last spring")
            for doc_id in range(40)
            for epoch in range(2 - doc_id % 2)
        ]
        assert sorted(
            path.name.split("-")[0]
            for path in set(scratch_root.iterdir()) - existing_paths
        ) == ["mixing", "scores"]
        expected_scores = dict(
            collect_sorted_tuples(
                queries.quality_scores(spark, planted), "doc_id", "score"
            )
        )
        assert dict(captured_scores[0].collect()) == pytest.approx(expected_scores)

    def test_result_is_unchanged_without_broadcast_joins(
        self, spark, planted, limit_broadcasts
    ):
        limit_broadcasts(0)
        mixed = collect_sorted_tuples(
            corpus_pipeline.run(spark, planted), "doc_id", "epoch"
        )
        assert mixed == [
            (doc_id, epoch) for doc_id in range(40) for epoch in range(2 - doc_id % 2)
        ]

    @pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
    def test_stage_handles_edge_case_rows_and_empty_input(
        self, spark, planted, name, stage
    ):
        docs = make_edge_case_documents(spark)
        added_columns = ["epoch"] * (name == "mixing")
        result = materialize(stage(spark, docs, planted), name)
        keys = collect_sorted_tuples(result, "doc_id", *added_columns)
        assert result.columns == docs.columns + added_columns
        assert len(set(keys)) == len(keys) > 0
        assert (None,) not in collect_sorted_tuples(result, "doc_id")
        assert stage(spark, table(spark, [], DOCUMENTS_SCHEMA), planted).count() == 0
