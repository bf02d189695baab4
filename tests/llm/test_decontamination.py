"""All benchmark items in this module are synthetic."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import positional_index
from shelfcast.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
)
from shelfcast.llm.positional_index import PositionalIndex
from shelfcast.llm.words import ALPHANUMERIC_RULE
from shelfcast.sources.scratch import materialize
from tests.builders import table, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    reference_tokenize,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def report(docs, items, base_dir, slop=0):
    index = PositionalIndex.build(docs, str(base_dir / "index"))
    benchmark = with_conflicting_columns(table(docs.sparkSession, items, ITEMS_SCHEMA))
    report_df = build_contamination_report(
        index, find_benchmark_matches(index, benchmark, slop=slop)
    )
    return report_df if slop else report_df.drop("n_near", "near_item_ids")


def reference_phrase_search(words, terms, slop):
    for start in range(-len(terms) - slop, len(words)):
        positions = [
            next(
                (
                    pos
                    for pos in range(
                        max(expected_pos, 0), min(expected_pos + slop + 1, len(words))
                    )
                    if words[pos] == term
                ),
                None,
            )
            for expected_pos, term in enumerate(terms, start)
        ]
        if (
            None not in positions
            and min(
                offsets := [
                    pos - expected_pos
                    for expected_pos, pos in enumerate(positions, start)
                ]
            )
            == 0
        ):
            yield start, min(positions), max(positions), max(offsets) == 0


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force(spark, tmp_path, slop):
    rng = random.Random(2)
    texts = [
        rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randint(0, 60)) for _ in range(30)
    ]
    phrases = [
        *[rng.choices("abcde", k=rng.randint(1, 5)) for _ in range(25)],
        ["a", "unseen"],
        ["a"] * 3,
    ]
    PositionalIndex.build(
        documents(spark, map(" ".join, texts)), str(tmp_path / "index")
    )
    phrases_df = table(
        spark, list(enumerate(map(" ".join, phrases))), "phrase_id bigint, terms string"
    )
    index = PositionalIndex(spark, str(tmp_path / "index"))
    assert collect_sorted_tuples(
        index.search(phrases_df.withColumn("terms", F.split("terms", " ")), slop)
    ) == [
        (phrase_id, doc_id, *match)
        for phrase_id, terms in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for match in reference_phrase_search(words, terms, slop)
    ]


@pytest.fixture
def whole_paths(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.usefixtures("whole_paths")
def test_postings_are_scanned_once_without_shuffle(
    spark, tmp_path, capsys, monkeypatch, limit_broadcasts
):
    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    rng = random.Random(3)
    phrases = [rng.choices("abcdefgh", k=6) for _ in range(200)]
    index = PositionalIndex.build(
        documents(spark, [" ".join([*"abcdefghz", *phrases[7]])]),
        str(tmp_path / "index"),
    )
    phrases_df = table(
        spark, list(enumerate(map(" ".join, phrases))), "phrase_id bigint, terms string"
    )
    limit_broadcasts(600)
    monkeypatch.setattr(positional_index, "materialize", explain_and_materialize)
    matches_df = explain_and_materialize(
        index.search(phrases_df.withColumn("terms", F.split("terms", " "))), "found"
    )

    assert (7, 0, 9) in collect_sorted_tuples(
        matches_df, "phrase_id", "doc_id", "start"
    )
    plan_above_scan, _ = re.split(
        "FileScan parquet .*/postings", capsys.readouterr().out
    )
    assert (
        re.findall("BroadcastHashJoin|Exchange", plan_above_scan)[-1]
        == "BroadcastHashJoin"
    )


def test_build_sorts_shards_by_term_and_stores_term_frequencies(spark, tmp_path):
    index = PositionalIndex.build(
        documents(spark, ["b a b c", "c b", "a"]).coalesce(1), str(tmp_path)
    )
    terms = pq.read_table(tmp_path / "postings")["term"].to_pylist()
    assert terms == sorted(terms)
    assert dict(index.term_frequencies().collect()) == Counter(terms)


def test_large_partition_is_split_into_small_sorted_shards(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(positional_index, "_SHARD_TEXT_BYTES", 350)
    PositionalIndex.build(
        documents(spark, ["b a b c"] * 200).coalesce(1), str(tmp_path)
    )
    shards = [
        pq.read_table(path)["term"].to_pylist()
        for path in (tmp_path / "postings").glob("*.parquet")
    ]
    assert sum(map(len, shards)) == 200 * 5
    assert all(len(terms) < 400 and terms == sorted(terms) for terms in shards)


def test_passage_with_inserted_word_is_near_match_but_not_contaminated(spark, tmp_path):
    item = [f"q{i}" for i in range(15)]
    texts = [
        " ".join(words)
        for words in (
            item,
            [*item[:7], "oh", *item[7:]],
            [*item[:7], "oh", "no", *item[7:]],
        )
    ]
    assert collect_sorted_tuples(
        report(documents(spark, texts), [(4, texts[0])], tmp_path, slop=1)
    ) == [
        (0, 15, 15, [4], True, 15, [4]),
        (1, 16, 0, [], False, 16, [4]),
        (2, 17, 0, [], False, 0, []),
    ]


def test_report_matches_hand_computed_hits(spark, tmp_path):
    def make_passage(first, last):
        return " ".join(f"q{i}" for i in range(first, last + 1))

    items = [
        (10, make_passage(1, 20)),
        (10, make_passage(1, 20)),
        (9, make_passage(5, 17)),
        (3, "Été vert"),
        (4, None),
        (5, "?!"),
    ]
    texts = [
        make_passage(2, 18).upper().replace(" ", ",\n_"),
        f"{make_passage(1, 12)} gap {make_passage(13, 20)}",
        make_passage(8, 20) + " pad" * 247,
        make_passage(8, 20) + " pad" * 248,
        "Été-VERT, été vert, Été vert",
        "nameless",
    ]
    assert collect_sorted_tuples(
        report(documents(spark, texts), [*items, (None, "nameless")], tmp_path)
    ) == [
        (0, 17, 17, [9, 10], True),
        (1, 21, 0, [], False),
        (2, 260, 13, [10], True),
        (3, 261, 13, [10], False),
        (4, 6, 4, [3], True),
        (5, 1, 1, [], True),
    ]


def test_handles_edge_case_rows(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    report_df = report(docs, [(1, "once MORE"), (2, "w2998 w2999")], tmp_path)
    expected = {
        doc_id: (
            len(reference_tokenize(text, ALPHANUMERIC_RULE)),
            {1: 2, 7: 8}.get(doc_id, 0),
        )
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert {
        doc_id: (row.n_words, row.n_hit)
        for doc_id, row in collect_by_id(report_df).items()
    } == expected
    clean_df = drop_contaminated(docs, report_df)
    assert (clean_df.columns, collect_by_id(clean_df).keys()) == (
        docs.columns,
        EDGE_CASE_TEXTS.keys() - {1},
    )


@pytest.mark.parametrize(("texts", "items"), [([], [(1, "word")]), (["word"], [])])
def test_empty_corpus_or_benchmark_has_no_hits(spark, tmp_path, texts, items):
    assert collect_sorted_tuples(report(documents(spark, texts), items, tmp_path)) == [
        (0, 1, 0, [], False)
    ] * len(texts)
