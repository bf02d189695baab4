"""Small test corpora and pure-Python reference implementations. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.words import WordRule
from tests.builders import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "count",
    "row",
    "score",
    "size",
    "weight",
    "key",
    "block",
    "word",
    "node",
    "copies",
    "digest",
    "part",
]

# ID 1 is an exact duplicate, ID 2 is a duplicate key with different text, and one row has a null ID.
EDGE_CASE_ROWS = [
    (1, "Once more", "a"),
    (1, "Once more", "a"),
    (2, "an earlier text", "a"),
    (2, "the later text", None),
    (None, "no id", "b"),
    (3, None, None),
    (4, "", "b"),
    (5, " \t\r\n\x0b\x0c", "b"),
    (-6, "ÉTÉ Straße İ x \U0001f95b\x00 z", "é"),
    (7, " ".join(f"w{i % 9000}" for i in range(30_000)), "b"),
    (8, "y" * 20_000, "b"),
]
EDGE_CASE_TEXTS = {
    doc_id: text or "" for doc_id, text, _ in EDGE_CASE_ROWS if doc_id is not None
}


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(table(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return table(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, asserting that the keys are unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def generate_text(rng: random.Random, num_words: int) -> str:
    syllables = ["ta", "ren", "mo", "li", "sun", "é", "ka", "por", "ve", "ni"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def reference_tokenize(text: str | None, rule: WordRule) -> list[str]:
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        if rule.fold_case
        else {}
    )
    return re.findall(rule.pattern, (text or "").translate(case_map))


def reference_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in node_ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def enumerate_segmentations(word: bytes, pieces: Iterable[bytes]) -> list[list[bytes]]:
    if not word:
        return [[]]
    prefixes = [piece for piece in pieces if word.startswith(piece)]
    return [
        [piece, *rest]
        for piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :], pieces)
    ]


def to_string_array(texts: Iterable[str | None]) -> pa.Array:
    return pa.array(list(texts), pa.string())
