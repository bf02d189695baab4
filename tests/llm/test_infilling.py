import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import SettingsError
from shelfcast.llm.infilling import (
    CHARACTER_PATTERN,
    WORD_PATTERN,
    InfillingSettings,
    fill_in_the_middle,
    restore_text,
)
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_edge_case_documents

LINE_PATTERN = r"[^\n]*\n|[^\n]+"


def reference_fill_in_the_middle(doc_id, text, unit_pattern, settings):
    units = re.findall(unit_pattern, text)
    digest = hashlib.sha256(f"{settings.seed}:{doc_id}".encode()).hexdigest()
    *split_hashes, rate_hash, order_hash = (
        int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in settings.marks)
        or rate_hash % 100 >= settings.percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    middle_start, middle_end = sorted(
        split_hash % (len(units) + 1) for split_hash in split_hashes
    )
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    parts = dict(zip("psm", map(str.__add__, settings.marks, (prefix, suffix, middle))))
    form = "spm" if order_hash % 100 < settings.suffix_first_percent else "psm"
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(map(parts.get, form)),
        text,
    )


def infill_and_restore(docs, settings):
    restored = restore_text(F.col("text"), F.col("form"), settings)
    return collect_sorted_tuples(
        fill_in_the_middle(docs, settings).withColumn("restored", restored)
    )


@pytest.mark.parametrize(
    ("unit", "infilling"),
    [
        (LINE_PATTERN, InfillingSettings()),
        (
            r"(?a)\S+\s*|\s+",
            InfillingSettings(
                WORD_PATTERN, percent=60, suffix_first_percent=20, seed=1
            ),
        ),
        (
            r"(?s).",
            InfillingSettings(
                CHARACTER_PATTERN, prefix_mark="$1", suffix_mark="\\E", middle_mark="%s"
            ),
        ),
    ],
)
def test_infilling_matches_reference_and_round_trips(spark, unit, infilling):
    rng = random.Random(12)
    fragments = [
        "\n",
        "\n",
        "\r\n",
        "\r",
        " ",
        " ",
        "a",
        "é",
        "\U0001f95b",
        "<",
        "P>",
        "<S",
        ">",
        "$",
        "1",
        "\\",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(400)]
    expected = [
        reference_fill_in_the_middle(doc_id, text, unit, infilling)
        for doc_id, text in enumerate(texts)
    ]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert infill_and_restore(documents(spark, texts), infilling) == expected


def test_large_documents_do_not_cause_stack_overflow(spark):
    texts = ["x\n" * 500_000, "\n" * 500_000, "y" * 1_000_000]
    expected = [
        reference_fill_in_the_middle(doc_id, text, r"[^\n]+\n?|\n", InfillingSettings())
        for doc_id, text in enumerate(texts)
    ]
    assert infill_and_restore(documents(spark, texts), InfillingSettings()) == expected


def test_handles_edge_case_rows(spark):
    expected = sorted(
        reference_fill_in_the_middle(doc_id, text, LINE_PATTERN, InfillingSettings())
        for doc_id, text in EDGE_CASE_TEXTS.items()
    )
    assert (
        infill_and_restore(
            make_edge_case_documents(spark).withColumn("form", F.lit(1)),
            InfillingSettings(),
        )
        == expected
    )
    assert infill_and_restore(documents(spark, []), InfillingSettings()) == []


@pytest.mark.parametrize("mark", ["<S>", "", "S", "##", "P<"])
def test_rejects_ambiguous_sentinels(mark):
    with pytest.raises(SettingsError, match="can overlap"):
        InfillingSettings(prefix_mark=mark)
