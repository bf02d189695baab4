"""Tests for conversation formatting. All chat turns are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shelfcast.llm import chat
from shelfcast.llm.chat import ESCAPE, ChatTemplate, format_conversations
from tests.builders import table, collect_sorted_tuples
from tests.llm.corpus import with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate(before_role="<", before_text=">", after_text=";")


@pytest.mark.parametrize(("part_turns", "stretch_turns"), [(1000, 2), (2, 256)])
def test_removes_duplicate_and_prefix_conversations(
    spark, monkeypatch, part_turns, stretch_turns
):
    monkeypatch.setattr(chat, "_STRETCH_TURNS", stretch_turns)
    rng = random.Random(3)
    choices = [("user", "a"), ("assistant", "a"), ("use", "ra")]
    conversations = [
        tuple(rng.choices(choices, [6, 2, 1], k=rng.randint(1, 7))) for _ in range(150)
    ]
    rows = [
        (n, i * 3000 * (n % 3 + 1) - n, *turn)
        for n, conv in enumerate(conversations)
        for i, turn in enumerate(conv)
    ]
    rng.shuffle(rows)

    rendered = defaultdict(str)
    for row in (
        format_conversations(
            table(spark, rows, TURNS_SCHEMA), SIMPLE_TEMPLATE, part_turns
        )
        .orderBy("part")
        .collect()
    ):
        assert row.n_turns <= part_turns
        rendered[row.conv_id, row.n_copies] += row.text
    prefixes = {conv[:length] for conv in conversations for length in range(len(conv))}
    assert rendered == {
        (conversations.index(conv), n_copies): "".join(
            f"<{role}>{text};" for role, text in conv
        )
        for conv, n_copies in Counter(conversations).items()
        if conv not in prefixes
    }


def test_learned_spans_cover_assistant_text_and_end_delimiter(spark):
    turns = [
        ("system", "Brief."),
        ("user", "\U0001f95b?"),
        ("assistant", "Milk é"),
        ("user", ""),
        ("assistant", ""),
    ]
    row = format_conversations(
        table(spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA)
    ).first()
    assert row.text.startswith(
        "<|im_start|>system\nBrief.<|im_end|>\n<|im_start|>user\n"
    )
    assert [row.text[start:end] for start, end in row.learned_spans] == [
        "Milk é<|im_end|>\n",
        "<|im_end|>\n",
    ]


def test_long_conversations_are_not_split_by_default(spark):
    lengths = {1: 1001, 2: 50_000}
    conversations = {
        n: [(("user", "assistant")[i % 2], f"{n}.{i}") for i in range(n_turns)]
        for n, n_turns in lengths.items()
    }
    rows = [
        (n, i, *turn)
        for n, conv in {**conversations, 3: conversations[1][:1000]}.items()
        for i, turn in enumerate(conv)
    ]
    actual = format_conversations(
        table(spark, rows, TURNS_SCHEMA), SIMPLE_TEMPLATE
    ).collect()
    assert sorted((row.conv_id, row.part, row.n_turns) for row in actual) == [
        (1, 0, 1001),
        (2, 0, 50_000),
    ]
    for row in actual:
        conv = conversations[row.conv_id]
        assert row.text == "".join(f"<{role}>{text};" for role, text in conv)
        assert [row.text[start:end] for start, end in row.learned_spans] == [
            f"{text};" for _, text in conv[1::2]
        ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("## ", ": ", "\n\n")]
)
def test_turns_containing_delimiters_round_trip(spark, template):
    rng = random.Random(7)
    delimiters = [template.before_role, template.before_text, template.after_text]
    fragments = [
        *delimiters,
        *map(str.strip, delimiters),
        "assistant",
        "\n",
        "#",
        "<",
        ESCAPE,
        "3c",
        "\U0001f95b",
    ]
    turns = [
        tuple("".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in "rt")
        for _ in range(300)
    ]
    rendered_df = format_conversations(
        table(spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA),
        template,
    )

    def unescape(field):
        return re.sub(
            f"{ESCAPE}(.+?){ESCAPE}", lambda match: chr(int(match[1], 16)), field
        )

    text = rendered_df.first().text
    assert text.count(template.before_role.strip()) == len(turns)
    parsed = re.findall("(.*?)".join(map(re.escape, delimiters)), text, re.DOTALL)
    assert [tuple(map(unescape, turn)) for turn in parsed] == turns


def test_handles_nulls_duplicates_and_long_text(spark):
    long_text = "z" * 500_000
    rows = [
        *[(1, 0, "user", "twice")] * 2,
        (1, None, "user", "last"),
        (1, 7, None, None),
        (None, 0, "user", "nobody's"),
        (2, 0, "user", long_text),
        *[
            (conv_id, 0, "user", text)
            for conv_id, texts in ((3, "ab"), (4, "ba"))
            for text in texts
        ],
    ]
    actual = collect_sorted_tuples(
        format_conversations(
            with_conflicting_columns(table(spark, rows, TURNS_SCHEMA)), SIMPLE_TEMPLATE
        ),
        "conv_id",
        "text",
    )
    assert actual[:2] == [
        (1, "<user>twice;<unknown>;<user>last;"),
        (2, f"<user>{long_text};"),
    ]
    assert actual[2:] in ([(3, "<user>a;<user>b;")], [(3, "<user>b;<user>a;")])


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(table(spark, [], TURNS_SCHEMA)).count() == 0
