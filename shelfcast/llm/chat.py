"""Convert logged chat turns to training text using only DataFrame functions.

A service that logs the full history with every request records each conversation many times, one turn longer each
time. Rolling hashes over the turns identify conversations that are a prefix of a longer one, an anti-join removes
them, and the remaining conversations are rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import record
from shelfcast.operators.joins import broadcast_if_small, hint_sort_merge
from shelfcast.operators.ranking import add_row_number
from shelfcast.sources.scratch import materialize

UNKNOWN_ROLE = "unknown"

# An escaped character is written as its hex code point, with this delimiter on both sides.
ESCAPE = "\N{SYMBOL FOR ESCAPE}"

_LAST_TURN = 2**63 - 1

# Hashes are chained within chunks of this many turns, which spreads a long conversation across tasks.
_STRETCH_TURNS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn (ChatML by default) and the role whose turns the model is trained on."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    split_turns: int | None = None,
) -> DataFrame:
    """Render the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), dropping prefixes of others.

    Conversations are compared by their sequence of role and text, regardless of turn numbering. Duplicates collapse to
    the smallest id and are counted in ``n_copies``; branches that differ in any turn are all kept. Each conversation
    yields one row, whatever its length, with ``n_turns``, ``text`` and ``learned_spans``: the character ranges
    ``[start, end)`` of the learned role's texts and their closing delimiters. If a conversation may be too large for
    one row, set ``split_turns`` to emit one row per that many turns, numbered by ``part``, which is otherwise 0.

    A role or text cannot inject a turn boundary. If it contains a template delimiter, the delimiter's first character
    is escaped, as is ``ESCAPE`` itself, so the turns can be parsed back losslessly.

    Rows with a null ``conv_id`` are dropped and duplicate rows count once. A null role becomes ``UNKNOWN_ROLE``, a null
    text becomes empty, and a null turn sorts last. Turns with the same number are all kept, ordered by digest. Texts
    are never truncated. Empty input returns no rows.
    """
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = F.coalesce("text", F.lit(""))
    hashed_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN)).alias("turn"),
        _hash_parts(_hash_parts(role), text.cast("binary")).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )
    turn_index = materialize(
        _split_into_parts(
            hashed_turns.drop("role", "text").distinct(), split_turns or _LAST_TURN
        ),
        "outline",
    )

    later_parts = broadcast_if_small(turn_index.filter("part > 0"))
    parts = (
        hashed_turns.join(later_parts, ["conv_id", "turn", "digest"], "left")
        .groupBy("conv_id", F.zeroifnull("part").alias("part"))
        .agg(
            F.sort_array(
                F.collect_set(F.struct("turn", F.hex("digest"), "role", "text"))
            ).alias("turns")
        )
    )
    deduplicated = parts.join(
        hint_sort_merge(_drop_prefix_conversations(turn_index)), ["conv_id", "part"]
    )
    return deduplicated.withColumn(
        "turns", F.transform("turns", lambda turn: _render_turn(turn, template))
    ).select(
        "conv_id",
        "part",
        "n_copies",
        F.size("turns").alias("n_turns"),
        F.array_join(
            F.transform("turns", lambda turn: F.concat(turn.opening, turn.body)), ""
        ).alias("text"),
        _compute_loss_spans(F.col("turns")).alias("learned_spans"),
    )


def _hash_parts(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    numbered = add_row_number(
        turns.withColumn("order", F.struct("turn", "digest")),
        ["conv_id"],
        "order",
        "number",
    )
    part, chunk = (
        F.floor((F.col("number") - 1) / size)
        for size in (turns_per_part, _STRETCH_TURNS)
    )
    return numbered.select(*turns.columns, part.alias("part"), chunk.alias("stretch"))


def _compute_prefix_hashes(turn_index: DataFrame) -> DataFrame:
    """Return one row per turn, with a ``prefix`` hash of the conversation up to that turn.

    Within a chunk (``stretch``), each hash combines the previous hash with the turn's digest. The chain is seeded with
    a hash of all earlier chunks and their indices, computed by a window over one row per chunk.
    """
    digests = F.sort_array(F.collect_list(F.struct("turn", "digest"))).digest
    chunks = turn_index.groupBy("conv_id", "stretch").agg(
        digests.alias("digests"), F.max("part").alias("part")
    )

    chunk_window = Window.partitionBy("conv_id").orderBy("stretch")
    preceding_hash = F.bit_xor(F.xxhash64("stretch", "digests")).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    seeded_chunks = chunks.withColumns(
        {
            "lead_in": F.zeroifnull(preceding_hash).cast("string").cast("binary"),
            "is_last": F.lead("stretch").over(chunk_window).isNull(),
        }
    )
    hash_chain = F.aggregate(
        "digests",
        F.array("lead_in"),
        lambda acc, digest: F.array_append(
            acc, _hash_parts(F.element_at(acc, -1), digest)
        ),
    )
    prefixes = seeded_chunks.select(
        "*", F.posexplode(hash_chain).alias("length", "prefix")
    ).filter("length > 0")
    is_full_conversation = F.col("is_last") & (F.col("length") == F.size("digests"))
    return prefixes.select(
        "conv_id", "part", "prefix", is_full_conversation.alias("is_whole")
    )


def _drop_prefix_conversations(turn_index: DataFrame) -> DataFrame:
    """Return the parts of retained conversations. Both join sides are deduplicated to avoid skew on common prefixes."""
    prefixes = materialize(_compute_prefix_hashes(turn_index), "prefixes")
    proper_prefixes = prefixes.filter(~F.col("is_whole")).select("prefix").distinct()
    conversations = (
        prefixes.filter("is_whole")
        .groupBy("prefix")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.max("part").alias("last_part"),
            F.count("*").alias("n_copies"),
        )
    )
    part = F.explode(F.sequence(F.lit(0), "last_part"))
    return conversations.join(
        hint_sort_merge(proper_prefixes), "prefix", "left_anti"
    ).select("conv_id", "n_copies", part.alias("part"))


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    """Render a turn as a struct of ``opening`` (role header), ``body`` (text and terminator) and ``is_learned``."""
    delimiters = [template.before_role, template.after_text]
    role = _sanitize_and_terminate(
        turn.role, template.before_text, [*delimiters, template.before_text]
    )
    return record(
        opening=F.concat(F.lit(template.before_role), role),
        body=_sanitize_and_terminate(turn.text, template.after_text, delimiters),
        is_learned=turn.role == template.learned_role,
    )


def _sanitize_and_terminate(
    field: Column, terminator: str, delimiters: list[str]
) -> Column:
    """Append ``terminator`` and escape every delimiter that starts inside the field, even without its whitespace."""

    def escape_char(character: str) -> str:
        return f"{ESCAPE}{ord(character):x}{ESCAPE}"

    text = F.concat(
        F.replace(field, F.lit(ESCAPE), F.lit(escape_char(ESCAPE))), F.lit(terminator)
    )
    for delimiter in filter(
        None, (delimiter.strip() or delimiter for delimiter in delimiters)
    ):
        first, *rest = (rf"\x{{{ord(character):x}}}" for character in delimiter)
        text = F.regexp_replace(
            text,
            f"(?s){first}(?={''.join(rest)})(?=.{{{len(terminator)}}})",
            escape_char(delimiter[0]),
        )
    return text


def _compute_loss_spans(turns: Column) -> Column:
    """Compute the learned role's spans. Appending copies the array, so spans are collected and merged per chunk."""
    empty_spans = F.array().cast("array<struct<start int, end int>>")

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc.length + F.length(turn.opening)
        end = start + F.length(turn.body)
        spans = F.when(
            turn.is_learned, F.array_append(acc.spans, record(start=start, end=end))
        )
        return record(length=end, spans=spans.otherwise(acc.spans))

    def add_chunk(acc: Column, chunk_start: Column) -> Column:
        def merge_spans(chunk_acc: Column) -> Column:
            return record(
                length=chunk_acc.length, spans=F.concat(acc.spans, chunk_acc.spans)
            )

        initial = record(length=acc.length, spans=empty_spans)
        return F.aggregate(
            F.slice(turns, chunk_start, _STRETCH_TURNS), initial, add_turn, merge_spans
        )

    chunk_starts = F.sequence(F.lit(1), F.size(turns), F.lit(_STRETCH_TURNS))
    return F.aggregate(
        chunk_starts,
        record(length=F.lit(0), spans=empty_spans),
        add_chunk,
        lambda acc: acc.spans,
    )
