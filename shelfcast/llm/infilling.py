"""Fill-in-the-middle (FIM) training text (Bavarian et al., 2022), using only built-in DataFrame functions.

Each text is split at two unit boundaries derived from its id, and the middle is moved to the end, so that a
left-to-right model learns infilling. Texts are never split into arrays. Instead, the units are counted and a
per-row regex captures all three parts in one match. Its quantifiers are possessive, so matching takes
linear time and constant stack space, regardless of the number of units.
"""

import re
from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import SettingsError
from shelfcast.llm.rows import select_document_texts

# Split units. Each pattern matches one or more characters starting wherever the previous match ended.
LINE_PATTERN = r"[^\n]++\n?+|\n"
WORD_PATTERN = r"\S++\s*+|\s++"
CHARACTER_PATTERN = r"(?s:.)"

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_HEX_DIGITS_PER_DRAW = 8


@dataclass(frozen=True)
class InfillingSettings:
    """FIM settings: ``percent`` of texts are transformed, and ``suffix_first_percent`` of those use SPM order."""

    unit: str = LINE_PATTERN
    percent: int = 100
    suffix_first_percent: int = 50
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"
    seed: int = 7

    def __post_init__(self) -> None:
        is_nested = any(left in right for left, right in permutations(self.marks, 2))
        pairs = product(self.marks, repeat=2)
        if is_nested or any(
            right.startswith(left[i:])
            for left, right in pairs
            for i in range(1, len(left))
        ):
            raise SettingsError(
                f"the marks {self.marks} can overlap, so a text could not be restored from them"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def fill_in_the_middle(
    docs: DataFrame, settings: InfillingSettings = InfillingSettings()
) -> DataFrame:
    """Apply the FIM transformation to each document.

    Returns ``doc_id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and the transformed ``text``.

    Split points and form are derived from the SHA-256 of ``<seed>:<doc_id>``, so results are deterministic and
    duplicate texts with different ids are split independently. Any part may be empty, e.g. the middle when both split
    points are equal. Texts are never truncated. A text that is null, empty or contains a sentinel token stays
    ``PLAIN``, with null lengths. Empty input returns no rows.
    """
    text = F.col("text")
    n_units = F.col("n_units")
    form = F.col("form")
    unit_counts_df = select_document_texts(docs).withColumns(
        {
            "n_units": F.regexp_count(text, F.lit(settings.unit)).cast("long"),
            "draws": F.sha2(
                F.concat(F.lit(f"{settings.seed}:"), F.col("doc_id").cast("string")),
                256,
            ),
        }
    )
    is_plain = (n_units == 0) | (_random_draw(2) % 100 >= settings.percent)
    for sentinel in settings.marks:
        is_plain |= text.contains(sentinel)
    fim_form = F.when(
        _random_draw(3) % 100 < settings.suffix_first_percent, SUFFIX_FIRST
    ).otherwise(PREFIX_FIRST)
    with_form_df = unit_counts_df.withColumn(
        "form", F.when(is_plain, PLAIN).otherwise(fim_form)
    )

    splits = [_random_draw(i) % (n_units + 1) for i in (0, 1)]
    pattern = _build_split_pattern(
        settings.unit, F.least(*splits), F.abs(splits[0] - splits[1])
    )
    fim_text = F.when(form == PLAIN, text).otherwise(
        F.regexp_replace(text, pattern, _build_replacement(form, settings))
    )
    prefix, middle, _ = _extract_parts(text, settings)
    return with_form_df.withColumn("text", fim_text).select(
        "doc_id",
        "n_units",
        "form",
        F.when(form != PLAIN, F.length(prefix)).cast("long").alias("prefix_chars"),
        F.when(form != PLAIN, F.length(middle)).cast("long").alias("middle_chars"),
        "text",
    )


def restore_text(
    text: Column, form: Column, settings: InfillingSettings = InfillingSettings()
) -> Column:
    """Invert the FIM transformation, returning the exact original text."""
    return F.when(form == PLAIN, text).otherwise(
        F.concat(*_extract_parts(text, settings))
    )


def _random_draw(index: int) -> Column:
    return F.conv(
        F.substring("draws", 1 + _HEX_DIGITS_PER_DRAW * index, _HEX_DIGITS_PER_DRAW),
        16,
        10,
    ).cast("long")


def _build_split_pattern(
    unit_pattern: str, prefix_units: Column, middle_units: Column
) -> Column:
    """Build a regex that captures ``prefix_units`` units, then ``middle_units`` units, then the remaining suffix."""
    template = (
        r"\A(?<prefix>(?:%1$s){%2$s}+)(?<middle>(?:%1$s){%3$s}+)(?<suffix>(?s:.*+))"
    )
    return F.format_string(template, F.lit(unit_pattern), prefix_units, middle_units)


def _build_replacement(form: Column, settings: InfillingSettings) -> Column:
    """Build the regex replacement string that puts each capture group after its sentinel token."""
    prefix, suffix, middle = (
        re.sub(r"[\\$]", r"\\\g<0>", sentinel) + f"${{{group_name}}}"
        for sentinel, group_name in zip(settings.marks, ("prefix", "suffix", "middle"))
    )
    return F.when(form == SUFFIX_FIRST, suffix + prefix + middle).otherwise(
        prefix + suffix + middle
    )


def _extract_parts(
    text: Column, settings: InfillingSettings
) -> tuple[Column, Column, Column]:
    """Extract the prefix, middle and suffix from a text in PSM or SPM order."""
    before_middle = F.substring_index(text, settings.middle_mark, 1)

    def extract_between(start_mark: str, end_mark: str) -> Column:
        return F.substring_index(
            F.substring_index(before_middle, start_mark, -1), end_mark, 1
        )

    prefix_mark, suffix_mark, middle_mark = settings.marks
    return (
        extract_between(prefix_mark, suffix_mark),
        F.substring_index(text, middle_mark, -1),
        extract_between(suffix_mark, prefix_mark),
    )
