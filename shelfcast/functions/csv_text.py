"""Strict parsing of single CSV lines. ``from_csv`` repairs malformed quoting, which upload validation must report."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. The quantifiers are
# possessive, so a line of any length is matched without backtracking.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    return F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        line.rlike(_VALID_LINE_PATTERN),
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")),
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``split_fields`` field and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
