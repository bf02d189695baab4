"""Helpers for building lists and arrays of columns."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def record(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*alias_columns(fields))


def unpivot_columns(
    columns: Mapping[str | int, Column], key_col: str, value_col: str
) -> Column:
    """Return a generator expression with one row per entry: its key in ``key_col`` and its value in ``value_col``."""
    stack_args = [
        arg for key, column in columns.items() for arg in (F.lit(key), column)
    ]
    return F.stack(F.lit(len(columns)), *stack_args).alias(key_col, value_col)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string, since ``F.lit`` would call into the JVM once per element."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"
