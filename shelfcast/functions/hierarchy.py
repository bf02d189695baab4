"""Hierarchy levels and member labels for rollups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CHAIN_TOTAL = "all"
UNKNOWN = "unknown"

# Maps each hierarchy level between a single series and the chain total to its grouping column.
LEVEL_COLUMNS = {
    "store": "store_id",
    "state": "state_id",
    "department": "dept_id",
    "category": "cat_id",
}


def unknown_if_null(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(UNKNOWN))


def level_members() -> dict[str, Column]:
    """Return a row's member at each hierarchy level, including the chain total."""
    return {
        **{level: F.col(name) for level, name in LEVEL_COLUMNS.items()},
        "total": F.lit(CHAIN_TOTAL),
    }
