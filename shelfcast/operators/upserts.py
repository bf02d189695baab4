"""Upserts and last-write-wins deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import zero_if_null
from shelfcast.operators.joins import join_changes
from shelfcast.schemas import SERIES_DATE_KEY
from shelfcast.sources.scratch import materialize

# Ordering columns that determine the latest correction and the latest uploaded price.
CORRECTION_ORDER = ["received_at", "actual_id"]
UPLOAD_ORDER = ["file_id", "line_no"]


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, treating nulls as oldest.

    Uses an aggregate so that partial aggregation reduces hot keys before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in key and name not in order_cols
    ]
    latest = df.groupBy(*key).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("latest")
    )
    return latest.select(*key, "latest.*").select(*df.columns)


def get_latest_corrections(messages: DataFrame) -> DataFrame:
    """Return the latest correction for each series and date. Null units are set to 0 after deduplication."""
    latest = get_latest_per_key(
        messages.select(*SERIES_DATE_KEY, "units_sold", *CORRECTION_ORDER),
        SERIES_DATE_KEY,
        CORRECTION_ORDER,
    )
    return latest.withColumn("units_sold", zero_if_null("units_sold"))


def add_null_order_columns(
    df: DataFrame, messages: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``order_cols`` to base rows as nulls typed to match ``messages``, so that any message takes precedence."""
    return df.withColumns(
        {name: F.lit(None).cast(messages.schema[name].dataType) for name in order_cols}
    )


def upsert(
    stored: DataFrame, changes: DataFrame, key: Sequence[str] = tuple(SERIES_DATE_KEY)
) -> DataFrame:
    """Replace whole rows by key and insert new keys. Columns missing from ``changes`` are null in upserted rows.

    ``changes`` is read three times, so it should be materialized. When it is small, ``stored`` is not shuffled.
    """
    return join_changes(stored, changes.select(*key), key, "left_anti").unionByName(
        changes, allowMissingColumns=True
    )


def upsert_actuals(sales: DataFrame, actuals: DataFrame) -> DataFrame:
    """Upsert units from a later export into ``sales``. Upserted rows have only the key and ``units_sold`` populated."""
    return upsert(
        sales,
        materialize(actuals.select(*SERIES_DATE_KEY, "units_sold"), "later-actuals"),
    )


def resolve_latest_changes(
    stored: DataFrame, changes: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols`` across ``changes`` and the versioned rows of ``stored``.

    Changes may be duplicated or arrive out of order.
    """
    # Rows with a null ordering value never take precedence, and filtering them out lets the scan skip most files.
    candidates = stored.filter(F.col(order_cols[0]).isNotNull()).unionByName(
        changes, allowMissingColumns=True
    )
    return get_latest_per_key(candidates, key, order_cols)


def add_totals(stored: DataFrame, added: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge two tables of additive aggregates by summing their non-key columns per key."""
    sums = [F.sum(name).alias(name) for name in added.columns if name not in key]
    return stored.unionByName(added).groupBy(*key).agg(*sums)
