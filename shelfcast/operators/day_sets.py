"""Bitmap encoding of daily rows to reduce shuffle size.

Shelf prices, hierarchies and small unit counts repeat from day to day. Within each 64-day block, rows of a series
that differ only by date are therefore collapsed into one row with a bit per day. Setting a bit is idempotent,
so any number of duplicates are removed map-side, before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import zero_if_null
from shelfcast.operators.joins import hint_sort_merge
from shelfcast.schemas import SERIES_KEY, SERIES_DATE_KEY
from shelfcast.session import get_shuffle_partitions, get_sort_partitions

_BLOCK_DAYS = 64
_BLOCK = [*SERIES_KEY, "block_start"]


def deduplicate_by_series(rows: DataFrame) -> DataFrame:
    """Deduplicate and partition by series, so that windows, aggregations and joins by series need no further shuffle.

    The partition count scales with the input, keeping the number of rows sorted per task constant. Filter by date
    first, because later date filters are not pushed down to the scan.
    """
    bitmaps = _collapse(rows).repartition(get_sort_partitions(rows), *SERIES_KEY)
    return _explode_day_sets(bitmaps.sortWithinPartitions(*_BLOCK), rows.columns)


def deduplicate_recent_by_series(rows: DataFrame, count: int) -> DataFrame:
    """Like ``deduplicate_by_series``, but drop blocks that lie entirely before each series' last ``count`` rows."""
    bitmaps = _collapse(rows).repartition(get_sort_partitions(rows), *SERIES_KEY)
    newest_first = Window.partitionBy(*SERIES_KEY).orderBy(
        F.unix_date("block_start").desc()
    )
    later_count = F.sum(F.bit_count("day_bits")).over(
        newest_first.rangeBetween(Window.unboundedPreceding, -1)
    )
    return _explode_day_sets(
        bitmaps.withColumn("later_rows", zero_if_null(later_count)).filter(
            F.col("later_rows") < count
        ),
        rows.columns,
    )


def find_new_daily_rows(
    rows: DataFrame, existing: DataFrame, first_date: Column, last_date: Column
) -> DataFrame:
    """Return the distinct rows whose series and date are not in ``existing``.

    All dates in ``rows`` must lie between ``first_date`` and ``last_date``.
    """
    existing_keys = existing.filter(
        F.col("date").between(first_date, last_date)
    ).select(*SERIES_DATE_KEY)
    seen = _collapse(existing_keys).withColumnRenamed("day_bits", "seen_bits")
    bitmaps = (
        _collapse(rows)
        .repartition(get_shuffle_partitions(rows), *_BLOCK)
        .join(hint_sort_merge(seen), _BLOCK, "left")
    )
    unseen_bits = F.col("day_bits").bitwiseAND(
        F.bitwise_not(F.coalesce("seen_bits", F.lit(0)))
    )
    return _explode_day_sets(bitmaps.withColumn("day_bits", unseen_bits), rows.columns)


def _collapse(rows: DataFrame) -> DataFrame:
    offset = F.pmod(F.unix_date("date"), F.lit(_BLOCK_DAYS))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
    group_key = [name for name in rows.columns if name != "date"]
    return rows.groupBy(
        *group_key, F.date_sub("date", offset).alias("block_start")
    ).agg(F.bit_or(bit).alias("day_bits"))


def _explode_day_sets(bitmaps: DataFrame, columns: list[str]) -> DataFrame:
    exploded = bitmaps.withColumn(
        "day_offset", F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_DAYS - 1)))
    )
    daily_rows = exploded.filter(F.getbit("day_bits", "day_offset") == 1)
    return daily_rows.withColumn(
        "date", F.date_add("block_start", "day_offset")
    ).select(*columns)
