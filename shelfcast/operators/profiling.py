"""Data profiling: row and null counts, key audits and value distributions."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfcast.functions.columns import unpivot_columns, quoted
from shelfcast.functions.numeric import count_where, zero_if_null
from shelfcast.operators.joins import hint_sort_merge
from shelfcast.schemas import DAY_PREFIX, SERIES_KEY

# The relative rank error of approximate quantiles is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def union_table_summaries(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table summaries that share a schema, adding a ``table_name`` column."""
    labeled = (
        summary.select(F.lit(name).alias("table_name"), "*")
        for name, summary in summaries.items()
    )
    return reduce(DataFrame.unionByName, labeled)


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's null count along with the table's row and column counts.

    Day columns are included in ``column_count`` but are neither profiled nor scanned.
    """
    columns = _get_non_day_columns(df)
    null_counts = {name: F.col("nulls")[index] for index, name in enumerate(columns)}
    return (
        df.agg(*_profile_aggs(columns))
        .select("row_count", unpivot_columns(null_counts, "column_name", "null_count"))
        .select(
            "column_name",
            "row_count",
            F.lit(len(df.columns)).alias("column_count"),
            "null_count",
        )
    )


def write_and_profile(
    df: DataFrame, write_fn: Callable[[DataFrame], object]
) -> list[dict[str, object]]:
    """Write ``df`` with ``write_fn`` and return the ``profile_table`` rows from metrics observed during the write."""
    columns = _get_non_day_columns(df)
    observation = Observation()
    write_fn(df.observe(observation, *_profile_aggs(columns)))
    metrics = observation.get
    shape = {"row_count": metrics["row_count"], "column_count": len(df.columns)}
    return [
        {"column_name": name, **shape, "null_count": nulls}
        for name, nulls in zip(columns, metrics["nulls"])
    ]


def _get_non_day_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if not name.startswith(DAY_PREFIX)]


def _profile_aggs(columns: Sequence[str]) -> list[Column]:
    null_counts = F.array(
        *[count_where(F.col(quoted(name)).isNull()) for name in columns]
    )
    return [F.count("*").alias("row_count"), null_counts.alias("nulls")]


def panel_extent_aggs(date_col: str = "date") -> list[Column]:
    """Return aggregate expressions for the row count and the first and last date."""
    return [
        F.count("*").alias("row_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    ]


def assortment_size_aggs() -> list[Column]:
    """Return aggregate expressions for the distinct item and store counts."""
    return [
        F.count_distinct("item_id").alias("item_count"),
        F.count_distinct("store_id").alias("store_count"),
    ]


def summarize_panel(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Return a single row with the row, item and store counts and the date range."""
    series_stats = df.groupBy(*SERIES_KEY).agg(*panel_extent_aggs(date_col))
    return series_stats.agg(
        zero_if_null(F.sum("row_count")).alias("row_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *assortment_size_aggs(),
    )


def fact_control_totals(fact: DataFrame) -> DataFrame:
    """Compute daily fact control totals per store and week, for reconciling a load against its source."""
    return fact.groupBy("store_id", "wm_yr_wk").agg(
        F.count("*").alias("fact_rows"),
        F.sum("units_sold").alias("units_sold"),
        F.count_if(F.col("sell_price").isNull()).alias("unpriced_rows"),
        F.sum("revenue_estimate").alias("revenue_estimate"),
        F.max("date").alias("last_date"),
    )


def audit_keys(
    df: DataFrame, key: Sequence[str], lookup: DataFrame, is_calendar: bool = False
) -> DataFrame:
    """Return a single row counting rows, distinct keys, duplicate keys and keys missing from ``lookup``.

    ``lookup`` must contain only the join key columns and may have duplicates. It is broadcast only if ``is_calendar``.
    """
    counts = df.groupBy(*key).agg(F.count("*").alias("copies"))
    ref_keys = lookup.distinct().withColumn("is_known", F.lit(True))
    return counts.join(
        F.broadcast(ref_keys) if is_calendar else hint_sort_merge(ref_keys),
        lookup.columns,
        "left",
    ).agg(
        zero_if_null(F.sum("copies")).alias("row_count"),
        F.count("*").alias("key_count"),
        F.count_if(F.col("copies") > 1).alias("repeated_keys"),
        F.count_if(F.col("is_known").isNull()).alias("unmatched_keys"),
    )


def approx_quantiles(
    df: DataFrame, group_cols: Sequence[str], value: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's exact ``n_obs`` and one approximate ``p<percentile>`` column per percentile.

    Quantiles come from a mergeable sketch of bounded size per group.
    """
    quantiles = F.percentile_approx(
        value.cast("double"), [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    aggregated = df.groupBy(*group_cols).agg(
        F.count(value).alias("n_obs"), quantiles.alias("quantiles")
    )
    quantile_cols = [
        F.col("quantiles")[index].alias(f"p{pct}")
        for index, pct in enumerate(percentiles)
    ]
    return aggregated.select(*group_cols, "n_obs", *quantile_cols)
