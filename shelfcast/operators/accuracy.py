"""Forecast accuracy reports. ``matched`` contains forecasts joined to their actual ``units_sold``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import unpivot_columns
from shelfcast.functions.hierarchy import LEVEL_COLUMNS, level_members
from shelfcast.functions.metrics import (
    days_ahead,
    error_metrics,
    error_sums,
    forecast_errors,
    rmse,
)
from shelfcast.functions.numeric import flag, round_half_even
from shelfcast.operators.profiling import approx_quantiles
from shelfcast.operators.ranking import get_top_n_per_group
from shelfcast.schemas import SERIES_KEY, SERIES_FORECAST_DATE_KEY

# Decimal places for each metric in reports.
REPORT_DECIMALS = {"rmse": 4, "mae": 4, "mape": 2, "bias": 4}

# Errors within this tolerance differ only by floating-point summation order and are treated as ties.
TIE_TOLERANCE = 1e-9


def compute_pooled_accuracy(matched: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute unrounded ``rmse``, ``mae``, ``mape``, ``bias`` and ``n_obs`` per group, weighting all rows equally."""
    return (
        matched.groupBy(*by)
        .agg(*error_sums())
        .filter(F.col("n_obs") > 0)
        .select(*by, *error_metrics())
    )


def forecast_accuracy(matched: DataFrame) -> DataFrame:
    """Compute the unrounded per-model metrics that a stage records with its stored forecasts."""
    return compute_pooled_accuracy(matched, ["model_name"]).drop("bias")


def compute_accuracy_by(matched: DataFrame, *by: str) -> DataFrame:
    """Compute pooled accuracy grouped by ``model`` and the given columns."""
    return compute_pooled_accuracy(
        matched.withColumnRenamed("model_name", "model"), ["model", *by]
    )


def compute_accuracy_by_model(matched: DataFrame) -> DataFrame:
    """Compute accuracy per model, rounded for reporting."""
    return _round_metrics(compute_accuracy_by(matched))


def accuracy_by_category(matched: DataFrame) -> DataFrame:
    """Compute rounded accuracy per model and category, excluding rows with a null category."""
    categorized = matched.dropna(subset="cat_id").withColumnRenamed(
        "cat_id", "category"
    )
    return _round_metrics(compute_accuracy_by(categorized, "category")).drop(
        "bias", "n_obs"
    )


def accuracy_by_series(matched: DataFrame) -> DataFrame:
    """Compute accuracy per model and series, with counts of over- and under-forecast days."""
    error = forecast_errors()["error"]
    day_counts = [
        F.count_if(error > 0).alias("over_days"),
        F.count_if(error < 0).alias("under_days"),
    ]
    sums = matched.groupBy(F.col("model_name").alias("model"), *SERIES_KEY).agg(
        *error_sums(), *day_counts
    )
    return sums.select(
        "model", *SERIES_KEY, *error_metrics(), "over_days", "under_days"
    )


def accuracy_by_hierarchy_level(matched: DataFrame) -> DataFrame:
    """Compute accuracy of daily totals per store, department, category, state and chain, where errors partly cancel."""
    sums = [F.sum(name).alias(name) for name in ("predicted_units", "units_sold")]
    base_totals = matched.groupBy(
        "model_name", "forecast_date", *LEVEL_COLUMNS.values()
    ).agg(*sums)
    unpivoted = base_totals.select(
        "*", unpivot_columns(level_members(), "level", "member")
    )
    level_totals = unpivoted.groupBy(
        "model_name", "level", "member", "forecast_date"
    ).agg(*sums)
    return compute_accuracy_by(level_totals, "level").drop("mape", "bias")


def best_model_per_metric(comparison: DataFrame) -> DataFrame:
    """Flag the models with the lowest RMSE, MAE and MAPE in a model comparison, including ties."""
    metrics = comparison.unpivot(
        "model", ["rmse", "mae", "mape"], "metric", "metric_value"
    ).dropna()
    is_best = F.col("metric_value") == F.min("metric_value").over(
        Window.partitionBy("metric")
    )
    return metrics.select(
        "metric", "model", "metric_value", flag(is_best).alias("is_best")
    )


def select_lowest_error_per_series(
    candidates: DataFrame, tie_break: Column
) -> DataFrame:
    """Select the candidate with the lowest ``rmse`` for each series, breaking ties by ``tie_break``."""
    series_window = Window.partitionBy(*SERIES_KEY)
    with_rmse_gap = candidates.withColumn(
        "behind", F.col("rmse") - F.min("rmse").over(series_window)
    )
    tied = with_rmse_gap.filter(F.col("behind") <= TIE_TOLERANCE)
    return get_top_n_per_group(tied, SERIES_KEY, [tie_break], 1, "rank").select(
        *candidates.columns
    )


def select_champion_per_series(matched: DataFrame) -> DataFrame:
    """Select the most accurate model for each series, evaluated only on dates covered by all of its models."""
    with_model_counts = matched.withColumn(
        "n_models",
        F.size(F.collect_set("model_name").over(Window.partitionBy(*SERIES_KEY))),
    ).withColumn(
        "on_date", F.count("*").over(Window.partitionBy(*SERIES_FORECAST_DATE_KEY))
    )
    scores = (
        with_model_counts.filter(F.col("on_date") == F.col("n_models"))
        .groupBy(*SERIES_KEY, "model_name")
        .agg(
            rmse().alias("rmse"),
            F.count("*").alias("n_obs"),
            F.max("n_models").alias("n_models"),
        )
    )
    return select_lowest_error_per_series(scores, F.asc("model_name"))


def find_largest_errors(matched: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` largest daily absolute errors per model and store."""
    errors = forecast_errors()
    group_key = ["model_name", "store_id"]
    order_by = [F.desc("abs_error"), "item_id", "forecast_date"]
    ranked = get_top_n_per_group(
        matched.withColumns(errors), group_key, order_by, top_n, "miss_rank"
    )
    return ranked.select(
        *group_key,
        "miss_rank",
        "item_id",
        "forecast_date",
        "predicted_units",
        "units_sold",
        *errors
    )


def approx_error_quantiles(matched: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of the absolute error per model and days ahead."""
    with_horizon = matched.withColumn("days_ahead", days_ahead())
    return approx_quantiles(
        with_horizon,
        ["model_name", "days_ahead"],
        forecast_errors()["abs_error"],
        (50, 90, 99),
    )


def _round_metrics(accuracy: DataFrame) -> DataFrame:
    return accuracy.withColumns(
        {name: round_half_even(F.col(name), n) for name, n in REPORT_DECIMALS.items()}
    )
