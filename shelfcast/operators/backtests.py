"""Backtests of the baseline forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import alias_columns, unpivot_columns
from shelfcast.functions.dates import in_trailing_window
from shelfcast.functions.numeric import floor_at_zero, safe_divide
from shelfcast.operators.accuracy import (
    select_lowest_error_per_series,
    compute_pooled_accuracy,
)
from shelfcast.operators.baselines import (
    build_demand_profiles,
    predict_from_profiles,
    weekday_means,
)
from shelfcast.operators.daily import (
    TimeSplit,
    filter_trailing_days,
    filter_through_date,
)
from shelfcast.operators.day_sets import deduplicate_by_series
from shelfcast.operators.joins import hint_sort_merge
from shelfcast.schemas import SERIES_KEY
from shelfcast.settings import ForecastSettings


def predict_actuals(
    train: DataFrame,
    cutoff: Column,
    actuals: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Join each actual to each baseline's prediction, computed from the sales up to ``cutoff``."""
    profiles = hint_sort_merge(build_demand_profiles(train, cutoff, settings))
    return predict_from_profiles(actuals.join(profiles, SERIES_KEY), "date")


def predict_validation(
    sales: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Join each validation row to the baseline predictions computed from the training period."""
    split = TimeSplit.of(sales, settings)
    return predict_actuals(
        deduplicate_by_series(split.train(sales)),
        split.train_cutoff,
        split.validation(sales),
        settings,
    )


def rolling_origin_backtest(
    sales: DataFrame, first_date: Column, last_date: Column, step_days: int = 28
) -> DataFrame:
    """Compute the accuracy of both baselines at cutoffs every ``step_days``, counting back from ``last_date``.

    The history is split into tumbling windows of that length. Each window is scored against the previous window's
    profile, so one pass over the sales covers all cutoffs. A cutoff requires a full window since ``first_date``.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("train_cutoff")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    is_consecutive = (
        F.datediff("train_cutoff", F.lag("train_cutoff").over(window)) == step_days
    )
    profiles = _build_backtest_windows(sales, last_date, step_days).select(
        "train_cutoff",
        "daily_units",
        F.when(
            is_consecutive, F.lag(F.col("units") / F.col("days")).over(window)
        ).alias("recent_mean"),
        F.when(is_consecutive, F.lag("own_weekday_means").over(window)).alias(
            "weekday_means"
        ),
        safe_divide(
            F.sum("units").over(preceding), F.sum("days").over(preceding)
        ).alias("series_mean"),
    )
    actuals = (
        profiles.filter(F.col("train_cutoff") >= F.date_add(first_date, step_days - 1))
        .select("*", F.posexplode("daily_units").alias("index", "units_sold"))
        .withColumn("date", F.date_add("train_cutoff", F.col("index") + 1))
    )
    return compute_pooled_accuracy(
        predict_from_profiles(actuals, "date"), ["train_cutoff", "model_name"]
    ).drop("bias")


def _build_backtest_windows(
    sales: DataFrame, last_date: Column, length: int
) -> DataFrame:
    """Aggregate to one row per series and window after a ``train_cutoff``. Missing days are null in ``daily_units``.

    Using one aggregate per day instead of ``collect_list`` keeps the aggregation in whole-stage codegen.
    """
    with_offset = sales.withColumn(
        "days_after", length - F.pmod(F.datediff(last_date, "date"), F.lit(length))
    )
    daily_units = [
        F.max(F.when(F.col("days_after") == day, F.col("units_sold")))
        for day in range(1, length + 1)
    ]
    return with_offset.groupBy(
        *SERIES_KEY, F.date_sub("date", "days_after").alias("train_cutoff")
    ).agg(
        F.array(*daily_units).alias("daily_units"),
        F.sum("units_sold").alias("units"),
        F.count("*").alias("days"),
        weekday_means(F.lit(True)).alias("own_weekday_means"),
    )


def best_average_window(
    sales: DataFrame, split: TimeSplit, lengths: Sequence[int] = (7, 28, 56)
) -> DataFrame:
    """Select the moving-average window with the lowest validation RMSE per series, preferring the longest on ties.

    The mean squared error of a constant forecast equals the variance of the actuals plus the squared bias,
    so a single aggregation scores every window length.
    """
    units = F.col("units_sold")
    actual = F.when(F.col("date") > split.train_end, units)
    means = {
        f"mean_{days}": F.avg(F.when(in_trailing_window(split.train_end, days), units))
        for days in lengths
    }
    actual_stats = {
        "n_obs": F.count(actual),
        "actual_mean": F.avg(actual),
        "actual_variance": F.var_pop(actual),
    }
    in_range = filter_through_date(
        filter_trailing_days(sales, split.train_end, max(lengths)), split.validation_end
    )
    series_stats = (
        deduplicate_by_series(in_range)
        .groupBy(*SERIES_KEY)
        .agg(*alias_columns({**means, **actual_stats}))
    )
    forecasts = {days: floor_at_zero(F.col(f"mean_{days}")) for days in lengths}
    bias = F.col("predicted_units") - F.col("actual_mean")
    candidates = series_stats.select(
        "*", unpivot_columns(forecasts, "window_days", "predicted_units")
    ).select(
        *SERIES_KEY,
        "window_days",
        "predicted_units",
        F.sqrt(F.col("actual_variance") + bias * bias).alias("rmse"),
        "n_obs",
    )
    return select_lowest_error_per_series(
        candidates.dropna(subset="rmse"), F.desc("window_days")
    )
