"""Baseline forecasts for benchmarking models: a moving average and a seasonal naive weekday profile."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import unpivot_columns
from shelfcast.functions.dates import DAYS_PER_WEEK, dates_after, in_trailing_window
from shelfcast.functions.numeric import floor_at_zero
from shelfcast.operators.daily import TimeSplit, filter_trailing_days
from shelfcast.schemas import (
    FORECAST_COLUMNS,
    MOVING_AVERAGE,
    SEASONAL_NAIVE,
    SERIES_KEY,
)
from shelfcast.settings import ForecastSettings

BASELINES = (MOVING_AVERAGE, SEASONAL_NAIVE)


def weekday_means(row_filter: Column) -> Column:
    """Aggregate the rows matching ``row_filter`` into an array of mean units per weekday, Monday to Sunday."""
    weekday_conditions = [
        row_filter & (F.weekday("date") == weekday) for weekday in range(DAYS_PER_WEEK)
    ]
    return F.array(
        *[
            F.avg(F.when(condition, F.col("units_sold")))
            for condition in weekday_conditions
        ]
    )


def build_demand_profiles(
    train: DataFrame, cutoff: Column, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Compute the per-series statistics for both baselines in a single pass over the training rows."""
    recent_units = F.when(
        in_trailing_window(cutoff, settings.average_days), F.col("units_sold")
    )
    return train.groupBy(*SERIES_KEY).agg(
        F.avg(recent_units).alias("recent_mean"),
        weekday_means(
            in_trailing_window(cutoff, settings.profile_weeks * DAYS_PER_WEEK)
        ).alias("weekday_means"),
        F.avg("units_sold").alias("series_mean"),
    )


def predict_from_profiles(
    df: DataFrame, date_column: str, models: Sequence[str] = BASELINES
) -> DataFrame:
    """Expand rows containing a demand profile and a date into one row per model with a non-null prediction.

    The moving average requires recent sales. The weekday profile falls back to the series' overall mean.
    """
    means = {
        MOVING_AVERAGE: F.col("recent_mean"),
        SEASONAL_NAIVE: F.coalesce(
            F.get("weekday_means", F.weekday(date_column)), "series_mean"
        ),
    }
    predictions = {model: floor_at_zero(means[model]) for model in models}
    return df.select(
        "*", unpivot_columns(predictions, "model_name", "predicted_units")
    ).dropna(subset="predicted_units")


def build_horizon_grid(series: DataFrame, origin: Column, days: int) -> DataFrame:
    """Explode each row into one row per ``forecast_date`` for the ``days`` dates after ``origin``."""
    return series.withColumn("forecast_date", F.explode(dates_after(origin, days)))


def forecast_validation_period(
    train: DataFrame,
    split: TimeSplit,
    settings: ForecastSettings = ForecastSettings(),
    models: Sequence[str] = BASELINES,
) -> DataFrame:
    """Forecast the validation period from the training rows."""
    return _build_forecasts(
        train,
        split.train_cutoff,
        split.train_end,
        settings.validation_days,
        settings,
        models,
    )


def forward_forecasts(
    sales: DataFrame, last_date: Column, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Forecast the horizon that begins after ``last_date``, the latest date in ``sales``."""
    return _build_forecasts(
        sales, last_date, last_date, settings.horizon_days, settings, BASELINES
    )


def _build_forecasts(
    train: DataFrame,
    cutoff: Column,
    origin: Column,
    days: int,
    settings: ForecastSettings,
    models: Sequence[str],
) -> DataFrame:
    if SEASONAL_NAIVE not in models:
        train = filter_trailing_days(train, cutoff, settings.average_days)
    grid = build_horizon_grid(
        build_demand_profiles(train, cutoff, settings), origin, days
    ).withColumn("train_cutoff", cutoff)
    return predict_from_profiles(grid, "forecast_date", models).select(
        *FORECAST_COLUMNS
    )
