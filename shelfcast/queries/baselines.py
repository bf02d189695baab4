"""Baseline forecasts and their backtests."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import accuracy, backtests, baselines, wide
from shelfcast.operators.daily import TimeSplit, get_latest_date
from shelfcast.operators.day_sets import deduplicate_by_series
from shelfcast.queries.dataset import Dataset
from shelfcast.schemas import MOVING_AVERAGE, SEASONAL_NAIVE, SERIES_DATE_KEY
from shelfcast.settings import Settings
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.tables import write_table


def moving_average_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Forecast the validation period with each series' trailing mean. Only days in the averaging window are read."""
    sales_df = Dataset(spark, data_dir).sales()
    split = TimeSplit.of(sales_df, settings.forecast)
    return baselines.forecast_validation_period(
        split.train(sales_df), split, settings.forecast, [MOVING_AVERAGE]
    )


def seasonal_naive_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Forecast the validation period with each series' trailing mean for the same weekday."""
    sales_df = Dataset(spark, data_dir).sales()
    split = TimeSplit.of(sales_df, settings.forecast)
    return baselines.forecast_validation_period(
        deduplicate_by_series(split.train(sales_df)),
        split,
        settings.forecast,
        [SEASONAL_NAIVE],
    )


def baseline_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute the pooled validation accuracy of both baselines."""
    return accuracy.forecast_accuracy(
        backtests.predict_validation(
            Dataset(spark, data_dir).sales(), settings.forecast
        )
    )


def forward_baseline_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Write and return both baseline forecasts for the days after the latest sales date, for use in procurement."""
    sales_df = Dataset(spark, data_dir).sales()
    forecasts_df = baselines.forward_forecasts(
        deduplicate_by_series(sales_df), get_latest_date(sales_df), settings.forecast
    )
    return write_table(forecasts_df, new_scratch_path(spark, "forward-forecasts"))


def holdout_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Fit both baselines on the full wide sales history and evaluate them per store on the holdout period."""
    dataset = Dataset(spark, data_dir)
    history_df, axis = dataset.history()
    holdout_df = wide.later_actuals(
        dataset.read("unit_holdout"),
        dataset.read("retail_calendar"),
        settings.raw.last_training_day,
    )
    actuals_df = holdout_df.select(*SERIES_DATE_KEY, "units_sold")
    predictions_df = backtests.predict_actuals(
        wide.unpivot_sales_with_dates(history_df, axis),
        axis.last_date,
        actuals_df,
        settings.forecast,
    )
    return accuracy.compute_pooled_accuracy(predictions_df, ["model_name", "store_id"])


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both baselines on the wide sales history, with a training cutoff every four weeks."""
    history_df, axis = Dataset(spark, data_dir).history()
    return backtests.rolling_origin_backtest(
        wide.unpivot_sales_with_dates(history_df, axis), axis.first_date, axis.last_date
    )


def best_average_window(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Select the moving-average window with the lowest validation RMSE for each series."""
    sales_df = Dataset(spark, data_dir).sales()
    return backtests.best_average_window(
        sales_df, TimeSplit.of(sales_df, settings.forecast), settings.features.windows
    )
