"""Queries that evaluate issued forecasts against actual sales."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions import metrics
from shelfcast.operators import accuracy, forecasts
from shelfcast.queries.dataset import Dataset
from shelfcast.schemas import HIERARCHY_COLUMNS
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.tables import write_table


def _load_forecasts_with_actuals(
    spark: SparkSession, data_dir: str, *sales_columns: str
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return forecasts.join_actuals(
        dataset.read("issued_forecasts"), dataset.sales(*sales_columns)
    )


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all forecasts joined with their actual units, category and department."""
    dataset = Dataset(spark, data_dir)
    summary_df = forecasts.forecast_summary(
        dataset.read("issued_forecasts"), dataset.sales("cat_id", "dept_id")
    )
    return write_table(summary_df, new_scratch_path(spark, "forecast-summary"))


def forecast_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each model's forecast units to item, store, category and total level."""
    dataset = Dataset(spark, data_dir)
    return forecasts.roll_up_forecast_volume(
        dataset.read("issued_forecasts"), dataset.read("daily_units")
    )


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed, absolute, squared and percentage error of each forecast that has an actual."""
    return _load_forecasts_with_actuals(spark, data_dir).withColumns(
        metrics.forecast_errors()
    )


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy against the originally reported actuals, sorted by ascending RMSE."""
    return accuracy.compute_accuracy_by_model(
        _load_forecasts_with_actuals(spark, data_dir)
    ).orderBy("rmse", "model")


def accuracy_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy per product category."""
    return accuracy.accuracy_by_category(
        _load_forecasts_with_actuals(spark, data_dir, "cat_id")
    )


def accuracy_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and bias per store."""
    return accuracy.compute_accuracy_by(
        _load_forecasts_with_actuals(spark, data_dir), "store_id"
    )


def accuracy_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy per series, to identify persistent over- or under-forecasting."""
    return accuracy.accuracy_by_series(_load_forecasts_with_actuals(spark, data_dir))


def accuracy_by_hierarchy_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy after aggregating to store, department, category, state and chain level."""
    return accuracy.accuracy_by_hierarchy_level(
        _load_forecasts_with_actuals(spark, data_dir, *HIERARCHY_COLUMNS)
    )


def best_model_per_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's RMSE, MAE and MAPE, flagging the lowest value of each metric."""
    return accuracy.best_model_per_metric(
        accuracy.compute_accuracy_by_model(
            _load_forecasts_with_actuals(spark, data_dir)
        )
    )


def champion_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most accurate model for each series."""
    return accuracy.select_champion_per_series(
        _load_forecasts_with_actuals(spark, data_dir)
    )


def largest_forecast_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 single-day absolute errors per model and store."""
    return accuracy.find_largest_errors(_load_forecasts_with_actuals(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of the absolute error, by model and forecast horizon."""
    return accuracy.approx_error_quantiles(
        _load_forecasts_with_actuals(spark, data_dir)
    )
