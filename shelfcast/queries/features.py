"""Queries for the individual feature engineering steps."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import calendar, codes, cutoff, daily, drift, features
from shelfcast.operators.daily import TimeSplit
from shelfcast.operators.day_sets import deduplicate_by_series
from shelfcast.queries.dataset import Dataset
from shelfcast.schemas import SERIES_DATE_KEY
from shelfcast.settings import Settings


def demand_window_features(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute lag and rolling demand features for each series and day, including warm-up days."""
    return features.add_demand_features(
        Dataset(spark, data_dir).sales_by_series(), settings.features
    )


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price change and discount features for each series and day."""
    daily_df = Dataset(spark, data_dir).read("daily_units")
    return features.add_price_features(
        deduplicate_by_series(daily_df.select(*SERIES_DATE_KEY, "sell_price"))
    )


def join_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily sales with the calendar's date parts, event flags and SNAP benefit-day flags."""
    dataset = Dataset(spark, data_dir)
    return calendar.join_calendar_features(
        dataset.sales_by_series(), dataset.calendar_dimension()
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Build the tree model's feature matrix: key, target and ordered feature columns, with nulls filled with 0."""
    dataset = Dataset(spark, data_dir)
    features_df = features.build_feature_table(
        dataset.read("daily_units"), dataset.calendar_dimension(), settings.features
    )
    return features_df.select(
        *SERIES_DATE_KEY,
        "units_sold",
        *features.get_model_input_columns(features_df, settings.features)
    ).fillna(0)


def series_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct series and its hierarchy, with the integer-encoded IDs used by the model."""
    series_df = codes.select_distinct_series(
        Dataset(spark, data_dir).read("daily_units")
    )
    return codes.join_codes(series_df, codes.build_id_dictionary(series_df))


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill date gaps in the daily sales, from each series' first date to the latest date in the dataset."""
    dataset = Dataset(spark, data_dir)
    return daily.fill_missing_days(
        dataset.sales_by_series("sell_price"),
        daily.get_latest_date(dataset.read("daily_units")),
    )


def time_split(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Label each sales row as training, validation or test based on its date."""
    sales_df = Dataset(spark, data_dir).sales()
    return deduplicate_by_series(sales_df).withColumn(
        "split", TimeSplit.of(sales_df, settings.forecast).label()
    )


def horizon_lag_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Look up lag features for each validation day, using only data available at the training cutoff."""
    sales_df = Dataset(spark, data_dir).sales()
    split = TimeSplit.of(sales_df, settings.forecast)
    horizon_days = settings.forecast.validation_days
    return cutoff.horizon_lag_lookup(
        deduplicate_by_series(split.train(sales_df)),
        split.train_end,
        horizon_days,
        settings.features.lags,
    )


def cutoff_window_stats(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute each series' trailing-window demand level and variability as of the training cutoff."""
    sales_df = Dataset(spark, data_dir).sales()
    train_df = deduplicate_by_series(
        TimeSplit.of(sales_df, settings.forecast).train(sales_df)
    )
    return cutoff.cutoff_window_stats(train_df, settings.features.windows).drop(
        features.SUM_FEATURE
    )


def asof_last_price(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return forecast price features based on each series' last known price as of the training cutoff."""
    daily_df = Dataset(spark, data_dir).read("daily_units")
    return cutoff.asof_last_price(
        TimeSplit.of(daily_df, settings.forecast).train(daily_df)
    )


def monitor_feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Measure the drift of each demand and price feature between the training period and the most recent days."""
    sales_df = Dataset(spark, data_dir).sales_by_series("sell_price")
    windowed_df = features.add_price_features(
        features.add_demand_features(sales_df, settings.features)
    )
    features_df = features.drop_warmup_rows(windowed_df, settings.features)
    return drift.feature_drift(
        features_df,
        drift.get_monitored_features(settings.features),
        TimeSplit.of(features_df, settings.forecast),
    )
