"""Streaming jobs that incrementally update forecasts and forecast accuracy metrics."""

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions.dates import in_trailing_window
from shelfcast.functions.metrics import days_ahead, error_metrics, error_sums
from shelfcast.functions.numeric import floor_at_zero, zero_if_null
from shelfcast.operators.daily import get_date_range, select_reported_sales
from shelfcast.operators.day_sets import deduplicate_by_series
from shelfcast.operators.forecasts import join_actuals
from shelfcast.operators.upserts import add_totals
from shelfcast.schemas import SERIES_KEY
from shelfcast.settings import TableSettings
from shelfcast.sources.versioned import MergeTable, SnapshotTable
from shelfcast.streaming.job import DeduplicatedDailyLog, StreamJob


class ForecastAccuracy(StreamJob):
    """Track accuracy by model and forecast horizon, accumulating error sums across micro-batches."""

    input_schema = schemas.DAILY_UNITS
    _GROUP = ["model_name", "days_ahead"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        forecasts: DataFrame,
        tables: TableSettings = TableSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self.forecasts = forecasts.withColumn("days_ahead", days_ahead())
        self.actuals = DeduplicatedDailyLog(spark, f"{folder}/actuals", tables)
        self.sums = SnapshotTable(spark, f"{folder}/error_sums")

    @cached_property
    def _forecast_period(self) -> tuple[Column, Column]:
        return get_date_range(self.forecasts, "forecast_date")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        actuals_df = select_reported_sales(batch_df).filter(
            F.col("date").between(*self._forecast_period)
        )
        new_actuals_df = self.actuals.append(
            self.actuals.first_deliveries(actuals_df), version
        )
        forecasts_df = self.forecasts.filter(
            F.col("forecast_date").between(*get_date_range(new_actuals_df))
        )
        batch_sums_df = (
            join_actuals(forecasts_df, new_actuals_df)
            .groupBy(*self._GROUP)
            .agg(*error_sums())
        )
        self.sums.merge(batch_sums_df, partial(add_totals, key=self._GROUP), version)

    def result(self) -> DataFrame:
        return self.sums.read().select(*self._GROUP, *error_metrics())


class MovingAverage(StreamJob):
    """Maintain a moving-average forecast per series over a window of ``days`` ending on that series' latest date.

    Each series' state holds only the days inside the window. The window only moves forward, so evicted days are
    never needed again, and redelivered days are deduplicated against the state. A micro-batch reads and writes
    state only for the series it contains.
    """

    input_schema = schemas.DAILY_UNITS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        days: int = 28,
        tables: TableSettings = TableSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self.days = days
        self.averages = MergeTable(
            spark, f"{folder}/averages", SERIES_KEY, max_layers=tables.max_layers
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        if self.averages.exists():
            state_df = self.averages.lookup(
                batch_df.select(*SERIES_KEY).distinct()
            ).select(*SERIES_KEY, F.inline("days"))
            batch_df = state_df.unionByName(batch_df.select(*state_df.columns))
        self.averages.upsert(self._averages(batch_df), version)

    def result(self) -> DataFrame:
        return self.averages.read().drop("days")

    def _averages(self, sales_df: DataFrame) -> DataFrame:
        daily_df = deduplicate_by_series(select_reported_sales(sales_df)).withColumn(
            "as_of_date", F.max("date").over(Window.partitionBy(*SERIES_KEY))
        )
        return (
            daily_df.filter(in_trailing_window(F.col("as_of_date"), self.days))
            .groupBy(*SERIES_KEY, "as_of_date")
            .agg(
                F.count("*").alias("n_days"),
                floor_at_zero(F.avg("units_sold")).alias("predicted_units"),
                zero_if_null(F.stddev_samp("units_sold")).alias("demand_std"),
                F.collect_list(F.struct("date", "units_sold")).alias("days"),
            )
        )
