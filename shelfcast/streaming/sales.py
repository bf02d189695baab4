"""Streaming jobs that incrementally update the sales tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast import schemas
from shelfcast.functions.dates import week_start
from shelfcast.functions.stock import revenue_estimate
from shelfcast.operators.calendar import join_date_to_week
from shelfcast.operators.daily import select_reported_sales
from shelfcast.operators.upserts import (
    CORRECTION_ORDER,
    add_totals,
    add_null_order_columns,
)
from shelfcast.plans.updates import daily_table, merge_corrections
from shelfcast.settings import TableSettings
from shelfcast.sources.versioned import SnapshotTable
from shelfcast.streaming.job import DeduplicatedDailyLog, StreamJob


class DailyFact(StreamJob):
    """Build the daily sales fact table from store reports. Rows whose date is missing from the calendar are kept."""

    input_schema = schemas.DAILY_SALES

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        calendar: DataFrame,
        tables: TableSettings = TableSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self.calendar = calendar
        self.fact = DeduplicatedDailyLog(spark, f"{folder}/daily_fact", tables)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        new_sales_df = self.fact.first_deliveries(
            select_reported_sales(
                batch_df, [*schemas.HIERARCHY_COLUMNS, "units_sold", "sell_price"]
            )
        )
        fact_df = join_date_to_week(new_sales_df, self.calendar).withColumn(
            "revenue_estimate", revenue_estimate()
        )
        self.fact.append(fact_df.select(*schemas.FACT_COLUMNS), version)

    def result(self) -> DataFrame:
        return self.fact.read()


class WeeklyStoreTotals(StreamJob):
    """Sum units and revenue by store and week. Reports over ``late_after_days`` late are counted and stored separately."""

    input_schema = (
        f"{schemas.DAILY_UNITS}, sell_price double, reported_at timestamp_ntz"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after_days: int = 7,
        tables: TableSettings = TableSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self.late_after_days = late_after_days
        self.reports = DeduplicatedDailyLog(spark, f"{folder}/reports", tables)
        self.late_reports = DeduplicatedDailyLog(
            spark, f"{folder}/late_reports", tables
        )
        self.totals = SnapshotTable(spark, f"{folder}/totals")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        with_delay_df = batch_df.withColumn(
            "delay_days", F.datediff(F.col("reported_at").cast("date"), "date")
        )
        reports_df = select_reported_sales(
            with_delay_df, ["units_sold", "sell_price", "delay_days"]
        )
        new_reports_df = self.reports.append(
            self.reports.first_deliveries(reports_df), version
        )
        is_late = F.col("delay_days") > self.late_after_days
        self.late_reports.append(new_reports_df.filter(is_late), version)

        def sum_if(value: Column, condition: Column) -> Column:
            return F.sum(F.when(condition, value).otherwise(0))

        batch_totals_df = new_reports_df.groupBy(
            "store_id", week_start("date").alias("week_start")
        ).agg(
            F.count_if(~is_late).alias("series_days"),
            sum_if(F.col("units_sold"), ~is_late).alias("units_sold"),
            sum_if(revenue_estimate(), ~is_late).alias("revenue_estimate"),
            F.count_if(is_late).alias("late_rows"),
            sum_if(F.col("units_sold"), is_late).alias("late_units"),
        )
        self.totals.merge(
            batch_totals_df,
            partial(add_totals, key=["store_id", "week_start"]),
            version,
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class ActualsMerge(StreamJob):
    """Upsert corrections into a daily units table seeded from ``sales``. Older corrections never overwrite newer ones."""

    input_schema = schemas.CORRECTION

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sales: DataFrame,
        tables: TableSettings = TableSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self.sales = sales
        self.units = daily_table(spark, f"{folder}/units", tables)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        self.units.create(
            add_null_order_columns(self.sales, stream_df, CORRECTION_ORDER)
        )
        return super().start(stream_df, interval)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        merge_corrections(self.units, batch_df, version)

    def result(self) -> DataFrame:
        return self.units.read().select(
            *schemas.SERIES_DATE_KEY, "units_sold", "actual_id"
        )
