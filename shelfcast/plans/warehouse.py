"""Table definitions, storage paths and input resolution for the pipeline stages."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from shelfcast.concurrency import map_concurrently
from shelfcast.errors import MissingInputError
from shelfcast.operators.calendar import calendar_dimension
from shelfcast.operators.daily import clean_sales, filter_by_scope, filter_through_date
from shelfcast.operators.day_sets import deduplicate_by_series
from shelfcast.operators.forecasts import union_forecasts
from shelfcast.operators.stock_reports import flag_stock_days
from shelfcast.schemas import SERIES_DATE_KEY
from shelfcast.settings import Settings
from shelfcast.sources import files
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.raw import read_holdout
from shelfcast.sources.tables import read_table, write_table


@dataclass(frozen=True)
class Table:
    """A table definition: its folder key in ``[paths]``, its producing stage and its override key in ``[inputs]``."""

    name: str
    folder: str
    stage: str
    stand_in: str | None = None


CALENDAR = Table("calendar", "interim", "ingest", "calendar")
WIDE_SALES = Table("wide_sales", "interim", "ingest", "wide_sales")
PRICES = Table("prices", "interim", "ingest", "prices")
INGEST_PROFILE = Table("profile", "interim", "ingest")
CALENDAR_DIMENSION = Table("calendar_dimension", "processed", "reshape")
DAILY_FACT = Table("daily_fact", "processed", "reshape", "daily_sales")
FEATURES = Table("features", "processed", "features")
BASELINE_FORECASTS = Table("baseline_forecasts", "processed", "baselines")
BOOSTED_FORECASTS = Table("boosted_forecasts", "processed", "model")
POLICIES = Table("policies", "processed", "replenishment", "policies")
LEDGER = Table("ledger", "processed", "replenishment", "stock_book")
FORECAST_SUMMARY = Table("forecast_summary", "processed", "evaluation")


@dataclass(frozen=True)
class Warehouse:
    """Access to the tables, reports and model configured by one settings file."""

    spark: SparkSession
    settings: Settings

    @property
    def model_path(self) -> str:
        return f"{self.settings.paths.models}/demand_model"

    def path(self, table: Table) -> str:
        return f"{getattr(self.settings.paths, table.folder)}/{table.name}"

    def report_path(self, name: str) -> str:
        return f"{self.settings.paths.reports}/{name}"

    def stand_in(self, table: Table) -> str | None:
        """Return the path of the external table that overrides ``table``, if one is configured."""
        return getattr(self.settings.inputs, table.stand_in) if table.stand_in else None

    def has(self, table: Table) -> bool:
        return files.exists(self.spark, self.stand_in(table) or self.path(table))

    def read(self, table: Table) -> DataFrame:
        """Read a table or its external override. Raise ``MissingInputError`` if stage output is missing or partial."""
        if external_path := self.stand_in(table):
            return read_table(self.spark, external_path)
        if not files.has_success_marker(self.spark, self.path(table)):
            reason = "is only half written" if self.has(table) else "does not exist"
            raise MissingInputError(
                f"{self.path(table)} {reason}; run the {table.stage} stage first"
            )
        return read_table(self.spark, self.path(table))

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        return write_table(df, self.path(table))

    def report(self, **reports: DataFrame) -> None:
        """Write each named report as CSV with a header, overwriting any existing output."""
        map_concurrently(
            self.spark,
            lambda name: write_csv(reports[name], self.report_path(name)),
            reports,
        )

    def holdout(self) -> DataFrame:
        """Return the wide holdout sales filtered by scope, or an empty DataFrame if they have not been delivered."""
        scope = self.settings.scope
        return filter_by_scope(
            read_holdout(self.spark, self.settings.raw), scope.store, scope.category
        )

    def calendar_dimension(self) -> DataFrame:
        return (
            calendar_dimension(self.read(CALENDAR))
            if self.stand_in(CALENDAR)
            else self.read(CALENDAR_DIMENSION)
        )

    def sales(self, columns: Sequence[str] = ("units_sold",)) -> DataFrame:
        """Return sales for forecasting and evaluation from the external feed if configured, else the feature table."""
        if self.stand_in(DAILY_FACT):
            return clean_sales(self.read(DAILY_FACT), columns)
        return self.read(FEATURES).select(*SERIES_DATE_KEY, *columns)

    def history(self, end_date: Column) -> DataFrame:
        """Return sales through ``end_date`` for per-series aggregation. The feature table is already clustered by series."""
        history_df = filter_through_date(self.sales(), end_date)
        return (
            deduplicate_by_series(history_df)
            if self.stand_in(DAILY_FACT)
            else history_df
        )

    def forecasts(self) -> DataFrame:
        """Return external forecasts if configured, else all stored ones. Stale output of a disabled model is ignored."""
        if self.settings.inputs.forecasts:
            return read_table(self.spark, self.settings.inputs.forecasts)
        enabled_tables = (
            [BASELINE_FORECASTS, BOOSTED_FORECASTS]
            if self.settings.model.enabled
            else [BASELINE_FORECASTS]
        )
        forecast_dfs = [self.read(table) for table in enabled_tables if self.has(table)]
        if not forecast_dfs:
            folder = self.settings.paths.processed
            raise MissingInputError(
                f"there is no forecast table in {folder}; run the baselines or model stage first"
            )
        return union_forecasts(forecast_dfs)

    def flagged_stock_days(self) -> DataFrame:
        """Return the planned ledger or, if one is configured, the external ledger with the same flag columns added."""
        if not self.stand_in(LEDGER):
            return self.read(LEDGER)
        return flag_stock_days(
            self.read(LEDGER), self.read(POLICIES) if self.has(POLICIES) else None
        )
