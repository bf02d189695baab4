"""Access to a directory of a retail chain's tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfcast.concurrency import map_concurrently
from shelfcast.functions.columns import quoted
from shelfcast.functions.numeric import count_where
from shelfcast.operators.calendar import calendar_dimension
from shelfcast.operators.daily import clean_sales
from shelfcast.operators.day_sets import deduplicate_by_series
from shelfcast.operators.wide import DayAxis, get_day_columns
from shelfcast.plans.warehouse import Warehouse
from shelfcast.settings import Inputs, Paths, RawFiles, Settings
from shelfcast.sources import files
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.scratch import new_scratch_path, create_temp_dir
from shelfcast.sources.tables import read_optional_table, read_table

# Maps each input key in the settings to its table name.
TABLES = {
    "calendar": "retail_calendar",
    "wide_sales": "unit_history",
    "holdout": "unit_holdout",
    "prices": "sell_prices",
    "price_lines": "price_lines",
    "daily_sales": "daily_units",
    "corrections": "late_actuals",
    "forecasts": "issued_forecasts",
    "policies": "stock_policies",
    "stock_book": "stock_days",
}


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.path(table))

    def read_optional(self, table: str, schema: str) -> DataFrame:
        return read_optional_table(self.spark, self.path(table), schema)

    def sales(self, *extra_columns: str) -> DataFrame:
        """Return the cleaned daily sales, for date-range queries."""
        return clean_sales(self.read("daily_units"), ["units_sold", *extra_columns])

    def sales_by_series(self, *extra_columns: str) -> DataFrame:
        """Return the cleaned daily sales deduplicated by series, for queries over entire series."""
        return deduplicate_by_series(self.sales(*extra_columns))

    def calendar_dimension(self) -> DataFrame:
        return calendar_dimension(self.read("retail_calendar"))

    def history(self) -> tuple[DataFrame, DayAxis]:
        """Return the wide sales history and a ``DayAxis`` covering all its known days."""
        wide_df = self.read("unit_history")
        return wide_df, DayAxis.of(
            self.read("retail_calendar"), get_day_columns(wide_df)
        )

    def raw_tables(self) -> RawFiles:
        """Return raw input settings that point directly to the Parquet tables."""
        return _build_raw_files(self.folder, "parquet")

    def export_csv(self, *tables: str) -> RawFiles:
        """Export the given tables unchanged as CSV files with headers for ingestion, skipping any that do not exist.

        ``multiline`` makes files unsplittable, so it is enabled only if a string value contains a line break.
        """
        export_dir = create_temp_dir(self.spark, "raw")

        def export_table(table: str) -> int:
            df, observation = self.read(table), Observation()
            concatenated_text = F.concat_ws(
                "", *[quoted(name) for name, dtype in df.dtypes if dtype == "string"]
            )
            multiline_row_count = count_where(
                concatenated_text.contains("\n") | concatenated_text.contains("\r")
            ).alias("breaks")
            write_csv(
                df.observe(observation, multiline_row_count),
                f"{export_dir}/{table}.csv",
            )
            return observation.get["breaks"]

        existing_tables = [
            table for table in tables if files.exists(self.spark, self.path(table))
        ]
        return replace(
            _build_raw_files(export_dir, "csv"),
            multiline=any(map_concurrently(self.spark, export_table, existing_tables)),
        )

    def warehouse(
        self, settings: Settings, *inputs: str, raw: RawFiles | None = None
    ) -> Warehouse:
        """Create a warehouse in the shared scratch directory, using this dataset's tables for the named ``inputs``."""
        raw = raw or self.raw_tables()
        multiline = raw.multiline or settings.raw.multiline
        resolved_settings = replace(
            settings,
            paths=Paths.under(new_scratch_path(self.spark, "warehouse")),
            raw=replace(
                raw,
                last_training_day=settings.raw.last_training_day,
                multiline=multiline,
            ),
            inputs=Inputs(**{key: self.path(TABLES[key]) for key in inputs}),
        )
        return Warehouse(self.spark, resolved_settings)


def _build_raw_files(folder: str, extension: str) -> RawFiles:
    file_names = (
        f"{TABLES[key]}.{extension}"
        for key in ("calendar", "wide_sales", "prices", "holdout")
    )
    return RawFiles(folder, *file_names)
