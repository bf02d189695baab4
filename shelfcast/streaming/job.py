"""Base class and deduplicated log table shared by the streaming jobs."""

import datetime
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.dates import date_literal
from shelfcast.operators.daily import collect_distinct_dates
from shelfcast.operators.day_sets import deduplicate_by_series, find_new_daily_rows
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.schemas import SERIES_KEY
from shelfcast.settings import TableSettings
from shelfcast.sources.scratch import working_scope
from shelfcast.sources.versioned import AppendTable, by_month


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint under ``folder``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Writes are idempotent: tables
    version each batch by its ID and skip versions already committed, so no rows are lost or duplicated. Never reset
    the checkpoint without also resetting the tables.
    """

    #: Schema of the input stream.
    input_schema: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"5 minutes"``) or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(self._on_batch)
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply the micro-batch as version ``batch_id + 1``; version 0 is reserved for a table's initial load."""
        with working_scope(self.spark):
            self.apply(batch_df, batch_id + 1)


class DeduplicatedDailyLog(AppendTable):
    """Append-only table that keeps the first row received for each series and date."""

    def __init__(
        self, spark: SparkSession, path: str, settings: TableSettings = TableSettings()
    ) -> None:
        # Include the bucket count in the name so partitions written with a different count are never wrongly pruned.
        self._bucket_name = f"bucket_of_{settings.series_buckets}"
        self._bucket = F.pmod(F.xxhash64(*SERIES_KEY), F.lit(settings.series_buckets))
        super().__init__(
            spark,
            path,
            {**by_month(), self._bucket_name: self._bucket},
            settings.max_layers,
        )

    def first_deliveries(self, df: DataFrame) -> DataFrame:
        """Return deduplicated rows whose series and date are not yet logged, reading only their month partitions."""
        dates = collect_distinct_dates(df) if self.exists() else []
        if not dates:
            return deduplicate_by_series(df)
        existing_df = self.read(month_id=set(map(_month_id, dates)))
        return find_new_daily_rows(
            df, existing_df, date_literal(dates[0]), date_literal(dates[-1])
        )

    def rows_of(
        self, series_df: DataFrame, start_date: datetime.date | None = None
    ) -> DataFrame:
        """Return rows for the materialized ``series_df`` from ``start_date`` on, pruning by bucket and month."""
        buckets = {
            row[0] for row in series_df.select(self._bucket).distinct().collect()
        }
        month_ids = range(
            _month_id(start_date or datetime.date.min), _month_id(datetime.date.max) + 1
        )
        pruned_df = self.read(month_id=month_ids, **{self._bucket_name: buckets})
        filtered_df = (
            pruned_df.filter(F.col("date") >= date_literal(start_date))
            if start_date
            else pruned_df
        )
        return filtered_df.join(
            broadcast_if_small(series_df.select(*SERIES_KEY)), SERIES_KEY, "left_semi"
        )


def _month_id(date: datetime.date) -> int:
    return date.year * 100 + date.month
