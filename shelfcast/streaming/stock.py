"""Streaming jobs that incrementally update stock balances and alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions.columns import record
from shelfcast.functions.numeric import round_half_even, zero_if_null
from shelfcast.functions.replay import (
    BALANCE_TYPE,
    closing_balance,
    collect_daily_demand,
    opening_balance,
)
from shelfcast.operators.daily import select_reported_sales
from shelfcast.operators.joins import hint_sort_merge
from shelfcast.operators.ledger import fill_initial_inventory
from shelfcast.operators.stock_reports import stock_alerts
from shelfcast.schemas import SERIES_KEY
from shelfcast.settings import PolicySettings, TableSettings
from shelfcast.sources.scratch import materialize
from shelfcast.sources.versioned import MergeTable, by_month
from shelfcast.streaming.job import DeduplicatedDailyLog, StreamJob

# End-of-day state of a series. All three columns are null until its first day is processed.
_STATE_COLUMN_TYPES = {
    "as_of_date": "date",
    "total_days": "bigint",
    "balance": BALANCE_TYPE,
}


class StockBalance(StreamJob):
    """Track each series' running inventory, open order and stockout count under its policy.

    In-order days are applied incrementally to the stored balance. A late-arriving day affects every subsequent order,
    so the affected series alone is replayed from the sales log. Each series' opening state is also snapshotted
    monthly, so a replay starts at the month of the late day regardless of history length. A series with no policy is
    stored with a null balance and is replayed from its first day once it has a policy.
    """

    input_schema = schemas.DAILY_UNITS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policies: DataFrame,
        settings: PolicySettings = PolicySettings(),
        tables: TableSettings = TableSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self.policies = fill_initial_inventory(policies, settings)
        self.lead_time = F.lit(settings.lead_time_days)
        self.sales = DeduplicatedDailyLog(spark, f"{folder}/sales", tables)
        self.balances = MergeTable(
            spark, f"{folder}/balances", SERIES_KEY, max_layers=tables.max_layers
        )
        series_month_key = [*SERIES_KEY, "month"]
        self.openings = MergeTable(
            spark,
            f"{folder}/openings",
            series_month_key,
            by_month("month"),
            tables.max_layers,
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        if self.balances.has(version):
            return
        new_sales_df = self.sales.append(
            self.sales.first_deliveries(select_reported_sales(batch_df)), version
        )
        series_df = self._months_to_trade(new_sales_df).join(
            hint_sort_merge(self.policies), SERIES_KEY, "left"
        )
        states_df = materialize(
            series_df.select(
                *SERIES_KEY, "months.month", self._states().alias("states")
            ),
            "states",
        )
        monthly_df = states_df.select(
            *SERIES_KEY, F.inline(F.arrays_zip("month", "states"))
        ).select(*SERIES_KEY, "month", "states.*")
        # If this batch resumes mid-month, an earlier batch already wrote that month's opening state.
        is_opening = F.col("as_of_date").isNull() | (
            F.col("as_of_date") < F.col("month")
        )
        self.openings.upsert(
            monthly_df.filter(is_opening).dropna(subset=["month", "balance"]), version
        )
        latest_df = states_df.select(
            *SERIES_KEY, F.element_at("states", -1).alias("state")
        )
        self.balances.upsert(latest_df.select(*SERIES_KEY, "state.*"), version)

    def result(self) -> DataFrame:
        rounded_cols = [
            round_half_even(F.col("balance")[name], 2).alias(name)
            for name in ("closing_inventory", "on_order")
        ]
        count_cols = ["total_days", "balance.stockout_days", "balance.orders_placed"]
        return (
            self.balances.read()
            .filter("balance is not null")
            .select(*SERIES_KEY, "as_of_date", *rounded_cols, *count_cols)
        )

    def _states(self) -> Column:
        """Return an array of the series' state before each of its ``months``, followed by its final state."""
        has_policy = F.col("reorder_point").isNotNull()

        def simulate_month(states: Column, month: Column) -> Column:
            previous_state = F.element_at(states, -1)
            next_state = record(
                as_of_date=F.element_at(month.days, -1).date,
                total_days=previous_state.total_days + F.size(month.days),
                balance=F.when(
                    has_policy,
                    closing_balance(previous_state.balance, month.days, self.lead_time),
                ),
            )
            return F.concat(states, F.array(next_state))

        balance = F.when(has_policy, F.coalesce("balance", opening_balance()))
        initial_state = record(
            as_of_date=F.col("as_of_date"),
            total_days=zero_if_null("total_days"),
            balance=balance,
        )
        return F.aggregate("months", F.array(initial_state), simulate_month)

    def _months_to_trade(self, new_sales_df: DataFrame) -> DataFrame:
        """Return the ``months`` to simulate and the initial state for each series in the batch."""
        if not self.balances.exists():
            return _group_by_series_and_month(new_sales_df).withColumns(
                {
                    name: F.lit(None).cast(dtype)
                    for name, dtype in _STATE_COLUMN_TYPES.items()
                }
            )
        balances_df = self.balances.lookup(new_sales_df.select(*SERIES_KEY).distinct())
        series_df = materialize(
            _group_by_series_and_month(new_sales_df).join(
                hint_sort_merge(balances_df), SERIES_KEY, "left"
            ),
            "series",
        )
        first_month = F.col("months")[0]
        can_resume = (first_month.days[0].date > F.col("as_of_date")) & F.col(
            "balance"
        ).isNotNull()
        is_incremental = F.col("as_of_date").isNull() | can_resume
        late_df = series_df.filter(~is_incremental).join(
            hint_sort_merge(self.policies), SERIES_KEY, "left_semi"
        )
        replay_start = F.when(F.col("balance").isNotNull(), first_month.month).alias(
            "since"
        )
        late_df = materialize(
            late_df.select(
                *SERIES_KEY, replay_start, F.col("as_of_date").alias("until")
            ),
            "late-series",
        )
        incremental_df = series_df.filter(is_incremental)
        return (
            incremental_df
            if late_df.isEmpty()
            else incremental_df.unionByName(self._replays(late_df))
        )

    def _replays(self, late_df: DataFrame) -> DataFrame:
        """Return each series' logged months from ``since`` onward (all months if null) and its initial state.

        The initial state is the first opening snapshot at or after ``since``, which is the only one in that range
        that includes none of the replayed days.
        """
        month_col = F.explode(
            F.sequence("since", "until", F.expr("interval 1 month"))
        ).alias("month")
        openings_df = self.openings.lookup(late_df.select(*SERIES_KEY, month_col)).join(
            hint_sort_merge(late_df), SERIES_KEY
        )
        initial_states_df = openings_df.filter(
            "as_of_date is null or as_of_date < since"
        ).select(*SERIES_KEY, *_STATE_COLUMN_TYPES)
        start_date = late_df.agg(F.min(F.struct("since"))).first()[0].since
        sales_df = (
            self.sales.rows_of(late_df, start_date)
            .join(hint_sort_merge(late_df), SERIES_KEY)
            .filter("since is null or date >= since")
        )
        return _group_by_series_and_month(sales_df).join(
            hint_sort_merge(initial_states_df), SERIES_KEY, "left"
        )


def _group_by_series_and_month(sales_df: DataFrame) -> DataFrame:
    """Return one row per series with a sorted ``months`` array of (month start date, sorted ``days``) structs."""
    monthly_df = sales_df.groupBy(
        *SERIES_KEY, F.trunc("date", "month").alias("month")
    ).agg(collect_daily_demand(F.lit(True)).alias("days"))
    return monthly_df.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list(F.struct("month", "days"))).alias("months")
    )


class StockAlerts(StreamJob):
    """Emit stockout, low-stock and overstock alerts from store stock ledgers, deduplicated by series and date."""

    input_schema = schemas.STOCK_DAY

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policies: DataFrame,
        tables: TableSettings = TableSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self.policies = policies
        self.alerts = DeduplicatedDailyLog(spark, f"{folder}/alerts", tables)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.alerts.append(
            self.alerts.first_deliveries(stock_alerts(batch_df, self.policies)), version
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
