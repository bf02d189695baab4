"""The seven stages of a planning run.

Each stage reads the output of earlier stages, overwrites its own outputs and returns summary metrics, so
any stage can be run independently or rerun.
"""

from functools import partial

from pyspark.sql import Observation

from shelfcast.concurrency import map_concurrently, run_concurrently
from shelfcast.functions.numeric import count_where
from shelfcast.models.boosting import DemandModel, to_forecast_schema
from shelfcast.operators import accuracy, stock_reports
from shelfcast.operators.baselines import forecast_validation_period
from shelfcast.operators.calendar import calendar_dimension
from shelfcast.operators.daily import TimeSplit, filter_by_scope
from shelfcast.operators.features import (
    drop_warmup_rows,
    build_feature_table,
    is_warmup_row,
    get_model_input_columns,
)
from shelfcast.operators.forecasts import (
    forecast_summary,
    join_actuals,
    filter_by_model,
    get_preferred_model,
)
from shelfcast.operators.ledger import inventory_ledger
from shelfcast.operators.policy import reorder_parameters
from shelfcast.operators.profiling import (
    assortment_size_aggs,
    panel_extent_aggs,
    write_and_profile,
)
from shelfcast.operators.upserts import upsert_actuals
from shelfcast.operators.wide import (
    DayAxis,
    daily_fact,
    days_after,
    get_last_n_day_columns,
    later_actuals,
)
from shelfcast.plans import warehouse as tables
from shelfcast.plans.warehouse import Table, Warehouse
from shelfcast.schemas import TABLE_PROFILE
from shelfcast.sources import raw
from shelfcast.sources.scratch import working_scope
from shelfcast.sources.tables import create_literal_table

StageMetrics = dict[str, object]


def ingest(warehouse: Warehouse) -> StageMetrics:
    """Load the raw files into typed tables, filtered by scope, and profile them. Prices are filtered by store only.

    All headers are validated before any table is overwritten. Each file is then parsed once and profiled on write.
    """
    spark = warehouse.spark
    raw_files = warehouse.settings.raw
    scope = warehouse.settings.scope
    readers = (raw.read_calendar, raw.read_sales, raw.read_prices)
    calendar_df, sales_df, prices_df = map_concurrently(
        spark, lambda reader: reader(spark, raw_files), readers
    )
    source_dfs = {
        tables.CALENDAR: calendar_df,
        tables.WIDE_SALES: filter_by_scope(sales_df, scope.store, scope.category),
        tables.PRICES: filter_by_scope(prices_df, scope.store),
    }

    def ingest_table(table: Table) -> list[StageMetrics]:
        column_stats = write_and_profile(
            source_dfs[table], partial(warehouse.write, table)
        )
        return [{"table_name": table.name, **stats} for stats in column_stats]

    profile = [
        stats
        for column_stats in map_concurrently(spark, ingest_table, source_dfs)
        for stats in column_stats
    ]
    warehouse.write(
        tables.INGEST_PROFILE, create_literal_table(spark, profile, TABLE_PROFILE)
    )
    return {f"{stats['table_name']}_rows": stats["row_count"] for stats in profile}


def reshape(warehouse: Warehouse) -> StageMetrics:
    """Build the calendar dimension and unpivot the wide sales into the daily fact table.

    To avoid rereading the fact table, rows are counted on write, and items and stores are counted on the wide table.
    """
    spark = warehouse.spark
    input_tables = (tables.WIDE_SALES, tables.CALENDAR, tables.PRICES)
    wide_df, calendar_df, prices_df = map_concurrently(
        spark, warehouse.read, input_tables
    )

    def write_daily_fact() -> StageMetrics:
        axis = DayAxis.of(
            calendar_df,
            get_last_n_day_columns(wide_df, warehouse.settings.scope.last_days),
        )
        observation = Observation()
        with working_scope(spark):
            fact_df = daily_fact(wide_df, axis, prices_df, ordered=True)
            warehouse.write(
                tables.DAILY_FACT, fact_df.observe(observation, *panel_extent_aggs())
            )
        return observation.get

    fact_metrics, assortment_counts, _ = run_concurrently(
        spark,
        write_daily_fact,
        lambda: wide_df.agg(*assortment_size_aggs()).first().asDict(),
        lambda: warehouse.write(
            tables.CALENDAR_DIMENSION, calendar_dimension(calendar_df)
        ),
    )
    return fact_metrics | (
        assortment_counts
        if fact_metrics["row_count"]
        else dict.fromkeys(assortment_counts, 0)
    )


def features(warehouse: Warehouse) -> StageMetrics:
    """Build and write the feature table, dropping each series' warm-up rows."""
    settings = warehouse.settings.features
    features_df = build_feature_table(
        warehouse.read(tables.DAILY_FACT),
        warehouse.calendar_dimension(),
        settings,
        keep_warmup=True,
    )
    observation = Observation()
    observed_df = features_df.observe(
        observation, count_where(is_warmup_row(settings)).alias("warmup_rows_dropped")
    )
    written_df = warehouse.write(
        tables.FEATURES, drop_warmup_rows(observed_df, settings)
    )
    return {"row_count": written_df.count(), **observation.get}


def baselines(warehouse: Warehouse) -> StageMetrics:
    """Forecast the validation period with both baselines and report their accuracy."""
    settings = warehouse.settings.forecast
    sales_df = warehouse.sales()
    split = TimeSplit.of(sales_df, settings)
    train_df = warehouse.history(split.train_end)
    forecasts_df = warehouse.write(
        tables.BASELINE_FORECASTS, forecast_validation_period(train_df, split, settings)
    )
    warehouse.report(
        baseline_accuracy=accuracy.forecast_accuracy(
            join_actuals(forecasts_df, sales_df)
        )
    )
    return {"row_count": forecasts_df.count()}


def model(warehouse: Warehouse) -> StageMetrics:
    """Fit and save the boosted tree model, then generate one-step-ahead predictions for the validation period."""
    settings = warehouse.settings
    features_df = warehouse.read(tables.FEATURES)
    split = TimeSplit.of(features_df, settings.forecast)
    train_df = split.train(features_df)
    validation_df = split.validation(features_df)
    fitted_model = DemandModel.fit(
        train_df,
        get_model_input_columns(features_df, settings.features),
        settings.model,
    )
    fitted_model.save(warehouse.model_path)
    forecast_df = warehouse.write(
        tables.BOOSTED_FORECASTS,
        to_forecast_schema(fitted_model.predict(validation_df), split.train_cutoff),
    )
    warehouse.report(
        feature_importance=fitted_model.split_counts(warehouse.spark),
        boosted_accuracy=accuracy.forecast_accuracy(
            join_actuals(forecast_df, validation_df)
        ),
    )
    return {
        "features": len(fitted_model.inputs),
        "trees": settings.model.trees,
        "row_count": forecast_df.count(),
    }


def replenishment(warehouse: Warehouse) -> StageMetrics:
    """Compute each series' reorder policy from the preferred model's forecast, then build the inventory ledger."""
    settings = warehouse.settings.policy
    forecasts_df = warehouse.forecasts()
    sales_df = warehouse.sales()
    model_name = get_preferred_model(forecasts_df, settings.preferred_models)
    preferred_forecast_df = filter_by_model(forecasts_df, model_name)
    policies_df = warehouse.write(
        tables.POLICIES, reorder_parameters(preferred_forecast_df, sales_df, settings)
    )
    warehouse.report(reorder_parameters=policies_df)
    ledger_df = warehouse.write(
        tables.LEDGER,
        inventory_ledger(policies_df, preferred_forecast_df, sales_df, settings),
    )
    return {
        "model": model_name,
        **stock_reports.compute_stock_flag_rates(ledger_df).first().asDict(),
    }


def evaluation(warehouse: Warehouse) -> StageMetrics:
    """Upsert any holdout days into the actuals, evaluate all models, and write the accuracy and stock reports."""
    forecasts_df = warehouse.forecasts()
    last_training_day = warehouse.settings.raw.last_training_day
    actuals_df = warehouse.sales(["cat_id", "dept_id", "units_sold"])
    holdout_df = warehouse.holdout()
    if days_after(holdout_df, last_training_day):
        actuals_df = upsert_actuals(
            actuals_df,
            later_actuals(
                holdout_df, warehouse.calendar_dimension(), last_training_day
            ),
        )
    summary_df = warehouse.write(
        tables.FORECAST_SUMMARY, forecast_summary(forecasts_df, actuals_df)
    )
    reports = {
        "model_comparison": accuracy.compute_accuracy_by_model(summary_df).orderBy(
            "rmse", "model"
        ),
        "accuracy_by_category": accuracy.accuracy_by_category(summary_df).orderBy(
            "category", "rmse", "model"
        ),
    }
    if warehouse.has(tables.LEDGER):
        flagged_df = warehouse.flagged_stock_days()
        reports["operational_kpis"] = stock_reports.operational_kpis(flagged_df)
        reports["stockout_risk"] = stock_reports.stockout_risk_ranking(flagged_df)
    warehouse.report(**reports)
    return {"row_count": summary_df.count(), "reports": len(reports)}
