"""Build dashboard views for a completed run and publish tables for external tools."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.concurrency import map_concurrently
from shelfcast.errors import MissingInputError
from shelfcast.functions.columns import unpivot_columns
from shelfcast.functions.hierarchy import CHAIN_TOTAL
from shelfcast.functions.numeric import flag
from shelfcast.operators import accuracy, planner, stock_reports
from shelfcast.operators.daily import clean_sales, filter_by_scope
from shelfcast.operators.profiling import summarize_panel, union_table_summaries
from shelfcast.plans.warehouse import (
    DAILY_FACT,
    FORECAST_SUMMARY,
    LEDGER,
    POLICIES,
    Table,
    Warehouse,
)
from shelfcast.sources import files
from shelfcast.sources.csv_files import read_report
from shelfcast.sources.tables import (
    create_empty_table,
    read_optional_table,
    write_table,
)

# Dashboard tables and the fallback schema to use when one is missing.
DASHBOARD_TABLES = {
    "fact_sales": schemas.DAILY_SALES,
    "forecasts": schemas.FORECAST,
    "ledger": schemas.STOCK_DAY,
    "forecast_summary": schemas.FORECAST_SUMMARY,
}

# Schemas of the reports used by the executive and model views, and the number of at-risk series to show.
VIEW_REPORTS = {
    "model_comparison": schemas.MODEL_COMPARISON,
    "accuracy_by_category": schemas.CATEGORY_ACCURACY,
    "operational_kpis": schemas.OPERATIONAL_KPIS,
    "stockout_risk": f"risk_rank int, {schemas.STOCKOUT_RISK}",
}
TOP_RISK_COUNT = 10


def publish_tables(
    spark: SparkSession, base_path: str, tables: Mapping[str, DataFrame]
) -> None:
    map_concurrently(
        spark, lambda name: write_table(tables[name], f"{base_path}/{name}"), tables
    )


def load(spark: SparkSession, base_path: str) -> dict[str, DataFrame]:
    """Load all dashboard tables. Unpublished tables load as empty DataFrames so that the other views still work."""
    return {
        name: read_optional_table(spark, f"{base_path}/{name}", schema)
        for name, schema in DASHBOARD_TABLES.items()
    }


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count, date range, and distinct item and store counts."""
    date_cols = {
        name: "date" if "date" in df.columns else "forecast_date"
        for name, df in tables.items()
    }
    return union_table_summaries(
        {name: summarize_panel(df, date_cols[name]) for name, df in tables.items()}
    )


def read_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the evaluation stage's CSV reports, using an empty DataFrame for any that is missing.

    Raises an error if no report exists, or if one is partially written or unreadable.
    """
    spark = warehouse.spark
    reports_dir = warehouse.settings.paths.reports
    existing_reports = [
        name
        for name in VIEW_REPORTS
        if files.exists(spark, warehouse.report_path(name))
    ]
    if not existing_reports:
        raise MissingInputError(
            f"no report is stored in {reports_dir}; run the evaluation stage first"
        )
    reports = {
        name: create_empty_table(spark, schema) for name, schema in VIEW_REPORTS.items()
    }
    for name in existing_reports:
        if not files.has_success_marker(spark, warehouse.report_path(name)):
            raise MissingInputError(
                f"{warehouse.report_path(name)} is only half written; run the evaluation stage"
            )
        reports[name] = read_report(
            spark, warehouse.report_path(name), VIEW_REPORTS[name]
        )
    return reports


def executive_view(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the inventory KPIs, the best model per metric and the top stockout risks, reading only the reports."""
    reports = read_reports(warehouse)
    return {
        "Stock figures": reports["operational_kpis"],
        "Best model": accuracy.best_model_per_metric(
            reports["model_comparison"]
        ).orderBy("metric", "metric_value"),
        "Stockout risk": _filter_top_stockout_risks(reports).orderBy("risk_rank"),
    }


def model_view(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return each model's accuracy, overall and by category, reading only the reports."""
    reports = read_reports(warehouse)
    return {
        "All series": reports["model_comparison"].orderBy("rmse"),
        "By category": reports["accuracy_by_category"].orderBy("category", "rmse"),
    }


def build_view_metrics(warehouse: Warehouse) -> DataFrame:
    """Combine the key metrics of the executive and model views into one long-format table for a custom front end."""
    reports = read_reports(warehouse)
    total_label = F.lit(CHAIN_TOTAL)
    error_metrics = ["rmse", "mae", "mape"]
    kpi_metrics = [
        "service_level_pct",
        "stockout_days",
        "overstock_days",
        "avg_days_of_supply",
    ]
    risk_metrics = [
        "risk_rank",
        "stockout_days",
        "stockout_rate_pct",
        "avg_closing_inv",
    ]

    def build_section(
        name: str,
        report: DataFrame,
        subject: Column,
        detail: Column,
        metrics: list[str],
    ) -> DataFrame:
        unpivoted = unpivot_columns(
            {metric: F.col(metric).cast("double") for metric in metrics},
            "metric",
            "metric_value",
        )
        return report.select(
            F.lit(name).alias("section"),
            subject.alias("subject"),
            detail.alias("detail"),
            unpivoted,
        )

    model_section = build_section(
        "models",
        reports["model_comparison"],
        F.col("model"),
        total_label,
        [*error_metrics, "bias", "n_obs"],
    )
    other_sections = (
        build_section(
            "categories",
            reports["accuracy_by_category"],
            F.col("model"),
            F.col("category"),
            error_metrics,
        )
        .union(
            build_section(
                "kpis",
                reports["operational_kpis"],
                total_label,
                total_label,
                kpi_metrics,
            )
        )
        .union(
            build_section(
                "risk",
                _filter_top_stockout_risks(reports),
                F.col("item_id"),
                F.col("store_id"),
                risk_metrics,
            )
        )
    )
    is_lowest = F.col("metric_value") == F.min("metric_value").over(
        Window.partitionBy("metric")
    )
    flagged_models = model_section.withColumn(
        "is_best", flag(F.col("metric").isin(error_metrics) & is_lowest)
    )
    return flagged_models.union(other_sections.withColumn("is_best", F.lit(0)))


def planner_view(
    warehouse: Warehouse, store: str | None, item: str | None
) -> dict[str, DataFrame]:
    """Return one series' demand, stock and events, or the catalog of matching series if either ID is None."""

    def read_filtered(table: Table, schema: str) -> DataFrame:
        return filter_by_scope(
            _read_or_empty(warehouse, table, schema), store=store, item=item
        )

    sales = clean_sales(read_filtered(DAILY_FACT, schemas.DAILY_SALES))
    if store is None or item is None:
        return {
            "Series": planner.store_item_catalog(sales).orderBy(
                "store_position", "item_position"
            )
        }
    ledger = read_filtered(LEDGER, schemas.STOCK_DAY)
    forecasts = read_filtered(FORECAST_SUMMARY, schemas.FORECAST_SUMMARY)
    return {
        "Demand": planner.demand_timeline(sales, forecasts)
        .groupBy("date")
        .pivot("line")
        .sum("units")
        .orderBy("date"),
        "Stock": stock_reports.inventory_position(
            ledger, read_filtered(POLICIES, schemas.REORDER_PARAMETERS)
        ).orderBy("date"),
        "Orders and stockouts": stock_reports.inventory_events(ledger).orderBy("date"),
    }


def _filter_top_stockout_risks(reports: Mapping[str, DataFrame]) -> DataFrame:
    return reports["stockout_risk"].filter(F.col("risk_rank") <= TOP_RISK_COUNT)


def _read_or_empty(warehouse: Warehouse, table: Table, schema: str) -> DataFrame:
    return (
        warehouse.read(table)
        if warehouse.has(table)
        else create_empty_table(warehouse.spark, schema)
    )
