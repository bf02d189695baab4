"""Forecast retail demand and plan replenishment on Spark."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import SettingsError, ShelfcastError
from shelfcast.operators import drift
from shelfcast.operators.daily import TimeSplit, clean_sales
from shelfcast.operators.profiling import fact_control_totals
from shelfcast.plans import dashboard
from shelfcast.plans import warehouse as tables
from shelfcast.plans.nightly import Feeds, NightlyReplan
from shelfcast.plans.runner import STAGES, run_stages
from shelfcast.plans.updates import append_new_days
from shelfcast.plans.warehouse import Warehouse
from shelfcast.queries.catalog import get_all_queries
from shelfcast.session import build_session
from shelfcast.settings import load_settings
from shelfcast.sources import files
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.tables import read_table, write_table
from shelfcast.streaming.feeds import read_file_stream
from shelfcast.streaming.forecasts import ForecastAccuracy, MovingAverage
from shelfcast.streaming.job import StreamJob
from shelfcast.streaming.sales import ActualsMerge, DailyFact, WeeklyStoreTotals
from shelfcast.streaming.stock import StockAlerts, StockBalance

logger = logging.getLogger("shelfcast")

# Maps each job name to its class and a function that builds its job-specific arguments from the warehouse.
STREAM_JOBS: dict[str, tuple[Callable[..., StreamJob], Callable[[Warehouse], list]]] = {
    "daily_fact": (DailyFact, lambda w: [w.read(tables.CALENDAR)]),
    "weekly_store_totals": (WeeklyStoreTotals, lambda w: []),
    "actuals_merge": (ActualsMerge, lambda w: [clean_sales(w.read(tables.DAILY_FACT))]),
    "forecast_accuracy": (ForecastAccuracy, lambda w: [w.forecasts()]),
    "moving_average": (MovingAverage, lambda w: [w.settings.forecast.average_days]),
    "stock_balance": (
        StockBalance,
        lambda w: [w.read(tables.POLICIES), w.settings.policy],
    ),
    "stock_alerts": (StockAlerts, lambda w: [w.read(tables.POLICIES)]),
}


def create_stream_job(name: str, warehouse: Warehouse, output_dir: str) -> StreamJob:
    job_cls, get_job_args = STREAM_JOBS[name]
    return job_cls(
        warehouse.spark,
        output_dir,
        *get_job_args(warehouse),
        tables=warehouse.settings.tables,
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Settings and input errors are logged and return exit status 1."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except ShelfcastError as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[argparse.Namespace], None],
        needs_settings: bool = True,
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if needs_settings:
            subparser.add_argument(
                "--settings", required=True, help="the TOML settings file"
            )
        return subparser

    run_parser = add_command("run", _cmd_run)
    run_parser.add_argument(
        "--stages", nargs="+", choices=STAGES, help="the stages to run (default: all)"
    )
    run_parser.add_argument(
        "--skip-boosting",
        action="store_true",
        help="leave out the tree model and its stored forecast",
    )

    show_parser = add_command("show", _cmd_show)
    show_parser.add_argument("view", choices=("executive", "models", "planner"))
    show_parser.add_argument("--store", help="the store of the planner view")
    show_parser.add_argument("--item", help="the item of the planner view")
    show_parser.add_argument(
        "--rows", type=int, default=200, help="the most rows to print of each table"
    )

    add_command("append", _cmd_append)

    nightly_parser = add_command("nightly", _cmd_nightly)
    nightly_parser.add_argument(
        "night", type=datetime.date.fromisoformat, help="the sales day to plan after"
    )

    drift_parser = add_command("drift", _cmd_drift)
    drift_parser.add_argument(
        "--limit",
        type=float,
        default=drift.RETRAIN_PSI_THRESHOLD,
        help="the index above which to warn",
    )

    stream_parser = add_command("stream", _cmd_stream)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--source", required=True, help="the folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--every",
        help='keep running at this interval, such as "5 minutes" (default: catch up, stop)',
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files to take in one batch"
    )

    add_command("list", _cmd_list, needs_settings=False)

    query_parser = add_command("query", _cmd_query, needs_settings=False)
    query_parser.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="name",
        help="a name from the list command",
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder of Parquet tables"
    )
    query_parser.add_argument(
        "--settings", help="a TOML settings file, for queries that have parameters"
    )
    query_parser.add_argument(
        "--item", help="the item to look up, for queries that take one"
    )
    query_parser.add_argument(
        "--store", help="the store to look up, for queries that take one"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result: CSV if it ends in .csv, else Parquet",
    )
    return parser


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(
        overrides=dict(pair.partition("=")[::2] for pair in arguments.conf)
    )


def _create_warehouse(arguments: argparse.Namespace) -> Warehouse:
    settings = load_settings(arguments.settings)
    if getattr(arguments, "skip_boosting", False):
        settings = settings.without_boosting()
    return Warehouse(_create_session(arguments), settings)


def _cmd_run(arguments: argparse.Namespace) -> None:
    """Run the planning stages in order, stopping at the first failure."""
    run_stages(_create_warehouse(arguments), arguments.stages)


def _cmd_show(arguments: argparse.Namespace) -> None:
    """Print the executive, model or planner view of the stored stage outputs."""
    views = {
        "executive": dashboard.executive_view,
        "models": dashboard.model_view,
        "planner": partial(
            dashboard.planner_view, store=arguments.store, item=arguments.item
        ),
    }
    for title, df in views[arguments.view](_create_warehouse(arguments)).items():
        print(title)
        df.show(arguments.rows, truncate=False)


def _cmd_append(arguments: argparse.Namespace) -> None:
    """Append new days from the later export to the daily fact table and report its control totals."""
    warehouse = _create_warehouse(arguments)
    warehouse.report(
        fact_control_totals=fact_control_totals(append_new_days(warehouse))
    )


def _cmd_nightly(arguments: argparse.Namespace) -> None:
    """Replan from the nightly sales reports and corrections. The first run loads the history and trains the model."""
    warehouse = _create_warehouse(arguments)
    spark = warehouse.spark
    settings = warehouse.settings

    def read_input(name: str) -> DataFrame:
        if not getattr(settings.inputs, name):
            raise SettingsError(f"the nightly replan needs inputs.{name}")
        return read_table(spark, getattr(settings.inputs, name))

    required = map(read_input, ("daily_sales", "corrections", "stock_book", "policies"))
    optional = {
        name: read_input(name)
        for name in ("stock_counts", "store_orders")
        if getattr(settings.inputs, name)
    }
    feeds = Feeds(*required, warehouse.calendar_dimension(), **optional)
    job = NightlyReplan(spark, f"{settings.paths.processed}/nightly", feeds, settings)
    job.run_night(arguments.night)
    warehouse.report(nightly_plan=job.plan(arguments.night))


def _cmd_drift(arguments: argparse.Namespace) -> None:
    """Report drift (PSI) between the latest stored features and the training period, and warn above the threshold."""
    warehouse = _create_warehouse(arguments)
    features_df = warehouse.read(tables.FEATURES)
    settings = warehouse.settings
    split = TimeSplit.of(features_df, settings.forecast)
    psi_df = drift.feature_drift(
        features_df, drift.get_monitored_features(settings.features), split
    )
    warehouse.report(feature_drift=psi_df.orderBy("psi", ascending=False))
    for row in psi_df.filter(psi_df.psi > arguments.limit).collect():
        logger.warning(
            "%s has drifted (psi %.2f); consider training the model again",
            row.feature,
            row.psi,
        )


def _cmd_stream(arguments: argparse.Namespace) -> None:
    """Update a streaming job's tables from a landing directory, resuming from its last checkpoint."""
    warehouse = _create_warehouse(arguments)
    job = create_stream_job(
        arguments.job,
        warehouse,
        f"{warehouse.settings.paths.processed}/streams/{arguments.job}",
    )
    stream_df = read_file_stream(
        warehouse.spark, arguments.source, job.input_schema, arguments.files_per_batch
    )
    job.start(stream_df, arguments.every).awaitTermination()


def _cmd_list(_arguments: argparse.Namespace) -> None:
    """List the available queries."""
    for name, query in get_all_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _cmd_query(arguments: argparse.Namespace) -> None:
    """Run one query over a directory of tables, and write the result or show its first rows."""
    query = get_all_queries()[arguments.name]
    options = {
        name: value
        for name in ("settings", "item", "store")
        if (value := getattr(arguments, name)) is not None
    }
    if unsupported := sorted(set(options) - set(inspect.signature(query).parameters)):
        raise SettingsError(f"{arguments.name} does not take --{unsupported[0]}")
    if arguments.settings:
        options["settings"] = load_settings(arguments.settings)
    spark = _create_session(arguments)
    if arguments.output and files.exists(spark, arguments.output):
        raise SettingsError(
            f"{arguments.output} exists already; name a new folder for the result"
        )
    result = query(spark, arguments.data, **options)
    if not arguments.output:
        result.show()
    elif arguments.output.endswith(".csv"):
        write_csv(result, arguments.output)
    else:
        write_table(result, arguments.output)
