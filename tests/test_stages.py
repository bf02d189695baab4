"""End-to-end pipeline tests that run the CLI on a small raw export."""

import logging
import random
import shutil
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from shelfcast.cli import main
from shelfcast.models.boosting import DemandModel
from shelfcast.operators.profiling import profile_table, union_table_summaries
from shelfcast.plans import dashboard
from shelfcast.plans import warehouse as tables
from shelfcast.plans.warehouse import Warehouse
from shelfcast.settings import load_settings
from tests.builders import day, collect_sorted_tuples

DAYS, LATER_DAYS = 150, 157
SERIES = [(f"I{n}", f"S{n % 2}", "PANTRY" if n < 4 else "GARDEN") for n in range(6)]


def write_raw_files(folder: Path) -> None:
    """Write calendar, sales and price CSVs. Each series has its own base demand, plus ten units on weekends."""
    rng = random.Random(5)
    folder.mkdir()
    day_numbers = range(1, LATER_DAYS + 1)
    null_events = {"event_name_1": None, "event_type_1": None}
    days = [
        {
            "date": day(n),
            "wm_yr_wk": n // 7,
            "d": f"d_{n}",
            **null_events,
            "snap_XY": n % 2,
        }
        for n in day_numbers
    ]
    pd.DataFrame(days).assign(weekday="any", month=0).to_csv(
        folder / "calendar.csv", index=False
    )
    wide_sales = pd.DataFrame(
        {
            "id": item,
            "item_id": item,
            "dept_id": "D",
            "cat_id": category,
            "store_id": store,
            "state_id": "XY",
        }
        | {
            f"d_{n}": base_demand + 10 * (day(n).weekday() >= 5) + rng.randint(0, 1)
            for n in day_numbers
        }
        for base_demand, (item, store, category) in enumerate(SERIES)
    )
    wide_sales.to_csv(folder / "sales_train_evaluation.csv", index=False)
    wide_sales.iloc[:, : 6 + DAYS].to_csv(
        folder / "sales_train_validation.csv", index=False
    )
    prices = [
        (store, item, week, 2.5) for item, store, _ in SERIES for week in range(23)
    ]
    pd.DataFrame(
        prices, columns=["store_id", "item_id", "wm_yr_wk", "sell_price"]
    ).to_csv(folder / "sell_prices.csv", index=False)


def write_settings(root: Path) -> str:
    paths_toml = "".join(
        f'{name} = "{root / name}"\n'
        for name in ("interim", "processed", "reports", "models")
    )
    raw_toml = f'folder = "{root / "raw"}"\nlast_training_day = {DAYS}\n'
    (root / "settings.toml").write_text(
        f"[paths]\n{paths_toml}[raw]\n{raw_toml}[model]\ntrees = 4\nmin_leaf_rows = 5\n"
    )
    return str(root / "settings.toml")


def report(root: Path, name: str) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, sorted((root / "reports" / name).glob("part-*"))))


def get_part_file_mtimes(folder: Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("run")
    write_raw_files(root / "raw")
    assert main(["run", "--settings", write_settings(root)]) == 0
    return root


@pytest.fixture
def copy_of(spark, finished, tmp_path):
    """Return a factory that copies the completed run, excluding paths that match the given patterns."""

    def copy_run(*exclude_patterns: str) -> tuple[Path, str, Warehouse]:
        root = shutil.copytree(
            finished, tmp_path / "run", ignore=shutil.ignore_patterns(*exclude_patterns)
        )
        settings = write_settings(root)
        return root, settings, Warehouse(spark, load_settings(settings))

    return copy_run


def test_full_run_compares_three_models_on_the_same_days(finished):
    comparison = report(finished, "model_comparison").set_index("model")
    assert comparison.rmse.is_monotonic_increasing
    assert comparison.n_obs.to_dict() == dict.fromkeys(
        ("gbt", "moving_average", "seasonal_naive"), 6 * 28
    )
    assert comparison.rmse["gbt"] < comparison.rmse["moving_average"] / 2


def test_full_run_stores_reports_and_model(spark, finished):
    assert len(list((finished / "reports").iterdir())) == 8
    inputs = DemandModel.load(spark, str(finished / "models" / "demand_model")).inputs
    importance = report(finished, "feature_importance")
    assert "snap_XY" in inputs
    assert sorted(importance.feature) == sorted(inputs)
    assert importance.importance.is_monotonic_decreasing


def test_skip_boosting_ignores_stale_gbt_forecast(copy_of, caplog):
    root, settings, _ = copy_of()
    stages = ["--stages", "model", "replenishment", "evaluation"]
    assert main(["run", "--settings", settings, "--skip-boosting", *stages]) == 0
    assert "model: skipped" in caplog.text
    assert "model=moving_average" in caplog.text
    assert "gbt" not in set(report(root, "model_comparison").model)


def test_evaluation_fails_without_forecast_tables(copy_of, caplog):
    _, settings, _ = copy_of("*_forecasts")
    assert main(["run", "--settings", settings, "--stages", "evaluation"]) == 1
    assert caplog.records[-1].levelno == logging.ERROR
    assert "no forecast table" in caplog.text


def test_ingest_profile_matches_stored_tables(copy_of):
    warehouse = copy_of()[2]
    stored_dfs = {
        table.name: warehouse.read(table)
        for table in (tables.CALENDAR, tables.WIDE_SALES, tables.PRICES)
    }
    expected_df = union_table_summaries(
        {name: profile_table(df) for name, df in stored_dfs.items()}
    )
    assert collect_sorted_tuples(
        warehouse.read(tables.INGEST_PROFILE)
    ) == collect_sorted_tuples(expected_df)


def test_ingest_fails_on_missing_raw_file_before_overwriting_tables(copy_of, caplog):
    root, settings, _ = copy_of("sell_prices.csv")
    mtimes_before = get_part_file_mtimes(root / "interim")
    assert main(["run", "--settings", settings, "--stages", "ingest"]) == 1
    assert "sell_prices.csv does not exist" in caplog.text
    assert get_part_file_mtimes(root / "interim") == mtimes_before


def test_drift_reports_feature_psi_and_warns_above_threshold(copy_of, caplog):
    root, settings, _ = copy_of()
    assert main(["drift", "--settings", settings, "--limit", "0"]) == 0
    psi = report(root, "feature_drift").set_index("feature").psi
    assert (len(psi), psi.is_monotonic_decreasing, psi["sell_price"]) == (17, True, 0)
    assert "lag_1 has drifted" in caplog.text
    assert "sell_price has drifted" not in caplog.text


@pytest.mark.parametrize(
    ("view", "expected"),
    [
        (["executive"], ["service_level_pct", "is_best", "risk_rank"]),
        (["models"], ["seasonal_naive", "GARDEN"]),
        (["planner", "--store", "S1"], ["I1", "I3", "I5"]),
        (
            ["planner", "--store", "S1", "--item", "I3"],
            ["forecast:gbt", "order_up_to", "|reorder "],
        ),
    ],
)
def test_show_prints_views_for_completed_run(finished, capsys, view, expected):
    assert main(["show", *view, "--settings", str(finished / "settings.toml")]) == 0
    stdout = capsys.readouterr().out
    assert [text for text in expected if text not in stdout] == []


def test_executive_view_requires_no_tables_and_treats_missing_reports_as_empty(copy_of):
    _, _, warehouse = copy_of(
        "interim", "processed", "operational_kpis", "stockout_risk"
    )
    counts = {
        title: df.count() for title, df in dashboard.executive_view(warehouse).items()
    }
    assert counts == {"Stock figures": 0, "Best model": 9, "Stockout risk": 0}


@pytest.mark.parametrize(
    ("left_out", "message"),
    [("reports", "no report is stored"), ("*_SUCCESS*", "half written")],
)
def test_show_fails_on_missing_or_incomplete_reports(
    copy_of, caplog, left_out, message
):
    assert main(["show", "models", "--settings", copy_of(left_out)[1]]) == 1
    assert message in caplog.text


def test_stored_fact_table_is_sorted(finished):
    fact = pd.concat(
        map(
            pd.read_parquet,
            sorted((finished / "processed" / "daily_fact").glob("part-*")),
        )
    )
    assert fact.set_index(["store_id", "item_id", "date"]).index.is_monotonic_increasing


def test_append_is_idempotent_and_preserves_existing_files(copy_of):
    root, settings, warehouse = copy_of()
    mtimes_before = get_part_file_mtimes(root / "processed" / "daily_fact")
    for _ in range(2):
        assert main(["append", "--settings", settings]) == 0
        assert report(root, "fact_control_totals").fact_rows.sum() == 6 * LATER_DAYS
    assert (
        mtimes_before.items()
        <= get_part_file_mtimes(root / "processed" / "daily_fact").items()
    )
    assert (
        len(
            set(
                collect_sorted_tuples(
                    warehouse.read(tables.DAILY_FACT), "item_id", "date"
                )
            )
        )
        == 6 * LATER_DAYS
    )
