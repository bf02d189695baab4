"""Tests for wide exports with hundreds of day columns. Small exports are copied with codegen disabled."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast import schemas
from shelfcast.concurrency import run_concurrently
from shelfcast.operators import wide
from shelfcast.session import CODEGEN_MODE, WIDE_COLUMNS, codegen_suited_to
from shelfcast.settings import RawFiles
from shelfcast.sources import files, raw, scratch
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.tables import write_table
from tests.builders import CALENDAR_SCHEMA, PRICES_SCHEMA, day, table

DAYS = range(1, WIDE_COLUMNS + 1)
UNITS = {
    ("S", "A "): [None] * len(DAYS),
    ("S", "A"): [n % 5 - 1 if n % 7 else None for n in DAYS],
    ("R", 'b,"c"'): [2**31 - n for n in DAYS],
}


@pytest.fixture
def export(spark, tmp_path):
    """Build a wide export with each series duplicated and day columns in descending order."""
    rows = [
        dict.fromkeys(schemas.WIDE_ID_COLUMNS, "x")
        | {"store_id": store, "item_id": item}
        | {f"d_{n}": daily_units[n - 1] for n in DAYS}
        for (store, item), daily_units in UNITS.items()
    ]
    column_types = dict.fromkeys(schemas.WIDE_ID_COLUMNS, pa.string()) | {
        f"d_{n}": pa.int32() for n in reversed(DAYS)
    }
    pq.write_table(
        pa.Table.from_pylist(rows * 2, pa.schema(column_types)),
        tmp_path / "export.parquet",
    )
    return spark.read.parquet(str(tmp_path / "export.parquet"))


def get_codegen_mode(df):
    with codegen_suited_to(df):
        return df.sparkSession.sparkContext.getLocalProperty(CODEGEN_MODE)


def test_codegen_is_disabled_only_for_small_wide_tables(export, monkeypatch):
    assert get_codegen_mode(export) == "NO_CODEGEN"
    assert get_codegen_mode(export.select(*schemas.SERIES_KEY)) is None
    monkeypatch.setattr("shelfcast.sources.files.size", lambda *_: 2**40)
    assert get_codegen_mode(export) is None


def test_codegen_mode_does_not_leak_into_session_and_resets_on_failure(spark, export):
    with pytest.raises(OSError, match="disk full"), codegen_suited_to(export):
        assert spark.conf.get(CODEGEN_MODE, None) is None
        raise OSError("disk full")
    assert spark.sparkContext.getLocalProperty(CODEGEN_MODE) is None


def test_wide_export_round_trips_through_csv_and_parquet(spark, export, tmp_path):
    raw_files = RawFiles(str(tmp_path))
    write_csv(export, f"{tmp_path}/{raw_files.sales}")
    stored_df = write_table(raw.read_sales(spark, raw_files), f"{tmp_path}/stored")
    assert (stored_df.dtypes, stored_df.collect()) == (export.dtypes, export.collect())


def test_sorted_daily_fact_matches_python_reference(spark, export):
    calendar_df = table(
        spark,
        [(f"d_{n}", day(n), n // 7, None, None, 0) for n in DAYS],
        CALENDAR_SCHEMA,
    )
    price_lookup = {("S", "A", week): week / 4 for week in range(0, 90, 3)}
    prices_df = table(
        spark, [(*key, value) for key, value in price_lookup.items()] * 2, PRICES_SCHEMA
    )
    axis = wide.DayAxis.of(calendar_df, wide.get_day_columns(export))
    sorted_rows = wide.daily_fact(export, axis, prices_df, ordered=True).collect()
    assert [
        (row.store_id, row.item_id, row.date, row.units_sold, row.sell_price)
        for row in sorted_rows
    ] == [
        (
            *series,
            day(n),
            UNITS[series][n - 1] or 0,
            price_lookup.get((*series, n // 7)),
        )
        for series in sorted(UNITS)
        for n in DAYS
    ]
    assert set(wide.daily_fact(export, axis, prices_df).collect()) == set(sorted_rows)


def test_scoped_temp_dirs_from_concurrent_jobs_are_deleted_when_caller_scope_exits(
    spark,
):
    with scratch.working_scope(spark):
        scoped_dir, unscoped_dir = run_concurrently(
            spark,
            lambda: scratch.create_temp_dir(spark, "scoped"),
            lambda: scratch.create_temp_dir(spark, "lasting", scoped=False),
        )
        assert files.exists(spark, scoped_dir)
    assert (files.exists(spark, scoped_dir), files.exists(spark, unscoped_dir)) == (
        False,
        True,
    )
