import datetime
import gzip
import shutil
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shelfcast import schemas
from shelfcast.errors import MissingInputError, SettingsError
from shelfcast.operators.upserts import upsert
from shelfcast.operators.wide import later_actuals
from shelfcast.queries.dataset import Dataset
from shelfcast.settings import RawFiles, Settings
from shelfcast.sources import files, raw, scratch
from shelfcast.sources.csv_files import read_report, write_csv
from shelfcast.sources.tables import (
    append_table,
    read_optional_table,
    read_table,
    write_table,
)
from tests.builders import calendar, column, day, sales, table, collect_sorted_tuples

SPARK_ERRORS = (PySparkException, Py4JJavaError)


class TestRawFiles:
    def prices(self, spark, tmp_path, text):
        (tmp_path / "sell_prices.csv").write_text(text)
        return raw.read_prices(spark, RawFiles(str(tmp_path)))

    def test_column_types_are_resolved_by_name(self, spark, tmp_path):
        prices_df = self.prices(
            spark,
            tmp_path,
            'sell_price,note,item_id,wm_yr_wk,store_id\r\n2,"", 007 ,11,1\r\n',
        )
        assert prices_df.first().asDict() == dict(
            sell_price=2.0, note=None, item_id=" 007 ", wm_yr_wk=11, store_id="1"
        )

    def test_error_reports_missing_file(self, spark, tmp_path):
        with pytest.raises(MissingInputError, match="calendar.csv does not exist"):
            raw.read_calendar(spark, RawFiles(str(tmp_path)))

    def test_error_reports_missing_column(self, spark, tmp_path):
        with pytest.raises(MissingInputError, match="sell_price$"):
            self.prices(spark, tmp_path, "store_id,item_id,wm_yr_wk,price\nS,A,1,2\n")

    def test_parses_quoted_header_after_bom_and_blank_lines(self, spark, tmp_path):
        prices_df = self.prices(
            spark,
            tmp_path,
            '\ufeff\n \n"a ""note"", too",store_id,"item_id",wm_yr_wk,sell_price\n',
        )
        assert (prices_df.columns[:3], prices_df.collect()) == (
            ['a "note", too', "store_id", "item_id"],
            [],
        )

    @pytest.mark.parametrize("further", ["Sell_Price", ""])
    def test_rejects_duplicate_or_empty_column_name(self, spark, tmp_path, further):
        with pytest.raises(
            MissingInputError, match=f"repeated column names: '{further.lower()}'"
        ):
            self.prices(
                spark, tmp_path, f"store_id,item_id,wm_yr_wk,sell_price,{further}\n"
            )

    def test_empty_file_reports_all_columns_missing(self, spark, tmp_path):
        with pytest.raises(
            MissingInputError, match="item_id, sell_price, store_id, wm_yr_wk"
        ):
            self.prices(spark, tmp_path, "")

    def test_reads_gzipped_export_with_unordered_day_columns(self, spark, tmp_path):
        text = "d_2,id,item_id,dept_id,d_1,cat_id,store_id,state_id\n-4,x,A,D,,C,S,N\n"
        (tmp_path / "sales.csv.gz").write_bytes(gzip.compress(text.encode()))
        wide_df = raw.read_sales(spark, RawFiles(str(tmp_path), sales="sales.csv.gz"))
        assert collect_sorted_tuples(wide_df, "item_id", "d_1", "d_2") == [
            ("A", None, -4)
        ]

    def test_read_fails_on_type_mismatch(self, spark, tmp_path):
        with pytest.raises(SPARK_ERRORS):
            self.prices(
                spark, tmp_path, "store_id,item_id,wm_yr_wk,sell_price\nS,A,1,two\n"
            ).collect()

    def test_rejects_part_files_with_mismatched_headers(self, spark, tmp_path):
        parts_dir = tmp_path / "sell_prices.csv"
        parts_dir.mkdir()
        (parts_dir / "1.csv").write_text(
            "store_id,item_id,wm_yr_wk,sell_price\nS,A,1,2\n"
        )
        (parts_dir / "2.csv").write_text(
            "item_id,store_id,wm_yr_wk,sell_price\nB,S,1,2\n"
        )
        with pytest.raises(SPARK_ERRORS):
            raw.read_prices(spark, RawFiles(str(tmp_path))).collect()

    @pytest.mark.parametrize(
        "text",
        [None, "id,item_id,dept_id,cat_id,store_id,state_id,d_2\nx,A,D,C,S,N,4\n"],
    )
    def test_holdout_is_empty_without_file_or_new_days(self, spark, tmp_path, text):
        if text:
            (tmp_path / RawFiles().holdout).write_text(text)
        actuals_df = later_actuals(
            raw.read_holdout(spark, RawFiles(str(tmp_path))), calendar(spark, 20), 10
        )
        assert actuals_df.columns == [
            *schemas.WIDE_ID_COLUMNS,
            "d",
            "date",
            "units_sold",
        ]
        assert actuals_df.count() == 0


def test_multiline_is_enabled_only_when_configured_or_values_contain_newlines(
    spark, awkward
):
    dataset = Dataset(spark, awkward)
    single_line_files = dataset.export_csv("sell_prices")
    assert (
        single_line_files.multiline,
        dataset.export_csv("retail_calendar").multiline,
    ) == (False, True)
    assert dataset.warehouse(
        Settings(raw=RawFiles(multiline=True)), raw=single_line_files
    ).settings.raw.multiline


def test_csv_report_round_trip_preserves_text_and_numbers(spark, tmp_path):
    texts = [
        " a ",
        '"',
        'a "b", c',
        "#",
        "\\",
        '\\"',
        "two\nlines",
        "a\r\nb",
        "\t",
        "NULL",
        "é" * 300,
        None,
    ]
    df = table(
        spark,
        [(text, 0.1 * n + 1e-17, n) for n, text in enumerate(texts)],
        "text string, x double, n bigint",
    )
    write_csv(df, str(tmp_path / "report"))
    assert collect_sorted_tuples(
        read_report(spark, str(tmp_path / "report"), "text string, x double, n bigint")
    ) == collect_sorted_tuples(df)


class TestTables:
    def test_optional_table_is_empty_if_missing_and_raises_if_corrupt(
        self, spark, tmp_path
    ):
        assert (
            read_optional_table(
                spark, str(tmp_path / "absent"), schemas.FORECAST
            ).count()
            == 0
        )
        # Simulate a corrupt table with a file that is not valid Parquet.
        (tmp_path / "broken").write_text("not a table")
        with pytest.raises(SPARK_ERRORS):
            read_optional_table(spark, str(tmp_path / "broken"), schemas.FORECAST)

    def test_timestamp_date_column_is_cast_to_date_on_read(self, spark, tmp_path):
        write_table(
            table(spark, [(datetime.datetime(2024, 1, 1),)], "date timestamp_ntz"),
            str(tmp_path / "t"),
        )
        assert collect_sorted_tuples(read_table(spark, str(tmp_path / "t"))) == [
            (day(1),)
        ]

    def test_append_ignores_uncommitted_files_from_interrupted_write(
        self, spark, tmp_path
    ):
        table_dir = tmp_path / "t"
        write_table(sales(spark, A=[1]).coalesce(1), str(table_dir))
        stale_task_dir = (
            table_dir / "_temporary" / "0" / "task_202401010000_0001_m_000000"
        )
        stale_task_dir.mkdir(parents=True)
        shutil.copy(
            next(table_dir.glob("part-*")), stale_task_dir / "part-leftover.parquet"
        )
        append_table(sales(spark, A={2: 5}), str(table_dir))
        assert column(read_table(spark, str(table_dir)), "units_sold") == [1, 5]


class TestScratch:
    def session(self, master):
        checkpoint_dirs = []
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf={}, sparkContext=context), checkpoint_dirs

    def test_materialize_writes_to_checkpoint_dir(self, spark):
        materialized_df = scratch.materialize(sales(spark, A=[1]), "test")
        assert all(
            spark.conf.get("spark.checkpoint.dir") in path
            for path in materialized_df.inputFiles()
        )

    def test_working_scope_removes_only_its_own_temp_dirs(self, spark):
        outer_dir = scratch.create_temp_dir(spark, "outside")
        with scratch.working_scope(spark):
            inner_dir = scratch.create_temp_dir(spark, "inside")
        assert (files.exists(spark, outer_dir), files.exists(spark, inner_dir)) == (
            True,
            False,
        )

    def test_cluster_requires_checkpoint_dir(self):
        with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
            scratch.get_scratch_root(self.session("yarn")[0])

    def test_local_mode_falls_back_to_temp_dir(self):
        session, checkpoint_dirs = self.session("local[2]")
        assert [scratch.get_scratch_root(session)] == checkpoint_dirs
