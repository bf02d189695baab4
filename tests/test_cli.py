from shelfcast.cli import main
from shelfcast.queries.catalog import get_all_queries
from shelfcast.streaming.forecasts import MovingAverage
from tests.builders import sales, collect_sorted_tuples


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_queries())
    assert all(len(line.split()) > 4 for line in lines)


def test_series_lookup_writes_output_and_fails_if_path_exists(spark, awkward, tmp_path):
    output_path = str(tmp_path / "result")
    series_args = ["--item", "é", "--store", "NR_1"]
    command = [
        "query",
        "planner_series_lookup",
        "--data",
        awkward,
        *series_args,
        "--output",
        output_path,
    ]
    assert main(command) == 0
    assert (
        collect_sorted_tuples(spark.read.parquet(output_path), "item_id", "store_id")
        == [("é", "NR_1")] * 90
    )
    assert main(command) == 1


def test_query_rejects_unsupported_option(awkward, caplog):
    assert main(["query", "operational_kpis", "--data", awkward, "--item", "A"]) == 1
    assert "does not take --item" in caplog.text


def test_stream_resumes_after_restart(spark, tmp_path):
    (tmp_path / "settings.toml").write_text(f'[paths]\nprocessed = "{tmp_path}"')
    settings_path = str(tmp_path / "settings.toml")
    landing_path = str(tmp_path / "landing")
    for batch in ({1: 2, 2: 4}, {2: 4, 3: 9}):
        sales(spark, A=batch).write.mode("append").parquet(landing_path)
        assert (
            main(
                [
                    "stream",
                    "moving_average",
                    "--settings",
                    settings_path,
                    "--source",
                    landing_path,
                ]
            )
            == 0
        )
    latest_df = MovingAverage(
        spark, str(tmp_path / "streams" / "moving_average")
    ).result()
    assert collect_sorted_tuples(latest_df, "n_days", "predicted_units") == [(3, 5)]
