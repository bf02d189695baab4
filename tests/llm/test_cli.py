import pytest

from shelfcast.llm.cli import JOBS, main
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import documents


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())


def test_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    documents(spark, ["Released under the MIT License.", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_path = str(tmp_path / "licenses")
    argv = ["document_licenses", "--data", str(tmp_path), "--output", output_path]
    assert (main(argv), main(argv)) == (0, 1)
    assert collect_sorted_tuples(
        spark.read.parquet(output_path), "doc_id", "labels"
    ) == [(0, "mit"), (1, "")]


@pytest.mark.usefixtures("spark")
def test_reports_missing_input_table(tmp_path, capsys):
    assert main(["archived_pages", "--data", str(tmp_path)]) == 1
    assert "pages.parquet does not exist" in capsys.readouterr().err
