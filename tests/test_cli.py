"""The command line lists reports and runs one over a tables folder."""

from __future__ import annotations

from varejo.__main__ import catalogue, main


def test_catalogue_holds_reports_and_jobs():
    names = set(catalogue())
    assert {"sales_by_line_month", "post_search", "refresh_all_summaries", "workbook_folder_ingest"} <= names


def test_run_writes_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    assert main(["run", "top_line_of_month", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["LINHA", "ANO", "MES", "QTD_VENDA"]


def test_unknown_report(capsys):
    assert main(["run", "no_such_report", "/nowhere"]) == 2


def test_run_with_parameters(spark, sf001, tmp_path):
    out = str(tmp_path / "newest")
    assert main(["run", "post_search_newest", sf001, "--param", "n=5", "--param", "lang=pt", "--out", out]) == 0
    assert spark.read.parquet(out).count() <= 5
    assert main(["run", "post_search_newest", sf001, "--param", "colour=blue"]) == 2
