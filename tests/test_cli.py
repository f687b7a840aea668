"""The command line lists jobs and runs one."""

from __future__ import annotations

from salesmart.__main__ import job_names, main
from tests.conftest import data_dir


def test_lists_jobs(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "top_sales_months" in listed and "build_star_schema" in listed and listed == job_names()


def test_runs_a_job_to_a_new_folder(spark, tmp_path):
    target = str(tmp_path / "out")
    assert main(["stores_by_country", data_dir("sf0.001"), "--output", target]) == 0
    assert spark.read.parquet(target).count() == 3
