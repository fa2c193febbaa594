"""The command-line runner lists jobs and writes a job's result."""

import os

from tailpipe.__main__ import available_jobs, main


def test_jobs_are_listed(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "temporal_summary:" in listed and "workbook_quarantine:" in listed
    assert "temporal_summary" in available_jobs()


def test_run_writes_result(spark, data_root, scratch):
    out = os.path.join(scratch, "temporal")
    assert main(["temporal_summary", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["year", "pollutant", "sum", "mean", "std"]
