"""The command-line entry point."""

from __future__ import annotations

from fieldforce.__main__ import available_jobs, main
from tests.conftest import data_root


def test_lists_every_job_with_a_description(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(available_jobs())
    assert all(len(line.split(maxsplit=1)) == 2 for line in out)


def test_runs_a_job_and_writes_its_result(spark, tmp_path):
    out = str(tmp_path / "summary")
    assert main(["segment_summary", str(data_root() / "sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["hcp_segment", "hcp_count", "total_revenue"]
    assert written.count() == 3
