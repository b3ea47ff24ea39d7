"""The command line: job listing and the daily snapshot's exit status."""

from __future__ import annotations

from pyspark.sql import functions as F

from venuelake.__main__ import main
from venuelake.plans import gold


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "clubs_by_city:" in out and "daily_snapshot_run:" in out


def test_daily_snapshot_exit_status_follows_the_data_tests(spark, sf0001, tmp_path):
    tests = gold.gold_data_tests(spark, sf0001)
    by_day = tests.groupBy("run_date").agg(F.count_if(~F.col("passed")).alias("failed")).collect()
    passing = sorted(r.run_date for r in by_day if r.failed == 0)
    failing = sorted(r.run_date for r in by_day if r.failed > 0)
    if passing:
        args = ["daily-snapshot", sf0001, str(tmp_path / "ok"), "--run-date", passing[0].isoformat(),
                "--database", "cli_ok"]
        assert main(args) == 0
    if failing:
        args = ["daily-snapshot", sf0001, str(tmp_path / "bad"), "--run-date", failing[0].isoformat(),
                "--database", "cli_bad"]
        assert main(args) == 1
    assert passing or failing
