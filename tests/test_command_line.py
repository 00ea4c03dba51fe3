"""The command-line runner lists the jobs and saves a job's result."""

from __future__ import annotations

import tempfile

from stationflow.__main__ import available, main


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = {line.split(":", 1)[0] for line in capsys.readouterr().out.splitlines()}
    assert {"city_statistics", "analytics_refresh", "continuous_landing", "observation_pages"} <= listed
    assert listed == set(available())


def test_a_job_runs_and_saves(spark, sf0001):
    out = tempfile.mkdtemp(prefix="stationflow-cli-") + "/result"
    assert main(["city_statistics", sf0001, out, "--as-of", "2025-04-01T00:00:00", "--format", "parquet"]) == 0
    saved = spark.read.parquet(out)
    assert saved.count() > 0 and "computation_time" in saved.columns
