"""The job catalog and the command-line runner."""

from __future__ import annotations

import inspect

from quarry.__main__ import main
from quarry.plans.catalog import JOBS


def test_every_job_takes_spark_and_a_tables_folder():
    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "base_dir"], name


def test_runner_lists_jobs(capsys):
    assert main(["--list"]) == 0
    assert set(capsys.readouterr().out.split()) == set(JOBS)
