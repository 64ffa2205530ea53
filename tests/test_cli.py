"""The command-line runner finds every job and runs one."""

import os

from tests.conftest import data_root
from tickerlake.__main__ import job_names, main


def test_lists_jobs(capsys):
    names = job_names()
    assert "last_quotes" in names and "stream_ingest" in names and "job_root" not in names
    assert len(names) >= 66
    main(["--list"])
    assert capsys.readouterr().out.split() == names


def test_runs_a_job(spark, scratch_dir):
    out = os.path.join(scratch_dir, "cli_heatmap")
    main(["heatmap_change_10min", os.path.join(data_root(), "sf0.001"), "--out", out])
    assert spark.read.parquet(out).columns == ["symbol", "change_percent_10min"]


def test_every_statement_names_a_documented_job():
    from tickerlake.plans import jobs
    from tickerlake.plans.oracles import oracle_queries

    names = set(job_names())
    assert set(oracle_queries()) <= names
    assert all((getattr(jobs, n).__doc__ or "").strip() for n in names)
