"""Every job that has a SQL statement returns what DuckDB computes from that SQL.

Both engines read the same stored tables; the jobs run on Spark, the SQL on
DuckDB, and the results must be equal as multisets (in order where the job
sorts).
"""

import os

import pytest

from tests.compare import diff_rows, duckdb_rows, spark_rows
from tests.conftest import data_root
from tickerlake.plans import jobs
from tickerlake.plans.oracles import oracle_queries

ORACLES = oracle_queries()
ORDERED = {"sort_output"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    got = spark_rows(getattr(jobs, name)(spark, data_dir))
    want = duckdb_rows(ORACLES[name], data_dir)
    problems = diff_rows(got, want, ordered=name in ORDERED)
    assert not problems, f"{name} on {folder}: " + "; ".join(problems)
