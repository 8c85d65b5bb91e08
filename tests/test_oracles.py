"""Queries whose result SQL can state, checked against DuckDB over the same tables."""

import pytest

from weatherlake.oracles import ORACLE_SQL
from weatherlake.plans import analysis_jobs, snapshot_jobs

from compare import assert_same, duck, rows, spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_oracle(spark, data_dir, name, folder):
    lake_dir = str(data_dir / folder)
    jobs = snapshot_jobs if hasattr(snapshot_jobs, name) else analysis_jobs
    result = getattr(jobs, name)(spark, lake_dir)
    expected = duck(lake_dir, ORACLE_SQL[name])
    assert_same(spark_rows(result), rows(expected, list(result.columns)))
