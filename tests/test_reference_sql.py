"""The main jobs against their DuckDB reference SQL on the shared sf0.001 tables."""

import os

import pytest

from compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark
from ontograde.plans import jobs, report_jobs
from ontograde.plans.reference_sql import REFERENCE_SQL, reference_sql


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def con(tables):
    return duckdb_over(tables)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, tables, con, name):
    fn = getattr(jobs, name, None) or getattr(report_jobs, name)
    df = fn(spark, tables)
    got = rows_of_spark(df)
    want = rows_of_duckdb(con, reference_sql(name, jobs.EXAMPLE_BATCH), df.columns)
    assert got == want, diff(got, want)
