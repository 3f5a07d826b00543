"""Every fully determined job equals its reference SQL, run by DuckDB on the same tables."""

import pytest

from claimlab.plans import jobs
from claimlab.plans.reference_sql import REFERENCE_SQL
from claimlab.streaming import jobs as stream_jobs
from compare import duckdb_rows, rows_of


def _job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    got = rows_of(_job(name)(spark, folder).collect())
    want = duckdb_rows(folder, REFERENCE_SQL[name])
    assert len(got) == len(want)
    assert got == want
