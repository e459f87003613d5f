"""Every job with reference SQL returns exactly what DuckDB computes from that SQL."""

from __future__ import annotations

import os

import pytest
from helpers import assert_same_rows, duck

from reelhouse.plans import registry
from reelhouse.plans.reference_sql import jobs_with_sql, reference_sql

JOBS = jobs_with_sql()


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_job_matches_reference_sql(spark, data_root, job, scale):
    tables_dir = f"{data_root}/{scale}"
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {scale} tables")
    con = duck(tables_dir)
    df = registry.JOBS[job](spark, tables_dir)
    assert_same_rows(df, con, reference_sql(job))


def test_every_sql_file_belongs_to_a_job():
    assert set(JOBS) <= set(registry.JOBS)
