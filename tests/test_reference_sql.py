"""Every job with reference SQL returns exactly the rows the SQL states,
on a regular snapshot and on the small one full of nulls and repeats."""

import os

import pytest

from oracle import assert_same, duck
from tidemark.plans import analytics, lake, sql

JOBS = {name: getattr(analytics, name, None) or getattr(lake, name, None) for name in sql.names()}
JOBS = {k: v for k, v in JOBS.items() if v is not None}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def snapshot(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, snapshot, name):
    path, con = snapshot
    assert_same(JOBS[name](spark, path), con, sql.load(name))
