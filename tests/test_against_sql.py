"""Each job with a plain SQL statement beside it must return the same rows at small scale."""

import os

import pytest

from adtrail import jobs
from adtrail.sqltext import sql_files, sql_for
from tests.oracle import assert_same, duck

# Jobs whose default result is stated in a .sql file beside their code.
JOBS = {name: getattr(jobs, name) for name in sql_files() if hasattr(jobs, name)}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") if request.param == "odd" else path
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not found")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, folder, con, name):
    assert_same(JOBS[name](spark, folder), con, sql_for(name))
