"""Every exact job equals its DuckDB statement on the sample data folders."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_connection
from zipstead import jobs
from zipstead.plans.expected_sql import BY_JOB


@pytest.fixture(scope="module")
def duck01(sf01):
    return duck_connection(sf01)


@pytest.fixture(scope="module")
def duck001(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_sql_sf001(spark, sf001, duck001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck001, BY_JOB[name])


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_sql_sf01(spark, sf01, duck01, name):
    assert_same_rows(getattr(jobs, name)(spark, sf01), duck01, BY_JOB[name])
