"""Every pipeline step job equals its DuckDB statement on a sample folder."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_connection
from zipstead.plans import steps
from zipstead.plans.expected_sql import BY_STEP


@pytest.fixture(scope="module")
def duck(sf01):
    return duck_connection(sf01)


@pytest.mark.parametrize("name", sorted(BY_STEP))
def test_step_matches_sql(spark, sf01, duck, name):
    assert_same_rows(getattr(steps, name)(spark, sf01), duck, BY_STEP[name])


def test_sorted_fact_table_is_in_key_order(spark, sf01):
    keys = [(r.zip, r.year) for r in steps.sort_by_keys(spark, sf01).select("zip", "year").collect()]
    assert keys == sorted(keys)
