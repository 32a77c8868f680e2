"""The odd sample (nulls, repeated rows and keys) against the expected SQL and the failure rules."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_connection
from zipstead import jobs
from zipstead.plans.expected_sql import BY_JOB

# Jobs that read listing rows must fail on the odd sample: it holds listing rows with
# a null postal code before each file's last row, which the strict ZIP cast rejects.
FAILING = {
    "listings_by_zip_year", "listing_rows_clean", "house_price_table", "source_coverage_by_year",
    "appraisal_to_index_ratio", "sale_to_list_gap", "price_source_agreement",
}


@pytest.fixture(scope="module")
def odd(data_dir):
    return str(data_dir / "odd")


@pytest.fixture(scope="module")
def duck(odd):
    return duck_connection(odd)


@pytest.mark.parametrize("name", sorted(set(BY_JOB) - FAILING))
def test_odd_sample_matches_sql(spark, odd, duck, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), duck, BY_JOB[name])


@pytest.mark.parametrize("name", sorted(FAILING))
def test_odd_listing_rows_fail_the_job(spark, odd, name):
    with pytest.raises(Exception, match="postal_code"):
        getattr(jobs, name)(spark, odd).collect()
