"""Plan shape and properties of the jobs on the sample data."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from zipstead import jobs


def plan(df) -> str:
    """The formatted physical plan, with scan details untruncated."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain("formatted")
        return buf.getvalue()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


CORE = [
    "appraisal_by_zip_year", "listings_by_zip_year", "sales_by_zip_year", "home_value_by_zip_year",
    "zip_metro_lookup", "us_postal_codes", "house_price_table", "zipcode_table",
]


@pytest.mark.parametrize("name", CORE)
def test_no_python_in_core_plans(spark, sf01, name):
    text = plan(getattr(jobs, name)(spark, sf01))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_appraisal_rows_are_not_shuffled_for_the_crosswalk(spark, sf01):
    text = plan(jobs.appraisal_by_zip_year(spark, sf01))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_postal_filter_reaches_the_scan(spark, sf01):
    df = jobs.us_postal_codes(spark, sf01)
    text = plan(df)
    assert "PushedFilters: [IsNotNull(country_code), EqualTo(country_code,US)]" in text
    assert "ReadSchema: struct<country_code:string,postal_code:string,place_name:string,admin_code1:string,latitude:double,longitude:double,accuracy:double>" in text


def test_tracker_scan_reads_only_used_columns(spark, sf01):
    text = plan(jobs.sales_by_zip_year(spark, sf01))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "last_updated" not in schema and "parent_metro_region" not in schema and "region:string" in schema


def test_fact_merge_adds_no_exchange(spark, sf01):
    text = plan(jobs.house_price_table(spark, sf01))
    top = text.split("Union")[0]
    assert "Exchange" not in top


def test_results_do_not_depend_on_partition_count(spark, sf01):
    def collect():
        return sorted(tuple(r) for r in jobs.house_price_table(spark, sf01).collect())

    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert len(one) == len(many)
    for a, b in zip(one, many):
        assert a[:2] == b[:2]
        assert all((x is None and y is None) or abs(x - y) <= 1e-9 * max(1.0, abs(x)) for x, y in zip(a[2:], b[2:]))


def test_fact_keys_unique_and_cover_all_sources(spark, sf01):
    t7 = jobs.house_price_table(spark, sf01)
    assert t7.count() == t7.select("zip", "year").distinct().count()
    keys = set()
    for name in ["appraisal_by_zip_year", "sales_by_zip_year", "listings_by_zip_year", "home_value_by_zip_year"]:
        keys |= {(r.zip, r.year) for r in getattr(jobs, name)(spark, sf01).select("zip", "year").collect()}
    assert keys == {(r.zip, r.year) for r in t7.select("zip", "year").collect()}


def test_zipcode_table_keeps_postal_rows(spark, sf01):
    assert jobs.zipcode_table(spark, sf01).count() == jobs.us_postal_codes(spark, sf01).count()


def test_dimension_and_summary_row_lookups_are_broadcast(spark, sf01):
    zipcodes = plan(jobs.zipcode_table(spark, sf01))
    assert "BroadcastHashJoin" in zipcodes and "SortMergeJoin" not in zipcodes
    listing = plan(jobs.listing_rows_clean(spark, sf01))
    assert "BroadcastHashJoin" in listing and "SortMergeJoin" not in listing


def test_rollups_pre_aggregate_before_the_shuffle(spark, sf01):
    for name in ["sales_by_zip_year", "listings_by_zip_year", "home_value_by_zip_year"]:
        text = plan(getattr(jobs, name)(spark, sf01))
        tree = text.split("\n\n")[0]
        shuffles = tree.count("- Exchange (")
        assert "partial_" in text and shuffles == (2 if name == "listings_by_zip_year" else 1), tree
