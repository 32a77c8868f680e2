"""Delivered files: headers, part files, strict values, fetching before reading."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import types as T

from zipstead import jobs
from zipstead.functions import parse_date, to_long_strict
from zipstead.sources.tables import LandingFolder, stage_delivered

PAIR = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.DoubleType())])


def test_part_files_of_one_delivery_lose_one_row(spark, scratch, sf001):
    whole = LandingFolder(spark, sf001).listings
    rows = spark.read.parquet(f"{sf001}/listing_metrics.parquet").coalesce(1)
    rows.write.option("maxRecordsPerFile", rows.count() // 8).parquet(f"{scratch}/parts/listing_metrics.parquet")
    stage_delivered(whole.repartition(9), f"{scratch}/staged", "listing_metrics")
    want = sorted(map(str, jobs.listings_by_zip_year(spark, sf001).collect()))
    for folder in ("parts", "staged"):
        assert len([f for f in os.listdir(f"{scratch}/{folder}/listing_metrics.parquet") if f.startswith("part")]) >= 8
        rows = jobs.listing_rows_clean(spark, f"{scratch}/{folder}")
        assert rows.count() == whole.count() - 1
    assert sorted(map(str, jobs.listings_by_zip_year(spark, f"{scratch}/parts").collect())) == want


@pytest.mark.parametrize("parts", [1, 3])
def test_each_of_several_deliveries_in_one_dataset_loses_its_summary_row(spark, scratch, parts):
    # Made-up rows of two deliveries.
    rows = [("202401", "00601", 1.0), ("Total", None, None), ("202401", "00602", 2.0), ("202402", "00602", 3.0), ("Total", None, None)]
    table = spark.createDataFrame(rows, "month_date_yyyymm string, postal_code string, median_listing_price double").coalesce(1)
    table.write.option("maxRecordsPerFile", -(-len(rows) // parts)).parquet(f"{scratch}/listing_metrics.parquet")
    got = sorted((r.zip, r.month.month, r.median_listing_price) for r in jobs.listing_rows_clean(spark, scratch).collect())
    assert got == [(601, 1, 1.0), (602, 1, 2.0), (602, 2, 3.0)]


def test_strict_dates_and_integers(spark):
    one = lambda value, parse: spark.createDataFrame([(value,)], "v string").select(parse("v")).first()[0]
    assert one("601.0", to_long_strict) == 601 and str(one("2021-03-31", parse_date)) == "2021-03-31"
    for value, parse in (("2021", parse_date), ("2021-03-31 junk", parse_date), ("601.5", to_long_strict), ("6 1", to_long_strict)):
        with pytest.raises(Exception, match="not a"):
            one(value, parse)


def test_planning_starts_no_job(spark, sf001):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "planning")
    for name in ("appraisal_by_zip_year", "house_price_table", "zipcode_table", "latest_price_per_zip"):
        before = len(tracker.getJobIdsForGroup("planning"))
        getattr(jobs, name)(spark, sf001)
        assert len(tracker.getJobIdsForGroup("planning")) - before <= 12, name  # file footers only
