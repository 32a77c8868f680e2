"""Single steps of the pipelines as standalone jobs over whole sources.

Each returns the intermediate table that one operator produces at the point
where a pipeline applies it, which is how a step is inspected on its own.
The remaining operators are the main step of a job of :mod:`zipstead.jobs`:
keep-first (``first_tract_mapping``), unpivot (``home_values_long``), pivot
(``appraisal_pivot_by_tract``), yearly rollup (``sales_by_zip_year``), row
dedup (``distinct_tracker_rows``), N-way outer join (``house_price_table``),
lookup join (``zipcode_table``) and file names (``manifest_file_names``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipstead import operators as ops
from zipstead.functions import guarded, missing_as_null, parse_year_month, to_long_strict, year_of
from zipstead.plans import appraisal, home_values, sales
from zipstead.plans.listings import without_summary_rows
from zipstead.schemas import (
    APPRAISAL_SERIES,
    APPRAISAL_SERIES_CODES,
    LISTING_COLUMNS,
    LISTING_MEASURE_INPUTS,
    LISTING_ROLLUP,
)
from zipstead.sinks.storage import saved
from zipstead.sources.tables import FILE, POS, LandingFolder

# The dropped metadata columns of the home value index (the kept identifiers
# are the ZIP, city, metro and county).
HOME_VALUE_METADATA = ["RegionID", "SizeRank", "StateName", "State", "RegionType"]
US_POSTAL_KEPT = ["postal_code", "place_name", "admin_code1", "latitude", "longitude", "accuracy"]
US_POSTAL_NAMES = ["zip", "city", "state", "latitude", "longitude", "accuracy"]


def _src(spark: SparkSession, source_dir: str) -> LandingFolder:
    return LandingFolder(spark, source_dir)


def select_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing rows reduced to the month, the postal code and the thirteen used measures."""
    listings = _src(spark, source_dir).listings
    return ops.select_columns(listings, ["month_date_yyyymm", "postal_code", *LISTING_MEASURE_INPUTS])


def exclude_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The home value index without its five metadata columns."""
    return ops.exclude_columns(_src(spark, source_dir).home_values, HOME_VALUE_METADATA)


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """US postal rows, six kept columns renamed by position (ZIP still as text)."""
    us = ops.filter_equals(_src(spark, source_dir).postal, {"country_code": "US"})
    return ops.rename_columns(ops.select_columns(us, US_POSTAL_KEPT), US_POSTAL_NAMES)


def drop_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appraisal rows that have a value (null and NaN are missing)."""
    uad = _src(spark, source_dir).appraisals
    return ops.drop_nulls(uad.withColumn("VALUE", missing_as_null("VALUE")), ["VALUE"])


def filter_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appraisal rows of the five used series, matched exactly."""
    return ops.filter_in(_src(spark, source_dir).appraisals, "SERIESID", APPRAISAL_SERIES_CODES)


def filter_equals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appraisal COUNT rows of purpose 'Both', matched exactly."""
    return ops.filter_equals(_src(spark, source_dir).appraisals, {"PURPOSE": "Both", "SERIESID": "COUNT"})


def drop_footer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw listing rows without each delivered file's last row, as text and numbers."""
    rows = without_summary_rows(_src(spark, source_dir).listings)
    return rows.drop(ops.KEPT, FILE, POS)


def crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appraisal rows mapped to their 2010 tract through the first listed relationship row."""
    s = _src(spark, source_dir)
    uad = s.appraisals.select("SERIESID", "PURPOSE", "TRACT", "YEAR", "VALUE")
    mapped = ops.crosswalk(uad, s.tract_map, "TRACT", "GEOID_TRACT_20", "GEOID_TRACT_10", "line_no")
    return mapped.select("SERIESID", "PURPOSE", "TRACT", "YEAR", "VALUE", "GEOID_TRACT_10")


def _series_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    rows = appraisal.appraisal_zip_long(s.appraisals, s.tract_map, s.tract_zip)
    return ops.filter_equals(rows, {"PURPOSE": "Both"}).withColumnRenamed("YEAR", "year")


def group_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of the COUNT values per ZIP and year."""
    rows = ops.filter_equals(_series_rows(spark, source_dir), {"SERIESID": "COUNT"})
    return ops.group_sum(rows, ["zip", "year"], "VALUE", "VALUE_count")


def group_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unweighted mean of the MEAN values per ZIP and year."""
    rows = ops.filter_equals(_series_rows(spark, source_dir), {"SERIESID": "MEAN"})
    return ops.group_mean(rows, ["zip", "year"], "VALUE", "VALUE_mean")


def left_join_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ZIP-year appraisal table as five per-series tables left-joined to the COUNT table.

    Same result as ``appraisal_by_zip_year``, which needs no joins.  The
    statistics are summed up once and stored; each table is a part of them.
    """
    grouped = _series_rows(spark, source_dir).where(F.col("year").isNotNull()).groupBy("zip", "year", "SERIESID").agg(
        F.sum("VALUE").alias("sum"), F.avg("VALUE").alias("mean")
    )
    stored = saved(grouped, "appraisal-series")
    tables = [
        ops.filter_equals(stored, {"SERIESID": code}).select("zip", "year", F.col(how).alias(out))
        for code, how, out in APPRAISAL_SERIES
    ]
    return ops.left_join_all(tables, ["zip", "year"])


def harmonize_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The listing rollup grouped under its delivered key names, then given the keys zip and year."""
    rows = without_summary_rows(_src(spark, source_dir).listings)
    kept = F.col(ops.KEPT)
    typed = rows.select(
        guarded(kept, to_long_strict("postal_code", "listing postal_code is not an integer")).alias("postal_code"),
        guarded(kept, year_of(parse_year_month("month_date_yyyymm"))).alias("month_date_yyyymm"),
        *[missing_as_null(c).alias(c) for c in LISTING_MEASURE_INPUTS],
    )
    grouped = ops.grouped_rollup(typed, ["postal_code", "month_date_yyyymm"], LISTING_ROLLUP, keys_never_null=True)
    return ops.harmonize_keys(grouped, {"postal_code": "zip", "month_date_yyyymm": "year"}).select(
        "zip", "year", *LISTING_COLUMNS
    )


def suffix_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ZIP-year sales table with its measures tagged _redfin."""
    return ops.suffix_columns(sales.sales_by_zip_year(_src(spark, source_dir).tracker), "_redfin", ["zip", "year"])


def group_mean_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of every numeric column of the long home values per ZIP and year; text columns drop out."""
    long = home_values.home_values_long(_src(spark, source_dir).home_values).where(F.col("zip").isNotNull())
    return ops.group_mean_numeric(long.withColumn("year", year_of("date")).drop("date"), ["zip", "year"])


def sort_by_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table in (zip, year) order."""
    from zipstead import jobs

    return ops.sort_by_keys(jobs.house_price_table(spark, source_dir), ["zip", "year"])
