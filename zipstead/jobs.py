"""Job entry points: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a landing folder holding the raw sources as Parquet, one
dataset per source named after it (see :mod:`zipstead.sources.tables`).
Jobs build lazy plans; nothing runs until the caller writes or collects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zipstead.plans import (
    analytics, appraisal, approximate, fact, home_value_history, home_values, listings, postal, quality, sales,
)
from zipstead.plans import landing as landing_plans
from zipstead.sources.tables import LandingFolder


def _src(spark: SparkSession, source_dir: str) -> LandingFolder:
    return LandingFolder(spark, source_dir)


# --- the four price sources and the ZIP dimension -------------------------


def appraisal_by_zip_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appraisal statistics per ZIP and year (purpose 'Both'): COUNT summed, MEAN/MEDIAN/P25/P75 averaged, tracts mapped by first-listed crosswalk rows."""
    s = _src(spark, source_dir)
    return appraisal.appraisal_by_zip_year(s.appraisals, s.tract_map, s.tract_zip)


def listings_by_zip_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing metrics per ZIP and year without each file's summary row: counts summed, prices and ratios averaged."""
    return listings.listings_by_zip_year(_src(spark, source_dir).listings)


def sales_by_zip_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales tracker per ZIP and year, property types, durations and revisions pooled."""
    return sales.sales_by_zip_year(_src(spark, source_dir).tracker)


def home_value_by_zip_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of the monthly home value index per ZIP and calendar year."""
    return home_values.home_value_by_zip_year(_src(spark, source_dir).home_values)


def zip_metro_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """City, metro, county and first observation of each ZIP, from its first-ranked index row with a value."""
    return home_values.zip_metro_lookup(_src(spark, source_dir).home_values)


def us_postal_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """US rows of the world postal code file as zip, city, state, coordinates and accuracy."""
    return postal.us_postal_codes(_src(spark, source_dir).postal)


def house_price_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table: the four sources side by side, one row per (zip, year) found in any of them."""
    s = _src(spark, source_dir)
    return fact.house_price_table(
        appraisal.appraisal_by_zip_year(s.appraisals, s.tract_map, s.tract_zip),
        sales.sales_by_zip_year(s.tracker),
        listings.listings_by_zip_year(s.listings),
        home_values.home_value_by_zip_year(s.home_values),
    )


def zipcode_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ZIP dimension: every US postal record with metro and county from the home value lookup."""
    s = _src(spark, source_dir)
    hvi = s.home_values
    return fact.zipcode_table(
        postal.us_postal_codes(s.postal), home_values.zip_metro_lookup(hvi)
    )


# --- crosswalk and row-level building blocks ------------------------------


def first_tract_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each 2020 tract's first listed relationship row, so the crosswalk becomes many-to-one."""
    return appraisal.first_tract_mapping(_src(spark, source_dir).tract_map)


def first_zip_per_tract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each 2010 tract's first listed crosswalk row, even when its ZIP is null."""
    return appraisal.first_zip_per_tract(_src(spark, source_dir).tract_zip)


def tract20_to_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    """2020 tracts mapped all the way to one ZIP through their 2010 tract."""
    s = _src(spark, source_dir)
    return appraisal.tract20_to_zip(s.tract_map, s.tract_zip)


def appraisal_zip_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appraisal rows of the five used series tagged with their tracts and ZIP, before any aggregation."""
    s = _src(spark, source_dir)
    return appraisal.appraisal_zip_long(s.appraisals, s.tract_map, s.tract_zip)


def appraisal_pivot_by_tract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appraisal statistics pivoted per 2020 tract and year, without ZIP mapping."""
    return appraisal.appraisal_pivot_by_tract(_src(spark, source_dir).appraisals)


def appraisal_by_zip_year_purpose(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appraisal statistics per ZIP, year and loan purpose, to compare purchase and refinance."""
    s = _src(spark, source_dir)
    return appraisal.appraisal_by_zip_year_purpose(s.appraisals, s.tract_map, s.tract_zip)


def home_values_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide home value index as one row per ZIP row and month with a value."""
    return home_values.home_values_long(_src(spark, source_dir).home_values)


def listing_rows_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing rows without summary rows, with integer ZIP and month date, safe to filter and join."""
    return listings.listing_rows_clean(_src(spark, source_dir).listings)


def tracker_rows_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracker rows with the ZIP parsed from the region text and the period end as a date."""
    return sales.tracker_rows_clean(_src(spark, source_dir).tracker)


def distinct_tracker_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tracker without rows delivered twice."""
    return sales.distinct_tracker_rows(_src(spark, source_dir).tracker)


def sales_by_zip_type_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales tracker per ZIP, property type and year."""
    return sales.sales_by_zip_type_year(_src(spark, source_dir).tracker)


def sales_by_zip_duration_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales tracker per ZIP, period duration and year, since pooled durations overlap."""
    return sales.sales_by_zip_duration_year(_src(spark, source_dir).tracker)


def zipcode_dimension_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ZIP dimension reduced to one row per ZIP, for joins that need a unique key."""
    return fact.zipcode_dimension_unique(zipcode_table(spark, source_dir))


def manifest_file_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target file name and path of every manifest entry."""
    return landing_plans.manifest_file_names(_src(spark, source_dir).manifest)


def pending_downloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest entries whose target file has not landed yet."""
    s = _src(spark, source_dir)
    return landing_plans.pending_downloads(s.manifest, s.landed)


# --- analyses over the built tables ---------------------------------------


def source_coverage_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, the fact table's ZIPs and how many each price source covers."""
    return analytics.source_coverage_by_year(house_price_table(spark, source_dir))


def state_year_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per state and year: ZIPs reporting, mean median sale price, homes sold."""
    s = _src(spark, source_dir)
    return analytics.state_year_sales_summary(postal.us_postal_codes(s.postal), sales.sales_by_zip_year(s.tracker))


def metro_year_home_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean yearly home value per metro area."""
    hvi = _src(spark, source_dir).home_values
    return analytics.metro_year_home_value(
        home_values.home_value_by_zip_year(hvi), home_values.zip_metro_lookup(hvi)
    )


def appraisal_to_index_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean appraised value over the home value index, where both exist."""
    return analytics.appraisal_to_index_ratio(house_price_table(spark, source_dir))


def sale_to_list_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean median sale price over mean median listing price, where both report."""
    return analytics.sale_to_list_gap(house_price_table(spark, source_dir))


def home_value_yoy_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year change of each ZIP's yearly home value."""
    return analytics.home_value_yoy_change(home_value_by_zip_year(spark, source_dir))


def top_appreciating_zips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty ZIPs whose home value grew most from 2019 to 2024."""
    return analytics.top_appreciating_zips(home_value_by_zip_year(spark, source_dir))


def latest_price_per_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ZIP's latest yearly home value and its metro."""
    hvi = _src(spark, source_dir).home_values
    return analytics.latest_price_per_zip(
        home_values.home_value_by_zip_year(hvi), home_values.zip_metro_lookup(hvi)
    )


def appraisal_by_zip_year_weighted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appraisal statistics per ZIP and year, each tract split over its ZIPs by residential share."""
    s = _src(spark, source_dir)
    return appraisal.appraisal_by_zip_year_weighted(s.appraisals, s.tract_map, s.tract_zip)


def home_value_worst_fall(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deepest fall of home values in each ZIP, with its peak, trough and recovery."""
    return home_value_history.home_value_worst_fall(_src(spark, source_dir).home_values)


def metro_home_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly home price index per metro area that new ZIPs do not move."""
    return home_value_history.metro_home_price_index(_src(spark, source_dir).home_values)


def home_value_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast of each ZIP's 2024 home value from the years before, beside the actual value."""
    return home_value_history.home_value_forecast(_src(spark, source_dir).home_values)


def home_value_filled_by_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly home value of every US ZIP, missing ones taken from the nearest ZIPs."""
    s = _src(spark, source_dir)
    return home_value_history.home_value_filled_by_neighbours(s.home_values, postal.us_postal_codes(s.postal))


def sales_revision_after_year_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each ZIP's yearly sales figures changed after the year had closed."""
    return sales.sales_revision_after_year_end(_src(spark, source_dir).tracker)


def price_source_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each two price sources agree on which ZIPs are dear, per year."""
    return analytics.price_source_agreement(house_price_table(spark, source_dir))


# --- data quality reports -------------------------------------------------


def appraisal_drop_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many appraisal rows survive each step of the ZIP-year build."""
    s = _src(spark, source_dir)
    return appraisal.appraisal_drop_report(s.appraisals, s.tract_map, s.tract_zip)


def crosswalk_fanout_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How one-to-many each crosswalk is and how many keys lose their first mapping."""
    s = _src(spark, source_dir)
    return appraisal.crosswalk_fanout_report(s.tract_map, s.tract_zip)


def repeated_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows delivered more than once in each raw source."""
    s = _src(spark, source_dir)
    return quality.repeated_row_counts({n: s.stored(n) for n in quality.RAW_TABLES})


def source_key_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing and checked rows of every key and date check, before the casts that would abort a build."""
    s = _src(spark, source_dir)
    return quality.source_key_validation(
        listings=s.listings, tracker=s.tracker, postal=s.postal,
        appraisals=s.appraisals, tract_map=s.tract_map, tract_zip=s.tract_zip,
    )


def tracker_update_lag_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late tracker rows arrive, per period year."""
    return sales.tracker_update_lag_by_year(_src(spark, source_dir).tracker)


def home_value_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per index row, the span of months with values and the months missing inside it."""
    return home_values.home_value_gap_report(_src(spark, source_dir).home_values)


# --- approximate answers for the full-scale raw tables ---------------------


def approx_zip_count_by_source_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct reporting ZIPs per source and year, cheap at full scale."""
    s = _src(spark, source_dir)
    return approximate.approx_zip_count_by_source_year(s.listings, s.tracker, s.home_values)


def approx_sale_price_quantiles_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of median sale prices per state and year."""
    return approximate.approx_sale_price_quantiles_by_state(_src(spark, source_dir).tracker)


def heavy_hitter_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions holding at least 1% of the tracker's rows, to plan for key skew."""
    return approximate.heavy_hitter_regions(_src(spark, source_dir).tracker)
