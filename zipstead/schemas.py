"""Declared schemas and measure specifications of the housing sources.

Raw inputs are read with these schemas so that a file never changes a type
by what it happens to contain, and so that Parquet scans read only the
columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


APPRAISAL_STATS = struct(
    ("SERIESID", S), ("SERIES", S), ("PURPOSE", S), ("TRACT", L), ("YEAR", L),
    ("VALUE", D), ("SUPPRESSED", S), ("GEOLEVEL", S),
)

TRACT_RELATIONSHIP = struct(
    ("OID_TRACT_20", L), ("GEOID_TRACT_20", L), ("NAMELSAD_TRACT_20", S),
    ("AREALAND_TRACT_20", L), ("AREAWATER_TRACT_20", L), ("MTFCC_TRACT_20", S),
    ("FUNCSTAT_TRACT_20", S), ("OID_TRACT_10", L), ("GEOID_TRACT_10", L),
    ("NAMELSAD_TRACT_10", S), ("AREALAND_TRACT_10", L), ("AREALAND_PART", L),
    ("AREAWATER_PART", L), ("line_no", L),
)

TRACT_ZIP_CROSSWALK = struct(
    ("tract", L), ("zip", L), ("usps_zip_pref_city", S), ("usps_zip_pref_state", S),
    ("res_ratio", D), ("bus_ratio", D), ("oth_ratio", D), ("tot_ratio", D), ("line_no", L),
)

# Listing measures as delivered, in the order the rollup uses them.
LISTING_MEASURE_INPUTS = [
    "median_listing_price", "average_listing_price", "active_listing_count",
    "median_days_on_market", "new_listing_count", "price_increased_count",
    "price_reduced_count", "pending_listing_count", "median_listing_price_per_square_foot",
    "median_square_feet", "total_listing_count", "pending_ratio", "quality_flag",
]

LISTING_METRICS_USED = struct(
    ("month_date_yyyymm", S), ("postal_code", S), ("zip_name", S),
    *[(c, D) for c in LISTING_MEASURE_INPUTS],
)

TRACKER_MEASURES = [
    "median_sale_price", "median_list_price", "median_ppsf", "homes_sold",
    "pending_sales", "new_listings", "inventory", "avg_sale_to_list",
]

MARKET_TRACKER = struct(
    ("period_begin", S), ("period_end", S), ("period_duration", L), ("region_type", S),
    ("region_type_id", L), ("table_id", L), ("is_seasonally_adjusted", B), ("region", S),
    ("city", S), ("state", S), ("state_code", S), ("property_type", S),
    ("property_type_id", L), ("median_sale_price", D), ("median_sale_price_mom", D),
    ("median_sale_price_yoy", D), ("median_list_price", D), ("median_list_price_mom", D),
    ("median_ppsf", D), ("median_list_ppsf", D), ("homes_sold", D), ("homes_sold_mom", D),
    ("pending_sales", D), ("new_listings", D), ("inventory", D), ("months_of_supply", D),
    ("median_dom", D), ("avg_sale_to_list", D), ("sold_above_list", D), ("price_drops", D),
    ("off_market_in_two_weeks", D), ("parent_metro_region", S),
    ("parent_metro_region_metro_code", S), ("last_updated", T.TimestampType()),
)

# The identifying columns of the wide home value index; every other column
# holds one month of values and is discovered from the header.
HOME_VALUE_ID_COLUMNS = [
    "RegionID", "SizeRank", "RegionName", "RegionType", "StateName", "State",
    "City", "Metro", "CountyName",
]
HOME_VALUE_IDS = struct(
    ("RegionID", L), ("SizeRank", L), ("RegionName", L), ("RegionType", S),
    ("StateName", S), ("State", S), ("City", S), ("Metro", S), ("CountyName", S),
)

# The world postal code file has no header; its twelve columns are named by position.
POSTAL_COLUMNS = [
    "country_code", "postal_code", "place_name", "admin_name1", "admin_code1",
    "admin_name2", "admin_code2", "admin_name3", "admin_code3",
    "latitude", "longitude", "accuracy",
]
POSTAL_CODES = struct(*[(c, S) for c in POSTAL_COLUMNS[:9]], *[(c, D) for c in POSTAL_COLUMNS[9:]])

SOURCE_MANIFEST = struct(
    ("entry_id", L), ("section", S), ("option", S), ("url", S), ("folder", S), ("fname", S),
)

LANDED_FILES = struct(
    ("path", S), ("folder", S), ("fname", S), ("size_bytes", L),
    ("modified_at", T.TimestampType()),
)

RAW_SCHEMAS = {
    "appraisal_stats": APPRAISAL_STATS,
    "tract_relationship": TRACT_RELATIONSHIP,
    "tract_zip_crosswalk": TRACT_ZIP_CROSSWALK,
    "listing_metrics": LISTING_METRICS_USED,
    "market_tracker": MARKET_TRACKER,
    "postal_codes": POSTAL_CODES,
    "source_manifest": SOURCE_MANIFEST,
    "landed_files": LANDED_FILES,
}

# Rollup specifications: (output column, aggregate, input column).
# Counts are summed (0 when every input is missing); prices, durations and
# ratios are unweighted means (null when every input is missing).
LISTING_ROLLUP = [
    ("median_list_price", "mean", "median_listing_price"),
    ("avg_list_price", "mean", "average_listing_price"),
    ("active_list_count", "sum", "active_listing_count"),
    ("median_DOM", "mean", "median_days_on_market"),
    ("new_list_count", "sum", "new_listing_count"),
    ("price_increase_count", "sum", "price_increased_count"),
    ("price_reduced_count", "sum", "price_reduced_count"),
    ("pending_list_count", "sum", "pending_listing_count"),
    ("median_list_price_per_square_foot", "mean", "median_listing_price_per_square_foot"),
    ("median_square_feet", "mean", "median_square_feet"),
    ("total_list_count", "sum", "total_listing_count"),
    ("pending_ratio", "mean", "pending_ratio"),
]

SALES_ROLLUP = [
    ("median_sale_price", "mean", "median_sale_price"),
    ("median_list_price", "mean", "median_list_price"),
    ("median_ppsf", "mean", "median_ppsf"),
    ("homes_sold", "sum", "homes_sold"),
    ("pending_sales", "sum", "pending_sales"),
    ("new_listings", "sum", "new_listings"),
    ("inventory", "sum", "inventory"),
    ("avg_sale_to_list", "mean", "avg_sale_to_list"),
]

# Appraisal series kept for the ZIP-year table: (series code, aggregate, output column).
APPRAISAL_SERIES = [
    ("COUNT", "sum", "VALUE_count"),
    ("MEAN", "mean", "VALUE_mean"),
    ("MEDIAN", "mean", "VALUE_median"),
    ("P25", "mean", "VALUE_p25"),
    ("P75", "mean", "VALUE_p75"),
]
APPRAISAL_SERIES_CODES = [s for s, _, _ in APPRAISAL_SERIES]
APPRAISAL_ANCHOR = "COUNT"
APPRAISAL_PURPOSE = "Both"

APPRAISAL_COLUMNS = [o for _, _, o in APPRAISAL_SERIES]
SALES_COLUMNS = [o for o, _, _ in SALES_ROLLUP]
LISTING_COLUMNS = [o for o, _, _ in LISTING_ROLLUP]
HOME_VALUE_COLUMN = "zhvi_usd_dominated"

# Source suffixes of the fact table, in column order.
FACT_SOURCES = [
    ("_uad", APPRAISAL_COLUMNS),
    ("_redfin", SALES_COLUMNS),
    ("_realtor", LISTING_COLUMNS),
    ("_zillow", [HOME_VALUE_COLUMN]),
]
FACT_COLUMNS = ["zip", "year"] + [c + sfx for sfx, cols in FACT_SOURCES for c in cols]

ZIPCODE_COLUMNS = ["zip", "city", "state", "latitude", "longitude", "accuracy", "metro", "county"]

# Table names used for saved snapshots.
APPRAISAL_TABLE = "zip_uad_table"
FACT_TABLE = "house_price_table"
ZIPCODE_TABLE = "zipcode_table"
