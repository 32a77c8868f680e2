"""The ZIP-year fact table and the ZIP dimension.

The fact table is a full outer join of four grouped sources on (zip, year).
Each source is unique on its keys, so the join is a union and one grouped
``max``: the four aggregations already hash-partition their output on
(zip, year) and the union keeps that partitioning, so the merge adds no
shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipstead.operators import enrich, outer_join_all, suffix_columns
from zipstead.schemas import FACT_COLUMNS, ZIPCODE_COLUMNS

KEYS = ["zip", "year"]


def house_price_table(
    appraisals: DataFrame, sales: DataFrame, listings: DataFrame, home_values: DataFrame
) -> DataFrame:
    """Side-by-side measures of the four sources, one row per (zip, year) in any of them.

    Inputs are the ZIP-year tables of appraisals, sales, listings and home
    values; their measures get the suffixes _uad, _redfin, _realtor and
    _zillow.  A source lacking a key gives nulls in its columns.
    """
    tagged = [
        suffix_columns(appraisals, "_uad", KEYS),
        suffix_columns(sales, "_redfin", KEYS),
        suffix_columns(listings, "_realtor", KEYS),
        suffix_columns(home_values, "_zillow", KEYS),
    ]
    return outer_join_all(tagged, KEYS).select(*FACT_COLUMNS)


def zipcode_dimension_unique(zipcode_rows: DataFrame) -> DataFrame:
    """One row per ZIP of the ZIP dimension, for joins that need a unique key.

    The place is the ZIP's most frequent (city, state) record, ties going
    to the smaller city and state; coordinates are the mean over the ZIP's
    records and ``place_count`` counts its distinct places.  Metro and county
    come with the ZIP and are the same on all its records.
    """
    places = zipcode_rows.groupBy("zip", "city", "state").agg(F.count(F.lit(1)).alias("_n"))
    best = places.groupBy("zip").agg(
        F.min_by(F.struct("city", "state"), F.struct((-F.col("_n")).alias("n"), "city", "state")).alias("_p"),
        F.count(F.lit(1)).alias("place_count"),
    )
    per_zip = zipcode_rows.groupBy("zip").agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
        F.max("metro").alias("metro"), F.max("county").alias("county"),
    )
    return best.join(per_zip, "zip").select(
        "zip", F.col("_p.city").alias("city"), F.col("_p.state").alias("state"),
        "latitude", "longitude", "metro", "county", "place_count",
    )


def zipcode_table(us_postal: DataFrame, metro_lookup: DataFrame) -> DataFrame:
    """US postal records with metro and county from the home value lookup.

    The output has exactly the postal rows; ZIPs absent from the lookup get
    null metro and county.  The lookup has one row per ZIP of the home value
    index, so ``lookup_rows`` (that index's row count) bounds it for broadcast.
    """
    return enrich(us_postal, metro_lookup, "zip", ["metro", "county"]).select(
        *ZIPCODE_COLUMNS
    )
