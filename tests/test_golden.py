"""Small hand-worked cases for each pipeline, fed through real file formats.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipstead.plans import  home_values, listings, postal, sales


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def write(path: str, body: str) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write(body.lstrip("\n"))
    return path


UAD = """
SERIESID,PURPOSE,TRACT,YEAR,VALUE
COUNT,Both,36103000100,2021,10
COUNT,Both,36103000200,2021,30
MEAN,Both,36103000100,2021,100
MEAN,Both,36103000200,2021,300
MEDIAN,Both,36103000100,2021,90
MEDIAN,Both,36103000200,2021,
P25,Both,36103000100,2021,50
P75,Both,36103000200,2021,400
MEAN,Purchase,36103000100,2021,999
OTHER,Both,36103000100,2021,999
MEAN,Both,36103000100,2022,500
COUNT,Both,36103000100,2022,
COUNT,Both,01001000100,2021,7
COUNT,Both,36103000300,2021,5
COUNT,Both,36103000900,2021,5
COUNT,Both,36103000100,,5
"""

TRACT_MAP = """
GEOID_TRACT_20|GEOID_TRACT_10
36103000100|36103001100
36103000100|36103001000
36103000200|36103001200
01001000100|01001001100
36103000300|36103001300
"""

TRACT_ZIP = """
tract,zip
36103001100,00601
36103001100,00501
36103001000,00999
36103001200,00601
01001001100,35004
36103001300,
36103001300,00777
"""

LONG2 = T.StructType([T.StructField("GEOID_TRACT_20", T.LongType()), T.StructField("GEOID_TRACT_10", T.LongType())])
ZIPMAP = T.StructType([T.StructField("tract", T.LongType()), T.StructField("zip", T.LongType())])


LISTINGS_CSV = """
month_date_yyyymm,postal_code,median_listing_price,average_listing_price,active_listing_count,median_days_on_market,new_listing_count,price_increased_count,price_reduced_count,pending_listing_count,median_listing_price_per_square_foot,median_square_feet,total_listing_count,pending_ratio,quality_flag,zip_name
202101,00601,100,110,1,10,2,0,1,,50,1000,3,0.25,0,"alpha, ny"
202112,00601,200,NA,3,20,4,1,1,,70,2000,5,0.75,1,"alpha, ny"
202201,10001,900,950,7,30,1,0,0,2,300,800,9,,,"gamma ""g"", ny"
Total,,1200,1060,11,60,7,1,2,2,420,3800,17,1,,"Summary, all"
"""

T2_EXPECTED = [
    (601, 2021, 150.0, 110.0, 4.0, 15.0, 6.0, 1.0, 2.0, 0.0, 60.0, 1500.0, 8.0, 0.5),
    (10001, 2022, 900.0, 950.0, 7.0, 30.0, 1.0, 0.0, 0.0, 2.0, 300.0, 800.0, 9.0, None),
]


TRACKER_SCHEMA = T.StructType(
    [T.StructField("period_end", T.StringType()), T.StructField("region", T.StringType()),
     T.StructField("property_type", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in [
        "median_sale_price", "median_list_price", "median_ppsf", "homes_sold", "pending_sales",
        "new_listings", "inventory", "avg_sale_to_list"]]
)

TRACKER_TSV = (
    "period_end\tregion\tproperty_type\tmedian_sale_price\tmedian_list_price\tmedian_ppsf\thomes_sold\t"
    "pending_sales\tnew_listings\tinventory\tavg_sale_to_list\n"
    "2021-03-31\tZip Code: 00601\tA\t100\t120\t10\t2\t1\t3\t\t1.0\n"
    "2021-06-30\tZip Code: 00601\tB\t300\t\t30\t4\t\t5\tNaN\t0.5\n"
    "2020-12-31\tZip Code: 94110\tA\t800\t850\t90\t1\t1\t1\t6\t1.25\n"
)


def test_region_without_separator_fails(spark):
    df = spark.createDataFrame(
        [("2021-03-31", "Zip 00601", "A", 30)], "period_end string, region string, property_type string, period_duration bigint"
    ).select("*", *[F.lit(1.0).alias(c) for c in [
        "median_sale_price", "median_list_price", "median_ppsf", "homes_sold", "pending_sales",
        "new_listings", "inventory", "avg_sale_to_list"]])
    with pytest.raises(Exception, match="ZIP"):
        sales.sales_by_zip_year(df).collect()


def home_value_index(spark, extra=None):
    ids = "RegionID bigint, SizeRank bigint, RegionName bigint, RegionType string, StateName string, State string, City string, Metro string, CountyName string"
    months = ["zhvi_2021_11_30", "zhvi_2021_12_31", "zhvi_2022_01_31"]
    schema = ids + "".join(f", {m} double" for m in months) + (f", {extra} double" if extra else "")
    rows = [
        (1, 0, 601, "zip", "NY", "NY", "Alpha", "Alpha-Beta, NY", "A County", 100.0, 200.0, None),
        (2, 1, 10001, "zip", "NY", "NY", "Gamma", None, "G County", None, float("nan"), 700.0),
        (3, 2, 35004, "zip", "AL", "AL", "Delta", "Delta Metro", "D County", None, None, None),
    ]
    if extra:
        rows = [r + (1.0,) for r in rows]
    return spark.createDataFrame(rows, schema)


def test_home_value_by_zip_year(spark):
    assert rows_of(home_values.home_value_by_zip_year(home_value_index(spark))) == [(601, 2021, 150.0), (10001, 2022, 700.0)]


def test_zip_metro_lookup(spark):
    assert rows_of(home_values.zip_metro_lookup(home_value_index(spark))) == [
        (601, "Alpha", "Alpha-Beta, NY", "A County", dt.date(2021, 11, 30), 100.0),
        (10001, "Gamma", None, "G County", dt.date(2022, 1, 31), 700.0),
    ]


def test_lookup_prefers_first_ranked_row_with_a_value(spark):
    hvi = home_value_index(spark).unionByName(
        spark.createDataFrame(
            [(9, -1, 10001, "zip", "NY", "NY", "Other", "M", "C", None, None, None),
             (8, 5, 601, "zip", "NY", "NY", "Later", "M2", "C2", 5.0, None, None)],
            home_value_index(spark).schema,
        )
    )
    out = {r.zip: r for r in home_values.zip_metro_lookup(hvi).collect()}
    assert out[10001].city == "Gamma" and out[601].city == "Alpha"


def test_gap_report(spark):
    out = {r.RegionID: r for r in home_values.home_value_gap_report(home_value_index(spark)).collect()}
    assert (out[1].observed_months, out[1].gap_months, out[1].last_date) == (2, 0, dt.date(2021, 12, 31))
    assert (out[2].first_date, out[2].observed_months, out[2].gap_months) == (dt.date(2022, 1, 31), 1, 0)
    assert (out[3].first_date, out[3].observed_months, out[3].gap_months) == (None, 0, 0)


def test_column_not_a_month_fails(spark):
    with pytest.raises(ValueError, match="not a zhvi_YYYY_MM_DD"):
        home_values.home_value_by_zip_year(home_value_index(spark, extra="bonus"))


POSTAL_ROWS = [
    ["US", "00601", "Alpha", "New York", "NY", "A", "1", "", "", "40.5", "-73.25", "4"],
    ["US", "00601", "Alpha East", "New York", "NY", "A", "1", "", "", "40.75", "-73.0", ""],
    ["US", "10001", "Gamma", "New York", "NY", "G", "2", "", "", "40.25", "-74.0", "4"],
    ["US", "35004", "Delta", "Alabama", "AL", "D", "3", "", "", "33.5", "-86.5", "1"],
    ["CA", "K1A", "Epsilon", "Ontario", "ON", "", "", "", "", "45.5", "-75.75", "6"],
    ["DE", "10001", "Zeta", "Berlin", "BE", "", "", "", "", "52.5", "13.25", "4"],
]


def postal_archive(folder: str, rows, members: int = 1) -> str:
    os.makedirs(folder, exist_ok=True)
    with zipfile.ZipFile(f"{folder}/postal.zip", "w") as z:
        for i in range(members):
            z.writestr(f"part{i}.txt", "".join("\t".join(r) + "\n" for r in rows))
    return folder
