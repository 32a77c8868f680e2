"""Approximate answers that stay cheap on the raw tables at full scale.

Distinct ZIP counts use mergeable HyperLogLog sketches, quantiles use
Spark's streaming quantile summaries, and the heavy-hitter report counts
rows per region with map-side pre-aggregation: each keeps a bounded state
per group, so no group is ever gathered into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipstead.functions import is_missing, year_of
from zipstead.plans.home_values import home_values_long
from zipstead.plans.listings import listing_rows_clean
from zipstead.plans.sales import tracker_rows_clean
from zipstead.sources.tables import FILE, POS

# log2 of the HyperLogLog bucket count: relative standard error 1.04 / 2**(14/2), about 0.8%.
HLL_LG_K = 14
# Rank error of the quantile summaries is 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: list[str], column: str, alias: str) -> DataFrame:
    """Estimated distinct values of ``column`` per group, from a HyperLogLog sketch.

    Below a few hundred values the sketch keeps exact hash coupons, so small
    counts come out exact; sketches can also be stored and merged later.
    """
    sketches = df.groupBy(*keys).agg(F.hll_sketch_agg(column, HLL_LG_K).alias("_sketch"))
    return sketches.select(*keys, F.hll_sketch_estimate("_sketch").cast("double").alias(alias))


def approx_zip_count_by_source_year(
    listings: DataFrame, tracker: DataFrame, hvi: DataFrame, file_col: str = FILE, pos_col: str = POS
) -> DataFrame:
    """Estimated distinct reporting ZIPs per source ('listing', 'tracker', 'home_value') and year."""
    parts = [
        listing_rows_clean(listings, file_col, pos_col).select(
            F.lit("listing").alias("source"), year_of("month").alias("year"), "zip"
        ),
        tracker_rows_clean(tracker).select(
            F.lit("tracker").alias("source"), year_of("period_end").alias("year"), "zip"
        ),
        home_values_long(hvi).select(F.lit("home_value").alias("source"), year_of("date").alias("year"), "zip"),
    ]
    rows = reduce(DataFrame.unionByName, parts).where(F.col("zip").isNotNull())
    return approx_distinct(rows, ["source", "year"], "zip", "approx_zips")


def approx_sale_price_quantiles_by_state(tracker: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of median sale prices per state and year."""
    rows = tracker.where(~is_missing("median_sale_price")).select(
        "state_code", year_of(F.to_date("period_end")).alias("year"), "median_sale_price"
    )
    out = rows.groupBy("state_code", "year").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.percentile_approx("median_sale_price", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return out.select(
        "state_code", "year", "row_count",
        F.col("_q")[0].alias("p50_sale_price"), F.col("_q")[1].alias("p90_sale_price"),
    )


def heavy_hitter_regions(tracker: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Regions holding at least ``min_share`` of the tracker's rows, with their share.

    Rows per region are counted with map-side pre-aggregation (one partial
    count per region and partition crosses the shuffle); the total is a
    scalar subquery summing those counts, which reuses the same shuffle
    instead of scanning the table again.
    """
    counts = tracker.groupBy("region").agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.select(F.sum("_rows")).scalar()
    hot = counts.where(F.col("_rows") >= F.lit(min_share) * total)
    return hot.select(
        "region",
        F.col("_rows").cast("double").alias("approx_rows"),
        (F.col("_rows") / total).alias("share"),
    )
