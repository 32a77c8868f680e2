"""Analyses over the built ZIP-year tables."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipstead.operators import broadcast_if_small
from zipstead.schemas import HOME_VALUE_COLUMN


def source_coverage_by_year(fact: DataFrame) -> DataFrame:
    """Per year: ZIPs in the fact table and how many each source covers.

    Presence of a source is read from a column that is never null when the
    source has the (zip, year): a count or sum for the first three, the index
    value for home values.
    """
    markers = {
        "with_uad": "VALUE_count_uad",
        "with_redfin": "homes_sold_redfin",
        "with_realtor": "active_list_count_realtor",
        "with_zillow": "zhvi_usd_dominated_zillow",
    }
    everywhere = F.lit(True)
    for c in markers.values():
        everywhere = everywhere & F.col(c).isNotNull()
    return fact.groupBy("year").agg(
        F.count(F.lit(1)).alias("zip_count"),
        *[F.count(c).alias(name) for name, c in markers.items()],
        F.count(F.when(everywhere, 1)).alias("with_all"),
    )


def state_year_sales_summary(us_postal: DataFrame, sales: DataFrame) -> DataFrame:
    """Per state and year: ZIPs reporting sales, their mean median price, homes sold.

    States come from the distinct (zip, state) pairs of the US postal
    records; a ZIP in two states counts in both.
    """
    pairs = us_postal.where(F.col("state").isNotNull()).select("zip", "state").distinct()
    joined = sales.join(pairs, on="zip", how="inner")
    return joined.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("zip_count"),
        F.avg("median_sale_price").alias("mean_median_sale_price"),
        F.sum("homes_sold").alias("total_homes_sold"),
    )


def metro_year_home_value(
    home_values: DataFrame, metro_lookup: DataFrame
) -> DataFrame:
    """Mean yearly home value per metro over the ZIPs the lookup places in it."""
    metros = metro_lookup.where(F.col("metro").isNotNull()).select("zip", "metro")
    joined = home_values.join(broadcast_if_small(metros), on="zip", how="inner")
    return joined.groupBy("metro", "year").agg(
        F.count(F.lit(1)).alias("zip_count"), F.avg(HOME_VALUE_COLUMN).alias("mean_zhvi")
    )


def _ratio(fact: DataFrame, num: str, den: str, name: str) -> DataFrame:
    ok = F.col(num).isNotNull() & F.col(den).isNotNull() & (F.col(den) != 0)
    return fact.where(ok).select("zip", "year", num, den, (F.col(num) / F.col(den)).alias(name))


def appraisal_to_index_ratio(fact: DataFrame) -> DataFrame:
    """Mean appraised value over the home value index, where both exist."""
    return _ratio(fact, "VALUE_mean_uad", "zhvi_usd_dominated_zillow", "appraisal_to_index")


def sale_to_list_gap(fact: DataFrame) -> DataFrame:
    """Mean median sale price over mean median listing price, where both report."""
    return _ratio(fact, "median_sale_price_redfin", "median_list_price_realtor", "sale_to_list")


def home_value_yoy_change(home_values: DataFrame) -> DataFrame:
    """Change of the yearly home value against the ZIP's value of the year before.

    A window per ZIP (a few dozen years each) finds the previous row; it
    only counts when it is exactly the year before.
    """
    w = Window.partitionBy("zip").orderBy("year")
    prev = home_values.select(
        "zip", "year", F.col(HOME_VALUE_COLUMN).alias("zhvi"),
        F.lag("year").over(w).alias("_prev_year"), F.lag(HOME_VALUE_COLUMN).over(w).alias("prev_zhvi"),
    )
    change = F.when(F.col("prev_zhvi") != 0, F.col("zhvi") / F.col("prev_zhvi") - F.lit(1))
    return prev.where(F.col("_prev_year") == F.col("year") - 1).select(
        "zip", "year", "zhvi", "prev_zhvi", change.alias("yoy_change")
    )


def top_appreciating_zips(home_values: DataFrame, start: int = 2019, end: int = 2024, top: int = 20) -> DataFrame:
    """The ``top`` ZIPs by home value growth from ``start`` to ``end``.

    The ranking is a top-k (each partition keeps its best ``top`` rows before
    they are merged), so only ``top`` rows ever reach one task.
    """
    v = F.col(HOME_VALUE_COLUMN)
    per_zip = home_values.where(F.col("year").isin(start, end)).groupBy("zip").agg(
        F.max(F.when(F.col("year") == start, v)).alias(f"zhvi_{start}"),
        F.max(F.when(F.col("year") == end, v)).alias(f"zhvi_{end}"),
    )
    a, b = F.col(f"zhvi_{start}"), F.col(f"zhvi_{end}")
    grown = per_zip.where(a.isNotNull() & b.isNotNull() & (a > 0)).withColumn("growth", b / a - F.lit(1))
    best = grown.orderBy(F.col("growth").desc(), F.col("zip").asc()).limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("growth").desc(), F.col("zip").asc())).cast("long")
    )
    return ranked.select("rank", "zip", f"zhvi_{start}", f"zhvi_{end}", "growth")


def latest_price_per_zip(home_values: DataFrame, metro_lookup: DataFrame) -> DataFrame:
    """Each ZIP's latest yearly home value and its metro."""
    latest = home_values.groupBy("zip").agg(
        F.max_by(F.struct(F.col("year").alias("y"), F.col(HOME_VALUE_COLUMN).alias("v")), F.col("year")).alias("_l")
    )
    latest = latest.select("zip", F.col("_l.y").alias("latest_year"), F.col("_l.v").alias(HOME_VALUE_COLUMN))
    metros = metro_lookup.select("zip", "metro")
    return latest.join(broadcast_if_small(metros), on="zip", how="left").select(
        "zip", "latest_year", HOME_VALUE_COLUMN, "metro"
    )


#: The one price of each source that says how dear a ZIP is.
SOURCE_PRICES = {
    "appraisal": "VALUE_median_uad",
    "sale": "median_sale_price_redfin",
    "listing": "median_list_price_realtor",
    "index": "zhvi_usd_dominated_zillow",
}


def price_source_agreement(fact: DataFrame) -> DataFrame:
    """Spearman's rank correlation of each two price sources per year, over the ZIPs that have both prices.

    A window holds the ZIPs of one year and pair: 100,000 at most, since codes have five digits.
    """
    pairs = F.array(*[
        F.struct(F.lit(a).alias("source_a"), F.lit(b).alias("source_b"), F.col(SOURCE_PRICES[a]).alias("a"), F.col(SOURCE_PRICES[b]).alias("b"))
        for a, b in combinations(SOURCE_PRICES, 2)
    ])
    rows = fact.select("year", F.inline(pairs)).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    group = ["year", "source_a", "source_b"]

    def mean_rank(price: str) -> Column:
        ties = F.count(F.lit(1)).over(Window.partitionBy(*group, price))
        return F.rank().over(Window.partitionBy(*group).orderBy(price)) + (ties - 1) / 2

    ranked = rows.select(*group, mean_rank("a").alias("a"), mean_rank("b").alias("b"))
    varied = (F.count(F.lit(1)) >= 3) & (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    return ranked.groupBy(*group).agg(F.count(F.lit(1)).alias("zip_count"), F.when(varied, F.corr("a", "b")).alias("rank_correlation"))
