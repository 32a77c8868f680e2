"""Sales market tracker rolled up to ZIP code and calendar year.

The tracker is the largest source and its ZIPs are skewed (one ZIP can hold
a large share of the rows).  The rollups are sums and means, which Spark
pre-aggregates in every partition before the shuffle, so a hot ZIP sends
one partial row per partition rather than its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipstead.functions import missing_as_null, split_token, to_date_strict, to_long_strict
from zipstead.operators import distinct_rows, sum_or_zero, yearly_rollup
from zipstead.schemas import SALES_COLUMNS, SALES_ROLLUP, TRACKER_MEASURES


def tracker_zip(region: str = "region"):
    """ZIP code from region text such as 'Zip Code: 00601'; fails when absent."""
    return to_long_strict(split_token(region, ": ", 1), "tracker region has no integer ZIP")


def tracker_rows_clean(tracker: DataFrame) -> DataFrame:
    """Tracker rows with integer ZIP, period end date and the eight used measures."""
    return tracker.select(
        tracker_zip().alias("zip"),
        to_date_strict("period_end", label="tracker period_end is not a date").alias("period_end"),
        "property_type",
        "period_duration",
        *[missing_as_null(c).alias(c) for c in TRACKER_MEASURES],
    )


def sales_by_zip_year(tracker: DataFrame) -> DataFrame:
    """One row per ZIP and year, pooling property types, durations and revisions."""
    rows = tracker_rows_clean(tracker)
    out = yearly_rollup(rows, "zip", "period_end", SALES_ROLLUP, keys_never_null=True)
    return out.select("zip", "year", *SALES_COLUMNS)


def sales_by_zip_type_year(tracker: DataFrame) -> DataFrame:
    """One row per ZIP, property type and year."""
    rows = tracker_rows_clean(tracker)
    out = yearly_rollup(rows, ["zip", "property_type"], "period_end", SALES_ROLLUP)
    return out.select("zip", "property_type", "year", *SALES_COLUMNS)


def sales_by_zip_duration_year(tracker: DataFrame) -> DataFrame:
    """One row per ZIP, period duration (7, 30 or 90 days) and year.

    Pooling durations adds overlapping periods together (a 90-day period
    repeats three 30-day ones); keeping them apart gives sums that can be
    compared across years.
    """
    rows = tracker_rows_clean(tracker)
    out = yearly_rollup(rows, ["zip", "period_duration"], "period_end", SALES_ROLLUP)
    return out.select("zip", "period_duration", "year", *SALES_COLUMNS)


def distinct_tracker_rows(tracker: DataFrame) -> DataFrame:
    """The tracker without rows delivered twice (all columns compared)."""
    return distinct_rows(tracker)


def tracker_update_lag_by_year(tracker: DataFrame) -> DataFrame:
    """Per period year: rows, mean and largest lag to the last update, late revisions.

    The lag is counted in whole UTC days: days since the epoch of the
    update's instant minus those of the period end date, so it does not
    depend on the session time zone.
    """
    end = to_date_strict("period_end", label="period_end is not a date")
    lag = (F.floor(F.unix_seconds("last_updated") / F.lit(86400)) - F.unix_date(end)).cast("long")
    rows = tracker.select(F.year(end).cast("long").alias("year"), lag.alias("lag_days"))
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("lag_days").alias("mean_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        F.count(F.when(F.col("lag_days") > 180, 1)).alias("late_rows"),
    )


def sales_revision_after_year_end(tracker: DataFrame) -> DataFrame:
    """Homes sold and median sale price per ZIP and year, as known when the year closed and as known now.

    A year closes at midnight UTC on the next 1 January.  Rows last updated
    from then on are counted in ``late_rows``; a ZIP and year that only has
    such rows has no figures at its close.
    """
    rows = tracker.select(
        tracker_zip().alias("zip"),
        F.year(to_date_strict("period_end", label="tracker period_end is not a date")).cast("long").alias("year"),
        missing_as_null("homes_sold").alias("homes_sold"),
        missing_as_null("median_sale_price").alias("median_sale_price"),
        "last_updated",
    )
    close = F.unix_date(F.make_date((F.col("year") + 1).cast("int"), F.lit(1), F.lit(1))).cast("long") * F.lit(86_400_000_000)
    rows = rows.withColumn("early", F.unix_micros("last_updated") < close)
    early = lambda c: F.when(F.col("early"), F.col(c))
    known = F.count(F.when(F.col("early"), 1)) > 0
    return rows.groupBy("zip", "year").agg(
        F.when(known, sum_or_zero(early("homes_sold"))).alias("homes_sold_at_close"),
        sum_or_zero("homes_sold").alias("homes_sold_final"),
        F.avg(early("median_sale_price")).alias("median_sale_price_at_close"),
        F.avg("median_sale_price").alias("median_sale_price_final"),
        F.count(F.when(~F.col("early"), 1)).alias("late_rows"),
    )
