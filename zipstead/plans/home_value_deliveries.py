"""One current home value history out of wide monthly files that revise each other.

Every delivery has the months up to its own as columns.  For a region and month,
the newest file with both the row and the column decides, even if its cell is
empty.  The history keeps such empty cells, so a file can be merged at any
time and in any order.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipstead.functions import missing_as_null
from zipstead.plans.home_values import month_columns, months_array
from zipstead.schemas import HOME_VALUE_IDS
from zipstead.sinks import warehouse
from zipstead.sources import text

KEYS = ["region_id", "month"]


def delivered_cells(hvi: DataFrame, delivery: int) -> DataFrame:
    """Every cell of one wide file, empty ones as nulls, marked with the number of its delivery."""
    values, dates = months_array(month_columns(hvi))
    cells = hvi.select("RegionID", "RegionName", F.posexplode(values).alias("_pos", "_value"))
    return cells.select(
        F.col("RegionID").alias("region_id"), F.col("RegionName").alias("zip"), dates[F.col("_pos")].alias("month"),
        missing_as_null("_value").alias("home_value"), F.lit(delivery).cast("long").alias("delivery"),
    )


def newest_cells(cells: DataFrame) -> DataFrame:
    """The cell of each region and month that was delivered last."""
    cell = F.struct("zip", "home_value", "delivery")
    return cells.groupBy(*KEYS).agg(F.max_by(cell, "delivery").alias("cell")).select(*KEYS, "cell.*")


def merge_home_value_files(spark: SparkSession, files: Mapping[int, str], history: str) -> DataFrame:
    """Merge wide comma-separated files, by number of delivery, into the table at ``history``.

    Returns one row per region and month that has a value: region_id, zip,
    month, home_value and delivery.  Merging a file again changes nothing.
    """
    parts = [delivered_cells(text.read_wide_delimited(spark, path, HOME_VALUE_IDS), n) for n, path in files.items()]
    if warehouse.table_versions(spark, history):
        parts.append(warehouse.read_current(spark, history))
    columns = ["region_id", "zip", "month", "home_value", "delivery"]
    warehouse.write_version(newest_cells(reduce(DataFrame.unionByName, parts)).select(*columns), history)
    return warehouse.read_current(spark, history).where(F.col("home_value").isNotNull())
