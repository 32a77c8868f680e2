"""One current listing history out of many monthly files that revise each other.

Lines carry the file they came in, when it was delivered and their position.
For each ZIP and month the line delivered last counts, whole.  The history keeps
these marks, so a new file can be merged into it at any time and in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipstead.functions import missing_as_null, parse_year_month, to_long_strict
from zipstead.operators import broadcast_if_small
from zipstead.plans.quality import FAILED, failed_checks, listing_checks, quarantine
from zipstead.schemas import LISTING_MEASURE_INPUTS
from zipstead.sinks import warehouse

KEYS = ["zip", "month"]
HISTORY_COLUMNS = [*KEYS, "file_name", "line_no", *LISTING_MEASURE_INPUTS]


def checked_lines(lines: DataFrame) -> DataFrame:
    """All lines but each file's last (its summary), with the names of the key checks they fail."""
    last = lines.groupBy("file_name").agg(F.max("line_no").alias("_last"))
    rows = lines.join(broadcast_if_small(last), "file_name").where(F.col("line_no") < F.col("_last")).drop("_last")
    return rows.withColumn(FAILED, failed_checks(listing_checks()))


def _newest(rows: DataFrame) -> DataFrame:
    """The line of each ZIP and month that was delivered last."""
    line = F.struct(*[c for c in rows.columns if c not in KEYS])
    return rows.groupBy(*KEYS).agg(F.max_by(line, F.struct("delivered_at", "line_no")).alias("line")).select(*KEYS, "line.*")


def newest_lines(checked: DataFrame) -> DataFrame:
    """The readable lines reduced to one per ZIP and month."""
    good = F.size(FAILED) == 0
    return _newest(checked.select(
        F.when(good, to_long_strict("postal_code")).alias("zip"),
        F.when(good, parse_year_month("month_date_yyyymm")).alias("month"),
        "delivered_at", "file_name", "line_no",
        *[missing_as_null(c).alias(c) for c in LISTING_MEASURE_INPUTS],
        good.alias("_good"),
    ).where("_good").drop("_good"))


def merge_deliveries(spark: SparkSession, lines: DataFrame, history: str, set_aside: str) -> DataFrame:
    """Merge whole delivered files into the table at ``history`` and return it.

    Lines with an unreadable ZIP or month go to the quarantine at ``set_aside``.
    Merging a file again changes nothing.
    """
    checked = checked_lines(lines)
    quarantine(checked, set_aside)
    merged = newest_lines(checked)
    if warehouse.table_versions(spark, history):
        merged = _newest(warehouse.read_current(spark, history).unionByName(merged))
    warehouse.write_version(merged, history)
    return warehouse.read_current(spark, history).select(*HISTORY_COLUMNS)
