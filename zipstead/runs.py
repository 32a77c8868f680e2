"""Jobs that save more than they return: what they set aside, histories and snapshots.

Each takes ``(spark, source_dir)`` as :mod:`zipstead.jobs` does, and the folder
to save to.  Without one they save to a new folder in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zipstead import jobs
from zipstead.plans import deliveries, flows, quality
from zipstead.sinks.storage import new_path
from zipstead.sources.tables import LandingFolder, table_path


def source_key_validation(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """The report of all key and date checks; rows that fail a format check go to ``out/quarantine``."""
    s = LandingFolder(spark, source_dir)
    quality.quarantine_failing_rows(s.listings, s.tracker, s.postal, f"{out or new_path(spark, 'validation')}/quarantine")
    return jobs.source_key_validation(spark, source_dir)


def house_price_table_with_quarantine(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """The fact table without rows whose keys or dates are unreadable; those go to ``out/quarantine``."""
    s = LandingFolder(spark, source_dir)
    sources = flows.Sources(s.appraisals, s.tract_map, s.tract_zip, s.listings, s.tracker, s.home_values, s.postal)
    out = out or new_path(spark, "house-prices")
    return flows.house_price_table_with_quarantine(spark, sources, out, f"{out}/quarantine")


def merge_listing_deliveries(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """The current listing history over all delivered files, kept in ``out/history``."""
    out = out or new_path(spark, "listings")
    lines = spark.read.parquet(table_path(source_dir, "listing_deliveries"))
    return deliveries.merge_deliveries(spark, lines, f"{out}/history", f"{out}/quarantine")
