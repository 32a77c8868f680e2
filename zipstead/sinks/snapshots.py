"""Timestamped Parquet snapshots of a table, and their publication.

A stored table is a folder ``root/<table>/`` of complete snapshots
``snapshot=<yyyy-MM-dd_HH-mm-ss>/``.  Saving adds a snapshot and never
touches older ones; a snapshot stamp names immutable content.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from zipstead.sinks import storage

STAMP_FORMAT = "%Y-%m-%d_%H-%M-%S"
SNAPSHOT = "snapshot"


def snapshot_stamp(at: dt.datetime | None = None) -> str:
    """The snapshot label of a moment (now, in UTC, when omitted), to the second."""
    return (at or dt.datetime.now(dt.timezone.utc)).strftime(STAMP_FORMAT)


def table_folder(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def snapshot_path(root: str, table: str, stamp: str) -> str:
    return f"{table_folder(root, table)}/{SNAPSHOT}={stamp}"


def write_snapshot(df: DataFrame, root: str, table: str, at: dt.datetime | str | None = None) -> str:
    """Save ``df`` as a new snapshot of ``root/table`` and return its stamp.

    The snapshot becomes visible only when complete; saving twice within
    the same second fails rather than mixing two saves.
    """
    stamp = at if isinstance(at, str) else snapshot_stamp(at)
    storage.write_complete(df, snapshot_path(root, table, stamp))
    return stamp


def snapshot_stamps(spark: SparkSession, root: str, table: str) -> list[str]:
    """Stamps of the complete snapshots of a stored table, oldest first."""
    prefix = f"{SNAPSHOT}="
    names = storage.list_dirs(spark, table_folder(root, table))
    return sorted(n[len(prefix):] for n in names if n.startswith(prefix))


def publish_table(spark: SparkSession, src_root: str, table: str, dest_root: str) -> list[str]:
    """Copy all snapshots of ``src_root/table`` to ``dest_root/table``.

    The copy keeps the relative path ``table/snapshot=<stamp>`` and replaces
    what the destination holds under the same stamp; other snapshots there are
    left as they are.  So publishing again adds nothing.  Each snapshot is
    written by Spark's overwriting writer, which an object store commits file
    by file.  Returns the copied stamps.
    """
    stamps = snapshot_stamps(spark, src_root, table)
    for stamp in stamps:
        data = spark.read.parquet(snapshot_path(src_root, table, stamp))
        data.write.mode("overwrite").parquet(snapshot_path(dest_root, table, stamp))
    return stamps
