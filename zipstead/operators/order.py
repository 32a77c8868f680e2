"""Operators that depend on the delivery order of rows.

Spark has no implicit row order, so order is always an explicit column: a
``line_no`` delivered with the data, Parquet's ``_metadata.row_index``, or a
position that a text reader attaches (file, split start, row within split).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipstead.operators.joins import broadcast_if_small

KEPT = "_kept"


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def keep_first(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """One whole row per key: the one that sorts first by ``order``.

    Written as a grouped ``min_by``, so every partition reduces its rows to
    one per key before the shuffle; a key holding a large share of the rows
    costs no more than any other.  ``order`` should be unique within a key
    (a line number); on ties any of the tied rows may win.
    """
    keys, order = _names(keys), _names(order)
    payload = [c for c in df.columns if c not in keys]
    winner = F.min_by(F.struct(*[F.col(f"`{c}`") for c in payload]), F.struct(*[F.col(c) for c in order]))
    out = df.groupBy(*keys).agg(winner.alias("_w"))
    return out.select(*[F.col(f"`{k}`") if k in keys else F.col(f"_w.`{k}`").alias(k) for k in df.columns])


def keep_first_by_window(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """Same result as :func:`keep_first`, as ``row_number() == 1``.

    Spark plans this as a per-partition group limit on both sides of the
    shuffle.  Prefer :func:`keep_first`; this form exists for callers that
    need the winner's row number semantics inside a larger window query.
    """
    keys, order = _names(keys), _names(order)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def drop_last_row_per_file(df: DataFrame, file_col: str, pos_col: str, summary: Column | None = None) -> DataFrame:
    """Rows of ``df`` except the last one of each input file.

    A file may hold several deliveries, one behind the other, each with its
    own last row.  ``summary`` tells such rows by their content: where a file
    ends with one, all others in it are dropped too.

    The result carries a boolean column ``_kept`` (true on every row).  Put
    strict casts of the remaining rows under ``guarded(F.col('_kept'), ...)``:
    the dropped rows then cannot make a cast fail, even if the optimizer
    evaluates the cast before the filter.  The per-file maxima are one row per
    input file, so they are broadcast when the file count allows.
    """
    ends = F.lit(False) if summary is None else F.coalesce(summary, F.lit(False))
    last = df.groupBy(file_col).agg(F.max(pos_col).alias("_last_pos"), F.max_by(ends, pos_col).alias("_last_ends"))
    try:
        n_files = len(df.inputFiles()) or None  # a streaming batch names no files
    except Exception:
        n_files = None
    joined = df.join(broadcast_if_small(last, rows=n_files), on=file_col, how="left")
    kept = F.col("_last_pos").isNull() | ((F.col(pos_col) != F.col("_last_pos")) & ~(ends & F.col("_last_ends")))
    return joined.withColumn(KEPT, kept).where(F.col(KEPT)).drop("_last_pos", "_last_ends")


def number_lines(
    df: DataFrame, file_col: str, split_col: str, pos_col: str, name: str = "line_no"
) -> DataFrame:
    """Attach dense 1-based line numbers in file order.

    ``split_col`` is the byte offset of the split a row was read from and
    ``pos_col`` increases by one per row within a split (as
    ``monotonically_increasing_id`` does).  Each split's row count is summed
    over the earlier splits of its file to give its first line number; the
    per-split table is one row per split and is broadcast back.
    """
    splits = df.groupBy(file_col, split_col).agg(
        F.count(F.lit(1)).alias("_n"), F.min(pos_col).alias("_first")
    )
    w = Window.partitionBy(file_col).orderBy(split_col).rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = df.join(broadcast_if_small(splits.drop("_n")), on=[file_col, split_col], how="inner")
    line = F.col("_offset") + (F.col(pos_col) - F.col("_first")) + F.lit(1)
    return joined.withColumn(name, line.cast("long")).drop("_offset", "_first")
