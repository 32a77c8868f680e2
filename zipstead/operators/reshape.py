"""Wide-to-long reshaping and ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipstead.functions import is_missing


def unpivot_columns(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    drop_missing: bool = True,
) -> DataFrame:
    """One row per (id row, value column), carrying the column's name.

    Missing cells (null or NaN) yield no row unless ``drop_missing`` is off;
    null ids are kept.  The value columns are cast to double first, since an
    unpivot needs one value type.
    """
    wide = df.select(*[F.col(f"`{c}`") for c in ids], *[F.col(f"`{c}`").cast("double").alias(c) for c in columns])
    long = wide.unpivot(list(ids), list(columns), name_col, value_col)
    return long.where(~is_missing(value_col)) if drop_missing else long


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by the keys, nulls first; use only where an ordered output is wanted."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def unpivot_dates(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[tuple[str, object]],
    date_name: str = "date",
    value_name: str = "value",
) -> DataFrame:
    """One row per (id row, non-missing cell) of date-named value columns.

    ``columns`` pairs each value column with its date, parsed from the name
    by the caller on the driver.  The cells of a row become one array that is
    exploded by position, and the date comes from a literal array at that
    position, so no column name is parsed per row.  Both arrays are written as
    SQL text, which keeps plans over hundreds of columns cheap to build.
    """
    values = F.expr("array(" + ", ".join(f"CAST(`{c}` AS DOUBLE)" for c, _ in columns) + ")")
    dates = F.expr("array(" + ", ".join(f"DATE'{d.isoformat()}'" for _, d in columns) + ")")
    cells = df.select(*[F.col(f"`{c}`") for c in ids], F.posexplode(values).alias("_pos", value_name))
    cells = cells.where(~is_missing(value_name))
    return cells.select(*[F.col(f"`{c}`") for c in ids], dates[F.col("_pos")].alias(date_name), value_name)
