"""The wide monthly home value index: yearly means, ZIP lookup and gap report.

The index has one row per ZIP and one column per month.  Its month columns
are found from the header and validated on the driver (a schema, not data),
then every per-row step is a column expression.  The months of a row become
one array that is exploded by position, with the dates as one literal array
indexed by that position; the first and last observation of a row are found
with array functions, so rows are never exploded to find them.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipstead.functions import year_of
from zipstead.operators import keep_first, unpivot_dates
from zipstead.schemas import HOME_VALUE_COLUMN, HOME_VALUE_ID_COLUMNS

# Month columns are named zhvi_ plus the month-end date as YYYY_MM_DD.
MONTH_COLUMN = re.compile(r"^zhvi_(\d{4})_(\d{2})_(\d{2})$")


def month_columns(df: DataFrame) -> list[tuple[str, dt.date]]:
    """Every non-identifier column with its date, in date order.

    A column whose name is not a valid ``zhvi_YYYY_MM_DD`` date fails the job.
    """
    out = []
    for name in df.columns:
        if name in HOME_VALUE_ID_COLUMNS:
            continue
        m = MONTH_COLUMN.match(name)
        try:
            if not m:
                raise ValueError
            out.append((name, dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))))
        except ValueError:
            raise ValueError(f"home value column {name!r} is not a zhvi_YYYY_MM_DD month") from None
    return sorted(out, key=lambda nd: nd[1])


def months_array(months: list[tuple[str, dt.date]]) -> tuple[Column, Column]:
    """The month cells of a row as one array, and the matching literal date array.

    Both are written as one SQL expression each: building hundreds of column
    objects one by one costs more than running the job on small inputs.
    """
    values = F.expr("array(" + ", ".join(f"CAST(`{n}` AS DOUBLE)" for n, _ in months) + ")")
    dates = F.expr("array(" + ", ".join(f"DATE'{d.isoformat()}'" for _, d in months) + ")")
    return values, dates


def _present(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x)


def _month_cells(hvi: DataFrame, ids: list[str]) -> DataFrame:
    """One row per non-missing month cell: the ids, the cell's date and value."""
    months = month_columns(hvi)
    if not months:
        return hvi.select(*ids, F.lit(None).cast("date").alias("date"), F.lit(None).cast("double").alias(HOME_VALUE_COLUMN)).limit(0)
    return unpivot_dates(hvi, ids, months, "date", HOME_VALUE_COLUMN)


def home_values_long(hvi: DataFrame) -> DataFrame:
    """One row per non-missing month cell: ZIP, city, metro, county, date and value."""
    cells = _month_cells(hvi, ["RegionName", "City", "Metro", "CountyName"])
    return cells.select(
        F.col("RegionName").alias("zip"),
        F.col("City").alias("city"),
        F.col("Metro").alias("metro"),
        F.col("CountyName").alias("county"),
        "date",
        HOME_VALUE_COLUMN,
    )


def home_value_by_zip_year(hvi: DataFrame) -> DataFrame:
    """Unweighted mean of the month values per ZIP and calendar year.

    A ZIP listed in several rows pools all of them; null ZIPs are dropped.
    """
    cells = _month_cells(hvi.where(F.col("RegionName").isNotNull()), ["RegionName"])
    return cells.groupBy(F.col("RegionName").alias("zip"), year_of("date").alias("year")).agg(
        F.avg(HOME_VALUE_COLUMN).alias(HOME_VALUE_COLUMN)
    )


def _with_month_flags(hvi: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` plus, per row, the month values (``_values``), the date array
    (``_dates``), 1-based positions of the first and last month with a value
    (``_first``, ``_last``; 0 if none) and the number of months with a value.

    The value array is computed once and then referenced, so the optimizer
    does not copy the expression of every month into each use.
    """
    values, dates = months_array(month_columns(hvi))
    arrays = hvi.select(*keep, values.alias("_values"), dates.alias("_dates"))
    flags = arrays.select("*", F.transform("_values", _present).alias("_flags"))
    last_from_end = F.array_position(F.reverse("_flags"), True).cast("int")
    return flags.select(
        *keep, "_values", "_dates",
        F.array_position("_flags", True).cast("int").alias("_first"),
        F.when(last_from_end > 0, F.size("_flags") - last_from_end + F.lit(1)).otherwise(F.lit(0)).alias("_last"),
        F.aggregate("_flags", F.lit(0), lambda acc, f: acc + F.when(f, 1).otherwise(0)).alias("_observed"),
    )


def zip_metro_lookup(hvi: DataFrame) -> DataFrame:
    """Per ZIP with any value: city, metro, county and its first observation.

    Rows are ranked by SizeRank, then RegionID; the first row holding any
    value wins, and its earliest month with a value gives date and value.
    Each row finds its own first month with array functions, so only one
    candidate per index row reaches the per-ZIP choice.
    """
    keep = ["RegionName", "SizeRank", "RegionID", "City", "Metro", "CountyName"]
    rows = _with_month_flags(hvi, keep).where((F.col("_first") > 0) & F.col("RegionName").isNotNull())
    rows = rows.select(
        *keep,
        F.element_at("_dates", F.col("_first")).alias("date"),
        F.element_at("_values", F.col("_first")).alias(HOME_VALUE_COLUMN),
    )
    winners = keep_first(rows, "RegionName", ["SizeRank", "RegionID"])
    return winners.select(
        F.col("RegionName").alias("zip"),
        F.col("City").alias("city"),
        F.col("Metro").alias("metro"),
        F.col("CountyName").alias("county"),
        "date",
        HOME_VALUE_COLUMN,
    )


def home_value_gap_report(hvi: DataFrame) -> DataFrame:
    """Per index row: first and last month with a value, months observed and missing between."""
    rows = _with_month_flags(hvi, ["RegionID", "RegionName"])
    first, last, observed = F.col("_first"), F.col("_last"), F.col("_observed")
    has = first > 0
    return rows.select(
        "RegionID",
        F.col("RegionName").alias("zip"),
        F.when(has, F.element_at("_dates", first)).alias("first_date"),
        F.when(has, F.element_at("_dates", last)).alias("last_date"),
        observed.cast("long").alias("observed_months"),
        F.when(has, last - first + F.lit(1) - observed).otherwise(F.lit(0)).cast("long").alias("gap_months"),
    )
