"""Grouped sums and means, the long-to-wide pivot and row deduplication.

Every aggregate here is algebraic (sum, count, mean), so Spark computes a
partial result per partition before the shuffle: a key holding a third of
all rows ships one partial row per partition, not its rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipstead.functions import missing_as_null, year_of


def _keys_present(keys: Iterable[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def sum_or_zero(c: Column | str) -> Column:
    """Sum of the non-missing values, 0 when there are none."""
    return F.coalesce(F.sum(missing_as_null(F.col(c) if isinstance(c, str) else c)), F.lit(0.0))


def mean_or_null(c: Column | str) -> Column:
    """Unweighted mean of the non-missing values, null when there are none."""
    return F.avg(missing_as_null(F.col(c) if isinstance(c, str) else c))


AGGREGATES = {"sum": sum_or_zero, "mean": mean_or_null}


def rollup_columns(spec: Sequence[tuple[str, str, str]]) -> list[Column]:
    """Aggregate columns for a (output, 'sum'|'mean', input) spec."""
    return [AGGREGATES[how](src).alias(out) for out, how, src in spec]


def group_sum(df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """Sum per group, skipping missing values; rows with a null key are dropped."""
    return df.where(_keys_present(keys)).groupBy(*keys).agg(sum_or_zero(column).alias(alias or column))


def group_mean(df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """Unweighted mean per group, skipping missing values; null keys are dropped."""
    return df.where(_keys_present(keys)).groupBy(*keys).agg(mean_or_null(column).alias(alias or column))


def grouped_rollup(
    df: DataFrame, keys: Sequence[str], spec: Sequence[tuple[str, str, str]], keys_never_null: bool = False
) -> DataFrame:
    """Many named sums and means over the same grouping; null keys are dropped.

    ``keys_never_null`` skips that filter for keys made by strict casts,
    which fail instead of giving null, so they are not computed twice.
    """
    rows = df if keys_never_null else df.where(_keys_present(keys))
    return rows.groupBy(*keys).agg(*rollup_columns(spec))


def yearly_rollup(
    df: DataFrame,
    key: str | Sequence[str],
    date: str,
    spec: Sequence[tuple[str, str, str]],
    year_name: str = "year",
    keys_never_null: bool = False,
) -> DataFrame:
    """Sums and means grouped by key(s) and the calendar year of ``date``."""
    keys = [key] if isinstance(key, str) else list(key)
    with_year = df.withColumn(year_name, year_of(date))
    return grouped_rollup(with_year, [*keys, year_name], spec, keys_never_null)


def group_mean_numeric(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean of every numeric non-key column; other columns are left out."""
    numeric = [
        f.name for f in df.schema.fields
        if f.name not in keys and isinstance(f.dataType, T.NumericType)
    ]
    return df.where(_keys_present(keys)).groupBy(*keys).agg(
        *[mean_or_null(f"`{c}`").alias(c) for c in numeric]
    )


def pivot_series(
    df: DataFrame,
    keys: Sequence[str],
    series: str,
    value: str,
    spec: Sequence[tuple[str, str, str]],
    anchor: str,
) -> DataFrame:
    """Long statistics to one wide row per key, each series with its own aggregate.

    ``spec`` lists (series code, 'sum'|'mean', output column).  One grouped
    aggregation computes every series at once; only groups with at least one
    non-missing value of the ``anchor`` series survive.
    """
    v = missing_as_null(F.col(value))
    aggs = []
    for code, how, out in spec:
        picked = F.when(F.col(series) == F.lit(code), v)
        aggs.append((F.sum(picked) if how == "sum" else F.avg(picked)).alias(out))
    anchor_n = F.count(F.when(F.col(series) == F.lit(anchor), v)).alias("_anchor_n")
    out = df.where(_keys_present(keys)).groupBy(*keys).agg(*aggs, anchor_n)
    return out.where(F.col("_anchor_n") > 0).drop("_anchor_n")


def distinct_rows(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Rows without exact repeats; nulls compare equal to nulls, NaN to NaN.

    Columns in ``ignore`` do not take part in the comparison; one row of each
    group of otherwise equal rows is kept.
    """
    if not ignore:
        return df.distinct()
    return df.dropDuplicates([c for c in df.columns if c not in set(ignore)])
