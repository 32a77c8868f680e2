"""Projections, renames and row filters.

These are thin on purpose: each is one DataFrame call, named for the step
it performs in a pipeline so that plans read like the job they describe.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the listed columns, in the listed order."""
    return df.select(*[F.col(f"`{n}`") for n in names])


def exclude_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the listed columns; names that are absent are ignored."""
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | list[str]) -> DataFrame:
    """Rename by name (a mapping) or by position (a list of new names)."""
    if isinstance(mapping, Mapping):
        return df.withColumnsRenamed(dict(mapping))
    names = list(mapping)
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def harmonize_keys(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Give a source the shared key names, as 64-bit integers."""
    out = df.withColumnsRenamed(dict(mapping))
    return out.withColumns({new: F.col(new).cast("long") for new in mapping.values()})


def suffix_columns(df: DataFrame, suffix: str, keys: Iterable[str]) -> DataFrame:
    """Tag every non-key column with the source's suffix."""
    keys = list(keys)
    return df.select(
        *[F.col(k) for k in keys],
        *[F.col(f"`{c}`").alias(c + suffix) for c in df.columns if c not in keys],
    )


def drop_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the columns."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Keep rows whose column equals one of the values exactly."""
    return df.where(F.col(column).isin(list(values)))


def all_equal(conditions: Mapping[str, object]) -> Column:
    cond = F.lit(True)
    for c, v in conditions.items():
        cond = cond & (F.col(c) == F.lit(v))
    return cond


def filter_equals(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Keep rows equal to every given value (case-sensitive for text)."""
    return df.where(all_equal(conditions))
