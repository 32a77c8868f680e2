"""Equi-joins used by the pipelines: crosswalks, lookups and N-way merges."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when its plan promises at most so many bytes, or
# its caller so many rows; larger ones are left to a shuffle join (or to adaptive
# execution, which may still broadcast them once their real size is known).
BROADCAST_MAX_BYTES = 256 << 20
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, rows: int | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it is known to be small; runs no job.

    ``rows`` is a proven upper bound on the row count, if the caller has one.
    Otherwise the optimizer's size estimate decides: it starts from the sizes
    of the files that ``df`` reads.
    """
    if rows is not None:
        return F.broadcast(df) if rows <= max_rows else df
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(df) if int(str(size)) <= BROADCAST_MAX_BYTES else df


def crosswalk(
    df: DataFrame,
    mapping: DataFrame,
    left_on: str,
    right_on: str,
    target: str,
    order: str | Sequence[str],
) -> DataFrame:
    """Map ``df[left_on]`` through a one-to-many mapping forced to many-to-one.

    Each key keeps only its first mapping row by ``order`` (even when that
    row's target is null); keys whose first row has a null target, and rows
    of ``df`` whose key has no mapping, are dropped.  The result is ``df``
    with ``right_on`` and ``target`` added.
    """
    from zipstead.operators.order import keep_first

    first = keep_first(mapping.select(right_on, target, *([order] if isinstance(order, str) else order)), right_on, order)
    first = first.where(F.col(target).isNotNull()).select(right_on, target)
    return df.join(broadcast_if_small(first), df[left_on] == first[right_on], "inner")


def left_join_all(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """N-way left join on a composite key; the first table fixes the rows."""
    return reduce(lambda left, right: left.join(right, list(keys), "left"), dfs)


def outer_join_all(dfs: Sequence[DataFrame], keys: Sequence[str], unique_keys: bool = True) -> DataFrame:
    """N-way full outer join on ``keys``; absent inputs give nulls.

    With ``unique_keys`` (each input has at most one row per non-null key, as
    every grouped result does) the join is computed as a union followed by
    one grouped ``max``: inputs that are already hash-partitioned on the keys
    keep that partitioning through the union, so no further shuffle is
    planned.  Non-key column names must differ between inputs.  Otherwise
    the inputs are folded with pairwise full outer joins.
    """
    keys = list(keys)
    if not unique_keys:
        return reduce(lambda left, right: left.join(right, keys, "full"), dfs)
    value_cols = [c for df in dfs for c in df.columns if c not in keys]
    if len(set(value_cols)) != len(value_cols):
        raise ValueError("non-key column names must be unique across inputs")
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return union.groupBy(*keys).agg(*[F.max(f"`{c}`").alias(c) for c in value_cols])


def enrich(df: DataFrame, lookup: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Left join of ``columns`` from a lookup with unique ``key``; unmatched rows stay."""
    small = lookup.select(key, *columns)
    return df.join(broadcast_if_small(small), on=key, how="left")
