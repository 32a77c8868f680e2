"""Gapless global positions of rows, computed without a global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows are ranked inside this many hash buckets; a bucket's rows spill if they must.
BUCKETS = 2048


def with_positions(
    rows: DataFrame, spread: list[Column], order: list[Column], into: str, within: list[str] = (), size: Column | None = None
) -> DataFrame:
    """``rows`` with a long column ``into``: what comes before each row.

    The order is that of the hash of ``spread`` and then ``order``, so it
    depends on the values alone and not on how they are stored.  ``into``
    counts the earlier rows, or sums ``size`` over them.  ``within`` names
    columns whose values have a count of their own each.  Rows equal in
    ``spread`` and ``order`` take consecutive places in any order.

    A value of ``within`` may hold most rows: its buckets are ranked apart, and
    only one total per bucket is summed in one place.
    """
    size = F.lit(1) if size is None else size
    salted = rows.withColumns({
        "_bucket": F.pmod(F.xxhash64(*spread), F.lit(BUCKETS)).cast("int"),
        "_size": size.cast("long"),
    })
    keys = [*within, "_bucket"]
    totals = salted.groupBy(*keys).agg(F.sum("_size").alias("_total"))
    before = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(k).alias(f"_{k}") for k in keys], F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = salted.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    joined = placed.join(offsets, same)
    return joined.select(*rows.columns, (F.col("_offset") + F.col("_inside")).alias(into))
