"""Connected components of large graphs with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipstead.sinks.storage import saved


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``root`` of each vertex of ``edges`` (columns a and b, longs).

    ``root`` is the smallest vertex of the component.  Each pass links every
    vertex's neighbours to their smallest one, first those above the vertex
    and then those below, until every component is a star.  A star of any size
    is grouped with partial minima, so no vertex gathers its neighbours in one
    task.  Each pass is saved, which keeps the plan short.
    """
    links = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(lowest, "a")
        small = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").unionAll(lowest.select("a", F.col("low").alias("b")))
        new = saved(small.distinct(), "links")
        changed = new.exceptAll(links).isEmpty() and links.exceptAll(new).isEmpty()
        links = new
        if changed:
            break
    roots = links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    return roots.unionAll(links.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
