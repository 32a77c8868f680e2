"""Interleaving sources so that every prefix follows the target weights.

Each source is cut into blocks of text.  Block i of a source with weight w may
start at slot i / w and must be done by slot (i + 1) / w.  Serving the earliest
deadline among the blocks that may start keeps every source within one block of
its share at every moment.  Weights are whole parts of a fixed period, so the
schedule of one period repeats, and the slot of any block follows from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zipstead.llm.ranks import with_positions

#: Slots of one period, and so the precision of the weights.
PERIOD = 1000
BLOCK_BYTES = 1 << 16
#: Shares are raised to this power and scaled to sum to one: small sources gain.
FLATTEN = 0.7
#: Times that a source is read at most; its share then goes to the others.
READINGS = 4
#: More sources than this must be grouped first; the plan of slots stays under 1 MB.
MAX_SOURCES = 2000


def _schedule(parts: Column, period: Column) -> Column:
    """For each slot of a period, the place in ``parts`` of the source it serves.

    ``parts`` holds whole numbers that sum to ``period``.  A source with c
    parts and k blocks served may start its next at k * period / c.
    """

    def serve(state: Column, slot: Column) -> Column:
        options = F.transform(
            F.zip_with(parts, state["served"], lambda c, k: F.struct(c.alias("c"), k.alias("k"))),
            lambda x, i: F.when(
                (x["k"] < x["c"]) & (x["k"] * period <= slot * x["c"]),
                F.struct(F.ceil((x["k"] + 1) * period / x["c"]).alias("deadline"), i.alias("source")),
            ),
        )
        take = lambda chosen: F.struct(
            F.transform(state["served"], lambda k, i: k + F.when(i == chosen, 1).otherwise(0).cast("long")).alias("served"),
            F.concat(state["slots"], F.array(chosen)).alias("slots"),
        )
        # A lambda over an array of one value evaluates the choice once per slot.
        return F.get(F.transform(F.array(F.array_min(options)["source"]), take), 0)

    start = F.struct(
        F.transform(parts, lambda _: F.lit(0).cast("long")).alias("served"),
        F.array().cast("array<int>").alias("slots"),
    )
    return F.aggregate(F.sequence(F.lit(0).cast("long"), period - 1), start, serve, lambda s: s["slots"])


def plan_slots(sizes: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """One row per source: its parts of a period and the slots that serve it.

    ``sizes`` has the columns source and bytes.  ``weights`` are target shares
    of text by source name; a source it leaves out keeps its share of the
    bytes.  Without ``weights``, flattened shares are the targets.  Every
    source gets one part at least.
    """
    everything = Window.partitionBy()
    few = F.count(F.lit(1)).over(everything) <= MAX_SOURCES
    sizes = sizes.withColumn(
        "bytes", F.when(few, F.col("bytes")).otherwise(F.raise_error(F.lit("too many sources: group them")).cast("long"))
    )
    share = F.greatest("bytes", F.lit(1)) / F.sum(F.greatest("bytes", F.lit(1))).over(everything)
    if weights is None:
        target = F.pow(share, F.lit(FLATTEN))
    else:
        target = share
        for name, weight in weights.items():
            target = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(target)
    period = F.greatest(F.lit(PERIOD), 10 * F.count(F.lit(1)).over(everything)).cast("long")
    aimed = sizes.withColumn("_target", target).withColumn("_period", period)
    exact = F.col("_target") / F.sum("_target").over(everything) * (F.col("_period") - F.count(F.lit(1)).over(everything))
    floored = aimed.withColumn("_exact", exact).withColumn("_parts", F.floor("_exact") + 1)
    left = F.col("_period") - F.sum("_parts").over(everything)
    rank = F.row_number().over(Window.partitionBy().orderBy((F.col("_exact") - F.floor("_exact")).desc(), "source"))
    whole = floored.withColumn("_left", left).withColumn("_parts", F.col("_parts") + F.when(rank <= F.col("_left"), 1).otherwise(0))
    listed = whole.groupBy().agg(
        F.sort_array(F.collect_list(F.struct("source", "bytes", "_parts"))).alias("sources"), F.max("_period").alias("period")
    )
    served = listed.select(
        "sources", "period",
        F.posexplode(_schedule(F.transform("sources", lambda s: s["_parts"]), F.col("period"))).alias("slot", "place"),
    )
    named = served.select(F.get("sources", "place").alias("of"), "period", "slot")
    return named.groupBy("of.source", "of.bytes", "period").agg(F.sort_array(F.collect_list("slot")).alias("slots"))


def _slot_of(block: Column, parts: Column) -> Column:
    return F.floor(block / parts) * F.col("_period") + F.get("_slots", (block % parts).cast("int"))


def interleave(
    docs: DataFrame, source: str = "source", text: str = "text", order: list[str] = ("doc_id",),
    weights: dict[str, float] | None = None, block_bytes: int = BLOCK_BYTES, into: str = "mix", readings: int = READINGS,
) -> DataFrame:
    """``docs`` in mixed order, with a struct column ``into``: epoch, block, slot, offset.

    Sorting by ``slot`` and ``offset`` gives the mix.  It ends when the source
    that lasts longest has been read once; the others start over as often as
    their weights ask, but are read ``readings`` times at most, and ``epoch``
    counts the readings.  So every document appears at least once.  The slots
    of a source that is used up stay empty, which leaves its share to the
    others in proportion to their weights.

    Null sources form a source of their own.  Null and empty texts take one
    byte.  Rows equal in source, ``order`` and text size stand in any order
    among themselves.  A text longer than a block delays the next block of its
    source.  An empty table gives an empty table.  A column named ``into`` is
    replaced.
    """
    rest = docs.drop(into)
    bytes_ = F.greatest(F.coalesce(F.octet_length(F.col(text)), F.lit(0)), F.lit(1)).cast("long")
    sized = rest.withColumns({"_source": F.col(source), "_bytes": bytes_})
    by = [F.col(c) for c in order] + [F.col("_bytes")]
    placed = with_positions(sized, spread=by, order=by, into="_at", within=["_source"], size=F.col("_bytes"))
    sizes = sized.groupBy("_source").agg(F.sum("_bytes").alias("bytes")).withColumnRenamed("_source", "source")
    plan = plan_slots(sizes, weights).select(
        F.col("source").alias("_of"), F.col("period").alias("_period"), F.col("slots").alias("_slots"),
        F.ceil(F.col("bytes") / block_bytes).alias("_blocks"),
    )
    parts = F.size("_slots")
    last = F.col("_blocks") - 1
    until = F.max(_slot_of(last, parts)).over(Window.partitionBy())
    begun = F.size(F.filter("_slots", lambda slot: slot <= F.col("_until") % F.col("_period")))
    plan = plan.withColumn("_until", until).withColumn("_quota", F.least(F.floor(F.col("_until") / F.col("_period")) * parts + begun, readings * F.col("_blocks")))
    return (
        placed.join(F.broadcast(plan), F.col("_source").eqNullSafe(F.col("_of")))
        .withColumn("_block", F.floor(F.col("_at") / block_bytes))
        .withColumn("_epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_quota") - 1 - F.col("_block")) / F.col("_blocks")))))
        .withColumn("_turn", F.col("_epoch") * F.col("_blocks") + F.col("_block"))
        .select(
            *rest.columns,
            F.struct(
                F.col("_epoch").alias("epoch"),
                F.col("_turn").alias("block"),
                _slot_of(F.col("_turn"), parts).alias("slot"),
                (F.col("_at") % block_bytes).alias("offset"),
            ).alias(into),
        )
    )


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of each document in the mix of all sources, once per reading."""
    size = F.octet_length("text").cast("long").alias("size")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text", size)
    return interleave(docs).select("doc_id", "source", "size", "mix.*")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as often as the mix reads each of them; same columns.

    The rows are not sorted into the mix: they are meant to be shuffled next.
    """
    return interleave(docs, into="_mix").select(*[F.col(f"`{c}`") for c in docs.columns])
