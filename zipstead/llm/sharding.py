"""Reproducible shuffle into shards by a Feistel permutation of row numbers.

Every row has a global number.  A keyed permutation of all numbers gives it a
shuffled position, from which its shard and its slot there follow by division.
Nothing is drawn at random or sorted by a random key: the same rows and seed
always give the same shards, and any position can be computed on its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipstead.llm.ranks import with_positions

ROUNDS = 6
#: A walk over this many points outside the range has a chance below 1e-40.
MAX_WALK = 32


def permuted(number: Column, n: int, seed: int) -> Column:
    """The place of ``number`` in a shuffle of 0 to n - 1 that ``seed`` fixes.

    The permutation acts on a grid of height times width points, the smallest
    near-square one with at least n.  A point from n on is permuted again
    until it falls below n, which keeps the map one-to-one.
    """
    height = max(1, math.isqrt(max(n - 1, 0)) + 1)
    width = max(1, -(-n // height))

    def once(x: Column) -> Column:
        start = F.struct((x / width).cast("long").alias("a"), (x % width).alias("b"))

        def turn(state: Column, i: Column) -> Column:
            side = F.when(i % 2 == 0, F.lit(height)).otherwise(F.lit(width)).cast("long")
            moved = F.pmod(state["a"] + F.pmod(F.xxhash64(state["b"], i, F.lit(seed)), side), side)
            return F.struct(state["b"].alias("a"), moved.alias("b"))

        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["a"] * width + s["b"])

    steps = min(height * width - n + 1, MAX_WALK)
    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)), number.cast("long"),
        lambda x, i: F.when((i == 1) | (x >= n), once(x)).otherwise(x),
    )
    return F.when(walk < n, walk).otherwise(F.raise_error(F.lit("the walk left the range of row numbers")).cast("long"))


def assign_shards(rows: DataFrame, key: str, shards: int, seed: int = 0, also_by: list[str] = ()) -> DataFrame:
    """``rows`` with the columns ``shard`` (int) and ``slot`` (long).

    Shards differ by at most one row, and the slots of each run from 0 without
    gaps.  Rows are numbered by ``key``; rows equal in it, or without one, are
    told apart by the columns ``also_by``, and rows equal in all of these share
    their places in any order.  An empty table gives an empty table.  Columns
    of ``rows`` named shard or slot are replaced.
    """
    rest = rows.drop("shard", "slot")
    by = [F.col(c) for c in (key, *also_by)]
    n = rest.select(F.count(F.lit(1))).first()[0]
    numbered = with_positions(rest, spread=by, order=by, into="_number")
    placed = numbered.withColumn("_place", permuted(F.col("_number"), n, seed))
    return placed.select(
        *rest.columns,
        (F.col("_place") % shards).cast("int").alias("shard"),
        (F.col("_place") / shards).cast("long").alias("slot"),
    )


def measured_documents(docs: DataFrame) -> DataFrame:
    """Id, size in a shard file (text bytes plus a header of 16) and checksum of each document."""
    text = F.col("text")
    return docs.select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards with equal row counts, in shuffled order."""
    return shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def sharded_texts(docs: DataFrame, shards: int = 40, seed: int = 20240229) -> DataFrame:
    """``docs`` with all its columns, and the shard and slot of each row."""
    return assign_shards(docs, "doc_id", shards, seed, also_by=["text"])


def shard_documents(docs: DataFrame, shards: int = 40, seed: int = 20240229) -> DataFrame:
    """Shard and slot of each document; ``law`` says what is held equal: the row counts."""
    placed = assign_shards(measured_documents(docs), "doc_id", shards, seed, also_by=["size", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
