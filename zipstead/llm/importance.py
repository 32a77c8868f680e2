"""Drawing the documents that look most like a target text, with some chance.

Words are hashed into buckets.  A bucket's gain says how much more often its
words occur in the target than in the corpus, and a document's weight is the
mean gain of its words.  Noise of the Gumbel distribution is added to each
weight, so that taking the highest scores draws documents without replacement
in proportion to the exponential of their weights.

The lowest score drawn is found without sorting all scores: a quantile sketch
gives a bracket around it, exact counts outside the bracket prove that the
cutoff lies within or widen it, and only the rows inside are sorted.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zipstead.sinks.storage import saved

BUCKETS = 10_000
#: ASCII letters and digits and every character beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Bytes of a text whose words are listed at a time.
PIECE = 1 << 20
#: Half the width of the first bracket, as a share of the rows.
MARGIN = 0.002


def word_buckets(text: str | None, buckets: int = BUCKETS, longest: int = 1) -> tuple[np.ndarray, int]:
    """How often each bucket occurs among the runs of 1 to ``longest`` words of a text, and its number of words.

    Only A to Z are lower-cased.  Null and empty texts have no words.
    """
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    counts, n_words, before, at = np.zeros(buckets, np.int64), 0, [], 0
    while at < len(data):
        cut = WORD.match(data, min(at + PIECE, len(data)))
        end = cut.end() if cut else at + PIECE
        words = WORD.findall(data, at, end)
        for size in range(1, longest + 1):
            run = before[len(before) - size + 1 :] + words if size > 1 else words
            grams = map(b" ".join, zip(*(run[i:] for i in range(size)))) if size > 1 else run
            hashes = np.fromiter(map(zlib.crc32, grams), np.int64)
            counts += np.bincount(hashes % buckets, minlength=buckets)
        n_words += len(words)
        before = (before + words)[-longest + 1 :] if longest > 1 else []
        at = end
    return counts, n_words


def bucket_totals(texts: DataFrame, text: str, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """Occurrences of each bucket in all texts.

    Every task sends one row per bucket at most, and so does the result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += word_buckets(value.as_py(), buckets, longest)[0]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], ["bucket", "n"])

    rows = texts.select(text).mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect()
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down.

    Each bucket counts as seen once more than it was.
    """
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratios = [(t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, key: str, text: str, longest: int = 1) -> DataFrame:
    """``key``, n_words, n_features and weight of each document: the mean gain of its features, rounded down.

    A document without words has the weight 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value in batch.column(1):
                counts, n_words = word_buckets(value.as_py(), len(gains), longest)
                n = int(counts.sum())
                out.append((n_words, n, int(counts @ gains) // n if n else 0))
            columns = [pa.array(c, pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(key).cast("long").alias("key"), text).mapInArrow(run, "key long, n_words long, n_features long, weight long")
    return rows.withColumnRenamed("key", key)


def noise(key: str, seed: int) -> Column:
    """A thousandfold draw from the Gumbel distribution that ``seed`` and the key fix."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 2**32)))


def numbered(rows: DataFrame, order: list[Column], into: str) -> DataFrame:
    """``rows`` with their place in the whole order, from 1; sorted in many tasks and stored."""
    placed = saved(rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_place", 33)
    parts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy().orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_place") - F.shiftleft(F.col("_part"), 33) + 1
    return placed.join(F.broadcast(offsets), part == F.col("_part")).select(*rows.columns, place.alias(into))


def bracket(rows: DataFrame, score: str, take: int, total: int, margin: float = MARGIN) -> tuple[int, int, int]:
    """Two scores around the ``take``-th highest of ``total`` rows, and how many rows are above both.

    Quantile sketches propose them.  The count of the rows above and inside is
    exact; if the wanted row is in neither place, the bracket is widened.
    """
    while True:
        at = 1 - take / total
        ends = [max(at - margin, 0.0), min(at + margin, 1.0)]
        low, high = rows.agg(F.percentile_approx(score, ends, 10_000)).first()[0]
        above, inside = rows.agg(F.count_if(F.col(score) > high), F.count_if(F.col(score).between(low, high))).first()
        if above < take <= above + inside:
            return low, high, above
        margin = margin * 4 + 1 / total


def draw_highest(scored: DataFrame, key: str, score: str, take: int, total: int, into: str = "rank") -> DataFrame:
    """The ``take`` rows with the highest scores, with their rank from 1; smaller keys win ties.

    Rows equal in score and key share their ranks in any order.
    """
    order = [F.col(score).desc(), F.col(key).asc_nulls_last()]
    if not take:
        return scored.limit(0).withColumn(into, F.lit(None).cast("long"))
    low, high, above = bracket(scored, score, take, total)
    inside = numbered(scored.where(F.col(score).between(low, high)).select(score, key), order, "_at")
    last = inside.where(F.col("_at") == take - above).first()
    same = F.col(score) == last[score]
    in_time = F.lit(True) if last[key] is None else F.col(key) <= last[key]
    return numbered(scored.where((F.col(score) > last[score]) | (same & in_time)), order, into).where(F.col(into) <= take)


def resampled(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 10, min_words: int = 20,
    seed: int = 2024, longest: int = 1,
) -> DataFrame:
    """One row per document: key, n_features, weight, score and rank, null if it was not drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn,
    those that look most like the texts of ``target`` first.  Keys that are
    not null should be unique: rows that share one share their luck.  An
    empty table gives an empty table.
    """
    gains = bucket_gains(bucket_totals(docs, text, longest=longest), bucket_totals(target, text, longest=longest))
    weighed = weigh(docs, gains, key, text, longest).withColumn("score", F.col("weight") + noise(key, seed))
    scored = saved(weighed.withColumn("_row", F.monotonically_increasing_id()), "scored")
    able = scored.where(F.col("n_words") >= min_words)
    total = able.count()
    drawn = draw_highest(able, key, "score", total * percent // 100, total)
    rest = scored.join(drawn.select("_row"), "_row", "left_anti").withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).select(key, "n_features", "weight", "score", "rank")


def documents_like_benchmarks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark items."""
    read = lambda name: spark.read.parquet(f"{sf_dir}/{name}.parquet")
    return resampled(read("documents"), read("benchmark"))
