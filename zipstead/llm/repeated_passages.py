"""Long passages that documents share word for word, by sparse suffix arrays.

A full suffix array has an entry per character.  Here only suffixes at
minimisers are kept: the smallest hash of eight words in every window, which
any copy of a passage of at least 50 words selects too.  Suffixes whose first
eight words occur in several texts are sorted, each is compared with its
neighbours, and matches are extended to the left and right.  Spans found from
different suffixes are merged, so passages of any length are covered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zipstead.sinks.storage import saved
from zipstead.llm.words import find_words, shingles, text_groups

PASSAGE_WORDS = 50
KEY_WORDS = 8
#: Keys in a window: a passage of PASSAGE_WORDS words holds one whole window.
WINDOW = PASSAGE_WORDS - KEY_WORDS + 1
#: Bytes of text that a suffix brings along on each side.  Longer matches are
#: put together from several suffixes.
LEFT, RIGHT = 448, 512
#: Sorted suffixes that each one is compared with.
NEIGHBOURS = 8


def minimisers(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start (bytes) and key of the suffixes to keep."""
    words = find_words(texts)
    n = len(words.hash) - PASSAGE_WORDS + 1
    if n <= 0:
        return words.text[:0], words.start[:0], words.hash[:0]
    # Keys that reach into the next text belong to no whole window.
    _, key = shingles(type(words)(np.zeros_like(words.text), words.start, words.end, words.hash), KEY_WORDS)
    chosen = []
    for first in range(0, n, 1 << 20):
        part = key[first : first + (1 << 20) + WINDOW - 1]
        low = (part & ~np.uint64(0x3FFFFF)) | np.arange(len(part), dtype=np.uint64)
        span = 1
        while span < WINDOW:  # the minimum over a window from minima over shorter ones
            step = min(span, WINDOW - span)
            low = np.minimum(low[:-step], low[step:])
            span += step
        start = first + np.arange(len(low))
        inside = words.text[start] == words.text[start + PASSAGE_WORDS - 1]
        chosen.append(first + np.unique(low[inside] & np.uint64(0x3FFFFF)).astype(np.int64))
    at = np.unique(np.concatenate(chosen))
    # In a run of one repeated word every key is a minimiser; the first one stands for all.
    at = at[(at == 0) | (key[at] != key[at - 1]) | (words.text[at] != words.text[at - 1])]
    return words.text[at], words.start[at], key[at]


def _anchors(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, group in text_groups(batch.column(1).to_pylist()):
                row, start, key = minimisers(group)
                columns = [batch.column(0).take(pa.array(first + row)), pa.array(start.astype(np.int32)), pa.array(key.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "key"])

    return texts.select("id", "text").mapInArrow(run, "id long, start int, key long")


def _suffixes(texts: DataFrame) -> DataFrame:
    """A row per suffix, from texts with an array ``at`` of starts and keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for i, text, low, at in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode("utf-8", "surrogatepass")
                for a in at:
                    s = a["start"]
                    out.append((a["key"], data[s : s + RIGHT], data[max(s - LEFT, 0) : s][::-1], i, low, s))
                if len(out) > 2000:
                    yield _batch(out)
                    out = []
            if out:
                yield _batch(out)

    kinds = {"key": pa.int64(), "right": pa.binary(), "left": pa.binary(), "id": pa.int64(), "low": pa.int64(), "start": pa.int32()}

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], list(kinds))

    schema = "key long, right binary, left binary, id long, low long, start int"
    return texts.select("id", "text", "low", "at").mapInArrow(run, schema)


def _padded(column: pa.Array, width: int, fill: bytes) -> np.ndarray:
    """Bytes of each value in a row of ``width``; different fills never match."""
    return np.frombuffer(b"".join(v.ljust(width, fill) for v in column.to_pylist()), np.uint8).reshape(-1, width)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of each two rows."""
    other = (a != b) | (a == 0)
    first = other.argmax(axis=1)
    return np.where(other[np.arange(len(other)), first], first, a.shape[1])


def _matches(suffixes: DataFrame) -> DataFrame:
    """Suffixes that share a passage with a neighbour: chain, id, low, start and end of the match.

    Neighbours that match are in one chain.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        chain = TaskContext.get().partitionId() << 40
        rest = None
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                key, ids, low, start = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 3, 4, 5))
                now = [key, _padded(batch.column(1), RIGHT, b"\0"), _padded(batch.column(2), LEFT, b"\0"), ids, low, start]
                now += [np.full(len(key), -1), np.zeros(len(key), np.int32), np.zeros(len(key), np.int32)]
                old = 0 if rest is None else len(rest[0])
                if rest is not None:
                    now = [np.concatenate(x) for x in zip(rest, now)]
                key, right, left, ids, low, start, chains, before, after = now
                n = len(key)
                previous = np.arange(n)
                for lag in range(1, min(NEIGHBOURS, n - 1) + 1):
                    i = np.arange(max(lag, old), n)
                    i = i[key[i] == key[i - lag]]
                    if not len(i):
                        break
                    r, l = _common(right[i], right[i - lag]), _common(left[i], left[i - lag])
                    spaces = ((right[i] <= 32) & (np.arange(RIGHT) < r[:, None])).sum(1) + ((left[i] <= 32) & (np.arange(LEFT) < l[:, None])).sum(1)
                    good = (spaces >= PASSAGE_WORDS - 1) | (r + l >= LEFT + RIGHT)
                    i, r, l = i[good], r[good], l[good]
                    for j in (i, i - lag):
                        before[j], after[j] = np.maximum(before[j], l), np.maximum(after[j], r)
                    previous[i] = np.minimum(previous[i], i - lag)
                for i in range(old, n):
                    if previous[i] < i:
                        if chains[previous[i]] < 0:
                            chain += 1
                            chains[previous[i]] = chain
                        chains[i] = chains[previous[i]]
                done = max(n - NEIGHBOURS, 0)
                yield _found(now, slice(0, done))
                rest = [x[done:] for x in now]
        if rest is not None:
            yield _found(rest, slice(None))

    def _found(rows: list[np.ndarray], part: slice) -> pa.RecordBatch:
        _, _, _, ids, low, start, chains, before, after = (x[part] for x in rows)
        k = chains >= 0
        columns = (chains[k], ids[k], low[k], (start[k] - before[k]).astype(np.int32), (start[k] + after[k]).astype(np.int32))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["chain", "id", "low", "start", "stop"])

    dealt = suffixes.repartition("key").sortWithinPartitions("key", "right")
    return dealt.mapInArrow(run, "chain long, id long, low long, start int, stop int")


def shared_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per span to remove: key, start_byte, end_byte and kept_<key>.

    A span holds at least 50 words (the outer two may be parts of words
    only) that also stand in a text with a smaller key, or earlier in the
    same text; the first occurrence stays.  ``key`` must be a long.  Offsets
    count UTF-8 bytes.  Overlapping spans of a document are merged, and
    ``kept_<key>`` then names the smallest document they repeat.  Documents
    equal to an earlier one are removed whole if they have 50 words.  Null and
    short texts have no spans; texts without a key come last.
    """
    last = F.lit((1 << 63) - 1)
    size = F.octet_length(F.col(text))
    rows = docs.select(F.coalesce(F.col(key), last).alias("key"), F.xxhash64(F.col(text)).alias("id"), F.col(text).alias("text"), size.alias("size"))
    rows = rows.where(F.col("size") >= 2 * PASSAGE_WORDS - 1)
    anchors = saved(_anchors(rows), "anchors")
    keys = anchors.groupBy("key").agg(F.min(F.struct("id", "start")).alias("a"), F.max(F.struct("id", "start")).alias("b")).where("a != b")
    wanted = anchors.join(keys.select("key"), "key").groupBy("id").agg(F.collect_set(F.struct("start", "key")).alias("at"))
    lowest = rows.groupBy("id").agg(F.min("key").alias("low"), F.count(F.lit(1)).alias("copies"))
    texts = rows.select("id", "text").join(wanted.join(lowest, "id"), "id").dropDuplicates(["id"])
    matches = saved(_matches(_suffixes(texts)), "matches")

    rank = F.struct("low", "id", "start")
    firsts = matches.groupBy("chain").agg(F.min(rank).alias("first"))
    later = matches.join(firsts, "chain").where(rank > F.col("first")).select("id", "start", "stop", F.col("first.low").alias("kept"))
    ordered = Window.partitionBy("id").orderBy("start", "stop")
    reach = F.max("stop").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    spans = (
        later.distinct()
        .withColumn("new", F.when(F.col("start") <= reach, 0).otherwise(1))
        .withColumn("span", F.sum("new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "span").agg(F.min("start").alias("start_byte"), F.max("stop").alias("end_byte"), F.min("kept").alias("kept"))
    )
    named = lambda c: F.when(F.col(c) != last, F.col(c))
    parts = spans.join(lowest, "id").select(named("low").alias(key), "start_byte", "end_byte", named("kept").alias(f"kept_{key}"))
    enough = anchors.select("id").distinct()
    repeated = rows.select("key", "id", "size").join(lowest.where("copies > 1"), "id").join(enough, "id", "left_semi")
    copies = repeated.where("key != low").select(named("key").alias(key), F.lit(0).alias("start_byte"), F.col("size").alias("end_byte"), named("low").alias(f"kept_{key}"))
    return parts.unionByName(copies)


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of at least 50 words that an earlier document already has."""
    return shared_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
