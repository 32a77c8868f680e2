"""Similarity join of texts on their word shingles, by chosen paths.

Two texts are linked if the Jaccard similarity of their sets of five-word
shingles is at least 0.8.  Candidates are found by splitting: in each run, all
texts are split by a sampled shingle (the one with the smallest value under a
random hash), which similar texts mostly share.  In small groups all pairs are
compared by their sketches.  In large ones each text is compared with one text,
the group's pivot: texts very close to it are done, and the others are split
again by the next sampled shingle.  Runs with other samples repeat this until a
linked pair is missed with a chance below one in a thousand; texts whose groups
need more splits get more runs.  Candidates that hang together are then
compared exactly on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zipstead.llm.components import components
from zipstead.sinks.storage import saved
from zipstead.llm.words import find_words, shingles, text_groups

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Runs, and sampled shingles per run.  A pair at the threshold stays together
#: over two splits with a chance of 0.64, and in one of eight runs with 0.9997.
RUNS = 8
DEPTH = 8
FIRST_SPLIT = 2
#: Groups up to this size are compared pair by pair, at some 30 microseconds a text.
#: Splitting them further would cost each text many more runs.
SMALL = 1024
#: Share of equal sketch values from which a pair is a candidate: four standard
#: deviations below the threshold.
SKETCH = RUNS * DEPTH
LIKELY = 0.8 - 4 * 0.05
#: Sketch values in which a text may differ from its group's pivot and be done.
#: A likely partner of such a text differs from the pivot in so many more values
#: at most as two likely texts do from each other, and is linked with it.
CLOSE = 6
LINKED = CLOSE + int((1 - LIKELY) * SKETCH)
#: Shingles that one task compares exactly; larger groups are dealt in blocks.
#: A text counts as 750 at least, so that a block has 2000 texts at most.
BLOCK_SHINGLES = 1_500_000
LEAST_SHINGLES = 750


def _runs_after(splits: int) -> int:
    """Runs that miss a pair at the threshold with a chance below one in a thousand.

    Each run draws its samples from the same SKETCH values, of which the pair shares k.
    """
    together = [comb(k, splits) / comb(SKETCH, splits) for k in range(SKETCH + 1)]
    chance = [comb(SKETCH, k) * SIMILARITY**k * (1 - SIMILARITY) ** (SKETCH - k) for k in range(SKETCH + 1)]
    runs = RUNS
    while sum(c * (1 - t) ** runs for c, t in zip(chance, together)) > 0.001:
        runs += 1
    return runs


RUNS_AFTER = [_runs_after(splits) for splits in range(1, DEPTH + 1)]


def _minima(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text numbers with words, their shingle counts and their sketches."""
    owner, value = shingles(find_words(texts), SHINGLE_WORDS)
    value = (value >> np.uint64(32)).astype(np.uint32)
    rng = np.random.default_rng(5)
    salt = rng.integers(0, 1 << 32, SKETCH, dtype=np.uint64).astype(np.uint32)
    factor = (rng.integers(0, 1 << 31, SKETCH, dtype=np.uint64) * 2 + 1).astype(np.uint32)
    head = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1]))) if len(owner) else np.zeros(0, np.int64)
    count = np.diff(np.concatenate((head, [len(owner)])))
    out = np.full((len(head), SKETCH), 0xFFFFFFFF, np.uint32)
    first = 0
    while first < len(head):  # a few thousand shingles at a time stay in the processor's cache
        last = max(int(np.searchsorted(head, head[first] + 30_000)), first + 1)
        begin, end = head[first], head[last] if last < len(head) else len(owner)
        part, at = value[begin:end], head[first:last] - begin
        for k in range(SKETCH):
            mixed = (part ^ salt[k]) * factor[k]
            out[first:last, k] = np.minimum.reduceat(mixed ^ (mixed >> np.uint32(15)), at)
        first = last
    return owner[head] if len(head) else owner, count, out


def _binary(values: np.ndarray) -> pa.Array:
    """The bytes of each row."""
    width = values.shape[1] * values.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(values), [None, pa.py_buffer(values.tobytes())]).cast(pa.binary())


def _marks(minima: np.ndarray) -> np.ndarray:
    """A byte of each sketch value: it tells unequal ones apart in 255 of 256 cases."""
    return minima.astype(np.uint8)


def _sketches(texts: DataFrame) -> DataFrame:
    """id, shingles (their number), sketch and marks of each text that has words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_groups(batch.column(1).to_pylist()):
                row, count, minima = _minima(texts)
                ids = batch.column(0).take(pa.array(first + row))
                yield pa.RecordBatch.from_arrays([ids, pa.array(count), _binary(minima), _binary(_marks(minima))], ["id", "shingles", "sketch", "marks"])

    return texts.select("id", "text").mapInArrow(run, "id long, shingles long, sketch binary, marks binary")


def _more_samples(sketches: DataFrame) -> DataFrame:
    """id, marks, run and sample for the runs after the first RUNS, up to each text's number ``runs``.

    Each run takes other values of the sketch, so the texts are not read again.
    """
    rng = np.random.default_rng(11)
    chosen = [rng.permutation(SKETCH)[:DEPTH] for _ in range(max(RUNS_AFTER))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs").to_numpy()
            sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint32).reshape(-1, SKETCH)
            for k in range(RUNS, int(runs.max(initial=0))):
                own = np.flatnonzero(runs > k)
                ids, marks = (batch.column(c).take(pa.array(own)) for c in ("id", "marks"))
                sample = _binary(sketch[own][:, chosen[k]])
                yield pa.RecordBatch.from_arrays([ids, marks, pa.array(np.full(len(own), k, np.int32)), sample], ["id", "marks", "run", "sample"])

    return sketches.select("id", "marks", "sketch", "runs").mapInArrow(run, "id long, marks binary, run int, sample binary")


def _beside_pivots(large: DataFrame) -> DataFrame:
    """``large`` with ``apart``: in how many sketch values each text differs from the lowest id of its path."""
    pivots = large.where("id = low").select("path", F.col("marks").alias("pivot"))
    rows = large.where("id != low").join(pivots, "path").select("id", "low", "marks", "run", "sample", "pivot")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, pivot = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SKETCH) for c in ("marks", "pivot"))
            apart = pa.array((own != pivot).sum(axis=1).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], apart], [*batch.schema.names[:5], "apart"])

    return rows.mapInArrow(run, "id long, low long, marks binary, run int, sample binary, apart int")


def _split(rows: DataFrame) -> tuple[list[DataFrame], DataFrame | None]:
    """Links (a, b) that join all likely pairs of the groups, and the number of
    splits of each text that needs more than the first.

    ``rows`` has id, marks, run and sample.  A path is the hash of the sampled shingles so far.
    """
    small, links, deep = None, [], None
    for depth in range(FIRST_SPLIT, DEPTH + 1):
        placed = rows.withColumn("path", F.xxhash64("run", F.expr(f"substring(sample, 1, {4 * depth})")))
        sizes = placed.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("low")).where("n > 1")
        sized = saved(placed.join(sizes, "path"), "split")
        ready = sized.where(F.col("n") <= SMALL).select("path", "id", "marks")
        small = ready if small is None else small.unionAll(ready)
        large = sized.where(F.col("n") > SMALL)
        if large.isEmpty():
            break
        if depth == DEPTH:
            links.append(large.where("id != low").select(F.col("id").alias("a"), F.col("low").alias("b")))
            break
        compared = saved(_beside_pivots(large), "pivots")
        links.append(compared.where(F.col("apart") <= LINKED).select(F.col("id").alias("a"), F.col("low").alias("b")))
        rows = compared.where(F.col("apart") > CLOSE).select("id", "marks", "run", "sample")
        reached = rows.select("id", F.lit(depth + 1).alias("splits")).distinct()
        deep = reached if deep is None else deep.unionAll(reached)
    return [_compare_small(small), *links], None if deep is None else deep.groupBy("id").agg(F.max("splits").alias("splits"))


def _candidates(sketches: DataFrame) -> DataFrame:
    """Links (a, b) that join all likely pairs."""
    sample = F.expr(f"substring(sketch, run * {4 * DEPTH} + 1, {4 * DEPTH})").alias("sample")
    rows = sketches.select("id", "marks", "sketch", F.explode(F.sequence(F.lit(0), F.lit(RUNS - 1))).alias("run"))
    edges, deep = _split(rows.select("id", "marks", "run", sample))
    if deep is not None:
        runs = F.element_at(F.array(*map(F.lit, RUNS_AFTER)), F.col("splits")).alias("runs")
        edges += _split(_more_samples(sketches.join(deep.select("id", runs).where(F.col("runs") > RUNS), "id")))[0]
    return _fewer_links(reduce(DataFrame.unionAll, edges))


def _fewer_links(edges: DataFrame) -> DataFrame:
    """Links that join the same texts, about one per text.

    A text has one link per run and split at most, so its links fit in an
    array.  It keeps the lowest one, which its other partners are linked with.
    """
    found = edges.groupBy("a").agg(F.array_sort(F.collect_set("b")).alias("others"))
    low = F.get("others", F.lit(0))
    pairs = F.transform("others", lambda b: F.struct(F.when(b == low, F.col("a")).otherwise(b).alias("a"), low.alias("b")))
    return found.select(F.explode(pairs).alias("pair")).select("pair.*").distinct()


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row connected with each of ``n`` rows by the pairs (a, b)."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all() and (root[a] == root[b]).all():
            break
    return root


def _compare_small(small: DataFrame) -> DataFrame:
    """Links (a, b) that join all likely pairs of each group; at most one per row."""

    def links(path: np.ndarray, ids: np.ndarray, sketch: np.ndarray) -> pa.RecordBatch:
        pairs_a, pairs_b = [], []
        same = np.arange(len(ids))
        for lag in range(1, SMALL):
            same = same[: np.searchsorted(same, len(ids) - lag)]
            same = same[path[same + lag] == path[same]]
            if not len(same):
                break
            for part in np.array_split(same, len(same) // 50_000 + 1):
                likely = part[(sketch[part + lag] == sketch[part]).sum(axis=1, dtype=np.uint8) >= LIKELY * SKETCH]
                pairs_a.append(likely + lag)
                pairs_b.append(likely)
        a, b = (np.concatenate([np.zeros(0, np.int64), *p]) for p in (pairs_a, pairs_b))
        root = _forest(len(ids), a, b)
        moved = np.flatnonzero(root != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            path, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            raw = b"".join(batch.column(2).to_pylist())
            sketch = np.frombuffer(raw, np.uint8).reshape(-1, SKETCH)
            if rest is not None:
                path, ids, sketch = (np.concatenate(x) for x in zip(rest, (path, ids, sketch)))
            cut = int(np.searchsorted(path, path[-1])) if len(path) else 0
            yield links(path[:cut], ids[:cut], sketch[:cut])
            rest = path[cut:], ids[cut:], sketch[cut:]
        if rest is not None:
            yield links(*rest)

    return small.repartition("path").sortWithinPartitions("path").mapInArrow(run, "a long, b long").distinct()


def _overlaps(owner: np.ndarray, code: np.ndarray, n: int) -> np.ndarray:
    """How many codes each two of ``n`` rows share; each row has a code once at most."""
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    head = np.flatnonzero(np.concatenate(([True], code[1:] != code[:-1])))
    count = np.diff(np.concatenate((head, [len(code)])))
    shared = np.zeros((n, n), np.float32)
    frequent = np.repeat(count >= 12, count)
    rare_owner, rare_code = owner[~frequent], code[~frequent]
    for lag in range(1, 12):
        same = np.flatnonzero(rare_code[lag:] == rare_code[:-lag])
        if not len(same):
            break
        np.add.at(shared, (rare_owner[same], rare_owner[same + lag]), 1)
    columns = np.repeat(np.cumsum(count >= 12) - 1, count)[frequent]
    rows = owner[frequent]
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, 1024):
        part = slice(*np.searchsorted(columns, (first, first + 1024)))
        present = np.zeros((n, 1024), np.float32)
        present[rows[part], columns[part] - first] = 1
        shared += np.triu(present @ present.T, 1)
    return shared + shared.T


def _compare_whole(group: pd.DataFrame) -> pd.DataFrame:
    """Links of each text with the others of its group, counted by copies, and the smallest connected text."""
    left, right = int(group["left"].iloc[0]), int(group["right"].iloc[0])
    group = group.sort_values("id", ignore_index=True)
    owner, value = shingles(find_words(group["text"].tolist()), SHINGLE_WORDS)
    pairs = np.unique(np.stack((value, owner.astype(np.uint64))), axis=1)
    value, owner = pairs[0], pairs[1].astype(np.int64)
    n = len(group)
    size = np.bincount(owner, minlength=n)
    shared = _overlaps(owner, value, n)
    linked = shared >= SIMILARITY * (size[:, None] + size[None, :] - shared) - 1e-3
    np.fill_diagonal(linked, False)
    if left != right:  # pairs inside a block are counted by the task that has the block alone
        block = group["block"].to_numpy()
        linked &= block[:, None] != block[None, :]
    a, b = np.nonzero(np.triu(linked))
    ids = group["id"].to_numpy()
    return pd.DataFrame({"id": ids, "root": ids[_forest(n, a, b)], "links": linked @ group["copies"].to_numpy()})


def _has_words(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))


def _classified(docs: DataFrame, key: str, text: str) -> DataFrame:
    """id, low (its smallest key), copies, root (its class) and links of each different text with words."""
    distinct = docs.where(_has_words(text)).select(F.xxhash64(F.col(text)).alias("id"), F.col(text).alias("text"))
    slim = docs.where(_has_words(text)).select(F.xxhash64(F.col(text)).alias("id"), F.col(key).alias("key"))
    groups = saved(slim.groupBy("id").agg(F.min("key").alias("low"), F.count(F.lit(1)).alias("copies")), "texts")

    sketches = saved(_sketches(distinct).dropDuplicates(["id"]), "sketches")
    likely = components(_candidates(sketches))

    sizes = likely.join(sketches.select("id", "shingles"), "id").groupBy("root").agg(F.sum(F.greatest("shingles", F.lit(LEAST_SHINGLES))).alias("total"))
    dealt = likely.join(sizes, "root").join(groups, "id").select(
        "id", "root", "copies", F.ceil(F.col("total") / BLOCK_SHINGLES).alias("blocks")
    ).withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")))
    members = distinct.join(dealt, "id").dropDuplicates(["id"])
    other = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tasks = other.select(
        "id", "text", "copies", "block", F.col("root").alias("likely"),
        F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
    )
    compared = saved(tasks.groupBy("likely", "left", "right").applyInPandas(_compare_whole, "id long, root long, links long"), "compared")
    classes = components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    return groups.join(links, "id", "left").join(classes, "id", "left").withColumn("root", F.coalesce("root", "id"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, class_<key> and links.

    Documents connected by links form a class, which the smallest key of its
    members names.  ``links`` counts the other documents with a similarity of
    at least 0.8, equal texts included.  Texts with fewer than five words are
    one shingle.  Null texts and texts without words have no links and a class
    of their own.  Repeated keys count as documents each; a null key is never a
    class's name unless no member has one.

    Equal texts are compared once.  A class of texts that all differ is
    compared in blocks, so its size is limited by time alone, not by memory.
    """
    slim = docs.select(F.col(key).alias("key"), F.when(_has_words(text), F.xxhash64(F.col(text))).alias("id"))
    found = _classified(docs, key, text)
    names = found.groupBy("root").agg(F.min("low").alias("name"))
    found = found.join(names, "root").select(F.col("id").alias("_id"), "name", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return slim.join(found, F.col("id") == F.col("_id"), "left").select(
        F.col("key").alias(key),
        F.when(F.col("id").isNull(), F.col("key")).otherwise(F.col("name")).alias(f"class_{key}"),
        F.coalesce("links", F.lit(0)).alias("links"),
    )


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and its number of links."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def one_per_class(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near duplicates; same columns.

    The row with the smallest key stays, and among different texts under that
    key the one with the smallest hash; rows without a key come last.  A key
    with several texts is judged text by text.  Texts without words are no
    duplicates of each other and stay once per key and text.
    """
    name = lambda key, id: F.xxhash64(key, key.isNull(), id, id.isNull())
    text_id = F.when(F.col(text).isNotNull(), F.xxhash64(F.col(text)))
    best = F.min(F.struct(F.col("low").isNull().alias("last"), "low", "id")).alias("best")
    chosen = _classified(docs, key, text).groupBy("root").agg(best).select(name(F.col("best.low"), F.col("best.id")).alias("_row"))
    blank = docs.where(~_has_words(text)).select(name(F.col(key), text_id).alias("_row")).distinct()
    named = docs.withColumn("_row", name(F.col(key), text_id))
    return named.join(chosen.unionAll(blank), "_row", "left_semi").dropDuplicates(["_row"]).select(*[F.col(f"`{c}`") for c in docs.columns])
