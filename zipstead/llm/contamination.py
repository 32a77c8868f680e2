"""Finding benchmark items inside documents, also slightly edited ones.

A text that holds an item of m characters with at most e edits shares at least
m - q + 1 - q * e of its runs of q characters (q-grams), all close to one
diagonal of the comparison.  Shared q-grams are counted per item in overlapping
bands of diagonals; bands that reach the bound are verified by an alignment
inside the band.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from zipstead.llm.words import text_groups

Q = 16
#: Edits allowed per character of an item, as far as the q-gram bound stays positive.
EDIT_RATE = 0.08
#: Benchmark text that one pass over the documents compares; more text takes more passes.
PASS_BYTES = 4 << 20
_CHUNK = 2 << 20
_GAP = b"\0" * (2 * Q)
_TABLE = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_TOKEN = re.compile(rb"[^ ]+")


def _folded(text: str) -> str:
    """Lower case, character by character, so that offsets stay."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def normalised(text: str | None) -> bytes:
    """Lower-case words joined by single spaces; ASCII punctuation counts as space."""
    return b" ".join(_folded(text or "").encode("utf-8", "replace").translate(_TABLE).split())


def _grams(data: bytes) -> np.ndarray:
    """A 64-bit hash of the Q bytes from each position on."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    a = np.ndarray((n,), "<u8", data, 0, (1,))
    b = np.ndarray((n,), "<u8", data, 8, (1,))
    x = a * np.uint64(0x9E3779B97F4A7C15) ^ b * np.uint64(0xC2B2AE3D27D4EB4F)
    return x * np.uint64(0xD6E8FEB86659FD93) ^ (x >> np.uint64(32))


def align(item: np.ndarray, text: np.ndarray, width: int) -> tuple[int, int]:
    """Fewest edits from ``item`` to a part of ``text``, and where that part ends.

    The part starts within the first ``width`` bytes, and the alignment stays
    within ``width`` diagonals.  ``text`` is padded to the item's length plus
    ``width``.
    """
    steps = np.arange(width)
    cost = np.zeros(width, np.int64)
    for r, c in enumerate(item):
        new = cost + (text[r : r + width] != c)
        new[:-1] = np.minimum(new[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(new - steps) + steps
    end = int(np.argmin(cost))
    return int(cost[end]), len(item) + end


class Items:
    """Benchmark items with an index of their q-grams."""

    def __init__(self, items: list[tuple[object, str]]) -> None:
        texts = [(key, normalised(text)) for key, text in items]
        texts = [(key, t) for key, t in texts if len(t) >= Q]
        self.keys = [key for key, _ in texts]
        self.texts = [t for _, t in texts]
        size = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.minimum((size * EDIT_RATE).astype(np.int64), (size - Q) // Q)
        self.bound = size - Q + 1 - Q * self.edits
        grams = [_grams(t) for t in self.texts]
        flat = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(flat, kind="stable")
        self.gram = flat[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(g)) for g in grams]])[order]
        self.seen = np.zeros(1 << 24, bool)
        self.seen[(self.gram >> np.uint64(40)).astype(np.int64)] = True

    def _regions(self, data: bytes) -> Iterator[tuple[int, int]]:
        """Item and first diagonal of each band with enough shared q-grams."""
        at = []
        grams = []
        for start in range(0, max(len(data) - Q + 1, 0), _CHUNK):
            g = _grams(data[start : start + _CHUNK + Q - 1])
            hit = np.flatnonzero(self.seen[(g >> np.uint64(40)).astype(np.int64)])
            at.append(hit + start)
            grams.append(g[hit])
        if not at:
            return
        where, gram = np.concatenate(at), np.concatenate(grams)
        low, high = np.searchsorted(self.gram, gram, "left"), np.searchsorted(self.gram, gram, "right")
        count = high - low
        where = np.repeat(where, count)
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, place = self.item[entry], self.place[entry]
        width = self.edits[item] + 1
        band = (where - place) // width
        item, band, place = (np.concatenate(x) for x in ((item, item), (band, band - 1), (place, place)))
        order = np.lexsort((place, band, item))
        item, band, place = item[order], band[order], place[order]
        if not len(item):
            return
        new = np.concatenate(([True], (item[1:] != item[:-1]) | (band[1:] != band[:-1])))
        distinct = new | np.concatenate(([True], place[1:] != place[:-1]))
        first = np.flatnonzero(new)
        shared = np.add.reduceat(distinct, first)
        for k in first[shared >= self.bound[item[first]]]:
            yield int(item[k]), int(band[k]) * int(self.edits[item[k]] + 1)

    def find(self, texts: list[str | None]) -> Iterator[tuple[int, object, int, int, int]]:
        """Text number, item key, start, end (characters) and edits of each item found."""
        clean = [normalised(t) for t in texts]
        starts = np.cumsum([len(_GAP)] + [len(t) + len(_GAP) for t in clean])
        data = _GAP + _GAP.join(clean) + _GAP
        found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for item, diagonal in self._regions(data):
            text, edits = self.texts[item], int(self.edits[item])
            width = 2 * (edits + 1)
            start = max(diagonal, 0)
            region = data[start : start + len(text) + width]
            exact = region.find(text)
            if exact >= 0:
                cost, begin, end = 0, start + exact, start + exact + len(text)
            else:
                padded = np.frombuffer(region.ljust(len(text) + width, b"\0"), np.uint8)
                letters = np.frombuffer(text, np.uint8)
                cost, end = align(letters, padded, width)
                if cost > edits:
                    continue
                back = np.frombuffer(region[:end][::-1].ljust(len(text) + width, b"\0"), np.uint8)
                begin, end = start + max(end - align(letters[::-1], back, width)[1], 0), start + end
            doc = int(np.searchsorted(starts, begin, "right")) - 1
            spans = found.setdefault((max(doc, 0), item), [])
            if all(end <= b or begin >= e for b, e, _ in spans):
                spans.append((begin, end, cost))
        for (doc, item), spans in sorted(found.items()):
            for begin, end, cost in sorted(spans):
                yield doc, self.keys[item], *_original(texts[doc], begin - int(starts[doc]), end - int(starts[doc])), cost


def _original(text: str, begin: int, end: int) -> tuple[int, int]:
    """Character offsets in ``text`` of a byte range of its normalised form."""
    raw = _folded(text).encode("utf-8", "replace")
    tokens = [m.span() for m in _TOKEN.finditer(raw.translate(_TABLE))]
    first = np.cumsum([0] + [e - s + 1 for s, e in tokens])
    place = lambda at, k: tokens[k][0] + min(max(at - int(first[k]), 0), tokens[k][1] - tokens[k][0])
    last = len(tokens) - 1
    a = place(begin, min(int(np.searchsorted(first, begin, "right")) - 1, last))
    b = place(end, min(max(int(np.searchsorted(first, end, "left")) - 1, 0), last))
    return len(raw[:a].decode("utf-8", "ignore")), len(raw[:b].decode("utf-8", "ignore"))


def _passes(benchmark: DataFrame, key: str, text: str) -> Iterator[Items]:
    """The benchmark in parts of bounded size, so that any number of items can be searched."""
    part: list[tuple[object, str]] = []
    size = 0
    for row in benchmark.select(key, text).where(f"`{text}` is not null").toLocalIterator():
        part.append((row[0], row[1]))
        size += len(row[1])
        if size >= PASS_BYTES:
            yield Items(part)
            part, size = [], 0
    if part:
        yield Items(part)


def find_items(docs: DataFrame, benchmark: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id", text: str = "text") -> DataFrame:
    """One row per occurrence: the document's key, item_id, start, end and edits.

    Offsets count characters of the document.  Null and empty texts have no
    occurrences, and items under 16 normalised characters, which name no text,
    are not searched.  Repeated documents or items are reported each.
    """
    slim = docs.select(doc_key, text)
    kind = benchmark.schema[item_key].dataType.simpleString()
    schema = f"`{doc_key}` {slim.schema[doc_key].dataType.simpleString()}, item_id {kind}, start int, `end` int, edits int"
    result = docs.sparkSession.createDataFrame([], schema)
    for items in _passes(benchmark, item_key, text):

        def run(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(1).to_pylist()
                hits = [(first + d, *rest) for first, group in text_groups(texts) for d, *rest in items.find(group)]
                if hits:
                    rows, ids, begin, end, cost = zip(*hits)
                    ints = [pa.array(x, pa.int32()) for x in (begin, end, cost)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(ids), *ints], [doc_key, "item_id", "start", "end", "edits"]
                    )

        result = result.unionByName(slim.mapInArrow(run, schema))
    return result


def without_items(docs: DataFrame, benchmark: DataFrame, item_key: str = "item_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; same columns."""
    at = docs.columns.index(text)
    for items in _passes(benchmark, item_key, text):

        def run(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(at).to_pylist()
                clean = np.ones(len(texts), bool)
                for first, group in text_groups(texts):
                    for hit in items.find(group):
                        clean[first + hit[0]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and number of edits."""
    return find_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
