"""Token ids in binary files: blocks of byte planes with an index.

A token file holds the ids of many documents one after another, in blocks of a
fixed number of ids.  A block is transposed: its first plane holds the lowest
byte of every id, the next plane the next one.  The ids of a vocabulary share
their high bytes, so each plane on its own compresses well.  The end of the
file lists the compressed size of every plane, and the key and length of every
document, so any block can be read without the ones before it.

Each task writes a file of its own, and ``index.json`` names the files in order
once all are complete, so a lost or repeated task leaves nothing that a reader
would see.  A Spark data source reads them back.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from zipstead.llm.token_ids import json_encoder, tokenizer_path
from zipstead.sinks.storage import new_path
from zipstead.sources.files import locate

INDEX = "index.json"
BLOCK_IDS = 1 << 16
#: Ids that one reading task decodes, about.
SPLIT_IDS = 1 << 24
#: Ids of one batch of rows, about.
BATCH_IDS = 1 << 20
#: Counts of planes and documents, compressed sizes of the four lists, a mark.
_END = struct.Struct("<6q4s")
_MARK = b"IDP1"


def to_planes(values: np.ndarray) -> list[bytes]:
    """One plane per byte of the little-endian ``values``, the lowest first, each compressed."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    return [squeeze(plane.tobytes()) for plane in values.view(np.uint8).reshape(len(values), values.itemsize).T]


def from_planes(planes: list[bytes], kind: str) -> np.ndarray:
    """The values that :func:`to_planes` took apart."""
    expand = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(expand(p), np.uint8) for p in planes], axis=1).reshape(-1).view(kind)


def _packed(values: np.ndarray) -> bytes:
    """A list of the index: sizes of its eight planes, then the planes."""
    planes = to_planes(values.astype("<i8"))
    return struct.pack("<8q", *map(len, planes)) + b"".join(planes)


def _unpacked(data: bytes) -> np.ndarray:
    ends = np.cumsum((64, *struct.unpack("<8q", data[:64])))
    return from_planes([data[a:b] for a, b in zip(ends, ends[1:])], "<i8")


def _write_part(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Writes the (key, ids) rows of one task to a file under ``path``, in the order they come, and names it."""
    part = TaskContext.get().partitionId()
    name = f"part-{part:05d}-{uuid.uuid4().hex}.ids"
    store, folder = locate(path)
    sizes: list[int] = []
    keys, known, lengths = ([np.zeros(0, np.int64)] for _ in range(3))
    with store.open_output_stream(f"{folder}/{name}") as out:

        def put(block: np.ndarray) -> None:
            for plane in to_planes(block):
                out.write(plane)
                sizes.append(len(plane))

        rest = np.zeros(0, "<u4")
        for batch in batches:
            column = batch.column("ids")
            ids = np.concatenate((rest, column.flatten().to_numpy(zero_copy_only=False).astype("<u4")))
            keys.append(batch.column("key").fill_null(0).to_numpy())
            known.append(batch.column("key").is_valid().to_numpy(zero_copy_only=False))
            lengths.append(np.diff(column.offsets.to_numpy()))
            full = len(ids) - len(ids) % BLOCK_IDS
            for at in range(0, full, BLOCK_IDS):
                put(ids[at : at + BLOCK_IDS])
            rest = ids[full:]
        if len(rest):
            put(rest)
        length = np.concatenate(lengths)
        lists = [_packed(np.array(sizes, np.int64)), *(_packed(np.concatenate(x)) for x in (keys, known, lengths))]
        for data in lists:
            out.write(data)
        out.write(_END.pack(len(sizes), len(length), *map(len, lists), _MARK))
    yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "documents": len(length), "ids": int(length.sum())}])


def _write(rows: DataFrame, path: str, encode: Callable = lambda batches: batches) -> None:
    """Writes a new folder of token files from ``rows``, which ``encode`` turns into (key, ids) inside the writing task.

    The driver learns the name and size of each task's file, and names the files in the index when all are complete.
    """
    store, folder = locate(path)
    if store.get_file_info(f"{folder}/{INDEX}").type.name != "NotFound":
        raise FileExistsError(f"{path} holds token files already")
    store.create_dir(folder)
    schema = "part long, name string, documents long, ids long"
    files = rows.mapInArrow(lambda batches: _write_part(encode(batches), path), schema).collect()
    with store.open_output_stream(f"{folder}/_{INDEX}") as out:
        out.write(json.dumps({"block_ids": BLOCK_IDS, "files": [f.asDict() for f in sorted(files)]}).encode())
    store.move(f"{folder}/_{INDEX}", f"{folder}/{INDEX}")


@dataclass
class _Span(InputPartition):
    """The documents of a file that start at one of its ids from ``start`` to ``end``."""

    name: str
    before: int
    start: int
    end: int


class TokenFileReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[_Span]:
        store, folder = locate(self.path)
        with store.open_input_stream(f"{folder}/{INDEX}") as stream:
            files = json.loads(stream.read())["files"]
        spans, before = [], 0
        for file in files:
            # Empty documents at the end of a file start behind its last id.
            for start in range(0, file["ids"] + 1, SPLIT_IDS):
                spans.append(_Span(file["name"], before, start, start + SPLIT_IDS))
            before += file["ids"]
        return spans

    def read(self, span: _Span | None) -> Iterator[pa.RecordBatch]:
        if span is None:  # an empty table has no files
            return
        store, folder = locate(self.path)
        with store.open_input_file(f"{folder}/{span.name}") as file:
            end = file.size() - _END.size
            n_planes, n_documents, *lists, mark = _END.unpack(file.read_at(_END.size, end))
            if mark != _MARK:
                raise ValueError(f"{span.name} is not a complete token file")
            cuts = end - np.cumsum(lists[::-1])[::-1]
            sizes, keys, known, lengths = (_unpacked(file.read_at(n, int(at))) for n, at in zip(lists, cuts))
            if (len(sizes), len(keys), len(lengths)) != (n_planes, n_documents, n_documents):
                raise ValueError(f"{span.name} has a damaged index")
            places = np.concatenate(([0], np.cumsum(sizes)))
            starts = np.concatenate(([0], np.cumsum(lengths)))
            first, last = np.searchsorted(starts[:-1], (span.start, span.end))

            def ids(start: int, stop: int) -> np.ndarray:
                """The ids of the file from ``start`` to ``stop``."""
                low, high = start // BLOCK_IDS, -(-stop // BLOCK_IDS)
                blocks = [np.zeros(0, "<u4")]
                for b in range(4 * low, 4 * high, 4):
                    blocks.append(from_planes([file.read_at(int(sizes[p]), int(places[p])) for p in range(b, b + 4)], "<u4"))
                return np.concatenate(blocks)[start - low * BLOCK_IDS :][: stop - start]

            while first < last:
                until = max(first + 1, min(last, int(np.searchsorted(starts, starts[first] + BATCH_IDS))))
                found = ids(int(starts[first]), int(starts[until])).view("<i4")
                offsets = pa.array((starts[first : until + 1] - starts[first]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first:until], mask=known[first:until] == 0), pa.array(starts[first:until] + span.before), pa.ListArray.from_arrays(offsets, pa.array(found))],
                    ["key", "start", "ids"],
                )
                first = until


class TokenFiles(DataSource):
    """The data source ``token_ids``: documents as (key, start, ids)."""

    @classmethod
    def name(cls) -> str:
        return "token_ids"

    def schema(self) -> str:
        return "key long, start long, ids array<int>"

    def reader(self, schema) -> TokenFileReader:
        return TokenFileReader(self.options["path"])


def write_token_files(encoded: DataFrame, path: str) -> None:
    """Writes rows of (key, ids) to a new folder, in the order of the partitions and their rows."""
    _write(encoded.select("key", "ids"), path)


def write_documents(docs: DataFrame, key: str, text: str, tokenizer: str, path: str, end_id: int | None = None) -> None:
    """Writes the token ids of all documents to a new folder, sorted by key over all files.

    ``tokenizer`` is a file of the tokenizers library that every machine has.
    Strings of special tokens in a text become those tokens, and ``end_id``
    closes each document.  Null texts count as empty.  Rows without a key come
    first; rows that share a key are sorted by text hash.  Texts are shuffled
    once, and a task encodes one text at a time.
    """
    close = np.array([] if end_id is None else [end_id], np.int32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = json_encoder(tokenizer, special=True)
        for batch in batches:
            ids, ends, first = [], [0], 0
            for i, value in enumerate(batch.column("text"), 1):
                ids += [encoder(value.as_py() or ""), close]
                ends.append(ends[-1] + len(ids[-2]) + len(close))
                if i == batch.num_rows or ends[-1] > BATCH_IDS:
                    rows = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                    yield pa.RecordBatch.from_arrays([batch.column("key").slice(first, i - first), rows], ["key", "ids"])
                    ids, ends, first = [], [0], i

    chosen = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    order = ["key", F.xxhash64("text")]
    _write(chosen.repartitionByRange(*order).sortWithinPartitions(*order), path, encode)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``start`` and ``ids`` of each document under ``path``; ``start`` counts the ids before it."""
    spark.dataSource.register(TokenFiles)
    return spark.read.format(TokenFiles.name()).load(path)


def checksums(encoded: DataFrame) -> DataFrame:
    """``key``, ``start``, count and CRC-32 of the ids of each document, as little-endian 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("ids")
            data, ends = memoryview(column.flatten().to_numpy().astype("<i4")).cast("B"), (column.offsets.to_numpy() - column.offsets[0].as_py()) * 4
            found = [zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])]
            counts = pa.array(np.diff(ends) // 4, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("start"), counts, pa.array(found, pa.int64())], ["key", "start", "n_tokens", "ids_crc32"]
            )

    return encoded.select("key", "start", "ids").mapInArrow(run, "key long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token files in the shared folder, each closed by id 2, and what the files say of them."""
    path = new_path(spark, "token-ids")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_documents(docs, "doc_id", "text", tokenizer_path("word_bpe_49k.json", tokenizer_dir), path, end_id=2)
    return checksums(read_token_files(spark, path)).withColumnRenamed("key", "doc_id")
