"""Web archives: writing pages as WARC records and reading them back whole.

Archives follow WARC 1.1 with one gzip member per record.  A response larger
than a segment continues in further records, which name the first one as their
origin.  Reading groups the segments by origin, puts them in order, compares
their total length with the stated one and then decodes the chunked transfer
framing of the body.  A page whose payload another page already has is stored
as a revisit without a body.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zipstead.sinks.storage import new_path, saved

#: Bytes of a record's block, at most; a longer one continues in the next record.
SEGMENT = 1 << 20
#: Bytes of one chunk of the transfer framing.
CHUNK = 1 << 15
#: Records of one archive file, at most, so that a file fits in a task's memory.
FILE_RECORDS = 4000
#: Payloads shorter than this are stored in full each time.
REVISIT_BYTES = 100

_RECORD_SCHEMA = (
    "origin string, segment int, kind string, uri string, refers_to string, digest string,"
    " total long, block binary"
)


def _chunked(body: bytes) -> Iterator[bytes]:
    for at in range(0, len(body), CHUNK):
        piece = body[at : at + CHUNK]
        yield b"%x\r\n%b\r\n" % (len(piece), piece)
    yield b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The body inside chunked transfer framing; fails if it is cut short."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(framed[end + 2 : end + 2 + size])
        at = end + 2 + size
        if framed[at : at + 2] != b"\r\n":
            raise ValueError("a chunk is shorter than its stated size")
        at += 2


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    """One record as a gzip member, without the member's last byte.

    A member ends in the high byte of its length, which is zero below 16 MB.
    The text writer puts that byte after each value, as its line separator.
    """
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(block))] if v is not None)
    member = gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 4, mtime=0)
    return member[:-1]


def page_records(record_id: str, uri: str | None, digest: str, refers_to: str | None, body: bytes) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in one or more segments."""
    shared = [("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", "2024-01-01T00:00:00Z")]
    # A line break inside a URL would end its header line.
    uri = None if uri is None else uri.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")
    about = [("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha256:{digest}")]
    if refers_to is not None:
        yield _record([("WARC-Type", "revisit"), *shared, *about, ("WARC-Refers-To", f"<{refers_to}>")], b"HTTP/1.1 200 OK\r\n\r\n")
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n\r\n" + b"".join(_chunked(body))
    if len(block) <= SEGMENT:
        yield _record([("WARC-Type", "response"), *shared, *about], block)
        return
    for number, at in enumerate(range(0, len(block), SEGMENT), 1):
        last = ("WARC-Segment-Total-Length", len(block) if at + SEGMENT >= len(block) else None)
        if number == 1:
            fields = [("WARC-Type", "response"), *shared, *about]
        else:
            name = ("WARC-Record-ID", f"<{record_id}-{number}>")
            fields = [("WARC-Type", "continuation"), name, shared[1], ("WARC-Segment-Origin-ID", f"<{record_id}>")]
        yield _record([*fields, ("WARC-Segment-Number", number), last], block[at : at + SEGMENT])


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes ``pages`` (record_id, uri, digest, refers_to, body) as archives under ``path``.

    Spark's writer commits the files, so lost or repeated tasks leave no
    partial or double archives.  A null body counts as an empty one.  An empty
    table gives archives without records.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                values = [batch.column(i)[row].as_py() for i in range(5)]
                members = list(page_records(*values[:4], values[4] or b""))
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    members = pages.select("record_id", "uri", "digest", "refers_to", "body").mapInArrow(run, "member binary")
    writer = members.select(F.col("member").cast("string")).write
    writer.option("lineSep", "\0").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of one archive, as the fields of the record schema."""
    with gzip.open(pa.BufferReader(data)) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            head = [line]
            while (line := stream.readline()) not in (b"\r\n", b""):
                head.append(line)
            fields = _fields(b"".join(head))
            block = stream.read(int(fields["content-length"]))
            bare = lambda name: fields[name].strip("<>") if name in fields else None
            total = fields.get("warc-segment-total-length")
            number = fields.get("warc-segment-number")
            yield (
                bare("warc-segment-origin-id") or bare("warc-record-id"), number and int(number), fields["warc-type"],
                fields.get("warc-target-uri"), bare("warc-refers-to"), fields.get("warc-payload-digest"),
                total and int(total), block,
            )


def _payload(blocks: list[bytes], total: int | None) -> bytes:
    """The decoded body of a response from its segments in order."""
    whole = b"".join(blocks)
    if total is not None and total != len(whole):
        raise ValueError(f"segments hold {len(whole)} bytes instead of {total}")
    head, _, body = whole.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages of all archives under ``path``: record_id, uri, kind, refers_to, digest, payload.

    The payload of a revisit is null; ``refers_to`` names the record that has
    it.  A response with a missing segment or a wrong total length fails the
    job.  Only continued records are shuffled, and each response is put
    together in one piece, so it must fit in a task's memory.
    """
    fields = [f.split()[0] for f in _RECORD_SCHEMA.split(",")]
    schema = spark.createDataFrame([], _RECORD_SCHEMA).schema

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for batch in batches:
            for data in batch.column(0):
                rows: list[tuple] = []
                size = 0
                for record in parse_archive(data.as_buffer()):
                    if record[1] is None and record[2] == "response":
                        record = (*record[:7], _payload([record[7]], None))
                    rows.append(record)
                    size += len(record[7])
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist([dict(zip(fields, r)) for r in rows], arrow)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(fields, r)) for r in rows], arrow)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    records = files.where("length > 0").select("content").mapInArrow(parse, schema)

    @F.udf("binary")
    def assemble(parts: list, total: int | None) -> bytes:
        if total is None or [p["segment"] for p in parts] != list(range(1, len(parts) + 1)):
            raise ValueError("a continued record lacks a segment")
        return _payload([bytes(p["block"]) for p in parts], total)

    whole = records.where("segment is null").select(
        F.col("origin").alias("record_id"), "uri", "kind", "refers_to", "digest",
        F.when(F.col("kind") == "response", F.col("block")).alias("payload"),
    )
    first = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    continued = records.where("segment is not null").groupBy(F.col("origin").alias("record_id")).agg(
        first("uri"), first("kind"), first("refers_to"), first("digest"), F.max("total").alias("total"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
    )
    joined = continued.select("record_id", "uri", "kind", "refers_to", "digest", assemble("parts", "total").alias("payload"))
    return whole.unionByName(joined)


def plan_revisits(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """``key``, digest and refers_to of each page that repeats the payload of another.

    The smallest key among equal payloads is the original.  Payloads under
    REVISIT_BYTES bytes and pages without a key repeat nothing.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    digests = pages.where(F.col(key).isNotNull() & (F.octet_length(body) >= REVISIT_BYTES)).select(F.col(key), F.sha2(body, 256).alias("digest"))
    originals = digests.groupBy("digest").agg(F.min(key).alias("refers_to"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    found = digests.join(originals, "digest").where(F.col(key) != F.col("refers_to"))
    return found.select(key, "digest", "refers_to").distinct()


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to archives and read back, with the size and digest of each payload."""
    return archived_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Writes page_id, url and html to new archives in the shared folder and describes what they hold.

    One row per page: page_id, payload_bytes, payload_digest, record_type and
    refers_to.  A null html is an empty payload.  Rows that share a page_id, or
    have none, get records of their own.
    """
    spark = pages.sparkSession
    path = new_path(spark, "archives")
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")))
    body = F.coalesce("html", F.lit("")).cast("binary")
    # The join and the window share their keys, so the payloads are shuffled once.
    rows = pages.select("page_id", "url", body.alias("body"), F.sha2(body, 256).alias("digest")).join(
        plan_revisits(pages, "page_id", "html"), ["page_id", "digest"], "left"
    )
    copy = F.row_number().over(Window.partitionBy("page_id", "digest").orderBy("url"))
    write_archives(
        rows.select(
            F.concat_ws(":", name("page_id"), copy.cast("string"), "digest").alias("record_id"), F.col("url").alias("uri"), "digest",
            F.when(F.col("refers_to").isNotNull(), name("refers_to")).alias("refers_to"),
            F.when(F.col("refers_to").isNull(), F.col("body")).alias("body"),
        ),
        path,
    )
    number = lambda c: F.split_part(F.col(c), F.lit(":"), F.lit(3)).try_cast("long")
    read = saved(read_archives(spark, path).select(
        number("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), F.col("kind").alias("record_type"),
        number("refers_to").alias("refers_to"), F.substring_index("digest", ":", -1).alias("stated"),
    ), "archived")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = read.where("record_type = 'response'")
    originals = responses.select(
        F.col("page_id").alias("_original"), F.col("stated").alias("_stated"), F.col("payload_bytes").alias("_bytes"),
        F.col("payload_digest").alias("_digest"),
    ).distinct()
    again = read.where("record_type = 'revisit'").join(
        originals, (F.col("refers_to") == F.col("_original")) & (F.col("stated") == F.col("_stated"))
    ).withColumns({"payload_bytes": F.col("_bytes"), "payload_digest": F.col("_digest")})
    return responses.select(columns).unionByName(again.select(columns))
