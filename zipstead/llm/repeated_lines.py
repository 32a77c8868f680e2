"""Removing lines and passages that an earlier document already has.

Every later occurrence of a line is reported, however short.  Repeated passages
often start and end in the middle of a line, so lines are also cut at sentence
ends.  Each unit is normalised and hashed; equal hashes are grouped over all
documents, and the earliest occurrence stays.  Repeated sentences of lines that
differ as a whole are reported where adjacent ones add up to a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zipstead.sinks.storage import saved
from zipstead.llm.words import find_words, mix, text_groups

#: Shorter sentences neither make nor break a passage; repeated ones inside it go with it.
MIN_WORDS = 3
#: Repeated sentences in a row, cut out of lines, go if they have this many words together.
PASSAGE_WORDS = 20
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?")] = True


def _units(texts: list[str | None]) -> dict[str, np.ndarray]:
    """The sentences of each text, and its lines of several sentences.

    ``text`` numbers the texts, ``start_byte`` and ``end_byte`` count UTF-8
    bytes, ``line`` numbers the lines and ``place`` the sentences of at least
    MIN_WORDS words.  A line of one sentence is one unit, both whole and part.
    """
    # Lower case within ASCII keeps every offset.
    data = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    words = find_words(data)
    n = len(words.hash)
    joined = np.frombuffer(b"\n".join(data) + b"\n", np.uint8)
    first = np.cumsum([0] + [len(t) + 1 for t in data])
    start, end = first[words.text] + words.start, first[words.text] + words.end
    line = np.searchsorted(np.flatnonzero(joined == 10), start)
    line_end = np.concatenate((line[1:] != line[:-1], [True]))[:n]
    # A doubled mark is emphasis, often after each word, and ends nothing.
    stop = _ENDS[joined[end - 1]] & ~_ENDS[joined[end - 2]]

    def cut(last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tail = np.flatnonzero(last)
        head = np.concatenate(([0], tail[:-1] + 1))[: len(tail)]
        count = tail - head + 1
        place = (np.arange(n) - np.repeat(head, count)).astype(np.uint64)
        mixed = mix(words.hash + place * np.uint64(0x9E3779B97F4A7C15))
        return head, tail, mix(np.add.reduceat(mixed, head)) if n else mixed

    parts, lines = cut(line_end | stop), cut(line_end)
    whole = line_end[parts[1]] & ((parts[0] == 0) | line_end[parts[0] - 1])
    several = ~np.isin(lines[0], parts[0][whole])
    head, tail, digest = (np.concatenate((p, l[several])) for p, l in zip(parts, lines))
    more = np.ones(several.sum(), bool)
    place = np.cumsum(parts[1] - parts[0] + 1 >= MIN_WORDS)
    return {
        "text": words.text[head], "start_byte": words.start[head], "end_byte": words.end[tail], "words": tail - head + 1,
        "line": line[head], "place": np.concatenate((place, np.zeros(len(more), np.int64))), "digest": digest.view(np.int64),
        "whole": np.concatenate((whole, more)), "part": np.concatenate((np.ones(len(whole), bool), ~more)),
    }


def repeated_units(docs: DataFrame, key: str = "doc_id", text: str = "text", passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """One row per line or sentence to remove: key, start_byte, end_byte, words and kept_<key>.

    A line that stands earlier as a whole line is one row, whatever its length.
    Sentences of other lines have a row each if they belong to a repeated
    passage of at least ``passage_words`` words.  Rows never overlap.

    The kept occurrence is the one with the smallest key and, within a
    document, the smallest start; rows without a key come last.  Offsets count
    UTF-8 bytes of the original text.  Case does not matter, punctuation does.
    Null and empty texts have no lines.  Two different units are taken for
    equal only if their word counts and 64-bit hashes agree.
    """
    slim = docs.select(key, text, F.monotonically_increasing_id().alias("row"))
    kind = slim.schema[key].dataType.simpleString()
    ints = ["start_byte", "end_byte", "words", "line", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, group in text_groups(batch.column(1).to_pylist()):
                units = _units(group)
                own = [batch.column(c).take(pa.array(first + units["text"])) for c in (0, 2)]
                numbers = [pa.array(units[c].astype(np.int32)) for c in ints]
                rest = [pa.array(units[c]) for c in ("digest", "whole", "part")]
                yield pa.RecordBatch.from_arrays([*own, *numbers, *rest], ["key", "row", *ints, "digest", "whole", "part"])

    schema = f"key {kind}, row long, {', '.join(c + ' int' for c in ints)}, digest long, whole boolean, part boolean"
    units = saved(slim.mapInArrow(run, schema), "sentences")
    rank = F.struct(F.col("key").isNull().alias("last"), F.col("key"), F.col("row"), F.col("start_byte"))
    firsts = units.groupBy("digest", "words").agg(
        F.min(F.when(F.col("whole"), rank)).alias("first_line"), F.min(F.when(F.col("part"), rank)).alias("first_part"),
        F.count(F.lit(1)).alias("n"),
    ).where("n > 1")
    repeated = units.join(firsts, ["digest", "words"]).select(
        "key", "row", *ints, "first_line", "first_part",
        (F.col("whole") & (rank > F.col("first_line"))).alias("line_again"),
        (F.col("part") & (rank > F.col("first_part"))).alias("part_again"),
    ).where("line_again or part_again")

    # Places of sentences in a row grow as fast as their count, so the difference names the run.
    counts = F.col("part_again") & (F.col("words") >= MIN_WORDS)
    so_far = lambda *order: Window.partitionBy("row").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    onwards, back = so_far("start_byte", "end_byte"), so_far(F.desc("start_byte"), F.desc("end_byte"))
    runs = repeated.withColumn("run", F.when(counts, F.col("place") - F.sum(counts.cast("int")).over(onwards)))
    long_enough = F.sum("words").over(Window.partitionBy("row", "run")) >= passage_words
    passages = runs.withColumn("passage", F.when(F.col("run").isNotNull() & long_enough, F.col("run")))
    inside = F.last("passage", True).over(onwards) == F.last("passage", True).over(back)
    line_goes = F.max("line_again").over(Window.partitionBy("row", "line"))
    found = passages.withColumn("inside", F.col("part_again") & inside).withColumn("line_goes", line_goes)
    kept = F.when(F.col("line_again"), F.col("first_line.key")).otherwise(F.col("first_part.key"))
    return found.where("line_again or (inside and not line_goes)").select(
        F.col("key").alias(key), "start_byte", "end_byte", "words", kept.alias(f"kept_{key}")
    )


def repeated_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines and passages of all documents that stand earlier already, passages sentence by sentence."""
    return repeated_units(spark.read.parquet(f"{sf_dir}/documents.parquet"))
