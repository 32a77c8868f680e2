"""Line-first cleaning: drop bad lines, then documents that lost too much.

Each line is judged on its own for punctuation, navigation, boilerplate and
decoration.  Lines that fail are removed.  A document is kept when enough of
its text remains and its words pass the base limits.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
SEPARATORS = {s.encode() for s in "|>»•·/"}
#: A word that ends a sentence, with or without a closing quote or bracket.
#: Marks of several bytes are alternatives, since a class would match their single bytes.
SENTENCE_END = re.compile("(?:[.!?:;]|…|。|！|？)(?:[\"')]|”|’|»)*(?:[ \t\r]|$)".encode())
#: Phrases of page furniture, in lower case.
BOILERPLATE = re.compile(
    b"all rights reserved|accept cookies|cookie policy|enable javascript|lorem ipsum|privacy policy|terms of use",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the cleaning.

    max_lost: a document is rejected if it loses more than this share of the
    characters in its words.  long_line: a line of at least so many words must
    hold the end of a sentence.  max_separators, max_symbols, max_capitals:
    menu separators, symbols and words in capitals per word of a line, from
    which it fails.
    """

    max_lost: float = 0.4
    long_line: int = 6
    max_separators: float = 0.2
    max_symbols: float = 0.3
    max_capitals: float = 0.6
    min_words: int = 50
    max_repeated: float = 0.5


SCHEMA = (
    "cleaned string, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
    " n_repeat_words long, n_failed_lines long, lost_chars long, base_failed boolean, kept boolean"
)


def count_symbols(data: bytes) -> int:
    return len(data) - len(data.translate(None, SYMBOLS))


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of three words that the text has at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, until = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, until)
            until = i + 3
    return covered


def fails(line: bytes, words: list[bytes], rules: LineRules) -> bool:
    """Whether a line with words is furniture rather than prose."""
    n = len(words)
    if n < 20 and BOILERPLATE.search(line):
        return True
    if n < 3:
        return False
    if count_symbols(line) >= rules.max_symbols * n:
        return True
    if n > 3 and sum(w in SEPARATORS for w in words) >= rules.max_separators * n:
        return True
    if sum(map(bytes.isupper, words)) >= rules.max_capitals * n:
        return True
    return n >= rules.long_line and not SENTENCE_END.search(line)


def judge(text: str | None, rules: LineRules) -> tuple:
    """The values of SCHEMA for one text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    chars = len(text or "") - (len(data) - len(data.translate(None, SPACES)))
    seen: set[bytes] = set()
    words: list[bytes] = []
    kept, duplicates, failed, lost = [], 0, 0, 0
    for line in data.split(b"\n"):
        in_line = line.split()  # bytes split at the ASCII white space that SPACES names
        if in_line:
            words += in_line
            duplicates += line in seen
            seen.add(line)
            if fails(line, in_line, rules):
                failed += 1
                lost += len(b"".join(in_line).decode("utf-8", "surrogatepass"))
                continue
        kept.append(line)
    n, repeats = len(words), repeated_words(words)
    bad = n < rules.min_words or repeats > rules.max_repeated * n
    return (
        b"\n".join(kept).decode("utf-8", "surrogatepass"), n, chars, count_symbols(data), duplicates, repeats,
        failed, lost, bad, not bad and lost <= rules.max_lost * chars,
    )


def clean_lines(docs: DataFrame, text: str = "text", rules: LineRules = LineRules(), into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into`` that holds the fields of SCHEMA.

    ``cleaned`` is the text without its failing lines.  A null text counts as
    an empty one: it has no words, fails the base limits and is not kept.
    Every row is judged alone, so repeated rows get equal results, and an
    empty table gives an empty table.  A column named ``into`` is replaced.
    """
    rest = docs.drop(into)
    schema = rest.select("*", F.lit(None).cast(f"struct<{SCHEMA.replace(' ', ':').replace(',:', ',')}>").alias(into)).schema
    at = rest.columns.index(text)
    names = [part.split()[0] for part in SCHEMA.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*[judge(t, rules) for t in batch.column(at).to_pylist()])
            found = pa.StructArray.from_arrays([pa.array(c) for c in columns], names) if batch.num_rows else None
            if found is not None:
                yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, into])

    return rest.mapInArrow(run, schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and the verdict on it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = clean_lines(docs).select("doc_id", "quality.*")
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_failed_lines", "lost_chars",
    )


def keep_clean_documents(docs: DataFrame) -> DataFrame:
    """Documents that pass, without their failing lines; same columns as ``docs``."""
    found = clean_lines(docs, into="_quality").where("_quality.kept")
    new = {"text": F.col("_quality.cleaned"), "n_chars": F.char_length("_quality.cleaned").cast("long")}
    return found.select([new[c].alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns])
