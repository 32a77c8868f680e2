"""Token encoding, token files, token alignment and importance resampling against plain versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import uuid
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from zipstead.llm import importance, token_files, token_ids

WORD_FILE, BYTE_FILE, PIECE_FILE = (token_ids.tokenizer_path(n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD_TEXTS = [
    None, "", " ", "\n", "a", "a", "x  y\n\n z \t", "<|endoftext|> and </s>", "naïve Straße Ωμέγα", "中文 文本。", "▁ under ▁score", "\x1c\x00 \x1f!",
    "one two three four five six seven eight nine ten " * 5, " " * 5000, "word" * 3000,
]


def texts(n: int = 60) -> list[str | None]:
    rng = random.Random(4)
    letters = "aaeeiou bcdst  .,\nßéжд中1"
    return ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 400))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").repartition(5)


def test_plain_parts_skip_the_whole_tokenizer_and_keep_its_ids():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(WORD_FILE)
    encoder = token_ids.json_encoder.__wrapped__(WORD_FILE, True)
    careful, seen = encoder.encode, []
    encoder.encode = lambda pieces: seen.extend(pieces) or careful(pieces)

    def same(text: str) -> bool:
        return encoder(text).tolist() == plain.encode(text, add_special_tokens=False).ids

    letters = [c for c in map(chr, range(0x250)) if token_ids.PLAIN.fullmatch(c)] + [chr(c) for c in range(0x400, 0x500) if token_ids.PLAIN.fullmatch(chr(c))]
    assert all(map(same, ["Don't say WE'LL 'Tis 'sam it''s x's1 42nd!?... </w> a</w>b", " ".join(letters), "".join(letters), "Ünï's Ёлка-2, ǅ"]))
    assert seen == []
    odd = ["e\u0301t\u00e9 \u0301a", "a\u00a0b\u2003c\x85d", "x\x00y \x1c z\x7f", "İstanbul ΟΔΟΣ ΣΑΣ", "한국어 中文。 ½ ²x ª", "e\u0327\u0301's", "<|endoftext|>A<|startoftext|> b", "\U0001f600a b"]
    assert all(map(same, odd))
    rng = random.Random(7)
    signs = "aBst'’ré\u0301İΣσ1½.<|>/w \n\t\x1c\u00a0中ж"
    assert all(same("".join(rng.choices(signs, k=rng.randint(1, 60)))) for _ in range(3000))


def test_remembered_pieces_stay_bounded(monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED", 10)
    encode = token_ids.Encoder(lambda pieces: [[len(p)] for p in pieces])
    for k in range(30):
        assert encode(f"a{k} b {'c' * 99}").tolist() == [len(f"a{k}"), 2, 100]
    assert len(encode.known) <= 13


def test_token_files_return_what_was_written(spark, docs, scratch, monkeypatch):
    from tokenizers import Tokenizer

    extra = spark.createDataFrame([(None, "no key"), (None, None), (3, "again")], "doc_id long, text string")
    token_files.write_documents(docs.unionAll(extra), "doc_id", "text", WORD_FILE, f"{scratch}/ids", end_id=2)
    plain = Tokenizer.from_file(WORD_FILE)
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: (r.start, r.start + len(r.ids)))
    place = 0
    for row in rows:
        assert row.start == place
        place += len(row.ids)
    assert [r.key for r in rows] == sorted([r.key for r in rows], key=lambda k: (k is not None, k))
    want = Counter((i, tuple(plain.encode(t or "", add_special_tokens=False).ids + [2])) for i, t in [*enumerate(texts()), (None, "no key"), (None, None), (3, "again")])
    assert Counter((r.key, tuple(r.ids)) for r in rows) == want
    for row in token_files.checksums(token_files.read_token_files(spark, f"{scratch}/ids").where("key = 12")).collect():
        ids = next(r.ids for r in rows if r.key == 12)
        assert (row.n_tokens, row.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
    with pytest.raises(Exception, match="holds token files already"):
        token_files.write_token_files(spark.createDataFrame([(1, [1])], "key long, ids array<int>"), f"{scratch}/ids")


def test_spans_of_a_file_share_its_documents(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SPLIT_IDS", 700)
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(0, 70_000, n).tolist()) for i, n in enumerate([0, 0, 5, 699, 1, 0, 70_000, 0, 3, 1400, 0])]
    path = f"{scratch}/ids"
    token_files.write_token_files(spark.createDataFrame(rows, "key long, ids array<int>").coalesce(1), path)
    reader = token_files.TokenFileReader(path)
    spans = reader.partitions()
    found = [r for s in spans for b in reader.read(s) for r in b.to_pylist()]
    assert len(spans) > 50 and [(r["key"], r["ids"]) for r in found] == rows


def plain_draw(rows: list[tuple], target: list[str | None], percent: int, min_words: int) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = lambda t: [zlib.crc32(w.encode()) % 10000 for w in re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(lower))]
    seen, wanted = Counter(b for _, t in rows for b in words(t)), Counter(b for t in target for b in words(t))
    total, aim = sum(seen.values()) + 10000, sum(wanted.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * total / ((seen[b] + 1) * aim)))
    out = []
    for i, t in rows:
        found = words(t)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: n for n, r in enumerate(able[: percent * len(able) // 100], 1)}
    return {(*r, rank.get(r[0])) for r in out}


@pytest.mark.parametrize("percent, min_words", [(10, 20), (100, 0), (0, 20), (37, 1)])
def test_resampling_matches_a_full_sort(spark, docs, percent, min_words):
    target = ["one TWO three", None, "Straße 1"]
    frame = spark.createDataFrame([(t,) for t in target], "text string")
    rows = importance.resampled(docs, frame, percent=percent, min_words=min_words).collect()
    assert set(map(tuple, rows)) == plain_draw(list(enumerate(texts())), target, percent, min_words)


def test_a_wrong_bracket_is_widened(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 7).alias("score"))
    for take in (1, 714, 715, 2500, 5000):
        drawn = importance.draw_highest(rows, "id", "score", take, 5000).orderBy("rank").collect()
        want = sorted(range(5000), key=lambda i: (-(i % 7), i))[:take]
        assert [r.id for r in drawn] == want and [r["rank"] for r in drawn] == list(range(1, take + 1))
    low, high, above = importance.bracket(rows, "score", 3, 5000, margin=0.0)
    assert low <= 6 <= high and above < 3


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = "Ab c1 é.中文 x" * 50
    whole = importance.word_buckets(text, 1000, 3)
    monkeypatch.setattr(importance, "PIECE", 7)
    pieces = importance.word_buckets(text, 1000, 3)
    assert whole[1] == pieces[1] == len(importance.WORD.findall(text.encode().lower())) and (whole[0] == pieces[0]).all()
    assert whole[0].sum() == 3 * whole[1] - 3


def written(docs, path):
    token_files.write_documents(docs, "doc_id", "text", WORD_FILE, path)
    return token_files.read_token_files(docs.sparkSession, path)


def test_an_encoder_forgets_words_that_do_not_recur(monkeypatch):
    from zipstead.llm import token_ids

    monkeypatch.setattr(token_ids, "REMEMBERED", 100)
    asked = []
    encode = lambda pieces: asked.extend(pieces) or [[len(p), int(p)] for p in pieces]
    encoder = token_ids.Encoder(encode)
    for i in range(1000, 3000):
        assert encoder(f"7 {i}").tolist() == [1, 7, 5, i]
        assert len(encoder.known) + len(encoder.older) <= 204
    assert asked.count("7") == 1 and len(asked) == 2001
