"""Token ids of texts, with the ids of each word looked up once per process.

Public tokenizers never build a token that runs from a word into the white
space behind it.  So a text can be cut at the end of each word, and equal
pieces have equal ids.  Words recur, so most pieces cost one lookup.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from itertools import count

import numpy as np

#: White space and the word behind it.  Tokenizers count the four separators from 0x1C on as part of a word.
WORDS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: The same for tokenizers to which only the space is white; they write it as ▁.
SPACED = re.compile(r"[ ▁]*[^ ▁]+|[ ▁]+")
#: Latin and Cyrillic letters that stay as they are until they are lower-cased, each on its own.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏЀ-ҁҊ-ӿ"
#: The parts that lower-casing word vocabularies make of plain text; they drop white space.
PARTS = rf"'(?:[sStTmMdD]|[rR][eE]|[vV][eE]|[lL][lL])|[{LETTERS}]+|[0-9]|[!-/:-@\[-`{{-~]+"
PLAIN = re.compile(PARTS)
ODD = re.compile(rf"[^\t-\r -~{LETTERS}]")
#: The parts of other texts, with each word that has an odd character in one piece.
MIXED = re.compile(rf"(?<![^\t-\r ])[!-~{LETTERS}]*+{ODD.pattern}[^\t-\r ]*+|{PARTS}")
#: Pieces an encoder remembers before it lets go of those that did not recur.
#: It holds twice as many at most, about 50 MB.
REMEMBERED = 1 << 17
#: Longer pieces are encoded each time.
LONG = 64


class Encoder:
    """Turns texts into arrays of ids; ``encode`` does so for a list of pieces, as ``cut`` finds them."""

    #: How many times REMEMBERED pieces it remembers.
    room = 1

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], cut: re.Pattern = WORDS):
        self.encode = encode
        self.cut = cut
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, text: str) -> np.ndarray:
        pieces = self.pieces(text)
        new = set(pieces).difference(self.known)
        if new:
            if len(self.known) > self.room * REMEMBERED:
                self.older, self.known = self.known, {}
                new = set(pieces)
            self.known.update([(p, self.older.pop(p)) for p in new if p in self.older])
            unknown = list(new.difference(self.known))
            if unknown:
                self.known.update(self.learn(unknown))
        out = np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32)
        for piece in new:
            if len(piece) > LONG:
                del self.known[piece]
        return out

    def pieces(self, text: str) -> list[str]:
        return self.cut.findall(text)

    def learn(self, pieces: list[str]) -> Iterable[tuple[str, bytes]]:
        return ((piece, array("i", ids).tobytes()) for piece, ids in zip(pieces, self.encode(pieces)))


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    # Every other byte is written as the next free character from 256 on.
    free = count(256)
    return [chr(b if b in plain else next(free)) for b in range(256)]


class WordEncoder(Encoder):
    """Encoder for a lower-casing vocabulary whose tokens mark the end of a word.

    Parts of plain text need no clean-up beyond lower case, so the tokenizer's
    merges alone give their ids, for all new parts of a text in one call.
    Words with other characters, and texts with strings of special tokens, go
    through the whole tokenizer.
    """

    room = 2

    NORMALIZER = {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"},
    ]}
    PRE_TOKENIZER = {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ]}

    @classmethod
    def fits(cls, file: dict) -> bool:
        """Whether a tokenizer's ``file`` cleans and splits texts in the way that this class knows."""
        model = file["model"]
        return (
            (file["normalizer"], file["pre_tokenizer"], file["post_processor"]) == (cls.NORMALIZER, cls.PRE_TOKENIZER, None)
            and (model["type"], model.get("end_of_word_suffix"), model.get("dropout")) == ("BPE", "</w>", None)
            and not model.get("continuing_subword_prefix")
            and all(c in model["vocab"] and f"{c}</w>" in model["vocab"] for c in byte_characters())
        )

    def __init__(self, path: str, file: dict, whole: Callable[[list[str]], Iterable[list[int]]], special: bool):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__(whole)
        self.special = [t["content"] for t in file["added_tokens"]] if special else []
        self.merges = Tokenizer.from_file(path)
        self.merges.encode_special_tokens = True
        self.merges.normalizer = None
        self.merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = file["model"]["vocab"]
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        # White space stays, as it separates the parts.
        self.bytes = {b: c for b, c in enumerate(byte_characters()) if b > 0x20}

    def __call__(self, text: str) -> np.ndarray:
        if any(map(text.__contains__, self.special)):
            return np.array(next(iter(self.encode([text]))), np.int32)
        return super().__call__(text)

    def pieces(self, text: str) -> list[str]:
        return (MIXED if ODD.search(text) else PLAIN).findall(text)

    def learn(self, pieces: list[str]) -> Iterable[tuple[str, bytes]]:
        odd = [p for p in pieces if ODD.search(p)]
        if odd:
            yield from super().learn(odd)
            pieces = list(set(pieces).difference(odd))
        text = " ".join(pieces).lower()
        if not text.isascii():
            text = text.encode().decode("latin-1").translate(self.bytes)
        ids = np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
        data, ends = ids.tobytes(), (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
        yield from zip(pieces, map(data.__getitem__, map(slice, [0, *ends], ends)), strict=True)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=4)
def json_encoder(path: str, special: bool) -> Encoder:
    """Encoder for a file of the tokenizers library, without added start or end tokens.

    ``special`` says whether the strings of special tokens in a text become
    those tokens; otherwise they are ordinary text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not special

    def encode(pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    with open(path, encoding="utf-8") as stored:
        file = json.load(stored)
    return WordEncoder(path, file, encode, special) if WordEncoder.fits(file) else Encoder(encode)


@functools.lru_cache(maxsize=4)
def piece_encoder(path: str) -> Encoder:
    """Encoder for a sentencepiece model that puts a space before each text.

    Its texts must begin with that space.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    space = [model.piece_to_id("▁")]

    def encode(pieces: list[str]) -> list[list[int]]:
        # The model adds the first space itself, but gives no token for an empty text.
        return [ids or space for ids in model.encode([p[1:] for p in pieces], num_threads=1)]

    return Encoder(encode, SPACED)
