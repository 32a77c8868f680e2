"""Words, word hashes and shingles of many texts at once, with numpy.

A word is a run of characters other than space and the control characters
from tab to carriage return.  All offsets count UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SPACES = b" \t\n\v\f\r"
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_PIECE = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    up = _powers(_BASE, 2)
    down = _powers(pow(_BASE, -1, 1 << 64), 2)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_groups(texts: list[str | None], size: int = 2 << 20) -> Iterator[tuple[int, list[str | None]]]:
    """``texts`` in runs of about ``size`` characters, each with the number of its first text.

    Arrays made from one run stay small, whatever the length of the list.
    """
    first, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= size or i + 1 == len(texts):
            yield first, texts[first : i + 1]
            first, total = i + 1, 0


@dataclass
class Words:
    """The words of several texts, in order: text number, byte range, hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def _pieces(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Cuts long data at white space, so that arrays stay small."""
    at = 0
    while at < len(data):
        end = at + _PIECE
        while end < len(data) and data[end] not in SPACES:
            end += 1
        yield at, data[at:end]
        at = end


def find_words(texts: list[str | bytes | None]) -> Words:
    """All words of ``texts`` (UTF-8 if bytes); null and blank texts have none."""
    encoded = [t if isinstance(t, bytes) else (t or "").encode("utf-8", "surrogatepass") for t in texts]
    first = np.cumsum([0] + [len(t) + 1 for t in encoded])
    starts, ends, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for at, piece in _pieces(b"\n".join(encoded)):
        b = np.frombuffer(piece, np.uint8)
        edge = np.diff(np.concatenate(([True], _IS_SPACE[b], [True])).view(np.int8))
        start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        _Powers.reach(len(b) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((b + np.uint64(1)) * _Powers.up[: len(b)])))
        hashes.append(mix((sums[end] - sums[start]) * _Powers.down[start]))
        starts.append(start + at)
        ends.append(end + at)
    start, end = np.concatenate(starts), np.concatenate(ends)
    text = np.searchsorted(first, start, "right") - 1
    return Words(text, start - first[text], end - first[text], np.concatenate(hashes))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each run of ``size`` words.

    A text with fewer words has one shingle made of all its words.
    """
    text, h = words.text, words.hash
    n = len(h)
    if not n:
        return text, h
    weight = _powers(0xD6E8FEB86659FD93, size)
    total = np.zeros(max(n - size + 1, 0), np.uint64)
    for k in range(size):
        total += h[k : k + len(total)] * weight[k]
    full = text[: len(total)] == text[size - 1 :] if len(total) else np.zeros(0, bool)
    head = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
    count = np.diff(np.concatenate((head, [n])))
    short = head[count < size]
    place = np.arange(n) - np.repeat(head, count)
    parts = np.where(place < size, h * weight[np.minimum(place, size - 1)], np.uint64(0))
    sums = np.add.reduceat(parts, head)[count < size]
    out_text = np.concatenate((text[: len(total)][full], text[short]))
    out = mix(np.concatenate((total[full], sums)))
    order = np.argsort(out_text, kind="stable") if len(short) else slice(None)
    return out_text[order], out[order]
