"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word's hash is a polynomial over its bytes, taken from a running sum over the whole
buffer, so the cost is a few array operations per megabyte and none per word. Equal words
have equal hashes; different words share one with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

#: Bytes that are hashed in one piece.
PIECE = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_FACTORS = np.array(
    [0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64
)


def _letters(separates, lower: bool = True) -> np.ndarray:
    """A table from byte to byte (lower-cased unless told not to), or to 0 for bytes that separate words."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[ord("A") : ord("Z") + 1] += 32
    for byte in range(256):
        if separates(byte):
            table[byte] = 0
    return table


#: Words between white space.
SPACED = _letters(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
#: The same, with capitals told from small letters.
SPACED_AS_WRITTEN = _letters(lambda b: b == 0x20 or 0x09 <= b <= 0x0D, lower=False)
#: Words of ASCII letters, ASCII digits and everything beyond ASCII.
ALPHANUMERIC = _letters(lambda b: b < 0x80 and not chr(b).isalnum())


class Words(NamedTuple):
    """The words of a list of texts: ``hashes`` in order, ``offsets[i]:offsets[i + 1]`` of text i."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    buffer: bytes

    def spelled(self, index: int) -> bytes:
        """The word at ``index``, with A-Z lower-cased."""
        return self.buffer[self.starts[index] : self.ends[index]].lower()


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the bytes, and powers of the base and of its inverse."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[0] = 0
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return values, np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64 (the finalizer of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def words(texts: Sequence[bytes], letters: np.ndarray = SPACED) -> Words:
    """Find and hash the words of all ``texts``."""
    buffer = b"\n".join(texts) + b"\n"
    raw = np.frombuffer(buffer, np.uint8)
    found, at = [], 0
    while at < len(raw):
        end = min(at + PIECE, len(raw))
        while end < len(raw) and letters[raw[end - 1]]:  # never cut a word
            gap = np.flatnonzero(letters[raw[end : end + PIECE]] == 0)
            end = end + int(gap[0]) + 1 if len(gap) else min(end + PIECE, len(raw))
        found.append(_piece(letters[raw[at:end]], at))
        at = end
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, buffer)


def _piece(letters: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = max(PIECE + 1, 1 << (len(letters)).bit_length())
    values, up, down = _powers(size)
    inside = np.zeros(len(letters) + 2, np.int8)
    inside[1:-1] = letters != 0
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(values[letters] * up[: len(letters)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts + at, ends + at


def shingles(found: Words, size: int) -> list[np.ndarray]:
    """The distinct ``size``-word shingles of each text, hashed and sorted.

    A text of fewer words has one shingle, the whole sequence; one without words has none.
    """
    h = found.hashes
    factors = np.resize(_FACTORS, size) * (np.arange(size, dtype=np.uint64) * np.uint64(2) + np.uint64(1))
    runs = np.zeros(max(0, len(h) - size + 1), np.uint64)
    for k in range(size):
        runs += h[k : k + len(runs)] * factors[k]
    runs = mix(runs)
    out = []
    for start, end in zip(found.offsets[:-1].tolist(), found.offsets[1:].tolist(), strict=True):
        if end - start >= size:
            out.append(np.unique(runs[start : end - size + 1]))
        elif end > start:
            short = (h[start:end] * factors[: end - start]).sum(dtype=np.uint64)
            out.append(mix(np.array([short + np.uint64(end - start)], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out
