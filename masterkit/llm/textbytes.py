"""Words, lines and their hashes for whole Arrow columns of text, as NumPy operations on the UTF-8 bytes.

A text column is taken in pieces of a few megabytes (or one text, if longer), so that memory stays small whatever the
batch size. White space is the six ASCII characters that separate words everywhere in this package. A NULL text counts
as empty. Hashes have 64 bits and are equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Texts:
    """Consecutive texts as one byte array; text ``i`` has the bytes ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def total(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value of each byte."""
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column, and where each value starts."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, starts, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(starts, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return values, offsets - offsets[0]


def pieces(column: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of whole texts of at most ``max_bytes``, longer texts alone."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        yield Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], first)
        first = last


class SpanHasher:
    """Hash any number of byte spans of one array, from running sums."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, BASE, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.sums[1:])
        powers[1:] = np.uint64(pow(BASE, -1, 1 << 64))
        np.cumprod(powers, out=powers)
        self.inverse = powers

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        return mix(raw + (ends - starts).astype(np.uint64))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word."""
    solid = ~is_space(texts.data)
    edge = np.zeros(len(solid) + 1, bool)
    edge[texts.offsets] = True
    before = np.concatenate([[False], solid])
    after = np.concatenate([solid, [False]])
    return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


def shingle_hashes(words: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every run of ``width`` words; a shorter text gives one run of all its words."""
    n = len(words)
    if not n:
        return words, owner
    runs = np.zeros(n, np.uint64)
    firsts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    lengths = np.diff(np.concatenate([firsts, [n]]))
    left = np.repeat(firsts + lengths, lengths) - np.arange(n)
    for k in range(width):
        inside = left > k
        at = np.flatnonzero(inside)
        runs[at] = mix(runs[at] * np.uint64(31) + words[at + k])
    whole = left >= width
    whole[firsts] = True
    return runs[whole], owner[whole]
