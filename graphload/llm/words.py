"""Words of whole batches of texts, found and hashed with numpy.

A batch of texts is one run of UTF-8 bytes, so words are found for all its
texts at once. Word separators are ASCII, which makes byte-wise splitting exact
for UTF-8. Hashes are 64 bits wide and depend only on the word's bytes and the
salt, never on where the word stands, so all tasks agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are handled in pieces of about this many bytes, which bounds memory;
#: only a single text longer than that makes a larger piece.
PIECE_BYTES = 1 << 18

#: Bytes of words that are parted by white space, and of alphanumeric words.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Maps every byte to itself, A-Z to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, modulo 2**64."""
    def row(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return row(_BASE), row(pow(_BASE, -1, 1 << 64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(1 << max(19, int(n).bit_length()))
    return up[:n], down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def runs_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run values[start:end], the same wherever the run stands."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    out = total[ends]
    out -= total[starts]
    out *= down[starts]
    out += (ends - starts).astype(np.uint64)
    return mix(out)


class Words:
    """The words of a piece of a batch.

    ``first`` and ``last`` bound each text's words: text ``k`` has the words
    ``first[k]`` to ``last[k] - 1``. ``starts`` and ``ends`` are byte offsets.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = False):
        offsets, self.data = string_bytes(texts)
        if lower:
            self.data = LOWER[self.data]
        inside = word_bytes[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        seams = offsets[1:-1]
        seams = seams[(seams > 0) & (seams < len(inside))]
        opens[seams] = inside[seams]
        closes[seams - 1] = inside[seams - 1]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        bounds = np.searchsorted(self.starts, offsets)
        self.first, self.last = bounds[:-1], bounds[1:]

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, salt: int = 0) -> np.ndarray:
        table = mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(salt * 1000003 + 77))
        return runs_hash(table[self.data], self.starts, self.ends)

    def text_of_word(self) -> np.ndarray:
        """For each word, the number of its text in the piece."""
        return np.repeat(np.arange(len(self.first)), self.last - self.first)


def grams(words: np.ndarray, first: np.ndarray, last: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all runs of n consecutive words inside one text."""
    room = np.repeat(last, last - first) - np.arange(first[0] if len(first) else 0, last[-1] if len(last) else 0)
    starts = np.flatnonzero(room >= n)
    return starts, runs_hash(words, starts, starts + n)


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than texts, from 0) and UTF-8 bytes of a string array.
    A null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of at most ``size`` bytes of text, at least one row each."""
    for batch in batches:
        ends = string_bytes(batch.column(column))[0][1:]
        at = 0
        while at < batch.num_rows:
            base = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, base + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values. Sorting is much faster than np.unique's hash table if most values differ."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def to_planes(values: np.ndarray) -> bytes:
    """Numbers packed byte by byte: first the lowest bytes of all, then the next. As most
    numbers are small, most planes are zeros and compress to nearly nothing."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind).ravel()
