"""A count-min sketch of a whole corpus, kept in blocks that never meet in one place.

Each chunk of documents sketches its own n-grams: it marks, in every row of the
sketch, the counters that they fall on. Runs of blocks make a part. A chunk sends
one row to each part at most, however wide the sketch is; a part merges its blocks
one after another, and each chunk gets back the merged counters that it marked. So
a chunk learns in how many chunks an n-gram may occur. The estimate is never too
low, and the sketch is as wide as the corpus needs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from graphload.llm.chunks import Chunk, Chunks, answer, on_chunks, return_answers
from graphload.llm.words import distinct, mix

BLOCK_BITS = 24  # counters in a block: 16 million, which take 32 MB while they are merged


def counter_bits(text_bytes: int) -> int:
    """Width of a row in bits: two to four counters for each byte of text, or some 15 for each word."""
    return max(BLOCK_BITS, int(2 * text_bytes).bit_length())


def _counters(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return mix(hashes + np.uint64(0x632BE59BD9B4E019 * (row + 1) % (1 << 64))) >> np.uint64(64 - bits)


def marks(hashes: np.ndarray, text_bytes: int, parts: int, rows: int = 2) -> dict:
    """The counters that a chunk's hashes fall on: for each part that has any, how many lie in each of its blocks, and their places there."""
    bits = counter_bits(text_bytes)
    marked = np.concatenate([distinct(_counters(hashes, row, bits)) + np.uint64(row << bits) for row in range(rows)])
    blocks = (marked >> np.uint64(BLOCK_BITS)).astype(np.int64)
    first = np.arange(parts + 1) * (rows << (bits - BLOCK_BITS)) // parts
    edges = np.searchsorted(blocks, first)
    used = np.flatnonzero(np.diff(edges))
    ranges = [slice(edges[k], edges[k + 1]) for k in used]
    # Apart, the sorted high bytes compress to nearly nothing.
    low, high = marked.astype(np.uint16), (marked >> np.uint64(16)).astype(np.uint8)
    return {
        "part": used.astype(np.int32),
        "sizes": [np.bincount(blocks[r] - first[k], minlength=first[k + 1] - first[k]).astype(np.int32).tobytes() for k, r in zip(used, ranges, strict=True)],
        "low": [low[r].tobytes() for r in ranges],
        "high": [high[r].tobytes() for r in ranges],
    }


def estimates(chunks: Chunks, hashes_of: Callable[[Chunk], np.ndarray], rows: int = 2) -> DataFrame:
    """The chunks' table with the merged counters of their hashes; ``read`` looks them up."""
    size, parts = chunks.bytes, chunks.parts

    def mark(chunk: Chunk) -> dict:
        found = marks(hashes_of(chunk), size, parts, rows)
        return {"chunk": [chunk.number] * len(found["part"]), **found}

    return return_answers(chunks, answer(on_chunks(chunks.table, mark, "chunk long, part int, sizes binary, low binary, high binary"), merge))


def merge(marked: pa.Table) -> list[bytes]:
    """For each chunk's marks in one part, how many chunks marked the same counter (255: that many or more)."""
    sizes, low, high = ([np.frombuffer(x.as_py(), t) for x in marked[c]] for c, t in (("sizes", np.int32), ("low", np.uint16), ("high", np.uint8)))
    ends = [np.cumsum(x) for x in sizes]
    out = [np.empty(len(x), np.uint8) for x in low]
    counters = np.empty(1 << BLOCK_BITS, np.uint16)
    for block in range(len(sizes[0])):
        counters[:] = 0
        ranges = [slice(end[block] - size[block], end[block]) for end, size in zip(ends, sizes, strict=True)]
        places = [low[k][r] + (high[k][r].astype(np.int64) << 16) for k, r in enumerate(ranges)]
        for at in places:
            counters[at] += counters[at] < 65535
        for own, r, at in zip(out, ranges, places, strict=True):
            own[r] = np.minimum(counters[at], 255)
    return [x.tobytes() for x in out]


def read(chunk: Chunk, hashes: np.ndarray, text_bytes: int, rows: int = 2) -> np.ndarray:
    """For each of the chunk's hashes, which must be all that it marked, in how many chunks it may occur (255: that many or more)."""
    bits = counter_bits(text_bytes)
    merged = np.frombuffer(b"".join(a["answer"] for a in sorted(chunk.answers, key=lambda a: a["part"])), np.uint8)
    out = np.full(len(hashes), 255, np.uint8)
    for row in range(rows):
        marked, place = np.unique(_counters(hashes, row, bits), return_inverse=True)
        np.minimum(out, merged[: len(marked)][place], out=out)
        merged = merged[len(marked) :]
    return out
