"""Removal of repeated passages, wherever they stand in a text.

A window is a run of consecutive words. Every window that also starts earlier in
the corpus is removed, with all the words it covers; the first one stays. First
a count-min sketch, merged from the sketches of all chunks of documents,
estimates which windows occur in several chunks. It never underestimates, so no
repeated window is lost. Then only the windows estimated to repeat are grouped
exactly, to find the first of each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from graphload.llm import sketch
from graphload.llm.chunks import Chunk, answer, on_chunks, pack, parts_of, return_answers
from graphload.llm.words import Words, distinct, from_planes, grams, pieces, to_planes

WINDOW = 20
_NO_ID = np.iinfo(np.int64).min


@dataclass
class Windows:
    """All windows of a chunk, ordered by document id and start."""

    hashes: np.ndarray
    more: np.ndarray  # 32 more bits of hash, for comparisons between chunks
    ids: np.ndarray
    starts: np.ndarray  # word numbers in the document
    at: np.ndarray  # word numbers in the chunk
    words: np.ndarray  # each document's number of words
    texts: pa.Array


def windows(chunk: Chunk, size: int, compared: bool = False) -> Windows:
    """``compared``: with the hashes that only comparisons between chunks need."""
    ids = chunk.ids.fill_null(_NO_ID).to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    ids, texts = ids[order], chunk.texts.take(pa.array(order))
    found, counts, base, seen = [], [], 0, 0
    for piece in pieces(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
        words = Words(piece.column("text"))
        at, hashes = grams(words.hashes(), words.first, words.last, size)
        more = grams(words.hashes(salt=1), words.first, words.last, size)[1] if compared else hashes
        owner = words.text_of_word()[at]
        found.append((hashes, (more >> np.uint64(32)).astype(np.uint32), ids[owner + seen], (at - words.first[owner]).astype(np.int32), at + base))
        counts.append(words.last - words.first)
        base, seen = base + len(words), seen + piece.num_rows
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    if len(ids) > 1 and (ids[1:] == ids[:-1]).any():  # rows of one id count as the same document
        again = np.lexsort((columns[3], columns[2]))
        columns = [c[again] for c in columns]
    return Windows(*columns, np.concatenate(counts), texts)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for each row of ``docs``.

    Words are parted by ASCII white space; ``kept`` holds those that stay, parted
    by one space. Earlier means a smaller id, or the same id and an earlier start,
    so a row that repeats whole, with its id, loses nothing to its copy. Null ids
    come first. Null and empty texts, and texts shorter than a window, lose nothing.
    """
    chunks = pack(docs, doc_id, text)

    def kinds(chunk: Chunk) -> np.ndarray:
        return distinct(windows(chunk, window).hashes)

    size, parts = chunks.bytes, chunks.parts

    def repeated(chunk: Chunk) -> dict:
        """The chunk's first window of each kind that may also occur in other chunks."""
        all_windows = windows(chunk, window, compared=True)
        hashes, first = np.unique(all_windows.hashes, return_index=True)
        maybe = sketch.read(chunk, hashes, size) > 1
        hashes, first = hashes[maybe], first[maybe]
        edges = parts_of(hashes, parts)
        columns = {"hash": hashes, "more": all_windows.more[first], "id": all_windows.ids[first], "start": all_windows.starts[first], "at": first.astype(np.uint32)}
        asked = [k for k in range(parts) if edges[k] < edges[k + 1]]
        packed = {name: [to_planes(c[edges[k] : edges[k + 1]]) for k in asked] for name, c in columns.items()}
        return {"chunk": [chunk.number] * len(asked), "part": asked, **packed}

    asked = on_chunks(sketch.estimates(chunks, kinds), repeated, "chunk long, part int, hash binary, more binary, id binary, start binary, at binary")

    def cut(chunk: Chunk) -> dict:
        all_windows = windows(chunk, window)
        late = np.zeros(len(all_windows.hashes), bool)
        for a in chunk.answers:
            late[np.frombuffer(a["answer"], np.uint32)] = True
        _, first, kind = np.unique(all_windows.hashes, return_index=True, return_inverse=True)
        first = first[kind]
        later = (all_windows.ids != all_windows.ids[first]) | (all_windows.starts != all_windows.starts[first])
        gone = all_windows.at[later | late[first]]
        n_words = int(all_windows.words.sum())
        covers = np.bincount(gone, minlength=n_words + 1) - np.bincount(gone + window, minlength=n_words + 1)[: n_words + 1]
        removed = np.cumsum(covers)[:n_words] > 0
        owner = np.repeat(np.arange(len(all_windows.words)), all_windows.words)
        ids = np.sort(chunk.ids.fill_null(_NO_ID).to_numpy(zero_copy_only=False))
        return {
            "doc_id": pa.array(ids, mask=ids == _NO_ID),
            "n_words": all_windows.words,
            "n_removed": np.bincount(owner, removed, len(all_windows.words)).astype(np.int64),
            "kept": keep_words(all_windows.texts, ~removed),
        }

    return on_chunks(return_answers(chunks, answer(asked, _not_first)), cut, "doc_id long, n_words long, n_removed long, kept string")


def _not_first(asked: pa.Table) -> list[bytes]:
    """For each chunk, which of its windows start earlier in another chunk."""
    def column(name: str, kind: type) -> np.ndarray:
        return np.concatenate([from_planes(x, kind) for x in asked[name].to_pylist()])

    hashes, more, ids, starts, at = (column(*c) for c in (("hash", np.uint64), ("more", np.uint32), ("id", np.int64), ("start", np.int32), ("at", np.uint32)))
    order = np.lexsort((starts, ids, more, hashes))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(more[order]) != 0)
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    late = np.zeros(len(order), bool)
    late[order] = (ids[order] != ids[first]) | (starts[order] != starts[first])
    ends = np.cumsum([0, *(len(x) // 4 for x in asked["at"].to_pylist())])
    return [np.sort(at[a:b][late[a:b]]).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]


def keep_words(texts: pa.Array, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, parted by one space; ``kept`` has a flag for each word of all texts."""
    out, done = [], 0
    for piece in pieces(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
        words = Words(piece.column("text"))
        keep = np.flatnonzero(kept[done : done + len(words)])
        done += len(words)
        starts, ends = words.starts[keep], words.ends[keep]
        owner = words.text_of_word()[keep]
        space_after = np.append(owner[1:] == owner[:-1], False) if len(keep) else np.zeros(0, bool)
        sizes = ends - starts + space_after
        to = np.cumsum(sizes)
        source = np.repeat(starts - (to - sizes), sizes) + np.arange(to[-1] if len(to) else 0)
        data = np.append(words.data, np.uint8(0x20))[source]
        data[to[space_after] - 1] = 0x20
        offsets = np.cumsum([0, *np.bincount(owner, sizes, piece.num_rows)]).astype(np.int32)
        out.append(pa.Array.from_buffers(pa.string(), piece.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)]))
    return pa.concat_arrays(out) if out else pa.array([], pa.string())
