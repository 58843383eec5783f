"""Which tokens of two tokenizers stand for each other, and how well texts agree with that.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the
two are linked, and the tokens since the last such place form a group. How often a
pair of ids is linked in the whole corpus tells which id of one vocabulary stands for
one of the other.

Each distinct text is read once: texts are shuffled as a whole, equal ones meet, and
what a text adds to the corpus counts is weighted by its copies. Texts are read in
chunks, which then ask for the counts of their distinct pairs, packed by the second
id, so no pair of a text becomes a row. The answers return to the chunks, and the
texts' measures to all documents that have them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphload.llm.bpe import SPLIT
from graphload.llm.chunks import Chunks, answer, return_answers
from graphload.llm.corpus import keep_batches_small
from graphload.llm.words import from_planes, mix, pieces, to_planes
from graphload.settings import scratch_path

#: Every chunk may ask every part of the counts, so there are about a million chunks at most; beyond 2 TB they grow.
_CHUNK_BYTES = 2 << 20
_MAX_CHUNKS_BITS = 20
_CHUNKS_A_BUCKET = 8
_MAX_BUCKETS = 50_000
_ID_BITS = 32

_TEXTS = "key string, copies long, n_a long, n_b long, n_links long, groups_sha256 string"
_CHUNK = f"chunk long, texts array<struct<{_TEXTS.replace(' ', ': ').replace(',:', ',')}>>, kinds binary, n binary, links binary"


def _hidden_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable
    ones for themselves, the others, in order, for those from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_byte_level(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoder of a byte-level BPE in a ``tokenizer.json``, and the bytes of every id.

    Special tokens are left out, so their strings are ordinary text.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    byte_of = _hidden_bytes()
    merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ids = [model["vocab"][m] for m in merges]
    if any(a >= b for a, b in zip(ids[:-1], ids[1:], strict=True)):
        raise ValueError(f"the ids in {path} aren't in the order of the merges")
    ranks = {bytes(byte_of[c] for c in token): model["vocab"][token] for token in [*byte_of, *merges]}
    table = [b""] * (max(ranks.values()) + 1)
    for token, number in ranks.items():
        table[number] = token
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), table


@lru_cache(maxsize=2)
def load_pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A SentencePiece model, and the bytes of every id."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def raw(k: int) -> bytes:
        return bytes([int(model.id_to_piece(k)[1:-1], 16)]) if model.is_byte(k) else model.id_to_piece(k).replace("▁", " ").encode()

    return model, [raw(k) for k in range(model.vocab_size())]


@dataclass
class Tokens:
    """Token ids of many texts in a row; the text ``k`` has ``counts[k]`` of them."""

    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, lists: list[list[int]]) -> Tokens:
        return cls(np.concatenate([np.zeros(0, np.int64), *(np.array(x, np.int64) for x in lists)]), np.array([len(x) for x in lists], np.int64))

    def only(self, keep: np.ndarray) -> Tokens:
        return Tokens(self.ids[np.repeat(keep, self.counts)], np.where(keep, self.counts, 0))


class Aligner:
    """Reads texts with a byte-level tokenizer A and a piece tokenizer B, which both cut a space and the text."""

    def __init__(self, a_path: str, b_path: str):
        (self.a, a_bytes), (self.b, b_bytes) = load_byte_level(a_path), load_pieces(b_path)
        self.bytes = [pa.array(t, pa.large_binary()) for t in (a_bytes, b_bytes)]
        self.sizes = [np.array([len(x) for x in t], np.int64) for t in (a_bytes, b_bytes)]
        # An id as it is listed: inside a group, and as the group's last of its tokenizer.
        self.listed = pa.array([f"{k}{end}" for n, last in ((len(a_bytes), "|"), (len(b_bytes), ";")) for k in range(n) for end in (",", last)], pa.large_string())

    def _spells(self, tokens: Tokens, side: int, texts: list[bytes]) -> np.ndarray:
        """Which texts the tokens' bytes make up exactly."""
        buffers = self.bytes[side].take(pa.array(tokens.ids)).buffers()
        data = memoryview(buffers[2] or b"").cast("B")  # unsigned, as in the texts
        ends = np.cumsum(np.append(0, self.sizes[side][tokens.ids]))[np.cumsum(np.append(0, tokens.counts))].tolist()
        return np.array([data[s:e] == t for s, e, t in zip(ends[:-1], ends[1:], texts, strict=True)], bool)

    def read(self, texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, list[str]]:
        """Tokens of A and B, links of each text, the linked pairs (B's id above A's), and digests of the listed groups.

        Texts that the tokenizers change have no tokens.
        """
        a = Tokens.of([self.a.encode_ordinary(" " + t) for t in texts])
        b = Tokens.of(self.b.encode(texts, num_threads=1))
        raw = [b" " + t.encode() for t in texts]
        exact = self._spells(a, 0, raw) & self._spells(b, 1, raw)
        a, b = a.only(exact), b.only(exact)
        if not exact.any():
            return [a.counts, b.counts], a.counts, np.zeros(0, np.int64), [""] * len(texts)
        # Texts stand in a row, so each ends at the same place for both, and no group reaches beyond it.
        a_ends, b_ends = np.cumsum(self.sizes[0][a.ids]), np.cumsum(self.sizes[1][b.ids])
        a_last = b_ends[np.searchsorted(b_ends, a_ends)] == a_ends
        b_last = a_ends[np.searchsorted(a_ends, b_ends)] == b_ends
        a_stop, b_stop = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        order = np.empty(len(a.ids) + len(b.ids), np.int64)
        order[np.arange(len(a.ids)) + np.append(0, b_stop)[a_group]] = 2 * a.ids + a_last
        order[np.arange(len(b.ids)) + a_stop[b_group]] = 2 * (len(self.bytes[0]) + b.ids) + b_last
        listed = self.listed.take(pa.array(order))
        ends = np.frombuffer(listed.buffers()[1], np.int64)[: len(order) + 1][np.cumsum(np.append(0, a.counts + b.counts))].tolist()
        data = memoryview(listed.buffers()[2])
        digests = [sha256(data[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(ends[:-1], ends[1:], strict=True)]
        owner = np.repeat(np.arange(len(texts)), a.counts)[a_last]
        return [a.counts, b.counts], np.bincount(owner, minlength=len(texts)), (b.ids[b_last] << _ID_BITS) + a.ids[a_last], digests


def _read_texts(distinct: DataFrame, a_path: str, b_path: str, total: int) -> Chunks:
    """A row for each chunk of distinct texts: their measures, the distinct pairs of ids
    with their number in all copies, and which of those pairs each link is."""
    size = max(_CHUNK_BYTES, total >> _MAX_CHUNKS_BITS)
    buckets = int(min(_MAX_BUCKETS, 1 + total // (_CHUNKS_A_BUCKET * size)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, first = Aligner(a_path, b_path), TaskContext.get().partitionId() << 32
        for chunk, rows in enumerate(pieces(batches, size=size)):
            counts, links, pairs, digests = [[], []], [], [], []
            for piece in pieces(iter([rows])):
                n, n_links, found, own = aligner.read(piece.column("text").to_pylist())
                counts = [[*c, x] for c, x in zip(counts, n, strict=True)]
                links.append(n_links)
                pairs.append(found)
                digests += own
            n_links = np.concatenate(links)
            kinds, place = np.unique(np.concatenate(pairs), return_inverse=True)
            copies = np.repeat(rows.column("copies").to_numpy(), n_links)
            columns = [rows.column("key"), rows.column("copies"), *(pa.array(np.concatenate(c)) for c in counts), pa.array(n_links), pa.array(digests, pa.string())]
            texts = pa.StructArray.from_arrays(columns, [c.split(" ")[0] for c in _TEXTS.split(", ")])
            packed = [to_planes(kinds), to_planes(np.bincount(place, copies, len(kinds)).astype(np.int64)), to_planes(place.astype(np.int32))]
            listed = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts)
            yield pa.RecordBatch.from_arrays([pa.array([first + chunk], pa.int64()), listed, *(pa.array([p], pa.binary()) for p in packed)], ["chunk", "texts", "kinds", "n", "links"])

    spark, path = distinct.sparkSession, scratch_path(distinct.sparkSession, "aligned")
    name = "graphload_" + path.rpartition("-")[2]
    distinct.mapInArrow(read, _CHUNK).write.bucketBy(buckets, "chunk").option("path", path).option("compression", "zstd").saveAsTable(name)
    return Chunks(spark.table(name), buckets, total)


def _by_part(kinds: np.ndarray, parts: int) -> list[np.ndarray]:
    """Which pairs belong to each part. All pairs with one id of B are in the same."""
    part = (mix((kinds >> _ID_BITS).astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
    return np.split(np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=parts))[:-1])


def _add_up(asked: pa.Table) -> list[bytes]:
    """For each chunk's pairs twice their number in the corpus, and one more if B's id has no better partner."""
    own = [from_planes(x, np.int64) for x in asked["kinds"].to_pylist()]
    kinds, place = np.unique(np.concatenate(own), return_inverse=True)
    sums = np.zeros(len(kinds), np.int64)
    np.add.at(sums, place, np.concatenate([from_planes(x, np.int64) for x in asked["n"].to_pylist()]))
    new = np.flatnonzero(np.diff(kinds >> _ID_BITS, prepend=-1))
    best = np.repeat(np.maximum.reduceat(sums, new), np.diff(np.append(new, len(kinds))))
    answers = (2 * sums + (sums == best))[place]
    return [to_planes(a) for a in np.split(answers, np.cumsum([len(k) for k in own])[:-1])]


@dataclass(frozen=True)
class Alignment:
    """What two tokenizers make of a corpus. ``chunks`` holds the distinct texts' tokens in packed form."""

    docs: DataFrame
    chunks: Chunks

    def pairs(self) -> DataFrame:
        """(a, b, n): how often an id of A and one of B are linked in all documents."""
        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for packed, n in zip(batch.column("kinds").to_pylist(), batch.column("n").to_pylist(), strict=True):
                    kinds = from_planes(packed, np.int64)
                    columns = [kinds & ((1 << _ID_BITS) - 1), kinds >> _ID_BITS, from_planes(n, np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "n"])

        return self.chunks.table.select("kinds", "n").mapInArrow(unpack, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))

    def measures(self) -> DataFrame:
        """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every document.

        ``n_best`` counts the links whose pair is linked as often as any other of its
        B id, and ``count_sum`` adds up how often each link's pair is linked in all
        documents. The digest is that of all groups as ``a1,a2|b1;a3|b2,b3``.

        Texts that are null or empty, or that a tokenizer changes, have zeros and no
        digest. Rows that repeat count each time.
        """
        parts = self.chunks.parts

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk, packed, n in zip(*(batch.column(c).to_pylist() for c in ("chunk", "kinds", "n")), strict=True):
                    kinds, n = from_planes(packed, np.int64), from_planes(n, np.int64)
                    own = [(k, at) for k, at in enumerate(_by_part(kinds, parts)) if len(at)]
                    columns = [[chunk] * len(own), [k for k, _ in own], [to_planes(kinds[at]) for _, at in own], [to_planes(n[at]) for _, at in own]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary(), pa.binary()), strict=True)], ["chunk", "part", "kinds", "n"])

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    texts, kinds, links, answers = (batch.column(c)[k] for c in ("texts", "kinds", "links", "answers"))
                    texts, kinds, place = texts.values, from_planes(kinds.as_py(), np.int64), from_planes(links.as_py(), np.int32)
                    found, at = np.zeros(len(kinds), np.int64), _by_part(kinds, parts)
                    for a in answers.as_py() or []:
                        found[at[a["part"]]] = from_planes(a["answer"], np.int64)
                    ends = np.cumsum(np.append(0, texts.field("n_links").to_numpy()))
                    sums = [np.append(0, np.cumsum(x[place]))[ends] for x in (found & 1, found >> 1)]
                    columns = [texts.field(c) for c in ("key", "n_a", "n_b", "n_links", "groups_sha256")]
                    yield pa.RecordBatch.from_arrays([*columns, *(pa.array(np.diff(s)) for s in sums)], ["key", "n_a", "n_b", "n_links", "groups_sha256", "n_best", "count_sum"])

        asked = self.chunks.table.select("chunk", "kinds", "n").mapInArrow(ask, "chunk long, part int, kinds binary, n binary")
        table = return_answers(self.chunks, answer(asked, _add_up))
        measured = table.mapInArrow(measure, "key string, n_a long, n_b long, n_links long, groups_sha256 string, n_best long, count_sum long")
        spark, path = table.sparkSession, scratch_path(table.sparkSession, "measures")
        measured.write.parquet(path)
        joined = self.docs.join(spark.read.schema(measured.schema).parquet(path), "key", "left")
        numbers = [F.coalesce(F.col(c), F.lit(0).cast("long")).alias(name) for name, c in (("n_a", "n_a"), ("n_b", "n_b"), ("n_groups", "n_links"), ("n_links", "n_links"), ("n_best", "n_best"), ("count_sum", "count_sum"))]
        return joined.select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def align(docs: DataFrame, a_path: str, b_path: str, doc_id: str = "doc_id", text: str = "text") -> Alignment:
    """Read all texts with two tokenizers: A, a byte-level BPE (``tokenizer.json``), and B, a SentencePiece model.

    A reads a space and the text, as B adds that space by itself. Special tokens'
    strings are ordinary text. Other columns are ignored.
    """
    spark = docs.sparkSession
    keep_batches_small(spark)
    own = docs.select(F.col(doc_id).alias("doc_id"), F.sha2(text, 256).alias("key"))
    texts = docs.where(F.octet_length(text) > 0).select(F.col(text).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    distinct = texts.groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select(F.sha2("text", 256).alias("key"), "text", "copies")
    return Alignment(own, _read_texts(distinct, a_path, b_path, total))
