"""Benchmark passages inside training documents, found by winnowing.

Both sides are reduced to fingerprints: of every few neighbouring k-grams, the
one with the smallest hash is kept. Two texts that share a window of words share
all k-grams in it, so both keep the same one, and no shared window is missed.
Equal fingerprints are joined, and each hit is extended word by word to both
sides, to see whether the texts agree over a whole window.

An item shorter than a window must occur whole, so items are handled by length:
each length has fingerprints of its own, on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphload.llm.corpus import keep_batches_small
from graphload.llm.words import ALNUM, Words, grams, mix, pieces, runs_hash

WINDOW = 10
GRAM = 5

#: Items' fingerprints are broadcast up to this many; beyond, they are shuffled.
BROADCAST_ROWS = 100_000

#: Documents' fingerprints that hit no bit of this filter stay where they are. It takes 4 MB at any number of items.
_FILTER_BITS = 25

_PRINT = "struct<print: bigint, size: int, at: int, before: array<bigint>, after: array<bigint>>"


def _smallest(hashes: np.ndarray, first: np.ndarray, last: np.ndarray, width: int) -> np.ndarray:
    """Of every ``width`` neighbours inside a text, where the smallest is (the leftmost of equals)."""
    starts = np.flatnonzero(np.repeat(last, last - first) - np.arange(len(hashes)) >= width)
    best = starts
    for step in range(1, width):
        best = np.where(hashes[starts + step] < hashes[best], starts + step, best)
    return np.unique(best)


def fingerprints(words: Words, hashes: np.ndarray, size: int, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of the fingerprints that guarantee shared windows of ``size`` words."""
    gram = min(gram, size)
    at, found = grams(hashes, words.first, words.last, gram)
    kept = _smallest(found, np.searchsorted(at, words.first), np.searchsorted(at, words.last), size - gram + 1)
    return at[kept], mix(found[kept] + np.uint64(size))


def _with_context(words: Words, hashes: np.ndarray, at: np.ndarray, prints: np.ndarray, size: int) -> pa.StructArray:
    """Fingerprints with hashes of the one, two, ... words before and after, as far as a window may reach."""
    gram, owner = min(GRAM, size), words.text_of_word()[at]
    reach = np.arange(1, size - gram + 1)
    first, last = words.first[owner][:, None], words.last[owner][:, None]
    ends = pa.array(np.arange(len(at) + 1, dtype=np.int32) * len(reach))

    def runs(starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        inside = (starts >= first) & (stops <= last)
        found = runs_hash(hashes, np.where(inside, starts, 0).ravel(), np.where(inside, stops, 0).ravel())
        return pa.ListArray.from_arrays(ends, pa.array(found.astype(np.int64), mask=~inside.ravel()))

    start, stop = at[:, None] + 0 * reach, at[:, None] + gram + 0 * reach
    columns = [
        pa.array(prints.astype(np.int64)),
        pa.array(np.full(len(at), size, np.int32)),
        pa.array((at - words.first[owner]).astype(np.int32)),
        runs(start - reach, start),
        runs(stop, stop + reach),
    ]
    return pa.StructArray.from_arrays(columns, ["print", "size", "at", "before", "after"])


def _item_prints(items: DataFrame, window: int) -> DataFrame:
    """A row for each fingerprint of each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = Words(piece.column("text"), ALNUM, lower=True)
            hashes, sizes = words.hashes(), np.minimum(window, words.last - words.first)
            for size in np.unique(sizes[sizes > 0]):
                at, prints = fingerprints(words, hashes, int(size))
                owner = words.text_of_word()[at]
                own = sizes[owner] == size
                found = _with_context(words, hashes, at[own], prints[own], int(size))
                yield pa.RecordBatch.from_arrays([piece.column("item_id").take(pa.array(owner[own])), found], ["item_id", "p"])

    return items.select("item_id", "text").mapInArrow(run, f"item_id {dict(items.dtypes)['item_id']}, p {_PRINT}").select("item_id", "p.*")


def _bit_filter(prints: DataFrame) -> np.ndarray:
    """Which of 2**25 slots the fingerprints fall into; at most 2**19 rows reach the driver."""
    slot = F.shiftrightunsigned("print", 64 - _FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    rows = prints.groupBy((slot / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
    out = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    out[[r["word"] for r in rows]] = [r["bits"] for r in rows]
    return np.unpackbits(out.view(np.uint8), bitorder="little").view(bool)


def _agreeing(ours: Column, theirs: Column) -> Column:
    """How many words agree in a row, counted from the fingerprint outwards."""
    return F.size(F.filter(F.zip_with(ours, theirs, lambda a, b: a == b), lambda same: same))


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_hit, spans, items) of each document.

    Words are runs of a-z, 0-9 and non-ASCII characters after lower-casing A-Z.
    A document's word is hit if it lies in a run of ``window`` words that an item
    (item_id, text) also has, or in a whole item of fewer words. ``spans`` are the
    hits as first word and end, sorted, and ``items`` the ids of the items found.

    Null and empty texts have no words and hit nothing, on either side. Rows that
    repeat an id and its text give one row. Items with a null id make hits but
    aren't listed. Other columns are ignored.
    """
    spark = docs.sparkSession
    keep_batches_small(spark)
    prints = _item_prints(items, window)
    sizes = [r["size"] for r in prints.select("size").distinct().collect()]  # ten at most
    known = spark.sparkContext.broadcast(np.packbits(_bit_filter(prints)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.unpackbits(known.value).view(bool)
        for piece in pieces(batches):
            words = Words(piece.column("text"), ALNUM, lower=True)
            hashes, found, owners = words.hashes(), [], []
            for size in sizes or [window]:
                at, own = fingerprints(words, hashes, size)
                maybe = slots[own >> np.uint64(64 - _FILTER_BITS)]
                found.append(_with_context(words, hashes, at[maybe], own[maybe], size))
                owners.append(words.text_of_word()[at[maybe]])
            owner = np.concatenate(owners)
            order = np.argsort(owner, kind="stable")
            ends = np.searchsorted(owner[order], np.arange(piece.num_rows + 1)).astype(np.int32)
            rows = pa.concat_arrays(found).take(pa.array(order))
            n_words = pa.array((words.last - words.first).astype(np.int64))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("digest"), n_words, pa.ListArray.from_arrays(pa.array(ends), rows)], ["doc_id", "digest", "n_words", "prints"])

    own = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    read = own.mapInArrow(run, f"doc_id {dict(own.dtypes)['doc_id']}, digest long, n_words long, prints array<{_PRINT}>")
    # Many items may share a phrase, so equal places of all items are joined as one row.
    theirs = prints.groupBy("print", F.col("before").alias("item_before"), F.col("after").alias("item_after")).agg(F.collect_set("item_id").alias("item_ids"))
    if prints.count() <= BROADCAST_ROWS:
        theirs = F.broadcast(theirs)
    hits = read.select("doc_id", "digest", "n_words", F.explode_outer("prints").alias("p")).select("doc_id", "digest", "n_words", "p.*").join(theirs, "print", "left")
    before, after = _agreeing(F.col("before"), F.col("item_before")), _agreeing(F.col("after"), F.col("item_after"))
    gram = F.least(F.lit(GRAM), "size")
    whole = F.col("item_after").isNotNull() & (before + gram + after >= F.col("size"))
    span = F.struct((F.col("at") - before).alias("start"), (F.col("at") + gram + after).alias("end"))
    per_doc = hits.groupBy("doc_id", "digest").agg(
        F.first("n_words").alias("n_words"),
        F.sort_array(F.collect_set(F.when(whole, span))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(F.when(whole, F.col("item_ids")))))).alias("items"),
    )
    # Spans are sorted by their start, so each adds what lies beyond the furthest end so far.
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, s: F.struct((seen["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(seen["end"], s["start"]))).alias("n"), F.greatest(seen["end"], s["end"]).alias("end")),
        lambda seen: seen["n"].cast("long"),
    )
    return per_doc.select("doc_id", "n_words", covered.alias("n_hit"), "spans", "items")
