"""Byte-level BPE encoding and decoding of whole texts.

A text longer than a chunk is cut into overlapping chunks that are pre-tokenised
in parallel. The pre-tokens of two neighbouring chunks soon agree inside their
overlap; the first boundary on which both agree is where the chunks are
stitched. The pieces between those boundaries are then encoded, again in
parallel, and their ids are strung together. A shorter text is one piece.
Decoding looks up the raw bytes of every id and concatenates them, so it returns
the text's exact UTF-8 bytes whatever the ids' boundaries.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphload.llm.corpus import keep_batches_small
from graphload.llm.words import pieces

#: How a text is split before byte pairs are merged; merges never cross a split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A match that ends this close to a chunk's end may have been cut short.
_MARGIN = 4


@lru_cache(maxsize=2)
def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(ranks_path: str) -> pa.Array:
    encoding = load_encoding(ranks_path)
    known = dict(zip((encoding.encode_single_token(b) for b in encoding.token_byte_values()), encoding.token_byte_values(), strict=True))
    return pa.array([known.get(i, b"") for i in range(max(known) + 1)], pa.large_binary())


def encode(docs: DataFrame, ranks_path: str, text: str = "text", out: str = "ids", chunk_chars: int = 1 << 16, overlap: int = 1 << 10) -> DataFrame:
    """Add ``out``, the token ids of each whole text, as an array of ints.

    A null or empty text has an empty array. Rows keep all their columns, also
    when they repeat; a column that is already named ``out`` is replaced.
    """
    keep_batches_small(docs.sparkSession)
    docs = docs.drop(out)
    is_long = F.length(F.coalesce(F.col(text), F.lit(""))) > chunk_chars
    short = docs.where(~is_long)
    schema = T.StructType([*docs.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType()))])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for piece in pieces(batches, text):
            ids = [np.array(encoding.encode_ordinary(t or ""), np.int32) for t in piece.column(text).to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([*piece.columns, column], [*piece.schema.names, out])

    key = f"{text}_{out}_key"
    keyed = docs.where(is_long).withColumn(key, F.sha2(text, 256))
    encoded = _encode_long(keyed.select(F.col(key).alias("key"), F.col(text).alias("text")), ranks_path, chunk_chars, overlap)
    long = keyed.join(encoded.select(F.col("key").alias(key), F.col("ids").alias(out)), key).drop(key)
    return short.mapInArrow(encode_batches, schema).unionByName(long)


def _encode_long(texts: DataFrame, ranks_path: str, chunk_chars: int, overlap: int) -> DataFrame:
    """(key, ids) of each distinct long text, by overlapping chunks."""
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk_chars))
    chunks = texts.dropDuplicates(["key"]).select(
        "key",
        F.explode(F.transform(starts, lambda at: F.struct(at.alias("at"), F.substring("text", at + 1, F.lit(chunk_chars + overlap)).alias("chunk")))).alias("c"),
    ).select("key", "c.at", "c.chunk")
    # Chunks of one text go to different tasks.
    ends = F.pandas_udf(_boundaries(chunk_chars, overlap), "head array<int>, tail array<int>")
    found = chunks.repartition("key", "at").withColumn("ends", ends("chunk"))
    in_text = Window.partitionBy("key").orderBy("at")
    meet = F.array_min(F.array_intersect(F.lag("ends.tail").over(in_text), F.col("ends.head")))
    met = found.withColumn("cut", F.when(F.col("at") == 0, F.lit(0)).otherwise(meet)).withColumn(
        "next_cut", F.lead("cut").over(in_text)
    ).withColumn("last", F.lead("at").over(in_text).isNull())
    # Without a common boundary a piece goes on through the following chunks.
    numbered = met.withColumn("piece", F.count("cut").over(in_text))
    part = F.when(F.col("cut").isNull(), F.col("chunk")).otherwise(F.expr("substring(chunk, cut + 1)"))
    stop = F.when(F.col("last"), F.length("chunk")).otherwise(F.coalesce(F.col("next_cut") + chunk_chars, F.lit(chunk_chars)))
    part = F.substring(part, F.lit(1), stop - F.coalesce("cut", F.lit(0)))
    joined = (
        numbered.select("key", "piece", "at", part.alias("part"))
        .groupBy("key", "piece")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "part"))), lambda p: p["part"]), "").alias("text"))
    )

    @F.pandas_udf("array<int>")
    def encode_pieces(column: pd.Series) -> pd.Series:
        encoding = load_encoding(ranks_path)
        return column.map(lambda t: np.array(encoding.encode_ordinary(t), np.int32))

    return (
        joined.withColumn("ids", encode_pieces("text"))
        .groupBy("key")
        .agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("piece", "ids"))), lambda p: p["ids"])).alias("ids"))
    )


def _boundaries(chunk_chars: int, overlap: int):
    """Where pre-tokens end in the first ``overlap`` characters of a chunk, and
    where they end in the characters that it shares with the next chunk.

    Both count from the start of the chunk that the characters belong to. Only
    ends after a non-space count: the split of white space depends on what
    follows it, so a piece must not end there.
    """
    def find(chunks: pd.Series) -> pd.DataFrame:
        split = regex.compile(SPLIT)
        heads, tails = [], []
        for chunk in chunks:
            sure = len(chunk) - _MARGIN
            ends = np.array([m.end() for m in split.finditer(chunk) if m.end() <= sure and not chunk[m.end() - 1].isspace()], np.int32)
            heads.append(ends[ends < overlap])
            tails.append(ends[ends >= chunk_chars] - chunk_chars)
        return pd.DataFrame({"head": heads, "tail": tails})

    find.__annotations__ = {"chunks": pd.Series, "return": pd.DataFrame}
    return find


def decode(encoded: DataFrame, ranks_path: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``, the bytes that the ids stand for. Null ids give no bytes; a
    column that is already named ``out`` is replaced."""
    encoded = encoded.drop(out)
    schema = T.StructType([*encoded.schema.fields, T.StructField(out, T.BinaryType())])

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_bytes(ranks_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                lists = rows.column(ids)
                if lists.null_count:
                    lists = lists.fill_null([])
                counts = np.cumsum([0, *lists.value_lengths().to_numpy(zero_copy_only=False)])
                raw = table.take(lists.flatten())
                ends = np.zeros(len(raw) + 1, np.int64)
                np.cumsum(pa.compute.binary_length(raw).to_numpy(zero_copy_only=False), out=ends[1:])
                data = raw.buffers()[2] if len(raw) else pa.py_buffer(b"")
                texts = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends[counts].astype(np.int32)), data])
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], [*rows.schema.names, out])

    return encoded.mapInArrow(decode_batches, schema)
