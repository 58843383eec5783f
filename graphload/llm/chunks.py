"""Corpus-wide lookups by chunks of documents.

Some operators must know, for each of a document's many n-grams, something about
the whole corpus, such as how often it occurs. A row for each n-gram would cost
far more than the n-gram is worth. Instead documents are packed into chunks of a
few megabytes. A chunk asks about each of its distinct n-grams once, packed by
ranges of the hash; each range is answered in one place; and the answers return
to the chunk. A frequent n-gram is asked about once a chunk at most, so no range
is much larger than another.

The chunks are written once, to the shared checkpoint folder, bucketed by chunk,
so the texts are never shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from graphload.llm.corpus import keep_batches_small
from graphload.llm.words import pieces
from graphload.settings import scratch_path

CHUNK_BYTES = 4 << 20

#: Every chunk may ask every part of the hash range, so both numbers have a
#: limit. Beyond it (4 TB of text and 1 TB) chunks and parts grow instead.
_MAX_CHUNKS_BITS = 20
_MAX_PARTS = 1 << 16
_PART_BYTES = 16 << 20
_CHUNKS_A_BUCKET = 3
_MAX_BUCKETS = 50_000

PACKED = "chunk long, ids array<long>, texts array<string>"


@dataclass(frozen=True)
class Chunks:
    """``table`` has a row for each chunk: its number, its documents' ids and texts.
    ``bytes`` is the size of all texts."""

    table: DataFrame
    buckets: int
    bytes: int

    @property
    def parts(self) -> int:
        """Into how many parts to split the range of hashes of all n-grams."""
        return min(_MAX_PARTS, 1 + self.bytes // _PART_BYTES)


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Chunks:
    """Write the ids and texts of all rows in chunks. Null texts are packed as empty ones."""
    spark = docs.sparkSession
    keep_batches_small(spark)
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    size = max(CHUNK_BYTES, total >> _MAX_CHUNKS_BITS)
    buckets = int(min(_MAX_BUCKETS, 1 + total // (_CHUNKS_A_BUCKET * size)))

    def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for k, piece in enumerate(pieces(batches, size=size)):
            columns = [pa.array([first + k], pa.int64()), *(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in piece.columns)]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "ids", "texts"])

    name = f"graphload_chunks_{uuid.uuid4().hex}"
    packed = docs.mapInArrow(to_chunks, PACKED)
    packed.write.bucketBy(buckets, "chunk").option("path", scratch_path(spark, "chunks")).option("compression", "zstd").saveAsTable(name)
    return Chunks(spark.table(name), buckets, total)


@dataclass
class Chunk:
    """One row of the table inside a task, with the answers to what it asked."""

    number: int
    ids: pa.Array
    texts: pa.Array
    answers: list[dict]


def each_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            answers = row.column("answers")[0].as_py() if "answers" in row.schema.names else None
            yield Chunk(row.column("chunk")[0].as_py(), row.column("ids").flatten(), row.column("texts").flatten(), answers or [])


def on_chunks(table: DataFrame, run: Callable[[Chunk], dict], schema: str) -> DataFrame:
    """Run a function on every chunk. It returns columns, as lists or arrays; the
    result has all their rows."""
    spark_schema = T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(spark_schema)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in each_chunk(rows):
            yield pa.RecordBatch.from_pydict(run(chunk), arrow)

    return table.mapInArrow(batches, spark_schema)


def answer(asked: DataFrame, reply: Callable[[pa.Table], list[bytes]]) -> DataFrame:
    """Answer each part of the hash range in one place.

    ``reply`` gets all chunks' questions on a part and returns one packed answer
    to each. The result has a row for each chunk, with a list of (part, answer).
    """
    def on_part(questions: pa.Table) -> pa.Table:
        questions = questions.combine_chunks()
        return pa.table({"chunk": questions["chunk"], "part": questions["part"], "answer": pa.array(reply(questions), pa.binary())})

    return asked.groupBy("part").applyInArrow(on_part, "chunk long, part int, answer binary")


def return_answers(chunks: Chunks, answered: DataFrame) -> DataFrame:
    """The chunks' table with an added column of the answers to each chunk."""
    own = answered.repartition(chunks.buckets, "chunk").groupBy("chunk").agg(F.collect_list(F.struct("part", "answer")).alias("answers"))
    return chunks.table.join(own, "chunk", "left")


def parts_of(sorted_values: np.ndarray, parts: int, bits: int = 64) -> np.ndarray:
    """Where each of ``parts`` equal ranges begins in sorted values of so many bits, and the end."""
    width = -(-(1 << bits) // parts)
    edges = np.array([min(k * width, (1 << bits) - 1) for k in range(parts)], np.uint64)
    return np.append(np.searchsorted(sorted_values, edges), len(sorted_values))
