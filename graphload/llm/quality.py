"""Text quality by supervised subword embeddings.

Every word, every run of a few characters and every repetition of the word
before has a learned vector, found by hashing. A document is the average of the
vectors of all it holds, and a softmax layer turns that average into the
probability of good quality. Vectors and layer are trained together by
stochastic gradient descent in numpy, on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from graphload.llm.corpus import keep_batches_small
from graphload.llm.words import Words, mix, pieces, string_bytes

BUCKETS = 1 << 17
CHARS = (3, 4)
_REPEATED = 0  # the bucket of words that repeat the word before


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every feature of a piece of texts."""
    words = Words(texts)
    hashes = words.hashes(salt=1)
    of_word = words.text_of_word()
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])) + 1
    owners = [of_word, of_word[again]]
    buckets = [hashes % np.uint64(BUCKETS - 1) + np.uint64(1), np.full(len(again), _REPEATED, np.uint64)]
    offsets, data = string_bytes(texts)
    of_byte = np.repeat(np.arange(len(texts)), np.diff(offsets))
    for n in CHARS:
        if len(data) >= n:
            packed = sum(data[i : len(data) - n + 1 + i].astype(np.uint64) << np.uint64(8 * i) for i in range(n))
            inside = np.flatnonzero(of_byte[: len(data) - n + 1] == of_byte[n - 1 :])
            owners.append(of_byte[inside])
            buckets.append(mix(packed[inside] + np.uint64(n << 40)) % np.uint64(BUCKETS - 1) + np.uint64(1))
    return np.concatenate(owners), np.concatenate(buckets).astype(np.int64)


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text its buckets, and the share of its features in each."""
    for piece in pieces(batches):
        owner, bucket = features(piece.column("text"))
        both, counts = np.unique(owner * BUCKETS + bucket, return_counts=True)
        owner, bucket = both // BUCKETS, both % BUCKETS
        ends = np.searchsorted(owner, np.arange(piece.num_rows + 1)).astype(np.int32)
        total = np.maximum(1, np.bincount(owner, counts, piece.num_rows))
        lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (bucket.astype(np.int32), (counts / total[owner]).astype(np.float32))]
        yield pa.RecordBatch.from_arrays([piece.column("label"), *lists], ["label", "bucket", "share"])


@dataclass(frozen=True)
class QualityModel:
    """``pull[bucket]`` is how far a feature's vector moves the softmax towards good quality."""

    pull: np.ndarray
    bias: float


def train_embeddings(docs: list[tuple[int, np.ndarray, np.ndarray]], size: int = 10, epochs: int = 8, rate: float = 2.0, seed: int = 1) -> QualityModel:
    """Learn from (label, buckets, shares) of each document. With no documents, every text scores one half."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    layer, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(docs), 0
    for _ in range(epochs):
        for k in rng.permutation(len(docs)):
            label, bucket, share = docs[k]
            pace = rate * (1 - done / steps)
            done += 1
            mean = share @ vectors[bucket]
            logits = mean @ layer + bias
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[label] -= 1
            to_mean = layer @ p
            layer -= pace * np.outer(mean, p)
            bias -= 0.1 * pace * p
            # A feature's share of the average is small, so its vector takes a larger step.
            vectors[bucket] -= pace * np.minimum(1, 20 * share)[:, None] * to_mean
    towards = layer[:, 1] - layer[:, 0]
    return QualityModel((vectors @ towards).astype(np.float32), float(bias[1] - bias[0]))


def fit(train: DataFrame) -> QualityModel:
    """Train on (doc_id, text, label) rows, which must be a bounded sample: they go through the driver."""
    table = train.select("doc_id", "text", "label").orderBy("doc_id").select("text", "label").mapInArrow(_shares, "label int, bucket array<int>, share array<float>").toArrow()
    docs = [
        (int(label.as_py()), bucket.values.to_numpy(), share.values.to_numpy())
        for batch in table.to_batches()
        for label, bucket, share in zip(*batch.columns, strict=True)
        if len(bucket.values)
    ]
    return train_embeddings(docs)


def score(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``quality``, the probability (0 to 1) that a text is good.

    Null and empty texts have no features and score as the bias alone says. All
    rows and columns stay; a column of that name is replaced.
    """
    keep_batches_small(docs.sparkSession)
    docs = docs.drop("quality")
    schema = T.StructType([*docs.schema.fields, T.StructField("quality", T.DoubleType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            owner, bucket = features(piece.column(text))
            total = np.maximum(1, np.bincount(owner, minlength=piece.num_rows))
            logit = np.bincount(owner, model.pull[bucket], piece.num_rows) / total + model.bias
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(1 / (1 + np.exp(-logit)))], schema.names)

    return docs.mapInArrow(read, schema)
