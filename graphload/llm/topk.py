"""Exact search for the best-matching vectors by multi-resolution segment statistics.

A vector is cut into segments, and of each segment the mean and the deviation
from it are kept. Two segments are at least as far apart as their means and
deviations are, which bounds the distance of the two vectors from below. Bounds
are taken coarse to fine: a candidate whose bound is already worse than the k-th
best found so far is left out, the others go on to finer segments, and exact
scores are computed for the survivors alone.

The score is the inner product. As q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2, a lower
bound of the distance is an upper bound of the score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Segments of a vector, coarse to fine.
RESOLUTIONS = (4, 16, 32)

#: Queries are compared with all candidates block by block.
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
_STEP = 1024
_PAIRS = 1 << 16


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that the distance between two
    vectors' statistics is at most the vectors' own."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [p.mean(axis=1) * np.sqrt(p.shape[1]) for p in parts]
    spread = [np.sqrt(((p - p.mean(axis=1, keepdims=True)) ** 2).sum(axis=1)) for p in parts]
    return np.stack([*means, *spread], axis=1)


def _products(a: np.ndarray, b: np.ndarray, q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Inner products of the pairs a[q], b[x]. Of two vectors' statistics it is the
    upper bound of the vectors' score."""
    if 10 * len(q) > len(a) * len(b):  # then one product of all rows is faster than picking pairs
        return (a @ b.T)[q, x]
    cuts = range(0, len(q), _PAIRS)
    return np.concatenate([np.einsum("ij,ij->i", a[q[i : i + _PAIRS]], b[x[i : i + _PAIRS]]) for i in cuts]) if len(q) else np.zeros(0)


class Best:
    """The k best candidates so far for each query of a block; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.levels = [statistics(vectors, n) for n in RESOLUTIONS]
        self.found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        self.least = np.full(len(ids), -np.inf)

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        levels = [statistics(vectors, n) for n in RESOLUTIONS]
        # A bound may be too low by a rounding error, so it is compared with a little less.
        least = self.least - 1e-9 * (1 + np.abs(self.vectors).max() * np.abs(vectors).max() * vectors.shape[1])
        q, x = np.nonzero(self.levels[0] @ levels[0].T >= least[:, None])
        for ours, theirs in zip(self.levels[1:], levels[1:], strict=True):
            fits = _products(ours, theirs, q, x) >= least[q]
            q, x = q[fits], x[fits]
        other = self.ids[q] != ids[x]
        q, x = q[other], x[other]
        new = (q, ids[x], _products(self.vectors, vectors, q, x))
        q, ids, scores = (np.concatenate(c) for c in zip(self.found, new, strict=True))
        order = np.lexsort((ids, -scores, q))
        q, ids, scores = q[order], ids[order], scores[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        self.least[q[rank == self.k - 1]] = scores[rank == self.k - 1]
        self.found = q[rank < self.k], ids[rank < self.k], scores[rank < self.k]


def search(queries: DataFrame, candidates: DataFrame, k: int, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` candidates with the highest inner product for each query.

    Ranks count from 1; equal scores are ranked by id. A query isn't matched with
    rows of its own id. All candidates are returned if there are fewer than ``k``.
    Rows with a null id, and vectors that are null or empty or hold null or
    non-finite components, take no part; vectors of different lengths don't match.
    Rows that repeat are candidates each time, but a query is searched once; of
    different vectors with its id the smallest counts. Scores of whole numbers are exact up to 2**53.
    """
    def usable(rows: DataFrame) -> DataFrame:
        own = rows.select(F.col(vec_id).cast("long").alias("id"), F.transform(vector, lambda c: c.cast("double")).alias("v"))
        fine = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
        return own.where(F.col("id").isNotNull() & (F.size("v") > 0) & fine).withColumn("dims", F.size("v"))

    queries, candidates = usable(queries).groupBy("id").agg(F.min("v").alias("v")).withColumn("dims", F.size("v")), usable(candidates)
    query_blocks, blocks = 1 + queries.count() // QUERY_BLOCK, 1 + candidates.count() // CANDIDATE_BLOCK

    def everywhere(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = queries.withColumn("q", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")).withColumn("c", everywhere(blocks))
    # The number of rows before a candidate in its block doesn't matter, so blocks are dealt by a hash of the whole row.
    dealt = candidates.withColumn("c", F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int")).withColumn("q", everywhere(query_blocks))

    def compare(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            table = table.combine_chunks()
            return table["id"].to_numpy(), np.concatenate([np.zeros(0), *(c.flatten().to_numpy() for c in table["v"].chunks)]).reshape(len(table), -1)

        found = []
        if len(ours) and len(theirs):
            best, (ids, vectors) = Best(*arrays(ours), k), arrays(theirs)
            at, step = 0, 4 * k
            while at < len(ids):  # the first steps are short, as there is little to compare with yet
                best.offer(ids[at : at + step], vectors[at : at + step])
                at, step = at + step, min(_STEP, 2 * step)
            q, ids, scores = best.found
            found = [best.ids[q], ids, scores]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], found or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)], strict=True)))

    keys = ["dims", "q", "c"]
    per_block = asked.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return per_block.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
