"""A manifest that proves which documents a dataset holds: a Merkle tree of their digests.

The documents of a group, such as a source, are the leaves of a tree, and the
groups' roots those of another. Of the levels in between only every few are
stored. What a document's proof needs of the others is computed again, subtree by
subtree, from the stored level below; the proof takes the siblings on the
document's way up, and the subtree is forgotten. So the manifest stays little
larger than the leaves, and no task ever holds more than a subtree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphload.llm.corpus import keep_batches_small
from graphload.llm.order import in_order
from graphload.settings import scratch_path

#: Neighbours that are hashed into one node.
ARITY = 3

#: Every so many levels one is stored. A subtree in between has 3**6 = 729 nodes at its base.
STORED_EVERY = 6
_BASE = ARITY**STORED_EVERY

_STEPS = "array<struct<before: string, after: string>>"
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
_NODES_A_BATCH = 4096


def leaf(*fields: Column | str) -> Column:
    """The digest of a row: each value with its length in front, or ``-`` for a null."""
    def part(field: Column | str) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[part(f) for f in fields]), 256)


def climb(nodes: list[str], is_whole: bool) -> list[list[str]]:
    """A subtree's levels from its base up: to its root if the tree has no other nodes
    beside the base, else up to the next stored level."""
    levels = [nodes]
    while len(levels[-1]) > 1 if is_whole else len(levels) <= STORED_EVERY:
        below = levels[-1]
        levels.append([sha256("".join(below[k : k + ARITY]).encode()).hexdigest() for k in range(0, len(below), ARITY)])
    return levels


@dataclass(frozen=True)
class Manifest:
    """Stored levels of the groups' trees and of the tree over the groups, each from the leaves up.

    A level has the columns ``tree``, ``at`` (a node's place), ``n`` (how many the
    tree has there), ``digest`` and ``row``, which holds a leaf's own columns.
    """

    documents: list[DataFrame]
    groups: list[DataFrame]

    @property
    def root(self) -> str | None:
        """The digest of the whole dataset; None if it is empty."""
        top = self.groups[-1].first()
        return top and top["digest"]


def _keep(rows: DataFrame) -> DataFrame:
    path = scratch_path(rows.sparkSession, "manifest")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _subtrees(level: DataFrame) -> DataFrame:
    """A row for each subtree above a stored level, with the nodes at its base."""
    nodes = F.sort_array(F.collect_list(F.struct("at", "digest", "row")))
    return level.groupBy("tree", F.floor(F.col("at") / _BASE).alias("above")).agg(F.max("n").alias("n"), nodes.alias("nodes"))


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [climb(nodes, n <= _BASE)[-1][0] for nodes, n in zip(batch.column("digests").to_pylist(), batch.column("n").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("above"), batch.column("n"), pa.array(digests, pa.string())], ["tree", "at", "n", "digest"])


def _levels(leaves: DataFrame) -> list[DataFrame]:
    levels = [leaves]
    while levels[-1].where("n > 1").limit(1).count():
        bases = _subtrees(levels[-1].withColumn("row", F.lit(None).cast("int"))).select("tree", "above", "n", F.col("nodes.digest").alias("digests"))
        tops = bases.mapInArrow(_tops, "tree long, at long, n long, digest string")
        levels.append(_keep(tops.select("tree", "at", F.ceil(F.col("n") / _BASE).alias("n"), "digest", F.lit(None).cast("int").alias("row"))))
    return levels


def build(docs: DataFrame, fields: Sequence[str], group: str = "source", doc_id: str = "doc_id") -> Manifest:
    """Store the manifest of all rows.

    A group's documents are ordered by id, null first, and groups by value, null
    first. Rows with one id, such as repeated ones, are ordered by digest. An empty
    table has a manifest without a root. Other columns than ``fields`` aren't covered.
    """
    keep_batches_small(docs.sparkSession)
    digests = docs.select(F.col(group).alias("group"), F.col(doc_id).alias("id"), leaf(*fields).alias("digest"))
    placed = in_order(digests, "group", "id", "digest")
    # A group's first place also names its tree.
    trees = _keep(placed.groupBy("group").agg(F.min("at").alias("tree"), F.count(F.lit(1)).alias("n"))).withColumnRenamed("group", "own")
    found = placed.join(trees, F.col("group").eqNullSafe(F.col("own")))
    documents = _levels(_keep(found.select("tree", (F.col("at") - F.col("tree")).alias("at"), "n", "digest", F.struct("id").alias("row"))))
    roots = in_order(documents[-1].select("tree", "digest"), "tree")
    groups = roots.select(F.lit(0).cast("long").alias("tree"), "at", F.lit(trees.count()).cast("long").alias("n"), "digest", F.struct("tree").alias("row"))
    return Manifest(documents, _levels(_keep(groups)))


def _ways_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each node at the base of a subtree, with its siblings on the whole way up."""
    names = ["tree", "at", "digest", "row", "root", "steps"]
    for batch in batches:
        sizes, at = batch.column("nodes").value_lengths().to_pylist(), 0
        while at < batch.num_rows:
            to, room = at + 1, _NODES_A_BATCH - sizes[at]
            while to < batch.num_rows and sizes[to] <= room:
                room -= sizes[to]
                to += 1
            part = batch.slice(at, to - at)
            nodes = part.column("nodes").flatten()
            digests, before, after, ends, first = nodes.field("digest").to_pylist(), [], [], [0], 0
            for size, n, higher in zip(sizes[at:to], part.column("n").to_pylist(), part.column("steps").to_pylist(), strict=True):
                beside = []
                for level in climb(digests[first : first + size], n <= _BASE)[:-1]:
                    starts = [k - k % ARITY for k in range(len(level))]
                    beside.append([("".join(level[a:k]), "".join(level[k + 1 : a + ARITY])) for k, a in enumerate(starts)])
                rest = [(s["before"], s["after"]) for s in higher]
                for k in range(size):
                    steps = [level[k // ARITY**up] for up, level in enumerate(beside)] + rest
                    before += [s[0] for s in steps]
                    after += [s[1] for s in steps]
                    ends.append(len(before))
                first += size
            owner = pa.array([k for k, size in enumerate(sizes[at:to]) for _ in range(size)], pa.int32())
            steps = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], fields=[*_STEP]))
            own = [nodes.field(c) for c in ("at", "digest", "row")]
            yield pa.RecordBatch.from_arrays([part.column("tree").take(owner), *own, part.column("root").take(owner), steps], names)
            at = to


def _descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves of all trees with their tree's root and way up, given those of the roots: (tree, at, root, steps)."""
    def down(higher: DataFrame, level: DataFrame) -> DataFrame:
        above = higher.select("tree", F.col("at").alias("above"), "root", "steps")
        joined = _subtrees(level).join(above, ["tree", "above"])
        return joined.mapInArrow(_ways_up, f"tree long, at long, digest string, row {dict(level.dtypes)['row']}, root string, steps {_STEPS}")

    return reduce(down, levels[::-1], roots)


def proofs(manifest: Manifest) -> DataFrame:
    """(id, leaf, subroot, root, steps) of every document.

    Each step has the digests of the siblings before and after, from the leaf up to
    the group's root ``subroot`` and on to the dataset's ``root``.
    """
    return _prove(manifest, manifest.documents[0])


def _prove(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    spark, root = manifest.groups[0].sparkSession, F.lit(manifest.root).cast("string")
    zero = F.lit(0).cast("long")
    top = spark.range(1).select(zero.alias("tree"), zero.alias("at"), root.alias("root"), F.array().cast(_STEPS).alias("steps"))
    subroots = _descend(manifest.groups, top).select("row.tree", zero.alias("at"), F.col("digest").alias("root"), "steps")
    found = _descend([leaves, *manifest.documents[1:]], subroots)
    return found.select("row.*", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), root.alias("root"), "steps")


def fold(digest: Column | str, steps: Column | str = "steps") -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(steps, start, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def verify(manifest: Manifest, docs: DataFrame, fields: Sequence[str], doc_id: str = "doc_id") -> DataFrame:
    """Check documents against a manifest: what ``proofs`` returns, with ``folded_root`` and ``verified``.

    ``folded_root`` follows from the given document and its siblings in the
    manifest. It is null, and the document not verified, if none has its id. Of
    several with one id any may be the one in the manifest. Documents that the
    manifest doesn't list don't show.
    """
    given = docs.select(F.col(doc_id).alias("given_id"), leaf(*fields).alias("given"))
    same = given.distinct().withColumnRenamed("given", "same")
    other = _keep(given.groupBy("given_id").agg(F.min("given").alias("other"))).withColumnRenamed("given_id", "other_id")
    leaves, is_own = manifest.documents[0], F.col("row.id").eqNullSafe(F.col("given_id"))
    matched = leaves.join(_keep(same), is_own & (F.col("digest") == F.col("same")), "left").join(other, F.col("row.id").eqNullSafe(F.col("other_id")), "left")
    marked = matched.select("tree", "at", "n", "digest", F.struct("row.id", F.coalesce("same", "other").alias("given")).alias("row"))
    checked = _prove(manifest, marked).withColumn("folded_root", fold("given")).drop("given")
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
