"""Groups of near-duplicate texts: an exact Jaccard join on word n-grams.

Two texts link when their sets of shingles are similar enough. Sets are ordered
rare shingles first. Then two similar sets must share a shingle among the first
few of each, so only those prefixes are joined. Length, positional and suffix
filters drop most pairs that meet, and the rest are verified once.

In a large group of near copies nearly every pair meets, so joining them would
take the square of the group's size. As only the groups are asked for, most pairs
needn't be looked at:

* Texts with equal sets are one node.
* Each node is first compared with one leader alone, the node with which it
  shares most prefix shingles. Nodes that are at all alike form a family.
* Inside a family only the nodes that didn't link with its main leader are
  compared with the others, in blocks. A block returns no more links than it
  takes to connect what belongs together.
* Nodes of different families that share a prefix shingle are joined as pairs.

Every pair that can link is either covered by one of these steps or already
connected through a leader, so no group is ever split.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphload.llm import sketch
from graphload.llm.chunks import Chunk, on_chunks, pack
from graphload.llm.words import Words, grams, mix, pieces, runs_hash
from graphload.operators.algorithms import component_labels
from graphload.settings import materialise, scratch_path

SHINGLE = 5
PERCENT = 75

#: Nodes that are less similar to their leader start a family of their own.
_FAMILY_PERCENT = 30
_BLOCK = 512
_RANGES = 16

_SET = "doc_id long, n_shingles long, node long, keys array<long>, places array<int>, ranges array<int>, shingles array<long>"


def shingles(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, shingle) of all distinct shingles of each text, sorted. A
    shorter text is one shingle, and a text without words has none."""
    owners, hashes, seen = [], [], 0
    for piece in pieces(iter([pa.RecordBatch.from_arrays([chunk.texts], ["text"])])):
        words = Words(piece.column("text"), lower=True)
        own = words.hashes()
        at, found = grams(own, words.first, words.last, size)
        short = np.flatnonzero((words.last > words.first) & (words.last - words.first < size))
        owners += [words.text_of_word()[at] + seen, short + seen]
        hashes += [found, runs_hash(own, words.first[short], words.last[short])]
        seen += piece.num_rows
    owner, found = np.concatenate(owners), np.concatenate(hashes)
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])
    return owner[new], found[new]


def _sets(docs: DataFrame, doc_id: str, text: str, size: int, percent: int) -> DataFrame:
    """A row for each document: its number of shingles and, if it shares any, its
    node (a digest of the set), the shared shingles of its prefix with their
    places, how many shingles lie in each range of hashes, and the set."""
    chunks = pack(docs, doc_id, text)
    counted = sketch.estimates(chunks, lambda chunk: np.unique(shingles(chunk, size)[1]), rows=1)
    total = chunks.bytes

    def run(chunk: Chunk) -> dict:
        owner, found = shingles(chunk, size)
        kinds, place, here = np.unique(found, return_inverse=True, return_counts=True)
        elsewhere = sketch.read(chunk, kinds, total, rows=1)
        shared = ((elsewhere > 1) | (here > 1))[place]
        n = np.bincount(owner, minlength=len(chunk.ids))
        first = np.cumsum(n) - n
        order = np.lexsort((found, elsewhere[place], owner))  # rare ones first, the same way in every chunk
        spot = np.arange(len(order)) - first[owner]
        prefix = n - -(-percent * n // 100) + 1
        key = order[(spot < prefix[owner]) & shared[order]]
        spots = spot[(spot < prefix[owner]) & shared[order]]
        keys = np.bincount(owner[key], minlength=len(n))
        node = np.zeros(len(n), np.uint64)
        np.add.at(node, owner, mix(found + np.uint64(1)))
        whole = np.flatnonzero((keys > 0)[owner])
        ranges = np.bincount(owner * _RANGES + (found >> np.uint64(60)).astype(np.int64), minlength=len(n) * _RANGES).astype(np.int32)

        def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]).astype(np.int32)), pa.array(values))

        return {
            "doc_id": chunk.ids,
            "n_shingles": n,
            "node": pa.array(mix(node).view(np.int64), mask=keys == 0),
            "keys": lists(found[key].view(np.int64), keys),
            "places": lists(spots.astype(np.int32), keys),
            "ranges": lists(ranges, np.full(len(n), _RANGES)),
            "shingles": lists(found[whole].view(np.int64), np.where(keys > 0, n, 0)),
        }

    return on_chunks(counted, run, _SET)


def _needed(a: Column, b: Column, percent: int) -> Column:
    """How many shingles sets of such sizes must share."""
    return F.ceil(percent * (a + b) / (100 + percent))


def _may_link(p: str, q: str, percent: int) -> Column:
    """Whether two sets may link that meet at one shingle of their prefixes.

    True only at the first shingle that both have, so a pair meets once. All others
    they share come later in both, which is the positional filter; the length
    filter compares the sizes.
    """
    n, m, i, j = F.col(f"{p}.n"), F.col(f"{q}.n"), F.col(f"{p}.place"), F.col(f"{q}.place")
    shared = F.least(n - i, m - j)
    sizes = 100 * F.least(n, m) >= percent * F.greatest(n, m)
    return sizes & (shared >= _needed(n, m, percent)) & ~F.arrays_overlap(f"{p}.earlier", f"{q}.earlier")


def _similarity(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(a, b, shared, total) of the pairs that are so similar, counted on the whole sets.

    First the suffix filter leaves out pairs that can't be: each range of hashes in
    which one set has more shingles than the other adds to what they don't share.
    """
    def side(name: str, column: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col(column).alias(f"{column}_{name}"))

    def total(step) -> Column:
        return F.aggregate(F.zip_with("ranges_a", "ranges_b", step), F.lit(0), lambda s, x: s + x)

    sizes, apart = total(lambda x, y: x + y), total(lambda x, y: F.abs(x - y))
    ranged = pairs.join(side("a", "ranges"), "a").join(side("b", "ranges"), "b")
    fits = ranged.where(100 * (sizes - apart) >= percent * (sizes + apart)).select("a", "b")
    sets = fits.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    counted = sets.select("a", "b", shared.alias("shared"), (F.size("shingles_a") + F.size("shingles_b") - shared).alias("total"))
    return counted.where(100 * F.col("shared") >= percent * F.col("total"))


def _family_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the open members of each family and all its members.

    Both sides are dealt into blocks, and each pair of blocks is one group.
    """
    sizes = members.groupBy("family").agg(F.count(F.lit(1)).alias("size"), F.count_if("open").alias("n_open")).where("n_open > 0 and size > 2")
    dealt = members.join(sizes, "family").withColumn("at", F.xxhash64(F.lit(1), "node"))

    def blocks(n: str) -> Column:
        return 1 + F.floor(F.col(n) / _BLOCK)

    def everywhere(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), blocks(n) - 1))

    # Other names than on the other side, as both come from the same rows.
    own = [F.col("node").alias("own_node"), F.col("shingles").alias("own_shingles")]
    open_side = dealt.where("open").select(F.col("family").alias("f"), F.pmod("at", blocks("n_open")).alias("i"), everywhere("size").alias("j"), *own)
    all_side = dealt.select("family", everywhere("n_open").alias("i"), F.pmod("at", blocks("size")).alias("j"), "node", "shingles")

    def compare(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        links = []
        if len(ours) and len(theirs):
            nodes, sets = theirs["node"].to_numpy(), theirs["shingles"].combine_chunks()
            n = sets.value_lengths().to_numpy()
            values, owner = sets.flatten().to_numpy(), np.repeat(np.arange(len(n)), n)
            order = np.argsort(values, kind="stable")
            values, owner = values[order], owner[order]
            group = np.arange(len(n))  # of nodes that links so far connect
            for node, own in zip(ours["own_node"].to_pylist(), ours["own_shingles"].combine_chunks(), strict=True):
                own = own.values.to_numpy()
                first, last = np.searchsorted(values, own), np.searchsorted(values, own, side="right")
                found = last - first
                hits = np.repeat(first - np.cumsum(found) + found, found) + np.arange(found.sum())
                shared = np.bincount(owner[hits], minlength=len(n))
                linked = np.unique(group[(100 * shared >= percent * (len(own) + n - shared)) & (nodes != node)])
                links += [(node, other) for other in nodes[linked].tolist()]
                group[np.isin(group, linked)] = linked[0] if len(linked) else 0
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    return open_side.groupBy("f", "i", "j").cogroup(all_side.groupBy("family", "i", "j")).applyInArrow(compare, "a long, b long")


def _keep(rows: DataFrame, name: str) -> DataFrame:
    """Rows written to the shared folder and read again. A join with what was an
    aggregate can then split a key that very many rows have."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _roots(leaders: DataFrame) -> DataFrame:
    """(node, family) for nodes ``a`` with one leader ``b`` each, which is smaller than the node.

    Each round doubles the steps that a node's family is away.
    """
    found = leaders.select(F.col("a").alias("node"), F.col("b").alias("family"))
    while True:
        above = found.select(F.col("node").alias("family"), F.col("family").alias("above"))
        found = materialise(found.join(above, "family", "left").select("node", F.coalesce("above", "family").alias("family"), F.col("above").isNotNull().alias("moved")))
        if found.where("moved").limit(1).count() == 0:
            return found.select("node", "family")
        found = found.select("node", "family")


def _links(nodes: DataFrame, percent: int) -> DataFrame:
    """Enough links (a, b) between nodes to connect every group."""
    postings = nodes.select("node", F.size("shingles").alias("n"), F.explode(F.arrays_zip("keys", "places")).alias("p")).select(
        "node", "n", F.col("p.keys").alias("key"), F.col("p.places").alias("place")
    )
    leaders = _keep(postings.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("most")).where("leader < most"), "leaders")
    met = postings.join(leaders, "key").where("node != leader").groupBy("node", "leader").agg(F.count(F.lit(1)).alias("times"))
    best = met.groupBy("node").agg(F.max(F.struct("times", "leader")).alias("best"))
    star = _keep(_similarity(best.select(F.col("node").alias("a"), F.col("best.leader").alias("b")), nodes, _FAMILY_PERCENT), "stars")
    linked = star.where(100 * F.col("shared") >= percent * F.col("total")).select("a", "b")

    families = _roots(star)
    families = families.unionByName(families.select(F.col("family").alias("node"), "family").distinct())
    with_leader = linked.join(families.withColumnRenamed("node", "a"), "a")
    main = with_leader.groupBy("family", "b").agg(F.count(F.lit(1)).alias("times")).groupBy("family").agg(F.max(F.struct("times", "b")).alias("m"))
    settled = _keep(with_leader.join(main.select("family", F.col("m.b").alias("b")), ["family", "b"]).select("a", "b"), "settled")
    settled = settled.select(F.col("a").alias("node")).unionByName(settled.select(F.col("b").alias("node"))).distinct()
    is_open = families.join(settled.withColumn("settled", F.lit(True)), "node", "left").select("node", "family", F.col("settled").isNull().alias("open"))
    inner = _family_links(nodes.select("node", "shingles").join(is_open, "node"), percent)

    placed = postings.join(leaders.select("key"), "key", "left_semi").join(families, "node", "left").withColumn("family", F.coalesce("family", "node"))
    per_key = placed.groupBy("key", "family").agg(F.count(F.lit(1)).alias("times")).groupBy("key")
    mixed = _keep(per_key.agg(F.max(F.struct("times", "family")).alias("m"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", F.col("m.family").alias("main")), "mixed")
    earlier = F.slice("keys", F.lit(1), (F.array_position("keys", F.col("key")) - 1).cast("int"))
    placed = placed.join(mixed, "key").join(nodes.select("node", "keys"), "node").withColumn("earlier", earlier)
    placed = _keep(placed.drop("keys"), "placed")
    p, q = placed.where("family != main").alias("p"), placed.alias("q")
    # Of two nodes outside the main family either could come first.
    once = (F.col("q.family") == F.col("q.main")) | (F.col("p.node") < F.col("q.node"))
    apart = p.join(q, (F.col("p.key") == F.col("q.key")) & (F.col("p.family") != F.col("q.family")) & once & _may_link("p", "q", percent))
    pairs = apart.select(F.col("p.node").alias("a"), F.col("q.node").alias("b"))
    return linked.unionByName(inner).unionByName(_similarity(pairs, nodes, percent).select("a", "b"))


def group_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``.

    Texts are lower-cased (A-Z) and split at ASCII white space. Two link when they
    share ``percent`` of the distinct runs of ``shingle`` words that either has; a
    shorter text is one run. ``component_id`` is the smallest id that links lead to.

    Null and empty texts, and texts of white space alone, have no shingles and link
    with nothing, not even with each other. Rows that repeat link like any others.
    A null id is grouped too, but names no group unless it has no other id. Sets
    are told apart by 64-bit digests. Other columns are ignored.
    """
    sets = _keep(_sets(docs, doc_id, text, shingle, percent), "sets")
    shared = sets.where(F.col("node").isNotNull())
    nodes = _keep(shared.select("node", "keys", "places", "ranges", "shingles").dropDuplicates(["node"]), "nodes")
    groups = component_labels(_links(nodes, percent))
    first = shared.groupBy("node").agg(F.min("doc_id").alias("first"))
    named = first.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = named.groupBy("component").agg(F.min("first").alias("component_id"))
    names = _keep(named.join(ids, "component").select("node", "component_id"), "names")
    return sets.select("doc_id", "n_shingles", "node").join(names, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
