"""Graph algorithms over the kept edges of a load, as iterative DataFrame jobs.

Vertices are the distinct clean user names; names themselves are the vertex
ids, so "smallest member" is plain binary string order. Every loop cuts its
lineage each round with a table in the session's checkpoint
folder, so a lost executor recomputes at most one round, and every loop ends
on an exact fixpoint test (one small aggregate per round), never on a row or
candidate cap.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphload.settings import stored


_cut = stored  # a round's state, or a small side that many rows of one key join


def simple_pairs(kept: DataFrame) -> DataFrame:
    """Undirected simple graph: distinct pairs (a < b) joined by a kept edge either way."""
    return (
        kept.where(F.col("from_user") != F.col("to_user"))
        .select(F.least("from_user", "to_user").alias("a"), F.greatest("from_user", "to_user").alias("b"))
        .distinct()
    )


def directed_pairs(kept: DataFrame) -> DataFrame:
    """Distinct directed pairs (src, dst) of kept edges, without self-loops."""
    return (
        kept.where(F.col("from_user") != F.col("to_user"))
        .select(F.col("from_user").alias("src"), F.col("to_user").alias("dst"))
        .distinct()
    )


def _laid_out(rows: DataFrame, key: str) -> DataFrame:
    """Rows cached as a join on ``key`` needs them, so the rounds that join them shuffle only the other side."""
    width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(width, key).persist(StorageLevel.MEMORY_AND_DISK)


def _levels(arcs: DataFrame, start: DataFrame) -> DataFrame:
    """(v, hops): every vertex that arcs (src, dst) lead to from those in ``start`` (v), with the fewest hops needed.

    ``arcs`` are laid out by src. A round shuffles only the vertices reached so far and those it meets.
    """
    reached, level = _cut(start.select("v", F.lit(0).alias("hops")).distinct()), 0
    while reached.where(F.col("hops") == level).limit(1).count():
        frontier = reached.where(F.col("hops") == level).select(F.col("v").alias("src"))
        level += 1
        met = arcs.join(frontier.hint("shuffle_hash"), "src").select(F.col("dst").alias("v"), F.lit(level).alias("hops"))
        reached = _cut(reached.unionByName(met).groupBy("v").agg(F.min("hops").alias("hops")), reached)
    return reached


# Weakly connected components -----------------------------------------------------------------


def follow(steps: DataFrame) -> DataFrame:
    """(node, root): where the pointers (node, to) lead in the end. Roots point at themselves.

    Each round doubles the steps taken.
    """
    moved = None
    while True:
        further = steps.select(F.col("node").alias("to"), F.col("to").alias("next"))
        moved = _cut(steps.join(further, "to").select("node", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")), moved)
        steps = moved.select("node", "to")
        if moved.where("moved").limit(1).count() == 0:
            return steps.withColumnRenamed("to", "root")


def component_labels(pairs: DataFrame) -> DataFrame:
    """(node, component) of every node that isn't the smallest of its component.

    ``pairs`` are undirected links (a, b) between nodes of any ordered type. In each
    round every node joins its smallest neighbour if that is smaller than itself, and
    all that has joined becomes one node, named by its smallest. A node that no other
    joins has a neighbour that joined a smaller one, so it joins that in the next
    round. Two rounds thus at least halve the nodes of every component, whatever its
    shape. No neighbour lists are built.
    """
    links = _cut(pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    rounds = []
    while links.limit(1).count():
        both = links.unionAll(links.select("b", "a")).toDF("node", "to")
        roots = follow(_cut(both.groupBy("node").agg(F.min("to").alias("to")).select("node", F.least("node", "to").alias("to"))))
        rounds.append(roots)
        a, b = (roots.toDF(side, f"{side}_root") for side in ("a", "b"))
        between = links.join(a, "a").join(b, "b").where("a_root != b_root")
        links = _cut(between.select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct(), links)
    if not rounds:
        return links.toDF("component", "node").select("node", "component")
    labels = rounds.pop()
    while rounds:
        labels = rounds.pop().join(labels.toDF("root", "last"), "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return _cut(labels.where("node != root").select("node", F.col("root").alias("component")))


def connected_components(kept: DataFrame, names: DataFrame) -> DataFrame:
    """Weakly connected components, each named by its smallest member, with its size."""
    leaf_of = component_labels(simple_pairs(kept)).withColumnRenamed("node", "from_user")
    labelled = names.select("from_user").join(leaf_of, "from_user", "left").select(
        "from_user", F.coalesce(F.col("component"), F.col("from_user")).alias("component")
    )
    sizes = _cut(labelled.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("size")))
    return labelled.join(sizes, "component").select("from_user", "component", "size")


# Strongly connected components ---------------------------------------------------------------


def _lone(active: DataFrame, arcs: DataFrame, end: str, start: str) -> DataFrame:
    """(v, component) of vertices whose component shows by following single arcs back from ``end`` to ``start``.

    A vertex with one incoming arc can only lie on a cycle with that arc's source. So
    where such arcs lead back to a vertex that has none, all vertices passed are
    components of their own. Where they lead into a circle, the circle is a component, and
    what hangs on it is not part of it. Each round doubles the steps taken, so long
    chains take few. With the ends swapped, the same holds for outgoing arcs.
    """
    sources = arcs.groupBy(F.col(end).alias("v")).agg(F.min(start).alias("to"), F.count(F.lit(1)).alias("n"))
    single = _cut(active.join(sources, "v", "left").where("n is null or n = 1").select("v", "to"))
    steps, circling = single, -1
    while True:
        open_ends = steps.agg(F.count_distinct("to")).first()[0]
        if open_ends == circling or not open_ends:  # the places reached only get fewer until all lie on circles
            break
        circling = open_ends
        further = steps.select(F.col("v").alias("to"), F.col("to").alias("next"), F.lit(True).alias("known"))
        # A vertex that leads to one with several arcs drops out.
        steps = _cut(steps.join(further, "to", "left").where("to is null or known").select("v", F.col("next").alias("to")))
    if not open_ends:
        return steps.select("v", F.col("v").alias("component"))
    circles = _cut(steps.where("to is not null").select(F.col("to").alias("v")).distinct())
    labels = component_labels(single.join(circles, "v", "left_semi").toDF("a", "b")).withColumnRenamed("node", "v")
    return _cut(steps.select("v").join(labels, "v", "left").select("v", F.coalesce("component", "v").alias("component")))


def _forward_colours(live: DataFrame, arcs: DataFrame) -> DataFrame:
    """colour(v) = smallest vertex that reaches v (v included), by frontier-driven min propagation.

    One table per iteration holds every vertex's colour and whether it just
    improved; the frontier is read from it, so each iteration is one
    checkpoint.
    """
    state = _cut(live.select("v", F.col("v").alias("colour"), F.lit(True).alias("changed")))
    while True:
        frontier = state.where("changed").select(F.col("v").alias("src"), "colour")
        offers = (
            arcs.join(frontier, "src").groupBy(F.col("dst").alias("v")).agg(F.min("colour").alias("offer"))
        )
        joined = state.join(offers, "v", "left")
        better = F.col("offer").isNotNull() & (F.col("offer") < F.col("colour"))
        state = _cut(
            joined.select(
                "v",
                F.when(better, F.col("offer")).otherwise(F.col("colour")).alias("colour"),
                better.alias("changed"),
            ),
            state,
        )
        if state.where("changed").limit(1).count() == 0:
            return state.select("v", "colour")


def _backward_reach(colours: DataFrame, arcs: DataFrame) -> DataFrame:
    """Vertices that reach their colour's root along arcs inside that colour: (v, colour).

    One table per iteration holds the reached vertices with the level at
    which each was reached; the newest level is the next frontier.
    """
    coloured = arcs.join(colours.select(F.col("v").alias("src"), F.col("colour").alias("cs")), "src").join(
        colours.select(F.col("v").alias("dst"), F.col("colour").alias("cd")), "dst"
    )
    inner = _cut(coloured.where(F.col("cs") == F.col("cd")).select("src", "dst"))
    reached = _cut(colours.where(F.col("v") == F.col("colour")).select("v", F.lit(0).alias("level")))
    level = 0
    while True:
        frontier = reached.where(F.col("level") == level).select(F.col("v").alias("dst"))
        step = inner.join(frontier, "dst").select(F.col("src").alias("v")).distinct()
        new = step.join(reached, "v", "left_anti").withColumn("level", F.lit(level + 1))
        reached = _cut(reached.unionByName(new), reached)
        level += 1
        if reached.where(F.col("level") == level).limit(1).count() == 0:
            return reached.select("v").join(colours, "v")


def _hub_component(active: DataFrame, arcs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The component of the best connected vertex as (v, component), and the vertices and arcs that remain.

    A component lies wholly among the vertices that the hub reaches, those that reach it,
    or the others, so arcs from one of these groups to another go too.
    """
    ends = F.explode(F.array(F.struct(F.col("src").alias("v"), F.lit(1).alias("o")), F.struct(F.col("dst").alias("v"), F.lit(0).alias("o"))))
    degrees = arcs.select(ends.alias("e")).groupBy("e.v").agg(F.least(F.sum("e.o"), F.sum(1 - F.col("e.o"))).alias("d"))
    hub = _cut(degrees.orderBy(F.desc("d"), "v").limit(1).select("v"))
    sides = []
    for side, start, end in (("after", "src", "dst"), ("ahead", "dst", "src")):
        laid_out = _laid_out(arcs.select(F.col(start).alias("src"), F.col(end).alias("dst")), "src")
        sides.append(_levels(laid_out, hub).select("v", F.lit(True).alias(side)))
        laid_out.unpersist()
    placed = active.join(sides[0], "v", "left").join(sides[1], "v", "left").fillna(False, ["after", "ahead"])
    groups = _cut(placed.select("v", (F.col("after").cast("int") + 2 * F.col("ahead").cast("int")).alias("side")))
    members = groups.where("side = 3").select("v")
    smallest = members.agg(F.min("v").alias("component"))
    others = groups.where("side < 3")
    rest = arcs
    for end in ("src", "dst"):
        rest = rest.join(others.select(F.col("v").alias(end), F.col("side").alias(f"{end}_side")).hint("shuffle_hash"), end)
    return _cut(members.crossJoin(F.broadcast(smallest))), _cut(others.select("v"), active), _cut(rest.where("src_side = dst_side").select("src", "dst"), arcs)


def strongly_connected_components(kept: DataFrame, names: DataFrame) -> DataFrame:
    """Strongly connected components of the directed graph, named by their smallest member.

    First comes the component of the best connected vertex, mostly the one large
    component of a social graph: all that it reaches and that reaches it. In the rest,
    what hangs on single arcs is settled, however long its chains are. When that settles
    nothing more, each vertex is coloured with the smallest vertex that reaches it, and
    the vertices that reach their colour back form that colour's component. Found
    components are removed and the rest repeats. Colouring takes as many rounds as the
    longest way that a colour goes.
    """
    active = _cut(names.select(F.col("from_user").alias("v")).distinct())
    largest, active, arcs = _hub_component(active, _cut(directed_pairs(kept)))
    found, left = [largest], active.count()
    while left:
        before = left
        for end, start in (("dst", "src"), ("src", "dst")):
            lone = _lone(active, arcs, end, start)
            found.append(lone)
            active = _cut(active.join(lone, "v", "left_anti"), active)
            # All that leads to these vertices, seen from this end, is settled with them.
            arcs = _cut(arcs.join(lone.select(F.col("v").alias(start)), start, "left_anti").select("src", "dst"), arcs)
        left = active.count()
        if left and left == before:
            members = _cut(_backward_reach(_forward_colours(active, arcs), arcs).select("v", F.col("colour").alias("component")))
            found.append(members)
            active, rest = _cut(active.join(members, "v", "left_anti"), active), arcs
            for end in ("src", "dst"):
                rest = rest.join(members.select(F.col("v").alias(end)), end, "left_anti").select("src", "dst")
            arcs, left = _cut(rest, arcs), active.count()
    labelled = _cut(reduce(DataFrame.unionByName, found, active.select("v", F.col("v").alias("component")))).withColumnRenamed("v", "from_user")
    sizes = _cut(labelled.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("size")))
    return labelled.join(sizes, "component").select("from_user", "component", "size")


# PageRank ----------------------------------------------------------------------------------------


#: A vertex with more distinct targets than this is spread over several partitions.
_HUB_TARGETS = 100_000


def pagerank(
    kept: DataFrame,
    names: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_rounds: int = 1000,
    rounds_a_job: int = 10,
) -> DataFrame:
    """PageRank over kept edges (each edge row counts), with dangling mass spread evenly.

    Repeats x(v) = 1 + d * (sum over u->v of x(u)/out(u)) and scales the result to
    sum 1. What users without out-edges hold adds the same to every vertex, so
    leaving it out changes all x by one factor, and no round needs a value from
    the driver. Several rounds make one job.

    From round to round x grows by steps that soon shrink by a common factor, so
    after each job what all further steps would add is added at once (Aitken's
    method). What one more round would still change then bounds the error, which
    must be below ``tol``, as a part of the sum.
    """
    pairs = _cut(kept.groupBy(F.col("from_user").alias("src"), F.col("to_user").alias("dst")).agg(F.count(F.lit(1)).alias("n")))
    out = _cut(pairs.groupBy("src").agg(F.sum("n").alias("out"), (1 + F.floor(F.count(F.lit(1)) / _HUB_TARGETS)).alias("parts")))
    share = F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int")
    steps = pairs.join(out, "src").select("src", share.alias("part"), "dst", (F.col("n") / F.col("out")).alias("w"), F.lit(None).cast("long").alias("parts"))
    # One more row for each vertex carries its own value on, and how many parts it has.
    vertices = _cut(names.select(F.col("from_user").alias("src")).distinct().join(out, "src", "left").select("src", F.coalesce("parts", F.lit(1)).cast("long").alias("parts")))
    selves = vertices.select("src", F.lit(0).alias("part"), F.col("src").alias("dst"), F.lit(0.0).alias("w"), "parts")
    n, has_hubs = vertices.agg(F.count(F.lit(1)), F.max("parts") > 1).first()
    if n == 0:
        return vertices.select(F.col("src").alias("from_user"), F.lit(0.0).alias("rank"))
    keys = ["src", "part"] if has_hubs else ["src"]
    width = int(kept.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Cached as it is partitioned for the rounds' joins, so a round shuffles only sums.
    steps = steps.unionByName(selves).repartition(width, *keys).persist(StorageLevel.MEMORY_AND_DISK)
    values = vertices.select(F.col("src").alias("v"), "parts", F.lit(1.0).alias("x"), F.lit(0.0).alias("x1"), F.lit(0.0).alias("x2"))
    error, rounds, before = 1.0, 0, None
    while error >= tol:
        if rounds >= max_rounds:
            steps.unpersist()
            raise RuntimeError(f"PageRank did not converge to {tol} within {max_rounds} rounds")
        for _ in range(rounds_a_job):
            ranked = values.select(F.col("v").alias("src"), "x", "x1", *([F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)).alias("part")] if has_hubs else []))
            moved = steps.join(ranked.hint("shuffle_hash"), keys)
            own = F.col("parts").isNotNull()
            values = moved.groupBy(F.col("dst").alias("v")).agg(
                F.max("parts").alias("parts"),
                (1 + damping * F.sum(F.col("w") * F.col("x"))).alias("x"),
                F.max(F.when(own, F.col("x"))).alias("x1"),
                F.max(F.when(own, F.col("x1"))).alias("x2"),
            )
        rounds += rounds_a_job
        values = before = _cut(values, before)
        last, previous = F.col("x") - F.col("x1"), F.col("x1") - F.col("x2")
        now, then = values.agg(F.sum(last), F.sum(previous)).first()
        factor = min(damping, now / then) if then else 0.0
        ahead = F.col("x") + last * (factor / (1 - factor))
        total, left = values.agg(F.sum(ahead), F.sum(F.abs(last - factor * previous))).first()
        error = left / (1 - factor) / (1 - damping) / total
    steps.unpersist()
    return values.select(F.col("v").alias("from_user"), (ahead / total).cast(T.DoubleType()).alias("rank"))


# Triangles ---------------------------------------------------------------------------------------


def triangle_count(kept: DataFrame, names: DataFrame) -> DataFrame:
    """Triangles through each vertex of the undirected simple graph of kept edges.

    Each pair is oriented from the endpoint of lower (degree, name) to the
    higher one, which bounds every vertex's out-degree by sqrt(2m); a triangle
    x < y < z is then found exactly once, as the path x->y->z closed by x->z
    (Suri and Vassilvitskii, "Counting Triangles and the Curse of the Last
    Reducer", WWW 2011). The paths examined are O(m^1.5) in total, whatever
    the degree of the hottest vertex.
    """
    pairs = _cut(simple_pairs(kept))
    ends = pairs.select(F.col("a").alias("v")).unionAll(pairs.select(F.col("b").alias("v")))
    degree = _cut(ends.groupBy("v").agg(F.count(F.lit(1)).alias("d")))
    with_deg = pairs.join(degree.select(F.col("v").alias("a"), F.col("d").alias("da")), "a").join(
        degree.select(F.col("v").alias("b"), F.col("d").alias("db")), "b"
    )
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = _cut(
        with_deg.select(
            F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("x"),
            F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("y"),
        )
    )
    first = oriented.select(F.col("x"), F.col("y"))
    second = oriented.select(F.col("x").alias("y"), F.col("y").alias("z"))
    paths = first.join(second, "y")
    closing = oriented.select(F.col("x"), F.col("y").alias("z"))
    triangles = paths.join(closing, ["x", "z"], "left_semi")
    corners = triangles.select(F.explode(F.array("x", "y", "z")).alias("from_user"))
    counts = corners.groupBy("from_user").agg(F.count(F.lit(1)).alias("triangles"))
    vertices = names.select("from_user").distinct()
    return vertices.join(counts, "from_user", "left").select(
        "from_user", F.coalesce(F.col("triangles"), F.lit(0)).cast("long").alias("triangles")
    )


# Reach -------------------------------------------------------------------------------------------


def hops_from(kept: DataFrame, start: DataFrame) -> DataFrame:
    """Breadth-first reach along directed kept edges from the names in ``start`` (column from_user).

    Returns (to_user, hops): every reachable clean user with its fewest hops;
    the start itself has hops 0.
    """
    arcs = _laid_out(kept.select(F.col("from_user").alias("src"), F.col("to_user").alias("dst")), "src")
    reached = _levels(arcs, start.select(F.col("from_user").alias("v")))
    arcs.unpersist()
    return reached.select(F.col("v").alias("to_user"), F.col("hops").cast(T.IntegerType()).alias("hops"))


# Communities -------------------------------------------------------------------------------------


def label_propagation(kept: DataFrame, names: DataFrame, rounds: int = 5) -> DataFrame:
    """Communities by synchronous label propagation over the undirected simple graph.

    Every vertex starts with its own name; in each of ``rounds`` rounds it
    takes the label most frequent among its neighbours (ties to the smallest
    label) and keeps its own when it has none. Returns from_user, community
    (the final label) and size (vertices sharing it).
    """
    ways = F.array(F.struct(F.col("a").alias("v"), F.col("b").alias("u")), F.struct(F.col("b").alias("v"), F.col("a").alias("u")))
    adjacent = _laid_out(simple_pairs(kept).select(F.inline(ways)), "u")
    labels = _cut(names.select(F.col("from_user").alias("v")).distinct().withColumn("label", F.col("v")))
    for _ in range(rounds):
        votes = (
            adjacent.join(labels.select(F.col("v").alias("u"), "label").hint("shuffle_hash"), "u")
            .groupBy("v", "label")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        best = votes.groupBy("v").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("label"))).alias("b"))
        labels = _cut(
            labels.join(best, "v", "left").select(
                "v", F.coalesce(F.col("b.label"), F.col("label")).alias("label")
            ),
            labels,
        )
    adjacent.unpersist()
    sizes = _cut(labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("size")))
    return labels.join(sizes, "label").select(
        F.col("v").alias("from_user"), F.col("label").alias("community"), "size"
    )
