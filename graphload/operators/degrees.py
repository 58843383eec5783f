"""Degree statistics and simple derived graphs over the kept edges.

Counting aggregations pre-aggregate on the map side, so a hot sender costs one
partial row per task. Distinct counts group by (user, partner) first, which
spreads a hot sender's rows over partners before they meet.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from graphload.operators.edges import attach_ends
from graphload.operators.vertices import latest_per_name
from graphload.schema import EDGE_COLUMNS
from graphload.settings import stored


def user_names(users: DataFrame) -> DataFrame:
    """Distinct clean user names (the vertices of the analysis graph)."""
    return users.select("from_user").distinct()


def _degree(kept: DataFrame, users: DataFrame, side: str, other: str, out_col: str, distinct_col: str) -> DataFrame:
    pairs = kept.groupBy(side, other).agg(F.count(F.lit(1)).alias("n"))
    per_user = pairs.groupBy(side).agg(F.sum("n").alias(out_col), F.count(F.lit(1)).alias(distinct_col))
    names = user_names(users).withColumnRenamed("from_user", side)
    joined = names.join(per_user, side, "left")
    return joined.select(
        side,
        F.coalesce(F.col(out_col), F.lit(0)).cast("long").alias(out_col),
        F.coalesce(F.col(distinct_col), F.lit(0)).cast("long").alias(distinct_col),
    )


def out_degree(kept: DataFrame, users: DataFrame) -> DataFrame:
    """Per clean user name: kept edges sent and distinct users reached (zeros included)."""
    return _degree(kept, users, "from_user", "to_user", "out_edges", "distinct_targets")


def in_degree(kept: DataFrame, users: DataFrame) -> DataFrame:
    """Per clean user name: kept edges received and distinct senders (zeros included)."""
    return _degree(kept, users, "to_user", "from_user", "in_edges", "distinct_sources")


def out_edge_counts(kept: DataFrame, users: DataFrame) -> DataFrame:
    """Per clean user name: kept edges sent (zeros included)."""
    sent = kept.groupBy("from_user").agg(F.count(F.lit(1)).alias("out_edges"))
    joined = user_names(users).join(sent, "from_user", "left")
    return joined.select("from_user", F.coalesce(F.col("out_edges"), F.lit(0)).cast("long").alias("out_edges"))


def degree_distribution(out_degrees: DataFrame) -> DataFrame:
    """Number of users per outgoing degree."""
    return out_degrees.groupBy("out_edges").agg(F.count(F.lit(1)).cast("long").alias("users"))


def top_senders(out_degrees: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most kept edges sent; ties by name ascending.

    Each task keeps only its own best k before one final ordering of at most
    k rows per task (Spark's TakeOrderedAndProject).
    """
    ranked = out_degrees.orderBy(F.col("out_edges").desc(), F.col("from_user").asc()).limit(k)
    # The numbering window sees only the k rows that survived the limit.
    ordered = Window.orderBy(F.col("out_edges").desc(), F.col("from_user").asc())
    return ranked.select(F.row_number().over(ordered).cast(T.IntegerType()).alias("rank"), "from_user", "out_edges")


def hot_senders(kept: DataFrame, share: float = 0.01) -> DataFrame:
    """Senders of more than ``share`` of all kept edges.

    ``partitions`` is the fewest that hold the sender's edges if none may take
    more than that share, rounded down to whole edges but at least one.
    """
    sent = stored(kept.groupBy("from_user").agg(F.count(F.lit(1)).alias("out_edges")))
    total = sent.agg(F.sum("out_edges")).first()[0] or 0
    limit = max(1, int(Fraction(str(share)) * total))
    return sent.where(F.col("out_edges") > limit).select(
        "from_user",
        "out_edges",
        (F.col("out_edges") / F.lit(max(1, total))).alias("edge_share"),
        F.expr(f"(out_edges + {limit - 1}) div {limit}").alias("partitions"),
    )


def vertex_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """For every stored vertex its edges out and in, and how many other vertices they join it to.

    Edges are first folded into pairs of vertices, with a count each way, so a hot vertex's
    edges are counted by partner before they meet, and every pair meets once.
    """
    a, b, there, back = F.col("a"), F.col("b"), F.col("there"), F.col("back")
    pairs = edges.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.count_if(F.col("src") <= F.col("dst")).alias("there"), F.count_if(F.col("src") > F.col("dst")).alias("back")
    )
    ends = F.array(
        F.struct(a.alias("v"), there.alias("o"), F.when(a == b, there).otherwise(back).alias("i"), (a != b).alias("other")),
        F.struct(F.when(a != b, b).alias("v"), back.alias("o"), there.alias("i"), F.lit(True).alias("other")),
    )
    counts = pairs.select(F.inline(ends)).where("v is not null").groupBy(F.col("v").alias("vertex_id")).agg(
        F.sum("o").alias("out_edges"), F.sum("i").alias("in_edges"), F.count_if("other").alias("partners")
    )
    joined = vertices.select("vertex_id", "from_user", "reg_time").join(counts, "vertex_id", "left")
    return joined.fillna(0, ["out_edges", "in_edges", "partners"])


def collapse_parallel_edges(kept: DataFrame) -> DataFrame:
    """One edge per ordered pair: number of kept edges and exact sums of their counters."""
    wide = T.DecimalType(38, 0)
    return kept.groupBy("from_user", "to_user").agg(
        F.count(F.lit(1)).cast("long").alias("edges"),
        F.sum(F.col("no_h2h").cast(wide)).cast(wide).alias("no_h2h"),
        F.sum(F.col("no_likes").cast(wide)).cast(wide).alias("no_likes"),
        F.sum(F.col("no_cbg").cast(wide)).cast(wide).alias("no_cbg"),
    )


def suggest_contacts(kept: DataFrame, k: int = 10, hub_contacts: int = 100_000) -> DataFrame:
    """For each user up to ``k`` people to write to: closest contacts of their closest contacts.

    Closeness is the sum of all counters of a user's edges to another. A user's
    circle are the ``k`` closest; whoever is in the circles of most of its members
    comes first, then by those members' closeness, then by name. Circles are small,
    so the work grows with the users and not with a popular user's edges. Users with more
    than ``hub_contacts`` contacts are hubs; this changes how the work is spread, not the result.
    """
    wide = T.DecimalType(38, 0)
    between = kept.where(F.col("from_user") != F.col("to_user")).groupBy("from_user", "to_user")
    sums = [F.sum(F.col(c).cast(wide)) for c in ("no_h2h", "no_likes", "no_cbg")]
    close = stored(between.agg((sums[0] + sums[1] + sums[2]).cast(wide).alias("closeness")))
    nearest = Window.partitionBy("from_user").orderBy(F.desc("closeness"), "to_user")
    circle = stored(close.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).drop("rank"))
    members = circle.select(F.col("from_user").alias("user"), F.col("to_user").alias("member"))
    theirs = circle.withColumnRenamed("from_user", "member")
    met = members.join(theirs, "member").where(F.col("to_user") != F.col("user"))
    known = close.select(F.col("from_user").alias("user"), "to_user")
    # Only few of a hub's many contacts can come up for it, so just those are sent to where its suggestions are ranked.
    hubs = F.broadcast(stored(known.groupBy("user").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > hub_contacts).select("user", F.lit(True).alias("hub"))))
    asked = F.broadcast(stored(theirs.join(F.broadcast(members.join(hubs, "user")), "member").select("user", "to_user", F.lit(True).alias("asked")).distinct()))
    known = known.join(hubs, "user", "left").join(asked, ["user", "to_user"], "left").where("hub is null or asked")
    # Laid out by user once, they are counted, compared with what the user knows, and ranked without another shuffle.
    candidates = met.select("user", "to_user", "closeness", F.lit(False).alias("known")).unionByName(
        known.select("user", "to_user", F.lit(None).cast(wide).alias("closeness"), F.lit(True).alias("known"))
    )
    support = candidates.repartition("user").groupBy("user", "to_user").agg(
        F.count(F.lit(1)).alias("support"), F.sum("closeness").cast(wide).alias("closeness"), F.max("known").alias("known")
    )
    best = Window.partitionBy("user").orderBy(F.desc("support"), F.desc("closeness"), "to_user")
    ranked = support.where(~F.col("known")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("user").alias("from_user"), "rank", F.col("to_user").alias("suggested"), "support", "closeness")


def reciprocal_pairs(kept: DataFrame) -> DataFrame:
    """Unordered pairs of different users with kept edges both ways, and the count each way.

    Edges are folded onto the ordered pair (smaller, larger) with one count
    per direction, so the two directions meet in one aggregation, not a join.
    """
    a_to_b = F.col("from_user") < F.col("to_user")
    folded = kept.where(F.col("from_user") != F.col("to_user")).select(
        F.least("from_user", "to_user").alias("user_a"),
        F.greatest("from_user", "to_user").alias("user_b"),
        F.when(a_to_b, 1).otherwise(0).alias("ab"),
        F.when(a_to_b, 0).otherwise(1).alias("ba"),
    )
    counted = folded.groupBy("user_a", "user_b").agg(
        F.sum("ab").cast("long").alias("edges_ab"), F.sum("ba").cast("long").alias("edges_ba")
    )
    return counted.where((F.col("edges_ab") > 0) & (F.col("edges_ba") > 0))


def edge_triplets(edges: DataFrame, users: DataFrame) -> DataFrame:
    """The edges that a load keeps, with os, dev_type and reg_time of the vertex each end resolves to.

    The vertex a name resolves to is its latest registration, so the winner is
    taken straight from the clean users (the same row the vertex index picks),
    without building vertex ids or keys. Looking up an end also tells whether it is known.
    """
    index = stored(latest_per_name(users).select(F.col("from_user").alias("_lookup"), "os", "dev_type", "reg_time"))
    columns = [f"{end}_{c}" for end in ("src", "dst") for c in ("os", "dev_type", "reg_time")]
    return attach_ends(edges, index).select(*EDGE_COLUMNS, *columns)


CUBE_DIMENSIONS = ("src_os", "src_dev_type", "dst_os", "dst_dev_type")


def interaction_cube(triplets: DataFrame) -> DataFrame:
    """Edges, distinct senders and sums of counters by all subsets of the ends' systems and device types.

    A dimension that a row isn't split by is NULL; the triplets' own values never are.
    Each sender's edges are added up first, by every subset of the receivers' dimensions,
    so that senders are counted as rows and never listed. All edges of a sender leave one
    vertex, so it has one system and device type, and the subsets of these are formed from
    the sums over senders.
    """
    sums = {c: F.sum(F.col(c).cast("decimal(38,0)")).cast("decimal(38,0)").alias(c) for c in ("no_h2h", "no_likes", "no_cbg")}

    def subsets(rows: DataFrame, os: str, dev_type: str) -> DataFrame:
        """Each row four times: with both dimensions, either, and none."""
        none = F.lit(None).cast("string")
        kinds = [F.struct(o.alias(os), d.alias(dev_type)) for o in (F.col(os), none) for d in (F.col(dev_type), none)]
        return rows.withColumn("_subset", F.explode(F.array(*kinds))).drop(os, dev_type).select("*", "_subset.*").drop("_subset")

    by_sender = triplets.groupBy("from_user", *CUBE_DIMENSIONS).agg(F.count(F.lit(1)).alias("edges"), *sums.values())
    split = subsets(by_sender, "dst_os", "dst_dev_type").groupBy("from_user", *CUBE_DIMENSIONS).agg(F.sum("edges").alias("edges"), *sums.values())
    by_ends = split.groupBy(*CUBE_DIMENSIONS).agg(F.sum("edges").alias("edges"), F.count(F.lit(1)).alias("senders"), *sums.values())
    whole = subsets(by_ends, "src_os", "src_dev_type").groupBy(*CUBE_DIMENSIONS)
    return whole.agg(F.sum("edges").alias("edges"), F.sum("senders").alias("senders"), *sums.values())


def approx_distinct_endpoints(edges: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct senders, receivers and names, from HyperLogLog sketches.

    One pass: a sketch per end, and the two sketches' union for all names.
    With lg_config_k = 14 the relative standard error is about 0.8%. Sketches
    ignore empty strings, which are names here, so each name gets a letter before it.
    """
    sketches = edges.agg(
        F.hll_sketch_agg(F.concat(F.lit("n"), "from_user"), lg_config_k).alias("s"),
        F.hll_sketch_agg(F.concat(F.lit("n"), "to_user"), lg_config_k).alias("r"),
    )
    return sketches.select(
        F.hll_sketch_estimate("s").cast("double").alias("senders"),
        F.hll_sketch_estimate("r").cast("double").alias("receivers"),
        F.hll_sketch_estimate(F.hll_union("s", "r")).cast("double").alias("names"),
    )


# Quantiles reported for out-degree.
DEGREE_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_degree_quantiles(out_degrees: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate out-degree quantiles (rank error about 1/accuracy of the users)."""
    qs = list(DEGREE_QUANTILES)
    summary = out_degrees.agg(F.percentile_approx("out_edges", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q).cast("double") for q in qs]).alias("q"), F.col("v").alias("out_edges"))
    return summary.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("out_edges").cast("long"))
