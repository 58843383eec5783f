"""The whole bulk load: clean users and interactions, store one vertex per user
row plus the sentinel, then the edges between known users, and set the rest
aside with a reason.

Order and consistency:

* The vertex table is written, completely, before any edge is computed.
* The edge lookup index is built from the stored vertex table, so every
  stored src and dst is a stored vertex and all edges of one name point at
  the same vertex.
* Every table is overwritten and every id is deterministic, so a rerun gives
  the same tables. A small state folder notes which input files, by name, size
  and time, a finished phase was built from; ``resume=True`` skips phases that
  finished for the same inputs and redoes the rest. A phase stopped half way has
  no note, and appending to a table voids them.

Kept and skipped edges come from one resolution of the edges; it is
persisted once (serialised to executor disks) and feeds both writes, instead
of shuffling the whole edge table through the two lookups a second time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphload.functions.keys import long_id, short_id
from graphload.operators.clean import edge_records, user_records
from graphload.operators.edges import (
    KEY,
    NAME,
    lookup_end,
    key_outcome,
    resolve_endpoints_by_key,
    skip_reason,
)
from graphload.operators.vertices import (
    add_sentinel_vertex,
    vertex_index,
    vertex_index_by_key,
    vertex_rows,
)
from graphload.schema import (
    EDGE_COLUMNS,
    EDGE_TABLE,
    SENTINEL_NAME,
    SKIPPED_TABLE,
    VERTEX_TABLE,
)
from graphload.sources.files import fingerprint, read_text, write_text
from graphload.sources.sinks import (
    phase_path,
    read_table,
    table_exists,
    write_edges,
    write_skipped,
    write_vertices,
)
from graphload.settings import stored
from graphload.sources.tables import Source, scan_edges, scan_users


@dataclass
class Graph:
    """Stored tables of one load."""

    vertices: DataFrame
    edges: DataFrame
    skipped: DataFrame


def name_lookup(vertices: DataFrame) -> DataFrame:
    """The vertex of every name among stored vertices, stored for the joins."""
    return stored(vertex_index(vertices).select(F.col("from_user").alias("_lookup"), "vertex_id"))


def resolve_for_load(
    edges: DataFrame,
    vertices: DataFrame,
    match: str = NAME,
    lookup: DataFrame | None = None,
    keep: Sequence[str] = (),
    by_sender: bool = False,
) -> DataFrame:
    """Clean edges with src, dst (NULL when unresolved) and outcome ('kept' or a skip reason).

    ``lookup`` is a name_lookup made earlier, for callers that resolve many
    batches by name; ``keep`` names more columns of theirs to carry along.
    ``by_sender`` looks senders up last, with a merge join, so that edges matched by
    name come out dealt and sorted by sender, as a clustered write wants them.
    """
    if match == NAME:
        index = (lookup or name_lookup(vertices)).select("_lookup", short_id("vertex_id").alias("id"))
        if by_sender:
            resolved = lookup_end(lookup_end(edges, index, "to_user", "dst"), index, "from_user", "src", "merge")
        else:
            resolved = lookup_end(lookup_end(edges, index, "from_user", "src"), index, "to_user", "dst")
        src_hit = F.col("src_id").isNotNull()
        dst_hit = F.col("dst_id").isNotNull()
        reason = skip_reason(
            F.col("from_user") == SENTINEL_NAME, F.col("to_user") == SENTINEL_NAME, src_hit, dst_hit
        )
        return resolved.select(
            *EDGE_COLUMNS,
            *keep,
            long_id("src_id").alias("src"),
            long_id("dst_id").alias("dst"),
            F.coalesce(reason, F.lit("kept")).alias("outcome"),
        )
    if match == KEY:
        resolved = resolve_endpoints_by_key(edges, vertex_index_by_key(vertices))
        return resolved.select(*EDGE_COLUMNS, "src", "dst", key_outcome(resolved).alias("outcome"))
    raise ValueError(f"match must be {NAME!r} or {KEY!r}, not {match!r}")


def graph_counts(spark: SparkSession, target: str) -> DataFrame:
    """One row: vertices, edges and skipped rows as stored under the target."""
    tagged = (
        read_table(spark, target, VERTEX_TABLE).select(F.lit("v").alias("t"))
        .unionAll(read_table(spark, target, EDGE_TABLE).select(F.lit("e").alias("t")))
        .unionAll(read_table(spark, target, SKIPPED_TABLE).select(F.lit("s").alias("t")))
    )
    return tagged.agg(
        F.count_if(F.col("t") == "v").cast("long").alias("vertices"),
        F.count_if(F.col("t") == "e").cast("long").alias("edges"),
        F.count_if(F.col("t") == "s").cast("long").alias("skipped"),
    )


def load_graph(
    spark: SparkSession,
    users_source: Source,
    edges_source: Source,
    target: str,
    match: str = NAME,
    cluster: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Run the whole load into ``target``; returns one row: vertices, edges, skipped.

    ``match`` is 'name' (exact names, the default) or 'key' (the 64-bit name
    key, kept for compatibility with hash-keyed lookups). ``cluster`` lays each sender's edges out
    contiguously in the edge files. ``resume`` keeps phases that an earlier
    run over the same inputs finished, and redoes the others.
    """
    raw_users = scan_users(spark, users_source)
    raw_edges = scan_edges(spark, edges_source)
    users = user_records(raw_users)
    edges = edge_records(raw_edges)

    vertex_print = fingerprint(raw_users)
    edge_print = fingerprint(raw_users, raw_edges, extra=f"{match}:{cluster}")

    def done(phase: str, inputs: str | None) -> bool:
        return resume and inputs is not None and read_text(spark, phase_path(target, phase)) == inputs

    def note(phase: str, text: str | None) -> None:
        write_text(spark, phase_path(target, phase), text or "unknown inputs")

    vertices_done = done("vertices", vertex_print) and table_exists(spark, target, VERTEX_TABLE)
    if not vertices_done:
        note("edges", "pending")
        note("vertices", "pending")
        write_vertices(add_sentinel_vertex(vertex_rows(users)), target, "overwrite")
        note("vertices", vertex_print)

    edges_done = (
        vertices_done
        and done("edges", edge_print)
        and table_exists(spark, target, EDGE_TABLE)
        and table_exists(spark, target, SKIPPED_TABLE)
    )
    if not edges_done:
        note("edges", "pending")
        vertices = read_table(spark, target, VERTEX_TABLE)
        resolved = resolve_for_load(edges, vertices, match).persist(StorageLevel.DISK_ONLY)
        try:
            write_edges(resolved.where(F.col("outcome") == "kept"), target, "overwrite", cluster=cluster)
            write_skipped(
                resolved.where(F.col("outcome") != "kept").withColumnRenamed("outcome", "reason"),
                target,
                "overwrite",
            )
        finally:
            resolved.unpersist()
        note("edges", edge_print)
    return graph_counts(spark, target)


def stored_graph(spark: SparkSession, target: str) -> Graph:
    return Graph(
        read_table(spark, target, VERTEX_TABLE),
        read_table(spark, target, EDGE_TABLE),
        read_table(spark, target, SKIPPED_TABLE),
    )
