"""Ready-made jobs over a folder of input tables.

Each job takes a SparkSession and a folder that holds the raw tables
``app_users``, ``user_interactions``, ``user_updates`` and
``interaction_updates`` (one Parquet file or folder each), and returns a
DataFrame. Jobs that store tables write them under a target folder derived
from the session (see ``graphload.settings``) unless one is given.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphload.operators import clean, edges as edge_ops, layout, vertices as vertex_ops
from graphload.plans import load as load_plan
from graphload.settings import job_target
from graphload.sources import sinks
from graphload.sources.files import input_files, is_folder, read_text, write_text
from graphload.sources import tables as sources

USERS = "app_users"
INTERACTIONS = "user_interactions"
USER_UPDATES = "user_updates"
INTERACTION_UPDATES = "interaction_updates"


def table_source(tables_dir: str, name: str) -> str:
    """Path of one input table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def raw_users(spark: SparkSession, tables_dir: str, name: str = USERS) -> DataFrame:
    return sources.scan_users(spark, table_source(tables_dir, name))


def raw_edges(spark: SparkSession, tables_dir: str, name: str = INTERACTIONS) -> DataFrame:
    return sources.scan_edges(spark, table_source(tables_dir, name))


def clean_users(spark: SparkSession, tables_dir: str, name: str = USERS) -> DataFrame:
    return clean.user_records(raw_users(spark, tables_dir, name))


def clean_edges(spark: SparkSession, tables_dir: str, name: str = INTERACTIONS) -> DataFrame:
    return clean.edge_records(raw_edges(spark, tables_dir, name))


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex rows of a load (clean users plus the sentinel), computed, not read back."""
    return vertex_ops.add_sentinel_vertex(vertex_ops.vertex_rows(clean_users(spark, tables_dir)))


# Scans and cleaning -----------------------------------------------------------------------


def scan_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw users bound by name to the six-column schema."""
    return raw_users(spark, tables_dir)


def scan_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw interactions bound by name to the five-column schema."""
    return raw_edges(spark, tables_dir)


def filter_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.filter_users(raw_users(spark, tables_dir))


def filter_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.filter_edges(raw_edges(spark, tables_dir))


def fill_user_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.fill_user_strings(raw_users(spark, tables_dir))


def fill_user_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.fill_user_counters(raw_users(spark, tables_dir))


def fill_edge_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.fill_edge_counters(raw_edges(spark, tables_dir))


def reg_time_to_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.reg_time_to_epoch(raw_users(spark, tables_dir))


def user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_users(spark, tables_dir)


def edge_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_edges(spark, tables_dir)


def distribute_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layout.distribute_users(clean_users(spark, tables_dir))


def cluster_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layout.cluster_edges(clean_edges(spark, tables_dir))


def validate_users(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Quarantined user rows, written to a side table and read back."""
    path = (target or job_target(spark, "validate_users", tables_dir)) + "/quarantine_users"
    return sinks.write_side_table(clean.validate_users(raw_users(spark, tables_dir)), path)


def validate_edges(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Quarantined interaction rows, written to a side table and read back."""
    path = (target or job_target(spark, "validate_edges", tables_dir)) + "/quarantine_edges"
    return sinks.write_side_table(clean.validate_edges(raw_edges(spark, tables_dir)), path)


# Vertices and resolution ---------------------------------------------------------------------


def assign_vertex_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vertex_ops.assign_vertex_ids(clean_users(spark, tables_dir))


def add_sentinel_vertex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vertex_ops.add_sentinel_vertex(assign_vertex_ids(spark, tables_dir))


def vertex_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vertex_ops.vertex_index(graph_vertices(spark, tables_dir))


def vertex_index_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vertex_ops.vertex_index_by_key(graph_vertices(spark, tables_dir))


def resolve_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_ops.resolve_endpoints(clean_edges(spark, tables_dir), vertex_ops.name_index(clean_users(spark, tables_dir)))


def resolved_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean edges resolved by name key, with hit flags (input of the key-mode reports)."""
    return edge_ops.resolve_endpoints_by_key(clean_edges(spark, tables_dir), vertex_index_by_key(spark, tables_dir))


def _resolved_both_ways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean edges resolved by name key, which also tell the ends known by exact name."""
    index = vertex_index_by_key(spark, tables_dir)
    return edge_ops.resolve_endpoints_by_key(clean_edges(spark, tables_dir), index, clean_users(spark, tables_dir))


def resolve_endpoints_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    resolved = resolved_by_key(spark, tables_dir)
    return resolved.select(*clean.EDGE_COLUMNS, "src", "dst", "src_name", "dst_name")


def drop_dangling_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edges the load writes: both ends are clean user names, neither is 'dummy'."""
    return edge_ops.drop_dangling_edges(clean_edges(spark, tables_dir), clean_users(spark, tables_dir))


def skipped_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_ops.skipped_edges(clean_edges(spark, tables_dir), clean_users(spark, tables_dir))


def drop_dangling_edges_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_ops.drop_dangling_edges_by_key(resolved_by_key(spark, tables_dir))


def skipped_edges_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_ops.skipped_edges_by_key(resolved_by_key(spark, tables_dir))


# The load --------------------------------------------------------------------------------------


def load_graph(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Whole load with exact-name matching; one row of stored counts."""
    target = target or job_target(spark, "load_graph", tables_dir)
    return load_plan.load_graph(
        spark, table_source(tables_dir, USERS), table_source(tables_dir, INTERACTIONS), target
    )


def load_graph_by_key(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Whole load with name-key matching; one row of stored counts."""
    target = target or job_target(spark, "load_graph_by_key", tables_dir)
    return load_plan.load_graph(
        spark, table_source(tables_dir, USERS), table_source(tables_dir, INTERACTIONS), target, match=edge_ops.KEY
    )


def resume_graph_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Finish (or redo) a load in its target so the tables equal one clean load."""
    target = target or job_target(spark, "resume_graph_load", tables_dir)
    return load_plan.load_graph(
        spark, table_source(tables_dir, USERS), table_source(tables_dir, INTERACTIONS), target, resume=True
    )


def load_vertices(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The stored vertex table of a load."""
    target = target or job_target(spark, "load_vertices", tables_dir)
    return sinks.write_vertices(graph_vertices(spark, tables_dir), target, "overwrite")


def load_edges(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The stored edge table of a load, resolved against the stored vertex table of the same load."""
    target = target or job_target(spark, "load_edges", tables_dir)
    load_plan.load_graph(spark, table_source(tables_dir, USERS), table_source(tables_dir, INTERACTIONS), target)
    return sinks.read_table(spark, target, sinks.EDGE_TABLE)


def write_vertices(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Overwrite the vertex table with a load's vertex rows and read it back."""
    target = target or job_target(spark, "write_vertices", tables_dir)
    return sinks.write_vertices(graph_vertices(spark, tables_dir), target, "overwrite")


def write_edges(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Overwrite the edge table with a load's kept edges (clustered by sender) and read it back."""
    target = target or job_target(spark, "write_edges", tables_dir)
    vertices = sinks.write_vertices(graph_vertices(spark, tables_dir), target, "overwrite")
    resolved = load_plan.resolve_for_load(clean_edges(spark, tables_dir), vertices, by_sender=True)
    # A kept edge has both vertices. Asking for them lets Spark drop an edge at the first end that is unknown.
    kept = resolved.where("outcome = 'kept' and src is not null and dst is not null")
    return sinks.write_edges(kept, target, "overwrite", cluster=True, by_sender=True)


# Reports -------------------------------------------------------------------------------------------


def kept_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_dangling_edges(spark, tables_dir)


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True counts of one load (name matching), from raw rows to kept and skipped edges."""
    from graphload.plans.counts import load_counts as counts

    return counts(raw_users(spark, tables_dir), raw_edges(spark, tables_dir))


def skip_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from graphload.operators.reports import skip_reason_summary as summary

    return summary(clean_users(spark, tables_dir), _resolved_both_ways(spark, tables_dir))


def key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from graphload.operators.reports import key_collisions as collisions

    return collisions(raw_users(spark, tables_dir), raw_edges(spark, tables_dir))


def match_mode_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    from graphload.operators.reports import match_mode_diff as diff

    return diff(clean_users(spark, tables_dir), _resolved_both_ways(spark, tables_dir))


def duplicate_user_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from graphload.operators.reports import duplicate_user_report as report

    return report(clean_users(spark, tables_dir))


def unknown_endpoint_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    from graphload.operators.reports import unknown_endpoint_names as unknown

    return unknown(clean_edges(spark, tables_dir), clean_users(spark, tables_dir))


# Degrees and derived graphs ---------------------------------------------------------------------


def out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    from graphload.operators.degrees import out_degree as degree

    return degree(kept_edges(spark, tables_dir), clean_users(spark, tables_dir))


def in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    from graphload.operators.degrees import in_degree as degree

    return degree(kept_edges(spark, tables_dir), clean_users(spark, tables_dir))


def _out_edge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from graphload.operators.degrees import out_edge_counts

    return out_edge_counts(kept_edges(spark, tables_dir), clean_users(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    from graphload.operators.degrees import degree_distribution as distribution

    return distribution(_out_edge_counts(spark, tables_dir))


def top_senders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    from graphload.operators.degrees import top_senders as top

    return top(_out_edge_counts(spark, tables_dir), k)


def hot_sender_report(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Senders of more than a share of all kept edges, and the partitions that each needs in a balanced write."""
    from graphload.operators.degrees import hot_senders

    return hot_senders(kept_edges(spark, tables_dir), share)


def vertex_degree_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the graph and store the degrees of every vertex next to it."""
    from graphload.operators.degrees import vertex_degrees

    target = target or job_target(spark, "vertex_degree_table", tables_dir)
    load_plan.load_graph(spark, table_source(tables_dir, USERS), table_source(tables_dir, INTERACTIONS), target)
    graph = load_plan.stored_graph(spark, target)
    return sinks.write_side_table(vertex_degrees(graph.vertices, graph.edges), f"{target}/graph_user_degrees")


def collapse_parallel_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    from graphload.operators.degrees import collapse_parallel_edges as collapse

    return collapse(kept_edges(spark, tables_dir))


def suggest_contacts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """People that each user doesn't write to yet, though their closest contacts' closest contacts do."""
    from graphload.operators.degrees import suggest_contacts as suggest

    return suggest(kept_edges(spark, tables_dir), k)


def reciprocal_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    from graphload.operators.degrees import reciprocal_pairs as reciprocal

    return reciprocal(kept_edges(spark, tables_dir))


def edge_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    from graphload.operators.degrees import edge_triplets as triplets

    return triplets(clean_edges(spark, tables_dir), clean_users(spark, tables_dir))


def interaction_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who interacts with whom by system and device type of both ends, with all subtotals."""
    from graphload.operators.degrees import interaction_cube as cube

    return cube(edge_triplets(spark, tables_dir))


def approx_distinct_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    from graphload.operators.degrees import approx_distinct_endpoints as approx

    return approx(clean_edges(spark, tables_dir))


def approx_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from graphload.operators.degrees import approx_degree_quantiles as quantiles

    return quantiles(_out_edge_counts(spark, tables_dir))


# Graph algorithms ----------------------------------------------------------------------------------


def _on_graph(spark: SparkSession, tables_dir: str, algorithm: Callable[[DataFrame, DataFrame], DataFrame], *columns: str) -> DataFrame:
    """Run an algorithm over the kept edges and the distinct clean names, with numbers for names.

    ``columns`` are those of its result that hold users; they get their names back. The
    algorithms read the edges once, to store the distinct pairs that their rounds work on.
    """
    from graphload.operators.numbers import number_ends, number_names, restore_names

    numbers = number_names(clean_users(spark, tables_dir))
    kept = number_ends(clean_edges(spark, tables_dir), numbers)
    return restore_names(algorithm(kept, numbers.select(F.col("number").alias("from_user"))), numbers, *columns)


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    from graphload.operators.algorithms import connected_components as components

    return _on_graph(spark, tables_dir, components, "component", "from_user")


def strongly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    from graphload.operators.algorithms import strongly_connected_components as components

    return _on_graph(spark, tables_dir, components, "component", "from_user")


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    from graphload.operators.algorithms import pagerank as rank

    return _on_graph(spark, tables_dir, rank, "from_user")


def triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    from graphload.operators.algorithms import triangle_count as triangles

    return _on_graph(spark, tables_dir, triangles, "from_user")


def hops_from_user(spark: SparkSession, tables_dir: str, start: str | None = None) -> DataFrame:
    """Reach of one user; by default of the top sender (most kept edges sent, ties by name)."""
    from graphload.operators.algorithms import hops_from
    from graphload.operators.degrees import out_edge_counts, top_senders as top
    from graphload.operators.numbers import number_ends, number_names, restore_names
    from graphload.settings import stored

    numbers = number_names(clean_users(spark, tables_dir))
    kept = stored(number_ends(clean_edges(spark, tables_dir), numbers).select("from_user", "to_user"))
    names = numbers.select("_lookup", F.col("number").alias("from_user"))
    if start is None:
        origin = top(out_edge_counts(kept, names), 1).select("from_user")
    else:
        origin = names.where(F.col("_lookup") == F.lit(start)).select("from_user")
    return restore_names(hops_from(kept, origin), numbers, "to_user")


def label_propagation_communities(spark: SparkSession, tables_dir: str, rounds: int = 5) -> DataFrame:
    from graphload.operators.algorithms import label_propagation

    return _on_graph(spark, tables_dir, lambda kept, names: label_propagation(kept, names, rounds), "community", "from_user")


def core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep every user sits in the densely connected core of the network."""
    from graphload.operators.structure import core_numbers as cores

    return _on_graph(spark, tables_dir, cores, "from_user")


def reach_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many users everyone reaches within one, two and three hops."""
    from graphload.operators.structure import reach_estimates as reach

    return _on_graph(spark, tables_dir, reach, "from_user")


def strongest_links_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest links that still hold every connected group of users together."""
    from graphload.operators.structure import strongest_links_forest as forest

    return _on_graph(spark, tables_dir, lambda kept, _: forest(kept), "user_a", "user_b")


# Later batches ---------------------------------------------------------------------------------------


def upsert_users(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merged user table (latest registration per name), stored and read back."""
    from graphload.plans.merge import upsert_users as upsert, write_user_table

    path = (target or job_target(spark, "upsert_users", tables_dir)) + "/users_current"
    merged = upsert(clean_users(spark, tables_dir), clean_users(spark, tables_dir, USER_UPDATES))
    return write_user_table(merged, path)


def registration_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Which registration of each user was current when, over both user tables; stored and read back."""
    from graphload.operators.history import registration_history as history

    path = (target or job_target(spark, "registration_history", tables_dir)) + "/users_history"
    both = clean_users(spark, tables_dir).unionByName(clean_users(spark, tables_dir, USER_UPDATES))
    return sinks.write_side_table(history(both), path)


def changed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    from graphload.plans.merge import changed_users as changed

    return changed(clean_users(spark, tables_dir), clean_users(spark, tables_dir, USER_UPDATES))


def reresolve_skipped_edges(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the graph, add the later user batch, and return the skipped edges that it lets the graph take up."""
    from graphload.plans.merge import recover_skipped_edges

    target = target or job_target(spark, "reresolve_skipped_edges", tables_dir)
    load_plan.load_graph(spark, table_source(tables_dir, USERS), table_source(tables_dir, INTERACTIONS), target)
    return recover_skipped_edges(spark, target, clean_users(spark, tables_dir, USER_UPDATES), batch_tag="b2")


def incremental_graph_load(spark: SparkSession, tables_dir: str, target: str | None = None, compact: bool = False) -> DataFrame:
    """Load the first batch, then append the later user and interaction batches, and compact the graph if asked to."""
    from graphload.plans.merge import incremental_graph_load as append_batch

    target = target or job_target(spark, "incremental_graph_load", tables_dir)
    load_plan.load_graph(spark, table_source(tables_dir, USERS), table_source(tables_dir, INTERACTIONS), target)
    return append_batch(
        spark,
        target,
        table_source(tables_dir, USER_UPDATES),
        table_source(tables_dir, INTERACTION_UPDATES),
        batch_tag="b2",
        compact=compact,
    )


def compact_graph(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load both batches, then leave one vertex per user name with all its edges."""
    target = target or job_target(spark, "compact_graph", tables_dir)
    return incremental_graph_load(spark, tables_dir, target, compact=True)


# Export and streams --------------------------------------------------------------------------------


def write_with_retry(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Send the clean users to a folder-backed store through per-partition writers."""
    from graphload.sources.store import folder_store, write_with_retry as send

    target = target or job_target(spark, f"write_with_retry/{uuid.uuid4().hex}", tables_dir)  # a rerun doesn't add to an earlier store
    return send(clean_users(spark, tables_dir), folder_store, {"path": f"{target}/store", "table": "users"},
                f"{target}/receipts", max_attempts=3)


def export_graph_to_store(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the graph, then export its vertices and kept edges to a folder-backed store."""
    from graphload.sources.store import export_graph, folder_store

    target = target or job_target(spark, "export_graph_to_store", tables_dir)
    load_plan.load_graph(spark, table_source(tables_dir, USERS), table_source(tables_dir, INTERACTIONS), target)
    graph = load_plan.stored_graph(spark, target)
    run = f"{target}/exports/{uuid.uuid4().hex}"  # a rerun doesn't add to an earlier store
    return export_graph(graph.vertices, graph.edges, folder_store, {"path": f"{run}/store"}, f"{run}/receipts", max_attempts=3)


def _stream_target(spark: SparkSession, job: str, tables_dir: str, static: str, streamed: str) -> str:
    """The target of earlier runs, which the stream goes on filling as files arrive. If a
    file that they have read is another one now, the stream starts over in a new target."""
    root = job_target(spark, job, tables_dir)
    fixed, arrived = (input_files(spark.read.parquet(table_source(tables_dir, name))) for name in (static, streamed))
    before = json.loads(read_text(spark, f"{root}/inputs") or "null")
    same = before and before["static"] == fixed and all(arrived.get(f) == v for f, v in before["streamed"].items())
    run = before["run"] + (not same) if before else 0
    write_text(spark, f"{root}/inputs", json.dumps({"run": run, "static": fixed, "streamed": arrived}))
    return f"{root}/run-{run}"


def _stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """The folder that a stream watches for a table, and which of its files belong to it."""
    path = table_source(tables_dir, name)
    return (path, None) if is_folder(spark, path) else (tables_dir, f"{name}.parquet")


def stream_edge_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store the vertices, then load the interactions as a stream; returns the stored kept edges."""
    from graphload.streaming.edges import stream_edge_load as run

    target = target or _stream_target(spark, "stream_edge_load", tables_dir, USERS, INTERACTIONS)
    if not sinks.table_exists(spark, target, sinks.VERTEX_TABLE):
        sinks.write_vertices(graph_vertices(spark, tables_dir), target, "overwrite")
    folder, glob = _stream_source(spark, tables_dir, INTERACTIONS)
    return run(spark, folder, target, f"{target}/_stream_checkpoint", file_glob=glob)


def stream_user_upserts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Seed the current user table from app_users and merge user_updates as a stream."""
    from graphload.streaming.users import stream_user_upserts as run

    target = target or _stream_target(spark, "stream_user_upserts", tables_dir, USERS, USER_UPDATES)
    folder, glob = _stream_source(spark, tables_dir, USER_UPDATES)
    start = table_source(tables_dir, USERS)
    return run(spark, start, folder, f"{target}/users_current", f"{target}/_stream_checkpoint", file_glob=glob)


def stream_edge_load_skipped(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Run the streamed edge load; returns the interactions that it set aside, with the reason."""
    from graphload.streaming.edges import stream_skipped_edges

    target = target or _stream_target(spark, "stream_edge_load_skipped", tables_dir, USERS, INTERACTIONS)
    stream_edge_load(spark, tables_dir, target)
    return stream_skipped_edges(spark, target)


def stream_registrations_by_day(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Count registrations by day while the rows of both user tables arrive as one stream."""
    from graphload.streaming.registrations import stream_registrations_by_day as run

    target = target or _stream_target(spark, "stream_registrations_by_day", tables_dir, USER_UPDATES, USERS)
    return run(spark, [_stream_source(spark, tables_dir, name) for name in (USERS, USER_UPDATES)], target)
