"""Endpoint resolution: which interactions connect two known users.

Edges are matched to users with equi-joins on the exact name (the default) or
on the 64-bit name key (a hash lookup, which can attach an edge to a
different name that shares the key). The lookup side holds one row per name
or key, so a join never multiplies edges, and it grows with the users: it is
never broadcast. Each task hashes its part of the lookup side, so the edges are
neither sorted nor spilled. The lookup side is stored first: adaptive execution
splits a hot sender's rows over several tasks only if no aggregate on the join
key feeds the join.

An end is known when a clean user has that name (or key). Reasons for
skipping, first match wins: reserved_name (either end is 'dummy'),
missing_both, missing_source, missing_target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphload.functions.keys import SENTINEL_KEY, long_id, name_key, short_id
from graphload.settings import stored
from graphload.schema import (
    EDGE_COLUMNS,
    REASON_MISSING_BOTH,
    REASON_MISSING_SOURCE,
    REASON_MISSING_TARGET,
    REASON_RESERVED,
    SENTINEL_NAME,
)

NAME = "name"
KEY = "key"


def skip_reason(src_reserved: Column, dst_reserved: Column, src_known: Column, dst_known: Column) -> Column:
    """The first matching skip reason, or NULL for an edge that is kept."""
    return (
        F.when(src_reserved | dst_reserved, F.lit(REASON_RESERVED))
        .when(~src_known & ~dst_known, F.lit(REASON_MISSING_BOTH))
        .when(~src_known, F.lit(REASON_MISSING_SOURCE))
        .when(~dst_known, F.lit(REASON_MISSING_TARGET))
    )


def lookup_end(edges: DataFrame, table: DataFrame, on: str, prefix: str, join: str = "shuffle_hash") -> DataFrame:
    """Left-join one end of every edge to a lookup table keyed by ``_lookup``; adds prefixed columns.

    With ``join="merge"`` the edges come out sorted by that end.
    """
    renamed = table.select(
        F.col("_lookup").alias(f"_{prefix}_lookup"),
        *[F.col(c).alias(f"{prefix}_{c}") for c in table.columns if c != "_lookup"],
    )
    return edges.join(renamed.hint(join), edges[on] == renamed[f"_{prefix}_lookup"], "left").drop(f"_{prefix}_lookup")


def known_names(users: DataFrame) -> DataFrame:
    """Distinct clean user names, as a stored lookup table."""
    return stored(users.select(F.col("from_user").alias("_lookup")).distinct()).withColumn("known", F.lit(True))


def flag_ends(edges: DataFrame, names: DataFrame) -> DataFrame:
    """Edges (all their columns) with src_known and dst_known, from two left joins against the known names."""
    flagged = lookup_end(lookup_end(edges, names, "from_user", "src"), names, "to_user", "dst")
    return flagged.select(
        *edges.columns,
        F.coalesce(F.col("src_known"), F.lit(False)).alias("src_known"),
        F.coalesce(F.col("dst_known"), F.lit(False)).alias("dst_known"),
    )


def name_outcome(flagged: DataFrame) -> Column:
    """'kept' or the skip reason of an edge flagged by flag_ends (name matching)."""
    reason = skip_reason(
        F.col("from_user") == SENTINEL_NAME,
        F.col("to_user") == SENTINEL_NAME,
        F.col("src_known"),
        F.col("dst_known"),
    )
    return F.coalesce(reason, F.lit("kept"))


def attach_ends(edges: DataFrame, table: DataFrame) -> DataFrame:
    """Clean edges whose two ends are in a lookup table and aren't 'dummy', with its columns as src_* and dst_*.

    The table has one row per name (``_lookup``). Receivers are looked up first, so the
    result lies by sender, and what is counted by sender needs no further shuffle. Only
    the table's rows are kept in memory, a part at a time; edges are neither sorted nor kept.
    """
    live = edges.where((F.col("from_user") != SENTINEL_NAME) & (F.col("to_user") != SENTINEL_NAME))
    for end, prefix in (("to_user", "dst"), ("from_user", "src")):
        side = table.select(F.col("_lookup").alias(end), *[F.col(c).alias(f"{prefix}_{c}") for c in table.columns if c != "_lookup"])
        live = live.join(side.hint("shuffle_hash"), end)
    return live


def drop_dangling_edges(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Clean edges whose two ends are clean user names and neither is 'dummy'."""
    return attach_ends(edges, known_names(users).select("_lookup")).select(*EDGE_COLUMNS)


def skipped_edges(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Clean edges the load does not write, with the reason each one is set aside."""
    flagged = flag_ends(edges, known_names(users))
    outcome = name_outcome(flagged)
    return flagged.select(*EDGE_COLUMNS, outcome.alias("reason")).where(F.col("reason") != "kept")


def resolve_endpoints(edges: DataFrame, index: DataFrame) -> DataFrame:
    """Both ends of every clean edge looked up by exact name in the vertex index.

    A miss resolves to the index entry of 'dummy' (the sentinel, or a real
    user of that name), so the row count is unchanged.
    """
    index = stored(index.select("from_user", "vertex_id"))
    table = index.select(F.col("from_user").alias("_lookup"), short_id("vertex_id").alias("vertex_id"))
    fallback = index.where(F.col("from_user") == SENTINEL_NAME).select("vertex_id").scalar()
    resolved = lookup_end(lookup_end(edges, table, "from_user", "src"), table, "to_user", "dst")
    src_hit = F.col("src_vertex_id").isNotNull()
    dst_hit = F.col("dst_vertex_id").isNotNull()
    return resolved.select(
        *EDGE_COLUMNS,
        F.coalesce(long_id("src_vertex_id"), fallback).alias("src"),
        F.coalesce(long_id("dst_vertex_id"), fallback).alias("dst"),
        F.when(src_hit, F.col("from_user")).otherwise(F.lit(SENTINEL_NAME)).alias("src_name"),
        F.when(dst_hit, F.col("to_user")).otherwise(F.lit(SENTINEL_NAME)).alias("dst_name"),
    )


def endpoint_keys(edges: DataFrame) -> DataFrame:
    """Distinct edge end names with their 64-bit name key (the key is computed once per name)."""
    ends = edges.select(F.explode(F.array("from_user", "to_user")).alias("name")).distinct()
    return ends.select("name", name_key("name").alias("vertex_key"))


def key_resolution(edges: DataFrame, key_index: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Per distinct end name: its key, and the vertex of the key index that it attaches to (NULL when unknown).

    What edges mostly carry on is whether there is one (``hit``), whether the key is the
    reserved one, and the vertex's name if it is another (``other_name``). With ``users``
    there is also ``known``: whether a clean user has exactly this name.
    """
    keys = endpoint_keys(edges)
    entries = key_index.select(
        F.col("vertex_key").alias("_k"),
        F.col("vertex_id").alias("hit_id"),
        F.col("from_user").alias("hit_name"),
    )
    table = keys.join(entries, keys["vertex_key"] == entries["_k"], "left").select(
        F.col("name").alias("_lookup"),
        "vertex_key",
        "hit_id",
        F.col("hit_id").isNotNull().alias("hit"),
        (F.col("vertex_key") == F.lit(SENTINEL_KEY)).alias("reserved"),
        F.when(F.col("hit_name") != F.col("name"), F.col("hit_name")).alias("other_name"),
    )
    if users is not None:
        names = users.select(F.col("from_user").alias("_lookup"), F.lit(True).alias("known")).distinct()
        table = table.join(names, "_lookup", "left").fillna(False, ["known"])
    # Both ends are looked up in this table; it is written once to the
    # checkpoint folder so the names are hashed once, not once per end.
    return stored(table)


def resolve_endpoints_by_key(edges: DataFrame, key_index: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Both ends looked up by name key; a hit may carry another name that shares the key.

    Misses fall back to the index entry of the key of 'dummy'. The keys are
    computed on the distinct end names only and joined back by name. With ``users``,
    src_known and dst_known tell which ends are known by their exact name.
    """
    key_index = stored(key_index.select("vertex_key", "vertex_id", "from_user"))
    table = key_resolution(edges, key_index, users).withColumn("hit_id", short_id("hit_id"))
    fallback = key_index.where(F.col("vertex_key") == F.lit(SENTINEL_KEY))
    fallback_id = fallback.select("vertex_id").scalar()
    fallback_name = fallback.select("from_user").scalar()
    resolved = lookup_end(lookup_end(edges, table, "from_user", "src"), table, "to_user", "dst")
    return resolved.select(
        *EDGE_COLUMNS,
        F.coalesce(long_id("src_hit_id"), fallback_id).alias("src"),
        F.coalesce(long_id("dst_hit_id"), fallback_id).alias("dst"),
        F.when(F.col("src_hit"), F.coalesce("src_other_name", "from_user")).otherwise(fallback_name).alias("src_name"),
        F.when(F.col("dst_hit"), F.coalesce("dst_other_name", "to_user")).otherwise(fallback_name).alias("dst_name"),
        *[f"{end}_{c}" for end in ("src", "dst") for c in ("reserved", "hit", *(["known"] if users is not None else []))],
    )


def key_outcome(resolved: DataFrame) -> Column:
    """'kept' or the skip reason of an edge resolved by resolve_endpoints_by_key."""
    reason = skip_reason(
        F.col("src_reserved"),
        F.col("dst_reserved"),
        F.col("src_hit"),
        F.col("dst_hit"),
    )
    return F.coalesce(reason, F.lit("kept"))


def drop_dangling_edges_by_key(resolved: DataFrame) -> DataFrame:
    """Kept edges under key matching, with the names of the vertices each end attaches to."""
    return resolved.where(key_outcome(resolved) == "kept").select(*EDGE_COLUMNS, "src_name", "dst_name")


def skipped_edges_by_key(resolved: DataFrame) -> DataFrame:
    """Edges skipped under key matching, with their reason."""
    return resolved.select(*EDGE_COLUMNS, key_outcome(resolved).alias("reason")).where(F.col("reason") != "kept")
