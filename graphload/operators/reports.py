"""Audit reports over one load: skip reasons, key collisions, disagreements
between name and key matching, repeated registrations and unknown names.

All are aggregations whose partial stage runs before the shuffle; the name
key and the Unicode normal form are computed once per distinct name.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphload.functions.keys import name_key
from graphload.operators.edges import flag_ends, key_outcome, known_names, name_outcome
from graphload.operators.vertices import WINNER_ORDER
from graphload.schema import EDGE_COLUMNS, USER_COLUMNS


def _both_outcomes(users: DataFrame, resolved_by_key: DataFrame) -> DataFrame:
    """The edges' own columns, the names that key matching attaches, and both outcomes.

    Edges are looked up among the users' names only if their resolution doesn't tell yet which ends are known.
    """
    known = [c for c in ("src_known", "dst_known") if c in resolved_by_key.columns]
    by_key = resolved_by_key.select(
        *EDGE_COLUMNS,
        key_outcome(resolved_by_key).alias("key_outcome"),
        F.col("src_name").alias("key_src_name"),
        F.col("dst_name").alias("key_dst_name"),
        *known,
    )
    flagged = by_key if known else flag_ends(by_key, known_names(users))
    return flagged.select("*", name_outcome(flagged).alias("name_outcome"))


def skip_reason_summary(users: DataFrame, resolved_by_key: DataFrame) -> DataFrame:
    """Skipped edges per (match, reason) under both matchings, from one pass over the edges."""
    outcomes = F.explode(
        F.array(
            F.struct(F.lit("name").alias("match"), F.col("name_outcome").alias("reason")),
            F.struct(F.lit("key").alias("match"), F.col("key_outcome").alias("reason")),
        )
    )
    tagged = _both_outcomes(users, resolved_by_key).select(outcomes.alias("o")).select("o.*")
    return tagged.where("reason != 'kept'").groupBy("match", "reason").agg(F.count(F.lit(1)).alias("edges"))


def key_collisions(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Name keys held by two or more distinct names among users and edge ends.

    Keys are computed per distinct name; only keys with several names are
    gathered into arrays, so each array holds just the colliding names.
    """
    registered = users.select(F.col("from_user").alias("name"), F.lit(True).alias("registered"))
    ends = edges.select(F.explode(F.array("from_user", "to_user")).alias("name"), F.lit(False).alias("registered"))
    names = (
        registered.unionAll(ends)
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.max("registered").alias("registered"))
        .withColumn("vertex_key", name_key("name"))
    )
    shared = names.groupBy("vertex_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("vertex_key")
    colliding = names.join(shared, "vertex_key", "left_semi")
    grouped = colliding.groupBy("vertex_key").agg(
        F.sort_array(F.collect_list("name")).alias("names"),
        F.sort_array(F.collect_list(F.when(F.col("registered"), F.col("name")))).alias("registered"),
    )
    return grouped.select("vertex_key", "names", "registered")


def match_mode_diff(users: DataFrame, resolved_by_key: DataFrame) -> DataFrame:
    """Clean edges whose outcome differs between name and key matching, or that key matching
    keeps but attaches to a different name.

    ``resolved_by_key`` is resolve_endpoints_by_key over the clean edges. The
    outcome by name is added to each of its rows, so no edges are joined to edges.
    """
    both = _both_outcomes(users, resolved_by_key)
    differs = (F.col("name_outcome") != F.col("key_outcome")) | (
        (F.col("key_outcome") == "kept")
        & ((F.col("key_src_name") != F.col("from_user")) | (F.col("key_dst_name") != F.col("to_user")))
    )
    return both.where(differs).select(
        *EDGE_COLUMNS, "name_outcome", "key_outcome", "key_src_name", "key_dst_name"
    )


def duplicate_user_report(users: DataFrame) -> DataFrame:
    """Names with two or more clean rows: row counts and the winning registration."""
    per_row = users.groupBy(*USER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    best = F.max(F.struct(*[F.col(c) for c in WINNER_ORDER])).alias("w")
    grouped = per_row.groupBy("from_user").agg(
        F.sum("copies").alias("user_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        best,
    )
    return grouped.where(F.col("user_rows") > 1).select(
        "from_user",
        F.col("user_rows").cast("long"),
        F.col("distinct_rows").cast("long"),
        F.col("w.reg_time").alias("winner_reg_time"),
        F.col("w.os").alias("winner_os"),
        F.col("w.dev_type").alias("winner_dev_type"),
    )


def _loose_forms(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip().lower()))


_loose_form_udf = F.pandas_udf(_loose_forms, T.StringType())


def loose_form(col: Column) -> Column:
    """Name trimmed of white space, lower-cased and in Unicode NFC form (for near-copy checks)."""
    return _loose_form_udf(col)


def unknown_endpoint_names(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Edge end names that no clean user registers, with usage counts and a near-copy flag."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("from_user").alias("name"), F.lit(1).alias("s"), F.lit(0).alias("t")),
                F.struct(F.col("to_user").alias("name"), F.lit(0).alias("s"), F.lit(1).alias("t")),
            )
        ).alias("e")
    )
    usage = ends.groupBy(F.col("e.name").alias("name")).agg(
        F.sum("e.s").cast("long").alias("as_source"), F.sum("e.t").cast("long").alias("as_target")
    )
    user_names = users.select(F.col("from_user").alias("name")).distinct()
    unknown = usage.join(user_names, "name", "left_anti")
    known_forms = user_names.select(loose_form(F.col("name")).alias("form")).distinct().withColumn("near", F.lit(True))
    with_form = unknown.withColumn("form", loose_form(F.col("name")))
    flagged = with_form.join(known_forms, "form", "left")
    return flagged.select(
        "name", "as_source", "as_target", F.coalesce(F.col("near"), F.lit(False)).alias("near_known")
    )
