"""True row counts of one load, computed in a single aggregation.

Users and resolved edges are tagged and unioned into one narrow stream of
flags, so all eight counts come from one aggregate (partial on every task)
instead of eight separate jobs or a join of one-row results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphload.operators.clean import edge_records, user_records
from graphload.operators.edges import flag_ends, known_names, name_outcome
from graphload.schema import SENTINEL_NAME


def load_counts(raw_users: DataFrame, raw_edges: DataFrame) -> DataFrame:
    """One row: raw_users, clean_users, vertices, index_rows, raw_edges, clean_edges, kept_edges, skipped_edges."""
    users = user_records(raw_users)
    clean = edge_records(raw_edges)
    flagged = flag_ends(clean, known_names(users))
    outcome = flagged.select(name_outcome(flagged).alias("o"))

    user_flags = raw_users.select(
        F.lit("u").alias("t"),
        F.col("from_user").alias("name"),
        F.lit(None).cast("string").alias("o"),
    )
    edge_flags = raw_edges.select(F.lit("e").alias("t"), F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("o"))
    resolved_flags = outcome.select(F.lit("r").alias("t"), F.lit(None).cast("string").alias("name"), "o")
    names = users.select("from_user").distinct().select(
        F.lit("n").alias("t"), F.col("from_user").alias("name"), F.lit(None).cast("string").alias("o")
    )
    tagged = user_flags.unionAll(edge_flags).unionAll(resolved_flags).unionAll(names)
    t = F.col("t")
    counts = tagged.agg(
        F.count_if(t == "u").alias("raw_users"),
        F.count_if((t == "u") & F.col("name").isNotNull()).alias("clean_users"),
        F.count_if(t == "n").alias("names"),
        F.count_if((t == "n") & (F.col("name") == SENTINEL_NAME)).alias("real_dummy"),
        F.count_if(t == "e").alias("raw_edges"),
        F.count_if(t == "r").alias("clean_edges"),
        F.count_if((t == "r") & (F.col("o") == "kept")).alias("kept_edges"),
        F.count_if((t == "r") & (F.col("o") != "kept")).alias("skipped_edges"),
    )
    return counts.select(
        F.col("raw_users").cast("long"),
        F.col("clean_users").cast("long"),
        (F.col("clean_users") + 1).cast("long").alias("vertices"),
        (F.col("names") + F.when(F.col("real_dummy") > 0, 0).otherwise(1)).cast("long").alias("index_rows"),
        F.col("raw_edges").cast("long"),
        F.col("clean_edges").cast("long"),
        F.col("kept_edges").cast("long"),
        F.col("skipped_edges").cast("long"),
    )
