"""Cleaning and typing of raw user and interaction rows, and their quarantine reports.

All steps are narrow projections and filters: they add no shuffle, stay in
whole-stage code generation and let the NULL filters reach the Parquet scan.
Only NULL is rejected as a name; '' and 'dummy' are names, and nothing is
trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphload.functions.times import epoch_seconds, unreadable_time
from graphload.schema import EDGE_COLUMNS, EDGE_COUNTERS, USER_COLUMNS, USER_COUNTERS, USER_STRINGS


def _zero():
    return F.lit(0).cast(T.LongType())


def _replace(df: DataFrame, columns: tuple[str, ...], make) -> DataFrame:
    return df.select(*[make(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def filter_users(users: DataFrame) -> DataFrame:
    """User rows whose from_user is not NULL, unchanged."""
    return users.where(F.col("from_user").isNotNull())


def filter_edges(edges: DataFrame) -> DataFrame:
    """Interaction rows with both ends not NULL, unchanged."""
    return edges.where(F.col("from_user").isNotNull() & F.col("to_user").isNotNull())


def fill_user_strings(users: DataFrame) -> DataFrame:
    """NULL os and dev_type become ''."""
    return _replace(users, USER_STRINGS, lambda c: F.coalesce(F.col(c), F.lit("")))


def fill_user_counters(users: DataFrame) -> DataFrame:
    """NULL no_h2h and no_tl become 0."""
    return _replace(users, USER_COUNTERS, lambda c: F.coalesce(F.col(c).cast(T.LongType()), _zero()))


def fill_edge_counters(edges: DataFrame) -> DataFrame:
    """NULL no_h2h, no_likes and no_cbg become 0."""
    return _replace(edges, EDGE_COUNTERS, lambda c: F.coalesce(F.col(c).cast(T.LongType()), _zero()))


def reg_time_to_epoch(users: DataFrame) -> DataFrame:
    """reg_time as whole epoch seconds in the session time zone; 0 when missing or unreadable."""
    data_type = users.schema["reg_time"].dataType
    return _replace(users, ("reg_time",), lambda c: epoch_seconds(c, data_type))


def user_records(users: DataFrame) -> DataFrame:
    """Typed six-field user records: named rows only, defaults filled, reg_time in epoch seconds."""
    typed = reg_time_to_epoch(fill_user_counters(fill_user_strings(filter_users(users))))
    return typed.select(*USER_COLUMNS)


def edge_records(edges: DataFrame) -> DataFrame:
    """Typed five-field interaction records: both ends present, counters filled."""
    return fill_edge_counters(filter_edges(edges)).select(*EDGE_COLUMNS)


def validate_users(users: DataFrame) -> DataFrame:
    """Raw user rows the load drops (null_name) or whose registration time it cannot read."""
    data_type = users.schema["reg_time"].dataType
    issue = F.when(F.col("from_user").isNull(), F.lit("null_name")).when(
        unreadable_time("reg_time", data_type), F.lit("unparsable_reg_time")
    )
    return users.select(*USER_COLUMNS, issue.alias("issue")).where(F.col("issue").isNotNull())


def validate_edges(edges: DataFrame) -> DataFrame:
    """Raw interaction rows the load drops because an end is NULL, with which end."""
    src_missing = F.col("from_user").isNull()
    dst_missing = F.col("to_user").isNull()
    issue = (
        F.when(src_missing & dst_missing, F.lit("null_both"))
        .when(src_missing, F.lit("null_source"))
        .when(dst_missing, F.lit("null_target"))
    )
    return edges.where(src_missing | dst_missing).select(*EDGE_COLUMNS, issue.alias("issue"))
