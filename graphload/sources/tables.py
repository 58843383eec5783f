"""Reading the raw user and interaction tables.

A source is a catalog table name (``db.table``), a path to a Parquet file or
folder, or an existing DataFrame. Columns are bound by name and checked
against the fixed schemas before any data is read, so a missing column or a
counter that is not an integer fails at once instead of yielding an empty or
shifted result. Only the needed columns are selected, which lets the Parquet
scan prune the rest.
"""

from __future__ import annotations

import os
from typing import Union

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphload.schema import EDGE_COUNTERS, USER_COUNTERS

Source = Union[str, DataFrame]

_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TIME_TYPES = (T.StringType, T.TimestampType, T.TimestampNTZType, T.DateType)


class SchemaMismatch(ValueError):
    """A source lacks a required column or holds one of an incompatible type."""


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """DataFrame of a catalog table, a Parquet path, or the DataFrame itself."""
    if isinstance(source, DataFrame):
        return source
    if "/" in source or source.endswith(".parquet") or os.path.exists(source):
        return spark.read.parquet(source)
    return spark.table(source)


def _field(df: DataFrame, name: str) -> T.StructField:
    fields = {f.name: f for f in df.schema.fields}
    if name not in fields:
        raise SchemaMismatch(f"source lacks column {name!r}; it has {sorted(fields)}")
    return fields[name]


def _bind(df: DataFrame, strings: tuple[str, ...], counters: tuple[str, ...], time_col: str | None) -> list:
    cols = []
    for name in strings:
        field = _field(df, name)
        if not isinstance(field.dataType, T.StringType):
            raise SchemaMismatch(f"column {name!r} must be a string, not {field.dataType.simpleString()}")
        cols.append(F.col(name))
    if time_col is not None:
        field = _field(df, time_col)
        if not isinstance(field.dataType, _TIME_TYPES):
            raise SchemaMismatch(
                f"column {time_col!r} must be a string, timestamp or date, not {field.dataType.simpleString()}"
            )
        cols.append(F.col(time_col))
    for name in counters:
        field = _field(df, name)
        if not isinstance(field.dataType, _INTEGER_TYPES):
            raise SchemaMismatch(f"counter {name!r} must be an integer, not {field.dataType.simpleString()}")
        cols.append(F.col(name).cast(T.LongType()).alias(name))
    return cols


def scan_users(spark: SparkSession, source: Source) -> DataFrame:
    """Raw user rows: from_user, os, dev_type, reg_time (as stored), no_h2h, no_tl."""
    df = read_source(spark, source)
    return df.select(*_bind(df, ("from_user", "os", "dev_type"), USER_COUNTERS, "reg_time"))


def scan_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Raw interaction rows: from_user, to_user, no_h2h, no_likes, no_cbg."""
    df = read_source(spark, source)
    return df.select(*_bind(df, ("from_user", "to_user"), EDGE_COUNTERS, None))
