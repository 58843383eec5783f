"""Column names, Spark types and reserved values of the social-graph load.

A user row becomes a vertex; an interaction row becomes a directed edge.
Every step of the library works on these fixed schemas, bound by column name.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import types as T

USER_COLUMNS = ("from_user", "os", "dev_type", "reg_time", "no_h2h", "no_tl")
USER_COUNTERS = ("no_h2h", "no_tl")
USER_STRINGS = ("os", "dev_type")

EDGE_COLUMNS = ("from_user", "to_user", "no_h2h", "no_likes", "no_cbg")
EDGE_COUNTERS = ("no_h2h", "no_likes", "no_cbg")

CLEAN_USER_SCHEMA = T.StructType(
    [
        T.StructField("from_user", T.StringType(), False),
        T.StructField("os", T.StringType(), False),
        T.StructField("dev_type", T.StringType(), False),
        T.StructField("reg_time", T.LongType(), False),
        T.StructField("no_h2h", T.LongType(), False),
        T.StructField("no_tl", T.LongType(), False),
    ]
)

CLEAN_EDGE_SCHEMA = T.StructType(
    [
        T.StructField("from_user", T.StringType(), False),
        T.StructField("to_user", T.StringType(), False),
        T.StructField("no_h2h", T.LongType(), False),
        T.StructField("no_likes", T.LongType(), False),
        T.StructField("no_cbg", T.LongType(), False),
    ]
)

# Stored vertex table graph_user, in this column order.
VERTEX_COLUMNS = (
    "vertex_id",
    "vertex_key",
    "from_user",
    "os",
    "dev_type",
    "reg_time",
    "no_h2h",
    "no_tl",
)
# Stored edge table graph_edge, in this column order.
EDGE_TABLE_COLUMNS = (
    "src",
    "dst",
    "label",
    "from_user",
    "to_user",
    "no_h2h",
    "no_likes",
    "no_cbg",
)
SKIPPED_COLUMNS = EDGE_COLUMNS + ("reason",)

VERTEX_TABLE = "graph_user"
EDGE_TABLE = "graph_edge"
SKIPPED_TABLE = "graph_edge_skipped"
EDGE_LABEL = "graph_edge"

# The reserved "not found" user that the load stores once: name, os and device
# type are 'dummy'; registration time and both counters are 123.
SENTINEL_NAME = "dummy"
SENTINEL_ROW = ("dummy", "dummy", "dummy", 123, 123, 123)

# Skip reasons, in the order in which they are tested (first match wins).
REASON_RESERVED = "reserved_name"
REASON_MISSING_BOTH = "missing_both"
REASON_MISSING_SOURCE = "missing_source"
REASON_MISSING_TARGET = "missing_target"


def row_fingerprint(values: tuple) -> str:
    """Python twin of the vertex id digest: md5 of the six values as a JSON object."""
    doc = json.dumps(dict(zip(USER_COLUMNS, values)), separators=(",", ":"), ensure_ascii=False)
    return hashlib.md5(doc.encode("utf-8")).hexdigest()


# The sentinel's vertex id: the digest of its row with copy number 0. Real rows
# are numbered from 1, so no real vertex can take this id.
SENTINEL_VERTEX_ID = row_fingerprint(SENTINEL_ROW) + ":0"
