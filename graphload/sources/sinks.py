"""Graph tables: the vertex table graph_user, the edge table graph_edge and the
side table of skipped edges, stored as Parquet under one target folder.

Writers bind by name: they select the table's columns in their fixed order, so
no value can land in another column. ``overwrite`` writes a new version folder,
and a table is its newest version that was written to the end. So a write that
fails, and one that runs while the table is being read, leaves the earlier
version readable. Earlier versions stay until somebody removes them. ``append``
adds files to the newest version, all at once when the job ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphload.operators.layout import cluster_for_write
from graphload.settings import hot_keys_split, write_once
from graphload.sources.files import exists, names_in, write_text
from graphload.schema import (
    EDGE_LABEL,
    EDGE_TABLE,
    EDGE_TABLE_COLUMNS,
    SKIPPED_COLUMNS,
    SKIPPED_TABLE,
    VERTEX_COLUMNS,
    VERTEX_TABLE,
)

MODES = ("overwrite", "append")

# Spark DDL of the three stored tables.
TABLE_DDL = {
    VERTEX_TABLE: "vertex_id string, vertex_key bigint, from_user string, os string, dev_type string, "
    "reg_time bigint, no_h2h bigint, no_tl bigint",
    EDGE_TABLE: "src string, dst string, label string, from_user string, to_user string, "
    "no_h2h bigint, no_likes bigint, no_cbg bigint",
    SKIPPED_TABLE: "from_user string, to_user string, no_h2h bigint, no_likes bigint, no_cbg bigint, reason string",
}


def table_path(target: str, table: str) -> str:
    return f"{target.rstrip('/')}/{table}"


def _versions(spark: SparkSession, path: str) -> list[str]:
    return sorted(n for n in names_in(spark, path) if n.startswith("version-"))


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of a table's newest complete version. Spark marks a folder when all of it is written."""
    for name in reversed(_versions(spark, path)):
        if exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    return None


def version_number(spark: SparkSession, target: str, table: str) -> int | None:
    """The number of a graph table's current version; None if there is none."""
    current = current_version(spark, table_path(target, table))
    return current and int(current.rpartition("-")[2])


def _write(df: DataFrame, path: str, mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    spark = df.sparkSession
    current = current_version(spark, path)
    if mode == "append" and current:
        df.write.mode("append").parquet(current)
        return
    last = max((int(n.removeprefix("version-")) for n in _versions(spark, path)), default=0)
    write_once(df, f"{path}/version-{last + 1:08d}")


def read_side_table(spark: SparkSession, path: str, schema, version: int | None = None) -> DataFrame:
    """A stored table's version of that number, or its newest complete one."""
    current = f"{path}/version-{version:08d}" if version else current_version(spark, path)
    if current is None:
        raise FileNotFoundError(f"there is no complete table in {path}")
    # Streams keep their batches in folders of their own inside the version.
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(current)


def read_table(spark: SparkSession, target: str, table: str, version: int | None = None) -> DataFrame:
    """A stored graph table, read back with its fixed schema; the current version unless a number is given."""
    return read_side_table(spark, table_path(target, table), TABLE_DDL[table], version)


def table_exists(spark: SparkSession, target: str, table: str) -> bool:
    return current_version(spark, table_path(target, table)) is not None


def phase_path(target: str, phase: str) -> str:
    """Where a load notes which inputs a finished phase was built from."""
    return f"{target.rstrip('/')}/_load_state/{phase}"


def _void_notes(spark: SparkSession, target: str) -> None:
    """Added rows make the graph differ from what a load left, so a later load must not take it for its own."""
    for phase in ("vertices", "edges"):
        if exists(spark, phase_path(target, phase)):
            write_text(spark, phase_path(target, phase), "changed")


def _write_graph_table(df: DataFrame, target: str, table: str, mode: str) -> DataFrame:
    spark = df.sparkSession
    if mode == "append":
        _void_notes(spark, target)
    _write(df, table_path(target, table), mode)
    return read_table(spark, target, table)


def write_vertices(vertices: DataFrame, target: str, mode: str = "overwrite") -> DataFrame:
    """Store vertex rows in graph_user and return what the table then holds."""
    return _write_graph_table(vertices.select(*VERTEX_COLUMNS), target, VERTEX_TABLE, mode)


def edge_table_rows(edges: DataFrame) -> DataFrame:
    """Edge rows in the stored order, labelled graph_edge."""
    return edges.withColumn("label", F.lit(EDGE_LABEL)).select(*EDGE_TABLE_COLUMNS)


def write_edges(
    edges: DataFrame, target: str, mode: str = "overwrite", cluster: bool = False, by_sender: bool = False
) -> DataFrame:
    """Store kept edges in graph_edge and return what the table then holds.

    With ``cluster`` each sender's edges are contiguous within a file. ``by_sender``
    tells that a join on the sender has dealt them, so they need no shuffle for that.
    """
    rows = edge_table_rows(edges)
    if not (cluster and by_sender):
        return _write_graph_table(cluster_for_write(rows) if cluster else rows, target, EDGE_TABLE, mode)
    with hot_keys_split(edges.sparkSession):
        return _write_graph_table(cluster_for_write(rows, by_sender), target, EDGE_TABLE, mode)


def write_skipped(skipped: DataFrame, target: str, mode: str = "overwrite") -> DataFrame:
    """Store skipped edges with their reason and return what the side table then holds."""
    return _write_graph_table(skipped.select(*SKIPPED_COLUMNS), target, SKIPPED_TABLE, mode)


def write_side_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Store any report (such as a quarantine) and return it read back."""
    _write(df, path, mode)
    return read_side_table(df.sparkSession, path, df.schema)


def ensure_table(spark: SparkSession, target: str, table: str) -> None:
    """Store an empty table if there is none."""
    if not table_exists(spark, target, table):
        _write(spark.createDataFrame([], TABLE_DDL[table]), table_path(target, table), "overwrite")


def write_batch(df: DataFrame, target: str, table: str, name: str) -> None:
    """Store a stream's batch in the table, in place of what an earlier attempt at it has left."""
    current = current_version(df.sparkSession, table_path(target, table))
    df.write.mode("overwrite").parquet(f"{current}/batch-{name}")


def add_batch(df: DataFrame, target: str, table: str, name: str) -> None:
    """Add a named batch to a loaded graph's table. Adding it again replaces it, until the table is overwritten."""
    _void_notes(df.sparkSession, target)
    write_batch(df, target, table, name)


def create_graph_tables(spark: SparkSession, target: str, database: str | None = None) -> DataFrame:
    """Register the three graph tables in the catalog over their newest versions.

    A table that has no rows yet is stored empty first. Run it again after an
    overwrite to move the catalog on. Returns one row per (table, column, type).
    """
    prefix = f"{database}." if database else ""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table, ddl in TABLE_DDL.items():
        ensure_table(spark, target, table)
        current = current_version(spark, table_path(target, table))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {prefix}{table} ({ddl}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION '{current}'"
        )
        spark.sql(f"ALTER TABLE {prefix}{table} SET LOCATION '{current}'")
    declared = [
        (table, col.split(" ")[0], col.split(" ")[1])
        for table, ddl in TABLE_DDL.items()
        for col in (c.strip() for c in ddl.split(","))
    ]
    return spark.createDataFrame(declared, "table_name string, column_name string, data_type string")
