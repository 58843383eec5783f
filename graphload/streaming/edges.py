"""Continuous edge load: interactions arrive as a stream of files and are
resolved against the users of a stored vertex table.

Each micro-batch is cleaned, resolved by exact name, and stored in the edge table
and the table of skipped edges, each time in a folder of the batch's own. The
streaming checkpoint records progress; a batch that is processed again after a
stop rewrites exactly its own folders, so a restart neither loses nor repeats
rows. The names are looked up in an index that is built once for each run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphload.operators.clean import edge_records
from graphload.plans.load import name_lookup, resolve_for_load
from graphload.schema import EDGE_COLUMNS, EDGE_TABLE, SKIPPED_COLUMNS, SKIPPED_TABLE, VERTEX_TABLE
from graphload.sources.sinks import edge_table_rows, ensure_table, read_table, write_batch

RAW_EDGE_DDL = "from_user string, to_user string, no_h2h bigint, no_likes bigint, no_cbg bigint"


def stream_edge_load(
    spark: SparkSession,
    edge_source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Run the stream until every available file is processed; returns the edges of the edge table.

    ``target`` must already hold a vertex table (graph_user) from a load. Files that
    the stream has loaded must not change; start with a new target if they do.
    """
    reader = spark.readStream.schema(RAW_EDGE_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(edge_source)

    vertices = read_table(spark, target, VERTEX_TABLE)
    lookup = name_lookup(vertices)
    name = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]  # tells streams into one table apart
    for table in (EDGE_TABLE, SKIPPED_TABLE):
        ensure_table(spark, target, table)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        resolved = resolve_for_load(edge_records(batch), vertices, lookup=lookup).persist()
        try:
            write_batch(edge_table_rows(resolved.where("outcome = 'kept'")), target, EDGE_TABLE, f"{name}-{batch_id}")
            skipped = resolved.where("outcome != 'kept'").withColumn("reason", F.col("outcome"))
            write_batch(skipped.select(*SKIPPED_COLUMNS), target, SKIPPED_TABLE, f"{name}-{batch_id}")
        finally:
            resolved.unpersist()

    query = (
        stream.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_table(spark, target, EDGE_TABLE).select(*EDGE_COLUMNS)


def stream_skipped_edges(spark: SparkSession, target: str) -> DataFrame:
    return read_table(spark, target, SKIPPED_TABLE)
