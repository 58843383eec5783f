"""Continuous user merge: later user rows arrive as a stream of files and
update the current user table, one row per name, by latest registration.

A micro-batch stores its own winners, one row per name, in a folder of its own.
When no more files are waiting, all winners are merged into the current table,
which then gets a new version. So no micro-batch rewrites the table. The merge is
a maximum, so its order doesn't matter and merging a batch twice changes nothing:
whatever a stop leaves undone, the next run does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphload.operators.clean import user_records
from graphload.operators.vertices import latest_per_name
from graphload.schema import USER_COLUMNS
from graphload.sources.files import names_in, read_text, write_text
from graphload.sources.sinks import current_version, read_side_table, write_side_table
from graphload.sources.tables import Source, scan_users

RAW_USER_DDL = "from_user string, os string, dev_type string, reg_time string, no_h2h bigint, no_tl bigint"
USER_DDL = "from_user string, os string, dev_type string, reg_time bigint, no_h2h bigint, no_tl bigint"


def merge_waiting_batches(spark: SparkSession, start: Source, table_path: str, batches: str) -> None:
    """Merge the batches that aren't in the current table yet into a new version of it."""
    merged = int(read_text(spark, f"{batches}/merged") or -1)
    waiting = sorted(int(n.removeprefix("batch-")) for n in names_in(spark, batches) if n.startswith("batch-"))
    waiting = [k for k in waiting if k > merged]
    is_new = current_version(spark, table_path) is None
    if not waiting and not is_new:
        return
    rows = user_records(scan_users(spark, start)) if is_new else read_user_table(spark, table_path)
    if waiting:
        rows = rows.unionByName(spark.read.schema(USER_DDL).parquet(*[f"{batches}/batch-{k}" for k in waiting]))
    write_side_table(latest_per_name(rows).select(*USER_COLUMNS), table_path)
    if waiting:
        write_text(spark, f"{batches}/merged", str(waiting[-1]))


def read_user_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_side_table(spark, table_path, USER_DDL)


def stream_user_upserts(
    spark: SparkSession,
    start: Source,
    update_source: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Merge all waiting updates into the current table, which begins with ``start``; returns it.

    Files that the stream has read must not change; start with a new table and
    checkpoint if they do.
    """
    batches = f"{checkpoint.rstrip('/')}-batches"
    reader = spark.readStream.schema(RAW_USER_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = user_records(reader.parquet(update_source))

    def store_winners(batch: DataFrame, batch_id: int) -> None:
        latest_per_name(batch).write.mode("overwrite").parquet(f"{batches}/batch-{batch_id}")

    query = (
        stream.writeStream.foreachBatch(store_winners)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    merge_waiting_batches(spark, start, table_path, batches)
    return read_user_table(spark, table_path)
