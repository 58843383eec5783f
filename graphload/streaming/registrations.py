"""Registrations by day, counted while user rows arrive out of time order.

A day is closed once the stream has seen a registration that is later than its end by a
given delay. Rows of a closed day are late: they still count, and are also kept in a
side table, each once. Every micro-batch stores its counts, its late rows and how far
the stream has come in places of its own, so one that runs again after a stop rewrites
them and nothing is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphload.functions.times import parsed_text_time
from graphload.operators.clean import filter_users
from graphload.sources.files import exists, read_text, write_text
from graphload.streaming.users import RAW_USER_DDL

_DAY = 86_400
_COUNTS = "day date, registrations bigint, late bigint"


def _day(seconds: Column) -> Column:
    """The calendar day (UTC) of an epoch time."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / _DAY).cast("int"))


def stream_registrations_by_day(
    spark: SparkSession,
    sources: Sequence[tuple[str, str | None]],
    target: str,
    delay_days: int = 30,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count all waiting rows; returns (day, registrations, late) over everything counted so far.

    ``sources`` are folders of user rows, each with a pattern for its files or None;
    they are read as one stream. Rows without a name don't count. Those whose time is
    missing or unreadable count for the day NULL and are never late.
    """
    def reader(folder: str, glob: str | None) -> DataFrame:
        own = spark.readStream.schema(RAW_USER_DDL)
        for option, value in (("maxFilesPerTrigger", files_per_batch), ("pathGlobFilter", glob)):
            own = own.option(option, value) if value else own
        return own.parquet(folder)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        # The note of the batch before says how far the stream had come; an attempt that runs again reads the same.
        newest = int(read_text(spark, f"{target}/progress/{batch_id - 1}") or 0)
        rows = filter_users(batch).withColumn("time", parsed_text_time(F.col("reg_time"))).persist()
        try:
            ends = (F.floor(F.col("time") / _DAY) + 1 + delay_days) * _DAY
            is_late = F.coalesce(ends <= newest, F.lit(False))
            rows.where(is_late).drop("time").write.mode("overwrite").parquet(f"{target}/late/batch={batch_id}")
            counts = rows.groupBy(_day(F.col("time")).alias("day")).agg(F.count(F.lit(1)).alias("registrations"), F.count_if(is_late).alias("late"))
            counts.write.mode("overwrite").parquet(f"{target}/counts/batch={batch_id}")
            seen = rows.agg(F.max("time")).first()[0]
        finally:
            rows.unpersist()
        write_text(spark, f"{target}/progress/{batch_id}", str(max(newest, seen or 0)))

    stream = reduce(DataFrame.unionByName, (reader(*s) for s in sources))
    query = stream.writeStream.foreachBatch(count_batch).option("checkpointLocation", f"{target}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    if not exists(spark, f"{target}/counts"):
        return spark.createDataFrame([], _COUNTS)
    stored = spark.read.schema(_COUNTS).parquet(f"{target}/counts")
    return stored.groupBy("day").agg(F.sum("registrations").alias("registrations"), F.sum("late").alias("late"))


def late_registrations(spark: SparkSession, target: str) -> DataFrame:
    """The rows that came after their day was closed, as they arrived."""
    return spark.read.schema(RAW_USER_DDL).parquet(f"{target}/late").select(*[c.split(" ")[0] for c in RAW_USER_DDL.split(", ")])
