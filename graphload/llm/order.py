"""Places of rows in one global order, without a task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphload.settings import scratch_path

_ROW_BITS = 33  # Spark numbers the rows of a partition in so many bits, below the partition's number
_BEFORE = (Window.unboundedPreceding, -1)


def in_order(rows: DataFrame, *order: Column | str, size: str | None = None) -> DataFrame:
    """The rows with ``at``, the number of rows before each; with ``size``, the sum of that column over those.

    Ranges of the order are sorted and written on their own, so a value that very
    many rows have spreads over several tasks if a later column of ``order`` tells
    them apart. Each file is a stretch of the order. Rows that agree in all of
    ``order`` come in any.
    """
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, "ordered")
    numbered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id())
    numbered.write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(numbered.schema).parquet(path).withColumn("_part", F.shiftright("_row", _ROW_BITS))
    weight, within = F.lit(1), F.col("_row").bitwiseAND((1 << _ROW_BITS) - 1)
    if size:
        weight, within = F.col(size), F.coalesce(F.sum(size).over(Window.partitionBy("_part").orderBy("_row").rowsBetween(*_BEFORE)), F.lit(0))
    # One row for each partition, however many rows those have.
    parts = stored.groupBy("_part").agg(F.sum(weight).alias("_size"))
    offsets = parts.select("_part", F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(*_BEFORE)), F.lit(0)).alias("_offset"))
    return stored.withColumn("_within", within).join(F.broadcast(offsets), "_part").select(*rows.columns, (F.col("_offset") + F.col("_within")).alias("at"))
