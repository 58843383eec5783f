"""Where the corpus jobs find their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def keep_batches_small(spark: SparkSession) -> None:
    """Let Spark hand texts to Python in batches of 8 MB at most, from now on in this session.

    Spark's own limits are made for short rows. Each batch is held several times
    over, by the executor and by Python, so with long texts they take hundreds of
    megabytes a task. A lower setting is left as it is.
    """
    current = spark.conf.get(_BATCH_SETTING)
    if not current.rstrip("bB").isdigit() or int(current.rstrip("bB")) > _BATCH_BYTES or int(current.rstrip("bB")) <= 0:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
