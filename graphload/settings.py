"""Where the library keeps what it writes.

Lineage cuts go to the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``). Stored graph tables default to a folder
under the session's warehouse (``spark.sql.warehouse.dir``), unless
``spark.graphload.root`` names another shared folder. Nothing is ever placed
in a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

ROOT_CONF = "spark.graphload.root"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder; set from the warehouse only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        _refuse_local_default(spark, "spark.checkpoint.dir")
        configured = graph_root(spark).rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def graph_root(spark: SparkSession) -> str:
    """Shared folder under which jobs store their graph tables by default."""
    root = spark.conf.get(ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    _refuse_local_default(spark, ROOT_CONF)
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/graphload"


def _refuse_local_default(spark: SparkSession, wanted: str) -> None:
    """On a cluster, Spark's own default for the warehouse is a folder that other machines don't see."""
    local_run = spark.sparkContext.master.split("[")[0] == "local"
    chosen = "spark.sql.warehouse.dir" in dict(spark.sparkContext.getConf().getAll())
    if not local_run and not chosen and spark.conf.get("spark.sql.warehouse.dir").startswith("file:"):
        raise ValueError(f"set {wanted} or spark.sql.warehouse.dir to a folder that all machines share")


def job_target(spark: SparkSession, job: str, source: str) -> str:
    """Default target folder of a job over one input folder: stable across reruns."""
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{graph_root(spark)}/{job}/{tag}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one run's intermediate table."""
    return f"{checkpoint_dir(spark).rstrip('/')}/graphload-{name}-{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller created earlier in the same run (staging only)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


#: Lets Spark delete a query's shuffle files when it ends, not when the driver happens to collect garbage.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _configured(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """The session has these settings inside the block, and its own again afterwards."""
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffles_deleted(spark: SparkSession) -> AbstractContextManager[None]:
    """What the writes in this block shuffle is deleted as each of them ends."""
    return _configured(spark, {_SHUFFLE_CLEANUP: "true"})


def hot_keys_split(spark: SparkSession) -> AbstractContextManager[None]:
    """Joins in this block split what exceeds the usual task by a quarter, not only what is five times as large.

    For joins whose rows are sorted, so that a hot key takes no more memory than others.
    """
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    skew = "spark.sql.adaptive.skewJoin.skewedPartition"
    return _configured(spark, {f"{skew}Factor": "1.25", f"{skew}ThresholdInBytes": size})


def write_once(df: DataFrame, path: str) -> None:
    """Write a new Parquet folder, well compressed."""
    with shuffles_deleted(df.sparkSession):
        df.write.parquet(path, compression="zstd")


def materialise(df: DataFrame) -> DataFrame:
    """Rows written once to the shared checkpoint folder, with their lineage cut.

    A lookup table that several joins read is computed once. As no aggregate
    stands above it any more, adaptive execution can split a key that very many
    rows on the other side have.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, instead_of: DataFrame | None = None) -> DataFrame:
    """Rows written to the shared folder as a table and read again: lookup tables, and the state of iterative jobs.

    Unlike a checkpoint the table is compressed, and it forgets what Spark has inferred
    about its rows, which would grow with every round of joins. ``instead_of`` is an
    earlier result of this function that nothing reads any more; its files are deleted.
    """
    path = scratch_path(df.sparkSession, "round")
    write_once(df, path)
    if instead_of is not None:
        remove_own_folder(df.sparkSession, instead_of.stored_in)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_in = path
    return table
