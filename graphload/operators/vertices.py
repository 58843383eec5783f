"""Vertices: one per clean user row, a sentinel, and the lookup indexes.

Vertex ids are content addressed: ``<md5 of the six values>:<copy>``, where
copy numbers the exact repeats of a row from 1. Ids are therefore unique,
identical on reruns and independent of partitioning and row order, and they
are computed without ranking rows inside a name or key: the clean rows are
grouped by their full value tuple (map-side partial aggregation folds repeats
before the shuffle, so a row repeated a billion times costs one shuffle
record) and expanded back into their copies in bounded chunks.

The indexes pick one winning vertex per name (or per key) with a ``max`` over
a struct, which is algebraic: it pre-aggregates on the map side and never
gathers a hot name's rows into one buffer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphload.functions.keys import SENTINEL_KEY, name_key, row_digest
from graphload.schema import SENTINEL_ROW, SENTINEL_VERTEX_ID, USER_COLUMNS
from graphload.settings import checkpoint_dir

# Copies of one row are expanded in chunks of this many, so no single array
# grows with the number of repeats.
COPY_CHUNK = 4096

# Ordering of rows inside one name: the latest registration wins.
WINNER_ORDER = ("reg_time", "os", "dev_type", "no_h2h", "no_tl")
# Ordering of rows sharing one key (seq and the key index).
KEY_ORDER = ("reg_time", "from_user", "os", "dev_type", "no_h2h", "no_tl")


def distinct_user_rows(users: DataFrame) -> DataFrame:
    """Distinct clean user rows with their number of copies, name key and id digest."""
    grouped = users.groupBy(*USER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.select(
        *USER_COLUMNS,
        "copies",
        name_key("from_user").alias("vertex_key"),
        row_digest(*USER_COLUMNS).alias("digest"),
    )


def expand_copies(rows: DataFrame, count_col: str = "copies", out_col: str = "copy") -> DataFrame:
    """One row per copy, numbered 1..count, produced in chunks of COPY_CHUNK.

    A row with more copies is first turned into one small descriptor per chunk of
    them, and the descriptors are hash-spread over the partitions by (row,
    chunk), so the copies of a very large group of repeats are generated by
    many tasks instead of the one that counted the group. The spread shuffles
    one descriptor per such row and chunk, never the copies themselves. Rows
    whose copies fit one chunk stay where they are.
    """
    count = F.col(count_col)
    chunk = F.col("_chunk")
    by_chunk = rows.where(count > COPY_CHUNK).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((count - 1) / COPY_CHUNK).cast("long")))
    )
    spread = by_chunk.repartition(*[F.col(c) for c in rows.columns], chunk)
    first = chunk * COPY_CHUNK + 1
    last = F.least(count, (chunk + 1) * COPY_CHUNK)
    many = spread.withColumn(out_col, F.explode(F.sequence(first, last))).drop("_chunk")
    few = rows.where(count <= COPY_CHUNK).withColumn(out_col, F.explode(F.sequence(F.lit(1).cast("long"), count)))
    return few.unionByName(many)


def vertex_id(digest: Column, copy: Column) -> Column:
    return F.concat_ws(":", digest, copy.cast("string"))


def vertex_rows(users: DataFrame) -> DataFrame:
    """The stored vertex rows of clean users: vertex_id, vertex_key and the six values."""
    copies = expand_copies(distinct_user_rows(users))
    return copies.select(vertex_id(F.col("digest"), F.col("copy")).alias("vertex_id"), "vertex_key", *USER_COLUMNS)


def _running_counts(batches):
    """Per partition, in the partition's sorted order: running count of copies within each key.

    Rows arrive sorted by key and order columns; consecutive rows of one key
    form a run, and a run may continue across Arrow batches of the same
    partition. Emits the partition id, the row's position and the running count.
    """
    import numpy as np
    from pyspark import TaskContext

    pid = TaskContext.get().partitionId()
    carry_key, carry, position = None, 0, 0
    for pdf in batches:
        if pdf.empty:
            continue
        keys = pdf["vertex_key"].to_numpy()
        copies = pdf["copies"].to_numpy()
        starts = np.r_[True, keys[1:] != keys[:-1]]
        group = np.cumsum(starts) - 1
        running = np.cumsum(copies)
        before_group = (running - copies)[starts]
        local = running - before_group[group]
        if carry_key is not None and keys[0] == carry_key:
            local[group == 0] += carry
        carry_key, carry = keys[-1], int(local[-1])
        out = pdf.assign(pid=pid, pos=np.arange(position, position + len(pdf)), local_last=local)
        position += len(pdf)
        yield out


def _boundary_offsets(summary: list) -> list:
    """Copies of a partition's first key that lie in earlier partitions, for each partition.

    Range partitioning keeps each key in a contiguous run of partitions, so
    only the key at the start of a partition can continue from earlier ones.
    """
    offsets = []
    run_key, run_total = None, 0
    for row in sorted(summary, key=lambda r: r["pid"]):
        offset = run_total if row["first_key"] == run_key else 0
        if offset:
            offsets.append((row["pid"], row["first_key"], offset))
        if row["first_key"] == row["last_key"]:
            run_key, run_total = row["last_key"], offset + row["last_total"]
        else:
            run_key, run_total = row["last_key"], row["last_total"]
    return offsets


def assign_vertex_ids(users: DataFrame, partitions: int | None = None) -> DataFrame:
    """Clean user rows with vertex_id, vertex_key and seq, their rank among rows sharing the key.

    seq is an ordered rank inside each key, computed without gathering a key
    into one task: the distinct rows (repeats folded into a count) are range
    partitioned and sorted by (key, order), so a hot key spreads over several
    partitions; each partition keeps a running count per key; and the copies
    of a key that lie in earlier partitions are added as an offset. Only a
    partition's first key can continue from earlier partitions, so the offset
    table has at most one row per partition and is safe to broadcast.
    """
    spark = users.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["vertex_key", *KEY_ORDER]
    rows = distinct_user_rows(users)
    ranged = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    schema = T.StructType(
        rows.schema.fields
        + [
            T.StructField("pid", T.IntegerType()),
            T.StructField("pos", T.LongType()),
            T.StructField("local_last", T.LongType()),
        ]
    )
    counted = ranged.mapInPandas(_running_counts, schema)
    checkpoint_dir(spark)
    counted = counted.checkpoint(eager=True)
    summary = (
        counted.groupBy("pid")
        .agg(
            F.min_by("vertex_key", "pos").alias("first_key"),
            F.max_by("vertex_key", "pos").alias("last_key"),
            F.max_by("local_last", "pos").alias("last_total"),
        )
        .collect()
    )
    offsets = spark.createDataFrame(
        _boundary_offsets([r.asDict() for r in summary]), "o_pid int, o_key bigint, offset bigint"
    )
    joined = counted.join(
        F.broadcast(offsets),
        (counted["pid"] == offsets["o_pid"]) & (counted["vertex_key"] == offsets["o_key"]),
        "left",
    )
    last = F.col("local_last") + F.coalesce(F.col("offset"), F.lit(0).cast("long"))
    numbered = expand_copies(joined.withColumn("_last", last))
    seq = (F.col("_last") - F.col("copies") + F.col("copy")).cast(T.IntegerType())
    return numbered.select(
        vertex_id(F.col("digest"), F.col("copy")).alias("vertex_id"),
        "vertex_key",
        seq.alias("seq"),
        *USER_COLUMNS,
    )


def sentinel_vertex(like: DataFrame) -> DataFrame:
    """The single reserved 'dummy' vertex, with the columns of ``like``."""
    values = dict(zip(USER_COLUMNS, SENTINEL_ROW))
    fields = {
        "vertex_id": F.lit(SENTINEL_VERTEX_ID),
        "vertex_key": F.lit(SENTINEL_KEY).cast(T.LongType()),
        "seq": F.lit(0).cast(T.IntegerType()),
        **{c: F.lit(v).cast(like.schema[c].dataType) for c, v in values.items()},
    }
    one = like.sparkSession.range(1)
    return one.select(*[fields[c].alias(c) for c in like.columns])


def add_sentinel_vertex(vertices: DataFrame) -> DataFrame:
    """The vertex rows plus exactly one sentinel row, however the input is partitioned."""
    return vertices.unionByName(sentinel_vertex(vertices))


def is_sentinel(vertex_id_col: Column | None = None) -> Column:
    return (vertex_id_col if vertex_id_col is not None else F.col("vertex_id")) == F.lit(SENTINEL_VERTEX_ID)


def vertex_index(vertices: DataFrame) -> DataFrame:
    """One row per name: the vertex that receives the name's edges (latest registration wins).

    A real user named 'dummy' displaces the sentinel. Exactly equal rows are
    interchangeable; the larger id is taken so the choice is reproducible.
    """
    best = F.max(
        F.struct(
            (~is_sentinel()).alias("real"),
            *[F.col(c) for c in WINNER_ORDER],
            F.col("vertex_id"),
            F.col("vertex_key"),
        )
    ).alias("w")
    won = vertices.groupBy("from_user").agg(best)
    return won.select(
        "from_user",
        F.col("w.vertex_id").alias("vertex_id"),
        F.col("w.vertex_key").alias("vertex_key"),
        *[F.col(f"w.{c}").alias(c) for c in ("os", "dev_type", "reg_time", "no_h2h", "no_tl")],
    )


def name_index(users: DataFrame) -> DataFrame:
    """(from_user, vertex_id) of vertex_index, straight from the clean users.

    The winner's id follows from its distinct row and the number of copies, so
    neither the copies nor the name keys are computed.
    """
    rows = users.groupBy(*USER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    won = rows.groupBy("from_user").agg(F.max(F.struct(*WINNER_ORDER, "copies")).alias("w"))
    named = won.select("from_user", *[F.col(f"w.{c}").alias(c) for c in (*WINNER_ORDER, "copies")])
    # Of equal rows the greatest id wins, and ids are compared as text: 9 comes after 25.
    last = F.col("copies").cast("string")
    nines = F.repeat(F.lit("9"), F.length(last) - 1)
    ids = named.select("from_user", F.concat_ws(":", row_digest(*USER_COLUMNS), F.greatest(last, nines)).alias("vertex_id"))
    reserved = users.sparkSession.createDataFrame([(SENTINEL_ROW[0], SENTINEL_VERTEX_ID)], "from_user string, vertex_id string")
    is_user = F.col("vertex_id") != SENTINEL_VERTEX_ID
    both = ids.unionByName(reserved).groupBy("from_user").agg(F.max(F.struct(is_user.alias("real"), "vertex_id")).alias("w"))
    return both.select("from_user", "w.vertex_id")


def vertex_index_by_key(vertices: DataFrame) -> DataFrame:
    """One row per name key: the key's winning vertex, as a hash-keyed lookup keeps it.

    Colliding names share one entry; the greatest row by (reg_time,
    from_user, os, dev_type, no_h2h, no_tl) wins, and the sentinel wins the
    key of 'dummy' only when no clean user has that key.
    """
    best = F.max(
        F.struct(
            (~is_sentinel()).alias("real"),
            *[F.col(c) for c in KEY_ORDER],
            F.col("vertex_id"),
        )
    ).alias("w")
    won = vertices.groupBy("vertex_key").agg(best)
    return won.select(
        "vertex_key",
        F.col("w.vertex_id").alias("vertex_id"),
        *[F.col(f"w.{c}").alias(c) for c in ("from_user", "os", "dev_type", "reg_time", "no_h2h", "no_tl")],
    )


def latest_per_name(users: DataFrame) -> DataFrame:
    """One clean user row per name, the greatest by reg_time, os, dev_type, no_h2h, no_tl."""
    best = F.max(F.struct(*[F.col(c) for c in WINNER_ORDER])).alias("w")
    won = users.groupBy("from_user").agg(best)
    return won.select("from_user", *[F.col(f"w.{c}").alias(c) for c in WINNER_ORDER]).select(*USER_COLUMNS)


__all__ = [
    "add_sentinel_vertex",
    "assign_vertex_ids",
    "distinct_user_rows",
    "expand_copies",
    "is_sentinel",
    "latest_per_name",
    "name_index",
    "sentinel_vertex",
    "vertex_index",
    "vertex_index_by_key",
    "vertex_rows",
]
