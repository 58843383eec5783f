"""Removal of lines that an earlier document already has.

The hashes of all lines seen so far are kept in sorted runs. A new batch of
documents is merged against the runs to find which of its lines are new, and its
new lines become a run of their own. When a level holds enough runs they are
merged into one run of the next level, so there are never many to read, and each
hash is rewritten only a few times however many batches come.

Runs are bucketed and sorted by hash, so merging a batch against them moves only
the batch. Everything here is DataFrame and SQL functions.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphload.settings import remove_own_folder, scratch_path

#: Lines whose key is shorter are never removed.
MIN_CHARS = 10

_SPACES = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_KEY = ["hash", "more"]
_RUN = "hash long, more long, doc_id long"
_ROWS_A_BUCKET = 4_000_000


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(_SPACES))
    # lower() also changes letters beyond A-Z, but a text of single bytes has none.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))


@dataclass
class LineRuns:
    """The lines seen so far: each one's hash, and the first document that has it."""

    spark: SparkSession
    buckets: int
    merge_at: int = 3
    levels: list[list[tuple[str, str]]] = field(default_factory=list)

    def add(self, batch: DataFrame) -> None:
        """Add a batch of (hash, more, doc_id) rows. Lines of earlier batches keep their document."""
        new = batch.groupBy(*_KEY).agg(F.min("doc_id").alias("doc_id"))
        for table, _ in self._runs():
            new = new.join(self.spark.table(table), _KEY, "left_anti")
        self._write(new, 0)

    def all_lines(self) -> DataFrame:
        """Every line once. Read from the files rather than the bucketed tables, so
        that a join may split a line that very many documents have."""
        return reduce(DataFrame.unionByName, (self.spark.read.schema(_RUN).parquet(path) for _, path in self._runs()))

    def remove(self) -> None:
        for table, path in self._runs():
            self._drop(table, path)
        self.levels = []

    def _runs(self) -> list[tuple[str, str]]:
        return [run for level in self.levels for run in level]

    def _write(self, rows: DataFrame, level: int) -> None:
        table, path = f"graphload_lines_{uuid.uuid4().hex}", scratch_path(self.spark, "lines")
        rows.repartition(self.buckets, *_KEY).write.bucketBy(self.buckets, *_KEY).sortBy(*_KEY).option("path", path).saveAsTable(table)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append((table, path))
        if len(self.levels[level]) == self.merge_at:
            merged, self.levels[level] = self.levels[level], []
            self._write(reduce(DataFrame.unionByName, (self.spark.table(t) for t, _ in merged)), level + 1)
            for run in merged:
                self._drop(*run)

    def _drop(self, table: str, path: str) -> None:
        self.spark.sql(f"DROP TABLE {table}")
        remove_own_folder(self.spark, path)


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", batches: int = 6, min_chars: int = MIN_CHARS) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept``, the text without the lines that an earlier document has.

    Documents are taken in batches by ascending id. Lines are compared by
    ``line_key``; a line that two documents have stays, with all its repetitions,
    in the one with the smallest id. A null or empty text is one empty line. Null
    ids count as the smallest, and rows that share an id as one document. All rows
    and columns stay; columns of the three names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped", "kept")
    whole = F.coalesce(F.col(text), F.lit(""))
    order = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)).cast("long"))
    # The row goes along as one column, so its names can't clash with those used here.
    rows = docs.select(F.struct("*").alias("row"), order.alias("doc_id"), F.xxhash64(whole).alias("digest"), whole.alias("text"))

    path = scratch_path(spark, "line-keys")
    exploded = rows.select("doc_id", "digest", F.posexplode(F.split("text", "\n")).alias("line", "value"))
    keyed = exploded.select("doc_id", "digest", "line", line_key(F.col("value")).alias("key")).where(F.char_length("key") >= min_chars)
    keyed.select("doc_id", "digest", "line", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("more")).write.parquet(path)
    keys = spark.read.schema(f"{_RUN}, digest long, line int").parquet(path)

    shares = [k / batches for k in range(1, batches)]
    seen = keys.agg(F.percentile_approx("doc_id", shares), F.count(F.lit(1))).first()
    ends = sorted(set(seen[0] or []))
    runs = LineRuns(spark, max(int(spark.conf.get("spark.sql.shuffle.partitions")), seen[1] // _ROWS_A_BUCKET))
    for after, to in zip([None, *ends], [*ends, None], strict=True):
        batch = keys.where(F.lit(True) if after is None else F.col("doc_id") > after).where(F.lit(True) if to is None else F.col("doc_id") <= to)
        runs.add(batch)

    firsts = runs.all_lines().withColumnRenamed("doc_id", "first_id")
    late = keys.join(firsts, _KEY).where(F.col("first_id") < F.col("doc_id")).distinct()
    drops_path = scratch_path(spark, "line-drops")
    late.groupBy("doc_id", "digest").agg(F.sort_array(F.collect_set("line")).alias("drops")).write.parquet(drops_path)
    runs.remove()
    remove_own_folder(spark, path)

    joined = rows.join(spark.read.schema("doc_id long, digest long, drops array<int>").parquet(drops_path), ["doc_id", "digest"], "left")
    lines = joined.select("row", "text", F.coalesce("drops", F.array().cast("array<int>")).alias("drops"), F.split("text", "\n").alias("lines"))
    edges = lines.withColumn("edges", F.concat(F.array(F.lit(-1)), "drops", F.array(F.size("lines"))))
    stretches = F.transform(F.sequence(F.lit(0), F.size("drops")), lambda k: F.slice("lines", F.get("edges", k) + 2, F.get("edges", k + 1) - F.get("edges", k) - 1))
    kept = F.when(F.size("drops") == 0, F.col("text")).otherwise(F.array_join(F.flatten(stretches), "\n"))
    return edges.select("row.*", F.size("lines").cast("long").alias("n_lines"), F.size("drops").cast("long").alias("n_dropped"), kept.alias("kept"))
