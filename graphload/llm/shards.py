"""Shards of a corpus along a Hilbert curve through its metadata.

Each metadata column is cut into levels that hold about equally many documents,
so a document's levels are a cell of a grid. The Hilbert curve visits all cells of
the grid, each next to the one before. Documents are sorted by their place on it
and cut into runs of equal length. So a run, and each file in it, covers a small
range of every column at once, and a reader who filters by any of them skips most files.

Everything here is DataFrame and SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphload.llm.order import in_order

DIMENSIONS = ("source", "lang", "n_chars")

#: Levels of a column, as a power of two.
LEVEL_BITS = 5


def curve_steps(dims: int) -> list[int]:
    """How the curve goes on from each of its orientations through each corner of a cube.

    The curve in a cube is the same in all its halved cubes, only turned. An entry
    holds the number of the halved cube on the curve and, above it, the orientation
    there (after Hamilton, "Compact Hilbert Indices", 2006). An orientation is the
    corner where the curve enters and the axis along which it leaves.
    """
    corners = 1 << dims

    def gray(n: int) -> int:
        return n ^ (n >> 1)

    def turn(bits: int, by: int) -> int:
        by %= dims
        return ((bits << by) | (bits >> (dims - by))) & (corners - 1)

    def trailing_ones(n: int) -> int:
        return ((n + 1) & ~n).bit_length() - 1

    number = {gray(n): n for n in range(corners)}
    steps = []
    for entry in range(corners):
        for axis in range(dims):
            for corner in range(corners):
                n = number[turn(corner ^ entry, -axis - 1)]
                inner_entry = gray(2 * ((n - 1) // 2)) if n else 0
                inner_axis = trailing_ones(n - 1 + n % 2) if n else 0
                orientation = (entry ^ turn(inner_entry, axis + 1)) * dims + (axis + inner_axis + 1) % dims
                steps.append(orientation * corners + n)
    return steps


def curve_index(levels: Sequence[Column], bits: int = LEVEL_BITS) -> Column:
    """A cell's place on the Hilbert curve, from its level (of ``bits`` bits) in each dimension."""
    corners, steps = 1 << len(levels), F.lit(curve_steps(len(levels)))

    def go_on(seen: Column, bit: Column) -> Column:
        corner = sum((F.call_function("shiftright", x, bit).bitwiseAND(1) * (1 << d) for d, x in enumerate(levels)), F.lit(0))
        step = F.get(steps, seen["orientation"] * corners + corner)
        return F.struct((seen["index"] * corners + step % corners).cast("long").alias("index"), F.floor(step / corners).cast("int").alias("orientation"))

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("orientation"))
    return F.aggregate(F.lit([*range(bits - 1, -1, -1)]), start, go_on, lambda seen: seen["index"])


def level(column: str, starts: list) -> Column:
    """A value's level, given the smallest value of every level but the first. A null has the lowest."""
    if not starts:
        return F.lit(0)
    reached = F.filter(F.lit(starts), lambda start: start <= F.col(column))
    return F.when(F.col(column).isNull(), 0).otherwise(F.size(reached))


def level_starts(docs: DataFrame, column: str, bits: int = LEVEL_BITS) -> list:
    """The smallest value of every level but the first, so that levels hold about equally many rows."""
    counts = docs.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    before = in_order(counts, "value", size="n")
    total = before.agg(F.sum("n")).first()[0] or 1
    number = F.floor(F.col("at") * (1 << bits) / total)
    return [r["start"] for r in before.groupBy(number.alias("level")).agg(F.min("value").alias("start")).orderBy("level").collect()[1:]]


def assign_shards(docs: DataFrame, shards: int, dimensions: Sequence[str] = DIMENSIONS, doc_id: str = "doc_id", bits: int = LEVEL_BITS) -> DataFrame:
    """Add ``curve`` (place on the curve), ``shard`` (from 0) and ``slot`` (place in the shard, from 0).

    Shards differ by one document at most. Within a cell documents are in order of
    their id. A null in a dimension counts as its lowest level. Rows that agree in id
    and cell, such as repeated ones, are dealt in any order. All rows and columns
    stay; columns of the three names are replaced.
    """
    docs = docs.drop("curve", "shard", "slot")
    levels = [level(c, level_starts(docs, c, bits)) for c in dimensions]
    rows = docs.select(F.struct("*").alias("row"), curve_index(levels, bits).alias("curve"), F.col(doc_id).alias("id"))
    placed = in_order(rows, "curve", "id")
    total = max(1, placed.count())
    dealt = placed.withColumn("shard", F.expr(f"cast(at * {shards} div {total} as int)"))
    first = F.expr(f"(cast(shard as bigint) * {total} + {shards - 1}) div {shards}")
    return dealt.select("row.*", "curve", "shard", (F.col("at") - first).alias("slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a folder for each shard. The files keep the order along the curve, so their
    statistics bound every dimension."""
    assigned.write.partitionBy("shard").option("compression", "zstd").parquet(path)
