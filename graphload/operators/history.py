"""Which registration of a user was current when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_VALUES = ("os", "dev_type", "no_h2h", "no_tl")
HISTORY_COLUMNS = ("from_user", "valid_from", "valid_to", *_VALUES)


def registration_history(users: DataFrame) -> DataFrame:
    """A row for each name and registration time, valid until the name's next one (or without end).

    Of several clean rows with one name and time the greatest by os, dev_type and the
    counters counts. Repeats are folded before a name's times are put in order, so
    a name has one row for each second at most.
    """
    best = F.max(F.struct(*_VALUES)).alias("best")
    rows = users.groupBy("from_user", F.col("reg_time").alias("valid_from")).agg(best)
    until = F.lead("valid_from").over(Window.partitionBy("from_user").orderBy("valid_from"))
    return rows.withColumn("valid_to", until).select("from_user", "valid_from", "valid_to", "best.*").select(*HISTORY_COLUMNS)


def registration_at(history: DataFrame, asked: DataFrame, time: str = "at") -> DataFrame:
    """``asked`` (from_user, a time in epoch seconds, any others) with the registration that was current then, as ``registration``.

    It is null before a name's first registration and for unknown names. Both tables are
    sorted together by name and time once, so no question meets more than one registration.
    """
    known = history.select("from_user", F.col("valid_from").alias("_time"), F.lit(0).alias("_asked"), F.struct(*HISTORY_COLUMNS[1:]).alias("registration"), F.lit(None).cast(asked.schema).alias("_row"))
    questions = asked.select("from_user", F.col(time).cast("long").alias("_time"), F.lit(1).alias("_asked"), F.lit(None).cast(known.schema["registration"].dataType).alias("registration"), F.struct("*").alias("_row"))
    latest = F.last("registration", ignorenulls=True).over(Window.partitionBy("from_user").orderBy("_time", "_asked").rowsBetween(Window.unboundedPreceding, 0))
    return known.unionByName(questions).withColumn("registration", latest).where("_asked = 1").select("_row.*", "registration")
