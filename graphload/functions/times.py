"""Registration time as epoch seconds.

Rule: NULL gives 0. A text value counts only by its first 19 characters, which
must read exactly yyyy-MM-dd HH:mm:ss, zero padded and a valid calendar time
in the session time zone; anything after them (a fraction, ' +0530') is
ignored and everything else (junk, date only, unpadded, 'T' separated,
out-of-range fields) gives 0. A typed timestamp gives its whole seconds and a
typed date its midnight. All of it stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
# Shape that the first 19 characters must have before they are parsed.
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parsed_text_time(col: Column) -> Column:
    """Epoch seconds of a text time, or NULL when it does not follow the rule."""
    head = F.substring(col, 1, 19)
    ts = F.try_to_timestamp(head, F.lit(TIME_PATTERN))
    return F.when(head.rlike(TIME_SHAPE), F.unix_timestamp(ts))


def epoch_seconds(col_name: str, data_type: T.DataType) -> Column:
    """Epoch seconds of a registration time column of the given type; 0 when missing or unreadable."""
    col = F.col(col_name)
    if isinstance(data_type, T.StringType):
        value = parsed_text_time(col)
    elif isinstance(data_type, T.TimestampType):
        value = F.unix_timestamp(col)
    elif isinstance(data_type, T.TimestampNTZType):
        value = F.unix_timestamp(col.cast(T.TimestampType()))
    elif isinstance(data_type, T.DateType):
        value = F.unix_timestamp(col.cast(T.TimestampType()))
    else:
        raise TypeError(f"reg_time must be a string, timestamp or date, not {data_type.simpleString()}")
    return F.coalesce(value.cast(T.LongType()), F.lit(0).cast(T.LongType()))


def unreadable_time(col_name: str, data_type: T.DataType) -> Column:
    """True when a present registration time would be read as 0 by the rule, not because it is NULL."""
    col = F.col(col_name)
    if isinstance(data_type, T.StringType):
        return col.isNotNull() & parsed_text_time(col).isNull()
    return F.lit(False)
