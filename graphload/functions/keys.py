"""The 64-bit name key and the vertex id digest.

The name key is the 64-bit string hash that hash-keyed lookups of users use:
start at 1125899906842597 and, for each UTF-16 code unit u of the name,
set h = 31 * h + u, wrapping as a signed 64-bit integer. Different names can
share a key (for example 'Aa' and 'BB'), which is why the load matches by
exact name by default and keeps key matching only as an option.

Spark has no built-in for this fold, and ANSI arithmetic refuses to wrap, so
the key is an Arrow-batched pandas UDF. Inside a batch it is fully vectorised
with NumPy: the value equals seed * 31^n + sum(u_i * 31^(n-1-i)) modulo 2^64,
so every code unit is weighted by a power of 31 and per-name sums are taken
from one cumulative sum. Callers apply it to distinct names, never to every
edge row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Initial value of the name hash.
KEY_SEED = 1125899906842597
# Multiplier of the name hash.
KEY_MULTIPLIER = 31


def _powers(n: int) -> np.ndarray:
    powers = np.full(n + 1, KEY_MULTIPLIER, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def name_keys(names: pd.Series) -> pd.Series:
    """Name keys of a pandas Series of strings; None stays None."""
    present = names.notna().to_numpy()
    out = pd.Series(pd.array([None] * len(names), dtype="Int64"), index=names.index)
    if not present.any():
        return out
    encoded = [s.encode("utf-16-le") for s in names[present]]
    units_per_name = np.fromiter((len(b) // 2 for b in encoded), dtype=np.int64, count=len(encoded))
    units = np.frombuffer(b"".join(encoded), dtype="<u2").astype(np.uint64)
    powers = _powers(int(units_per_name.max()) if len(units_per_name) else 0)
    ends = np.cumsum(units_per_name)
    starts = ends - units_per_name
    # Position of every code unit inside its own name.
    owner = np.repeat(np.arange(len(encoded)), units_per_name)
    position = np.arange(len(units), dtype=np.int64) - starts[owner]
    exponent = units_per_name[owner] - 1 - position
    with np.errstate(over="ignore"):
        weighted = units * powers[exponent]
        running = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(weighted, dtype=np.uint64)])
        folded = running[ends] - running[starts]
        keys = np.uint64(KEY_SEED) * powers[units_per_name] + folded
    out[present] = keys.view(np.int64)
    return out


_name_key_udf = F.pandas_udf(name_keys, T.LongType())


def name_key(col: Column | str) -> Column:
    """Column expression: the 64-bit name key of a string column."""
    return _name_key_udf(F.col(col) if isinstance(col, str) else col)


def name_key_py(name: str) -> int:
    """The key of one name, folded in plain Python (used to check the vectorised version)."""
    h = KEY_SEED
    data = name.encode("utf-16-le")
    for i in range(0, len(data), 2):
        h = (h * KEY_MULTIPLIER + int.from_bytes(data[i : i + 2], "little")) & 0xFFFFFFFFFFFFFFFF
    return h - (1 << 64) if h >= (1 << 63) else h


# Key of the reserved sentinel name 'dummy'.
SENTINEL_KEY = name_key_py("dummy")


def row_digest(*cols: str) -> Column:
    """md5 of the given columns written as a JSON object: the content part of a vertex id."""
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in cols])))


_REST = 1 << 30  # longer than any id


def short_id(vertex_id: Column | str) -> Column:
    """A vertex id as bytes, in about half the room, for rows that are shuffled with it. ``long_id`` turns it back.

    The digest at its start takes 16 bytes instead of 32 letters. Other ids are kept as they are.
    """
    whole = F.col(vertex_id) if isinstance(vertex_id, str) else vertex_id
    digest = F.substring(whole, 1, 32)
    packed = F.unhex(digest)
    has_digest = (F.length(packed) == 16) & (F.lower(F.hex(packed)) == digest)
    return F.when(has_digest, F.concat(F.unhex(F.lit("01")), packed, F.substring(whole, 33, _REST).cast("binary"))).otherwise(
        F.concat(F.unhex(F.lit("00")), whole.cast("binary"))
    )


def long_id(short: Column | str) -> Column:
    """The vertex id that ``short_id`` has packed."""
    packed = F.col(short) if isinstance(short, str) else short
    with_digest = F.concat(F.lower(F.hex(F.substring(packed, 2, 16))), F.substring(packed, 18, _REST).cast("string"))
    return F.when(F.substring(packed, 1, 1) == F.unhex(F.lit("01")), with_digest).otherwise(F.substring(packed, 2, _REST).cast("string"))
