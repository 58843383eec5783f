"""DuckDB SQL stating which clean edges are kept or skipped, by exact name and
by the 64-bit name key, over tables named app_users and user_interactions.
"""

from __future__ import annotations

from graphload.operators.clean_sql import clean_edges_sql, clean_users_sql

# The 64-bit name key in DuckDB: fold h = 31*h + u over UTF-16 code units,
# starting at 1125899906842597, modulo 2^64, then read as a signed integer.
NAME_KEY_SQL = (
    "CAST((list_reduce(list_prepend(1125899906842597::HUGEINT, flatten(list_transform("
    "list_transform(range(1, length({n}) + 1), lambda i: unicode({n}[i])::HUGEINT), "
    "lambda c: CASE WHEN c < 65536 THEN [c] "
    "ELSE [55296 + (c - 65536) // 1024, 56320 + (c - 65536) % 1024] END))), "
    "lambda h, c: (h * 31 + c) % 18446744073709551616) + 9223372036854775808) "
    "% 18446744073709551616 - 9223372036854775808 AS BIGINT)"
)


def name_key_sql(col: str) -> str:
    return NAME_KEY_SQL.format(n=col)


def _reason(src_reserved: str, dst_reserved: str, src_known: str, dst_known: str) -> str:
    return (
        f"CASE WHEN {src_reserved} OR {dst_reserved} THEN 'reserved_name' "
        f"WHEN NOT {src_known} AND NOT {dst_known} THEN 'missing_both' "
        f"WHEN NOT {src_known} THEN 'missing_source' "
        f"WHEN NOT {dst_known} THEN 'missing_target' ELSE 'kept' END"
    )


def name_outcomes_sql(user_tables: tuple[str, ...] = ("app_users",), edges: str = "user_interactions") -> str:
    """Clean edges with outcome: 'kept' or the skip reason under exact-name matching.

    Known names are the clean names of all the given user tables.
    """
    users = " UNION ALL ".join(clean_users_sql(t) for t in user_tables)
    return (
        f"WITH u AS ({users}), e AS ({clean_edges_sql(edges)}), "
        "n AS (SELECT DISTINCT from_user AS name FROM u) "
        "SELECT e.*, "
        + _reason(
            "e.from_user = 'dummy'",
            "e.to_user = 'dummy'",
            "(e.from_user IN (SELECT name FROM n))",
            "(e.to_user IN (SELECT name FROM n))",
        )
        + " AS outcome FROM e"
    )


KEPT_EDGES_SQL = (
    f"SELECT from_user, to_user, no_h2h, no_likes, no_cbg FROM ({name_outcomes_sql()}) WHERE outcome = 'kept'"
)
SKIPPED_EDGES_SQL = (
    "SELECT from_user, to_user, no_h2h, no_likes, no_cbg, outcome AS reason "
    f"FROM ({name_outcomes_sql()}) WHERE outcome <> 'kept'"
)

# Winner per key: greatest (reg_time, from_user, os, dev_type, no_h2h, no_tl);
# the sentinel ('dummy' row with 123s) only where no clean user has the key.
KEY_OUTCOMES_SQL = (
    f"WITH u AS ({clean_users_sql()}), e AS ({clean_edges_sql()}), "
    f"uk AS (SELECT *, {name_key_sql('from_user')} AS k FROM u), "
    "win AS (SELECT k, arg_max(from_user, (reg_time, from_user, os, dev_type, no_h2h, no_tl)) AS name "
    "FROM uk GROUP BY k), "
    f"idx AS (SELECT * FROM win UNION ALL SELECT {name_key_sql(chr(39) + 'dummy' + chr(39))}, 'dummy' "
    f"WHERE NOT EXISTS (SELECT 1 FROM win WHERE k = {name_key_sql(chr(39) + 'dummy' + chr(39))})), "
    "ends AS (SELECT DISTINCT name FROM (SELECT from_user AS name FROM e UNION ALL SELECT to_user FROM e)), "
    f"ek AS (SELECT name, {name_key_sql('name')} AS k FROM ends), "
    "res AS (SELECT ek.name, ek.k, idx.name AS hit FROM ek LEFT JOIN idx ON ek.k = idx.k), "
    f"dk AS (SELECT {name_key_sql(chr(39) + 'dummy' + chr(39))} AS k), "
    "fb AS (SELECT idx.name FROM idx, dk WHERE idx.k = dk.k) "
    "SELECT e.*, coalesce(s.hit, (SELECT name FROM fb)) AS src_name, "
    "coalesce(d.hit, (SELECT name FROM fb)) AS dst_name, "
    + _reason(
        "s.k = (SELECT k FROM dk)",
        "d.k = (SELECT k FROM dk)",
        "(s.hit IS NOT NULL)",
        "(d.hit IS NOT NULL)",
    )
    + " AS outcome FROM e JOIN res s ON e.from_user = s.name JOIN res d ON e.to_user = d.name"
)

KEPT_EDGES_BY_KEY_SQL = (
    "SELECT from_user, to_user, no_h2h, no_likes, no_cbg, src_name, dst_name "
    f"FROM ({KEY_OUTCOMES_SQL}) WHERE outcome = 'kept'"
)
SKIPPED_EDGES_BY_KEY_SQL = (
    "SELECT from_user, to_user, no_h2h, no_likes, no_cbg, outcome AS reason "
    f"FROM ({KEY_OUTCOMES_SQL}) WHERE outcome <> 'kept'"
)
