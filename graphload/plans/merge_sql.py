"""DuckDB SQL stating the user merge, its change set and the recovered edges."""

from __future__ import annotations

from graphload.operators.clean_sql import clean_users_sql
from graphload.operators.edges_sql import SKIPPED_EDGES_SQL

_WINNER = (
    "QUALIFY row_number() OVER (PARTITION BY from_user "
    "ORDER BY reg_time DESC, os DESC, dev_type DESC, no_h2h DESC, no_tl DESC) = 1"
)

UPSERT_USERS_SQL = (
    f"SELECT * FROM ({clean_users_sql()} UNION ALL {clean_users_sql('user_updates')}) {_WINNER}"
)

CHANGED_USERS_SQL = (
    f"WITH a AS ({UPSERT_USERS_SQL}), b AS (SELECT * FROM ({clean_users_sql()}) {_WINNER}) "
    "SELECT a.from_user, CASE WHEN b.from_user IS NULL THEN 'insert' ELSE 'update' END AS change, "
    "a.os, a.dev_type, a.reg_time, a.no_h2h, a.no_tl FROM a LEFT JOIN b USING (from_user) "
    "WHERE b.from_user IS NULL OR (a.os, a.dev_type, a.reg_time, a.no_h2h, a.no_tl) "
    "IS DISTINCT FROM (b.os, b.dev_type, b.reg_time, b.no_h2h, b.no_tl)"
)

RERESOLVE_SKIPPED_EDGES_SQL = (
    f"WITH s AS ({SKIPPED_EDGES_SQL}), "
    f"n AS (SELECT DISTINCT from_user FROM ({clean_users_sql()} UNION ALL {clean_users_sql('user_updates')})) "
    "SELECT * FROM s WHERE reason IN ('missing_both', 'missing_source', 'missing_target') "
    "AND from_user <> 'dummy' AND to_user <> 'dummy' "
    "AND from_user IN (SELECT from_user FROM n) AND to_user IN (SELECT from_user FROM n)"
)
