"""DuckDB SQL stating what the cleaning steps return, over tables named
app_users and user_interactions. Tests compare the Spark results with it.
"""

from __future__ import annotations

# Epoch seconds of a text registration time under the load's rule (UTC).
EPOCH_SQL = (
    "coalesce(CASE WHEN regexp_full_match(substr({c}, 1, 19), "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN CAST(epoch(try_strptime(substr({c}, 1, 19), '%Y-%m-%d %H:%M:%S')) AS BIGINT) END, 0)"
)


def epoch_sql(col: str) -> str:
    return EPOCH_SQL.format(c=col)


def clean_users_sql(table: str = "app_users") -> str:
    """Clean user records of one raw user table."""
    return (
        "SELECT from_user, coalesce(os, '') AS os, coalesce(dev_type, '') AS dev_type, "
        f"{epoch_sql('reg_time')} AS reg_time, coalesce(no_h2h, 0) AS no_h2h, coalesce(no_tl, 0) AS no_tl "
        f"FROM {table} WHERE from_user IS NOT NULL"
    )


def clean_edges_sql(table: str = "user_interactions") -> str:
    """Clean interaction records of one raw interaction table."""
    return (
        "SELECT from_user, to_user, coalesce(no_h2h, 0) AS no_h2h, coalesce(no_likes, 0) AS no_likes, "
        f"coalesce(no_cbg, 0) AS no_cbg FROM {table} WHERE from_user IS NOT NULL AND to_user IS NOT NULL"
    )


SCAN_USERS_SQL = "SELECT from_user, os, dev_type, reg_time, no_h2h, no_tl FROM app_users"
SCAN_EDGES_SQL = "SELECT from_user, to_user, no_h2h, no_likes, no_cbg FROM user_interactions"
FILTER_USERS_SQL = SCAN_USERS_SQL + " WHERE from_user IS NOT NULL"
FILTER_EDGES_SQL = SCAN_EDGES_SQL + " WHERE from_user IS NOT NULL AND to_user IS NOT NULL"
FILL_USER_STRINGS_SQL = (
    "SELECT from_user, coalesce(os, '') AS os, coalesce(dev_type, '') AS dev_type, reg_time, no_h2h, no_tl "
    "FROM app_users"
)
FILL_USER_COUNTERS_SQL = (
    "SELECT from_user, os, dev_type, reg_time, coalesce(no_h2h, 0) AS no_h2h, coalesce(no_tl, 0) AS no_tl "
    "FROM app_users"
)
FILL_EDGE_COUNTERS_SQL = (
    "SELECT from_user, to_user, coalesce(no_h2h, 0) AS no_h2h, coalesce(no_likes, 0) AS no_likes, "
    "coalesce(no_cbg, 0) AS no_cbg FROM user_interactions"
)
REG_TIME_TO_EPOCH_SQL = (
    f"SELECT from_user, os, dev_type, {epoch_sql('reg_time')} AS reg_time, no_h2h, no_tl FROM app_users"
)
USER_RECORDS_SQL = clean_users_sql()
EDGE_RECORDS_SQL = clean_edges_sql()

VALIDATE_USERS_SQL = (
    "SELECT * FROM (SELECT from_user, os, dev_type, reg_time, no_h2h, no_tl, "
    "CASE WHEN from_user IS NULL THEN 'null_name' "
    "WHEN reg_time IS NOT NULL AND NOT coalesce(regexp_full_match(substr(reg_time, 1, 19), "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(substr(reg_time, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) "
    "THEN 'unparsable_reg_time' END AS issue FROM app_users) WHERE issue IS NOT NULL"
)
VALIDATE_EDGES_SQL = (
    "SELECT from_user, to_user, no_h2h, no_likes, no_cbg, "
    "CASE WHEN from_user IS NULL AND to_user IS NULL THEN 'null_both' "
    "WHEN from_user IS NULL THEN 'null_source' ELSE 'null_target' END AS issue "
    "FROM user_interactions WHERE from_user IS NULL OR to_user IS NULL"
)
