"""DuckDB SQL stating the counts of a load."""

from __future__ import annotations

from graphload.operators.clean_sql import clean_edges_sql, clean_users_sql
from graphload.operators.edges_sql import KEY_OUTCOMES_SQL, name_outcomes_sql

LOAD_GRAPH_SQL = (
    f"SELECT (SELECT count(*) + 1 FROM ({clean_users_sql()})) AS vertices, "
    f"count(*) FILTER (WHERE outcome = 'kept') AS edges, count(*) FILTER (WHERE outcome <> 'kept') AS skipped "
    f"FROM ({name_outcomes_sql()})"
)
LOAD_GRAPH_BY_KEY_SQL = (
    f"SELECT (SELECT count(*) + 1 FROM ({clean_users_sql()})) AS vertices, "
    f"count(*) FILTER (WHERE outcome = 'kept') AS edges, count(*) FILTER (WHERE outcome <> 'kept') AS skipped "
    f"FROM ({KEY_OUTCOMES_SQL})"
)
LOAD_COUNTS_SQL = (
    "SELECT (SELECT count(*) FROM app_users) AS raw_users, "
    f"(SELECT count(*) FROM ({clean_users_sql()})) AS clean_users, "
    f"(SELECT count(*) + 1 FROM ({clean_users_sql()})) AS vertices, "
    f"(SELECT count(DISTINCT from_user) + CASE WHEN bool_or(from_user = 'dummy') THEN 0 ELSE 1 END "
    f"FROM ({clean_users_sql()})) AS index_rows, "
    "(SELECT count(*) FROM user_interactions) AS raw_edges, "
    f"(SELECT count(*) FROM ({clean_edges_sql()})) AS clean_edges, "
    f"(SELECT count(*) FROM ({name_outcomes_sql()}) WHERE outcome = 'kept') AS kept_edges, "
    f"(SELECT count(*) FROM ({name_outcomes_sql()}) WHERE outcome <> 'kept') AS skipped_edges"
)
INCREMENTAL_GRAPH_LOAD_SQL = (
    f"WITH o AS ({name_outcomes_sql(('app_users', 'user_updates'), 'interaction_updates')}) "
    f"SELECT (SELECT count(*) FROM ({clean_users_sql('user_updates')})) AS vertices_added, "
    "count(*) FILTER (WHERE outcome = 'kept') AS edges_added, "
    "count(*) FILTER (WHERE outcome <> 'kept') AS skipped_added FROM o"
)
