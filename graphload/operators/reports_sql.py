"""DuckDB SQL stating the audit reports of a load."""

from __future__ import annotations

from graphload.operators.clean_sql import clean_edges_sql, clean_users_sql
from graphload.operators.edges_sql import KEY_OUTCOMES_SQL, name_key_sql, name_outcomes_sql

SKIP_REASON_SUMMARY_SQL = (
    f"SELECT 'name' AS match, outcome AS reason, count(*) AS edges FROM ({name_outcomes_sql()}) "
    "WHERE outcome <> 'kept' GROUP BY outcome UNION ALL "
    f"SELECT 'key', outcome, count(*) FROM ({KEY_OUTCOMES_SQL}) WHERE outcome <> 'kept' GROUP BY outcome"
)

KEY_COLLISIONS_SQL = (
    "WITH names AS (SELECT name, bool_or(reg) AS reg FROM ("
    "SELECT from_user AS name, true AS reg FROM app_users UNION ALL "
    "SELECT from_user, false FROM user_interactions UNION ALL SELECT to_user, false FROM user_interactions) "
    "WHERE name IS NOT NULL GROUP BY name), "
    f"k AS (SELECT name, reg, {name_key_sql('name')} AS vertex_key FROM names) "
    "SELECT vertex_key, list_sort(list(name)) AS names, "
    "list_sort(coalesce(list(name) FILTER (WHERE reg), [])) AS registered "
    "FROM k GROUP BY vertex_key HAVING count(*) > 1"
)

MATCH_MODE_DIFF_SQL = (
    f"WITH byname AS (SELECT *, row_number() OVER () AS rid FROM ({name_outcomes_sql()})), "
    f"bykey AS (SELECT *, row_number() OVER () AS rid FROM ({KEY_OUTCOMES_SQL})) "
    "SELECT k.from_user, k.to_user, k.no_h2h, k.no_likes, k.no_cbg, n.name_outcome, k.outcome AS key_outcome, "
    "k.src_name AS key_src_name, k.dst_name AS key_dst_name FROM "
    "(SELECT from_user, to_user, no_h2h, no_likes, no_cbg, outcome AS name_outcome, "
    "row_number() OVER (PARTITION BY from_user, to_user, no_h2h, no_likes, no_cbg) AS i FROM byname) n JOIN "
    "(SELECT *, row_number() OVER (PARTITION BY from_user, to_user, no_h2h, no_likes, no_cbg) AS i FROM bykey) k "
    "USING (from_user, to_user, no_h2h, no_likes, no_cbg, i) "
    "WHERE n.name_outcome <> k.outcome OR (k.outcome = 'kept' AND "
    "(k.src_name <> k.from_user OR k.dst_name <> k.to_user))"
)

DUPLICATE_USER_REPORT_SQL = (
    f"WITH u AS ({clean_users_sql()}), "
    "w AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY from_user "
    "ORDER BY reg_time DESC, os DESC, dev_type DESC, no_h2h DESC, no_tl DESC) = 1), "
    "c AS (SELECT from_user, count(*) AS user_rows, "
    "count(DISTINCT (os, dev_type, reg_time, no_h2h, no_tl)) AS distinct_rows FROM u GROUP BY from_user) "
    "SELECT c.from_user, c.user_rows, c.distinct_rows, w.reg_time AS winner_reg_time, w.os AS winner_os, "
    "w.dev_type AS winner_dev_type FROM c JOIN w USING (from_user) WHERE c.user_rows > 1"
)

UNKNOWN_ENDPOINT_NAMES_SQL = (
    f"WITH u AS ({clean_users_sql()}), e AS ({clean_edges_sql()}), "
    "n AS (SELECT DISTINCT from_user AS name FROM u), "
    "uses AS (SELECT name, sum(s) AS as_source, sum(t) AS as_target FROM ("
    "SELECT from_user AS name, 1 AS s, 0 AS t FROM e UNION ALL SELECT to_user, 0, 1 FROM e) GROUP BY name), "
    "forms AS (SELECT DISTINCT nfc_normalize(lower(trim(name))) AS f FROM n) "
    "SELECT name, as_source, as_target, nfc_normalize(lower(trim(name))) IN (SELECT f FROM forms) AS near_known "
    "FROM uses WHERE name NOT IN (SELECT name FROM n)"
)
