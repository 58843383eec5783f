"""DuckDB SQL stating the degree statistics and derived graphs of the kept edges."""

from __future__ import annotations

from graphload.operators.clean_sql import clean_users_sql
from graphload.operators.edges_sql import KEPT_EDGES_SQL

_BASE = f"WITH k AS ({KEPT_EDGES_SQL}), n AS (SELECT DISTINCT from_user FROM ({clean_users_sql()})) "

OUT_DEGREE_SQL = (
    _BASE + "SELECT n.from_user, count(k.to_user) AS out_edges, count(DISTINCT k.to_user) AS distinct_targets "
    "FROM n LEFT JOIN k ON k.from_user = n.from_user GROUP BY n.from_user"
)
IN_DEGREE_SQL = (
    _BASE + "SELECT n.from_user AS to_user, count(k.from_user) AS in_edges, "
    "count(DISTINCT k.from_user) AS distinct_sources "
    "FROM n LEFT JOIN k ON k.to_user = n.from_user GROUP BY n.from_user"
)
DEGREE_DISTRIBUTION_SQL = (
    f"SELECT out_edges, count(*) AS users FROM ({OUT_DEGREE_SQL}) GROUP BY out_edges"
)
TOP_SENDERS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY out_edges DESC, from_user) AS INTEGER) AS rank, from_user, out_edges "
    f"FROM ({OUT_DEGREE_SQL}) ORDER BY out_edges DESC, from_user LIMIT 10"
)
COLLAPSE_PARALLEL_EDGES_SQL = (
    f"WITH k AS ({KEPT_EDGES_SQL}) SELECT from_user, to_user, count(*) AS edges, "
    "CAST(sum(no_h2h) AS DECIMAL(38,0)) AS no_h2h, CAST(sum(no_likes) AS DECIMAL(38,0)) AS no_likes, "
    "CAST(sum(no_cbg) AS DECIMAL(38,0)) AS no_cbg FROM k GROUP BY from_user, to_user"
)
RECIPROCAL_PAIRS_SQL = (
    f"WITH k AS ({KEPT_EDGES_SQL}), c AS (SELECT from_user, to_user, count(*) AS n FROM k "
    "WHERE from_user <> to_user GROUP BY ALL) "
    "SELECT a.from_user AS user_a, a.to_user AS user_b, a.n AS edges_ab, b.n AS edges_ba "
    "FROM c a JOIN c b ON a.from_user = b.to_user AND a.to_user = b.from_user WHERE a.from_user < a.to_user"
)
EDGE_TRIPLETS_SQL = (
    f"WITH k AS ({KEPT_EDGES_SQL}), u AS ({clean_users_sql()}), "
    "w AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY from_user "
    "ORDER BY reg_time DESC, os DESC, dev_type DESC, no_h2h DESC, no_tl DESC) = 1) "
    "SELECT k.*, s.os AS src_os, s.dev_type AS src_dev_type, s.reg_time AS src_reg_time, "
    "d.os AS dst_os, d.dev_type AS dst_dev_type, d.reg_time AS dst_reg_time "
    "FROM k JOIN w s ON k.from_user = s.from_user JOIN w d ON k.to_user = d.from_user"
)
INTERACTION_CUBE_SQL = (
    f"SELECT src_os, src_dev_type, dst_os, dst_dev_type, count(*) AS edges, count(DISTINCT from_user) AS senders, "
    f"sum(no_h2h) AS no_h2h, sum(no_likes) AS no_likes, sum(no_cbg) AS no_cbg FROM ({EDGE_TRIPLETS_SQL}) "
    "GROUP BY CUBE (src_os, src_dev_type, dst_os, dst_dev_type) HAVING count(*) > 0"
)
TRIANGLE_COUNT_SQL = (
    _BASE + ", p AS (SELECT DISTINCT least(from_user, to_user) AS a, greatest(from_user, to_user) AS b "
    "FROM k WHERE from_user <> to_user), "
    "t AS (SELECT p1.a AS x, p1.b AS y, p2.b AS z FROM p p1 JOIN p p2 ON p1.b = p2.a "
    "JOIN p p3 ON p3.a = p1.a AND p3.b = p2.b), "
    "c AS (SELECT v, count(*) AS n FROM (SELECT x AS v FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t) "
    "GROUP BY v) "
    "SELECT n.from_user, coalesce(c.n, 0) AS triangles FROM n LEFT JOIN c ON c.v = n.from_user"
)


HOT_SENDER_REPORT_SQL = f"""
WITH k AS ({KEPT_EDGES_SQL}), l AS (SELECT count(*) AS n, greatest(1, count(*) // 100) AS most FROM k)
SELECT from_user, count(*) AS out_edges, count(*) / any_value(n) AS edge_share,
       (count(*) + any_value(most) - 1) // any_value(most) AS partitions
FROM k, l GROUP BY from_user HAVING count(*) > any_value(most)
"""

SUGGEST_CONTACTS_SQL = f"""
WITH c AS (
    SELECT from_user AS u, to_user AS v, CAST(sum(no_h2h::HUGEINT + no_likes + no_cbg) AS DECIMAL(38, 0)) AS close
    FROM ({KEPT_EDGES_SQL}) WHERE from_user <> to_user GROUP BY ALL
), circle AS (
    SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY u ORDER BY close DESC, v) <= 10
), met AS (
    SELECT a.u, b.v AS w, count(*) AS support, CAST(sum(b.close) AS DECIMAL(38, 0)) AS closeness
    FROM circle a JOIN circle b ON b.u = a.v
    WHERE b.v <> a.u AND NOT EXISTS (SELECT 1 FROM c WHERE c.u = a.u AND c.v = b.v) GROUP BY ALL
)
SELECT u AS from_user, CAST(row_number() OVER (PARTITION BY u ORDER BY support DESC, closeness DESC, w) AS INTEGER) AS rank,
       w AS suggested, support, closeness
FROM met QUALIFY rank <= 10
"""
