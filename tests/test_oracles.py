"""Each query against DuckDB SQL that states its result, over the small tables and
the odd tables (nulls, repeated rows and keys)."""

from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from graphload import jobs
from graphload.operators import clean_sql, degrees_sql, edges_sql, history_sql, reports_sql
from graphload.plans import load_sql, merge_sql

CASES = [
    (jobs.scan_users, clean_sql.SCAN_USERS_SQL),
    (jobs.scan_edges, clean_sql.SCAN_EDGES_SQL),
    (jobs.filter_users, clean_sql.FILTER_USERS_SQL),
    (jobs.filter_edges, clean_sql.FILTER_EDGES_SQL),
    (jobs.fill_user_strings, clean_sql.FILL_USER_STRINGS_SQL),
    (jobs.fill_user_counters, clean_sql.FILL_USER_COUNTERS_SQL),
    (jobs.fill_edge_counters, clean_sql.FILL_EDGE_COUNTERS_SQL),
    (jobs.reg_time_to_epoch, clean_sql.REG_TIME_TO_EPOCH_SQL),
    (jobs.user_records, clean_sql.USER_RECORDS_SQL),
    (jobs.edge_records, clean_sql.EDGE_RECORDS_SQL),
    (jobs.distribute_users, clean_sql.USER_RECORDS_SQL),
    (jobs.cluster_edges, clean_sql.EDGE_RECORDS_SQL),
    (jobs.validate_users, clean_sql.VALIDATE_USERS_SQL),
    (jobs.validate_edges, clean_sql.VALIDATE_EDGES_SQL),
    (jobs.drop_dangling_edges, edges_sql.KEPT_EDGES_SQL),
    (jobs.skipped_edges, edges_sql.SKIPPED_EDGES_SQL),
    (jobs.drop_dangling_edges_by_key, edges_sql.KEPT_EDGES_BY_KEY_SQL),
    (jobs.skipped_edges_by_key, edges_sql.SKIPPED_EDGES_BY_KEY_SQL),
    (jobs.load_graph, load_sql.LOAD_GRAPH_SQL),
    (jobs.load_graph_by_key, load_sql.LOAD_GRAPH_BY_KEY_SQL),
    (jobs.load_counts, load_sql.LOAD_COUNTS_SQL),
    (jobs.incremental_graph_load, load_sql.INCREMENTAL_GRAPH_LOAD_SQL),
    (jobs.skip_reason_summary, reports_sql.SKIP_REASON_SUMMARY_SQL),
    (jobs.key_collisions, reports_sql.KEY_COLLISIONS_SQL),
    (jobs.match_mode_diff, reports_sql.MATCH_MODE_DIFF_SQL),
    (jobs.duplicate_user_report, reports_sql.DUPLICATE_USER_REPORT_SQL),
    (jobs.unknown_endpoint_names, reports_sql.UNKNOWN_ENDPOINT_NAMES_SQL),
    (jobs.out_degree, degrees_sql.OUT_DEGREE_SQL),
    (jobs.in_degree, degrees_sql.IN_DEGREE_SQL),
    (jobs.degree_distribution, degrees_sql.DEGREE_DISTRIBUTION_SQL),
    (jobs.top_senders, degrees_sql.TOP_SENDERS_SQL),
    (jobs.collapse_parallel_edges, degrees_sql.COLLAPSE_PARALLEL_EDGES_SQL),
    (jobs.reciprocal_pairs, degrees_sql.RECIPROCAL_PAIRS_SQL),
    (jobs.edge_triplets, degrees_sql.EDGE_TRIPLETS_SQL),
    (jobs.hot_sender_report, degrees_sql.HOT_SENDER_REPORT_SQL),
    (jobs.suggest_contacts, degrees_sql.SUGGEST_CONTACTS_SQL),
    (jobs.stream_edge_load_skipped, edges_sql.SKIPPED_EDGES_SQL),
    (jobs.triangle_count, degrees_sql.TRIANGLE_COUNT_SQL),
    (jobs.interaction_cube, degrees_sql.INTERACTION_CUBE_SQL),
    (jobs.registration_history, history_sql.REGISTRATION_HISTORY_SQL),
    (jobs.upsert_users, merge_sql.UPSERT_USERS_SQL),
    (jobs.changed_users, merge_sql.CHANGED_USERS_SQL),
    (jobs.reresolve_skipped_edges, merge_sql.RERESOLVE_SKIPPED_EDGES_SQL),
]

TABLES = ("app_users", "user_interactions", "user_updates", "interaction_updates")


def _normal(value):
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, Decimal):
        return int(value)
    return value


def _bag(rows):
    return Counter(tuple(_normal(v) for v in row) for row in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, tables, job, sql):
    folder, con = tables
    got = job(spark, folder).collect()
    expected = con.sql(sql).fetchall()
    assert _bag(tuple(r) for r in got) == _bag(expected)
