"""Invariants of endpoint resolution on random small tables.

Names are drawn from a small made-up set with the awkward cases: '', 'dummy',
the colliding pair 'Aa'/'BB', case and space variants, and NULL.
"""

from collections import Counter

from hypothesis import HealthCheck, given, settings, strategies as st

from graphload.operators import clean, edges as E, vertices as V

from conftest import EDGE_DDL, USER_DDL

NAMES = ["", "dummy", "Aa", "BB", "a", "A", " a", "é", "é", None]
TIMES = [None, "2015-01-02 03:04:05", "2014-05-06 07:08:09", "junk"]

user_rows = st.lists(
    st.tuples(st.sampled_from(NAMES), st.sampled_from(["ios", None]), st.just("phone"), st.sampled_from(TIMES),
              st.sampled_from([None, 1, -1]), st.just(0)),
    max_size=8,
)
edge_rows = st.lists(
    st.tuples(st.sampled_from(NAMES), st.sampled_from(NAMES), st.sampled_from([None, 2]), st.just(1), st.just(0)),
    max_size=12,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(user_rows, edge_rows)
def test_kept_and_skipped_partition_the_clean_edges(spark, users_raw, edges_raw):
    users = clean.user_records(spark.createDataFrame(users_raw, USER_DDL))
    edges = clean.edge_records(spark.createDataFrame(edges_raw, EDGE_DDL))
    known = {u[0] for u in users_raw if u[0] is not None}
    kept = [tuple(r) for r in E.drop_dangling_edges(edges, users).collect()]
    skipped = [tuple(r) for r in E.skipped_edges(edges, users).collect()]
    clean_rows = [tuple(r) for r in edges.collect()]
    assert Counter(kept) + Counter(r[:5] for r in skipped) == Counter(clean_rows)
    for src, dst, *_ in kept:
        assert src in known and dst in known and "dummy" not in (src, dst)
    for src, dst, *_, reason in skipped:
        if "dummy" in (src, dst):
            assert reason == "reserved_name"
        else:
            expected = {
                (False, False): "missing_both",
                (False, True): "missing_source",
                (True, False): "missing_target",
            }[(src in known, dst in known)]
            assert reason == expected
    shuffled = E.drop_dangling_edges(edges.repartition(3), users.repartition(2))
    assert Counter(tuple(r) for r in shuffled.collect()) == Counter(kept)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(user_rows, edge_rows)
def test_vertices_and_resolution_are_consistent(spark, users_raw, edges_raw):
    users = clean.user_records(spark.createDataFrame(users_raw, USER_DDL))
    edges = clean.edge_records(spark.createDataFrame(edges_raw, EDGE_DDL))
    vertices = V.add_sentinel_vertex(V.vertex_rows(users)).collect()
    ids = [v["vertex_id"] for v in vertices]
    assert len(ids) == len(set(ids)) == users.count() + 1
    index = V.vertex_index(spark.createDataFrame(vertices))
    resolved = E.resolve_endpoints(edges, index).collect()
    assert len(resolved) == edges.count()
    assert all(r["src"] in set(ids) and r["dst"] in set(ids) for r in resolved)
    # Key matching agrees with name matching when no two present names share a key.
    by_key = E.resolve_endpoints_by_key(edges, V.vertex_index_by_key(spark.createDataFrame(vertices)))
    present = {u[0] for u in users_raw} | {e[0] for e in edges_raw} | {e[1] for e in edges_raw}
    if not {"Aa", "BB"} <= present:
        name_kept = Counter(tuple(r) for r in E.drop_dangling_edges(edges, users).collect())
        key_kept = Counter(tuple(r)[:5] for r in E.drop_dangling_edges_by_key(by_key).collect())
        assert name_kept == key_kept
