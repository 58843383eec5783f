from collections import Counter

from pyspark.sql import functions as F

from graphload.operators import clean, edges as E, vertices as V

from conftest import rows


def _clean(raw_users, raw_edges):
    return clean.user_records(raw_users), clean.edge_records(raw_edges)


def test_name_matching_keeps_and_skips(raw_users, raw_edges):
    users, edges = _clean(raw_users, raw_edges)
    kept = E.drop_dangling_edges(edges, users)
    skipped = E.skipped_edges(edges, users)
    assert kept.count() == 5 and skipped.count() == 5
    assert Counter(r["reason"] for r in skipped.collect()) == Counter(
        {"missing_target": 2, "missing_source": 1, "missing_both": 1, "reserved_name": 1}
    )
    assert rows(kept.unionAll(skipped.drop("reason"))) == rows(edges)


def test_resolution_by_name(raw_users, raw_edges):
    users, edges = _clean(raw_users, raw_edges)
    vertices = V.add_sentinel_vertex(V.vertex_rows(users))
    index = V.vertex_index(vertices)
    resolved = E.resolve_endpoints(edges, index)
    assert resolved.count() == edges.count()
    dummy_id = index.where("from_user = 'dummy'").collect()[0]["vertex_id"]
    ghost = resolved.where("from_user = 'ghost' AND to_user = 'nobody'").collect()[0]
    assert ghost["src"] == ghost["dst"] == dummy_id and ghost["src_name"] == "dummy"
    bob = index.where("from_user = 'bob'").collect()[0]["vertex_id"]
    assert {r["dst"] for r in resolved.where("to_user = 'bob' AND from_user = 'alice'").collect()} == {bob}


def test_key_matching_attaches_colliding_names(raw_users, raw_edges):
    users, edges = _clean(raw_users, raw_edges)
    vertices = V.add_sentinel_vertex(V.vertex_rows(users))
    resolved = E.resolve_endpoints_by_key(edges, V.vertex_index_by_key(vertices))
    kept = E.drop_dangling_edges_by_key(resolved)
    skipped = E.skipped_edges_by_key(resolved)
    assert kept.count() == 6 and skipped.count() == 4
    bb = kept.where("to_user = 'BB'").collect()[0]
    assert bb["dst_name"] == "Aa"


def test_outcomes_do_not_depend_on_partitioning(raw_users, raw_edges):
    users, edges = _clean(raw_users, raw_edges)
    spread = E.drop_dangling_edges(edges.repartition(5), users.repartition(3))
    assert rows(spread) == rows(E.drop_dangling_edges(edges, users))


def test_repeated_users_do_not_multiply_edges(spark, raw_users, raw_edges):
    users, edges = _clean(raw_users, raw_edges)
    many = users.unionAll(users).unionAll(users)
    assert E.drop_dangling_edges(edges, many).count() == 5
    index = V.vertex_index(V.add_sentinel_vertex(V.vertex_rows(many)))
    assert E.resolve_endpoints(edges, index).count() == 10
    assert E.skipped_edges(edges, many).where(F.col("reason").isNull()).count() == 0
