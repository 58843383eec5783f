import os

import pytest
from pyspark.sql import functions as F

from graphload.plans import load as L
from graphload.operators import clean
from graphload.schema import EDGE_TABLE, SKIPPED_TABLE, VERTEX_TABLE
from graphload.sources import sinks
from graphload.sources.files import write_text

from conftest import rows


def _tables(spark, workdir, raw_users, raw_edges):
    users_path, edges_path = f"{workdir}/in_users", f"{workdir}/in_edges"
    raw_users.write.parquet(users_path)
    raw_edges.write.parquet(edges_path)
    return users_path, edges_path


def _stored(spark, target):
    g = L.stored_graph(spark, target)
    return rows(g.vertices), rows(g.edges), rows(g.skipped)


def test_load_writes_consistent_tables_and_reruns_identically(spark, workdir, raw_users, raw_edges):
    users, edges = _tables(spark, workdir, raw_users, raw_edges)
    target = f"{workdir}/graph"
    counts = L.load_graph(spark, users, edges, target).collect()[0]
    assert tuple(counts) == (7, 5, 5)
    first = _stored(spark, target)
    g = L.stored_graph(spark, target)
    ids = {r["vertex_id"] for r in g.vertices.collect()}
    assert len(ids) == 7
    assert all(r["src"] in ids and r["dst"] in ids for r in g.edges.collect())
    assert {r["label"] for r in g.edges.collect()} == {"graph_edge"}
    assert tuple(L.load_graph(spark, users, edges, target).collect()[0]) == (7, 5, 5)
    assert _stored(spark, target) == first


def test_key_load_counts(spark, workdir, raw_users, raw_edges):
    users, edges = _tables(spark, workdir, raw_users, raw_edges)
    assert tuple(L.load_graph(spark, users, edges, f"{workdir}/g", match="key").collect()[0]) == (7, 6, 4)


def test_resume_repairs_any_partial_state(spark, workdir, raw_users, raw_edges):
    users, edges = _tables(spark, workdir, raw_users, raw_edges)
    clean_target = f"{workdir}/clean"
    L.load_graph(spark, users, edges, clean_target)
    expected = _stored(spark, clean_target)

    # Stopped after the vertices, with edges and skipped rows of an older run left behind.
    target = f"{workdir}/partial"
    L.load_graph(spark, users, edges, target)
    write_text(spark, sinks.phase_path(target, "edges"), "pending")
    stale = spark.createDataFrame([("x", "y", 1, 1, 1)], "from_user string, to_user string, no_h2h bigint, "
                                  "no_likes bigint, no_cbg bigint")
    sinks.write_skipped(stale.withColumn("reason", F.lit("missing_both")), target, "append")
    assert tuple(L.load_graph(spark, users, edges, target, resume=True).collect()[0]) == (7, 5, 5)
    assert _stored(spark, target) == expected

    # Stopped during the vertex write: the newest version has no completion mark.
    target2 = f"{workdir}/partial2"
    L.load_graph(spark, users, edges, target2)
    os.remove(f"{sinks.current_version(spark, sinks.table_path(target2, VERTEX_TABLE))}/_SUCCESS")
    assert tuple(L.load_graph(spark, users, edges, target2, resume=True).collect()[0]) == (7, 5, 5)
    assert _stored(spark, target2) == expected

    # A finished load is left as it is.
    assert tuple(L.load_graph(spark, users, edges, target2, resume=True).collect()[0]) == (7, 5, 5)


def test_write_modes(spark, workdir, raw_users):
    from graphload.operators.vertices import add_sentinel_vertex, vertex_rows

    vertices = add_sentinel_vertex(vertex_rows(clean.user_records(raw_users)))
    target = f"{workdir}/w"
    assert sinks.write_vertices(vertices, target, "overwrite").count() == 7
    assert sinks.write_vertices(vertices, target, "append").count() == 14
    assert sinks.write_vertices(vertices, target, "overwrite").count() == 7
    declared = sinks.create_graph_tables(spark, target)
    assert declared.where(f"table_name = '{VERTEX_TABLE}'").count() == 8
    assert spark.table(EDGE_TABLE).columns[:3] == ["src", "dst", "label"]
    assert SKIPPED_TABLE in [t.name for t in spark.catalog.listTables()]


def test_resume_notices_replaced_inputs_and_appends(spark, workdir, raw_users, raw_edges):
    users, edges = _tables(spark, workdir, raw_users, raw_edges)
    target = f"{workdir}/g"
    L.load_graph(spark, users, edges, target)
    expected = _stored(spark, target)
    sinks.write_vertices(L.stored_graph(spark, target).vertices, target, "append")
    L.load_graph(spark, users, edges, target, resume=True)
    assert _stored(spark, target) == expected
    # The same file names with other rows.
    old = [n for n in os.listdir(users) if n.startswith("part-")]
    raw_users.where("from_user = 'alice'").coalesce(1).write.parquet(f"{workdir}/other")
    new = next(n for n in os.listdir(f"{workdir}/other") if n.startswith("part-"))
    for name in old:
        with open(f"{workdir}/other/{new}", "rb") as source, open(f"{users}/{name}", "wb") as to:
            to.write(source.read())
        with open(f"{users}/.{name}.crc", "wb") as to, open(f"{workdir}/other/.{new}.crc", "rb") as source:
            to.write(source.read())
    assert L.load_graph(spark, users, edges, target, resume=True).first()["vertices"] == len(old) + 1


def test_overwrites_leave_earlier_rows_readable(spark, workdir, raw_users):
    users = clean.user_records(raw_users)
    from graphload.operators.vertices import vertex_rows

    vertices = vertex_rows(users)
    first = sinks.write_vertices(vertices, workdir)
    broken = vertices.withColumn("os", F.raise_error(F.lit("made up for the test")))
    with pytest.raises(Exception, match="made up for the test"):
        sinks.write_vertices(broken, workdir)
    assert sinks.read_table(spark, workdir, VERTEX_TABLE).count() == 6
    sinks.write_vertices(vertices.limit(2), workdir)
    assert first.count() == 6
    assert sinks.read_table(spark, workdir, VERTEX_TABLE).count() == 2
