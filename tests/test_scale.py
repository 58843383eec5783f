"""What jobs shuffle and leave on disk, which decides how far they scale."""

from __future__ import annotations

from conftest import rows
from pyspark.sql import functions as F

from graphload.operators.clean import edge_records, user_records
from graphload.operators.algorithms import _laid_out
from graphload.operators.degrees import edge_triplets, interaction_cube, suggest_contacts, vertex_degrees
from graphload.operators.edges import drop_dangling_edges, resolve_endpoints_by_key
from graphload.operators.reports import match_mode_diff, skip_reason_summary
from graphload.operators.vertices import add_sentinel_vertex, vertex_index_by_key, vertex_rows
from graphload.settings import stored
from graphload.sources.files import exists


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def shuffle_files(spark) -> int:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(k).getName().startswith("shuffle_") for k in range(files.size()))


def test_counts_by_sender_shuffle_kept_edges_no_further(raw_users, raw_edges):
    kept = drop_dangling_edges(edge_records(raw_edges), user_records(raw_users))
    assert shuffles(kept.groupBy("from_user").count()) == shuffles(kept)


def test_cube_shuffles_only_sums_over_senders(raw_users, raw_edges):
    triplets = edge_triplets(edge_records(raw_edges), user_records(raw_users))
    assert shuffles(interaction_cube(triplets)) == shuffles(triplets) + 2


def test_triplets_leave_out_edges_that_a_load_drops(raw_users, raw_edges):
    edges, users = edge_records(raw_edges), user_records(raw_users)
    columns = ("from_user", "to_user", "no_h2h", "no_likes", "no_cbg")
    assert rows(edge_triplets(edges, users), *columns) == rows(drop_dangling_edges(edges, users), *columns)


def test_stored_table_leaves_no_shuffle_files_and_replaces_the_one_before(spark):
    before = shuffle_files(spark)
    first = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    second = stored(first.groupBy("count").agg(F.sum("k").alias("k")), first)
    assert shuffle_files(spark) <= before
    assert not exists(spark, first.stored_in) and exists(spark, second.stored_in)
    assert second.agg(F.sum("k")).first()[0] == 21


def test_both_matchings_take_one_lookup_of_each_end(raw_users, raw_edges):
    edges, users = edge_records(raw_edges), user_records(raw_users)
    index = vertex_index_by_key(add_sentinel_vertex(vertex_rows(users)))
    apart, at_once = resolve_endpoints_by_key(edges, index), resolve_endpoints_by_key(edges, index, users)
    assert shuffles(match_mode_diff(users, at_once)) == shuffles(at_once) < shuffles(match_mode_diff(users, apart))
    for report in (match_mode_diff, skip_reason_summary):
        assert rows(report(users, at_once)) == rows(report(users, apart)) != []


def test_pairs_of_vertices_are_shuffled_once_for_their_degrees(spark):
    vertices = spark.createDataFrame([("a", "a", 1), ("b", "b", 2), ("c", "c", 3)], "vertex_id string, from_user string, reg_time long")
    edges = spark.createDataFrame([("a", "b"), ("a", "b"), ("b", "a"), ("b", "b")], "src string, dst string")
    degrees = vertex_degrees(vertices, edges)
    assert shuffles(degrees) == 3
    assert rows(degrees.drop("from_user", "reg_time")) == [("a", 2, 1, 1), ("b", 2, 3, 1), ("c", 0, 0, 0)]


def test_suggestions_are_counted_and_ranked_after_one_shuffle(raw_users, raw_edges):
    kept = stored(drop_dangling_edges(edge_records(raw_edges), user_records(raw_users)))
    suggested, with_hubs = suggest_contacts(kept, 3), suggest_contacts(kept, 3, hub_contacts=1)
    plan = suggested._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user") == 1
    assert rows(suggested) == rows(with_hubs)


def test_suggestions_read_contacts_once_whether_or_not_there_are_hubs(spark):
    # Made up: bob and carl know several people, some of whom their contacts are close to.
    pairs = ["bob carl", "bob dan", "bob eve", "carl dan", "carl fay", "carl bob", "dan eve", "dan fay", "dan gil", "eve gil", "fay bob", "gil gil", " bob", "bob "]
    kept = spark.createDataFrame([(*p.split(" "), n, 1, 0) for n, p in enumerate(pairs * 2)], "from_user string, to_user string, no_h2h long, no_likes long, no_cbg long")
    with_hubs = suggest_contacts(kept, 3, hub_contacts=1)
    plan = with_hubs._jdf.queryExecution().executedPlan().toString()
    # Both sides that meet, what users know, the hubs, and what could be suggested to these.
    assert plan.count("FileScan parquet") == 5
    assert rows(with_hubs) == rows(suggest_contacts(kept, 3)) != []


def test_rounds_shuffle_only_what_they_join_to_laid_out_arcs(spark):
    arcs = _laid_out(spark.range(100).selectExpr("id AS src", "id + 1 AS dst"), "src")
    frontier = spark.range(5).withColumnRenamed("id", "src").hint("shuffle_hash")
    joined = arcs.join(frontier, "src")
    assert joined.count() == 5
    above_cache = joined._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    assert above_cache.count("Exchange") <= 1
    arcs.unpersist()
