"""Physical plans: no cartesian or nested-loop joins, Python only where the name
key or the Unicode normal form needs it, and NULL filters at the Parquet scan."""

import pytest
from pyspark.sql import functions as F

from graphload import jobs
from graphload.operators.edges import drop_dangling_edges, endpoint_keys, skipped_edges
from graphload.operators.vertices import name_index, vertex_rows
from graphload.plans.load import resolve_for_load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NAME_ONLY = [
    jobs.user_records,
    jobs.edge_records,
    jobs.drop_dangling_edges,
    jobs.skipped_edges,
    jobs.load_counts,
    jobs.out_degree,
    jobs.in_degree,
    jobs.collapse_parallel_edges,
    jobs.reciprocal_pairs,
    jobs.edge_triplets,
    jobs.duplicate_user_report,
    jobs.upsert_users,
    jobs.changed_users,
    jobs.approx_distinct_endpoints,
    jobs.resolve_endpoints,
]


@pytest.mark.parametrize("job", NAME_ONLY, ids=[j.__name__ for j in NAME_ONLY])
def test_name_queries_stay_in_the_jvm_without_cross_joins(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_key_matching_hashes_distinct_names_only(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    plan = _plan(jobs.resolved_by_key(spark, folder))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan  # the edges themselves meet names that are hashed already
    hashing = _plan(endpoint_keys(jobs.clean_edges(spark, folder)))
    assert hashing.index("EvalPython") < hashing.index("HashAggregate")  # plans list the last step first


def test_name_lookup_needs_no_python(spark, data_dir):
    users = jobs.clean_users(spark, f"{data_dir}/sf0.001")
    assert "EvalPython" not in _plan(name_index(users))
    full = jobs.vertex_index(spark, f"{data_dir}/sf0.001").select("from_user", "vertex_id")
    assert name_index(users).exceptAll(full).count() == full.exceptAll(name_index(users)).count() == 0


LOW_SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_a_hot_sender_is_split_over_tasks(spark, workdir):
    names = spark.range(400).select(F.concat(F.lit("u"), "id").alias("from_user"))
    users = names.select("from_user", *[F.lit("").alias(c) for c in ("os", "dev_type")], *[F.lit(0).cast("long").alias(c) for c in ("reg_time", "no_h2h", "no_tl")])
    # Half of the edges come from one sender, and half go to one receiver.
    sender = F.when(F.col("id") % 2 == 0, "u1").otherwise(F.concat(F.lit("u"), F.col("id") % 400))
    receiver = F.when(F.col("id") % 4 < 2, "u2").otherwise(F.concat(F.lit("u"), F.col("id") % 399))
    edges = spark.range(0, 40_000, 1, 8).select(sender.alias("from_user"), receiver.alias("to_user"), *[F.col("id").alias(c) for c in ("no_h2h", "no_likes", "no_cbg")])
    edges.write.parquet(f"{workdir}/edges")
    edges = spark.read.parquet(f"{workdir}/edges")
    before = {k: spark.conf.get(k, None) for k in LOW_SKEW}
    for k, v in LOW_SKEW.items():
        spark.conf.set(k, v)
    try:
        for found in (drop_dangling_edges(edges, users), skipped_edges(edges, users), resolve_for_load(edges, vertex_rows(users))):
            found.collect()
            assert _plan(found).split("Initial Plan")[0].count("skew=true") == 2
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_null_filters_reach_the_scan(spark, data_dir):
    df = jobs.drop_dangling_edges(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(from_user), IsNotNull(to_user)" in text
