import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from graphload import jobs
from graphload.operators import clean
from graphload.operators.vertices import add_sentinel_vertex, vertex_rows
from graphload.plans.load import resolve_for_load
from graphload.sources import sinks

from conftest import EDGE_DDL, rows


def _partitions_per_name(df, col):
    tagged = df.select(col, F.spark_partition_id().alias("p")).distinct()
    return tagged.groupBy(col).count().where("count > 1").count()


def test_written_edge_files_keep_the_order(spark, workdir, raw_edges):
    edges = clean.edge_records(raw_edges).select(
        F.lit("s").alias("src"), F.lit("d").alias("dst"), "*"
    )
    sinks.write_edges(edges, workdir, "overwrite", cluster=True)
    for path in glob.glob(f"{workdir}/graph_edge/*.parquet"):
        names = pq.read_table(path).column("from_user").to_pylist()
        assert names == sorted(names)


def test_clustered_write_spreads_a_hot_sender_over_files(spark, workdir, raw_users, raw_edges):
    # Made up: alice sends most of all edges. The other rows have missing, unknown, reserved and repeated names.
    many = spark.range(0, 20000, numPartitions=6).selectExpr("'alice'", "if(id % 2 = 0, 'bob', 'Aa')", "id", "id", "id").toDF(*raw_edges.columns)
    raw_users.write.parquet(f"{workdir}/app_users.parquet")
    raw_edges.unionByName(spark.createDataFrame(many.rdd, EDGE_DDL)).write.parquet(f"{workdir}/user_interactions.parquet")
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        written = jobs.write_edges(spark, workdir, f"{workdir}/clustered")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    files = [pq.read_table(path).column("from_user").to_pylist() for path in glob.glob(f"{workdir}/clustered/graph_edge/*/*.parquet")]
    assert all(names == sorted(names) for names in files)
    assert sum("alice" in names for names in files) > 1
    assert rows(written) == rows(jobs.load_edges(spark, workdir, f"{workdir}/loaded"))
