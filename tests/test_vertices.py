from pyspark.sql import functions as F

from graphload.functions.keys import SENTINEL_KEY, name_key_py
from graphload.operators import clean, vertices as V
from graphload.schema import SENTINEL_VERTEX_ID

from conftest import USER_DDL, rows


def test_vertex_rows_give_every_clean_row_a_unique_stable_id(spark, raw_users):
    users = clean.user_records(raw_users)
    doubled = users.unionAll(users)
    first = V.add_sentinel_vertex(V.vertex_rows(doubled))
    assert first.count() == 13
    assert first.select("vertex_id").distinct().count() == 13
    again = V.add_sentinel_vertex(V.vertex_rows(doubled.repartition(7).orderBy(F.rand(3))))
    assert rows(first) == rows(again)
    sentinel = first.where(F.col("vertex_id") == SENTINEL_VERTEX_ID).collect()
    assert len(sentinel) == 1
    assert tuple(sentinel[0])[1:] == (SENTINEL_KEY, "dummy", "dummy", "dummy", 123, 123, 123)


def test_many_copies_expand_in_chunks(spark):
    base = spark.range(V.COPY_CHUNK * 2 + 5).select(
        F.lit("same").alias("from_user"), F.lit("ios").alias("os"), F.lit("").alias("dev_type"),
        F.lit(0).cast("long").alias("reg_time"), F.lit(0).cast("long").alias("no_h2h"),
        F.lit(0).cast("long").alias("no_tl"),
    )
    out = V.vertex_rows(base)
    assert out.count() == V.COPY_CHUNK * 2 + 5
    assert out.select("vertex_id").distinct().count() == V.COPY_CHUNK * 2 + 5


def test_seq_ranks_rows_sharing_a_key(spark):
    # Made-up users: two names that share one key, and an exact repeat.
    users = spark.createDataFrame(
        [
            ("BB", "x", "", "2015-01-01 00:00:00", 1, 1),
            ("Aa", "x", "", "2015-01-01 00:00:00", 1, 1),
            ("Aa", "x", "", "2014-01-01 00:00:00", 1, 1),
            ("Aa", "x", "", "2014-01-01 00:00:00", 1, 1),
            ("c", "x", "", None, 1, 1),
        ],
        USER_DDL,
    )
    got = V.assign_vertex_ids(clean.user_records(users))
    seqs = rows(got, "from_user", "reg_time", "seq", "vertex_key")
    key = name_key_py("Aa")
    assert seqs == sorted(
        [
            ("Aa", 1388534400, 1, key),
            ("Aa", 1388534400, 2, key),
            ("Aa", 1420070400, 3, key),
            ("BB", 1420070400, 4, key),
            ("c", 0, 1, name_key_py("c")),
        ],
        key=repr,
    )
    assert got.select("vertex_id").distinct().count() == 5


def test_index_by_name_prefers_latest_and_real_dummy(raw_users):
    vertices = V.add_sentinel_vertex(V.vertex_rows(clean.user_records(raw_users)))
    index = {r["from_user"]: r for r in V.vertex_index(vertices).collect()}
    assert sorted(index) == sorted(["alice", "bob", "", "Aa", "dummy"])
    assert index["bob"]["reg_time"] == 1433116800
    assert index["dummy"]["os"] == "ios"
    assert index["dummy"]["vertex_id"] != SENTINEL_VERTEX_ID
    stored_ids = {r["vertex_id"] for r in vertices.collect()}
    assert all(r["vertex_id"] in stored_ids for r in index.values())


def test_sentinel_wins_dummy_only_without_real_user(spark, raw_users):
    users = clean.user_records(raw_users).where("from_user <> 'dummy'")
    vertices = V.add_sentinel_vertex(V.vertex_rows(users))
    index = {r["from_user"]: r for r in V.vertex_index(vertices).collect()}
    assert index["dummy"]["vertex_id"] == SENTINEL_VERTEX_ID
    by_key = {r["vertex_key"]: r for r in V.vertex_index_by_key(vertices).collect()}
    assert by_key[SENTINEL_KEY]["vertex_id"] == SENTINEL_VERTEX_ID


def test_key_index_keeps_one_entry_per_colliding_key(spark):
    users = spark.createDataFrame(
        [("Aa", "x", "", "2015-01-01 00:00:00", 1, 1), ("BB", "x", "", "2014-01-01 00:00:00", 1, 1)], USER_DDL
    )
    vertices = V.add_sentinel_vertex(V.vertex_rows(clean.user_records(users)))
    by_key = V.vertex_index_by_key(vertices).collect()
    assert len(by_key) == 2
    assert {r["from_user"] for r in by_key} == {"Aa", "dummy"}


def test_latest_per_name(raw_users):
    got = rows(V.latest_per_name(clean.user_records(raw_users)), "from_user", "reg_time")
    assert ("bob", 1433116800) in got and len(got) == 5


def test_seq_of_a_hot_key_spread_over_partitions(spark):
    from pyspark.sql import functions as F

    # Made-up users: one name with many distinct registrations and repeats,
    # plus a few other names, so the hot key spans several range partitions.
    hot = spark.range(400).select(
        F.lit("hot").alias("from_user"),
        F.when(F.col("id") % 3 == 0, "ios").otherwise("android").alias("os"),
        F.lit("").alias("dev_type"),
        (F.col("id") % 50 * 1000).alias("reg_time"),
        (F.col("id") % 7).alias("no_h2h"),
        F.lit(0).cast("long").alias("no_tl"),
    )
    others = spark.createDataFrame(
        [("a", "x", "", 5, 1, 1), ("b", "x", "", 3, 1, 1), ("BB", "x", "", 1, 1, 1), ("Aa", "y", "", 1, 1, 1)],
        "from_user string, os string, dev_type string, reg_time bigint, no_h2h bigint, no_tl bigint",
    )
    users = hot.unionByName(others)
    got = V.assign_vertex_ids(users, partitions=7).collect()
    by_key = {}
    for r in users.collect():
        by_key.setdefault(name_key_py(r["from_user"]), []).append(
            (r["reg_time"], r["from_user"].encode(), r["os"].encode(), r["dev_type"].encode(), r["no_h2h"], r["no_tl"])
        )
    expected = {}
    for key, items in by_key.items():
        for seq, item in enumerate(sorted(items), start=1):
            expected.setdefault((key, item), []).append(seq)
    seen = {}
    for r in got:
        item = (r["reg_time"], r["from_user"].encode(), r["os"].encode(), r["dev_type"].encode(), r["no_h2h"], r["no_tl"])
        seen.setdefault((r["vertex_key"], item), []).append(r["seq"])
    assert {k: sorted(v) for k, v in seen.items()} == expected
    assert len({r["vertex_id"] for r in got}) == len(got) == 404


def test_only_large_groups_of_copies_are_spread(spark):
    rows = spark.range(0, 100, 1, 4).select("id", F.spark_partition_id().alias("place"), F.lit(2).cast("long").alias("copies"))
    found = V.expand_copies(rows)
    assert found.count() == 200
    assert found.where(F.spark_partition_id() != F.col("place")).count() == 0
