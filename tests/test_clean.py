import datetime

import pytest
from pyspark.sql import functions as F

from graphload.operators import clean
from graphload.sources.tables import SchemaMismatch, scan_edges, scan_users

from conftest import USER_DDL, rows

TIME_CASES = [
    ("2015-01-02 03:04:05", 1420167845),
    ("2015-01-02 03:04:05.678", 1420167845),
    ("2015-01-02 03:04:05 +0530", 1420167845),
    ("1969-12-31 23:59:59", -1),
    (None, 0),
    ("junk", 0),
    ("", 0),
    ("n/a", 0),
    ("2015-01-02", 0),
    ("2015-1-2 3:4:5", 0),
    ("2015-13-02 03:04:05", 0),
    ("2015-02-30 00:00:00", 0),
    ("0000-00-00 00:00:00", 0),
    ("2015-01-02T03:04:05Z", 0),
]


def test_text_times_follow_the_rule(spark):
    df = spark.createDataFrame([("u", None, None, t, None, None) for t, _ in TIME_CASES], USER_DDL)
    got = [r["reg_time"] for r in clean.reg_time_to_epoch(df).collect()]
    assert got == [e for _, e in TIME_CASES]


def test_typed_times(spark):
    ts = spark.createDataFrame(
        [(datetime.datetime(2015, 1, 2, 3, 4, 5, 678000),)], "reg_time timestamp_ntz"
    ).withColumn("from_user", F.lit("u"))
    assert clean.reg_time_to_epoch(ts).collect()[0]["reg_time"] == 1420167845
    day = spark.createDataFrame([(datetime.date(2015, 1, 2),)], "reg_time date")
    assert clean.reg_time_to_epoch(day).collect()[0]["reg_time"] == 1420156800


def test_user_records(raw_users):
    got = rows(clean.user_records(raw_users))
    assert got == sorted(
        [
            ("alice", "android", "phone", 1420167845, 5, 2),
            ("bob", "", "", 0, 0, 0),
            ("bob", "ios", "tablet", 1433116800, 7, 1),
            ("", "ios", "phone", 0, -1, 0),
            ("Aa", "android", "phone", 1420167845, 1, 1),
            ("dummy", "ios", "phone", 0, 9, 9),
        ],
        key=repr,
    )
    clean_df = clean.user_records(raw_users)
    assert clean_df.where(" OR ".join(f"{c} IS NULL" for c in clean_df.columns)).count() == 0


def test_edge_records(raw_edges):
    got = clean.edge_records(raw_edges)
    assert got.count() == 10
    assert ("bob", "alice", 0, 0, 0) in rows(got)
    assert got.where(F.col("from_user").isNull() | F.col("to_user").isNull()).count() == 0


def test_single_steps_keep_other_columns(raw_users, raw_edges):
    assert clean.filter_users(raw_users).count() == 6
    assert clean.filter_edges(raw_edges).count() == 10
    strings = rows(clean.fill_user_strings(raw_users), "os", "dev_type")
    assert ("", "") in strings and None not in [v for r in strings for v in r]
    counters = clean.fill_user_counters(raw_users)
    assert counters.where(F.col("no_h2h").isNull()).count() == 0
    assert counters.where(F.col("reg_time").isNull()).count() == 2
    assert clean.fill_edge_counters(raw_edges).where(F.col("from_user").isNull()).count() == 1


def test_validation_reports(raw_users, raw_edges):
    assert rows(clean.validate_users(raw_users), "from_user", "issue") == sorted(
        [(None, "null_name"), ("", "unparsable_reg_time")], key=repr
    )
    assert rows(clean.validate_edges(raw_edges), "from_user", "to_user", "issue") == sorted(
        [(None, "bob", "null_source"), ("alice", None, "null_target")], key=repr
    )


def test_scans_bind_by_name_and_reject_bad_sources(spark):
    shuffled = spark.createDataFrame(
        [(1, "x", "ios", "2015-01-02 03:04:05", "phone", 2, "extra")],
        "no_tl int, from_user string, os string, reg_time string, dev_type string, no_h2h bigint, junk string",
    )
    got = scan_users(spark, shuffled)
    assert got.columns == ["from_user", "os", "dev_type", "reg_time", "no_h2h", "no_tl"]
    assert got.collect()[0]["no_tl"] == 1
    with pytest.raises(SchemaMismatch):
        scan_users(spark, shuffled.drop("os"))
    with pytest.raises(SchemaMismatch):
        scan_edges(
            spark,
            spark.createDataFrame([("a", "b", 1.5, 1, 1)], "from_user string, to_user string, no_h2h double, "
                                  "no_likes bigint, no_cbg bigint"),
        )


def test_sources_by_catalog_name_path_or_frame(spark, workdir, raw_users, raw_edges):
    raw_users.createOrReplaceTempView("raw_app_users")
    assert scan_users(spark, "raw_app_users").count() == 7
    raw_edges.write.parquet(f"{workdir}/edges")
    assert scan_edges(spark, f"{workdir}/edges").count() == 12
    assert scan_edges(spark, raw_edges).count() == 12
