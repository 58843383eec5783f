import os

from pyspark.sql import functions as F

from graphload import jobs
from graphload.operators import clean
from graphload.operators.edges import drop_dangling_edges
from graphload.operators.vertices import add_sentinel_vertex, latest_per_name, vertex_rows
from graphload.plans.load import stored_graph
from graphload.sources import sinks
from graphload.sources.files import write_text
from graphload.streaming.edges import stream_edge_load, stream_skipped_edges
from graphload.streaming.registrations import late_registrations, stream_registrations_by_day
from graphload.streaming.users import merge_waiting_batches, read_user_table, stream_user_upserts

from conftest import USER_DDL, rows


def test_edge_stream_restarts_without_loss_or_repeats(spark, workdir, raw_users, raw_edges):
    users = clean.user_records(raw_users)
    target = f"{workdir}/graph"
    sinks.write_vertices(add_sentinel_vertex(vertex_rows(users)), target, "overwrite")
    source = f"{workdir}/incoming"
    first_half = raw_edges
    second_half = raw_edges.where(F.col("from_user") == "alice")
    first_half.repartition(2).write.parquet(f"{source}/part=1")
    checkpoint = f"{workdir}/ck"
    stream_edge_load(spark, source, target, checkpoint, files_per_batch=1)
    # More files arrive; the restarted stream processes only them.
    second_half.repartition(2).write.parquet(f"{source}/part=2")
    stream_edge_load(spark, source, target, checkpoint, files_per_batch=1)
    # A restart with nothing new changes nothing.
    kept = stream_edge_load(spark, source, target, checkpoint, files_per_batch=1)
    arrived = first_half.unionAll(second_half)
    expected = drop_dangling_edges(clean.edge_records(arrived), users)
    assert rows(kept) == rows(expected)
    skipped = stream_skipped_edges(spark, target)
    assert kept.count() + skipped.count() == clean.edge_records(arrived).count()


def forget_last_batch(checkpoint):
    """Leave a stream's checkpoint as if it had stopped before it noted its last batch as done."""
    commits = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in {str(last), f".{last}.crc"} & {*os.listdir(commits)}:
        os.remove(f"{commits}/{name}")


def test_replayed_edge_batch_does_not_repeat_rows(spark, workdir, raw_users, raw_edges):
    users = clean.user_records(raw_users)
    target = f"{workdir}/graph"
    sinks.write_vertices(add_sentinel_vertex(vertex_rows(users)), target, "overwrite")
    source = f"{workdir}/incoming"
    raw_edges.repartition(2).write.parquet(source)
    checkpoint = f"{workdir}/ck"
    stream_edge_load(spark, source, target, checkpoint, files_per_batch=1)
    # Stopped after the last batch was written but before it was committed:
    # the restart runs that batch again under the same id.
    forget_last_batch(checkpoint)
    kept = stream_edge_load(spark, source, target, checkpoint, files_per_batch=1)
    expected = drop_dangling_edges(clean.edge_records(raw_edges), users)
    assert rows(kept) == rows(expected)


def test_user_stream_merges_late_rows_and_restarts(spark, workdir, raw_users):
    start = f"{workdir}/start"
    raw_users.write.parquet(start)
    # A later batch, made up: one newer row for 'alice', one late older row for 'bob', a new name.
    later = spark.createDataFrame(
        [
            ("alice", "android", "phone", "2016-09-01 00:00:00", 6, 2),
            ("bob", "ios", "x", "2014-01-01 00:00:00", 1, 1),
            ("carol", "ios", "", "2016-10-01 00:00:00", 0, 0),
            (None, "ios", "", "2016-10-01 00:00:00", 0, 0),
        ],
        USER_DDL,
    )
    updates = f"{workdir}/updates"
    later.repartition(2).write.parquet(updates)
    table = f"{workdir}/current"
    checkpoint = f"{workdir}/ck"
    first = rows(stream_user_upserts(spark, start, updates, table, checkpoint, files_per_batch=1))
    again = rows(stream_user_upserts(spark, start, updates, table, checkpoint, files_per_batch=1))
    expected = rows(latest_per_name(clean.user_records(raw_users).unionByName(clean.user_records(later))))
    assert first == expected == again


def test_edge_stream_fills_the_graph_tables_even_without_kept_edges(spark, workdir, raw_users, raw_edges):
    target = f"{workdir}/graph"
    sinks.write_vertices(add_sentinel_vertex(vertex_rows(clean.user_records(raw_users))), target)
    raw_edges.where("to_user = 'nobody'").write.parquet(f"{workdir}/unknown")
    assert stream_edge_load(spark, f"{workdir}/unknown", target, f"{workdir}/ck1").count() == 0
    raw_edges.write.parquet(f"{workdir}/all")
    stream_edge_load(spark, f"{workdir}/all", target, f"{workdir}/ck2")
    graph = stored_graph(spark, target)
    assert (graph.edges.count(), graph.skipped.count()) == (5, 6)


def test_user_stream_stopped_before_the_merge(spark, workdir, raw_users):
    raw_users.write.parquet(f"{workdir}/start")
    raw_users.where("from_user = 'alice'").withColumn("reg_time", F.lit("2016-09-01 00:00:00")).write.parquet(f"{workdir}/updates")
    args = (f"{workdir}/start", f"{workdir}/updates", f"{workdir}/current", f"{workdir}/ck")
    expected = rows(stream_user_upserts(spark, *args))
    # The stream has processed its files, but neither the table nor the note of the merge was written.
    again = f"{workdir}/again"
    write_text(spark, f"{workdir}/ck-batches/merged", "-1")
    merge_waiting_batches(spark, args[0], again, f"{workdir}/ck-batches")
    assert rows(read_user_table(spark, again)) == expected
    # Stopped after the table was written: merging the same batches again changes nothing.
    write_text(spark, f"{workdir}/ck-batches/merged", "-1")
    assert rows(stream_user_upserts(spark, args[0], args[1], again, args[3])) == expected


def test_stream_jobs_start_over_when_their_inputs_are_replaced(spark, workdir, raw_users, raw_edges):
    spark.conf.set("spark.graphload.root", f"{workdir}/root")
    try:
        for name, table in (("app_users", raw_users), ("user_interactions", raw_edges), ("user_updates", raw_users.limit(1))):
            table.write.parquet(f"{workdir}/{name}.parquet")
        assert jobs.stream_edge_load(spark, workdir).count() == 5
        assert jobs.stream_edge_load(spark, workdir).count() == 5
        assert jobs.stream_user_upserts(spark, workdir).count() == 5
        raw_edges.where("to_user = 'bob'").write.mode("overwrite").parquet(f"{workdir}/user_interactions.parquet")
        assert jobs.stream_edge_load(spark, workdir).count() == 2
        raw_users.where("from_user = 'bob'").write.mode("overwrite").parquet(f"{workdir}/app_users.parquet")
        assert jobs.stream_user_upserts(spark, workdir).count() == 2
    finally:
        spark.conf.unset("spark.graphload.root")


def test_registrations_by_day_count_late_rows_once(spark, workdir):
    source = f"{workdir}/users"
    # Days in order of arrival, made up: the second of January comes when it is long closed.
    arriving = [["2015-01-01", "2015-01-01", "junk"], ["2015-03-01"], ["2015-01-02", "2015-02-27"], ["2015-03-02", None]]
    target, counts = f"{workdir}/target", []
    for k, days in enumerate(arriving):
        times = [d if d in (None, "junk") else f"{d} 10:00:00" for d in days]
        users = [(f"u{k}", None, None, t, None, None) for t in times] + [(None, None, None, "2015-01-01 00:00:00", 1, 1)]
        spark.createDataFrame(users, USER_DDL).coalesce(1).write.parquet(f"{source}/part={k}")
        counts = stream_registrations_by_day(spark, [(source, None)], target, delay_days=7).collect()
    # Stopped after the last batch was written but before it was noted as done.
    forget_last_batch(f"{target}/checkpoint")
    again = stream_registrations_by_day(spark, [(source, None)], target, delay_days=7).collect()
    assert {(str(r["day"]), r["registrations"], r["late"]) for r in again} == {
        ("2015-01-01", 2, 0), ("2015-01-02", 1, 1), ("2015-02-27", 1, 0), ("2015-03-01", 1, 0), ("2015-03-02", 1, 0), ("None", 2, 0),
    }
    assert sorted(again, key=str) == sorted(counts, key=str)
    assert [r["reg_time"] for r in late_registrations(spark, target).collect()] == ["2015-01-02 10:00:00"]


def test_registrations_by_day_equal_a_count_of_both_tables(spark, data_dir, workdir):
    folder = f"{data_dir}/sf0.001"
    users = jobs.raw_users(spark, folder).unionByName(jobs.raw_users(spark, folder, jobs.USER_UPDATES)).where("from_user is not null")
    read = F.try_to_timestamp(F.substring("reg_time", 1, 19), F.lit("yyyy-MM-dd HH:mm:ss"))
    day = F.when(F.length(F.substring("reg_time", 1, 19)) == 19, read).cast("date")
    found = jobs.stream_registrations_by_day(spark, folder, workdir)
    assert rows(found, "day", "registrations") == rows(users.groupBy(day.alias("day")).count())
