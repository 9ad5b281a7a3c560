"""The poll stream: replayed batches, repeated and late files, restarts."""

from datetime import datetime, timedelta

from airstate.schema import POLL_SCHEMA, STAMP
from airstate.sources import lake as lk
from airstate.streaming.polls import StreamIngest, StreamTables, read_stream_bronze, start_poll_stream
from test_jobs import RING, state

T0 = datetime(2023, 11, 14, 22, 0, 0)


def files(spark, rows):
    out = []
    for poll_id, minute, landed_min, states in rows:
        polled = T0 + timedelta(minutes=minute)
        out.append((poll_id, polled, polled + timedelta(minutes=landed_min), f"p-{poll_id}.json", states))
    return spark.createDataFrame(out, POLL_SCHEMA)


def test_batches_replay_repeat_and_late_files(spark, scratch):
    tables = StreamTables(scratch)
    base = spark.createDataFrame([], lk.read_bronze(spark, lk.Lake(scratch + "/none")).drop(
        lk.SNAPSHOT_DATE, lk.SNAPSHOT_ID).schema)
    step = StreamIngest(tables, base, RING)
    b0 = files(spark, [(1, 0, 1, [state("480001")]), (2, 15, 1, [state("480002")])])
    step(b0, 0)
    step(b0, 0)  # replay of the same micro-batch
    assert read_stream_bronze(spark, tables).count() == 2
    current = lk.read_table(spark, tables.current).select(STAMP).distinct().collect()
    assert [r[0] for r in current] == [T0 + timedelta(minutes=15)]
    b1 = files(spark, [(1, 0, 90, [state("480001")]), (3, 0, 120, [state("480003")]), (4, 15, 2, [state("480004")])])
    step(b1, 1)  # a copy of file 1, a late file of the older poll, a late file of the current poll
    rows = read_stream_bronze(spark, tables)
    assert rows.count() == 4
    cur = lk.read_table(spark, tables.current)
    assert sorted(r["icao24"] for r in cur.collect()) == ["480002", "480004"]


def test_stream_restart_from_checkpoint(spark, scratch):
    tables = StreamTables(f"{scratch}/stream")
    landing = f"{scratch}/landing"
    first = files(spark, [(1, 0, 1, [state("480001")]), (2, 15, 1, [state("480002"), state("480002")])])
    first.write.mode("append").parquet(landing)
    start_poll_stream(spark, landing, tables, fmt="parquet", max_files_per_trigger=1).awaitTermination()
    second = files(spark, [(2, 15, 30, [state("480002"), state("480002")]), (3, 30, 1, None), (4, 30, 2, [])])
    second.write.mode("append").parquet(landing)
    start_poll_stream(spark, landing, tables, fmt="parquet", max_files_per_trigger=1).awaitTermination()
    start_poll_stream(spark, landing, tables, fmt="parquet").awaitTermination()
    assert read_stream_bronze(spark, tables).count() == 3


def test_batch_interrupted_after_writing_rows_is_replayed_once(spark, scratch):
    tables = StreamTables(scratch)
    step = StreamIngest(tables)
    b0 = files(spark, [(1, 0, 1, [state("480001"), state("480001")]), (2, 15, 1, [state("480002")])])
    step.write_rows(step.new_files(b0, 0), 0)  # stopped before the files were recorded
    step(b0, 0)  # the stream replays the same micro-batch after a restart
    b1 = files(spark, [(1, 0, 30, [state("480001"), state("480001")])])
    step(b1, 1)
    step(b1, 1)
    assert read_stream_bronze(spark, tables).count() == 3
