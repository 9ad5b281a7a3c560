"""Jobs: multi-run scenario, idempotent reruns, cycles, backfill and merges."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstate.functions.casts import type_states
from airstate.operators.laststate import merge_last_known, newest_per_address
from airstate.plans import inputs, jobs
from airstate.schema import BRONZE_COLUMNS, POLL_SCHEMA, STAMP
from airstate.sources import lake as lk
from compare import rows_of_spark, same_multiset

RING = [(14, 51), (18, 49), (24, 49), (24, 55), (21, 55), (20, 53), (18, 55), (14, 54), (14, 51)]
T0 = datetime(2023, 11, 14, 22, 0, 0)


def state(icao, lon=19.0, lat=52.0, rate=2.5):
    return {
        "icao24": icao, "callsign": "TST1    ", "origin_country": "Testland", "time_position": 1699999995,
        "last_contact": 1700000000, "longitude": lon, "latitude": lat, "geo_altitude": 10972.8,
        "on_ground": False, "velocity": 230.5, "true_track": 87.25, "vertical_rate": rate,
        "sensors": [1, 2], "baro_altitude": 10668.0, "squawk": "0101", "spi": False,
        "position_source": 0, "category": 4,
    }


def poll(spark, poll_id, minute, states, landed_after=20):
    polled = T0 + timedelta(minutes=minute)
    return spark.createDataFrame(
        [(poll_id, polled, polled + timedelta(seconds=landed_after), f"landing/p-{poll_id}.json", states)],
        POLL_SCHEMA,
    )


def history_count(spark, lake):
    return jobs.read_history(spark, lake).count()


def test_multi_run_scenario(spark, scratch):
    lake = lk.Lake(scratch)
    counts = []
    for pid, minute, n in [(1, 0, 3), (2, 15, 2), (3, 30, 4)]:
        p = poll(spark, pid, minute, [state(f"48000{i}") for i in range(n)])
        jobs.run_once(spark, p, RING, lake)
        counts.append((lk.read_bronze(spark, lake).count(), jobs.read_current(spark, lake).count(), history_count(spark, lake)))
    jobs.archive(spark, lake)
    counts.append((lk.read_bronze(spark, lake).count(), jobs.read_current(spark, lake).count(), history_count(spark, lake)))
    assert counts == [(3, 3, 3), (5, 2, 5), (9, 4, 9), (9, 4, 9)]


def test_rerun_and_repeated_files_add_nothing(spark, scratch):
    lake = lk.Lake(scratch)
    p = poll(spark, 1, 0, [state("480001"), state("480001")])
    twice = p.unionByName(p)
    jobs.ingest(spark, twice, lake)
    jobs.ingest(spark, twice, lake)
    assert lk.read_bronze(spark, lake).count() == 2
    late_file = poll(spark, 9, 0, [state("480009")], landed_after=3600)
    jobs.ingest(spark, late_file, lake)
    assert lk.read_bronze(spark, lake).count() == 2


def test_two_polls_before_one_refine_and_empty_poll(spark, scratch):
    lake = lk.Lake(scratch)
    both = poll(spark, 1, 0, [state("480001")]).unionByName(poll(spark, 2, 15, [state("480002"), state("480003")]))
    jobs.run_once(spark, both, RING, lake)
    assert jobs.read_current(spark, lake).count() == 2
    jobs.run_once(spark, poll(spark, 3, 30, []), RING, lake)
    cur = jobs.read_current(spark, lake).select(STAMP).distinct().collect()
    assert [r[0] for r in cur] == [T0 + timedelta(minutes=15)]


def test_poll_cycles_equal_one_cycle_at_a_time(spark, scratch):
    polls = [
        poll(spark, 1, 0, [state("480001")], landed_after=10),
        poll(spark, 2, 15, [state("480002"), state("480002")], landed_after=7200),  # completes late
        poll(spark, 3, 30, [state("480003")], landed_after=10),
        poll(spark, 4, 45, [], landed_after=10),
        poll(spark, 5, 60, [state("480005", rate=-1.0)], landed_after=10),
    ]
    all_polls = polls[0]
    for p in polls[1:]:
        all_polls = all_polls.unionByName(p)
    batch = lk.Lake(f"{scratch}/batch")
    jobs.poll_cycles(spark, all_polls, RING, batch)
    loop = lk.Lake(f"{scratch}/loop")
    order = [0, 2, 3, 4, 1]  # completion order
    for i in order:
        jobs.run_once(spark, polls[i], RING, loop)
    assert same_multiset(rows_of_spark(jobs.read_history(spark, batch)), rows_of_spark(jobs.read_history(spark, loop)))
    assert same_multiset(rows_of_spark(jobs.read_current(spark, batch)), rows_of_spark(jobs.read_current(spark, loop)))
    stamps = {r[0] for r in jobs.read_history(spark, batch).select(STAMP).distinct().collect()}
    assert T0 + timedelta(minutes=15) not in stamps


def test_backfill_resumes_without_copies(spark, scratch, small_dir):
    bronze = inputs.bronze(spark, small_dir)
    lake = lk.Lake(scratch)
    first = bronze.select(STAMP).distinct().orderBy(STAMP).limit(3).collect()
    jobs.backfill(spark, bronze.where(F.col(STAMP).isin([r[0] for r in first])), RING, lake)
    jobs.backfill(spark, bronze, RING, lake)
    assert jobs.backfill(spark, bronze, RING, lake) == 0
    assert jobs.read_history(spark, lake).count() == bronze.count()


def test_history_and_gold_move_reports_only_into_their_folders(spark, scratch, small_dir, monkeypatch):
    lake, bronze, plans = lk.Lake(scratch), inputs.bronze(spark, small_dir), []
    write = lk.replace_snapshots

    def recorded(rows, path, fmt="parquet"):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, path, fmt)

    monkeypatch.setattr(lk, "replace_snapshots", recorded)
    jobs.backfill(spark, bronze, RING, lake)
    jobs.write_gold(spark, lake)
    assert len(plans) == 1 + len(jobs.GOLD_TABLES)
    joins = [line for p in plans for line in p.splitlines() if "LeftSemi" in line]
    assert len(joins) == len(plans) and all("BroadcastHashJoin" in line for line in joins)


def test_last_known_state_merge_is_order_free(spark, small_dir):
    typed = type_states(inputs.bronze(spark, small_dir))
    stamps = sorted(r[0] for r in typed.select(STAMP).distinct().collect())
    half = stamps[len(stamps) // 2]
    a, b = typed.where(F.col(STAMP) < half), typed.where(F.col(STAMP) >= half)
    empty = typed.limit(0)
    ab = merge_last_known(merge_last_known(empty, a), b)
    ba = merge_last_known(merge_last_known(empty, b), a)
    again = merge_last_known(ab, b)
    whole = newest_per_address(typed)
    for other in (ba, again, whole):
        assert same_multiset(rows_of_spark(ab), rows_of_spark(other))
    assert ab.count() == typed.select("icao24").distinct().count()


def test_quarantine_split_gives_back_bronze(spark, scratch, odd_dir):
    bronze = inputs.bronze(spark, odd_dir)
    jobs.quarantine(bronze, f"{scratch}/clean", f"{scratch}/bad")
    clean = lk.drop_layout(lk.read_table(spark, f"{scratch}/clean")).select(*BRONZE_COLUMNS)
    bad = lk.drop_layout(lk.read_table(spark, f"{scratch}/bad"))
    assert bad.where(F.col("reason").isNull()).count() == 0
    both = clean.unionByName(bad.select(*BRONZE_COLUMNS))
    assert same_multiset(rows_of_spark(both), rows_of_spark(bronze.select(*BRONZE_COLUMNS)))


def test_stamp_is_captured_once(spark):
    from airstate.operators.snapshots import stamp

    df = stamp(spark.range(5))
    first = {r[STAMP] for r in df.collect()}
    second = {r[STAMP] for r in df.collect()}
    assert len(first) == 1 and first == second


def test_scheduled_run_twice_changes_nothing(spark, scratch, small_dir):
    from airstate.sources.catalog import table_path

    lake = lk.Lake(scratch, base=table_path(small_dir, "state_vectors"))
    polls = inputs.polls(spark, small_dir)
    jobs.run_once(spark, polls, RING, lake)
    before = [rows_of_spark(t) for t in (lk.read_bronze(spark, lake), jobs.read_current(spark, lake), jobs.read_history(spark, lake))]
    jobs.run_once(spark, polls, RING, lake)
    after = [rows_of_spark(t) for t in (lk.read_bronze(spark, lake), jobs.read_current(spark, lake), jobs.read_history(spark, lake))]
    for a, b in zip(before, after):
        assert same_multiset(a, b)


def test_last_known_states_survive_a_stopped_merge(spark, odd_dir, scratch, monkeypatch):
    typed = type_states(inputs.bronze(spark, odd_dir)).cache()
    lake = lk.Lake(scratch)
    assert jobs.read_last_known(spark, lake).count() == 0
    early, late = typed.where("minute(ingestion_timestamp) < 20"), typed.where("minute(ingestion_timestamp) >= 20")
    jobs.upsert_last_known(spark, late, lake)
    before = rows_of_spark(jobs.read_last_known(spark, lake))
    assert same_multiset(before, rows_of_spark(newest_per_address(late)))
    with monkeypatch.context() as patch:
        # The merged table can be written, but its version can't be recorded.
        patch.setattr(jobs, "_VERSIONS", T.StructType([T.StructField("version", T.DateType())]))
        with pytest.raises(Exception):
            jobs.upsert_last_known(spark, early, lake)
    assert same_multiset(rows_of_spark(jobs.read_last_known(spark, lake)), before)
    for _ in range(2):
        jobs.upsert_last_known(spark, early, lake)
        assert same_multiset(rows_of_spark(jobs.read_last_known(spark, lake)), rows_of_spark(newest_per_address(typed)))
