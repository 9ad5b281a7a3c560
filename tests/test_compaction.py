"""Compaction of bronze: rows stay the same wherever a run stops."""


import pytest
from pyspark.sql import functions as F

from airstate.operators import snapshots as snap
from airstate.plans import compaction, inputs, jobs, pipeline
from airstate.schema import BRONZE_COLUMNS, STAMP
from airstate.sources import lake as lk
from compare import duck, rows_of_duck, rows_of_spark, same_multiset


@pytest.fixture()
def seeded(spark, odd_dir, scratch):
    lake = lk.Lake(scratch)
    source = inputs.bronze(spark, odd_dir)
    # Twenty snapshots around a midnight, repeated rows and nulls included.
    stamps = source.select(STAMP).distinct().orderBy(STAMP).limit(20)
    lk.seed_bronze(source.join(stamps, STAMP, "left_semi"), lake)
    second_day = lk.read_bronze(spark, lake).where(F.col(STAMP) > "2026-03-02 02:00:00")
    moved = second_day.select(*BRONZE_COLUMNS).withColumn(STAMP, F.col(STAMP) + F.expr("interval 1 day"))
    lk.replace_snapshots(moved, lake.bronze)
    return lake


def bronze_of(spark, lake):
    return rows_of_spark(lk.read_bronze(spark, lake).select(*BRONZE_COLUMNS, lk.SNAPSHOT_ID, lk.SNAPSHOT_DATE))


def test_compaction_keeps_rows_and_a_rerun_rewrites_nothing(spark, seeded):
    before = bronze_of(spark, seeded)
    report = {r["day"]: r for r in compaction.compact(spark, seeded).collect()}
    assert same_multiset(bronze_of(spark, seeded), before)
    assert len(report) == 2 and sum(r["row_count"] for r in report.values()) == len(before)
    assert all(r["files_before"] >= r["snapshots"] > 1 and r["files_after"] == 1 for r in report.values())
    files = set(lk.read_bronze(spark, seeded).inputFiles())
    again = compaction.compact(spark, seeded).collect()
    assert set(lk.read_bronze(spark, seeded).inputFiles()) == files
    assert all(r["files_before"] == r["files_after"] == 1 for r in again)


def test_days_keep_files_near_the_target(spark, seeded):
    size = max(r["bytes"] for r in compaction.day_files(spark, seeded).collect())
    before, target = bronze_of(spark, seeded), size // 6
    compaction.compact(spark, seeded, target)
    assert same_multiset(bronze_of(spark, seeded), before)
    files = compaction.day_files(spark, seeded, target).collect()
    assert max(r["files"] for r in files) > 1 and all(r["small_files"] < 2 for r in files)


def test_no_file_grows_far_beyond_the_target(spark, seeded):
    day = compaction.day_files(spark, seeded).agg(F.min("day")).first()[0]
    copy = compaction.copy_day(spark, seeded, day, 1)
    size = spark.read.parquet(copy).select("_metadata.file_size").first()[0]
    compaction.replace_day(spark, seeded, day, copy, size * 10 // 19)
    files = {r["day"]: r["files"] for r in compaction.day_files(spark, seeded).collect()}
    assert files[day] == 3


@pytest.mark.parametrize("stop_after", ["copying", "recording", "emptying", "replacing"])
def test_a_stopped_run_is_finished_by_the_next(spark, seeded, monkeypatch, stop_after):
    before = bronze_of(spark, seeded)

    class Stop(Exception):
        pass

    def stopped(*args, **kwargs):
        raise Stop

    with monkeypatch.context() as patch:
        if stop_after == "copying":
            patch.setattr(compaction, "_record_swap", stopped)
        elif stop_after == "recording":
            patch.setattr(compaction, "replace_day", stopped)
        elif stop_after == "emptying":
            write = compaction._write_sorted

            def write_nothing(rows, files, path, fmt):
                # As if the job died when the old files were gone and the new ones not yet there.
                write(rows if "bronze_copies" in path else rows.limit(0), files, path, fmt)
                if "bronze_copies" not in path:
                    raise Stop

            patch.setattr(compaction, "_write_sorted", write_nothing)
        else:
            record = compaction._record_swap

            def record_open_only(spark, lake, day, copy, done):
                if done:
                    raise Stop
                record(spark, lake, day, copy, done)

            patch.setattr(compaction, "_record_swap", record_open_only)
        with pytest.raises(Stop):
            compaction.compact(spark, seeded)
    assert same_multiset(bronze_of(spark, seeded), before)
    report = compaction.compact(spark, seeded).collect()
    assert same_multiset(bronze_of(spark, seeded), before)
    assert [r["files_after"] for r in report] == [1, 1]


def test_polls_go_on_after_compaction(spark, seeded, odd_dir):
    compaction.compact(spark, seeded)
    newest = rows_of_spark(snap.latest_snapshot(lk.read_bronze(spark, seeded)).select(*BRONZE_COLUMNS))
    top = snap.newest_micros(lk.read_bronze(spark, seeded))
    whole = lk.read_bronze(spark, seeded).where(F.unix_micros(STAMP) == top).select(*BRONZE_COLUMNS)
    assert newest and same_multiset(newest, rows_of_spark(whole))
    count = lk.read_bronze(spark, seeded).count()
    polls = inputs.polls(spark, odd_dir)
    late = polls.where(F.size("states") > 0).orderBy("polled_at").limit(3)
    added = jobs.bronze_rows(spark, seeded, jobs.ingest(spark, late, seeded)).count()
    assert added and lk.read_bronze(spark, seeded).count() == count + added
    jobs.ingest(spark, late, seeded)
    assert lk.read_bronze(spark, seeded).count() == count + added


def test_compacting_an_empty_lake(spark, scratch):
    assert compaction.compact(spark, lk.Lake(scratch)).count() == 0


def test_all_days_are_reported(spark, small_dir):
    report = pipeline.compact_bronze(spark, small_dir).cache()
    counts = rows_of_spark(report.select("day", "snapshots", "row_count"))
    assert same_multiset(counts, rows_of_duck(duck(small_dir), pipeline.BRONZE_DAYS_SQL))
    assert all(r["files_before"] >= r["snapshots"] and r["files_after"] == 1 for r in report.collect())
