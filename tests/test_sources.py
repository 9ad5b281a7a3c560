"""Lake tables, schema merging, per-file lineage and the JDBC round trip."""

import uuid

import pytest
from pyspark.sql import functions as F

from airstate.operators import snapshots as snap
from airstate.operators.quality import source_files
from airstate.plans import inputs
from airstate.schema import BRONZE_COLUMNS, STAMP
from airstate.sources import lake as lk


def test_schema_merging_append(spark, small_dir, scratch):
    lake = lk.Lake(scratch)
    bronze = inputs.bronze(spark, small_dir)
    lk.seed_bronze(bronze, lake)
    extra = snap.latest_snapshot(bronze).withColumn(STAMP, F.col(STAMP) + F.expr("INTERVAL 15 MINUTES"))
    lk.append_partitioned(extra.withColumn("feed_version", F.lit("v2")), lake.bronze, merge_schema=True)
    merged = lk.drop_layout(lk.read_table(spark, lake.bronze, merge_schema=True))
    assert merged.columns == BRONZE_COLUMNS + ["feed_version"]
    assert merged.count() == bronze.count() + extra.count()
    assert merged.where(F.col("feed_version").isNull()).count() == bronze.count()
    assert merged.where(F.col("feed_version") == "v2").count() == extra.count()


def test_source_files_lists_only_files_holding_rows(spark, small_dir, scratch):
    lake = lk.Lake(scratch)
    lk.seed_bronze(inputs.bronze(spark, small_dir), lake)
    newest = snap.latest_snapshot(lk.read_bronze(spark, lake))
    files = [r["file_path"] for r in source_files(newest).collect()]
    sid = newest.select(lk.SNAPSHOT_ID).first()[0]
    assert files and all(f"snapshot_id={sid}/" in f for f in files)
    everything = source_files(lk.read_bronze(spark, lake)).count()
    assert everything > len(files)


def test_empty_lake_reads_empty(spark, scratch):
    assert lk.read_bronze(spark, lk.Lake(scratch)).count() == 0
    assert snap.latest_snapshot(lk.read_bronze(spark, lk.Lake(scratch))).count() == 0
