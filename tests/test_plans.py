"""Physical plans: no Python per row, filters reach the scan, snapshots prune folders."""

from pyspark.sql import functions as F

from airstate.operators import snapshots as snap
from airstate.plans import inputs, silver, summaries
from airstate.sources import lake as lk

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_runs_without_python(spark, small_dir):
    for df in [silver.current_silver(spark, small_dir), summaries.snapshot_summary(spark, small_dir)]:
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), text


def test_newest_snapshot_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(silver.latest_snapshot(spark, small_dir))
    assert "PushedFilters: [IsNotNull(ingestion_timestamp), EqualTo(ingestion_timestamp" in text


def test_newest_snapshot_prunes_lake_folders(spark, small_dir, scratch):
    lake = lk.Lake(scratch)
    lk.seed_bronze(inputs.bronze(spark, small_dir), lake)
    df = snap.latest_snapshot(lk.read_bronze(spark, lake))
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(snapshot_id" in text and "(snapshot_id#" in text
    newest = inputs.bronze(spark, small_dir).agg(F.max("ingestion_timestamp")).first()[0]
    assert df.count() == inputs.bronze(spark, small_dir).where(F.col("ingestion_timestamp") == newest).count()


def test_projection_prunes_columns(spark, small_dir):
    text = plan_text(silver.latest_stamp(spark, small_dir))
    assert "ReadSchema: struct<ingestion_timestamp:timestamp>" in text
