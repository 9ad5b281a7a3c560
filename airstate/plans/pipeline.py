"""Named queries that run the pipeline's jobs and return the tables they leave.

Each run keeps its lake in a fresh folder below ``spark.checkpoint.dir``;
where bronze starts from the source ``state_vectors`` table, the lake reads
that table in place as its base and writes only new snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstate.functions.casts import type_states
from airstate.operators.snapshots import latest_snapshot
from airstate.plans import compaction, inputs, jobs
from airstate.schema import BRONZE_COLUMNS, STAMP
from airstate.session import pin_utc, run_folder
from airstate.sources.catalog import table_path
from airstate.sources import lake as lk


def _lake(spark: SparkSession, name: str) -> lk.Lake:
    return lk.Lake(run_folder(spark, name))


def _seeded_lake(spark: SparkSession, data_dir: str, name: str) -> lk.Lake:
    """A lake whose bronze starts as the source ``state_vectors`` table, read in place."""
    pin_utc(spark)
    return lk.Lake(run_folder(spark, name), base=table_path(data_dir, "state_vectors"))


def refine_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the current silver table; returns the table as written."""
    lake = _lake(spark, "refine")
    jobs.refine(spark, inputs.bronze(spark, data_dir), inputs.region_ring(spark, data_dir), lake)
    return jobs.read_current(spark, lake)


def enrichment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report refine keeps: rows and distinct rows before and after enrichment."""
    lake = _lake(spark, "refine")
    return jobs.refine(spark, inputs.bronze(spark, data_dir), inputs.region_ring(spark, data_dir), lake)


def archive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine, then archive the current snapshot into (empty) history; returns history."""
    lake = _lake(spark, "archive")
    jobs.refine(spark, inputs.bronze(spark, data_dir), inputs.region_ring(spark, data_dir), lake)
    jobs.archive(spark, lake)
    return jobs.read_history(spark, lake)


def ingest_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed polls to bronze; returns the rows appended."""
    lake = _seeded_lake(spark, data_dir, "ingest")
    added = jobs.ingest(spark, inputs.polls(spark, data_dir), lake)
    return jobs.bronze_rows(spark, lake, added)


def layered_run_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed polls, refine the newest snapshot, archive it; returns history."""
    lake = _seeded_lake(spark, data_dir, "run-once")
    jobs.run_once(spark, inputs.polls(spark, data_dir), inputs.region_ring(spark, data_dir), lake)
    return jobs.read_history(spark, lake)


def build_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three layers from empty history and gold; returns the gold snapshot summary."""
    lake = _seeded_lake(spark, data_dir, "gold")
    jobs.run_all_layers(spark, inputs.polls(spark, data_dir), inputs.region_ring(spark, data_dir), lake)
    return jobs.read_gold(spark, lake, "snapshot_summary")


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine every bronze snapshot missing from history, oldest first; returns history."""
    lake = _lake(spark, "backfill")
    jobs.backfill(spark, inputs.bronze(spark, data_dir), inputs.region_ring(spark, data_dir), lake)
    return jobs.read_history(spark, lake)


def compact_bronze(
    spark: SparkSession, data_dir: str, target_bytes: int = compaction.TARGET_BYTES
) -> DataFrame:
    """Merge the small files that polls left in bronze; returns each day's rows and files."""
    lake = _lake(spark, "compact")
    lk.seed_bronze(inputs.bronze(spark, data_dir), lake)
    return compaction.compact(spark, lake, target_bytes)


# The rows and snapshots that compaction must find again; files depend on the writer.
BRONZE_DAYS_SQL = """
SELECT CAST(make_timestamp(epoch_us(ingestion_timestamp)) AS DATE) AS day,
  count(DISTINCT ingestion_timestamp) AS snapshots, count(*) AS row_count
FROM state_vectors GROUP BY 1"""


def dedupe_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned bronze table (each distinct raw row once); returns it."""
    path = run_folder(spark, "dedupe") + "/bronze_clean"
    jobs.dedupe(inputs.bronze(spark, data_dir), path)
    return lk.drop_layout(lk.read_table(spark, path)).select(*BRONZE_COLUMNS)


def quarantine_bad_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bronze into clean and quarantined tables; returns the quarantined rows."""
    root = run_folder(spark, "quarantine")
    jobs.quarantine(inputs.bronze(spark, data_dir), f"{root}/bronze_clean", f"{root}/bronze_quarantine")
    return lk.drop_layout(lk.read_table(spark, f"{root}/bronze_quarantine")).select(*BRONZE_COLUMNS, "reason")


def upsert_last_known_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the table of last known states up to date with bronze; returns it.

    All snapshots but the newest are merged first and the newest one afterwards, as
    by a run that follows a poll.
    """
    lake, bronze = _lake(spark, "last-known"), inputs.bronze(spark, data_dir)
    newest = latest_snapshot(bronze)
    earlier = bronze.join(newest.select(STAMP).distinct(), STAMP, "left_anti")
    for batch in (earlier, newest):
        jobs.upsert_last_known(spark, type_states(batch.select(*BRONZE_COLUMNS)), lake)
    return jobs.read_last_known(spark, lake)


def preview_current(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` rows of the current silver table as refine writes it."""
    from airstate.operators.snapshots import preview

    return preview(refine_current(spark, data_dir), n)


BRONZE_DB_TABLE = "BRONZE_STATES"


def database_url(spark: SparkSession) -> str:
    """The database of the relational copy: ``spark.airstate.jdbc.url`` when set.

    Otherwise a fresh embedded in-memory database, which only this JVM sees
    (so only local mode can write to it from the executors).
    """
    url = spark.conf.get("spark.airstate.jdbc.url", None)
    if url:
        return url
    import uuid

    return f"jdbc:derby:memory:airstate-{uuid.uuid4().hex[:12]};create=true"


def export_bronze_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the newest bronze snapshot into the database table; returns the rows it holds for it."""
    from airstate.sources.database import export_snapshot

    snapshot = latest_snapshot(inputs.bronze(spark, data_dir))
    return export_snapshot(spark, snapshot, database_url(spark), BRONZE_DB_TABLE)
