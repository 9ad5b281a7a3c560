"""The pipeline's jobs: ingest, refine, archive, backfill and the layered runs.

Each job reads through Spark, writes through Spark and lets write errors
propagate.  Tables live in a ``Lake`` (see ``airstate.sources.lake``); the
bronze input may also be any raw DataFrame, such as an existing flat table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstate.functions.casts import type_states
from airstate.operators import gold
from airstate.operators import snapshots as snap
from airstate.operators.enrich import to_silver
from airstate.operators.laststate import merge_last_known
from airstate.operators.quality import enrichment_report
from airstate.schema import BRONZE_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA, SNAPSHOT_ID, STAMP, TYPED_SCHEMA
from airstate.sources import lake as lk
from airstate.sources.polls import files_of_new_polls, polls_to_bronze

DAY_MICROS = 86_400_000_000
REPORT_COLUMNS = ["row_count", "distinct_before", "rows_after", "distinct_after", "counts_equal"]


# ---------------------------------------------------------------- ingest


def pending_files(spark: SparkSession, polls: DataFrame, lake: lk.Lake) -> DataFrame:
    """Distinct landed files whose poll is not yet a committed bronze snapshot."""
    return files_of_new_polls(polls, lk.committed_stamps(spark, lake).distinct())


def ingest(spark: SparkSession, polls: DataFrame, lake: lk.Lake) -> DataFrame:
    """Append landed polls to bronze, once per poll; returns the stamps it added.

    A poll whose ``polled_at`` is already a committed snapshot is skipped
    whole; repeated files count once; files with NULL or empty states add
    nothing.  Each new poll is written as its own snapshot folder (replacing
    any partial folder of an interrupted run), then recorded in the ledger,
    so running again, or after a stop at any point, adds nothing twice.
    """
    files = pending_files(spark, polls, lake)
    rows = polls_to_bronze(files, dedupe=False)
    lk.replace_snapshots(rows, lake.bronze, lake.fmt)
    added = files.where(F.size("states") > 0).select(F.unix_micros("polled_at")).distinct().collect()
    stamps = stamp_rows(spark, [r[0] for r in added])
    lk.record_stamps(stamps, lake)
    return stamps


def stamp_rows(spark: SparkSession, micros: Sequence[int]) -> DataFrame:
    """Stamps given in microseconds since 1970, as rows."""
    rows = spark.createDataFrame([(m,) for m in micros], "micros bigint")
    return rows.select(F.timestamp_micros("micros").alias(STAMP))


def bronze_rows(spark: SparkSession, lake: lk.Lake, stamps: DataFrame) -> DataFrame:
    """Bronze rows of the given snapshots."""
    rows = lk.drop_layout(lk.read_bronze(spark, lake)).join(stamps, STAMP, "left_semi")
    return rows.select(*BRONZE_COLUMNS)


# ---------------------------------------------------------------- refine


def refine(spark: SparkSession, bronze: DataFrame, ring, lake: lk.Lake) -> DataFrame:
    """Build the current silver table from the newest bronze snapshot.

    Writes the 26-column current table (replacing it whole) and returns the
    enrichment report: rows and distinct rows (stamp ignored) before and
    after enrichment, and whether they agree.  The report is also appended
    to ``lake.reports`` with the run's time.
    """
    raw = snap.latest_snapshot(bronze).select(*BRONZE_COLUMNS)
    silver = to_silver(raw, ring)
    lk.replace_table(silver, lake.current, lake.fmt)
    current = lk.read_table(spark, lake.current, lake.fmt, SILVER_SCHEMA)
    report = enrichment_report(type_states(raw), current)
    report.withColumn("run_at", F.lit(datetime.now(timezone.utc)).cast("timestamp")).write.mode(
        "append"
    ).parquet(f"{lake.reports}/enrichment")
    return report


def read_current(spark: SparkSession, lake: lk.Lake) -> DataFrame:
    return lk.read_table(spark, lake.current, lake.fmt, SILVER_SCHEMA).select(*SILVER_COLUMNS)


# ---------------------------------------------------------------- archive


def archive(spark: SparkSession, lake: lk.Lake) -> None:
    """Copy the current snapshot into history, replacing that snapshot's earlier copy."""
    current = lk.read_table(spark, lake.current, lake.fmt, SILVER_SCHEMA)
    lk.replace_snapshots(current.select(*SILVER_COLUMNS), lake.history, lake.fmt)


def read_history(spark: SparkSession, lake: lk.Lake) -> DataFrame:
    h = lk.read_table(spark, lake.history, lake.fmt, SILVER_SCHEMA)
    return lk.drop_layout(h).select(*SILVER_COLUMNS)


def history_stamps(spark: SparkSession, lake: lk.Lake) -> DataFrame:
    h = lk.read_table(spark, lake.history, lake.fmt, SILVER_SCHEMA)
    return h.select(STAMP).distinct()


# ---------------------------------------------------------------- backfill


def backfill(spark: SparkSession, bronze: DataFrame, ring, lake: lk.Lake) -> int:
    """Refine every bronze snapshot missing from history, oldest day first.

    The missing stamps are found once.  Each UTC day is then read by a range
    of stamps and moved once, into whole snapshot folders, so a stopped run loses at
    most its open day and the next run continues where history ends.  Returns
    the snapshots added.
    """
    missing = bronze.select(STAMP).where(F.col(STAMP).isNotNull()).distinct()
    missing = missing.join(history_stamps(spark, lake), STAMP, "left_anti")
    days: dict[int, list[int]] = {}
    for (micros,) in missing.select(F.unix_micros(STAMP)).collect():
        days.setdefault(micros // DAY_MICROS, []).append(micros)
    for _, stamps in sorted(days.items()):
        first, last = (F.timestamp_micros(F.lit(m)) for m in (min(stamps), max(stamps)))
        rows = bronze.where(F.col(STAMP).between(first, last))
        rows = rows.join(F.broadcast(stamp_rows(spark, stamps)), STAMP, "left_semi")
        lk.replace_snapshots(to_silver(rows.select(*BRONZE_COLUMNS), ring), lake.history, lake.fmt)
    return sum(map(len, days.values()))


# ---------------------------------------------------------------- gold

GOLD_TABLES = {
    "snapshot_summary": gold.snapshot_summary,
    "country_traffic": gold.country_traffic,
    "category_mix": gold.category_mix,
    "region_vertical_counts": gold.region_vertical_counts,
}
_SNAPSHOT_KEY = T.StructType([T.StructField(SNAPSHOT_ID, T.LongType())])


def write_gold(spark: SparkSession, lake: lk.Lake) -> None:
    """Summarise into each gold table the history snapshots that it lacks.

    A snapshot's folder appears whole, so a stopped run continues with the
    missing ones, and a further run finds nothing to do.
    """
    history = lk.read_table(spark, lake.history, lake.fmt, _SNAPSHOT_KEY)
    for name, summarise in GOLD_TABLES.items():
        path = f"{lake.gold}/{name}"
        held = lk.read_table(spark, path, lake.fmt, _SNAPSHOT_KEY).select(SNAPSHOT_ID).distinct()
        missing = history.select(SNAPSHOT_ID).distinct().join(held, SNAPSHOT_ID, "left_anti")
        if not missing.isEmpty():
            lacking = history.join(F.broadcast(missing), SNAPSHOT_ID, "left_semi")
            lk.replace_snapshots(summarise(lacking), path, lake.fmt)


def read_gold(spark: SparkSession, lake: lk.Lake, name: str) -> DataFrame:
    schema = GOLD_TABLES[name](spark.createDataFrame([], SILVER_SCHEMA)).schema
    return lk.read_table(spark, f"{lake.gold}/{name}", lake.fmt, schema).select(*schema.names)


# ---------------------------------------------------------------- layered runs


def run_once(spark: SparkSession, polls: DataFrame, ring, lake: lk.Lake) -> DataFrame:
    """The scheduled run: ingest landed polls, refine the newest snapshot, archive it."""
    ingest(spark, polls, lake)
    report = refine(spark, lk.read_bronze(spark, lake), ring, lake)
    archive(spark, lake)
    return report


def run_all_layers(spark: SparkSession, polls: DataFrame, ring, lake: lk.Lake) -> None:
    """Ingest landed polls, bring history up to date and write the gold tables."""
    ingest(spark, polls, lake)
    backfill(spark, lk.drop_layout(lk.read_bronze(spark, lake)), ring, lake)
    write_gold(spark, lake)


def poll_completion(polls: DataFrame) -> DataFrame:
    """One row per poll (``polled_at``): when its last file landed (``completed_at``)."""
    return polls.groupBy("polled_at").agg(F.max("landed_at").alias("completed_at"))


def poll_cycles(spark: SparkSession, polls: DataFrame, ring, lake: lk.Lake) -> None:
    """Run ingest, refine and archive once per poll, in the order in which polls completed.

    Each cycle is the scheduled run on that poll's files.  A rerun after a
    stop repeats at most the cycles since, and adds nothing twice.
    """
    order = poll_completion(polls).orderBy("completed_at", "polled_at")
    for (micros,) in order.select(F.unix_micros("polled_at")).collect():
        run_once(spark, polls.where(F.col("polled_at") == F.timestamp_micros(F.lit(micros))), ring, lake)


# ---------------------------------------------------------------- last known state

_VERSIONS = T.StructType([T.StructField("version", T.LongType()), T.StructField("folder", T.StringType())])


def _last_known_version(spark: SparkSession, lake: lk.Lake) -> tuple[int, str | None]:
    """The number and the folder of the table's current version; 0 and None before the first."""
    versions = lk.read_table(spark, f"{lake.last_known}/versions", schema=_VERSIONS)
    newest = versions.agg(F.max("version"), F.max_by("folder", F.struct("version", "folder"))).first()
    return newest[0] or 0, newest[1]


def read_last_known(spark: SparkSession, lake: lk.Lake) -> DataFrame:
    """Each address's most recent typed report, as the last merge left it."""
    _, folder = _last_known_version(spark, lake)
    if folder is None:
        return spark.createDataFrame([], TYPED_SCHEMA)
    return spark.read.parquet(folder).select(*BRONZE_COLUMNS)


def upsert_last_known(spark: SparkSession, reports: DataFrame, lake: lk.Lake) -> None:
    """Merge a batch of typed reports into the stored table of last known states.

    A newer report replaces its address's stored one; an older or equal one changes
    nothing, so a batch can be merged again.  The merged table is written beside the
    stored one and takes its place once it is complete: a stopped run leaves the
    stored table as it was.  Earlier versions stay until they are cleaned up.
    """
    version, _ = _last_known_version(spark, lake)
    folder = f"{lake.last_known}/{uuid.uuid4().hex}"
    merge_last_known(read_last_known(spark, lake), reports).write.parquet(folder)
    row = spark.createDataFrame([(version + 1, folder)], _VERSIONS)
    row.coalesce(1).write.mode("append").parquet(f"{lake.last_known}/versions")


# ---------------------------------------------------------------- cleaning


def dedupe(bronze: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the cleaned bronze table: each distinct raw row once, per snapshot folder."""
    lk.replace_snapshots(bronze.select(*BRONZE_COLUMNS).distinct(), path, fmt)


def quarantine(bronze: DataFrame, clean_path: str, bad_path: str, fmt: str = "parquet") -> None:
    """Split bronze into a clean table and a quarantine table holding each bad row's reason.

    Clean plus quarantined rows give back bronze exactly, as multisets.
    """
    from airstate.operators.quality import split_bad_reports

    clean, bad = split_bad_reports(bronze)
    lk.replace_snapshots(clean, clean_path, fmt)
    lk.replace_snapshots(bad, bad_path, fmt)
