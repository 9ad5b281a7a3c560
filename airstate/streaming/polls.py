"""Continuous ingest of landed poll files into bronze, exactly once across restarts.

The stream reads landed files in arrival order and hands each micro-batch
to ``StreamIngest``, which:

* drops files (``poll_id``) already ingested by an earlier micro-batch,
  using a file ledger, so a repeated file counts once however late it lands;
* skips polls whose stamp was already in bronze before the stream started;
* writes the batch's rows into folders keyed by (snapshot, micro-batch) with
  dynamic partition overwrite, so a replayed micro-batch rewrites exactly
  its own folders and never doubles a row;
* records the batch's files in the ledger after the rows are written.

Late files are ingested under their own poll's stamp; nothing is dropped
for lateness.  With ``current`` enabled it also rebuilds the current silver
table whenever a batch touches the newest snapshot, so a late file of an
older poll never replaces a newer snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstate.operators.enrich import to_silver
from airstate.operators.snapshots import newest_micros
from airstate.schema import SILVER_SCHEMA, BRONZE_COLUMNS, BRONZE_SCHEMA, LAYOUT_COLUMNS, POLL_SCHEMA, STAMP
from airstate.sources import lake as lk
from airstate.sources.polls import polls_to_bronze

BATCH = "landing_batch"
FILE_LEDGER_SCHEMA = T.StructType(
    [T.StructField("poll_id", T.LongType(), False), T.StructField(BATCH, T.LongType(), False)]
)


@dataclass(frozen=True)
class StreamTables:
    """Where the stream keeps its bronze rows, file ledger and checkpoint."""

    root: str
    fmt: str = "parquet"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze_stream"

    @property
    def files(self) -> str:
        return f"{self.root}/ingested_files"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def current(self) -> str:
        return f"{self.root}/silver_current"


def read_stream_bronze(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Rows the stream has written (19 bronze columns)."""
    empty = T.StructType(
        list(BRONZE_SCHEMA.fields)
        + [
            T.StructField(lk.SNAPSHOT_DATE, T.DateType()),
            T.StructField(lk.SNAPSHOT_ID, T.LongType()),
            T.StructField(BATCH, T.LongType()),
        ]
    )
    df = lk.read_table(spark, tables.bronze, tables.fmt, empty)
    return df.select(*BRONZE_COLUMNS)


class StreamIngest:
    """The micro-batch function of the ingest stream (see the module docstring)."""

    def __init__(self, tables: StreamTables, base: DataFrame | None = None, ring=None):
        self.tables = tables
        self.base = base
        self.ring = ring
        self.base_stamps = None
        self.base_newest = None
        if base is not None:
            self.base_stamps = base.select(F.col(STAMP).alias("polled_at")).distinct()
            self.base_newest = newest_micros(base)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        files = self.new_files(batch, batch_id)
        self.write_rows(files, batch_id)
        self.record_files(files, batch_id)
        if self.ring is not None:
            touched = [r[0] for r in files.where(F.size("states") > 0).select(F.unix_micros("polled_at")).distinct().collect()]
            self._refresh_current(batch.sparkSession, touched)

    def new_files(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Distinct files of the batch not ingested by an earlier batch nor already in the base."""
        spark = batch.sparkSession
        seen = lk.read_table(spark, self.tables.files, "parquet", FILE_LEDGER_SCHEMA).where(F.col(BATCH) < batch_id)
        files = batch.dropDuplicates(["poll_id"]).join(seen.select("poll_id"), "poll_id", "left_anti")
        if self.base_stamps is not None:
            files = files.join(self.base_stamps, "polled_at", "left_anti").select(batch.columns)
        return files

    def write_rows(self, files: DataFrame, batch_id: int) -> None:
        """Write the batch's rows into its own (snapshot, batch) folders, replacing an earlier attempt."""
        t = self.tables
        (
            lk.with_layout(polls_to_bronze(files, dedupe=False))
            .withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.format(t.fmt)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*LAYOUT_COLUMNS, BATCH)
            .save(t.bronze)
        )

    def record_files(self, files: DataFrame, batch_id: int) -> None:
        """Record the batch's files as ingested (after their rows are written)."""
        files.select("poll_id", F.lit(batch_id).cast("bigint").alias(BATCH)).write.mode("append").parquet(
            self.tables.files
        )

    def _current_stamp(self, spark: SparkSession):
        t = self.tables
        if not lk.path_exists(spark, t.current):
            return None
        # A stop while the table was replaced leaves its folder without files.
        return newest_micros(lk.read_table(spark, t.current, t.fmt, SILVER_SCHEMA))

    def _refresh_current(self, spark: SparkSession, touched) -> None:
        """Rebuild the current table when the batch touched the newest snapshot.

        Only the newest touched stamp, the current table's stamp and the
        stamp newest in bronze before the stream are compared, and only the
        rows of the chosen snapshot are read (by folder), so each batch costs
        one snapshot, not the whole table.
        """
        shown = self._current_stamp(spark)
        known = [s for s in [shown, self.base_newest] if s is not None]
        best_known = max(known) if known else None
        candidate = max(touched) if touched else None
        if candidate is not None and (best_known is None or candidate >= best_known):
            newest = candidate
        elif shown is None and best_known is not None:
            newest = best_known
        else:
            return
        stream_rows = lk.read_table(spark, self.tables.bronze, self.tables.fmt)
        rows = stream_rows.where(F.col(lk.SNAPSHOT_ID) == F.lit(newest)).select(*BRONZE_COLUMNS)
        if self.base is not None:
            rows = self.base.where(F.col(STAMP) == F.timestamp_micros(F.lit(newest))).select(*BRONZE_COLUMNS).unionByName(rows)
        lk.replace_table(to_silver(rows, self.ring), self.tables.current, self.tables.fmt)


def start_poll_stream(
    spark: SparkSession,
    landing: str,
    tables: StreamTables,
    base: DataFrame | None = None,
    ring=None,
    fmt: str = "json",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream over the landing folder; returns the ``StreamingQuery``.

    ``base`` is bronze as it stood before the stream (its polls are
    skipped); with ``ring`` the current silver table is kept up to date.
    ``available_now`` processes what has landed and stops (a scheduled
    catch-up run); otherwise it runs until stopped.
    """
    reader = spark.readStream.schema(POLL_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = reader.load(landing)
    writer = landed.writeStream.foreachBatch(StreamIngest(tables, base, ring)).option(
        "checkpointLocation", tables.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
