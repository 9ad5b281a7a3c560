"""A live table of flights, kept up to date from the stream of landed polls.

A flight is a stretch of polls that saw an aircraft in the air under one
callsign without a pause longer than the gap.  Spark's session windows would
drop files that land after the watermark.  Here a late file may extend a flight,
join two or add one at any time, so the stream's state keeps the times at which
each (address, callsign) was seen.

Each micro-batch writes only the flights that it changed.  A reader takes the last
version of each; every ``FOLD_EVERY`` batches they are merged into one table,
so that reading doesn't grow dearer with the stream's age.  A batch that runs
again after a stop replaces what it wrote the first time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.schema import POLL_SCHEMA
from airstate.sources.lake import path_exists, read_table

GAP_MINUTES = 60
FOLD_EVERY = 50
CHANGE_SCHEMA = "icao24 string, callsign string, first_seen long, last_seen long, polls long"
# Files without any aircraft still tell how late it is.  They are counted under a
# null address, over several keys so that no task gets them all.
CLOCKS = 16
AIRCRAFT = ["icao24", "callsign"]
SIGHTED = pa.schema([("icao24", pa.string()), ("callsign", pa.string()), ("seen", pa.int64())])
# Aircraft are updated by the share: a call for each of them would take longer than
# its work.  A stream must keep the number that it began with.
SHARES = 1024


@dataclass(frozen=True)
class FlightTables:
    """Where the stream keeps its flights and its checkpoint."""

    root: str

    @property
    def changes(self) -> str:
        return f"{self.root}/flight_changes"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def folds(self) -> str:
        return f"{self.root}/flight_folds"

    def folded(self, batch_id: int) -> str:
        return f"{self.root}/flights/{batch_id}"


def sightings(polls: DataFrame) -> DataFrame:
    """(icao24, callsign, seen) for aircraft in the air, once per file, and the files' own times.

    ``seen`` is in microseconds since 1970.  Rows without an address are the clock.
    """
    named = F.transform(
        F.filter("states", lambda s: ~s["on_ground"] & s["icao24"].isNotNull()),
        lambda s: F.struct(s["icao24"].alias("icao24"), F.nullif(F.trim(s["callsign"]), F.lit("")).alias("callsign")),
    )
    clock = F.pmod("poll_id", F.lit(CLOCKS)).cast("string")
    clock = F.array(F.struct(F.lit(None).cast("string").alias("icao24"), clock.alias("callsign")))
    every = F.concat(F.coalesce(F.array_distinct(named), F.array().cast("array<struct<icao24:string,callsign:string>>")), clock)
    return polls.select(F.explode(every).alias("s"), F.unix_micros("polled_at").alias("seen")).select("s.*", "seen")


def _flights(sighted: pd.DataFrame, gap: int) -> pd.DataFrame:
    """The flights in distinct sightings that are sorted by aircraft, callsign and time."""
    aircraft = sighted.groupby(AIRCRAFT, dropna=False, sort=False).ngroup().to_numpy()
    seen = sighted["seen"].to_numpy(np.int64)
    starts = np.ones(len(seen), bool)
    starts[1:] = (aircraft[1:] != aircraft[:-1]) | (np.diff(seen) > gap)
    first = np.flatnonzero(starts)
    after = np.append(first[1:], len(seen))[: len(first)]
    flights = sighted.iloc[first].rename(columns={"seen": "first_seen"})
    return flights.assign(last_seen=seen[after - 1], polls=after - first)


def _packed(sighted: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(sighted, SIGHTED, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, SIGHTED, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def changed_flights(polls: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The flights that each micro-batch of the stream ``polls`` adds or changes.

    Times are in microseconds.  A flight that no longer starts where it did is
    given once more with 0 polls.
    """
    gap = gap_minutes * 60_000_000

    def update(_: tuple, batches: Iterable[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        known = pa.ipc.open_stream(state.get[0]).read_all() if state.exists else SIGHTED.empty_table()
        known = known.to_pandas()
        sighted = pd.concat([known, *(b[SIGHTED.names] for b in batches)]).drop_duplicates()
        sighted = sighted.sort_values(SIGHTED.names, ignore_index=True)
        state.update((_packed(sighted),))
        before, after = _flights(known, gap), _flights(sighted, gap)
        both = pd.concat([before.assign(gone=True), after.assign(gone=False)], ignore_index=True)
        changed = both.drop_duplicates([c for c in both.columns if c != "gone"], keep=False)
        changed = changed.drop_duplicates([*AIRCRAFT, "first_seen"], keep="last")
        last_seen = changed["last_seen"].where(~changed["gone"], changed["first_seen"])
        changed = changed.assign(last_seen=last_seen, polls=changed["polls"].where(~changed["gone"], 0))
        yield changed[[*AIRCRAFT, "first_seen", "last_seen", "polls"]]

    shared = sightings(polls).withColumn("share", F.pmod(F.xxhash64(*AIRCRAFT), F.lit(SHARES)))
    return shared.groupBy("share").applyInPandasWithState(
        update, CHANGE_SCHEMA, "sighted binary", "update", "NoTimeout"
    )


def _last_versions(changes: DataFrame) -> DataFrame:
    last = F.max(F.struct("batch", "last_seen", "polls")).alias("v")
    return changes.groupBy("icao24", "callsign", "first_seen").agg(last).select(
        "icao24", "callsign", "first_seen", "v.last_seen", "v.polls", "v.batch"
    )


def _versions(spark: SparkSession, tables: FlightTables, until: int | None = None) -> DataFrame:
    """The last version of every flight, from the newest merged table and the changes since."""
    changes = read_table(spark, tables.changes, schema=spark.createDataFrame([], CHANGE_SCHEMA + ", batch long").schema)
    folds = read_table(spark, tables.folds, schema=spark.createDataFrame([], "batch long").schema)
    if until is not None:
        changes, folds = changes.where(F.col("batch") <= until), folds.where(F.col("batch") < until)
    newest = folds.agg(F.max("batch")).first()[0]
    if newest is not None:
        merged = spark.read.parquet(tables.folded(newest))
        changes = changes.where(F.col("batch") > newest).unionByName(merged)
    return _last_versions(changes)


def write_changes(tables: FlightTables, fold_every: int = FOLD_EVERY):
    """The function that stores a micro-batch, replacing an earlier attempt at it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (
            batch.withColumn("batch", F.lit(batch_id).cast("long"))
            .hint("rebalance")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(tables.changes)
        )
        if (batch_id + 1) % fold_every == 0:
            flights = _versions(spark, tables, batch_id).where("polls > 0")
            flights.write.mode("overwrite").parquet(tables.folded(batch_id))
            done = spark.createDataFrame([(batch_id,)], "batch long")
            done.coalesce(1).write.mode("append").parquet(tables.folds)

    return write


def start_flight_stream(
    spark: SparkSession,
    landing: str,
    tables: FlightTables,
    gap_minutes: int = GAP_MINUTES,
    fmt: str = "json",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    fold_every: int = FOLD_EVERY,
):
    """Keep the flights up to date from the files in ``landing``; returns the ``StreamingQuery``.

    Start it again with the same tables to go on after a stop.  ``gap_minutes``
    must then stay as it was.
    """
    reader = spark.readStream.schema(POLL_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        changed_flights(reader.load(landing), gap_minutes)
        .writeStream.foreachBatch(write_changes(tables, fold_every))
        .outputMode("update")
        .option("checkpointLocation", tables.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _time(micros: str) -> Column:
    return F.timestamp_micros(micros).alias(micros)


def read_flights(spark: SparkSession, tables: FlightTables, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """All flights seen so far: icao24, callsign, first_seen, last_seen, polls and closed.

    A flight is closed when the newest poll of all files came more than
    ``gap_minutes`` after the aircraft was last seen.  A late file can still
    reach into a closed flight.
    """
    if not path_exists(spark, tables.changes):
        flights = spark.createDataFrame([], CHANGE_SCHEMA)
    else:
        flights = _versions(spark, tables).where("polls > 0")
    newest = flights.where("icao24 is null").agg(F.max("last_seen")).first()[0]
    closed = F.lit(newest).cast("long") - F.col("last_seen") > gap_minutes * 60_000_000
    return flights.where("icao24 is not null").select(
        "icao24", "callsign", _time("first_seen"), _time("last_seen"), "polls", closed.alias("closed")
    )


FLIGHT_SESSIONS_SQL = """
WITH seen AS (
  SELECT DISTINCT s.icao24 AS icao24, nullif(trim(s.callsign, ' '), '') AS callsign, polled_at AS t
  FROM (SELECT polled_at, unnest(states) AS s FROM polls) WHERE s.on_ground = false AND s.icao24 IS NOT NULL
), marked AS (
  SELECT *, coalesce(epoch_us(t) - epoch_us(lag(t) OVER w) > 3600000000, false) AS starts
  FROM seen WINDOW w AS (PARTITION BY icao24, callsign ORDER BY t)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY icao24, callsign ORDER BY t) AS flight FROM marked
)
SELECT icao24, callsign, min(t) AS first_seen, max(t) AS last_seen, count(*) AS polls,
  (SELECT epoch_us(max(polled_at)) FROM polls) - epoch_us(max(t)) > 3600000000 AS closed
FROM numbered GROUP BY icao24, callsign, flight"""
