"""Emergency alerts from the stream of landed polls, each raised exactly once.

An aircraft reports an emergency by its transponder code.  The same report can
reach the stream many times: files land twice, and a state can be repeated in a
poll.  Spark's streaming state remembers every alert raised, without a time
limit, so that a repeat is recognised hours later and no late file is dropped.
Emergencies are rare, so that state stays small.

The alert table is written by Spark's file sink.  Its log and the checkpoint
together make a restarted stream go on without a gap or a repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstate.schema import POLL_SCHEMA, STATE_STRUCT
from airstate.sources.lake import read_table

# Transponder codes for hijacking, radio failure and general emergency.
EMERGENCY_CODES = ("7500", "7600", "7700")
ALERT_FIELDS = ["icao24", "callsign", "squawk", "longitude", "latitude"]
ALERT_SCHEMA = T.StructType([POLL_SCHEMA["polled_at"], *(STATE_STRUCT[c] for c in ALERT_FIELDS)])


def emergency_states(polls: DataFrame) -> DataFrame:
    """The states in ``polls`` that carry an emergency code, each distinct one once.

    Works on streams and on tables.  Other states are dropped inside their file's
    list, so only emergencies are shuffled.
    """
    urgent = F.filter("states", lambda s: s["squawk"].isin(*EMERGENCY_CODES))
    states = polls.select("polled_at", F.explode(urgent).alias("s"))
    return states.select("polled_at", *(F.col("s")[c].alias(c) for c in ALERT_FIELDS)).dropDuplicates()


def start_alert_stream(
    spark: SparkSession,
    landing: str,
    alerts: str,
    checkpoint: str,
    fmt: str = "json",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Append alerts from the files in ``landing`` to the table ``alerts``; returns the ``StreamingQuery``.

    ``available_now`` works off what has landed and stops; otherwise the stream
    runs until stopped.  Start it again with the same ``checkpoint`` to go on.
    """
    reader = spark.readStream.schema(POLL_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        emergency_states(reader.load(landing))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", alerts)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts raised so far; empty before the first batch."""
    return read_table(spark, alerts, schema=ALERT_SCHEMA).select(*ALERT_SCHEMA.names)


EMERGENCY_ALERTS_SQL = f"""
SELECT DISTINCT polled_at, s.icao24, s.callsign, s.squawk, s.longitude, s.latitude
FROM (SELECT polled_at, unnest(states) AS s FROM polls) WHERE s.squawk IN {EMERGENCY_CODES}"""
