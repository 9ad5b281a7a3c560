"""Distinct aircraft of any period, from one small summary per snapshot.

Distinct counts can't be added up: an aircraft seen in two snapshots is one.  But
sketches of them can be merged, so each snapshot is summarised once, and every
later question is answered from the summaries without reading a report again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstate.operators.sketches import SKETCH_LOG_ENTRIES
from airstate.schema import STAMP
from airstate.sources.lake import read_table

SUMMARY_SCHEMA = f"{STAMP} timestamp, sketch binary"


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries, one per snapshot; none before the first update."""
    return read_table(spark, path, schema=spark.createDataFrame([], SUMMARY_SCHEMA).schema)


def update_summaries(reports: DataFrame, path: str, log_entries: int = SKETCH_LOG_ENTRIES) -> None:
    """Add a summary for every snapshot of ``reports`` (icao24, stamp) that has none yet.

    A poll that lands late is a new snapshot like any other.  A summary written
    twice does no harm, since merging a sketch with itself changes nothing.
    """
    known = read_summaries(reports.sparkSession, path).select(STAMP)
    new = reports.where(F.col(STAMP).isNotNull()).join(known, STAMP, "left_anti")
    summaries = new.groupBy(STAMP).agg(F.theta_sketch_agg("icao24", log_entries).alias("sketch"))
    summaries.write.mode("append").parquet(path)


def _merged(log_entries: int) -> Column:
    return F.theta_union_agg("sketch", log_entries)


def aircraft_between(
    summaries: DataFrame, after: datetime, until: datetime, log_entries: int = SKETCH_LOG_ENTRIES
) -> DataFrame:
    """One row: snapshots after ``after`` up to ``until``, and about how many aircraft they saw."""
    chosen = summaries.where((F.col(STAMP) > F.lit(after)) & (F.col(STAMP) <= F.lit(until)))
    estimate = F.coalesce(F.theta_sketch_estimate(_merged(log_entries)), F.lit(0))
    return chosen.agg(F.count_distinct(STAMP).alias("snapshots"), estimate.cast("long").alias("approx_aircraft"))


def rolling_aircraft(
    summaries: DataFrame, period_hours: int = 24, log_entries: int = SKETCH_LOG_ENTRIES
) -> DataFrame:
    """For every snapshot: the snapshots and about how many aircraft in the period that it ends.

    Time is cut into blocks as long as the period.  A period then is the end of one
    block and the beginning of the next, and both are running merges over their block.
    So each summary is merged twice, not once for every period that holds it.
    """
    length = period_hours * 3_600_000_000
    one = summaries.groupBy(STAMP).agg(_merged(log_entries).alias("sketch"))
    one = one.withColumns({"at": F.unix_micros(STAMP), "block": F.floor(F.unix_micros(STAMP) / F.lit(length))})
    block = Window.partitionBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rising, falling = block.orderBy("at"), block.orderBy(F.desc("at"))
    heads = one.select(STAMP, "at", "block", _merged(log_entries).over(rising).alias("head"), F.count("*").over(rising).alias("n"))
    tails = one.select("at", "block", _merged(log_entries).over(falling).alias("tail"), F.count("*").over(falling).alias("n"))

    # The first snapshot of the block before that still lies in the period.
    earlier = tails.select(F.col("at").alias("tail_at"), (F.col("block") + 1).alias("block"))
    within = heads.select("at", "block").join(earlier, "block").where(F.col("tail_at") > F.col("at") - length)
    joints = within.groupBy("at").agg(F.min("tail_at").alias("tail_at"))
    tails = tails.select(F.col("at").alias("tail_at"), "tail", F.col("n").alias("tail_n"))
    both = heads.join(joints, "at", "left").join(tails, "tail_at", "left")
    union = F.when(F.col("tail").isNull(), F.col("head")).otherwise(F.theta_union("head", "tail", log_entries))
    return both.select(
        STAMP,
        (F.col("n") + F.coalesce("tail_n", F.lit(0))).alias("snapshots"),
        F.theta_sketch_estimate(union).cast("long").alias("approx_aircraft"),
    )
