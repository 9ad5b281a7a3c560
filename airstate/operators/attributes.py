"""What each aircraft called itself, and when: attributes as validity ranges.

History repeats an aircraft's callsign, squawk, category and ground status in
every snapshot.  Ranges keep them once, from the snapshot that first showed them to
the one that showed others, and any past time finds the values then valid.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstate.schema import STAMP

ATTRIBUTES = ["callsign", "squawk", "category", "on_ground"]


def attribute_ranges(typed: DataFrame) -> DataFrame:
    """One row per address and run of snapshots that show the same attributes.

    Of several reports in a snapshot the one with the newest contact counts, then
    the one with the greatest attributes.  ``valid_to`` is where the next range
    starts, and null for the last.  Snapshots without the aircraft end nothing.

    An address gets one row per snapshot before its ranges are sought, so one that
    many transmitters share is no larger than the others.
    """
    newest = F.max(F.struct("last_contact", *ATTRIBUTES)).alias("r")
    seen = typed.where("icao24 is not null").groupBy("icao24", STAMP).agg(newest)
    in_order = Window.partitionBy("icao24").orderBy(STAMP)
    now = F.struct(*(F.col(f"r.{c}") for c in ATTRIBUTES))
    seen = seen.select("icao24", STAMP, now.alias("now")).withColumn("before", F.lag("now").over(in_order))
    starts = seen.where("before is null or not (now <=> before)")
    return starts.select(
        "icao24",
        *(F.col(f"now.{c}").alias(c) for c in ATTRIBUTES),
        F.col(STAMP).alias("valid_from"),
        F.lead(STAMP).over(in_order).alias("valid_to"),
    )


def attributes_at(ranges: DataFrame, times: Sequence[datetime]) -> DataFrame:
    """The attributes of every aircraft at each of ``times``, as ``at_time``.

    An aircraft has one row per time from its first snapshot on.
    """
    wanted = F.array(*(F.lit(t).cast("timestamp") for t in times))
    valid = F.filter(wanted, lambda t: (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    return ranges.select(F.explode(valid).alias("at_time"), "icao24", *ATTRIBUTES)
