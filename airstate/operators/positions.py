"""Aircraft positions at common times, interpolated between reported ones.

Transmitters report whenever they like.  To compare aircraft, or to draw them,
their positions are needed at the same moments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An address's positions are dealt by stretches of so many maximal gaps, so that one
# with a large part of all reports is spread over many tasks.
GAPS_PER_STRETCH = 24


def _wrapped(longitude: Column) -> Column:
    """A longitude from -180 up to but not including 180."""
    return F.when(longitude >= 180, longitude - 360).when(longitude < -180, longitude + 360).otherwise(longitude)


def positions_at_times(typed: DataFrame, step_minutes: int = 10, max_gap_minutes: int = 60) -> DataFrame:
    """Each address's position at every whole multiple of ``step_minutes`` since 1970.

    A time between two successive positions at most ``max_gap_minutes`` apart gets a
    linear mix of both, the shorter way round the globe (eastward if both are
    equal).  Of several positions at one time, the least longitude, then the least
    latitude, counts.

    A position only needs its successor within the gap.  So each stretch of time
    also gets the positions of the next one's first gap, and then stands alone.
    """
    step, gap = step_minutes * 60, max_gap_minutes * 60
    length = gap * GAPS_PER_STRETCH
    usable = (
        "icao24 is not null and time_position is not null"
        " and longitude between -180 and 180 and latitude between -90 and 90"
    )
    at = F.col("time_position").cast("long")
    first = F.min(F.struct(*(F.col(c).cast("double").alias(c) for c in ("longitude", "latitude")))).alias("p")
    reported = typed.where(usable).groupBy("icao24", at.alias("t")).agg(first)

    stretch = F.floor(F.col("t") / length)
    lent = F.floor((F.col("t") - gap) / length)
    dealt = reported.withColumn("stretch", F.explode(F.array_distinct(F.array(stretch, lent))))
    following = F.lead(F.struct("t", "p")).over(Window.partitionBy("icao24", "stretch").orderBy("t"))
    legs = dealt.withColumn("next", following).where(F.col("stretch") == stretch)

    near = F.col("next.t") - F.col("t") <= gap
    start = F.col("t") + F.pmod(-F.col("t"), F.lit(step))
    last = F.when(near, F.col("next.t") - 1).otherwise(F.col("t"))
    wanted = F.when(start <= last, F.sequence(start, last, F.lit(step).cast("long")))
    legs = legs.withColumn("at", F.explode(wanted))

    east = F.col("next.p.longitude") - F.col("p.longitude")
    east = F.when(east > 180, east - 360).when(east <= -180, east + 360).otherwise(east)
    north = F.col("next.p.latitude") - F.col("p.latitude")
    passed, whole = F.col("at") - F.col("t"), F.col("next.t") - F.col("t")

    def moved(start: str, way: Column) -> Column:
        return F.when(passed == 0, F.col(start)).otherwise(F.col(start) + way * passed / whole)

    return legs.select(
        "icao24",
        F.timestamp_seconds("at").alias("at_time"),
        _wrapped(moved("p.longitude", east)).alias("longitude"),
        moved("p.latitude", north).alias("latitude"),
    )
