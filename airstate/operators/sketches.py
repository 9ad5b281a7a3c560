"""Approximate aggregates: distinct aircraft and altitude percentiles per snapshot.

Both are one pass of mergeable sketches (theta and the
Greenwald-Khanna quantile summary) with partial aggregation per task, so
their cost does not depend on how rows are spread over snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.schema import STAMP

# A sketch keeps up to two to this power addresses.
SKETCH_LOG_ENTRIES = 14
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000


def approx_distinct_aircraft(df: DataFrame, log_entries: int = SKETCH_LOG_ENTRIES) -> DataFrame:
    """Per stamp: estimated distinct icao24, exact while the sketch holds all of them."""
    sketch = F.theta_sketch_agg("icao24", log_entries)
    return df.groupBy(STAMP).agg(
        F.theta_sketch_estimate(sketch).cast("bigint").alias("approx_aircraft")
    )


def approx_altitude_quantiles(typed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per stamp: p50, p90 and p99 of barometric altitude of airborne reports."""
    airborne = typed.where(
        (F.col("on_ground") == F.lit(False)) & F.col("baro_altitude").isNotNull() & ~F.isnan("baro_altitude")
    )
    q = airborne.groupBy(STAMP).agg(
        F.percentile_approx("baro_altitude", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select(
        STAMP,
        F.col("q")[0].cast("float").alias("p50"),
        F.col("q")[1].cast("float").alias("p90"),
        F.col("q")[2].cast("float").alias("p99"),
    )
