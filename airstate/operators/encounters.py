"""Pairs of aircraft that were close to each other in one snapshot.

Comparing every aircraft with every other doesn't scale, and a grid of degrees
breaks at the date line and the poles.  Positions are therefore put into cubes of
space around the globe's centre and into bands of altitude.  One side of the join
enters its own cube and those within reach that come after it in a fixed order, the
other only its own, so each close pair meets in exactly one place.  Crowded cubes are
split, so that no task gets one whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions.geo import EARTH_KM, great_circle_km
from airstate.schema import STAMP

MAX_KM = 9.26
MAX_METRES = 300.0
# A cell's side in limits: wider cells need fewer copies but more comparisons.
CELL_LIMITS = 4
# Reports of a cell that are compared with its visitors in one go.
CROWD = 2000
CELL = ["cell_x", "cell_y", "cell_z", "cell_h"]


def _placed(typed: DataFrame) -> DataFrame:
    """Airborne positions with a finite altitude, and where they are in km and metres."""
    usable = (
        "on_ground = false and icao24 is not null and longitude between -180 and 180"
        " and latitude between -90 and 90 and abs(baro_altitude) < double('infinity')"
    )
    at = typed.where(usable).select(STAMP, "icao24", *(F.col(c).cast("double") for c in ("longitude", "latitude", "baro_altitude")))
    lon, lat = F.radians("longitude"), F.radians("latitude")
    return at.withColumns(
        {
            "x": EARTH_KM * F.cos(lat) * F.cos(lon),
            "y": EARTH_KM * F.cos(lat) * F.sin(lon),
            "z": EARTH_KM * F.sin(lat),
            "h": F.col("baro_altitude"),
        }
    )


def close_encounters(typed: DataFrame, max_km: float = MAX_KM, max_m: float = MAX_METRES) -> DataFrame:
    """Per snapshot, the pairs of addresses with airborne reports closer than both limits.

    ``distance_km`` (great circle) and ``altitude_gap_m`` are the least over the
    pair's close reports.  ``icao24_a`` is the lesser address.
    """
    placed = _placed(typed)
    # Slightly wider than the limit, as rounding can put a position across a border.
    reach = dict(zip("xyzh", [max_km * 1.001] * 3 + [max_m * 1.001], strict=True))

    def cell(axis: str, shift: float = 0.0) -> Column:
        return F.floor((F.col(axis) + shift) / (CELL_LIMITS * reach[axis]))

    own = {name: cell(axis) for name, axis in zip(CELL, "xyzh", strict=True)}
    place = [STAMP, *CELL, "share"]
    home = placed.withColumns(own)
    crowded = home.groupBy(STAMP, *CELL).count().where(F.col("count") > CROWD)
    # At most one row for every CROWD reports.
    crowded = F.broadcast(crowded.select(STAMP, *CELL, F.ceil(F.col("count") / CROWD).alias("shares")))
    shares = F.coalesce("shares", F.lit(1))
    home = home.join(crowded, [STAMP, *CELL], "left").withColumn(
        "share", F.pmod(F.xxhash64("icao24", "longitude", "latitude", "h"), shares)
    )
    visits = placed.withColumn("own", F.struct(*(c.alias(name) for name, c in own.items())))
    for name, axis in zip(CELL, "xyzh", strict=True):
        near = F.array_distinct(F.array(cell(axis, -reach[axis]), cell(axis, reach[axis])))
        visits = visits.withColumn(name, F.explode(near))
    visits = visits.where(F.struct(*CELL) >= F.col("own")).withColumn("at_home", F.struct(*CELL) == F.col("own"))
    visits = visits.join(crowded, [STAMP, *CELL], "left")
    visits = visits.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)))

    # Repeated reports go where they meet, so rows are moved only once.
    report = [*place, "icao24", "longitude", "latitude", "baro_altitude"]
    a = visits.select(*report, "at_home").repartition(*place).distinct().alias("a")
    b = home.select(*report).repartition(*place).distinct().alias("b")
    same_cell = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in place]
    once = F.expr("a.icao24 < b.icao24 or (not a.at_home and a.icao24 > b.icao24)")
    gap = F.abs(F.col("a.baro_altitude") - F.col("b.baro_altitude"))
    pairs = a.join(b, [*same_cell, once, gap < max_m])
    pairs = pairs.select(
        F.col(f"a.{STAMP}").alias(STAMP),
        F.least("a.icao24", "b.icao24").alias("icao24_a"),
        F.greatest("a.icao24", "b.icao24").alias("icao24_b"),
        great_circle_km(*(F.struct(f"{side}.longitude", f"{side}.latitude") for side in "ab")).alias("distance_km"),
        gap.alias("altitude_gap_m"),
    )
    close = pairs.where(F.col("distance_km") < max_km).groupBy(STAMP, "icao24_a", "icao24_b")
    return close.agg(F.min("distance_km").alias("distance_km"), F.min("altitude_gap_m").alias("altitude_gap_m"))
