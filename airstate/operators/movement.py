"""Movement across snapshots: changes between consecutive polls, region
entries and dwell, coverage gaps and per-aircraft tracks.

Consecutive snapshots come from the distinct stamps in ascending order.  The
stamp table has one row per poll, not per report, so ordering it in one
window is cheap; adaptive execution chooses how it is joined back to the
reports.

Pairs of consecutive snapshots are evaluated without a self-join: every
(stamp, address) presence is emitted, in one pass, once for the pair it ends
and once for the pair it starts, then grouped per (pair, address).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.geo import great_circle_km
from airstate.operators.gold import inside_regions
from airstate.schema import STAMP
from airstate.sources.lake import snapshot_date


def stamp_sequence(df: DataFrame) -> DataFrame:
    """Distinct stamps with their 0-based order ``seq`` and the ``next_stamp`` / ``prev_stamp``."""
    stamps = df.select(STAMP).where(F.col(STAMP).isNotNull()).distinct()
    w = Window.orderBy(STAMP)
    return stamps.select(
        STAMP,
        (F.row_number().over(w) - 1).alias("seq"),
        F.lead(STAMP).over(w).alias("next_stamp"),
        F.lag(STAMP).over(w).alias("prev_stamp"),
    )


def _pairs(presence: DataFrame, flag: str | None = None) -> DataFrame:
    """Per (to_stamp, icao24): presence and flag at the pair's two ends.

    ``presence`` has one row per (stamp, icao24), with an optional boolean
    ``flag`` column.  Pairs are (prev_stamp, stamp) of ``stamp_sequence``.
    Each presence row is emitted, in one pass, as the end of the pair it
    closes and the start of the pair it opens.
    """
    seq = stamp_sequence(presence)
    value = F.col(flag) if flag else F.lit(True)
    ends = F.array(
        F.struct(
            F.col(STAMP).alias("to_stamp"), F.col("prev_stamp").alias("from_stamp"),
            F.lit(False).alias("at_from"), F.lit(True).alias("at_to"),
            F.lit(False).alias("flag_from"), value.alias("flag_to"),
        ),
        F.struct(
            F.col("next_stamp").alias("to_stamp"), F.col(STAMP).alias("from_stamp"),
            F.lit(True).alias("at_from"), F.lit(False).alias("at_to"),
            value.alias("flag_from"), F.lit(False).alias("flag_to"),
        ),
    )
    emitted = (
        presence.join(seq, STAMP)
        .select("icao24", F.explode(ends).alias("e"))
        .select("icao24", "e.*")
        .where(F.col("to_stamp").isNotNull() & F.col("from_stamp").isNotNull())
    )
    return emitted.groupBy("to_stamp", "from_stamp", "icao24").agg(
        *[F.max(c).alias(c) for c in ["at_from", "at_to", "flag_from", "flag_to"]]
    )


def snapshot_changes(df: DataFrame) -> DataFrame:
    """Per consecutive pair: addresses appeared, disappeared and stayed."""
    presence = df.select(STAMP, "icao24").where(F.col("icao24").isNotNull()).distinct()
    pairs = _pairs(presence)
    return pairs.groupBy("to_stamp", "from_stamp").agg(
        F.count(F.when(F.col("at_to") & ~F.col("at_from"), 1)).cast("bigint").alias("appeared"),
        F.count(F.when(F.col("at_from") & ~F.col("at_to"), 1)).cast("bigint").alias("disappeared"),
        F.count(F.when(F.col("at_from") & F.col("at_to"), 1)).cast("bigint").alias("stayed"),
    )


def inside_presence(flagged: DataFrame, flag: str = "isPoland") -> DataFrame:
    """One row per (stamp, icao24): inside when any of its rows there is inside."""
    return flagged.groupBy(STAMP, "icao24").agg(F.max(F.col(flag)).alias("inside"))


def region_entries(flagged: DataFrame, flag: str = "isPoland") -> DataFrame:
    """Addresses present in two consecutive snapshots, outside at the first and inside at the second."""
    pairs = _pairs(inside_presence(flagged, flag), "inside")
    entered = F.col("at_from") & F.col("at_to") & F.col("flag_to") & ~F.col("flag_from")
    return pairs.where(entered).select("icao24", "from_stamp", "to_stamp")


def region_exits(flagged: DataFrame, flag: str = "isPoland") -> DataFrame:
    """Addresses present in two consecutive snapshots, inside at the first and outside at the second."""
    pairs = _pairs(inside_presence(flagged, flag), "inside")
    left = F.col("at_from") & F.col("at_to") & F.col("flag_from") & ~F.col("flag_to")
    return pairs.where(left).select("icao24", "from_stamp", "to_stamp")


def region_dwell(flagged: DataFrame, flag: str = "isPoland") -> DataFrame:
    """Per address inside at least once: snapshots inside, first and last such stamp."""
    inside = flagged.where(F.col(flag)).select(STAMP, "icao24").distinct()
    return inside.groupBy("icao24").agg(
        F.count(F.lit(1)).cast("bigint").alias("snapshots_inside"),
        F.min(STAMP).alias("first_inside"),
        F.max(STAMP).alias("last_inside"),
    )


def coverage_gaps(df: DataFrame) -> DataFrame:
    """Addresses missing from some snapshot between their first and last sighting."""
    presence = df.select(STAMP, "icao24").where(F.col("icao24").isNotNull()).distinct()
    seq = stamp_sequence(presence).select(STAMP, "seq")
    spans = presence.join(seq, STAMP).groupBy("icao24").agg(
        (F.max("seq") - F.min("seq") + 1).cast("bigint").alias("span_snapshots"),
        F.count(F.lit(1)).cast("bigint").alias("seen_snapshots"),
    )
    return spans.withColumn(
        "missing_snapshots", F.col("span_snapshots") - F.col("seen_snapshots")
    ).where(F.col("missing_snapshots") >= 1)


TRACK_POINT = ["ingestion_timestamp", "last_contact", "longitude", "latitude", "baro_altitude"]


def track_points(typed: DataFrame) -> DataFrame:
    """The distinct positioned points of every address, one row each.

    One address can hold a large part of all reports, so its points aren't
    gathered into a list; sort by address and stamp to follow a track.
    """
    positioned = typed.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    return positioned.select("icao24", *TRACK_POINT).distinct()


def region_crossings(typed: DataFrame, points: DataFrame) -> DataFrame:
    """Addresses that crossed a region's border between two consecutive snapshots.

    They are present in both and inside at exactly one: ``direction`` is 'in'
    when that is the later one, else 'out'.  Only sightings inside a region are
    spread over pairs, so traffic elsewhere costs one semi-join.
    """
    here = F.col(STAMP)
    ends = F.array(
        F.struct(
            F.col("prev_stamp").alias("from_stamp"), here.alias("to_stamp"),
            F.lit("in").alias("direction"), F.col("prev_stamp").alias("other"),
        ),
        F.struct(
            here.alias("from_stamp"), F.col("next_stamp").alias("to_stamp"),
            F.lit("out").alias("direction"), F.col("next_stamp").alias("other"),
        ),
    )
    inside = inside_regions(typed, [STAMP, "icao24"], points).select("file_id", STAMP, "icao24").distinct()
    moves = inside.join(stamp_sequence(typed), STAMP).select("file_id", "icao24", F.explode(ends).alias("e"))
    keys = ["file_id", "icao24", "from_stamp", "to_stamp"]
    once = moves.select("file_id", "icao24", "e.*").where("other is not null").groupBy(*keys)
    once = once.agg(F.count("*").alias("n"), F.min("direction").alias("direction"), F.min("other").alias("other"))
    present = typed.select("icao24", here.alias("other")).distinct()
    return once.where("n = 1").join(present, ["icao24", "other"], "left_semi").select(*keys, "direction")


def flight_sightings(silver: DataFrame, gap_minutes: int = 60, flag: str = "isPoland") -> DataFrame:
    """One row per snapshot of every flight, which ``flight`` numbers by address and callsign.

    A flight ends where its airborne reports pause for more than
    ``gap_minutes``.  Reports are first reduced to one row per snapshot, so a
    default address that many transmitters share stays small.  ``position`` is the
    least valid one of the snapshot.
    """
    callsign = F.nullif(F.trim("callsign"), F.lit(""))
    height = F.when(~F.isnan("baro_altitude"), F.col("baro_altitude"))
    position = F.when(on_globe(), F.struct("longitude", "latitude"))
    seen = (
        silver.where("on_ground = false and icao24 is not null")
        .groupBy("icao24", callsign.alias("callsign"), STAMP)
        .agg(F.max(height).alias("height"), F.max(flag).alias("over"), F.min(position).alias("position"))
    )
    in_order = Window.partitionBy("icao24", "callsign").orderBy(STAMP)
    pause = F.unix_micros(STAMP) - F.unix_micros(F.lag(STAMP).over(in_order))
    starts = F.coalesce((pause > gap_minutes * 60_000_000).cast("int"), F.lit(0))
    return seen.withColumn("starts", starts).withColumn("flight", F.sum("starts").over(in_order)).drop("starts")


def on_globe() -> Column:
    """Whether a row's longitude and latitude are numbers within their ranges."""
    return F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)


def flight_log(silver: DataFrame, gap_minutes: int = 60, flag: str = "isPoland") -> DataFrame:
    """Flights of every address and callsign: when, how high and whether over the region."""
    flights = flight_sightings(silver, gap_minutes, flag)
    return flights.groupBy("icao24", "callsign", "flight").agg(
        F.min(STAMP).alias("first_seen"),
        F.max(STAMP).alias("last_seen"),
        F.count("*").alias("snapshots"),
        F.max("height").alias("max_baro_altitude"),
        F.max("over").alias("over_region"),
    ).drop("flight")


def airline_activity(silver: DataFrame, gap_minutes: int = 60, flag: str = "isPoland") -> DataFrame:
    """Per day and airline: aircraft, flights, those over the region, and kilometres flown.

    A flight counts on the UTC day of its first snapshot.  Airlines are told by their
    three-letter code before the flight's number; flights without one share a null
    row.  Distances are great circles between the snapshots that have a position.
    """
    flights = flight_sightings(silver, gap_minutes, flag)
    track = Window.partitionBy("icao24", "callsign", "flight").orderBy(STAMP)
    earlier = F.last("position", ignorenulls=True).over(track.rowsBetween(Window.unboundedPreceding, -1))
    legs = flights.withColumn("earlier", earlier)
    km = great_circle_km(F.col("earlier"), F.col("position"))
    summed = legs.groupBy("icao24", "callsign", "flight").agg(
        F.min(STAMP).alias("first_seen"), F.max("over").alias("over"), F.coalesce(F.sum(km), F.lit(0.0)).alias("km")
    )
    airline = F.when(F.col("callsign").rlike("^[A-Z]{3}[0-9]"), F.substring("callsign", 1, 3))
    return summed.groupBy(snapshot_date("first_seen").alias("day"), airline.alias("airline")).agg(
        F.count_distinct("icao24").alias("aircraft"),
        F.count("*").alias("flights"),
        F.count_if("over").alias("region_flights"),
        F.sum("km").alias("distance_km"),
    )


def position_losses(typed: DataFrame, max_age_minutes: int = 60) -> DataFrame:
    """Per hour and one-degree cell: airborne aircraft, and those that lost their position there.

    Many aircraft that lose their position in one area hint at disturbed satellite
    navigation.  A report without a valid position is placed where its aircraft was
    last seen, at most ``max_age_minutes`` before, and left out if there is no such place.
    """
    at = F.struct("longitude", "latitude")
    airborne = typed.where("on_ground = false and icao24 is not null").select("icao24", STAMP, on_globe().alias("placed"), at.alias("at"))
    airborne = airborne.withColumn("placed", F.coalesce("placed", F.lit(False)))
    known = F.when(F.col("placed"), F.col("at"))
    seen = airborne.groupBy("icao24", STAMP).agg(F.min(known).alias("at"), F.max(~F.col("placed")).alias("lost"))
    before = Window.partitionBy("icao24").orderBy(STAMP).rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("at").isNotNull(), F.struct("at", F.unix_micros(STAMP).alias("t"))), ignorenulls=True)
    lost = seen.withColumn("last", last.over(before)).where("lost")
    recent = F.unix_micros(STAMP) - F.col("last.t") <= max_age_minutes * 60_000_000
    lost = lost.where(recent).select("icao24", STAMP, F.col("last.at").alias("at"), F.lit(1).alias("lost"))
    placed = airborne.where("placed").select("icao24", STAMP, "at", F.lit(0).alias("lost"))

    hour = F.timestamp_micros(F.floor(F.unix_micros(STAMP) / F.lit(3_600_000_000)) * 3_600_000_000)
    cell = [F.floor(f"at.{c}").cast("int").alias(name) for c, name in (("longitude", "lon_cell"), ("latitude", "lat_cell"))]
    keys = ["hour", "lon_cell", "lat_cell"]
    per_aircraft = placed.unionByName(lost).select("icao24", hour.alias("hour"), *cell, "lost")
    per_aircraft = per_aircraft.groupBy(*keys, "icao24").agg(F.max("lost").alias("lost"))
    counts = per_aircraft.groupBy(*keys).agg(F.count("*").alias("aircraft"), F.sum("lost").alias("lost_aircraft"))
    return counts.withColumn("lost_share", F.col("lost_aircraft") / F.col("aircraft"))
