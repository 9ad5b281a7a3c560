"""Named queries that follow aircraft and receivers over many snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstate.functions.casts import type_states
from airstate.operators import attributes, encounters, periods, positions, receivers
from airstate.plans import inputs
from airstate.plans.silver import GROWN_BRONZE_SQL, TYPED_STATES_SQL
from airstate.plans.sqltext import typed_select
from airstate.plans.summaries import HEARD_SQL
from airstate.schema import STAMP
from airstate.session import run_folder
from airstate.sources import lake as lk


def close_encounters(
    spark: SparkSession, data_dir: str, max_km: float = encounters.MAX_KM, max_m: float = encounters.MAX_METRES
) -> DataFrame:
    """Pairs of airborne aircraft closer than the usual separation, in every snapshot."""
    return encounters.close_encounters(type_states(inputs.bronze(spark, data_dir)), max_km, max_m)


def aircraft_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each aircraft's attributes as validity ranges; returns the table as written."""
    path = run_folder(spark, "attributes") + "/attribute_history"
    lk.replace_table(attributes.attribute_ranges(type_states(inputs.grown_bronze(spark, data_dir))), path)
    return lk.read_table(spark, path)


def positions_at_times(
    spark: SparkSession, data_dir: str, step_minutes: int = 10, max_gap_minutes: int = 60
) -> DataFrame:
    """Where every aircraft was at each whole multiple of ``step_minutes``."""
    typed = type_states(inputs.bronze(spark, data_dir))
    return positions.positions_at_times(typed, step_minutes, max_gap_minutes)


def rolling_distinct_aircraft(spark: SparkSession, data_dir: str, period_hours: int = 24) -> DataFrame:
    """About how many aircraft were seen in the ``period_hours`` up to each snapshot.

    Bronze is summarised first and the landed polls afterwards, as two scheduled
    runs would do; the second adds only the snapshots that are new.
    """
    path = run_folder(spark, "periods") + "/aircraft_summaries"
    periods.update_summaries(inputs.bronze(spark, data_dir).select(STAMP, "icao24"), path)
    periods.update_summaries(inputs.grown_bronze(spark, data_dir).select(STAMP, "icao24"), path)
    return periods.rolling_aircraft(periods.read_summaries(spark, path), period_hours)


def receiver_overlap(spark: SparkSession, data_dir: str, min_similarity: float = 0.5) -> DataFrame:
    """Pairs of receivers that hear mostly the same aircraft."""
    return receivers.receiver_overlap(inputs.bronze(spark, data_dir), min_similarity)


CLOSE_ENCOUNTERS_SQL = f"""
WITH p AS (
  SELECT DISTINCT ingestion_timestamp AS t, icao24, CAST(longitude AS DOUBLE) AS lon,
    CAST(latitude AS DOUBLE) AS lat, CAST(baro_altitude AS DOUBLE) AS h
  FROM ({TYPED_STATES_SQL})
  WHERE on_ground = false AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90 AND isfinite(baro_altitude)
), near AS (
  SELECT a.t, a.icao24 AS icao24_a, b.icao24 AS icao24_b, abs(a.h - b.h) AS gap,
    2 * 6371.0 * asin(sqrt(
      pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS km
  FROM p a JOIN p b ON a.t = b.t AND a.icao24 < b.icao24 AND abs(a.h - b.h) < 300
)
SELECT t AS ingestion_timestamp, icao24_a, icao24_b, min(km) AS distance_km, min(gap) AS altitude_gap_m
FROM near WHERE km < 9.26 GROUP BY 1, 2, 3"""

AIRCRAFT_ATTRIBUTE_HISTORY_SQL = f"""
WITH best AS (
  SELECT icao24, ingestion_timestamp AS t, callsign, squawk, category, on_ground
  FROM ({typed_select(f"({GROWN_BRONZE_SQL})")}) WHERE icao24 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY icao24, ingestion_timestamp ORDER BY last_contact DESC NULLS LAST,
    callsign DESC NULLS LAST, squawk DESC NULLS LAST, category DESC NULLS LAST, on_ground DESC NULLS LAST) = 1
), starts AS (
  SELECT * FROM best WINDOW w AS (PARTITION BY icao24 ORDER BY t)
  QUALIFY lag(t) OVER w IS NULL OR callsign IS DISTINCT FROM lag(callsign) OVER w
    OR squawk IS DISTINCT FROM lag(squawk) OVER w OR category IS DISTINCT FROM lag(category) OVER w
    OR on_ground IS DISTINCT FROM lag(on_ground) OVER w
)
SELECT icao24, callsign, squawk, category, on_ground, t AS valid_from,
  lead(t) OVER (PARTITION BY icao24 ORDER BY t) AS valid_to
FROM starts"""

POSITIONS_AT_TIMES_SQL = f"""
WITH p AS (
  SELECT icao24, CAST(time_position AS BIGINT) AS t, CAST(longitude AS DOUBLE) AS lon, CAST(latitude AS DOUBLE) AS lat
  FROM ({TYPED_STATES_SQL})
  WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
    AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
  QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY longitude, latitude) = 1
), legs AS (
  SELECT *, lead(t) OVER w AS t2, lead(lon) OVER w AS lon2, lead(lat) OVER w AS lat2
  FROM p WINDOW w AS (PARTITION BY icao24 ORDER BY t)
), wanted AS (
  SELECT *, unnest(range(CAST(ceil(t / 600) AS BIGINT) * 600, CASE WHEN t2 - t <= 3600 THEN t2 ELSE t + 1 END, 600)) AS due,
    CASE WHEN lon2 - lon > 180 THEN lon2 - lon - 360 WHEN lon2 - lon <= -180 THEN lon2 - lon + 360 ELSE lon2 - lon END AS east
  FROM legs
), placed AS (
  SELECT icao24, due, CASE WHEN due = t THEN lon ELSE lon + east * (due - t) / (t2 - t) END AS x,
    CASE WHEN due = t THEN lat ELSE lat + (lat2 - lat) * (due - t) / (t2 - t) END AS latitude
  FROM wanted
)
SELECT icao24, make_timestamp(due * 1000000) AS at_time,
  CASE WHEN x >= 180 THEN x - 360 WHEN x < -180 THEN x + 360 ELSE x END AS longitude, latitude
FROM placed"""

# Exact counts; the sketches are exact too while a period has under 16,384 aircraft.
ROLLING_DISTINCT_AIRCRAFT_SQL = f"""
WITH r AS (SELECT DISTINCT ingestion_timestamp AS t, icao24 FROM ({GROWN_BRONZE_SQL})),
s AS (SELECT DISTINCT t FROM r)
SELECT s.t AS ingestion_timestamp, count(DISTINCT r.t) AS snapshots, count(DISTINCT r.icao24) AS approx_aircraft
FROM s JOIN r ON r.t <= s.t AND epoch_us(r.t) > epoch_us(s.t) - 86400000000 GROUP BY s.t"""

RECEIVER_OVERLAP_SQL = f"""{HEARD_SQL},
h AS (SELECT DISTINCT sensor, icao24 FROM heard WHERE icao24 IS NOT NULL),
n AS (SELECT sensor, count(*) AS size FROM h GROUP BY sensor),
pairs AS (
  SELECT a.sensor AS sensor_a, b.sensor AS sensor_b, count(*) AS shared_aircraft
  FROM h a JOIN h b ON a.icao24 = b.icao24 AND a.sensor < b.sensor GROUP BY 1, 2
)
SELECT sensor_a, sensor_b, shared_aircraft, shared_aircraft / (x.size + y.size - shared_aircraft) AS similarity
FROM pairs JOIN n x ON x.sensor = sensor_a JOIN n y ON y.sensor = sensor_b
WHERE shared_aircraft / (x.size + y.size - shared_aircraft) >= 0.5"""
