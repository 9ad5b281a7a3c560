"""Traffic over all usable regions, flights and category codes, with landed polls included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstate.functions.casts import type_states
from airstate.operators import gold, movement
from airstate.operators.enrich import to_silver
from airstate.plans import inputs
from airstate.plans.silver import GROWN_BRONZE_SQL, TYPED_STATES_SQL, silver_sql
from airstate.plans.sqltext import category_sql, typed_select
from airstate.plans.summaries import regions_inside_sql
from airstate.schema import DICTIONARY_CATEGORY_LABELS
from airstate.session import run_folder
from airstate.sources import boundary
from airstate.sources import lake as lk


def _usable_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = inputs.boundary_docs(spark, data_dir)
    usable = boundary.validate_boundaries(docs).where("usable").select("file_id")
    return boundary.ring_points(docs).join(usable, "file_id", "left_semi")


def region_boundary_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft that crossed into or out of any usable region between consecutive snapshots."""
    typed = type_states(inputs.bronze(spark, data_dir))
    return movement.region_crossings(typed, _usable_rings(spark, data_dir))


def overflight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airborne traffic over every usable region by day and country, with totals."""
    typed = type_states(inputs.grown_bronze(spark, data_dir))
    return gold.overflights(typed, _usable_rings(spark, data_dir))


def flight_log(spark: SparkSession, data_dir: str, gap_minutes: int = 60) -> DataFrame:
    """Which aircraft flew under which callsign, from when to when, and whether over the region."""
    silver = to_silver(inputs.grown_bronze(spark, data_dir), inputs.region_ring(spark, data_dir))
    return movement.flight_log(silver, gap_minutes)


def _written(spark: SparkSession, gold_table: DataFrame, name: str) -> DataFrame:
    """A gold table written to a new folder, and read back."""
    path = f"{run_folder(spark, 'gold')}/{name}"
    lk.replace_table(gold_table, path)
    return lk.read_table(spark, path)


def airline_activity_report(spark: SparkSession, data_dir: str, gap_minutes: int = 60) -> DataFrame:
    """Write the gold report of each airline's aircraft, flights and kilometres by day."""
    silver = to_silver(inputs.grown_bronze(spark, data_dir), inputs.region_ring(spark, data_dir))
    return _written(spark, movement.airline_activity(silver, gap_minutes), "airline_activity")


def position_loss_map(spark: SparkSession, data_dir: str, max_age_minutes: int = 60) -> DataFrame:
    """Write the gold map of where airborne aircraft lost their position, by hour."""
    typed = type_states(inputs.grown_bronze(spark, data_dir))
    return _written(spark, movement.position_losses(typed, max_age_minutes), "position_losses")


def category_code_meanings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both label tables of emitter categories side by side, with each code's traffic."""
    return gold.category_meanings(type_states(inputs.bronze(spark, data_dir)))


REGION_BOUNDARY_CROSSINGS_SQL = f"""{regions_inside_sql(TYPED_STATES_SQL)},
s AS (SELECT t, lag(t) OVER (ORDER BY t) AS p FROM (SELECT DISTINCT ingestion_timestamp AS t FROM state_vectors)),
a AS (SELECT DISTINCT icao24, ingestion_timestamp AS t FROM state_vectors),
i AS (SELECT DISTINCT file_id, icao24, ingestion_timestamp AS t FROM inside),
f AS (
  SELECT g.file_id, x.icao24, s.p AS from_stamp, s.t AS to_stamp,
    EXISTS (SELECT 1 FROM i WHERE i.file_id = g.file_id AND i.icao24 = x.icao24 AND i.t = s.p) AS before,
    EXISTS (SELECT 1 FROM i WHERE i.file_id = g.file_id AND i.icao24 = x.icao24 AND i.t = s.t) AS after
  FROM s JOIN a x ON x.t = s.t JOIN a y ON y.t = s.p AND y.icao24 = x.icao24 CROSS JOIN good g
)
SELECT file_id, icao24, from_stamp, to_stamp, CASE WHEN after THEN 'in' ELSE 'out' END AS direction
FROM f WHERE before <> after"""

OVERFLIGHT_REPORT_SQL = f"""{regions_inside_sql(typed_select(f'({GROWN_BRONZE_SQL})'))},
o AS (SELECT *, CAST(make_timestamp(epoch_us(ingestion_timestamp)) AS DATE) AS day FROM inside WHERE on_ground = false)
SELECT file_id, 'country' AS level, day, origin_country, count(DISTINCT icao24) AS aircraft, count(*) AS reports
FROM o GROUP BY file_id, day, origin_country
UNION ALL
SELECT file_id, 'day', day, NULL, count(DISTINCT icao24), count(*) FROM o GROUP BY file_id, day
UNION ALL
SELECT file_id, 'total', NULL, NULL, count(DISTINCT icao24), count(*) FROM o GROUP BY file_id"""

FLIGHT_LOG_SQL = f"""
WITH seen AS (
  SELECT icao24, nullif(trim(callsign, ' '), '') AS callsign, ingestion_timestamp AS t,
    max(baro_altitude) FILTER (WHERE NOT isnan(baro_altitude)) AS height, bool_or(isPoland) AS over_it
  FROM ({silver_sql(GROWN_BRONZE_SQL)}) WHERE on_ground = false AND icao24 IS NOT NULL GROUP BY 1, 2, 3
), marked AS (
  SELECT *, coalesce(epoch_us(t) - epoch_us(lag(t) OVER w) > 3600000000, false) AS starts
  FROM seen WINDOW w AS (PARTITION BY icao24, callsign ORDER BY t)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY icao24, callsign ORDER BY t) AS flight FROM marked
)
SELECT icao24, callsign, min(t) AS first_seen, max(t) AS last_seen, count(*) AS snapshots,
  max(height) AS max_baro_altitude, bool_or(over_it) AS over_region
FROM numbered GROUP BY icao24, callsign, flight"""

AIRLINE_ACTIVITY_REPORT_SQL = f"""
WITH seen AS (
  SELECT icao24, nullif(trim(callsign, ' '), '') AS callsign, ingestion_timestamp AS t, bool_or(isPoland) AS over_it,
    min({{'x': CAST(longitude AS DOUBLE), 'y': CAST(latitude AS DOUBLE)}})
      FILTER (WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90) AS p
  FROM ({silver_sql(GROWN_BRONZE_SQL)}) WHERE on_ground = false AND icao24 IS NOT NULL GROUP BY 1, 2, 3
), marked AS (
  SELECT *, coalesce(epoch_us(t) - epoch_us(lag(t) OVER w) > 3600000000, false) AS starts
  FROM seen WINDOW w AS (PARTITION BY icao24, callsign ORDER BY t)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY icao24, callsign ORDER BY t) AS flight FROM marked
), legs AS (
  SELECT icao24, callsign, flight, p, lag(p) OVER (PARTITION BY icao24, callsign, flight ORDER BY t) AS q
  FROM numbered WHERE p IS NOT NULL
), tracks AS (
  SELECT icao24, callsign, flight, sum(2 * 6371.0 * asin(sqrt(pow(sin((radians(p.y) - radians(q.y)) / 2), 2)
    + cos(radians(q.y)) * cos(radians(p.y)) * pow(sin(radians(p.x - q.x) / 2), 2)))) AS km
  FROM legs GROUP BY 1, 2, 3
), flights AS (
  SELECT icao24, callsign, flight, CAST(make_timestamp(epoch_us(min(t))) AS DATE) AS day, bool_or(over_it) AS over_it
  FROM numbered GROUP BY 1, 2, 3
)
SELECT day, CASE WHEN regexp_matches(f.callsign, '^[A-Z]{{3}}[0-9]') THEN left(f.callsign, 3) END AS airline,
  count(DISTINCT f.icao24) AS aircraft, count(*) AS flights, count(*) FILTER (WHERE over_it) AS region_flights,
  sum(coalesce(km, 0)) AS distance_km
FROM flights f LEFT JOIN tracks k
  ON f.icao24 = k.icao24 AND f.callsign IS NOT DISTINCT FROM k.callsign AND f.flight = k.flight
GROUP BY 1, 2"""

POSITION_LOSS_MAP_SQL = f"""
WITH r AS (
  SELECT icao24, ingestion_timestamp AS t, CAST(floor(longitude) AS INTEGER) AS lon_cell,
    CAST(floor(latitude) AS INTEGER) AS lat_cell, longitude AS x, latitude AS y
  FROM ({typed_select(f'({GROWN_BRONZE_SQL})')})
  WHERE on_ground = false AND icao24 IS NOT NULL
    AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
), lost AS (
  SELECT DISTINCT icao24, ingestion_timestamp AS t FROM ({typed_select(f'({GROWN_BRONZE_SQL})')})
  WHERE on_ground = false AND icao24 IS NOT NULL
    AND NOT coalesce(longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90, false)
), found AS (
  SELECT l.icao24, l.t, r.lon_cell, r.lat_cell FROM lost l
  JOIN r ON r.icao24 = l.icao24 AND r.t < l.t AND epoch_us(l.t) - epoch_us(r.t) <= 3600000000
  QUALIFY row_number() OVER (PARTITION BY l.icao24, l.t ORDER BY r.t DESC, r.x, r.y) = 1
), a AS (
  SELECT icao24, t, lon_cell, lat_cell, false AS lost FROM r
  UNION ALL SELECT icao24, t, lon_cell, lat_cell, true FROM found
)
SELECT make_timestamp(epoch_us(t) // 3600000000 * 3600000000) AS hour, lon_cell, lat_cell,
  count(DISTINCT icao24) AS aircraft, count(DISTINCT icao24) FILTER (WHERE lost) AS lost_aircraft,
  count(DISTINCT icao24) FILTER (WHERE lost) / count(DISTINCT icao24) AS lost_share
FROM a GROUP BY 1, 2, 3"""

_DICTIONARY_SQL = " ".join(f"WHEN {code} THEN '{label}'" for code, label in DICTIONARY_CATEGORY_LABELS.items())
CATEGORY_CODE_MEANINGS_SQL = f"""
WITH t AS ({TYPED_STATES_SQL}),
codes AS (SELECT CAST(range AS INTEGER) AS category FROM range(21) UNION SELECT category FROM t)
SELECT c.category, {category_sql('c.category')} AS aircraft_category,
  CASE c.category {_DICTIONARY_SQL} END AS dictionary_category,
  count(t.ingestion_timestamp) AS reports, count(DISTINCT t.icao24) AS aircraft
FROM codes c LEFT JOIN t ON t.category IS NOT DISTINCT FROM c.category GROUP BY c.category"""
