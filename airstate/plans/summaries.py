"""Gold summaries, sketches and movement queries over bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.functions.casts import type_states
from airstate.functions.derived import decode
from airstate.functions.geo import inside_ring
from airstate.operators import gold, movement, sketches
from airstate.operators import snapshots as snap
from airstate.operators.enrich import to_silver
from airstate.plans import inputs
from airstate.plans.silver import GROWN_BRONZE_SQL, LATEST_RAW_SQL, TYPED_STATES_SQL, silver_sql
from airstate.plans.sqltext import (
    category_sql,
    typed_select,
    inside_flag_sql,
    position_source_sql,
    ring_edges_sql,
)
from airstate.schema import CATEGORY_LABELS, POSITION_SOURCE_LABELS, REGION_FLAG, STAMP
from airstate.sources import boundary
from airstate.sources.polls import flatten_states


def _silver_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_silver(inputs.bronze(spark, data_dir), inputs.region_ring(spark, data_dir))


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_states(inputs.bronze(spark, data_dir))


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    ring = inputs.region_ring(spark, data_dir)
    return _typed(spark, data_dir).select(
        STAMP, "icao24", inside_ring("longitude", "latitude", ring).alias(REGION_FLAG)
    )


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: reports, aircraft, airborne, grounded, in-region, mean speed and altitude."""
    return gold.snapshot_summary(_silver_all(spark, data_dir))


def country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and origin country: reports, aircraft, airborne aircraft."""
    return gold.country_traffic(_typed(spark, data_dir)).select(
        STAMP, "origin_country", "reports", "aircraft", "airborne_aircraft"
    )


COUNTRY_TRAFFIC_SQL = f"""
SELECT ingestion_timestamp, origin_country, count(*) AS reports, count(DISTINCT icao24) AS aircraft,
       count(DISTINCT CASE WHEN on_ground = false THEN icao24 END) AS airborne_aircraft
FROM ({TYPED_STATES_SQL}) GROUP BY ingestion_timestamp, origin_country"""


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and decoded category: reports and aircraft."""
    t = _typed(spark, data_dir).withColumn("aircraft_category", decode("category", CATEGORY_LABELS))
    return gold.category_mix(t).select(STAMP, "aircraft_category", "reports", "aircraft")


def position_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and position source: reports, aircraft and positioned rows."""
    t = _typed(spark, data_dir).withColumn(
        "position_source_name", decode("position_source", POSITION_SOURCE_LABELS)
    )
    return gold.position_source_mix(t).select(STAMP, "position_source_name", "reports", "aircraft", "positioned")


def region_vertical_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, region flag and climb class: reports and aircraft."""
    return gold.region_vertical_counts(_silver_all(spark, data_dir)).select(
        STAMP, REGION_FLAG, "vertical_category", "reports", "aircraft"
    )


def top_countries_latest(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` origin countries with most aircraft in the newest snapshot."""
    return gold.top_countries(snap.latest_snapshot(inputs.bronze(spark, data_dir)), n)


def traffic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and one-degree cell: reports and aircraft."""
    return gold.traffic_grid(_typed(spark, data_dir)).select(
        STAMP, "lon_cell", "lat_cell", "reports", "aircraft"
    )


TRAFFIC_GRID_SQL = f"""
SELECT ingestion_timestamp, CAST(floor(longitude) AS INTEGER) AS lon_cell, CAST(floor(latitude) AS INTEGER) AS lat_cell,
       count(*) AS reports, count(DISTINCT icao24) AS aircraft
FROM ({TYPED_STATES_SQL})
WHERE isfinite(longitude) AND isfinite(latitude)
GROUP BY ALL"""


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receiver serial: reports, aircraft and snapshots that list it."""
    return gold.sensor_coverage(inputs.bronze(spark, data_dir))


def aircraft_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: first and last poll, snapshots, reports and greatest last contact."""
    return gold.first_last_seen(_typed(spark, data_dir))


AIRCRAFT_FIRST_LAST_SEEN_SQL = f"""
SELECT icao24, min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen,
       count(DISTINCT ingestion_timestamp) AS snapshots, count(*) AS reports, max(last_contact) AS last_contact_max
FROM ({TYPED_STATES_SQL}) GROUP BY icao24"""


def daily_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct aircraft and reports per UTC day across bronze and the landed polls."""
    lake_rows = inputs.bronze(spark, data_dir).select("icao24", F.col(STAMP).alias("at"))
    landed = flatten_states(inputs.polls(spark, data_dir)).select("icao24", F.col("polled_at").alias("at"))
    return gold.daily_distinct(lake_rows.unionByName(landed))


def region_traffic_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-snapshot traffic inside every usable boundary document's region."""
    docs = inputs.boundary_docs(spark, data_dir)
    usable = boundary.validate_boundaries(docs).where("usable").select("file_id", "file_name")
    typed = type_states(snap.latest_snapshot(inputs.bronze(spark, data_dir)))
    return gold.region_traffic(typed, usable, boundary.ring_points(docs))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct aircraft per snapshot (theta sketches; exact when small)."""
    return sketches.approx_distinct_aircraft(inputs.bronze(spark, data_dir))


def approx_altitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated p50, p90 and p99 barometric altitude of airborne reports per snapshot."""
    return sketches.approx_altitude_quantiles(_typed(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consecutive pair of snapshots: addresses appeared, disappeared and stayed."""
    return movement.snapshot_changes(inputs.bronze(spark, data_dir)).select(
        "to_stamp", "from_stamp", "appeared", "disappeared", "stayed"
    )


SNAPSHOT_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT ingestion_timestamp AS t FROM state_vectors),
o AS (SELECT t, lag(t) OVER (ORDER BY t) AS p FROM s),
a AS (SELECT DISTINCT ingestion_timestamp AS t, icao24 FROM state_vectors)
SELECT o.t AS to_stamp, o.p AS from_stamp,
  (SELECT count(*) FROM a x WHERE x.t = o.t AND NOT EXISTS (SELECT 1 FROM a y WHERE y.t = o.p AND y.icao24 = x.icao24)) AS appeared,
  (SELECT count(*) FROM a x WHERE x.t = o.p AND NOT EXISTS (SELECT 1 FROM a y WHERE y.t = o.t AND y.icao24 = x.icao24)) AS disappeared,
  (SELECT count(*) FROM a x WHERE x.t = o.t AND EXISTS (SELECT 1 FROM a y WHERE y.t = o.p AND y.icao24 = x.icao24)) AS stayed
FROM o WHERE o.p IS NOT NULL"""


def region_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft that entered the region between two consecutive snapshots."""
    return movement.region_entries(_flagged(spark, data_dir))


def region_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft that left the region between two consecutive snapshots."""
    return movement.region_exits(_flagged(spark, data_dir))


def hourly_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: snapshots, reports and least, greatest and mean aircraft per snapshot."""
    per_snapshot = gold.per_group_aircraft(_typed(spark, data_dir), [STAMP], {})
    return gold.hourly_rollup(per_snapshot)


def region_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft: snapshots inside the region, first and last."""
    return movement.region_dwell(_flagged(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft missing from some snapshots between their first and last sighting."""
    return movement.coverage_gaps(inputs.bronze(spark, data_dir))


COVERAGE_GAPS_SQL = """
WITH s AS (SELECT t, row_number() OVER (ORDER BY t) AS k FROM (SELECT DISTINCT ingestion_timestamp AS t FROM state_vectors)),
a AS (SELECT DISTINCT ingestion_timestamp AS t, icao24 FROM state_vectors),
g AS (SELECT icao24, max(k) - min(k) + 1 AS span_snapshots, count(*) AS seen_snapshots FROM a JOIN s USING (t) GROUP BY icao24)
SELECT icao24, span_snapshots, seen_snapshots, span_snapshots - seen_snapshots AS missing_snapshots
FROM g WHERE span_snapshots > seen_snapshots"""


def track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft's distinct positioned points over all snapshots, one row each."""
    return movement.track_points(_typed(spark, data_dir))


# ---------------------------------------------------------------- reference SQL


ALL_SILVER_SQL = silver_sql("SELECT * FROM state_vectors")

SNAPSHOT_SUMMARY_SQL = f"""
SELECT ingestion_timestamp, count(*) AS reports, count(DISTINCT icao24) AS aircraft,
  count(*) FILTER (WHERE on_ground = false) AS airborne,
  count(*) FILTER (WHERE on_ground = true) AS grounded,
  count(*) FILTER (WHERE isPoland) AS in_region,
  avg(CAST(velocity AS DOUBLE)) FILTER (WHERE on_ground = false AND velocity IS NOT NULL AND NOT isnan(velocity)) AS avg_velocity,
  avg(CAST(baro_altitude AS DOUBLE)) FILTER (WHERE on_ground = false AND baro_altitude IS NOT NULL AND NOT isnan(baro_altitude)) AS avg_baro_altitude
FROM ({ALL_SILVER_SQL}) GROUP BY ingestion_timestamp"""

CATEGORY_MIX_SQL = f"""
SELECT ingestion_timestamp, {category_sql('category')} AS aircraft_category, count(*) AS reports, count(DISTINCT icao24) AS aircraft
FROM ({TYPED_STATES_SQL}) GROUP BY ALL"""

POSITION_SOURCE_MIX_SQL = f"""
SELECT ingestion_timestamp, {position_source_sql('position_source')} AS position_source_name, count(*) AS reports,
  count(DISTINCT icao24) AS aircraft, count(*) FILTER (WHERE longitude IS NOT NULL AND latitude IS NOT NULL) AS positioned
FROM ({TYPED_STATES_SQL}) GROUP BY ALL"""

REGION_VERTICAL_COUNTS_SQL = f"""
SELECT ingestion_timestamp, isPoland, vertical_category, count(*) AS reports, count(DISTINCT icao24) AS aircraft
FROM ({ALL_SILVER_SQL}) GROUP BY ALL"""

TOP_COUNTRIES_LATEST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY aircraft DESC, reports DESC, origin_country) AS INTEGER) AS rank_no,
  origin_country, aircraft, reports
FROM (SELECT origin_country, count(DISTINCT icao24) AS aircraft, count(*) AS reports FROM ({LATEST_RAW_SQL}) GROUP BY 1)
ORDER BY rank_no LIMIT 10"""

HEARD_SQL = r"""
WITH parsed AS (
  SELECT ingestion_timestamp, icao24,
    CASE WHEN regexp_full_match(sensors, '\s*\[\s*([+-]?[0-9]+\s*(,\s*[+-]?[0-9]+\s*)*)?\]\s*$')
              AND trim(regexp_replace(regexp_replace(sensors, '^\s*\[', ''), '\]\s*$', '')) <> ''
         THEN list_distinct(list_transform(
                string_split(regexp_replace(regexp_replace(sensors, '^\s*\[', ''), '\]\s*$', ''), ','),
                lambda x: TRY_CAST(trim(x) AS BIGINT))) END AS serials
  FROM state_vectors
), heard AS (
  SELECT ingestion_timestamp, icao24, unnest(serials) AS sensor FROM parsed
  WHERE serials IS NOT NULL AND list_count(serials) = len(serials)
)"""

SENSOR_COVERAGE_SQL = f"""{HEARD_SQL}
SELECT sensor, count(*) AS reports, count(DISTINCT icao24) AS aircraft, count(DISTINCT ingestion_timestamp) AS snapshots
FROM heard GROUP BY sensor"""

DAILY_DISTINCT_AIRCRAFT_SQL = """
WITH seen AS (
  SELECT icao24, epoch_us(ingestion_timestamp) AS us FROM state_vectors
  UNION ALL
  SELECT s.icao24, epoch_us(polled_at) AS us
  FROM (SELECT polled_at, unnest(states) AS s FROM (SELECT DISTINCT ON (poll_id) * FROM polls))
)
SELECT CAST(make_timestamp(us) AS DATE) AS day, count(DISTINCT icao24) AS aircraft, count(*) AS reports
FROM seen GROUP BY 1"""

_FLAGGED_SQL = f"""
WITH {ring_edges_sql('boundaries/main_region.geojson').strip()},
typed AS (SELECT row_number() OVER () AS rid, * FROM ({TYPED_STATES_SQL})),
pts AS (SELECT rid, longitude AS lon, latitude AS lat FROM typed),
flags AS ({inside_flag_sql('pts', 'rid')}),
pres AS (SELECT t.ingestion_timestamp AS ts, t.icao24, bool_or(f.inside) AS inside
         FROM typed t JOIN flags f USING (rid) GROUP BY 1, 2)"""

REGION_ENTRIES_SQL = f"""{_FLAGGED_SQL},
s AS (SELECT ts, lag(ts) OVER (ORDER BY ts) AS prev FROM (SELECT DISTINCT ingestion_timestamp AS ts FROM state_vectors))
SELECT cur.icao24, s.prev AS from_stamp, cur.ts AS to_stamp
FROM pres cur JOIN s ON cur.ts = s.ts JOIN pres p ON p.ts = s.prev AND p.icao24 = cur.icao24
WHERE cur.inside AND NOT p.inside"""

REGION_DWELL_SQL = f"""{_FLAGGED_SQL}
SELECT icao24, count(*) AS snapshots_inside, min(ts) AS first_inside, max(ts) AS last_inside
FROM pres WHERE inside GROUP BY icao24"""

TRACK_POINTS_SQL = f"""
SELECT DISTINCT icao24, ingestion_timestamp, last_contact, longitude, latitude, baro_altitude
FROM ({TYPED_STATES_SQL}) WHERE longitude IS NOT NULL AND latitude IS NOT NULL"""

def regions_inside_sql(reports: str) -> str:
    """CTEs ending in ``inside``: the rows of ``reports`` (typed) strictly inside each usable region."""
    return f"""
WITH docs AS (
  SELECT file_id, file_name, CASE WHEN json_valid(geojson) THEN geojson END AS gj FROM boundary_docs
), usable AS (
  SELECT * FROM docs
  WHERE json_extract_string(gj, '$.type') = 'FeatureCollection'
    AND json_extract_string(gj, '$.features[0].geometry.type') = 'Polygon'
), pts AS (
  SELECT file_id, ord, CAST(pt->>0 AS DOUBLE) AS x, CAST(pt->>1 AS DOUBLE) AS y
  FROM (
    SELECT file_id,
      unnest(CAST(json_extract(gj, '$.features[0].geometry.coordinates[0]') AS JSON[])) AS pt,
      generate_subscripts(CAST(json_extract(gj, '$.features[0].geometry.coordinates[0]') AS JSON[]), 1) AS ord
    FROM usable
  )
), last AS (SELECT file_id, max(ord) AS m FROM pts GROUP BY file_id),
closed AS (
  SELECT file_id, ord, x, y FROM pts
  UNION ALL
  SELECT f.file_id, l.m + 1, f.x, f.y
  FROM pts f JOIN last l ON f.file_id = l.file_id AND f.ord = 1
  JOIN pts e ON e.file_id = l.file_id AND e.ord = l.m
  WHERE f.x <> e.x OR f.y <> e.y
), good AS (SELECT file_id FROM closed GROUP BY file_id HAVING count(*) >= 4),
edges AS (
  SELECT p.file_id,
    CASE WHEN p.y < q.y OR (p.y = q.y AND p.x <= q.x) THEN p.x ELSE q.x END AS xa,
    CASE WHEN p.y < q.y OR (p.y = q.y AND p.x <= q.x) THEN p.y ELSE q.y END AS ya,
    CASE WHEN p.y < q.y OR (p.y = q.y AND p.x <= q.x) THEN q.x ELSE p.x END AS xb,
    CASE WHEN p.y < q.y OR (p.y = q.y AND p.x <= q.x) THEN q.y ELSE p.y END AS yb
  FROM closed p JOIN closed q ON q.file_id = p.file_id AND q.ord = p.ord + 1
  WHERE p.file_id IN (SELECT file_id FROM good)
), box AS (
  SELECT file_id, min(least(xa, xb)) AS x0, max(greatest(xa, xb)) AS x1, min(ya) AS y0, max(yb) AS y1
  FROM edges GROUP BY file_id
), rep AS (
  SELECT row_number() OVER () AS rid, CAST(longitude AS DOUBLE) AS x, CAST(latitude AS DOUBLE) AS y, * FROM ({reports})
), cand AS (
  SELECT r.rid, r.x, r.y, b.file_id FROM rep r JOIN box b
  ON r.x >= b.x0 AND r.x <= b.x1 AND r.y >= b.y0 AND r.y <= b.y1
), tested AS (
  SELECT c.rid, c.file_id,
    bool_or((e.xb - e.xa) * (c.y - e.ya) - (e.yb - e.ya) * (c.x - e.xa) = 0
            AND least(e.xa, e.xb) <= c.x AND c.x <= greatest(e.xa, e.xb) AND e.ya <= c.y AND c.y <= e.yb) AS on_edge,
    count(*) FILTER (WHERE e.ya <= c.y AND c.y < e.yb
            AND (e.xb - e.xa) * (c.y - e.ya) - (e.yb - e.ya) * (c.x - e.xa) > 0) AS crossings
  FROM cand c JOIN edges e ON e.file_id = c.file_id
  GROUP BY c.rid, c.file_id
), inside AS (SELECT t.file_id, r.* FROM tested t JOIN rep r USING (rid) WHERE NOT on_edge AND crossings % 2 = 1)"""


REGION_TRAFFIC_MULTI_SQL = f"""{regions_inside_sql(typed_select(f'({LATEST_RAW_SQL})'))}
SELECT u.file_id, u.file_name, count(i.rid) AS inside_reports, count(DISTINCT i.icao24) AS inside_aircraft
FROM usable u JOIN good g ON g.file_id = u.file_id LEFT JOIN inside i ON i.file_id = u.file_id
GROUP BY u.file_id, u.file_name"""

REGION_EXITS_SQL = f"""{_FLAGGED_SQL},
s AS (SELECT ts, lag(ts) OVER (ORDER BY ts) AS prev FROM (SELECT DISTINCT ingestion_timestamp AS ts FROM state_vectors))
SELECT cur.icao24, s.prev AS from_stamp, cur.ts AS to_stamp
FROM pres cur JOIN s ON cur.ts = s.ts JOIN pres p ON p.ts = s.prev AND p.icao24 = cur.icao24
WHERE p.inside AND NOT cur.inside"""

HOURLY_TRAFFIC_ROLLUP_SQL = """
WITH per AS (
  SELECT ingestion_timestamp, count(*) AS reports, count(DISTINCT icao24) AS aircraft
  FROM state_vectors GROUP BY ingestion_timestamp
)
SELECT make_timestamp(CAST(floor(epoch_us(ingestion_timestamp) / 3600000000) AS BIGINT) * 3600000000) AS hour,
  count(*) AS snapshots, sum(reports) AS reports, min(aircraft) AS min_aircraft, max(aircraft) AS max_aircraft,
  avg(aircraft) AS avg_aircraft
FROM per GROUP BY 1"""

GROWN_SNAPSHOT_SUMMARY_SQL = SNAPSHOT_SUMMARY_SQL.replace(ALL_SILVER_SQL, silver_sql(GROWN_BRONZE_SQL))
