"""Row-level queries: typing, derived columns, the region flag and snapshot views.

Each query is a function of ``(spark, data_dir)``.  The ``*_SQL`` constants
restate what a query returns in DuckDB SQL over the source tables; tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.functions.casts import type_states
from airstate.functions.derived import altitude_diff as altitude_gap
from airstate.functions.derived import decode, epoch_text
from airstate.functions.derived import vertical_category as climb_class
from airstate.functions.geo import inside_ring
from airstate.operators import snapshots as snap
from airstate.operators.enrich import to_silver
from airstate.plans import inputs
from airstate.plans.sqltext import (
    category_sql,
    epoch_text_sql,
    inside_flag_sql,
    position_source_sql,
    ring_edges_sql,
    typed_select,
    vertical_sql,
)
from airstate.schema import (
    CATEGORY_LABELS,
    DEFAULT_REGION_DOC,
    POSITION_SOURCE_LABELS,
    REGION_FLAG,
    STAMP,
)
from airstate.sources import boundary

TYPED_STATES_SQL = typed_select("state_vectors")
LATEST_RAW_SQL = (
    "SELECT * FROM state_vectors WHERE ingestion_timestamp = "
    "(SELECT max(ingestion_timestamp) FROM state_vectors)"
)


def typed_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_states(inputs.bronze(spark, data_dir))


def cast_state_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze report with its proper types (19 columns, one row per row)."""
    return typed_bronze(spark, data_dir)


CAST_STATE_TYPES_SQL = TYPED_STATES_SQL


def altitude_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geometric minus barometric altitude of every report, in 32-bit floats."""
    t = typed_bronze(spark, data_dir)
    return t.select(
        "icao24", STAMP, "geo_altitude", "baro_altitude",
        altitude_gap("geo_altitude", "baro_altitude").alias("altitude_diff"),
    )


ALTITUDE_DIFF_SQL = f"""
SELECT icao24, ingestion_timestamp, geo_altitude, baro_altitude,
       geo_altitude - baro_altitude AS altitude_diff
FROM ({TYPED_STATES_SQL})"""


def readable_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact and position times of every report as UTC text."""
    t = typed_bronze(spark, data_dir)
    return t.select(
        "icao24", STAMP, "last_contact", "time_position",
        epoch_text("last_contact").alias("last_contact_h"),
        epoch_text("time_position").alias("time_position_h"),
    )


READABLE_TIMES_SQL = f"""
SELECT icao24, ingestion_timestamp, last_contact, time_position,
       {epoch_text_sql('last_contact')} AS last_contact_h,
       {epoch_text_sql('time_position')} AS time_position_h
FROM ({TYPED_STATES_SQL})"""


def vertical_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climb class of every report from its vertical rate."""
    t = typed_bronze(spark, data_dir)
    return t.select("icao24", STAMP, "vertical_rate", climb_class("vertical_rate").alias("vertical_category"))


VERTICAL_CATEGORY_SQL = f"""
SELECT icao24, ingestion_timestamp, vertical_rate, {vertical_sql('vertical_rate')} AS vertical_category
FROM ({TYPED_STATES_SQL})"""


def aircraft_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emitter category label of every report."""
    t = typed_bronze(spark, data_dir)
    return t.select("icao24", STAMP, "category", decode("category", CATEGORY_LABELS).alias("aircraft_category"))


AIRCRAFT_CATEGORY_SQL = f"""
SELECT icao24, ingestion_timestamp, category, {category_sql('category')} AS aircraft_category
FROM ({TYPED_STATES_SQL})"""


def position_source_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position source name of every report."""
    t = typed_bronze(spark, data_dir)
    return t.select(
        "icao24", STAMP, "position_source",
        decode("position_source", POSITION_SOURCE_LABELS).alias("position_source_name"),
    )


POSITION_SOURCE_NAME_SQL = f"""
SELECT icao24, ingestion_timestamp, position_source, {position_source_sql('position_source')} AS position_source_name
FROM ({TYPED_STATES_SQL})"""


def region_flag(spark: SparkSession, data_dir: str, doc: str = DEFAULT_REGION_DOC) -> DataFrame:
    """Every report with ``isPoland``: strictly inside the region ring."""
    ring = inputs.region_ring(spark, data_dir, doc)
    t = typed_bronze(spark, data_dir)
    return t.select(
        "icao24", STAMP, "longitude", "latitude",
        inside_ring("longitude", "latitude", ring).alias(REGION_FLAG),
    )


REGION_FLAG_SQL = f"""
WITH {ring_edges_sql(DEFAULT_REGION_DOC).strip()},
typed AS (SELECT row_number() OVER () AS rid, * FROM ({TYPED_STATES_SQL})),
pts AS (SELECT rid, longitude AS lon, latitude AS lat FROM typed),
flags AS ({inside_flag_sql('pts', 'rid')})
SELECT t.icao24, t.ingestion_timestamp, t.longitude, t.latitude, f.inside AS isPoland
FROM typed t JOIN flags f USING (rid)"""


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows of the newest snapshot (every row at the greatest stamp)."""
    return snap.latest_snapshot(inputs.bronze(spark, data_dir))


LATEST_SNAPSHOT_SQL = LATEST_RAW_SQL


def latest_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the newest ingestion stamp in bronze (NULL when empty)."""
    return snap.latest_stamp(inputs.bronze(spark, data_dir))


LATEST_STAMP_SQL = "SELECT max(ingestion_timestamp) AS max_ingestion FROM state_vectors"


def snapshot_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct snapshot stamps held in bronze."""
    return snap.snapshots(inputs.bronze(spark, data_dir))


SNAPSHOT_LIST_SQL = "SELECT DISTINCT ingestion_timestamp FROM state_vectors"


def earliest_snapshots(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` earliest snapshot stamps, ascending, ranked from 1."""
    return snap.earliest_snapshots(inputs.bronze(spark, data_dir), n)


EARLIEST_SNAPSHOTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingestion_timestamp) AS INTEGER) AS rank_no, ingestion_timestamp
FROM (SELECT DISTINCT ingestion_timestamp FROM state_vectors WHERE ingestion_timestamp IS NOT NULL)
ORDER BY ingestion_timestamp LIMIT 5"""


def typed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_states(snap.latest_snapshot(inputs.bronze(spark, data_dir)))


def distinct_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed rows of the newest snapshot, stamp ignored."""
    from airstate.operators.quality import distinct_rows

    return distinct_rows(typed_latest(spark, data_dir), ignore=[STAMP])


DISTINCT_ROW_COUNT_SQL = f"""
SELECT count(*) AS distinct_rows FROM (
  SELECT DISTINCT * EXCLUDE (ingestion_timestamp) FROM ({typed_select(f'({LATEST_RAW_SQL})')})
)"""


def top_true_track(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` largest headings of the newest snapshot (NaN first, NULL last)."""
    return snap.top_values(typed_latest(spark, data_dir), "true_track", n)


TOP_TRUE_TRACK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY true_track DESC NULLS LAST) AS INTEGER) AS rank_no, true_track
FROM ({typed_select(f'({LATEST_RAW_SQL})')})
ORDER BY true_track DESC NULLS LAST LIMIT 20"""


def current_silver(spark: SparkSession, data_dir: str, doc: str = DEFAULT_REGION_DOC) -> DataFrame:
    """The current silver rows, computed (not stored): newest snapshot typed and enriched."""
    ring = inputs.region_ring(spark, data_dir, doc)
    return to_silver(snap.latest_snapshot(inputs.bronze(spark, data_dir)), ring)


def silver_sql(raw: str) -> str:
    """DuckDB text turning raw bronze rows of ``raw`` into the 26 silver columns."""
    return f"""
WITH {ring_edges_sql(DEFAULT_REGION_DOC).strip()},
typed AS (SELECT row_number() OVER () AS rid, * FROM ({typed_select(f'({raw})')})),
pts AS (SELECT rid, longitude AS lon, latitude AS lat FROM typed),
flags AS ({inside_flag_sql('pts', 'rid')})
SELECT t.* EXCLUDE (rid),
  t.geo_altitude - t.baro_altitude AS altitude_diff,
  {epoch_text_sql('t.last_contact')} AS last_contact_h,
  {epoch_text_sql('t.time_position')} AS time_position_h,
  {vertical_sql('t.vertical_rate')} AS vertical_category,
  {category_sql('t.category')} AS aircraft_category,
  {position_source_sql('t.position_source')} AS position_source_name,
  f.inside AS isPoland
FROM typed t JOIN flags f USING (rid)"""


CURRENT_SILVER_SQL = silver_sql(LATEST_RAW_SQL)


def inside_region_climbing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft of the newest snapshot inside the region, with their climb class."""
    s = current_silver(spark, data_dir)
    return s.where(F.col(REGION_FLAG)).select(
        "icao24", "callsign", "origin_country", "longitude", "latitude",
        "vertical_rate", "vertical_category", STAMP,
    )


INSIDE_REGION_CLIMBING_SQL = f"""
SELECT icao24, callsign, origin_country, longitude, latitude, vertical_rate, vertical_category, ingestion_timestamp
FROM ({CURRENT_SILVER_SQL}) WHERE isPoland"""


UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def fold_ascii(text: str) -> str:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return text.translate(str.maketrans(UPPER_ASCII, LOWER_ASCII))


def find_callsign(spark: SparkSession, data_dir: str, cs: str = "fbd5262") -> DataFrame:
    """Newest-snapshot reports whose callsign matches ``cs`` (trimmed, ASCII case ignored)."""
    s = current_silver(spark, data_dir)
    wanted = fold_ascii(cs.strip(" \t\r\n\f\v"))
    if not wanted:
        return s.limit(0).select(*_FIND_COLUMNS)
    trimmed = F.translate(F.regexp_replace("callsign", r"^\s+|\s+$", ""), UPPER_ASCII, LOWER_ASCII)
    return s.where(trimmed == F.lit(wanted)).select(*_FIND_COLUMNS)


FIND_CALLSIGN_SQL = f"""
SELECT icao24, callsign, longitude, latitude, baro_altitude, velocity, true_track, vertical_category, isPoland,
       ingestion_timestamp
FROM ({CURRENT_SILVER_SQL})
WHERE translate(regexp_replace(callsign, '^\\s+|\\s+$', '', 'g'), '{UPPER_ASCII}', '{LOWER_ASCII}') = 'fbd5262'"""

_FIND_COLUMNS = [
    "icao24", "callsign", "longitude", "latitude", "baro_altitude", "velocity",
    "true_track", "vertical_category", REGION_FLAG, STAMP,
]


def fastest_aircraft_latest(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` fastest reports of the newest snapshot."""
    s = current_silver(spark, data_dir).where(F.col("velocity").isNotNull() & ~F.isnan("velocity"))
    top = s.orderBy(F.col("velocity").desc()).limit(n)
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(F.col("velocity").desc())).cast("int").alias("rank_no"),
        "icao24", "callsign", "velocity",
    )


FASTEST_AIRCRAFT_LATEST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY velocity DESC) AS INTEGER) AS rank_no, icao24, callsign, velocity
FROM ({CURRENT_SILVER_SQL}) WHERE velocity IS NOT NULL AND NOT isnan(velocity)
ORDER BY velocity DESC LIMIT 20"""


def largest_altitude_gap(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` newest-snapshot reports whose two altitudes disagree most."""
    from pyspark.sql import Window

    s = current_silver(spark, data_dir).where(
        F.col("altitude_diff").isNotNull() & ~F.isnan("altitude_diff")
    )
    s = s.withColumn("abs_gap", F.abs("altitude_diff"))
    top = s.orderBy(F.col("abs_gap").desc()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("abs_gap").desc())).cast("int").alias("rank_no"),
        "icao24", "geo_altitude", "baro_altitude", "altitude_diff", "abs_gap",
    )


LARGEST_ALTITUDE_GAP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY abs(altitude_diff) DESC) AS INTEGER) AS rank_no,
       icao24, geo_altitude, baro_altitude, altitude_diff, abs(altitude_diff) AS abs_gap
FROM ({CURRENT_SILVER_SQL}) WHERE altitude_diff IS NOT NULL AND NOT isnan(altitude_diff)
ORDER BY abs(altitude_diff) DESC LIMIT 20"""


def boundary_ring(spark: SparkSession, data_dir: str, doc: str = DEFAULT_REGION_DOC) -> DataFrame:
    """The region ring of a boundary document as ordered points."""
    return boundary.boundary_ring(inputs.boundary_docs(spark, data_dir), doc)


def validate_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each boundary document's first feature can serve as the region ring."""
    return boundary.validate_boundaries(inputs.boundary_docs(spark, data_dir))


def flatten_poll_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed polls exploded into one typed row per state, keeping the poll's identity."""
    from airstate.sources.polls import flatten_states

    return flatten_states(inputs.polls(spark, data_dir))


FLATTEN_POLL_STATES_SQL = """
SELECT poll_id, polled_at, CAST(pos - 1 AS INTEGER) AS position, s.*
FROM (
  SELECT poll_id, polled_at, unnest(states) AS s, generate_subscripts(states, 1) AS pos
  FROM (SELECT DISTINCT ON (poll_id) * FROM polls)
)"""


def asof_current(spark: SparkSession, data_dir: str, t: str = "2026-03-02 12:00:00") -> DataFrame:
    """The current silver table as it stood at ``t`` (UTC), rebuilt from bronze."""
    ring = inputs.region_ring(spark, data_dir)
    history = snap.as_of(inputs.bronze(spark, data_dir), t)
    return to_silver(snap.latest_snapshot(history), ring)


ASOF_CURRENT_SQL = silver_sql(
    "SELECT * FROM state_vectors WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) "
    "FROM state_vectors WHERE ingestion_timestamp <= TIMESTAMPTZ '2026-03-02 12:00:00+00')"
)



BOUNDARY_RING_SQL = f"""
WITH pts AS (
  SELECT CAST(ord - 1 AS INTEGER) AS position, CAST(pt->>0 AS DOUBLE) AS longitude, CAST(pt->>1 AS DOUBLE) AS latitude
  FROM (
    SELECT unnest(CAST(json_extract(geojson, '$.features[0].geometry.coordinates[0]') AS JSON[])) AS pt,
           generate_subscripts(CAST(json_extract(geojson, '$.features[0].geometry.coordinates[0]') AS JSON[]), 1) AS ord
    FROM boundary_docs WHERE file_name = '{DEFAULT_REGION_DOC}'
  )
)
SELECT * FROM pts
UNION ALL
SELECT (SELECT max(position) + 1 FROM pts), f.longitude, f.latitude
FROM pts f, pts l
WHERE f.position = 0 AND l.position = (SELECT max(position) FROM pts)
  AND (f.longitude <> l.longitude OR f.latitude <> l.latitude)"""

VALIDATE_BOUNDARIES_SQL = """
WITH d AS (
  SELECT file_id, file_name, CASE WHEN json_valid(geojson) THEN geojson END AS gj
  FROM boundary_docs
), p AS (
  SELECT *, coalesce(json_extract_string(gj, '$.type') = 'FeatureCollection', false) AS parses FROM d
), g AS (
  SELECT *,
    CASE WHEN parses THEN CAST(json_array_length(gj, '$.features') AS INTEGER) END AS features,
    CASE WHEN parses THEN json_extract_string(gj, '$.features[0].geometry.type') END AS geometry_type
  FROM p
), r AS (
  SELECT *,
    CASE WHEN geometry_type = 'Polygon' THEN CAST(json_array_length(gj, '$.features[0].geometry.coordinates[0]') AS INTEGER) END AS ring_points,
    CASE WHEN geometry_type = 'Polygon' THEN
      CAST(json_extract_string(gj, '$.features[0].geometry.coordinates[0][0][0]') AS DOUBLE)
        = CAST(json_extract_string(gj, '$.features[0].geometry.coordinates[0][#-1][0]') AS DOUBLE)
      AND CAST(json_extract_string(gj, '$.features[0].geometry.coordinates[0][0][1]') AS DOUBLE)
        = CAST(json_extract_string(gj, '$.features[0].geometry.coordinates[0][#-1][1]') AS DOUBLE) END AS ring_closed
  FROM g
)
SELECT file_id, file_name, parses, features, geometry_type, ring_points, ring_closed,
  coalesce(parses AND geometry_type = 'Polygon' AND ring_points + CASE WHEN ring_closed THEN 0 ELSE 1 END >= 4, false) AS usable
FROM r"""

ENRICHMENT_CHECK_SQL = f"""
WITH raw AS ({LATEST_RAW_SQL}),
typed AS ({typed_select('raw')}),
silver AS ({CURRENT_SILVER_SQL}),
c AS (
  SELECT (SELECT count(*) FROM raw) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ingestion_timestamp) FROM typed)) AS distinct_before,
    (SELECT count(*) FROM silver) AS rows_after,
    (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ingestion_timestamp) FROM silver)) AS distinct_after
)
SELECT *, row_count = rows_after AND distinct_before = distinct_after AS counts_equal FROM c"""

# Raw bronze text rows of the landed polls that ingest adds: one per state of
# each distinct file whose poll is not already a bronze snapshot.
POLL_ROWS_SQL = """
SELECT s.icao24, s.callsign, s.origin_country, CAST(s.time_position AS VARCHAR) AS time_position,
  CAST(s.last_contact AS VARCHAR) AS last_contact, CAST(s.longitude AS VARCHAR) AS longitude,
  CAST(s.latitude AS VARCHAR) AS latitude, CAST(s.geo_altitude AS VARCHAR) AS geo_altitude,
  CAST(s.on_ground AS VARCHAR) AS on_ground, CAST(s.velocity AS VARCHAR) AS velocity,
  CAST(s.true_track AS VARCHAR) AS true_track, CAST(s.vertical_rate AS VARCHAR) AS vertical_rate,
  CAST(s.sensors AS VARCHAR) AS sensors, CAST(s.baro_altitude AS VARCHAR) AS baro_altitude, s.squawk,
  CAST(s.spi AS VARCHAR) AS spi, CAST(s.position_source AS VARCHAR) AS position_source,
  CAST(s.category AS VARCHAR) AS category, polled_at AS ingestion_timestamp
FROM (
  SELECT polled_at, unnest(states) AS s FROM (SELECT DISTINCT ON (poll_id) * FROM polls)
  WHERE polled_at NOT IN (SELECT DISTINCT ingestion_timestamp FROM state_vectors)
)"""

GROWN_BRONZE_SQL = f"SELECT * FROM state_vectors UNION ALL {POLL_ROWS_SQL}"

NEWEST_OF_GROWN_SQL = (
    f"SELECT * FROM ({GROWN_BRONZE_SQL}) WHERE ingestion_timestamp = "
    f"(SELECT max(ingestion_timestamp) FROM ({GROWN_BRONZE_SQL}))"
)

LAYERED_RUN_ONCE_SQL = silver_sql(NEWEST_OF_GROWN_SQL)

POLL_CYCLE_SQL = silver_sql(f"""
WITH added AS (SELECT DISTINCT ingestion_timestamp AS polled_at FROM ({POLL_ROWS_SQL})),
comp AS (SELECT polled_at, max(landed_at) AS completed_at FROM polls GROUP BY polled_at),
base AS (SELECT max(ingestion_timestamp) AS b FROM state_vectors),
run AS (
  SELECT greatest(coalesce(max(CASE WHEN a.polled_at IS NOT NULL THEN c.polled_at END)
           OVER (ORDER BY c.completed_at, c.polled_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           (SELECT b FROM base)), (SELECT b FROM base)) AS newest
  FROM comp c LEFT JOIN added a USING (polled_at)
)
SELECT * FROM ({GROWN_BRONZE_SQL}) WHERE ingestion_timestamp IN (SELECT newest FROM run WHERE newest IS NOT NULL)""")

BACKFILL_HISTORY_SQL = silver_sql("SELECT * FROM state_vectors")
