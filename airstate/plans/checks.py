"""Quality and lineage queries over bronze, the landed polls and the relational copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.functions.casts import type_states
from airstate.operators import quality
from airstate.operators import snapshots as snap
from airstate.operators.reconcile import reconcile, late_polls as find_late_polls, poll_landing
from airstate.plans import inputs
from airstate.plans.silver import TYPED_STATES_SQL
from airstate.schema import STATE_COLUMNS


def snapshot_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: rows, distinct raw rows and distinct addresses."""
    return quality.snapshot_row_counts(inputs.bronze(spark, data_dir))


SNAPSHOT_ROW_COUNTS_SQL = f"""
SELECT ingestion_timestamp, sum(n) AS row_count, count(*) AS distinct_rows, count(DISTINCT icao24) AS addresses
FROM (SELECT ingestion_timestamp, {', '.join(STATE_COLUMNS)}, count(*) AS n FROM state_vectors GROUP BY ALL)
GROUP BY ingestion_timestamp"""


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and typed column: present, unparsable and NULL text."""
    return quality.quality_report(inputs.bronze(spark, data_dir))


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports occurring more than once (all 19 columns equal as raw text)."""
    return quality.duplicate_reports(inputs.bronze(spark, data_dir))


DUPLICATE_REPORTS_SQL = """
SELECT *, count(*) AS copies FROM state_vectors GROUP BY ALL HAVING count(*) >= 2"""


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses reported more than once in one snapshot with differing content."""
    return quality.conflicting_reports(inputs.bronze(spark, data_dir))


def clock_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose times contradict each other or the poll."""
    return quality.clock_anomalies(type_states(inputs.bronze(spark, data_dir)))


CLOCK_ANOMALIES_SQL = f"""
SELECT icao24, ingestion_timestamp, time_position, last_contact,
       coalesce(time_position > last_contact, false) AS position_after_contact,
       coalesce(last_contact > CAST(floor(epoch_us(ingestion_timestamp) / 1000000) AS BIGINT), false) AS contact_after_poll
FROM ({TYPED_STATES_SQL})
WHERE coalesce(time_position > last_contact, false)
   OR coalesce(last_contact > CAST(floor(epoch_us(ingestion_timestamp) / 1000000) AS BIGINT), false)"""


def report_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: how old the reports are when polled."""
    return quality.report_age_stats(type_states(inputs.bronze(spark, data_dir)))


REPORT_AGE_STATS_SQL = f"""
SELECT ingestion_timestamp, count(age) AS reports, min(age) AS min_age, max(age) AS max_age, avg(age) AS avg_age
FROM (SELECT ingestion_timestamp,
             CAST(floor(epoch_us(ingestion_timestamp) / 1000000) AS BIGINT) - last_contact AS age
      FROM ({TYPED_STATES_SQL}))
GROUP BY ingestion_timestamp"""


def stale_report_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: the share of reports last heard more than 60 s before the poll."""
    return quality.stale_report_share(type_states(inputs.bronze(spark, data_dir)))


STALE_REPORT_SHARE_SQL = f"""
SELECT ingestion_timestamp, count(age) AS reports, count(*) FILTER (WHERE age > 60) AS stale_reports,
  CASE WHEN count(age) > 0 THEN (count(*) FILTER (WHERE age > 60)) / count(age) END AS stale_share
FROM (SELECT ingestion_timestamp,
             CAST(floor(epoch_us(ingestion_timestamp) / 1000000) AS BIGINT) - last_contact AS age
      FROM ({TYPED_STATES_SQL}))
GROUP BY ingestion_timestamp"""


def source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data files holding rows of the newest bronze snapshot."""
    return quality.source_files(snap.latest_snapshot(inputs.bronze(spark, data_dir)))


def poll_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll: files, copies, failures, empty files, states and landing delay."""
    return poll_landing(inputs.polls(spark, data_dir))


def late_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls that complete only after a newer poll, so they never become current."""
    return find_late_polls(inputs.polls(spark, data_dir))


def reconcile_lake_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lake snapshot against its database copy: missing, extra, match or differs."""
    return reconcile(inputs.bronze(spark, data_dir), inputs.database_copy(spark, data_dir))


def refine_from_database_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current silver snapshot built from the relational copy instead of the lake."""
    from airstate.operators.enrich import to_silver

    ring = inputs.region_ring(spark, data_dir)
    return to_silver(snap.latest_snapshot(inputs.database_copy(spark, data_dir)), ring)




# ---------------------------------------------------------------- reference SQL


def _unparsable_sql(c: str) -> str:
    from airstate.plans.sqltext import typed_column_sql

    return f"({c} IS NOT NULL AND ({typed_column_sql(c)}) IS NULL)"


def _quality_part(c: str) -> str:
    return (
        f"SELECT ingestion_timestamp, '{c}' AS column_name, count({c}) AS present, "
        f"count(*) FILTER (WHERE {_unparsable_sql(c)}) AS unparsable, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM state_vectors GROUP BY ingestion_timestamp"
    )


BRONZE_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    _quality_part(c) for c in [c for c in STATE_COLUMNS if c in set(quality.TYPED_COLUMNS)]
)

CONFLICTING_REPORTS_SQL = f"""
SELECT ingestion_timestamp, icao24, sum(n) AS row_count, count(*) AS versions
FROM (SELECT ingestion_timestamp, {', '.join(STATE_COLUMNS)}, count(*) AS n FROM state_vectors GROUP BY ALL)
GROUP BY ingestion_timestamp, icao24 HAVING count(*) >= 2"""

DEDUPE_BRONZE_SQL = "SELECT DISTINCT * FROM state_vectors"


def _reason_sql() -> str:
    cases = ["WHEN icao24 IS NULL OR NOT regexp_full_match(icao24, '[0-9a-f]{6}') THEN 'icao24'"]
    cases += [f"WHEN {_unparsable_sql(c)} THEN '{c}'" for c in STATE_COLUMNS if c in set(quality.TYPED_COLUMNS)]
    return "CASE " + " ".join(cases) + " END"


QUARANTINE_BAD_REPORTS_SQL = f"""
SELECT * FROM (SELECT *, {_reason_sql()} AS reason FROM state_vectors) WHERE reason IS NOT NULL"""

POLL_LANDING_REPORT_SQL = """
WITH f AS (
  SELECT polled_at, poll_id, count(*) AS n, min(landed_at) AS fl, max(landed_at) AS ll,
         bool_or(states IS NULL) AS failed, bool_or(len(states) = 0) AS empty, max(coalesce(len(states), 0)) AS k
  FROM polls GROUP BY polled_at, poll_id
)
SELECT polled_at, count(*) AS files, sum(n) AS copies,
  count(*) FILTER (WHERE failed) AS failed_files, count(*) FILTER (WHERE empty) AS empty_files,
  CAST(sum(k) AS BIGINT) AS states, min(fl) AS first_landed, max(ll) AS last_landed,
  CAST(floor((epoch_us(max(ll)) - epoch_us(polled_at)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM f GROUP BY polled_at"""

LATE_POLLS_SQL = """
WITH p AS (SELECT polled_at, max(landed_at) AS completed_at FROM polls GROUP BY polled_at)
SELECT a.polled_at, a.completed_at, max(b.polled_at) AS newer_polled_at
FROM p a JOIN p b ON b.completed_at < a.completed_at
GROUP BY a.polled_at, a.completed_at
HAVING max(b.polled_at) > a.polled_at"""

RECONCILE_LAKE_DATABASE_SQL = f"""
WITH ls AS (SELECT DISTINCT ingestion_timestamp AS l FROM state_vectors),
ds AS (SELECT DISTINCT ingestion_timestamp AS d FROM db_states),
pairs AS (
  SELECT ds.d, CASE WHEN epoch_us(ds.d) - epoch_us(m.l) <= 1000000 THEN m.l END AS l
  FROM ds ASOF LEFT JOIN ls m ON ds.d >= m.l
),
per_pair AS (SELECT l, min(d) AS db_first_stamp, count(*) AS db_stamps FROM pairs WHERE l IS NOT NULL GROUP BY l),
sides AS (
  SELECT ingestion_timestamp AS l, {', '.join(STATE_COLUMNS)}, 1 AS a, 0 AS b FROM state_vectors
  UNION ALL
  SELECT p.l, {', '.join('x.' + c for c in STATE_COLUMNS)}, 0, 1 FROM db_states x JOIN pairs p ON x.ingestion_timestamp = p.d
  WHERE p.l IS NOT NULL
),
per_row AS (SELECT l, {', '.join(STATE_COLUMNS)}, sum(a) AS na, sum(b) AS nb FROM sides GROUP BY ALL),
per_snap AS (SELECT l, sum(na) AS lake_rows, sum(nb) AS db_rows, bool_and(na = nb) AS same FROM per_row GROUP BY l)
SELECT ls.l AS lake_stamp, pp.db_first_stamp, coalesce(pp.db_stamps, 0) AS db_stamps,
  coalesce(ps.lake_rows, 0) AS lake_rows, coalesce(ps.db_rows, 0) AS db_rows,
  CASE WHEN coalesce(ps.db_rows, 0) = 0 THEN 'missing' WHEN ps.same THEN 'match' ELSE 'differs' END AS status
FROM ls LEFT JOIN per_snap ps ON ps.l = ls.l LEFT JOIN per_pair pp ON pp.l = ls.l
WHERE epoch_us(ls.l) >= (SELECT epoch_us(min(d)) FROM ds) - 1000000
UNION ALL
SELECT NULL, p.d, 1, 0, (SELECT count(*) FROM db_states x WHERE x.ingestion_timestamp = p.d), 'extra'
FROM pairs p WHERE p.l IS NULL"""


def _refine_db_sql() -> str:
    from airstate.plans.silver import silver_sql

    return silver_sql(
        "SELECT * FROM db_states WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM db_states)"
    )


REFINE_FROM_DATABASE_COPY_SQL = _refine_db_sql()
