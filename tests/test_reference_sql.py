"""Each query with a reference SQL text returns what DuckDB returns for that text."""

import pytest

from airstate.plans import checks, pipeline, silver, summaries, tracking, traffic
from compare import diff, duck, rows_of_duck, rows_of_spark, same_multiset

CASES = [
    ("inside_region_climbing", silver.inside_region_climbing, silver.INSIDE_REGION_CLIMBING_SQL),
    ("cast_state_types", silver.cast_state_types, silver.CAST_STATE_TYPES_SQL),
    ("altitude_diff", silver.altitude_diff, silver.ALTITUDE_DIFF_SQL),
    ("readable_times", silver.readable_times, silver.READABLE_TIMES_SQL),
    ("vertical_category", silver.vertical_category, silver.VERTICAL_CATEGORY_SQL),
    ("aircraft_category", silver.aircraft_category, silver.AIRCRAFT_CATEGORY_SQL),
    ("position_source_name", silver.position_source_name, silver.POSITION_SOURCE_NAME_SQL),
    ("region_flag", silver.region_flag, silver.REGION_FLAG_SQL),
    ("latest_snapshot", silver.latest_snapshot, silver.LATEST_SNAPSHOT_SQL),
    ("latest_stamp", silver.latest_stamp, silver.LATEST_STAMP_SQL),
    ("snapshot_list", silver.snapshot_list, silver.SNAPSHOT_LIST_SQL),
    ("earliest_snapshots", silver.earliest_snapshots, silver.EARLIEST_SNAPSHOTS_SQL),
    ("distinct_row_count", silver.distinct_row_count, silver.DISTINCT_ROW_COUNT_SQL),
    ("top_true_track", silver.top_true_track, silver.TOP_TRUE_TRACK_SQL),
    ("flatten_poll_states", silver.flatten_poll_states, silver.FLATTEN_POLL_STATES_SQL),
    ("asof_current", silver.asof_current, silver.ASOF_CURRENT_SQL),
    ("refine_current", pipeline.refine_current, silver.CURRENT_SILVER_SQL),
    ("archive_history", pipeline.archive_history, silver.CURRENT_SILVER_SQL),
    ("country_traffic", summaries.country_traffic, summaries.COUNTRY_TRAFFIC_SQL),
    ("traffic_grid", summaries.traffic_grid, summaries.TRAFFIC_GRID_SQL),
    ("aircraft_first_last_seen", summaries.aircraft_first_last_seen, summaries.AIRCRAFT_FIRST_LAST_SEEN_SQL),
    ("snapshot_changes", summaries.snapshot_changes, summaries.SNAPSHOT_CHANGES_SQL),
    ("coverage_gaps", summaries.coverage_gaps, summaries.COVERAGE_GAPS_SQL),
    ("snapshot_row_counts", checks.snapshot_row_counts, checks.SNAPSHOT_ROW_COUNTS_SQL),
    ("duplicate_reports", checks.duplicate_reports, checks.DUPLICATE_REPORTS_SQL),
    ("clock_anomalies", checks.clock_anomalies, checks.CLOCK_ANOMALIES_SQL),
    ("report_age_stats", checks.report_age_stats, checks.REPORT_AGE_STATS_SQL),
    ("stale_report_share", checks.stale_report_share, checks.STALE_REPORT_SHARE_SQL),
    ("find_callsign", silver.find_callsign, silver.FIND_CALLSIGN_SQL),
    ("boundary_ring", silver.boundary_ring, silver.BOUNDARY_RING_SQL),
    ("validate_boundaries", silver.validate_boundaries, silver.VALIDATE_BOUNDARIES_SQL),
    ("enrichment_check", pipeline.enrichment_check, silver.ENRICHMENT_CHECK_SQL),
    ("layered_run_once", pipeline.layered_run_once, silver.LAYERED_RUN_ONCE_SQL),
    ("backfill_history", pipeline.backfill_history, silver.BACKFILL_HISTORY_SQL),
    ("export_bronze_to_database", pipeline.export_bronze_to_database, silver.LATEST_SNAPSHOT_SQL),
    ("snapshot_summary", summaries.snapshot_summary, summaries.SNAPSHOT_SUMMARY_SQL),
    ("category_mix", summaries.category_mix, summaries.CATEGORY_MIX_SQL),
    ("position_source_mix", summaries.position_source_mix, summaries.POSITION_SOURCE_MIX_SQL),
    ("region_vertical_counts", summaries.region_vertical_counts, summaries.REGION_VERTICAL_COUNTS_SQL),
    ("top_countries_latest", summaries.top_countries_latest, summaries.TOP_COUNTRIES_LATEST_SQL),
    ("sensor_coverage", summaries.sensor_coverage, summaries.SENSOR_COVERAGE_SQL),
    ("region_traffic_multi", summaries.region_traffic_multi, summaries.REGION_TRAFFIC_MULTI_SQL),
    ("daily_distinct_aircraft", summaries.daily_distinct_aircraft, summaries.DAILY_DISTINCT_AIRCRAFT_SQL),
    ("region_entries", summaries.region_entries, summaries.REGION_ENTRIES_SQL),
    ("region_dwell", summaries.region_dwell, summaries.REGION_DWELL_SQL),
    ("region_exits", summaries.region_exits, summaries.REGION_EXITS_SQL),
    ("hourly_traffic_rollup", summaries.hourly_traffic_rollup, summaries.HOURLY_TRAFFIC_ROLLUP_SQL),
    ("track_points", summaries.track_points, summaries.TRACK_POINTS_SQL),
    ("bronze_quality_report", checks.bronze_quality_report, checks.BRONZE_QUALITY_REPORT_SQL),
    ("conflicting_reports", checks.conflicting_reports, checks.CONFLICTING_REPORTS_SQL),
    ("dedupe_bronze", pipeline.dedupe_bronze, checks.DEDUPE_BRONZE_SQL),
    ("quarantine_bad_reports", pipeline.quarantine_bad_reports, checks.QUARANTINE_BAD_REPORTS_SQL),
    ("poll_landing_report", checks.poll_landing_report, checks.POLL_LANDING_REPORT_SQL),
    ("late_polls", checks.late_polls, checks.LATE_POLLS_SQL),
    ("reconcile_lake_database", checks.reconcile_lake_database, checks.RECONCILE_LAKE_DATABASE_SQL),
    ("refine_from_database_copy", checks.refine_from_database_copy, checks.REFINE_FROM_DATABASE_COPY_SQL),
    ("build_gold_tables", pipeline.build_gold_tables, summaries.GROWN_SNAPSHOT_SUMMARY_SQL),
    ("region_boundary_crossings", traffic.region_boundary_crossings, traffic.REGION_BOUNDARY_CROSSINGS_SQL),
    ("overflight_report", traffic.overflight_report, traffic.OVERFLIGHT_REPORT_SQL),
    ("flight_log", traffic.flight_log, traffic.FLIGHT_LOG_SQL),
    ("airline_activity_report", traffic.airline_activity_report, traffic.AIRLINE_ACTIVITY_REPORT_SQL),
    ("position_loss_map", traffic.position_loss_map, traffic.POSITION_LOSS_MAP_SQL),
    ("category_code_meanings", traffic.category_code_meanings, traffic.CATEGORY_CODE_MEANINGS_SQL),
    ("close_encounters", tracking.close_encounters, tracking.CLOSE_ENCOUNTERS_SQL),
    ("aircraft_attribute_history", tracking.aircraft_attribute_history, tracking.AIRCRAFT_ATTRIBUTE_HISTORY_SQL),
    ("positions_at_times", tracking.positions_at_times, tracking.POSITIONS_AT_TIMES_SQL),
    ("rolling_distinct_aircraft", tracking.rolling_distinct_aircraft, tracking.ROLLING_DISTINCT_AIRCRAFT_SQL),
    ("receiver_overlap", tracking.receiver_overlap, tracking.RECEIVER_OVERLAP_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    data_dir = request.getfixturevalue(which)
    got = rows_of_spark(query(spark, data_dir))
    want = rows_of_duck(duck(data_dir), sql)
    assert same_multiset(got, want), diff(got, want)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ingested_rows_type_like_the_polls(spark, request, which):
    """Ingest spells numbers its own way; typed, its rows equal the landed states."""
    from airstate.functions.casts import type_states
    from airstate.plans.sqltext import typed_select

    data_dir = request.getfixturevalue(which)
    got = rows_of_spark(type_states(pipeline.ingest_polls(spark, data_dir)))
    want = rows_of_duck(duck(data_dir), typed_select(f"({silver.POLL_ROWS_SQL})"))
    assert same_multiset(got, want), diff(got, want)
