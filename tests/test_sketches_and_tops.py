"""Approximate aggregates within their stated error, and top-k queries whose ties are open."""

import math

import numpy as np
from pyspark.sql import functions as F

from airstate.plans import inputs, pipeline, silver, summaries
from airstate.schema import STAMP
from compare import duck, norm, rows_of_duck


def test_approx_distinct_within_bounds(spark, odd_dir):
    got = {r[0]: r[1] for r in summaries.approx_distinct_aircraft(spark, odd_dir).collect()}
    exact = {
        r[0]: r[1]
        for r in inputs.bronze(spark, odd_dir).groupBy(STAMP).agg(F.count_distinct("icao24")).collect()
    }
    assert set(got) == set(exact)
    for stamp, n in exact.items():
        if n <= 10:
            assert got[stamp] == n
        else:
            assert abs(got[stamp] - n) <= 0.05 * n, (stamp, got[stamp], n)


def test_approx_quantiles_within_rank_error(spark, odd_dir):
    got = {r[0]: r for r in summaries.approx_altitude_quantiles(spark, odd_dir).collect()}
    typed = silver.cast_state_types(spark, odd_dir)
    rows = (
        typed.where((F.col("on_ground") == F.lit(False)) & F.col("baro_altitude").isNotNull() & ~F.isnan("baro_altitude"))
        .groupBy(STAMP)
        .agg(F.collect_list("baro_altitude").alias("v"))
        .collect()
    )
    assert set(got) == {r[0] for r in rows}
    for stamp, values in rows:
        v = np.sort(np.array(values, dtype=np.float32))
        n = len(v)
        for f, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            answer = np.float32(got[stamp][name])
            ranks = np.nonzero(v == answer)[0] + 1
            assert ranks.size > 0, (stamp, name)
            exact_rank = math.ceil(f * n)
            assert np.min(np.abs(ranks - exact_rank)) <= 0.01 * n, (stamp, name)


def test_fastest_and_largest_gap_fix_rank_and_value(spark, small_dir):
    con = duck(small_dir)
    fast = [(norm(r["rank_no"]), norm(r["velocity"])) for r in silver.fastest_aircraft_latest(spark, small_dir).collect()]
    want = [(r[0], r[3]) for r in rows_of_duck(con, silver.FASTEST_AIRCRAFT_LATEST_SQL)]
    assert sorted(fast) == sorted(want)
    gap = [(norm(r["rank_no"]), norm(r["abs_gap"])) for r in silver.largest_altitude_gap(spark, small_dir).collect()]
    want = [(r[0], r[5]) for r in rows_of_duck(con, silver.LARGEST_ALTITUDE_GAP_SQL)]
    assert sorted(gap) == sorted(want)


def test_preview_rows_come_from_current(spark, small_dir):
    current = pipeline.refine_current(spark, small_dir)
    shown = pipeline.preview_current(spark, small_dir, n=7)
    assert shown.count() == min(7, current.count())
    assert shown.subtract(current).count() == 0


def test_upsert_fixes_contact_and_stamp(spark, odd_dir):
    got = {r["icao24"]: (r["last_contact"], r[STAMP]) for r in pipeline.upsert_last_known_state(spark, odd_dir).collect()}
    typed = silver.cast_state_types(spark, odd_dir)
    best = typed.groupBy("icao24").agg(
        F.max(F.struct(F.col("last_contact"), F.col(STAMP))).alias("b")
    ).collect()
    want = {r["icao24"]: (r["b"]["last_contact"], r["b"][STAMP]) for r in best}
    assert got == want
