"""Encounters, attributes, positions, periods and receivers on invented reports."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from airstate.operators import attributes, encounters, periods, positions, receivers
from airstate.schema import STAMP, TYPED_SCHEMA

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def typed(spark, rows):
    """Typed reports from dicts; columns that a row leaves out are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in TYPED_SCHEMA.names) for r in rows], TYPED_SCHEMA)


def distance(a, b):
    lon_a, lat_a, lon_b, lat_b = map(math.radians, (*a, *b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("crowd", [encounters.CROWD, 3])
def test_encounters_equal_comparing_all(spark, monkeypatch, crowd):
    monkeypatch.setattr(encounters, "CROWD", crowd)
    rng, rows = random.Random(2), []
    # Around the date line, both poles, the zero meridian and a busy airport.
    for lon, lat, spread in [(180, 10, 0.3), (-180, 10, 0.3), (0, 90, 0.2), (90, -89.9, 0.1), (0, 0, 0.3), (19, 52, 0.02)]:
        for i in range(70):
            x = (lon + rng.uniform(-spread, spread) * (60 if abs(lat) > 80 else 1) + 180) % 360 - 180
            y = max(-90.0, min(90.0, lat + rng.uniform(-spread, spread)))
            height = rng.choice([1000.0, 1250.0, 1310.0, -20.0, 299.0, None, math.nan, math.inf])
            rows.append({"icao24": f"48{rng.randrange(60):04}", "longitude": x, "latitude": y, "baro_altitude": height,
                         "on_ground": rng.random() < 0.1, STAMP: T0 + timedelta(minutes=15 * (i % 2))})
    reports = typed(spark, rows + rows[:9])
    want = defaultdict(lambda: (math.inf, math.inf))
    kept = [r for r in reports.collect() if r["baro_altitude"] is not None and math.isfinite(r["baro_altitude"]) and not r["on_ground"]]
    for a in kept:
        for b in kept:
            if a[STAMP] == b[STAMP] and a["icao24"] < b["icao24"]:
                km = distance((a["longitude"], a["latitude"]), (b["longitude"], b["latitude"]))
                gap = abs(a["baro_altitude"] - b["baro_altitude"])
                if km < 9.26 and gap < 300:
                    key = (a[STAMP], a["icao24"], b["icao24"])
                    want[key] = (min(want[key][0], km), min(want[key][1], gap))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in encounters.close_encounters(reports).collect()}
    assert len(want) > 50 and found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k], abs=1e-6) for k in want)


def test_reports_are_moved_once_to_where_they_meet(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = encounters.close_encounters(typed(spark, []))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    # Both sides of the join, the counts that each side asks for, and the pairs.
    assert plan.count("Exchange hashpartitioning") == 5


def test_any_time_finds_one_range_per_aircraft(spark):
    rng = random.Random(3)
    rows = [
        {"icao24": f"48000{rng.randrange(4)}", "callsign": rng.choice([None, "A", "B"]), "on_ground": rng.random() < 0.2,
         "last_contact": rng.randrange(3), STAMP: T0 + timedelta(minutes=15 * rng.randrange(40))}
        for _ in range(150)
    ]
    ranges = attributes.attribute_ranges(typed(spark, rows)).cache()
    latest = {}
    for r in rows:
        key = (r["icao24"], r[STAMP])
        rank = (r["last_contact"], r["callsign"] or "", r["on_ground"])
        latest[key] = max(latest.get(key, rank), rank)
    times = [T0 - timedelta(hours=1)] + [T0 + timedelta(minutes=m) for m in (0, 15, 200, 333, 600, 9999)]
    want = set()
    for t in times:
        for icao in {r["icao24"] for r in rows}:
            stamps = [s for i, s in latest if i == icao and s <= t]
            if stamps:
                _, callsign, ground = latest[icao, max(stamps)]
                want.add((t.timestamp(), icao, callsign or None, ground))
    found = attributes.attributes_at(ranges, times).select(F.unix_seconds("at_time"), "icao24", "callsign", "on_ground")
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(want) and set(found) == want
    assert ranges.count() < len(latest)


def test_positions_of_a_busy_address_cross_stretches(spark):
    start, gap = int(T0.timestamp()), 3600
    # One address over 60 hours, which is several stretches, flying east over the date line.
    times = [start + 700 * i for i in range(300)] + [start + 700 * 300 + gap + 701]
    rows = [{"icao24": "000000", "time_position": t, "longitude": (170 + i / 10 + 180) % 360 - 180, "latitude": 1.0}
            for i, t in enumerate(times)]
    found = positions.positions_at_times(typed(spark, rows + rows)).select(F.unix_seconds("at_time"), "longitude")
    found = dict(map(tuple, found.collect()))
    assert sorted(found) == [t for t in range(start, times[-2] + 1, 600)] + [t for t in times[-1:] if t % 600 == 0]
    for t, lon in found.items():
        assert -180 <= lon < 180
        assert (lon - (170 + (t - start) / 7000) + 180) % 360 - 180 == pytest.approx(0, abs=1e-4)


def test_halfway_round_the_globe_goes_east(spark):
    start = int(T0.timestamp())
    rows = [{"icao24": "a", "time_position": start, "longitude": 90.0, "latitude": 0.0},
            {"icao24": "a", "time_position": start + 1200, "longitude": -90.0, "latitude": 10.0},
            {"icao24": "b", "time_position": start, "longitude": 180.0, "latitude": 0.0}]
    found = positions.positions_at_times(typed(spark, rows)).orderBy("icao24", "at_time").collect()
    assert [(r["longitude"], r["latitude"]) for r in found] == [(90, 0), (-180, 5), (-90, 10), (-180, 0)]


def test_summaries_answer_any_period(spark, scratch):
    rng, seen = random.Random(6), defaultdict(set)
    for i in range(60):
        seen[T0 + timedelta(minutes=50 * i)] = {f"{rng.randrange(3000):06x}" for _ in range(rng.randrange(1, 400))}

    def reports(stamps):
        rows = [(a, t) for t in stamps for a in seen[t]] + [(None, t) for t in stamps]
        return spark.createDataFrame(rows, f"icao24 string, {STAMP} timestamp")

    path, stamps = f"{scratch}/summaries", sorted(seen)
    periods.update_summaries(reports(stamps[:20] + stamps[30:]), path)
    periods.update_summaries(reports(stamps), path)  # ten polls landed late
    summaries = periods.read_summaries(spark, path)
    assert summaries.count() == 60
    for hours in (1, 7, 24):
        for r in periods.rolling_aircraft(summaries, hours).withColumn("at", F.unix_seconds(STAMP)).collect():
            end = datetime.fromtimestamp(r["at"], timezone.utc)
            within = [t for t in stamps if end - timedelta(hours=hours) < t <= end]
            assert r["snapshots"] == len(within)
            assert r["approx_aircraft"] == pytest.approx(len(set().union(*(seen[t] for t in within))), rel=0.05)
    after, until = stamps[7], stamps[44]
    row = periods.aircraft_between(summaries, after, until).first()
    assert tuple(row) == (37, pytest.approx(len(set().union(*(seen[t] for t in stamps[8:45]))), rel=0.05))
    assert tuple(periods.aircraft_between(summaries, until, after).first()) == (0, 0)


@pytest.mark.parametrize("least", [0.2, 0.5, 0.6, 1.0])
def test_receiver_pairs_equal_comparing_all(spark, least):
    rng, heard, rows = random.Random(7), defaultdict(set), []
    for receiver in range(40):
        area = receiver // 4 * 12
        heard[receiver] = {f"{rng.randrange(area, area + 15):06}" for _ in range(rng.randrange(1, 30))} | {"default"}
    heard[40] = heard[0]
    for receiver, aircraft in heard.items():
        rows += [(a, f"[{receiver}, {receiver}]") for a in aircraft]
    rows += [("x", None), ("x", "[]"), ("x", "[1, oops]"), (None, "[1, 2]")]
    found = receivers.receiver_overlap(spark.createDataFrame(rows, "icao24 string, sensors string"), least)
    want = {}
    for a in heard:
        for b in heard:
            shared = len(heard[a] & heard[b])
            if a < b and shared >= least * len(heard[a] | heard[b]):
                want[a, b] = (shared, shared / len(heard[a] | heard[b]))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == want and want
