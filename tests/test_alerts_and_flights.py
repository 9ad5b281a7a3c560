"""Alert and flight streams on invented polls: repeats, late files, restarts."""

import random
from datetime import datetime, timedelta

import duckdb
from pyspark.sql import functions as F

from airstate.schema import POLL_SCHEMA
from airstate.streaming import alerts, flights
from compare import rows_of_duck, rows_of_spark, same_multiset
from test_jobs import state

T0 = datetime(2023, 11, 14, 22, 0, 0)


def seen(icao, callsign="TST1    ", squawk="0101", ground=False, lon=19.0):
    return state(icao, lon=lon) | {"callsign": callsign, "squawk": squawk, "on_ground": ground}


def land(spark, folder, rows):
    """Land (poll_id, minute, states) as files of their own."""
    for poll_id, minute, states in rows:
        polled = T0 + timedelta(minutes=minute)
        row = [(poll_id, polled, polled + timedelta(seconds=9), f"p-{poll_id}.json", states)]
        spark.createDataFrame(row, POLL_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def expected(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW polls AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    return rows_of_duck(con, sql)


def test_each_alert_is_raised_once(spark, scratch):
    landing = f"{scratch}/landing"
    urgent, unplaced = seen("480001", squawk="7700"), seen("480002", None, "7500") | {"longitude": None, "latitude": None}
    steps = [
        [(1, 0, [urgent, urgent, seen("480003", squawk="7701"), unplaced]), (2, 0, [urgent, unplaced]), (3, 0, None)],
        [(4, 900, [urgent, seen("480003", squawk=None)]), (1, 0, [urgent, urgent, unplaced]), (5, 900, [])],
        [(6, 15, [seen("480001", squawk="7600"), urgent]), (7, 0, [urgent, seen("480001", squawk="7700", lon=20.0)])],
    ]
    assert alerts.read_alerts(spark, f"{scratch}/alerts").count() == 0
    for step in steps:
        land(spark, landing, step)
        for _ in range(2):
            query = alerts.start_alert_stream(
                spark, landing, f"{scratch}/alerts", f"{scratch}/checkpoint", "parquet", max_files_per_trigger=1
            )
            query.awaitTermination()
        raised = rows_of_spark(alerts.read_alerts(spark, f"{scratch}/alerts"))
        assert same_multiset(raised, expected(landing, alerts.EMERGENCY_ALERTS_SQL))
    assert len(raised) == 6


def test_late_files_extend_join_and_add_flights(spark, scratch):
    landing, tables = f"{scratch}/landing", flights.FlightTables(scratch)
    a, ground, nameless = seen("480001"), seen("480002", ground=True), seen("480001", "        ")
    steps = [
        [(1, 0, [a, a, ground]), (2, 150, [a, nameless]), (3, 150, [a, seen(None)])],
        [(4, 60, [a]), (5, 151, [seen("480001", None)]), (6, 400, None)],
        [(7, 100, [a, seen("480009")]), (8, 461, []), (1, 0, [a, a, ground])],
    ]
    assert flights.read_flights(spark, tables).count() == 0
    counts = []
    for step in steps:
        land(spark, landing, step)
        flights.start_flight_stream(
            spark, landing, tables, fmt="parquet", max_files_per_trigger=1, fold_every=2
        ).awaitTermination()
        found = rows_of_spark(flights.read_flights(spark, tables))
        assert same_multiset(found, expected(landing, flights.FLIGHT_SESSIONS_SQL))
        counts.append(sum(r[0] == ("str", "480001") and r[1] == ("str", "TST1") for r in found))
    # Minutes 0 and 150; then 60 extends the first; then 100 joins both.
    assert counts == [2, 2, 1]


def test_flights_of_many_polls_in_any_order(spark, scratch):
    rng, landing, tables = random.Random(4), f"{scratch}/landing", flights.FlightTables(scratch)
    polls = [
        (i, rng.randrange(0, 2000, 20), [seen(f"48000{rng.randrange(5)}", f"F{rng.randrange(2)}") for _ in range(4)])
        for i in range(40)
    ]
    for part in (polls[:15], polls[10:30], polls[25:]):
        polled = [(i, T0 + timedelta(minutes=m), T0, "p", states) for i, m, states in part]
        spark.createDataFrame(polled, POLL_SCHEMA).repartition(2).write.mode("append").parquet(landing)
        flights.start_flight_stream(spark, landing, tables, fmt="parquet").awaitTermination()
    found = flights.read_flights(spark, tables)
    assert same_multiset(rows_of_spark(found), expected(landing, flights.FLIGHT_SESSIONS_SQL))


def test_many_aircraft_are_updated_together(spark, scratch, monkeypatch):
    monkeypatch.setattr(flights, "SHARES", 3)
    landing, tables = f"{scratch}/landing", flights.FlightTables(scratch)
    for poll in ((1, 0), (2, 30), (3, 200)):
        land(spark, landing, [(*poll, [seen(f"4800{i:02}", None if i % 3 else "F") for i in range(poll[0], 40)])])
        query = flights.start_flight_stream(spark, landing, tables, fmt="parquet")
        query.awaitTermination()
        updates = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
        assert updates and max(updates) <= 3
    found = rows_of_spark(flights.read_flights(spark, tables))
    assert same_multiset(found, expected(landing, flights.FLIGHT_SESSIONS_SQL))


def test_a_repeated_batch_replaces_its_first_attempt(spark, scratch):
    tables, write = flights.FlightTables(scratch), flights.write_changes(flights.FlightTables(scratch), fold_every=2)

    def changes(rows):
        return spark.createDataFrame(rows, flights.CHANGE_SCHEMA)

    hour = 3_600_000_000
    write(changes([("480001", "A", hour, hour, 1), (None, "0", 0, hour, 1)]), 0)
    second = changes([("480001", "A", hour, hour, 0), ("480001", "A", 0, hour, 2)])
    for _ in range(2):
        write(second, 1)
    found = flights.read_flights(spark, tables).select(F.unix_micros("first_seen"), F.unix_micros("last_seen"), "polls", "closed")
    assert [tuple(r) for r in found.collect()] == [(0, hour, 2, False)]
