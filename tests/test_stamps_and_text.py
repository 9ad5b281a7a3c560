"""Stamps in a repeated local hour, and text that only looks valid."""

import os
import time

import pytest
from pyspark.sql import functions as F

from airstate.operators.gold import region_traffic
from airstate.operators.quality import ICAO24_PATTERN
from airstate.operators.snapshots import latest_snapshot
from airstate.sources.boundary import validate_boundaries


@pytest.fixture()
def warsaw():
    """A Python process whose local time has a repeated hour in autumn."""
    before = os.environ.get("TZ")
    os.environ["TZ"] = "Europe/Warsaw"
    time.tzset()
    yield
    if before is None:
        del os.environ["TZ"]
    else:
        os.environ["TZ"] = before
    time.tzset()


def test_latest_snapshot_in_the_repeated_hour(spark, warsaw):
    rows = spark.sql(
        "SELECT timestamp'2026-10-24 23:30:00Z' AS ingestion_timestamp, 1 AS n "
        "UNION ALL SELECT timestamp'2026-10-25 00:30:00Z', 2"
    )
    assert [r["n"] for r in latest_snapshot(rows).collect()] == [2]


def test_text_after_a_document_makes_it_invalid(spark):
    good = '{"type":"FeatureCollection","features":[]}'
    docs = [(1, "a", good), (2, "b", good + " x"), (3, "c", good + good), (4, "d", good[:-3])]
    found = validate_boundaries(spark.createDataFrame(docs, "file_id long, file_name string, geojson string"))
    assert {r["file_id"]: r["parses"] for r in found.collect()} == {1: True, 2: False, 3: False, 4: False}


def test_address_with_a_line_break_is_not_clean(spark):
    texts = spark.createDataFrame([("abc123",), ("abc123\n",)], "t string")
    assert [r[0] for r in texts.select(F.col("t").rlike(ICAO24_PATTERN)).collect()] == [True, False]


def test_traffic_of_three_hundred_regions(spark):
    ring = F.array(*(F.array(F.lit(float(x)), F.lit(float(y))) for x, y in [(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)]))
    regions = spark.range(300).select(F.col("id").alias("file_id"), F.lit("r").alias("file_name"))
    points = regions.select("file_id", F.posexplode(ring).alias("position", "p")).select(
        "file_id", "position", (F.col("p")[0] + F.col("file_id")).alias("longitude"), F.col("p")[1].alias("latitude")
    )
    reports = spark.createDataFrame(
        [("a", 10.5, 1.0), ("a", 10.5, 1.0), ("b", 10.5, 1.5), ("c", 10.5, 2.0), ("d", None, 1.0)],
        "icao24 string, longitude float, latitude float",
    )
    found = {r["file_id"]: (r["inside_reports"], r["inside_aircraft"]) for r in region_traffic(reports, regions, points).collect()}
    assert len(found) == 300
    assert {k: v for k, v in found.items() if v != (0, 0)} == {9: (3, 2), 10: (3, 2)}
