"""Point in polygon: fixed boundary cases, orientation independence and an exact brute force."""

import json
import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airstate.functions.geo import BandIndex, close_ring, inside_ring
from airstate.sources.boundary import BoundaryError, boundary_ring, load_ring, validate_boundaries

# A made-up concave ring with a hole and a second feature: not a real border.
DOC = {
    "type": "FeatureCollection",
    "features": [
        {"type": "Feature", "properties": {"name": "main"}, "geometry": {"type": "Polygon", "coordinates": [
            [[14, 51], [18, 49], [24, 49], [24, 55], [21, 55], [20, 53], [18, 55], [14, 54], [14, 51]],
            [[22, 51], [22, 52], [23, 52], [23, 51], [22, 51]]]}},
        {"type": "Feature", "properties": {"name": "east"}, "geometry": {"type": "Polygon", "coordinates": [
            [[25, 50], [28, 50], [28, 53], [25, 53], [25, 50]]]}},
    ],
}
RING = DOC["features"][0]["geometry"]["coordinates"][0]

POINTS = [
    (19.0, 52.0, True),
    (21.0, 50.0, True),
    (20.0, 54.0, False),
    (24.0, 52.0, False),
    (20.0, 49.0, False),
    (16.0, 50.0, False),
    (20.0, 53.0, False),
    (16.0, 53.0, True),
    (13.0, 51.0, False),
    (23.9999999, 52.0, False),
    (22.5, 51.5, True),
    (26.0, 51.0, False),
    (52.0, 19.0, False),
    (None, None, False),
    (math.nan, 52.0, False),
    (19.0, math.nan, False),
]


def flags(spark, points, ring):
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points)], "i int, x float, y float")
    rows = df.select("i", inside_ring("x", "y", ring).alias("f")).orderBy("i").collect()
    return [r["f"] for r in rows]


def exact_inside(x, y, ring):
    """Even-odd rule in exact rational arithmetic; boundary points are outside."""
    if x is None or y is None or math.isnan(x) or math.isnan(y):
        return False
    px, py = Fraction(x), Fraction(y)
    closed = close_ring(ring)
    inside = False
    for (x1, y1), (x2, y2) in zip(closed[:-1], closed[1:]):
        ax, ay, bx, by = map(Fraction, (x1, y1, x2, y2))
        c = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        if c == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
            return False
        if (ay <= py < by and c > 0) or (by <= py < ay and c < 0):
            inside = not inside
    return inside


def test_fixed_points(spark):
    got = flags(spark, [(p[0], p[1]) for p in POINTS], RING)
    assert got == [p[2] for p in POINTS]


def test_open_ring_is_closed(spark):
    got = flags(spark, [(p[0], p[1]) for p in POINTS], RING[:-1])
    assert got == [p[2] for p in POINTS]


def test_band_table_covers_every_edge():
    idx = BandIndex(RING, bands=7)
    for e in idx.edges:
        for b in range(idx.band(e[1]), idx.band(e[3]) + 1):
            assert list(e) in idx.table[b]


coords = st.floats(min_value=10, max_value=30, allow_nan=False, width=32)


@settings(max_examples=6, deadline=None)
@given(
    pts=st.lists(st.tuples(coords, coords), min_size=5, max_size=40),
    shift=st.integers(min_value=0, max_value=7),
    bands=st.sampled_from([None, 1, 3, 50]),
)
def test_orientation_and_exact(spark, pts, shift, bands):
    ring = RING[:-1]
    rotated = ring[shift:] + ring[:shift]
    reversed_ring = list(reversed(rotated))
    grid = pts + [(float(v[0]), float(v[1])) for v in ring]
    base = flags(spark, grid, RING)
    assert base == [exact_inside(float(x), float(y), RING) for x, y in grid]
    df = spark.createDataFrame(grid, "x float, y float")
    alt = [r[0] for r in df.select(inside_ring("x", "y", reversed_ring, bands)).collect()]
    assert alt == base


def test_boundary_documents(spark):
    docs = spark.createDataFrame(
        [
            (1, "a.geojson", json.dumps(DOC)),
            (2, "multi.geojson", json.dumps({"type": "FeatureCollection", "features": [
                {"type": "Feature", "geometry": {"type": "MultiPolygon", "coordinates": [[RING]]}}]})),
            (3, "cut.geojson", json.dumps(DOC)[:120]),
            (4, "open.geojson", json.dumps({"type": "FeatureCollection", "features": [
                {"type": "Feature", "geometry": {"type": "Polygon", "coordinates": [RING[:-1]]}}]})),
            (5, "tiny.geojson", json.dumps({"type": "FeatureCollection", "features": [
                {"type": "Feature", "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 1]]]}}]})),
        ],
        "file_id bigint, file_name string, geojson string",
    )
    v = {r["file_id"]: r for r in validate_boundaries(docs).collect()}
    assert (v[1]["parses"], v[1]["features"], v[1]["geometry_type"], v[1]["ring_points"], v[1]["ring_closed"], v[1]["usable"]) == (
        True, 2, "Polygon", 9, True, True)
    assert (v[2]["geometry_type"], v[2]["ring_points"], v[2]["usable"]) == ("MultiPolygon", None, False)
    assert (v[3]["parses"], v[3]["features"], v[3]["usable"]) == (False, None, False)
    assert (v[4]["ring_points"], v[4]["ring_closed"], v[4]["usable"]) == (8, False, True)
    assert v[5]["usable"] is False
    pts = boundary_ring(docs, "open.geojson").orderBy("position").collect()
    assert len(pts) == 9 and (pts[-1]["longitude"], pts[-1]["latitude"]) == (14.0, 51.0)
    assert len(load_ring(docs, "a.geojson")) == 9
    for bad in ["multi.geojson", "cut.geojson", "missing.geojson"]:
        try:
            load_ring(docs, bad)
        except BoundaryError:
            continue
        raise AssertionError(bad)
