"""Point-in-polygon as a plain Spark expression.

``inside_ring`` flags points that lie strictly inside one ring, by the
even-odd rule in plane coordinates (x = longitude, y = latitude).  Points on
an edge or a vertex, and NULL or NaN coordinates, are outside.

The ring's edges are bucketed into horizontal bands of latitude.  Only the
edges of the point's band can be crossed by its horizontal ray or can carry
the point, so each row tests a handful of edges instead of the whole ring.
The band table is one constant (folded by Catalyst from a JSON literal), so
the test is a projection: no Python worker, no join and no shuffle.  It is
as large as the ring.

Each edge is stored with its lower end first, so reversing or rotating the
ring gives the same floating-point arithmetic and the same answer.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Most bands a ring is split into.
MAX_BANDS = 4096

Point = tuple[float, float]
Edge = tuple[float, float, float, float]


def close_ring(points: Sequence[Sequence[float]]) -> list[Point]:
    """The ring as (x, y) pairs, with the first point repeated at the end if open."""
    ring = [(float(p[0]), float(p[1])) for p in points]
    if ring and ring[0] != ring[-1]:
        ring.append(ring[0])
    return ring


def ring_edges(ring: Sequence[Point]) -> list[Edge]:
    """Edges (xa, ya, xb, yb) of a closed ring, each with its lower end first."""
    edges = []
    for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
        if (y1, x1) <= (y2, x2):
            edges.append((x1, y1, x2, y2))
        else:
            edges.append((x2, y2, x1, y1))
    return edges


class BandIndex:
    """Edges of a ring grouped by latitude band."""

    def __init__(self, ring: Sequence[Sequence[float]], bands: int | None = None):
        closed = close_ring(ring)
        self.edges = ring_edges(closed)
        xs = [p[0] for p in closed]
        ys = [p[1] for p in closed]
        finite = all(math.isfinite(v) for v in xs + ys)
        self.valid = finite and len(closed) >= 4 and min(ys) < max(ys) and min(xs) < max(xs)
        if not self.valid:
            self.table: list[list[list[float]]] = []
            return
        self.xmin, self.xmax = min(xs), max(xs)
        self.ymin, self.ymax = min(ys), max(ys)
        self.count = bands or max(1, min(len(self.edges), MAX_BANDS))
        self.height = (self.ymax - self.ymin) / self.count
        table: list[list[list[float]]] = [[] for _ in range(self.count)]
        for edge in self.edges:
            for b in range(self.band(edge[1]), self.band(edge[3]) + 1):
                table[b].append(list(edge))
        self.table = table

    def band(self, y: float) -> int:
        """Band of a latitude; the same arithmetic as the Spark expression."""
        b = math.floor((y - self.ymin) / self.height)
        return min(max(b, 0), self.count - 1)


def _cross(e: Column, x: Column, y: Column) -> Column:
    xa, ya, xb, yb = e[0], e[1], e[2], e[3]
    return (xb - xa) * (y - ya) - (yb - ya) * (x - xa)


def inside_ring(
    lon: Column | str, lat: Column | str, ring: Sequence[Sequence[float]], bands: int | None = None
) -> Column:
    """True when (lon, lat) lies strictly inside ``ring``; never NULL.

    ``ring`` is a sequence of (longitude, latitude) pairs; it is closed if
    open.  Coordinates are compared as doubles, so 32-bit inputs are widened
    exactly.
    """
    index = BandIndex(ring, bands)
    if not index.valid:
        return F.lit(False)
    x = (F.col(lon) if isinstance(lon, str) else lon).cast("double")
    y = (F.col(lat) if isinstance(lat, str) else lat).cast("double")
    in_box = (
        (x >= F.lit(index.xmin))
        & (x <= F.lit(index.xmax))
        & (y >= F.lit(index.ymin))
        & (y <= F.lit(index.ymax))
    )
    table = F.from_json(F.lit(json.dumps(index.table)), "array<array<array<double>>>")
    band = F.least(
        F.greatest(F.floor((y - F.lit(index.ymin)) / F.lit(index.height)), F.lit(0)),
        F.lit(index.count - 1),
    ).cast("int")
    candidates = F.element_at(table, band + 1)
    on_edge = F.exists(
        candidates,
        lambda e: (_cross(e, x, y) == 0)
        & (F.least(e[0], e[2]) <= x)
        & (x <= F.greatest(e[0], e[2]))
        & (e[1] <= y)
        & (y <= e[3]),
    )
    crossings = F.size(
        F.filter(candidates, lambda e: (e[1] <= y) & (y < e[3]) & (_cross(e, x, y) > 0))
    )
    inside = F.when(in_box, ~on_edge & (crossings % 2 == 1))
    return F.coalesce(inside, F.lit(False))


EARTH_KM = 6371.0


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance between two positions, structs of longitude and latitude in degrees, on a sphere."""
    lon_a, lat_a, lon_b, lat_b = (p[c].cast("double") for p in (a, b) for c in ("longitude", "latitude"))
    across = F.sin((F.radians(lat_b) - F.radians(lat_a)) / 2)
    along = F.sin(F.radians(lon_b - lon_a) / 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(across * across + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * along * along))
