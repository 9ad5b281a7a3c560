"""Region boundary documents (GeoJSON FeatureCollections).

Documents are rows of (file_id, file_name, geojson text), from a table or
from ``.geojson`` files.  Parsing and checking run on the executors with
Spark's JSON functions; only the one ring a job needs is brought to the
driver, where it becomes a constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Top level of a FeatureCollection; coordinates stay raw JSON text because
# their nesting depends on the geometry type.
_DOC_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType(), True),
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [
                                    T.StructField("type", T.StringType(), True),
                                    T.StructField("coordinates", T.StringType(), True),
                                ]
                            ),
                            True,
                        )
                    ]
                )
            ),
            True,
        ),
        T.StructField("_corrupt", T.StringType(), True),
    ]
)
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_RINGS = "array<array<array<double>>>"


class BoundaryError(ValueError):
    """A boundary document cannot serve as the region ring."""


def read_boundary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``.geojson`` files as boundary documents (file_id, file_name, geojson)."""
    docs = spark.read.option("wholetext", "true").text(path)
    return docs.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("geojson"),
    )


def parse_documents(docs: DataFrame) -> DataFrame:
    """Parse each document; adds ``doc``, ``geometry_type`` and ``ring`` (ring 0 of feature 0)."""
    parsed = docs.withColumn("doc", F.from_json("geojson", _DOC_SCHEMA, _JSON_OPTIONS))
    geometry = F.col("doc.features")[0]["geometry"]
    # As the only item of an array, text after the document isn't overlooked.
    alone = F.from_json(F.concat(F.lit("["), "geojson", F.lit("]")), "array<struct<type:string>>")
    parses = (
        F.col("geojson").isNotNull()
        & (F.size(alone) == 1)
        & F.col("doc").isNotNull()
        & F.col("doc._corrupt").isNull()
        & (F.col("doc.type") == "FeatureCollection")
    )
    parsed = parsed.withColumn("parses", F.coalesce(parses, F.lit(False)))
    gtype = F.when(F.col("parses"), F.try_element_at(F.col("doc.features"), F.lit(1))["geometry"]["type"])
    rings = F.from_json(geometry["coordinates"], _RINGS)
    return parsed.withColumn("geometry_type", gtype).withColumn(
        "ring",
        F.when(F.col("geometry_type") == "Polygon", F.try_element_at(rings, F.lit(1))),
    )


def _validation() -> list:
    """Validation columns over a frame from ``parse_documents``."""
    ring = F.col("ring")
    points = F.size(ring)
    first, last = ring[0], F.element_at(ring, -1)
    closed = (first[0] == last[0]) & (first[1] == last[1]) & (F.size(first) == F.size(last))
    is_polygon = F.col("geometry_type") == "Polygon"
    ring_points = F.when(is_polygon & ring.isNotNull(), points)
    ring_closed = F.when(is_polygon & ring.isNotNull() & (points > 0), closed)
    well_formed = F.forall(
        ring, lambda pt: (F.size(pt) >= 2) & pt[0].isNotNull() & pt[1].isNotNull()
    )
    closed_points = ring_points + F.when(ring_closed, 0).otherwise(1)
    usable = F.col("parses") & is_polygon & well_formed & (closed_points >= 4)
    return [
        "file_id",
        "file_name",
        F.col("parses"),
        F.when(F.col("parses") & F.col("doc.features").isNotNull(), F.size("doc.features"))
        .cast("int")
        .alias("features"),
        F.col("geometry_type"),
        ring_points.cast("int").alias("ring_points"),
        ring_closed.alias("ring_closed"),
        F.coalesce(usable, F.lit(False)).alias("usable"),
    ]


def validate_boundaries(docs: DataFrame) -> DataFrame:
    """One row per document: can its first feature serve as the region ring?

    Columns: file_id, file_name, parses, features, geometry_type,
    ring_points, ring_closed, usable.
    """
    parsed = parse_documents(docs)
    return parsed.select(*_validation())


def ring_points(docs: DataFrame) -> DataFrame:
    """Points of ring 0 of feature 0 per Polygon document, closed if open.

    Columns: file_id, file_name, position (0-based), longitude, latitude.
    """
    p = parse_documents(docs).where(F.col("ring").isNotNull())
    ring = F.col("ring")
    first, last = ring[0], F.element_at(ring, -1)
    closing = F.when((F.size(ring) > 0) & ~((first[0] == last[0]) & (first[1] == last[1])), F.array(first))
    closed = F.concat(ring, F.coalesce(closing, F.array().cast("array<array<double>>")))
    return p.select("file_id", "file_name", F.posexplode(closed).alias("position", "pt")).select(
        "file_id",
        "file_name",
        F.col("position").cast("int").alias("position"),
        F.col("pt")[0].alias("longitude"),
        F.col("pt")[1].alias("latitude"),
    )


def _checked_ring(docs: DataFrame, file_name: str):
    """Validation and ring 0 of one document, fetched in one small query."""
    parsed = parse_documents(docs.where(F.col("file_name") == file_name))
    rows = parsed.select(*_validation(), "ring").collect()
    if not rows:
        raise BoundaryError(f"no boundary document named {file_name!r}")
    row = rows[0]
    if not row["parses"]:
        raise BoundaryError(f"{file_name!r} is not a valid GeoJSON FeatureCollection")
    if row["geometry_type"] != "Polygon":
        raise BoundaryError(
            f"feature 0 of {file_name!r} is a {row['geometry_type']!r}, not a 'Polygon'"
        )
    if row["ring_points"] is None:
        raise BoundaryError(f"ring 0 of {file_name!r} is missing")
    return row


def boundary_ring(docs: DataFrame, file_name: str) -> DataFrame:
    """Ring 0 of feature 0 of one document as ordered points (position, longitude, latitude).

    Raises ``BoundaryError`` when the document is missing, does not parse,
    or its feature 0 is not a Polygon (MultiPolygon is refused).
    """
    _checked_ring(docs, file_name)
    return ring_points(docs.where(F.col("file_name") == file_name)).select(
        "position", "longitude", "latitude"
    )


def load_ring(docs: DataFrame, file_name: str) -> list[tuple[float, float]]:
    """The region ring of one document on the driver, closed, in document order.

    The document is validated in the same query that fetches it.
    """
    row = _checked_ring(docs, file_name)
    ring = [(float(p[0]), float(p[1])) for p in row["ring"]]
    if ring and ring[0] != ring[-1]:
        ring.append(ring[0])
    if len(ring) < 4:
        raise BoundaryError(f"ring 0 of {file_name!r} has fewer than 4 points")
    return ring
