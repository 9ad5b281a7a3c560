"""Schemas, column groups and code label tables of the state-vector model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 state fields in bronze order, followed by the snapshot stamp.
STATE_COLUMNS = [
    "icao24",
    "callsign",
    "origin_country",
    "time_position",
    "last_contact",
    "longitude",
    "latitude",
    "geo_altitude",
    "on_ground",
    "velocity",
    "true_track",
    "vertical_rate",
    "sensors",
    "baro_altitude",
    "squawk",
    "spi",
    "position_source",
    "category",
]
STAMP = "ingestion_timestamp"
BRONZE_COLUMNS = STATE_COLUMNS + [STAMP]

# Typed groups of the silver table.
FLOAT_COLUMNS = [
    "longitude",
    "latitude",
    "geo_altitude",
    "velocity",
    "true_track",
    "vertical_rate",
    "baro_altitude",
]
INT_COLUMNS = ["time_position", "last_contact", "position_source", "category"]
BOOL_COLUMNS = ["on_ground", "spi"]
TEXT_COLUMNS = ["icao24", "callsign", "origin_country", "sensors", "squawk"]

# The 13 typed columns in bronze order (used by quality checks).
TYPED_COLUMNS = [c for c in STATE_COLUMNS if c in set(FLOAT_COLUMNS + INT_COLUMNS + BOOL_COLUMNS)]

# Derived silver columns, in the order they are appended.
DERIVED_COLUMNS = [
    "altitude_diff",
    "last_contact_h",
    "time_position_h",
    "vertical_category",
    "aircraft_category",
    "position_source_name",
    "isPoland",
]
SILVER_COLUMNS = BRONZE_COLUMNS + DERIVED_COLUMNS

# Layout columns of lake tables: not part of the logical schema.
SNAPSHOT_ID = "snapshot_id"
SNAPSHOT_DATE = "snapshot_date"
LAYOUT_COLUMNS = [SNAPSHOT_DATE, SNAPSHOT_ID]


def _type_of(column: str) -> T.DataType:
    if column in FLOAT_COLUMNS:
        return T.FloatType()
    if column in INT_COLUMNS:
        return T.IntegerType()
    if column in BOOL_COLUMNS:
        return T.BooleanType()
    return T.StringType()


BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in STATE_COLUMNS]
    + [T.StructField(STAMP, T.TimestampType(), True)]
)

TYPED_SCHEMA = T.StructType(
    [T.StructField(c, _type_of(c), True) for c in STATE_COLUMNS]
    + [T.StructField(STAMP, T.TimestampType(), True)]
)

SILVER_SCHEMA = T.StructType(
    list(TYPED_SCHEMA.fields)
    + [
        T.StructField("altitude_diff", T.FloatType(), True),
        T.StructField("last_contact_h", T.StringType(), True),
        T.StructField("time_position_h", T.StringType(), True),
        T.StructField("vertical_category", T.StringType(), True),
        T.StructField("aircraft_category", T.StringType(), True),
        T.StructField("position_source_name", T.StringType(), True),
        T.StructField("isPoland", T.BooleanType(), True),
    ]
)

# One state as the feed sends it inside a landed poll file.
STATE_STRUCT = T.StructType(
    [
        T.StructField("icao24", T.StringType(), True),
        T.StructField("callsign", T.StringType(), True),
        T.StructField("origin_country", T.StringType(), True),
        T.StructField("time_position", T.LongType(), True),
        T.StructField("last_contact", T.LongType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("geo_altitude", T.DoubleType(), True),
        T.StructField("on_ground", T.BooleanType(), True),
        T.StructField("velocity", T.DoubleType(), True),
        T.StructField("true_track", T.DoubleType(), True),
        T.StructField("vertical_rate", T.DoubleType(), True),
        T.StructField("sensors", T.ArrayType(T.IntegerType(), True), True),
        T.StructField("baro_altitude", T.DoubleType(), True),
        T.StructField("squawk", T.StringType(), True),
        T.StructField("spi", T.BooleanType(), True),
        T.StructField("position_source", T.IntegerType(), True),
        T.StructField("category", T.IntegerType(), True),
    ]
)

# A landed poll file: one row per file, states nested.
POLL_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType(), True),
        T.StructField("polled_at", T.TimestampType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("states", T.ArrayType(STATE_STRUCT, True), True),
    ]
)

# Emitter category labels by code 0-20 (16 has an ASCII hyphen, 17 an en dash).
CATEGORY_LABELS = {
    0: "No Info",
    1: "Light",
    2: "Small",
    3: "Medium",
    4: "Large",
    5: "High Vortex Large",
    6: "Heavy",
    7: "High Performance",
    8: "Rotorcraft",
    9: "Glider / Sailplane",
    10: "Lighter than Air",
    11: "Parachutist / Skydiver",
    12: "Ultralight / Hang Glider / Paraglider",
    13: "Reserved / Unassigned",
    14: "Unmanned Aerial Vehicle (UAV)",
    15: "Space / Trans-atmospheric Vehicle",
    16: "Surface Vehicle - Emergency Vehicle",
    17: "Surface Vehicle – Service Vehicle",
    18: "Point Obstacle",
    19: "Cluster Obstacle",
    20: "Line Obstacle",
}

# The feed's field dictionary labels the same codes otherwise (16 and 17 have an en dash).
DICTIONARY_CATEGORY_LABELS = {
    0: "No information at all",
    1: "No ADS-B Emitter Category Information",
    2: "Light (< 15500 lbs)",
    3: "Small (15500 to 75000 lbs)",
    4: "Large (75000 to 300000 lbs)",
    5: "High Vortex Large (aircraft such as B-757)",
    6: "Heavy (> 300000 lbs)",
    7: "High Performance (> 5g acceleration and 400 kts)",
    8: "Rotorcraft",
    9: "Glider / sailplane",
    10: "Lighter-than-air",
    11: "Parachutist / Skydiver",
    12: "Ultralight / hang-glider / paraglider",
    13: "Reserved",
    14: "Unmanned Aerial Vehicle",
    15: "Space / Trans-atmospheric vehicle",
    16: "Surface Vehicle – Emergency Vehicle",
    17: "Surface Vehicle – Service Vehicle",
    18: "Point Obstacle (includes tethered balloons)",
    19: "Cluster Obstacle",
    20: "Line Obstacle",
}

# Position source names by code 0-3.
POSITION_SOURCE_LABELS = {0: "ADS-B", 1: "ASTERIX", 2: "MLAT", 3: "FLARM"}

# Vertical classes.
CLIMBING = "Climbing"
LEVEL = "Constant Altitude"
DESCENDING = "Descending"

# Default region flag column and region document.
REGION_FLAG = "isPoland"
DEFAULT_REGION_DOC = "boundaries/main_region.geojson"
