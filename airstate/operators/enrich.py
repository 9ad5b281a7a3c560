"""Silver enrichment: type the raw snapshot and add the seven derived columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.functions.casts import type_states
from airstate.functions.derived import altitude_diff, decode, epoch_text, vertical_category
from airstate.functions.geo import inside_ring
from airstate.schema import (
    BRONZE_COLUMNS,
    CATEGORY_LABELS,
    POSITION_SOURCE_LABELS,
    REGION_FLAG,
)


def derived_columns(ring: Sequence[Sequence[float]], flag: str = REGION_FLAG) -> list:
    """The seven derived silver columns over typed columns, in silver order."""
    return [
        altitude_diff("geo_altitude", "baro_altitude").alias("altitude_diff"),
        epoch_text("last_contact").alias("last_contact_h"),
        epoch_text("time_position").alias("time_position_h"),
        vertical_category("vertical_rate").alias("vertical_category"),
        decode("category", CATEGORY_LABELS).alias("aircraft_category"),
        decode("position_source", POSITION_SOURCE_LABELS).alias("position_source_name"),
        inside_ring("longitude", "latitude", ring).alias(flag),
    ]


def enrich(typed: DataFrame, ring: Sequence[Sequence[float]], flag: str = REGION_FLAG) -> DataFrame:
    """Typed bronze rows to the 26 silver columns: one projection, no shuffle."""
    return typed.select(*[F.col(c) for c in BRONZE_COLUMNS], *derived_columns(ring, flag))


def to_silver(bronze: DataFrame, ring: Sequence[Sequence[float]], flag: str = REGION_FLAG) -> DataFrame:
    """Raw bronze rows (any number of snapshots) to silver rows, one per row."""
    return enrich(type_states(bronze.select(*BRONZE_COLUMNS)), ring, flag)
