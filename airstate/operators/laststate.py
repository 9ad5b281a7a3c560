"""Last known state per aircraft address, maintained by merging batches.

The stored row of an address is its report with the greatest typed
``last_contact`` (NULL lowest), ties broken by the greatest stamp, then by
the remaining fields so the choice is deterministic.  Choosing is a
``max`` over a struct, which is associative, commutative and idempotent:
merging batches in any split or order, or merging a batch twice, gives the
same table.  ``max`` is partially aggregated in every task, so a hot
address never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.schema import BRONZE_COLUMNS, STAMP

_RANK = ["last_contact", STAMP]
_REST = [c for c in BRONZE_COLUMNS if c not in set(_RANK)]


def newest_per_address(typed: DataFrame) -> DataFrame:
    """One row per icao24: its most recent typed report."""
    key = F.struct(*[F.col(c) for c in _RANK + [c for c in _REST if c != "icao24"]])
    best = typed.groupBy("icao24").agg(F.max(key).alias("best"))
    return best.select("icao24", *[F.col(f"best.{c}").alias(c) for c in BRONZE_COLUMNS if c != "icao24"]).select(
        *BRONZE_COLUMNS
    )


def merge_last_known(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The table after merging ``batch`` (typed reports) into ``stored``."""
    return newest_per_address(stored.select(*BRONZE_COLUMNS).unionByName(batch.select(*BRONZE_COLUMNS)))
