"""Snapshot selection: the newest stamp, the rows of one snapshot, stamp lists and top-k views.

A snapshot is all rows of one poll, identified by their shared
``ingestion_timestamp``.  "Latest" is one global snapshot (every row at the
greatest stamp), not the newest row per aircraft.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstate.schema import SNAPSHOT_ID, STAMP


def stamp(df: DataFrame, at=None, column: str = STAMP) -> DataFrame:
    """Give every row of one poll the same ingestion stamp.

    ``at`` is a datetime or a Column; by default the time is captured once,
    when ``stamp`` is called, so every action on the frame (and every copy
    written from it) carries the same stamp.
    """
    from datetime import datetime, timezone

    from pyspark.sql import Column

    if at is None:
        at = datetime.now(timezone.utc)
    value = at if isinstance(at, Column) else F.lit(at).cast("timestamp")
    return df.withColumn(column, value)


def latest_stamp(df: DataFrame, by: str = STAMP) -> DataFrame:
    """One row, ``max_ingestion``: the greatest stamp; NULL for an empty table."""
    return df.agg(F.max(by).alias("max_ingestion"))


def newest_micros(df: DataFrame, by: str = STAMP) -> int | None:
    """The greatest stamp in microseconds since 1970.

    A number names one instant in every time zone, which a local datetime
    doesn't where clocks are set back.
    """
    return df.agg(F.unix_micros(F.max(by))).first()[0]


def latest_snapshot(df: DataFrame, by: str = STAMP) -> DataFrame:
    """Every row at the greatest stamp of the whole table; repeated rows stay.

    The stamp is found first (a one-column aggregate) and then used as a
    literal, so the filter reaches the scan: Parquet row groups and, on the
    lake layout, whole snapshot folders (by ``snapshot_id``) are skipped.
    """
    newest = newest_micros(df, by)
    if newest is None:
        return df.limit(0)
    chosen = F.col(by) == F.timestamp_micros(F.lit(newest))
    if SNAPSHOT_ID in df.columns and by == STAMP:
        # The folder key prunes lake folders; the stamp reaches the Parquet
        # statistics of tables laid out otherwise.
        chosen &= F.col(SNAPSHOT_ID) == F.lit(newest)
    return df.where(chosen)


def as_of(df: DataFrame, t, by: str = STAMP) -> DataFrame:
    """The rows as the table stood at ``t``: stamps at or before ``t``."""
    return df.where(F.col(by) <= F.lit(t).cast("timestamp"))


def snapshots(df: DataFrame, by: str = STAMP) -> DataFrame:
    """The distinct stamps of a frame."""
    return df.select(by).distinct()


def earliest_snapshots(df: DataFrame, n: int = 5, by: str = STAMP) -> DataFrame:
    """The ``n`` earliest distinct stamps ascending, with ``rank_no`` from 1.

    Distinct first (partial aggregation per task), then a top-k that keeps
    only ``n`` stamps per task before the single final merge.
    """
    top = snapshots(df, by).where(F.col(by).isNotNull()).orderBy(by).limit(n)
    w = Window.orderBy(by)
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), by)


def top_values(df: DataFrame, column: str, n: int = 20) -> DataFrame:
    """The ``n`` largest values of one column, descending; NaN first, NULL last.

    Duplicates keep their own rows.  ``rank_no`` runs 1..n.
    """
    top = df.select(column).orderBy(F.col(column).desc_nulls_last()).limit(n)
    w = Window.orderBy(F.col(column).desc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), column)


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """Any ``n`` rows (the first ``n`` in ``order_by`` when given)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
