"""Data quality: distinct counts, enrichment reconciliation, repeated and
conflicting reports, untypable text, clock sanity and per-file lineage.

All counts are exact and computed with Spark aggregates (partial
aggregation per task before the shuffle).  ``distinct`` treats NULL as equal
to NULL and NaN as equal to NaN, unlike ``count(DISTINCT a, b)``, which
skips rows holding a NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions.casts import kind_of, unparsable
from airstate.schema import BRONZE_COLUMNS, STAMP, STATE_COLUMNS, TYPED_COLUMNS

ICAO24_PATTERN = r"^[0-9a-f]{6}\z"


def distinct_rows(df: DataFrame, ignore: Sequence[str] = (STAMP,)) -> DataFrame:
    """One row, ``distinct_rows``: distinct rows over all columns but ``ignore``."""
    cols = [c for c in df.columns if c not in set(ignore)]
    return df.select(*cols).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))


def count_distinct_rows(df: DataFrame, ignore: Sequence[str] = (STAMP,)) -> int:
    return distinct_rows(df, ignore).first()[0]


def rows_and_distinct(df: DataFrame, ignore: Sequence[str] = (STAMP,)) -> tuple[int, int]:
    """(all rows, distinct rows over all columns but ``ignore``) in one aggregate."""
    cols = [c for c in df.columns if c not in set(ignore)]
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    row = per_row.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct")).first()
    return int(row["rows"] or 0), int(row["distinct"])


def enrichment_report(before: DataFrame, after: DataFrame, ignore: Sequence[str] = (STAMP,)) -> DataFrame:
    """One row comparing a frame before and after enrichment.

    Columns: row_count, distinct_before, rows_after, distinct_after,
    counts_equal.  Distinct counts ignore ``ignore`` and treat NULL and NaN
    as equal to themselves.
    """
    spark = before.sparkSession
    rows, distinct_before = rows_and_distinct(before, ignore)
    rows_after, distinct_after = rows_and_distinct(after, ignore)
    equal = rows == rows_after and distinct_before == distinct_after
    return spark.createDataFrame(
        [(rows, distinct_before, rows_after, distinct_after, equal)],
        "row_count bigint, distinct_before bigint, rows_after bigint, distinct_after bigint, counts_equal boolean",
    )


def snapshot_row_counts(bronze: DataFrame) -> DataFrame:
    """Per stamp: all rows, distinct raw rows (18 state columns) and distinct addresses.

    Two aggregation levels: the first collapses exact repeats per
    (stamp, row), the second counts per stamp, so no group is ever held
    whole in one task.
    """
    per_row = bronze.groupBy(STAMP, *STATE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy(STAMP).agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.count_distinct("icao24").cast("bigint").alias("addresses"),
    )


def duplicate_reports(bronze: DataFrame) -> DataFrame:
    """Distinct rows (all 19 columns as raw text) occurring at least twice, with ``copies``."""
    return (
        bronze.groupBy(*BRONZE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def conflicting_reports(bronze: DataFrame) -> DataFrame:
    """Addresses reported more than once in one snapshot with differing content.

    Columns: ingestion_timestamp, icao24, row_count, versions.  Exact
    repeats are collapsed first; an address's versions are counted from the
    collapsed rows, so a hot address (such as the default '000000') is
    pre-aggregated before it reaches one task.
    """
    others = [c for c in STATE_COLUMNS if c != "icao24"]
    versions = bronze.groupBy(STAMP, "icao24", *others).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(STAMP, "icao24")
        .agg(
            F.sum("n").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).cast("bigint").alias("versions"),
        )
        .where(F.col("versions") >= 2)
    )


def bad_reason(columns: Sequence[str] = TYPED_COLUMNS) -> Column:
    """Name of the first failing column in bronze order, NULL for a clean row.

    ``icao24`` fails unless it is six characters of 0-9 and a-f; a typed
    column fails when its text is present but does not type.
    """
    checks = [("icao24", F.col("icao24").isNull() | ~F.col("icao24").rlike(ICAO24_PATTERN))]
    order = [c for c in STATE_COLUMNS if c in set(columns)]
    checks += [(c, unparsable(c, kind_of(c))) for c in order]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def split_bad_reports(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``); together they give back bronze."""
    flagged = bronze.select(*BRONZE_COLUMNS, bad_reason().alias("reason"))
    clean = flagged.where(F.col("reason").isNull()).drop("reason")
    bad = flagged.where(F.col("reason").isNotNull())
    return clean, bad


def quality_report(bronze: DataFrame) -> DataFrame:
    """Per stamp and typed column: present, unparsable and NULL text counts.

    One pass: per stamp, three counters per column in a single aggregate;
    the wide row is then unpivoted to one row per column.
    """
    aggs = []
    for c in TYPED_COLUMNS:
        aggs += [
            F.count(c).alias(f"{c}__present"),
            F.count(F.when(unparsable(c, kind_of(c)), 1)).alias(f"{c}__unparsable"),
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls"),
        ]
    wide = bronze.groupBy(STAMP).agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__present").cast("bigint").alias("present"),
                    F.col(f"{c}__unparsable").cast("bigint").alias("unparsable"),
                    F.col(f"{c}__nulls").cast("bigint").alias("nulls"),
                )
                for c in TYPED_COLUMNS
            ]
        )
    )
    return wide.select(STAMP, stack.alias("r")).select(STAMP, "r.*")


def poll_seconds(stamp: str = STAMP) -> Column:
    """Whole epoch seconds of a stamp (floor)."""
    return F.floor(F.unix_micros(F.col(stamp)) / F.lit(1_000_000)).cast("bigint")


def clock_anomalies(typed: DataFrame) -> DataFrame:
    """Reports whose times contradict each other or the poll."""
    after_contact = F.coalesce(F.col("time_position") > F.col("last_contact"), F.lit(False))
    after_poll = F.coalesce(F.col("last_contact").cast("bigint") > poll_seconds(), F.lit(False))
    return typed.select(
        "icao24", STAMP, "time_position", "last_contact",
        after_contact.alias("position_after_contact"),
        after_poll.alias("contact_after_poll"),
    ).where(F.col("position_after_contact") | F.col("contact_after_poll"))


def report_age_stats(typed: DataFrame) -> DataFrame:
    """Per stamp: how old reports are when polled (poll seconds minus last contact)."""
    age = poll_seconds() - F.col("last_contact").cast("bigint")
    return (
        typed.select(STAMP, age.alias("age"))
        .groupBy(STAMP)
        .agg(
            F.count("age").cast("bigint").alias("reports"),
            F.min("age").cast("bigint").alias("min_age"),
            F.max("age").cast("bigint").alias("max_age"),
            F.avg("age").cast("double").alias("avg_age"),
        )
    )


def source_files(df: DataFrame) -> DataFrame:
    """The data files that hold rows of a frame (per-file lineage).

    Uses each row's ``_metadata.file_path``, so only files that actually
    hold matching rows are listed.  Apply it to a frame read from files,
    before any projection drops the hidden metadata column.
    """
    return (
        df.select(F.col("_metadata.file_path").alias("file_path"))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def stale_report_share(typed: DataFrame, max_age_seconds: int = 60) -> DataFrame:
    """Per stamp: reports with a known age, how many are older than
    ``max_age_seconds`` when polled, and that share (NULL when no age is known)."""
    age = poll_seconds() - F.col("last_contact").cast("bigint")
    per = typed.select(STAMP, age.alias("age")).groupBy(STAMP).agg(
        F.count("age").cast("bigint").alias("reports"),
        F.count(F.when(F.col("age") > max_age_seconds, 1)).cast("bigint").alias("stale_reports"),
    )
    share = F.when(F.col("reports") > 0, F.col("stale_reports") / F.col("reports"))
    return per.withColumn("stale_share", share.cast("double"))
