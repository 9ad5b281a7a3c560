"""Rewrite the many small files that polls leave in bronze into few large ones.

Every ingested poll adds a folder with a small file or two.  After some months
the table spends more time on opening files than on reading them.  Compaction
takes each UTC day that holds several small files and rewrites it by snapshot
and address, so that a reader of one snapshot still skips most of it.

A day is replaced in steps, and a run stopped between any two of them loses and
doubles nothing:

1. its rows are copied to a new folder and compared with the originals;
2. the copy is entered in ``Lake.swaps``, and from then on readers use it;
3. the day's folder is overwritten from the copy and compared again;
4. the entry is closed, and readers go back to the day's folder.

The next run finishes days that were left between steps 2 and 4.  A copy that a
stopped run left behind isn't read any more and can be deleted.  Nothing else may
write to the table meanwhile: schedule compaction between ingests, not beside them.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.schema import SNAPSHOT_DATE, SNAPSHOT_ID, STAMP
from airstate.sources import lake as lk

TARGET_BYTES = 128 * 1024 * 1024
FILE_SCHEMA = "day date, files long, small_files long, bytes long"


def day_files(spark: SparkSession, lake: lk.Lake, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Per UTC day of bronze: its data files, those under a quarter of the target, and all bytes."""
    if not lk.path_exists(spark, lake.bronze):
        return spark.createDataFrame([], FILE_SCHEMA)
    rows = spark.read.format(lake.fmt).load(lake.bronze).where(F.col(SNAPSHOT_DATE).isNotNull())
    files = rows.select(SNAPSHOT_DATE, "_metadata.file_path", "_metadata.file_size").distinct()
    return files.groupBy(F.col(SNAPSHOT_DATE).alias("day")).agg(
        F.count("*").alias("files"),
        F.count_if(F.col("file_size") * 4 < target_bytes).alias("small_files"),
        F.sum("file_size").alias("bytes"),
    )


def _fingerprint(rows: DataFrame) -> tuple:
    """The number of rows and the sum of their hashes, whatever their order."""
    values = [x for c in rows.columns for x in (F.col(c), F.col(c).isNull())]
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*values).cast("decimal(20,0)"))).first())


def _file_count(size: int, target_bytes: int) -> int:
    """Into how many files ``size`` bytes go: each gets between half the target and all of it.

    A task sorts the rows of one file, which take several times the file's size on
    their way there.
    """
    return max(1, 2 * size // target_bytes)


def _write_sorted(rows: DataFrame, files: int, path: str, fmt: str) -> None:
    order = [STAMP, "icao24"]
    spread = rows.repartitionByRange(files, *order) if files > 1 else rows.coalesce(1)
    writer = spread.sortWithinPartitions(*order).write.format(fmt).mode("overwrite")
    # Static: whatever the day's folder held before goes with the overwrite.
    writer = writer.option("partitionOverwriteMode", "static")
    (writer.partitionBy(SNAPSHOT_ID) if SNAPSHOT_ID in rows.columns else writer).save(path)


def _day_path(lake: lk.Lake, day: date) -> str:
    return f"{lake.bronze}/{SNAPSHOT_DATE}={day.isoformat()}"


def _day_rows(spark: SparkSession, lake: lk.Lake, day: date) -> DataFrame:
    return spark.read.format(lake.fmt).load(_day_path(lake, day)).drop(SNAPSHOT_ID)


def _record_swap(spark: SparkSession, lake: lk.Lake, day: date, copy: str, done: bool) -> None:
    spark.createDataFrame([(day, copy, done)], lk.SWAP_SCHEMA).coalesce(1).write.mode("append").parquet(lake.swaps)


def copy_day(spark: SparkSession, lake: lk.Lake, day: date, files: int) -> str:
    """Copy a day's rows to a new folder, check them and let readers use the copy."""
    copy, rows = f"{lake.root}/bronze_copies/{uuid.uuid4().hex}", _day_rows(spark, lake, day)
    _write_sorted(rows, files, copy, "parquet")
    if _fingerprint(spark.read.parquet(copy).select(rows.columns)) != _fingerprint(rows):
        raise RuntimeError(f"the copy of {day} in {copy} differs from bronze; bronze is unchanged")
    _record_swap(spark, lake, day, copy, done=False)
    return copy


def replace_day(spark: SparkSession, lake: lk.Lake, day: date, copy: str, target_bytes: int) -> None:
    """Overwrite a day's files from its copy, check them and let readers use them again."""
    rows = spark.read.parquet(copy)
    size = rows.select("_metadata.file_path", "_metadata.file_size").distinct().agg(F.sum("file_size")).first()[0]
    merged = rows.withColumn(SNAPSHOT_ID, F.lit(lk.MANY_SNAPSHOTS).cast("long"))
    _write_sorted(merged, _file_count(size or 0, target_bytes), _day_path(lake, day), lake.fmt)
    if _fingerprint(_day_rows(spark, lake, day).select(rows.columns)) != _fingerprint(rows):
        raise RuntimeError(f"bronze of {day} differs from its copy in {copy}, which stays in use")
    _record_swap(spark, lake, day, copy, done=True)


def compact(spark: SparkSession, lake: lk.Lake, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite every UTC day of bronze that has two or more small files.

    Small means under a quarter of ``target_bytes``.  Rows keep their values, and
    repeated rows stay; a compacted table is left as it is.  Only snapshots that
    the lake wrote itself are compacted, not its ``base`` table.  Works for plain
    file formats; table formats such as Delta bring their own compaction.

    Returns one row per day: ``day``, ``snapshots``, ``row_count`` (read back),
    ``files_before`` and ``files_after``.
    """
    before = day_files(spark, lake, target_bytes).collect()
    for day, copy in lk.open_swaps(spark, lake).items():
        replace_day(spark, lake, day, copy, target_bytes)
    for found in day_files(spark, lake, target_bytes).where("small_files > 1").orderBy("day").collect():
        copy = copy_day(spark, lake, found["day"], _file_count(found["bytes"], target_bytes))
        replace_day(spark, lake, found["day"], copy, target_bytes)
        lk.remove_folder(spark, copy)
    return compaction_report(spark, lake, {r["day"]: r["files"] for r in before})


def compaction_report(spark: SparkSession, lake: lk.Lake, files_before: dict[date, int]) -> DataFrame:
    """Each day's snapshots, rows and files as they are now, beside the files of before."""
    own = lk.read_bronze(spark, lk.Lake(lake.root, lake.fmt)).where(F.col(SNAPSHOT_DATE).isNotNull())
    rows = own.groupBy(F.col(SNAPSHOT_DATE).alias("day"), STAMP).agg(F.count("*").alias("n"))
    days = rows.groupBy("day").agg(F.count(STAMP).alias("snapshots"), F.sum("n").alias("row_count"))
    earlier = spark.createDataFrame(list(files_before.items()), "day date, files_before long")
    now = day_files(spark, lake).select("day", F.col("files").alias("files_after"))
    return days.join(now, "day").join(earlier, "day", "left").select(
        "day", "snapshots", "row_count", F.coalesce("files_before", "files_after").alias("files_before"), "files_after"
    )
