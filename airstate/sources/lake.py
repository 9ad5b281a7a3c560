"""The lake's layered tables: bronze, current silver and silver history.

Bronze and history are partitioned by ``snapshot_date`` (UTC day) and
``snapshot_id`` (microseconds since the epoch of the snapshot stamp).  Both
are layout columns: readers get them so that a filter on a snapshot prunes
whole folders, and the logical 19- and 26-column results drop them.

History is written per snapshot with dynamic partition overwrite, so writing
a snapshot again replaces its earlier copy instead of adding one, and a
rerun of a job leaves the table as after one run.

Bronze keeps a small ledger of committed snapshot stamps beside it.  A job
writes a snapshot's folder first (overwriting any partial folder left by an
interrupted attempt) and records the stamp afterwards, so a job stopped at
any point can simply run again.

Write errors propagate; nothing here swallows an exception.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from airstate.schema import LAYOUT_COLUMNS, SNAPSHOT_DATE, SNAPSHOT_ID, STAMP

LEDGER_SCHEMA = T.StructType([T.StructField(STAMP, T.TimestampType(), False)])
# The ``snapshot_id`` of a compacted day's folder, whose files hold many snapshots.
MANY_SNAPSHOTS = 0
SWAP_SCHEMA = T.StructType(
    [
        T.StructField(SNAPSHOT_DATE, T.DateType(), False),
        T.StructField("copy", T.StringType(), False),
        T.StructField("done", T.BooleanType(), False),
    ]
)


@dataclass(frozen=True)
class Lake:
    """Locations of the layered tables and the storage format.

    ``fmt`` is any Spark data source that supports partitioned appends and
    dynamic partition overwrite (``parquet`` by default; ``delta`` where its
    package is on the classpath).

    ``base`` optionally names an existing raw bronze table (any layout,
    read in ``base_fmt``) that the lake builds on without copying it: bronze
    reads as that table plus the snapshots written here, and its stamps
    count as committed.
    """

    root: str
    fmt: str = "parquet"
    base: str | None = None
    base_fmt: str = "parquet"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def ledger(self) -> str:
        return f"{self.root}/bronze_snapshots"

    @property
    def swaps(self) -> str:
        return f"{self.root}/bronze_swaps"

    @property
    def current(self) -> str:
        return f"{self.root}/silver_current"

    @property
    def history(self) -> str:
        return f"{self.root}/silver_history"

    @property
    def last_known(self) -> str:
        return f"{self.root}/last_known"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"


def snapshot_id(stamp: Column | str = STAMP) -> Column:
    """Microseconds since the epoch: a time-zone-free key for a snapshot."""
    c = F.col(stamp) if isinstance(stamp, str) else stamp
    return F.unix_micros(c)


def snapshot_date(stamp: Column | str = STAMP) -> Column:
    """The UTC calendar day of a stamp, whatever the session time zone."""
    c = F.col(stamp) if isinstance(stamp, str) else stamp
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def with_layout(df: DataFrame, stamp: str = STAMP) -> DataFrame:
    """Add the two layout columns derived from the stamp."""
    return df.withColumns(
        {SNAPSHOT_DATE: snapshot_date(stamp), SNAPSHOT_ID: snapshot_id(stamp)}
    )


def drop_layout(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in LAYOUT_COLUMNS if c in df.columns])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for folders that the calling job made itself in the same run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    merge_schema: bool = False,
) -> DataFrame:
    """Read a lake table in the format it was written in.

    A table that was never written (or has no files yet) reads as empty
    when ``schema`` is given.  ``merge_schema`` reconciles files written
    with added columns: older rows read NULL in them.
    """
    reader = spark.read.format(fmt)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    try:
        return reader.load(path)
    except AnalysisException as err:
        # A folder with no data files has no schema to infer.
        if schema is not None and "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def clustered(df: DataFrame) -> DataFrame:
    """Rows with layout columns, rebalanced by snapshot and sorted by snapshot then address.

    The rebalance is a hash exchange on the snapshot key that adaptive
    execution sizes at run time: small snapshots share a task and a
    snapshot much larger than the rest is split over several tasks.  So a
    snapshot lands in one or a few files instead of one small file per
    task, and sorting by address gives Parquet row groups tight statistics.
    """
    laid = with_layout(drop_layout(df))
    order = [SNAPSHOT_ID] + (["icao24"] if "icao24" in laid.columns else [])
    return laid.hint("rebalance", SNAPSHOT_DATE, SNAPSHOT_ID).sortWithinPartitions(*order)


def append_partitioned(df: DataFrame, path: str, fmt: str = "parquet", merge_schema: bool = False) -> None:
    """Append rows, partitioned by snapshot."""
    writer = clustered(df).write.format(fmt).mode("append").partitionBy(*LAYOUT_COLUMNS)
    if merge_schema:
        writer = writer.option("mergeSchema", "true")
    writer.save(path)


def replace_snapshots(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write whole snapshots, replacing any earlier copy of each; others stay.

    ``df`` must hold every row of each snapshot it touches.
    """
    (
        clustered(df)
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*LAYOUT_COLUMNS)
        .save(path)
    )


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a whole table (the current silver snapshot)."""
    df.write.format(fmt).mode("overwrite").save(path)


def read_base(spark: SparkSession, lake: Lake) -> DataFrame | None:
    """The existing raw bronze table the lake builds on, with layout columns."""
    if lake.base is None:
        return None
    from airstate.schema import BRONZE_COLUMNS

    raw = spark.read.format(lake.base_fmt).load(lake.base)
    return with_layout(raw.select(*BRONZE_COLUMNS))


def committed_stamps(spark: SparkSession, lake: Lake) -> DataFrame:
    """Stamps of the snapshots committed to bronze (the base table's included)."""
    ledger = read_table(spark, lake.ledger, "parquet", LEDGER_SCHEMA)
    base = read_base(spark, lake)
    if base is None:
        return ledger
    return ledger.unionByName(base.select(F.col(STAMP).cast("timestamp").alias(STAMP)).where(F.col(STAMP).isNotNull()))


def record_stamps(stamps: DataFrame, lake: Lake) -> None:
    """Record snapshot stamps as committed (after their rows are written)."""
    stamps.select(F.col(STAMP).cast("timestamp").alias(STAMP)).distinct().write.mode(
        "append"
    ).parquet(lake.ledger)


def read_bronze(spark: SparkSession, lake: Lake, schema: T.StructType | None = None) -> DataFrame:
    """Bronze with its layout columns (prunable by ``snapshot_id``)."""
    from airstate.schema import BRONZE_SCHEMA

    empty = schema or T.StructType(
        list(BRONZE_SCHEMA.fields)
        + [
            T.StructField(SNAPSHOT_DATE, T.DateType(), True),
            T.StructField(SNAPSHOT_ID, T.LongType(), True),
        ]
    )
    own = read_table(spark, lake.bronze, lake.fmt, empty)
    if path_exists(spark, lake.swaps):
        own = _with_compacted_days(spark, own, lake)
    base = read_base(spark, lake)
    return own if base is None else own.unionByName(base)


def open_swaps(spark: SparkSession, lake: Lake) -> dict:
    """Days whose files are being replaced, with the copy that stands in for them."""
    swaps = read_table(spark, lake.swaps, "parquet", SWAP_SCHEMA).groupBy(SNAPSHOT_DATE, "copy")
    return dict(swaps.agg(F.max("done").alias("done")).where("not done").drop("done").collect())


def _with_compacted_days(spark: SparkSession, own: DataFrame, lake: Lake) -> DataFrame:
    """Bronze rows with their own snapshot's key, also where a file holds many snapshots."""
    open_days = open_swaps(spark, lake)
    if open_days:
        own = own.where(~F.coalesce(F.col(SNAPSHOT_DATE).isin(list(open_days)), F.lit(False)))
    single = F.coalesce(F.col(SNAPSHOT_ID) != MANY_SNAPSHOTS, F.lit(True))
    fresh = own.where(single).withColumn(SNAPSHOT_ID, F.col(SNAPSHOT_ID).cast("long"))
    rows = fresh.unionByName(own.where(~single).withColumn(SNAPSHOT_ID, snapshot_id()))
    for copy in open_days.values():
        rows = rows.unionByName(with_layout(spark.read.parquet(copy)), allowMissingColumns=True)
    return rows


def seed_bronze(source: DataFrame, lake: Lake) -> None:
    """Adopt an existing raw bronze table into the partitioned lake layout.

    The rows are copied unchanged, one folder per snapshot, and their stamps
    become committed snapshots.  Running it again rewrites the same folders.
    """
    replace_snapshots(source, lake.bronze, lake.fmt)
    record_stamps(source.select(STAMP).where(F.col(STAMP).isNotNull()), lake)
