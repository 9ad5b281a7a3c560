"""Loading the inputs every query shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstate.schema import BRONZE_COLUMNS, DEFAULT_REGION_DOC, STAMP
from airstate.session import pin_utc
from airstate.sources.boundary import load_ring
from airstate.sources.catalog import read_source
from airstate.sources.polls import files_of_new_polls, polls_to_bronze


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw bronze table (``state_vectors``)."""
    pin_utc(spark)
    return read_source(spark, data_dir, "state_vectors")


def database_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relational copy of bronze as dumped (``db_states``)."""
    pin_utc(spark)
    return read_source(spark, data_dir, "db_states")


def polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed poll files (``polls``)."""
    pin_utc(spark)
    return read_source(spark, data_dir, "polls")


def grown_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze with the rows of all landed polls that it lacks, as ingesting them would leave it."""
    rows = bronze(spark, data_dir).select(*BRONZE_COLUMNS)
    files = files_of_new_polls(polls(spark, data_dir), rows.select(STAMP).distinct())
    return rows.unionByName(polls_to_bronze(files, dedupe=False))


def boundary_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "boundary_docs")


# Rings already loaded in this process, keyed by the documents' files and
# their sizes and modification times, so a changed table is read again.
_RINGS: dict = {}


def _file_versions(spark: SparkSession, df: DataFrame) -> tuple:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    versions = []
    for name in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(name)
        status = path.getFileSystem(conf).getFileStatus(path)
        versions.append((name, status.getLen(), status.getModificationTime()))
    return tuple(versions)


def region_ring(spark: SparkSession, data_dir: str, doc: str = DEFAULT_REGION_DOC):
    """Ring 0 of feature 0 of the region document, as (longitude, latitude) pairs.

    The ring is small and checked for size; it is loaded once per version
    of the boundary table and reused by later queries of the process.
    """
    docs = boundary_docs(spark, data_dir)
    key = (_file_versions(spark, docs), doc)
    if key not in _RINGS:
        _RINGS[key] = load_ring(docs, doc)
    return list(_RINGS[key])
