"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and all but the
last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from airstate.llm.language_mixture import UNKNOWN, fit, predict
from airstate.llm.ngram_join import link_documents
from airstate.llm.quality_rules import judge_quality
from airstate.llm.queries import BYTE_VOCABULARY, table
from airstate.llm.source_mixing import mix_sources, source_sizes, tempered_weights
from airstate.llm.storage import stored
from airstate.llm.tokens import tokenizer_file
from airstate.llm.window_packing import pack_documents

# A document whose main language makes up less of it is of no clear language.
LEAST_SHARE = 0.4


def _with_ids(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose id is in ``chosen``; null counts as an id."""
    ids = chosen.select(F.col("doc_id").alias("chosen_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["chosen_id"]), "left_semi")


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if the documents have a column of that name."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def _with_places(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with each row's file and place in it as ``name``; written first if not read from files."""
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.withColumn(name, place)
    except AnalysisException:
        return stored(docs, "documents").withColumn(name, place)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a main language; a missing ``lang`` is filled in.

    Those without a letter, null texts among them, have none.  Columns of any
    name pass through unchanged, and no documents give none.
    """
    taken = {c: _free_name(docs, c + "_") for c in docs.columns if c in ("lang_pred", "score", "languages")}
    found = predict(docs.withColumnsRenamed(taken), fit(docs))
    clear = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SHARE))
    clear = clear.withColumn("lang", F.coalesce("lang", "lang_pred"))
    return clear.select(*(F.col(taken.get(c, c)).alias(c) for c in docs.columns))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return _with_ids(docs, judge_quality(docs).where("kept"))


def distinct_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Documents without an id can't be told apart and all stay.
    """
    first = link_documents(docs).where("doc_id = component_id")
    named = _with_ids(docs.where("doc_id is not null"), first).dropDuplicates(["doc_id"])
    return named.union(docs.where("doc_id is null"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order of a mix in which small sources weigh more.

    Those of sources that are short for their weight come more than once.  Rows are
    told apart by their place in the files of ``docs``, so a null or repeated id
    does no harm, nor do columns of any name.  No documents give none.
    """
    row, slot, place = (_free_name(docs, c) for c in ("mixed_row", "mixed_slot", "mixed_place"))
    rows = _with_places(docs, row)
    order = mix_sources(
        rows.select(F.col(row).alias("doc_id"), "source", "text"), tempered_weights(source_sizes(docs))
    )
    placed = order.select(F.col("doc_id").alias(row), F.col("slot").alias(slot), F.col("place").alias(place))
    mixed = rows.join(placed, row).repartitionByRange(slot, place).sortWithinPartitions(slot, place)
    return mixed.select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents that fill sequences of 2048 tokens.

    Each file of the mix, a stretch of it, is packed in its order.
    """
    return pack_documents(docs, tokenizer_file(BYTE_VOCABULARY), end_id=1)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", distinct_content),
    ("mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn; each result is written before the next one starts."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
