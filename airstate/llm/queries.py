"""Each operator applied to its whole table, reduced to columns that are easy to compare."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.llm import (
    capture_archives,
    filter_audit,
    group_sharding,
    host_trust,
    language_mixture,
    ngram_join,
    phrase_mining,
    quality_rules,
    source_mixing,
    token_counts,
    token_records,
    vector_neighbours,
    window_packing,
)
from airstate.llm.storage import scratch_folder, stored
from airstate.llm.tokens import tokenizer_file

BYTE_VOCABULARY, WORD_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json"
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = quality_rules.judge_quality(table(spark, data_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "unusual")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's languages, by a model that never saw a fixed quarter of them."""
    docs = table(spark, data_dir, "documents")
    test = language_mixture.held_out(F.col("doc_id"))
    model = language_mixture.fit(docs.where(~test))
    texts = docs.select("doc_id", test.alias("held_out"), "text")
    return language_mixture.predict(texts, model).drop("text")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep, by URL rules and the links between hosts."""
    return host_trust.judge_pages(table(spark, data_dir, "pages"), URL_RULES)


def document_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, read them back, and sum up what was read."""
    folder = scratch_folder(spark, "token-records")
    docs = table(spark, data_dir, "documents")
    path = tokenizer_file(WORD_VOCABULARY)
    index = stored(token_records.write_token_records(docs, path, 2, folder), "record-index")

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2).to_pylist()
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "start": batch.column(1),
                    "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                }
            )

    records = token_records.read_token_records(token_records.with_starts(index), folder)
    return records.select("doc_id", "start", "ids").mapInArrow(
        digests, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds 1024 tokens."""
    docs = table(spark, data_dir, "documents")
    counted = token_counts.count_tokens(docs, tokenizer_file(BYTE_VOCABULARY))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    docs = table(spark, data_dir, "documents")
    return window_packing.pack_documents(docs, tokenizer_file(BYTE_VOCABULARY), 1)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of 5-word shingles and its group of near copies."""
    return ngram_join.link_documents(table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document lies in a mix that gives small sources more weight."""
    docs = table(spark, data_dir, "documents")
    weights = source_mixing.tempered_weights(source_mixing.source_sizes(docs))
    return source_mixing.mix_sources(docs, weights)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and read their records back by the merged index.

    The table has no capture times, so all pages get the same one.
    """
    folder = scratch_folder(spark, "archives")
    pages = table(spark, data_dir, "pages").withColumn("captured", F.lit(0))
    index = stored(capture_archives.write_archives(pages, folder), "capture-index")
    return capture_archives.read_archives(index, folder)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's number of near duplicates and its group."""
    return vector_neighbours.link_vectors(table(spark, data_dir, "embeddings"))


def collocated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 phrases whose words most belong together."""
    return phrase_mining.mine_phrases(table(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt over 8 shards of equal bytes, copies of a text together.

    ``grown_shard`` is for layouts that keep documents in place when a shard is
    added.  This one doesn't, so it is null.
    """
    dealt = group_sharding.shard_documents(table(spark, data_dir, "documents"), 8)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return dealt.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language, in all 120 orders."""
    failures = filter_audit.text_failures(table(spark, data_dir, "documents"))
    return filter_audit.audit_filters(failures, table(spark, data_dir, "labels"), "ABCDE")
