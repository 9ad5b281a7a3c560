"""Language identification that allows for several languages in one text.

A document is a mixture: each stretch of it is in one language, and
expectation-maximisation estimates the languages' shares from letter n-gram
likelihoods.  Another language joins the set only where it raises the
likelihood by more than a penalty.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The model is fitted on about this many documents of each language, chosen by
# a hash of their text.
FIT_DOCUMENTS = 4_000
BUCKETS = 1 << 14
# n-grams that are taken to be in one language.
STRETCH = 48
UNKNOWN = "und"
PREDICTION = (
    "lang_pred string, score double, languages array<struct<lang string, share double>>"
)


def ngrams(text: str) -> np.ndarray:
    """A bucket for every three neighbouring characters that hold a letter in
    the middle.  Case and the kind of mark or digit between words don't count."""
    if not text:
        return np.empty(0, np.int64)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letters = codes > 127
    letters |= (codes >= 97) & (codes <= 122)
    codes = np.where(letters, codes, 32).astype(np.uint64)
    codes = np.concatenate([[np.uint64(32)], codes, [np.uint64(32)]])
    mixed = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1]) * np.uint64(0x85EBCA6B) + codes[2:]
    mixed *= np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(50)).astype(np.int64)[letters]


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of every n-gram bucket in each.

    ``labelled`` has ``text`` and ``lang``; rows without either teach nothing.
    What comes to the driver is one fixed-size histogram per language.
    """
    rows = labelled.select("text", "lang").where("lang is not null and text is not null")
    languages = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not languages:
        return [], np.zeros((BUCKETS, 0), np.float32)
    share = F.create_map(
        *(F.lit(x) for k, n in languages.items() for x in (k, min(1.0, FIT_DOCUMENTS / n)))
    )
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    chosen = rows.where(place < F.try_element_at(share, F.col("lang")))

    def histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[lang] += np.bincount(ngrams(text), minlength=BUCKETS)
        for lang, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang] * len(used), "bucket": used, "n": counts[used]}
            )

    counted = chosen.mapInArrow(histograms, "lang string, bucket long, n long")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(languages)
    counts = np.zeros((BUCKETS, len(names)))
    column = {name: i for i, name in enumerate(names)}
    at = [column[x] for x in table["lang"].to_pylist()]
    counts[table["bucket"].to_numpy(), at] = table["n"].to_numpy()
    counts += 0.5
    return names, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def shares(likelihood: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
    """The languages' shares and the log-likelihood they reach, for stretches
    (rows) with a log-likelihood in each language (columns)."""
    top = likelihood.max(axis=1, keepdims=True)
    p = np.exp(likelihood - top)
    share = np.full(p.shape[1], 1 / p.shape[1])
    for _ in range(rounds):
        joint = p * share
        share = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
    return share, float(np.log(np.maximum(p @ share, 1e-300)).sum() + top.sum())


def identify(text: str, log_p: np.ndarray) -> dict[int, float]:
    """Shares of the languages that a text is in, by column of ``log_p``."""
    grams = ngrams(text)
    if not len(grams) or not log_p.shape[1]:
        return {}
    likelihood = np.add.reduceat(log_p[grams], np.arange(0, len(grams), STRETCH), axis=0)
    likelihood = likelihood.astype(np.float64)
    totals = likelihood.sum(axis=0)
    best = int(totals.argmax())
    chosen, reached, found = [best], totals[best], np.ones(1)
    # No set can beat every stretch in its own best language.
    penalty = 3.0 * math.log(len(likelihood) + 1) + 6.0
    while likelihood.max(axis=1).sum() - reached > penalty and len(chosen) < log_p.shape[1]:
        now = likelihood[:, chosen].max(axis=1, keepdims=True)
        gains = np.maximum(likelihood - now, 0).sum(axis=0)
        more = [*chosen, int(gains.argmax())]
        share, value = shares(likelihood[:, more])
        if gains.max() <= 0 or value - reached <= penalty:
            break
        chosen, reached, found = more, value, share
    return dict(zip(chosen, found.tolist(), strict=True))


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its share of the text) and all ``languages``.

    Only ``text`` is looked at; all other columns are passed on, unless they
    have one of these names.  Null texts and texts without a letter are
    ``und`` with score 0.
    """
    names, log_p = model
    new = [c.split()[0] for c in ("lang_pred", "score", "languages")]
    kept = docs.drop(*new)
    schema = StructType([*kept.schema, *StructType.fromDDL(PREDICTION)])
    text_at = kept.columns.index("text")

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, scores, mixes = [], [], []
            for value in batch.column(text_at):
                text = value.as_py()
                mix = identify(text, log_p) if has_letter(text) else {}
                order = sorted(mix.items(), key=lambda x: (-x[1], x[0]))
                best.append(names[order[0][0]] if order else UNKNOWN)
                scores.append(min(1.0, order[0][1]) if order else 0.0)
                mixes.append([{"lang": names[i], "share": s} for i, s in order])
            kind = pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best), pa.array(scores), pa.array(mixes, kind)],
                [*batch.schema.names, *new],
            )

    return kept.mapInArrow(judge, schema)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, from which the model never learns."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2
