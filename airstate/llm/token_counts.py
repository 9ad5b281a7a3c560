"""Count tokens without producing ids for each document.

The number of tokens of a text is the sum over its pre-tokens, and most
pre-tokens of a corpus repeat.  So each distinct one is encoded once, and
documents only carry how often they hold it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.llm.storage import stored
from airstate.llm.tokens import encoder

# Most words whose token counts every task holds; all rarer ones are joined.
FREQUENT_WORDS = 300_000

_BOUNDARY = regex.compile(r"(?<!\s) (?!\s)")


def word_counts(text: str) -> Counter[str]:
    """How often each part of a text occurs that can be encoded alone.

    A single space between two characters that aren't white space always
    starts a new pre-token, so the text is cut there; parts after a cut begin
    with their space.
    """
    first, *rest = text.split(" ")
    counts = Counter(rest)
    if first[-1:].isspace() or any(not w or w[0].isspace() or w[-1].isspace() for w in counts):
        cuts = [m.start() for m in _BOUNDARY.finditer(text)]
        return Counter(text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True))
    counts = Counter({" " + word: n for word, n in counts.items()})
    counts[first] += 1
    return counts


def _distinct_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a task with their frequencies, passed on before they take much memory."""
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(word_counts(text.as_py()))
            if len(counts) > 300_000:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                    ["word", "n"],
                )
                counts = Counter()
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
        ["word", "n"],
    )


def _frequent(words: DataFrame) -> DataFrame:
    """The most frequent of ``words``, at most ``FREQUENT_WORDS``.

    How many words there are of about each frequency tells where to draw the
    line, so that no task has to sort them.
    """
    level = F.floor(16 * F.log2("n"))
    sizes = sorted(words.groupBy(level).count().collect(), reverse=True)
    held, least = 0, None
    for found, size in sizes:
        held += size
        if held > FREQUENT_WORDS:
            break
        least = found
    return words.where(level >= F.lit(least))


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row's whole text.

    Null and empty texts have none of either.  Rows are told apart by their
    content: repeated rows are returned as often as they occur, and rows of
    one ``doc_id`` with different texts are counted separately.

    Each task holds the token counts of the most frequent words, a table of
    fixed size.  What a document has besides those is joined to the counts of
    all other words.
    """

    def encode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            tokens = [len(encode(word)) for word in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(tokens, pa.int64())], ["word", "n", "tokens"]
            )

    texts = docs.where("text is not null").select("text")
    words = texts.mapInArrow(_distinct_words, "word string, n long")
    words = words.groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(words.mapInArrow(encode_words, "word string, n long, tokens long"), "words")
    known = dict(_frequent(words).select("word", "tokens").toLocalIterator())
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = shared.value.get
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows, sizes, sums, rest = batch.slice(first, 1000), [], [], []
                for text in rows.column(1).to_pylist():
                    total, other = 0, []
                    for word, n in word_counts(text).items() if text else ():
                        tokens = tokens_of(word)
                        if tokens is None:
                            other.append({"word": word, "n": n})
                        else:
                            total += n * tokens
                    sizes.append(len(text.encode()) if text else 0)
                    sums.append(total)
                    rest.append(other)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array(sizes, pa.int64()),
                        pa.array(sums, pa.int64()),
                        pa.array(rest, pa.list_(pa.struct({"word": pa.string(), "n": pa.int64()}))),
                    ],
                    ["doc_id", "n_bytes", "known", "rest"],
                )

    counted = docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, known long, rest array<struct<word string, n long>>"
    )
    counted = stored(counted.withColumn("row", F.monotonically_increasing_id()), "word-counts")
    rest = counted.select("row", F.explode("rest").alias("w")).select("row", "w.word", "w.n")
    rest = (
        rest.join(words.select("word", "tokens"), "word")
        .groupBy("row")
        .agg(F.sum(F.col("n") * F.col("tokens")).alias("joined"))
    )
    return counted.join(rest, "row", "left").select(
        "doc_id",
        "n_bytes",
        (F.col("known") + F.coalesce("joined", F.lit(0))).alias("n_tokens"),
    )
