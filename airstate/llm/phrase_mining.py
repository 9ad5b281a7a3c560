"""Find phrases whose words come together more often than chance suggests.

Corpora repeat themselves.  Texts are therefore cut into chunks where the words
themselves say so, which gives copies of a passage the same chunks wherever they
stand, and phrases are counted once per distinct chunk, times the number of its
occurrences.  Chunks overlap by the words that a phrase can reach beyond its
first one, and a phrase belongs to the chunk that it starts in, so none is
counted twice or missed.

Phrases are counted by length.  A phrase is at most as frequent as the phrases
in it, so each length only looks at places where the length before found enough.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.llm.storage import stored

# Bytes that end a piece of text, which no phrase crosses, and that part words.
BREAKS = b".,;:!?\n\x0b\x0c\r"
GAPS = b" \t"
# One pair of words in so many starts a chunk.
WORDS_PER_CHUNK = 64
# Bytes of text that a task works on at once (a longer text is taken whole).
SLICE_BYTES = 4_000_000
# Places in the filter that tells tasks which phrases are frequent: 8 MB, however
# many phrases there are.  Phrases that share a place only cost time.
FILTER_BITS = 26
# Shares of a language's phrases that are ranked side by side.
RANKED_SHARES = 256

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_BREAK = np.isin(np.arange(256), list(BREAKS))
_IS_WORD = ~np.isin(np.arange(256), list(BREAKS + GAPS))
_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


class Words:
    """All words of a slice of texts, as arrays: where they are and a hash of each."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        self.bytes = _LOWER[raw]
        edges = offsets - offsets[0]
        inside = _IS_WORD[self.bytes]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        # Texts lie side by side without a gap between them.
        full = edges[:-1] < edges[1:]
        first[edges[:-1][full]] = inside[edges[:-1][full]]
        last[edges[1:][full] - 1] = inside[edges[1:][full] - 1]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.row = np.searchsorted(edges, self.start, "right") - 1
        piece = np.cumsum(_IS_BREAK[self.bytes])[self.start]
        self.joined = (self.row[1:] == self.row[:-1]) & (piece[1:] == piece[:-1])
        letters = self.bytes[inside]
        lengths = self.end - self.start
        self.offsets = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(len(letters)) - np.repeat(self.offsets[:-1], lengths)
        terms = (letters.astype(np.uint64) + np.uint64(1)) * _POWERS[at % 64]
        terms ^= (at // 64).astype(np.uint64) << np.uint64(32)
        self.hash = _mixed(np.add.reduceat(terms, self.offsets[:-1]) if len(lengths) else terms)
        self.text = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(lengths), [None, pa.py_buffer(self.offsets), pa.py_buffer(letters)]
        )

    def phrase_hash(self, at: np.ndarray, length: int, langs: np.ndarray) -> np.ndarray:
        """Hashes of the phrases of ``length`` words that start ``at`` these words."""
        hashes = langs[self.row[at]]
        for i in range(length):
            hashes = _mixed(hashes * np.uint64(31) + self.hash[at + i])
        return hashes


def _slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Batches cut so that few hold more than ``SLICE_BYTES`` of text."""
    for batch in batches:
        sizes = np.cumsum([0, *(len(x) for x in batch.column(column).cast(pa.large_binary()).to_pylist())])
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(sizes, sizes[start] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    """A hash of each row's language, the same in every task."""
    coded = langs.dictionary_encode()
    hashes = [int.from_bytes(lang.encode()[:64], "little") % (2**61 - 1) for lang in coded.dictionary.to_pylist()]
    return _mixed(np.array(hashes, np.uint64))[coded.indices.to_numpy()]


def parse_chunks(docs: DataFrame, overlap: int) -> DataFrame:
    """The distinct chunks of ``docs`` (lang, text) and how often each occurs.

    A chunk starts at a text's first word and at every word whose hash, taken
    with the next word's, ends in zeros, and takes in up to ``overlap`` words
    of the next one; ``borrowed`` says how many.  Chunks are written in lower case.
    """

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "text"):
            words = Words(batch.column("text"))
            n = len(words.start)
            if not n:
                continue
            new_row = np.concatenate([[True], words.row[1:] != words.row[:-1]])
            pair = _mixed(words.hash[:-1] * np.uint64(31) + words.hash[1:])
            trigger = np.concatenate([pair % np.uint64(WORDS_PER_CHUNK) == 0, [False]])
            first = np.flatnonzero(new_row | trigger)
            following = np.append(first[1:], n)
            row_end = np.append(np.flatnonzero(new_row)[1:], n)
            row_end = row_end[np.cumsum(new_row)[first] - 1]
            stop = np.minimum(following + overlap, row_end)
            data, langs = words.bytes.tobytes(), batch.column("lang").to_pylist()
            found = Counter(
                (langs[row], data[start:end], borrowed)
                for row, start, end, borrowed in zip(
                    words.row[first].tolist(),
                    words.start[first].tolist(),
                    words.end[stop - 1].tolist(),
                    (stop - following).tolist(),
                    strict=True,
                )
            )
            langs, chunks, borrowed = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(langs),
                    pa.array(chunks, pa.binary()).cast(pa.string()),
                    pa.array(borrowed, pa.int32()),
                    pa.array(found.values(), pa.int64()),
                ],
                ["lang", "text", "borrowed", "n"],
            )

    found = docs.select("lang", "text").mapInArrow(parse, "lang string, text string, borrowed int, n long")
    return found.groupBy("lang", "text", "borrowed").agg(F.sum("n").alias("n"))


def count_phrases(chunks: DataFrame, length: int, frequent: np.ndarray | None) -> DataFrame:
    """How often each phrase of ``length`` words occurs in ``chunks``, by language.

    With ``frequent``, a filter made for the phrases one word shorter, phrases
    are left out that hold an infrequent one.
    """
    known = chunks.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "text"):
            words = Words(batch.column("text"))
            at = np.arange(len(words.start) - length + 1)
            left = np.bincount(words.row, minlength=len(batch)).cumsum()
            owned = left - batch.column("borrowed").to_numpy()
            at = at[at < owned[words.row[at]]]
            for i in range(length - 1):
                at = at[words.joined[at + i]]
            if known.value is not None:
                langs = _lang_hashes(batch.column("lang"))
                for i in (0, 1):
                    at = at[_holds(known.value, words.phrase_hash(at + i, length - 1, langs))]
            parts = [words.text.take(pa.array(at + i)) for i in range(length)]
            phrases = pa.compute.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()))
            rows = pa.array(words.row[at])
            table = pa.table({"lang": batch.column("lang").take(rows), "phrase": phrases, "n": batch.column("n").take(rows)})
            table = table.group_by(["lang", "phrase"]).aggregate([("n", "sum")])
            table = table.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"])
            yield from table.cast(pa.schema({"lang": pa.string(), "phrase": pa.string(), "n": pa.int64()})).to_batches()

    found = chunks.mapInArrow(count, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _holds(frequent: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (frequent[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def phrase_filter(phrases: DataFrame, length: int) -> np.ndarray:
    """A bit for each place that the hash of one of ``phrases`` (lang, phrase) falls on."""

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "phrase"):
            words = Words(batch.column("phrase"))
            at = np.arange(0, len(words.start), length)
            place = words.phrase_hash(at, length, _lang_hashes(batch.column("lang"))) >> np.uint64(64 - FILTER_BITS)
            bit = np.uint64(1) << (place & np.uint64(63))
            word = pa.array((place >> np.uint64(6)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([word, pa.array(bit.view(np.int64))], ["word", "bits"])

    found = phrases.select("lang", "phrase").mapInArrow(places, "word int, bits long")
    found = found.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(2 ** (FILTER_BITS - 6), np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def _words(phrase: Column, first: Column, n: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, n), " ")


def score_cuts(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """``l``, ``r`` and ``score`` of each candidate's weakest cut.

    A cut after k words sets how often the phrase occurs against how often its
    two sides do: a million times a * a / (l * r), rounded down.
    """
    number = "decimal(15,0)"
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.withColumns(
        {
            "left": _words(F.col("phrase"), F.lit(1), F.col("k")),
            "right": _words(F.col("phrase"), F.col("k") + 1, F.col("length") - F.col("k")),
        }
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    a, l, r = (F.col(c).cast(number) for c in "alr")
    cuts = cuts.withColumn("score", F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "length", "a").agg(weakest).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score"
    )


def mine_phrases(
    docs: DataFrame, max_words: int = 3, least: int = 10, part_of_longer: int = 50, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (lang, text), best first.

    Phrases have 2 to ``max_words`` words (A-Z in lower case) without a
    punctuation mark or line break between them, and occur at least ``least``
    times; overlapping occurrences all count.  A phrase is left out if at least
    ``part_of_longer`` per cent of its occurrences lie in one longer phrase.

    Returns lang (``und`` for null), rank from 1, phrase, ``a`` (occurrences),
    ``l`` and ``r`` (those of the two sides at the weakest cut), ``n`` (all words
    of the language) and score.  Null and empty texts have no words; a text of any
    length is read whole; repeated rows count again; other columns are
    ignored.  A language without a phrase has no row.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    chunks = stored(parse_chunks(texts, max_words - 1), "chunks")
    words = stored(count_phrases(chunks, 1, None), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    levels = [words.where(F.col("n") >= least)]
    for length in range(2, max_words + 1):
        frequent = phrase_filter(levels[-1], length - 1)
        counted = count_phrases(chunks, length, frequent).where(F.col("n") >= least)
        levels.append(stored(counted, f"phrases-of-{length}"))
    phrases, candidates = levels[0], []
    for length, level in enumerate(levels[1:], 2):
        phrases = phrases.unionAll(level)
        candidates.append(level.select("lang", "phrase", F.lit(length).alias("length"), F.col("n").alias("a")))
    found = candidates[0]
    for level in candidates[1:]:
        found = found.unionAll(level)
    held = [_held(level, length) for length, level in enumerate(candidates, 2) if length > 2]
    for inner in held:
        inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        known = found.alias("f").join(inner.alias("i"), ["lang", "phrase"], "left")
        found = known.where(
            F.col("longer").isNull() | (100 * F.col("longer") < part_of_longer * F.col("a"))
        ).select("lang", "phrase", "length", "a")
    scored = score_cuts(found, phrases)
    # The best of each share come first, so that no task sorts a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_SHARES))
    ranked = _best(_best(scored.withColumn("share", share), ["lang", "share"], top), ["lang"], top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def _best(scored: DataFrame, group: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _held(level: DataFrame, length: int) -> DataFrame:
    """The phrases of 2 words and more inside each of ``level``'s, which have ``length``."""
    spans = [(first, n) for n in range(2, length) for first in range(1, length - n + 2)]
    inner = F.array(*(_words(F.col("phrase"), F.lit(first), F.lit(n)) for first, n in spans))
    return level.select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
