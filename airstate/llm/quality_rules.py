"""Document quality rules whose thresholds follow each language and source.

Fixed cutoffs fit one kind of text.  Here every (language, source) pair gets
its own, from quantile sketches of its documents' measures; the fewer documents
a pair has, the more the language's merged sketches count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
# With so many documents, a group's own quantiles count as much as its language's.
EVEN_DOCUMENTS = 200
RATES = ["symbol_rate", "duplicate_line_rate", "repeat_rate", "word_length"]
# Most documents have none of these, so those that have some are compared with
# each other.
OFTEN_ZERO = {"symbol_rate", "duplicate_line_rate", "repeat_rate"}
# A measure is unusual beyond this many times the distance from the median to
# the lower or upper quartile, which junk moves little until it makes up a
# quarter of a group.  It is not unusual within the distance from the median to the
# quartile of all documents: where a group's are all alike, small differences mean
# nothing.
SPREAD = 10.0


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _high(packed: Column) -> Column:
    return F.shiftright(packed, 32)


def _alike(items: Column, key: Callable[[Column], Column]) -> Column:
    """Items of a sorted array that have a neighbour with the same key."""

    def same(x: Column, i: Column) -> Column:
        before = key(F.get(items, i - 1)) == key(x)
        after = key(F.get(items, i + 1)) == key(x)
        return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

    return F.filter(items, same)


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs more than once.

    Windows are compared by 64-bit hashes.  Half a hash and the position fit
    one number, which sorts fast; only windows that agree in that half are
    then compared in full.
    """
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]),
    )

    def positions(hashes: Column) -> Column:
        packed = F.transform(hashes, lambda h, i: F.shiftleft(h, 32).bitwiseOR(i.cast("long")))
        near = _let(F.sort_array(packed), lambda s: _alike(s, _high))
        exact = F.transform(
            near,
            lambda x: _let(
                x.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int"),
                lambda i: F.struct(hashes[i].alias("hash"), i.alias("at")),
            ),
        )
        alike = _let(F.array_sort(exact), lambda s: _alike(s, lambda x: x["hash"]))
        return F.array_sort(F.transform(alike, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(
            at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    count = _let(_let(hashes, positions), covered)
    return F.when(F.size(words) >= 4, count).otherwise(F.lit(0).cast("long"))


def _long(count: Column) -> Column:
    return count.cast("long")


def text_measures(text: Column) -> Column:
    """A struct of counts over a whole text; all 0 for null.

    ``n_words``: stretches without ASCII white space; ``word_chars``: their
    characters; ``n_symbols``: characters that prose rarely has;
    ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words in a window of three found more than once.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(
        F.array_remove(F.split(text, SPACE), ""),
        lambda words: F.struct(
            _long(F.size(words)).alias("n_words"),
            _long(F.length(F.array_join(words, ""))).alias("word_chars"),
            _long(F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).alias("n_symbols"),
            _let(lines, lambda x: _long(F.size(x) - F.size(F.array_distinct(x)))).alias(
                "n_dup_lines"
            ),
            repeated_words(words).alias("n_repeat_words"),
        ),
    )


def _sketch(rate: str) -> Column:
    measured = F.when(F.col(rate) > 0, F.col(rate)) if rate in OFTEN_ZERO else F.col(rate)
    return F.call_function("kll_sketch_agg_double", measured)


def _merged(sketch: str) -> Column:
    return F.call_function("kll_merge_agg_double", F.col(sketch))


def _quartiles(sketch: Column) -> Column:
    """The three quartiles of what a sketch has seen; null if that is nothing."""
    points = F.array(*map(F.lit, (0.25, 0.5, 0.75)))
    seen = F.call_function("kll_sketch_get_n_double", sketch) > 0
    return F.when(seen, F.call_function("kll_sketch_get_quantile_double", sketch, points))


def _fence(sketch: Column, least: list[float]) -> Column:
    """How far a rate may lie below and above its median.  ``least`` has the
    quartiles of all documents."""

    def around_median(q: Column) -> Column:
        below = F.greatest(SPREAD * (q[1] - q[0]), F.lit(least[1] - least[0]))
        above = F.greatest(SPREAD * (q[2] - q[1]), F.lit(least[2] - least[1]))
        return F.struct((q[1] - below).alias("lower"), (q[1] + above).alias("upper"))

    return _let(_quartiles(sketch), around_median)


def _blended(both: Column, own: Column) -> Column:
    """A group's fence and its language's, averaged with weight ``own`` for the group's.

    A group without any such measure has its language's.
    """
    sides = (
        F.coalesce(own * both["own"][k] + (1 - own) * both["all"][k], both["all"][k])
        for k in ("lower", "upper")
    )
    return F.struct(*(side.alias(k) for side, k in zip(sides, ("lower", "upper"), strict=True)))


def fences(measured: DataFrame) -> DataFrame:
    """``lower`` and ``upper`` bound of every rate for each (lang, source).

    Sketches merge, so they are built in the tasks that read the documents and
    each group's size doesn't matter.  Languages and the whole corpus are
    summed up from the groups' sketches.
    """
    groups = measured.where("not base_failed").groupBy("lang", "source")
    by_source = groups.agg(F.count("*").alias("n"), *(_sketch(c).alias(c) for c in RATES))
    by_source = stored(by_source, "source-sketches")
    by_lang = by_source.groupBy("lang").agg(*(_merged(c).alias(f"all_{c}") for c in RATES))
    everywhere = by_source.agg(*(_merged(c).alias(c) for c in RATES))
    least = everywhere.select(*(_quartiles(F.col(c)).alias(c) for c in RATES)).first()
    joined = by_source.alias("s").join(
        by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang"))
    )
    own = F.col("n") / (F.col("n") + EVEN_DOCUMENTS)
    bounds = []
    for c in RATES:
        among_all = least[c] or [0.0, 0.0, 0.0]
        both = F.struct(
            _fence(F.col(c), among_all).alias("own"), _fence(F.col(f"all_{c}"), among_all).alias("all")
        )
        bounds.append(_let(both, lambda x: _blended(x, own)).alias(f"{c}_fence"))
    return joined.select("s.lang", "s.source", *bounds)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict for each row of ``docs`` (doc_id, text, lang, source).

    ``base_failed``: under 50 words, or over half of them in repeated windows.
    ``kept``: false for those, and for documents with a rate far outside what
    is usual for their language and source.  ``unusual`` names those rates.
    Null language or source are groups of their own.  Repeated rows are each
    judged.  Sketches of large groups are approximate, so a document right at
    a fence may be judged differently in another run.
    """
    measures = docs.select("doc_id", "lang", "source", text_measures(F.col("text")).alias("m"))
    counts = measures.select("doc_id", "lang", "source", "m.*")
    words = F.greatest(F.col("n_words"), F.lit(1))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(
        counts.select(
            "*",
            failed.alias("base_failed"),
            (F.col("n_symbols") / words).alias("symbol_rate"),
            (F.col("n_dup_lines") / words * 10).alias("duplicate_line_rate"),
            (F.col("n_repeat_words") / words).alias("repeat_rate"),
            (F.col("word_chars") / words).alias("word_length"),
        ),
        "measures",
    )
    bounds = fences(measured).alias("b")
    outside = []
    for c in RATES:
        below, above = (F.col(c) < F.col(f"b.{c}_fence.lower"), F.col(c) > F.col(f"b.{c}_fence.upper"))
        outside.append(F.when(above if c in OFTEN_ZERO else below | above, F.lit(c)))
    same_group = F.col("m.lang").eqNullSafe(F.col("b.lang")) & F.col("m.source").eqNullSafe(
        F.col("b.source")
    )
    judged = measured.alias("m").join(bounds, same_group, "left")
    return judged.select(
        "m.*", F.array_compact(F.array(*outside)).alias("unusual")
    ).withColumn("kept", ~F.col("base_failed") & (F.size("unusual") == 0))
