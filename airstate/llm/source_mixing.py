"""Interleave sources so that every stretch of the mix has the target weights.

Each source's documents are cut into blocks of about equal size.  A source
with weight w owes its i-th block no earlier than slot i / w and no later than
slot (i + 1) / w.  Filling each slot with the released block whose deadline
comes first meets all deadlines, so no source is ever a whole block ahead of
its share or behind it.

With weights in multiples of 1 / ``PERIOD`` the schedule repeats after
``PERIOD`` slots.  Only one period is worked out; a block's slot follows from
its number, so documents are placed in parallel.  Sources whose weight is too small
for one slot in every period owe a block only now and then; it goes beside the
block of the slot that lies in the middle between its release and its deadline.
"""

from __future__ import annotations

import heapq
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstate.llm.storage import stored

PERIOD = 10_000
BLOCK_BYTES = 1 << 16
# Documents of one source that are put in order together.
GROUP_DOCUMENTS = 50_000


def whole_shares(weights: dict[str | None, float], period: int = PERIOD) -> dict[str | None, int]:
    """Slots per period for each source: at least 1, in all ``period``, and as
    near to the weights as that allows."""
    if not weights:
        return {}
    if len(weights) > period or min(weights.values()) <= 0:
        raise ValueError("weights must be positive, and no more than a period has slots")
    total = sum(weights.values())
    exact = {s: w / total * period for s, w in weights.items()}
    slots = {s: max(1, int(x)) for s, x in exact.items()}
    while (missing := period - sum(slots.values())) != 0:
        step = 1 if missing > 0 else -1
        movable = [s for s in slots if step > 0 or slots[s] > 1]
        movable.sort(key=lambda s: (step * (slots[s] - exact[s]), str(s)))
        for s in movable[: abs(missing)]:
            slots[s] += step
    return slots


def one_period(slots: dict[str | None, int]) -> list[tuple[str | None, int]]:
    """(source, number of its block) for every slot of one period."""
    period = sum(slots.values())
    released: list[tuple[int, str, int, str | None]] = []
    waiting = [(0, str(s), 0, s) for s in slots]
    heapq.heapify(waiting)
    order = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, name, i, source = heapq.heappop(waiting)
            deadline = -(-(i + 1) * period // slots[source])
            heapq.heappush(released, (deadline, name, i, source))
        _, name, i, source = heapq.heappop(released)
        order.append((source, i))
        if i + 1 < slots[source]:
            heapq.heappush(waiting, ((i + 1) * period // slots[source], name, i + 1, source))
    return order


def tempered_weights(sizes: dict[str | None, int], power: float = 0.8) -> dict[str | None, float]:
    """Weights that favour small sources: sizes raised to a power below 1."""
    return {source: max(1, size) ** power for source, size in sizes.items()}


def source_sizes(docs: DataFrame) -> dict[str | None, int]:
    """UTF-8 bytes of text by source, for setting weights.  One row per source
    comes to the driver, as weights are set for each."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return dict(docs.groupBy("source").agg(F.sum(size)).toLocalIterator())


def mix_sources(docs: DataFrame, weights: dict[str | None, float]) -> DataFrame:
    """The mix as rows (``doc_id``, ``source``, ``epoch``, ``block``, ``slot``,
    ``place``); sorting by ``slot`` and ``place`` gives its order.

    Every document is used.  The mix is as long as the source that lasts
    longest at its weight; shorter ones are gone through again until the mix
    ends, which may be midway, and ``epoch`` counts those passes.  So no source
    is cut, and the weights hold to the end.  ``block`` numbers a source's blocks over all
    passes.  Within a source, documents come in an order that looks random
    but is always the same.

    Without documents or weights the mix is empty.
    Sources without a weight are left out.  A null source is one of its own.
    Null and empty texts take part with size 0.  Repeated rows stay repeated.
    """
    if any(w <= 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    spark = docs.sparkSession
    total = sum(weights.values())
    often = {s: w for s, w in weights.items() if w * PERIOD >= total}
    slots = whole_shares(often)
    # Blocks per slot of each source, in proportion to the weights.
    filled = sum(often.values()) or total
    rates = {s: slots[s] / PERIOD if s in slots else w / filled for s, w in weights.items()}
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("bytes"), F.xxhash64("doc_id").alias("at"))
    counts = sized.groupBy("source").agg(F.count("*").alias("documents"))
    groups = F.ceil(F.col("documents") / GROUP_DOCUMENTS)
    width = (F.lit(2.0**64) / groups).alias("width")
    same = F.col("s.source").eqNullSafe(F.col("c.source"))
    grouped = (
        sized.alias("s")
        .join(F.broadcast(_known(counts, rates)).select("source", width).alias("c"), same)
        .select("s.*", F.floor((F.col("at") + F.lit(2.0**63)) / F.col("width")).alias("part"))
    )
    grouped = stored(grouped, "sized-documents")
    # Bytes before each document: those of earlier parts, then those in its own.
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    parts = grouped.groupBy("source", "part").agg(F.sum("bytes").alias("part_bytes"))
    parts = parts.select(
        "source", "part", F.coalesce(F.sum("part_bytes").over(earlier), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy("source", "part").orderBy("at", "doc_id", "bytes").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = F.coalesce(F.sum("bytes").over(inside), F.lit(0))
    same = F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.part") == F.col("p.part"))
    placed = (
        grouped.withColumn("offset", offset)
        .alias("d")
        .join(parts.alias("p"), same)
        .select("d.doc_id", "d.source", (F.col("before") + F.col("offset")).alias("offset"))
        .withColumn("block", F.floor(F.col("offset") / BLOCK_BYTES))
    )
    # A document longer than a block leaves numbers without a document; blocks
    # are numbered by size, so such a document keeps all the slots it fills.
    lengths = grouped.groupBy("source").agg(
        F.greatest(F.lit(1), F.ceil(F.sum("bytes") / BLOCK_BYTES)).alias("blocks")
    )
    known = {r["source"]: r["blocks"] for r in lengths.toLocalIterator()}
    end = max((ceil(n / rates[s]) for s, n in known.items()), default=0)
    passes = [(s, slots.get(s), rates[s], n, max(1, ceil(end * rates[s] / n))) for s, n in known.items()]
    plan = _small_table(
        spark,
        passes,
        {"source": pa.string(), "slots": pa.int64(), "rate": pa.float64(), "blocks": pa.int64(), "passes": pa.int64()},
    )
    timetable: dict[str | None, list[int]] = {s: [] for s in rates}
    for slot, (source, _) in enumerate(one_period(slots)):
        timetable[source].append(slot)
    table = _small_table(
        spark, list(timetable.items()), {"source": pa.string(), "times": pa.list_(pa.int64())}
    )
    same = F.col("p.source").eqNullSafe(F.col("t.source"))
    plan = plan.alias("p").join(table.alias("t"), same).select("p.*", "times")
    same = F.col("d.source").eqNullSafe(F.col("p.source"))
    epochs = F.explode(F.sequence(F.lit(0).cast("long"), F.col("passes") - 1)).alias("epoch")
    mixed = placed.alias("d").join(F.broadcast(plan).alias("p"), same)
    mixed = mixed.select("d.*", "slots", "rate", "blocks", "times", epochs)
    block = F.least(F.col("block"), F.col("blocks") - 1) + F.col("epoch") * F.col("blocks")
    mixed = mixed.withColumn("block", block)
    turn, rest = F.floor(F.col("block") / F.col("slots")), F.col("block") % F.col("slots")
    slot = F.when(
        F.col("slots").isNull(), F.floor((F.col("block") + 0.5) / F.col("rate"))
    ).otherwise(turn * PERIOD + F.get("times", rest.cast("int")))
    mixed = mixed.select(
        "doc_id", "source", "epoch", "block", slot.alias("slot"), F.col("offset").alias("place")
    )
    return mixed.where((F.col("epoch") == 0) | (F.col("slot") < end))


def _small_table(spark: SparkSession, rows: list[tuple], columns: dict[str, pa.DataType]) -> DataFrame:
    """Rows as a table.  Going through Arrow, it needs no Python workers in the executors."""
    values = [[row[i] for row in rows] for i in range(len(columns))]
    return spark.createDataFrame(pa.table(values, schema=pa.schema(list(columns.items()))))


def _known(counts: DataFrame, rates: dict[str | None, float]) -> DataFrame:
    """Counts of those sources that have a weight; ``rates`` bounds their number."""
    names = [s for s in rates if s is not None]
    wanted = F.col("source").isin(names)
    return counts.where(wanted | F.col("source").isNull() if None in rates else wanted)
