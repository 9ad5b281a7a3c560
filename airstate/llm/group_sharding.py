"""Deal documents over shards of nearly equal bytes, copies of a text together.

Copies that share a shard can be dropped, shuffled or held out there without
looking at the others.  So texts are what is packed: the largest first, each
into the fullest shard that still has room for it.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.llm.storage import stored

# Texts with more than this share of a shard are packed one by one.  All others
# are packed in lots, by their hash; there are about as many lots as that allows.
PARTS_PER_SHARD = 512
# Documents of a shard that are numbered in one task.
NUMBERED_TOGETHER = 50_000


class Rooms:
    """Shards ordered by the room left in them, as a tree balanced by random priorities."""

    def __init__(self) -> None:
        self._root = None
        self._random = random.Random(0)

    def _split(self, node, key):
        """The tree's items below ``key`` and the others."""
        if node is None:
            return None, None
        priority, item, left, right = node
        if item < key:
            low, high = self._split(right, key)
            return (priority, item, left, low), high
        low, high = self._split(left, key)
        return low, (priority, item, high, right)

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[0] > high[0]:
            return (*low[:3], self._join(low[3], high))
        return (high[0], high[1], self._join(low, high[2]), high[3])

    def add(self, room: int, shard: int) -> None:
        low, high = self._split(self._root, (room, shard))
        node = (self._random.random(), (room, shard), None, None)
        self._root = self._join(self._join(low, node), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (room, shard) with the least room for ``size``."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            return None
        found = high
        while found[2] is not None:
            found = found[2]
        _, rest = self._split(high, (found[1][0], found[1][1] + 1))
        self._root = self._join(low, rest)
        return found[1]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """The shard (from 0) of each size; ``sizes`` come largest first, none above ``capacity``.

    Opens a shard only where no open one has room.
    """
    rooms, opened, shards = Rooms(), 0, []
    for size in sizes:
        room, shard = rooms.take_tightest(size) or (capacity, opened)
        opened = max(opened, shard + 1)
        rooms.add(room - size, shard)
        shards.append(shard)
    return shards


def even_shards(sizes: Sequence[int], shards: int) -> list[int]:
    """The shard of each size (largest first) such that all get nearly the same.

    What alone exceeds an even share gets a shard to itself.  The rest go into
    shards of the least capacity, to about 0.02 %, for which best fit needs no
    more than are left.
    """
    total, alone = sum(sizes), 0
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) >= total:
        total -= sizes[alone]
        alone += 1
    rest, left = sizes[alone:], shards - alone
    if not rest:
        return list(range(alone))
    low, high = max(rest[0], -(-total // left)), max(rest[0], 2 * -(-total // left))
    best = best_fit_decreasing(rest, high)
    while high - low > low // 4096:
        middle = (low + high) // 2
        packed = best_fit_decreasing(rest, middle)
        if max(packed) < left:
            high, best = middle, packed
        else:
            low = middle + 1
    return list(range(alone)) + [alone + shard for shard in best]


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """The shard and slot of each row of ``docs`` (doc_id, text).

    ``size`` is the text's bytes in UTF-8 plus one, with null as an empty text.
    Shards (from 0) get nearly equal sizes, as far as equal texts, which stay
    together, allow.  ``slot`` numbers a shard's documents from 0 in an order that
    hashes decide, so that a shard reads as shuffled.  ``text_crc32`` lets a reader
    check what it got.  Every row counts, repeated ones too; texts of any length
    are read whole; other columns are ignored; no rows give no rows.

    The driver packs at most ``2 * PARTS_PER_SHARD * shards`` sizes, whatever the
    number of texts.
    """
    parts = PARTS_PER_SHARD * shards
    sized = stored(
        docs.select(
            "doc_id",
            (F.octet_length(_text()) + F.lit(1).cast("long")).alias("size"),
            F.crc32(_text().cast("binary")).alias("text_crc32"),
            F.xxhash64(_text()).alias("text_hash"),
        ),
        "sized",
    )
    texts = stored(sized.groupBy("text_hash").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")), "texts")
    total, rows = texts.agg(F.sum("bytes"), F.sum("n")).first()
    large = texts.where(F.col("bytes") * parts > F.lit(total)).select("text_hash", "bytes")
    lot = F.pmod("text_hash", F.lit(parts))
    lots = texts.where(F.col("bytes") * parts <= F.lit(total)).groupBy(lot.alias("lot")).agg(F.sum("bytes").alias("bytes"))
    packed = large.select(F.lit(True).alias("single"), F.col("text_hash").alias("part"), "bytes").unionAll(
        lots.select(F.lit(False), "lot", "bytes")
    )
    packed = sorted(packed.collect(), key=lambda r: (-r["bytes"], r["single"], r["part"]))
    places = even_shards([r["bytes"] for r in packed], shards)
    spark = docs.sparkSession

    def placed(single: bool, name: str) -> DataFrame:
        found = [(r["part"], s) for r, s in zip(packed, places, strict=True) if r["single"] == single]
        return F.broadcast(spark.createDataFrame(found, f"{name} long, {name}_shard int"))

    dealt = sized.withColumn("lot", lot).join(placed(True, "text_hash"), "text_hash", "left")
    dealt = dealt.join(placed(False, "lot"), "lot", "left").select(
        "doc_id", "size", "text_crc32", F.coalesce("text_hash_shard", "lot_shard").alias("shard")
    )
    return _numbered(dealt, 1 + (rows or 0) // (NUMBERED_TOGETHER * shards))


def _numbered(dealt: DataFrame, runs: int) -> DataFrame:
    """``dealt`` with ``slot``: each shard's rows numbered in ``runs`` runs side by side."""
    order = F.xxhash64("doc_id", "text_crc32")
    dealt = dealt.withColumns({"order": order, "run": F.pmod(order, F.lit(runs))})
    sizes = dealt.groupBy("shard", "run").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("run")) - F.col("n")
    starts = sizes.select("shard", "run", before.alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("order", "doc_id"))
    numbered = dealt.withColumn("within", within).join(starts, ["shard", "run"])
    slot = (F.col("start") + F.col("within") - 1).alias("slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", slot)
