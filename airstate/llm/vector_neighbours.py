"""Find near-duplicate vectors by refining a graph of nearest neighbours.

A neighbour of a neighbour is likely a neighbour.  Starting from vectors that
fall on the same side of random planes, each round introduces every vector's
neighbours to each other and keeps the nearest.  Among many copies such lists
hold nothing but copies, so groups then meet anew through a few members each,
and every vector is compared with all of its group, block by block.  Vectors
that are compared with the whole table tell how many links are missing; where
meetings don't find enough of them, all vectors are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstate.llm.components import connected_components
from airstate.llm.storage import stored

NEIGHBOURS = 10
# Random orders from which the first lists are made, and vectors compared in each stretch.
FIRST_ORDERS = 4
STRETCH = 64
# Rounds of introductions in each meeting.
ROUNDS = 2
# Meetings before the first audit, and before all vectors are compared.
FIRST_MEETINGS, MOST_MEETINGS = 2, 5
# Members through which a group meets others: few enough to leave places in the lists.
SPEAKERS = 3
# Vectors of each kind (alone, in a small group, in a large one) whose links are
# counted over the whole table, and the share of its links that one has to have
# found on average.
AUDITED, RECALL = 512, 0.97
# About how many vectors of a group are compared with as many others at a time.
BLOCK = 512

_PAIRS = "a long, b long, sim double"


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(``vec_id``, ``v``) of length 1, in double precision, without null or zero
    vectors and those with null or infinite components.  Shorter vectors are
    filled up with zeros."""
    finite = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double"))))
    usable = vectors.where("vec_id is not null").where(finite)
    usable = usable.select("vec_id", "embedding", largest.alias("largest")).where("largest > 0")
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0

    def scale(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, width))
            for row, v in zip(rows, batch.column(1), strict=True):
                numbers = v.values.to_numpy().astype(np.float64)
                row[: len(numbers)] = numbers / np.abs(numbers).max()
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            offsets = np.arange(0, rows.size + 1, width, dtype=np.int32)
            lists = pa.ListArray.from_arrays(offsets, rows.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["vec_id", "v"])

    return usable.select("vec_id", "embedding").mapInArrow(scale, "vec_id long, v array<double>")


def _pairs(a: np.ndarray, b: np.ndarray, sim: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"a": a.astype(np.int64), "b": b.astype(np.int64), "sim": sim.astype(np.float64)}
    )


def _nearest_within(ids: np.ndarray, v: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` nearest of each vector among the others given."""
    sim = v @ v.T
    np.fill_diagonal(sim, -2)
    k = min(k, len(ids) - 1)
    near = np.argpartition(-sim, k - 1, axis=1)[:, :k]
    rows = np.repeat(np.arange(len(ids)), k)
    return _pairs(ids[rows], ids[near.ravel()], sim[rows, near.ravel()])


def _first_pairs(vectors: DataFrame, meeting: int) -> DataFrame:
    """Nearest pairs among vectors that lie on the same sides of random planes,
    which are others in each meeting."""

    def sides(order: int) -> DataFrame:
        def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                v = matrix(batch.column(1))
                planes = np.random.default_rng(order).standard_normal((v.shape[1], 30))
                key = ((v @ planes) > 0) @ (1 << np.arange(30))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(key)], ["vec_id", "v", "key"])

        return vectors.mapInArrow(sign, "vec_id long, v array<double>, key long")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, v = batch.column(0).to_numpy(), matrix(batch.column(1))
            for start in range(0, len(ids), STRETCH):
                near = slice(start, start + STRETCH)
                if len(ids[near]) > 1:
                    yield _nearest_within(ids[near], v[near], NEIGHBOURS)

    found = []
    for order in range(meeting * FIRST_ORDERS, (meeting + 1) * FIRST_ORDERS):
        ordered = sides(order).repartitionByRange("key", "vec_id")
        ordered = ordered.sortWithinPartitions("key", "vec_id").select("vec_id", "v")
        found.append(ordered.mapInArrow(compare, _PAIRS))
    return reduce(DataFrame.union, found)


def _nearest(pairs: DataFrame, k: int) -> DataFrame:
    """Each vector's ``k`` nearest (``b``), from pairs in either order."""
    both = pairs.union(pairs.select("b", "a", "sim")).groupBy("a", "b").agg(F.max("sim").alias("sim"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("sim"), "b"))
    return both.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def _introduced(graph: DataFrame, vectors: DataFrame) -> DataFrame:
    """Nearest pairs among the neighbours of every vector, itself included."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0):
                if len(members.values) > 1:
                    ids = members.values.field("vec_id").to_numpy()
                    yield _nearest_within(ids, matrix(members.values.field("v")), NEIGHBOURS)

    own = graph.select("a", F.col("a").alias("vec_id")).distinct()
    member = graph.select("a", F.col("b").alias("vec_id")).union(own).join(vectors, "vec_id")
    groups = member.groupBy("a").agg(F.collect_list(F.struct("vec_id", "v")).alias("members"))
    return groups.select("members").mapInArrow(compare, _PAIRS)


def _met(vectors: DataFrame, meeting: int) -> DataFrame:
    """Pairs of each vector and its nearest that a meeting of ``vectors`` finds."""
    graph = stored(_nearest(_first_pairs(vectors, meeting), NEIGHBOURS), "neighbours")
    for _ in range(ROUNDS):
        more = _introduced(graph, vectors)
        graph = stored(_nearest(graph.select("a", "b", "sim").union(more), NEIGHBOURS), "neighbours")
    return graph


def _speakers(groups: DataFrame, vectors: DataFrame, meeting: int) -> DataFrame:
    """Vectors without a group, and a few of each group, others in each meeting."""
    chosen = [
        F.min_by("node", F.xxhash64("node", F.lit(meeting * SPEAKERS + i))) for i in range(SPEAKERS)
    ]
    few = groups.groupBy("component").agg(F.array_distinct(F.array(*chosen)).alias("few"))
    alone = vectors.join(groups, F.col("vec_id") == F.col("node"), "left_anti")
    return alone.union(vectors.join(few.select(F.explode("few").alias("vec_id")), "vec_id", "left_semi"))


def _blocks(groups: DataFrame, vectors: DataFrame) -> DataFrame:
    """(``component``, ``block``, ``m``): the members of each group, dealt into
    blocks, so that no task holds more than two of them."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK))
    dealt = groups.join(sizes, "component").select(
        F.col("node").alias("vec_id"), "component", block.alias("block")
    )
    blocks = dealt.join(vectors, "vec_id").groupBy("component", "block")
    return stored(blocks.agg(F.collect_list(F.struct("vec_id", "v")).alias("m")), "blocks")


def _links_within(groups: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """(``vec_id``, ``n_links``): links of each vector to all of its group."""
    blocks = _blocks(groups, vectors)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(*batch.columns, strict=True):
                sim = matrix(x.values.field("v")) @ matrix(y.values.field("v")).T
                ids = x.values.field("vec_id")
                itself = np.isin(ids.to_numpy(), y.values.field("vec_id").to_numpy())
                n = (sim >= least).sum(axis=1) - itself
                yield pa.RecordBatch.from_arrays([ids, pa.array(n, pa.int64())], ["vec_id", "n"])

    pairs = blocks.select("component", F.col("m").alias("x")).join(
        blocks.select("component", F.col("m").alias("y")), "component"
    )
    counted = pairs.select("x", "y").mapInArrow(count, "vec_id long, n long")
    return counted.groupBy("vec_id").agg(F.sum("n").alias("n_links"))


def spanning_pairs(near: np.ndarray) -> tuple[list[int], list[int]]:
    """Pairs that connect what the symmetric matrix ``near`` connects, and no more."""
    left, right = [], []
    unseen = near.sum(axis=1) > 1
    for root in np.flatnonzero(unseen):
        reached = [root] if unseen[root] else []
        unseen[root] = False
        while reached:
            new = np.flatnonzero(near[reached.pop()] & unseen)
            unseen[new] = False
            reached += new.tolist()
            left += [root] * len(new)
            right += new.tolist()
    return left, right


def _all_compared(vectors: DataFrame, least: float) -> DataFrame:
    """Pairs (``a``, ``b``) that connect all vectors that links connect, found by
    comparing every block of the table with every other."""
    everyone = vectors.select(F.col("vec_id").alias("node"), F.lit(0).alias("component"))
    blocks = _blocks(everyone, vectors)

    def connect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(*batch.columns, strict=True):
                ids = np.concatenate([m.values.field("vec_id").to_numpy() for m in (x, y)])
                v = np.concatenate([matrix(m.values.field("v")) for m in (x, y)])
                a, b = spanning_pairs(v @ v.T >= least)
                yield pa.RecordBatch.from_pydict({"a": ids[a], "b": ids[b]})

    x, y = blocks.select("block", F.col("m").alias("x")), blocks.select(F.col("block").alias("other"), "m")
    pairs = x.crossJoin(y).where("block <= other")
    return pairs.select("x", "m").mapInArrow(connect, "a long, b long")


def _audit(groups: DataFrame, vectors: DataFrame, least: float) -> list[dict[int, tuple[int, float]]]:
    """Links to the whole table of some vectors, and how many vectors each stands for.

    The first part has vectors that are alone or in small groups, the second
    those in large groups, whose many links would hide what the others miss.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    sized = groups.join(sizes, "component").select("node", "n")
    kind = F.when(F.col("n").isNull(), 0).when(F.col("n") <= NEIGHBOURS + 1, 1).otherwise(2)
    kinds = vectors.join(sized, F.col("vec_id") == F.col("node"), "left")
    kinds = stored(kinds.select("vec_id", kind.alias("kind")), "kinds")
    parts: list[dict[int, float]] = [{}, {}]
    for k, n in kinds.groupBy("kind").count().collect():
        some = kinds.where(F.col("kind") == k).orderBy(F.xxhash64("vec_id"), "vec_id").limit(AUDITED)
        parts[k // 2] |= {r["vec_id"]: n / min(n, AUDITED) for r in some.collect()}
    asked = vectors.where(F.col("vec_id").isin([*parts[0], *parts[1]])).toArrow()
    ids, v = asked["vec_id"].to_numpy(), matrix(asked["v"]) if asked.num_rows else None

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            if batch.num_rows:
                total += (v @ matrix(batch.column(1)).T >= least).sum(axis=1)
        yield pa.RecordBatch.from_pydict({"vec_id": ids, "n": total})

    counted = vectors.mapInArrow(count, "vec_id long, n long")
    links = dict(counted.groupBy("vec_id").agg(F.sum("n") - 1).collect())
    return [{i: (links[i], stands_for) for i, stands_for in part.items()} for part in parts]


def recall(truth: dict[int, tuple[int, float]], found: dict[int, int]) -> float | None:
    """The share of its links that a vector has found, averaged over those that
    have links; None if none has."""
    linked = [(found.get(i, 0) / n, weight) for i, (n, weight) in truth.items() if n > 0]
    return sum(x * w for x, w in linked) / sum(w for _, w in linked) if linked else None


def link_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of
    ``vectors`` (``vec_id``, ``embedding``).

    Vectors link where their cosine is at least ``least``; ``component_id`` is
    the smallest id that can be reached, and only that vector is ``kept``.
    No link below ``least`` is ever reported.  Some may be missed: groups meet
    until the audited vectors have found ``RECALL`` of theirs on average, both in
    large groups and elsewhere, and if they never do, all vectors are compared
    and none is missed.  Null, zero and non-finite vectors link with nothing.
    Ids are taken to be unique; of repeated ones, any one row speaks for all.
    """
    units = stored(unit_vectors(vectors).dropDuplicates(["vec_id"]), "unit-vectors")
    groups, present = None, units
    for meeting in range(MOST_MEETINGS):
        near = _met(present, meeting).where(F.col("sim") >= least).select("a", "b")
        groups = stored(connected_components(near if groups is None else near.union(groups)), "groups")
        if meeting == 0:
            audited = _audit(groups, units, least)
        if meeting + 1 >= FIRST_MEETINGS:
            links = stored(_links_within(groups, units, least), "vector-links")
            asked = links.where(F.col("vec_id").isin([i for part in audited for i in part]))
            found = dict(asked.select("vec_id", "n_links").collect())
            reached = [recall(part, found) for part in audited]
            # Without a link outside large groups, nothing shows yet that small ones are found.
            last = meeting + 1 == MOST_MEETINGS
            if (reached[0] is not None or last) and all(x is None or x >= RECALL for x in reached):
                break
        present = stored(_speakers(groups, units, meeting), "speakers")
    else:
        groups = stored(connected_components(_all_compared(units, least)), "groups")
        links = stored(_links_within(groups, units, least), "vector-links")
    result = groups.join(links, F.col("node") == F.col("vec_id")).drop("vec_id")
    rows = vectors.select("vec_id").join(result, F.col("vec_id") == F.col("node"), "left")
    component = F.coalesce("component", "vec_id")
    return rows.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
