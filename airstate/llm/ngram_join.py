"""Find all documents whose sets of word n-grams overlap by a given share.

The overlaps of all pairs are the product of the document by n-gram incidence
matrix with its transpose.  Only few of its entries are needed:

* Documents with equal sets are one row of the matrix.
* Two sets that overlap enough share an n-gram among the first few of each in
  any common order, so only those entries are multiplied.  N-grams known to
  be frequent come last in that order.
* Rows are dealt into blocks.  A block's centre is a set that has most of its
  first n-grams in common with others, such as the original of many near
  copies.  Every set is multiplied with its centre, which gives their exact
  overlap.
* A set that may link to a member of a larger block visits it: it is multiplied
  with that block's centre, too.  So it meets a block once, not each member.
* Within a block the centre's n-grams come last.  Two sets that have too little
  in common with it can only link if they share an n-gram that it lacks, so the
  n-grams that all members of a block have in common are never paired up.
* Overlap counts are accumulated per pair.  Pairs that can't reach what their
  sizes demand, even if everything not yet counted were common, are dropped
  before texts are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.llm.components import connected_components
from airstate.llm.storage import stored

# How many n-grams may be put last for being frequent.  This bounds what tasks
# hold; it doesn't change the result.
MOST_FREQUENT = 200_000
# Shingles looked at together when frequent ones are sought, and how often one
# must occur among them.
COUNTED_TOGETHER = 1_500_000
FREQUENT = 2
# Bits that mark the texts to be compared, and how many lie in one row.
MARKS, MARKS_IN_ROW = 1 << 26, 1 << 15

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A hash of every word: a stretch without ASCII white space, A-Z as a-z."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    inside = np.flatnonzero((data != 32) & ((data < 9) | (data > 13)))
    if not len(inside):
        return np.empty(0, np.uint64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(inside) > 1) + 1])
    lengths = np.diff(np.append(first, len(inside)))
    offset = np.arange(len(inside)) - np.repeat(first, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP))
    return _mixed(np.add.reduceat(_BYTES[data[inside]] * powers[offset], first))


def shingles(text: str | None, size: int) -> np.ndarray:
    """The distinct ``size``-word shingles as ascending hashes.

    A text of fewer words is one shingle; one without words has none.
    """
    words = word_hashes(text) if text else np.empty(0, np.uint64)
    width = min(size, len(words))
    if not width:
        return np.empty(0, np.int64)
    total = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        total = total * _STEP + words[i : len(words) - width + 1 + i]
    return np.unique(_mixed(total).view(np.int64))


def set_hash(found: np.ndarray) -> int:
    """A hash of a whole set, by which equal sets are recognised."""
    total = _mixed(_mixed(found.view(np.uint64) * _STEP)).sum(dtype=np.uint64)
    return int(_mixed(total[None] + np.uint64(len(found))).view(np.int64)[0])


def _least_overlap(a: Column, b: Column, percent: int) -> Column:
    """What sets of these sizes must have in common, at least, to link."""
    return F.ceil(percent * (a + b) / (100 + percent))


def _sizes_allow(a: Column, b: Column, percent: int) -> Column:
    """Whether sets of these sizes could link at all."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _first_length(n: Column, percent: int) -> Column:
    """How many first shingles a set of this size has, see ``_first``."""
    return n - F.ceil(percent * n / 100) + 1


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """A row for each document (size of its set, and a hash of the set as its
    ``node``), and rows for shingles that occur often among nearby documents."""

    def frequent(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(sets), return_counts=True)
        often = times >= FREQUENT
        rows = {"shingle": found[often], "times": times[often]}
        empty = pa.nulls(int(often.sum()), pa.int64())
        return pa.RecordBatch.from_pydict(dict.fromkeys(profile_names, empty) | rows)

    def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = [], 0
        for batch in batches:
            sizes, nodes = [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), size)
                sizes.append(len(found))
                nodes.append(set_hash(found))
                sets.append(found)
                held += len(found)
                if held > COUNTED_TOGETHER:
                    yield frequent(sets)
                    sets, held = [], 0
            empty = pa.nulls(len(sizes), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array(sizes, pa.int64()),
                    pa.array(nodes, pa.int64()),
                    empty,
                    empty,
                ],
                [*profile_names, "shingle", "times"],
            )
        if held:
            yield frequent(sets)

    profile_names = ["doc_id", "text_hash", "n", "node"]
    schema = "doc_id long, text_hash long, n long, node long, shingle long, times long"
    return docs.select("doc_id", "text", "text_hash").mapInArrow(profile, schema)


def _frequent_shingles(profiles: DataFrame) -> np.ndarray:
    counted = profiles.where("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("t"))
    top = counted.orderBy(F.desc("t"), "shingle").limit(MOST_FREQUENT).select("shingle")
    return np.sort(top.toArrow()["shingle"].to_numpy())


def _in_order(found: np.ndarray, late: np.ndarray) -> np.ndarray:
    """A set's shingles in the common order: by hash, those in ``late`` last."""
    if not len(late) or not len(found):
        return found
    at = np.searchsorted(late, found)
    is_late = late[np.minimum(at, len(late) - 1)] == found
    return np.concatenate([found[~is_late], found[is_late]])


def _first(n: int, percent: int) -> int:
    """How many shingles of a set, in any common order, must be looked at so
    that every set that overlaps it enough holds one of them."""
    return n - -(-percent * n // 100) + 1 if n else 0


def _first_shingles(docs: DataFrame, size: int, percent: int, last: np.ndarray) -> DataFrame:
    """(shingle, node, n) for those shingles of each set of which any set that
    overlaps it enough must hold one."""
    shared = docs.sparkSession.sparkContext.broadcast(last)

    def first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                chosen, counts, sizes, nodes = [], [], [], []
                for text in rows.column(0):
                    found = shingles(text.as_py(), size)
                    nodes.append(set_hash(found))
                    sizes.append(len(found))
                    length = _first(len(found), percent)
                    chosen.append(_in_order(found, late)[:length])
                    counts.append(len(chosen[-1]))
                yield pa.RecordBatch.from_pydict(
                    {
                        "shingle": np.concatenate(chosen),
                        "node": np.repeat(np.array(nodes, np.int64), counts),
                        "n": np.repeat(np.array(sizes, np.int32), counts),
                    }
                )

    return docs.select("text").mapInArrow(first, "shingle long, node long, n int")


def _around_hubs(entries: DataFrame) -> DataFrame:
    """For every shingle that several sets hold, its first set as ``hub`` and
    each other one as ``node``.  Reads sorted rows as a stream."""

    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = (None, 0, 0, 0)  # shingle; first node and its size; latest node
        for batch in batches:
            shingle, node, n = (c.to_numpy() for c in batch.columns)
            if not len(shingle):
                continue
            starts = np.concatenate([[shingle[0] != last[0]], shingle[1:] != shingle[:-1]])
            group = np.cumsum(starts)
            hubs = np.concatenate([[last[1]], node[starts]])[group]
            hub_sizes = np.concatenate([[last[2]], n[starts]])[group].astype(np.int32)
            new = np.concatenate([[node[0] != last[3]], node[1:] != node[:-1]]) | starts
            keep = new & (node != hubs)
            last = (shingle[-1], hubs[-1], hub_sizes[-1], node[-1])
            yield pa.RecordBatch.from_pydict(
                {
                    "shingle": shingle[keep],
                    "hub": hubs[keep],
                    "hub_n": hub_sizes[keep],
                    "node": node[keep],
                    "n": n[keep],
                }
            )

    ordered = entries.repartition("shingle").sortWithinPartitions("shingle", "node")
    schema = "shingle long, hub long, hub_n int, node long, n int"
    return ordered.mapInArrow(follow, schema)


def _of_both(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) with what ``rows`` hold for each of the two nodes.

    Only rows of nodes in pairs are moved.
    """
    names = rows.columns[1:]
    one = pairs.join(rows.toDF("a", *(f"{c}_a" for c in names)), "a")
    two = pairs.join(rows.toDF("b", *(f"{c}_b" for c in names)), "b")
    return one.join(two, ["a", "b"])


def _marked(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """All ``docs`` with the text of a ``chosen`` row, and few others.

    A table of bits, of one size however many are chosen, is held against the
    documents where they are, so that the texts of most others are never moved.
    """
    mark = F.pmod("text_hash", F.lit(MARKS))
    row, place = F.floor(mark / MARKS_IN_ROW).alias("marks_row"), (mark % MARKS_IN_ROW).alias("place")
    marks = chosen.select(row, place).groupBy("marks_row").agg(F.bitmap_construct_agg("place").alias("marks"))
    byte = F.expr("cast(conv(hex(substring(marks, cast(place div 8 as int) + 1, 1)), 16, 10) as int)")
    is_set = byte.bitwiseAND(F.expr("shiftleft(1, cast(place % 8 as int))")) != 0
    placed = docs.select("*", row, place).join(F.broadcast(marks), "marks_row")
    return placed.where(is_set).select(docs.columns)


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose whole sets overlap enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}

        def of(node: int, text: str) -> np.ndarray:
            if node not in known:
                if len(known) > 200:
                    known.clear()
                known[node] = shingles(text, size)
            return known[node]

        for batch in batches:
            keep = []
            for a, b, x, y in zip(*batch.columns, strict=True):
                one, two = of(a.as_py(), x.as_py()), of(b.as_py(), y.as_py())
                common = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * common >= percent * (len(one) + len(two) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_texts = _of_both(pairs, texts).select("a", "b", "text_a", "text_b")
    return with_texts.mapInArrow(compare, "a long, b long")


def link_documents(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Two documents link where ``percent`` of the union of their sets of
    ``size``-word shingles is common to both; ``component_id`` is the smallest
    ``doc_id`` that can be reached.  Documents without words link with
    nothing.  Repeated rows link with each other, and rows with one id but
    different texts are judged each by its own text.  Rows without an id are
    returned as they are, without a component.  An empty table gives an empty
    one, other columns are ignored, and texts count whole, however long.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    named = docs.where("doc_id is not null")
    profiles = stored(_profiles(docs, size), "profiles")
    rows = profiles.where("n is not null").select("doc_id", "text_hash", "n", "node")
    nodes = rows.where("n > 0 and doc_id is not null").groupBy("node")
    one = F.min(F.struct("doc_id", "text_hash")).alias("one")
    nodes = stored(nodes.agg(one).select("node", "one.*"), "nodes")
    last = _frequent_shingles(profiles)
    around = stored(
        _around_hubs(_first_shingles(named, size, percent, last)), "shared-shingles"
    )
    entries = around.select("shingle", "node", "n").union(
        around.select("shingle", "hub", "hub_n").distinct()
    )
    entries = stored(entries, "entries")
    centres = stored(_centres(entries, percent), "centres")
    home = centres.where("node <> centre").withColumn("home", F.lit(True))
    visits = _visits(entries, centres, percent).withColumn("home", F.lit(False))
    places = stored(home.unionByName(visits), "places")
    compared = places.select("node").union(places.select("centre")).distinct()
    chosen = compared.join(nodes, "node").select("doc_id", "text_hash", "node")
    texts = _marked(named, chosen).join(chosen, ["doc_id", "text_hash"])
    texts = texts.dropDuplicates(["doc_id", "text_hash"])
    texts = stored(texts.select("node", "text"), "texts")
    members = stored(_with_centres(places, texts, size, percent, last), "members")
    union = F.expr("n + centre_n - common")
    near = members.where(100 * F.col("common") >= percent * union).select("node", "centre")
    groups = stored(connected_components(near.toDF("a", "b")), "groups")
    pairs = stored(_within_blocks(members, groups, percent).distinct(), "pairs")
    found = _confirmed(pairs, texts, size, percent)
    links = groups.toDF("a", "b").union(found)
    components = nodes.join(connected_components(links), "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component")
    )
    smallest = components.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_node = components.join(smallest, "component").select("node", "component_id")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return rows.join(of_node, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), own.alias("component_id")
    )


def _centres(entries: DataFrame, percent: int) -> DataFrame:
    """``node``, ``n`` and its block's ``centre`` and ``centre_n`` for each set.

    Each shingle names the set with the largest share of first shingles in
    common with others, for every scale of sizes.  A set's centre is the one
    that most of its shingles name.  It may be the set itself.
    """
    shared = F.count("*") / _first_length(F.first("n"), percent)
    scale = F.floor(F.log("n") / F.log(F.lit(100 / percent)))
    shares = entries.groupBy("node").agg(shared.alias("share"))
    scored = entries.join(shares, "node").withColumn("scale", scale)
    candidate = F.struct("share", F.col("node").alias("centre"), F.col("n").alias("centre_n"))
    best = scored.groupBy("shingle", "scale").agg(F.max(candidate).alias("c"))
    scales = F.explode(F.sequence(F.col("scale") - 1, F.col("scale") + 1)).alias("scale")
    named = scored.drop("share").join(best.select("shingle", scales, "c.*"), ["shingle", "scale"])
    alike = _sizes_allow(F.col("n"), F.col("centre_n"), percent)
    named = named.where(alike | F.expr("node = centre"))
    votes = named.groupBy("node", "n", "centre", "centre_n", "share").agg(F.count("*").alias("k"))
    most = F.max(F.struct("k", "share", "centre", "centre_n")).alias("c")
    return votes.groupBy("node", "n").agg(most).select("node", "n", "c.centre", "c.centre_n")


def _visits(entries: DataFrame, centres: DataFrame, percent: int) -> DataFrame:
    """``node``, ``n``, ``centre`` and ``centre_n`` for each set and every larger
    block, not its own, of which it may link to a member.

    Its first shingles that any member has among its own are at least as many as
    it has in common with one member, so they bound the overlap with all of them.
    """
    members = centres.groupBy("centre", "centre_n").agg(F.count("*").alias("members"))
    block = F.struct("members", "centre", "centre_n").alias("block")
    rows = entries.join(
        centres.join(members, ["centre", "centre_n"]).select("node", block), "node"
    )
    hosts = rows.groupBy("shingle", F.col("block").alias("host")).agg(
        F.min("n").alias("smallest"), F.max("n").alias("largest")
    )
    n, smallest, largest = F.col("n"), F.col("smallest"), F.col("largest")
    met = rows.join(hosts, "shingle").where("block < host and node <> host.centre")
    met = met.where((100 * largest >= percent * n) & (100 * n >= percent * smallest))
    met = met.groupBy("node", "n", "host").agg(
        F.count("*").alias("k"), F.min("smallest").alias("smallest"), F.max("largest").alias("largest")
    )

    def may_link(size: Column) -> Column:
        later = F.greatest(size - _first_length(size, percent), n - _first_length(n, percent))
        return F.col("k") + later + 1 >= _least_overlap(size, n, percent)

    # The least is asked of the smallest or the largest member, give or take one for rounding.
    least = F.greatest(smallest, F.ceil(percent * n / 100))
    most = F.least(largest, F.floor(100 * n / percent))
    return met.where(may_link(least) | may_link(most)).select(
        "node", "n", "host.centre", "host.centre_n"
    )


def _with_centres(
    places: DataFrame, texts: DataFrame, size: int, percent: int, last: np.ndarray
) -> DataFrame:
    """Each set multiplied with the centres of its block and of those it visits.

    ``common`` is their overlap.  ``outside`` holds the set's first shingles
    among those that the centre lacks, ``beyond`` counts the rest of these, and
    ``inside`` continues the first shingles with those of the centre.
    """
    shared = texts.sparkSession.sparkContext.broadcast(last)

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest, of_centre = None, np.empty(0, np.int64)
        for batch in batches:
            common, outside, beyond, inside = [], [], [], []
            for centre, text, centre_text in zip(*batch.columns[4:], strict=True):
                if centre.as_py() != latest:
                    latest, of_centre = centre.as_py(), shingles(centre_text.as_py(), size)
                found = _in_order(shingles(text.as_py(), size), shared.value)
                within = np.isin(found, of_centre, assume_unique=True)
                length = _first(len(found), percent)
                lacking = found[~within]
                common.append(len(found) - len(lacking))
                outside.append(lacking[:length])
                beyond.append(len(lacking) - len(outside[-1]))
                inside.append(found[within][: length - len(outside[-1])])
            new = {
                "common": pa.array(common, pa.int64()),
                "outside": pa.array(outside, pa.list_(pa.int64())),
                "beyond": pa.array(beyond, pa.int64()),
                "inside": pa.array(inside, pa.list_(pa.int64())),
            }
            known = batch.select(["node", "n", "centre_n", "home", "centre"])
            yield pa.RecordBatch.from_arrays(
                [*known.columns, *new.values()], [*known.schema.names, *new]
            )

    of_centres = texts.toDF("centre", "centre_text").join(places, "centre", "left_semi")
    both = texts.join(places, "node").join(of_centres, "centre")
    both = both.select("node", "n", "centre_n", "home", "centre", "text", "centre_text")
    schema = (
        "node long, n int, centre_n int, home boolean, centre long, common long, "
        "outside array<long>, beyond long, inside array<long>"
    )
    return both.mapInArrow(multiply, schema)


def _grouped(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with ``g``, the group of linked sets to which ``node`` belongs so far."""
    return rows.join(groups.withColumnRenamed("component", "g"), "node", "left").withColumn(
        "g", F.coalesce("g", "node")
    )


def _paired(rows: DataFrame, keys: list[str], apart: str, columns: list[str]) -> DataFrame:
    """Rows ``x`` and ``y`` that agree in ``keys`` and differ in ``apart``, each pair once.

    The commonest value of ``apart`` under a key never meets itself, so a key
    that one group dominates costs no more than the rows outside this group.
    """
    counts = rows.groupBy(*keys, apart).agg(F.count("*").alias("k"))
    main = counts.groupBy(*keys).agg(
        F.max_by(apart, F.struct("k", apart)).alias("main"), F.count("*").alias("values")
    )
    mixed = rows.select(*keys, F.struct(*columns).alias("x")).join(
        main.where("values > 1").drop("values"), keys
    )
    others = mixed.where(f"x.{apart} <> main").select(*keys, F.col("x").alias("y"))
    once = f"x.{apart} <> y.{apart} and (x.{apart} = main or x.node < y.node) and x.g <> y.g"
    return mixed.join(others, keys).where(once)


def _ordered() -> list[Column]:
    return [F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")]


def _within_blocks(members: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of one block that may link, though not both link to its centre.

    Two visitors are not paired; they meet in the block of one of them.
    """
    x_n, y_n = F.col("x.n"), F.col("y.n")
    least = _least_overlap(x_n, y_n, percent)
    with_centre = F.least("x.common", "y.common")
    rows = _grouped(members, groups)
    columns = ["node", "n", "g", "home", "common", "beyond"]
    outside = rows.select("centre", *columns, F.explode("outside").alias("shingle"))
    pairs = _paired(outside, ["centre", "shingle"], "g", columns)
    allowed = F.expr("x.home or y.home") & _sizes_allow(x_n, y_n, percent)
    most = F.count("*") + F.first(F.greatest("x.beyond", "y.beyond") + with_centre)
    pairs = pairs.where(allowed).groupBy("centre", *_ordered()).agg(most.alias("most"), F.first(least).alias("least"))
    # Where a set is smaller than the centre, what two sets have in common with
    # it can suffice.  Only sets of such sizes are paired by its shingles.
    reach = F.floor(F.col("common") * (100 + percent) / percent) - F.col("n")
    rows = rows.withColumn("reach", reach)
    apart = F.when(F.expr("g <> centre_g"), F.col("reach"))
    rows = rows.join(groups.toDF("centre", "centre_g"), "centre", "left")
    rows = rows.withColumn("centre_g", F.coalesce("centre_g", "centre"))
    blocks = rows.groupBy("centre").agg(
        F.min("n").alias("smallest"), F.max(apart).alias("furthest")
    )
    small = rows.join(blocks, "centre").where(
        "n <= furthest or (g <> centre_g and reach >= smallest)"
    )
    inside = small.select("centre", *columns, F.explode("inside").alias("shingle"))
    more = _paired(inside, ["centre", "shingle"], "g", columns)
    more = more.where(allowed & (with_centre >= least))
    return pairs.where("most >= least").select("a", "b").union(more.select(*_ordered()))
