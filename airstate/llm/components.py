"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node in ``links`` (``a``, ``b``).

    ``component`` is the smallest node reachable.  Each round ties every
    node's neighbours to the smallest of them, first the larger neighbours
    and then the smaller ones, which keeps components whole and leaves each
    as one star after a few rounds.  Null nodes and links to oneself are
    ignored.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")),
        "edges",
    )
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        least = least.select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), "m").distinct()
        root = large.groupBy("a").agg(F.min("m").alias("root"))
        small = large.join(root, "a").select(F.col("m").alias("a"), F.col("root").alias("b"))
        edges = stored(small.union(root).where("a <> b").distinct(), "edges")
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
