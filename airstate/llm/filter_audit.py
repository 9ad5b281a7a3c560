"""What each filter removes, in every order in which filters could run.

Filters overlap: one document can fail several, and then the one that runs
first gets the blame.  A table of how many documents fail which filters holds
all there is to know about that.  It has two cells per filter and axis, however
large the corpus is, so every order is read off it without touching a document
again.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
# A filter looks at the documents that pass or fail it, or doesn't ask.
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
TALLIES = ["documents", "good", "toxic"]
AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long,"
    " unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(docs: DataFrame) -> DataFrame:
    """Which of five common filters each row of ``docs`` (doc_id, text, lang) fails.

    Returns doc_id, ``part`` (the language, empty where it is null) and a boolean
    for each filter, true where the document fails:

    * ``A``: fewer than 100 words
    * ``B``: under 80 % of the words differ from each other
    * ``C``: over 10 % of the characters are capitals from A to Z
    * ``D``: holds a symbol of markup or code
    * ``E``: has the same text as a document with a smaller id

    A null text counts as an empty one.  Texts of any length are read whole.  A
    row without an id is never a copy, and rows that repeat an id and its text
    don't make each other copies.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split("text", SPACE), "")
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    judged = texts.withColumn(
        "n", F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    ).select(
        "doc_id",
        "part",
        (F.col("n.all") < 100).alias("A"),
        (100 * F.col("n.distinct").cast("long") < 80 * F.col("n.all").cast("long")).alias("B"),
        (100 * capitals.cast("long") > 10 * F.length("text").cast("long")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
        F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
    )
    judged = stored(judged, "judged")
    # Joining on the id too spreads the copies of one text over all tasks.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    first = first.select("first_id", F.col("digest").alias("first_digest"))
    is_first = (judged["doc_id"] == first["first_id"]) & (judged["digest"] == first["first_digest"])
    copy = F.col("first_id").isNull() & F.col("doc_id").isNotNull()
    return judged.join(first, is_first, "left").select("doc_id", "part", *"ABCD", copy.alias("E"))


def _labelled(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """``failures`` with ``good`` and ``toxic`` from ``labels`` (doc_id, quality, toxic)."""
    known = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    joined = failures.join(known, failures["doc_id"] == known["labelled_id"], "left")
    return joined.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})


def audit_orders(part: str, counts: np.ndarray, filters: Sequence[str]) -> pd.DataFrame:
    """One part's row for every order and step.

    ``counts`` has an axis for the tallies, then one for each filter with
    the documents that pass at 0 and those that fail at 1.
    """
    n = len(filters)
    orders = [list(order) for order in permutations(range(n))]

    def tally(choices: list[list[tuple[int, int]]]) -> np.ndarray:
        chosen = np.array(choices, np.int64)
        operands = [counts, [0, *range(2, n + 2)]]
        for axis in range(n):
            operands += [chosen[:, axis], [1, axis + 2]]
        return np.einsum(*operands, [1, 0], optimize="greedy")

    def step_choice(order: list[int], step: int, now: tuple[int, int]) -> list[tuple[int, int]]:
        choice = [ALL] * n
        for i in order[:step]:
            choice[i] = PASS
        choice[order[step]] = now
        return choice

    steps = [(order, step) for order in orders for step in range(n)]
    at = np.array([order[step] for order, step in steps])
    kept = tally([step_choice(order, step, PASS) for order, step in steps])[:, 0]
    lost = tally([step_choice(order, step, FAIL) for order, step in steps])
    failing = tally([[FAIL if i == j else ALL for j in range(n)] for i in range(n)])[:, 0]
    alone = tally([[FAIL if i == j else PASS for j in range(n)] for i in range(n)])[:, 0]
    shapley = np.zeros(n, np.int64)
    np.add.at(shapley, at, lost[:, 0])
    return pd.DataFrame(
        {
            "part": part,
            "filter_order": ["".join(filters[i] for i in order) for order, _ in steps],
            "step": np.array([step + 1 for _, step in steps], np.int32),
            "kept": kept,
            "removed": lost[:, 0],
            "redundant": failing[at] - lost[:, 0],
            "unique_fails": alone[at],
            "good_lost": lost[:, 1],
            "toxic_lost": lost[:, 2],
            "shapley": shapley[at],
        }
    )


def audit_filters(failures: DataFrame, labels: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What every step of every order of ``filters`` does to each part.

    ``failures`` has doc_id, part and a boolean column per filter, named by one
    letter and true where the document fails (null counts as passing).
    ``labels`` has doc_id, quality and toxic; of repeated labels any 1 counts.

    Returns one row per part, order and step (from 1), zeros included: documents
    ``kept`` after the step, ``removed`` in it, ``redundant`` (fail its
    filter but were removed earlier), ``unique_fails`` (fail only its filter),
    ``good_lost`` and ``toxic_lost`` (removed, with that label) and ``shapley``:
    what its filter removes, summed over all orders.  Divided by their number
    that is the filter's fair share.  An empty table gives no rows.

    Only the counts, at most four per combination of failures, reach the tasks
    that work out the orders, whose number is the factorial of the filters'.
    """
    if factorial(len(filters)) > 50_000:
        raise ValueError(f"too many orders of {len(filters)} filters")
    fails = [F.coalesce(c, F.lit(False)).cast("int").alias(f"fails_{i}") for i, c in enumerate(filters)]
    keys = [f"fails_{i}" for i in range(len(filters))]
    counted = (
        _labelled(failures, labels)
        .select("part", "good", "toxic", *fails)
        .groupBy("part", *keys)
        .agg(
            F.count("*").alias("documents"),
            F.count_if("good").alias("good"),
            F.count_if("toxic").alias("toxic"),
        )
    )

    def audit(cells: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((len(TALLIES),) + (2,) * len(filters), np.int64)
        at = tuple(cells[k].to_numpy() for k in keys)
        for i, tally in enumerate(TALLIES):
            counts[(i, *at)] = cells[tally].to_numpy()
        return audit_orders(cells["part"].iloc[0], counts, filters)

    return counted.groupBy("part").applyInPandas(audit, AUDIT_SCHEMA)
