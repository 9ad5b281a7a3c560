"""Phrase mining, sharding and the filter audit against plain Python versions."""

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from airstate.llm import filter_audit, group_sharding, phrase_mining

# Column names that the operators use themselves must not disturb them.
SCHEMA = "doc_id long, text string, lang string, n long, phrase string, shard int, part string, digest string"
LOWER = {c: c + 32 for c in range(65, 91)}


def invented_texts(count=60, seed=5):
    """Invented texts of few words, so that phrases repeat."""
    rng = random.Random(seed)
    words = ["Big", "apple", "pie", "é", "ÀB", "the", "#x", "of|y", "GO", "now", "a"] + [f"w{i}" for i in range(150)]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", ";\r\n"]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(1, 300))) for _ in range(count)]
    return texts + texts[:20] + [" ".join(["spam"] * 3000), "Big apple pie " * 500]


@pytest.fixture(scope="module")
def docs(spark):
    odd = [None, "", " \t", "...", "one", "two words", "end.", "x" * 70 + " y", "x" * 70 + " y"]
    langs = ["en", "de", None, "", "en"]
    rows = [(i, t, langs[i % 5], i, "p", 1, "q", "d") for i, t in enumerate(odd + invented_texts())]
    return spark.createDataFrame(rows + rows[-5:-3], SCHEMA)


def plain_phrases(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for r in rows:
        lang = "und" if r["lang"] is None else r["lang"]
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (r["text"] or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for m in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + m]) for i in range(len(words) - m + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for p in set(often) - inside:
            a = f[p]
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_equal_plain_counts(docs, top):
    want = plain_phrases(docs.collect(), 3, top)
    found = phrase_mining.mine_phrases(docs, least=3, top=top).collect()
    assert len(want) > 20
    assert sorted(map(tuple, found)) == want


def test_best_fit_takes_the_tightest_shard():
    rng = random.Random(1)
    for _ in range(50):
        sizes = sorted((rng.randint(1, 40) for _ in range(rng.randint(0, 60))), reverse=True)
        rooms, want = [], []
        for size in sizes:
            fitting = [(room, i) for i, room in enumerate(rooms) if room >= size]
            if not fitting:
                fitting = [(50, len(rooms))]
                rooms.append(50)
            _, shard = min(fitting)
            rooms[shard] -= size
            want.append(shard)
        assert group_sharding.best_fit_decreasing(sizes, 50) == want


def test_shards_are_even_and_keep_copies_together(docs):
    texts = Counter((r["doc_id"], r["text"] or "") for r in docs.collect())
    found = group_sharding.shard_documents(docs, 4).collect()
    by_id = {doc_id: text for doc_id, text in texts}
    assert Counter((r["doc_id"], by_id[r["doc_id"]]) for r in found) == texts
    shard_of, slots, sizes = {}, defaultdict(list), Counter()
    for r in found:
        text = by_id[r["doc_id"]]
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        assert shard_of.setdefault(text, r["shard"]) == r["shard"]
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) == set(range(4))
    assert max(sizes.values()) - min(sizes.values()) < 0.05 * sum(sizes.values()) / 4


def test_a_text_beyond_an_even_share_gets_its_own_shard(spark):
    rows = [(i, "same text " * 20) for i in range(50)] + [(100 + i, f"text {i} " * 10) for i in range(60)]
    found = group_sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    sizes, alone = Counter(), {r["shard"] for r in found if r["doc_id"] < 100}
    for r in found:
        sizes[r["shard"]] += r["size"]
    assert len(alone) == 1 and not alone & {r["shard"] for r in found if r["doc_id"] >= 100}
    others = [n for shard, n in sizes.items() if shard not in alone]
    assert len(others) == 3 and max(others) - min(others) < 100


def plain_failures(rows):
    first = {}
    for r in rows:
        text = r["text"] or ""
        first[text] = min(first.get(text, r["doc_id"]), r["doc_id"])
    for r in rows:
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield r, {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < r["doc_id"],
        }


def test_audit_equals_running_the_filters(spark, docs):
    # Invented labels; document 12 has two that differ.
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 90, 2)] + [(12, 1, 1), (13, None, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(filter_audit.text_failures(docs), labels, "ABCDE").collect()
    judged = defaultdict(list)
    for r, fails in plain_failures(docs.collect()):
        judged[r["lang"] or ""].append((r["doc_id"], fails))
    want, shares = {}, Counter()
    for part, members in judged.items():
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                removed = [d for d, fails in left if fails[name]]
                left = [(d, fails) for d, fails in left if not fails[name]]
                failing = [fails for _, fails in members if fails[name]]
                shares[part, name] += len(removed)
                want[part, order, step] = [
                    len(left),
                    len(removed),
                    len(failing) - len(removed),
                    sum(sum(fails.values()) == 1 for fails in failing),
                    sum(d in good for d in removed),
                    sum(d in toxic for d in removed),
                ]
    for (part, order, step), row in want.items():
        row.append(shares[part, order[step - 1]])
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == want
    assert len(found) == len(want)


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert phrase_mining.mine_phrases(none).count() == 0
    assert group_sharding.shard_documents(none, 8).count() == 0
    assert filter_audit.audit_filters(filter_audit.text_failures(none), labels, "ABCDE").count() == 0
