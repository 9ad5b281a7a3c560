"""Operators on texts against plain Python versions, on small made-up rows."""

import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from airstate.llm import language_mixture, ngram_join, quality_rules, source_mixing
from airstate.llm import token_counts, token_records, window_packing
from airstate.llm.storage import stored
from airstate.llm.tokens import TextEncoder, sentence_closers, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n long"
ODD = [None, "", " ", "\n\t", "one", "a b c d", "A b C d", "a  b c \n d", "<|endoftext|> it's 12 x²", "é" * 5000]


def made_up_texts(n=40, seed=3):
    """Invented texts, some of them near copies of others."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(n):
        if texts and rng.random() < 0.5:
            copy = rng.choice(texts).split()
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        else:
            texts.append(" ".join(rng.choices(words, k=rng.randint(40, 160))))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + made_up_texts()
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def linked_by_brute_force(rows):
    """Size of the shingle set and smallest linked id of every document."""
    sets = {}
    for r in rows:
        w = WORD.findall((r["text"] or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[r["doc_id"]] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_ngram_join_equals_brute_force(docs):
    found = ngram_join.link_documents(docs).collect()
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found}
    assert got == linked_by_brute_force(docs.collect())


def test_ngram_join_around_the_limit_of_large_groups(spark):
    """Invented families of texts: copies of copies, edited, cut and extended so
    that many pairs lie just above or below the limit."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(3000)]
    passage = rng.choices(words, k=30)
    texts = []
    for _ in range(5):
        family = [rng.choices(words, k=120) + passage]
        for _ in range(90):
            copy = list(family[0] if rng.random() < 0.7 else rng.choice(family))
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            cut = rng.randint(0, 25)
            copy = copy[cut:] if rng.random() < 0.5 else copy + rng.choices(words, k=cut)
            family.append(copy)
        texts += [" ".join(t) for t in family]
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = linked_by_brute_force(docs.collect())
    assert 20 < len({group for _, group in expected.values()}) < 400
    found = ngram_join.link_documents(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected


def test_sets_meet_a_large_block_once_and_not_each_member(spark):
    """Made-up sets: 300 near copies, and 5 others that share 15 of their first n-grams."""
    held = [(s, node, 100) for node in range(300) for s in range(20)]
    held += [(s, node, 100) for node in range(300, 305) for s in range(5, 25)]
    entries = spark.createDataFrame(held, "shingle long, node long, n int")
    blocks = [(node, 100, 0 if node < 300 else node, 100) for node in range(305)]
    centres = spark.createDataFrame(blocks, "node long, n int, centre long, centre_n int")
    visits = ngram_join._visits(entries, centres, 75).where("centre = 0")
    assert sorted(r["node"] for r in visits.collect()) == list(range(300, 305))


def test_texts_that_are_not_compared_stay_where_they_are(spark):
    docs = spark.range(20000).select(F.xxhash64("id").alias("text_hash"), "id")
    chosen = docs.where("id % 10 = 0")
    found = {r["id"] for r in ngram_join._marked(docs, chosen).collect()}
    assert found >= set(range(0, 20000, 10)) and len(found) < 2100


def test_ngram_join_tells_texts_of_one_id_apart(spark):
    one, other = (" ".join(f"{k}{i}" for i in range(60)) for k in "ab")
    rows = [(1, one), (1, other), (2, one + " end"), (3, other + " end"), (4, "alone"), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("x"))
    found = ngram_join.link_documents(docs).select("doc_id", "component_id").collect()
    expected = [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4), (None, None)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_quality_counts_equal_plain_python(docs):
    found = {r["doc_id"]: r for r in quality_rules.judge_quality(docs).collect()}
    assert len(found) == docs.count()
    for r in docs.collect():
        text = r["text"] or ""
        w = WORD.findall(text)
        often = Counter(zip(w, w[1:], w[2:]))
        repeated = {j for i in range(len(w) - 2) if often[tuple(w[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        got = found[r["doc_id"]]
        assert (got["n_words"], got["word_chars"], got["n_repeat_words"]) == (len(w), sum(map(len, w)), len(repeated))
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert got["n_dup_lines"] == len(lines) - len(set(lines))
        assert got["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert got["base_failed"] == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (got["base_failed"] and got["kept"])


@pytest.mark.parametrize("held", [300_000, 50, 0])
def test_encoder_and_token_counts_equal_the_library(docs, monkeypatch, held):
    monkeypatch.setattr(token_counts, "FREQUENT_WORDS", held)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = TextEncoder(tokenizer_file(name))
        for text in texts.values():
            assert encoder.encode(text).tolist() == encoder._library.encode(text, add_special_tokens=False).ids
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    found = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in found} == {
        i: (len(t.encode()), len(encoder.encode(t))) for i, t in texts.items()
    }


def test_the_library_is_loaded_only_for_texts_that_need_it():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = TextEncoder(tokenizer_file(name))
        encoder.encode("Plain text, with é and 12 numbers.\n")
        assert "_library" not in vars(encoder)
        encoder.encode("one <|endoftext|> two")
        assert "_library" in vars(encoder)


def test_sentence_closers_follow_the_vocabulary():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        closes = sentence_closers(tokenizer_file(name))
        library = TextEncoder(tokenizer_file(name))._library
        assert len(closes) == library.get_vocab_size()
        for token, i in library.get_vocab().items():
            assert closes[i] == token.removesuffix("</w>").endswith((".", "!", "?", "Ċ"))


def test_token_records_round_trip_and_damage(docs, scratch):
    path = tokenizer_file("word_bpe_49k.json")
    index = stored(token_records.write_token_records(docs, path, 2, scratch), "index")
    encoder, start = TextEncoder(path), 0
    read = token_records.read_token_records(token_records.with_starts(index), scratch)
    found = {r["doc_id"]: r for r in read.collect()}
    for r in docs.orderBy("doc_id").collect():
        ids = [*encoder.encode(r["text"]).tolist(), 2]
        got = found[r["doc_id"]]
        assert np.frombuffer(got["ids"], "<u4").tolist() == ids and got["start"] == start
        start += len(ids)
    record = bytearray(token_records.framed(b"data"))
    record[13] ^= 1
    with pytest.raises(ValueError):
        token_records.unframed(bytes(record))


def test_packing_holds_every_token_once(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    encoder = TextEncoder(path)
    pieces = window_packing.pack_documents(docs, path, 1, window=256).collect()
    for r in docs.collect():
        ids = np.append(encoder.encode(r["text"]), 1).astype("<u4")
        own = sorted((p for p in pieces if p["doc_id"] == r["doc_id"]), key=lambda p: p["start"])
        assert sum(p["length"] for p in own) == len(ids) == own[0]["doc_tokens"]
        for p in own:
            part = ids[p["start"] : p["start"] + p["length"]]
            assert zlib.crc32(part.tobytes()) == p["ids_crc32"]
    for _, group in itertools.groupby(sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])), lambda p: p["sequence_id"]):
        end = 0
        for p in group:
            assert p["offset"] == end
            end += p["length"]
        assert end <= 256


def test_cuts_are_the_cheapest():
    ends, costs = np.array([3, 5, 8, 9, 14, 16]), np.array([0.0, 4, 0, 7, 1, 0])
    options = []
    for n in range(len(ends)):
        for chosen in itertools.combinations(range(len(ends) - 1), n):
            at = [0, *ends[list(chosen)], 16]
            if max(np.diff(at)) <= 8:
                options.append(sum(8 - np.diff(at)) + sum(costs[list(chosen)]))
    at = [0, *window_packing.choose_cuts(ends, costs, 8)]
    assert sum(8 - np.diff(at)) + sum(costs[np.isin(ends, at)]) == min(options)


def test_schedule_stays_within_one_block():
    slots = source_mixing.whole_shares({"a": 0.5, "b": 0.3, None: 0.1, "c": 0.1}, 97)
    seen = Counter()
    for t, (source, i) in enumerate(source_mixing.one_period(slots), 1):
        assert i == seen[source]
        seen[source] += 1
        assert all(abs(seen[s] - t * n / 97) < 1 for s, n in slots.items())
    assert seen == slots


def test_mix_uses_every_document(docs):
    weights = source_mixing.tempered_weights(source_mixing.source_sizes(docs))
    mixed = source_mixing.mix_sources(docs, weights)
    assert mixed.select("doc_id").distinct().count() == docs.count()


def test_schedule_of_the_mix_needs_no_python_workers(docs):
    weights = source_mixing.tempered_weights(source_mixing.source_sizes(docs))
    plan = source_mixing.mix_sources(docs, weights)._jdf.queryExecution().executedPlan().toString()
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan


def test_languages_of_held_out_and_odd_texts(spark):
    rng = random.Random(1)
    words = {"x": ["the", "thing", "that"], "y": ["ein", "schön", "und"]}
    rows = [(" ".join(rng.choices(words[k], k=80)), k) for k in "xy" * 30]
    model = language_mixture.fit(spark.createDataFrame(rows[:40], "text string, lang string"))
    tested = spark.createDataFrame([*rows[40:], (None, "und"), ("12 !", "und")], "text string, lang string")
    assert language_mixture.predict(tested, model).where("lang <> lang_pred").count() == 0


def test_every_language_is_learned(spark):
    rows = [(chr(0x4E00 + i) * 20, f"l{i:03}") for i in range(130)]
    model = language_mixture.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert model[0] == [lang for _, lang in rows]


def test_weights_hold_to_the_end_of_the_mix(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "BLOCK_BYTES", 10)
    sizes = {"large": 200, **{f"s{i}": 40 for i in range(19)}}
    rows = [(f"{s}-{i}", "x" * 10, s) for s, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id string, text string, source string")
    weights = source_mixing.tempered_weights({s: 10 * n for s, n in sizes.items()})
    found = source_mixing.mix_sources(table, weights).collect()
    assert len({r["doc_id"] for r in found}) == len(rows)
    counts = Counter(r["source"] for r in found)
    for source, weight in weights.items():
        assert abs(counts[source] - len(found) * weight / sum(weights.values())) < 2


def test_junk_does_not_widen_its_own_fence(spark):
    """Invented words; every eighth text of source b is deliberately corrupted."""
    rng = random.Random(4)
    rows = []
    for i in range(480):
        words = [f"w{rng.randrange(9000)}" for _ in range(80)]
        junk = i % 16 == 1
        rows.append((i, " ".join(w + "###$$$" * junk for w in words), "en", "ab"[i % 2]))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = quality_rules.judge_quality(table).where("not kept").collect()
    assert {r["doc_id"] for r in found} == set(range(1, 480, 16))


def test_a_text_is_judged_by_what_is_usual_in_its_source(spark):
    """Invented words; source a is full of symbols, source b has hardly any."""
    rng = random.Random(5)

    def text(symbols):
        marked = set(rng.sample(range(80), symbols))
        return " ".join(f"w{rng.randrange(9000)}" + "$" * (i in marked) for i in range(80))

    rows = [(i, text(rng.randint(20, 40) if i % 2 else rng.randint(0, 3)), "en", "ba"[i % 2]) for i in range(2000)]
    same = text(40)
    rows += [(5000, same, "en", "a"), (5001, same, "en", "b")]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    rejected = judged.where("not kept").select("doc_id", "unusual").collect()
    assert [tuple(r) for r in rejected] == [(5001, ["symbol_rate"])]


def test_fences_change_smoothly_with_group_size(spark):
    sizes = {"a": 199, "b": 200, "c": 2000}
    rows = [
        ("en", s, False, 0.0, 0.0, 0.0, 6.0 if s == "c" else 4 + 4 * i / n)
        for s, n in sizes.items() for i in range(n)
    ]
    names = ", ".join(f"{c} double" for c in quality_rules.RATES)
    measured = spark.createDataFrame(rows, f"lang string, source string, base_failed boolean, {names}")
    upper = {r["source"]: r["word_length_fence"]["upper"] for r in quality_rules.fences(measured).collect()}
    assert abs(upper["a"] - upper["b"]) < 0.3 and upper["b"] > upper["c"] + 1


def test_empty_tables(docs):
    none = docs.where(F.lit(False))
    path = tokenizer_file("byte_bpe_50k.json")
    assert ngram_join.link_documents(none).count() == 0
    assert quality_rules.judge_quality(none).count() == 0
    assert token_counts.count_tokens(none, path).count() == 0
    assert window_packing.pack_documents(none, path, 1).count() == 0
    assert language_mixture.predict(none, language_mixture.fit(none)).count() == 0


def test_tiny_sources_are_not_repeated_beyond_their_weight(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "BLOCK_BYTES", 10)
    rows = [(i, "x" * 10, "big") for i in range(30_000)] + [(-1, "y" * 10, "tiny"), (-2, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {"big": 30_000.0, "tiny": 1.2, None: 0.1}
    found = source_mixing.mix_sources(table, weights).groupBy("source").count().collect()
    counts = dict(map(tuple, found))
    # The null source's one block sets the length: 300,000 slots.
    assert counts[None] == 1 and abs(counts["tiny"] - 12) <= 1 and abs(counts["big"] - 300_000) <= 30
    assert source_mixing.mix_sources(table, {}).count() == 0
    assert source_mixing.mix_sources(table.where("false"), weights).count() == 0


def test_more_sources_than_a_period_has_slots(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "PERIOD", 50)
    rows = [(i, "x", f"s{i}") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = source_mixing.mix_sources(table, {s: 1.0 for _, _, s in rows}).collect()
    assert len(found) == len({r["doc_id"] for r in found}) == 200
