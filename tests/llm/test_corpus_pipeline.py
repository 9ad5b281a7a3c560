"""The pipeline's stages on invented documents with nulls, repeated rows and clashing columns."""

import random
from collections import Counter

import corpus_pipeline as pipeline

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long,"
    " slot int, place int, score double, lang_pred string, kept boolean, node long"
)


def documents(spark):
    rng = random.Random(8)
    words = "the of and to in is was for that with as on at by from they people water house over".split()
    words += [f"{a}{b}ing" for a in "bcdfglmnprst" for b in ("and", "old", "est", "ear", "ind")]
    texts = [" ".join(rng.choices(words, k=rng.randint(90, 200))) for _ in range(40)]
    texts += texts[:3] + [None, "", "123", "too short"]
    rows = [(i, t, "en" if i % 4 else None, f"s{i % 3}", 1, 7, 8, 0.5, "mine", True, 9) for i, t in enumerate(texts)]
    rows += [(None, texts[5] + f" {i}", "en", None, 1, 7, 8, 0.5, "mine", True, 9) for i in range(3)]
    return spark.createDataFrame(rows, SCHEMA)


def test_stages_keep_rows_and_columns(spark):
    docs = documents(spark)
    before = {(r["doc_id"], r["text"]) for r in docs.collect()}
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.stored(stage(spark, docs, ""), name)
        found = docs.collect()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        assert {(r["slot"], r["place"], r["score"], r["lang_pred"], r["node"]) for r in found} == {(7, 8, 0.5, "mine", 9)}
        kept = {(r["doc_id"], r["text"]) for r in found}
        assert kept <= before and all(text for _, text in kept)
        if name != "mix":
            assert max(Counter((r["doc_id"], r["text"]) for r in found).values()) == 1
        else:
            assert kept == before
        before = kept
    assert len(before) == 43 and sum(doc_id is None for doc_id, _ in before) == 3
    assert pipeline.STAGES[-1][1](spark, docs, "").count() > 0


def test_stages_on_no_documents(spark):
    docs = documents(spark).where("false")
    for name, stage in pipeline.STAGES:
        docs = pipeline.stored(stage(spark, docs, ""), name)
        assert docs.count() == 0
