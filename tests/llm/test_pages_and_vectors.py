"""Pages, archives and vectors on small made-up rows."""

import hashlib
import random
from base64 import b32encode

import numpy as np
import pytest

from airstate.llm import capture_archives, host_trust, token_records, vector_neighbours
from airstate.llm.storage import stored


def test_merge_runs_sorts():
    rng = random.Random(5)
    for n in range(9):
        runs = [sorted(rng.choices(range(50), k=rng.randint(0, 12))) for _ in range(n)]
        assert list(capture_archives.merge_runs(runs)) == sorted(x for r in runs for x in r)


def test_archives_round_trip(spark, scratch):
    rows = [(5, "http://b.org/x", "same", 3), (2, "http://a.b.org/", "same", 2), (7, None, None, None), (8, "x", "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, captured long")
    index = stored(capture_archives.write_archives(pages, scratch), "index")
    found = {r["page_id"]: r for r in capture_archives.read_archives(index, scratch).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {
        2: ("response", None), 5: ("revisit", 2), 7: ("response", None), 8: ("revisit", 7)
    }
    assert found[5]["payload_digest"] == b32encode(hashlib.sha1(b"same").digest()).decode()
    order = [r["url_key"] for r in sorted(found.values(), key=lambda r: r["place"])]
    assert order == sorted(order)


def test_rules_and_links_judge_pages(spark):
    rules = [("org", "/", "allow"), ("bad.com", "/", "block")]
    rows = [
        (1, "http://a.org/", "<a href='http://good.net/'>"), (2, "http://good.net/x", ""),
        (3, "HTTP://Bad.com/q", ""), (4, "http://fan.net/", '<a href="//bad.com/">'), (5, None, None), (6, "http://a.org", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in host_trust.judge_pages(pages, rules).collect()}
    assert found == {
        1: ("org/", "allow"), 2: (None, "allow"), 3: ("bad.com/", "block"), 4: (None, "block"), 5: (None, "allow"), 6: (None, "allow")
    }


def test_vectors_link_as_by_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 16))
    v = np.concatenate([base, base[:20] + 0.05 * rng.standard_normal((20, 16)), base[:3]])
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    rows += [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = {r["vec_id"]: r["n_links"] for r in vector_neighbours.link_vectors(table).collect()}
    assert found == dict(enumerate(links.tolist())) | dict.fromkeys(range(100, 104), 0)


def test_groups_of_copies_link_with_each_other(spark):
    far = np.eye(8)[2:].tolist()
    rows = [[1.0, 0.0] + [0.0] * 6] * 100 + [[0.93, (1 - 0.93**2) ** 0.5] + [0.0] * 6] * 100 + far
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_neighbours.link_vectors(table).collect()}
    assert found == {i: (199, 0) if i < 200 else (0, i) for i in range(206)}


def test_large_group_does_not_hide_missing_pairs(spark, monkeypatch):
    v = np.eye(21)[[0] * 200 + [1 + i // 2 for i in range(40)]]
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    first = vector_neighbours._first_pairs
    monkeypatch.setattr(vector_neighbours, "_first_pairs", lambda *a: first(*a).where("a < 200 and b < 200"))
    monkeypatch.setattr(vector_neighbours, "MOST_MEETINGS", 2)
    found = {r["vec_id"]: r["n_links"] for r in vector_neighbours.link_vectors(table).collect()}
    assert found == {i: 199 if i < 200 else 1 for i in range(240)}


def test_archives_take_any_id_time_and_address(spark, scratch):
    big = 2**62
    rows = [(big, "HTTP://A.B/x#y", "p", big), (big + 1, "http://a.b?q", "p", -5), (3, "://", None, 9), (None, "u", "v", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, captured long")
    index = stored(capture_archives.write_archives(pages, scratch), "index")
    found = capture_archives.read_archives(index, scratch).orderBy("place").collect()
    assert [(r["page_id"], r["url_key"]) for r in found] == [(3, ":)//"), (big, "b,a)/x"), (big + 1, "b,a)?q")]


def test_archives_and_pages_of_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string, captured long")
    index = stored(capture_archives.write_archives(none, scratch), "index")
    assert capture_archives.read_archives(index, scratch).count() == 0
    assert host_trust.judge_pages(none, []).count() == 0


def test_object_store_addresses(spark):
    # Invented credentials.
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    settings = {"access.key": "me", "secret.key": "a/b+c", "endpoint": "http://store:9000", "endpoint.region": "here"}
    for name, value in settings.items():
        hadoop.set(f"fs.s3a.{name}", value)
    address = token_records.arrow_address(spark, "s3a://lake/x/y")
    for name in settings:
        hadoop.unset(f"fs.s3a.{name}")
    assert address == "s3://me:a%2Fb%2Bc@lake/x/y?endpoint_override=store%3A9000&scheme=http&region=here"
    system, path = token_records.file_system(address)
    assert (system.type_name, path) == ("s3", "lake/x/y")
    assert token_records.arrow_address(spark, "/x/y") == "file:///x/y"


def test_distrust_reaches_back_along_a_chain(spark):
    """Twenty invented hosts, each linking to the next; only the last one is blocked."""
    rows = [(i, f"http://h{i}.net/", f"<a href='http://h{i + 1}.net/'>") for i in range(20)] + [(20, "http://h20.net/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r for r in host_trust.judge_pages(pages, [("h20.net", "/", "block")]).collect()}
    for i in range(21):
        assert found[i]["distrust"] == pytest.approx(0.15 * 0.85 ** (20 - i))
        assert found[i]["verdict"] == "block"
