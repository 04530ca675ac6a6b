"""Archives, URL verdicts, neighbours, quality network and language model on small rows."""

from __future__ import annotations

import collections
import gzip
import hashlib
import io
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm.batches import ROW
from shoplens.llm.jobs import judged_urls
from shoplens.llm.language_model import fit_words, score_texts, word_gain
from shoplens.llm.neighbours import nearest_neighbours
from shoplens.llm.quality_network import score_quality
from shoplens.llm.url_filter import judge_urls, rule_table, spread_trust
from shoplens.llm.warc import assemble_captures, parse_records, read_archive, resolve_revisits, write_archive
from shoplens.session import scratch_path
from tests.llm.corpus import documents, prose


def test_archive_round_trip(spark):
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 80
    rows = [(1, "http://a/1", big), (2, "http://a/2", big), (3, None, big), (4, "x\ny", "small"), (5, "u", "small"), (6, "u", None), (None, "n", big), (7, "v", "")]
    path = scratch_path(spark, "test-archive")
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), path)
    captures = assemble_captures(read_archive(spark, path))
    assert captures.filter("request is null or response is null or metadata is null").isEmpty() and captures.count() == len(rows)
    payload = {r["metadata"]["page_id"]: bytes(r["response"]["payload"]).decode() for r in captures.collect() if r["response"]["record_type"] == "response"}
    assert payload == {3: big, 4: "small", 5: "small", 6: "", 7: ""}
    expected = {
        (k, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), "revisit" if h == big and k != 3 else "response", 3 if h == big and k != 3 else None)
        for k, _, h in rows
    }
    assert {tuple(r) for r in resolve_revisits(captures).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()} == expected


def test_archives_of_separately_compressed_records_are_read():
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    file = gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(record) * 3))
    assert [content for _, content in parse_records(io.BufferedReader(file))] == [b"abc"] * 3


def test_url_rules_and_link_graph(spark):
    rules = rule_table(spark, {"org/": "allow", "good.org/bad": "block", "evil.com/": "block"})
    rows = [
        (1, "http://x.GOOD.org/bad/1?q=/z", ""), (2, "https://good.org/fine#/bad", ""), (3, "http://evil.com/", ""), (4, None, ""), (5, "no host", None),
        (6, "http://farm.net/a", '<a href="http://evil.com/x">x</a>'), (7, "http://blog.net?x", '<a href="http://good.org/">x</a> <a href="/own">y</a>'),
    ]
    judged = {r[ROW]["page_id"]: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert {k: (r["rule"], r["verdict"]) for k, r in judged.items()} == {
        1: ("good.org/bad", "block"), 2: ("org/", "allow"), 3: ("evil.com/", "block"), 4: (None, "allow"), 5: (None, "allow"),
        6: (None, "block"), 7: (None, "allow"),
    }
    assert (judged[1]["host"], judged[1]["path"], judged[7]["path"]) == ("x.good.org", "/bad/1", "")


def test_longer_url_rules_narrow_the_general_ones(spark, tmp_path):
    expected = {
        "http://www.Example.org/en/12": ("example.org/en/1", "block"), "http://example.org/es/1": ("example.org/es/", "block"),
        "http://example.org/en/2": ("org/", "allow"), "http://a.com/fr/1": ("com/fr/", "allow"), "http://a.com/de/1": ("com/de/", "block"),
    }
    rows = [(i, url, "") for i, url in enumerate(expected)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    judged = {r["page_id"]: (r["rule"], r["verdict"]) for r in judged_urls(spark, str(tmp_path)).collect()}
    assert judged == dict(enumerate(expected.values()))


def test_url_filter_keeps_clashing_columns_and_repeated_rows(spark):
    rules = rule_table(spark, {"a.org/x": "allow", "a.org/y": "block", "b.a.org/": "block", "a.org/xyz": "block"})
    rows = [(1, "http://a.org/xyz", None, "own", "own", 7), (1, "http://a.org/xyz", None, "own", "own", 7), (2, "http://b.a.org/x", "", None, "own", 8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, rule string, rules string, host int")
    judged = judge_urls(pages, rules)
    assert [(r["rule"], r["verdict"], r[ROW]["rule"], r[ROW]["rules"], r[ROW]["host"]) for r in judged.orderBy(f"{ROW}.page_id").collect()] == [
        ("a.org/xyz", "block", "own", "own", 7), ("a.org/xyz", "block", "own", "own", 7), ("b.a.org/", "block", None, "own", 8),
    ]
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_verdicts_by_links_depend_only_on_where_a_host_leads(spark):
    rules = rule_table(spark, {"evil.com/": "block", "mixed.org/ads": "block", "mixed.org/spam": "block", "fair.org/ads": "block"})
    to = '<a href="http://{}/">x</a>'.format
    rows = [
        ("http://evil.com/", ""), ("http://mixed.org/ads", ""), ("http://mixed.org/spam", ""), ("http://mixed.org/other", ""),
        ("http://fair.org/ads", ""), ("http://fair.org/a", ""), ("http://fair.org/b", ""),
    ]
    farms = [(f"http://farm{i}.net/", to("evil.com")) for i in range(5)]
    most = [("http://list.net/", to("evil.com") + to("one.net") + to("two.net"))]

    def blocked(pages):
        judged = judge_urls(spark.createDataFrame(pages, "url string, html string"), rules)
        return {r[ROW]["url"] for r in judged.filter("verdict = 'block' and rule is null").collect()}

    assert blocked(rows) == {"http://mixed.org/other"}
    assert blocked([*rows, ("http://one.net/", to("two.net"))]) == {"http://mixed.org/other"}
    assert blocked(rows + farms + most) == {"http://mixed.org/other", *(url for url, _ in farms)}


def test_trust_equals_a_dense_power_iteration(spark):
    links = {("a", "b"): 2, ("b", "c"): 1, ("c", "a"): 1, ("a", "d"): 1}
    names = "abcd"
    move = np.zeros((4, 4))
    for (s, t), n in links.items():
        move[names.index(t), names.index(s)] = n
    move /= np.maximum(move.sum(axis=0), 1e-9)
    trust, distrust = np.array([0.5, 0, 0, 0]), np.array([0.25, 0, 0, 1.0])
    expected = []
    for step, seed in ((move, trust), (move.T * (1 - trust - distrust)[:, None], distrust)):
        score = seed
        for _ in range(12):
            score = seed + 0.85 * step @ score
        expected.append(score)
    seeds = spark.createDataFrame([("a", 0.5, 0.25), ("d", 0.0, 1.0)], "host string, trust double, distrust double")
    table = spark.createDataFrame([(s, t, n) for (s, t), n in links.items()], "source string, target string, links long")
    found = {r["host"]: r for r in spread_trust(seeds, table, steps=12).collect()}
    for i, name in enumerate(names):
        assert abs(found[name]["trust"] - expected[0][i]) < 1e-9 and abs(found[name]["distrust"] - expected[1][i]) < 1e-9


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    vectors = (centres[rng.integers(0, 20, 1500)] + 0.5 * rng.normal(size=(1500, 16))).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (None, [1.0] * 16), (9004, [1.0, 2.0]), (9020, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for r in nearest_neighbours(table, table.filter("vec_id % 20 = 0"), count=10).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    exact = vectors.astype(np.float64)
    hits = 0
    for q in range(0, 1500, 20):
        score = exact @ exact[q]
        order = [i for i in np.lexsort((np.arange(1500), -score.round(9))) if i != q][:10]
        assert len(found[q]) == 10 and all(abs(s - score[i]) < 1e-9 for i, s in found[q])
        hits += len(set(order) & {i for i, _ in found[q]})
    assert hits >= 0.9 * 750 and set(found) == set(range(0, 1500, 20))
    assert nearest_neighbours(table.limit(0), table.filter("vec_id % 20 = 0")).isEmpty() and nearest_neighbours(table, table.limit(0)).isEmpty()


def test_quality_network_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, 80) if i % 3 else prose(rng, 40).upper().replace(" ", "!! ")) for i in range(900)]
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(None, 1), (7, None)], "doc_id long, label int")
    scores = {r[ROW]["doc_id"]: r["score"] for r in score_quality(docs, labels, most=200).collect()}
    assert sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(600, 900)) >= 290
    assert scores[5000] == scores[5001] and 0 <= scores[5000] <= 1


def test_language_model_counts_exactly_and_beats_word_counts(spark):
    rng = random.Random(2)
    tongues = [[prose(rng, 1) + end for _ in range(60)] for end in ("x", "y")]
    rows = [(i, " ".join(rng.choices(tongues[i % 2], k=60))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "unseen Words")], "doc_id long, text string")
    tokens = {i: [*(t or "").lower().split(), ""] for i, t in [*rows, (1000, None), (1001, "unseen Words")]}
    count = collections.Counter(w for i, own in tokens.items() if i < 300 for w in own)
    total = sum(count.values())
    scored = score_texts(docs, F.col("doc_id") < 300).collect()
    for r in scored:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(count[w] > 0 for w in own), total)
        assert abs(r["base_score"] - base) < 1e-6
    held = [r for r in scored if 300 <= r["doc_id"] < 400]
    assert sum(r["score"] for r in held) > 0.95 * sum(r["base_score"] for r in held)
    assert score_texts(documents(spark), F.lit(True)).count() == documents(spark).count()
    # Many small parts count alike and still beat word counts; "a" follows itself in more tokens than a part should hold.
    same = spark.createDataFrame([*rows, (2000, "a " * 20000)], "doc_id long, text string")
    parted = score_texts(same, F.col("doc_id") < 300, part_tokens=1 << 11).filter("doc_id between 300 and 399").collect()
    assert {r["doc_id"]: r["base_score"] for r in parted} == pytest.approx({r["doc_id"]: r["base_score"] for r in held})
    assert sum(r["score"] for r in parted) > sum(r["base_score"] for r in parted)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_words_after_a_history_have_probabilities_that_sum_to_one():
    rng = np.random.default_rng(3)
    classes, share = np.repeat([0, 1, 2], [1, 20, 30]), np.empty(51)
    for k in range(3):
        share[classes == k] = rng.dirichlet(np.ones((classes == k).sum()))
    last, word = rng.integers(0, 5, 400).astype(np.uint32), rng.choice(51, 400, p=share / 3)
    model = fit_words(last, word, classes, share)
    every = np.arange(51)
    for before in range(6):
        chance = share * 10 ** word_gain(model, np.full(51, before, dtype=np.uint32), every, classes, share)
        assert np.bincount(classes, weights=chance) == pytest.approx(np.ones(3))
        if before == 5:
            assert chance == pytest.approx(share)
    often = np.bincount(word[(last == 0) & (classes[word] == 1)], minlength=51).argmax()
    assert word_gain(model, np.zeros(1, dtype=np.uint32), np.array([often]), classes, share)[0] > 0
