"""Fingerprints against a plain selection of anchors, and what they have in common."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shoplens.llm.fingerprints import WIDTH, fingerprint, fingerprint_text, likeness
from tests.llm.corpus import documents, prose


def hashes(spark, rows: list[tuple], schema: str) -> dict[tuple, int]:
    """Spark's hash of each row's columns."""
    return {tuple(r)[:-1]: r["h"] for r in spark.createDataFrame(list(set(rows)), schema).select("*", F.hash("*").alias("h")).collect()}


def test_anchors_match_a_plain_selection(spark):
    docs = documents(spark, [(1000, "日本語 テキスト 𝄞x", "ja", "s", 1, "own", 0.0)]).filter("length(text) < 3000 or text is null")
    found = [(r["text"], r["print"]) for r in docs.select("text", fingerprint("text").alias("print")).collect()]
    texts = {}
    for text, _ in found:
        words = re.findall("[^\\s⺀-퟿]{1,20}|[⺀-퟿]", (text or "").lower())
        texts[text] = [""] * (WIDTH - 1) + words if words else []
    pairs = {t: list(zip(w, [*w[1:], None])) for t, w in texts.items()}
    pair_hash = hashes(spark, [p for x in pairs.values() for p in x], "a string, b string")
    runs = {}
    for text, own in pairs.items():
        h, runs[text], last = [pair_hash[p] for p in own], [], None
        for i in range(len(own) - WIDTH + 1):
            inner = h[i : i + WIDTH - 1]
            if min(inner) in (inner[0], inner[-1]):
                runs[text].append((h[i], h[i + 2], h[i + 4], h[i + 6], i - last if last is not None else None))
                last = i
    run_hash = hashes(spark, [r for x in runs.values() for r in x], "a int, b int, c int, d int, gap int")
    for text, anchors in found:
        assert anchors == list(dict.fromkeys(run_hash[r] for r in runs[text]))
        assert bool(anchors) == bool((text or "").strip())


def test_likeness_follows_what_texts_share(spark):
    import random

    rng = random.Random(8)
    one, two = prose(rng, 900), prose(rng, 900)
    cases = [
        (one, one, 1.0), (one, "  " + one.replace("ka", "KA").replace(" ", "\n"), 1.0), (one, two, 0.0), (one, two[:2000] + " " + one, 0.6),
        (one, one + " " + two, 0.5), ("word", "word", 1.0), ("", None, 1.0), ("", one, 0.0),
    ]
    rows = spark.createDataFrame([(*c, i) for i, c in enumerate(cases)], "a string, b string, expected double, i int")
    found = rows.select("*", likeness(fingerprint("a"), fingerprint("b")).alias("near"), fingerprint_text(fingerprint("a")).alias("shown"))
    for r in found.collect():
        assert r["near"] == pytest.approx(r["expected"], abs=0.12 if 0 < r["expected"] < 1 else 0.001), r["i"]
        assert re.fullmatch("([0-9a-f]{8})*", r["shown"])
