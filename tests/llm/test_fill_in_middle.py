"""Texts with a moved middle: against a plain version, and back."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm.batches import ROW
from shoplens.llm.fill_in_middle import RankIndex, fill_in_middle, restored_text
from tests.llm.corpus import documents


def test_index_finds_every_offset():
    rng = np.random.default_rng(3)
    for steps in ([], [5], [1] * 4000, rng.integers(1, 90, 5000), rng.pareto(1, 3000).astype(int) + 1, [1] * 900 + [10**6] + [2] * 900):
        offsets = np.append(0, np.cumsum(np.array(steps, dtype=np.int64)))
        index = RankIndex(offsets)
        assert (index.lookup(np.arange(len(offsets))) == offsets).all()
    assert len(RankIndex(np.arange(10_000) * 40).knots) == 2


def expected(key, text: str) -> tuple:
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_match_a_plain_version_and_can_be_undone(spark):
    odd = ["\n", "\n\n\n", "a\n", "no end\nof line", "é\nß<\n>\n𝄞\nP>", "holds <M> itself\nhere", "<", "$1\\\n$2\n", "\r\n x\n", "y\n" * 30_000]
    odd += ["\n".join(f"line {i} " + "w" * (i * i % 300) for i in range(n)) for n in range(1, 60)]
    docs = documents(spark, [(1000 + i, t, "en", "s", 1, "own", 0.0) for i, t in enumerate(odd)]).repartition(3)
    rows = fill_in_middle(docs).withColumn("restored", restored_text()).collect()
    texts = sorted((str(r["doc_id"]), r["text"] or "") for r in docs.collect())
    assert sorted((str(r[ROW]["doc_id"]), r["restored"]) for r in rows) == texts
    for r in rows:
        assert (r["n_lines"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected(r[ROW]["doc_id"], r["restored"])
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"} and rows[0][ROW]["row"] == "own"


def test_shares_and_empty_tables(spark):
    docs = documents(spark).filter("doc_id < 100")
    forms = {r["form"] for r in fill_in_middle(docs, percent=0).collect()}
    assert forms == {"plain"}
    assert "spm" not in {r["form"] for r in fill_in_middle(docs, suffix_first_percent=0).collect()}
    assert fill_in_middle(docs.filter(F.lit(False))).collect() == []
