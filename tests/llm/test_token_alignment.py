"""Token alignment against a plain version that reads the tokenizers' own output."""

from __future__ import annotations

import collections
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm.batches import ROW
from shoplens.llm.token_alignment import align_tokens, overlap_groups
from tests.llm.corpus import documents


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_groups(text: str, bytewise, piecewise, letters) -> list[tuple[list[int], list[int]]]:
    """Groups by walking both token lists, from whole-text encodings."""
    if not text:
        return []
    a = bytewise.encode(" " + text, add_special_tokens=False).ids
    b = piecewise.encode(text)
    bytes_a = [bytes(letters[c] for c in bytewise.id_to_token(i)) for i in a]
    bytes_b = [
        bytes([int(piecewise.id_to_piece(i)[3:5], 16)]) if piecewise.is_byte(i)
        else piecewise.id_to_piece(i).replace("▁", " ").encode() for i in b
    ]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
    groups, i, j = [], 0, 0
    for cut in sorted(set(ends_a) & set(ends_b)):
        m, n = ends_a.index(cut) + 1, ends_b.index(cut) + 1
        groups.append((a[i:m], b[j:n]))
        i, j = m, n
    return groups


def test_alignment_matches_a_plain_version(spark, files):
    import sentencepiece
    from tokenizers import Tokenizer

    from shoplens.llm.tokens import _byte_letters

    bytewise, piecewise = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    bytewise.encode_special_tokens = True
    odd = [
        " ", "   ", "  two  spaces \n\n  x\t y", "a▁b", "<|endoftext|> <s> </s> <unk> <0x0A>", "日本語 のテキスト　です", "  x  y",
        "=" * 3001 + " " + "-=" * 700, "it's 'S  'll\r\n  \r\n 12345 67.8", "𝄞 é é \x00\x01 \x1c x", "naïve  façade " * 40,
    ]
    docs = documents(spark, [(1000 + i, t, "en", "s", 1, "own", 0.0) for i, t in enumerate(odd)])
    docs = docs.filter("length(text) < 6000 or text is null").repartition(3)
    rows, pairs = align_tokens(docs, *files)

    letters = _byte_letters()
    texts = {(r["doc_id"], r["n_chars"]): plain_groups(r["text"], bytewise, piecewise, letters) for r in docs.collect()}
    copies = collections.Counter((r["doc_id"], r["n_chars"]) for r in docs.collect())
    linked = collections.Counter()
    for key, groups in texts.items():
        for pair in {(x, y) for a, b in groups for x in a for y in b}:
            linked[pair] += copies[key]
    most = collections.defaultdict(int)
    for (x, _), n in linked.items():
        most[x] = max(most[x], n)
    assert {(r["a_id"], r["b_id"]): (r["documents"], r["best"]) for r in pairs.collect()} == {
        pair: (n, n == most[pair[0]]) for pair, n in linked.items()
    }
    found = rows.collect()
    assert len(found) == sum(copies.values()) and found[0][ROW]["row"] == "own"
    for r in found:
        groups = texts[r[ROW]["doc_id"], r[ROW]["n_chars"]]
        links = [(x, y) for a, b in groups for x in a for y in b]
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups_sha256"]) == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(linked[x] == most[x[0]] for x in links), sum(linked[x] for x in links),
            hashlib.sha256(shown.encode()).hexdigest() if groups else "",
        )


def test_groups_end_where_both_sides_end():
    start, end = np.array([0, 2, 5, 0, 3, 5]), np.array([2, 5, 9, 3, 5, 9])
    assert overlap_groups(start, end).tolist() == [0, 0, 1, 0, 0, 1]


def test_many_id_pairs_are_joined_by_a_shuffle(spark, files, monkeypatch):
    docs = documents(spark).filter("doc_id < 30")
    few = align_tokens(docs, *files)[0].collect()
    monkeypatch.setattr("shoplens.llm.token_alignment.SENT_PAIRS", 0)
    assert sorted(align_tokens(docs, *files)[0].collect(), key=str) == sorted(few, key=str)


def test_empty_table(spark, files):
    rows, pairs = align_tokens(documents(spark).filter(F.lit(False)), *files)
    assert rows.collect() == [] and pairs.collect() == []
