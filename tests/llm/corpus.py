"""Small invented corpora for the tests, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score double"


def prose(rng: random.Random, words: int) -> str:
    syllables = ["ka", "lo", "mi", "ter", "su", "ne", "ra", "vo", "é", "ß"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


def documents(spark, extra: list[tuple] = ()):
    """Documents with copies, near copies, repeated rows, NULL in every column and names that clash with results."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 300)) for _ in range(60)]
    for base in texts[:12]:
        words = base.split()
        for _ in range(6):
            changed = list(words)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(len(changed))] = "neu"
            texts.append(" ".join(changed))
    texts += [texts[0], texts[0], None, "", "  \n\t", "one", "one", "Two words", "a b c d e", "x" * 50_000, "long " * 9_000]
    rows = [(i, t, ["en", "de", None][i % 3], ["s1", "s1", "s2", None][i % 4], len(t or ""), "own", 1.5) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[5], None, None, None, None, None), *extra]
    return spark.createDataFrame(rows, SCHEMA)
