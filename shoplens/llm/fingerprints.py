"""Fingerprints of documents that show how much two texts have in common, and in what order.

A run of words is an anchor if the smallest of its inner pairs of words, by
hash, is its first or its last one. That depends on the run alone, so equal
passages have equal anchors wherever they stand, and an edit changes only the
anchors around it. A fingerprint lists the anchors in order, each hashed with
its distance from the one before; what two fingerprints share are therefore
passages with the same anchors at the same spacing.

Everything here is a Spark column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words in a run. Its inner pairs start at places 0 to WIDTH - 2, so about two runs in WIDTH - 1 are anchors.
WIDTH = 8

# What counts as a word: up to 20 characters without white space, or one of a script that sets no spaces.
WORD = r"[^\s\u2E80-\uD7FF]{1,20}|[\u2E80-\uD7FF]"


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _anchors(words: Column, width: int) -> Column:
    pairs = F.transform(words, lambda word, i: F.hash(word, F.get(words, i + 1)))

    def is_anchor(pairs: Column, i: Column) -> Column:
        edge = F.least(F.get(pairs, i), F.get(pairs, i + width - 2))
        return edge <= F.least(*[F.get(pairs, i + k) for k in range(1, width - 2)])

    def listed(pairs: Column, places: Column) -> Column:
        # Every second pair and the last one together hold all words of a run.
        inner = [*range(0, width - 2, 2), width - 2]
        return F.transform(
            places, lambda i, at: F.hash(*[F.get(pairs, i + k) for k in inner], i - F.get(places, at - 1))
        )

    return _bind(
        pairs,
        lambda pairs: _bind(
            F.filter(F.sequence(F.lit(0), F.size(pairs) - width), lambda i: is_anchor(pairs, i)),
            lambda places: F.array_distinct(listed(pairs, places)),
        ),
    )


def fingerprint(text: str | Column, width: int = WIDTH) -> Column:
    """A text's fingerprint as an array of integers, in the order of the text.

    Letter case and white space do not count. Empty words before the text give
    its first words anchors too, so that every text with a word has at least
    one. A text without words, or NULL, has an empty fingerprint. Anchors that
    come again at the same spacing are listed once.
    """
    column = F.col(text) if isinstance(text, str) else text
    words = F.regexp_extract_all(F.lower(F.coalesce(column, F.lit(""))), F.lit(WORD), F.lit(0))
    before = F.array_repeat(F.lit(""), width - 1)
    return _bind(
        words,
        lambda words: F.when(F.size(words) == 0, F.array().cast("array<int>")).otherwise(
            _bind(F.concat(before, words), lambda padded: _anchors(padded, width))
        ),
    )


def fingerprint_text(values: str | Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each anchor."""
    column = F.col(values) if isinstance(values, str) else values
    digits = F.transform(column, lambda v: F.lpad(F.hex(v.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def likeness(a: str | Column, b: str | Column) -> Column:
    """What share of all anchors of two fingerprints both have: 0 to 1; 1 if both are empty."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return _bind(
        F.size(F.array_intersect(a, b)),
        lambda shared: F.coalesce(F.try_divide(shared.cast("double"), F.size(a) + F.size(b) - shared), F.lit(1.0)),
    )
