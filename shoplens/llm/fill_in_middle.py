"""Rearrange documents so that a language model learns to fill in a missing middle.

A text is cut at two line borders into prefix, middle and suffix, and the
middle moves to the end, behind marks that name the parts. Where a line border
lies is looked up in a learned index: line by line, a text's offsets grow
almost linearly, so a few straight segments predict every offset to within a
small error, and one stored byte for each border makes the prediction exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.batches import ROW
from shoplens.llm.words import text_slices

# Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


class RankIndex:
    """Finds the i-th of many ascending offsets from straight segments and one-byte corrections.

    Segments are halved until each predicts all of its offsets to within
    ``error``, which must fit a signed byte.
    """

    def __init__(self, offsets: np.ndarray, error: int = 127):
        knots = np.unique([0, len(offsets) - 1])
        ranks = np.arange(len(offsets))
        while True:
            self.knots, self.values = knots, offsets[knots]
            off = offsets - self.predict(ranks)
            if len(knots) < 2:
                break
            worst = np.maximum.reduceat(np.abs(off), knots[:-1])
            wide = np.flatnonzero(worst > error)
            if not len(wide):
                break
            knots = np.union1d(knots, (knots[wide] + knots[wide + 1]) // 2)
        self.residuals = off.astype(np.int8)

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """The offsets on the segments, rounded down."""
        if len(self.knots) < 2:
            return np.full(len(ranks), self.values[0])
        at = np.minimum(np.searchsorted(self.knots, ranks, side="right"), len(self.knots) - 1)
        left, right = self.knots[at - 1], self.knots[at]
        low, high = self.values[at - 1], self.values[at]
        return low + (high - low) * (ranks - left) // (right - left)

    def lookup(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets."""
        return self.predict(ranks) + self.residuals[ranks]


def _code_points(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _rearrange(marks: tuple[str, str, str]):
    """Rows (row, text, one, two, form) become (row, n_lines, form, prefix_chars, middle_chars, output)."""
    before, after, last = (m.encode() for m in marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
            forms = batch.column(4).to_pylist()
            counts, prefixes, middles, outputs = [], [], [], []
            for at, data, bounds in text_slices(batch.column(1)):
                size = len(bounds) - 1
                # Texts lie end to end, so the end of one line is the start of the next, also across texts.
                ends = np.union1d(np.flatnonzero(data == 10) + 1, bounds[1:][bounds[1:] > bounds[:-1]])
                index = RankIndex(np.append(0, ends).astype(np.int64))
                first = np.searchsorted(ends, bounds, side="right")
                lines = np.diff(first)
                a, b = one[at : at + size] % (lines + 1), two[at : at + size] % (lines + 1)
                start = index.lookup(first[:-1] + np.minimum(a, b))
                end = index.lookup(first[:-1] + np.maximum(a, b))
                counts.append(lines)
                for i in range(size):
                    form = forms[at + i]
                    if form == "plain":
                        outputs.append(data[bounds[i] : bounds[i + 1]].tobytes())
                        prefixes.append(None)
                        middles.append(None)
                        continue
                    prefix, middle = data[bounds[i] : start[i]], data[start[i] : end[i]]
                    head, tail = before + prefix.tobytes(), after + data[end[i] : bounds[i + 1]].tobytes()
                    outputs.append((head + tail if form == "psm" else tail + head) + last + middle.tobytes())
                    prefixes.append(_code_points(prefix))
                    middles.append(_code_points(middle))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(np.concatenate(counts or [[]]), pa.int64()), batch.column(4),
                    pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64()),
                    pa.array(outputs, pa.binary()).cast(pa.string()),
                ],
                names=[ROW, "n_lines", "form", "prefix_chars", "middle_chars", "output"],
            )

    return run


def fill_in_middle(
    docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 7, percent: int = 100,
    suffix_first_percent: int = 50, marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """Cut every text at two line borders and move its middle to the end.

    Returns the rows of ``docs`` without their text in the struct ``row``, with
    n_lines, form, prefix_chars, middle_chars (code points) and output. Form is
    psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain, the
    unchanged text: of texts that are empty or hold a mark, and of all but
    ``percent`` of 100 texts. The choice follows from ``seed`` and ``key``
    alone, so rows of one key are treated alike, copies included; a NULL key
    counts as empty, a NULL text is empty. Lines end with ``\\n`` or the text.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    own = F.coalesce(F.col(text), F.lit(""))
    plain = (own == "") | (draw[2] % 100 >= percent)
    for mark in marks:
        plain |= F.contains(own, F.lit(mark))
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    kept = [c for c in docs.columns if c != text]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias(ROW), own.alias("text"), draw[0].alias("one"), draw[1].alias("two"),
        form.alias("form"),
    )
    schema = T.StructType([
        rows.schema[ROW],
        *T.StructType.fromDDL("n_lines long, form string, prefix_chars long, middle_chars long, output string"),
    ])
    return rows.mapInArrow(_rearrange(marks), schema)


def restored_text(output: str = "output", form: str = "form", marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text, rebuilt from a rearranged one and its form."""
    before, after, last = (re.escape(m) for m in marks)
    whole = F.col(output)
    return (
        F.when(F.col(form) == "psm", F.regexp_replace(whole, f"(?s)^{before}(.*?){after}(.*?){last}(.*)$", "$1$3$2"))
        .when(F.col(form) == "spm", F.regexp_replace(whole, f"(?s)^{after}(.*?){before}(.*?){last}(.*)$", "$2$3$1"))
        .otherwise(whole)
    )
