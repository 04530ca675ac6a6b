"""Split and hash the words of many texts at once with numpy.

A word is a run of bytes other than the ASCII white-space bytes (space and
0x09-0x0D). The functions here take the UTF-8 bytes of an Arrow batch and work
on all texts of a slice together, so no Python code runs per word. Word hashes
are 64 bits wide: two different words of one corpus share a hash with a
chance of about (distinct words)^2 / 2^65.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time; a longer single text forms its own slice.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


class Words(NamedTuple):
    """The words of a slice of texts.

    ``doc`` holds each word's text (position in the slice), ``start`` and
    ``end`` its bytes in ``data``, ``hash`` its hash; ``first`` has one more
    entry than there are texts: the words of text i are first[i]:first[i+1].
    ``bounds`` gives each text's bytes in the same way.
    """

    data: np.ndarray
    bounds: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    """Where a byte is a space or one of 0x09-0x0D."""
    return (data == 32) | ((data - np.uint8(9)) < 5)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z mapped to a-z."""
    return data + ((data - np.uint8(65)) < 26) * np.uint8(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    steps = np.full(size, _BASE, dtype=np.uint64)
    back = np.full(size, inverse, dtype=np.uint64)
    steps[0] = back[0] = 1
    return np.cumprod(steps, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)


def _table_size(n: int) -> int:
    size = SLICE_BYTES * 2
    while size < n:
        size *= 2
    return size


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span data[start:end]."""
    if not len(start):
        return np.empty(0, dtype=np.uint64)
    power, inverse = _powers(_table_size(len(data) + 1))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def split_words(data: np.ndarray, bounds: np.ndarray, lower: bool = True) -> Words:
    """Find and hash the words of the texts data[bounds[i]:bounds[i+1]].

    ``lower`` maps A-Z to a-z before hashing (other letters stay).
    """
    size = len(data)
    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = ~is_space(data)
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    # A text's first byte starts a word and its last byte ends one, whatever the neighbouring texts hold.
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < size)]
    begins[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(ends) + 1
    hashes = span_hashes(lower_ascii(data) if lower else data, start, end)
    first = np.searchsorted(start, bounds)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    return Words(data, bounds, doc, start, end, hashes, first)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices of about SLICE_BYTES bytes.

    Yields (first row, bytes, bounds). A NULL text is empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    rows = len(texts)
    if not rows:
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + rows + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.empty(0, dtype=np.uint8)
    at = 0
    while at < rows:
        to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1
        to = min(rows, max(at + 1, to))
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` consecutive words that lies within one text.

    Returns (index of the run's first word, hash).
    """
    n = len(words.hash) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    at = np.flatnonzero(words.doc[:n] == words.doc[width - 1 :])
    total = np.zeros(len(at), dtype=np.uint64)
    for i in range(width):
        total = total * _BASE + words.hash[at + i]
    return at, mix(total)
