"""Score the quality of texts with a small convolutional network over their bytes.

A text is covered by overlapping chunks. Filters of WIDTH bytes slide over
each chunk in steps, the strongest response of every filter in a chunk is
kept, and the mean and the maximum of these over all chunks feed one logistic
unit. Because a filter's response is a sum of one learned number per byte and
place, applying it takes table look-ups only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import add_text_columns
from shoplens.llm.words import text_slices

WIDTH = 8
STEP = 4
FILTERS = 32
CHUNK = 256
# A chunk starts every CHUNK - OVERLAP bytes.
OVERLAP = 32
# Chunks of a text that training can see: as many as all epochs draw.
READ_CHUNKS = 36


class Network(NamedTuple):
    """Learned numbers: filters[place, byte, filter], their biases, and the output unit."""

    filters: np.ndarray
    bias: np.ndarray
    mean_weight: np.ndarray
    max_weight: np.ndarray
    offset: np.ndarray


def _chunks(size: int) -> np.ndarray:
    """Where the chunks of a text of ``size`` bytes start; the last one ends with the text."""
    if size <= CHUNK:
        return np.zeros(1 if size else 0, dtype=np.int64)
    return np.append(np.arange(0, size - CHUNK, CHUNK - OVERLAP), size - CHUNK)


def _responses(net: Network, data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Response of every filter at every place of the chunks: [chunk, place, filter]."""
    at = start[:, None] + np.arange(0, CHUNK - WIDTH + 1, STEP)
    total = np.take(net.filters[0], data[at], axis=0)
    for i in range(1, WIDTH):
        total += np.take(net.filters[i], data[at + i], axis=0)
    return total


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score_texts(net: Network):
    """A function from a column of texts to their probabilities; an empty text gets what the bias alone gives."""

    def run(texts: pa.Array) -> list[pa.Array]:
        scores = []
        for _, data, bounds in text_slices(texts):
            # Zero bytes fill up texts shorter than a chunk; their table rows are zero.
            starts = [_chunks(int(size)) for size in np.diff(bounds)]
            many = np.array([len(s) for s in starts])
            short = np.flatnonzero((np.diff(bounds) < CHUNK) & (many > 0))
            fill = np.zeros(len(short) * CHUNK, dtype=np.uint8)
            for k, i in enumerate(short):
                fill[k * CHUNK : k * CHUNK + bounds[i + 1] - bounds[i]] = data[bounds[i] : bounds[i + 1]]
                starts[i] = np.array([len(data) + k * CHUNK])
            plain = np.ones(len(many), dtype=bool)
            plain[short] = False
            flat = np.concatenate([s + bounds[i] if plain[i] else s for i, s in enumerate(starts)])
            padded = np.concatenate([data, fill])
            pooled = [_responses(net, padded, flat[i : i + 64]).max(axis=1) for i in range(0, len(flat), 64)]
            logits = np.full(len(many), float(net.offset[0]))
            if pooled:
                active = np.maximum(np.concatenate(pooled) + net.bias, 0)
                first = (np.cumsum(many) - many)[many > 0]
                mean = np.add.reduceat(active, first) / many[many > 0][:, None]
                top = np.maximum.reduceat(active, first)
                logits[many > 0] += mean @ net.mean_weight + top @ net.max_weight
            scores.append(_sigmoid(logits))
        return [pa.array(np.concatenate(scores) if scores else np.empty(0))]

    return run


def train_network(texts: list[list[bytes]], labels: np.ndarray, epochs: int = 6, chunks: int = 6, seed: int = 0, rate: float = 0.01) -> Network:
    """Fit the network with Adam on batches of texts, given as their chunks.

    Each epoch sees up to ``chunks`` random chunks of a text.
    """
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 0.01, 0.99)
    net = Network(
        rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, dtype=np.float32),
        rng.normal(0, 0.1, FILTERS).astype(np.float32), rng.normal(0, 0.1, FILTERS).astype(np.float32),
        np.array([np.log(share / (1 - share))], dtype=np.float32),
    )
    net.filters[:, 0] = 0
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net]
    usable = np.array([i for i, pieces in enumerate(texts) if pieces], dtype=np.int64)
    steps = 0
    for _ in range(epochs):
        rng.shuffle(usable)
        for at in range(0, len(usable), 32):
            picked = usable[at : at + 32]
            pieces, owner = [], []
            for k, i in enumerate(picked):
                for piece in rng.choice(len(texts[i]), min(chunks, len(texts[i])), replace=False):
                    pieces.append(texts[i][piece].ljust(CHUNK, b"\0"))
                    owner.append(k)
            data, owner = np.frombuffer(b"".join(pieces), dtype=np.uint8), np.array(owner)
            start = np.arange(len(owner)) * CHUNK
            responses = _responses(net, data, start)
            place = responses.argmax(axis=1)
            active = np.maximum(np.take_along_axis(responses, place[:, None], axis=1)[:, 0] + net.bias, 0)
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            many = np.diff(np.r_[first, len(owner)])[:, None]
            mean, top = np.add.reduceat(active, first) / many, np.maximum.reduceat(active, first)
            error = (_sigmoid(mean @ net.mean_weight + top @ net.max_weight + net.offset[0]) - labels[picked]) / len(picked)
            # The maximum passes its gradient to the chunk it came from (to all of equal ones).
            back = error[owner, None] * (net.mean_weight / many[owner] + net.max_weight * (active == top[owner])) * (active > 0)
            filters = np.zeros_like(net.filters)
            for i in range(WIDTH):
                byte = data[start[:, None] + place * STEP + i]
                np.add.at(filters[i], (byte, np.arange(FILTERS)[None]), back)
            filters[:, 0] = 0
            gradients = (filters, back.sum(axis=0), mean.T @ error, top.T @ error, np.array([error.sum()]))
            steps += 1
            for p, g, (m, v) in zip(net, gradients, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.999**steps)) + 1e-8)
    return net


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """Chunks of up to ``most`` documents of each label, chosen by a hash of their key.

    At most READ_CHUNKS chunks, spread over the whole text, are taken from one document.
    """
    first = F.xxhash64(key, F.lit(1))
    picked = [
        labels.filter(F.col("label") == value).select(key, "label").distinct().orderBy(first, key).limit(most) for value in (0, 1)
    ]
    known = docs.join(F.broadcast(picked[0].unionByName(picked[1])), key).select("text", F.col("label").cast("int").alias("label"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(0):
                text = (value.as_py() or "").encode()
                starts = _chunks(len(text)) if text else np.empty(0, dtype=np.int64)
                if len(starts) > READ_CHUNKS:
                    starts = np.random.default_rng(zlib.crc32(text)).choice(starts, READ_CHUNKS, replace=False)
                found.append([text[s : s + CHUNK] for s in starts])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.binary())), batch.column(1)], ["pieces", "label"])

    return known.mapInArrow(cut, "pieces array<binary>, label int")


def score_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", most: int = 2000, drop_text: bool = True) -> DataFrame:
    """Learn from labelled documents and score all.

    ``labels`` has the columns ``key`` and ``label`` (0 or 1; others are
    ignored). The network is fitted on at most ``most`` documents of each
    label and corrected for the true share of labels; every document is scored
    whole, from its text alone. Returns the rows of ``docs`` in the struct
    ``row`` with ``score``. Without labelled documents every score is 0.5.
    """
    known = labels.filter(F.col("label").isin(0, 1) & F.col(key).isNotNull())
    count = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    sample = labelled_sample(docs.select(key, F.col(text).alias("text")), known, most, key).orderBy(F.xxhash64("pieces"), "label").collect()
    texts = [[bytes(piece) for piece in r["pieces"]] for r in sample]
    marks = np.array([r["label"] for r in sample], dtype=np.float64)
    net = train_network(texts, marks if len(marks) else np.array([0.5]))
    if len(set(marks.tolist())) == 2:
        # The sample holds labels in other shares than the corpus.
        net.offset[0] += np.log(count[1] / count[0]) - np.log(marks.sum() / (len(marks) - marks.sum()))
    return add_text_columns(docs, score_texts(net), "score double", text, drop_text)
