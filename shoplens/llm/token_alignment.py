"""Align the tokens that two tokenizers make of the same text.

Both tokenizers cover the same bytes, so tokens that overlap belong together:
a group ends where a token of each ends at the same byte. All tokens are sorted
by their start, and a new group begins where a start reaches the furthest end
so far. Ids linked in many documents are the best translations of each other.

Both tokenizers start a token at a space between two words, so text is aligned
in pieces cut there, and a worker aligns every different piece only once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import materialize
from shoplens.llm.batches import ROW, add_text_columns
from shoplens.llm.tokens import load_encoding

# Pieces that a worker remembers, and characters of text handled at a time.
REMEMBERED = 1 << 19
SLICE_CHARS = 1 << 20

# Up to this many different id pairs (some 50 MB) are sent to every executor; more are joined by a shuffle.
SENT_PAIRS = 1 << 20


def overlap_groups(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The group of each token, counted from 0 in text order; tokens of one group overlap, directly or through others."""
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    fresh = np.ones(len(order), dtype=bool)
    np.greater_equal(start[order][1:], reach[:-1], out=fresh[1:])
    group = np.empty(len(order), dtype=np.int64)
    group[order] = np.cumsum(fresh) - 1
    return group


class Side(NamedTuple):
    """One tokenizer's tokens of many pieces: ids, their lengths in bytes, and the number of tokens of each piece."""

    ids: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    def keep(self, pieces: np.ndarray) -> Side:
        tokens = np.repeat(pieces, self.counts)
        return Side(self.ids[tokens], self.sizes[tokens], self.counts[pieces])


def _flat(lists: list[list[int]], lengths: np.ndarray) -> Side:
    counts = np.array([len(x) for x in lists], dtype=np.int64)
    ids = np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=int(counts.sum()))
    return Side(ids, lengths[ids], counts)


def _weighted_pairs(group_a, ids_a, group_b, ids_b, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, id pair, number of occurrence pairs) of all ids that share a group; repeated ids are counted, not paired."""
    sides = []
    for group, ids in ((group_a, ids_a), (group_b, ids_b)):
        key, times = np.unique(group << 32 | ids, return_counts=True)
        sides.append((key >> 32, key & 0xFFFFFFFF, times, np.bincount(key >> 32, minlength=groups)))
    (at_a, a, times_a, _), (_, b, times_b, many_b) = sides
    partners = many_b[at_a]
    left = np.repeat(np.arange(len(a)), partners)
    first_b = np.cumsum(many_b) - many_b
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners - first_b[at_a], partners)
    return at_a[left], a[left] << 32 | b[right], times_a[left] * times_b[right]


class Aligner:
    """Aligns texts, preceded by a space, under a byte-level and a sentence-piece vocabulary."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece

        self.bytewise = load_encoding(byte_file)
        self.piecewise = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        shown = self.piecewise.id_to_piece(list(range(self.piecewise.get_piece_size())))
        self.piece_bytes = [
            bytes([int(p[3:5], 16)]) if self.piecewise.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(shown)
        ]
        self.piece_sizes = np.array([len(p) for p in self.piece_bytes])
        known = self.bytewise.token_byte_values()
        self.byte_sizes = np.zeros(self.bytewise.n_vocab, dtype=np.int64)
        self.byte_sizes[[self.bytewise.encode_single_token(t) for t in known]] = [len(t) for t in known]
        # A piece that goes on past a space would tie words together; then texts stay whole.
        joins = any(re.search("[^▁]▁", p) for p in shown)
        self.border = None if joins else re.compile(r"(?<=[^ ])(?= \S)")
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.shown: list[str] = []
        # Per piece: tokens of either side, groups, links (-1 everywhere if its bytes are not kept); then its id pairs.
        self.counts = np.empty((0, 4), dtype=np.int64)
        self.first = np.zeros(1, dtype=np.int64)
        self.pairs = np.empty(0, dtype=np.int64)
        self.times = np.empty(0, dtype=np.int64)

    def learn(self, pieces: Iterable[str]) -> None:
        """Align pieces not met before; each starts with a space."""
        pieces = list(pieces)
        if not pieces:
            return
        a_lists = [self.bytewise.encode_ordinary(p) for p in pieces]
        b_lists = self.piecewise.encode([p[1:] for p in pieces], num_threads=1)
        same = np.array([b"".join(map(self.piece_bytes.__getitem__, ids)) == p.encode() for p, ids in zip(pieces, b_lists)])
        a = _flat(a_lists, self.byte_sizes).keep(same)
        b = _flat(b_lists, self.piece_sizes).keep(same)
        # The pieces lie end to end, so no group crosses from one into the next.
        end = np.concatenate([np.cumsum(a.sizes), np.cumsum(b.sizes)])
        group = overlap_groups(end - np.concatenate([a.sizes, b.sizes]), end)
        group_a, group_b = group[: len(a.ids)], group[len(a.ids) :]
        groups = int(group.max()) + 1 if len(group) else 0
        many_a, many_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)

        owner = np.empty(groups, dtype=np.int64)
        owner[group_a] = np.repeat(np.flatnonzero(same), a.counts)
        counts = np.full((len(pieces), 4), -1, dtype=np.int64)
        counts[same, 0], counts[same, 1] = a.counts, b.counts
        counts[same, 2] = np.bincount(owner, minlength=len(pieces))[same]
        links = np.zeros(len(pieces), dtype=np.int64)
        np.add.at(links, owner, many_a * many_b)
        counts[same, 3] = links[same]

        at, pairs, times = _weighted_pairs(group_a, a.ids, group_b, b.ids, groups)
        found = np.bincount(owner[at], minlength=len(pieces))
        base = len(self.shown)
        self.place.update(zip(pieces, range(base, base + len(pieces))))
        self.counts = np.concatenate([self.counts, counts])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(found)])
        self.pairs, self.times = np.concatenate([self.pairs, pairs]), np.concatenate([self.times, times])

        text_a, text_b = list(map(str, a.ids.tolist())), list(map(str, b.ids.tolist()))
        end_a, end_b = np.cumsum(many_a).tolist(), np.cumsum(many_b).tolist()
        shown = [
            ",".join(text_a[i:j]) + "|" + ",".join(text_b[k:m])
            for i, j, k, m in zip([0, *end_a], end_a, [0, *end_b], end_b)
        ]
        upto = np.searchsorted(owner, np.arange(len(pieces) + 1)).tolist()
        self.shown += [";".join(shown[i:j]) for i, j in zip(upto, upto[1:])]

    def _describe(self, places: list[int]) -> tuple:
        """(tokens, tokens, groups, links, digest of the groups, id pairs, their occurrences) of one text."""
        used, times = np.unique(np.array(places, dtype=np.int64), return_counts=True)
        counts = self.counts[used]
        if not len(used) or counts[:, 0].min() < 0:
            return 0, 0, 0, 0, "", np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        first, size = self.first[used], self.first[used + 1] - self.first[used]
        at = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
        pairs, back = np.unique(self.pairs[at], return_inverse=True)
        occurrences = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(occurrences, back, self.times[at] * np.repeat(times, size))
        digest = hashlib.sha256(";".join(map(self.shown.__getitem__, places)).encode()).hexdigest()
        return *(counts * times[:, None]).sum(axis=0).tolist(), digest, pairs, occurrences

    def describe(self, texts: pa.Array) -> list[pa.Array]:
        """Counts, digest and id pairs of every text of a column."""
        rows, cut, chars = [], [], 0

        def flush() -> None:
            if len(self.place) > REMEMBERED:
                self._forget()
            self.learn(set(chain.from_iterable(cut)).difference(self.place))
            rows.extend(self._describe(list(map(self.place.__getitem__, pieces))) for pieces in cut)
            cut.clear()

        for value in texts:
            text = value.as_py()
            spaced = " " + text if text else ""
            cut.append((self.border.split(spaced) if self.border else [spaced]) if text else [])
            chars += len(spaced)
            if chars > SLICE_CHARS:
                flush()
                chars = 0
        flush()
        *plain, pairs, times = zip(*rows) if rows else [()] * 7
        offsets = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x or [[]]), pa.int64())) for x in (pairs, times)]
        return [*(pa.array(x, pa.int64()) for x in plain[:4]), pa.array(plain[4], pa.string()), *lists]


@lru_cache(maxsize=1)
def shared_aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner that all tasks of a Python worker use, with what it remembers."""
    return Aligner(byte_file, piece_file)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align every text's tokens under two vocabularies; returns (documents, id pairs).

    ``byte_file`` is a byte-level vocabulary (a), ``piece_file`` a
    sentence-piece model (b); both files lie at the same path on every machine.
    The first table holds the rows of ``docs`` without their text in the struct
    ``row``, with n_a and n_b (tokens), n_groups, n_links (pairs of token
    occurrences that share a group), n_best and count_sum: how many links join
    an a-id with the b-id it is linked with in most documents (ties included),
    and the sum of the links' document counts. groups_sha256 is the digest of
    the groups' ids. The second table has one row for each pair of ids: a_id,
    b_id, documents, best.

    Texts that are NULL, empty or not kept byte for byte by a tokenizer have no
    tokens: all counts are 0 and the digest is ''. Repeated rows count as
    documents of their own.
    """
    fields = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
    described = add_text_columns(
        docs, lambda texts: shared_aligner(byte_file, piece_file).describe(texts), fields, text, drop_text=True
    )
    described = materialize(described.withColumn("place", F.monotonically_increasing_id()), "aligned-texts")
    counts = materialize(
        described.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents")), "id-pairs"
    )
    a_id = F.shiftright("pair", 32)
    most = counts.groupBy(a_id.alias("a_id")).agg(F.max("documents").alias("most"))
    judged = counts.withColumn("a_id", a_id).join(most, "a_id").select(
        "pair", "a_id", "documents", (F.col("documents") == F.col("most")).alias("best")
    )
    known = judged.select("pair", "documents", "best")
    if counts.count() <= SENT_PAIRS:
        known = F.broadcast(known)
    links = described.select("place", F.inline(F.arrays_zip("pairs", "times"))).join(known, F.col("pairs") == F.col("pair"))
    sums = links.groupBy("place").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    documents = described.drop("pairs", "times").join(sums, "place", "left").select(
        ROW, "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )
    pairs = judged.select("a_id", F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b_id"), "documents", "best")
    return documents, pairs
