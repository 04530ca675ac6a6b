"""Turn whole batches of texts into token ids with a byte-level BPE vocabulary.

Text of the same words is encoded once: a batch is cut at spaces that always
separate tokens, and only pieces not met before go through the encoder.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa

from shoplens.llm.words import span_hashes, text_slices

# How byte-level BPE vocabularies of this kind cut text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SLOTS = 1 << 20
POOL = 1 << 22


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def load_encoding(path: str):
    """An encoder for a tokenizer file whose ids follow the order of its merges."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class BatchTokenizer:
    """Encodes string columns; remembers the ids of pieces in tables of fixed size."""

    def __init__(self, path: str):
        self.encoding = load_encoding(path)
        self.special = sorted(self.encoding.special_tokens_set)
        self.pool = np.empty(POOL, dtype=np.uint32)
        self._forget()

    def _forget(self) -> None:
        self.key = np.zeros(SLOTS, dtype=np.uint64)
        self.at = np.zeros(SLOTS, dtype=np.int64)
        self.size = np.zeros(SLOTS, dtype=np.int64)
        self.used = 0

    def _encode_piece(self, piece: str) -> list[int]:
        if any(s in piece for s in self.special):
            return self.encoding.encode(piece, allowed_special="all")
        return self.encoding.encode_ordinary(piece)

    def _slice(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.empty(0, dtype=np.uint32), np.zeros(len(bounds), dtype=np.int64)
        if self.used + len(data) > len(self.pool):
            self._forget()
            if len(data) > len(self.pool):
                self.pool = np.empty(len(data), dtype=np.uint32)
        # A space before a visible character always starts a token. Some three-byte characters are
        # spaces themselves, so none of those with their first bytes is cut at.
        follow = data[1:]
        visible = (follow > 32) & (follow != 127) & ~np.isin(follow, np.array([0xC2, 0xE1, 0xE2, 0xE3], dtype=np.uint8))
        start = np.union1d(np.flatnonzero((data[:-1] == 32) & visible), bounds[:-1][bounds[:-1] < bounds[1:]])
        end = np.append(start[1:], len(data))
        keys = span_hashes(data, start, end)
        slot = (keys & np.uint64(SLOTS - 1)).astype(np.int64)
        at, size = self.at[slot], self.size[slot]
        new = np.flatnonzero((self.key[slot] != keys) | (size == 0))
        if len(new):
            fresh, first, back = np.unique(keys[new], return_index=True, return_inverse=True)
            raw = data.tobytes()
            ids = [self._encode_piece(raw[start[i] : end[i]].decode("utf-8", "replace")) for i in new[first]]
            sizes = np.array([len(x) for x in ids])
            places = self.used + np.cumsum(sizes) - sizes
            self.pool[self.used : self.used + sizes.sum()] = np.concatenate([np.array(x, dtype=np.uint32) for x in ids])
            self.used += int(sizes.sum())
            at[new], size[new] = places[back], sizes[back]
            into = slot[new[first]]
            self.key[into], self.at[into], self.size[into] = fresh, places, sizes
        upto = np.cumsum(size)
        ids = self.pool[np.repeat(at - (upto - size), size) + np.arange(upto[-1])]
        return ids, np.append(0, upto)[np.searchsorted(start, bounds)]

    def encode(self, texts: pa.Array):
        """Yield (ids, bounds) for slices of the column: text i of a slice has ids[bounds[i]:bounds[i+1]]."""
        for _, data, bounds in text_slices(texts):
            yield self._slice(data, bounds)


@lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> BatchTokenizer:
    """The tokenizer that all tasks of a Python worker use, with what it remembers."""
    return BatchTokenizer(path)
