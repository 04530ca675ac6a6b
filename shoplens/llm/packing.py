"""Pack tokenised documents into sequences of equal size.

Every partition packs its own documents first: the longest goes first, each
into the fullest sequence that still has room. Sequences that come out nearly
full are done. The others travel on as single items, are gathered in fewer
partitions and packed again, until one partition holds all that are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.exprs import materialize
from shoplens.llm.tokens import shared_tokenizer

# Tokens that a task packs at a time, and items that one task of a later round gets on average.
BUFFER_TOKENS = 1 << 22
ROUND_ITEMS = 20_000


def best_fit(lengths: np.ndarray, capacity: int, keys: list[set]) -> list[list[int]]:
    """Put items into bins, longest first, each into the fullest bin that has room for it and shares no key with it."""
    bins: list[list[int]] = []
    held: list[set] = []
    # Bit r of ``rooms`` is set while some bin has room for exactly r more.
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, own = int(lengths[item]), keys[item]
        fitting, place = rooms >> need << need, None
        while fitting and place is None:
            room = (fitting & -fitting).bit_length() - 1
            some = with_room[room]
            place = next((i for i in reversed(range(len(some))) if held[some[i]].isdisjoint(own)), None)
            fitting &= fitting - 1
        if place is not None:
            at = some.pop(place)
            if not with_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
            held[at] |= own
        else:
            room, at = capacity, len(bins)
            bins.append([item])
            held.append(set(own))
        with_room[room - need].append(at)
        rooms |= 1 << (room - need)
    return bins


class _Packer:
    """Collects items (members, ids) and turns them into rows of packed sequences."""

    def __init__(self, key_type: pa.DataType, capacity: int, slack: int):
        self.member = pa.struct([("key", key_type), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("offset", pa.int64())])
        self.capacity, self.slack = capacity, slack
        self.items: list[tuple[list[tuple], np.ndarray]] = []
        self.tokens = 0
        self.rows: list[tuple[bool, list[tuple], bytes]] = []

    def add(self, members: list[tuple], ids: np.ndarray) -> None:
        if len(ids) >= self.capacity - self.slack:
            self.rows.append((True, members, ids.tobytes()))
            return
        self.items.append((members, ids))
        self.tokens += len(ids)

    def pack(self, last: bool, close: bool = False) -> None:
        """Pack what was collected; bins with room stay collected, or leave as unfinished (finished if ``close``)."""
        items, self.items, self.tokens = self.items, [], 0
        keys = [{m[0] for m in members if m[0] is not None} for members, _ in items]
        for chosen in best_fit(np.array([len(ids) for _, ids in items], dtype=np.int64), self.capacity, keys):
            members, offset = [], 0
            for i in chosen:
                members += [(*m[:4], offset + m[4]) for m in items[i][0]]
                offset += len(items[i][1])
            ids = np.concatenate([items[i][1] for i in chosen])
            if last or offset >= self.capacity - self.slack:
                self.rows.append((close or offset >= self.capacity - self.slack, members, ids.tobytes()))
            else:
                self.items.append((members, ids))
                self.tokens += offset

    def batches(self, least: int) -> Iterator[pa.RecordBatch]:
        if len(self.rows) < least or not self.rows:
            return
        rows, self.rows = self.rows, []
        flat = [m for _, members, _ in rows for m in members]
        columns = list(zip(*flat))
        ends = np.cumsum([0, *(len(members) for _, members, _ in rows)])
        struct = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, self.member)], fields=list(self.member))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows]), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), struct), pa.array([r[2] for r in rows], pa.binary())],
            ["done", "members", "ids"],
        )


def _pack_texts(tokenizer: str, capacity: int, end_id: int, slack: int):
    def run(batches):
        packer = None
        encoder = shared_tokenizer(tokenizer)
        for batch in batches:
            packer = packer or _Packer(batch.column(0).type, capacity, slack)
            keys = iter(batch.column(0).to_pylist())
            for ids, bounds in encoder.encode(batch.column(1)):
                for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    key, own = next(keys), np.append(ids[lo:hi], np.uint32(end_id))
                    to, at, piece = (len(own) - 1) % capacity + 1, 0, 0
                    while at < len(own):
                        packer.add([(key, piece, at, to - at, 0)], own[at:to])
                        at, to, piece = to, to + capacity, piece + 1
                if packer.tokens >= BUFFER_TOKENS:
                    packer.pack(last=False)
                    if packer.tokens >= BUFFER_TOKENS // 2:
                        packer.pack(last=True)
                yield from packer.batches(1000)
        if packer:
            packer.pack(last=True)
            yield from packer.batches(1)

    return run


def _pack_again(capacity: int, slack: int, close: bool):
    def run(batches):
        packer = None
        for batch in batches:
            packer = packer or _Packer(batch.column(0).type.value_type.field("key").type, capacity, slack)
            for members, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                packer.add([tuple(m.values()) for m in members], np.frombuffer(ids, dtype=np.uint32))
            if packer.tokens >= 8 * BUFFER_TOKENS:
                packer.pack(last=True, close=close)
            yield from packer.batches(1000)
        if packer:
            packer.pack(last=True, close=close)
            yield from packer.batches(1)

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", capacity: int = 1024, end_id: int = 2,
    slack: int = 4,
) -> DataFrame:
    """Tokenise documents and pack them into as few sequences of at most ``capacity`` tokens as best fit finds.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    read. Each document ends with ``end_id``; a NULL or empty text is that
    token alone. Only documents longer than a sequence are cut, and then only
    their first piece is shorter than a sequence. Sequences with at most
    ``slack`` free places count as full.

    Returns sequence_id, members (key, piece, start in the document, length,
    offset in the sequence) and ids (unsigned 32-bit integers, little-endian).
    Rows of one key are packed as often as they occur, each into another
    sequence; a NULL key names no document, so these may meet.
    """
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    places = T.StructType.fromDDL("piece int, start long, length long, offset long")
    member = T.StructType([T.StructField("key", docs.schema[key].dataType), *places.fields])
    schema = T.StructType().add("done", "boolean").add("members", T.ArrayType(member)).add("ids", "binary")
    packed = materialize(named.mapInArrow(_pack_texts(tokenizer, capacity, end_id, slack), schema), "packed")
    finished, before = [packed.filter("done")], None
    while True:
        left = packed.filter("not done").select("members", "ids")
        count = left.count()
        if not count:
            break
        groups = -(-count // ROUND_ITEMS)
        # The last round closes all sequences: one task has the rest, or packing no longer joins any.
        close = groups == 1 or (before is not None and count > 0.95 * before)
        before = count
        left = left.repartition(groups, F.xxhash64(F.element_at("members", 1), F.lit(count)))
        packed = materialize(left.mapInArrow(_pack_again(capacity, slack, close), schema), "packed")
        finished.append(packed.filter("done"))
        if close:
            break
    return reduce(DataFrame.unionByName, finished).select(F.monotonically_increasing_id().alias("sequence_id"), "members", "ids")


def packed_pieces(packed: DataFrame) -> DataFrame:
    """One row for each piece of a document: where it came from, where it lies, and the CRC-32 of its ids."""
    piece = packed.select("sequence_id", "ids", F.explode("members").alias("m"))
    own = F.substring("ids", (F.col("m.offset") * 4 + 1).cast("int"), (F.col("m.length") * 4).cast("int"))
    return piece.select(
        F.col("m.key").alias("doc_id"), "m.piece", "m.start", "m.length", F.crc32(own).alias("ids_crc32"), "sequence_id", "m.offset"
    )
