"""Find all documents whose word shingles overlap, and group them.

Two documents are linked when the Jaccard similarity of their sets of
five-word shingles is at least a threshold. Candidates come from partition
signatures: the hashed shingle domain is cut into parts, finer for larger
sets, and a set has one signature for each part that it fills. As few shingles
differ between similar sets, they can spoil only so many parts; all others are
equal, and so are their signatures. How finely the domain is cut depends on a
set's size, in bands; a set near the edge of a band also signs for the band
below, where its smaller partners are.

A set with more signatures of its own than a partner could spoil has no
partner, which settles most documents. The others are candidates of each other
only by their rarest signatures, as many as one partner could spoil and one
more, so passages that many texts share do not tie these together. No linked
pair is missed this way. The sets of connected candidates are then compared
exactly, block against block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import materialize
from shoplens.llm.batches import ROW, add_text_columns
from shoplens.llm.components import connected_components
from shoplens.llm.words import mix, split_words, text_slices, window_hashes

WIDTH = 5
SIMILARITY_PERCENT = 75

# Sets of up to SINGLES shingles sign every shingle. For larger ones the domain is cut into a power of 4 parts, such
# that a part holds 0.4 to 1.6 shingles on average: enough parts stay equal, and a signature covers more than one shingle.
SINGLES = 102
FULL = 1.6

# From this number of sets on, a signature only counts as frequent.
FREQUENT = 4096

# Sets compared at a time, and the bytes of their shingles.
BLOCK_SETS = 1024
BLOCK_BYTES = 1 << 20
FILTER_BITS = 20

# Sets that a task remembers to have signed, so that their copies need not sign again.
SIGNED = 1 << 16


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order.

    Texts of one to four words have one shingle, the whole sequence; those
    without words have none.
    """
    for _, data, bounds in text_slices(texts):
        words = split_words(data, bounds)
        at, hashes = window_hashes(words, WIDTH)
        cut = np.searchsorted(at, words.first)
        count = np.diff(words.first)
        for i in range(len(count)):
            if count[i] >= WIDTH:
                own = np.sort(hashes[cut[i] : cut[i + 1]])
                fresh = np.ones(len(own), dtype=bool)
                np.not_equal(own[1:], own[:-1], out=fresh[1:])
                yield own[fresh]
            else:
                short = words.hash[words.first[i] : words.first[i + 1]]
                rank = np.arange(1, len(short) + 1, dtype=np.uint64)
                yield mix(np.array([mix(short + rank).sum() + np.uint64(len(short))])) if len(short) else short


def _band(size: int) -> int:
    """The number of bits that tell a set's parts apart; 0 for sets that sign every shingle."""
    if size <= SINGLES:
        return 0
    return 2 * max(1, int(np.ceil(np.log2(size / FULL) / 2)))


def _sign_band(own: np.ndarray, band: int) -> np.ndarray:
    """One signature for each part of the domain that the set fills."""
    if band == 0:
        return mix(own)
    part = own >> np.uint64(64 - band)
    start = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    return mix(np.add.reduceat(mix(own), start) + part[start] * np.uint64(3) + np.uint64(band))


def set_signatures(own: np.ndarray, percent: int = SIMILARITY_PERCENT) -> list[tuple[int, int, np.ndarray]]:
    """A set's signatures as (band, spare, signatures) for each band it signs.

    A partner differs in at most size * (100 / percent - 1) shingles. Spare is
    the number of signatures that stay equal in spite of that, less one. A set
    that has none to spare also signs every shingle, where there always are.
    """
    size = len(own)
    if not size:
        return []
    spoiled = size * (100 - percent) // percent
    found = []
    for band in sorted({_band(size), _band(-(-size * percent // 100))}, reverse=True):
        signs = _sign_band(own, band)
        found.append((band, len(signs) - spoiled - 1, signs))
    if min(spare for _, spare, _ in found) < 0 and found[-1][0]:
        found.append((0, size - spoiled - 1, _sign_band(own, 0)))
    return found


def _set_key(own: np.ndarray) -> int:
    return int(mix(np.array([mix(own).sum() + np.uint64(len(own))]))[0].astype(np.int64))


def _describe(texts: pa.Array) -> list[pa.Array]:
    sets = [(_set_key(own) if len(own) else None, len(own)) for own in shingle_sets(texts)]
    return [pa.array([s[0] for s in sets], pa.int64()), pa.array([s[1] for s in sets], pa.int64())]


def _sign_texts(percent: int):
    """Rows (sign, node, band, spare) for every signature; equal sets near each other sign once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed: set[int] = set()
        for batch in batches:
            found = []
            for own in shingle_sets(batch.column(0)):
                if not len(own) or (node := _set_key(own)) in signed:
                    continue
                if len(signed) >= SIGNED:
                    signed.clear()
                signed.add(node)
                found += [(node, band, spare, signs) for band, spare, signs in set_signatures(own, percent)]
            if not found:
                continue
            sizes = [len(f[3]) for f in found]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([f[3] for f in found]).astype(np.int64)),
                    *(pa.array(np.repeat(np.array([f[i] for f in found], dtype=t), sizes)) for i, t in enumerate((np.int64, np.int8, np.int32))),
                ],
                names=["sign", "node", "band", "spare"],
            )

    return run


def _shared_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by sign and node, those whose sign several nodes have, with the number of these nodes.

    Holds one batch and fewer than FREQUENT rows of an unfinished group.
    """
    names = ["sign", "node", "band", "spare", "sets"]

    def shared(rows: list[np.ndarray], *frequent: int | None) -> pa.RecordBatch:
        start = np.flatnonzero(np.r_[True, rows[0][1:] != rows[0][:-1]])
        size = np.diff(np.r_[start, len(rows[0])])
        sets = np.minimum(size, FREQUENT)
        for sign in frequent:
            sets[rows[0][start] == sign] = FREQUENT
        sets = np.repeat(sets, size)
        return pa.RecordBatch.from_arrays([pa.array(c[sets > 1]) for c in (*rows, sets.astype(np.int32))], names=names)

    held, frequent, last_node = None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            rows = [np.concatenate(c) for c in zip(held, rows)]
        # Copies of a set may have signed in several tasks.
        fresh = np.r_[(rows[0][0], rows[1][0]) != last_node, (rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])]
        rows = [c[fresh] for c in rows]
        if not len(rows[0]):
            held = None
            continue
        cut = int(np.searchsorted(rows[0], rows[0][-1]))
        if rows[0][-1] == frequent or len(rows[0]) - cut >= FREQUENT:
            yield shared(rows, frequent, rows[0][-1])
            held, frequent, last_node = None, rows[0][-1], (rows[0][-1], rows[1][-1])
        else:
            if cut:
                yield shared([c[:cut] for c in rows], frequent)
            held = [c[cut:] for c in rows]
    if held is not None:
        yield shared(held, frequent)


def candidate_links(docs: DataFrame, text: str = "text", percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Links (a, b) of set keys such that linked sets are connected by them."""
    signs = docs.select(text).mapInArrow(_sign_texts(percent), "sign long, node long, band byte, spare int")
    signs = signs.repartition("sign").sortWithinPartitions("sign", "node")
    shared = signs.mapInArrow(_shared_signatures, "sign long, node long, band byte, spare int, sets int")
    own = Window.partitionBy("node", "band")
    # Rarest first; signatures that no other set has would come before all of these and need no row.
    chosen = shared.withColumns({
        "place": F.row_number().over(own.orderBy("sets", "sign")), "shared": F.count(F.lit(1)).over(own),
    }).filter("place <= shared - spare")
    chosen = materialize(chosen.select("sign", "node"), "candidate-signatures")
    least = chosen.groupBy("sign").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    return chosen.join(least, "sign").filter("node <> b").select(F.col("node").alias("a"), "b").distinct()


def compare_sets(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """Which sets are linked, as a square matrix.

    Sets of different sides are compared; if all are on one side, all are.
    """
    count = len(sets)
    size = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(count), size)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.r_[True, values[1:] != values[:-1]]
    column = np.cumsum(first) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((count, count), dtype=np.float32)
    width = max(1, (1 << 22) // count)
    cuts = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + width + 1, width))
    for i, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
        if hi > lo:
            block = np.zeros((count, width), dtype=np.float32)
            block[owner[lo:hi], column[lo:hi] - i * width] = 1
            common += block @ block.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    np.fill_diagonal(linked, False)
    if side.min() != side.max():
        linked &= side[:, None] != side[None, :]
    return linked


def _compare_blocks(percent: int):
    """Links within groups of rows (lo, hi, cluster, block, node, shingles) sorted by the first three columns."""

    def links(rows):
        nodes = np.array([r["node"] for r in rows])
        linked = compare_sets([np.frombuffer(r["shingles"], dtype=np.uint64) for r in rows],
                              np.array([r["block"] for r in rows]), percent)
        root = nodes.copy()
        while True:
            lower = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        degree = linked.sum(axis=1)
        hit = degree > 0
        return pa.RecordBatch.from_arrays([pa.array(nodes[hit]), pa.array(root[hit]), pa.array(degree[hit])], ["a", "b", "n_links"])

    def run(batches):
        key, rows = None, []
        for batch in batches:
            for row in batch.to_pylist():
                now = (row["cluster"], row["lo"], row["hi"])
                if now != key and rows:
                    yield links(rows)
                    rows = []
                key = now
                rows.append(row)
        if rows:
            yield links(rows)

    return run


def _read_sets(docs: DataFrame, members: DataFrame, text: str, key: str) -> DataFrame:
    """The shingle sets of the member sets, read from one document each.

    A bit table of fixed size over the members' document ids keeps most other
    texts from being split again; the join then decides exactly.
    """
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << FILTER_BITS))
    used = np.zeros(1 << FILTER_BITS, dtype=bool)
    used[[r[0] for r in members.select(slot.cast("int")).distinct().collect()]] = True
    used = docs.sparkSession.sparkContext.broadcast(np.packbits(used))

    def run(batches):
        bits = np.unpackbits(used.value).astype(bool)
        for batch in batches:
            hit = bits[batch.column(0).to_numpy(zero_copy_only=False)]
            sets = [own for own in shingle_sets(batch.column(1).filter(pa.array(hit))) if len(own)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_key(own) for own in sets], pa.int64()), pa.array([own.tobytes() for own in sets], pa.binary())],
                ["node", "shingles"])

    sets = docs.select(slot.cast("int"), F.col(text)).mapInArrow(run, "node long, shingles binary")
    return sets.join(members.select("node", "cluster", "blocks"), "node").dropDuplicates(["node"])


def near_duplicate_groups(
    docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Group documents linked by similar shingle sets, directly or through others.

    Returns the rows of ``docs`` without their text in the struct ``row``,
    with n_shingles (size of the set), group_key (the group's smallest
    ``key``) and n_links (how many different sets the document's set is linked
    with; equal sets count once). A document without words is alone. Repeated
    rows fall into one group; a NULL key never names a group that has others.

    Sets are told apart by 64-bit keys: among n different sets two coincide
    with a chance of n^2 / 2^65. Apart from that no link is missed.

    Texts that share a template are compared with each other only if they have
    little else: from about 0.4 to 0.5 similarity on. The work for such a
    family grows with the square of its different texts, in blocks of bounded
    memory.
    """
    described = materialize(add_text_columns(docs, _describe, "node long, n_shingles long", text, drop_text=True), "shingle-sets")
    clusters = connected_components(candidate_links(docs, text, percent))
    own_key = F.col(f"{ROW}.`{key}`")
    members = (
        described.groupBy("node").agg(F.min(own_key).alias(key), F.first("n_shingles").alias("n"))
        .join(clusters.withColumnRenamed("root", "cluster"), "node")
    )
    sizes = members.groupBy("cluster").agg(
        F.ceil(F.greatest(F.sum("n") * 8 / F.lit(BLOCK_BYTES), F.count(F.lit(1)) / F.lit(BLOCK_SETS))).cast("int").alias("blocks")
    )
    members = materialize(members.join(sizes, "cluster"), "cluster-members")

    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    sets = _read_sets(docs, members, text, key).withColumn("block", block)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = (
        sets.withColumn("other", other)
        .select("cluster", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"), "block", "node", "shingles")
        .repartition("cluster", "lo", "hi").sortWithinPartitions("cluster", "lo", "hi")
    )
    links = materialize(paired.mapInArrow(_compare_blocks(percent), "a long, b long, n_links long"), "set-links")

    roots = connected_components(links)
    degree = links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    nodes = roots.join(degree, "node", "left")
    placed = materialize(
        described.join(nodes, "node", "left")
        .withColumn("root", F.coalesce("root", "node")).withColumn("n_links", F.coalesce("n_links", F.lit(0))),
        "placed-documents",
    )
    smallest = placed.filter("root is not null").groupBy("root").agg(F.min(own_key).alias("group_key"))
    return placed.join(smallest, "root", "left").select(
        ROW, "n_shingles", F.coalesce("group_key", own_key).alias("group_key"), "n_links"
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Keep one document of each group, the one with the smallest key; columns stay as they are.

    Of repeated rows one stays. Documents without words are linked with
    nothing and all stay.
    """
    identity = F.xxhash64(F.col(key), F.col(text))
    named = docs.select(F.struct(F.col(key).alias("key"), identity.alias("identity")).alias("own"), F.col(text).alias("text"))
    groups = near_duplicate_groups(named, "text", "own").filter("n_shingles > 0")
    own = F.col(f"{ROW}.own")
    chosen = groups.groupBy(own["identity"].alias("_identity")).agg(
        F.count(F.lit(1)).alias("_copies"), F.first(own == F.col("group_key")).alias("_chosen")
    )
    # Only rows that go, or that repeat, are listed; all others pass the join untouched.
    listed = materialize(chosen.filter("not _chosen or _copies > 1"), "near-duplicates")
    rows = docs.select(F.struct("*").alias(ROW), identity.alias("_identity")).join(listed, "_identity", "left")
    kept = rows.filter("_chosen is null").select(f"{ROW}.*")
    repeated = listed.filter("_chosen")
    if repeated.isEmpty():
        return kept
    once = rows.filter("_chosen").dropDuplicates(["_identity"]).select(f"{ROW}.*")
    return kept.unionByName(once)
