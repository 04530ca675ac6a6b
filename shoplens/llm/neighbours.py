"""Approximate nearest neighbours by inner product, from pruned directed graphs.

Vectors are spread over shards, and each shard links its vectors into a graph:
a greedy search for a vector proposes neighbours, and pruning keeps an edge
only if no kept neighbour is much closer to its end, so edges point in
different directions. A query walks every shard's graph with a beam of the
best vectors so far, and the shards' results are merged.

Equal vectors are one point of a graph, which remembers only as many of their
ids as a result can hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import materialize

SHARD_POINTS = 16_384
# Queries that one task streams past an index; the index is copied once for each block of them.
QUERY_BLOCK = 1 << 18

# Edges per point, width of the beam when building, and how much longer a detour may be before an edge is kept.
DEGREE = 32
BUILD_BEAM = 64
RELAX = 1.2
BATCH = 512


def beam_search(points: np.ndarray, graph: np.ndarray, start: np.ndarray, queries: np.ndarray, beam: int, spread: int = 4):
    """The ``beam`` nearest points (by squared distance) found for each query, nearest first.

    Every step opens each query's ``spread`` nearest points not yet opened and
    looks at their neighbours; a query ends once its whole beam is open.
    Returns (points, distances); missing places hold -1.
    """
    count = len(queries)
    rows = np.arange(count)[:, None]
    norm = np.einsum("nd,nd->n", points, points)
    seen = np.zeros((count, len(points) + 1), dtype=bool)
    seen[:, -1] = True

    def distance(ids: np.ndarray, of: np.ndarray) -> np.ndarray:
        near = points[ids]
        return norm[ids] - 2 * np.matmul(near, queries[of][:, :, None])[:, :, 0]

    found = np.full((count, beam), -1)
    away = np.full((count, beam), np.inf, dtype=np.float32)
    entries = np.broadcast_to(start[:beam], (count, min(beam, len(start))))
    found[:, : entries.shape[1]] = entries
    away[:, : entries.shape[1]] = distance(entries, rows[:, 0])
    seen[rows, entries] = True
    open_ = np.zeros((count, beam), dtype=bool)
    live = np.arange(count)
    while len(live):
        closed = np.where(open_[live] | (found[live] < 0), np.inf, away[live])
        pick = np.argpartition(closed, spread - 1, axis=1)[:, :spread]
        usable = np.isfinite(np.take_along_axis(closed, pick, axis=1))
        going = usable.any(axis=1)
        live, pick, usable = live[going], pick[going], usable[going]
        if not len(live):
            break
        own = live[:, None]
        np.put_along_axis(opened := open_[live], pick, True, axis=1)
        open_[live] = opened
        next_ = np.where(usable[:, :, None], graph[np.take_along_axis(found[live], pick, axis=1)], -1).reshape(len(live), -1)
        next_.sort(axis=1)
        next_[:, 1:][next_[:, 1:] == next_[:, :-1]] = -1
        fresh = ~seen[own, next_]
        seen[own, next_] = True
        next_ = np.where(fresh, next_, -1)
        far = np.where(fresh, distance(next_, live), np.inf).astype(np.float32)
        all_ids = np.concatenate([found[live], next_], axis=1)
        all_far = np.concatenate([away[live], far], axis=1)
        all_open = np.concatenate([open_[live], np.zeros_like(fresh)], axis=1)
        best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        found[live] = np.take_along_axis(all_ids, best, axis=1)
        away[live] = np.take_along_axis(all_far, best, axis=1)
        open_[live] = np.take_along_axis(all_open, best, axis=1)
    order = np.argsort(away, axis=1)
    found, away = np.take_along_axis(found, order, axis=1), np.take_along_axis(away, order, axis=1)
    return np.where(np.isfinite(away), found, -1), away


def prune(points: np.ndarray, owner: np.ndarray, near: np.ndarray, degree: int = DEGREE, relax: float = RELAX) -> np.ndarray:
    """Choose up to ``degree`` diverse neighbours of each owner among its candidates (-1: none).

    Takes the nearest candidate, drops all that lie much nearer to it than to
    the owner, and goes on with the rest.
    """
    near = np.sort(near, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near[near == owner[:, None]] = -1
    vectors = points[near]
    far = ((vectors - points[owner][:, None]) ** 2).sum(axis=2)
    far[near < 0] = np.inf
    order = np.argsort(far, axis=1)[:, : 4 * degree]
    near, far = np.take_along_axis(near, order, axis=1), np.take_along_axis(far, order, axis=1)
    vectors = points[near]
    norm = (vectors**2).sum(axis=2)
    apart = norm[:, :, None] + norm[:, None, :] - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
    chosen = np.full((len(owner), degree), -1)
    rows = np.arange(len(owner))
    for i in range(degree):
        best = far.argmin(axis=1)
        left = np.isfinite(far[rows, best])
        if not left.any():
            break
        chosen[left, i] = near[rows, best][left]
        far[(relax**2 * apart[rows, best] <= far) | ~left[:, None]] = np.inf
        far[rows, best] = np.inf
    return chosen


def build_graph(points: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of every point (-1: none) and the points where searches start.

    Points enter in random order, in batches that double until BATCH: each is
    searched in the graph so far, keeps pruned neighbours among what the search
    saw, and these link back to it.
    """
    count = len(points)
    order = np.random.default_rng(seed).permutation(count)
    graph = np.full((count + 1, DEGREE), -1)
    centre = points.mean(axis=0)
    start = np.array([order[((points[order[:1024]] - centre) ** 2).sum(axis=1).argmin()]])
    order = order[order != start[0]]
    at, size = 0, 1
    while at < len(order):
        new = order[at : at + size]
        at, size = at + len(new), min(BATCH, 2 * size)
        found, _ = beam_search(points, graph, start, points[new], BUILD_BEAM)
        # Points of one batch do not meet in the search; a few of them are offered to each other.
        peers = np.stack([np.roll(new, i) for i in range(1, min(9, len(new)))], axis=1) if len(new) > 1 else np.full((1, 1), -1)
        graph[new] = prune(points, new, np.concatenate([found, peers], axis=1))
        source, target = np.repeat(new, DEGREE), graph[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        touched, first, many = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(touched), min(int(many.max()), 3 * DEGREE)), -1)
        place = np.arange(len(target)) - np.repeat(first, many)
        fits = place < back.shape[1]
        back[np.repeat(np.arange(len(touched)), many)[fits], place[fits]] = source[fits]
        joined = np.concatenate([graph[touched], back], axis=1)
        full = (joined >= 0).sum(axis=1) > DEGREE
        graph[touched[~full]] = -np.sort(-joined[~full], axis=1)[:, :DEGREE]
        if full.any():
            graph[touched[full]] = prune(points, touched[full], joined[full])
    return graph, start


def lift(vectors: np.ndarray) -> np.ndarray:
    """Add a coordinate that gives all vectors one length, so that the nearest have the largest inner product."""
    power = (vectors.astype(np.float64) ** 2).sum(axis=1)
    return np.concatenate([vectors, np.sqrt(np.maximum(power.max() - power, 0))[:, None]], axis=1).astype(np.float32)


def _usable(vectors: pa.Array) -> list[np.ndarray | None]:
    """The vectors as doubles; None for those that are NULL, zero or hold NULL or non-finite components."""
    out = []
    for value in vectors:
        own = np.array(value.values.to_numpy(zero_copy_only=False), dtype=np.float64) if value.is_valid else np.empty(0)
        out.append(own if len(own) and np.isfinite(own).all() and own.any() else None)
    return out


def _points(most: int):
    """Distinct vectors of a partition's batches with their ``most`` smallest ids."""
    def run(batches):
        for batch in batches:
            ids: dict[bytes, list[int]] = {}
            for key, own in zip(batch.column(0).to_pylist(), _usable(batch.column(1))):
                if own is not None and key is not None:
                    ids.setdefault((own + 0.0).tobytes(), []).append(key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(ids), pa.binary()), pa.array([sorted(x)[:most] for x in ids.values()], pa.list_(pa.int64()))], ["vector", "ids"])

    return run


def _index_shard(most: int):
    def run(table: pa.Table) -> pa.Table:
        merged: dict[bytes, list[int]] = {}
        for vector, ids in zip(table["vector"].to_pylist(), table["ids"].to_pylist()):
            merged[vector] = sorted(merged.get(vector, []) + ids)[:most]
        vectors = np.frombuffer(b"".join(merged), dtype=np.float64).reshape(len(merged), -1)
        graph, start = build_graph(lift(vectors))
        row = {"shard": table["shard"][:1], "vectors": pa.array([vectors.tobytes()], pa.binary()),
               "graph": pa.array([graph.astype(np.int32).tobytes()], pa.binary()), "start": pa.array([int(start[0])], pa.int32()),
               "ids": pa.array([list(merged.values())], pa.list_(pa.list_(pa.int64())))}
        return pa.table(row)

    return run


def _search_shards(count: int, beam: int):
    """Search for the queries that follow each index in the stream of rows; one index is in memory at a time."""
    def run(batches):
        place = None
        for batch in batches:
            places = batch["place"].to_numpy()
            ends = [*(np.flatnonzero(np.diff(places)) + 1), len(places)] if len(places) else []
            for at, to in zip([0, *ends], ends):
                rows = batch.slice(at, to - at)
                if rows["vectors"][0].is_valid:
                    place, ids, first = places[at], rows["ids"][0].as_py(), np.array([rows["start"][0].as_py()])
                    vectors = np.frombuffer(rows["vectors"][0].as_py(), dtype=np.float64).reshape(len(ids), -1)
                    graph = np.frombuffer(rows["graph"][0].as_py(), dtype=np.int32).reshape(-1, DEGREE)
                    points, rows = lift(vectors), rows.slice(1)
                # Queries of a length that no vector has follow no index of their own.
                if not rows.num_rows or place != places[at]:
                    continue
                own, wanted = rows["query_id"].to_pylist(), np.frombuffer(b"".join(rows["vector"].to_pylist()), dtype=np.float64).reshape(rows.num_rows, -1)
                flat = np.concatenate([wanted, np.zeros((len(wanted), 1))], axis=1).astype(np.float32)
                for start in range(0, len(wanted), BATCH):
                    found, _ = beam_search(points, graph, first, flat[start : start + BATCH], beam)
                    near_ids = []
                    for i, near in enumerate(found, start):
                        near = near[near >= 0]
                        score = vectors[near] @ wanted[i]
                        best = np.argsort(-score, kind="stable")[: count + 1]
                        near_ids += [(own[i], key, score[p]) for p in best for key in ids[near[p]] if key != own[i]]
                    if near_ids:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, k) for c, k in zip(zip(*near_ids), (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int = 20, beam: int = 128, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``count`` vectors with the largest inner product found for each query, other than the query itself.

    ``queries`` has the same two columns as ``vectors``. Returns query_id, rank
    (from 1, ties by smaller id), vec_id and the exact score in double
    precision. Vectors (or queries) that are NULL, zero, or hold NULL or
    non-finite components take no part, nor do rows with a NULL id; vectors are
    compared with those of their own length only. A wider ``beam`` finds more
    and takes longer.
    """
    points = materialize(vectors.select(key, vector).mapInArrow(_points(count + 1), "vector binary, ids array<long>"), "points")
    total = points.count()
    shards = max(1, -(-total // SHARD_POINTS))
    size = F.octet_length("vector")
    shard = F.struct(size.alias("size"), F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("part"))
    index = points.withColumn("shard", shard).groupBy("shard").applyInArrow(
        _index_shard(count + 1), "shard struct<size:int,part:long>, vectors binary, graph binary, start int, ids array<array<long>>"
    )
    index = materialize(index, "graph-index")

    asked = queries.select(key, vector).mapInArrow(_points(1 << 62), "vector binary, ids array<long>").select("vector", F.explode("ids").alias("query_id"))
    asked = materialize(asked.distinct(), "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = asked.select("query_id", "vector", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"), every(shards).alias("part"), size.alias("size"))
    spread = index.select("vectors", "graph", "start", "ids", "shard.*", every(blocks).alias("block"))
    # Each index comes right before its queries, as it has no query_id.
    rows = asked.unionByName(spread, allowMissingColumns=True).withColumn("place", F.xxhash64("size", "part", "block"))
    near = rows.drop("size", "part", "block").repartition("place").sortWithinPartitions("place", F.asc_nulls_first("query_id")).mapInArrow(
        _search_shards(count, beam), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
