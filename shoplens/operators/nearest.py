"""Exact nearest neighbours in a table of numeric features, without comparing all pairs.

Space is cut into cells of about equal size by median splits on whichever
feature spreads most. A row's own cell gives an upper bound on the distance of
its k-th neighbour; only cells whose bounding box lies within that bound are
searched after that. The splits come from a bounded sample, every row is
searched, and the result does not depend on the splits.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import materialize
from shoplens.functions.ranking import seeded_uniform
from shoplens.operators.churn import FEATURES

# Points that the splits are fitted to, and the fewest of them that a cell is cut from.
SAMPLE_POINTS = 50_000
LEAST_SAMPLE = 8
# Points that a task searches for, about.
TASK_POINTS = 2_000
# Distances computed at a time.
CHUNK = 1 << 20


def split_space(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Median splits as a binary tree: node i splits feature axis[i] at cut[i]; axis -1 marks a cell."""
    axis = np.full(2 ** (depth + 1), -1, dtype=np.int64)
    cut = np.zeros(len(axis))
    waiting = [(0, sample)]
    while waiting:
        node, points = waiting.pop()
        if 2 * node + 2 >= 2 ** (depth + 1) - 1 or len(points) < 2 * LEAST_SAMPLE:
            continue
        for a in np.argsort(-points.std(axis=0), kind="stable"):
            middle = np.median(points[:, a])
            # With many equal values the median can be the smallest one: then cut just above it.
            above = points[:, a][points[:, a] > points[:, a].min()]
            if len(above):
                middle = max(middle, above.min())
                right = points[:, a] >= middle
                axis[node], cut[node] = a, middle
                waiting += [(2 * node + 1, points[~right]), (2 * node + 2, points[right])]
                break
    return axis, cut


def cell_of(points: np.ndarray, axis: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The tree node at which each point ends."""
    node = np.zeros(len(points), dtype=np.int64)
    rows = np.arange(len(points))
    while (axis[node] >= 0).any():
        right = points[rows, np.maximum(axis[node], 0)] >= cut[node]
        node = np.where(axis[node] >= 0, 2 * node + 1 + right, node)
    return node


def _squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    total = np.zeros((len(x), len(y)))
    for i in range(x.shape[1]):
        total += (x[:, i, None] - y[None, :, i]) ** 2
    return total


def _chunks(rows: int, width: int):
    step = max(1, CHUNK // max(1, width))
    return ((at, min(rows, at + step)) for at in range(0, rows, step))


def _cells_in_reach(k: int, cells: np.ndarray, low: np.ndarray, high: np.ndarray):
    """For the points of one cell: every cell that can hold one of their k nearest rows."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        at = np.stack(group["at"].to_numpy())
        copies = group["ids"].map(len).to_numpy()
        rows = np.repeat(at, copies, axis=0)
        out_at, out_cell = [], []
        for lo, hi in _chunks(len(at), max(len(rows), len(cells))):
            if len(rows) >= k:
                bound = np.partition(_squared(at[lo:hi], rows), k - 1, axis=1)[:, k - 1]
            else:
                bound = np.full(hi - lo, np.inf)
            gap = np.zeros((hi - lo, len(cells)))
            for i in range(at.shape[1]):
                x = at[lo:hi, i, None]
                gap += np.maximum(0, np.maximum(low[None, :, i] - x, x - high[None, :, i])) ** 2
            point, cell = np.nonzero(gap <= bound[:, None])
            out_at += list(at[lo:hi][point])
            out_cell.append(cells[cell])
        return pd.DataFrame({"at": out_at, "cell": np.concatenate(out_cell)})

    return run


def _search_cell(k: int):
    """The k nearest rows of one cell for each point that visits it, ties by id."""

    def run(visitors: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        if not len(visitors) or not len(points):
            return pd.DataFrame({"at": [], "d2": [], "id": [], "y": []})
        rows = points.explode("ids").sort_values("ids", kind="stable")
        ids, y = rows["ids"].to_numpy(), np.stack(rows["at"].to_numpy())
        x = np.stack(visitors["at"].to_numpy())
        parts = []
        for lo, hi in _chunks(len(x), len(y)):
            d2 = _squared(x[lo:hi], y)
            best = np.argsort(d2, axis=1, kind="stable")[:, :k]
            point = np.repeat(np.arange(hi - lo), best.shape[1])
            best = best.ravel()
            parts.append(pd.DataFrame({"at": list(x[lo:hi][point]), "d2": d2[point, best], "id": ids[best], "y": list(y[best])}))
        return pd.concat(parts)

    return run


def nearest_neighbours(rows: DataFrame, k: int, features=FEATURES, key: str = "_id", block: int = 256) -> DataFrame:
    """Exact k nearest neighbours (Euclidean, self excluded) of every row; ties go to the smaller key.

    Equal points are searched once: of a point's copies only the k + 1 with the
    smallest keys can be anyone's neighbour, so a point shared by a large part
    of all rows costs no more than another. ``block`` is the number of points
    a cell aims at. Features must not be NULL. Returns (``key``, ``nb_rank``
    1..k, neighbour features as ``y_<f>``).
    """
    at = F.array(*[F.col(f).cast("double") for f in features])
    rows = rows.select(F.col(key).alias("id"), at.alias("at"))
    id_type = rows.schema["id"].dataType.simpleString()
    copy = F.row_number().over(Window.partitionBy("at").orderBy("id"))
    points = materialize(
        rows.withColumn("_copy", copy).filter(F.col("_copy") <= k + 1).groupBy("at").agg(F.collect_list("id").alias("ids")),
        "distinct-points",
    )
    count = points.count()
    share = min(1.0, SAMPLE_POINTS / max(1, count))
    sample = np.array([r[0] for r in points.filter(seeded_uniform(0, "at") < share).select("at").collect()])
    depth = max(0, math.ceil(math.log2(max(1, count) / block)))
    axis, cut = split_space(sample.reshape(-1, len(features)), min(depth, int(math.log2(SAMPLE_POINTS / LEAST_SAMPLE))))

    def assign(batches):
        for batch in batches:
            if len(batch):
                yield batch.assign(cell=cell_of(np.stack(batch["at"].to_numpy()), axis, cut))

    points = materialize(points.mapInPandas(assign, f"at array<double>, ids array<{id_type}>, cell long"), "point-cells")
    # One row for each cell; the sample bounds their number.
    edges = [f(F.col("at")[i]).alias(f"{n}{i}") for n, f in (("low", F.min), ("high", F.max)) for i in range(len(features))]
    boxes = np.array([tuple(r) for r in points.groupBy("cell").agg(*edges).collect()], dtype=float).reshape(-1, 1 + 2 * len(features))
    low, high = boxes[:, 1 : 1 + len(features)], boxes[:, 1 + len(features) :]

    # Cells have few bytes but take many comparisons, so their tasks are not left to adaptive execution, which goes by size.
    tasks = math.ceil(count / TASK_POINTS) or 1
    cells = points.repartition(tasks, "cell").groupBy("cell")
    reach = _cells_in_reach(k + 1, boxes[:, 0].astype(np.int64), low, high)
    visits = cells.applyInPandas(reach, "at array<double>, cell long")
    found = (
        visits.repartition(tasks, "cell").groupBy("cell").cogroup(cells)
        .applyInPandas(_search_cell(k + 1), f"at array<double>, d2 double, id {id_type}, y array<double>")
        .groupBy("at")
        .agg(F.slice(F.sort_array(F.collect_list(F.struct("d2", "id", "y"))), 1, k + 1).alias("near"))
    )
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)
    ranked = rows.join(found, "at").select("id", F.posexplode(others).alias("_pos", "n"))
    return ranked.select(
        F.col("id").alias(key), (F.col("_pos") + 1).alias("nb_rank"), *[F.col("n.y")[i].alias(f"y_{f}") for i, f in enumerate(features)]
    )
