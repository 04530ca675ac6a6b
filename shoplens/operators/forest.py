"""Random forests that grow with the data: no machine holds a whole forest, or all rows of a tree.

Features are cut into bins, so a customer becomes one number, its code, and
customers with equal codes and labels are counted instead of repeated. While a
tree's node has too many rows for one task, its split is chosen from counts
added up over all parts of the table. Each smaller node, a cell, is then grown
to the end in a task of its own. Trees are stored cell by cell, and rows are
scored by sending their codes to the cells that they reach.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import materialize

# Bins per feature, and the bits that hold one.
BINS = 32
BITS = 5
# Rows of a table part and of a cell, at most; a cell's are counted with repeats.
PART_ROWS = 20_000
CELL_ROWS = 1_000_000
# Nodes whose splits are chosen at a time.
NODE_BLOCK = 2048
# Smaller gains are rounding errors.
LEAST_GAIN = 1e-9

NODES = "tree int, cell long, above array<double>, split array<int>, left array<int>, share array<double>, gains array<double>"


def fit_cuts(rows: DataFrame, width: int) -> list[list[float]]:
    """Bin borders of each feature: quantiles, spread over the distinct ones where some values are very frequent."""
    values = vector_to_array("features")
    columns = rows.select(*[values[i].alias(f"f{i}") for i in range(width)])
    found = columns.approxQuantile(columns.columns, [i / 1000 for i in range(1001)], 0.0005)
    borders = [np.unique(q)[:-1] for q in found]
    return [b[np.unique(np.linspace(0, len(b) - 1, BINS - 1).round().astype(int))].tolist() if len(b) else [] for b in borders]


def code_of(cuts: list[list[float]]) -> F.Column:
    """The bins of a row's features as one number."""

    @F.pandas_udf("long")
    def code(features: pd.Series) -> pd.Series:
        x = np.array(features.tolist(), dtype=float).reshape(len(features), len(cuts))
        return pd.Series(sum(np.searchsorted(c, x[:, i]).astype(np.int64) << (BITS * i) for i, c in enumerate(cuts)), dtype="int64")

    return code(vector_to_array("features"))


def bin_of(code: np.ndarray, feature: np.ndarray) -> np.ndarray:
    """The bin of one feature for each row."""
    return (code >> (BITS * feature)) & (BINS - 1)


def tried_features(seed: int, tree: int, path: np.ndarray, width: int) -> np.ndarray:
    """The features that may split each node: a random choice fixed by seed, tree and the node's place in it."""
    with np.errstate(over="ignore"):
        h = path.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, width + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
        h += np.uint64(seed * 1_000_003 + tree) * np.uint64(0x8CB92BA72F3D8DD7)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return np.argsort(h ^ (h >> np.uint64(31)), axis=1)[:, : math.ceil(math.sqrt(width))]


def count_bins(node: np.ndarray, tried: np.ndarray, code: np.ndarray, label: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Rows by node, tried feature, bin and label."""
    size = len(tried) * BINS * 2
    counts = [np.bincount((node * BINS + bin_of(code, feature[node])) * 2 + label, n, size) for feature in tried.T]
    return np.stack([c.reshape(len(tried), BINS, 2) for c in counts], axis=1)


def best_splits(counts: np.ndarray, tried: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each node's largest fall in Gini impurity (times weight), with the feature and the last bin on the left.

    Most nodes are small and fill few of their bins, so only filled bins are looked at.
    """

    def impurity(none: np.ndarray, some: np.ndarray) -> np.ndarray:
        none, some = none * weights[0], some * weights[1]
        return 2 * none * some / np.maximum(none + some, 1e-300)

    counts = counts.reshape(-1, 2)
    filled = np.flatnonzero(counts[:, 0] + counts[:, 1])
    series = filled // BINS
    first = np.flatnonzero(np.diff(series, prepend=-1))
    many = np.diff(first, append=len(filled))
    left, right = [], []
    for label in (0, 1):
        here = counts[filled, label]
        upto = here.cumsum()
        left.append(upto - np.repeat(upto[first] - here[first], many))
        total = np.add.reduceat(here, first)
        right.append(np.repeat(total, many) - left[label])
    gain = impurity(left[0] + right[0], left[1] + right[1]) - impurity(*left) - impurity(*right)
    gain[np.minimum(left[0] + left[1], right[0] + right[1]) < least] = 0
    node = series // tried.shape[1]
    most = np.maximum.reduceat(gain, first[:: tried.shape[1]])
    best = np.flatnonzero(gain == most[node])
    best = best[np.flatnonzero(np.diff(node[best], prepend=-1))]
    return most, tried[node[best], series[best] % tried.shape[1]], filled[best] % BINS


def grow(tree: int, cell: int, key: np.ndarray, n: np.ndarray, seed: int, width: int, weights: np.ndarray, depth: int, least: int) -> dict:
    """Grow a cell to the end, level by level. A node's right child follows its left one."""
    code, label = key >> 1, key & 1
    node, path = np.zeros(len(key), dtype=np.int64), np.array([cell])
    gains, levels, size = np.zeros(width), [], 0
    while len(path):
        size += len(path)
        total = np.bincount(node * 2 + label, n, len(path) * 2).reshape(-1, 2)
        split, left = np.full((2, len(path)), -1)
        levels.append((split, left, total[:, 1] * weights[1] / (total @ weights)))
        mixed = np.flatnonzero(total.all(axis=1))
        if int(path[0]).bit_length() > depth or not len(mixed):
            break
        place = np.full(len(path), -1)
        place[mixed] = np.arange(len(mixed))
        tried = tried_features(seed, tree, path[mixed], width)
        node = place[node]
        order = np.argsort(node, kind="stable")[np.count_nonzero(node < 0) :]
        node, code, label, n = node[order], code[order], label[order], n[order]
        found = []
        for at in range(0, len(mixed), NODE_BLOCK):
            some, block = slice(*np.searchsorted(node, [at, at + NODE_BLOCK])), tried[at : at + NODE_BLOCK]
            found.append(best_splits(count_bins(node[some] - at, block, code[some], label[some], n[some]), block, weights, least))
        gain, feature, cut = (np.concatenate(part) for part in zip(*found))
        good = np.flatnonzero(gain > LEAST_GAIN)
        gains += np.bincount(feature[good], gain[good], width)
        split[mixed[good]] = feature[good] * BINS + cut[good]
        left[mixed[good]] = size + 2 * np.arange(len(good))
        place = np.full(len(mixed), -1)
        place[good] = np.arange(len(good))
        rows = place[node] >= 0
        node, code, label, n = node[rows], code[rows], label[rows], n[rows]
        node = 2 * place[node] + (bin_of(code, feature[node]) > cut[node])
        path = (2 * path[mixed[good], None] + [0, 1]).ravel()
    split, left, share = (np.concatenate(part) for part in zip(*levels))
    return {"split": split, "left": left, "share": share, "gains": gains}


def reached_cells(top: dict[int, tuple], code: np.ndarray) -> np.ndarray:
    """The cell of one tree that each row falls into, by the splits above the cells: node i has children 2i and 2i + 1."""
    cell = np.ones(len(code), dtype=np.int64)
    if top:
        path = np.array(sorted(top))
        split = np.array([top[p][0] for p in path.tolist()])
        row = np.arange(len(code))
        while len(row):
            at = np.minimum(np.searchsorted(path, cell[row]), len(path) - 1)
            inner = path[at] == cell[row]
            row, at = row[inner], at[inner]
            cell[row] = 2 * cell[row] + (bin_of(code[row], split[at] // BINS) > split[at] % BINS)
    return cell


def by_part(rows: DataFrame, key: str, size: int):
    """Rows in parts of about PART_ROWS, over twice as many tasks as parts.

    A part has few bytes but is worked on once for every tree, so parts must
    not be put together by size, as adaptive execution does with small shuffles.
    """
    parts = math.ceil(size / PART_ROWS) or 1
    return rows.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts))).repartition(2 * parts, "part").groupBy("part")


def by_cell(cell: np.ndarray):
    """(cell, its rows) for each cell."""
    order = np.argsort(cell, kind="stable")
    found, first = np.unique(cell[order], return_index=True)
    return zip(found.tolist(), np.split(order, first[1:]))


def fit_forest(rows: DataFrame, width: int, label: str, weight: str | None = None, trees: int = 100, depth: int = 30,
               least: int = 1, seed: int = 42, cell_rows: int = CELL_ROWS) -> Forest:
    """Fit a forest to rows with a ``features`` vector and a label of 0 or 1.

    Every tree learns from as many rows as there are, drawn with replacement.
    ``least`` is the fewest drawn rows on either side of a split.
    """
    spark = rows.sparkSession
    cuts = fit_cuts(rows, width)
    key = (code_of(cuts) * 2 + F.col(label)).alias("key")
    counted = rows.select(key, (F.col(weight) if weight else F.lit(1.0)).alias("w")).groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("w").alias("w"))
    counted = materialize(counted, "forest-rows")
    classes = {r["label"]: r for r in counted.groupBy((F.col("key") % 2).alias("label")).agg(F.max("w").alias("w"), F.sum("n").alias("n"), F.count("n").alias("keys")).collect()}
    weights = np.array([classes[c]["w"] if c in classes else 1.0 for c in (0, 1)])
    mass = [classes[c]["n"] * weights[c] if c in classes else 0.0 for c in (0, 1)]
    size = sum(c["keys"] for c in classes.values())
    parts = by_part(counted, "key", size)
    tops: list[dict[int, tuple]] = [{} for _ in range(trees)]
    whole = {(t, 1) for t in range(trees)} if size > cell_rows else set()
    ended: set[tuple[int, int]] = set()

    def drawn(frame: pd.DataFrame, some):
        """The rows that some of the trees drew from a part, by cell."""
        frame = frame.sort_values("key")
        keys, n, part = frame["key"].to_numpy(), frame["n"].to_numpy(), int(frame["part"].iloc[0])
        for tree in some:
            times = np.random.default_rng([seed, tree, part]).poisson(n)
            key, times = keys[times > 0], times[times > 0]
            for cell, at in by_cell(reached_cells(tops[tree], key >> 1)):
                yield tree, cell, key[at], times[at]

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for tree, cell, key, n in drawn(frame, sorted({t for t, _ in whole})):
            if (tree, cell) in whole:
                tried = tried_features(seed, tree, np.array([cell]), width)
                found.append((tree, cell, count_bins(np.zeros(len(key), dtype=np.int64), tried, key >> 1, key & 1, n).ravel()))
        return pd.DataFrame(found, columns=["tree", "cell", "counts"])

    def choose(frame: pd.DataFrame) -> pd.DataFrame:
        tree, cell = int(frame["tree"].iloc[0]), int(frame["cell"].iloc[0])
        tried = tried_features(seed, tree, np.array([cell]), width)
        counts = np.sum(frame["counts"].to_list(), axis=0).reshape(1, -1, BINS, 2)
        (gain,), (feature,), (cut,) = best_splits(counts, tried, weights, least)
        total = counts[0, 0].sum(axis=0)
        left = counts[0, list(tried[0]).index(feature), : cut + 1].sum()
        share = total[1] * weights[1] / (total @ weights)
        return pd.DataFrame([(tree, cell, feature * BINS + cut, share, gain, left, total.sum() - left)], columns=["tree", "cell", "split", "share", "gain", "left", "right"])

    while whole:
        counts = parts.applyInPandas(count, "tree int, cell long, counts array<double>").groupBy("tree", "cell")
        chosen = counts.applyInPandas(choose, "tree int, cell long, split int, share double, gain double, left double, right double").collect()
        whole = set()
        for r in chosen:
            if r["gain"] <= LEAST_GAIN or r["cell"].bit_length() > depth:
                ended.add((r["tree"], r["cell"]))
                continue
            tops[r["tree"]][r["cell"]] = (r["split"], r["share"], r["gain"])
            whole |= {(r["tree"], 2 * r["cell"] + side) for side, n in enumerate((r["left"], r["right"])) if n > cell_rows}

    def deal(frame: pd.DataFrame) -> pd.DataFrame:
        """The drawn rows; of a cell that can't be split, only the number of each label."""
        found = [(t, c, np.array([0, 1]), np.bincount(key & 1, n, 2).astype(int)) if (t, c) in ended else (t, c, key, n) for t, c, key, n in drawn(frame, range(trees))]
        return pd.DataFrame(found, columns=["tree", "cell", "key", "n"])

    def finish(frame: pd.DataFrame) -> pd.DataFrame:
        tree, cell = int(frame["tree"].iloc[0]), int(frame["cell"].iloc[0])
        key, n = (np.concatenate(frame[c].to_list()) for c in ("key", "n"))
        above = [tops[tree][cell >> up][1] for up in range(cell.bit_length() - 1, 0, -1)]
        limit = 0 if (tree, cell) in ended else depth
        return pd.DataFrame([{"tree": tree, "cell": cell, "above": above, **grow(tree, cell, key, n, seed, width, weights, limit, least)}])

    tasks = trees * math.ceil((size or 1) / 2_000_000)
    dealt = parts.applyInPandas(deal, "tree int, cell long, key array<long>, n array<int>").repartition(tasks, "tree", "cell")
    nodes = materialize(dealt.groupBy("tree", "cell").applyInPandas(finish, NODES), "forest-nodes")
    gains = np.zeros((trees, width))
    for r in nodes.groupBy("tree").agg(F.array(*[F.sum(F.col("gains")[i]) for i in range(width)]).alias("gains")).collect():
        gains[r["tree"]] = r["gains"]
    for tree, top in enumerate(tops):
        for split, _, gain in top.values():
            gains[tree, split // BINS] += gain
    gains = (gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)).sum(axis=0)
    about = {
        "cuts": cuts, "depth": depth, "prior": mass[1] / (sum(mass) or 1.0), "importances": (gains / (gains.sum() or 1.0)).tolist(),
        "tops": [[[p, *map(float, node)] for p, node in top.items()] for top in tops], "tasks": tasks,
    }
    return Forest(nodes, about)


class Forest(Model, MLWritable, MLReadable):
    """A fitted forest: a table with the nodes of every cell, and a small description."""

    def __init__(self, nodes: DataFrame, about: dict, only: int | None = None):
        super().__init__()
        self.nodes, self.about, self.only = nodes, about, only

    @property
    def featureImportances(self):
        return Vectors.dense(self.about["importances"])

    @property
    def trees(self) -> list[Forest]:
        """Each tree as a model of its own."""
        return [Forest(self.nodes.filter(F.col("tree") == t), self.about, t) for t in range(len(self.about["tops"]))]

    def scores(self, rows: DataFrame, settings: list[tuple[int, int]]) -> DataFrame:
        """The rows with ``scores``: the share of class 1 by the first trees, cut at a depth, for each (trees, depth)."""
        cuts, prior, tasks = self.about["cuts"], self.about["prior"], self.about["tasks"]
        tops = {t: {int(p): (int(split), share) for p, split, share, _ in top} for t, top in enumerate(self.about["tops"])}
        tops = {t: top for t, top in tops.items() if self.only in (None, t)}
        depths, single = sorted({depth for _, depth in settings}), self.only is not None
        coded = rows.withColumn("_code", code_of(cuts))
        codes = materialize(coded.select("_code").distinct(), "forest-codes")
        parts = by_part(codes, "_code", codes.count())

        def deal(frame: pd.DataFrame) -> pd.DataFrame:
            code, part = np.sort(frame["_code"].to_numpy()), int(frame["part"].iloc[0])
            found = [(part, t, cell, code[at]) for t, top in tops.items() for cell, at in by_cell(reached_cells(top, code))]
            return pd.DataFrame(found, columns=["part", "tree", "cell", "code"])

        def walk(dealt: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
            """The shares at each depth that the codes of a cell come to."""
            if len(dealt) and len(cells):
                tree = cells.iloc[0]
                above, split, left, share = (np.asarray(tree[c]) for c in ("above", "split", "left", "share"))
            else:
                above, split, left, share = np.zeros(0), np.array([-1]), np.array([-1]), np.array([prior])
            found = []
            for part, t, code in zip(dealt["part"], dealt["tree"], dealt["code"]):
                at, row, level, shares = np.zeros(len(code), dtype=np.int64), np.arange(len(code)), len(above), []
                for depth in depths:
                    while level < depth and len(row):
                        row = row[split[at[row]] >= 0]
                        s = split[at[row]]
                        at[row] = left[at[row]] + (bin_of(code[row], s // BINS) > s % BINS)
                        level += 1
                    shares.append(np.full(len(code), above[depth]) if depth < len(above) else share[at])
                found.append((part, t, code, np.concatenate(shares)))
            return pd.DataFrame(found, columns=["part", "tree", "code", "shares"])

        def average(frame: pd.DataFrame) -> pd.DataFrame:
            """Means over the trees, added up in their order so that repeated runs agree to the last digit."""
            frame = frame.sort_values("tree")
            code = np.unique(np.concatenate(frame["code"].to_list()))
            total = np.zeros((len(code), len(settings)))
            for tree, some, shares in zip(frame["tree"], frame["code"], frame["shares"]):
                at, shares = np.searchsorted(code, some), shares.reshape(len(depths), -1)
                for i, (count, depth) in enumerate(settings):
                    if tree < count or single:
                        total[at, i] += shares[depths.index(depth)]
            means = total / [1 if single else count for count, _ in settings]
            return pd.DataFrame({"_code": code, "scores": list(means)})

        dealt = parts.applyInPandas(deal, "part long, tree int, cell long, code array<long>")
        dealt, nodes = (table.repartition(tasks, "tree", "cell").groupBy("tree", "cell") for table in (dealt, self.nodes))
        reached = dealt.cogroup(nodes).applyInPandas(walk, "part long, tree int, code array<long>, shares array<double>")
        scored = materialize(reached.groupBy("part").applyInPandas(average, "_code long, scores array<double>"), "forest-scores")
        return coded.join(scored, "_code").drop("_code")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = self.scores(dataset, [(len(self.about["tops"]), self.about["depth"])])
        share = F.col("scores")[0]
        both = array_to_vector(F.array(1 - share, share))
        return scored.withColumns({"rawPrediction": both, "probability": both, "prediction": (share > 0.5).cast("double")}).drop("scores")

    def write(self) -> MLWriter:
        return ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return ForestReader()


class ForestWriter(MLWriter):
    def __init__(self, forest: Forest):
        super().__init__()
        self.forest = forest

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.forest, path, self.sparkSession, extraMetadata={"forest": self.forest.about})
        self.forest.nodes.write.parquet(f"{path}/nodes")


class ForestReader(MLReader):
    def load(self, path: str) -> Forest:
        about = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        forest = Forest(self.sparkSession.read.parquet(f"{path}/nodes"), about["forest"])
        forest._resetUid(about["uid"])
        return forest
