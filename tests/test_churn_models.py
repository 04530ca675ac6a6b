"""Churn evaluation, sampling and model operators on small tables built here."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from shoplens.functions.ranking import rank_within, running_sums, seeded_uniform
from shoplens.operators import metrics, models, sampling
from shoplens.operators.churn import FEATURES


def _scored(spark, labels, scores):
    rows = [(f"c{i}", int(y), float(s)) for i, (y, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "customer_unique_id string, churn int, probability double")


def test_auc_and_average_precision_golden_case(spark):
    scored = _scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    (auc,) = metrics.roc_auc(scored).collect()
    assert auc["auc"] == pytest.approx(0.75)
    assert (auc["positives"], auc["negatives"]) == (2, 2)
    (ap,) = metrics.average_precision(scored).collect()
    assert ap["ap"] == pytest.approx(0.833333, abs=1e-6)


def _brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def _brute_ap(labels, scores):
    total = sum(labels)
    ap, prev = 0.0, 0.0
    for t in sorted(set(scores), reverse=True):
        chosen = [y for y, s in zip(labels, scores) if s >= t]
        recall = sum(chosen) / total
        ap += (recall - prev) * (sum(chosen) / len(chosen))
        prev = recall
    return ap


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_curve_metrics_match_brute_force_with_ties(spark, seed):
    rnd = random.Random(seed)
    labels = [rnd.randint(0, 1) for _ in range(300)]
    # Rounded scores force many ties, spread over several buckets.
    scores = [round(rnd.random(), 2) for _ in range(300)]
    scored = _scored(spark, labels, scores)
    (auc,) = metrics.roc_auc(scored).collect()
    assert auc["auc"] == pytest.approx(_brute_auc(labels, scores))
    (ap,) = metrics.average_precision(scored).collect()
    assert ap["ap"] == pytest.approx(_brute_ap(labels, scores))
    curve = {r["threshold"]: r for r in metrics.precision_recall_curve(scored).collect()}
    assert len(curve) == len(set(scores))
    t = sorted(set(scores))[len(set(scores)) // 2]
    chosen = [y for y, s in zip(labels, scores) if s >= t]
    assert curve[t]["precision"] == pytest.approx(sum(chosen) / len(chosen))
    assert curve[t]["recall"] == pytest.approx(sum(chosen) / sum(labels))


def test_auc_is_null_with_one_class(spark):
    (auc,) = metrics.roc_auc(_scored(spark, [1, 1], [0.2, 0.9])).collect()
    assert auc["auc"] is None and auc["negatives"] == 0


def test_confusion_matrix_and_class_metrics(spark):
    scored = _scored(spark, [1, 1, 1, 0, 0], [0.9, 0.6, 0.2, 0.7, 0.1])
    cm = {(r["actual"], r["predicted"]): r["customers"] for r in metrics.confusion_matrix(scored).collect()}
    assert cm == {(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    m = {r["label"]: r for r in metrics.classification_metrics(scored).collect()}
    assert m["1"]["precision"] == pytest.approx(2 / 3)
    assert m["1"]["recall"] == pytest.approx(2 / 3)
    assert m["0"]["f1"] == pytest.approx(0.5)
    assert m["accuracy"]["f1"] == pytest.approx(0.6)
    assert m["weighted avg"]["support"] == 5
    assert m["macro avg"]["recall"] == pytest.approx((2 / 3 + 0.5) / 2)


def test_undefined_ratios_are_zero(spark):
    m = {r["label"]: r for r in metrics.classification_metrics(_scored(spark, [0, 0], [0.1, 0.2])).collect()}
    assert m["1"]["precision"] == 0.0 and m["1"]["f1"] == 0.0 and m["1"]["support"] == 0


def test_running_sums_and_ranks_are_exact_across_buckets(spark):
    rows = [(i, float(i % 37), 1) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, v double, w int").groupBy("v").agg(F.sum("w").alias("w"))
    got = {r["v"]: r["cum_w"] for r in running_sums(df, "v", ["w"], buckets=5).collect()}
    counts = {}
    for _, v, _ in rows:
        counts[v] = counts.get(v, 0) + 1
    acc = 0
    for v in sorted(counts):
        acc += counts[v]
        assert got[v] == acc
    keyed = spark.createDataFrame([(f"k{i}", i % 2) for i in range(400)], "k string, g int")
    ranked = rank_within(keyed.withColumn("u", seeded_uniform(7, "k")), ["g"], "u", "k", buckets=8)
    per = {}
    for r in ranked.collect():
        per.setdefault(r["g"], []).append(r["rank"])
    assert sorted(per[0]) == list(range(1, 201)) and sorted(per[1]) == list(range(1, 201))


def _table(spark, n_pos=40, n_neg=160, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n_pos + n_neg):
        y = 1 if i < n_pos else 0
        feats = [rnd.gauss(2.0 if y else -2.0, 1.0) if j == 0 else rnd.gauss(0, 1) for j in range(len(FEATURES))]
        rows.append((f"u{i:04d}", y, *feats))
    schema = "customer_unique_id string, churn int, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


def test_stratified_split_quota_and_stability(spark):
    data = _table(spark)
    split = sampling.stratified_split(data, 0.3, 42)
    got = {(r["churn"], r["split"]): r["count"] for r in split.groupBy("churn", "split").count().collect()}
    assert got[(1, "test")] == 12 and got[(0, "test")] == 48
    again = sampling.stratified_split(data.repartition(7), 0.3, 42)
    a = {r["customer_unique_id"]: r["split"] for r in split.collect()}
    b = {r["customer_unique_id"]: r["split"] for r in again.collect()}
    assert a == b


def test_standardize_uses_population_std(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "recency double")
    stats = sampling.fit_standardizer(df, ["recency"])
    out = sorted(r["recency"] for r in sampling.apply_standardizer(df, stats).collect())
    assert out == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_smote_points_lie_between_minority_neighbours(spark):
    data = _table(spark, n_pos=30, n_neg=90)
    out = sampling.smote(data, k=5, seed=42)
    counts = {r["churn"]: r["count"] for r in out.groupBy("churn").count().collect()}
    assert counts[0] == counts[1] == 90
    synth = out.filter(F.col("synthetic")).collect()
    assert len(synth) == 60 and all(r["customer_unique_id"] is None for r in synth)
    minority = [[r[f] for f in FEATURES] for r in data.filter(F.col("churn") == 1).collect()]

    def on_segment(p):
        for a in minority:
            for b in minority:
                if a is b:
                    continue
                d = [bj - aj for aj, bj in zip(a, b)]
                nn = sum(x * x for x in d)
                u = sum((pj - aj) * dj for pj, aj, dj in zip(p, a, d)) / nn
                if -1e-9 <= u <= 1 + 1e-9 and all(abs(aj + u * dj - pj) < 1e-6 for aj, dj, pj in zip(a, d, p)):
                    return True
        return False

    assert all(on_segment([r[f] for f in FEATURES]) for r in synth[:10])


def test_nearest_neighbours_match_brute_force(spark):
    data = _table(spark, n_pos=300, n_neg=0, seed=9).withColumn("_id", F.col("customer_unique_id"))
    got = sampling.nearest_neighbours(data.select("_id", *FEATURES), 5, block=32)
    pts = {r["_id"]: [r[f] for f in FEATURES] for r in data.collect()}
    nb = {}
    for r in got.collect():
        nb.setdefault(r["_id"], {})[r["nb_rank"]] = [r[f"y_{f}"] for f in FEATURES]
    for x in list(pts)[:25]:
        dists = sorted((sum((a - b) ** 2 for a, b in zip(pts[x], pts[y])), y) for y in pts if y != x)
        expected = [pts[y] for _, y in dists[:5]]
        assert [nb[x][i] for i in range(1, 6)] == expected


def _rows(spark, minority, majority):
    """Made-up customers: the given minority points, and ``majority`` distinct others."""
    rows = [(f"m{i:04d}", 1, *[float(v) for v in p]) for i, p in enumerate(minority)]
    rows += [(f"z{i:04d}", 0, *[float(i + j) for j in range(len(FEATURES))]) for i in range(majority)]
    schema = "customer_unique_id string, churn int, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("minority", [
    [[0.1 * j for j in range(8)], [0.3 * j + 1 / 3 for j in range(8)]],
    [[i / 7] * 8 for i in range(50)],
    [[1.0] * 8 for _ in range(40)] + [[i / 3] + [0.0] * 7 for i in range(5)],
], ids=["two points", "points on a line", "mostly equal points"])
def test_smote_balances_odd_minorities(spark, minority):
    for seed in (1, 2, 3):
        out = sampling.smote(_rows(spark, minority, 200), seed=seed)
        assert {r["churn"]: r["count"] for r in out.groupBy("churn").count().collect()} == {0: 200, 1: 200}


def test_nearest_neighbours_with_ties_match_brute_force(spark):
    points = [[i % 7, i % 5, i % 3, 0, 0, 0, 0, 0] for i in range(600)]
    data = _rows(spark, points, 0).withColumn("_id", F.col("customer_unique_id"))
    got = {}
    for r in sampling.nearest_neighbours(data.select("_id", *FEATURES), 5, block=16).collect():
        got.setdefault(r["_id"], {})[r["nb_rank"]] = [r[f"y_{f}"] for f in FEATURES]
    assert len(got) == 600
    for i in range(0, 600, 29):
        order = sorted((sum((a - b) ** 2 for a, b in zip(points[i], p)), j) for j, p in enumerate(points) if j != i)
        assert [got[f"m{i:04d}"][n] for n in range(1, 6)] == [points[j] for _, j in order[:5]]


def test_undersample_balances_classes(spark):
    out = sampling.undersample(_table(spark), seed=42)
    counts = {r["churn"]: r["count"] for r in out.groupBy("churn").count().collect()}
    assert counts == {0: 40, 1: 40}
    assert sampling.undersample(_table(spark), method="none").count() == 200


def test_class_weights_are_balanced(spark):
    got = {r["churn"]: r["weight"] for r in sampling.class_weights(_table(spark)).collect()}
    assert got[1] == pytest.approx(200 / 80) and got[0] == pytest.approx(200 / 320)


@pytest.mark.parametrize("model_type", ["logistic", "random_forest"])
def test_model_recovers_planted_signal_and_round_trips(spark, tmp_path, model_type):
    data = _table(spark, n_pos=60, n_neg=140)
    run = models.train_churn_model(data, model_type, "smote", "balanced", numTrees=20)
    (auc,) = metrics.roc_auc(run.test_scored).collect()
    assert auc["auc"] > 0.9
    path = models.save_model(run.model, str(tmp_path / "m"))
    loaded = models.require_model(path)
    a = {r["customer_unique_id"]: r["probability"] for r in models.score(run.model, data).collect()}
    b = {r["customer_unique_id"]: r["probability"] for r in models.score(loaded, data).collect()}
    assert a == pytest.approx(b)
    assert models.load_model(str(tmp_path / "absent")) is None
    with pytest.raises(FileNotFoundError):
        models.require_model(str(tmp_path / "absent"))


def test_unknown_model_type_is_rejected(spark):
    with pytest.raises(ValueError):
        models.train_churn_model(_table(spark), "svm")
