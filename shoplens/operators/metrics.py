"""Evaluation of churn scores: confusion matrix, class metrics, ROC AUC, PR curve, AP.

Input is a scored table with a 0/1 label and a score (probability of
class 1); the predicted class is 1 when the score is at least 0.5. Curves
need running counts along the distinct scores, which
:func:`shoplens.functions.ranking.running_sums` computes bucket by bucket
instead of in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import ratio, with_scalars
from shoplens.functions.ranking import running_sums

THRESHOLD = 0.5


def _counts(scored: DataFrame, label: str, score: str) -> DataFrame:
    actual = F.col(label).cast("int")
    predicted = (F.col(score) >= THRESHOLD).cast("int")
    return scored.agg(
        *[
            F.count_if((actual == a) & (predicted == p)).alias(f"c{a}{p}")
            for a in (0, 1)
            for p in (0, 1)
        ]
    )


def confusion_matrix(scored: DataFrame, label: str = "churn", score: str = "probability") -> DataFrame:
    """Customers by (actual, predicted) class; all four cells, zeros included."""
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("customers"))
            for a in (0, 1)
            for p in (0, 1)
        ]
    )
    return _counts(scored, label, score).select(F.inline(cells))


def classification_metrics(scored: DataFrame, label: str = "churn", score: str = "probability") -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted means, accuracy.

    Undefined ratios are 0.
    """
    c = _counts(scored, label, score)

    def z(x):
        return F.coalesce(x, F.lit(0.0))

    tp = {1: F.col("c11"), 0: F.col("c00")}
    pred = {1: F.col("c01") + F.col("c11"), 0: F.col("c00") + F.col("c10")}
    act = {1: F.col("c10") + F.col("c11"), 0: F.col("c00") + F.col("c01")}
    cols = []
    for k in (0, 1):
        p = z(ratio(tp[k], pred[k]))
        r = z(ratio(tp[k], act[k]))
        cols += [p.alias(f"p{k}"), r.alias(f"r{k}")]
    m = c.select("*", *cols)
    for k in (0, 1):
        m = m.withColumn(f"f{k}", z(F.try_divide(2 * F.col(f"p{k}") * F.col(f"r{k}"), F.col(f"p{k}") + F.col(f"r{k}"))))
    n = act[0] + act[1]
    acc = z(ratio(tp[0] + tp[1], n))

    def weighted(x):
        return z(F.try_divide(F.col(f"{x}0") * act[0] + F.col(f"{x}1") * act[1], n.cast("double")))

    def row(label, p, r, f, support):
        return F.struct(
            F.lit(label).alias("label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), act[0]),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), act[1]),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, n),
        row("weighted avg", weighted("p"), weighted("r"), weighted("f"), n),
        row("accuracy", acc, acc, acc, n),
    )
    return m.select(F.inline(rows)).select(
        "label", "precision", "recall", "f1", F.col("support").cast("bigint")
    )


def _score_counts(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Positives and negatives per distinct score, with descending running sums."""
    per_score = scored.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    return running_sums(per_score, "threshold", ["pos", "neg"], descending=True)


def precision_recall_curve(scored: DataFrame, label: str = "churn", score: str = "probability") -> DataFrame:
    """Precision and recall when predicting churn for scores >= each distinct threshold."""
    cum = _score_counts(scored, label, score)
    total_pos = scored.agg(F.count_if(F.col(label) == 1).alias("_p"))
    return with_scalars(cum, total_pos).select(
        "threshold",
        ratio("cum_pos", F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
        ratio("cum_pos", "_p").alias("recall"),
    )


def average_precision(scored: DataFrame, label: str = "churn", score: str = "probability") -> DataFrame:
    """Step sum over the PR curve from the highest threshold: sum of recall gain x precision."""
    cum = _score_counts(scored, label, score)
    step = F.col("pos") * ratio("cum_pos", F.col("cum_pos") + F.col("cum_neg"))
    agg = cum.agg(F.sum(step).alias("_s"), F.sum("pos").alias("_p"))
    return agg.select(ratio("_s", "_p").alias("ap"))


def roc_auc(scored: DataFrame, label: str = "churn", score: str = "probability") -> DataFrame:
    """Probability that a churner outscores a non-churner, ties counting one half."""
    cum = _score_counts(scored, label, score)
    # Negatives at a threshold are beaten by positives scoring strictly higher.
    wins = F.col("neg") * (F.col("cum_pos") - F.col("pos")) + F.lit(0.5) * F.col("neg") * F.col("pos")
    agg = cum.agg(
        F.sum(wins.cast("double")).alias("_w"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )
    return agg.select(
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_w") / (F.col("positives") * F.col("negatives")).cast("double")).alias("auc"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
    )


def feature_importance(importances, features) -> list[tuple[str, float, int]]:
    """(feature, importance, rank) rows from a fitted tree model's importances.

    Ranked by importance descending, ties by feature name.
    """
    values = [float(x) for x in importances.toArray()] if hasattr(importances, "toArray") else list(importances)
    pairs = sorted(zip(features, values), key=lambda fv: (-fv[1], fv[0]))
    return [(f, v, i + 1) for i, (f, v) in enumerate(pairs)]


def ranked_importance(spark, importances, features) -> DataFrame:
    """Feature importances of a tree model as a DataFrame (eight rows)."""
    rows = feature_importance(importances, features)
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def score_bands(scored: DataFrame, score: str = "probability") -> DataFrame:
    """Predicted class and risk band: low under 0.3, moderate under 0.7, else high."""
    p = F.col(score)
    return scored.withColumn("prediction", (p >= THRESHOLD).cast("int")).withColumn(
        "risk", F.when(p < 0.3, "low").when(p < 0.7, "moderate").otherwise("high")
    )
