"""Churn classifiers: training, scoring, persistence, cross-validation and tuning.

The fitted artefact is one ``PipelineModel`` holding the standardisation (a
``SQLTransformer`` with the training means and deviations), the feature
order (a ``VectorAssembler``) and the classifier, so scoring applies exactly
the preprocessing of training. Fits are Spark jobs over the distributed
training rows; only model parameters and small statistics reach the driver.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.exprs import CUSTOMER, materialize
from shoplens.functions.ranking import rank_within, seeded_uniform
from shoplens.operators import metrics as M
from shoplens.operators.churn import FEATURES, ZERO_FILLED
from shoplens.operators.forest import fit_forest
from shoplens.operators.sampling import (
    LABEL,
    apply_standardizer,
    fit_standardizer,
    rebalance,
    stratified_split,
    with_class_weights,
)

MODEL_TYPES = ("random_forest", "boosted_trees", "logistic")

# Default forest depth.
FOREST_MAX_DEPTH = 30


def _z(f: str) -> str:
    return f"z_{f}"


def make_classifier(model_type: str, weighted: bool, train_weight_sum: float | None = None, **params):
    """The Spark ML estimator for boosted trees or a logistic model, reading ``features`` and ``churn``."""
    common = {"featuresCol": "features", "labelCol": LABEL}
    if model_type == "boosted_trees":
        est = GBTClassifier(maxIter=params.get("maxIter", 100), seed=42, maxDepth=params.get("maxDepth", 6),
                            stepSize=params.get("stepSize", 0.3), subsamplingRate=params.get("subsamplingRate", 1.0),
                            lossType="logistic", **common)
        weighted = False
    elif model_type == "logistic":
        c = float(params.get("C", 1.0))
        # The library's penalty is C x sum of losses + |w|^2 / 2; Spark divides the
        # loss by the total weight, so the same optimum needs regParam = 1 / (C x total).
        reg = 1.0 / (c * (train_weight_sum or 1.0))
        est = LogisticRegression(maxIter=params.get("maxIter", 1000), regParam=reg,
                                 elasticNetParam=params.get("elasticNetParam", 0.0), standardization=False, **common)
    else:
        raise ValueError(f"unknown model type: {model_type}; expected one of {MODEL_TYPES}")
    if weighted:
        est = est.setWeightCol("weight")
    return est


def fit_fills(train: DataFrame) -> dict[str, float]:
    """What replaces a missing feature: 0 for spread and cancel rate, else the mean of the training rows."""
    row = train.agg(*[F.coalesce(F.avg(F.col(f).cast("double")), F.lit(0.0)).alias(f) for f in FEATURES]).first()
    return {f: 0.0 if f in ZERO_FILLED else float(row[f]) for f in FEATURES}


def fill_features(rows: DataFrame, fills: dict[str, float]) -> DataFrame:
    return rows.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(v)) for f, v in fills.items()})


def scoring_pipeline(stats: dict[str, tuple[float, float]], classifier_model, fills: dict[str, float]) -> PipelineModel:
    """Impute and standardise with the training statistics, assemble in fixed order, classify."""
    z = ", ".join(
        f"(coalesce(CAST({f} AS DOUBLE), {fills[f]!r}D) - {m!r}) / {s!r} AS {_z(f)}" for f, (m, s) in stats.items()
    )
    return PipelineModel(
        stages=[
            SQLTransformer(statement=f"SELECT *, {z} FROM __THIS__"),
            VectorAssembler(inputCols=[_z(f) for f in FEATURES], outputCol="features", handleInvalid="keep"),
            classifier_model,
        ]
    )


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Churn probability (class 1) per row, with prediction and risk band."""
    out = model.transform(rows).withColumn("probability", vector_to_array("probability")[1])
    keep = [c for c in (CUSTOMER, LABEL) if c in rows.columns]
    return M.score_bands(out.select(*keep, "probability"))


@dataclass
class Prepared:
    """Training rows ready for a fit, and what was learned to prepare them."""

    rows: DataFrame
    stats: dict[str, tuple[float, float]]
    fills: dict[str, float]


def prepare_training(train: DataFrame, rebalance_method: str = "smote", seed: int = 42) -> Prepared:
    """Impute, standardise and rebalance training rows; all three are learned from these rows alone.

    The result is written to the shared checkpoint folder, as a fit reads it many times.
    """
    fills = fit_fills(train)
    filled = fill_features(train, fills)
    stats = fit_standardizer(filled)
    std = apply_standardizer(filled, stats).select(CUSTOMER, LABEL, *FEATURES)
    return Prepared(materialize(rebalance(std, rebalance_method, seed), "churn-train"), stats, fills)


def assembled_features(rows: DataFrame, prepared: Prepared) -> DataFrame:
    """Rows imputed and standardised like the training rows, with their feature vector."""
    std = apply_standardizer(fill_features(rows, prepared.fills), prepared.stats)
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(std)


@dataclass
class TrainingRun:
    """A fitted churn model and what is needed to report on it."""

    model: PipelineModel
    classifier: object
    stats: dict
    settings: dict
    split: DataFrame
    test_scored: DataFrame
    train_rows: int = 0
    test_rows: int = 0
    extra: dict = field(default_factory=dict)


def fit_model(train_std: DataFrame, model_type: str, class_weight: str | None, **params):
    """Fit a classifier on standardised (and rebalanced) training rows."""
    weighted = class_weight == "balanced" and model_type != "boosted_trees"
    rows = with_class_weights(train_std) if weighted else train_std
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    if model_type == "random_forest":
        return fit_forest(assembled, len(FEATURES), LABEL, "weight" if weighted else None, params.get("numTrees", 100),
                          params.get("maxDepth", FOREST_MAX_DEPTH), params.get("minInstancesPerNode", 1))
    total = rows.agg(F.sum("weight")).first()[0] if weighted else None
    if model_type == "logistic" and not weighted:
        total = float(rows.count())
    return make_classifier(model_type, weighted, total, **params).fit(assembled)


def train_churn_model(
    dataset: DataFrame,
    model_type: str = "random_forest",
    rebalance_method: str = "smote",
    class_weight: str | None = "balanced",
    test_size: float = 0.3,
    seed: int = 42,
    **params,
) -> TrainingRun:
    """Split, standardise on training rows, rebalance, fit and score the test rows.

    Imputation, scaling and rebalancing see training rows only. The split
    and the rebalanced training rows are written to the shared checkpoint
    folder, so the jobs that follow (several passes per fit) start from them.
    """
    if model_type not in MODEL_TYPES:
        raise ValueError(f"unknown model type: {model_type}; expected one of {MODEL_TYPES}")
    split = materialize(stratified_split(dataset, test_size, seed), "churn-split")
    prepared = prepare_training(split.filter(F.col("split") == "train"), rebalance_method, seed)
    classifier = fit_model(prepared.rows, model_type, class_weight, **params)
    model = scoring_pipeline(prepared.stats, classifier, prepared.fills)
    test_scored = score(model, split.filter(F.col("split") == "test"))
    settings = {
        "model_type": model_type,
        "rebalance_method": rebalance_method,
        "class_weight": str(class_weight),
        "test_size": str(test_size),
        "seed": str(seed),
        **{k: str(v) for k, v in params.items()},
    }
    return TrainingRun(model, classifier, prepared.stats, settings, split, test_scored, extra={"fills": prepared.fills})


def save_model(model: PipelineModel, path: str) -> str:
    """Write the pipeline (standardisation, feature order, classifier), replacing earlier output."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel | None:
    """Read a saved pipeline; None when nothing is stored at ``path``."""
    try:
        return PipelineModel.load(path)
    except Exception as exc:
        text = str(exc)
        if "does not exist" in text or "PATH_NOT_FOUND" in text or "FileNotFound" in text or isinstance(
            exc, FileNotFoundError
        ):
            return None
        raise


def require_model(path: str) -> PipelineModel:
    """Load a saved pipeline or fail with a clear message."""
    model = load_model(path)
    if model is None:
        raise FileNotFoundError(f"no churn model saved at {path}; run the training job first")
    return model


def feature_importance(spark: SparkSession, classifier) -> DataFrame:
    """Importances of a fitted tree model by feature, descending."""
    if not hasattr(classifier, "featureImportances"):
        raise ValueError("feature importances need a tree model")
    return M.ranked_importance(spark, classifier.featureImportances, list(FEATURES))


def _fold_metrics(scored: DataFrame) -> dict[str, float]:
    rows = {r["label"]: r for r in M.classification_metrics(scored).collect()}
    return {
        "accuracy": rows["accuracy"]["precision"],
        "precision_weighted": rows["weighted avg"]["precision"],
        "recall_weighted": rows["weighted avg"]["recall"],
        "f1_macro": rows["macro avg"]["f1"],
        "f1_weighted": rows["weighted avg"]["f1"],
    }


def with_folds(train: DataFrame, folds: int, seed: int = 42) -> DataFrame:
    """Shuffled stratified folds: the seeded rank within each class, modulo ``folds``."""
    u = train.withColumn("_u", seeded_uniform(seed + 7, CUSTOMER))
    ranked = rank_within(u, [LABEL], "_u", CUSTOMER, name="_rank")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % folds).cast("int")).drop("_u", "_rank")


def fold_scores(
    train: DataFrame, model_type: str = "random_forest", rebalance_method: str = "smote",
    class_weight: str | None = "balanced", folds: int = 5, seed: int = 42, parallelism: int = 4, **params,
) -> list[tuple[str, float, float]]:
    """(metric, mean, population std) over stratified folds of the training rows.

    Imputation, standardisation and rebalancing are fitted inside each fold on
    that fold's training rows only. ``parallelism`` folds are worked on at a time.
    """
    train = materialize(with_folds(train, folds, seed), "churn-folds")

    def judge(k: int) -> dict[str, float]:
        prepared = prepare_training(train.filter(F.col("fold") != k), rebalance_method, seed)
        classifier = fit_model(prepared.rows, model_type, class_weight, **params)
        model = scoring_pipeline(prepared.stats, classifier, prepared.fills)
        return _fold_metrics(score(model, train.filter(F.col("fold") == k)))

    with ThreadPoolExecutor(parallelism) as pool:
        per_fold = list(pool.map(judge, range(folds)))
    rows = []
    for name in per_fold[0]:
        vals = [m[name] for m in per_fold]
        mean = sum(vals) / len(vals)
        rows.append((name, float(mean), float((sum((v - mean) ** 2 for v in vals) / len(vals)) ** 0.5)))
    return rows


def cross_validate(
    dataset: DataFrame,
    model_type: str = "random_forest",
    rebalance_method: str = "smote",
    class_weight: str | None = "balanced",
    folds: int = 5,
    seed: int = 42,
    **params,
) -> DataFrame:
    """k-fold stratified cross-validation on the training split, then a refit on all of it.

    Returns (metric, mean, std) over folds, plus the refit's test-set scores
    as metric rows prefixed ``refit_``.
    """
    split = materialize(stratified_split(dataset, 0.3, seed), "churn-split")
    rows = fold_scores(split.filter(F.col("split") == "train"), model_type, rebalance_method, class_weight, folds, seed, **params)
    run = train_churn_model(dataset, model_type, rebalance_method, class_weight, 0.3, seed, **params)
    rows += [(f"refit_{k}", float(v), 0.0) for k, v in _fold_metrics(run.test_scored).items()]
    return dataset.sparkSession.createDataFrame(rows, "metric string, mean double, std double")


def run_report(spark: SparkSession, run: TrainingRun, dataset: DataFrame) -> DataFrame:
    """A training run as (section, name, value) rows.

    Settings, class balance, correlations with the label, test metrics,
    confusion matrix and (for tree models) importances, all as text values.
    """
    from shoplens.operators.churn import pearson

    dataset = fill_features(dataset, run.extra["fills"])
    parts = [spark.createDataFrame([("settings", k, v) for k, v in run.settings.items()], "section string, name string, value string")]
    balance = dataset.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    parts.append(balance.select(F.lit("class_balance").alias("section"),
                                F.concat(F.lit("churn_"), F.col(LABEL).cast("string")).alias("name"),
                                F.col("n").cast("string").alias("value")))
    y = F.col(LABEL).cast("double")
    corr = dataset.agg(*[pearson(F.col(f).cast("double"), y).alias(f) for f in FEATURES])
    parts.append(corr.select(F.inline(F.array(*[F.struct(F.lit("correlation").alias("section"), F.lit(f).alias("name"),
                                                            F.col(f).cast("string").alias("value")) for f in FEATURES]))))
    cm = M.classification_metrics(run.test_scored)
    parts.append(cm.select(F.lit("metrics").alias("section"),
                           F.inline(F.array(*[F.struct(F.concat(F.col("label"), F.lit(f" {m}")).alias("name"),
                                                       F.col(m).cast("string").alias("value"))
                                              for m in ("precision", "recall", "f1", "support")]))))
    parts.append(M.roc_auc(run.test_scored).select(F.lit("metrics").alias("section"), F.lit("roc_auc").alias("name"),
                                                   F.col("auc").cast("string").alias("value")))
    conf = M.confusion_matrix(run.test_scored)
    parts.append(conf.select(F.lit("confusion_matrix").alias("section"),
                             F.concat(F.lit("actual_"), F.col("actual").cast("string"), F.lit("_predicted_"),
                                      F.col("predicted").cast("string")).alias("name"),
                             F.col("customers").cast("string").alias("value")))
    if hasattr(run.classifier, "featureImportances"):
        imp = feature_importance(spark, run.classifier)
        parts.append(imp.select(F.lit("importance").alias("section"), F.col("feature").alias("name"),
                                F.col("importance").cast("string").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_folder(spark: SparkSession, name: str = "churn_model") -> str:
    """A folder for a saved model under the shared checkpoint folder."""
    from shoplens.session import scratch_path

    return os.path.join(scratch_path(spark, name), "model")

