"""Train/test split, standardisation and class rebalancing of the churn table.

Every random choice is a hash of the row key and a seed, so results do not
depend on partitioning or row order and a rerun after a lost executor gives
the same rows. Ranks inside a class use bucketed ranking rather than a
window over the whole class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import CUSTOMER, materialize
from shoplens.functions.ranking import rank_within, seeded_uniform
from shoplens.operators.churn import FEATURES
from shoplens.operators.nearest import nearest_neighbours

LABEL = "churn"


def stratified_split(dataset: DataFrame, test_size: float = 0.3, seed: int = 42, key: str = CUSTOMER) -> DataFrame:
    """Seeded split keeping class proportions: adds ``split`` ('train' or 'test').

    Within each class, rows are ordered by a seeded hash of the key and the
    first round(test_size x class size) go to test.
    """
    u = dataset.withColumn("_u", seeded_uniform(seed, key))
    ranked = rank_within(u, [LABEL], "_u", key, name="_rank")
    sizes = dataset.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_n"))
    quota = F.round(F.col("_n") * F.lit(float(test_size)))
    out = ranked.join(F.broadcast(sizes), LABEL).withColumn(
        "split", F.when(F.col("_rank") <= quota, "test").otherwise("train")
    )
    return out.drop("_u", "_rank", "_n")


def fit_standardizer(train: DataFrame, features=FEATURES) -> dict[str, tuple[float, float]]:
    """Training means and population standard deviations (0 replaced by 1).

    A single aggregate row of 2 x features numbers reaches the driver.
    """
    row = train.agg(
        *[F.avg(F.col(f).cast("double")).alias(f"m_{f}") for f in features],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}") for f in features],
    ).first()
    out = {}
    for f in features:
        m = row[f"m_{f}"] if row[f"m_{f}"] is not None else 0.0
        s = row[f"s_{f}"]
        out[f] = (float(m), 1.0 if not s or s == 0 else float(s))
    return out


def standardize_sql(stats: dict[str, tuple[float, float]], keep=("*",)) -> str:
    """A SQL statement applying the z-scores, for use in a ``SQLTransformer``."""
    exprs = [f"(CAST({f} AS DOUBLE) - {m!r}) / {s!r} AS {f}" for f, (m, s) in stats.items()]
    others = ", ".join(keep)
    return f"SELECT {others}, {', '.join(exprs)} FROM __THIS__"


def apply_standardizer(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """z-score each feature with the given training statistics."""
    return df.withColumns({f: (F.col(f).cast("double") - F.lit(m)) / F.lit(s) for f, (m, s) in stats.items()})


def standardized_features(split_dataset: DataFrame) -> DataFrame:
    """Features z-scored with training means and population std, for train and test rows."""
    stats = fit_standardizer(split_dataset.filter(F.col("split") == "train"))
    out = apply_standardizer(split_dataset, stats)
    return out.select(CUSTOMER, "split", LABEL, *FEATURES)


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weight n / (2 x n_c) per class present in the training rows."""
    per = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return per.select(
        F.col(LABEL).cast("int").alias(LABEL), "rows", (total / (F.lit(2.0) * F.col("rows"))).alias("weight")
    )


def with_class_weights(train: DataFrame, weight_col: str = "weight") -> DataFrame:
    """Attach the balanced class weight of each row's class."""
    w = class_weights(train).select(LABEL, F.col("weight").alias(weight_col))
    return train.join(F.broadcast(w), LABEL)


def _class_sizes(train: DataFrame) -> tuple[int | None, int, int]:
    """(minority label, minority size, majority size) from one small aggregate."""
    rows = {r[LABEL]: r["n"] for r in train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(rows) < 2:
        return None, 0, 0
    minority = min(rows, key=lambda c: (rows[c], c))
    majority = max(rows, key=lambda c: (rows[c], -c))
    return minority, rows[minority], rows[majority]


def undersample(train: DataFrame, seed: int = 42, method: str = "undersample", key: str = CUSTOMER) -> DataFrame:
    """Keep every minority row and a seeded subset of the majority of the minority's size.

    ``method='none'`` returns the rows unchanged.
    """
    if method == "none":
        return train
    minority, n_min, _ = _class_sizes(train)
    if minority is None:
        return train
    u = train.withColumn("_u", seeded_uniform(seed, key))
    ranked = rank_within(u, [LABEL], "_u", key, name="_rank")
    kept = ranked.filter((F.col(LABEL) == minority) | (F.col("_rank") <= n_min))
    return kept.drop("_u", "_rank")


def smote(train: DataFrame, k: int = 5, seed: int = 42, features=FEATURES, key: str = CUSTOMER) -> DataFrame:
    """Add synthetic minority rows between minority neighbours until classes balance.

    Each synthetic row is x + u (y - x) for a minority row x, one of its k
    nearest minority rows y and one u in [0, 1) shared by all features.
    Minority rows take turns as x in seeded order; the neighbour and u are
    seeded hashes of (x, sample number). Output: all training rows with
    ``synthetic`` false, then the synthetic rows with a NULL key.
    """
    cols = [key, LABEL, *features]
    base = train.select(*cols).withColumn("synthetic", F.lit(False))
    minority, n_min, n_maj = _class_sizes(train)
    needed = n_maj - n_min
    if minority is None or needed <= 0 or n_min < 2:
        return base.select(key, LABEL, "synthetic", *features)
    k_eff = min(k, n_min - 1)
    mino = train.filter(F.col(LABEL) == minority).withColumn("_id", F.col(key))
    mino = mino.withColumn("_u", seeded_uniform(seed, key))
    # The minority rows feed the neighbour search and the sample seeds: write them once.
    mino = materialize(rank_within(mino, [LABEL], "_u", key, name="_turn"), "smote-minority")
    per_row = needed // n_min
    extra = needed % n_min
    count = F.lit(per_row) + F.when(F.col("_turn") <= extra, 1).otherwise(0)
    seeds = mino.filter(count > 0).withColumn("_j", F.explode(F.sequence(F.lit(1), count)))
    seeds = seeds.withColumn(
        "nb_rank", (F.floor(seeded_uniform(seed + 1, key, "_j") * F.lit(k_eff)) + 1).cast("int")
    ).withColumn("_gap", seeded_uniform(seed + 2, key, "_j"))
    neighbours = nearest_neighbours(mino.select("_id", *features), k_eff, features)
    joined = seeds.join(neighbours, ["_id", "nb_rank"])
    synth = joined.select(
        F.lit(None).cast("string").alias(key),
        F.lit(minority).cast(train.schema[LABEL].dataType).alias(LABEL),
        *[
            (F.col(f).cast("double") + F.col("_gap") * (F.col(f"y_{f}") - F.col(f).cast("double"))).alias(f)
            for f in features
        ],
        F.lit(True).alias("synthetic"),
    )
    return base.unionByName(synth).select(key, LABEL, "synthetic", *features)


def rebalance(train: DataFrame, method: str = "smote", seed: int = 42, k: int = 5) -> DataFrame:
    """Apply 'smote', 'undersample' or 'none' to the training rows (features kept)."""
    if method == "smote":
        return smote(train, k=k, seed=seed).drop("synthetic")
    if method in ("undersample", "none"):
        return undersample(train, seed=seed, method=method).select(CUSTOMER, LABEL, *FEATURES)
    raise ValueError(f"unknown rebalancing method: {method}")
