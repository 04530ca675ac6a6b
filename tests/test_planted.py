"""Price quartiles, churn reports and pages on data whose answers are known."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from shoplens.operators import catalog, models
from shoplens.operators.churn import FEATURES
from shoplens.plans import jobs


def priced(spark, prices: dict[str, list[float]]):
    """Sales rows with only what the price distribution reads, spread over several months."""
    day = datetime.datetime(2018, 1, 3)
    rows = [(c, p, day + datetime.timedelta(days=31 * (i % 5))) for c, values in prices.items() for i, p in enumerate(values)]
    return spark.createDataFrame(rows, "product_category_name string, price double, order_purchase_timestamp timestamp_ntz")


def test_price_distribution_by_hand(spark):
    fact = priced(spark, {"toys": [10.0, 11.0, 12.0, 13.0, 100.0], "art": [5.0], None: [1.0]})
    found = {r["product_category_name"]: r.asDict() for r in catalog.category_price_distribution(fact).collect()}
    assert set(found) == {"toys", "art"}
    toys = found["toys"]
    assert [toys[c] for c in ("rows", "min_price", "q1", "median", "q3", "max_price")] == [5, 10.0, 11.0, 12.0, 13.0, 100.0]
    assert (toys["lower_whisker"], toys["upper_whisker"], toys["outliers"]) == (10.0, 13.0, 1)
    assert (found["art"]["q1"], found["art"]["q3"], found["art"]["outliers"]) == (5.0, 5.0, 0)


def test_price_quartiles_of_large_categories_and_stored_sketches(spark):
    rng = random.Random(1)
    prices = {"big": [round(rng.paretovariate(1.5) * 10, 2) for _ in range(40_000)], "small": [float(i) for i in range(1, 1000)]}
    fact = priced(spark, prices)
    stored = catalog.price_sketches(fact)
    assert stored.groupBy("product_category_name").count().filter("count <> 5").isEmpty()
    result = catalog.category_price_distribution(fact, stored)
    for r in result.collect():
        values = sorted(prices[r["product_category_name"]])
        for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            at = q * (len(values) - 1)
            slack = 0 if len(values) < catalog.SKETCH_SIZE else 0.01 * len(values)
            assert values[max(0, int(at - slack))] <= r[name] <= values[min(len(values) - 1, int(at + slack) + 1)]
        low, high = r["q1"] - 1.5 * (r["q3"] - r["q1"]), r["q3"] + 1.5 * (r["q3"] - r["q1"])
        assert r["outliers"] == sum(not low <= v <= high for v in values)
    # The fences travel to the priced rows, not the rows to the fences.
    assert "BroadcastHashJoin" in result._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def churners(spark):
    """Made-up customers whose churn follows the second feature alone."""
    rng = random.Random(9)
    rows = []
    for i in range(300):
        x = [rng.gauss(0, 1) for _ in FEATURES]
        rows.append((f"u{i:04d}", int(x[1] > 0.6), *x))
    return spark.createDataFrame(rows, "customer_unique_id string, churn int, " + ", ".join(f"{f} double" for f in FEATURES))


@pytest.mark.parametrize("model_type,size", [("random_forest", {"numTrees": 15, "maxDepth": 5}), ("boosted_trees", {"maxIter": 5, "maxDepth": 3})])
def test_tree_models_name_the_feature_that_matters(spark, churners, model_type, size):
    run = models.train_churn_model(churners, model_type, "none", None, **size)
    ranked = models.feature_importance(spark, run.classifier).orderBy(F.desc("importance")).collect()
    assert ranked[0]["feature"] == FEATURES[1] and ranked[0]["importance"] > 0.5
    wrong = run.test_scored.filter("prediction <> churn").count()
    assert run.test_scored.count() == 90 and wrong <= 6
    report = {(r["section"], r["name"]): r["value"] for r in models.run_report(spark, run, churners).collect()}
    assert report["settings", "model_type"] == model_type and int(report["metrics", "accuracy support"]) == 90
    cells = [int(report["confusion_matrix", f"actual_{a}_predicted_{p}"]) for a in (0, 1) for p in (0, 1)]
    assert sum(cells) == 90 and cells[1] + cells[2] == wrong
    assert float(report["correlation", FEATURES[1]]) > 0.6


def test_cross_validation_tells_signal_from_noise(spark, churners):
    found = {r["metric"]: r for r in models.cross_validate(churners, "logistic", "none", "balanced", folds=3).collect()}
    assert found["f1_macro"]["mean"] > 0.9 and found["refit_accuracy"]["mean"] > 0.9 and 0 <= found["accuracy"]["std"] < 0.1
    noise = churners.withColumn("churn", F.pmod(F.xxhash64("customer_unique_id"), F.lit(2)).cast("int"))
    found = {r["metric"]: r for r in models.cross_validate(noise, "logistic", "none", "balanced", folds=3).collect()}
    assert 0.3 < found["accuracy"]["mean"] < 0.7


def test_products_and_strategy_pages_hold_their_parts(spark, sf0001):
    page = jobs.dashboard_products_page(spark, sf0001)
    columns = page.columns
    assert page.count() > 0
    text = " ".join(str(r) for r in page.collect())
    best = jobs.top_products(spark, sf0001).orderBy("rank").first()
    assert str(best["product_id"]) in text and columns == jobs.dashboard_strategy_page(spark, sf0001).columns
