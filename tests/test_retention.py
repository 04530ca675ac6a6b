"""Backtests of churn predictions and the campaign list, against the tables they come from."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from shoplens.functions.exprs import TS
from shoplens.functions.ranking import rank_overall
from shoplens.operators import churn, models, retention
from shoplens.plans import jobs


def test_ranks_of_skewed_values(spark):
    rng = random.Random(1)
    rows = [(f"k{i:04d}", rng.choice([0.0, 0.0, 0.0, rng.random(), None])) for i in range(900)]
    ranked = rank_overall(spark.createDataFrame(rows, "k string, v double"), F.desc("v"), F.asc("k"), buckets=7).collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert {r["k"]: r["rank"] for r in ranked} == {k: i for i, (k, _) in enumerate(expected, 1)}


def test_quarters_need_data_on_both_sides():
    day = datetime.datetime
    assert retention.quarter_starts(day(2018, 1, 10), 90) == [day(2017, 4, 1), day(2017, 7, 1), day(2017, 10, 1)]
    assert retention.quarter_starts(day(2017, 6, 29), 90) == [] == retention.quarter_starts(None, 90)


def test_backtest_knows_nothing_of_the_future(spark, sf0001):
    fact = jobs.load_fact(spark, sf0001)
    scores, measures = retention.churn_backtest(fact, numTrees=3, maxDepth=4)
    rows = scores.collect()
    assert len({(r["cutoff"], r["customer_unique_id"]) for r in rows}) == len(rows) > 0
    cutoff = min(r["cutoff"] for r in rows)
    at = datetime.datetime.combine(cutoff, datetime.time())
    seen = {}
    for r in fact.select("customer_unique_id", TS).collect():
        seen.setdefault(r[0], []).append(r[1])
    after = at + datetime.timedelta(days=90)
    expected = {c: int(not any(at < t <= after for t in times)) for c, times in seen.items() if c and min(times) <= at}
    assert {r["customer_unique_id"]: r["churn"] for r in rows if r["cutoff"] == cutoff} == expected
    assert {r["cutoff"] for r in measures.collect()} == {r["cutoff"] for r in rows}
    # Without the purchases after the cutoff's horizon, its scores are the same.
    earlier, _ = retention.churn_backtest(fact.filter(F.col(TS) <= F.lit(str(after + datetime.timedelta(days=2))).cast("timestamp_ntz")), numTrees=3, maxDepth=4)
    first = {r["customer_unique_id"]: r["probability"] for r in earlier.filter(F.col("cutoff") == F.lit(cutoff)).collect()}
    assert first == pytest.approx({r["customer_unique_id"]: r["probability"] for r in rows if r["cutoff"] == cutoff})


def test_campaign_lists_every_customer_once(spark, sf0001, tmp_path):
    fact = jobs.load_fact(spark, sf0001)
    rows = churn.churn_table(fact).select("customer_unique_id", "churn", *churn.FEATURES)
    model = models.save_model(models.train_churn_model(rows, "logistic", "none").model, str(tmp_path / "model"))
    listed = jobs.retention_campaign(spark, sf0001, model, str(tmp_path / "list")).orderBy("priority").collect()
    assert [r["priority"] for r in listed] == list(range(1, len(listed) + 1))
    assert {r["customer_unique_id"] for r in listed} == {r[0] for r in fact.select("customer_unique_id").distinct().collect() if r[0]}
    assert [r["expected_loss"] for r in listed] == sorted((r["expected_loss"] for r in listed), reverse=True)
    assert all(r["expected_loss"] == pytest.approx(r["probability"] * float(r["past_revenue"])) for r in listed)
    offers = {r["customer_unique_id"]: r["offer"] for r in jobs.cross_sell_offers(spark, sf0001, 1).collect()}
    assert all(r["offer"] == offers.get(r["customer_unique_id"]) for r in listed)
