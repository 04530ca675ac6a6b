"""What churn predictions are good for: how they held up in the past, and whom to contact now."""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import CUSTOMER, TS, materialize, money_sum_if, ts_literal
from shoplens.functions.ranking import rank_overall
from shoplens.operators import metrics, models
from shoplens.operators.baskets import cross_sell_offers
from shoplens.operators.churn import churn_table

FIRST_LEARNING_DAY = datetime.datetime(2017, 1, 1)


def quarter_starts(last: datetime.datetime | None, horizon: int, first: datetime.datetime = FIRST_LEARNING_DAY) -> list[datetime.datetime]:
    """First days of quarters with ``horizon`` days of data before them, from ``first`` on, and after them."""
    span = datetime.timedelta(days=horizon)
    years = range(first.year, last.year + 1) if last else ()
    starts = [datetime.datetime(year, month, 1) for year in years for month in (1, 4, 7, 10)]
    return [t for t in starts if t - span >= first and t + span <= last]


def churn_backtest(fact: DataFrame, horizon: int = 90, seed: int = 42, parallelism: int = 4, **params) -> tuple[DataFrame, DataFrame]:
    """Predict churn at each past quarter's start with what was known then; returns (scores, measures).

    At a cutoff t the model learns from the customers at t - horizon, whose
    label is known by t, and scores those at t. Imputation, scaling and
    rebalancing are learned from the same rows. Scores has one row per cutoff
    and customer with the label that followed; measures has ROC AUC, precision
    and recall of churners and the churn rate of each cutoff. Quarters whose
    learning customers all churned, or none, are left out.
    """
    used = ("order_id", CUSTOMER, TS, "payment_value", "payment_installments", "review_score", "order_status")
    fact = materialize(fact.select(*used), "customer-purchases")
    span = datetime.timedelta(days=horizon)
    spark = fact.sparkSession

    def customers(at: datetime.datetime) -> DataFrame:
        """Features at a time, and whether nothing was bought in the horizon after it."""
        return materialize(churn_table(fact.filter(F.col(TS) <= ts_literal(at + span)), at), "churn-at-cutoff")

    def test(cutoff: datetime.datetime) -> tuple[DataFrame, tuple] | None:
        known = customers(cutoff - span)
        if known.select(models.LABEL).distinct().count() < 2:
            return None
        prepared = models.prepare_training(known, "smote", seed)
        classifier = models.fit_model(prepared.rows, "random_forest", "balanced", **params)
        model = models.scoring_pipeline(prepared.stats, classifier, prepared.fills)
        scored = materialize(models.score(model, customers(cutoff)).select(
            F.lit(cutoff.date()).alias("cutoff"), CUSTOMER, models.LABEL, "probability"), "backtest-scores")
        churners = metrics.classification_metrics(scored).filter("label = '1'").first()
        rate = scored.agg(F.avg(F.col(models.LABEL).cast("double"))).first()[0]
        return scored, (cutoff.date(), metrics.roc_auc(scored).first()["auc"], churners["precision"], churners["recall"], rate)

    with ThreadPoolExecutor(parallelism) as pool:
        tested = [t for t in pool.map(test, quarter_starts(fact.agg(F.max(TS)).first()[0], horizon)) if t]
    measures = spark.createDataFrame([m for _, m in tested], "cutoff date, roc_auc double, precision double, recall double, churn_rate double")
    none = spark.createDataFrame([], f"cutoff date, {CUSTOMER} string, {models.LABEL} int, probability double")
    return reduce(DataFrame.unionByName, [scored for scored, _ in tested], none), measures


def retention_campaign(fact: DataFrame, model: PipelineModel) -> DataFrame:
    """Every customer's churn risk as of the latest purchase, the revenue at stake and what to offer, most urgent first.

    The model brings its own imputation and scaling. Expected loss is the
    churn probability times what the customer has paid for so far.
    """
    now = fact.agg(F.max(TS)).first()[0]
    risks = models.score(model, churn_table(fact, now)).select(CUSTOMER, "probability", "risk")
    past = fact.filter(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER).agg(
        F.to_date(F.max(TS)).alias("last_purchase"), money_sum_if(F.col("is_cancelled") == 0, "price").alias("past_revenue")
    )
    offers = cross_sell_offers(fact, 1).select(CUSTOMER, "offer")
    listed = risks.join(past, CUSTOMER).join(offers, CUSTOMER, "left").withColumn(
        "expected_loss", F.col("probability") * F.col("past_revenue").cast("double")
    )
    return rank_overall(listed, F.desc("expected_loss"), F.asc(CUSTOMER), name="priority").select(
        CUSTOMER, "last_purchase", "probability", "risk", "past_revenue", "expected_loss", "offer", "priority"
    )
