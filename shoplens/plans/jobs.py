"""Runnable jobs: one function per analysis, taking ``(spark, data_dir)``.

Each job reads the raw feeds found under ``data_dir`` (one ``<table>.parquet``
location per table), builds the sales table lazily and returns the analysis
as a lazy DataFrame. Nothing is collected: the caller writes or shows it.

In place of the folder, every job over the sales table also takes that table
itself as a DataFrame. To start from the stored table, over one period only::

    stored = fact_store.read_fact(spark, path, start="2018-01-01", end="2018-03-31")
    jobs.overview_kpis(spark, stored)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.exprs import materialize
from shoplens.operators import fact as fact_ops
from pyspark.sql import functions as F

from shoplens.operators import (
    baskets, catalog, churn, customers, forecast, kpis, logistics, models, quality, retention, reviews, sales, sampling, topics, trends, tuning,
)
from shoplens.operators import metrics as churn_metrics
from shoplens.plans import pages
from shoplens.session import scratch_path
from shoplens.sources import fact_store
from shoplens.sources.raw import read_raw_tables, schema_violations


def load_fact(spark: SparkSession, data_dir: str | DataFrame, before=fact_ops.DEFAULT_INGEST_CUTOFF) -> DataFrame:
    """The sales table built from the raw feeds under ``data_dir``; a sales table is returned as it is."""
    if isinstance(data_dir, DataFrame):
        return data_dir
    return fact_ops.build_sales_fact(read_raw_tables(spark, data_dir), before=before)


def build_sales_fact(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     csv_dir: str | None = None, report_dir: str | None = None) -> DataFrame:
    """Build and store the wide sales table: order x item line x payment x review.

    Writes the table as Parquet partitioned by purchase month, the same rows as
    CSV with a header, and a report of the rows per feed that break its schema,
    each replacing earlier output, and returns the stored table. With no
    ``output_dir`` all three go to new folders in the shared checkpoint folder;
    with one, CSV and report are written only where a folder is named.
    """
    if output_dir is None:
        output_dir = scratch_path(spark, "sales-table")
        csv_dir = csv_dir or scratch_path(spark, "sales-table-csv")
        report_dir = report_dir or scratch_path(spark, "schema-violations")
    if report_dir is not None:
        schema_violations(read_raw_tables(spark, data_dir)).write.mode("overwrite").parquet(report_dir)
    fact_store.write_fact_parquet(load_fact(spark, data_dir), output_dir)
    stored = fact_store.read_fact(spark, output_dir)
    if csv_dir is not None:
        fact_store.write_fact_csv(stored, csv_dir)
    return stored


def overview_kpis(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Headline measures of the overview page, optionally over a purchase range."""
    return kpis.business_kpis(load_fact(spark, data_dir), start, end)


def trailing_period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview measures for each period preset, windows ending at the latest purchase."""
    return kpis.trailing_period_kpis(load_fact(spark, data_dir))


def improvement_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview alerts for cancellation, delivery time and satisfaction."""
    return kpis.improvement_opportunities(load_fact(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last purchase, customers, orders and rows of the sales table."""
    return kpis.dataset_profile(load_fact(spark, data_dir))


def revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue and rows per purchase month and per purchase date."""
    return sales.revenue_by_period(load_fact(spark, data_dir))


def monthly_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales-table rows and distinct orders per purchase month."""
    return sales.monthly_order_rows(load_fact(spark, data_dir))


def monthly_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean item price per purchase month."""
    return sales.monthly_avg_price(load_fact(spark, data_dir))


def monthly_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-score mean, count and spread per purchase month."""
    return sales.monthly_satisfaction(load_fact(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per review score."""
    return sales.score_distribution(load_fact(spark, data_dir))


def monthly_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation rate and cancelled orders per purchase month."""
    return sales.monthly_cancellation(load_fact(spark, data_dir))


def cancellation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall cancellation rate, cancelled orders and lost revenue."""
    return sales.cancellation_summary(load_fact(spark, data_dir))


def monthly_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery days per purchase month."""
    return sales.monthly_delivery_days(load_fact(spark, data_dir))


def delivery_speed_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast, normal and slow delivery counts and shares."""
    return sales.delivery_speed_bands(load_fact(spark, data_dir))


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of review score with mean price and with customers."""
    return sales.score_correlations(load_fact(spark, data_dir))


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, rows and cancellation rate per month and category."""
    return sales.category_monthly_sales(load_fact(spark, data_dir))


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue per weekday with the best day."""
    return sales.weekday_revenue(load_fact(spark, data_dir))


def month_of_year_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue per calendar month, years pooled, with the best month."""
    return sales.month_of_year_revenue(load_fact(spark, data_dir))


def state_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean item price per customer state, ranked."""
    return sales.state_avg_price(load_fact(spark, data_dir))


def customer_behavior_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest month's score statistics and five- and one-star shares."""
    return sales.customer_behavior_insights(load_fact(spark, data_dir))


def order_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and share per order status."""
    return sales.order_status_distribution(load_fact(spark, data_dir))


def orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per customer state."""
    return sales.orders_by_state(load_fact(spark, data_dir))


def loss_and_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of revenue lost to cancellation and share of orders delivered."""
    return sales.loss_and_conversion(load_fact(spark, data_dir))


def monthly_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per distinct order, per purchase month."""
    return sales.monthly_order_value(load_fact(spark, data_dir))


def top_categories_by_volume(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k categories with the most sales-table rows."""
    return catalog.top_categories_by_volume(load_fact(spark, data_dir), k)


def top_categories_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k categories with the highest gross revenue."""
    return catalog.top_categories_by_revenue(load_fact(spark, data_dir), k)


def category_profit(spark: SparkSession, data_dir: str, margin: float = 0.3, k: int = 10) -> DataFrame:
    """Top categories by estimated profit at a fixed margin."""
    return catalog.category_profit(load_fact(spark, data_dir), margin, k)


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category sales, rating, delivery, cancellation and payment measures."""
    return catalog.category_metrics(load_fact(spark, data_dir))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted score of min-max scaled category measures."""
    return catalog.category_scorecard(load_fact(spark, data_dir))


def best_worst_categories(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The best and worst categories by scorecard score."""
    return catalog.best_worst_categories(load_fact(spark, data_dir), k)


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product revenue, mean price, sales, rating and cancel rate."""
    return catalog.product_metrics(load_fact(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top products by weighted revenue, sales, rating and non-cancellation."""
    return catalog.top_products(load_fact(spark, data_dir), k)


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium and popular product segments against market means."""
    return catalog.product_segments(load_fact(spark, data_dir))


def popular_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top categories by volume, then by revenue not yet listed."""
    return catalog.popular_categories(load_fact(spark, data_dir), k)


def top_category_months(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Monthly category sales of the top categories by volume."""
    return catalog.top_category_months(load_fact(spark, data_dir), k)


def category_selection_summary(spark: SparkSession, data_dir: str, categories="all") -> DataFrame:
    """Revenue, orders and revenue per order of chosen categories."""
    return catalog.category_selection_summary(load_fact(spark, data_dir), categories)


def category_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation rate per category, highest first."""
    return catalog.category_cancellation(load_fact(spark, data_dir))


def category_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category price quartiles, whiskers and outliers."""
    return catalog.category_price_distribution(load_fact(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories and customer states for filter lists."""
    return catalog.distinct_values(load_fact(spark, data_dir))


def filtered_preview(spark: SparkSession, data_dir: str, category="all", start=None, end=None, n: int = 5) -> DataFrame:
    """First rows after a category and purchase-date filter."""
    return catalog.filtered_preview(load_fact(spark, data_dir), category, start, end, n)


def revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing mean of daily gross revenue."""
    return trends.revenue_moving_average(load_fact(spark, data_dir))


def category_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month trailing mean of monthly rows per category."""
    return trends.category_moving_average(load_fact(spark, data_dir))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue growth from first to last month and the best month."""
    return trends.revenue_growth(load_fact(spark, data_dir))


def satisfaction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether monthly mean review scores improve or worsen."""
    return trends.satisfaction_trend(load_fact(spark, data_dir))


def cancellation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the monthly cancellation rate rises or falls."""
    return trends.cancellation_trend(load_fact(spark, data_dir))


def delivery_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether monthly mean delivery days rise or improve."""
    return trends.delivery_trend(load_fact(spark, data_dir))


def category_growth(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Row growth from first to last month of the top categories."""
    return trends.category_growth(load_fact(spark, data_dir), k)


def new_customers_by_month(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Customers per month of their first purchase."""
    return customers.new_customers_by_month(load_fact(spark, data_dir), start, end)


def returning_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with more than one row in a month, per month."""
    return customers.returning_customers_by_month(load_fact(spark, data_dir))


def repurchase_rate(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Share of customers with two or more orders."""
    return customers.repurchase_rate(load_fact(spark, data_dir), start, end)


def time_to_second_purchase(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Mean days between first and second orders."""
    return customers.time_to_second_purchase(load_fact(spark, data_dir), start, end)


def unit_economics(spark: SparkSession, data_dir: str, spend: float = 50000.0, start=None, end=None) -> DataFrame:
    """CAC, LTV, their ratio and status for a marketing spend."""
    return customers.unit_economics(load_fact(spark, data_dir), spend, start, end)


def monthly_ltv_cac(spark: SparkSession, data_dir: str, spend: float = 50000.0) -> DataFrame:
    """Monthly revenue per customer, acquisition cost and ratio."""
    return customers.monthly_ltv_cac(load_fact(spark, data_dir), spend)


def ltv_cac_trend(spark: SparkSession, data_dir: str, spend: float = 50000.0) -> DataFrame:
    """Direction of the monthly LTV/CAC ratio."""
    return customers.ltv_cac_trend(load_fact(spark, data_dir), spend)


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order funnel with stage conversion and health."""
    return customers.order_funnel(load_fact(spark, data_dir))


def acquisition_retention_kpis(spark: SparkSession, data_dir: str, spend: float = 50000.0, start=None, end=None) -> DataFrame:
    """Acquisition and retention headline measures."""
    return customers.acquisition_retention_kpis(load_fact(spark, data_dir), spend, start, end)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of each first-purchase cohort active in later months."""
    return customers.cohort_retention(load_fact(spark, data_dir))


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean retention at 1, 3 and 6 months, best and worst cohorts."""
    return customers.cohort_summary(load_fact(spark, data_dir))


def churn_labels(spark: SparkSession, data_dir: str, cutoff=churn.DEFAULT_CUTOFF) -> DataFrame:
    """Churn label per customer active by the cutoff."""
    return churn.churn_labels(load_fact(spark, data_dir), cutoff)


def churn_features(spark: SparkSession, data_dir: str, cutoff=churn.DEFAULT_CUTOFF) -> DataFrame:
    """Per-customer behaviour features up to the cutoff."""
    return churn.churn_features(load_fact(spark, data_dir), cutoff)


def churn_dataset(spark: SparkSession, data_dir: str, cutoff=churn.DEFAULT_CUTOFF) -> DataFrame:
    """Imputed training table of features and labels."""
    return churn.churn_dataset(load_fact(spark, data_dir), cutoff)


def missing_value_profile(spark: SparkSession, data_dir: str, cutoff=churn.DEFAULT_CUTOFF) -> DataFrame:
    """NULL counts per column of the churn table before imputation."""
    return churn.missing_value_profile(load_fact(spark, data_dir), cutoff)


def churn_class_balance(spark: SparkSession, data_dir: str, cutoff=churn.DEFAULT_CUTOFF) -> DataFrame:
    """Customers per churn class and the churn rate."""
    return churn.churn_class_balance(load_fact(spark, data_dir), cutoff)


def churn_correlations(spark: SparkSession, data_dir: str, cutoff=churn.DEFAULT_CUTOFF) -> DataFrame:
    """Correlation of each churn-table column with the label."""
    return churn.churn_correlations(load_fact(spark, data_dir), cutoff)


def monthly_churn(spark: SparkSession, data_dir: str, cutoff=churn.DEFAULT_CUTOFF) -> DataFrame:
    """Churners per month of their last purchase over customers."""
    return churn.monthly_churn(load_fact(spark, data_dir), cutoff)


def churn_trend(spark: SparkSession, data_dir: str, cutoff=churn.DEFAULT_CUTOFF) -> DataFrame:
    """Direction of the monthly churn rate."""
    return churn.churn_trend(load_fact(spark, data_dir), cutoff)


def churn_summary(spark: SparkSession, data_dir: str, cutoff=churn.DEFAULT_CUTOFF) -> DataFrame:
    """Churn rate and band, churners' span and past net revenue."""
    return churn.churn_summary(load_fact(spark, data_dir), cutoff)


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday revenue factors relative to the mean weekday."""
    return forecast.weekday_seasonality(load_fact(spark, data_dir))


def revenue_slope(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Least-squares slope of the last n observed daily revenues."""
    return forecast.revenue_slope(load_fact(spark, data_dir), n)


def revenue_forecast(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Daily revenue forecast with a 95% band."""
    return forecast.revenue_forecast(load_fact(spark, data_dir), horizon)


def forecast_summary(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Forecast total, change against the last 30 days, peak day."""
    return forecast.forecast_summary(load_fact(spark, data_dir), horizon)


def category_demand_forecast(spark: SparkSession, data_dir: str, k: int = 5, horizon: int = 3) -> DataFrame:
    """Three-month demand forecast for the top categories."""
    return forecast.category_demand_forecast(load_fact(spark, data_dir), k, horizon)


def stock_recommendations(spark: SparkSession, data_dir: str, lead: int = 15, safety: int = 7) -> DataFrame:
    """Stock advice per qualifying category."""
    return forecast.stock_recommendations(load_fact(spark, data_dir), lead, safety)


def sentiment_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows with a review comment, tagged positive, neutral or negative."""
    return reviews.sentiment_buckets(load_fact(spark, data_dir))


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned review token lists per bucketed row."""
    return reviews.review_tokens(load_fact(spark, data_dir))


def top_review_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Most frequent cleaned words per sentiment bucket."""
    return reviews.top_review_words(load_fact(spark, data_dir), k)


def review_term_weights(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Word-cloud weights of the top tokens per bucket."""
    return reviews.review_term_weights(load_fact(spark, data_dir), k)


def review_term_matrix(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Document-term counts over the most frequent terms."""
    return reviews.review_term_matrix(load_fact(spark, data_dir), size)


def review_phrase_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aspect phrase mentions per sentiment bucket."""
    return reviews.review_phrase_mentions(load_fact(spark, data_dir))


def review_text_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean message length and share per bucket."""
    return reviews.review_text_metrics(load_fact(spark, data_dir))


def _dataset(spark: SparkSession, data_dir: str, cutoff=churn.DEFAULT_CUTOFF) -> DataFrame:
    """The churn training table, checkpointed: model jobs read it many times."""
    return materialize(churn.churn_dataset(load_fact(spark, data_dir), cutoff), "churn-dataset")


def _churn_rows(spark: SparkSession, data_dir: str, cutoff=churn.DEFAULT_CUTOFF) -> DataFrame:
    """Churn features and labels with missing values, which training fills from its own rows."""
    table = churn.churn_table(load_fact(spark, data_dir), cutoff)
    return materialize(table.select("customer_unique_id", "churn", *churn.FEATURES), "churn-rows")


def _standardized_train(spark: SparkSession, data_dir: str, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    split = sampling.stratified_split(_dataset(spark, data_dir), test_size, seed)
    std = sampling.standardized_features(split)
    return std.filter(F.col("split") == "train").drop("split")


def churn_train_test_split(spark: SparkSession, data_dir: str, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Stratified, seeded split of the churn table into training and test customers."""
    split = sampling.stratified_split(_dataset(spark, data_dir), test_size, seed)
    return split.select("customer_unique_id", "churn", "split")


def standardized_features(spark: SparkSession, data_dir: str, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Churn features z-scored with training means and population deviations."""
    return sampling.standardized_features(sampling.stratified_split(_dataset(spark, data_dir), test_size, seed))


def smote_oversample(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Standardised training rows plus synthetic minority rows until classes balance."""
    return sampling.smote(_standardized_train(spark, data_dir), k=k, seed=seed)


def undersample_majority(spark: SparkSession, data_dir: str, seed: int = 42, method: str = "undersample") -> DataFrame:
    """Standardised training rows with the majority class cut to the minority size."""
    rows = sampling.undersample(_standardized_train(spark, data_dir), seed=seed, method=method)
    return rows.select("customer_unique_id", "churn", *churn.FEATURES)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the training rows."""
    split = sampling.stratified_split(_dataset(spark, data_dir))
    return sampling.class_weights(split.filter(F.col("split") == "train"))


def _run(spark: SparkSession, data_dir: str, model_type: str = "random_forest", **kw) -> models.TrainingRun:
    class_weight = kw.pop("class_weight", None if model_type == "boosted_trees" else "balanced")
    return models.train_churn_model(_churn_rows(spark, data_dir), model_type, class_weight=class_weight, **kw)


def churn_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 100-tree forest (balanced weights, SMOTE) and score the test customers."""
    return _run(spark, data_dir, "random_forest").test_scored


def churn_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 rounds of gradient-boosted trees (log loss) and score the test customers."""
    return _run(spark, data_dir, "boosted_trees").test_scored


def churn_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit L2 logistic regression (C = 1, balanced weights) and score the test customers."""
    return _run(spark, data_dir, "logistic").test_scored


def churn_cross_validation(spark: SparkSession, data_dir: str, model_type: str = "random_forest", folds: int = 5) -> DataFrame:
    """Stratified k-fold cross-validation of a churn model, then a refit."""
    class_weight = None if model_type == "boosted_trees" else "balanced"
    return models.cross_validate(_churn_rows(spark, data_dir), model_type, "smote", class_weight, folds)


def churn_grid_search(spark: SparkSession, data_dir: str, model_type: str = "logistic", folds: int = 5) -> DataFrame:
    """Every setting of a fixed grid with its cross-validated macro F1, best first."""
    return tuning.grid_search(_churn_rows(spark, data_dir), model_type, folds=folds)


def churn_feature_importance(spark: SparkSession, data_dir: str, model_type: str = "random_forest") -> DataFrame:
    """Feature importances of a fitted tree model, descending."""
    return models.feature_importance(spark, _run(spark, data_dir, model_type).classifier)


def _weights_for(model_type: str, class_weight: str | None) -> str | None:
    """Boosted trees take no class weights."""
    return None if model_type == "boosted_trees" else class_weight


def churn_training_run(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                       model_type: str = "random_forest", rebalance_method: str = "smote",
                       report_dir: str | None = None, cutoff=churn.DEFAULT_CUTOFF, test_size: float = 0.3,
                       class_weight: str | None = "balanced", seed: int = 42, folds: int | None = None,
                       tune: bool = False) -> DataFrame:
    """Train end to end, save the model and return the run report.

    With ``folds`` the training customers are also cross-validated, and the
    report holds each measure's mean; with ``tune`` the folds (default 5)
    choose the settings from a fixed grid, and the model is trained with the
    best one. With ``report_dir`` the (section, name, value) report is also
    written there as Parquet, replacing earlier output.
    """
    dataset = _churn_rows(spark, data_dir, cutoff)
    class_weight = _weights_for(model_type, class_weight)
    params, judged = {}, []
    if tune or folds:
        split = sampling.stratified_split(dataset, test_size, seed)
        train = split.filter(F.col("split") == "train")
        if tune:
            tried = tuning.try_settings(train, model_type, None, rebalance_method, class_weight, folds or 5, seed)
            params = tried[0][0]
            judged = [("tuning", str(setting), str(mean)) for setting, mean in tried]
        else:
            means = models.fold_scores(train, model_type, rebalance_method, class_weight, folds, seed)
            judged = [("cross_validation", name, str(mean)) for name, mean, _ in means]
    run = models.train_churn_model(dataset, model_type, rebalance_method, class_weight, test_size, seed, **params)
    path = models.save_model(run.model, model_dir or models.model_folder(spark))
    rows = [("artifact", "model_path", path), *judged]
    saved = spark.createDataFrame(rows, "section string, name string, value string")
    report = models.run_report(spark, run, dataset).unionByName(saved)
    if report_dir is None:
        return report
    report.write.mode("overwrite").parquet(report_dir)
    return spark.read.parquet(report_dir)


def churn_tuned_training(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         model_type: str = "random_forest", rebalance_method: str = "smote",
                         cutoff=churn.DEFAULT_CUTOFF, test_size: float = 0.3, class_weight: str | None = "balanced",
                         seed: int = 42, folds: int = 5) -> DataFrame:
    """Score unseen customers with a model whose settings were chosen by cross-validation.

    Under ``output_dir`` (default: a new folder in the shared checkpoint
    folder) lie the folder model, which ``churn_scoring`` can load, and the
    tables settings (every setting tried, with its mean macro F1, the chosen
    one marked) and report (metrics and confusion matrix of the test
    customers, among others). Earlier output is replaced.
    """
    output_dir = output_dir or scratch_path(spark, "tuned-churn-model")
    dataset = _churn_rows(spark, data_dir, cutoff)
    class_weight = _weights_for(model_type, class_weight)
    train = sampling.stratified_split(dataset, test_size, seed).filter(F.col("split") == "train")
    tried = tuning.try_settings(train, model_type, None, rebalance_method, class_weight, folds, seed)
    tuning.settings_table(spark, tried).write.mode("overwrite").parquet(f"{output_dir}/settings")
    run = models.train_churn_model(dataset, model_type, rebalance_method, class_weight, test_size, seed, **tried[0][0])
    models.save_model(run.model, f"{output_dir}/model")
    models.run_report(spark, run, dataset).write.mode("overwrite").parquet(f"{output_dir}/report")
    return run.test_scored.select("customer_unique_id", "churn", "probability", "prediction")


def churn_run_report(spark: SparkSession, data_dir: str, model_type: str = "random_forest") -> DataFrame:
    """(section, name, value) report of a training run."""
    dataset = _churn_rows(spark, data_dir)
    run = models.train_churn_model(dataset, model_type, "smote", None if model_type == "boosted_trees" else "balanced")
    return models.run_report(spark, run, dataset)


def churn_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                  cutoff=churn.DEFAULT_CUTOFF, output_dir: str | None = None) -> DataFrame:
    """Score every customer active by the cutoff with a saved model and store the scores.

    The table goes to ``output_dir``, replacing earlier output, or to a new
    folder in the shared checkpoint folder; the stored table is returned.
    With no ``model_dir`` the training run makes and saves a model first; with
    one, the model stored there is loaded and a missing model fails clearly.
    """
    dataset = churn.churn_dataset(load_fact(spark, data_dir), cutoff)
    if model_dir is None:
        model_dir = models.model_folder(spark)
        churn_training_run(spark, data_dir, model_dir, cutoff=cutoff)
    model = models.require_model(model_dir)
    scored = models.score(model, dataset).select("customer_unique_id", "probability", "prediction", "risk", "churn")
    output_dir = output_dir or scratch_path(spark, "churn-scores")
    scored.write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


def churn_backtest(spark: SparkSession, data_dir: str, output_dir: str | None = None, horizon: int = 90) -> DataFrame:
    """Churn predictions as they would have been made at each past quarter's start, with what followed.

    The measures of each quarter are stored in ``output_dir`` (default: a new
    folder in the shared checkpoint folder), replacing earlier output.
    """
    scores, measures = retention.churn_backtest(load_fact(spark, data_dir), horizon)
    measures.write.mode("overwrite").parquet(output_dir or scratch_path(spark, "churn-backtest"))
    return scores


def retention_campaign(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                       output_dir: str | None = None) -> DataFrame:
    """Whom to contact against churn, in which order and with what offer.

    Uses the model saved in ``model_dir`` by a training run; without one, a
    model is trained and saved first. The list is stored in ``output_dir``
    (default: a new folder in the shared checkpoint folder), replacing an
    earlier one, and the stored list is returned.
    """
    if model_dir is None:
        model_dir = models.model_folder(spark)
        churn_training_run(spark, data_dir, model_dir)
    fact = materialize(load_fact(spark, data_dir), "sales-table")
    output_dir = output_dir or scratch_path(spark, "retention-campaign")
    retention.retention_campaign(fact, models.require_model(model_dir)).write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


def churn_model_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of one model in memory and after a save and load round trip."""
    dataset = _dataset(spark, data_dir)
    run = models.train_churn_model(_churn_rows(spark, data_dir))
    path = models.save_model(run.model, models.model_folder(spark))
    loaded = models.require_model(path)
    mem = models.score(run.model, dataset).select("customer_unique_id", F.col("probability").alias("probability_in_memory"))
    disk = models.score(loaded, dataset).select("customer_unique_id", F.col("probability").alias("probability_loaded"))
    return mem.join(disk, "customer_unique_id")


def churn_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test customers by actual and predicted churn class."""
    return churn_metrics.confusion_matrix(_run(spark, data_dir).test_scored)


def churn_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with averages and accuracy."""
    return churn_metrics.classification_metrics(_run(spark, data_dir).test_scored)


def churn_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of test churn scores."""
    return churn_metrics.roc_auc(_run(spark, data_dir).test_scored)


def churn_precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at each distinct test score."""
    return churn_metrics.precision_recall_curve(_run(spark, data_dir).test_scored)


def churn_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of test churn scores as a step sum."""
    return churn_metrics.average_precision(_run(spark, data_dir).test_scored)


def review_topics_lda(spark: SparkSession, data_dir: str, k: int = 3, words: int = 10) -> DataFrame:
    """Three LDA topics per sentiment bucket with ten top words each."""
    return topics.review_topics_lda(load_fact(spark, data_dir), k, words)


def review_topics_nmf(spark: SparkSession, data_dir: str, k: int = 3, words: int = 10, max_iter: int = 200) -> DataFrame:
    """Three NMF topics per sentiment bucket with ten top words each."""
    return topics.review_topics_nmf(load_fact(spark, data_dir), k, words, max_iter)


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report of the raw feeds: rows, repeats, NULL keys, dangling references, late orders."""
    return quality.ingest_quality_report(read_raw_tables(spark, data_dir))


def simulated_order_flags(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded per-row cancelled, cart-abandoned and satisfaction flags over the sales table."""
    return quality.simulated_order_flags(load_fact(spark, data_dir), seed)


def dashboard_strategy_page(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Strategy page: forecasts, stock advice, seasonality and category profit."""
    return pages.strategy_page(kpis.date_range_filter(load_fact(spark, data_dir), start, end))


def dashboard_acquisition_page(spark: SparkSession, data_dir: str, spend: float = 50000.0, start=None, end=None) -> DataFrame:
    """Acquisition page: customers, repurchase, unit economics, LTV/CAC and funnel."""
    return pages.acquisition_page(kpis.date_range_filter(load_fact(spark, data_dir), start, end), spend)


def dashboard_products_page(spark: SparkSession, data_dir: str, categories="all", start=None, end=None) -> DataFrame:
    """Products page: rankings, scorecard, price distribution, top products and segments."""
    return pages.products_page(kpis.date_range_filter(load_fact(spark, data_dir), start, end), categories)


def review_analysis(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Review text job: buckets, word counts, weights, topics, phrases and text metrics."""
    return pages.review_analysis(kpis.date_range_filter(load_fact(spark, data_dir), start, end))


def raw_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw feed that break its fixed schema (a NULL in a required column)."""
    return schema_violations(read_raw_tables(spark, data_dir))


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders, delivery days, late share and review score per seller."""
    return logistics.seller_performance(load_fact(spark, data_dir))


def state_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery days and late share per customer state."""
    return logistics.state_delivery_delay(load_fact(spark, data_dir))


def shipping_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, freight, delivery days and late share per seller state and customer state."""
    raw = read_raw_tables(spark, data_dir)
    return logistics.shipping_lane_performance(fact_ops.build_sales_fact(raw), raw.geolocation)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, payment value and revenue share per payment type and installment band."""
    return baskets.payment_mix(load_fact(spark, data_dir))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which categories the same customers buy, with confidence and lift."""
    return baskets.category_affinity(load_fact(spark, data_dir))


def cross_sell_offers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each customer the categories that buyers of theirs most often buy too."""
    return baskets.cross_sell_offers(load_fact(spark, data_dir), k)


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments against item lines and freight for every order."""
    return baskets.order_reconciliation(load_fact(spark, data_dir))


def category_demand_forecast_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month demand forecast of the top categories within each customer state."""
    return forecast.category_demand_forecast_by_state(load_fact(spark, data_dir))


def revenue_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the thirty-day revenue forecast made at each past month-end."""
    return forecast.revenue_forecast_backtest(load_fact(spark, data_dir))


def dashboard_behavior_page(spark: SparkSession, data_dir: str, start=None, end=None,
                            output_dir: str | None = None) -> DataFrame:
    """Customer behaviour page: headline measures, scores, correlations and review text.

    The words, word weights and topics per sentiment bucket are stored as the
    tables top_words, term_weights and topics under ``output_dir`` (default: a
    new folder in the shared checkpoint folder).
    """
    fact = pages.materialise(kpis.date_range_filter(load_fact(spark, data_dir), start, end))
    output_dir = output_dir or scratch_path(spark, "behavior-page")
    for name, table in pages.review_word_tables(fact).items():
        table.write.mode("overwrite").parquet(f"{output_dir}/{name}")
    return pages.behavior_page(fact)


def dashboard_refresh(spark: SparkSession, data_dir: str, period: str = "365", store_dir: str | None = None,
                      output_dir: str | None = None) -> DataFrame:
    """Store every table behind the dashboard pages for one period preset and count their rows.

    Starts from the sales table stored in ``store_dir``, which is built first
    if there is none, and reads only the months of the period. Each result
    goes to ``<output_dir>/<page>/<result>`` and replaces that of an earlier run.
    """
    store_dir = store_dir or scratch_path(spark, "sales-table")
    output_dir = output_dir or scratch_path(spark, "dashboard")
    if not fact_store.is_stored(spark, store_dir):
        build_sales_fact(spark, data_dir, store_dir)
    return pages.refresh_pages(fact_store.read_period(spark, store_dir, period), output_dir)
