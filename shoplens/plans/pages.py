"""Dashboard page jobs: every table behind one page, computed from one sales table.

A page needs many results over the same sales table, so the table is
materialised once (written as Parquet in the shared checkpoint folder)
and every section reads it; results come back in one long table of
(section, item, metric, value, text) so a page is a single output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.exprs import materialize
from shoplens.operators import catalog, customers, forecast, kpis, reviews, sales, topics

PAGE_SCHEMA = "section string, item string, metric string, value double, text string"

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def long_form(df: DataFrame, section: str, keys: list[str]) -> DataFrame:
    """Melt a result into (section, item, metric, value, text).

    ``item`` joins the key columns as text; numeric columns go to ``value``,
    all others to ``text``.
    """
    item = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]) if keys else F.lit("")
    cells = []
    for f in df.schema.fields:
        if f.name in keys:
            continue
        numeric = isinstance(f.dataType, _NUMERIC) or isinstance(f.dataType, T.BooleanType)
        value = F.col(f.name).cast("double") if numeric else F.lit(None).cast("double")
        text = F.lit(None).cast("string") if numeric and not isinstance(f.dataType, T.BooleanType) else F.col(f.name).cast("string")
        cells.append(F.struct(F.lit(f.name).alias("metric"), value.alias("value"), text.alias("text")))
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.inline(F.array(*cells)))


def materialise(fact: DataFrame) -> DataFrame:
    """Write the sales table once to the shared checkpoint folder and read it back."""
    return materialize(fact, "sales-table")


def _page(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def strategy_page(fact: DataFrame, margin: float = 0.3) -> DataFrame:
    """Daily revenue forecast, category demand forecast, stock advice, seasonality, profit."""
    fact = materialise(fact)
    return _page([
        long_form(forecast.revenue_forecast(fact), "revenue_forecast", ["h"]),
        long_form(forecast.forecast_summary(fact), "forecast_summary", []),
        long_form(forecast.category_demand_forecast(fact), "category_demand_forecast", ["product_category_name", "h"]),
        long_form(forecast.stock_recommendations(fact), "stock_recommendations", ["product_category_name"]),
        long_form(forecast.weekday_seasonality(fact), "weekday_seasonality", ["weekday_no"]),
        long_form(catalog.category_profit(fact, margin), "category_profit", ["rank"]),
    ])


def acquisition_page(fact: DataFrame, spend: float = 50_000.0) -> DataFrame:
    """New and returning customers, repurchase, unit economics, LTV/CAC by month and trend, funnel."""
    fact = materialise(fact)
    return _page([
        long_form(customers.new_customers_by_month(fact), "new_customers_by_month", ["month"]),
        long_form(customers.returning_customers_by_month(fact), "returning_customers_by_month", ["month"]),
        long_form(customers.repurchase_rate(fact), "repurchase_rate", []),
        long_form(customers.time_to_second_purchase(fact), "time_to_second_purchase", []),
        long_form(customers.unit_economics(fact, spend), "unit_economics", []),
        long_form(customers.monthly_ltv_cac(fact, spend), "monthly_ltv_cac", ["month"]),
        long_form(customers.ltv_cac_trend(fact, spend), "ltv_cac_trend", []),
        long_form(customers.order_funnel(fact), "order_funnel", ["stage_no"]),
    ])


def products_page(fact: DataFrame, categories="all") -> DataFrame:
    """Category filter, rankings, scorecard, price distribution, top products and segments.

    The category filter applies to the selection summary, price distribution
    and product sections; the scorecard ranks all categories.
    """
    fact = materialise(fact)
    chosen = catalog.category_filter(fact, categories)
    return _page([
        long_form(catalog.category_selection_summary(fact, categories), "selection_summary", []),
        long_form(catalog.top_categories_by_volume(fact), "top_categories_by_volume", ["rank"]),
        long_form(catalog.top_categories_by_revenue(fact), "top_categories_by_revenue", ["rank"]),
        long_form(catalog.popular_categories(fact), "popular_categories", ["position"]),
        long_form(catalog.category_cancellation(fact), "category_cancellation", ["product_category_name"]),
        long_form(catalog.category_scorecard(fact), "category_scorecard", ["product_category_name"]),
        long_form(catalog.best_worst_categories(fact), "best_worst_categories", ["side", "position"]),
        long_form(catalog.category_price_distribution(chosen), "category_price_distribution", ["product_category_name"]),
        long_form(catalog.top_products(chosen), "top_products", ["rank"]),
        long_form(catalog.product_segments(chosen), "product_segments", ["segment"]),
    ])


def review_analysis(fact: DataFrame) -> DataFrame:
    """Sentiment buckets, word counts, term weights, topics, phrase mentions and text metrics."""
    fact = materialise(fact)
    tokens = reviews.review_tokens(fact)
    tokens = materialize(tokens, "review-tokens")
    return _page([
        long_form(reviews.review_text_metrics(fact), "text_metrics", ["bucket"]),
        long_form(reviews.top_review_words(fact, tokens=tokens), "top_words", ["bucket", "rank"]),
        long_form(reviews.review_term_weights(fact, tokens=tokens), "term_weights", ["bucket", "rank"]),
        long_form(reviews.review_phrase_mentions(fact), "phrase_mentions", ["bucket", "polarity", "aspect"]),
        long_form(topics.topics_lda(tokens), "topics_lda", ["bucket", "topic", "rank"]),
        long_form(topics.topics_nmf(tokens), "topics_nmf", ["bucket", "topic", "rank"]),
    ])


def review_word_tables(fact: DataFrame) -> dict[str, DataFrame]:
    """Frequent words, word weights and topics per sentiment bucket."""
    tokens = materialize(reviews.review_tokens(fact), "review-tokens")
    return {
        "top_words": reviews.top_review_words(fact, tokens=tokens),
        "term_weights": reviews.review_term_weights(fact, tokens=tokens),
        "topics": topics.topics_lda(tokens),
    }


def behavior_page(fact: DataFrame) -> DataFrame:
    """(section, item, value) rows of the customer behaviour page; expects a stored sales table."""

    def cells(table: DataFrame, section: str, *names: str) -> DataFrame:
        pairs = [F.struct(F.lit(n).alias("item"), F.col(n).cast("double").alias("value")) for n in names]
        return table.select(F.lit(section).alias("section"), F.inline(F.array(*pairs)))

    def series(table: DataFrame, section: str, item, value: str) -> DataFrame:
        return table.select(F.lit(section).alias("section"), item.alias("item"), F.col(value).cast("double").alias("value"))

    text = materialize(reviews.review_text_metrics(fact), "review-metrics")
    second = customers.time_to_second_purchase(fact).withColumnRenamed("avg_days", "avg_days_to_second")
    place = F.concat_ws("/", "bucket", "polarity", "aspect")
    return _page([
        cells(kpis.business_kpis(fact), "headline", "abandonment_rate", "csat", "average_ticket", "avg_delivery_time"),
        cells(customers.repurchase_rate(fact), "headline", "repurchase_rate"),
        cells(second, "headline", "avg_days_to_second"),
        cells(sales.customer_behavior_insights(fact), "headline", "latest_mean", "latest_std"),
        series(sales.monthly_satisfaction(fact), "monthly_score", F.date_format("month", "yyyy-MM"), "mean_score"),
        series(sales.score_distribution(fact), "score_share", F.col("review_score").cast("string"), "share"),
        cells(sales.score_correlations(fact), "correlation", "r_price", "r_customers"),
        series(text, "review_rows", F.col("bucket"), "rows"),
        series(text, "review_length", F.col("bucket"), "avg_length"),
        series(text, "review_share", F.col("bucket"), "share"),
        series(reviews.review_phrase_mentions(fact), "mentions", place, "mentions"),
    ])


# The results behind each dashboard page that follows the chosen period.
PAGE_RESULTS = {
    "overview": (kpis.business_kpis, kpis.improvement_opportunities, sales.revenue_by_period),
    "strategy": (
        forecast.revenue_forecast, forecast.category_demand_forecast, forecast.stock_recommendations, catalog.category_profit,
    ),
    "acquisition": (
        customers.acquisition_retention_kpis, customers.new_customers_by_month, customers.returning_customers_by_month,
        customers.monthly_ltv_cac, customers.order_funnel,
    ),
    "behavior": (
        sales.monthly_satisfaction, sales.score_distribution, reviews.review_phrase_mentions, reviews.review_text_metrics,
    ),
    "products": (catalog.popular_categories, catalog.category_scorecard, catalog.top_products, catalog.product_segments),
}


def refresh_pages(fact: DataFrame, output_dir: str) -> DataFrame:
    """Write every result of PAGE_RESULTS as a table of its own; returns page, result and rows."""
    written = []
    for page, results in PAGE_RESULTS.items():
        for compute in results:
            name = "overview_kpis" if compute is kpis.business_kpis else compute.__name__
            path = f"{output_dir}/{page}/{name}"
            compute(fact).write.mode("overwrite").parquet(path)
            stored = fact.sparkSession.read.parquet(path)
            written.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(page).alias("page"), F.lit(name).alias("result"), "rows"))
    return _page(written)
