"""Category and product rankings, scorecards, segments and filters.

Rows with a NULL category are left out of category results; category text
compares exactly. Ties are broken by the ascending key so results do not
depend on row order. Per-product results can be as large as the catalog, so
their top-k uses a distributed take-ordered rather than a global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import (
    CATEGORY,
    CUSTOMER,
    FACT_KEY,
    TS,
    delivery_days,
    materialize,
    money_sum,
    month_of,
    ratio,
    ratio_or_zero,
    top_k,
    ts_literal,
    with_scalars,
)
from shoplens.operators.fact import SALES_FACT_SQL
from shoplens.operators.sales import category_monthly_sales

# Weights of the category scorecard, by category measure.
SCORECARD_WEIGHTS = {
    "price_sum": 0.20,
    "score_mean": 0.20,
    "price_mean": 0.15,
    "orders": 0.10,
    "customers": 0.10,
    "revenue_per_customer": 0.10,
    "items_per_order": 0.05,
    "reviews_per_order": 0.05,
    "payment_mean": 0.05,
}


def _categorised(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col(CATEGORY).isNotNull())


def _dmean(c: str) -> Column:
    return F.avg(F.col(c).cast("double"))


def top_categories_by_volume(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with most sales-table rows: rank, category, rows."""
    counts = _categorised(fact).groupBy(CATEGORY).agg(F.count(F.lit(1)).alias("rows"))
    out = top_k(counts, k, [F.col("rows").desc(), F.col(CATEGORY).asc()])
    return out.select("rank", CATEGORY, "rows")


def top_categories_by_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the highest gross revenue: rank, category, revenue."""
    rev = _categorised(fact).groupBy(CATEGORY).agg(money_sum("price").alias("revenue"))
    out = top_k(rev, k, [F.col("revenue").desc(), F.col(CATEGORY).asc()])
    return out.select("rank", CATEGORY, "revenue")


def category_profit(fact: DataFrame, margin: float = 0.3, k: int = 10) -> DataFrame:
    """Top k categories by revenue x margin, with revenue, rows and revenue per row."""
    agg = _categorised(fact).groupBy(CATEGORY).agg(
        money_sum("price").alias("revenue"), F.count(F.lit(1)).alias("rows")
    )
    agg = agg.withColumn("avg_ticket", ratio("revenue", "rows")).withColumn(
        "profit", F.col("revenue").cast("double") * F.lit(float(margin))
    )
    out = top_k(agg, k, [F.col("profit").desc(), F.col(CATEGORY).asc()])
    return out.select("rank", CATEGORY, "revenue", "rows", "avg_ticket", "profit")


def category_metrics(fact: DataFrame) -> DataFrame:
    """Per category sales, rating, delivery, cancellation and payment measures."""
    agg = _categorised(fact).groupBy(CATEGORY).agg(
        F.sum("price").cast("decimal(28,2)").alias("price_sum"),
        _dmean("price").alias("price_mean"),
        F.count("price").alias("price_count"),
        _dmean("review_score").alias("score_mean"),
        F.count("review_score").alias("score_count"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(CUSTOMER).alias("customers"),
        F.avg(delivery_days().cast("double")).alias("delivery_mean"),
        _dmean("is_cancelled").alias("cancel_rate"),
        F.sum("payment_value").cast("decimal(28,2)").alias("payment_sum"),
        _dmean("payment_value").alias("payment_mean"),
    )
    return (
        agg.withColumn("revenue_per_customer", ratio("price_sum", "customers"))
        .withColumn("items_per_order", ratio("price_count", "orders"))
        .withColumn("reviews_per_order", ratio("score_count", "orders"))
    )


def category_scorecard(fact: DataFrame, weights: dict | None = None) -> DataFrame:
    """Weighted score of min-max scaled category measures, ranked.

    A measure whose range over categories is not positive scales to 0.5 for
    every category; a NULL measure makes the score NULL. The minima and
    maxima are scalar subqueries over the per-category table.
    """
    weights = weights or SCORECARD_WEIGHTS
    metrics = materialize(category_metrics(fact))
    bounds = metrics.agg(
        *[F.min(F.col(m).cast("double")).alias(f"_min_{m}") for m in weights],
        *[F.max(F.col(m).cast("double")).alias(f"_max_{m}") for m in weights],
    )
    joined = with_scalars(metrics, bounds)
    score = F.lit(0.0)
    for m, w in weights.items():
        lo, hi, x = F.col(f"_min_{m}"), F.col(f"_max_{m}"), F.col(m).cast("double")
        scaled = F.when(x.isNull(), None).when(hi - lo > 0, (x - lo) / (hi - lo)).otherwise(F.lit(0.5))
        score = score + F.lit(w) * scaled
    scored = joined.select(CATEGORY, score.alias("score"))
    order = Window.orderBy(F.col("score").desc_nulls_last(), F.col(CATEGORY).asc())
    return scored.withColumn("rank", F.row_number().over(order).cast("int"))


def best_worst_categories(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k best and k worst categories by scorecard score (NULL scores left out)."""
    card = materialize(category_scorecard(fact).filter(F.col("score").isNotNull()))
    best = top_k(card, k, [F.col("score").desc(), F.col(CATEGORY).asc()], "position").withColumn(
        "side", F.lit("best")
    )
    worst = top_k(card, k, [F.col("score").asc(), F.col(CATEGORY).asc()], "position").withColumn(
        "side", F.lit("worst")
    )
    cols = ["side", "position", CATEGORY, "score"]
    return best.select(*cols).unionByName(worst.select(*cols))


def product_metrics(fact: DataFrame) -> DataFrame:
    """Per product and category: revenue, mean price, sales count, mean rating, cancel rate."""
    return (
        fact.filter(F.col("product_id").isNotNull() & F.col(CATEGORY).isNotNull())
        .groupBy("product_id", CATEGORY)
        .agg(
            money_sum("price").alias("total_revenue"),
            _dmean("price").alias("avg_price"),
            F.count("price").alias("total_sales"),
            _dmean("review_score").alias("avg_rating"),
            _dmean("is_cancelled").alias("cancel_rate"),
        )
    )


def top_products(fact: DataFrame, k: int = 5) -> DataFrame:
    """Top k products by 0.4 revenue share of max + 0.3 sales share of max + 0.2 rating/5 + 0.1 (1 - cancel rate).

    The per-product table is materialised once: the maxima and the scores
    both read it.
    """
    pm = materialize(product_metrics(fact))
    maxima = pm.agg(
        F.max(F.col("total_revenue").cast("double")).alias("_max_rev"),
        F.max(F.col("total_sales").cast("double")).alias("_max_sales"),
    )
    score = (
        F.lit(0.4) * F.try_divide(F.col("total_revenue").cast("double"), F.col("_max_rev"))
        + F.lit(0.3) * F.try_divide(F.col("total_sales").cast("double"), F.col("_max_sales"))
        + F.lit(0.2) * F.col("avg_rating") / F.lit(5.0)
        + F.lit(0.1) * (F.lit(1.0) - F.col("cancel_rate"))
    )
    scored = with_scalars(pm, maxima).withColumn("score", score).filter(F.col("score").isNotNull())
    out = top_k(scored, k, [F.col("score").desc(), F.col("product_id").asc()])
    return out.select("rank", "product_id", CATEGORY, "score")


def product_segments(fact: DataFrame) -> DataFrame:
    """Premium, popular and whole-market product counts and unweighted means."""
    pm = materialize(product_metrics(fact))
    means = pm.agg(
        F.avg("avg_price").alias("_mp"), F.avg("avg_rating").alias("_mr"), F.avg("total_sales").alias("_ms")
    )
    tagged = with_scalars(pm, means).select(
        "avg_price",
        "avg_rating",
        F.col("total_sales").cast("double").alias("sales"),
        ((F.col("avg_price") > F.col("_mp")) & (F.col("avg_rating") > F.col("_mr"))).alias("premium"),
        ((F.col("total_sales") > F.col("_ms")) & (F.col("avg_price") <= F.col("_mp"))).alias("popular"),
        F.lit(True).alias("market"),
    )
    segs = ("premium", "popular", "market")
    aggs = []
    for s in segs:
        inside = F.coalesce(F.col(s), F.lit(False))
        aggs += [
            F.count_if(inside).alias(f"{s}_products"),
            F.avg(F.when(inside, F.col("avg_price"))).alias(f"{s}_avg_price"),
            F.avg(F.when(inside, F.col("avg_rating"))).alias(f"{s}_avg_rating"),
            F.avg(F.when(inside, F.col("sales"))).alias(f"{s}_avg_sales"),
        ]
    wide = tagged.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(s).alias("segment"),
                F.col(f"{s}_products").alias("products"),
                F.col(f"{s}_avg_price").alias("avg_price"),
                F.col(f"{s}_avg_rating").alias("avg_rating"),
                F.col(f"{s}_avg_sales").alias("avg_sales"),
            )
            for s in segs
        ]
    )
    return wide.select(F.inline(rows))


def popular_categories(fact: DataFrame, k: int = 10) -> DataFrame:
    """Top categories by volume, then top by revenue not already listed; position 1..n.

    Both rankings come from one per-category aggregate.
    """
    per_cat = materialize(
        _categorised(fact).groupBy(CATEGORY).agg(F.count(F.lit(1)).alias("rows"), money_sum("price").alias("revenue"))
    )
    by_volume = top_k(per_cat, k, [F.col("rows").desc(), F.col(CATEGORY).asc()]).select(CATEGORY, F.col("rank").alias("pos"))
    by_revenue = top_k(per_cat, k, [F.col("revenue").desc(), F.col(CATEGORY).asc()]).select(
        CATEGORY, (F.col("rank") + F.lit(k)).alias("pos")
    )
    merged = by_volume.unionByName(by_revenue).groupBy(CATEGORY).agg(F.min("pos").alias("pos"))
    order = Window.orderBy("pos")
    return merged.select(F.row_number().over(order).cast("int").alias("position"), CATEGORY)


def top_category_months(fact: DataFrame, k: int = 5) -> DataFrame:
    """Monthly category sales restricted to the top k categories by volume.

    The top k come from the same per-(month, category) table, materialised
    once; the top-k list has at most k rows and is broadcast.
    """
    monthly = materialize(category_monthly_sales(fact))
    per_cat = monthly.groupBy(CATEGORY).agg(F.sum("rows").alias("_rows"))
    top = top_k(per_cat, k, [F.col("_rows").desc(), F.col(CATEGORY).asc()]).select(CATEGORY)
    return monthly.join(F.broadcast(top), CATEGORY, "left_semi").select(*monthly.columns)


def category_filter(fact: DataFrame, categories="all") -> DataFrame:
    """Rows of the given categories (exact text); 'all' keeps every row, [] none."""
    if isinstance(categories, str):
        if categories == "all":
            return fact
        categories = [categories]
    return fact.filter(F.col(CATEGORY).isin(list(categories)))


def category_selection_summary(fact: DataFrame, categories="all") -> DataFrame:
    """Gross revenue, orders and revenue per order over the chosen categories."""
    agg = category_filter(fact, categories).agg(
        money_sum("price").alias("revenue"), F.count_distinct("order_id").alias("orders")
    )
    return agg.withColumn("revenue_per_order", ratio_or_zero("revenue", "orders"))


def category_cancellation(fact: DataFrame) -> DataFrame:
    """Cancellation rate per category, rank 1 for the highest."""
    rates = _categorised(fact).groupBy(CATEGORY).agg(_dmean("is_cancelled").alias("cancel_rate"))
    order = Window.orderBy(F.col("cancel_rate").desc(), F.col(CATEGORY).asc())
    return rates.withColumn("rank", F.row_number().over(order).cast("int"))


# Size of the price sketches: quantiles are exact up to about this many rows, beyond that within 0.2% of the rank.
SKETCH_SIZE = 4096


def price_sketches(fact: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Per purchase month and category: priced rows, lowest and highest price, and a sketch of all prices.

    Sketches merge, so a stored table of them answers for any span of months,
    and only months with new rows need new ones.
    """
    price = F.col("price").cast("double")
    return _categorised(fact).filter(F.col("price").isNotNull()).groupBy(month_of().alias("month"), CATEGORY).agg(
        F.count(F.lit(1)).alias("rows"), F.min(price).alias("min_price"), F.max(price).alias("max_price"),
        F.kll_sketch_agg_double(price, size).alias("sketch"),
    )


def category_price_distribution(fact: DataFrame, sketches: DataFrame | None = None) -> DataFrame:
    """Box-plot statistics of item price per category.

    Quartiles come from ``sketches`` (default: made here from the same rows).
    The whiskers and outliers need a second look at the prices: each category's
    fences go to the rows, a table of as many rows as the shop has categories,
    so that no priced row is moved.
    """
    priced = materialize(
        _categorised(fact).filter(F.col("price").isNotNull()).select(CATEGORY, "price", TS), "category-prices"
    )
    merged = (price_sketches(priced) if sketches is None else sketches).groupBy(CATEGORY).agg(
        F.sum("rows").alias("rows"), F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
        F.kll_merge_agg_double("sketch").alias("sketch"),
    )
    quartiles = {name: F.kll_sketch_get_quantile_double("sketch", F.lit(q)) for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))}
    stats = materialize(merged.withColumns(quartiles).drop("sketch"), "category-quartiles")
    reach = F.lit(1.5) * (F.col("q3") - F.col("q1"))
    fences = stats.select(CATEGORY, (F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high"))
    price = F.col("price").cast("double")
    inside = price.between(F.col("low"), F.col("high"))
    whiskers = priced.join(F.broadcast(fences), CATEGORY).groupBy(CATEGORY).agg(
        F.min(F.when(inside, price)).alias("lower_whisker"),
        F.max(F.when(inside, price)).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )
    return stats.join(whiskers, CATEGORY).select(
        CATEGORY, "rows", "min_price", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers", "max_price"
    )


def distinct_values(fact: DataFrame, columns=(CATEGORY, "customer_state")) -> DataFrame:
    """Distinct stored values, NULL included, of the filter columns: (column, value)."""
    tags = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    return fact.select(F.inline(tags)).distinct()


def filtered_preview(fact: DataFrame, category="all", start=None, end=None, n: int = 5) -> DataFrame:
    """The first n rows by sales-table key after a category and purchase-date filter."""
    rows = fact if category == "all" else fact.filter(F.col(CATEGORY) == F.lit(category))
    if start is not None:
        rows = rows.filter(F.col(TS) >= ts_literal(start))
    if end is not None:
        rows = rows.filter(F.col(TS) <= ts_literal(end))
    order = [F.col(c).asc_nulls_first() for c in FACT_KEY]
    return rows.orderBy(*order).limit(n).select(*FACT_KEY, CATEGORY, TS, "price")


# Reference SQL (DuckDB) of the rankings above, appended to the sales table.
_CAT = " FROM fact WHERE product_category_name IS NOT NULL GROUP BY product_category_name"

TOP_CATEGORIES_BY_VOLUME_SQL = SALES_FACT_SQL + """
, c AS (SELECT product_category_name, count(*) AS rows""" + _CAT + """)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, product_category_name) AS INTEGER) AS rank,
       product_category_name, rows
FROM c ORDER BY rows DESC, product_category_name LIMIT 10
"""

TOP_CATEGORIES_BY_REVENUE_SQL = SALES_FACT_SQL + """
, c AS (SELECT product_category_name, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue""" + _CAT + """)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_category_name) AS INTEGER) AS rank,
       product_category_name, revenue
FROM c ORDER BY revenue DESC, product_category_name LIMIT 10
"""

CATEGORY_PROFIT_SQL = SALES_FACT_SQL + """
, c AS (SELECT product_category_name, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue,
               count(*) AS rows""" + _CAT + """)
SELECT CAST(row_number() OVER (ORDER BY CAST(revenue AS DOUBLE) * 0.3 DESC, product_category_name) AS INTEGER)
         AS rank,
       product_category_name, revenue, rows, CAST(revenue AS DOUBLE) / rows AS avg_ticket,
       CAST(revenue AS DOUBLE) * 0.3 AS profit
FROM c ORDER BY profit DESC, product_category_name LIMIT 10
"""

CATEGORY_METRICS_SQL = SALES_FACT_SQL + """
, c AS (
  SELECT product_category_name, CAST(sum(price) AS DECIMAL(28,2)) AS price_sum,
         avg(CAST(price AS DOUBLE)) AS price_mean, count(price) AS price_count,
         avg(CAST(review_score AS DOUBLE)) AS score_mean, count(review_score) AS score_count,
         count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS customers,
         avg(CAST(delivery_days AS DOUBLE)) AS delivery_mean, avg(CAST(is_cancelled AS DOUBLE)) AS cancel_rate,
         CAST(sum(payment_value) AS DECIMAL(28,2)) AS payment_sum,
         avg(CAST(payment_value AS DOUBLE)) AS payment_mean""" + _CAT + """)
SELECT *, CAST(price_sum AS DOUBLE) / nullif(customers, 0) AS revenue_per_customer,
       price_count / nullif(orders, 0) AS items_per_order, score_count / nullif(orders, 0) AS reviews_per_order
FROM c
"""

_SCORE_SQL = CATEGORY_METRICS_SQL.replace("SELECT *, CAST(price_sum", ", m AS (SELECT *, CAST(price_sum", 1) + """)
, b AS (SELECT """ + ", ".join(
    f"min(CAST({m} AS DOUBLE)) AS lo_{m}, max(CAST({m} AS DOUBLE)) AS hi_{m}" for m in SCORECARD_WEIGHTS
) + """ FROM m)
, s AS (SELECT product_category_name, """ + " + ".join(
    f"{w} * (CASE WHEN {m} IS NULL THEN NULL WHEN hi_{m} - lo_{m} > 0 "
    f"THEN (CAST({m} AS DOUBLE) - lo_{m}) / (hi_{m} - lo_{m}) ELSE 0.5 END)"
    for m, w in SCORECARD_WEIGHTS.items()
) + """ AS score FROM m, b)
"""

CATEGORY_SCORECARD_SQL = _SCORE_SQL + """
SELECT product_category_name, score,
       CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, product_category_name) AS INTEGER) AS rank
FROM s
"""

BEST_WORST_CATEGORIES_SQL = _SCORE_SQL + """
, best AS (SELECT 'best' AS side, CAST(row_number() OVER (ORDER BY score DESC, product_category_name) AS INTEGER)
                  AS position, product_category_name, score FROM s WHERE score IS NOT NULL),
worst AS (SELECT 'worst' AS side, CAST(row_number() OVER (ORDER BY score, product_category_name) AS INTEGER)
                 AS position, product_category_name, score FROM s WHERE score IS NOT NULL)
SELECT * FROM best WHERE position <= 5 UNION ALL SELECT * FROM worst WHERE position <= 5
"""

PRODUCT_METRICS_SQL = SALES_FACT_SQL + """
, pm AS (
  SELECT product_id, product_category_name, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS total_revenue,
         avg(CAST(price AS DOUBLE)) AS avg_price, count(price) AS total_sales,
         avg(CAST(review_score AS DOUBLE)) AS avg_rating, avg(CAST(is_cancelled AS DOUBLE)) AS cancel_rate
  FROM fact WHERE product_id IS NOT NULL AND product_category_name IS NOT NULL
  GROUP BY product_id, product_category_name
)
"""

PRODUCT_METRICS_TABLE_SQL = PRODUCT_METRICS_SQL + "SELECT * FROM pm"

TOP_PRODUCTS_SQL = PRODUCT_METRICS_SQL + """
, mx AS (SELECT max(CAST(total_revenue AS DOUBLE)) AS mr, max(CAST(total_sales AS DOUBLE)) AS ms FROM pm),
sc AS (SELECT product_id, product_category_name,
              0.4 * CAST(total_revenue AS DOUBLE) / nullif(mr, 0) + 0.3 * total_sales / nullif(ms, 0)
              + 0.2 * avg_rating / 5.0 + 0.1 * (1.0 - cancel_rate) AS score FROM pm, mx)
SELECT CAST(row_number() OVER (ORDER BY score DESC, product_id) AS INTEGER) AS rank, product_id,
       product_category_name, score
FROM sc WHERE score IS NOT NULL ORDER BY score DESC, product_id LIMIT 5
"""

PRODUCT_SEGMENTS_SQL = PRODUCT_METRICS_SQL + """
, mn AS (SELECT avg(avg_price) AS mp, avg(avg_rating) AS mr, avg(total_sales) AS ms FROM pm),
t AS (SELECT pm.*, coalesce(avg_price > mp AND avg_rating > mr, false) AS premium,
             coalesce(total_sales > ms AND avg_price <= mp, false) AS popular FROM pm, mn)
SELECT 'premium' AS segment, count(*) FILTER (WHERE premium) AS products,
       avg(avg_price) FILTER (WHERE premium) AS avg_price, avg(avg_rating) FILTER (WHERE premium) AS avg_rating,
       avg(CAST(total_sales AS DOUBLE)) FILTER (WHERE premium) AS avg_sales FROM t
UNION ALL
SELECT 'popular', count(*) FILTER (WHERE popular), avg(avg_price) FILTER (WHERE popular),
       avg(avg_rating) FILTER (WHERE popular), avg(CAST(total_sales AS DOUBLE)) FILTER (WHERE popular) FROM t
UNION ALL
SELECT 'market', count(*), avg(avg_price), avg(avg_rating), avg(CAST(total_sales AS DOUBLE)) FROM t
"""

POPULAR_CATEGORIES_SQL = SALES_FACT_SQL + """
, v AS (SELECT product_category_name, row_number() OVER (ORDER BY count(*) DESC, product_category_name) AS pos
        """ + _CAT + """),
r AS (SELECT product_category_name,
             10 + row_number() OVER (ORDER BY coalesce(sum(price), 0) DESC, product_category_name) AS pos
      """ + _CAT + """),
u AS (SELECT * FROM v WHERE pos <= 10 UNION ALL SELECT * FROM r WHERE pos <= 20),
m AS (SELECT product_category_name, min(pos) AS pos FROM u GROUP BY product_category_name)
SELECT CAST(row_number() OVER (ORDER BY pos) AS INTEGER) AS position, product_category_name FROM m
"""

TOP_CATEGORY_MONTHS_SQL = SALES_FACT_SQL + """
, top AS (SELECT product_category_name""" + _CAT + """ ORDER BY count(*) DESC, product_category_name LIMIT 5)
SELECT month, product_category_name, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue,
       count(*) AS rows, avg(CAST(is_cancelled AS DOUBLE)) AS cancel_rate
FROM fact WHERE product_category_name IN (SELECT product_category_name FROM top)
GROUP BY month, product_category_name
"""

CATEGORY_SELECTION_SUMMARY_SQL = SALES_FACT_SQL + """
SELECT CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue, count(DISTINCT order_id) AS orders,
       coalesce(CAST(coalesce(sum(price), 0) AS DOUBLE) / nullif(count(DISTINCT order_id), 0), 0)
         AS revenue_per_order
FROM fact
"""

CATEGORY_CANCELLATION_SQL = SALES_FACT_SQL + """
, c AS (SELECT product_category_name, avg(CAST(is_cancelled AS DOUBLE)) AS cancel_rate""" + _CAT + """)
SELECT product_category_name, cancel_rate,
       CAST(row_number() OVER (ORDER BY cancel_rate DESC, product_category_name) AS INTEGER) AS rank
FROM c
"""

DISTINCT_VALUES_SQL = SALES_FACT_SQL + """
SELECT DISTINCT 'product_category_name' AS "column", product_category_name AS value FROM fact
UNION
SELECT DISTINCT 'customer_state', customer_state FROM fact
"""

FILTERED_PREVIEW_SQL = SALES_FACT_SQL + """
SELECT order_id, order_item_id, payment_sequential, review_id, product_category_name,
       order_purchase_timestamp, price
FROM fact
ORDER BY order_id NULLS FIRST, order_item_id NULLS FIRST, payment_sequential NULLS FIRST,
         review_id NULLS FIRST
LIMIT 5
"""
