"""How customers pay and which categories they buy together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import CATEGORY, CUSTOMER, materialize, money_sum, ratio, with_scalars
from shoplens.operators.fact import SALES_FACT_SQL


def payment_mix(fact: DataFrame) -> DataFrame:
    """Orders, payment value and share of gross revenue per payment type and installment band.

    A payment counts once however many rows repeat it, while revenue counts
    rows as they are. Rows without a payment only enter the whole revenue.
    """
    n = F.col("payment_installments")
    band = F.when(n.isNull(), "unknown").when(n <= 1, "0-1").when(n <= 6, "2-6").when(n <= 12, "7-12").otherwise("13+")
    payments = (
        fact.withColumn("installment_band", band)
        .groupBy("order_id", "payment_sequential", "payment_type", "installment_band")
        .agg(F.first("payment_value").alias("value"), F.sum("price").alias("price"))
    )
    groups = payments.groupBy("payment_type", "installment_band").agg(
        F.count_distinct("order_id").alias("orders"),
        money_sum("value").alias("payment_value"),
        money_sum("price").alias("_price"),
    )
    share = ratio("_price", F.sum("_price").over(Window.partitionBy()))
    return groups.withColumn("revenue_share", share).filter(F.col("payment_type").isNotNull()).drop("_price")


def category_affinity(fact: DataFrame) -> DataFrame:
    """Shared customers, confidence and lift for each ordered pair of categories bought by one customer.

    Each customer's categories are gathered into one set first, so the pairs
    of a customer are bounded by the number of categories, not by purchases.
    """
    baskets = materialize(
        fact.filter(F.col(CUSTOMER).isNotNull() & F.col(CATEGORY).isNotNull())
        .groupBy(CUSTOMER)
        .agg(F.collect_set(CATEGORY).alias("categories")),
        "category-baskets",
    )
    buyers = baskets.select(F.explode("categories").alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        baskets.filter(F.size("categories") > 1)
        .select(F.explode("categories").alias(CATEGORY), "categories")
        .select(CATEGORY, F.explode("categories").alias("also_bought"))
        .filter(F.col(CATEGORY) != F.col("also_bought"))
        .groupBy(CATEGORY, "also_bought")
        .agg(F.count(F.lit(1)).alias("shared_customers"))
        .join(buyers.select(F.col("category").alias(CATEGORY), F.col("n").alias("customers")), CATEGORY)
        .join(buyers.select(F.col("category").alias("also_bought"), F.col("n").alias("_others")), "also_bought")
    )
    pairs = with_scalars(pairs, baskets.agg(F.count(F.lit(1)).alias("_all")))
    confidence = F.col("shared_customers") / F.col("customers")
    return pairs.select(
        CATEGORY, "also_bought", "customers", "shared_customers", confidence.alias("confidence"),
        (confidence / (F.col("_others") / F.col("_all"))).alias("lift"),
    )


def cross_sell_offers(fact: DataFrame, k: int = 3) -> DataFrame:
    """For each customer the k categories that buyers of their categories most often buy too.

    What they bought already is never offered. Offers are worked out once for
    each different set of categories, and customers look up theirs.
    """
    baskets = materialize(
        fact.filter(F.col(CUSTOMER).isNotNull() & F.col(CATEGORY).isNotNull())
        .groupBy(CUSTOMER).agg(F.array_sort(F.collect_set(CATEGORY)).alias("categories")),
        "customer-categories",
    )
    affinity = category_affinity(fact).select(CATEGORY, F.col("also_bought").alias("offer"), "confidence")
    # Highest confidence first, then the first category by text.
    best = F.min(F.struct((-F.col("confidence")).alias("score"), F.col(CATEGORY).alias("because")))
    candidates = (
        baskets.select("categories").distinct().select("categories", F.explode("categories").alias(CATEGORY))
        .join(affinity, CATEGORY).filter(~F.array_contains("categories", F.col("offer")))
        .groupBy("categories", "offer").agg(best.alias("best"))
    )
    order = Window.partitionBy("categories").orderBy("best.score", "offer")
    offers = candidates.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
    return baskets.join(offers, "categories").select(
        CUSTOMER, "rank", "offer", (-F.col("best.score")).alias("score"), F.col("best.because").alias("because")
    )


def order_reconciliation(fact: DataFrame) -> DataFrame:
    """Each order's payments against its item lines and freight, and its revenue as the sales table counts it.

    The sales table repeats lines and payments; here each counts once, except
    in table_revenue. Everything follows from one pass per order.
    """
    def total(values: str, field: str) -> Column:
        zero = F.lit(0).cast("decimal(28,2)")
        return F.aggregate(values, zero, lambda a, v: (a + F.coalesce(v[field], zero)).cast("decimal(28,2)"))

    orders = fact.groupBy("order_id").agg(
        F.collect_set(F.when(F.col("order_item_id").isNotNull(), F.struct("order_item_id", "price", "freight_value"))).alias("lines"),
        F.collect_set(F.when(F.col("payment_sequential").isNotNull(), F.struct("payment_sequential", "payment_value"))).alias("payments"),
        money_sum("price").alias("table_revenue"),
    )
    sums = orders.select(
        "*", total("lines", "price").alias("items_value"), total("lines", "freight_value").alias("freight"),
        total("payments", "payment_value").alias("paid"),
    )
    difference = (F.col("paid") - F.col("items_value") - F.col("freight")).cast("decimal(28,2)")
    finding = (
        F.when(F.size("lines") == 0, "no items").when(F.size("payments") == 0, "no payment")
        .when(F.col("difference") < 0, "underpaid").when(F.col("difference") > 0, "overpaid").otherwise("balanced")
    )
    return sums.withColumn("difference", difference).select(
        "order_id", "items_value", "freight", "paid", "difference", finding.alias("finding"), "table_revenue"
    )


# Reference SQL (DuckDB), appended to the sales table.
PAYMENT_MIX_SQL = SALES_FACT_SQL + """
, banded AS (SELECT *, CASE WHEN payment_installments IS NULL THEN 'unknown' WHEN payment_installments <= 1 THEN '0-1'
                            WHEN payment_installments <= 6 THEN '2-6' WHEN payment_installments <= 12 THEN '7-12'
                            ELSE '13+' END AS installment_band
             FROM fact WHERE payment_type IS NOT NULL),
paid AS (SELECT payment_type, installment_band, sum(payment_value) AS payment_value
         FROM (SELECT DISTINCT payment_type, installment_band, order_id, payment_sequential, payment_value FROM banded)
         GROUP BY 1, 2)
SELECT payment_type, installment_band, count(DISTINCT order_id) AS orders,
       CAST(coalesce(any_value(paid.payment_value), 0) AS DECIMAL(28,2)) AS payment_value,
       CAST(coalesce(sum(price), 0) AS DOUBLE) / nullif((SELECT CAST(sum(price) AS DOUBLE) FROM fact), 0) AS revenue_share
FROM banded JOIN paid USING (payment_type, installment_band) GROUP BY 1, 2
"""

CATEGORY_AFFINITY_SQL = SALES_FACT_SQL + """
, bought AS (SELECT DISTINCT customer_unique_id AS customer, product_category_name AS category FROM fact
             WHERE customer_unique_id IS NOT NULL AND product_category_name IS NOT NULL),
buyers AS (SELECT category, count(*) AS n FROM bought GROUP BY 1),
shared AS (SELECT a.category AS one, b.category AS other, count(*) AS n
           FROM bought a JOIN bought b ON a.customer = b.customer AND a.category <> b.category GROUP BY 1, 2)
SELECT one AS product_category_name, other AS also_bought, x.n AS customers, shared.n AS shared_customers,
       shared.n / x.n AS confidence, (shared.n / x.n) / (y.n / (SELECT count(DISTINCT customer) FROM bought)) AS lift
FROM shared JOIN buyers x ON one = x.category JOIN buyers y ON other = y.category
"""

CROSS_SELL_OFFERS_SQL = CATEGORY_AFFINITY_SQL.replace("SELECT one AS", ", affinity AS (SELECT one AS", 1) + """),
candidates AS (SELECT bought.customer, also_bought AS offer, max(confidence) AS score,
                      arg_min(product_category_name, (-confidence, product_category_name)) AS because
               FROM bought JOIN affinity ON product_category_name = bought.category
               WHERE NOT EXISTS (SELECT 1 FROM bought own WHERE own.customer = bought.customer AND own.category = also_bought)
               GROUP BY 1, 2)
SELECT customer AS customer_unique_id, CAST(row_number() OVER (PARTITION BY customer ORDER BY score DESC, offer) AS INTEGER) AS rank,
       offer, score, because FROM candidates QUALIFY rank <= 3
"""

ORDER_RECONCILIATION_SQL = SALES_FACT_SQL + """
, items AS (SELECT order_id, sum(price) AS items_value, sum(freight_value) AS freight
            FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM fact WHERE order_item_id IS NOT NULL) GROUP BY 1),
paid AS (SELECT order_id, sum(payment_value) AS paid
         FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM fact WHERE payment_sequential IS NOT NULL) GROUP BY 1),
orders AS (SELECT order_id, coalesce(sum(price), 0) AS table_revenue FROM fact GROUP BY 1)
SELECT orders.order_id, CAST(coalesce(items_value, 0) AS DECIMAL(28,2)) AS items_value,
       CAST(coalesce(freight, 0) AS DECIMAL(28,2)) AS freight, CAST(coalesce(paid.paid, 0) AS DECIMAL(28,2)) AS paid,
       CAST(coalesce(paid.paid, 0) - coalesce(items_value, 0) - coalesce(freight, 0) AS DECIMAL(28,2)) AS difference,
       CASE WHEN items.order_id IS NULL THEN 'no items' WHEN paid.order_id IS NULL THEN 'no payment'
            WHEN coalesce(paid.paid, 0) < coalesce(items_value, 0) + coalesce(freight, 0) THEN 'underpaid'
            WHEN coalesce(paid.paid, 0) > coalesce(items_value, 0) + coalesce(freight, 0) THEN 'overpaid'
            ELSE 'balanced' END AS finding,
       CAST(table_revenue AS DECIMAL(28,2)) AS table_revenue
FROM orders LEFT JOIN items ON items.order_id = orders.order_id LEFT JOIN paid ON paid.order_id = orders.order_id
"""
