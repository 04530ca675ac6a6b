"""The wide sales table: one row per order x item line x payment x review.

Every analysis of the library reads this table. It is built with left joins
from the orders, without aggregating items, payments or reviews first, so an
order with two items, one payment and two reviews gives four rows. Measures
over it count those fanned-out rows as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import TS, ts_literal
from shoplens.sources.raw import RawTables

# Orders purchased at or after this instant are still open and are left out.
DEFAULT_INGEST_CUTOFF = "2018-08-01 00:00:00"

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
    "payment_sequential",
    "payment_type",
    "payment_installments",
    "payment_value",
    "review_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
    "product_category_name",
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "product_category_name_english",
    "seller_zip_code_prefix",
    "seller_city",
    "seller_state",
    "is_cancelled",
    "lost_revenue",
)


def ingest_cutoff(orders: DataFrame, before=DEFAULT_INGEST_CUTOFF) -> DataFrame:
    """Keep orders purchased strictly before ``before``."""
    return orders.filter(F.col(TS) < ts_literal(before))


def translate_categories(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``product_category_name_english``; NULL when the name has no translation.

    No broadcast hint: the planner broadcasts the lookup only when its
    estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and
    otherwise plans a shuffle join.
    """
    return df.join(lookup, "product_category_name", "left")


def cancellation_columns(df: DataFrame) -> DataFrame:
    """``is_cancelled`` from the order status and ``lost_revenue`` = price x flag."""
    flag = F.when(F.col("order_status") == "canceled", 1).otherwise(0)
    return df.withColumn("is_cancelled", flag.cast("int")).withColumn(
        "lost_revenue", (F.col("price") * F.col("is_cancelled")).cast("decimal(18,2)")
    )


# The key on which equal rows of a feed are copies of one record. Deduplicating on the key removes exactly the
# repeated rows, and unlike a distinct over all columns it lets Spark prune
# columns a query never reads (review text, for one). Customers, products,
# sellers and categories hold each key once anyway; naming it tells Spark that
# joining them never adds rows, so it leaves out the joins whose columns a
# query does not use. Item lines have no repeated row and pass through.
REPEATING_FEEDS = {
    "shop_orders": ("order_id",),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("order_id", "review_id"),
    "shop_customers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "category_names": ("product_category_name",),
}


def distinct_rows(df: DataFrame, name: str, repeating=None) -> DataFrame:
    """Count exact repeated rows of a feed once.

    ``repeating`` maps feed names to their copy keys (default
    ``REPEATING_FEEDS``); a feed mapped to ``None`` is deduplicated over all
    columns. Feeds not listed are returned unchanged.
    """
    repeating = REPEATING_FEEDS if repeating is None else repeating
    if name not in repeating:
        return df
    key = repeating[name]
    return df.dropDuplicates(list(key)) if key else df.dropDuplicates()


def enriched_item_lines(raw: RawTables, repeating=None) -> DataFrame:
    """Item lines with their product, English category name and seller.

    The dimension joins happen at item grain, before the fan-out, so they
    touch each item line once. Spark picks broadcast or sort-merge from the
    table sizes; adaptive execution splits a hot product's partition.
    """
    items = distinct_rows(raw.order_items, "order_items", repeating)
    products = distinct_rows(raw.products, "products", repeating)
    sellers = distinct_rows(raw.sellers, "sellers", repeating)
    categories = distinct_rows(raw.category_names, "category_names", repeating)
    lines = items.join(products, "product_id", "left")
    lines = translate_categories(lines, categories)
    return lines.join(sellers, "seller_id", "left")


def build_sales_fact(raw: RawTables, before=DEFAULT_INGEST_CUTOFF, repeating=None) -> DataFrame:
    """Join the raw feeds into the sales table (lazy).

    Exact repeated rows of every feed count once. Orders purchased at or after
    ``before`` are left out (``before=None`` keeps all). Each order is
    left-joined to its customer, and to its item lines, payments and reviews on
    ``order_id``; the three ``order_id`` joins share one hash partitioning of
    the order side, so the fanned-out table is produced without reshuffling it.
    """
    orders = raw.shop_orders
    if before is not None:
        orders = ingest_cutoff(orders, before)
    orders = distinct_rows(orders, "shop_orders", repeating)
    customers = distinct_rows(raw.shop_customers, "shop_customers", repeating)
    payments = distinct_rows(raw.order_payments, "order_payments", repeating)
    reviews = distinct_rows(raw.order_reviews, "order_reviews", repeating)
    lines = enriched_item_lines(raw, repeating)

    fact = (
        orders.join(customers, "customer_id", "left")
        .join(lines, "order_id", "left")
        .join(payments, "order_id", "left")
        .join(reviews, "order_id", "left")
    )
    return cancellation_columns(fact).select(*FACT_COLUMNS)


# Reference SQL (DuckDB dialect) of the sales table over the raw feeds
# registered as views under their table names. It is a common table
# expression named ``fact``; the reference SQL of each analysis appends to it.
SALES_FACT_SQL = """
WITH
src_orders AS (SELECT DISTINCT * FROM shop_orders
      WHERE order_purchase_timestamp < TIMESTAMP '2018-08-01 00:00:00'),
src_customers AS (SELECT DISTINCT * FROM shop_customers),
src_items AS (SELECT DISTINCT * FROM order_items),
src_payments AS (SELECT DISTINCT * FROM order_payments),
src_reviews AS (SELECT DISTINCT * FROM order_reviews),
src_products AS (SELECT DISTINCT * FROM products),
src_categories AS (SELECT DISTINCT * FROM category_names),
src_sellers AS (SELECT DISTINCT * FROM sellers),
src_lines AS (
  SELECT src_items.order_id, src_items.order_item_id, src_items.product_id, src_items.seller_id, src_items.shipping_limit_date,
         src_items.price, src_items.freight_value, src_products.product_category_name, src_products.product_name_length,
         src_products.product_description_length, src_products.product_photos_qty, src_products.product_weight_g,
         src_products.product_length_cm, src_products.product_height_cm, src_products.product_width_cm,
         src_categories.product_category_name_english, src_sellers.seller_zip_code_prefix, src_sellers.seller_city, src_sellers.seller_state
  FROM src_items
  LEFT JOIN src_products ON src_items.product_id = src_products.product_id
  LEFT JOIN src_categories ON src_products.product_category_name = src_categories.product_category_name
  LEFT JOIN src_sellers ON src_items.seller_id = src_sellers.seller_id
),
fact AS (
  SELECT src_orders.order_id, src_orders.customer_id, src_orders.order_status, src_orders.order_purchase_timestamp,
         src_orders.order_approved_at, src_orders.order_delivered_carrier_date, src_orders.order_delivered_customer_date,
         src_orders.order_estimated_delivery_date, src_customers.customer_unique_id, src_customers.customer_zip_code_prefix,
         src_customers.customer_city, src_customers.customer_state, src_lines.order_item_id, src_lines.product_id, src_lines.seller_id,
         src_lines.shipping_limit_date, src_lines.price, src_lines.freight_value, src_payments.payment_sequential, src_payments.payment_type,
         src_payments.payment_installments, src_payments.payment_value, src_reviews.review_id, src_reviews.review_score,
         src_reviews.review_comment_title, src_reviews.review_comment_message, src_reviews.review_creation_date,
         src_reviews.review_answer_timestamp, src_lines.product_category_name, src_lines.product_name_length,
         src_lines.product_description_length, src_lines.product_photos_qty, src_lines.product_weight_g,
         src_lines.product_length_cm, src_lines.product_height_cm, src_lines.product_width_cm,
         src_lines.product_category_name_english, src_lines.seller_zip_code_prefix, src_lines.seller_city, src_lines.seller_state,
         CAST(CASE WHEN src_orders.order_status = 'canceled' THEN 1 ELSE 0 END AS INTEGER) AS is_cancelled,
         CAST(src_lines.price * (CASE WHEN src_orders.order_status = 'canceled' THEN 1 ELSE 0 END) AS DECIMAL(18,2))
           AS lost_revenue,
         CAST(date_trunc('month', src_orders.order_purchase_timestamp) AS DATE) AS month,
         CAST(floor((epoch_us(src_orders.order_delivered_customer_date) - epoch_us(src_orders.order_purchase_timestamp))
                    / 86400000000.0) AS BIGINT) AS delivery_days
  FROM src_orders
  LEFT JOIN src_customers ON src_orders.customer_id = src_customers.customer_id
  LEFT JOIN src_lines ON src_orders.order_id = src_lines.order_id
  LEFT JOIN src_payments ON src_orders.order_id = src_payments.order_id
  LEFT JOIN src_reviews ON src_orders.order_id = src_reviews.order_id
)
"""

# The sales table itself, with its final columns.
BUILD_SALES_FACT_SQL = SALES_FACT_SQL + "SELECT " + ", ".join(FACT_COLUMNS) + " FROM fact"
