"""Fixed schemas of the nine raw marketplace tables.

Every job reads the raw feeds with these schemas instead of inferring them, so
a feed that changes shape fails loudly at the scan rather than silently
producing a different table downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


SHOP_ORDERS = _schema(
    ("order_id", _S, False),
    ("customer_id", _S, False),
    ("order_status", _S, False),
    ("order_purchase_timestamp", _TS, False),
    ("order_approved_at", _TS, True),
    ("order_delivered_carrier_date", _TS, True),
    ("order_delivered_customer_date", _TS, True),
    ("order_estimated_delivery_date", _TS, False),
)

SHOP_CUSTOMERS = _schema(
    ("customer_id", _S, False),
    ("customer_unique_id", _S, False),
    ("customer_zip_code_prefix", _I, False),
    ("customer_city", _S, False),
    ("customer_state", _S, False),
)

ORDER_ITEMS = _schema(
    ("order_id", _S, False),
    ("order_item_id", _I, False),
    ("product_id", _S, False),
    ("seller_id", _S, False),
    ("shipping_limit_date", _TS, False),
    ("price", _MONEY, False),
    ("freight_value", _MONEY, False),
)

ORDER_PAYMENTS = _schema(
    ("order_id", _S, False),
    ("payment_sequential", _I, False),
    ("payment_type", _S, False),
    ("payment_installments", _I, True),
    ("payment_value", _MONEY, False),
)

ORDER_REVIEWS = _schema(
    ("review_id", _S, False),
    ("order_id", _S, False),
    ("review_score", _I, False),
    ("review_comment_title", _S, True),
    ("review_comment_message", _S, True),
    ("review_creation_date", _TS, False),
    ("review_answer_timestamp", _TS, True),
)

PRODUCTS = _schema(
    ("product_id", _S, False),
    ("product_category_name", _S, True),
    ("product_name_length", _I, True),
    ("product_description_length", _I, True),
    ("product_photos_qty", _I, True),
    ("product_weight_g", _I, True),
    ("product_length_cm", _I, True),
    ("product_height_cm", _I, True),
    ("product_width_cm", _I, True),
)

SELLERS = _schema(
    ("seller_id", _S, False),
    ("seller_zip_code_prefix", _I, False),
    ("seller_city", _S, False),
    ("seller_state", _S, False),
)

CATEGORY_NAMES = _schema(
    ("product_category_name", _S, False),
    ("product_category_name_english", _S, False),
)

GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", _I, False),
    ("geolocation_lat", _D, False),
    ("geolocation_lng", _D, False),
    ("geolocation_city", _S, False),
    ("geolocation_state", _S, False),
)

# Table name -> schema, in the order the sales table joins them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "shop_customers": SHOP_CUSTOMERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "category_names": CATEGORY_NAMES,
    "geolocation": GEOLOCATION,
}

# Natural key of each table: rows equal on it are copies of one record.
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "shop_customers": ("customer_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("order_id", "review_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "category_names": ("product_category_name",),
    "geolocation": ("geolocation_zip_code_prefix",),
}
