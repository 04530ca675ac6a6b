"""Churn labels, behaviour features and the customer training table.

A customer (``customer_unique_id``) active at or before the cutoff is a
churner when they never purchase strictly after it. Features describe their
behaviour up to the cutoff. Everything is one aggregation per customer, with
partial aggregation before the shuffle; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import (
    CUSTOMER,
    TS,
    elapsed_days,
    head_tail_trend,
    money_sum_if,
    month_of,
    ratio,
    materialize,
    ts_literal,
    with_scalars,
)
from shoplens.operators.fact import SALES_FACT_SQL

DEFAULT_CUTOFF = "2018-04-17 00:00:00"

# Model features, in the fixed order of the feature vector.
FEATURES = (
    "recency",
    "num_orders",
    "total_spent",
    "avg_order_value",
    "std_order_value",
    "avg_installments",
    "cancel_rate",
    "avg_review",
)

# Whole-number features, kept as integers after imputation.
COUNT_FEATURES = ("recency", "num_orders")

# Features whose missing value means "none happened" and is filled with 0.
ZERO_FILLED = ("std_order_value", "cancel_rate")


def churn_labels(fact: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """1 for customers active by the cutoff with no purchase after it, else 0."""
    c = ts_literal(cutoff)
    per = fact.filter(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER).agg(
        F.min(TS).alias("_first"), F.max(TS).alias("_last")
    )
    return per.filter(F.col("_first") <= c).select(
        CUSTOMER, F.when(F.col("_last") > c, 0).otherwise(1).cast("int").alias("churn")
    )


def churn_table(fact: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Features and label per customer active by the cutoff, before imputation.

    One aggregation per customer: the features use only rows purchased at or
    before the cutoff; the label uses the customer's last purchase overall.
    """
    c = ts_literal(cutoff)
    before = F.col(TS) <= c
    pay = F.when(before, F.col("payment_value").cast("double"))
    agg = (
        fact.filter(F.col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .agg(
            F.min(TS).alias("_first"),
            F.max(TS).alias("_last_any"),
            F.max(F.when(before, F.col(TS))).alias("_last"),
            F.count_distinct(F.when(before, F.col("order_id"))).alias("num_orders"),
            F.coalesce(F.sum(pay), F.lit(0.0)).alias("total_spent"),
            F.stddev_samp(pay).alias("std_order_value"),
            F.avg(F.when(before, F.col("payment_installments").cast("double"))).alias("avg_installments"),
            F.avg(F.when(before, F.col("review_score").cast("double"))).alias("avg_review"),
            F.count_if(before & (F.col("order_status") == "canceled")).alias("_cancelled_rows"),
        )
        .filter(F.col("_first") <= c)
    )
    return agg.select(
        CUSTOMER,
        elapsed_days("_last", c).alias("recency"),
        "num_orders",
        "total_spent",
        ratio("total_spent", "num_orders").alias("avg_order_value"),
        "std_order_value",
        "avg_installments",
        F.when(F.col("_cancelled_rows") > 0, ratio("_cancelled_rows", "num_orders")).alias("cancel_rate"),
        "avg_review",
        F.when(F.col("_last_any") > c, 0).otherwise(1).cast("int").alias("churn"),
    )


def churn_features(fact: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Per-customer behaviour up to the cutoff: recency, orders, spend and more.

    ``std_order_value`` is the sample spread of row-level payments;
    ``cancel_rate`` is cancelled rows over distinct orders (NULL with no
    cancelled row, and it can exceed 1 on fanned-out rows).
    """
    # Later purchases matter to the label alone, so their rows need not be read.
    return churn_table(fact.filter(F.col(TS) <= ts_literal(cutoff)), cutoff).drop("churn")


def impute_features(table: DataFrame) -> DataFrame:
    """Fill missing features: spread and cancel rate with 0, the rest with the column mean.

    The table (one row per customer) is materialised first, since the means
    and the filled rows both read it; anything still missing (an all-NULL
    column) becomes 0.
    """
    table = materialize(table)
    mean_cols = [f for f in FEATURES if f not in ZERO_FILLED]
    means = table.agg(*[F.avg(F.col(f).cast("double")).alias(f"_mean_{f}") for f in mean_cols])
    joined = with_scalars(table, means)
    out = []
    for c in table.columns:
        if c in ZERO_FILLED:
            out.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
        elif c in COUNT_FEATURES:
            out.append(F.coalesce(F.col(c), F.col(f"_mean_{c}").cast("bigint"), F.lit(0)).cast("bigint").alias(c))
        elif c in mean_cols:
            out.append(F.coalesce(F.col(c).cast("double"), F.col(f"_mean_{c}"), F.lit(0.0)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def churn_dataset(fact: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The training table: one imputed row per labelled customer, no NULL left."""
    table = impute_features(churn_table(fact, cutoff))
    return table.select(CUSTOMER, "churn", *FEATURES)


def missing_value_profile(fact: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """NULL count and share per column of the churn table before imputation."""
    table = churn_table(fact, cutoff)
    columns = list(FEATURES) + ["churn", CUSTOMER]
    agg = table.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = agg.select(
        "_rows",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls")) for c in columns])),
    )
    total = F.sum("nulls").over(Window.partitionBy())
    return long.select("column", "nulls", ratio("nulls", "_rows").alias("share"), total.cast("bigint").alias("total_nulls"))


def churn_class_balance(fact: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Customers per churn class (both classes always present) and the churn rate."""
    agg = churn_labels(fact, cutoff).agg(
        F.count_if(F.col("churn") == 0).alias("c0"), F.count_if(F.col("churn") == 1).alias("c1")
    )
    rate = ratio("c1", F.col("c0") + F.col("c1"))
    return agg.select(
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("churn"), F.col("c0").alias("customers"), rate.alias("churn_rate")),
                F.struct(F.lit(1).alias("churn"), F.col("c1").alias("customers"), rate.alias("churn_rate")),
            )
        )
    )


def pearson(x, y):
    """Pearson r as an aggregate; NULL when a spread is 0 or there are under 2 rows."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def churn_correlations(fact: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Pearson r of each feature (and the label itself) with the churn label, ranked."""
    data = churn_dataset(fact, cutoff)
    columns = list(FEATURES) + ["churn"]
    y = F.col("churn").cast("double")
    agg = data.agg(*[pearson(F.col(c).cast("double"), y).alias(c) for c in columns])
    long = agg.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("r")) for c in columns])))
    order = Window.orderBy(F.col("r").desc_nulls_last(), F.col("column").asc())
    return long.withColumn("rank", F.row_number().over(order).cast("int"))


def _customer_months(fact: DataFrame, cutoff) -> DataFrame:
    """Per customer and purchase month: first and last purchase, last one by the cutoff, net revenue.

    Rows without a customer form their own group per month, so a month keeps
    its row even when none of its rows has a customer.
    """
    c = ts_literal(cutoff)
    return (
        fact.groupBy(CUSTOMER, month_of(TS).alias("month"))
        .agg(
            F.min(TS).alias("_first"),
            F.max(TS).alias("_last"),
            F.max(F.when(F.col(TS) <= c, F.col(TS))).alias("_last_before"),
            money_sum_if(F.col("is_cancelled") == 0, "price").alias("_net"),
        )
    )


def _spans_of(months: DataFrame, cutoff) -> DataFrame:
    c = ts_literal(cutoff)
    return (
        months.filter(F.col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .agg(
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
            F.max("_last_before").alias("_last_before"),
            F.sum("_net").alias("_net"),
        )
        .filter(F.col("_first") <= c)
        .withColumn("churn", F.when(F.col("_last") > c, 0).otherwise(1))
    )


def _customer_spans(fact: DataFrame, cutoff) -> DataFrame:
    return _spans_of(_customer_months(fact, cutoff), cutoff)


def monthly_churn(fact: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Churners per month of their last purchase over distinct customers of that month.

    Months with purchases by the cutoff are listed; the cutoff's own month counts
    all its customers, those after the cutoff included.
    Both counts come from one per-(customer, month) table, materialised once.
    """
    c = ts_literal(cutoff)
    months = materialize(_customer_months(fact, cutoff))
    per_month = (
        months.groupBy("month")
        .agg(F.count_if(F.col(CUSTOMER).isNotNull()).alias("customers"), F.min("_first").alias("_first"))
        .filter(F.col("_first") <= c)
        .drop("_first")
    )
    churners = (
        _spans_of(months, cutoff)
        .filter(F.col("churn") == 1)
        .groupBy(month_of("_last_before").alias("month"))
        .agg(F.count(F.lit(1)).alias("churners"))
    )
    out = per_month.join(churners, "month", "left").withColumn("churners", F.coalesce("churners", F.lit(0)))
    return out.select("month", "customers", F.col("churners").cast("bigint"), ratio("churners", "customers").alias("churn_rate"))


def churn_trend(fact: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Direction of the monthly churn rate: rising, falling or stable."""
    return head_tail_trend(
        monthly_churn(fact, cutoff),
        "month",
        "churn_rate",
        up="rising",
        down="falling",
        min_periods=2,
        shrink_width=True,
        abs_denominator=True,
        stable_below=1.0,
    )


def churn_summary(fact: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Churn rate with its band, churners' mean active span and their past net revenue."""
    spans = _customer_spans(fact, cutoff)
    is_churner = F.col("churn") == 1
    agg = spans.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(is_churner).alias("churners"),
        F.avg(F.when(is_churner, elapsed_days("_first", "_last").cast("double"))).alias("days_to_churn"),
        F.coalesce(F.sum(F.when(is_churner, F.col("_net"))), F.lit(0)).cast("decimal(28,2)").alias("lost_revenue"),
    )
    rate = ratio("churners", "customers")
    band = (
        F.when(F.col("rate") < 0.05, "excellent")
        .when(F.col("rate") < 0.10, "good")
        .when(F.col("rate") < 0.15, "attention")
        .when(F.col("rate").isNotNull(), "critical")
    )
    return agg.withColumn("rate", rate).withColumn("band", band).select(
        "customers", "churners", "rate", "band", "days_to_churn", "lost_revenue"
    )


# Reference SQL (DuckDB), appended to the sales table.
_CUT = "TIMESTAMP '2018-04-17 00:00:00'"

_LABELS = f"""
, lab AS (SELECT customer_unique_id, CAST(CASE WHEN max(order_purchase_timestamp) > {_CUT} THEN 0 ELSE 1 END AS INTEGER)
                 AS churn
          FROM fact WHERE customer_unique_id IS NOT NULL GROUP BY 1 HAVING min(order_purchase_timestamp) <= {_CUT})
"""

_FEATURES = f"""
, feat AS (
  SELECT customer_unique_id,
         CAST(floor((epoch_us({_CUT}) - epoch_us(max(order_purchase_timestamp))) / 86400000000.0) AS BIGINT) AS recency,
         count(DISTINCT order_id) AS num_orders,
         coalesce(sum(CAST(payment_value AS DOUBLE)), 0.0) AS total_spent,
         coalesce(sum(CAST(payment_value AS DOUBLE)), 0.0) / nullif(count(DISTINCT order_id), 0) AS avg_order_value,
         stddev_samp(CAST(payment_value AS DOUBLE)) AS std_order_value,
         avg(CAST(payment_installments AS DOUBLE)) AS avg_installments,
         CASE WHEN count(*) FILTER (WHERE order_status = 'canceled') > 0
              THEN count(*) FILTER (WHERE order_status = 'canceled') / count(DISTINCT order_id) END AS cancel_rate,
         avg(CAST(review_score AS DOUBLE)) AS avg_review
  FROM fact WHERE order_purchase_timestamp <= {_CUT} AND customer_unique_id IS NOT NULL GROUP BY 1
)
, tbl AS (SELECT feat.*, lab.churn FROM feat JOIN lab USING (customer_unique_id))
"""

_DATASET = """
, mn AS (SELECT avg(recency) AS m_recency, avg(num_orders) AS m_num_orders, avg(total_spent) AS m_total_spent,
                avg(avg_order_value) AS m_aov, avg(avg_installments) AS m_inst, avg(avg_review) AS m_rev FROM tbl)
, ds AS (
  SELECT customer_unique_id, churn, coalesce(recency, CAST(m_recency AS BIGINT), 0) AS recency,
         coalesce(num_orders, CAST(m_num_orders AS BIGINT), 0) AS num_orders,
         coalesce(total_spent, m_total_spent, 0) AS total_spent, coalesce(avg_order_value, m_aov, 0) AS avg_order_value,
         coalesce(std_order_value, 0) AS std_order_value, coalesce(avg_installments, m_inst, 0) AS avg_installments,
         coalesce(cancel_rate, 0) AS cancel_rate, coalesce(avg_review, m_rev, 0) AS avg_review
  FROM tbl, mn
)
"""

CHURN_LABELS_SQL = SALES_FACT_SQL + _LABELS + "SELECT * FROM lab"

CHURN_FEATURES_SQL = SALES_FACT_SQL + _LABELS + _FEATURES + "SELECT * FROM feat"

CHURN_DATASET_SQL = SALES_FACT_SQL + _LABELS + _FEATURES + _DATASET + "SELECT * FROM ds"

MISSING_VALUE_PROFILE_SQL = SALES_FACT_SQL + _LABELS + _FEATURES + """
, n AS (""" + "\n UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NULL) / nullif(count(*), 0) AS share FROM tbl"
    for c in list(FEATURES) + ["churn", "customer_unique_id"]
) + """)
SELECT "column", nulls, share, CAST(sum(nulls) OVER () AS BIGINT) AS total_nulls FROM n
"""

CHURN_CLASS_BALANCE_SQL = SALES_FACT_SQL + _LABELS + """
, c AS (SELECT count(*) FILTER (WHERE churn = 0) AS c0, count(*) FILTER (WHERE churn = 1) AS c1 FROM lab)
SELECT 0 AS churn, c0 AS customers, c1 / nullif(c0 + c1, 0) AS churn_rate FROM c
UNION ALL SELECT 1, c1, c1 / nullif(c0 + c1, 0) FROM c
"""

CHURN_CORRELATIONS_SQL = SALES_FACT_SQL + _LABELS + _FEATURES + _DATASET + """
, r AS (""" + "\n UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", covar_samp(CAST({c} AS DOUBLE), CAST(churn AS DOUBLE)) / "
    f"nullif(stddev_samp(CAST({c} AS DOUBLE)) * stddev_samp(CAST(churn AS DOUBLE)), 0) AS r FROM ds"
    for c in list(FEATURES) + ["churn"]
) + """)
SELECT "column", r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, "column") AS INTEGER) AS rank FROM r
"""

_SPANS = f"""
, sp AS (SELECT customer_unique_id, min(order_purchase_timestamp) AS f, max(order_purchase_timestamp) AS l,
                max(order_purchase_timestamp) FILTER (WHERE order_purchase_timestamp <= {_CUT}) AS lb,
                coalesce(sum(price) FILTER (WHERE is_cancelled = 0), 0) AS net,
                CASE WHEN max(order_purchase_timestamp) > {_CUT} THEN 0 ELSE 1 END AS churn
         FROM fact WHERE customer_unique_id IS NOT NULL GROUP BY 1 HAVING min(order_purchase_timestamp) <= {_CUT})
"""

_MONTHLY_CHURN = _SPANS + f"""
, pm AS (SELECT month, count(DISTINCT customer_unique_id) AS customers FROM fact
         GROUP BY month HAVING min(order_purchase_timestamp) <= {_CUT}),
ch AS (SELECT CAST(date_trunc('month', lb) AS DATE) AS month, count(*) AS churners FROM sp WHERE churn = 1 GROUP BY 1),
mc AS (SELECT pm.month, customers, CAST(coalesce(churners, 0) AS BIGINT) AS churners,
              coalesce(churners, 0) / nullif(customers, 0) AS churn_rate FROM pm LEFT JOIN ch USING (month))
"""

MONTHLY_CHURN_SQL = SALES_FACT_SQL + _MONTHLY_CHURN + "SELECT * FROM mc"

CHURN_TREND_SQL = SALES_FACT_SQL + _MONTHLY_CHURN + """
, n AS (SELECT churn_rate AS v, row_number() OVER (ORDER BY month) AS ra,
               row_number() OVER (ORDER BY month DESC) AS rd, count(*) OVER () AS months FROM mc),
a AS (SELECT coalesce(max(months), 0) AS months, avg(v) FILTER (WHERE ra <= least(3, months)) AS o,
             avg(v) FILTER (WHERE rd <= least(3, months)) AS r FROM n),
t AS (SELECT months, CASE WHEN months >= 2 THEN o END AS old, CASE WHEN months >= 2 THEN r END AS recent,
             CASE WHEN months >= 2 AND o <> 0 THEN coalesce(100.0 * (r - o) / abs(o), 0) ELSE 0.0 END AS change FROM a)
SELECT months, old, recent, change,
       CASE WHEN months < 2 THEN 'undetermined' WHEN abs(change) < 1 THEN 'stable'
            WHEN change > 0 THEN 'rising' ELSE 'falling' END AS trend
FROM t
"""

CHURN_SUMMARY_SQL = SALES_FACT_SQL + _SPANS + """
, a AS (SELECT count(*) AS customers, count(*) FILTER (WHERE churn = 1) AS churners,
               avg(CAST(floor((epoch_us(l) - epoch_us(f)) / 86400000000.0) AS DOUBLE)) FILTER (WHERE churn = 1)
                 AS days_to_churn,
               CAST(coalesce(sum(net) FILTER (WHERE churn = 1), 0) AS DECIMAL(28,2)) AS lost_revenue FROM sp)
SELECT customers, churners, churners / nullif(customers, 0) AS rate,
       CASE WHEN churners / nullif(customers, 0) < 0.05 THEN 'excellent'
            WHEN churners / nullif(customers, 0) < 0.10 THEN 'good'
            WHEN churners / nullif(customers, 0) < 0.15 THEN 'attention'
            WHEN customers > 0 THEN 'critical' END AS band, days_to_churn, lost_revenue
FROM a
"""
