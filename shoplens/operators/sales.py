"""Sales, satisfaction, cancellation and delivery aggregates of the sales table.

Each function takes the sales table and returns a lazy DataFrame. Measures
count fanned-out rows as they are: an item repeats once per payment and
review of its order. Results keyed by month, weekday or state are bounded by
the calendar or the map, so their final ranking windows are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import (
    CUSTOMER,
    TS,
    date_of,
    delivery_days,
    materialize,
    money_sum,
    money_sum_if,
    month_of,
    ratio,
    ratio_or_zero,
)
from shoplens.operators.fact import SALES_FACT_SQL

WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def _with_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("month", month_of(TS))


def revenue_by_period(fact: DataFrame, grains=("month", "day")) -> DataFrame:
    """Gross revenue and rows per purchase month and per purchase date.

    Both grains come from one pass: each row is tagged with its month and its
    date, and one aggregation groups by (grain, period).
    """
    tags = []
    for g in grains:
        period = month_of(TS) if g == "month" else date_of(TS)
        tags.append(F.struct(F.lit(g).alias("grain"), period.alias("period")))
    tagged = fact.select(F.inline(F.array(*tags)), "price")
    return tagged.groupBy("grain", "period").agg(
        money_sum("price").alias("revenue"), F.count(F.lit(1)).alias("rows")
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Gross revenue per purchase date, for dates with rows only: ``day``, ``revenue``."""
    return fact.groupBy(date_of(TS).alias("day")).agg(money_sum("price").alias("revenue"))


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Gross revenue per purchase month: ``month``, ``revenue``."""
    return fact.groupBy(month_of(TS).alias("month")).agg(money_sum("price").alias("revenue"))


def monthly_order_rows(fact: DataFrame) -> DataFrame:
    """Fact rows and distinct orders per purchase month."""
    return _with_month(fact).groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders")
    )


def monthly_avg_price(fact: DataFrame) -> DataFrame:
    """Mean item price per purchase month over fanned-out rows."""
    return _with_month(fact).groupBy("month").agg(F.avg(F.col("price").cast("double")).alias("avg_price"))


def monthly_satisfaction(fact: DataFrame) -> DataFrame:
    """Review-score mean, count and sample standard deviation per purchase month."""
    return (
        _with_month(fact)
        .filter(F.col("review_score").isNotNull())
        .groupBy("month")
        .agg(
            F.avg("review_score").cast("double").alias("mean_score"),
            F.count("review_score").alias("scores"),
            F.stddev_samp("review_score").alias("std_score"),
        )
    )


def score_distribution(fact: DataFrame) -> DataFrame:
    """Rows and share of rows per review score."""
    counts = fact.filter(F.col("review_score").isNotNull()).groupBy("review_score").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.withColumn("share", ratio("rows", F.sum("rows").over(Window.partitionBy())))


def monthly_cancellation(fact: DataFrame) -> DataFrame:
    """Row-level cancellation rate and cancelled orders per purchase month."""
    return _with_month(fact).groupBy("month").agg(
        F.avg("is_cancelled").cast("double").alias("cancel_rate"),
        F.count_distinct(F.when(F.col("is_cancelled") == 1, F.col("order_id"))).alias("cancelled_orders"),
    )


def cancellation_summary(fact: DataFrame) -> DataFrame:
    """Overall row cancellation rate, cancelled orders and lost revenue."""
    return fact.agg(
        F.avg("is_cancelled").cast("double").alias("cancel_rate"),
        F.count_distinct(F.when(F.col("is_cancelled") == 1, F.col("order_id"))).alias("cancelled_orders"),
        money_sum("lost_revenue").alias("lost_revenue"),
    )


def monthly_delivery_days(fact: DataFrame) -> DataFrame:
    """Mean floored delivery days and delivered rows per purchase month."""
    return (
        _with_month(fact)
        .withColumn("dd", delivery_days())
        .groupBy("month")
        .agg(F.avg("dd").cast("double").alias("avg_days"), F.count("dd").alias("delivered_rows"))
    )


def delivery_speed_bands(fact: DataFrame) -> DataFrame:
    """Fast (<= 7 days), normal (8-15) and slow (> 15) rows and their shares of all rows."""
    dd = F.col("dd")
    agg = fact.withColumn("dd", delivery_days()).agg(
        F.avg(dd).cast("double").alias("avg_days"),
        F.count_if(dd <= 7).alias("fast_rows"),
        F.count_if(dd.between(8, 15)).alias("normal_rows"),
        F.count_if(dd > 15).alias("slow_rows"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.select(
        "avg_days",
        "fast_rows",
        "normal_rows",
        "slow_rows",
        ratio("fast_rows", "_n").alias("fast_rate"),
        ratio("normal_rows", "_n").alias("normal_rate"),
        ratio("slow_rows", "_n").alias("slow_rate"),
    )


def _pearson(x, y):
    """Pearson r over the rows where both values exist, NULL when fewer than two points or a spread is 0."""
    both = x.isNotNull() & y.isNotNull()
    x, y = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def score_correlations(fact: DataFrame) -> DataFrame:
    """Correlation across review scores of the score with mean price and with customers.

    ``*_legacy`` repeats it over scores 1-4 only. A positive price correlation
    means higher tickets come with higher scores; a positive customer
    correlation means fewer repeat purchases per customer at high scores.
    """
    per_score = (
        fact.filter(F.col("review_score").isNotNull())
        .groupBy("review_score")
        .agg(
            F.avg(F.col("price").cast("double")).alias("mean_price"),
            F.count_distinct(CUSTOMER).cast("double").alias("customers"),
        )
    )
    s = F.col("review_score").cast("double")
    legacy = F.col("review_score") <= 4
    out = per_score.agg(
        _pearson(s, F.col("mean_price")).alias("r_price"),
        _pearson(s, F.col("customers")).alias("r_customers"),
        _pearson(F.when(legacy, s), F.when(legacy, F.col("mean_price"))).alias("r_price_legacy"),
        _pearson(F.when(legacy, s), F.when(legacy, F.col("customers"))).alias("r_customers_legacy"),
    )
    return out.withColumn(
        "ticket_direction", F.when(F.col("r_price") > 0, "higher").when(F.col("r_price").isNotNull(), "lower")
    ).withColumn(
        "repurchase_direction",
        F.when(F.col("r_customers") > 0, "lower").when(F.col("r_customers").isNotNull(), "higher"),
    )


def category_monthly_sales(fact: DataFrame) -> DataFrame:
    """Gross revenue, rows and cancellation rate per purchase month and category."""
    return (
        _with_month(fact)
        .filter(F.col("product_category_name").isNotNull())
        .groupBy("month", "product_category_name")
        .agg(
            money_sum("price").alias("revenue"),
            F.count(F.lit(1)).alias("rows"),
            F.avg("is_cancelled").cast("double").alias("cancel_rate"),
        )
    )


def _calendar_spine(fact: DataFrame, no_col: str, name_col: str, names) -> DataFrame:
    rows = [(i + 1, n) for i, n in enumerate(names)]
    return fact.sparkSession.createDataFrame(rows, f"{no_col} int, {name_col} string")


def _flag_best(df: DataFrame, no_col: str) -> DataFrame:
    order = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col(no_col).asc())
    return df.withColumn("best", (F.row_number().over(order) == 1) & F.col("revenue").isNotNull())


def weekday_revenue(fact: DataFrame) -> DataFrame:
    """Gross revenue for Monday (1) to Sunday (7), NULL for an absent day, best day flagged."""
    per_day = fact.groupBy((F.weekday(F.col(TS)) + 1).cast("int").alias("weekday_no")).agg(
        money_sum("price").alias("revenue")
    )
    spine = _calendar_spine(fact, "weekday_no", "weekday", WEEKDAY_NAMES)
    joined = spine.join(F.broadcast(per_day), "weekday_no", "left")
    return _flag_best(joined, "weekday_no").select("weekday_no", "weekday", "revenue", "best")


def month_of_year_revenue(fact: DataFrame) -> DataFrame:
    """Gross revenue per calendar month with years pooled, best month flagged."""
    per_month = fact.groupBy(F.month(F.col(TS)).cast("int").alias("month_no")).agg(
        money_sum("price").alias("revenue")
    )
    spine = _calendar_spine(fact, "month_no", "month_name", MONTH_NAMES)
    joined = spine.join(F.broadcast(per_month), "month_no", "left")
    return _flag_best(joined, "month_no").select("month_no", "month_name", "revenue", "best")


def state_avg_price(fact: DataFrame) -> DataFrame:
    """Mean item price per customer state, ranked, with the best state."""
    per_state = (
        fact.filter(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.avg(F.col("price").cast("double")).alias("avg_price"))
    )
    order = Window.orderBy(F.col("avg_price").desc_nulls_last(), F.col("customer_state").asc())
    return per_state.withColumn("rank", F.row_number().over(order).cast("int")).withColumn(
        "best", F.col("rank") == 1
    )


def customer_behavior_insights(fact: DataFrame) -> DataFrame:
    """Latest month's score mean, spread and volatility, with five- and one-star shares.

    Everything comes from one monthly table of score sums and counts,
    materialised once; the latest month's spread is its sample deviation.
    """
    score = F.col("review_score")
    monthly = materialize(
        _with_month(fact)
        .filter(score.isNotNull())
        .groupBy("month")
        .agg(
            F.avg(score.cast("double")).alias("mean"),
            F.stddev_samp(score).alias("std"),
            F.count(F.lit(1)).alias("_n"),
            F.count_if(score == 5).alias("_n5"),
            F.count_if(score == 1).alias("_n1"),
            F.sum(score.cast("double")).alias("_s"),
        )
    )
    out = monthly.agg(
        F.max("month").alias("latest_month"),
        F.max_by("mean", "month").alias("latest_mean"),
        F.max_by("std", "month").alias("latest_std"),
        F.count(F.lit(1)).alias("months"),
        ratio_or_zero(F.sum("_n5"), F.sum("_n")).alias("share_5"),
        ratio_or_zero(F.sum("_n1"), F.sum("_n")).alias("share_1"),
        F.try_divide(F.sum("_s"), F.sum("_n").cast("double")).alias("overall_mean"),
    )
    return out.filter(F.col("months") > 0).select(
        "latest_month",
        "latest_mean",
        "latest_std",
        F.coalesce(F.col("latest_std") > 1, F.lit(False)).alias("highly_variable"),
        "months",
        "share_5",
        "share_1",
        "overall_mean",
    )


def order_status_distribution(fact: DataFrame) -> DataFrame:
    """Distinct orders and their share per order status."""
    per_status = fact.groupBy("order_status").agg(F.count_distinct("order_id").alias("orders"))
    return per_status.withColumn("share", ratio("orders", F.sum("orders").over(Window.partitionBy())))


def orders_by_state(fact: DataFrame) -> DataFrame:
    """Distinct orders per customer state."""
    return (
        fact.filter(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def loss_and_conversion(fact: DataFrame) -> DataFrame:
    """Share of gross revenue lost to cancellation and share of orders delivered."""
    agg = fact.agg(
        money_sum("price").alias("gross"),
        money_sum_if(F.col("is_cancelled") == 1, "price").alias("lost"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(F.col("order_status") == "delivered", F.col("order_id"))).alias("delivered_orders"),
    )
    return agg.select(
        "gross",
        "lost",
        ratio("lost", "gross").alias("loss_share"),
        "orders",
        "delivered_orders",
        ratio("delivered_orders", "orders").alias("conversion"),
    )


def monthly_order_value(fact: DataFrame) -> DataFrame:
    """Net revenue per distinct order, per purchase month."""
    agg = _with_month(fact).groupBy("month").agg(
        money_sum_if(F.col("is_cancelled") == 0, "price").alias("net_revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    return agg.withColumn("order_value", ratio("net_revenue", "orders"))


# Reference SQL (DuckDB) of the aggregates above, appended to the sales table.
REVENUE_BY_PERIOD_SQL = SALES_FACT_SQL + """
SELECT 'month' AS grain, month AS period, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue,
       count(*) AS rows FROM fact GROUP BY month
UNION ALL
SELECT 'day', CAST(order_purchase_timestamp AS DATE), CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)),
       count(*) FROM fact GROUP BY CAST(order_purchase_timestamp AS DATE)
"""

MONTHLY_ORDER_ROWS_SQL = SALES_FACT_SQL + """
SELECT month, count(*) AS rows, count(DISTINCT order_id) AS orders FROM fact GROUP BY month
"""

MONTHLY_AVG_PRICE_SQL = SALES_FACT_SQL + """
SELECT month, CAST(avg(price) AS DOUBLE) AS avg_price FROM fact GROUP BY month
"""

MONTHLY_SATISFACTION_SQL = SALES_FACT_SQL + """
SELECT month, avg(review_score) AS mean_score, count(review_score) AS scores,
       stddev_samp(review_score) AS std_score
FROM fact WHERE review_score IS NOT NULL GROUP BY month
"""

SCORE_DISTRIBUTION_SQL = SALES_FACT_SQL + """
SELECT review_score, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM fact WHERE review_score IS NOT NULL GROUP BY review_score
"""

MONTHLY_CANCELLATION_SQL = SALES_FACT_SQL + """
SELECT month, avg(is_cancelled) AS cancel_rate,
       count(DISTINCT CASE WHEN is_cancelled = 1 THEN order_id END) AS cancelled_orders
FROM fact GROUP BY month
"""

CANCELLATION_SUMMARY_SQL = SALES_FACT_SQL + """
SELECT avg(is_cancelled) AS cancel_rate,
       count(DISTINCT CASE WHEN is_cancelled = 1 THEN order_id END) AS cancelled_orders,
       CAST(coalesce(sum(lost_revenue), 0) AS DECIMAL(28,2)) AS lost_revenue
FROM fact
"""

MONTHLY_DELIVERY_DAYS_SQL = SALES_FACT_SQL + """
SELECT month, avg(delivery_days) AS avg_days, count(delivery_days) AS delivered_rows
FROM fact GROUP BY month
"""

DELIVERY_SPEED_BANDS_SQL = SALES_FACT_SQL + """
SELECT avg(delivery_days) AS avg_days,
       count(*) FILTER (WHERE delivery_days <= 7) AS fast_rows,
       count(*) FILTER (WHERE delivery_days BETWEEN 8 AND 15) AS normal_rows,
       count(*) FILTER (WHERE delivery_days > 15) AS slow_rows,
       count(*) FILTER (WHERE delivery_days <= 7) / nullif(count(*), 0) AS fast_rate,
       count(*) FILTER (WHERE delivery_days BETWEEN 8 AND 15) / nullif(count(*), 0) AS normal_rate,
       count(*) FILTER (WHERE delivery_days > 15) / nullif(count(*), 0) AS slow_rate
FROM fact
"""

SCORE_CORRELATIONS_SQL = SALES_FACT_SQL + """
, g AS (
  SELECT CAST(review_score AS DOUBLE) AS s, CAST(avg(price) AS DOUBLE) AS p,
         CAST(count(DISTINCT customer_unique_id) AS DOUBLE) AS c
  FROM fact WHERE review_score IS NOT NULL GROUP BY review_score
), r AS (
  SELECT covar_samp(s, p) / nullif(stddev_samp(s) * stddev_samp(p), 0) AS r_price,
         covar_samp(s, c) / nullif(stddev_samp(s) * stddev_samp(c), 0) AS r_customers,
         covar_samp(s, p) FILTER (WHERE s <= 4)
           / nullif(stddev_samp(s) FILTER (WHERE s <= 4) * stddev_samp(p) FILTER (WHERE s <= 4), 0)
           AS r_price_legacy,
         covar_samp(s, c) FILTER (WHERE s <= 4)
           / nullif(stddev_samp(s) FILTER (WHERE s <= 4) * stddev_samp(c) FILTER (WHERE s <= 4), 0)
           AS r_customers_legacy
  FROM g
)
SELECT *, CASE WHEN r_price > 0 THEN 'higher' WHEN r_price IS NOT NULL THEN 'lower' END AS ticket_direction,
       CASE WHEN r_customers > 0 THEN 'lower' WHEN r_customers IS NOT NULL THEN 'higher' END
         AS repurchase_direction
FROM r
"""

CATEGORY_MONTHLY_SALES_SQL = SALES_FACT_SQL + """
SELECT month, product_category_name, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue,
       count(*) AS rows, avg(is_cancelled) AS cancel_rate
FROM fact WHERE product_category_name IS NOT NULL GROUP BY month, product_category_name
"""

WEEKDAY_REVENUE_SQL = SALES_FACT_SQL + """
, d AS (SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS weekday_no,
               CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue FROM fact GROUP BY 1),
spine AS (SELECT CAST(range AS INTEGER) AS weekday_no,
                 ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][range] AS weekday
          FROM range(1, 8)),
j AS (SELECT spine.weekday_no, weekday, revenue FROM spine LEFT JOIN d USING (weekday_no))
SELECT weekday_no, weekday, revenue,
       (row_number() OVER (ORDER BY revenue DESC NULLS LAST, weekday_no) = 1 AND revenue IS NOT NULL) AS best
FROM j
"""

MONTH_OF_YEAR_REVENUE_SQL = SALES_FACT_SQL + """
, d AS (SELECT CAST(month(order_purchase_timestamp) AS INTEGER) AS month_no,
               CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue FROM fact GROUP BY 1),
spine AS (SELECT CAST(range AS INTEGER) AS month_no,
                 monthname(make_date(2000, CAST(range AS INTEGER), 1)) AS month_name FROM range(1, 13)),
j AS (SELECT spine.month_no, month_name, revenue FROM spine LEFT JOIN d USING (month_no))
SELECT month_no, month_name, revenue,
       (row_number() OVER (ORDER BY revenue DESC NULLS LAST, month_no) = 1 AND revenue IS NOT NULL) AS best
FROM j
"""

STATE_AVG_PRICE_SQL = SALES_FACT_SQL + """
, s AS (SELECT customer_state, CAST(avg(price) AS DOUBLE) AS avg_price FROM fact
        WHERE customer_state IS NOT NULL GROUP BY customer_state)
SELECT customer_state, avg_price,
       CAST(row_number() OVER (ORDER BY avg_price DESC NULLS LAST, customer_state) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY avg_price DESC NULLS LAST, customer_state) = 1 AS best
FROM s
"""

CUSTOMER_BEHAVIOR_INSIGHTS_SQL = SALES_FACT_SQL + """
, sc AS (SELECT * FROM fact WHERE review_score IS NOT NULL),
m AS (SELECT month, avg(review_score) AS mean, stddev_samp(review_score) AS std FROM sc GROUP BY month),
l AS (SELECT max(month) AS latest_month, arg_max(mean, month) AS latest_mean,
             arg_max(std, month) AS latest_std, count(*) AS months FROM m),
o AS (SELECT coalesce(count(*) FILTER (WHERE review_score = 5) / nullif(count(*), 0), 0) AS share_5,
             coalesce(count(*) FILTER (WHERE review_score = 1) / nullif(count(*), 0), 0) AS share_1,
             avg(review_score) AS overall_mean FROM sc)
SELECT latest_month, latest_mean, latest_std, coalesce(latest_std > 1, false) AS highly_variable,
       months, share_5, share_1, overall_mean
FROM l, o WHERE months > 0
"""

ORDER_STATUS_DISTRIBUTION_SQL = SALES_FACT_SQL + """
SELECT order_status, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) / sum(count(DISTINCT order_id)) OVER () AS share
FROM fact GROUP BY order_status
"""

ORDERS_BY_STATE_SQL = SALES_FACT_SQL + """
SELECT customer_state, count(DISTINCT order_id) AS orders FROM fact
WHERE customer_state IS NOT NULL GROUP BY customer_state
"""

LOSS_AND_CONVERSION_SQL = SALES_FACT_SQL + """
, a AS (SELECT CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS gross,
               CAST(coalesce(sum(price) FILTER (WHERE is_cancelled = 1), 0) AS DECIMAL(28,2)) AS lost,
               count(DISTINCT order_id) AS orders,
               count(DISTINCT CASE WHEN order_status = 'delivered' THEN order_id END) AS delivered_orders
        FROM fact)
SELECT gross, lost, CAST(lost AS DOUBLE) / nullif(CAST(gross AS DOUBLE), 0) AS loss_share, orders,
       delivered_orders, delivered_orders / nullif(orders, 0) AS conversion
FROM a
"""

MONTHLY_ORDER_VALUE_SQL = SALES_FACT_SQL + """
SELECT month, CAST(coalesce(sum(price) FILTER (WHERE is_cancelled = 0), 0) AS DECIMAL(28,2)) AS net_revenue,
       count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(price) FILTER (WHERE is_cancelled = 0), 0) AS DOUBLE)
         / nullif(count(DISTINCT order_id), 0) AS order_value
FROM fact GROUP BY month
"""
