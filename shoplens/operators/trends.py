"""Moving averages, growth and head/tail trends over monthly and daily series.

Series hold observed periods only: a month or day without rows is absent,
not zero, and trailing windows count observed rows. The daily and monthly
series are bounded by the calendar, so ordering them without a partition key
is cheap; per-category windows are partitioned by category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import CATEGORY, TS, head_tail_trend, materialize, month_of, top_k, with_scalars
from shoplens.operators.fact import SALES_FACT_SQL
from shoplens.operators.sales import (
    daily_revenue,
    monthly_cancellation,
    monthly_delivery_days,
    monthly_revenue,
)


def trailing_mean(value: str, order: list, n: int, partition: list | None = None):
    """Mean of this and the n - 1 preceding rows, NULL until n rows exist."""
    w = (Window.partitionBy(*partition) if partition else Window).orderBy(*order).rowsBetween(-(n - 1), 0)
    return F.when(F.count(F.col(value)).over(w) == n, F.avg(F.col(value).cast("double")).over(w))


def revenue_moving_average(fact: DataFrame, n: int = 7) -> DataFrame:
    """Daily gross revenue and its n-day trailing mean over observed dates."""
    daily = daily_revenue(fact)
    return daily.withColumn("ma7", trailing_mean("revenue", ["day"], n))


def category_monthly_rows(fact: DataFrame) -> DataFrame:
    """Rows per category and purchase month (NULL category left out)."""
    return (
        fact.filter(F.col(CATEGORY).isNotNull())
        .groupBy(CATEGORY, month_of(TS).alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def category_moving_average(fact: DataFrame, n: int = 3) -> DataFrame:
    """Each category's monthly rows and their n-month trailing mean."""
    monthly = category_monthly_rows(fact)
    return monthly.withColumn("ma3", trailing_mean("rows", ["month"], n, [CATEGORY]))


def revenue_growth(fact: DataFrame) -> DataFrame:
    """Growth from the first to the last month of gross revenue, and the best month."""
    monthly = monthly_revenue(fact)
    best_order = Window.orderBy(F.col("revenue").desc(), F.col("month").asc())
    flagged = monthly.withColumn("_best", F.row_number().over(best_order) == 1)
    agg = flagged.agg(
        F.count(F.lit(1)).alias("months"),
        F.min_by("revenue", "month").alias("first_revenue"),
        F.max_by("revenue", "month").alias("last_revenue"),
        F.max(F.when(F.col("_best"), F.col("month"))).alias("best_month"),
        F.max(F.when(F.col("_best"), F.col("revenue"))).alias("best_revenue"),
    )
    first, last = F.col("first_revenue").cast("double"), F.col("last_revenue").cast("double")
    growth = F.when((F.col("months") >= 2) & (first > 0), F.lit(100.0) * (last - first) / first).otherwise(0.0)
    trend = (
        F.when(F.col("months") < 2, "undetermined")
        .when(F.abs(F.col("growth")) < 5, "stable")
        .when(F.col("growth") > 0, "growing")
        .otherwise("falling")
    )
    return (
        agg.filter(F.col("months") > 0)
        .withColumn("growth", growth)
        .withColumn("trend", trend)
        .select("months", "first_revenue", "last_revenue", "growth", "trend", "best_month", "best_revenue")
    )


def satisfaction_trend(fact: DataFrame) -> DataFrame:
    """Head/tail rule on monthly mean review scores: improving or worsening.

    The overall mean comes from the same monthly sums and counts, so the
    sales table is read once.
    """
    monthly = materialize(
        fact.filter(F.col("review_score").isNotNull())
        .groupBy(month_of(TS).alias("month"))
        .agg(F.sum(F.col("review_score").cast("double")).alias("_s"), F.count(F.lit(1)).alias("_n"))
        .withColumn("mean_score", F.col("_s") / F.col("_n"))
    )
    trend = head_tail_trend(monthly, "month", "mean_score", up="improving", down="worsening")
    overall = monthly.agg(F.try_divide(F.sum("_s"), F.sum("_n").cast("double")).alias("overall_mean"))
    return with_scalars(trend, overall)


def cancellation_trend(fact: DataFrame) -> DataFrame:
    """Head/tail rule on the monthly cancellation rate: increasing or decreasing."""
    return head_tail_trend(monthly_cancellation(fact), "month", "cancel_rate", up="increasing", down="decreasing")


def delivery_trend(fact: DataFrame) -> DataFrame:
    """Head/tail rule on monthly mean delivery days: increasing or improving."""
    return head_tail_trend(monthly_delivery_days(fact), "month", "avg_days", up="increasing", down="improving")


def category_growth(fact: DataFrame, k: int = 5) -> DataFrame:
    """Percent change in rows from first to last month for the top k categories.

    The top k and the monthly rows come from one per-(category, month)
    table, materialised once.
    """
    monthly_all = materialize(category_monthly_rows(fact))
    per_cat = monthly_all.groupBy(CATEGORY).agg(F.sum("rows").alias("_rows"))
    top = top_k(per_cat, k, [F.col("_rows").desc(), F.col(CATEGORY).asc()]).select(CATEGORY)
    monthly = monthly_all.join(F.broadcast(top), CATEGORY, "left_semi")
    ends = (
        monthly.groupBy(CATEGORY)
        .agg(
            F.count(F.lit(1)).alias("_months"),
            F.min_by("rows", "month").alias("first_rows"),
            F.max_by("rows", "month").alias("last_rows"),
        )
        .filter(F.col("_months") >= 2)
    )
    ends = ends.withColumn(
        "growth", F.try_divide(F.lit(100.0) * (F.col("last_rows") - F.col("first_rows")), F.col("first_rows"))
    )
    order = Window.orderBy(F.col("growth").desc_nulls_last(), F.col(CATEGORY).asc())
    return ends.select(CATEGORY, "first_rows", "last_rows", "growth").withColumn(
        "rank", F.row_number().over(order).cast("int")
    )


# Reference SQL (DuckDB), appended to the sales table.
_HEAD_TAIL = """
, n AS (SELECT v, row_number() OVER (ORDER BY k) AS ra, row_number() OVER (ORDER BY k DESC) AS rd FROM series),
a AS (SELECT count(*) AS months, avg(v) FILTER (WHERE ra <= 3) AS o, avg(v) FILTER (WHERE rd <= 3) AS r FROM n),
t AS (SELECT months, CASE WHEN months >= 3 THEN o END AS old, CASE WHEN months >= 3 THEN r END AS recent,
             CASE WHEN months >= 3 AND o > 0 THEN coalesce(100.0 * (r - o) / o, 0) ELSE 0.0 END AS change FROM a)
SELECT months, old, recent, change,
       CASE WHEN months < 3 THEN 'undetermined' WHEN abs(change) < 5 THEN 'stable'
            WHEN change > 0 THEN '{up}' ELSE '{down}' END AS trend{extra}
FROM t{join}
"""

SATISFACTION_TREND_SQL = SALES_FACT_SQL + """
, series AS (SELECT month AS k, avg(CAST(review_score AS DOUBLE)) AS v FROM fact
             WHERE review_score IS NOT NULL GROUP BY month)
""" + _HEAD_TAIL.format(
    up="improving",
    down="worsening",
    extra=", overall_mean",
    join=", (SELECT avg(CAST(review_score AS DOUBLE)) AS overall_mean FROM fact) om",
)

CANCELLATION_TREND_SQL = SALES_FACT_SQL + """
, series AS (SELECT month AS k, avg(CAST(is_cancelled AS DOUBLE)) AS v FROM fact GROUP BY month)
""" + _HEAD_TAIL.format(up="increasing", down="decreasing", extra="", join="")

DELIVERY_TREND_SQL = SALES_FACT_SQL + """
, series AS (SELECT month AS k, avg(CAST(delivery_days AS DOUBLE)) AS v FROM fact GROUP BY month)
""" + _HEAD_TAIL.format(up="increasing", down="improving", extra="", join="")

REVENUE_MOVING_AVERAGE_SQL = SALES_FACT_SQL + """
, d AS (SELECT CAST(order_purchase_timestamp AS DATE) AS day, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue
        FROM fact GROUP BY 1)
SELECT day, revenue,
       CASE WHEN count(*) OVER w = 7 THEN avg(CAST(revenue AS DOUBLE)) OVER w END AS ma7
FROM d WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

CATEGORY_MOVING_AVERAGE_SQL = SALES_FACT_SQL + """
, m AS (SELECT product_category_name, month, count(*) AS rows FROM fact
        WHERE product_category_name IS NOT NULL GROUP BY 1, 2)
SELECT product_category_name, month, rows,
       CASE WHEN count(*) OVER w = 3 THEN avg(CAST(rows AS DOUBLE)) OVER w END AS ma3
FROM m WINDOW w AS (PARTITION BY product_category_name ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

REVENUE_GROWTH_SQL = SALES_FACT_SQL + """
, m AS (SELECT month, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue FROM fact GROUP BY month),
a AS (SELECT count(*) AS months, arg_min(revenue, month) AS first_revenue, arg_max(revenue, month) AS last_revenue
      FROM m),
b AS (SELECT month AS best_month, revenue AS best_revenue FROM m ORDER BY revenue DESC, month LIMIT 1),
g AS (SELECT *, CASE WHEN months >= 2 AND first_revenue > 0
                     THEN 100.0 * CAST(last_revenue - first_revenue AS DOUBLE) / CAST(first_revenue AS DOUBLE)
                     ELSE 0.0 END AS growth FROM a, b WHERE months > 0)
SELECT months, first_revenue, last_revenue, growth,
       CASE WHEN months < 2 THEN 'undetermined' WHEN abs(growth) < 5 THEN 'stable'
            WHEN growth > 0 THEN 'growing' ELSE 'falling' END AS trend, best_month, best_revenue
FROM g
"""

CATEGORY_GROWTH_SQL = SALES_FACT_SQL + """
, top AS (SELECT product_category_name FROM fact WHERE product_category_name IS NOT NULL
          GROUP BY 1 ORDER BY count(*) DESC, product_category_name LIMIT 5),
m AS (SELECT product_category_name, month, count(*) AS rows FROM fact
      WHERE product_category_name IN (SELECT * FROM top) GROUP BY 1, 2),
e AS (SELECT product_category_name, arg_min(rows, month) AS first_rows, arg_max(rows, month) AS last_rows
      FROM m GROUP BY 1 HAVING count(*) >= 2)
SELECT product_category_name, first_rows, last_rows,
       100.0 * (last_rows - first_rows) / nullif(first_rows, 0) AS growth,
       CAST(row_number() OVER (ORDER BY 100.0 * (last_rows - first_rows) / nullif(first_rows, 0) DESC NULLS LAST,
                               product_category_name) AS INTEGER) AS rank
FROM e
"""
