"""Acquisition, retention, unit economics, funnel and cohort measures.

A customer is a ``customer_unique_id`` (the person, across their customer
ids); rows without one are left out of customer counts. Per-customer steps
are aggregations keyed by customer, so partial aggregation runs before the
shuffle and a customer with very many rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import (
    CUSTOMER,
    TS,
    elapsed_days,
    head_tail_trend,
    materialize,
    money_sum_if,
    month_of,
    ratio,
    ratio_or_zero,
    with_scalars,
)
from shoplens.operators.fact import SALES_FACT_SQL
from shoplens.operators.kpis import date_range_filter

DEFAULT_SPEND = 50_000.0


def _customers(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col(CUSTOMER).isNotNull())


def new_customers_by_month(fact: DataFrame, start=None, end=None) -> DataFrame:
    """Customers per month of their first purchase within [start, end]."""
    firsts = _customers(date_range_filter(fact, start, end)).groupBy(CUSTOMER).agg(F.min(TS).alias("_first"))
    return firsts.groupBy(month_of("_first").alias("month")).agg(F.count(F.lit(1)).alias("new_customers"))


def returning_customers_by_month(fact: DataFrame) -> DataFrame:
    """Per month, customers with more than one sales-table row in that month."""
    per = _customers(fact).groupBy(CUSTOMER, month_of(TS).alias("month")).agg(F.count(F.lit(1)).alias("_n"))
    return per.filter(F.col("_n") > 1).groupBy("month").agg(F.count(F.lit(1)).alias("returning_customers"))


def repurchase_rate(fact: DataFrame, start=None, end=None) -> DataFrame:
    """Share of customers with two or more distinct orders."""
    per = _customers(date_range_filter(fact, start, end)).groupBy(CUSTOMER).agg(
        F.count_distinct("order_id").alias("_orders")
    )
    agg = per.agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_orders") >= 2).alias("repeat_customers"))
    return agg.withColumn("repurchase_rate", ratio_or_zero("repeat_customers", "customers"))


def first_two_orders(fact: DataFrame) -> DataFrame:
    """Each customer's first and second distinct orders by purchase time, ties by order id.

    ``row_number() <= 2`` over a customer window lets Spark keep at most two
    rows per customer in every task before the shuffle (a window group
    limit), so a customer with a huge history costs no more than any other.
    Returns ``customer_unique_id``, ``first_ts``, ``second_ts`` (NULL with
    one order).
    """
    orders = _customers(fact).groupBy(CUSTOMER, "order_id").agg(F.min(TS).alias("ts"))
    w = Window.partitionBy(CUSTOMER).orderBy(F.col("ts"), F.col("order_id"))
    firsts = orders.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 2)
    return firsts.groupBy(CUSTOMER).agg(
        F.max(F.when(F.col("_rn") == 1, F.col("ts"))).alias("first_ts"),
        F.max(F.when(F.col("_rn") == 2, F.col("ts"))).alias("second_ts"),
    )


def time_to_second_purchase(fact: DataFrame, start=None, end=None) -> DataFrame:
    """Mean floored days between first and second distinct orders, over gaps > 0."""
    pairs = first_two_orders(date_range_filter(fact, start, end)).withColumn(
        "gap", elapsed_days("first_ts", "second_ts")
    )
    counted = pairs.filter(F.col("gap") > 0)
    return counted.agg(
        F.coalesce(F.avg(F.col("gap").cast("double")), F.lit(0.0)).alias("avg_days"),
        F.count(F.lit(1)).alias("customers_counted"),
    )


def ltv_cac_status(ratio_col, scheme: str = "current") -> F.Column:
    """Band of an LTV/CAC ratio.

    ``current``: critical < 1, watch < 2, near ideal < 2.85, ideal <= 3.15,
    else excellent. ``draft``: the earlier page's bands (critical < 1,
    break-even = 1, below ideal < 3, ideal = 3, else above ideal).
    ``draft_action``: its action tiers (urgent < 1, improve < 3, scale > 5,
    else maintain).
    """
    r = F.col(ratio_col) if isinstance(ratio_col, str) else ratio_col
    if scheme == "current":
        return (
            F.when(r < 1, "critical")
            .when(r < 2, "watch")
            .when(r < 2.85, "near ideal")
            .when(r <= 3.15, "ideal")
            .otherwise("excellent")
        )
    if scheme == "draft":
        return (
            F.when(r < 1, "critical")
            .when(r == 1, "break-even")
            .when(r < 3, "below ideal")
            .when(r == 3, "ideal")
            .otherwise("above ideal")
        )
    if scheme == "draft_action":
        return F.when(r < 1, "urgent").when(r < 3, "improve").when(r > 5, "scale").otherwise("maintain")
    raise ValueError(f"unknown status scheme: {scheme}")


def unit_economics(fact: DataFrame, spend: float = DEFAULT_SPEND, start=None, end=None) -> DataFrame:
    """CAC, LTV, their ratio and its status band for a marketing spend.

    Every customer in the period counts as new, so LTV/CAC reduces to net
    revenue over spend.
    """
    rows = date_range_filter(fact, start, end)
    agg = rows.agg(
        F.count_distinct(CUSTOMER).alias("new_customers"),
        money_sum_if(F.col("is_cancelled") == 0, "price").alias("net_revenue"),
    )
    agg = (
        agg.withColumn("cac", ratio_or_zero(F.lit(float(spend)), "new_customers"))
        .withColumn("ltv", ratio_or_zero("net_revenue", "new_customers"))
        .withColumn("ratio", ratio_or_zero("ltv", "cac"))
    )
    return agg.withColumn("status", ltv_cac_status("ratio"))


def monthly_ltv_cac(fact: DataFrame, spend: float = DEFAULT_SPEND) -> DataFrame:
    """Per month revenue per customer, monthly acquisition cost (spend / 12) and ratio.

    ``ltv_legacy`` keeps the older figure (gross - gross x cancelled rows) per
    customer, which can be negative.
    """
    agg = (
        fact.withColumn("month", month_of(TS))
        .groupBy("month")
        .agg(
            F.count_distinct(CUSTOMER).alias("customers"),
            money_sum_if(F.col("is_cancelled") == 0, "price").alias("_net"),
            F.sum(F.col("price").cast("double")).alias("_gross"),
            F.count_if(F.col("is_cancelled") == 1).alias("_cancelled_rows"),
        )
    )
    cac = F.lit(float(spend) / 12.0)
    legacy = F.coalesce(F.col("_gross"), F.lit(0.0)) * (F.lit(1) - F.col("_cancelled_rows"))
    return agg.select(
        "month",
        "customers",
        ratio("_net", "customers").alias("ltv"),
        cac.alias("cac"),
        ratio(ratio("_net", "customers"), cac).alias("ratio"),
        ratio(legacy, "customers").alias("ltv_legacy"),
        ratio(ratio(legacy, "customers"), cac).alias("ratio_legacy"),
    )


def ltv_cac_trend(fact: DataFrame, spend: float = DEFAULT_SPEND) -> DataFrame:
    """Direction of the monthly LTV/CAC ratio: first versus last up to three months."""
    monthly = materialize(monthly_ltv_cac(fact, spend))
    trend = head_tail_trend(
        monthly,
        "month",
        "ratio",
        up="rising",
        down="falling",
        min_periods=2,
        shrink_width=True,
        abs_denominator=True,
        stable_below=1.0,
    )
    span = monthly.agg(
        (F.months_between(F.max("month"), F.min("month")).cast("bigint") + 1).alias("span_months")
    )
    return with_scalars(trend, span).select("months", "span_months", "old", "recent", "change", "trend")


FUNNEL_STAGES = (
    ("created", None),
    ("approved", ("approved", "shipped", "delivered")),
    ("shipped", ("shipped", "delivered")),
    ("delivered", ("delivered",)),
)


def order_funnel(fact: DataFrame) -> DataFrame:
    """Rows created, approved, shipped and delivered, with conversion and health.

    One aggregation counts all four stages; the four-row result is then
    compared stage to stage.
    """
    counts = fact.agg(
        *[
            (F.count(F.lit(1)) if statuses is None else F.count_if(F.col("order_status").isin(*statuses))).alias(name)
            for name, statuses in FUNNEL_STAGES
        ]
    )
    stages = F.array(
        *[
            F.struct(F.lit(i + 1).alias("stage_no"), F.lit(name).alias("stage"), F.col(name).alias("rows"))
            for i, (name, _) in enumerate(FUNNEL_STAGES)
        ]
    )
    long = counts.select(F.col("created").alias("_created"), F.inline(stages))
    w = Window.orderBy("stage_no")
    conv = F.try_divide(F.lit(100.0) * F.col("rows"), F.lag("rows").over(w).cast("double"))
    long = long.withColumn("share_of_created", ratio("rows", "_created")).withColumn(
        "conversion", F.when(F.col("stage_no") > 1, conv)
    )
    band = (
        F.when(F.col("stage_no") == 1, None)
        .when(F.col("conversion") >= 95, "green")
        .when(F.col("conversion") >= 85, "yellow")
        .otherwise("red")
    )
    healthy = F.min(
        F.when(F.col("stage_no") > 1, F.coalesce(F.col("conversion") >= 95, F.lit(False)))
    ).over(Window.partitionBy())
    return long.select(
        F.col("stage_no").cast("int"),
        "stage",
        "rows",
        "share_of_created",
        "conversion",
        band.alias("band"),
        healthy.alias("healthy"),
    )


def acquisition_retention_kpis(fact: DataFrame, spend: float = DEFAULT_SPEND, start=None, end=None) -> DataFrame:
    """New customers, repurchase rate, days to second purchase, CAC, LTV and ratio.

    All three parts read one per-(customer, order) table of purchase time and
    net revenue, materialised once; rows without a customer keep their net
    revenue in a customer-less group.
    """
    orders = materialize(
        date_range_filter(fact, start, end)
        .groupBy(CUSTOMER, "order_id")
        .agg(F.min(TS).alias(TS), money_sum_if(F.col("is_cancelled") == 0, "price").alias("_net"))
    )
    econ = orders.agg(
        F.count_distinct(CUSTOMER).alias("new_customers"),
        F.coalesce(F.sum("_net"), F.lit(0)).cast("decimal(28,2)").alias("net_revenue"),
    )
    econ = (
        econ.withColumn("cac", ratio_or_zero(F.lit(float(spend)), "new_customers"))
        .withColumn("ltv", ratio_or_zero("net_revenue", "new_customers"))
        .withColumn("ratio", ratio_or_zero("ltv", "cac"))
        .withColumn("status", ltv_cac_status("ratio"))
    )
    known = orders.filter(F.col(CUSTOMER).isNotNull())
    per = known.groupBy(CUSTOMER).agg(F.count(F.lit(1)).alias("_orders"))
    rep = per.agg(
        ratio_or_zero(F.count_if(F.col("_orders") >= 2), F.count(F.lit(1))).alias("repurchase_rate")
    )
    gap = time_to_second_purchase(known).select(F.col("avg_days").alias("avg_days_to_second"))
    return with_scalars(with_scalars(econ, rep), gap).select(
        "new_customers", "repurchase_rate", "avg_days_to_second", "cac", "ltv", "ratio", "status"
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Percent of each first-purchase cohort active in each later month.

    One row per cohort and month offset from 0 up to the last month in the
    data; an observable offset with no active customer has retention 0.
    The (cohort, offset) spine is bounded by the number of months squared.
    """
    activity = materialize(_customers(fact).select(CUSTOMER, month_of(TS).alias("month")).distinct())
    cohorts = activity.groupBy(CUSTOMER).agg(F.min("month").alias("cohort"))
    active = (
        activity.join(cohorts, CUSTOMER)
        .withColumn("offset", F.months_between("month", "cohort").cast("int"))
        .groupBy("cohort", "offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = activity.agg(F.max("month").alias("_last"))
    spine = with_scalars(sizes, last).withColumn(
        "offset",
        F.explode(F.sequence(F.lit(0), F.months_between("_last", "cohort").cast("int"))),
    )
    out = spine.join(active, ["cohort", "offset"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return out.select(
        "cohort",
        F.col("offset").cast("int"),
        "cohort_size",
        F.col("active").cast("bigint"),
        (F.lit(100.0) * F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def cohort_summary(fact: DataFrame) -> DataFrame:
    """Mean retention at offsets 1, 3 and 6 and the best and worst cohorts."""
    ret = cohort_retention(fact)
    at = ret.agg(
        *[F.avg(F.when(F.col("offset") == o, F.col("retention"))).alias(f"ret_{o}") for o in (1, 3, 6)]
    )
    per_cohort = ret.filter(F.col("offset") >= 1).groupBy("cohort").agg(F.avg("retention").alias("m"))
    ends = per_cohort.agg(
        F.min_by("cohort", F.struct(-F.col("m"), F.col("cohort"))).alias("best_cohort"),
        F.min_by("cohort", F.struct(F.col("m"), F.col("cohort"))).alias("worst_cohort"),
    )
    return with_scalars(at, ends)


# Reference SQL (DuckDB), appended to the sales table.
NEW_CUSTOMERS_BY_MONTH_SQL = SALES_FACT_SQL + """
, f AS (SELECT customer_unique_id, min(order_purchase_timestamp) AS ts FROM fact
        WHERE customer_unique_id IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS new_customers FROM f GROUP BY 1
"""

RETURNING_CUSTOMERS_BY_MONTH_SQL = SALES_FACT_SQL + """
, p AS (SELECT customer_unique_id, month, count(*) AS n FROM fact WHERE customer_unique_id IS NOT NULL GROUP BY 1, 2)
SELECT month, count(*) AS returning_customers FROM p WHERE n > 1 GROUP BY month
"""

_REPURCHASE = """
, rp AS (SELECT customer_unique_id, count(DISTINCT order_id) AS n FROM fact
         WHERE customer_unique_id IS NOT NULL GROUP BY 1),
rpa AS (SELECT count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
               coalesce(count(*) FILTER (WHERE n >= 2) / nullif(count(*), 0), 0) AS repurchase_rate FROM rp)
"""

REPURCHASE_RATE_SQL = SALES_FACT_SQL + _REPURCHASE + "SELECT * FROM rpa"

_SECOND = """
, od AS (SELECT customer_unique_id, order_id, min(order_purchase_timestamp) AS ts FROM fact
         WHERE customer_unique_id IS NOT NULL GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id) AS rn FROM od),
pr AS (SELECT customer_unique_id, max(ts) FILTER (WHERE rn = 1) AS t1, max(ts) FILTER (WHERE rn = 2) AS t2
       FROM rk WHERE rn <= 2 GROUP BY 1),
gp AS (SELECT CAST(floor((epoch_us(t2) - epoch_us(t1)) / 86400000000.0) AS BIGINT) AS gap FROM pr),
sec AS (SELECT coalesce(avg(CAST(gap AS DOUBLE)), 0.0) AS avg_days, count(*) AS customers_counted
        FROM gp WHERE gap > 0)
"""

TIME_TO_SECOND_PURCHASE_SQL = SALES_FACT_SQL + _SECOND + "SELECT * FROM sec"

_ECON = """
, ue AS (SELECT count(DISTINCT customer_unique_id) AS new_customers,
                CAST(coalesce(sum(price) FILTER (WHERE is_cancelled = 0), 0) AS DECIMAL(28,2)) AS net_revenue
         FROM fact),
ue2 AS (SELECT *, coalesce(50000.0 / nullif(new_customers, 0), 0) AS cac,
               coalesce(CAST(net_revenue AS DOUBLE) / nullif(new_customers, 0), 0) AS ltv FROM ue),
ue3 AS (SELECT *, coalesce(ltv / nullif(cac, 0), 0) AS ratio FROM ue2),
econ AS (SELECT *, CASE WHEN ratio < 1 THEN 'critical' WHEN ratio < 2 THEN 'watch'
                        WHEN ratio < 2.85 THEN 'near ideal' WHEN ratio <= 3.15 THEN 'ideal'
                        ELSE 'excellent' END AS status FROM ue3)
"""

UNIT_ECONOMICS_SQL = SALES_FACT_SQL + _ECON + "SELECT * FROM econ"

ACQUISITION_RETENTION_KPIS_SQL = SALES_FACT_SQL + _ECON + _REPURCHASE + _SECOND + """
SELECT new_customers, repurchase_rate, avg_days AS avg_days_to_second, cac, ltv, ratio, status
FROM econ, rpa, sec
"""

_MONTHLY_LTV = """
, ml AS (SELECT month, count(DISTINCT customer_unique_id) AS customers,
                CAST(coalesce(sum(price) FILTER (WHERE is_cancelled = 0), 0) AS DOUBLE) AS net,
                coalesce(sum(CAST(price AS DOUBLE)), 0) AS gross, count(*) FILTER (WHERE is_cancelled = 1) AS cr
         FROM fact GROUP BY month),
mlc AS (SELECT month, customers, net / nullif(customers, 0) AS ltv, 50000.0 / 12 AS cac,
               net / nullif(customers, 0) / (50000.0 / 12) AS ratio,
               (gross * (1 - cr)) / nullif(customers, 0) AS ltv_legacy,
               (gross * (1 - cr)) / nullif(customers, 0) / (50000.0 / 12) AS ratio_legacy FROM ml)
"""

MONTHLY_LTV_CAC_SQL = SALES_FACT_SQL + _MONTHLY_LTV + "SELECT * FROM mlc"

LTV_CAC_TREND_SQL = SALES_FACT_SQL + _MONTHLY_LTV + """
, n AS (SELECT ratio AS v, row_number() OVER (ORDER BY month) AS ra, row_number() OVER (ORDER BY month DESC) AS rd,
               count(*) OVER () AS months FROM mlc),
a AS (SELECT max(months) AS months, avg(v) FILTER (WHERE ra <= least(3, months)) AS o,
             avg(v) FILTER (WHERE rd <= least(3, months)) AS r FROM n),
s AS (SELECT CAST(datediff('month', min(month), max(month)) + 1 AS BIGINT) AS span_months FROM mlc),
t AS (SELECT coalesce(months, 0) AS months, span_months,
             CASE WHEN months >= 2 THEN o END AS old, CASE WHEN months >= 2 THEN r END AS recent,
             CASE WHEN months >= 2 AND o <> 0 THEN coalesce(100.0 * (r - o) / abs(o), 0) ELSE 0.0 END AS change
      FROM a, s)
SELECT months, span_months, old, recent, change,
       CASE WHEN months < 2 THEN 'undetermined' WHEN abs(change) < 1 THEN 'stable'
            WHEN change > 0 THEN 'rising' ELSE 'falling' END AS trend
FROM t
"""

ORDER_FUNNEL_SQL = SALES_FACT_SQL + """
, c AS (SELECT count(*) AS c1,
               count(*) FILTER (WHERE order_status IN ('approved', 'shipped', 'delivered')) AS c2,
               count(*) FILTER (WHERE order_status IN ('shipped', 'delivered')) AS c3,
               count(*) FILTER (WHERE order_status = 'delivered') AS c4 FROM fact),
l AS (SELECT 1 AS stage_no, 'created' AS stage, c1 AS rows, c1 FROM c
      UNION ALL SELECT 2, 'approved', c2, c1 FROM c
      UNION ALL SELECT 3, 'shipped', c3, c1 FROM c
      UNION ALL SELECT 4, 'delivered', c4, c1 FROM c),
v AS (SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, rows, rows / nullif(c1, 0) AS share_of_created,
             CASE WHEN stage_no > 1 THEN 100.0 * rows / nullif(lag(rows) OVER (ORDER BY stage_no), 0) END
               AS conversion FROM l)
SELECT *, CASE WHEN stage_no = 1 THEN NULL WHEN conversion >= 95 THEN 'green' WHEN conversion >= 85 THEN 'yellow'
               ELSE 'red' END AS band,
       bool_and(coalesce(conversion >= 95, false)) FILTER (WHERE stage_no > 1) OVER () AS healthy
FROM v
"""

_COHORT = """
, act AS (SELECT DISTINCT customer_unique_id, month FROM fact WHERE customer_unique_id IS NOT NULL),
coh AS (SELECT customer_unique_id, min(month) AS cohort FROM act GROUP BY 1),
sz AS (SELECT cohort, count(*) AS cohort_size FROM coh GROUP BY 1),
ac AS (SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS "offset", count(*) AS active
       FROM act JOIN coh USING (customer_unique_id) GROUP BY 1, 2),
lm AS (SELECT max(month) AS last FROM act),
sp AS (SELECT cohort, cohort_size, CAST(o AS INTEGER) AS "offset"
       FROM sz, lm, range(0, datediff('month', cohort, last) + 1) t(o)),
ret AS (SELECT sp.cohort, sp."offset", cohort_size, CAST(coalesce(active, 0) AS BIGINT) AS active,
               100.0 * coalesce(active, 0) / cohort_size AS retention
        FROM sp LEFT JOIN ac ON sp.cohort = ac.cohort AND sp."offset" = ac."offset")
"""

COHORT_RETENTION_SQL = SALES_FACT_SQL + _COHORT + "SELECT * FROM ret"

COHORT_SUMMARY_SQL = SALES_FACT_SQL + _COHORT + """
, pc AS (SELECT cohort, avg(retention) AS m FROM ret WHERE "offset" >= 1 GROUP BY 1)
SELECT (SELECT avg(retention) FROM ret WHERE "offset" = 1) AS ret_1,
       (SELECT avg(retention) FROM ret WHERE "offset" = 3) AS ret_3,
       (SELECT avg(retention) FROM ret WHERE "offset" = 6) AS ret_6,
       (SELECT cohort FROM pc ORDER BY m DESC, cohort LIMIT 1) AS best_cohort,
       (SELECT cohort FROM pc ORDER BY m, cohort LIMIT 1) AS worst_cohort
"""
