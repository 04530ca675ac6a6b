"""Revenue and category demand forecasts and stock recommendations.

The daily revenue series has one row per observed purchase date, and the
monthly category series one row per category and observed month, so every
window here runs over a calendar-bounded series. The forecast horizon is
generated with ``sequence``/``explode`` next to a one-row summary, never by
looping on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import CATEGORY, materialize, money_sum, month_of, top_k, with_scalars
from shoplens.operators.fact import SALES_FACT_SQL
from shoplens.operators.sales import WEEKDAY_NAMES, category_monthly_sales, daily_revenue
from shoplens.operators.trends import trailing_mean

Z_95 = 1.96


def _weekday_no(c) -> F.Column:
    return (F.weekday(c) + 1).cast("int")


def _weekday_name(no_col) -> F.Column:
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, no_col)


def weekday_seasonality(fact: DataFrame) -> DataFrame:
    """Mean daily revenue per weekday over the unweighted mean of those means.

    Seven rows, Monday (1) to Sunday (7); an absent weekday is NULL and is
    left out of the divisor.
    """
    return seasonality_of(daily_revenue(fact))


def seasonality_of(daily: DataFrame) -> DataFrame:
    """Weekday factors of a daily series (``day``, ``revenue``)."""
    per = daily.groupBy(_weekday_no(F.col("day")).alias("weekday_no")).agg(
        F.avg(F.col("revenue").cast("double")).alias("mean_revenue")
    )
    spine = daily.sparkSession.createDataFrame([(i,) for i in range(1, 8)], "weekday_no int")
    joined = spine.join(F.broadcast(per), "weekday_no", "left")
    overall = F.avg("mean_revenue").over(Window.partitionBy())
    return joined.select("weekday_no", "mean_revenue", F.try_divide(F.col("mean_revenue"), overall).alias("factor"))


def _last_n_days(daily: DataFrame, n: int) -> DataFrame:
    w = Window.orderBy(F.col("day").desc())
    return daily.withColumn("_rd", F.row_number().over(w)).filter(F.col("_rd") <= n)


def revenue_slope(fact: DataFrame, n: int = 30) -> DataFrame:
    """Least-squares slope of the last n observed daily revenues against position."""
    return slope_of(daily_revenue(fact), n)


def slope_of(daily: DataFrame, n: int = 30) -> DataFrame:
    """Slope of the last n values of a daily series against positions 0, 1, ..."""
    recent = _last_n_days(daily, n)
    positioned = recent.withColumn(
        "_pos", (F.count(F.lit(1)).over(Window.partitionBy()) - F.col("_rd")).cast("double")
    )
    agg = positioned.agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope(F.col("revenue").cast("double"), F.col("_pos")).alias("_slope"),
    )
    return agg.select(
        "points", F.when(F.col("points") >= 2, F.coalesce(F.col("_slope"), F.lit(0.0))).otherwise(0.0).alias("slope")
    )


def revenue_forecast(fact: DataFrame, horizon: int = 30, n_slope: int = 30) -> DataFrame:
    """Daily revenue forecast for h = 1..horizon days after the last observed date.

    forecast = (seven-day mean at the last date) x (weekday factor of the
    day) + slope x h, with a band of +/- 1.96 sample standard deviations of
    all daily revenues. No rows with fewer than 7 observed dates. The daily
    series (one row per date) is materialised once and every part of the
    forecast is derived from it.
    """
    return forecast_of(materialize(daily_revenue(fact)), horizon, n_slope)


def forecast_of(daily: DataFrame, horizon: int = 30, n_slope: int = 30) -> DataFrame:
    """The forecast of a daily series (``day``, ``revenue``)."""
    ma = daily.withColumn("ma7", trailing_mean("revenue", ["day"], 7))
    summary = ma.agg(
        F.max("day").alias("_last"),
        F.max_by("ma7", "day").alias("_m"),
        F.stddev_samp(F.col("revenue").cast("double")).alias("_sd"),
        F.count(F.lit(1)).alias("_days"),
    ).filter(F.col("_days") >= 7)
    slope = slope_of(daily, n_slope).select(F.col("slope").alias("_s"))
    horizon_rows = with_scalars(summary, slope).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    ).withColumn("day", F.date_add(F.col("_last"), F.col("h")))
    factors = seasonality_of(daily).select("weekday_no", "factor")
    joined = horizon_rows.withColumn("weekday_no", _weekday_no(F.col("day"))).join(
        F.broadcast(factors), "weekday_no", "left"
    )
    forecast = F.col("_m") * F.col("factor") + F.col("_s") * F.col("h")
    band = F.lit(Z_95) * F.col("_sd")
    return joined.select(
        F.col("h").cast("int"),
        "day",
        forecast.alias("forecast"),
        (forecast - band).alias("lower"),
        (forecast + band).alias("upper"),
    )


def forecast_summary(fact: DataFrame, horizon: int = 30) -> DataFrame:
    """Forecast total, change against the last 30 observed days, and the peak day."""
    daily = materialize(daily_revenue(fact))
    fc = forecast_of(daily, horizon)
    peak_order = Window.orderBy(F.col("forecast").desc_nulls_last(), F.col("day").asc())
    totals = fc.withColumn("_peak", F.row_number().over(peak_order) == 1).agg(
        F.sum("forecast").alias("forecast_total"),
        F.max(F.when(F.col("_peak"), F.col("day"))).alias("peak_day"),
        F.count(F.lit(1)).alias("_n"),
    )
    last30 = _last_n_days(daily, 30).agg(
        F.coalesce(F.sum(F.col("revenue").cast("double")), F.lit(0.0)).alias("last30")
    )
    out = with_scalars(totals, last30).filter(F.col("_n") > 0)
    change = F.when(
        F.col("last30") > 0, F.lit(100.0) * (F.col("forecast_total") - F.col("last30")) / F.col("last30")
    ).otherwise(0.0)
    return out.select(
        "forecast_total",
        "last30",
        change.alias("change"),
        "peak_day",
        _weekday_name(_weekday_no(F.col("peak_day"))).alias("peak_weekday"),
    )


def category_demand_forecast(fact: DataFrame, k: int = 5, horizon: int = 3) -> DataFrame:
    """Demand forecast in rows for the top k categories, h = 1..horizon months ahead.

    base is the three-month trailing mean of the category's last month and
    slope the least-squares slope of its last three monthly row counts; the
    month ends follow the latest month over all categories. Everything is
    derived from the per-(month, category) table, materialised once.
    """
    return demand_forecast_of(materialize(category_monthly_sales(fact)), k, horizon)


def _top_of(monthly: DataFrame, k: int) -> DataFrame:
    """Top k categories by rows from the per-(month, category) table: category, rank."""
    per_cat = monthly.groupBy(CATEGORY).agg(F.sum("rows").alias("_rows"))
    return top_k(per_cat, k, [F.col("_rows").desc(), F.col(CATEGORY).asc()]).select(CATEGORY, "rank")


def demand_forecast_of(monthly: DataFrame, k: int = 5, horizon: int = 3, by: tuple[str, ...] = ()) -> DataFrame:
    """Category demand forecast from a (month, category, rows, ...) table.

    ``by`` names further columns of the table that split each category; rows
    where one of them is NULL get no forecast. The top categories and the
    latest month are those of the whole table.
    """
    keys = [CATEGORY, *by]
    top = _top_of(monthly, k).select(CATEGORY)
    series = monthly.dropna(subset=list(by)) if by else monthly
    ma = series.join(F.broadcast(top), CATEGORY, "left_semi").withColumn("ma3", trailing_mean("rows", ["month"], 3, keys))
    w_desc = Window.partitionBy(*keys).orderBy(F.col("month").desc())
    ranked = ma.withColumn("_rd", F.row_number().over(w_desc)).withColumn(
        "_months", F.count(F.lit(1)).over(Window.partitionBy(*keys))
    )
    last3 = ranked.filter((F.col("_rd") <= 3) & (F.col("_months") >= 3))
    per_series = last3.groupBy(*keys).agg(
        F.max(F.when(F.col("_rd") == 1, F.col("ma3"))).alias("base"),
        F.regr_slope(F.col("rows").cast("double"), (F.lit(3) - F.col("_rd")).cast("double")).alias("slope"),
    )
    latest = monthly.agg(F.max("month").alias("_m"))
    rows = with_scalars(per_series, latest).withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return rows.select(
        *keys,
        F.col("h").cast("int"),
        F.last_day(F.add_months(F.col("_m"), F.col("h"))).alias("month_end"),
        "base",
        "slope",
        F.greatest(F.lit(0.0), F.col("base") + F.col("slope") * F.col("h")).alias("forecast"),
    )


def category_demand_forecast_by_state(fact: DataFrame, k: int = 5, horizon: int = 3) -> DataFrame:
    """Demand forecast of the top k categories within each customer state."""
    monthly = (
        fact.filter(F.col(CATEGORY).isNotNull())
        .groupBy(month_of().alias("month"), CATEGORY, "customer_state")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return demand_forecast_of(materialize(monthly, "state-demand"), k, horizon, ("customer_state",))


def revenue_forecast_backtest(fact: DataFrame, horizon: int = 30, n_slope: int = 30) -> DataFrame:
    """Hold the revenue forecast made at each past month-end against what followed.

    An origin is the last observed date of a month with at least 7 observed
    dates up to it and ``horizon`` days of data after it. Each origin's history
    is a copy of the daily series up to it, so later purchases cannot enter.
    """
    daily = materialize(daily_revenue(fact).withColumn("revenue", F.col("revenue").cast("double")), "daily-revenue")
    seen = daily.withColumn("_n", F.row_number().over(Window.orderBy("day")))
    ends = seen.groupBy(F.trunc("day", "month").alias("month")).agg(F.max("day").alias("origin"), F.max("_n").alias("_n"))
    last = daily.agg(F.max("day")).scalar()
    ends = ends.filter((F.col("_n") >= 7) & (F.date_add("origin", horizon) <= last))
    origins = ends.agg(F.collect_list("origin").alias("o"))
    history = (
        with_scalars(daily, origins)
        .select("day", "revenue", F.explode("o").alias("origin"))
        .filter(F.col("day") <= F.col("origin"))
        .withColumn("_rd", F.row_number().over(Window.partitionBy("origin").orderBy(F.col("day").desc())))
    )
    fitted = history.groupBy("origin").agg(
        F.avg(F.when(F.col("_rd") <= 7, F.col("revenue"))).alias("_m"),
        F.stddev_samp("revenue").alias("_sd"),
        F.coalesce(F.regr_slope(F.when(F.col("_rd") <= n_slope, F.col("revenue")), -F.col("_rd")), F.lit(0.0)).alias("_s"),
    )
    weekdays = history.groupBy("origin", _weekday_no(F.col("day")).alias("weekday_no")).agg(F.avg("revenue").alias("_w"))
    factor = F.try_divide("_w", F.avg("_w").over(Window.partitionBy("origin")))
    ahead = (
        fitted.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("day", F.date_add("origin", F.col("h")))
        .withColumn("weekday_no", _weekday_no(F.col("day")))
        .join(weekdays.withColumn("_factor", factor), ["origin", "weekday_no"], "left")
        .join(daily.withColumnRenamed("revenue", "_seen"), "day", "left")
        .withColumn("forecast", F.col("_m") * F.col("_factor") + F.col("_s") * F.col("h"))
    )
    known = F.col("forecast").isNotNull()
    error = F.abs(F.coalesce("_seen", F.lit(0.0)) - F.col("forecast"))
    sums = ahead.groupBy("origin").agg(
        F.count("forecast").cast("int").alias("days"),
        F.sum("forecast").alias("forecast_total"),
        F.sum(F.when(known, F.coalesce("_seen", F.lit(0.0)))).alias("actual_total"),
        F.avg(error).alias("mae"),
        F.avg((error <= F.lit(Z_95) * F.col("_sd")).cast("double")).alias("coverage"),
    )
    error_pct = F.try_divide(F.lit(100.0) * (F.col("forecast_total") - F.col("actual_total")), F.col("actual_total"))
    return sums.select("origin", "days", "forecast_total", "actual_total", error_pct.alias("error_pct"), "mae", "coverage")


def stock_recommendations(
    fact: DataFrame, lead: int = 15, safety: int = 7, k: int = 5, min_mean_rows: float = 10.0, min_revenue: float = 5000.0
) -> DataFrame:
    """Stock advice per qualifying top category: variation, turnover, ideal stock, action.

    ``variation_legacy`` compares each category's last month with the next
    forecast of the last listed top category instead of its own.
    """
    monthly = materialize(category_monthly_sales(fact))
    fc = demand_forecast_of(monthly, k).filter(F.col("h") == 1)
    top = _top_of(monthly, k).select(CATEGORY, F.col("rank").alias("_top_rank"))
    months = monthly.join(F.broadcast(top.select(CATEGORY)), CATEGORY, "left_semi")
    w_last = Window.partitionBy(CATEGORY).orderBy(F.col("month").desc())
    per_cat = (
        months.withColumn("_rd", F.row_number().over(w_last))
        .groupBy(CATEGORY)
        .agg(
            F.avg(F.col("rows").cast("double")).alias("_mean_rows"),
            money_sum("revenue").alias("_revenue"),
            F.max(F.when(F.col("_rd") == 1, F.col("rows"))).alias("_last_rows"),
        )
    )
    joined = fc.select(CATEGORY, F.col("forecast").alias("_next")).join(per_cat, CATEGORY).join(
        F.broadcast(top), CATEGORY
    )
    legacy = F.max_by("_next", "_top_rank").over(Window.partitionBy())
    joined = joined.withColumn("_legacy_next", legacy).filter(
        (F.col("_mean_rows") >= min_mean_rows) & (F.col("_revenue") >= F.lit(min_revenue))
    )
    variation = F.try_divide(F.lit(100.0) * (F.col("_next") - F.col("_last_rows")), F.col("_last_rows").cast("double"))
    out = joined.select(
        CATEGORY,
        variation.alias("variation"),
        (F.col("_mean_rows") / F.lit(30.0)).alias("turnover"),
        (F.col("_next") / F.lit(30.0) * F.lit(float(lead + safety))).alias("ideal_stock"),
        F.try_divide(
            F.lit(100.0) * (F.col("_legacy_next") - F.col("_last_rows")), F.col("_last_rows").cast("double")
        ).alias("variation_legacy"),
    )
    v, t = F.col("variation"), F.col("turnover")
    action = (
        F.when((v > 20) & (t > 1), "increase strongly")
        .when((v > 10) & (t > 0.5), "increase moderately")
        .when((v < -20) & (t < 0.3), "reduce strongly")
        .when((v < -10) & (t < 0.5), "reduce moderately")
        .otherwise("hold")
    )
    order = Window.orderBy(F.abs(F.col("variation")).desc_nulls_last(), F.col(CATEGORY).asc())
    return out.withColumn("action", action).select(
        CATEGORY,
        "variation",
        "turnover",
        "ideal_stock",
        "action",
        "variation_legacy",
        F.row_number().over(order).cast("int").alias("rank"),
    )


# Reference SQL (DuckDB), appended to the sales table.
_DAILY = """
, daily AS (SELECT CAST(order_purchase_timestamp AS DATE) AS day, CAST(coalesce(sum(price), 0) AS DOUBLE) AS revenue
            FROM fact GROUP BY 1)
, seas AS (
  SELECT CAST(s.wd AS INTEGER) AS weekday_no, m.mean_revenue, m.mean_revenue / avg(m.mean_revenue) OVER () AS factor
  FROM range(1, 8) s(wd) LEFT JOIN (SELECT isodow(day) AS wd, avg(revenue) AS mean_revenue FROM daily GROUP BY 1) m
    ON s.wd = m.wd
)
, last_n AS (SELECT day, revenue, row_number() OVER (ORDER BY day DESC) AS rd FROM daily)
, slope AS (SELECT count(*) AS points,
                   CASE WHEN count(*) >= 2 THEN coalesce(regr_slope(revenue, (SELECT count(*) FROM last_n WHERE rd <= 30) - rd), 0)
                        ELSE 0.0 END AS slope
            FROM last_n WHERE rd <= 30)
, ma AS (SELECT day, CASE WHEN count(*) OVER w = 7 THEN avg(revenue) OVER w END AS ma7 FROM daily
         WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
, summ AS (SELECT max(day) AS last, arg_max(ma7, day) AS m, (SELECT stddev_samp(revenue) FROM daily) AS sd,
                  count(*) AS days FROM ma)
, fc AS (
  SELECT CAST(h AS INTEGER) AS h, CAST(last + CAST(h AS INTEGER) AS DATE) AS day,
         m * factor + x.slope * h AS forecast,
         m * factor + x.slope * h - 1.96 * sd AS lower, m * factor + x.slope * h + 1.96 * sd AS upper
  FROM (SELECT * FROM summ, slope, range(1, 31) r(h) WHERE days >= 7) x
  LEFT JOIN seas ON seas.weekday_no = isodow(x.last + CAST(x.h AS INTEGER))
)
"""

WEEKDAY_SEASONALITY_SQL = SALES_FACT_SQL + _DAILY + "SELECT * FROM seas"

REVENUE_SLOPE_SQL = SALES_FACT_SQL + _DAILY + "SELECT * FROM slope"

REVENUE_FORECAST_SQL = SALES_FACT_SQL + _DAILY + "SELECT * FROM fc"

FORECAST_SUMMARY_SQL = SALES_FACT_SQL + _DAILY + """
, t AS (SELECT sum(forecast) AS forecast_total, count(*) AS n FROM fc),
p AS (SELECT day AS peak_day FROM fc ORDER BY forecast DESC NULLS LAST, day LIMIT 1),
l AS (SELECT coalesce(sum(revenue), 0.0) AS last30 FROM last_n WHERE rd <= 30)
SELECT forecast_total, last30,
       CASE WHEN last30 > 0 THEN 100.0 * (forecast_total - last30) / last30 ELSE 0.0 END AS change,
       peak_day, dayname(peak_day) AS peak_weekday
FROM t, l, p WHERE n > 0
"""

_CATEGORY_DEMAND = """
, top AS (SELECT product_category_name FROM fact WHERE product_category_name IS NOT NULL
          GROUP BY 1 ORDER BY count(*) DESC, product_category_name LIMIT 5),
cm AS (SELECT product_category_name, month, count(*) AS rows, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue
       FROM fact WHERE product_category_name IS NOT NULL GROUP BY 1, 2),
ma AS (SELECT *, CASE WHEN count(*) OVER w = 3 THEN avg(CAST(rows AS DOUBLE)) OVER w END AS ma3,
              row_number() OVER (PARTITION BY product_category_name ORDER BY month DESC) AS rd,
              count(*) OVER (PARTITION BY product_category_name) AS months
       FROM cm WHERE product_category_name IN (SELECT * FROM top)
       WINDOW w AS (PARTITION BY product_category_name ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)),
pc AS (SELECT product_category_name, max(ma3) FILTER (WHERE rd = 1) AS base,
              regr_slope(CAST(rows AS DOUBLE), CAST(3 - rd AS DOUBLE)) AS slope
       FROM ma WHERE rd <= 3 AND months >= 3 GROUP BY 1),
lm AS (SELECT max(month) AS m FROM cm),
cdf AS (SELECT product_category_name, CAST(h AS INTEGER) AS h,
               CAST(last_day(m + to_months(CAST(h AS INTEGER))) AS DATE) AS month_end, base, slope,
               greatest(0.0, base + slope * h) AS forecast
        FROM pc, lm, range(1, 4) r(h))
"""

CATEGORY_DEMAND_FORECAST_SQL = SALES_FACT_SQL + _CATEGORY_DEMAND + "SELECT * FROM cdf"

STOCK_RECOMMENDATIONS_SQL = SALES_FACT_SQL + _CATEGORY_DEMAND + """
, tr AS (SELECT product_category_name, row_number() OVER (ORDER BY count(*) DESC, product_category_name) AS top_rank
         FROM fact WHERE product_category_name IN (SELECT * FROM top) GROUP BY 1),
tm AS (SELECT product_category_name, avg(CAST(rows AS DOUBLE)) AS mean_rows, sum(revenue) AS revenue,
              max(rows) FILTER (WHERE rd = 1) AS last_rows FROM ma GROUP BY 1),
j AS (SELECT cdf.product_category_name, forecast AS nxt, mean_rows, revenue, last_rows,
             arg_max(forecast, top_rank) OVER () AS legacy_next
      FROM cdf JOIN tm USING (product_category_name) JOIN tr USING (product_category_name) WHERE h = 1),
v AS (SELECT product_category_name, 100.0 * (nxt - last_rows) / nullif(last_rows, 0) AS variation,
             mean_rows / 30.0 AS turnover, nxt / 30.0 * 22.0 AS ideal_stock,
             100.0 * (legacy_next - last_rows) / nullif(last_rows, 0) AS variation_legacy
      FROM j WHERE mean_rows >= 10 AND revenue >= 5000)
SELECT product_category_name, variation, turnover, ideal_stock,
       CASE WHEN variation > 20 AND turnover > 1 THEN 'increase strongly'
            WHEN variation > 10 AND turnover > 0.5 THEN 'increase moderately'
            WHEN variation < -20 AND turnover < 0.3 THEN 'reduce strongly'
            WHEN variation < -10 AND turnover < 0.5 THEN 'reduce moderately' ELSE 'hold' END AS action,
       variation_legacy,
       CAST(row_number() OVER (ORDER BY abs(variation) DESC NULLS LAST, product_category_name) AS INTEGER) AS rank
FROM v
"""

CATEGORY_DEMAND_FORECAST_BY_STATE_SQL = SALES_FACT_SQL + _CATEGORY_DEMAND + """
, sm AS (SELECT product_category_name, customer_state, month, CAST(count(*) AS DOUBLE) AS rows FROM fact
         WHERE product_category_name IN (SELECT * FROM top) AND customer_state IS NOT NULL GROUP BY 1, 2, 3),
sr AS (SELECT *, row_number() OVER (PARTITION BY product_category_name, customer_state ORDER BY month DESC) AS rd FROM sm),
sf AS (SELECT product_category_name, customer_state, avg(rows) AS base, regr_slope(rows, 3 - rd) AS slope
       FROM sr WHERE rd <= 3 GROUP BY 1, 2 HAVING count(*) = 3)
SELECT product_category_name, customer_state, CAST(h AS INTEGER) AS h,
       CAST(last_day(m + to_months(CAST(h AS INTEGER))) AS DATE) AS month_end, base, slope,
       greatest(0.0, base + slope * h) AS forecast
FROM sf, lm, range(1, 4) r(h)
"""
