"""Column expressions shared by the sales-table operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TS = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
CUSTOMER = "customer_unique_id"
CATEGORY = "product_category_name"

MICROS_PER_DAY = 86_400_000_000

# Key of one sales-table row: order x item line x payment x review.
FACT_KEY = ("order_id", "order_item_id", "payment_sequential", "review_id")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(c: str | Column = TS) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def date_of(c: str | Column = TS) -> Column:
    return F.to_date(col(c))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Floor of the elapsed time in fractional days: +2 h is 0, -2 h is -1.

    NULL when either side is NULL.
    """
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY))


def delivery_days() -> Column:
    """Whole days from purchase to delivery to the customer, floored."""
    return elapsed_days(TS, DELIVERED)


def ts_literal(value) -> Column:
    """A zone-less timestamp literal from text or a datetime."""
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("timestamp_ntz")


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, 0 when den is 0 or NULL."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum that is 0.00 rather than NULL over no values."""
    return F.coalesce(F.sum(col(c)), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")


def money_sum_if(cond: Column, c: str | Column) -> Column:
    return money_sum(F.when(cond, col(c)))


def ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a gap-free 1..n rank.

    Only for results bounded by a small domain (categories, states, months,
    weekdays): the window has no partition key and runs in one task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, k: int, order: list[Column], name: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with a 1..k rank.

    ``orderBy().limit()`` plans as a distributed take-ordered (each task keeps
    its own k best), so the global ranking window only ever sees k rows.
    """
    return ranked(df.orderBy(*order).limit(k), order, name)


def head_tail_trend(
    series: DataFrame,
    order_col: str,
    value_col: str,
    *,
    up: str,
    down: str,
    min_periods: int = 3,
    width: int = 3,
    shrink_width: bool = False,
    abs_denominator: bool = False,
    stable_below: float = 5.0,
) -> DataFrame:
    """Compare the mean of the first and last values of an ordered series.

    Two rules share this helper:

    * head/tail rule (``min_periods=3``, fixed width 3): ``change = 100 x
      (recent - old) / old``, 0 unless ``old > 0``; stable under 5 percent.
      A NULL value keeps its slot but is skipped in the mean.
    * short-series rule (``min_periods=2``, ``shrink_width=True``,
      ``abs_denominator=True``, ``stable_below=1``): the width is
      ``min(3, periods)``, the change divides by ``|old|`` and is 0 when
      ``old = 0``.

    Returns one row: ``months``, ``old``, ``recent``, ``change``, ``trend``.
    The series is a per-month or per-day table, so the numbering windows see
    a calendar-bounded number of rows.
    """
    asc = Window.orderBy(F.col(order_col).asc())
    desc = Window.orderBy(F.col(order_col).desc())
    numbered = series.select(
        F.col(value_col).cast("double").alias("v"),
        F.row_number().over(asc).alias("rn_asc"),
        F.row_number().over(desc).alias("rn_desc"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n"),
    )
    w = F.least(F.col("n"), F.lit(width)) if shrink_width else F.lit(width)
    agg = numbered.agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.when(F.col("rn_asc") <= w, F.col("v"))).alias("old"),
        F.avg(F.when(F.col("rn_desc") <= w, F.col("v"))).alias("recent"),
    )
    enough = F.col("months") >= min_periods
    if abs_denominator:
        raw_change = F.when(
            F.col("old") != 0,
            F.lit(100.0) * (F.col("recent") - F.col("old")) / F.abs(F.col("old")),
        )
    else:
        raw_change = F.when(
            F.col("old") > 0, F.lit(100.0) * (F.col("recent") - F.col("old")) / F.col("old")
        )
    change = F.when(enough, F.coalesce(raw_change, F.lit(0.0))).otherwise(F.lit(0.0))
    trend = (
        F.when(~enough, F.lit("undetermined"))
        .when(F.abs(F.col("change")) < stable_below, F.lit("stable"))
        .when(F.col("change") > 0, F.lit(up))
        .otherwise(F.lit(down))
    )
    return (
        agg.withColumn("old", F.when(enough, F.col("old")))
        .withColumn("recent", F.when(enough, F.col("recent")))
        .withColumn("change", change)
        .withColumn("trend", trend)
        .select(F.col("months").cast("bigint"), "old", "recent", "change", "trend")
    )


def with_scalars(df: DataFrame, one_row: DataFrame, columns=None) -> DataFrame:
    """Attach the values of a one-row aggregate to every row as scalar subqueries.

    Spark evaluates each subquery once and merges subqueries over the same
    plan, so this never pairs rows of two tables.
    """
    columns = list(columns) if columns is not None else one_row.columns
    return df.withColumns({c: one_row.select(c).scalar() for c in columns})


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write an intermediate result as Parquet in the shared checkpoint folder and read it back.

    Used where several results are derived from one intermediate table (a
    daily series, a per-category or per-customer table, a training split):
    the work behind it runs once, the plan after it starts from the written
    files, and the written copy survives the loss of an executor. Each call
    writes to a fresh folder under ``spark.checkpoint.dir``.
    """
    from shoplens.session import scratch_path

    path = scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
