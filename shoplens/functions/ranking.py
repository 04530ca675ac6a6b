"""Exact ranks and running sums over very large groups, without one-task windows.

A window ordered over a whole class or over every distinct score runs in a
single task. These helpers split the order into buckets that are monotone in
the ordering key, rank or sum inside each bucket in parallel, and add the
totals of the earlier buckets, which form a table with one row per bucket.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import materialize


def _buckets(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def seeded_uniform(seed: int, *cols: str | Column) -> Column:
    """A reproducible number in [0, 1) from a hash of the columns and a seed.

    It depends only on the values, never on partitioning or row order.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    # 53 high bits of the hash as a fraction, so it is exact in a double.
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))


def rank_within(
    df: DataFrame, groups: list[str], order: str, tiebreak: str, name: str = "rank", buckets: int | None = None
) -> DataFrame:
    """Exact 1-based row number within ``groups`` ordered by (``order``, ``tiebreak``).

    ``order`` must be a uniform number in [0, 1) (see :func:`seeded_uniform`), so
    ``floor(order x buckets)`` is a balanced bucket that is monotone in the
    order. Rows are numbered inside (group, bucket) and shifted by the row
    counts of the group's earlier buckets.
    """
    n = _buckets(df, buckets)
    b = F.least(F.floor(F.col(order) * F.lit(n)).cast("int"), F.lit(n - 1))
    tagged = df.withColumn("_bucket", b)
    counts = tagged.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    local = Window.partitionBy(*groups, "_bucket").orderBy(F.col(order), F.col(tiebreak))
    ranked = tagged.withColumn("_local", F.row_number().over(local))
    return (
        ranked.join(F.broadcast(offsets), [*groups, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_bucket", "_offset", "_local")
    )


def rank_overall(df: DataFrame, *order: Column, name: str = "rank", buckets: int | None = None) -> DataFrame:
    """Exact 1-based row number of the whole table in the given order, for values of any distribution.

    The rows are dealt into ranges of the order, written, numbered inside each
    range and shifted by the row counts of the ranges before. End the order
    with a unique column, so that equal values can be split and ranks repeat.
    """
    ranges = df.repartitionByRange(_buckets(df, buckets), *order).withColumn("_range", F.spark_partition_id())
    ranges = materialize(ranges, "ranked-rows")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.join(F.broadcast(offsets), "_range").withColumn(name, F.col("_before") + inside).drop("_range", "_before")


def running_sums(
    df: DataFrame, order: str, sums: list[str], descending: bool = False, buckets: int | None = None
) -> DataFrame:
    """Inclusive running sums of ``sums`` along ``order`` (one row per distinct value).

    Buckets are equal-frequency ranges of ``order`` from ``approxQuantile``;
    any split points give the exact result because each bucket is a
    contiguous range. Adds ``cum_<col>`` for each summed column.
    """
    n = _buckets(df, buckets)
    key = F.col(order) if not descending else -F.col(order)
    keyed = df.withColumn("_key", key.cast("double"))
    probs = [i / n for i in range(1, n)]
    splits = sorted(set(keyed.approxQuantile("_key", probs, 0.001))) if n > 1 else []
    splits = [-math.inf] + [s for s in splits if math.isfinite(s)] + [math.inf]
    if len(splits) < 3:
        splits = [-math.inf, 0.0, math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="_key", outputCol="_b", handleInvalid="keep").transform(keyed)
    totals = bucketed.groupBy("_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_b", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums]
    )
    inside = Window.partitionBy("_b").orderBy("_key").rowsBetween(Window.unboundedPreceding, 0)
    local = bucketed.select("*", *[F.sum(c).over(inside).alias(f"_l_{c}") for c in sums])
    out = local.join(F.broadcast(offsets), "_b")
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.col(f"_o_{c}") + F.col(f"_l_{c}"))
    return out.drop("_b", "_key", *[f"_o_{c}" for c in sums], *[f"_l_{c}" for c in sums])
