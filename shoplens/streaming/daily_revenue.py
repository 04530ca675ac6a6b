"""Daily gross revenue kept current while orders, items and payments stream in.

The three feeds are read with Structured Streaming and handled per
micro-batch with ``foreachBatch``:

1. the batch's rows are stored, per feed, in a folder named after the batch
   id, partitioned by a hash bucket of ``order_id``; a retried batch
   overwrites its own folder, so nothing is stored twice;
2. every order touched by the batch gets its contribution to the daily
   table recomputed from all rows stored so far (exact repeats count once):
   an order with i item lines, p payments and r reviews gives
   max(1, i) x max(1, p) x max(1, r) sales rows, and its item prices repeat
   max(1, p) x max(1, r) times;
3. the purchase dates of those orders are re-aggregated from the latest
   contribution of every order on them and written with dynamic partition
   overwrite, so only the changed dates are rewritten.

Late rows therefore update their own date. The stream's checkpoint records
which batches are done; after a stop, the restarted query re-runs the
unfinished batch with the same id and the idempotent writes above make the
final table the same.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.exprs import TS, ts_literal
from shoplens.operators.fact import DEFAULT_INGEST_CUTOFF
from shoplens.sources.schemas import ORDER_ITEMS, ORDER_PAYMENTS, SHOP_ORDERS

FEEDS = {"shop_orders": SHOP_ORDERS, "order_items": ORDER_ITEMS, "order_payments": ORDER_PAYMENTS}
STATE_BUCKETS = 64


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(STATE_BUCKETS)).cast("int")


def order_contributions(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
                        before=DEFAULT_INGEST_CUTOFF) -> DataFrame:
    """(order_id, period, revenue, rows) each kept order adds to the daily sales table.

    Rows equal on a feed's key are copies, so each feed is deduplicated on it.
    """
    o = orders.dropDuplicates(["order_id"])
    if before is not None:
        o = o.filter(F.col(TS) < ts_literal(before))
    o = o.select("order_id", F.to_date(TS).alias("period"))
    i = items.dropDuplicates(["order_id", "order_item_id"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_i"), F.sum("price").alias("_price")
    )
    p = payments.dropDuplicates(["order_id", "payment_sequential"]).groupBy("order_id").agg(F.count(F.lit(1)).alias("_p"))
    r = reviews.dropDuplicates(["order_id", "review_id"]).groupBy("order_id").agg(F.count(F.lit(1)).alias("_r"))
    j = o.join(i, "order_id", "left").join(p, "order_id", "left").join(r, "order_id", "left")

    def at_least_one(c):
        return F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(1))

    mult = at_least_one("_p") * at_least_one("_r")
    return j.select(
        "order_id",
        "period",
        (F.coalesce(F.col("_price"), F.lit(0)) * mult).cast("decimal(28,2)").alias("revenue"),
        (at_least_one("_i") * mult).cast("bigint").alias("rows"),
    )


class DailyRevenueUpdater:
    """The per-batch work of the stream; also usable on a batch of rows directly."""

    def __init__(self, spark: SparkSession, state_dir: str, output_dir: str, reviews: DataFrame,
                 before=DEFAULT_INGEST_CUTOFF):
        self.spark = spark
        self.state_dir = state_dir
        self.output_dir = output_dir
        self.reviews = reviews
        self.before = before

    def _path(self, *parts: str) -> str:
        return os.path.join(self.state_dir, *parts)

    def _stored(self, feed: str) -> DataFrame:
        fields = FEEDS[feed].fields + [T.StructField("bucket", T.IntegerType()), T.StructField("batch", T.LongType())]
        return self.spark.read.schema(T.StructType(fields)).parquet(self._path(feed))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        touched = None
        for feed, schema in FEEDS.items():
            rows = batch.filter(F.col("feed") == feed).select(
                *[F.col(f"{feed}.{f.name}").alias(f.name) for f in schema.fields]
            )
            # One task writes a bucket or day, or there would be a file for each of them from every task.
            rows.withColumn("bucket", _bucket()).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(
                self._path(feed, f"batch={batch_id}")
            )
            ids = rows.select("order_id")
            touched = ids if touched is None else touched.unionByName(ids)
        touched = touched.distinct().withColumn("bucket", _bucket())
        stored = {feed: self._stored(feed) for feed in FEEDS}
        picked = {
            feed: df.join(touched, ["bucket", "order_id"], "left_semi").drop("bucket", "batch")
            for feed, df in stored.items()
        }
        contrib = order_contributions(
            picked["shop_orders"], picked["order_items"], picked["order_payments"],
            self.reviews.join(touched.select("order_id"), "order_id", "left_semi"), self.before,
        ).withColumn("batch", F.lit(batch_id).cast("long"))
        contrib.repartition("period").write.mode("overwrite").partitionBy("period").parquet(self._path("contrib", f"batch={batch_id}"))
        # The folder may hold no row yet: a first batch can lack orders, or have only orders after the cutoff.
        stored_contrib = self.spark.read.schema(contrib.schema).parquet(self._path("contrib"))
        days = stored_contrib.filter(F.col("batch") == batch_id).select("period").distinct()
        all_contrib = stored_contrib.join(F.broadcast(days), "period", "left_semi")
        latest = Window.partitionBy("order_id").orderBy(F.col("batch").desc())
        current = all_contrib.withColumn("_n", F.row_number().over(latest)).filter(F.col("_n") == 1)
        daily = current.groupBy("period").agg(
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("rows").cast("bigint").alias("rows")
        )
        daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(
            self.output_dir
        )
        batch.unpersist()


def feed_stream(spark: SparkSession, feed: str, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """One feed as a stream of its files, wrapped as (feed, <feed struct>)."""
    schema = FEEDS[feed]
    raw = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    empty = {other: F.lit(None).cast(FEEDS[other]) for other in FEEDS if other != feed}
    return raw.select(
        F.lit(feed).alias("feed"),
        *[(F.struct(*[F.col(f.name) for f in schema.fields]) if name == feed else empty[name]).alias(name)
          for name in FEEDS],
    )


def run_daily_revenue(
    spark: SparkSession,
    sources: dict[str, str],
    reviews: DataFrame,
    output_dir: str,
    work_dir: str,
    max_files_per_trigger: int = 1,
    before=DEFAULT_INGEST_CUTOFF,
) -> DataFrame:
    """Consume everything available on the three feeds and return the daily table.

    ``sources`` maps each feed name to the folder its files arrive in;
    ``work_dir`` holds the stream checkpoint and the stored rows, and must be
    kept between runs for a restart to resume.
    """
    streams = [feed_stream(spark, feed, sources[feed], max_files_per_trigger) for feed in FEEDS]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    updater = DailyRevenueUpdater(spark, os.path.join(work_dir, "state"), output_dir, reviews, before)
    query = (
        union.writeStream.foreachBatch(updater)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_daily_revenue(spark, output_dir)


def read_daily_revenue(spark: SparkSession, output_dir: str) -> DataFrame:
    """The daily table as written by the stream: period, revenue, rows; without rows before the first day is known."""
    daily = spark.read.schema("revenue decimal(28,2), rows long, period date").parquet(output_dir)
    return daily.select("period", "revenue", "rows")
