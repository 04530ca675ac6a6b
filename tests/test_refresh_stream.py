"""Tables kept current while raw rows arrive: which files a refresh touches, stops, and streams with any first batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.functions.exprs import TS
from shoplens.operators.fact import DEFAULT_INGEST_CUTOFF, build_sales_fact
from shoplens.sources.raw import read_raw_tables
from shoplens.streaming.daily_revenue import FEEDS, run_daily_revenue

KEY = ["order_id", "order_item_id", "payment_sequential", "review_id", "price", "is_cancelled"]


def rows(df) -> list[str]:
    return sorted(map(str, df.select(*KEY).collect()))


def late_payment(spark, raw, month: str):
    """A second payment, made up for the test, of some order of the month."""
    order = raw.shop_orders.filter(F.date_format(TS, "yyyy-MM") == month).orderBy("order_id").first()["order_id"]
    return order, spark.createDataFrame([(order, 99, "voucher", 1, 5)], "order_id string, payment_sequential int, payment_type string, "
                                        "payment_installments int, payment_value int").select(
        *[F.col(f.name).cast(f.dataType) for f in FEEDS["order_payments"].fields])


@pytest.mark.parametrize("first", ["items only", "orders after the cutoff only"])
def test_the_revenue_stream_starts_with_any_feed(spark, sf0001, tmp_path, first):
    raw = read_raw_tables(spark, sf0001)
    sources = {feed: str(tmp_path / feed) for feed in FEEDS}
    late = F.col(TS) >= F.lit(str(DEFAULT_INGEST_CUTOFF)).cast("timestamp_ntz")
    for feed in FEEDS:
        part = getattr(raw, feed)
        if feed == "shop_orders" and first != "items only":
            part = part.filter(late)
        elif feed != "order_items" or first != "items only":
            part = part.limit(0)
        part.write.parquet(sources[feed])
    out, work = str(tmp_path / "daily"), str(tmp_path / "work")
    assert run_daily_revenue(spark, sources, raw.order_reviews, out, work).count() == 0
    for feed in FEEDS:
        getattr(raw, feed).write.mode("append").parquet(sources[feed])
    found = run_daily_revenue(spark, sources, raw.order_reviews, out, work)
    expected = build_sales_fact(raw).groupBy(F.to_date(TS).alias("period")).agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(28,2)").alias("revenue"), F.count(F.lit(1)).alias("rows")
    )
    assert sorted(found.collect()) == sorted(expected.collect())


def test_each_batch_stores_one_file_a_day(spark, sf0001, tmp_path):
    raw = read_raw_tables(spark, sf0001)
    sources = {feed: str(tmp_path / feed) for feed in FEEDS}
    for feed in FEEDS:
        getattr(raw, feed).coalesce(1).write.parquet(sources[feed])
    # Small tables would fit one task; large ones don't.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        run_daily_revenue(spark, sources, raw.order_reviews, str(tmp_path / "daily"), str(tmp_path / "work"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    days = [list(day.glob("*.parquet")) for day in (tmp_path / "work/state/contrib").glob("batch=*/period=*")]
    assert len(days) > 50 and all(len(files) == 1 for files in days)
