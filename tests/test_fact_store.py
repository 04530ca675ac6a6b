"""The sales table: storage round trips, partition pruning, plan shape and a hand-computed case."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.operators import churn, customers
from shoplens.operators.fact import build_sales_fact
from shoplens.plans import jobs
from shoplens.sources.raw import RawTables, read_raw_tables
from shoplens.sources.schemas import RAW_SCHEMAS


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_core_plans_stay_in_the_jvm(spark, sf001):
    for job in (jobs.overview_kpis, jobs.category_scorecard, jobs.review_tokens, jobs.cohort_retention):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_unused_columns_are_not_read(spark, sf001):
    plan = jobs.monthly_order_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "review_comment_message" not in plan


def _ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def five_orders(spark) -> RawTables:
    """Five made-up orders with repeats, a missing delivery, an empty order and one past the cutoff."""
    orders = [
        ("o1", "c1", "delivered", _ts("2018-01-01 23:00"), None, None, _ts("2018-01-09 22:00"), _ts("2018-01-20 00:00")),
        ("o2", "c1b", "delivered", _ts("2018-05-01 10:00"), None, None, _ts("2018-05-21 10:00"), _ts("2018-05-30 00:00")),
        ("o3", "c2", "canceled", _ts("2018-02-10 12:00"), None, None, None, _ts("2018-03-01 00:00")),
        ("o4", "c3", "created", _ts("2018-04-17 00:00"), None, None, None, _ts("2018-05-01 00:00")),
        ("o5", "c4", "shipped", _ts("2018-08-01 00:00"), None, None, None, _ts("2018-08-20 00:00")),
    ]
    orders.append(orders[0])  # an exact repeat counts once
    customers_ = [("c1", "u1", 1000, "sao paulo", "SP"), ("c1b", "u1", 1000, "sao paulo", "SP"),
                  ("c2", "u2", 2000, "rio", "RJ"), ("c3", "u3", 3000, "recife", "PE"), ("c4", "u4", 4000, "natal", "RN")]
    t = _ts("2018-01-05 00:00")
    items = [("o1", 1, "p1", "s1", t, Decimal("100.00"), Decimal("5.00")),
             ("o1", 2, "p2", "s1", t, Decimal("50.00"), Decimal("5.00")),
             ("o2", 1, "p1", "s1", t, Decimal("80.00"), Decimal("5.00")),
             ("o3", 1, "p3", "s1", t, Decimal("40.00"), Decimal("5.00")),
             ("o3", 2, "p3", "s1", t, Decimal("40.00"), Decimal("5.00")),
             ("o5", 1, "p1", "s1", t, Decimal("10.00"), Decimal("5.00"))]
    payments = [("o1", 1, "credit_card", 3, Decimal("120.00")), ("o1", 2, "voucher", 1, Decimal("30.00")),
                ("o2", 1, "boleto", 1, Decimal("80.00")), ("o3", 1, "credit_card", 2, Decimal("80.00")),
                ("o5", 1, "boleto", 1, Decimal("10.00"))]
    payments.append(payments[2])
    reviews = [("r1", "o1", 5, None, "Ótimo", t, None), ("r2", "o2", 3, None, None, t, None),
               ("r3", "o3", 1, None, "ruim", t, None)]
    products = [("p1", "cat_a", 1, 1, 1, 1, 1, 1, 1), ("p2", "cat_b", 1, 1, 1, 1, 1, 1, 1),
                ("p3", None, None, None, None, 1, 1, 1, 1)]
    data = {
        "shop_orders": orders, "shop_customers": customers_, "order_items": items, "order_payments": payments,
        "order_reviews": reviews, "products": products, "sellers": [("s1", 1, "x", "SP")],
        "category_names": [("cat_a", "a"), ("cat_b", "b")], "geolocation": [],
    }
    return RawTables(**{n: spark.createDataFrame(rows, RAW_SCHEMAS[n]) for n, rows in data.items()})


def test_five_orders_retention(spark):
    fact = build_sales_fact(five_orders(spark))
    ret = {r["month"]: r["returning_customers"] for r in customers.returning_customers_by_month(fact).collect()}
    assert ret == {dt.date(2018, 1, 1): 1, dt.date(2018, 2, 1): 1}
    rep = customers.repurchase_rate(fact).first()
    assert rep["repurchase_rate"] == pytest.approx(1 / 3)
    gap = customers.time_to_second_purchase(fact).first()
    assert (gap["avg_days"], gap["customers_counted"]) == (119.0, 1)


def test_five_orders_churn_features_and_labels(spark):
    fact = build_sales_fact(five_orders(spark))
    feats = {r["customer_unique_id"]: r for r in churn.churn_features(fact).collect()}
    u1, u2, u3 = feats["u1"], feats["u2"], feats["u3"]
    assert (u1["recency"], u1["num_orders"], u1["total_spent"], u1["avg_order_value"]) == (105, 1, 300.0, 300.0)
    assert u1["std_order_value"] == pytest.approx(51.961524, abs=1e-6)
    assert (u1["avg_installments"], u1["cancel_rate"], u1["avg_review"]) == (2.0, None, 5.0)
    assert (u2["recency"], u2["total_spent"], u2["std_order_value"], u2["cancel_rate"]) == (65, 160.0, 0.0, 2.0)
    assert (u3["recency"], u3["total_spent"], u3["std_order_value"], u3["avg_installments"]) == (0, 0.0, None, None)
    labels = {r["customer_unique_id"]: r["churn"] for r in churn.churn_labels(fact).collect()}
    assert labels == {"u1": 0, "u2": 1, "u3": 1}
    ds = churn.churn_dataset(fact)
    assert ds.count() == 3
    assert all(v is not None for r in ds.collect() for v in r)


def test_churn_labels_examples(spark):
    """Four customers active before the cutoff: last purchases in July, March, September and at the cutoff."""
    rows = [("a", _ts("2018-01-05 10:00")), ("a", _ts("2018-07-02 10:00")), ("b", _ts("2018-03-03 10:00")),
            ("c", _ts("2018-02-01 10:00")), ("c", _ts("2018-09-01 10:00")), ("d", _ts("2018-04-17 00:00"))]
    fact = spark.createDataFrame(rows, "customer_unique_id string, order_purchase_timestamp timestamp_ntz")
    labels = {r["customer_unique_id"]: r["churn"] for r in churn.churn_labels(fact).collect()}
    assert labels == {"a": 0, "b": 1, "c": 0, "d": 1}


def test_raw_reader_takes_the_fixed_schema(spark, sf0001):
    raw = read_raw_tables(spark, sf0001)
    for name, df in raw.items():
        assert [f.name for f in df.schema.fields] == [f.name for f in RAW_SCHEMAS[name].fields]
        assert [f.dataType for f in df.schema.fields] == [f.dataType for f in RAW_SCHEMAS[name].fields]


def test_csv_feed_with_bom_quoted_newline_and_missing_token(spark, tmp_path):
    from shoplens.sources.raw import read_table

    # A made-up category file: byte-order mark, a quoted line break, a doubled
    # quote and the text NA for a missing value.
    text = '\ufeffproduct_category_name,product_category_name_english\n"cama\nmesa","bed ""and"" bath"\nNA,x\n'
    path = tmp_path / "category_names.csv"
    path.write_bytes(text.encode("utf-8"))
    rows = read_table(spark, str(path), "category_names", "csv").collect()
    assert [f for f in rows[0].asDict()] == ["product_category_name", "product_category_name_english"]
    assert rows[0]["product_category_name"] == "cama\nmesa"
    assert rows[0]["product_category_name_english"] == 'bed "and" bath'
    assert rows[1]["product_category_name"] is None


def test_csv_feeds_without_free_text_are_read_by_several_tasks(spark, sf0001, tmp_path):
    from shoplens.sources.raw import read_raw_tables, read_table

    raw = read_raw_tables(spark, sf0001)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        for name in ("order_payments", "shop_orders"):
            table = getattr(raw, name)
            path = str(tmp_path / f"{name}.csv")
            table.coalesce(1).write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)
            back = read_table(spark, path, name, "csv")
            assert back.rdd.getNumPartitions() > 1
            assert sorted(map(str, back.collect())) == sorted(map(str, table.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
