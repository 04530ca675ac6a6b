"""Dashboard page jobs: long-form melting and the sections a page returns."""

from __future__ import annotations

import datetime as dt
from shoplens.plans import jobs, pages


def test_long_form_melts_keys_numbers_and_text(spark):
    df = spark.createDataFrame(
        [(1, "a", 2.5, "x", True, dt.date(2018, 1, 1))],
        "rank int, cat string, score double, label string, best boolean, day date",
    )
    rows = {r["metric"]: r for r in pages.long_form(df, "s", ["rank", "cat"]).collect()}
    assert set(rows) == {"score", "label", "best", "day"}
    assert rows["score"]["item"] == "1|a" and rows["score"]["value"] == 2.5 and rows["score"]["text"] is None
    assert rows["label"]["value"] is None and rows["label"]["text"] == "x"
    assert rows["best"]["value"] == 1.0
    assert rows["day"]["text"] == "2018-01-01"


def test_acquisition_page_has_every_section(spark, sf0001):
    page = jobs.dashboard_acquisition_page(spark, sf0001)
    sections = {r["section"] for r in page.select("section").distinct().collect()}
    assert sections == {
        "new_customers_by_month", "returning_customers_by_month", "repurchase_rate", "time_to_second_purchase",
        "unit_economics", "monthly_ltv_cac", "ltv_cac_trend", "order_funnel",
    }
    funnel = {r["item"]: r["value"] for r in page.filter("section = 'order_funnel' AND metric = 'rows'").collect()}
    assert funnel["1"] >= funnel["2"] >= funnel["3"] >= funnel["4"]


def test_behavior_page_carries_the_values_of_its_parts(spark, sf0001, tmp_path):
    page = jobs.dashboard_behavior_page(spark, sf0001, output_dir=str(tmp_path / "words"))
    got = {(r["section"], r["item"]): r["value"] for r in page.collect()}
    (kpi,) = jobs.overview_kpis(spark, sf0001).collect()
    assert got["headline", "csat"] == kpi["csat"] and got["headline", "average_ticket"] == kpi["average_ticket"]
    assert len([k for k in got if k[0] == "headline"]) == 8
    assert len([k for k in got if k[0] == "mentions"]) == 30 and ("mentions", "negative/positive/price") in got
    months = {r["month"].strftime("%Y-%m"): r["mean_score"] for r in jobs.monthly_satisfaction(spark, sf0001).collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == "monthly_score"} == months
    for name in ("top_words", "term_weights", "topics"):
        assert spark.read.parquet(str(tmp_path / "words" / name)).columns


def test_refresh_stores_every_page_result_of_the_period(spark, sf0001, tmp_path):
    folders = {"store_dir": str(tmp_path / "fact"), "output_dir": str(tmp_path / "out")}
    first = {(r["page"], r["result"]): r["rows"] for r in jobs.dashboard_refresh(spark, sf0001, "90", **folders).collect()}
    assert len(first) == 20 and first["overview", "overview_kpis"] == 1
    (kpi,) = [r for r in jobs.trailing_period_kpis(spark, sf0001).collect() if r["period"] == "90"]
    (stored,) = spark.read.parquet(str(tmp_path / "out/overview/overview_kpis")).collect()
    assert stored["total_orders"] == kpi["total_orders"] and stored["total_revenue"] == kpi["total_revenue"]
