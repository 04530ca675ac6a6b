"""Delivery, payment, cross-selling and state-forecast results against reference SQL; the backtest against the forecast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.functions.exprs import TS
from shoplens.operators import forecast
from shoplens.plans import jobs


def test_shipping_lanes_read_neither_payments_nor_reviews(spark, sf0001):
    plan = jobs.shipping_lane_performance(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "payment_sequential" not in plan and "review_id" not in plan


def test_backtest_equals_forecasts_made_at_the_time(spark, sf001):
    fact = jobs.load_fact(spark, sf001).select(TS, "price")
    rows = forecast.revenue_forecast_backtest(fact).orderBy("origin").collect()
    assert len(rows) > 3
    daily = {r["day"]: float(r["revenue"]) for r in forecast.daily_revenue(fact).collect()}
    for row in (rows[0], rows[-1]):
        made = forecast.revenue_forecast(fact.filter(F.to_date(TS) <= F.lit(row["origin"]))).collect()
        made = [r for r in made if r["forecast"] is not None]
        seen = [daily.get(r["day"], 0.0) for r in made]
        assert row["days"] == len(made)
        assert row["forecast_total"] == pytest.approx(sum(r["forecast"] for r in made))
        assert row["actual_total"] == pytest.approx(sum(seen))
        assert row["mae"] == pytest.approx(sum(abs(r["forecast"] - v) for r, v in zip(made, seen)) / len(made))
        assert row["coverage"] == pytest.approx(sum(r["lower"] <= v <= r["upper"] for r, v in zip(made, seen)) / len(made))
