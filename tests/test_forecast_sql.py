"""Forecasts and stock advice against reference SQL, plus a hand-computed case."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.operators import forecast
from shoplens.plans import jobs
from tests.reference_sql import check

CASES = [
    (jobs.weekday_seasonality, forecast.WEEKDAY_SEASONALITY_SQL),
    (jobs.revenue_slope, forecast.REVENUE_SLOPE_SQL),
    (jobs.revenue_forecast, forecast.REVENUE_FORECAST_SQL),
    (jobs.forecast_summary, forecast.FORECAST_SUMMARY_SQL),
    (jobs.category_demand_forecast, forecast.CATEGORY_DEMAND_FORECAST_SQL),
    (jobs.stock_recommendations, forecast.STOCK_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    check(job(spark, data_dir), data_dir, sql, rel_tol=1e-7, abs_tol=1e-7)


def _category_rows(spark, counts):
    """Fact-shaped rows: one category with the given row count per month."""
    rows = []
    n = 0
    for month, count in counts:
        for _ in range(count):
            n += 1
            rows.append((f"o{n}", month, "cat_a", Decimal("100.00"), 0))
    return spark.createDataFrame(
        rows,
        "order_id string, order_purchase_timestamp timestamp_ntz, product_category_name string, "
        "price decimal(18,2), is_cancelled int",
    )


def test_demand_forecast_and_stock_advice_by_hand(spark):
    fact = _category_rows(
        spark, [(dt.datetime(2018, 5, 3), 30), (dt.datetime(2018, 6, 3), 60), (dt.datetime(2018, 7, 3), 90)]
    )
    fc = {r["h"]: r for r in forecast.category_demand_forecast(fact).collect()}
    assert [fc[h]["forecast"] for h in (1, 2, 3)] == [90.0, 120.0, 150.0]
    assert [fc[h]["month_end"] for h in (1, 2, 3)] == [dt.date(2018, 8, 31), dt.date(2018, 9, 30), dt.date(2018, 10, 31)]
    (advice,) = forecast.stock_recommendations(fact).collect()
    assert advice["variation"] == 0.0
    assert advice["turnover"] == 2.0
    assert advice["ideal_stock"] == pytest.approx(66.0)
    assert advice["action"] == "hold"
