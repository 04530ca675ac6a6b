"""Rankings, trends, customer and churn-table measures against reference SQL."""

from __future__ import annotations

import pytest

from shoplens.operators import catalog, churn, customers, trends
from shoplens.plans import jobs
from tests.reference_sql import check

CASES = [
    (jobs.top_categories_by_volume, catalog.TOP_CATEGORIES_BY_VOLUME_SQL),
    (jobs.top_categories_by_revenue, catalog.TOP_CATEGORIES_BY_REVENUE_SQL),
    (jobs.category_profit, catalog.CATEGORY_PROFIT_SQL),
    (jobs.category_metrics, catalog.CATEGORY_METRICS_SQL),
    (jobs.category_scorecard, catalog.CATEGORY_SCORECARD_SQL),
    (jobs.best_worst_categories, catalog.BEST_WORST_CATEGORIES_SQL),
    (jobs.product_metrics, catalog.PRODUCT_METRICS_TABLE_SQL),
    (jobs.top_products, catalog.TOP_PRODUCTS_SQL),
    (jobs.product_segments, catalog.PRODUCT_SEGMENTS_SQL),
    (jobs.popular_categories, catalog.POPULAR_CATEGORIES_SQL),
    (jobs.top_category_months, catalog.TOP_CATEGORY_MONTHS_SQL),
    (jobs.category_selection_summary, catalog.CATEGORY_SELECTION_SUMMARY_SQL),
    (jobs.category_cancellation, catalog.CATEGORY_CANCELLATION_SQL),
    (jobs.distinct_values, catalog.DISTINCT_VALUES_SQL),
    (jobs.filtered_preview, catalog.FILTERED_PREVIEW_SQL),
    (jobs.revenue_moving_average, trends.REVENUE_MOVING_AVERAGE_SQL),
    (jobs.category_moving_average, trends.CATEGORY_MOVING_AVERAGE_SQL),
    (jobs.revenue_growth, trends.REVENUE_GROWTH_SQL),
    (jobs.satisfaction_trend, trends.SATISFACTION_TREND_SQL),
    (jobs.cancellation_trend, trends.CANCELLATION_TREND_SQL),
    (jobs.delivery_trend, trends.DELIVERY_TREND_SQL),
    (jobs.category_growth, trends.CATEGORY_GROWTH_SQL),
    (jobs.new_customers_by_month, customers.NEW_CUSTOMERS_BY_MONTH_SQL),
    (jobs.returning_customers_by_month, customers.RETURNING_CUSTOMERS_BY_MONTH_SQL),
    (jobs.repurchase_rate, customers.REPURCHASE_RATE_SQL),
    (jobs.time_to_second_purchase, customers.TIME_TO_SECOND_PURCHASE_SQL),
    (jobs.unit_economics, customers.UNIT_ECONOMICS_SQL),
    (jobs.monthly_ltv_cac, customers.MONTHLY_LTV_CAC_SQL),
    (jobs.ltv_cac_trend, customers.LTV_CAC_TREND_SQL),
    (jobs.order_funnel, customers.ORDER_FUNNEL_SQL),
    (jobs.acquisition_retention_kpis, customers.ACQUISITION_RETENTION_KPIS_SQL),
    (jobs.cohort_retention, customers.COHORT_RETENTION_SQL),
    (jobs.cohort_summary, customers.COHORT_SUMMARY_SQL),
    (jobs.churn_labels, churn.CHURN_LABELS_SQL),
    (jobs.churn_features, churn.CHURN_FEATURES_SQL),
    (jobs.churn_dataset, churn.CHURN_DATASET_SQL),
    (jobs.missing_value_profile, churn.MISSING_VALUE_PROFILE_SQL),
    (jobs.churn_class_balance, churn.CHURN_CLASS_BALANCE_SQL),
    (jobs.churn_correlations, churn.CHURN_CORRELATIONS_SQL),
    (jobs.monthly_churn, churn.MONTHLY_CHURN_SQL),
    (jobs.churn_trend, churn.CHURN_TREND_SQL),
    (jobs.churn_summary, churn.CHURN_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    check(job(spark, data_dir), data_dir, sql, rel_tol=1e-9, abs_tol=1e-9)
