"""Every query with a SQL statement of its result matches DuckDB over the same files."""

import pytest

import helpers
from bazaar.operators import (
    baskets, churn, quality, reports, reviews, sellers,
)
from bazaar.tables import Tables

AS_OF = churn.AS_OF_TEST




REPORT_CASES = [
    ("control_totals", quality.control_totals, quality.CONTROL_TOTALS_SQL),
    ("curated_control_totals", quality.curated_control_totals, quality.CURATED_CONTROL_TOTALS_SQL),
    ("freight_ratio_profile", reports.freight_ratio_profile, reports.FREIGHT_RATIO_PROFILE_SQL),
    ("orphan_rows_report", reports.orphan_rows_report, reports.ORPHAN_ROWS_REPORT_SQL),
    ("order_payment_reconciliation", reports.order_payment_reconciliation, reports.ORDER_PAYMENT_RECONCILIATION_SQL),
    ("late_delivery_rate_by_state", reports.late_delivery_rate_by_state, reports.LATE_DELIVERY_RATE_BY_STATE_SQL),
    ("review_score_by_category", reports.review_score_by_category, reports.REVIEW_SCORE_BY_CATEGORY_SQL),
    ("seller_scorecard", reports.seller_scorecard, reports.SELLER_SCORECARD_SQL),
    ("repeat_purchase_by_cohort", reports.repeat_purchase_by_cohort, reports.REPEAT_PURCHASE_BY_COHORT_SQL),
    ("freight_by_distance_band", reports.freight_by_distance_band, reports.FREIGHT_BY_DISTANCE_BAND_SQL),
    ("review_response_hours_by_score", reports.review_response_hours_by_score,
     reports.REVIEW_RESPONSE_HOURS_BY_SCORE_SQL),
    ("seller_customer_state_flows", reports.seller_customer_state_flows, reports.SELLER_CUSTOMER_STATE_FLOWS_SQL),
    ("payment_installment_mix_by_state", reports.payment_installment_mix_by_state,
     reports.PAYMENT_INSTALLMENT_MIX_BY_STATE_SQL),
    ("category_delivery_delay", reports.category_delivery_delay, reports.CATEGORY_DELIVERY_DELAY_SQL),
    ("lifetime_value_by_cohort", reports.lifetime_value_by_cohort, reports.LIFETIME_VALUE_BY_COHORT_SQL),
    ("seller_review_trend", reports.seller_review_trend, reports.SELLER_REVIEW_TREND_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql", REPORT_CASES, ids=[c[0] for c in REPORT_CASES])
def test_reports_match_sql(spark, folder_name, name, build, sql):
    folder = helpers.data_dir(folder_name)
    helpers.assert_same(build(Tables.load(spark, folder)), folder, sql, rel=1e-7)
