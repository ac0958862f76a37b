"""Each job against DuckDB SQL stating its result, over the same tables."""

import os

import pytest

from roaskit.plans import audits, core, reports
from tests.frames import assert_matches_sql, duck

PAIRS = [
    (core.rank_order_rows, core.RANKED_ORDER_ROWS_SQL),
    (core.dedup_latest_orders, core.LATEST_ORDER_ROWS_SQL),
    (core.clean_transactions, core.STAGING_ORDERS_SQL),
    (core.quarantine_rejected_orders, core.REJECTED_ORDER_ROWS_SQL),
    (core.daily_sales, core.DAILY_SALES_SQL),
    (core.daily_marketing, core.DAILY_MARKETING_SQL),
    (core.marketing_roi_daily, core.GOLD_DAILY_NO_CPA_SQL),
    (core.roas_cpa_daily, core.GOLD_DAILY_SQL),
    (core.gold_unmatched_days, core.UNMATCHED_DAYS_SQL),
    (core.revenue_reconciliation, core.REVENUE_RECONCILIATION_SQL),
    (reports.campaign_daily_totals, reports.CAMPAIGN_DAILY_TOTALS_SQL),
    (reports.campaign_efficiency, reports.CAMPAIGN_EFFICIENCY_SQL),
    (reports.top_campaigns_by_spend, reports.TOP_CAMPAIGNS_BY_SPEND_SQL),
    (reports.campaign_spend_share, reports.CAMPAIGN_SPEND_SHARE_SQL),
    (reports.campaign_attributed_roas, reports.CAMPAIGN_ATTRIBUTED_ROAS_SQL),
    (reports.customer_order_summary, reports.CUSTOMER_ORDER_SUMMARY_SQL),
    (reports.top_customers_by_revenue, reports.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (reports.customer_rfm_scores, reports.CUSTOMER_RFM_SCORES_SQL),
    (reports.customer_monthly_cohorts, reports.CUSTOMER_MONTHLY_COHORTS_SQL),
    (reports.new_customer_acquisition, reports.NEW_CUSTOMER_ACQUISITION_SQL),
    (reports.email_domain_revenue, reports.EMAIL_DOMAIN_REVENUE_SQL),
    (reports.distinct_customers_daily, reports.DISTINCT_CUSTOMERS_DAILY_SQL),
    (reports.weekly_roas, reports.WEEKLY_ROAS_SQL),
    (reports.monthly_roas_rollup, reports.MONTHLY_ROAS_ROLLUP_SQL),
    (reports.roas_rolling_7d, reports.ROAS_ROLLING_7D_SQL),
    (reports.cumulative_revenue_spend, reports.CUMULATIVE_REVENUE_SPEND_SQL),
    (reports.daily_calendar_roas, reports.DAILY_CALENDAR_ROAS_SQL),
    (reports.weekday_roas, reports.WEEKDAY_ROAS_SQL),
    (reports.daily_cost_per_conversion, reports.DAILY_COST_PER_CONVERSION_SQL),
    (reports.revenue_spend_correlation, reports.REVENUE_SPEND_CORRELATION_SQL),
    (reports.top_days_by_roas, reports.TOP_DAYS_BY_ROAS_SQL),
    (audits.transactions_quality_summary, audits.TRANSACTIONS_QUALITY_SUMMARY_SQL),
    (audits.campaign_quality_summary, audits.CAMPAIGN_QUALITY_SUMMARY_SQL),
    (audits.order_duplicate_report, audits.ORDER_DUPLICATE_REPORT_SQL),
    (audits.orders_voided_by_latest_row, audits.ORDERS_VOIDED_BY_LATEST_ROW_SQL),
    (audits.email_spelling_variants, audits.EMAIL_SPELLING_VARIANTS_SQL),
    (audits.late_order_arrivals, audits.LATE_ORDER_ARRIVALS_SQL),
    (audits.late_spend_by_day, audits.LATE_SPEND_BY_DAY_SQL),
    (audits.raw_load_audit, audits.RAW_LOAD_AUDIT_SQL),
    (audits.gold_as_of_cutoff, audits.GOLD_AS_OF_CUTOFF_SQL),
    (audits.gold_table_history, audits.GOLD_TABLE_HISTORY_SQL),
    (audits.refund_daily, audits.REFUND_DAILY_SQL),
    (audits.repeated_spend_impact, audits.REPEATED_SPEND_IMPACT_SQL),
    (reports.campaign_click_roas, reports.CAMPAIGN_CLICK_ROAS_SQL),
    (reports.campaign_flight_lift, reports.CAMPAIGN_FLIGHT_LIFT_SQL),
    (audits.spend_known_at_landing, audits.SPEND_KNOWN_AT_LANDING_SQL),
    (audits.revenue_adjustment_ledger, audits.REVENUE_ADJUSTMENT_LEDGER_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_sql(spark, tables_dir, con, job, sql):
    assert_matches_sql(job(spark, tables_dir), con, sql)


def test_dashboard_rows_are_newest_first(spark, data_root):
    dates = [r.date for r in core.roas_cpa_daily(spark, os.path.join(data_root, "sf0.001")).collect()]
    assert dates == sorted(dates, reverse=True)
