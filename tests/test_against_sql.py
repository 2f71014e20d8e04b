"""Every job with an exact definition against its plain-SQL statement, run
by DuckDB over the same parquet files (sf0.001 and the odd-rows copy)."""

import pytest

from marginwatch.operators import cleaning_sql as C
from marginwatch.operators import corrections_sql as K
from marginwatch.operators import losses_sql as L
from marginwatch.operators import reports_sql as R
from marginwatch.operators import weblog_sql as W
from marginwatch.plans import jobs
from support import assert_same_rows, data_dir

PAIRS = [
    (jobs.clean_order_items, C.CLEAN_ORDER_ITEMS_SQL),
    (jobs.invalid_date_rows, C.INVALID_DATE_ROWS_SQL),
    (jobs.duplicate_report, C.DUPLICATE_REPORT_SQL),
    (jobs.order_status_audit, C.ORDER_STATUS_AUDIT_SQL),
    (jobs.country_spelling_audit, C.COUNTRY_SPELLING_AUDIT_SQL),
    (jobs.reexported_item_groups, C.REEXPORTED_ITEM_GROUPS_SQL),
    (jobs.unattributed_items, C.UNATTRIBUTED_ITEMS_SQL),
    (jobs.live_items, C.LIVE_ITEMS_SQL),
    (jobs.order_rollup, L.ORDER_ROLLUP_SQL),
    (jobs.customer_profit, L.CUSTOMER_PROFIT_SQL),
    (jobs.unprofitable_customers, L.UNPROFITABLE_CUSTOMERS_SQL),
    (jobs.loss_orders, L.LOSS_ORDERS_SQL),
    (jobs.rank_losses, L.RANK_LOSSES_SQL),
    (jobs.loss_anchors, L.LOSS_ANCHORS_SQL),
    (jobs.customer_loss_profile, L.CUSTOMER_LOSS_PROFILE_SQL),
    (jobs.loss_trail_1, L.LOSS_TRAIL_1_SQL),
    (jobs.loss_trail_2, L.LOSS_TRAIL_2_SQL),
    (jobs.loss_trail_3, L.LOSS_TRAIL_3_SQL),
    (jobs.orders_from_loss, L.ORDERS_FROM_LOSS_SQL),
    (jobs.orders_before_loss, L.ORDERS_BEFORE_LOSS_SQL),
    (jobs.loss_anchor_summary, L.LOSS_ANCHOR_SUMMARY_SQL),
    (jobs.split_order_report, L.SPLIT_ORDER_REPORT_SQL),
    (jobs.customer_order_history, L.CUSTOMER_ORDER_HISTORY_SQL),
    (jobs.loss_streaks, L.LOSS_STREAKS_SQL),
    (jobs.loss_profile_all_ranks, L.LOSS_PROFILE_ALL_RANKS_SQL),
    (jobs.profit_recovery_time, L.PROFIT_RECOVERY_TIME_SQL),
    (jobs.market_profit_summary, R.MARKET_PROFIT_SUMMARY_SQL),
    (jobs.segment_loss_profile, R.SEGMENT_LOSS_PROFILE_SQL),
    (jobs.monthly_profit_trend, R.MONTHLY_PROFIT_TREND_SQL),
    (jobs.delivery_status_loss_rate, R.DELIVERY_STATUS_LOSS_RATE_SQL),
    (jobs.product_category_profit, R.PRODUCT_CATEGORY_PROFIT_SQL),
    (jobs.customer_loss_counts, R.CUSTOMER_LOSS_COUNTS_SQL),
    (jobs.recovered_after_first_loss, R.RECOVERED_AFTER_FIRST_LOSS_SQL),
    (jobs.no_order_after_first_loss, R.NO_ORDER_AFTER_FIRST_LOSS_SQL),
    (jobs.days_to_next_order_after_loss, R.DAYS_TO_NEXT_ORDER_AFTER_LOSS_SQL),
    (jobs.shipping_delay_by_market, R.SHIPPING_DELAY_BY_MARKET_SQL),
    (jobs.top_loss_customers, R.TOP_LOSS_CUSTOMERS_SQL),
    (jobs.top_loss_products, R.TOP_LOSS_PRODUCTS_SQL),
    (jobs.loss_progression, R.LOSS_PROGRESSION_SQL),
    (jobs.country_profit_summary, R.COUNTRY_PROFIT_SUMMARY_SQL),
    (jobs.market_region_profit_rollup, R.MARKET_REGION_PROFIT_ROLLUP_SQL),
    (jobs.first_loss_cohorts, R.FIRST_LOSS_COHORTS_SQL),
    (jobs.discount_band_loss_rate, R.DISCOUNT_BAND_LOSS_RATE_SQL),
    (jobs.customer_churn_after_loss, R.CUSTOMER_CHURN_AFTER_LOSS_SQL),
    (jobs.product_loss_contribution, R.PRODUCT_LOSS_CONTRIBUTION_SQL),
    (jobs.repeat_loss_products, R.REPEAT_LOSS_PRODUCTS_SQL),
    (jobs.late_delivery_profit_impact, R.LATE_DELIVERY_PROFIT_IMPACT_SQL),
    (jobs.apply_item_corrections, K.APPLY_ITEM_CORRECTIONS_SQL),
    (jobs.correction_quarantine, K.CORRECTION_QUARANTINE_SQL),
    (jobs.item_status_history, K.ITEM_STATUS_HISTORY_SQL),
    (jobs.correction_lag_report, K.CORRECTION_LAG_REPORT_SQL),
    (jobs.items_as_of, K.ITEMS_AS_OF_SQL),
    (jobs.correction_impact_by_source, K.CORRECTION_IMPACT_BY_SOURCE_SQL),
    (jobs.access_log_clean, W.ACCESS_LOG_CLEAN_SQL),
    (jobs.product_views_hourly, W.PRODUCT_VIEWS_HOURLY_SQL),
    (jobs.visit_sessions, W.VISIT_SESSIONS_SQL),
    (jobs.top_viewed_products, W.TOP_VIEWED_PRODUCTS_SQL),
    (jobs.view_to_purchase_daily, W.VIEW_TO_PURCHASE_DAILY_SQL),
    (jobs.error_pages_by_department, W.ERROR_PAGES_BY_DEPARTMENT_SQL),
    (jobs.top_requesting_ips, W.TOP_REQUESTING_IPS_SQL),
    (jobs.visit_to_order_attribution, W.VISIT_TO_ORDER_ATTRIBUTION_SQL),
    (jobs.products_bought_together, R.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (jobs.customer_profit_curve, R.CUSTOMER_PROFIT_CURVE_SQL),
    (jobs.first_loss_comparison, L.FIRST_LOSS_COMPARISON_SQL),
    (jobs.profit_restatement_triangle, K.PROFIT_RESTATEMENT_TRIANGLE_SQL),
    (jobs.recover_unattributed_items, C.RECOVER_UNATTRIBUTED_ITEMS_SQL),
    (jobs.export_profit_reconciliation, C.EXPORT_PROFIT_RECONCILIATION_SQL),
    (jobs.cart_visits_by_product, W.CART_VISITS_BY_PRODUCT_SQL),
    (jobs.deduplicated_items, C.DEDUPLICATED_ITEMS_SQL),
    (jobs.unusual_margin_items, C.UNUSUAL_MARGIN_ITEMS_SQL),
    (jobs.acquisition_cohorts, R.ACQUISITION_COHORTS_SQL),
    (jobs.discount_cap_scenarios, R.DISCOUNT_CAP_SCENARIOS_SQL),
    (jobs.profit_change_bridge, R.PROFIT_CHANGE_BRIDGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[fn.__name__ for fn, _ in PAIRS])
def test_job_matches_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same_rows(job(spark, base), sql, base)
