"""Batch jobs over a dataset folder holding ``order_items.parquet``,
``item_corrections.parquet`` and ``access_log.parquet``.

Each job takes ``(spark, base_dir)`` and returns a DataFrame; jobs whose
purpose is a stored table also write it (under the shared checkpoint folder,
see :mod:`marginwatch.plans.common`) and return the stored copy. Jobs that
use the order rollup in several branches stage it first
(:func:`~marginwatch.plans.common.staged_rollup`), so the export is scanned
and rolled up once per job rather than once per branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginwatch.operators import baskets, cleaning, comparisons, corrections as corr, deduplication, demand, losses
from marginwatch.operators import profiling, profit_causes, quality, recovery, reports, restatement, rollup as rl, weblog
from marginwatch.plans import common
from marginwatch.sources.items import dataset_path, require_columns
from marginwatch.sources.sinks import save_table

CLEAN_COLUMNS_OUT = cleaning.CLEAN_COLUMNS
CORRECTED_COLUMNS_OUT = [
    "order_item_id", "order_id", "customer_id", "order_status", "status_group",
    "order_ts", "order_item_total", "order_profit_per_order", "order_cost",
]
LIVE_COLUMNS_OUT = [
    "order_item_id", "order_id", "customer_id", "order_ts", "order_status", "status_group",
    "order_item_sales", "order_item_total", "order_profit_per_order", "order_cost",
]


# --- cleaning and audits -------------------------------------------------

def clean_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the export and store it, replacing any earlier run; the rows
    with invalid dates are stored as the quarantine next to it."""
    raw = common.raw_items(spark, base_dir)
    require_columns(raw)
    inputs = common.input_paths(base_dir)
    save_table(cleaning.invalid_date_rows(raw), common.output_path(spark, base_dir, "invalid_date_rows"),
               input_paths=inputs)
    return save_table(cleaning.clean_items(raw, check_columns=False),
                      common.output_path(spark, base_dir, "clean_order_items"), input_paths=inputs)


def invalid_date_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.invalid_date_rows(common.raw_items(spark, base_dir))


def input_column_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report of the required columns; stops with an error naming the
    missing ones when any is absent."""
    raw = common.raw_items(spark, base_dir)
    report = cleaning.column_check(raw)
    require_columns(raw)
    return report


def duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_report(common.raw_items(spark, base_dir))


def order_status_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.order_status_audit(common.raw_items(spark, base_dir))


def country_spelling_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.country_spelling_audit(common.raw_items(spark, base_dir))


def reexported_item_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.reexported_item_groups(common.raw_items(spark, base_dir))


def unattributed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unattributed_items(common.cleaned(spark, base_dir))


def live_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.live_items(common.cleaned(spark, base_dir)).select(*LIVE_COLUMNS_OUT)


# --- orders and customers ------------------------------------------------

def order_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return common.rollup(spark, base_dir)


def split_order_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return rl.split_orders(common.rollup(spark, base_dir))


def customer_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    return losses.customer_profit(common.rollup(spark, base_dir))


def unprofitable_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return losses.unprofitable_customers(common.rollup(spark, base_dir))


def loss_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return losses.loss_orders(common.rollup(spark, base_dir))


def rank_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    return losses.rank_losses(common.rollup(spark, base_dir))


def loss_anchors(spark: SparkSession, base_dir: str) -> DataFrame:
    return losses.loss_anchors(common.staged_rollup(spark, base_dir))


def customer_loss_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return losses.customer_loss_profile(common.staged_rollup(spark, base_dir))


def loss_trail_1(spark: SparkSession, base_dir: str) -> DataFrame:
    return losses.loss_trail(common.staged_rollup(spark, base_dir), 1)


def loss_trail_2(spark: SparkSession, base_dir: str) -> DataFrame:
    return losses.loss_trail(common.staged_rollup(spark, base_dir), 2)


def loss_trail_3(spark: SparkSession, base_dir: str) -> DataFrame:
    return losses.loss_trail(common.staged_rollup(spark, base_dir), 3)


def orders_from_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    return losses.orders_from_loss(common.staged_rollup(spark, base_dir))


def orders_before_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    return losses.orders_before_loss(common.staged_rollup(spark, base_dir))


def loss_anchor_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return losses.loss_anchor_summary(common.staged_rollup(spark, base_dir))


def customer_order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return losses.customer_order_history(common.rollup(spark, base_dir))


def loss_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return losses.loss_streaks(common.rollup(spark, base_dir))


def loss_profile_all_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    return losses.loss_profile_all_ranks(common.staged_rollup(spark, base_dir))


# --- reports ---------------------------------------------------------------

def market_profit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.market_profit_summary(common.rollup(spark, base_dir))


def segment_loss_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    roll = common.staged_rollup(spark, base_dir, also=("customer_segment",))
    return reports.segment_loss_profile(roll, losses.customer_loss_profile(roll))


def monthly_profit_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_profit_trend(common.rollup(spark, base_dir))


def delivery_status_loss_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.delivery_status_loss_rate(common.rollup(spark, base_dir))


def product_category_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.product_category_profit(common.cleaned(spark, base_dir))


def customer_loss_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_loss_counts(common.rollup(spark, base_dir))


def recovered_after_first_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.recovered_after_first_loss(losses.customer_loss_profile(common.staged_rollup(spark, base_dir)))


def no_order_after_first_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    roll = common.staged_rollup(spark, base_dir)
    return reports.no_order_after_first_loss(roll, losses.loss_anchors(roll))


def days_to_next_order_after_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    roll = common.staged_rollup(spark, base_dir)
    return reports.days_to_next_order_after_loss(roll, losses.loss_anchors(roll))


def shipping_delay_by_market(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.shipping_delay_by_market(common.rollup(spark, base_dir))


def top_loss_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_loss_customers(common.rollup(spark, base_dir))


def top_loss_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_loss_products(common.cleaned(spark, base_dir))


def approx_distinct_customers_by_market(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_distinct_customers_by_market(common.cleaned(spark, base_dir))


def approx_order_profit_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_order_profit_quantiles(common.rollup(spark, base_dir))


def loss_progression(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.loss_progression(common.rollup(spark, base_dir))


def country_profit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.country_profit_summary(common.rollup(spark, base_dir))


def market_region_profit_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.market_region_profit_rollup(common.rollup(spark, base_dir))


def first_loss_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    roll = common.staged_rollup(spark, base_dir)
    return reports.first_loss_cohorts(losses.customer_loss_profile(roll), losses.loss_anchors(roll))


# --- corrections -------------------------------------------------------------

def apply_item_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the corrected item table (all cleaned columns) and the
    correction quarantine; return the stored table's main columns."""
    inputs = common.input_paths(base_dir)
    save_table(
        corr.correction_quarantine(common.corrections(spark, base_dir), common.raw_items(spark, base_dir)),
        common.output_path(spark, base_dir, "correction_quarantine"),
        input_paths=inputs,
    )
    stored = save_table(common.corrected(spark, base_dir),
                        common.output_path(spark, base_dir, "corrected_items"), input_paths=inputs)
    return stored.select(*CORRECTED_COLUMNS_OUT)


def correction_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return corr.correction_quarantine(common.corrections(spark, base_dir), common.raw_items(spark, base_dir))


def item_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return corr.item_status_history(common.cleaned(spark, base_dir), common.corrections(spark, base_dir))


def corrected_order_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return common.corrected_rollup(spark, base_dir).select(
        "order_id", "order_ts", "customer_id", "order_total", "order_costs", "order_profit"
    )


def corrected_customer_loss_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return losses.customer_loss_profile(common.staged_corrected_rollup(spark, base_dir))


def correction_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return corr.correction_lag_report(common.corrections(spark, base_dir))


def midpoint_received_at(corrections: DataFrame):
    """Default audit moment: midway between the first and last arrival."""
    row = corrections.agg(
        F.expr("timestamp_micros((unix_micros(cast(min(received_at) as timestamp)) + "
               "unix_micros(cast(max(received_at) as timestamp))) div 2)").cast("timestamp_ntz").alias("t")
    ).first()
    return row["t"]


def items_as_of(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Corrected items as known at ``as_of`` (default: the midpoint of the
    feed's arrival times)."""
    feed = common.corrections(spark, base_dir)
    if as_of is None:
        as_of = midpoint_received_at(feed)
    return corr.items_as_of(common.cleaned(spark, base_dir), feed, as_of).select(*CORRECTED_COLUMNS_OUT)


# --- request log ---------------------------------------------------------------

def access_log_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return save_table(weblog.clean_log(common.access_log(spark, base_dir)),
                      common.output_path(spark, base_dir, "access_log_clean"),
                      input_paths=common.input_paths(base_dir))


def product_views_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return weblog.product_views_hourly(common.access_log(spark, base_dir))


def visit_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return weblog.visit_sessions(common.access_log(spark, base_dir))


def approx_distinct_visitors_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return weblog.approx_distinct_visitors_daily(common.access_log(spark, base_dir))


def top_viewed_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return weblog.top_viewed_products(common.access_log(spark, base_dir))


def view_to_purchase_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return weblog.view_to_purchase_daily(common.access_log(spark, base_dir), common.cleaned(spark, base_dir))


def error_pages_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    return weblog.error_pages_by_department(common.access_log(spark, base_dir))


def top_requesting_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    return weblog.top_requesting_ips(common.access_log(spark, base_dir))


# --- added reports -------------------------------------------------------------

def discount_band_loss_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.discount_band_loss_rate(common.rollup(spark, base_dir))


def correction_impact_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return corr.correction_impact_by_source(common.cleaned(spark, base_dir), common.corrections(spark, base_dir))


def customer_churn_after_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_churn_after_loss(common.staged_rollup(spark, base_dir))


def product_loss_contribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.product_loss_contribution(common.cleaned(spark, base_dir))


def late_delivery_profit_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.late_delivery_profit_impact(common.rollup(spark, base_dir))


def visit_to_order_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return weblog.visit_to_order_attribution(common.access_log(spark, base_dir), common.cleaned(spark, base_dir))


def profit_recovery_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return losses.profit_recovery_time(common.staged_rollup(spark, base_dir))


def repeat_loss_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.repeat_loss_products(common.cleaned(spark, base_dir))


# --- what sells, what settles, what is missing ---------------------------------

def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.products_bought_together(common.cleaned(spark, base_dir))


def product_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.product_demand_forecast(common.cleaned(spark, base_dir))


def customer_profit_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return comparisons.customer_profit_curve(losses.customer_profit(common.rollup(spark, base_dir)))


def first_loss_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return comparisons.first_loss_comparison(common.rollup(spark, base_dir))


def cart_visits_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return weblog.cart_visits_by_product(common.access_log(spark, base_dir))


def profit_restatement_triangle(spark: SparkSession, base_dir: str) -> DataFrame:
    return restatement.profit_restatement_triangle(common.cleaned(spark, base_dir), common.corrections(spark, base_dir))


def export_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column of the export under the name it is stored with."""
    return profiling.column_profile(spark.read.parquet(dataset_path(base_dir, "order_items")))


def recover_unattributed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the cleaned item table with its gaps filled; returns the items
    that had gaps."""
    stored = save_table(recovery.recovered_items(common.raw_items(spark, base_dir)),
                        common.output_path(spark, base_dir, "recovered_items"), input_paths=common.input_paths(base_dir))
    return recovery.recovery_report(stored)


def export_profit_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return recovery.export_profit_reconciliation(common.raw_items(spark, base_dir))


# --- each item once, and what moves profit ---------------------------------------

def deduplicated_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the cleaned items without repeats and, next to them, the id kept
    for each dropped one; returns the stored items' main columns."""
    items, dropped = deduplication.deduplicated_items(common.raw_items(spark, base_dir))
    inputs = common.input_paths(base_dir)
    save_table(dropped, common.output_path(spark, base_dir, "dropped_item_ids"), input_paths=inputs)
    stored = save_table(items, common.output_path(spark, base_dir, "deduplicated_items"), input_paths=inputs)
    return stored.select(
        "order_item_id", "order_id", "customer_id", "order_ts", "status_group",
        "order_item_sales", "order_item_total", "order_profit_per_order", *deduplication.COUNTS,
    )


def unusual_margin_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unusual_margin_items(common.cleaned(spark, base_dir))


def acquisition_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profit_causes.acquisition_cohorts(common.rollup(spark, base_dir))


def discount_cap_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    return profit_causes.discount_cap_scenarios(common.cleaned(spark, base_dir))


def profit_change_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    return profit_causes.profit_change_bridge(common.cleaned(spark, base_dir))
