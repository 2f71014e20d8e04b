"""Roll live items up to order rows.

The order key has 17 columns. Text columns group case-insensitively without
trailing spaces and show the group's smallest spelling; NULL is a group
value of its own. An order id whose items disagree on any key column yields
several rows, as in the source analysis.

Plan: a two-stage aggregation. Stage one groups by the *exact* spellings
with a hash aggregation (partial aggregation on the map side collapses an
order's items before the shuffle). Stage two merges spelling variants by the
folded key and picks the smallest spelling; it runs on the already reduced
order-level rows, so the string ``min`` (a sort-based aggregate in Spark)
never touches item-level data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginwatch.functions.money import MONEY
from marginwatch.functions.text import fold
from marginwatch.operators.cleaning import live_items

# Order key columns in output order; text ones group by their folded form.
ORDER_KEYS = [
    "order_id",
    "order_ts",
    "customer_id",
    "delivery_status",
    "customer_city",
    "customer_state",
    "customer_country",
    "customer_segment",
    "seller_market",
    "order_city",
    "order_state",
    "order_country",
    "order_region",
    "payment_type",
    "shipment_days_actual",
    "shipment_days_scheduled",
    "shipping_ts",
]
TEXT_KEYS = [
    "delivery_status",
    "customer_city",
    "customer_state",
    "customer_country",
    "customer_segment",
    "seller_market",
    "order_city",
    "order_state",
    "order_country",
    "order_region",
    "payment_type",
]
# Item column summed -> order column.
ORDER_SUMS = {
    "order_item_sales": "order_sales",
    "order_item_discount": "order_discounts",
    "order_item_total": "order_total",
    "order_cost": "order_costs",
    "order_profit_per_order": "order_profit",
}
ROLLUP_COLUMNS = (
    ["order_id", "order_ts", "customer_id", "delivery_status"]
    + list(ORDER_SUMS.values())
    + [k for k in ORDER_KEYS if k not in ("order_id", "order_ts", "customer_id", "delivery_status")]
)


def exact_order_sums(items: DataFrame, sums: dict = ORDER_SUMS) -> DataFrame:
    """Stage one: sums per order key with the exact spellings."""
    return items.groupBy(*ORDER_KEYS).agg(
        *[F.sum(src).alias(dst) for src, dst in sums.items()]
    )


def merge_spellings(exact: DataFrame, sums: dict = ORDER_SUMS) -> DataFrame:
    """Stage two: merge rows whose text keys differ only in case or trailing
    spaces, keeping the smallest spelling. Sums are associative, so this
    also folds partial sums of several batches into final order rows."""
    folded = exact.withColumns({f"_f_{k}": fold(k) for k in TEXT_KEYS})
    group_cols = [f"_f_{k}" if k in TEXT_KEYS else k for k in ORDER_KEYS]
    merged = folded.groupBy(*group_cols).agg(
        *[F.min(k).alias(k) for k in TEXT_KEYS],
        *[F.sum(dst).cast(MONEY).alias(dst) for dst in sums.values()],
    )
    cols = [c for c in ROLLUP_COLUMNS if c in set(ORDER_KEYS) | set(sums.values())]
    return merged.select(*cols, *[dst for dst in sums.values() if dst not in ROLLUP_COLUMNS])


def rollup_items(items: DataFrame, sums: dict = ORDER_SUMS) -> DataFrame:
    """Aggregate already-filtered items to order rows (see module doc)."""
    return merge_spellings(exact_order_sums(items, sums), sums)


def order_rollup(clean: DataFrame) -> DataFrame:
    """Order rows over live cleaned items, with summed sales, discounts,
    totals, costs and profit (decimal(38,2); NULLs skipped)."""
    return rollup_items(live_items(clean))


def split_orders(rollup: DataFrame) -> DataFrame:
    """Order ids that the rollup splits over several rows."""
    return (
        rollup.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("rollup_rows"),
            F.countDistinct("order_ts").alias("distinct_order_ts"),
            F.countDistinct("customer_id").alias("distinct_customers"),
        )
        .where(F.col("rollup_rows") >= 2)
    )
