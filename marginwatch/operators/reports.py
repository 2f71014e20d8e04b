"""Summary reports over orders, items and customers.

All of these are aggregations that Spark pre-aggregates on the map side;
per-customer facts are combined with joins of one-row-per-customer tables
(balanced), and order rows are combined with customer facts through the
salted :func:`~marginwatch.operators.skew.attach_by_key`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginwatch.functions.money import MONEY
from marginwatch.functions.text import fold
from marginwatch.operators.cleaning import live_items
from marginwatch.operators.losses import (
    UNPROFITABLE,
    customer_profit,
    loss_orders,
)
from marginwatch.operators.skew import attach_by_key

APPROX_RSD = 0.01
QUANTILE_ACCURACY = 10000


def _is_loss() -> F.Column:
    return F.col("order_profit") < 0


def _order_counts():
    return [
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(_is_loss(), True)).alias("loss_orders"),
    ]


def market_profit_summary(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy("seller_market").agg(
        *_order_counts(),
        F.sum("order_profit").cast(MONEY).alias("total_profit"),
        F.countDistinct("customer_id").alias("customers"),
    )


def delivery_status_loss_rate(rollup: DataFrame) -> DataFrame:
    return (
        rollup.groupBy("delivery_status")
        .agg(*_order_counts(), F.sum("order_profit").cast(MONEY).alias("total_profit"))
        .withColumn("loss_share", F.col("loss_orders") / F.col("orders"))
        .select("delivery_status", "orders", "loss_orders", "loss_share", "total_profit")
    )


def monthly_profit_trend(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy(F.trunc(F.to_date("order_ts"), "month").alias("month")).agg(
        *_order_counts(),
        F.sum("order_sales").cast(MONEY).alias("total_sales"),
        F.sum("order_profit").cast(MONEY).alias("total_profit"),
    )


def shipping_delay_by_market(rollup: DataFrame) -> DataFrame:
    actual, planned = F.col("shipment_days_actual"), F.col("shipment_days_scheduled")
    return rollup.groupBy("seller_market").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(actual > planned, True)).alias("late_orders"),
        F.avg((actual - planned).cast("double")).alias("mean_delay_days"),
    )


def country_profit_summary(rollup: DataFrame) -> DataFrame:
    """Per destination country after recoding, grouped case-insensitively."""
    return (
        rollup.groupBy(fold("order_country").alias("_k"))
        .agg(
            F.min("order_country").alias("order_country"),
            *_order_counts(),
            F.sum("order_profit").cast(MONEY).alias("total_profit"),
            F.countDistinct("customer_id").alias("customers"),
        )
        .drop("_k")
    )


def market_region_profit_rollup(rollup: DataFrame) -> DataFrame:
    """Orders and profit per (market, region), per market and overall, as one
    grouping-sets aggregation."""
    keyed = rollup.withColumns({"_m": fold("seller_market"), "_r": fold("order_region")})
    agg = keyed.rollup("_m", "_r").agg(
        F.grouping_id().alias("_gid"),
        F.min("seller_market").alias("seller_market"),
        F.min("order_region").alias("order_region"),
        *_order_counts(),
        F.sum("order_profit").cast(MONEY).alias("total_profit"),
    )
    level = F.when(F.col("_gid") == 0, "region").when(F.col("_gid") == 1, "market").otherwise("all")
    return agg.select(
        level.alias("level"),
        F.when(F.col("_gid") < 3, F.col("seller_market")).alias("seller_market"),
        F.when(F.col("_gid") == 0, F.col("order_region")).alias("order_region"),
        "orders",
        "loss_orders",
        "total_profit",
    )


def product_category_profit(clean: DataFrame) -> DataFrame:
    live = live_items(clean)
    return (
        live.groupBy(fold("product_category").alias("_k"))
        .agg(
            F.min("product_category").alias("product_category"),
            F.count(F.lit(1)).alias("items"),
            F.sum("order_item_quantity").cast("bigint").alias("units"),
            F.sum("order_item_sales").cast(MONEY).alias("sales"),
            F.sum("order_profit_per_order").cast(MONEY).alias("profit"),
            F.count(F.when(F.col("order_profit_per_order") < 0, True)).alias("loss_items"),
        )
        .drop("_k")
    )


def _customer_losses(rollup: DataFrame) -> DataFrame:
    """Per non-NULL customer: number of losses (possibly 0) and total profit."""
    return (
        rollup.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.when(_is_loss(), True)).alias("losses"),
            F.sum("order_profit").alias("_profit"),
        )
    )


def customer_loss_counts(rollup: DataFrame) -> DataFrame:
    return _customer_losses(rollup).groupBy("losses").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_profit").cast(MONEY).alias("total_profit"),
    )


def loss_progression(rollup: DataFrame, ks=(1, 2, 3)) -> DataFrame:
    """Customers reaching the k-th loss and the share going on to one more;
    always one row per k."""
    per_customer = (
        loss_orders(rollup)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("losses"))
    )
    reach = per_customer.agg(
        *[F.count(F.when(F.col("losses") >= k, True)).alias(f"r{k}") for k in range(1, max(ks) + 2)]
    )
    pairs = ", ".join(f"{k}, r{k}, r{k + 1}" for k in ks)
    long = reach.selectExpr(f"stack({len(ks)}, {pairs}) as (k, customers_reaching, customers_next)")
    return long.select(
        F.col("k").cast("int").alias("k"),
        "customers_reaching",
        "customers_next",
        F.when(
            F.col("customers_reaching") > 0,
            F.col("customers_next").cast("double") / F.col("customers_reaching"),
        ).alias("next_share"),
    )


def segment_loss_profile(rollup: DataFrame, profile: DataFrame) -> DataFrame:
    """Per customer segment: customers, unprofitable ones, ones with a loss,
    and their summed lifetime profit. A customer's segment is the one on most
    of its orders (folded; ties to the smallest)."""
    per = (
        rollup.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", fold("customer_segment").alias("_seg"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min("customer_segment").alias("_spelling"))
    )
    w = Window.partitionBy("customer_id").orderBy(F.col("_n").desc(), F.col("_seg").asc_nulls_first())
    chosen = per.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "_n")
    flags = _customer_losses(rollup).select("customer_id", (F.col("losses") > 0).alias("_had_loss"))
    facts = (
        chosen.join(profile.select("customer_id", "customer_profit", "profit_category"), "customer_id")
        .join(flags, "customer_id")
    )
    return (
        facts.groupBy("_seg")
        .agg(
            F.min("_spelling").alias("customer_segment"),
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("profit_category") == UNPROFITABLE, True)).alias("unprofitable_customers"),
            F.count(F.when(F.col("_had_loss"), True)).alias("customers_with_loss"),
            F.sum("customer_profit").cast(MONEY).alias("total_profit"),
        )
        .drop("_seg")
    )


def recovered_after_first_loss(profile: DataFrame) -> DataFrame:
    return profile.where(
        F.col("customer_id").isNotNull() & (F.col("profit_from_1") >= 0)
    ).select("customer_id", "profit_before_1", "profit_from_1", "orders_from_1")


def _with_first_anchor(rollup: DataFrame, anchors: DataFrame) -> DataFrame:
    a1 = anchors.select("customer_id", "anchor_1").where(F.col("anchor_1").isNotNull())
    return attach_by_key(
        rollup.select("customer_id", "order_id", "order_ts", "order_profit").where(
            F.col("customer_id").isNotNull()
        ),
        a1,
        ["customer_id"],
        "inner",
        salt_cols=["order_id", "order_ts", "order_profit"],
    )


def no_order_after_first_loss(rollup: DataFrame, anchors: DataFrame) -> DataFrame:
    ts, a1 = F.col("order_ts"), F.col("anchor_1")
    return (
        _with_first_anchor(rollup, anchors)
        .groupBy("customer_id", "anchor_1")
        .agg(
            F.count(F.when(ts > a1, True)).alias("_later"),
            F.count(F.when(ts < a1, True)).alias("orders_before"),
            F.sum(F.when(ts < a1, F.col("order_profit"))).cast(MONEY).alias("profit_before"),
        )
        .where(F.col("_later") == 0)
        .drop("_later")
    )


def days_to_next_order_after_loss(rollup: DataFrame, anchors: DataFrame) -> DataFrame:
    ts, a1 = F.col("order_ts"), F.col("anchor_1")
    return (
        _with_first_anchor(rollup, anchors)
        .groupBy("customer_id", "anchor_1")
        .agg(F.min(F.when(ts > a1, ts)).alias("next_order_ts"))
        .withColumn(
            "gap_minutes",
            F.expr("timestampdiff(MINUTE, anchor_1, next_order_ts)").cast("bigint"),
        )
    )


def first_loss_cohorts(profile: DataFrame, anchors: DataFrame) -> DataFrame:
    firsts = anchors.where(F.col("anchor_1").isNotNull()).select("customer_id", "anchor_1")
    joined = firsts.join(profile, "customer_id")
    return joined.groupBy(F.trunc(F.to_date("anchor_1"), "month").alias("first_loss_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("profit_before_1").cast(MONEY).alias("profit_before"),
        F.sum("profit_from_1").cast(MONEY).alias("profit_from"),
        F.count(F.when(F.col("customer_profit") >= 0, True)).alias("still_profitable"),
    )


def _top(df: DataFrame, order, n: int) -> DataFrame:
    """First ``n`` rows by ``order`` with rank 1..n. ``limit`` after ``orderBy``
    plans as a top-k (each task keeps n rows), so only n rows per task move."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_loss_customers(rollup: DataFrame, n: int = 10) -> DataFrame:
    base = customer_profit(rollup).where(
        F.col("customer_id").isNotNull() & F.col("customer_profit").isNotNull()
    )
    order = [F.col("customer_profit").asc(), F.col("customer_id").asc()]
    return _top(base, order, n).select("rank", "customer_id", "customer_profit")


def top_loss_products(clean: DataFrame, n: int = 10) -> DataFrame:
    base = (
        live_items(clean)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("order_profit_per_order").cast(MONEY).alias("profit"),
            F.count(F.when(F.col("order_profit_per_order") < 0, True)).alias("loss_items"),
        )
        .where(F.col("profit").isNotNull())
    )
    order = [F.col("profit").asc(), F.col("product_id").asc()]
    return _top(base, order, n).select("rank", "product_id", "profit", "loss_items")


def approx_distinct_customers_by_market(clean: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ distinct customers per market: fixed-size sketches merge
    on the map side, so the cost does not grow with distinct values."""
    return (
        live_items(clean)
        .groupBy(fold("seller_market").alias("_k"))
        .agg(
            F.min("seller_market").alias("seller_market"),
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
            F.count(F.lit(1)).alias("items"),
        )
        .drop("_k")
    )


def approx_order_profit_quantiles(rollup: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of order profit per market
    (a mergeable quantile sketch; each value is an actual order profit)."""
    q = F.percentile_approx("order_profit", [0.5, 0.9, 0.99], accuracy)
    return (
        rollup.where(F.col("order_profit").isNotNull())
        .groupBy("seller_market")
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("orders"))
        .select(
            "seller_market",
            F.col("_q")[0].cast(MONEY).alias("p50_profit"),
            F.col("_q")[1].cast(MONEY).alias("p90_profit"),
            F.col("_q")[2].cast(MONEY).alias("p99_profit"),
            "orders",
        )
    )


DISCOUNT_BAND_WIDTH = 0.05


def discount_band_loss_rate(rollup: DataFrame, width: float = DISCOUNT_BAND_WIDTH) -> DataFrame:
    """Per seller market and band of the order's discount rate (discounts
    over sales, bands ``width`` wide named by their lower bound): orders,
    loss-making orders, their share, the profit they lost and total profit.

    A high loss share in the top bands points at discounting; losses spread
    over all bands point at costs. Orders without sales get a NULL band. A
    tolerance of 1e-9 keeps a rate such as 0.10, which float division may
    give as 0.0999..., in its own band.
    """
    sales, discounts = F.col("order_sales").cast("double"), F.col("order_discounts").cast("double")
    rate = F.when(sales != 0, discounts / sales)
    band = (F.floor(rate / width + F.lit(1e-9)) * width).cast("decimal(6,2)")
    return (
        rollup.withColumn("discount_band", band)
        .groupBy("seller_market", "discount_band")
        .agg(
            *_order_counts(),
            (-F.sum(F.when(_is_loss(), F.col("order_profit")).otherwise(F.lit(0)))).cast(MONEY).alias("lost_profit"),
            F.sum("order_profit").cast(MONEY).alias("total_profit"),
        )
        .withColumn("loss_share", F.col("loss_orders") / F.col("orders"))
        .select("seller_market", "discount_band", "orders", "loss_orders", "loss_share",
                "lost_profit", "total_profit")
    )


def latest_order_ts(rollup: DataFrame):
    """The latest order time in the rollup, the 'now' of churn questions."""
    return rollup.agg(F.max("order_ts").alias("t")).first()["t"]


def customer_churn_after_loss(rollup: DataFrame, as_of=None) -> DataFrame:
    """Customers whose last live order lost money and who have been silent
    longer than their usual gap between orders, as of ``as_of`` (default:
    the latest order time).

    An order is one (order id, order time) of the customer; its profit sums
    the rollup rows it was split into. The usual gap is the mean gap between
    consecutive orders, (last - first) / (orders - 1), so customers need two
    or more orders. Everything is one partially aggregated ``groupBy`` per
    level; no customer's orders are gathered in one place.
    """
    placed = rollup.where(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())
    if as_of is None:
        as_of = latest_order_ts(placed)
    orders = placed.groupBy("customer_id", "order_id", "order_ts").agg(
        F.sum("order_profit").alias("order_profit")
    )
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
        F.max_by("order_profit", F.struct("order_ts", "order_id")).cast(MONEY).alias("last_order_profit"),
    )
    day_us = F.lit(86_400_000_000.0)
    span = F.expr("timestampdiff(MICROSECOND, first_order_ts, last_order_ts)")
    silent = F.timestamp_diff("MICROSECOND", F.col("last_order_ts"), F.lit(as_of).cast("timestamp_ntz"))
    return (
        per_customer.where((F.col("orders") >= 2) & (F.col("last_order_profit") < 0))
        .withColumns({
            "mean_gap_days": span.cast("double") / (F.col("orders") - 1) / day_us,
            "days_silent": silent.cast("double") / day_us,
        })
        .where(F.col("days_silent") > F.col("mean_gap_days"))
        .select("customer_id", "orders", "last_order_ts", "last_order_profit", "mean_gap_days", "days_silent")
    )


def loss_order_ids(clean: DataFrame) -> DataFrame:
    """Order ids whose live items' profit sums below zero (one row each)."""
    live = live_items(clean).where(F.col("order_id").isNotNull())
    per_order = live.groupBy("order_id").agg(F.sum("order_profit_per_order").alias("_p"))
    return per_order.where(F.col("_p") < 0).select("order_id")


def product_loss_contribution(clean: DataFrame) -> DataFrame:
    """Per product: how many loss-making orders it appears in, their share
    of all loss-making orders, the product's own profit in them and the
    customers of those orders.

    An order here is an order id over live items (items without one are
    skipped); it loses money when its items' profit sums below zero. Loss
    orders are found with a ``groupBy`` on the order id and joined back to
    the items on it; an order holds a handful of items, so the join has no
    hot key even when one customer places a third of all orders. The
    per-product distinct counts run as a (product, order) aggregation first,
    so a product in every third order is spread over many tasks.
    """
    losing = loss_order_ids(clean)
    total = losing.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    items = live_items(clean).join(losing, "order_id")
    return items.groupBy("product_id").agg(
        F.min("product_category").alias("product_category"),
        F.countDistinct("order_id").alias("loss_orders"),
        (F.countDistinct("order_id") / F.lit(total)).alias("loss_order_share"),
        F.sum("order_profit_per_order").cast(MONEY).alias("profit_in_loss_orders"),
        F.countDistinct("customer_id").alias("loss_customers"),
    )


def late_delivery_profit_impact(rollup: DataFrame) -> DataFrame:
    """Per seller market, scheduled shipment days (the service level the
    export carries in place of a shipping mode) and lateness (actual days
    over scheduled; NULL when either is missing): orders, loss-making
    orders and their share, mean and total order profit (the mean is an
    exact decimal average, rounded half up at six places). Comparing the
    late and on-time rows of one market and service level shows what
    lateness costs."""
    actual, planned = F.col("shipment_days_actual"), F.col("shipment_days_scheduled")
    return (
        rollup.withColumn("is_late", actual > planned)
        .groupBy("seller_market", "shipment_days_scheduled", "is_late")
        .agg(
            *_order_counts(),
            F.avg("order_profit").alias("mean_order_profit"),
            F.sum("order_profit").cast(MONEY).alias("total_profit"),
        )
        .withColumn("loss_share", F.col("loss_orders") / F.col("orders"))
        .select("seller_market", "shipment_days_scheduled", "is_late", "orders", "loss_orders",
                "loss_share", "mean_order_profit", "total_profit")
    )


def repeat_loss_products(clean: DataFrame) -> DataFrame:
    """Products that appear in two or more of one customer's loss-making
    orders (order ids over live items, as in
    :func:`product_loss_contribution`), with the number of such orders and
    the product's profit in them, per customer and product.

    The distinct order count per (customer, product) is aggregated on
    (customer, product, order) first, so even a wholesale customer's pairs
    are reduced inside each task before they move.
    """
    items = live_items(clean).where(F.col("customer_id").isNotNull()).join(loss_order_ids(clean), "order_id")
    return (
        items.groupBy("customer_id", "product_id")
        .agg(
            F.countDistinct("order_id").alias("loss_orders"),
            F.sum("order_profit_per_order").cast(MONEY).alias("profit_in_loss_orders"),
            F.min("product_category").alias("product_category"),
        )
        .where(F.col("loss_orders") >= 2)
        .select("customer_id", "product_id", "product_category", "loss_orders", "profit_in_loss_orders")
    )
