"""Customers against each other: the profit curve, and life after a first loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginwatch.functions.money import MONEY, cents, from_cents
from marginwatch.operators.losses import history_scan
from marginwatch.operators.sequence import ordered_scan
from marginwatch.operators.skew import attach_by_key
from marginwatch.sources.sinks import stage


def customer_profit_curve(profits: DataFrame) -> DataFrame:
    """Profit of the best 1, 2, ... 100 percent of all customers.

    ``profits`` has customer_id and customer_profit; rows without either are left
    out. Ranks and running totals over all customers come from one ordered scan,
    whose chunks are sorted and summed by different tasks.
    """
    known = profits.where("customer_id is not null and customer_profit is not null")
    known = stage(known.select("customer_id", "customer_profit"), "customer-profits")
    customers, total = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("customer_profit"), F.lit(0)).cast(MONEY)).first()
    everyone = known.withColumns({"_all": F.lit(0), "_cents": cents("customer_profit")})
    best_first = [F.col("customer_profit").desc(), F.col("customer_id").asc()]
    ranked = ordered_scan(everyone, ["_all"], best_first, sums=["_cents"], spread_ties=False)
    ranks = known.sparkSession.range(1, 101).select(
        F.col("id").cast("int").alias("percent"), F.expr(f"id * {customers} div 100").alias("customers")
    )
    curve = F.broadcast(ranks).join(ranked, F.col("customers") == F.col("seq"), "inner")
    curve = ranks.join(curve.select("percent", "run__cents", "customer_profit"), "percent", "left")
    share = F.when(F.lit(total) != 0, F.col("cumulative_profit").cast("double") / F.lit(total).cast("double"))
    return curve.select(
        "percent",
        "customers",
        F.coalesce(from_cents("run__cents"), F.lit(0)).cast(MONEY).alias("cumulative_profit"),
        F.col("customer_profit").cast(MONEY).alias("last_profit"),
    ).withColumn("profit_share", share)


def first_loss_comparison(rollup: DataFrame) -> DataFrame:
    """What customers do after their n-th order, by whether it was their first
    loss or they had none so far.

    Both groups had the same number of orders, so a difference between them is
    not one of loyalty. Later orders and profit are the customer's totals less
    the running ones; only the totals are joined, split for large customers.
    """
    scanned = history_scan(rollup)
    scanned = scanned.select(
        "customer_id",
        F.col("seq").alias("order_seq"),
        F.coalesce(F.col("_loss") == 1, F.lit(False)).alias("is_loss"),
        F.coalesce("run__loss", F.lit(0)).alias("losses"),
        F.coalesce("_profit_cents", F.lit(0)).alias("profit"),
        F.coalesce("run__profit_cents", F.lit(0)).alias("so_far"),
    )
    totals = scanned.groupBy("customer_id").agg(F.max("order_seq").alias("orders"), F.sum("profit").alias("total"))
    at_risk = scanned.where(F.col("losses") == F.col("is_loss").cast("int"))
    at_risk = attach_by_key(at_risk, totals, ["customer_id"], "inner", salt_cols=["order_seq"])
    later = F.col("orders") - F.col("order_seq")
    groups = at_risk.groupBy("order_seq", "is_loss").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(later > 0).alias("ordered_again"),
        F.sum(later).alias("later_orders"),
        from_cents(F.sum((F.col("total") - F.col("so_far")).cast("decimal(38,0)"))).alias("later_profit"),
    )
    return groups.withColumn("mean_later_profit", F.col("later_profit").cast("double") / F.col("customers"))
