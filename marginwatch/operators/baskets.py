"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginwatch.operators.cleaning import live_items
from marginwatch.sources.sinks import stage

BLOCK = 256  # products of one order that are paired in one step


def basket_pairs(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """product_a < product_b for every two products of an order, once an order.

    ``baskets`` has distinct (order_id, product_id). An order with more than
    ``block`` products is dealt into blocks, and every two of its blocks meet in
    a row of their own, which can go to any task. So the largest order is paired
    by many tasks, and no row holds more than ``block`` products a side.
    """
    sized = baskets.withColumn("products", F.count(F.lit(1)).over(Window.partitionBy("order_id"))).where("products > 1")
    blocks = F.ceil(F.col("products") / block).cast("int")
    dealt = sized.withColumns({"blocks": blocks, "i": F.pmod(F.xxhash64("product_id"), blocks).cast("int")})
    held = dealt.groupBy("order_id", "blocks", "i").agg(F.collect_list("product_id").alias("held"))

    small = held.where("blocks = 1").select(F.lit(True).alias("same"), F.col("held").alias("left"), F.col("held").alias("right"))
    large = held.where("blocks > 1")
    other = large.select("order_id", F.col("i").alias("j"), F.col("held").alias("right"))
    met = large.select("order_id", "i", F.col("held").alias("left")).join(other, "order_id").where("i <= j")
    met = met.repartition("order_id", "i", "j").select((F.col("i") == F.col("j")).alias("same"), "left", "right")

    one = small.union(met).select("same", "right", F.explode("left").alias("one"))
    two = one.select("same", "one", F.explode("right").alias("two")).where("not same or one < two")
    return two.select(F.least("one", "two").alias("product_a"), F.greatest("one", "two").alias("product_b"))


def products_bought_together(clean: DataFrame) -> DataFrame:
    """How many live orders hold both of two products, and how much more often
    that is than if the two were bought independently (lift above 1).

    An order is an order id and holds a product once, however many items name
    it. Pairs are counted inside each task before they are shuffled, so what
    moves is bounded by the pairs of products, not of items.
    """
    held = live_items(clean).where("order_id is not null and product_id is not null")
    baskets = stage(held.select("order_id", "product_id").distinct(), "baskets")
    orders = baskets.agg(F.countDistinct("order_id")).first()[0]
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    together = basket_pairs(baskets).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    for side in "ab":
        together = together.join(sold.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return together.select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (F.col("orders_together").cast("double") * F.lit(orders) / expected).alias("lift"),
    )
