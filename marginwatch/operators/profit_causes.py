"""Why profit is what it is: customer cohorts, capped discounts, and the change
since the year before."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginwatch.functions.money import MONEY
from marginwatch.operators.cleaning import live_items
from marginwatch.operators.rollup import rollup_items
from marginwatch.sources.sinks import stage

DISCOUNT_CAPS = ["0.00", "0.05", "0.10", "0.15", "0.20", None]


def acquisition_cohorts(rollup: DataFrame) -> DataFrame:
    """Customers by the month of their first order, followed month by month.

    Orders are summed up per customer and month first. So a customer has one row
    for each month at most, however many orders they place, and the windows over
    customers and cohorts stay small.
    """
    month = F.year("order_ts") * 12 + F.month("order_ts") - 1
    monthly = rollup.where("customer_id is not null and order_ts is not null").groupBy("customer_id", month.alias("month")).agg(
        F.sum("order_profit").alias("profit"), F.coalesce(F.bool_or(F.col("order_profit") < 0), F.lit(False)).alias("loss")
    )
    customer = Window.partitionBy("customer_id")
    first_loss = F.min(F.when(F.col("loss"), F.col("month"))).over(customer)
    followed = monthly.select(
        F.min("month").over(customer).alias("cohort"), "month", "profit", F.coalesce(first_loss == F.col("month"), F.lit(False)).alias("lost_first")
    )
    cells = followed.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.count_if("lost_first").alias("new_losers"), F.sum("profit").alias("profit")
    )
    cells = stage(cells, "cohort-months")
    last = cells.agg(F.max(F.col("cohort") + F.col("months_since"))).first()[0]
    since = F.explode(F.sequence(F.lit(0), F.lit(last).cast("int") - F.col("cohort")))
    every = cells.where("months_since = 0").select("cohort", F.col("active_customers").alias("customers"), since.alias("months_since"))
    so_far = Window.partitionBy("cohort").orderBy("months_since")
    return every.join(cells, ["cohort", "months_since"], "left").select(
        F.make_date(F.expr("cast(cohort div 12 as int)"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_since",
        "customers",
        F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        F.coalesce(F.sum("new_losers").over(so_far), F.lit(0)).alias("customers_with_loss"),
        F.coalesce(F.sum("profit").over(so_far), F.lit(0)).cast(MONEY).alias("cumulative_profit"),
    )


def discount_cap_scenarios(clean: DataFrame, caps: list[str | None] = DISCOUNT_CAPS) -> DataFrame:
    """Loss-making orders and unprofitable customers, had discounts been capped.

    A cap is a share of an item's sales; what the discount exceeds it by is added
    to the item's profit. None leaves discounts as they were. All scenarios are
    summed up side by side in one pass. Sums are kept in hundredths, as a capped
    discount has four decimals and order sums have two.
    """
    names = [f"scenario_{i}" for i in range(len(caps))]
    profit = F.col("order_profit_per_order")
    excess = lambda cap: F.greatest(F.col("order_item_discount") - F.lit(Decimal(cap)) * F.col("order_item_sales"), F.lit(0))
    changed = [profit if cap is None else profit + F.coalesce(excess(cap), F.lit(0)) for cap in caps]
    known = F.col("order_item_discount").isNotNull() & F.col("order_item_sales").isNotNull()
    items = live_items(clean).withColumns(
        {name: (F.when(known, value).otherwise(profit) * 100).cast("decimal(28,2)") for name, value in zip(names, changed)}
    )
    orders = rollup_items(items, {name: name for name in names})
    customers = orders.groupBy("customer_id").agg(
        *[F.sum(name).alias(name) for name in names], *[F.count_if(F.col(name) < 0).alias(f"{name}_losses") for name in names]
    )
    rows = [
        F.struct(
            F.lit(cap).cast("decimal(3,2)").alias("max_rate"),
            F.coalesce(F.sum(f"{name}_losses"), F.lit(0)).alias("loss_orders"),
            F.count_if(~F.coalesce(F.col(name) >= 0, F.lit(False))).alias("unprofitable_customers"),
            (F.coalesce(F.sum(name), F.lit(0)).cast("decimal(34,2)") * F.lit(Decimal("0.01"))).cast("decimal(38,4)").alias("total_profit"),
        )
        for cap, name in zip(caps, names)
    ]
    return customers.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def profit_change_bridge(clean: DataFrame) -> DataFrame:
    """Each month's profit and that of a year before, and what lies between them.

    Between the two, one thing more changes from column to column: the range of
    products, units, prices, discounts, and at last costs. A month's sums per
    product serve as its own and as those before the month a year later, so both
    meet by grouping, without a join.
    """
    amounts = {"sales": "order_item_sales", "total": "order_item_total", "profit": "order_profit_per_order"}
    sold = live_items(clean).where("order_item_quantity > 0").dropna(subset=["product_id", "order_ts", *amounts.values()])
    month = F.trunc(F.col("order_ts").cast("date"), "month")
    sums = sold.groupBy(month.alias("month"), "product_id").agg(
        F.sum("order_item_quantity").alias("units"), *[F.sum(source).alias(name) for name, source in amounts.items()]
    )
    values = F.struct("units", *amounts)
    none = F.lit(None)
    sides = F.array(
        F.struct(F.col("month").alias("month"), values.alias("new"), none.alias("old")),
        F.struct(F.add_months("month", 12).alias("month"), none.alias("new"), values.alias("old")),
    )
    pairs = sums.select("product_id", F.inline(sides)).groupBy("month", "product_id").agg(
        *[F.max(f"{side}.{name}").alias(f"{side}_{name}") for side in ("new", "old") for name in ("units", *amounts)]
    )
    both = F.col("new_units").isNotNull() & F.col("old_units").isNotNull()
    new_profit = F.coalesce("new_profit", F.lit(0))
    each = lambda side, value: F.col(f"{side}_{value}").cast("double") / F.col(f"{side}_units")
    price = lambda side: each(side, "sales")
    discount = lambda side: each(side, "sales") - each(side, "total")
    cost = lambda side: each(side, "total") - each(side, "profit")
    step = lambda *sides: F.sum(
        F.when(both, F.col("new_units") * (price(sides[0]) - discount(sides[1]) - cost(sides[2]))).otherwise(new_profit.cast("double"))
    )
    months = pairs.groupBy("month").agg(
        F.sum("old_profit").cast(MONEY).alias("profit_year_before"),
        F.sum(F.when(both, F.col("old_profit")).otherwise(new_profit)).cast(MONEY).alias("after_range"),
        step("old", "old", "old").alias("after_units"),
        step("new", "old", "old").alias("after_prices"),
        step("new", "new", "old").alias("after_discounts"),
        F.sum("new_profit").cast(MONEY).alias("profit"),
    )
    return months.where("profit is not null and profit_year_before is not null")
