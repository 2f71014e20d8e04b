"""How a month's profit changes while corrections keep arriving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginwatch.functions.money import MONEY
from marginwatch.operators.cleaning import LIVE, status_group
from marginwatch.operators.corrections import CORRECTED_FIELDS, DELETE, correction_summary

# What an item is worth to its month; copies of an item count one by one.
ITEM_COLUMNS = ["order_item_id", "order_ts", "order_status", "order_profit_per_order"]


def month_number(ts: str) -> Column:
    """Months since year 0, so that differences are numbers of months."""
    return F.year(ts) * 12 + F.month(ts) - 1


def known_versions(corrections: DataFrame) -> DataFrame:
    """The corrections of each item as known after every month that brought some.

    One row per item and month of arrival (``received``), with the summary of
    all corrections received until then. A summary is a set of maxima, so the
    summaries of single months add up by a running maximum; an item has at most
    one row a month, however often it was corrected.
    """
    feed = corrections.withColumn("received", month_number("received_at")).where("received is not null")
    monthly = correction_summary(feed, ["received"])
    so_far = Window.partitionBy("order_item_id").orderBy("received")
    parts = ["_last", *[f"_set_{c}" for c in CORRECTED_FIELDS]]
    return monthly.select("order_item_id", "received", *[F.max(c).over(so_far).alias(c) for c in parts])


def worth(live: Column, profit: Column) -> Column:
    """Whether an item counts, and its profit in that case (else 0)."""
    return F.struct(
        F.when(live, 1).otherwise(0).cast("long").alias("items"),
        F.when(live, F.coalesce(profit, F.lit(0))).otherwise(0).cast(MONEY).alias("profit"),
    )


def profit_restatement_triangle(clean: DataFrame, corrections: DataFrame) -> DataFrame:
    """Live items and profit of every order month as known at the end of that
    month and of each later one, up to the month of the last correction.

    The feed is read in one pass for all cutoffs: every month of arrival adds
    what it changed about an item to the month of the item's order, and the
    changes are summed up along the months. Corrections that arrived before the
    order month ended count at age 0. ``change`` is the step from the age before.
    """
    items = clean.select(*ITEM_COLUMNS).where("order_ts is not null").withColumn("month", month_number("order_ts"))
    as_exported = worth(F.col("status_group") == LIVE, F.col("order_profit_per_order"))
    items = items.withColumn("status_group", status_group(F.col("order_status"))).withColumn("first", as_exported)
    start = items.groupBy("month").agg(F.sum("first.items").alias("items"), F.sum("first.profit").alias("profit"))

    status = F.coalesce("_set_order_status.value", "order_status")
    live = (F.col("_last.action") != DELETE) & (status_group(status) == LIVE)
    profit = F.coalesce("_set_order_profit_per_order.value", "order_profit_per_order")
    versions = known_versions(corrections)
    previous = F.lag(F.struct(*versions.columns[2:])).over(Window.partitionBy("order_item_id").orderBy("received"))
    versions = versions.withColumn("_before", previous)
    then = F.coalesce("_before._set_order_status.value", "order_status")
    was_live = (F.coalesce("_before._last.action", F.lit("")) != DELETE) & (status_group(then) == LIVE)
    was_profit = F.coalesce("_before._set_order_profit_per_order.value", "order_profit_per_order")
    steps = items.join(versions, "order_item_id").select(
        "month",
        F.greatest(F.col("received") - F.col("month"), F.lit(0)).alias("age_months"),
        worth(live, profit).alias("now"),
        worth(was_live, was_profit).alias("was"),
    )
    steps = steps.groupBy("month", "age_months").agg(
        F.sum(F.col("now.items") - F.col("was.items")).alias("more_items"),
        F.sum(F.col("now.profit") - F.col("was.profit")).alias("more_profit"),
    )

    last = corrections.agg(F.max(month_number("received_at"))).first()[0]
    oldest = F.greatest(F.lit(last) - F.col("month"), F.lit(0))
    grid = start.withColumn("age_months", F.explode(F.sequence(F.lit(0), oldest)))
    aged = Window.partitionBy("month").orderBy("age_months")
    known = grid.join(steps, ["month", "age_months"], "left").select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("order_month"),
        "age_months",
        (F.col("items") + F.coalesce(F.sum("more_items").over(aged), F.lit(0))).alias("items"),
        (F.col("profit") + F.coalesce(F.sum("more_profit").over(aged), F.lit(0))).cast(MONEY).alias("profit"),
    )
    before = F.lag("profit").over(Window.partitionBy("order_month").orderBy("age_months"))
    return known.withColumn("change", (F.col("profit") - before).cast(MONEY))
