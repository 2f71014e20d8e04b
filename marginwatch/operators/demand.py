"""Weekly demand per product: history, a test on known weeks and a forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginwatch.operators.cleaning import live_items
from marginwatch.sources.sinks import stage

WEEKS = 8  # length of the forecast, and of the known stretch it is tested on
KEEPS = (0.0, 0.5, 0.8, 0.9, 0.95, 0.98)  # what a week still counts one week later
DEFAULT_KEEP = 0.9  # for products too new to tell


def weekly_units(clean: DataFrame) -> DataFrame:
    """product_id, week (its Monday) and the units sold in live orders."""
    sold = live_items(clean).where("product_id is not null and order_ts is not null")
    week = F.trunc(F.to_date("order_ts"), "week").alias("week")
    units = F.coalesce(F.sum("order_item_quantity"), F.lit(0)).cast("long")
    return sold.groupBy("product_id", week).agg(units.alias("units"))


def level(origin: Column, keep: float) -> Column:
    """Weighted mean of the weekly units before ``origin``, a week counting
    ``keep`` times as much as the one after it. NULL without earlier weeks.

    Weeks without sales count as 0 from the product's first week on. They need
    no rows: the weights of all weeks add up to a geometric series.
    """
    age = F.datediff(origin, "week") / 7 - 1
    known = F.col("week") < origin
    total = F.sum(F.when(known, F.col("units") * F.pow(F.lit(keep), age)))
    weeks = F.datediff(origin, F.min(F.when(known, F.col("week")))) / 7
    return total * (1 - keep) / (1 - F.pow(F.lit(keep), weeks))


def levels(weekly: DataFrame, origin: Column) -> DataFrame:
    """The forecast of each product from ``origin`` on, as the mean over earlier
    weeks that would have done best on the ``WEEKS`` before ``origin``.

    Every candidate is computed as of ``WEEKS`` earlier and compared with what
    followed. All of it is one aggregation per product over weekly sums.
    """
    tried = F.date_sub(origin, 7 * WEEKS)
    since = F.col("week").between(tried, F.date_sub(origin, 1))
    sums = weekly.groupBy("product_id").agg(
        F.array(*[level(origin, keep) for keep in KEEPS]).alias("now"),
        F.array(*[level(tried, keep) for keep in KEEPS]).alias("then"),
        F.coalesce(F.sum(F.when(since, F.col("units"))), F.lit(0)).alias("sold"),
    )
    # The squared errors of a constant forecast f differ by WEEKS * f^2 - 2 * f * sold.
    error = F.transform("then", lambda f: WEEKS * f * f - 2 * f * F.col("sold"))
    place = F.coalesce(F.array_position(error, F.array_min(error)), F.lit(0))
    best = F.when(place > 0, place).otherwise(KEEPS.index(DEFAULT_KEEP) + 1).cast("int")
    return sums.select("product_id", F.greatest(F.coalesce(F.element_at("now", best), F.lit(0.0)), F.lit(0.0)).alias("forecast_units"))


def product_demand_forecast(clean: DataFrame) -> DataFrame:
    """Units per product for the last ``WEEKS`` known weeks and the ``WEEKS``
    after them, next to a forecast for each.

    The forecasts of the known weeks are made from earlier weeks only, so they
    show how far the others can be trusted. A product first sold within the known
    weeks has a forecast of 0 there.
    """
    weekly = stage(weekly_units(clean), "weekly-units")
    latest = F.lit(weekly.agg(F.max("week")).first()[0]).cast("date")
    first, after = F.date_sub(latest, 7 * (WEEKS - 1)), F.date_add(latest, 7)
    parts = []
    for origin in (first, after):
        week = F.explode(F.transform(F.sequence(F.lit(0), F.lit(WEEKS - 1)), lambda i: F.date_add(origin, 7 * i)))
        parts.append(levels(weekly, origin).select("product_id", week.alias("week"), "forecast_units"))
    weeks = parts[0].union(parts[1]).join(weekly, ["product_id", "week"], "left")
    known = F.when(F.col("week") <= latest, F.coalesce("units", F.lit(0).cast("long")))
    return weeks.select("product_id", "week", known.alias("actual_units"), "forecast_units")
