"""Approximate reports against exact counts: the promised error bounds."""

from pyspark.sql import functions as F

from marginwatch.functions.text import fold
from marginwatch.operators import cleaning, reports, weblog
from marginwatch.operators.rollup import order_rollup
from marginwatch.sources.items import read_access_log, read_order_items
from support import data_dir


def test_distinct_customers_within_five_percent(spark):
    clean = cleaning.clean_items(read_order_items(spark, data_dir("sf0.01")))
    approx = {r.seller_market: r for r in reports.approx_distinct_customers_by_market(clean).collect()}
    exact = (cleaning.live_items(clean).groupBy(fold("seller_market").alias("k"))
             .agg(F.min("seller_market").alias("m"), F.countDistinct("customer_id").alias("n"),
                  F.count(F.lit(1)).alias("items")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        assert abs(approx[r.m].approx_customers - r.n) <= 0.05 * r.n
        assert approx[r.m].items == r["items"]


def test_visitors_within_five_percent(spark):
    log = read_access_log(spark, data_dir("sf0.01"))
    approx = {r.day: r for r in weblog.approx_distinct_visitors_daily(log).collect()}
    exact = weblog.dedupe_log(log).groupBy(F.to_date("event_ts").alias("day")).agg(
        F.countDistinct("ip").alias("n"), F.count(F.lit(1)).alias("requests")).collect()
    for r in exact:
        assert abs(approx[r.day].approx_visitors - r.n) <= 0.05 * r.n
        assert approx[r.day].requests == r.requests


def test_quantiles_follow_the_rank_rule(spark):
    roll = order_rollup(cleaning.clean_items(read_order_items(spark, data_dir("sf0.01"))))
    got = {r.seller_market: r for r in reports.approx_order_profit_quantiles(roll).collect()}
    values = {}
    for r in roll.where(F.col("order_profit").isNotNull()).select("seller_market", "order_profit").collect():
        values.setdefault(r.seller_market, []).append(r.order_profit)
    for market, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[market].orders == n
        for q, col in ((0.5, "p50_profit"), (0.9, "p90_profit"), (0.99, "p99_profit")):
            v = got[market][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (market, col)
            assert min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1, (market, col)
