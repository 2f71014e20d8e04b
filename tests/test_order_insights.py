"""Small made-up tables for what sells together, what settles and what is missing."""

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marginwatch.operators import baskets, comparisons, demand, profiling, restatement, weblog
from marginwatch.plans import jobs
from support import data_dir

LIVE = "Complete or Expecting"


def sold(spark, *rows):
    """Cleaned items from (order_id, product_id, status_group)."""
    return spark.createDataFrame(rows, "order_id long, product_id long, status_group string")


def test_pairs_of_large_and_repeated_baskets(spark):
    held = {1: list(range(40)), 2: [3, 5, 5, 5], 3: [5, 3, 9], 4: [7], 5: [39, 0]}
    rows = [(order, product, LIVE) for order, products in held.items() for product in products]
    rows += [(6, 3, "Incomplete"), (6, 5, "Incomplete"), (None, 3, LIVE), (None, 5, LIVE), (7, None, LIVE), (7, 3, LIVE)]
    table = sold(spark, *rows)
    got = {(r.product_a, r.product_b): r for r in baskets.products_bought_together(table).collect()}
    want = Counter(pair for products in held.values() for pair in combinations(sorted(set(products)), 2))
    assert {pair: r.orders_together for pair, r in got.items()} == want
    assert (got[3, 5].orders_a, got[3, 5].orders_b) == (4, 3)
    assert got[3, 5].lift == pytest.approx(3 * 6 / (4 * 3))  # six live orders hold a product

    distinct = table.where(F.col("status_group") == LIVE).dropna().select("order_id", "product_id").distinct()
    blocks = baskets.basket_pairs(distinct, block=7).collect()  # the first order is dealt into six blocks
    assert Counter((r.product_a, r.product_b) for r in blocks) == want


def test_no_baskets_no_pairs(spark):
    assert baskets.products_bought_together(sold(spark)).collect() == []


ITEMS = "order_item_id long, order_ts timestamp_ntz, order_status string, status_group string, order_profit_per_order decimal(18,2)"
FEED = (
    "correction_id long, order_item_id long, corrected_at timestamp_ntz, received_at timestamp_ntz, action string, "
    "order_status string, order_item_total decimal(18,2), order_profit_per_order decimal(18,2)"
)


def day(month, number=1):
    return dt.datetime(2024, month, number)


def test_a_month_settles_as_corrections_arrive(spark):
    items = spark.createDataFrame([
        (1, day(1, 5), "COMPLETE", LIVE, Decimal(10)),
        (1, day(1, 5), "COMPLETE", LIVE, Decimal(10)),  # a copy counts like the first
        (2, day(1, 9), "CLOSED", "Incomplete", Decimal(7)),
        (3, day(3, 1), "COMPLETE", LIVE, None),
        (4, None, "COMPLETE", LIVE, Decimal(99)),
    ], ITEMS)
    resent = (3, 2, day(2, 1), day(4, 1), "update", "complete", None, None)
    feed = spark.createDataFrame([
        (1, 1, day(1, 20), day(2, 10), "Update ", None, None, Decimal(4)),
        (2, 1, day(1, 15), day(3, 31), "update", None, None, Decimal(500)),  # late, and outdated by the first
        resent, resent,
        (4, 3, day(3, 2), day(2, 1), "update", None, None, Decimal(1)),  # known before the month of the order ends
        (5, 1, day(3, 3), day(4, 2), "delete", None, None, None),
        (6, 2, day(3, 3), day(3, 3), "refund", None, None, Decimal(0)),  # no such action
    ], FEED)
    rows = restatement.profit_restatement_triangle(items, feed).collect()
    got = sorted((r.order_month.month, r.age_months, r["items"], r.profit, r.change) for r in rows)
    assert got == [
        (1, 0, 2, 20, None), (1, 1, 2, 8, -12), (1, 2, 2, 8, 0), (1, 3, 1, 7, -1),
        (3, 0, 1, 1, None), (3, 1, 1, 1, 0),
    ]


def test_the_last_age_is_the_fully_corrected_month(spark):
    base = data_dir("sf0.001")
    triangle = jobs.profit_restatement_triangle(spark, base)
    last = triangle.groupBy("order_month").agg(F.max_by(F.struct("items", "profit"), "age_months").alias("last")).collect()
    fixed = jobs.apply_item_corrections(spark, base).where(f"order_ts is not null and status_group = '{LIVE}'")
    fixed = fixed.groupBy(F.trunc("order_ts", "month").alias("m")).agg(F.count("*").alias("n"), F.sum("order_profit_per_order").alias("p"))
    want = {r.m: (r.n, r.p) for r in fixed.collect()}
    assert {r.order_month: tuple(r.last) for r in last if r.last["items"]} == want


def test_months_without_any_correction(spark):
    items = spark.createDataFrame([(1, day(2), "COMPLETE", LIVE, Decimal(3))], ITEMS)
    rows = restatement.profit_restatement_triangle(items, spark.createDataFrame([], FEED)).collect()
    assert [(r.age_months, r["items"], r.profit, r.change) for r in rows] == [(0, 1, 3, None)]


def test_profile_of_columns_nobody_expects(spark):
    table = spark.createDataFrame(
        [(1, 1, 1, "a", "a", "  ", 0.0, [1, 2]), (2, 2, 2, "A", "A", "", -0.0, [1, 2]), (2, 2, 1, None, None, "x" * 99, None, None),
         (1, 1, 2, "a", "a", "x" * 99, 1.5, [12])],
        "id long, `id.copy` long, swapped long, t string, `Text 2` string, notes string, f double, l array<int>",
    ).repartition(3)
    got = {r.column_name: tuple(r)[1:] for r in profiling.column_profile(table).collect()}
    assert got == {
        "id": (0, 0, 2, 2, ["id.copy"]),
        "id.copy": (0, 0, 2, 2, ["id"]),
        "swapped": (0, 0, 2, 2, []),  # the same values in other rows
        "t": (1, 0, 2, 2, ["Text 2"]),
        "Text 2": (1, 0, 2, 2, ["t"]),
        "notes": (0, 2, 3, 2, []),
        "f": (1, 0, 2, 2, []),
        "l": (1, 0, 2, 2, []),
    }


def test_look_alikes_are_told_apart(spark):
    table = spark.createDataFrame([(1, 2, 1, 2, 1), (3, 3, 3, 3, 3), (None, None, None, None, None)], "a int, b int, c int, d int, e int")
    assert profiling.same_columns(table, [["a", "b", "c", "d", "e"]]) == [["a", "c", "e"], ["b", "d"]]


def test_profile_of_an_empty_table(spark):
    got = profiling.column_profile(spark.createDataFrame([], "a int, b int, c string")).collect()
    assert sorted(tuple(r) for r in got) == [("a", 0, 0, 0, 0, ["b"]), ("b", 0, 0, 0, 0, ["a"]), ("c", 0, 0, 0, 0, [])]


def sales(spark, units):
    """Items of one product a week from Monday 2024-01-01 on, one list a product."""
    rows = [
        (product, dt.datetime(2024, 1, 1, 12) + dt.timedelta(weeks=week), n, LIVE)
        for product, weeks in units.items() for week, n in enumerate(weeks) if n is not None
    ]
    return spark.createDataFrame(rows, "product_id long, order_ts timestamp_ntz, order_item_quantity int, status_group string")


def forecasts(spark, units):
    return {(r.product_id, r.week): r for r in demand.product_demand_forecast(sales(spark, units)).collect()}


def test_forecasts_of_known_weeks_do_not_see_them(spark):
    noisy = [5, 9, 1, 8, 2, 7, 4, 6] * 4
    plain = forecasts(spark, {1: noisy, 2: [None] * 30 + [3, 4]})
    other = forecasts(spark, {1: noisy[:-8] + [90] * 8, 2: [None] * 31 + [1]})
    first_open = dt.date(2024, 1, 1) + dt.timedelta(weeks=32)
    assert len(plain) == 32
    for key, row in plain.items():
        if key[1] < first_open:
            assert row.forecast_units == other[key].forecast_units
            assert row.actual_units is not None
        else:
            assert row.actual_units is None
    assert plain[1, first_open].forecast_units == pytest.approx(5.25, abs=1.5)
    assert plain[2, dt.date(2024, 1, 1) + dt.timedelta(weeks=24)].forecast_units == 0
    assert other[1, first_open].forecast_units > 50  # later weeks may use all that is known


def test_forecast_beats_repeating_the_last_week(spark):
    base = data_dir("sf0.01")
    rows = jobs.product_demand_forecast(spark, base).where("actual_units is not null").collect()
    weekly = demand.weekly_units(jobs.clean_order_items(spark, base)).collect()
    before = min(r.week for r in rows) - dt.timedelta(7)
    last = {r.product_id: r.units for r in weekly if r.week == before}
    error = sum((r.actual_units - r.forecast_units) ** 2 for r in rows)
    assert error < 0.9 * sum((r.actual_units - last.get(r.product_id, 0)) ** 2 for r in rows)


def curve(spark, *profits):
    table = spark.createDataFrame([(i, p) for i, p in enumerate(profits)] + [(None, Decimal(5)), (99, None)], "customer_id long, customer_profit decimal(38,2)")
    return {r.percent: r for r in comparisons.customer_profit_curve(table).collect()}


def test_profit_curve_with_ties_and_few_customers(spark):
    got = curve(spark, *map(Decimal, ("3.50", "-1", "3.50", "0")))
    assert len(got) == 100
    assert tuple(got[24]) == (24, 0, 0, None, 0)
    assert tuple(got[25]) == (25, 1, Decimal("3.50"), Decimal("3.50"), pytest.approx(3.5 / 6))
    assert (got[50].cumulative_profit, got[99].cumulative_profit) == (7, 7)
    assert tuple(got[100]) == (100, 4, 6, -1, 1)


def test_profit_curve_without_a_total(spark):
    assert [curve(spark, Decimal(2), Decimal(-2))[p].profit_share for p in (10, 50, 100)] == [None] * 3
    assert tuple(curve(spark)[100]) == (100, 0, 0, None, None)


def test_groups_of_the_first_loss_add_up(spark):
    rows = [(1, 5), (1, -1), (1, -2), (1, 9), (2, 4), (2, None), (2, 3), (3, -7), (None, -1)]
    orders = [(c, n, day(1 + n), None if p is None else Decimal(p)) for n, (c, p) in enumerate(rows)]
    table = spark.createDataFrame(orders, "customer_id long, order_id long, order_ts timestamp_ntz, order_profit decimal(38,2)")
    got = {(r.order_seq, r.is_loss): tuple(r)[2:] for r in comparisons.first_loss_comparison(table).collect()}
    assert got == {
        (1, False): (2, 2, 5, 9, 4.5),  # 6 of customer 1 and 3 of customer 2
        (1, True): (1, 0, 0, 0, 0),
        (2, True): (1, 1, 2, 7, 7),
        (2, False): (1, 1, 1, 3, 3),
        (3, False): (1, 0, 0, 0, 0),
    }


def test_who_orders_again_is_at_risk_at_the_next_order(spark):
    rows = jobs.first_loss_comparison(spark, data_dir("sf0.001")).collect()
    at_risk = Counter()
    for r in rows:
        at_risk[r.order_seq] += r.customers
    again = {r.order_seq: r.ordered_again for r in rows if not r.is_loss}
    assert again and all(at_risk[n + 1] == count for n, count in again.items())


def test_cart_counts_only_after_the_view(spark):
    t = dt.datetime(2024, 1, 1, 10)
    minute = dt.timedelta(minutes=1)
    rows = [
        ("a", t, "/x/product/1", 1), ("a", t + minute, "/cart", None), ("a", t + minute, "/x/product/2", 2),
        ("b", t, "/CART?from=mail", None), ("b", t + minute, "/x/product/1", 1), ("b", t + 40 * minute, "/cart", None),
        ("c", t, "/x/product/2", 2), ("c", t + minute, "/cart?x=1", None), ("c", t + 2 * minute, "/x/product/2", 2),
    ]
    rows = [(i, at, ip, url, 200, product) for i, (ip, at, url, product) in enumerate(rows)]
    rows += [(100, t, "d", "/x/product/1", 200, 1), (101, t + minute, "d", "/cart", 404, None)]  # the cart did not open
    rows += [(1000 + i, t + i * minute, "busy", "/cart" if i == 400 else "/x/product/3", 200, None if i == 400 else 3) for i in range(500)]
    rows = rows[::-1] + rows[:4]  # in any order, and some resent
    log = spark.createDataFrame(rows, "log_id long, event_ts timestamp_ntz, ip string, url string, http_status int, product_id long")
    got = {r.product_id: (r.visits, r.cart_visits, r.cart_share) for r in weblog.cart_visits_by_product(log).collect()}
    assert got == {1: (3, 1, 1 / 3), 2: (2, 1, 0.5), 3: (1, 1, 1.0)}
