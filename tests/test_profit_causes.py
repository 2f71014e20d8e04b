"""Small made-up tables for cohorts, capped discounts, yearly changes, repeats and
unusual margins."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marginwatch.operators import deduplication, profit_causes, quality
from marginwatch.operators.cleaning import clean_items, with_date_validity
from marginwatch.sources.items import read_order_items
from support import data_dir

LIVE = "Complete or Expecting"


def day(text):
    return dt.datetime.fromisoformat(text)


def test_cohorts_go_on_without_orders(spark):
    orders = [
        (1, day("2020-01-31 23:59"), Decimal("5")),
        (1, day("2020-02-01 00:00"), Decimal("-7")),
        (1, day("2020-02-02 00:00"), Decimal("-1")),
        (2, day("2020-01-05 00:00"), None),
        (3, day("2020-04-01 00:00"), Decimal("-2")),
        (None, day("2020-09-01 00:00"), Decimal("9")),
        (4, None, Decimal("9")),
    ]
    table = spark.createDataFrame(orders, "customer_id long, order_ts timestamp_ntz, order_profit decimal(38,2)")
    got = {(r[0].month, r[1]): tuple(r[2:]) for r in profit_causes.acquisition_cohorts(table).collect()}
    assert got == {
        (1, 0): (2, 2, 0, Decimal(5)),
        (1, 1): (2, 1, 1, Decimal(-3)),
        (1, 2): (2, 0, 1, Decimal(-3)),
        (1, 3): (2, 0, 1, Decimal(-3)),
        (4, 0): (1, 1, 1, Decimal(-2)),
    }
    assert profit_causes.acquisition_cohorts(table.limit(0)).collect() == []


SOLD = (
    "order_ts timestamp_ntz, product_id long, order_item_quantity int, order_item_sales decimal(18,2), "
    "order_item_total decimal(18,2), order_profit_per_order decimal(18,2), status_group string"
)


def test_each_cause_of_a_change_in_turn(spark):
    old, new = day("2020-02-29 10:00"), day("2021-02-01 10:00")
    rows = [
        (old, 1, 2, 20, 18, 6, LIVE),  # a unit: price 10, discount 1, cost 6
        (new, 1, 3, 36, 30, 9, LIVE),  # a unit: price 12, discount 2, cost 7
        (old, 2, 1, 9, 9, 4, LIVE),  # no longer sold
        (new, 3, 1, 9, 9, 5, LIVE),  # new in the range
        (new, 1, 0, 9, 9, 100, LIVE),
        (new, 1, 1, 9, 9, 100, "Incomplete"),
        (day("2021-03-01 10:00"), 1, 1, 9, 9, 1, LIVE),  # nothing to compare with
    ]
    rows = [(*r[:3], *map(Decimal, r[3:6]), r[6]) for r in rows]
    table = spark.createDataFrame(rows, SOLD)
    (row,) = profit_causes.profit_change_bridge(table).collect()
    assert row.month == dt.date(2021, 2, 1)
    assert [float(x) for x in row[1:]] == pytest.approx([10, 6 + 5, 9 + 5, 15 + 5, 12 + 5, 9 + 5])
    assert profit_causes.profit_change_bridge(table.limit(0)).collect() == []


def test_lower_caps_never_lose_more(spark):
    clean = clean_items(read_order_items(spark, data_dir("sf0.001")))
    rows = profit_causes.discount_cap_scenarios(clean).collect()
    rows.sort(key=lambda r: (r.max_rate is None, r.max_rate))
    assert len(rows) == 6
    for low, high in zip(rows, rows[1:]):
        assert low.loss_orders <= high.loss_orders and low.total_profit >= high.total_profit
    none = profit_causes.discount_cap_scenarios(clean.limit(0)).collect()
    assert len(none) == 6 and {tuple(r[1:]) for r in none} == {(0, 0, Decimal(0))}


def test_repeated_exports_count_once(spark):
    raw = with_date_validity(read_order_items(spark, data_dir("sf0.001"))).where("_dates_ok").drop("_dates_ok")
    first = raw.agg(F.min("order_item_id")).first()[0]
    one = raw.where(F.col("order_item_id") == first).dropDuplicates(["order_item_id"])
    again = one.withColumn("order_item_id", F.lit(-5).cast("long"))
    respelt = one.withColumns({"order_item_id": F.lit(-4).cast("long"), "order_status": F.concat("order_status", F.lit(" "))})
    items, dropped = deduplication.deduplicated_items(one.union(one).union(again).union(respelt))
    assert {(r.order_item_id, r.exported_rows, r.exported_ids) for r in items.collect()} == {(-5, 3, 2), (-4, 1, 1)}
    assert [tuple(r) for r in dropped.collect()] == [(first, -5)]
    items, dropped = deduplication.deduplicated_items(one.limit(0))
    assert items.collect() == dropped.collect() == []


def test_margins_at_the_limit_are_usual(spark):
    ratios = {1: ["0.1", "0.2", "0.3", "0.4", "0.6", "0.7", "-0.2"], 2: ["0.1", "0.1", "9"], 3: ["0.1"] * 8 + ["0.100001"]}
    rows = [(10 * p + i, p, Decimal(r), None, LIVE) for p, values in ratios.items() for i, r in enumerate(values)]
    rows += [rows[-1], (99, None, Decimal(5), None, LIVE), (98, 3, None, None, LIVE), (97, 3, Decimal(5), None, "Incomplete")]
    schema = "order_item_id long, product_id long, order_item_profit_ratio decimal(9,6), order_profit_per_order decimal(18,2), status_group string"
    got = quality.unusual_margin_items(spark.createDataFrame(rows, schema)).collect()
    # Of product 1 the quartiles are 0.1 and 0.6, so -0.2 is usual; product 2 has too few items.
    assert [(r.order_item_id, r.low_limit, r.high_limit) for r in got] == [(38, Decimal("0.1"), Decimal("0.1"))]
