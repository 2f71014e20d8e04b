"""Small made-up exports whose results were worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marginwatch.operators import losses, quality, rollup
from marginwatch.operators.sequence import ordered_scan
from marginwatch.sources.sinks import read_table, save_table

LARGE = 2**53
LAST_DAY = dt.datetime(9999, 12, 31, 23, 59)


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


ITEM_TYPES = {
    "order_id": "long", "order_ts": "timestamp_ntz", "customer_id": "long", "delivery_status": "string",
    "order_item_sales": "decimal(18,2)", "order_item_discount": "decimal(18,2)", "order_item_total": "decimal(18,2)",
    "order_cost": "decimal(10,2)", "order_profit_per_order": "decimal(18,2)", "customer_city": "string",
    "customer_state": "string", "customer_country": "string", "customer_segment": "string", "seller_market": "string",
    "order_city": "string", "order_state": "string", "order_country": "string", "order_region": "string",
    "payment_type": "string", "shipment_days_actual": "int", "shipment_days_scheduled": "int",
    "shipping_ts": "timestamp_ntz", "status_group": "string",
}


def items(spark, *rows):
    """Live items with the given fields; the others are NULL."""
    filled = [tuple(({"status_group": "Complete or Expecting"} | row).get(c) for c in ITEM_TYPES) for row in rows]
    return spark.createDataFrame(filled, ", ".join(f"{c} {t}" for c, t in ITEM_TYPES.items()))


def test_rollup_joins_spellings_and_splits_on_any_key(spark):
    one = {"order_id": 1, "customer_id": 7, "order_ts": at(1)}
    got = rollup.order_rollup(items(
        spark,
        one | {"order_city": "Lyon", "order_profit_per_order": Decimal("2.50")},
        one | {"order_city": "LYON ", "order_profit_per_order": Decimal("-4.00")},
        one | {"order_city": "Lyon", "order_profit_per_order": Decimal("1.00"), "shipping_ts": at(3)},
        one | {"order_city": "Lyon", "order_profit_per_order": Decimal("9.00"), "status_group": "Incomplete"},
        {"order_id": None, "customer_id": None, "order_profit_per_order": None},
        {"order_id": None, "customer_id": None, "order_profit_per_order": Decimal("3.00")},
    ))
    found = sorted(((r.order_id, r.shipping_ts, r.order_profit) for r in got.collect()), key=str)
    assert found == sorted([
        (1, None, Decimal("-1.50")),  # two spellings of one city
        (1, at(3), Decimal("1.00")),  # shipped by itself
        (None, None, Decimal("3.00")),  # NULL keys form one group
    ], key=str)


def orders(spark, *rows):
    kinds = "customer_id long, order_id long, order_ts timestamp_ntz, order_profit decimal(18,2)"
    return spark.createDataFrame([(c, o, t, None if p is None else Decimal(p)) for c, o, t, p in rows], kinds)


def test_loss_ranks_keep_large_ids_and_late_dates(spark):
    got = losses.rank_losses(orders(
        spark,
        (LARGE, 1, at(1), -1), (LARGE + 1, LARGE + 1, at(1), -1), (LARGE + 1, 3, LAST_DAY, -2),
        (LARGE + 1, 4, at(2), 5), (5, None, at(1), -1),
    ).coalesce(1))
    ranks = {(r.customer_id, r.order_id): r.loss_rank for r in got.collect()}
    assert ranks == {(LARGE, 1): 1, (LARGE + 1, LARGE + 1): 1, (LARGE + 1, 3): 2, (5, None): 1}


def test_orders_around_the_second_loss(spark):
    table = orders(spark, (1, 1, at(1), 10), (1, 2, at(2), -1), (1, 3, at(3), 4), (1, 4, at(4), -2), (1, 5, at(4), 7),
                   (1, 6, at(9), -3), (2, 7, at(1), -5))
    from_second = losses.orders_from_loss(table).where("k = 2").collect()
    before_second = losses.orders_before_loss(table).where("k = 2").collect()
    assert sorted(r.order_id for r in from_second) == [4, 5, 6]  # an order of the same minute counts as after
    assert sorted(r.order_id for r in before_second) == [1, 2, 3]


def test_duplicates_are_exact_on_large_ids(spark):
    keys = "customer_id long, customer_lname string"
    rows = [(1, LARGE, "A"), (2, LARGE + 1, "A"), (3, LARGE + 1, "A"), (4, None, "A"), (5, None, "A"), (6, LARGE, "a")]
    raw = spark.createDataFrame(rows, f"order_item_id long, {keys}").coalesce(1)
    got = quality.duplicate_report(raw, ["customer_id", "customer_lname"]).collect()
    assert sorted((r.order_item_id, r.duplicate_rank) for r in got) == [(3, 2), (5, 2)]


def test_scan_keeps_types_and_spans_chunks(spark):
    rows = [(1, i, LAST_DAY if i == 59 else at(1, i % 24), LARGE + i if i % 3 else None) for i in range(60)]
    table = spark.createDataFrame(rows, "g long, n long, ts timestamp_ntz, v long")
    got = ordered_scan(table, ["g"], [F.col("n")], sums=["n"], lags=["ts", "v"], partitions=7).orderBy("n").collect()
    total = 0
    for i, r in enumerate(got):
        total += i
        before = rows[i - 1] if i else (None,) * 4
        assert (r.seq, r.run_n, r.prev_ts, r.prev_v) == (i + 1, total, before[2], before[3])


def test_a_failed_write_leaves_the_stored_table(spark, tmp_path):
    path = str(tmp_path / "table")
    save_table(spark.range(5), path)
    broken = spark.range(5).select(F.when(F.col("id") > 3, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        save_table(broken, path)
    assert read_table(spark, path).count() == 5
    save_table(spark.range(7), path)
    assert read_table(spark, path).count() == 7
