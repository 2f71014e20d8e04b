"""Streams over made-up landing files: an empty first batch, and a last batch that
is handled twice, as after a stop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marginwatch.operators import losses, weblog
from marginwatch.sources.items import REQUIRED_COLUMNS, read_order_items
from marginwatch.streaming.jobs import IncrementalItemLoad, ItemStream, VisitStream
from marginwatch.streaming.tables import DeltaLog, KeyedLog
from support import data_dir


def requests(spark, *minutes):
    start = dt.datetime(2024, 1, 1)
    rows = [(m, "10.0.0.1", start + dt.timedelta(minutes=m), None, 200) for m in minutes]
    return spark.createDataFrame(
        rows, "log_id long, ip string, event_ts timestamp_ntz, product_id long, http_status int"
    )


def visits(df):
    return sorted((r.ip, r.session_start, r.session_end, r.requests) for r in df.collect())


def test_a_replayed_batch_does_not_bring_a_joined_visit_back(spark, tmp_path):
    job = VisitStream(str(tmp_path / "visits"))
    job.handle(requests(spark), 0)
    job.handle(requests(spark, 0, 10, 50, 60), 1)
    assert len(visits(job.read(spark))) == 2
    for _ in range(2):  # minute 30 joins both visits
        job.handle(requests(spark, 30), 2)
        assert visits(job.read(spark)) == visits(weblog.visit_sessions(requests(spark, 0, 10, 30, 50, 60)))


@pytest.mark.parametrize("kind", [ItemStream, IncrementalItemLoad])
def test_item_streams_start_with_an_empty_batch(spark, tmp_path, kind):
    job = kind(str(tmp_path / "items"))
    raw = read_order_items(spark, data_dir("sf0.001"))
    job.handle(raw.limit(0), 0)
    read = job.read_customer_profit if kind is ItemStream else job.read
    assert read(spark).count() == 0
    for _ in range(2):
        job.handle(raw, 1)
        seen = read(spark).count()
    assert seen == len({r[0] for r in read(spark).select(read(spark).columns[0]).collect()}) > 0


def test_a_keyed_table_merges_only_the_named_columns(spark, tmp_path):
    log = KeyedLog(str(tmp_path / "log"), ["id"])
    schema = "id long, a string, b string"
    log.upsert(spark.createDataFrame([(1, "x", "u"), (1, "x", "u"), (2, "y", "v")], schema), 0)
    log.upsert(spark.createDataFrame([(2, "z", "w")], schema), 1)
    assert sorted(map(tuple, log.current(spark, columns=["b"]).collect())) == [(1, "u"), (2, "w")]


def test_partial_sums_of_one_batch(spark, tmp_path):
    log = DeltaLog(str(tmp_path / "log"), ["id"])
    for batch in (0, 1):
        log.append(spark.createDataFrame([(7, batch)], "id long, total long"), batch)
    assert [tuple(row) for row in log.read(spark, 1).collect()] == [(7, 1)]


def test_losses_of_a_batch_are_merged_once(spark, tmp_path, monkeypatch):
    """The anchors use them twice, so they are kept."""
    kept, anchors = [], losses.loss_anchors
    monkeypatch.setattr(losses, "loss_anchors", lambda lost: kept.append(lost.is_cached) or anchors(lost))
    ItemStream(str(tmp_path / "items")).handle(read_order_items(spark, data_dir("sf0.001")).limit(20), 0)
    assert kept == [True]


def losing_items(spark, customer, first, last):
    """Made-up export rows: one item for each order from ``first`` up to ``last``, all at a loss."""
    given = {"order_item_id": "id", "order_id": "id", "customer_id": f"{customer}L", "order_status": "'COMPLETE'",
             "order_date_dateorders": "'1/2/2024 10:00'", "shipping_date_dateorders": "'1/3/2024 10:00'"}
    for column in ("order_item_discount", "order_item_total", "order_profit_per_order", "sales"):
        given[column] = "cast(-1 as decimal(18,2))"
    more = ["order_item_id", "order_item_quantity", "order_item_product_price", "order_item_profit_ratio", "product_name"]
    columns = [f"{given.get(c, 'cast(null as string)')} as {c}" for c in [*REQUIRED_COLUMNS, *more]]
    return spark.range(first, last).selectExpr(*columns)


def test_orders_of_one_large_customer_are_merged_by_many_tasks(spark, tmp_path, monkeypatch):
    parts, anchors = [], losses.loss_anchors

    def watched(lost):
        parts.append(lost.select(F.spark_partition_id()).distinct().count())
        return anchors(lost)

    monkeypatch.setattr(losses, "loss_anchors", watched)
    job = ItemStream(str(tmp_path / "items"))
    # As with tables too large to broadcast, and without joining small partitions.
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        job.handle(losing_items(spark, 7, 0, 400), 0)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert parts == [int(spark.conf.get("spark.sql.shuffle.partitions"))]
    assert [(r.customer_id, r.losses) for r in job.read_loss_anchors(spark).collect()] == [(7, 400)]


def test_a_batch_stores_anchors_of_its_own_customers_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("marginwatch.streaming.jobs.CUSTOMER_GROUPS", 1)  # all customers share it
    job = ItemStream(str(tmp_path / "items"))
    job.handle(losing_items(spark, 7, 0, 3).union(losing_items(spark, 8, 3, 5)), 0)
    job.handle(losing_items(spark, 8, 5, 6), 1)
    stored = spark.read.parquet(job.anchors.path).select("_batch", "customer_id", "losses").collect()
    assert sorted(map(tuple, stored)) == [(0, 7, 3), (0, 8, 2), (1, 8, 3)]
