"""Customer profitability around loss-making orders.

Terms: a *loss* is an order row with ``order_profit < 0`` (zero is not a
loss). *Anchor k* is the ``order_ts`` of a customer's k-th loss by ascending
time, NULL times first. *Before* means ``order_ts < anchor``; *from* means
``order_ts >= anchor``, so orders tied with the anchor count as from. A
*trail* is the first nine from-rows.

Plan shape, chosen for a customer that may hold a third of all orders:

* Anchors need only the first three losses per customer: ``row_number() <=
  3`` lets Spark cut every customer to three rows on the map side before the
  shuffle (a partial ``WindowGroupLimit``), so even the hottest customer
  sends three rows per task.
* Before/from totals attach the anchors to order rows with the salted
  :func:`~marginwatch.operators.skew.attach_by_key` and then aggregate with
  conditional sums, which Spark pre-aggregates on the map side.
* Full per-customer sequences (all loss ranks, running totals, runs of
  consecutive losses) use the range-split
  :func:`~marginwatch.operators.sequence.ordered_scan`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginwatch.functions.money import MONEY, cents, from_cents
from marginwatch.functions.text import ordinal_label
from marginwatch.operators.sequence import ordered_scan
from marginwatch.operators.skew import attach_by_key
from marginwatch.sources.sinks import stage

PROFITABLE = "Profitable"
UNPROFITABLE = "Unprofitable"
PROFILE_TYPE = "decimal(18,2)"
TRAIL_COUNT_TYPE = "decimal(10,2)"
ANCHOR_KS = (1, 2, 3)
TRAIL_LENGTH = 9

ORDER_COLS = ["customer_id", "order_id", "order_ts", "order_profit"]


def time_order():
    """Sort order within a customer: time, then order id, then profit, NULLs first."""
    return [
        F.col("order_ts").asc_nulls_first(),
        F.col("order_id").asc_nulls_first(),
        F.col("order_profit").asc_nulls_first(),
    ]


def _orders(rollup: DataFrame) -> DataFrame:
    return rollup.select(*ORDER_COLS)


def profit_category(profit) -> F.Column:
    """'Profitable' for profit >= 0 (break-even included), else 'Unprofitable'
    (a NULL profit included)."""
    return F.when(profit >= 0, F.lit(PROFITABLE)).otherwise(F.lit(UNPROFITABLE))


def customer_profit(rollup: DataFrame) -> DataFrame:
    """Lifetime profit per customer (NULL customer is one group) and category."""
    return (
        rollup.groupBy("customer_id")
        .agg(F.sum("order_profit").cast(MONEY).alias("customer_profit"))
        .withColumn("profit_category", profit_category(F.col("customer_profit")))
    )


def unprofitable_customers(rollup: DataFrame) -> DataFrame:
    return (
        customer_profit(rollup)
        .where(F.col("profit_category") == UNPROFITABLE)
        .select("customer_id", "customer_profit")
    )


def loss_orders(rollup: DataFrame) -> DataFrame:
    """Order rows that lose money."""
    return _orders(rollup).where(F.col("order_profit") < 0)


def rank_losses(rollup: DataFrame) -> DataFrame:
    """Every loss row numbered within its customer by time (NULL customer is
    one group); computed with the skew-safe ordered scan."""
    ranked = ordered_scan(loss_orders(rollup), ["customer_id"], time_order())
    return ranked.select(*ORDER_COLS, F.col("seq").alias("loss_rank"))


def first_losses(rollup: DataFrame, n: int = max(ANCHOR_KS)) -> DataFrame:
    """The first ``n`` losses of each non-NULL customer with their rank.

    The ``rank <= n`` filter over ``row_number`` becomes a partial per-group
    limit before the shuffle, so no customer sends more than ``n`` rows per
    task."""
    w = Window.partitionBy("customer_id").orderBy(*time_order())
    return (
        loss_orders(rollup)
        .where(F.col("customer_id").isNotNull())
        .withColumn("loss_rank", F.row_number().over(w))
        .where(F.col("loss_rank") <= n)
    )


def loss_anchors(rollup: DataFrame, ks=ANCHOR_KS) -> DataFrame:
    """One row per customer with a loss: anchor_k times and the loss count."""
    top = first_losses(rollup, max(ks))
    spread = top.groupBy("customer_id").agg(
        *[F.max(F.when(F.col("loss_rank") == k, F.col("order_ts"))).alias(f"anchor_{k}") for k in ks]
    )
    counts = (
        loss_orders(rollup)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("losses"))
    )
    return counts.join(spread, "customer_id", "left").select(
        "customer_id", *[f"anchor_{k}" for k in ks], "losses"
    )


def anchors_long(anchors: DataFrame, ks=ANCHOR_KS) -> DataFrame:
    """(customer_id, k, anchor) for every non-NULL anchor."""
    pairs = ", ".join(f"{k}, anchor_{k}" for k in ks)
    return anchors.selectExpr(
        "customer_id", f"stack({len(ks)}, {pairs}) as (k, anchor)"
    ).where(F.col("anchor").isNotNull()).withColumn("k", F.col("k").cast("int"))


def customer_loss_profile(rollup: DataFrame, ks=ANCHOR_KS, out_type: str = PROFILE_TYPE) -> DataFrame:
    """Lifetime profit and category plus, for k = 1..3, profit before and
    from the k-th loss and the number of orders from it.

    All nine metrics are NULL when anchor 1 is NULL (a NULL-timed first
    loss), for the NULL customer and when the customer has fewer than k
    losses; an empty side is NULL, not 0.
    """
    anchors = loss_anchors(rollup, ks).drop("losses")
    rows = attach_by_key(
        _orders(rollup), anchors, ["customer_id"], "left",
        salt_cols=["order_id", "order_ts", "order_profit"],
    )
    gate = F.col("anchor_1").isNotNull()
    ts, profit = F.col("order_ts"), F.col("order_profit")
    aggs = [F.sum(profit).cast(MONEY).alias("customer_profit")]
    for k in ks:
        a = F.col(f"anchor_{k}")
        before = gate & (ts < a)
        after = gate & (ts >= a)
        aggs += [
            F.sum(F.when(before, profit)).cast(out_type).alias(f"profit_before_{k}"),
            F.sum(F.when(after, profit)).cast(out_type).alias(f"profit_from_{k}"),
            F.sum(F.when(after, F.col("order_id").isNotNull().cast("int"))).cast(out_type).alias(f"orders_from_{k}"),
        ]
    out = rows.groupBy("customer_id").agg(*aggs)
    cols = ["customer_id", "customer_profit", "profit_category"]
    for k in ks:
        cols += [f"profit_before_{k}", f"profit_from_{k}", f"orders_from_{k}"]
    return out.withColumn("profit_category", profit_category(F.col("customer_profit"))).select(*cols)


def _sides(rollup: DataFrame, anchors: DataFrame | None = None) -> DataFrame:
    """Order rows of non-NULL customers paired with each non-NULL anchor k."""
    if anchors is None:
        anchors = loss_anchors(rollup)
    return attach_by_key(
        _orders(rollup).where(F.col("customer_id").isNotNull()),
        anchors_long(anchors),
        ["customer_id"],
        "inner",
        salt_cols=["order_id", "order_ts", "order_profit"],
    )


def orders_from_loss(rollup: DataFrame) -> DataFrame:
    """Orders at or after each customer's k-th loss with from-side totals.

    The paired rows feed the totals, the hot-key count and the salted join;
    they are staged once so that the pairing is not rebuilt for each.
    """
    rows = stage(_sides(rollup).where(F.col("order_ts") >= F.col("anchor")), "from-orders")
    totals = rows.groupBy("customer_id", "k").agg(
        F.sum("order_profit").cast(MONEY).alias("profit_from"),
        F.count("order_id").alias("orders_from"),
    )
    out = attach_by_key(rows, totals, ["customer_id", "k"], "left",
                        salt_cols=["order_id", "order_ts", "order_profit"])
    return out.select("k", *ORDER_COLS, "profit_from", "orders_from")


def orders_before_loss(rollup: DataFrame) -> DataFrame:
    """Orders strictly before each customer's k-th loss with the before total
    (paired rows staged once, as in :func:`orders_from_loss`)."""
    rows = stage(_sides(rollup).where(F.col("order_ts") < F.col("anchor")), "before-orders")
    totals = rows.groupBy("customer_id", "k").agg(
        F.sum("order_profit").cast(MONEY).alias("profit_before")
    )
    out = attach_by_key(rows, totals, ["customer_id", "k"], "left",
                        salt_cols=["order_id", "order_ts", "order_profit"])
    return out.select("k", *ORDER_COLS, "profit_before")


def loss_anchor_summary(rollup: DataFrame) -> DataFrame:
    """Long form: per customer and k, profit before and from anchor k and the
    number of orders from it (totals, not averages; no anchor-1 gating)."""
    rows = _sides(rollup)
    ts, a, profit = F.col("order_ts"), F.col("anchor"), F.col("order_profit")
    return rows.groupBy("customer_id", "k").agg(
        F.sum(F.when(ts < a, profit)).cast(MONEY).alias("profit_before"),
        F.sum(F.when(ts >= a, profit)).cast(MONEY).alias("profit_from"),
        F.count(F.when(ts >= a, F.col("order_id"))).alias("orders_from"),
    )


def loss_trail(rollup: DataFrame, k: int, n: int = TRAIL_LENGTH, anchors: DataFrame | None = None) -> DataFrame:
    """The first ``n`` orders from each customer's k-th loss, labelled, with
    profit and order count over *all* from-rows (also those past ``n``)."""
    if anchors is None:
        anchors = loss_anchors(rollup)
    anchor = anchors.select("customer_id", F.col(f"anchor_{k}").alias("anchor")).where(
        F.col("anchor").isNotNull()
    )
    rows = attach_by_key(
        _orders(rollup).where(F.col("customer_id").isNotNull()), anchor, ["customer_id"], "inner",
        salt_cols=["order_id", "order_ts", "order_profit"],
    ).where(F.col("order_ts") >= F.col("anchor"))
    rows = stage(rows, "trail-orders")  # read by the totals and by the first orders
    totals = rows.groupBy("customer_id").agg(
        F.sum("order_profit").cast(MONEY).alias("profit_from"),
        F.count("order_id").cast(TRAIL_COUNT_TYPE).alias("orders_from"),
    )
    w = Window.partitionBy("customer_id").orderBy(*time_order())
    head = rows.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    return head.join(totals, "customer_id").select(
        *ORDER_COLS,
        "profit_from",
        F.col("position").cast("int").alias("position"),
        ordinal_label(F.col("position"), k, n).alias("position_label"),
        "orders_from",
    )


def history_scan(rollup: DataFrame) -> DataFrame:
    """Orders of non-NULL customers in time order with position, running
    profit (cents) and running number of losses."""
    orders = _orders(rollup).where(F.col("customer_id").isNotNull()).withColumns(
        {
            "_profit_cents": cents("order_profit"),
            "_loss": (F.col("order_profit") < 0).cast("bigint"),
        }
    )
    return ordered_scan(orders, ["customer_id"], time_order(), sums=["_profit_cents", "_loss"])


def customer_order_history(rollup: DataFrame) -> DataFrame:
    """Each customer's orders in time order with a running profit total."""
    scanned = history_scan(rollup)
    return scanned.select(
        "customer_id",
        F.col("seq").alias("order_seq"),
        "order_id",
        "order_ts",
        "order_profit",
        from_cents("run__profit_cents").alias("running_profit"),
        F.coalesce(F.col("order_profit") < 0, F.lit(False)).alias("is_loss"),
    )


def loss_streaks(rollup: DataFrame) -> DataFrame:
    """Longest run of consecutive losses, number of runs and losses per
    customer. Consecutive losses share ``position - losses so far``, so each
    run is a group of a two-level aggregation (gaps and islands)."""
    scanned = history_scan(rollup).where(F.col("order_profit") < 0)
    islands = scanned.withColumn("_island", F.col("seq") - F.col("run__loss"))
    runs = islands.groupBy("customer_id", "_island").agg(F.count(F.lit(1)).alias("_len"))
    return runs.groupBy("customer_id").agg(
        F.max("_len").alias("longest_run"),
        F.count(F.lit(1)).alias("runs"),
        F.sum("_len").alias("losses"),
    )


def loss_profile_all_ranks(rollup: DataFrame) -> DataFrame:
    """Profit before and from *every* loss of each customer.

    Orders are first reduced to one row per (customer, time); a skew-safe
    ordered scan gives running sums over time, so the before-side of a time
    is the running sum minus its own row, and the from-side is the customer
    total minus the before-side.
    """
    orders = _orders(rollup).where(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())
    per_ts = orders.groupBy("customer_id", "order_ts").agg(
        F.coalesce(F.sum(cents("order_profit")), F.lit(0)).alias("_p"),
        F.count("order_profit").alias("_pn"),
        F.count("order_id").alias("_oc"),
    )
    scanned = ordered_scan(per_ts, ["customer_id"], [F.col("order_ts").asc()], sums=["_p", "_pn", "_oc"],
                           spread_ties=False)
    totals = per_ts.groupBy("customer_id").agg(
        F.sum("_p").alias("_tp"), F.sum("_pn").alias("_tpn"), F.sum("_oc").alias("_toc")
    )
    stats = attach_by_key(scanned, totals, ["customer_id"], "inner", salt_cols=["order_ts"]).select(
        "customer_id",
        "order_ts",
        (F.col("run__p") - F.col("_p")).alias("_bp"),
        (F.col("run__pn") - F.col("_pn")).alias("_bpn"),
        (F.col("run__oc") - F.col("_oc")).alias("_boc"),
        "_tp",
        "_tpn",
        "_toc",
    )
    ranks = rank_losses(rollup).where(
        F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull()
    ).select("customer_id", F.col("loss_rank").alias("k"), "order_ts")
    joined = attach_by_key(ranks, stats, ["customer_id", "order_ts"], "inner", salt_cols=["k"])
    from_pn = F.col("_tpn") - F.col("_bpn")
    return joined.select(
        "customer_id",
        "k",
        F.col("order_ts").alias("anchor"),
        F.when(F.col("_bpn") > 0, from_cents("_bp")).alias("profit_before"),
        F.when(from_pn > 0, from_cents(F.col("_tp") - F.col("_bp"))).alias("profit_from"),
        (F.col("_toc") - F.col("_boc")).alias("orders_from"),
    )


def profit_recovery_time(rollup: DataFrame) -> DataFrame:
    """Per customer with a loss: the first loss-making order, and the first
    later order at which the running profit from that loss (the loss
    included) is zero or more again, with the orders and days it took.
    Customers who never earn the loss back get NULL recovery columns.

    The running profit comes from the ordered scan of
    :func:`history_scan`; the first loss is the row where the running loss
    count reaches one. Its base (the running profit before it) is attached to
    the customer's orders through the salted join, so a customer with a
    third of all orders is still spread over many tasks.
    """
    scanned = history_scan(rollup)
    first = scanned.where((F.col("_loss") == 1) & (F.col("run__loss") == 1)).select(
        "customer_id",
        F.col("seq").alias("_first_seq"),
        F.col("order_ts").alias("first_loss_ts"),
        F.col("order_profit").cast(MONEY).alias("first_loss_profit"),
        (F.coalesce(F.col("run__profit_cents"), F.lit(0)) - F.col("_profit_cents")).alias("_base"),
    )
    later = attach_by_key(
        scanned.select("customer_id", "seq", "order_ts", "run__profit_cents"),
        first.select("customer_id", "_first_seq", "_base"),
        ["customer_id"], "inner", salt_cols=["seq"],
    ).where((F.col("seq") > F.col("_first_seq")) & (F.col("run__profit_cents") - F.col("_base") >= 0))
    recovered = later.groupBy("customer_id").agg(
        F.min("seq").alias("_rec_seq"), F.min_by("order_ts", "seq").alias("recovered_ts")
    )
    return first.join(recovered, "customer_id", "left").select(
        "customer_id",
        "first_loss_ts",
        "first_loss_profit",
        "recovered_ts",
        (F.col("_rec_seq") - F.col("_first_seq")).alias("orders_to_recover"),
        (F.timestamp_diff("MICROSECOND", F.col("first_loss_ts"), F.col("recovered_ts")).cast("double")
         / F.lit(86_400_000_000.0)).alias("days_to_recover"),
    )
