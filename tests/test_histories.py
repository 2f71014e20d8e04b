"""Hand-worked customer histories: ties, NULLs, zero profit, long trails."""

import datetime as dt
from decimal import Decimal

import pytest

from marginwatch.operators import losses


def day(n):
    return dt.datetime(2018, 1, n) if n is not None else None


# Made-up order histories: (customer, order, day, profit).
HISTORY = (
    [(1, 101, 1, 100), (1, 102, 2, -30), (1, 103, 3, 20), (1, 104, 4, -50), (1, 105, 5, 10),
     (1, 106, 6, -5), (1, 107, 7, -1)]
    + [(2, 201, 1, 40), (2, 202, 2, 0)]
    + [(3, 301, 1, -25), (3, 302, 2, 25)]
    + [(4, 401, 1, 10), (4, 402, 2, 5), (4, 403, 2, -20), (4, 404, 2, -7)]
    + [(5, 501, 1, -10)] + [(5, 500 + d, d, 2) for d in range(2, 12)]
    + [(6, 601, None, -5), (6, 602, 1, 8), (6, 603, 2, -4)]
    + [(7, 701, 1, None)]
    + [(8, None, 1, -3), (8, 802, 2, 4)]
    + [(None, 901, 1, -9)]
)


@pytest.fixture(scope="module")
def orders(spark):
    rows = [(c, o, day(d), None if p is None else Decimal(p)) for c, o, d, p in HISTORY]
    return spark.createDataFrame(
        rows, "customer_id bigint, order_id bigint, order_ts timestamp_ntz, order_profit decimal(38,2)"
    )


def _d(v):
    return None if v is None else Decimal(v)


PROFILE = {
    1: (44, "Profitable", (100, -56, 6), (90, -46, 4), (50, -6, 2)),
    2: (40, "Profitable", None, None, None),
    3: (0, "Profitable", (None, 0, 2), None, None),
    4: (-12, "Unprofitable", (10, -22, 3), (10, -22, 3), None),
    5: (10, "Profitable", (None, 10, 11), None, None),
    6: (-1, "Unprofitable", None, None, None),
    7: (None, "Unprofitable", None, None, None),
    8: (1, "Profitable", (None, 1, 1), None, None),
    None: (-9, "Unprofitable", None, None, None),
}


def test_customer_loss_profile(orders):
    got = {r.customer_id: r for r in losses.customer_loss_profile(orders).collect()}
    assert set(got) == set(PROFILE)
    for cust, (profit, category, *ks) in PROFILE.items():
        row = got[cust]
        assert row.customer_profit == _d(profit), cust
        assert row.profit_category == category, cust
        for k, triple in enumerate(ks, start=1):
            want = (None, None, None) if triple is None else tuple(_d(v) for v in triple)
            have = (row[f"profit_before_{k}"], row[f"profit_from_{k}"], row[f"orders_from_{k}"])
            assert have == want, (cust, k)


TRAILS = {
    1: {1: ([102, 103, 104, 105, 106, 107], -56, 6), 3: ([301, 302], 0, 2), 4: ([402, 403, 404], -22, 3),
        5: ([501] + list(range(502, 510)), 10, 11), 8: ([None, 802], 1, 1)},
    2: {1: ([104, 105, 106, 107], -46, 4), 4: ([402, 403, 404], -22, 3), 6: ([603], -4, 1)},
    3: {1: ([106, 107], -6, 2)},
}


@pytest.mark.parametrize("k", [1, 2, 3])
def test_loss_trails(orders, k):
    rows = losses.loss_trail(orders, k).collect()
    got = {}
    for r in rows:
        got.setdefault(r.customer_id, []).append(r)
    assert set(got) == set(TRAILS[k])
    for cust, (ids, profit_from, orders_from) in TRAILS[k].items():
        trail = sorted(got[cust], key=lambda r: r.position)
        assert [r.order_id for r in trail] == ids
        assert [r.position for r in trail] == list(range(1, len(ids) + 1))
        assert all(r.profit_from == Decimal(profit_from) for r in trail)
        assert all(r.orders_from == Decimal(orders_from) for r in trail)
    labels = {r.position: r.position_label for r in rows}
    assert labels[1] == {1: "1st", 2: "2nd", 3: "3rd"}[k] + " Negative Order"
    if k == 1:
        assert labels[2] == "1st Order After" and labels[9] == "8th Order After"
        assert [r for r in got[4] if r.position == 1][0].order_profit == Decimal(5)


def test_loss_anchors_and_ranks(orders):
    anchors = {r.customer_id: r for r in losses.loss_anchors(orders).collect()}
    assert anchors[1].losses == 4 and anchors[1].anchor_3 == day(6)
    assert anchors[4].anchor_1 == anchors[4].anchor_2 == day(2) and anchors[4].anchor_3 is None
    assert anchors[6].anchor_1 is None and anchors[6].anchor_2 == day(2)
    assert None not in anchors and 2 not in anchors
    ranks = losses.rank_losses(orders).collect()
    assert sorted(r.loss_rank for r in ranks if r.customer_id == 1) == [1, 2, 3, 4]
    assert [r.order_id for r in ranks if r.customer_id == 6 and r.loss_rank == 1] == [601]
    assert [r.loss_rank for r in ranks if r.customer_id is None] == [1]


def test_before_plus_from_is_lifetime(orders):
    for r in losses.customer_loss_profile(orders).collect():
        if r.profit_from_1 is not None and r.customer_id not in (6, 7):
            assert (r.profit_before_1 or 0) + r.profit_from_1 == r.customer_profit
        counts = [r.orders_from_1, r.orders_from_2, r.orders_from_3]
        known = [c for c in counts if c is not None]
        assert known == sorted(known, reverse=True)


def test_history_and_streaks(orders):
    hist = [r for r in losses.customer_order_history(orders).collect() if r.customer_id == 1]
    hist.sort(key=lambda r: r.order_seq)
    assert [r.running_profit for r in hist] == [Decimal(x) for x in (100, 70, 90, 40, 50, 45, 44)]
    streaks = {r.customer_id: r for r in losses.loss_streaks(orders).collect()}
    assert (streaks[1].longest_run, streaks[1].runs, streaks[1].losses) == (2, 3, 4)
    assert (streaks[4].longest_run, streaks[4].runs) == (2, 1)
    running = [r.running_profit for r in losses.customer_order_history(orders).collect() if r.customer_id == 7]
    assert running == [None]


def test_profile_plan_has_no_python_and_one_row_per_customer(orders):
    prof = losses.customer_loss_profile(orders)
    plan = prof._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert prof.count() == prof.select("customer_id").distinct().count()
