"""Request-log jobs on small made-up logs."""

import datetime as dt

import pytest

from marginwatch.operators import weblog

SCHEMA = ("log_id bigint, event_ts timestamp_ntz, received_ts timestamp_ntz, ip string, url string, "
          "http_status int, user_agent string, product_id bigint, product_name string, "
          "category_name string, department_name string")


def m(minutes, seconds=0):
    return dt.datetime(2018, 1, 1, 0, 0) + dt.timedelta(minutes=minutes, seconds=seconds)


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        (1, m(0), m(0), "10.0.0.1", "/department/a/category/b/product/c?x=1", 200, "ua", 7, "p", "b", "a"),
        (1, m(0), m(0), "10.0.0.1", "/department/a/category/b/product/c?x=1", 200, "ua", 7, "p", "b", "a"),
        (2, m(30), m(31), "10.0.0.1", "/CART", 200, "ua", None, None, None, None),
        (3, m(60, 1), m(61), "10.0.0.1", "/", 404, "ua", None, None, None, None),
        (4, m(5), m(200), "10.0.0.2", "/Department/A?q=z", 500, None, None, None, None, "a"),
        (5, m(20), m(20), "10.0.0.2", "/department/a/category/b", 304, "ua", None, None, "b", "a"),
        (6, m(10), m(10), "10.0.0.3", "/product/9", 200, "bot", 9, "q", None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_clean_log(log):
    got = {r.log_id: (r.path, r.page_type) for r in weblog.clean_log(log).collect()}
    assert got == {
        1: ("/department/a/category/b/product/c", "product"),
        2: ("/cart", "cart"),
        3: ("/", "home"),
        4: ("/department/a", "department"),
        5: ("/department/a/category/b", "category"),
        6: ("/product/9", "product"),
    }


def test_visits_split_after_more_than_thirty_minutes(log):
    got = sorted((r.ip, r.session_start, r.session_end, r.requests, r.product_views)
                 for r in weblog.visit_sessions(log).collect())
    assert got == [
        ("10.0.0.1", m(0), m(30), 2, 1),
        ("10.0.0.1", m(60, 1), m(60, 1), 1, 0),
        ("10.0.0.2", m(5), m(20), 2, 0),
        ("10.0.0.3", m(10), m(10), 1, 1),
    ]


def test_errors_and_top_ips(log):
    errs = {r.department_name: (r.requests, r.errors) for r in weblog.error_pages_by_department(log).collect()}
    assert errs == {"a": (3, 1), None: (3, 1)}
    top = weblog.top_requesting_ips(log).collect()
    assert [(r.rank, r.ip, r.requests) for r in top] == [(1, "10.0.0.1", 3), (2, "10.0.0.2", 2), (3, "10.0.0.3", 1)]
    assert top[0].share == pytest.approx(0.5)


CLEAN_SCHEMA = ("order_item_id bigint, order_id bigint, customer_id bigint, product_id bigint, "
                "order_ts timestamp_ntz, status_group string")
LIVE = "Complete or Expecting"


def _brute_force_attribution(log_rows, item_rows):
    """Latest same-day successful view at or before each live item, with
    the view's visit, by plain loops."""
    reqs = {r[0]: r for r in log_rows}.values()
    visits = {}
    for ip in {r[3] for r in reqs}:
        mine = sorted((r for r in reqs if r[3] == ip), key=lambda r: (r[1], r[0]))
        start, members = None, []
        for r in mine:
            if members and r[1] > members[-1][1] + dt.timedelta(minutes=30):
                for x in members:
                    visits[x[0]] = (start, members[-1][1])
                members = []
            if not members:
                start = r[1]
            members.append(r)
        for x in members:
            visits[x[0]] = (start, members[-1][1])
    views = [r for r in reqs if r[7] is not None and r[5] < 400]
    out = []
    for it in item_rows:
        iid, oid, cid, pid, ts, group = it
        if group != LIVE or pid is None or ts is None:
            continue
        cands = [v for v in views if v[7] == pid and v[1].date() == ts.date() and v[1] <= ts]
        if not cands:
            continue
        v = max(cands, key=lambda r: (r[1], r[0]))
        vs, ve = visits[v[0]]
        out.append((iid, oid, cid, pid, ts, v[0], v[1], v[3], vs, ve,
                    round((ve - vs).total_seconds() / 60, 6), round((ts - v[1]).total_seconds() / 60, 6)))
    return sorted(out, key=str)


def test_visit_to_order_attribution_matches_brute_force(spark):
    import random

    rnd = random.Random(11)
    log_rows, lid = [], 0
    for day in (0, 1):
        for _ in range(60):
            lid += 1
            t = m(day * 1440 + rnd.randrange(0, 600), rnd.choice([0, 0, 30]))
            pid = rnd.choice([None, 1, 1, 2, 3])
            status = rnd.choice([200, 200, 304, 404])
            ip = rnd.choice(["10.0.0.1", "10.0.0.1", "10.0.0.2", "10.0.0.3"])
            log_rows.append((lid, t, t, ip, "/product/x", status, "ua", pid, None, None, None))
    # A resent request (same log id, same row) and a view at exactly an order time.
    log_rows.append(log_rows[0])
    log_rows.append((999, m(300), m(300), "10.0.0.9", "/product/2", 200, "ua", 2, None, None, None))
    item_rows, iid = [], 0
    for day in (0, 1):
        for _ in range(40):
            iid += 1
            item_rows.append((iid, iid // 2, 100 + iid % 5, rnd.choice([None, 1, 2, 3, 4]),
                              m(day * 1440 + rnd.randrange(0, 720)), rnd.choice([LIVE, LIVE, "Incomplete"])))
    # A hot product: many items right after one view, more than the per-key limit.
    for _ in range(120):
        iid += 1
        item_rows.append((iid, 5000 + iid, 7, 1, m(650), LIVE))
    item_rows.append((iid + 1, 9000, 8, 2, m(300), LIVE))
    item_rows.append(item_rows[-1])  # an exported copy of the same item
    item_rows.append((iid + 2, 9001, 8, 2, None, LIVE))

    log = spark.createDataFrame(log_rows, SCHEMA)
    clean = spark.createDataFrame(item_rows, CLEAN_SCHEMA)
    got = weblog.visit_to_order_attribution(log, clean).collect()
    rounded = sorted(
        (tuple(r)[:10] + (round(r.visit_minutes, 6), round(r.minutes_before_order, 6)) for r in got), key=str
    )
    want = _brute_force_attribution(log_rows, item_rows)
    assert len(want) > 120
    assert rounded == want
