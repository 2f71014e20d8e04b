"""Plain-SQL statements of the rollup and loss analyses (DuckDB dialect),
written with joins rather than windows over anchors so that they check the
DataFrame implementation independently."""

from marginwatch.operators.cleaning_sql import CLEAN_ORDER_ITEMS_SQL


def _fold_min(c: str) -> str:
    return f"min({c}) AS {c}"


_TEXT = [
    "delivery_status", "customer_city", "customer_state", "customer_country", "customer_segment",
    "seller_market", "order_city", "order_state", "order_country", "order_region", "payment_type",
]
ORDER_GROUP = ", ".join(
    ["order_id", "order_ts", "customer_id"]
    + [f"lower(rtrim({c}))" for c in _TEXT]
    + ["shipment_days_actual", "shipment_days_scheduled", "shipping_ts"]
)

ORDER_ROLLUP_SQL = f"""
SELECT order_id, order_ts, customer_id, min(delivery_status) AS delivery_status,
  CAST(sum(order_item_sales) AS DECIMAL(38,2)) AS order_sales,
  CAST(sum(order_item_discount) AS DECIMAL(38,2)) AS order_discounts,
  CAST(sum(order_item_total) AS DECIMAL(38,2)) AS order_total,
  CAST(sum(order_cost) AS DECIMAL(38,2)) AS order_costs,
  CAST(sum(order_profit_per_order) AS DECIMAL(38,2)) AS order_profit,
  {", ".join(_fold_min(c) for c in _TEXT[1:])},
  shipment_days_actual, shipment_days_scheduled, shipping_ts
FROM ({CLEAN_ORDER_ITEMS_SQL}) c
WHERE status_group = 'Complete or Expecting'
GROUP BY {ORDER_GROUP}
"""

_ORDERS = f"orders AS ({ORDER_ROLLUP_SQL})"

_ANCHORS = """
ranked AS (
  SELECT customer_id, order_ts,
    row_number() OVER (PARTITION BY customer_id
                       ORDER BY order_ts NULLS FIRST, order_id NULLS FIRST, order_profit NULLS FIRST) AS rn
  FROM orders WHERE order_profit < 0 AND customer_id IS NOT NULL),
anchors AS (
  SELECT customer_id,
    max(CASE WHEN rn = 1 THEN order_ts END) AS anchor_1,
    max(CASE WHEN rn = 2 THEN order_ts END) AS anchor_2,
    max(CASE WHEN rn = 3 THEN order_ts END) AS anchor_3,
    count(*) AS losses
  FROM ranked GROUP BY customer_id)
"""

CUSTOMER_PROFIT_SQL = f"""
WITH {_ORDERS}
SELECT customer_id, CAST(sum(order_profit) AS DECIMAL(38,2)) AS customer_profit,
  CASE WHEN sum(order_profit) >= 0 THEN 'Profitable' ELSE 'Unprofitable' END AS profit_category
FROM orders GROUP BY customer_id
"""

UNPROFITABLE_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_profit FROM ({CUSTOMER_PROFIT_SQL}) p
WHERE profit_category = 'Unprofitable'
"""

LOSS_ORDERS_SQL = f"""
WITH {_ORDERS}
SELECT customer_id, order_id, order_ts, order_profit FROM orders WHERE order_profit < 0
"""

LOSS_ANCHORS_SQL = f"""
WITH {_ORDERS}, {_ANCHORS}
SELECT customer_id, anchor_1, anchor_2, anchor_3, losses FROM anchors
"""


def _side(k: int) -> str:
    return f"""
  SELECT o.customer_id,
    sum(CASE WHEN o.order_ts < a.anchor_{k} THEN o.order_profit END) AS before_{k},
    sum(CASE WHEN o.order_ts >= a.anchor_{k} THEN o.order_profit END) AS from_{k},
    sum(CASE WHEN o.order_ts >= a.anchor_{k} THEN CASE WHEN o.order_id IS NULL THEN 0 ELSE 1 END END) AS n_{k}
  FROM orders o JOIN anchors a ON o.customer_id = a.customer_id
  WHERE a.anchor_1 IS NOT NULL AND a.anchor_{k} IS NOT NULL
  GROUP BY o.customer_id"""


CUSTOMER_LOSS_PROFILE_SQL = f"""
WITH {_ORDERS}, {_ANCHORS},
totals AS (SELECT customer_id, sum(order_profit) AS customer_profit FROM orders GROUP BY customer_id),
s1 AS ({_side(1)}), s2 AS ({_side(2)}), s3 AS ({_side(3)})
SELECT t.customer_id, CAST(t.customer_profit AS DECIMAL(38,2)) AS customer_profit,
  CASE WHEN t.customer_profit >= 0 THEN 'Profitable' ELSE 'Unprofitable' END AS profit_category,
  CAST(s1.before_1 AS DECIMAL(18,2)) AS profit_before_1, CAST(s1.from_1 AS DECIMAL(18,2)) AS profit_from_1,
  CAST(s1.n_1 AS DECIMAL(18,2)) AS orders_from_1,
  CAST(s2.before_2 AS DECIMAL(18,2)) AS profit_before_2, CAST(s2.from_2 AS DECIMAL(18,2)) AS profit_from_2,
  CAST(s2.n_2 AS DECIMAL(18,2)) AS orders_from_2,
  CAST(s3.before_3 AS DECIMAL(18,2)) AS profit_before_3, CAST(s3.from_3 AS DECIMAL(18,2)) AS profit_from_3,
  CAST(s3.n_3 AS DECIMAL(18,2)) AS orders_from_3
FROM totals t
LEFT JOIN s1 ON t.customer_id = s1.customer_id
LEFT JOIN s2 ON t.customer_id = s2.customer_id
LEFT JOIN s3 ON t.customer_id = s3.customer_id
"""

_ORDINALS = ["1st", "2nd", "3rd", "4th", "5th", "6th", "7th", "8th"]


def loss_trail_sql(k: int) -> str:
    """Trail from the k-th loss: first nine from-rows with labels and totals."""
    first = {1: "1st", 2: "2nd", 3: "3rd"}[k]
    labels = " ".join(
        f"WHEN {i + 2} THEN '{o} Order After'" for i, o in enumerate(_ORDINALS)
    )
    return f"""
WITH {_ORDERS}, {_ANCHORS},
f AS (
  SELECT o.customer_id, o.order_id, o.order_ts, o.order_profit
  FROM orders o JOIN anchors a ON o.customer_id = a.customer_id
  WHERE a.anchor_{k} IS NOT NULL AND o.order_ts >= a.anchor_{k}),
tot AS (SELECT customer_id, sum(order_profit) AS profit_from, count(order_id) AS orders_from
        FROM f GROUP BY customer_id),
pos AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY order_ts NULLS FIRST, order_id NULLS FIRST, order_profit NULLS FIRST) AS position
  FROM f)
SELECT p.customer_id, p.order_id, p.order_ts, p.order_profit,
  CAST(t.profit_from AS DECIMAL(38,2)) AS profit_from, CAST(p.position AS INTEGER) AS position,
  CASE p.position WHEN 1 THEN '{first} Negative Order' {labels} END AS position_label,
  CAST(t.orders_from AS DECIMAL(10,2)) AS orders_from
FROM pos p JOIN tot t ON p.customer_id = t.customer_id
WHERE p.position <= 9
"""


LOSS_TRAIL_1_SQL = loss_trail_sql(1)
LOSS_TRAIL_2_SQL = loss_trail_sql(2)
LOSS_TRAIL_3_SQL = loss_trail_sql(3)

_LONG = """
along AS (
  SELECT customer_id, 1 AS k, anchor_1 AS anchor FROM anchors WHERE anchor_1 IS NOT NULL
  UNION ALL SELECT customer_id, 2, anchor_2 FROM anchors WHERE anchor_2 IS NOT NULL
  UNION ALL SELECT customer_id, 3, anchor_3 FROM anchors WHERE anchor_3 IS NOT NULL)
"""

ORDERS_FROM_LOSS_SQL = f"""
WITH {_ORDERS}, {_ANCHORS}, {_LONG},
f AS (SELECT a.k, o.customer_id, o.order_id, o.order_ts, o.order_profit
      FROM orders o JOIN along a ON o.customer_id = a.customer_id WHERE o.order_ts >= a.anchor),
t AS (SELECT customer_id, k, sum(order_profit) AS profit_from, count(order_id) AS orders_from
      FROM f GROUP BY customer_id, k)
SELECT CAST(f.k AS INTEGER) AS k, f.customer_id, f.order_id, f.order_ts, f.order_profit,
  CAST(t.profit_from AS DECIMAL(38,2)) AS profit_from, t.orders_from
FROM f JOIN t ON f.customer_id = t.customer_id AND f.k = t.k
"""

ORDERS_BEFORE_LOSS_SQL = f"""
WITH {_ORDERS}, {_ANCHORS}, {_LONG},
b AS (SELECT a.k, o.customer_id, o.order_id, o.order_ts, o.order_profit
      FROM orders o JOIN along a ON o.customer_id = a.customer_id WHERE o.order_ts < a.anchor),
t AS (SELECT customer_id, k, sum(order_profit) AS profit_before FROM b GROUP BY customer_id, k)
SELECT CAST(b.k AS INTEGER) AS k, b.customer_id, b.order_id, b.order_ts, b.order_profit,
  CAST(t.profit_before AS DECIMAL(38,2)) AS profit_before
FROM b JOIN t ON b.customer_id = t.customer_id AND b.k = t.k
"""

LOSS_ANCHOR_SUMMARY_SQL = f"""
WITH {_ORDERS}, {_ANCHORS}, {_LONG}
SELECT a.customer_id, CAST(a.k AS INTEGER) AS k,
  CAST(sum(CASE WHEN o.order_ts < a.anchor THEN o.order_profit END) AS DECIMAL(38,2)) AS profit_before,
  CAST(sum(CASE WHEN o.order_ts >= a.anchor THEN o.order_profit END) AS DECIMAL(38,2)) AS profit_from,
  count(CASE WHEN o.order_ts >= a.anchor THEN o.order_id END) AS orders_from
FROM along a JOIN orders o ON o.customer_id = a.customer_id
GROUP BY a.customer_id, a.k
"""

RANK_LOSSES_SQL = f"""
WITH {_ORDERS}
SELECT customer_id, order_id, order_ts, order_profit,
  row_number() OVER (PARTITION BY customer_id
                     ORDER BY order_ts NULLS FIRST, order_id NULLS FIRST, order_profit NULLS FIRST) AS loss_rank
FROM orders WHERE order_profit < 0
"""

CUSTOMER_ORDER_HISTORY_SQL = f"""
WITH {_ORDERS},
s AS (SELECT customer_id, order_id, order_ts, order_profit,
        row_number() OVER (PARTITION BY customer_id
          ORDER BY order_ts NULLS FIRST, order_id NULLS FIRST, order_profit NULLS FIRST) AS order_seq
      FROM orders WHERE customer_id IS NOT NULL)
SELECT customer_id, order_seq, order_id, order_ts, order_profit,
  CAST(sum(order_profit) OVER (PARTITION BY customer_id ORDER BY order_seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_profit,
  COALESCE(order_profit < 0, FALSE) AS is_loss
FROM s
"""

SPLIT_ORDER_REPORT_SQL = f"""
WITH {_ORDERS}
SELECT order_id, count(*) AS rollup_rows, count(DISTINCT order_ts) AS distinct_order_ts,
  count(DISTINCT customer_id) AS distinct_customers
FROM orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
"""

LOSS_STREAKS_SQL = f"""
WITH {_ORDERS},
s AS (SELECT customer_id, order_profit,
        row_number() OVER (PARTITION BY customer_id
          ORDER BY order_ts NULLS FIRST, order_id NULLS FIRST, order_profit NULLS FIRST) AS seq
      FROM orders WHERE customer_id IS NOT NULL),
l AS (SELECT customer_id, seq - row_number() OVER (PARTITION BY customer_id ORDER BY seq) AS island
      FROM s WHERE order_profit < 0),
r AS (SELECT customer_id, island, count(*) AS len FROM l GROUP BY customer_id, island)
SELECT customer_id, max(len) AS longest_run, count(*) AS runs, sum(len) AS losses
FROM r GROUP BY customer_id
"""

LOSS_PROFILE_ALL_RANKS_SQL = f"""
WITH {_ORDERS},
r AS (SELECT customer_id, order_ts,
        row_number() OVER (PARTITION BY customer_id
          ORDER BY order_ts NULLS FIRST, order_id NULLS FIRST, order_profit NULLS FIRST) AS k
      FROM orders WHERE order_profit < 0 AND customer_id IS NOT NULL)
SELECT r.customer_id, r.k, r.order_ts AS anchor,
  CAST(sum(CASE WHEN o.order_ts < r.order_ts THEN o.order_profit END) AS DECIMAL(38,2)) AS profit_before,
  CAST(sum(CASE WHEN o.order_ts >= r.order_ts THEN o.order_profit END) AS DECIMAL(38,2)) AS profit_from,
  count(CASE WHEN o.order_ts >= r.order_ts THEN o.order_id END) AS orders_from
FROM r JOIN orders o ON o.customer_id = r.customer_id
WHERE r.order_ts IS NOT NULL
GROUP BY r.customer_id, r.k, r.order_ts
"""

PROFIT_RECOVERY_TIME_SQL = f"""
WITH {_ORDERS},
s AS (SELECT customer_id, order_id, order_ts, order_profit,
        row_number() OVER (PARTITION BY customer_id
          ORDER BY order_ts NULLS FIRST, order_id NULLS FIRST, order_profit NULLS FIRST) AS seq
      FROM orders WHERE customer_id IS NOT NULL),
r AS (SELECT *, sum(order_profit) OVER (PARTITION BY customer_id ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s),
f AS (SELECT customer_id, min(seq) AS fseq FROM r WHERE order_profit < 0 GROUP BY customer_id),
fr AS (SELECT r.customer_id, r.seq AS fseq, r.order_ts AS first_loss_ts, r.order_profit AS first_loss_profit,
         r.run - r.order_profit AS base
       FROM r JOIN f ON r.customer_id = f.customer_id AND r.seq = f.fseq),
rec AS (SELECT r.customer_id, min(r.seq) AS rseq FROM r JOIN fr ON r.customer_id = fr.customer_id
        WHERE r.seq > fr.fseq AND r.run - fr.base >= 0 GROUP BY r.customer_id)
SELECT fr.customer_id, fr.first_loss_ts, CAST(fr.first_loss_profit AS DECIMAL(38,2)) AS first_loss_profit,
  rr.order_ts AS recovered_ts, rec.rseq - fr.fseq AS orders_to_recover,
  (epoch_us(rr.order_ts) - epoch_us(fr.first_loss_ts)) / 86400000000.0 AS days_to_recover
FROM fr LEFT JOIN rec ON fr.customer_id = rec.customer_id
LEFT JOIN r rr ON rr.customer_id = rec.customer_id AND rr.seq = rec.rseq
"""

FIRST_LOSS_COMPARISON_SQL = f"""
WITH history AS ({CUSTOMER_ORDER_HISTORY_SQL}),
firsts AS (SELECT customer_id, min(order_seq) FILTER (is_loss) AS first_loss FROM history GROUP BY customer_id),
kept AS (SELECT h.* FROM history h JOIN firsts f ON h.customer_id = f.customer_id
         WHERE first_loss IS NULL OR order_seq <= first_loss),
later AS (SELECT k.customer_id, k.order_seq, k.is_loss, count(h.order_seq) AS orders, sum(h.order_profit) AS profit
          FROM kept k LEFT JOIN history h ON h.customer_id = k.customer_id AND h.order_seq > k.order_seq
          GROUP BY 1, 2, 3)
SELECT order_seq, is_loss, count(*) AS customers, count(*) FILTER (orders > 0) AS ordered_again,
  CAST(sum(orders) AS BIGINT) AS later_orders, CAST(coalesce(sum(profit), 0) AS DECIMAL(38,2)) AS later_profit,
  coalesce(sum(profit), 0)::DOUBLE / count(*) AS mean_later_profit
FROM later GROUP BY order_seq, is_loss
"""
