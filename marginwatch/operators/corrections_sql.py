"""Plain-SQL statements of the correction jobs (DuckDB dialect), written with
windows over each item's corrections, for checking the aggregate-based
DataFrame implementation."""

from marginwatch.operators.cleaning_sql import CLEAN_ORDER_ITEMS_SQL

_FEED = """
feed AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY correction_id) AS dup FROM item_corrections) d WHERE dup = 1)
"""

_STATUS_GROUP = """CASE lower(rtrim({c}))
    WHEN 'complete' THEN 'Complete or Expecting'
    WHEN 'pending' THEN 'Complete or Expecting'
    WHEN 'closed' THEN 'Incomplete'
    WHEN 'payment_review' THEN 'Complete or Expecting'
    WHEN 'suspected_fraud' THEN 'Incomplete'
    WHEN 'on_hold' THEN 'Complete or Expecting'
    WHEN 'processing' THEN 'Complete or Expecting'
    WHEN 'canceled' THEN 'Incomplete'
    WHEN 'pending_payment' THEN 'Complete or Expecting'
  END"""


def corrected_items_sql(feed_filter: str = "TRUE") -> str:
    """Cleaned items with the feed applied (``feed_filter`` restricts the
    corrections, e.g. to those received by a moment)."""
    return f"""
WITH {_FEED},
acts AS (SELECT *, lower(trim(action)) AS act FROM feed
         WHERE lower(trim(action)) IN ('update', 'delete') AND ({feed_filter})),
lastact AS (SELECT order_item_id, act FROM (
  SELECT order_item_id, act, row_number() OVER (PARTITION BY order_item_id
    ORDER BY corrected_at DESC, correction_id DESC) AS r FROM acts) x WHERE r = 1),
st AS (SELECT order_item_id, order_status AS v FROM (
  SELECT order_item_id, order_status, row_number() OVER (PARTITION BY order_item_id
    ORDER BY corrected_at DESC, correction_id DESC) AS r
  FROM acts WHERE act = 'update' AND order_status IS NOT NULL) x WHERE r = 1),
tt AS (SELECT order_item_id, order_item_total AS v FROM (
  SELECT order_item_id, order_item_total, row_number() OVER (PARTITION BY order_item_id
    ORDER BY corrected_at DESC, correction_id DESC) AS r
  FROM acts WHERE act = 'update' AND order_item_total IS NOT NULL) x WHERE r = 1),
pr AS (SELECT order_item_id, order_profit_per_order AS v FROM (
  SELECT order_item_id, order_profit_per_order, row_number() OVER (PARTITION BY order_item_id
    ORDER BY corrected_at DESC, correction_id DESC) AS r
  FROM acts WHERE act = 'update' AND order_profit_per_order IS NOT NULL) x WHERE r = 1),
clean AS ({CLEAN_ORDER_ITEMS_SQL}),
fixed AS (
  SELECT c.* REPLACE (
      COALESCE(st.v, c.order_status) AS order_status,
      COALESCE(tt.v, c.order_item_total) AS order_item_total,
      COALESCE(pr.v, c.order_profit_per_order) AS order_profit_per_order)
  FROM clean c
  LEFT JOIN lastact l ON c.order_item_id = l.order_item_id
  LEFT JOIN st ON c.order_item_id = st.order_item_id
  LEFT JOIN tt ON c.order_item_id = tt.order_item_id
  LEFT JOIN pr ON c.order_item_id = pr.order_item_id
  WHERE l.act IS NULL OR l.act <> 'delete')
SELECT * REPLACE (
    {_STATUS_GROUP.format(c='order_status')} AS status_group,
    CAST(order_item_total - order_profit_per_order AS DECIMAL(10,2)) AS order_cost)
FROM fixed
"""


CORRECTED_ITEMS_SQL = corrected_items_sql()

APPLY_ITEM_CORRECTIONS_SQL = f"""
SELECT order_item_id, order_id, customer_id, order_status, status_group, order_ts,
  order_item_total, order_profit_per_order, order_cost
FROM ({CORRECTED_ITEMS_SQL}) x
"""

_MIDPOINT = """(SELECT make_timestamp((epoch_us(min(received_at)) + epoch_us(max(received_at))) // 2)
               FROM item_corrections)"""

ITEMS_AS_OF_SQL = f"""
SELECT order_item_id, order_id, customer_id, order_status, status_group, order_ts,
  order_item_total, order_profit_per_order, order_cost
FROM ({corrected_items_sql(f"received_at <= {_MIDPOINT}")}) x
"""

CORRECTION_QUARANTINE_SQL = f"""
WITH {_FEED}
SELECT f.correction_id, f.order_item_id, f.corrected_at, f.action,
  CASE WHEN NOT EXISTS (SELECT 1 FROM order_items o WHERE o.order_item_id = f.order_item_id)
       THEN 'unknown_item' ELSE 'unknown_action' END AS reason
FROM feed f
WHERE NOT EXISTS (SELECT 1 FROM order_items o WHERE o.order_item_id = f.order_item_id)
   OR lower(trim(f.action)) NOT IN ('update', 'delete')
   OR f.action IS NULL
"""

CORRECTION_LAG_REPORT_SQL = f"""
WITH {_FEED},
l AS (SELECT source, (epoch_us(received_at) - epoch_us(corrected_at)) / 1000000.0 AS lag FROM feed)
SELECT source, count(*) AS corrections, avg(lag) AS mean_lag_seconds,
  CAST(floor(max(lag)) AS BIGINT) AS max_lag_seconds,
  count(CASE WHEN lag > 3600 THEN 1 END) AS over_one_hour
FROM l GROUP BY source
"""

ITEM_STATUS_HISTORY_SQL = f"""
WITH {_FEED},
clean AS ({CLEAN_ORDER_ITEMS_SQL}),
items AS (SELECT order_item_id, any_value(order_status) AS order_status, any_value(order_ts) AS order_ts
          FROM clean GROUP BY order_item_id),
v AS (
  SELECT order_item_id, 0 AS kind, NULL::BIGINT AS correction_id, order_status, FALSE AS deleted,
         order_ts AS valid_from FROM items
  UNION ALL
  SELECT f.order_item_id, 1, f.correction_id,
    CASE WHEN lower(trim(f.action)) = 'update' THEN f.order_status END,
    lower(trim(f.action)) = 'delete', f.corrected_at
  FROM feed f JOIN items i ON f.order_item_id = i.order_item_id
  WHERE (lower(trim(f.action)) = 'update' AND f.order_status IS NOT NULL) OR lower(trim(f.action)) = 'delete'),
n AS (SELECT *, row_number() OVER (PARTITION BY order_item_id
        ORDER BY kind, valid_from NULLS FIRST, correction_id NULLS FIRST) - 1 AS version FROM v)
SELECT order_item_id, CAST(version AS INTEGER) AS version, order_status,
  {_STATUS_GROUP.format(c='order_status')} AS status_group, deleted, valid_from,
  lead(valid_from) OVER (PARTITION BY order_item_id ORDER BY version) AS valid_to
FROM n
"""

_LIVE_PROFIT = "sum(CASE WHEN status_group = 'Complete or Expecting' THEN coalesce(order_profit_per_order, 0) ELSE 0 END)"

CORRECTION_IMPACT_BY_SOURCE_SQL = f"""
WITH {_FEED},
acts AS (SELECT *, lower(trim(action)) AS act FROM feed WHERE lower(trim(action)) IN ('update', 'delete')),
dec AS (SELECT order_item_id, source, act FROM (
  SELECT order_item_id, source, act, row_number() OVER (PARTITION BY order_item_id
    ORDER BY corrected_at DESC, correction_id DESC) AS r FROM acts) x WHERE r = 1),
clean AS ({CLEAN_ORDER_ITEMS_SQL}),
b AS (SELECT order_item_id, {_LIVE_PROFIT} AS before_p, max(customer_id) AS cust FROM clean GROUP BY order_item_id),
a AS (SELECT order_item_id, {_LIVE_PROFIT} AS after_p FROM ({CORRECTED_ITEMS_SQL}) c GROUP BY order_item_id),
i AS (SELECT d.source, d.act, b.before_p, coalesce(a.after_p, 0) AS after_p, b.cust
      FROM dec d JOIN b ON d.order_item_id = b.order_item_id LEFT JOIN a ON d.order_item_id = a.order_item_id),
s AS (SELECT source, count(*) AS corrections FROM feed GROUP BY source),
g AS (SELECT source, count(*) AS items_decided, count(CASE WHEN act = 'delete' THEN 1 END) AS items_deleted,
        sum(before_p) AS lpb, sum(after_p) AS lpa, sum(after_p - before_p) AS pc,
        count(DISTINCT CASE WHEN after_p <> before_p THEN cust END) AS ca
      FROM i GROUP BY source)
SELECT s.source, s.corrections, coalesce(g.items_decided, 0) AS items_decided,
  coalesce(g.items_deleted, 0) AS items_deleted,
  CAST(coalesce(g.lpb, 0) AS DECIMAL(38,2)) AS live_profit_before,
  CAST(coalesce(g.lpa, 0) AS DECIMAL(38,2)) AS live_profit_after,
  CAST(coalesce(g.pc, 0) AS DECIMAL(38,2)) AS profit_change,
  coalesce(g.ca, 0) AS customers_affected
FROM s LEFT JOIN g ON s.source = g.source
"""

# Computes the state of every corrected item anew for each month's end.
PROFIT_RESTATEMENT_TRIANGLE_SQL = f"""
WITH clean AS (SELECT *, date_trunc('month', order_ts) AS month FROM ({CLEAN_ORDER_ITEMS_SQL}) c WHERE order_ts IS NOT NULL),
grid AS (SELECT month, CAST(a AS INTEGER) AS age, month + to_months(CAST(a AS INTEGER) + 1) AS cutoff
         FROM (SELECT DISTINCT month FROM clean) m, range(0, 1200) r(a)
         WHERE a = 0 OR month + to_months(CAST(a AS INTEGER)) <= (SELECT max(received_at) FROM item_corrections)),
acts AS (SELECT *, lower(trim(action)) AS act, {{'at': corrected_at, 'id': correction_id}} AS place FROM item_corrections
         WHERE lower(trim(action)) IN ('update', 'delete')),
known AS (SELECT cutoff, order_item_id, arg_max(act, place) AS last_act,
            arg_max(order_status, place) FILTER (act = 'update' AND order_status IS NOT NULL) AS new_status,
            arg_max(order_profit_per_order, place) FILTER (act = 'update' AND order_profit_per_order IS NOT NULL) AS new_profit
          FROM (SELECT DISTINCT cutoff FROM grid) g JOIN acts ON received_at < cutoff GROUP BY 1, 2),
state AS (SELECT g.month, g.age,
            coalesce(last_act, '') <> 'delete'
              AND {_STATUS_GROUP.format(c='coalesce(new_status, order_status)')} = 'Complete or Expecting' AS live,
            coalesce(new_profit, order_profit_per_order) AS profit
          FROM grid g JOIN clean c ON c.month = g.month
          LEFT JOIN known k ON k.cutoff = g.cutoff AND k.order_item_id = c.order_item_id),
sums AS (SELECT CAST(month AS DATE) AS order_month, age AS age_months, count(*) FILTER (live) AS items,
           CAST(coalesce(sum(profit) FILTER (live), 0) AS DECIMAL(38,2)) AS profit FROM state GROUP BY month, age)
SELECT *, profit - lag(profit) OVER (PARTITION BY order_month ORDER BY age_months) AS change FROM sums
"""
