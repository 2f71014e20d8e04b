"""Plain-SQL statements of the request-log reports (DuckDB dialect)."""

from marginwatch.operators.cleaning_sql import CLEAN_ORDER_ITEMS_SQL

_LOG = """
log AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY log_id) AS dup FROM access_log) d WHERE dup = 1)
"""

ACCESS_LOG_CLEAN_SQL = f"""
WITH {_LOG},
p AS (SELECT *, lower(split_part(url, '?', 1)) AS path FROM log)
SELECT log_id, event_ts, received_ts, ip, path,
  CASE WHEN contains(path, '/product/') THEN 'product'
       WHEN contains(path, '/category/') THEN 'category'
       WHEN starts_with(path, '/department/') THEN 'department'
       WHEN path = '/cart' THEN 'cart'
       WHEN path = '/' THEN 'home'
       ELSE 'other' END AS page_type,
  http_status, product_id
FROM p
"""

PRODUCT_VIEWS_HOURLY_SQL = f"""
WITH {_LOG}
SELECT product_id, date_trunc('hour', event_ts) AS hour, count(*) AS views, count(DISTINCT ip) AS visitors
FROM log WHERE product_id IS NOT NULL AND http_status < 400
GROUP BY 1, 2
"""

VISIT_SESSIONS_SQL = f"""
WITH {_LOG},
g AS (SELECT ip, event_ts, log_id, product_id, http_status,
        lag(event_ts) OVER (PARTITION BY ip ORDER BY event_ts, log_id) AS prev FROM log),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_ts > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY ip ORDER BY event_ts, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM g)
SELECT ip, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS requests,
  count(CASE WHEN product_id IS NOT NULL AND http_status < 400 THEN 1 END) AS product_views
FROM s GROUP BY ip, sid
"""

TOP_VIEWED_PRODUCTS_SQL = f"""
WITH {_LOG},
v AS (SELECT product_id, count(*) AS views FROM log
      WHERE product_id IS NOT NULL AND http_status < 400 GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY views DESC, product_id) AS INTEGER) AS rank, product_id, views
FROM v ORDER BY views DESC, product_id LIMIT 10
"""

ERROR_PAGES_BY_DEPARTMENT_SQL = f"""
WITH {_LOG}
SELECT department_name, count(*) AS requests, count(CASE WHEN http_status >= 400 THEN 1 END) AS errors,
  count(CASE WHEN http_status >= 400 THEN 1 END) / count(*) AS error_share
FROM log GROUP BY department_name
"""

TOP_REQUESTING_IPS_SQL = f"""
WITH {_LOG},
c AS (SELECT ip, count(*) AS requests FROM log GROUP BY ip)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, ip) AS INTEGER) AS rank, ip, requests,
  requests / (SELECT count(*) FROM log) AS share
FROM c ORDER BY requests DESC, ip LIMIT 20
"""

VIEW_TO_PURCHASE_DAILY_SQL = f"""
WITH {_LOG},
v AS (SELECT product_id, CAST(event_ts AS DATE) AS day, count(*) AS views FROM log
      WHERE product_id IS NOT NULL AND http_status < 400 GROUP BY 1, 2),
u AS (SELECT product_id, CAST(order_ts AS DATE) AS day, CAST(COALESCE(sum(order_item_quantity), 0) AS BIGINT) AS units
      FROM ({CLEAN_ORDER_ITEMS_SQL}) c
      WHERE status_group = 'Complete or Expecting' AND product_id IS NOT NULL AND order_ts IS NOT NULL
      GROUP BY 1, 2),
b AS (SELECT COALESCE(v.product_id, u.product_id) AS product_id, COALESCE(v.day, u.day) AS day,
        CAST(COALESCE(v.views, 0) AS BIGINT) AS views, CAST(COALESCE(u.units, 0) AS BIGINT) AS units
      FROM v FULL OUTER JOIN u ON v.product_id = u.product_id AND v.day = u.day)
SELECT product_id, day, views, units,
  CASE WHEN views > 0 THEN CAST(units AS DOUBLE) / views END AS units_per_view
FROM b WHERE views > 0 OR units > 0
"""

VISIT_TO_ORDER_ATTRIBUTION_SQL = f"""
WITH {_LOG},
g AS (SELECT ip, event_ts, log_id, product_id, http_status,
        lag(event_ts) OVER (PARTITION BY ip ORDER BY event_ts, log_id) AS prev FROM log),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_ts > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY ip ORDER BY event_ts, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM g),
vis AS (SELECT ip, sid, min(event_ts) AS visit_start, max(event_ts) AS visit_end FROM s GROUP BY ip, sid),
views AS (SELECT s.log_id, s.event_ts, s.ip, s.product_id, vis.visit_start, vis.visit_end
          FROM s JOIN vis ON s.ip = vis.ip AND s.sid = vis.sid
          WHERE s.product_id IS NOT NULL AND s.http_status < 400),
items AS (SELECT row_number() OVER () AS rid, order_item_id, order_id, customer_id, product_id, order_ts
          FROM ({CLEAN_ORDER_ITEMS_SQL}) c
          WHERE status_group = 'Complete or Expecting' AND product_id IS NOT NULL AND order_ts IS NOT NULL),
m AS (SELECT i.*, v.log_id AS view_log_id, v.event_ts AS view_ts, v.ip, v.visit_start, v.visit_end,
        row_number() OVER (PARTITION BY i.rid ORDER BY v.event_ts DESC, v.log_id DESC) AS r
      FROM items i JOIN views v ON v.product_id = i.product_id
        AND CAST(v.event_ts AS DATE) = CAST(i.order_ts AS DATE) AND v.event_ts <= i.order_ts)
SELECT order_item_id, order_id, customer_id, product_id, order_ts, view_log_id, view_ts, ip,
  visit_start, visit_end,
  (epoch_us(visit_end) - epoch_us(visit_start)) / 60000000.0 AS visit_minutes,
  (epoch_us(order_ts) - epoch_us(view_ts)) / 60000000.0 AS minutes_before_order
FROM m WHERE r = 1
"""

CART_VISITS_BY_PRODUCT_SQL = f"""
WITH log AS ({ACCESS_LOG_CLEAN_SQL}),
gaps AS (SELECT *, lag(event_ts) OVER (PARTITION BY ip ORDER BY event_ts, log_id) AS prev FROM log),
visits AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_ts > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY ip ORDER BY event_ts, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
           FROM gaps),
views AS (SELECT ip, visit, product_id, min(event_ts) AS first_view FROM visits
          WHERE product_id IS NOT NULL AND http_status < 400 GROUP BY 1, 2, 3),
judged AS (SELECT v.product_id, EXISTS (SELECT 1 FROM visits c WHERE c.ip = v.ip AND c.visit = v.visit
             AND c.page_type = 'cart' AND c.http_status < 400 AND c.event_ts > v.first_view) AS carted FROM views v)
SELECT product_id, count(*) AS visits, count(*) FILTER (carted) AS cart_visits,
  count(*) FILTER (carted) / count(*) AS cart_share
FROM judged GROUP BY product_id
"""
