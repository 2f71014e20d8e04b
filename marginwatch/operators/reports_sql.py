"""Plain-SQL statements of the summary reports (DuckDB dialect) for checking
the DataFrame implementation. Approximate reports have no statement here:
their tests check the error bound against exact counts instead."""

from marginwatch.operators.cleaning_sql import CLEAN_ORDER_ITEMS_SQL
from marginwatch.operators.losses_sql import (
    CUSTOMER_LOSS_PROFILE_SQL,
    CUSTOMER_PROFIT_SQL,
    LOSS_ANCHORS_SQL,
    ORDER_GROUP,
    ORDER_ROLLUP_SQL,
)

_ORDERS = f"orders AS ({ORDER_ROLLUP_SQL})"
_LIVE = f"live AS (SELECT * FROM ({CLEAN_ORDER_ITEMS_SQL}) c WHERE status_group = 'Complete or Expecting')"

MARKET_PROFIT_SUMMARY_SQL = f"""
WITH {_ORDERS}
SELECT seller_market, count(*) AS orders, count(CASE WHEN order_profit < 0 THEN 1 END) AS loss_orders,
  CAST(sum(order_profit) AS DECIMAL(38,2)) AS total_profit, count(DISTINCT customer_id) AS customers
FROM orders GROUP BY seller_market
"""

DELIVERY_STATUS_LOSS_RATE_SQL = f"""
WITH {_ORDERS}
SELECT delivery_status, count(*) AS orders, count(CASE WHEN order_profit < 0 THEN 1 END) AS loss_orders,
  count(CASE WHEN order_profit < 0 THEN 1 END) / count(*) AS loss_share,
  CAST(sum(order_profit) AS DECIMAL(38,2)) AS total_profit
FROM orders GROUP BY delivery_status
"""

MONTHLY_PROFIT_TREND_SQL = f"""
WITH {_ORDERS}
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, count(*) AS orders,
  count(CASE WHEN order_profit < 0 THEN 1 END) AS loss_orders,
  CAST(sum(order_sales) AS DECIMAL(38,2)) AS total_sales,
  CAST(sum(order_profit) AS DECIMAL(38,2)) AS total_profit
FROM orders GROUP BY 1
"""

SHIPPING_DELAY_BY_MARKET_SQL = f"""
WITH {_ORDERS}
SELECT seller_market, count(*) AS orders,
  count(CASE WHEN shipment_days_actual > shipment_days_scheduled THEN 1 END) AS late_orders,
  avg(CAST(shipment_days_actual - shipment_days_scheduled AS DOUBLE)) AS mean_delay_days
FROM orders GROUP BY seller_market
"""

COUNTRY_PROFIT_SUMMARY_SQL = f"""
WITH {_ORDERS}
SELECT min(order_country) AS order_country, count(*) AS orders,
  count(CASE WHEN order_profit < 0 THEN 1 END) AS loss_orders,
  CAST(sum(order_profit) AS DECIMAL(38,2)) AS total_profit, count(DISTINCT customer_id) AS customers
FROM orders GROUP BY lower(rtrim(order_country))
"""

MARKET_REGION_PROFIT_ROLLUP_SQL = f"""
WITH {_ORDERS},
r AS (SELECT lower(rtrim(seller_market)) AS m, lower(rtrim(order_region)) AS g,
        min(seller_market) AS seller_market, min(order_region) AS order_region,
        count(*) AS orders, count(CASE WHEN order_profit < 0 THEN 1 END) AS loss_orders,
        sum(order_profit) AS total_profit
      FROM orders GROUP BY 1, 2)
SELECT 'region' AS level, seller_market, order_region, orders, loss_orders,
  CAST(total_profit AS DECIMAL(38,2)) AS total_profit FROM r
UNION ALL
SELECT 'market', min(seller_market), NULL, sum(orders), sum(loss_orders), CAST(sum(total_profit) AS DECIMAL(38,2))
FROM r GROUP BY m
UNION ALL
SELECT 'all', NULL, NULL, sum(orders), sum(loss_orders), CAST(sum(total_profit) AS DECIMAL(38,2)) FROM r
"""

PRODUCT_CATEGORY_PROFIT_SQL = f"""
WITH {_LIVE}
SELECT min(product_category) AS product_category, count(*) AS items,
  CAST(sum(order_item_quantity) AS BIGINT) AS units,
  CAST(sum(order_item_sales) AS DECIMAL(38,2)) AS sales,
  CAST(sum(order_profit_per_order) AS DECIMAL(38,2)) AS profit,
  count(CASE WHEN order_profit_per_order < 0 THEN 1 END) AS loss_items
FROM live GROUP BY lower(rtrim(product_category))
"""

CUSTOMER_LOSS_COUNTS_SQL = f"""
WITH {_ORDERS},
c AS (SELECT customer_id, count(CASE WHEN order_profit < 0 THEN 1 END) AS losses, sum(order_profit) AS p
      FROM orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT losses, count(*) AS customers, CAST(sum(p) AS DECIMAL(38,2)) AS total_profit FROM c GROUP BY losses
"""

LOSS_PROGRESSION_SQL = f"""
WITH {_ORDERS},
c AS (SELECT customer_id, count(*) AS losses FROM orders
      WHERE order_profit < 0 AND customer_id IS NOT NULL GROUP BY customer_id),
k AS (SELECT * FROM (VALUES (1), (2), (3)) t(k)),
r AS (SELECT k.k, count(CASE WHEN c.losses >= k.k THEN 1 END) AS customers_reaching,
        count(CASE WHEN c.losses >= k.k + 1 THEN 1 END) AS customers_next
      FROM k LEFT JOIN c ON TRUE GROUP BY k.k)
SELECT CAST(k AS INTEGER) AS k, customers_reaching, customers_next,
  CASE WHEN customers_reaching > 0 THEN customers_next / customers_reaching END AS next_share
FROM r
"""

SEGMENT_LOSS_PROFILE_SQL = f"""
WITH {_ORDERS},
per AS (SELECT customer_id, lower(rtrim(customer_segment)) AS seg, count(*) AS n,
          min(customer_segment) AS spelling
        FROM orders WHERE customer_id IS NOT NULL GROUP BY 1, 2),
pick AS (SELECT customer_id, seg, spelling,
           row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, seg ASC NULLS FIRST) AS r FROM per),
prof AS ({CUSTOMER_LOSS_PROFILE_SQL}),
loss AS (SELECT customer_id, count(CASE WHEN order_profit < 0 THEN 1 END) > 0 AS had_loss
         FROM orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT min(p.spelling) AS customer_segment, count(*) AS customers,
  count(CASE WHEN prof.profit_category = 'Unprofitable' THEN 1 END) AS unprofitable_customers,
  count(CASE WHEN loss.had_loss THEN 1 END) AS customers_with_loss,
  CAST(sum(prof.customer_profit) AS DECIMAL(38,2)) AS total_profit
FROM pick p JOIN prof ON p.customer_id = prof.customer_id JOIN loss ON p.customer_id = loss.customer_id
WHERE p.r = 1
GROUP BY p.seg
"""

RECOVERED_AFTER_FIRST_LOSS_SQL = f"""
SELECT customer_id, profit_before_1, profit_from_1, orders_from_1
FROM ({CUSTOMER_LOSS_PROFILE_SQL}) p
WHERE customer_id IS NOT NULL AND profit_from_1 >= 0
"""

NO_ORDER_AFTER_FIRST_LOSS_SQL = f"""
WITH {_ORDERS}, a AS ({LOSS_ANCHORS_SQL})
SELECT a.customer_id, a.anchor_1,
  count(CASE WHEN o.order_ts < a.anchor_1 THEN 1 END) AS orders_before,
  CAST(sum(CASE WHEN o.order_ts < a.anchor_1 THEN o.order_profit END) AS DECIMAL(38,2)) AS profit_before
FROM a JOIN orders o ON o.customer_id = a.customer_id
WHERE a.anchor_1 IS NOT NULL
GROUP BY a.customer_id, a.anchor_1
HAVING count(CASE WHEN o.order_ts > a.anchor_1 THEN 1 END) = 0
"""

DAYS_TO_NEXT_ORDER_AFTER_LOSS_SQL = f"""
WITH {_ORDERS}, a AS ({LOSS_ANCHORS_SQL}),
n AS (SELECT a.customer_id, a.anchor_1, min(CASE WHEN o.order_ts > a.anchor_1 THEN o.order_ts END) AS next_order_ts
      FROM a JOIN orders o ON o.customer_id = a.customer_id
      WHERE a.anchor_1 IS NOT NULL GROUP BY a.customer_id, a.anchor_1)
SELECT customer_id, anchor_1, next_order_ts,
  CAST((epoch_us(next_order_ts) - epoch_us(anchor_1)) // 60000000 AS BIGINT) AS gap_minutes
FROM n
"""

FIRST_LOSS_COHORTS_SQL = f"""
WITH a AS ({LOSS_ANCHORS_SQL}), p AS ({CUSTOMER_LOSS_PROFILE_SQL})
SELECT CAST(date_trunc('month', a.anchor_1) AS DATE) AS first_loss_month, count(*) AS customers,
  CAST(sum(p.profit_before_1) AS DECIMAL(38,2)) AS profit_before,
  CAST(sum(p.profit_from_1) AS DECIMAL(38,2)) AS profit_from,
  count(CASE WHEN p.customer_profit >= 0 THEN 1 END) AS still_profitable
FROM a JOIN p ON a.customer_id = p.customer_id
WHERE a.anchor_1 IS NOT NULL
GROUP BY 1
"""

TOP_LOSS_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_profit, customer_id) AS INTEGER) AS rank,
  customer_id, customer_profit
FROM ({CUSTOMER_PROFIT_SQL}) c
WHERE customer_id IS NOT NULL AND customer_profit IS NOT NULL
ORDER BY customer_profit, customer_id LIMIT 10
"""

TOP_LOSS_PRODUCTS_SQL = f"""
WITH {_LIVE},
p AS (SELECT product_id, CAST(sum(order_profit_per_order) AS DECIMAL(38,2)) AS profit,
        count(CASE WHEN order_profit_per_order < 0 THEN 1 END) AS loss_items
      FROM live WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY profit, product_id) AS INTEGER) AS rank, product_id, profit, loss_items
FROM p WHERE profit IS NOT NULL ORDER BY profit, product_id LIMIT 10
"""

DISCOUNT_BAND_LOSS_RATE_SQL = f"""
WITH {_ORDERS},
b AS (SELECT *, CAST(floor(CASE WHEN CAST(order_sales AS DOUBLE) <> 0
          THEN CAST(order_discounts AS DOUBLE) / CAST(order_sales AS DOUBLE) END / 0.05 + 1e-9) * 0.05
        AS DECIMAL(6,2)) AS discount_band FROM orders)
SELECT seller_market, discount_band, count(*) AS orders,
  count(CASE WHEN order_profit < 0 THEN 1 END) AS loss_orders,
  count(CASE WHEN order_profit < 0 THEN 1 END) / count(*) AS loss_share,
  CAST(-sum(CASE WHEN order_profit < 0 THEN order_profit ELSE 0 END) AS DECIMAL(38,2)) AS lost_profit,
  CAST(sum(order_profit) AS DECIMAL(38,2)) AS total_profit
FROM b GROUP BY seller_market, discount_band
"""

CUSTOMER_CHURN_AFTER_LOSS_SQL = f"""
WITH {_ORDERS},
o AS (SELECT customer_id, order_id, order_ts, sum(order_profit) AS order_profit FROM orders
      WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY customer_id, order_id, order_ts),
nowt AS (SELECT max(order_ts) AS t FROM o),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_ts DESC, order_id DESC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY customer_id) AS n, min(order_ts) OVER (PARTITION BY customer_id) AS f
      FROM o),
c AS (SELECT customer_id, n AS orders, order_ts AS last_order_ts,
        CAST(order_profit AS DECIMAL(38,2)) AS last_order_profit,
        (epoch_us(order_ts) - epoch_us(f)) / (n - 1) / 86400000000.0 AS mean_gap_days,
        (epoch_us((SELECT t FROM nowt)) - epoch_us(order_ts)) / 86400000000.0 AS days_silent
      FROM r WHERE rn = 1 AND n >= 2)
SELECT * FROM c WHERE last_order_profit < 0 AND days_silent > mean_gap_days
"""

PRODUCT_LOSS_CONTRIBUTION_SQL = f"""
WITH {_LIVE},
o AS (SELECT order_id, sum(order_profit_per_order) AS p FROM live WHERE order_id IS NOT NULL GROUP BY order_id),
lo AS (SELECT order_id FROM o WHERE p < 0),
x AS (SELECT l.* FROM live l JOIN lo ON l.order_id = lo.order_id)
SELECT product_id, min(product_category) AS product_category, count(DISTINCT order_id) AS loss_orders,
  count(DISTINCT order_id) / (SELECT count(*) FROM lo) AS loss_order_share,
  CAST(sum(order_profit_per_order) AS DECIMAL(38,2)) AS profit_in_loss_orders,
  count(DISTINCT customer_id) AS loss_customers
FROM x GROUP BY product_id
"""

LATE_DELIVERY_PROFIT_IMPACT_SQL = f"""
WITH {_ORDERS}
SELECT seller_market, shipment_days_scheduled, shipment_days_actual > shipment_days_scheduled AS is_late,
  count(*) AS orders, count(CASE WHEN order_profit < 0 THEN 1 END) AS loss_orders,
  count(CASE WHEN order_profit < 0 THEN 1 END) / count(*) AS loss_share,
  CAST(sign(CAST(sum(order_profit) * 100 AS HUGEINT))
       * ((abs(CAST(sum(order_profit) * 100 AS HUGEINT)) * 20000 + count(order_profit))
          // (2 * count(order_profit))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) AS mean_order_profit,
  CAST(sum(order_profit) AS DECIMAL(38,2)) AS total_profit
FROM orders GROUP BY seller_market, shipment_days_scheduled, shipment_days_actual > shipment_days_scheduled
"""

REPEAT_LOSS_PRODUCTS_SQL = f"""
WITH {_LIVE},
o AS (SELECT order_id, sum(order_profit_per_order) AS p FROM live WHERE order_id IS NOT NULL GROUP BY order_id),
x AS (SELECT l.* FROM live l JOIN o ON l.order_id = o.order_id WHERE o.p < 0 AND l.customer_id IS NOT NULL)
SELECT customer_id, product_id, min(product_category) AS product_category,
  count(DISTINCT order_id) AS loss_orders,
  CAST(sum(order_profit_per_order) AS DECIMAL(38,2)) AS profit_in_loss_orders
FROM x GROUP BY customer_id, product_id HAVING count(DISTINCT order_id) >= 2
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_LIVE},
held AS (SELECT DISTINCT order_id, product_id FROM live WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
  orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
"""

CUSTOMER_PROFIT_CURVE_SQL = f"""
WITH known AS (SELECT customer_id, customer_profit FROM ({CUSTOMER_PROFIT_SQL}) p
               WHERE customer_id IS NOT NULL AND customer_profit IS NOT NULL),
ranked AS (SELECT customer_profit, row_number() OVER best AS place,
             sum(customer_profit) OVER (best ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS so_far
           FROM known WINDOW best AS (ORDER BY customer_profit DESC, customer_id)),
ranks AS (SELECT CAST(p AS INTEGER) AS percent, p * (SELECT count(*) FROM known) // 100 AS customers
          FROM range(1, 101) r(p))
SELECT percent, customers, CAST(coalesce(so_far, 0) AS DECIMAL(38,2)) AS cumulative_profit,
  CAST(customer_profit AS DECIMAL(38,2)) AS last_profit,
  coalesce(so_far, 0)::DOUBLE / nullif((SELECT sum(customer_profit) FROM known), 0)::DOUBLE AS profit_share
FROM ranks LEFT JOIN ranked ON place = customers
"""

ACQUISITION_COHORTS_SQL = f"""
WITH {_ORDERS},
o AS (SELECT customer_id, date_trunc('month', order_ts) AS month, order_profit FROM orders
      WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort FROM o GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS customers FROM firsts GROUP BY cohort),
grid AS (SELECT cohort, customers, unnest(range(0, 1 + date_diff('month', cohort, (SELECT max(month) FROM o)))) AS since FROM sizes)
SELECT CAST(g.cohort AS DATE) AS cohort_month, CAST(since AS INTEGER) AS months_since, customers,
  count(DISTINCT CASE WHEN date_diff('month', g.cohort, month) = since THEN customer_id END) AS active_customers,
  count(DISTINCT CASE WHEN order_profit < 0 THEN customer_id END) AS customers_with_loss,
  CAST(coalesce(sum(order_profit), 0) AS DECIMAL(38,2)) AS cumulative_profit
FROM grid g JOIN (SELECT * FROM o JOIN firsts USING (customer_id)) x
  ON x.cohort = g.cohort AND date_diff('month', g.cohort, month) <= since
GROUP BY g.cohort, since, customers
"""

DISCOUNT_CAP_SCENARIOS_SQL = f"""
WITH {_LIVE},
caps AS (SELECT CAST(r AS DECIMAL(3,2)) AS max_rate FROM (VALUES (0.00), (0.05), (0.10), (0.15), (0.20), (NULL)) v(r)),
items AS (SELECT *, order_profit_per_order
            + coalesce(greatest(CASE WHEN order_item_sales IS NOT NULL AND order_item_discount IS NOT NULL
                                THEN order_item_discount - max_rate * order_item_sales END, 0), 0) AS profit
          FROM live, caps),
priced AS (SELECT max_rate, customer_id, sum(profit) AS profit FROM items GROUP BY max_rate, {ORDER_GROUP}),
people AS (SELECT max_rate, customer_id, sum(profit) AS profit FROM priced GROUP BY max_rate, customer_id)
SELECT max_rate,
  (SELECT count(*) FROM priced p WHERE p.max_rate IS NOT DISTINCT FROM c.max_rate AND profit < 0) AS loss_orders,
  (SELECT count(*) FROM people p WHERE p.max_rate IS NOT DISTINCT FROM c.max_rate AND NOT coalesce(profit >= 0, FALSE)) AS unprofitable_customers,
  (SELECT CAST(coalesce(sum(profit), 0) AS DECIMAL(38,4)) FROM people p WHERE p.max_rate IS NOT DISTINCT FROM c.max_rate) AS total_profit
FROM caps c
"""

PROFIT_CHANGE_BRIDGE_SQL = f"""
WITH {_LIVE},
s AS (SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, product_id, sum(order_item_quantity)::DOUBLE AS q,
        sum(order_item_sales) AS sales, sum(order_item_total) AS total, sum(order_profit_per_order) AS profit
      FROM live WHERE order_item_quantity > 0 AND product_id IS NOT NULL AND order_ts IS NOT NULL AND order_item_sales IS NOT NULL
        AND order_item_total IS NOT NULL AND order_profit_per_order IS NOT NULL GROUP BY 1, 2),
months AS (SELECT DISTINCT month FROM s WHERE month - INTERVAL 1 YEAR IN (SELECT month FROM s)),
new AS (SELECT s.*, sales / q AS price, (sales - total) / q AS discount FROM s JOIN months USING (month)),
old AS (SELECT CAST(s.month + INTERVAL 1 YEAR AS DATE) AS month, product_id, profit, profit / q AS margin, sales / q AS price,
          (sales - total) / q AS discount, (total - profit) / q AS cost
        FROM s WHERE s.month + INTERVAL 1 YEAR IN (SELECT month FROM months))
SELECT month, CAST(sum(old.profit) AS DECIMAL(38,2)) AS profit_year_before,
  CAST(sum(CASE WHEN new.q IS NULL THEN 0 WHEN old.cost IS NULL THEN new.profit ELSE old.profit END) AS DECIMAL(38,2)) AS after_range,
  sum(coalesce(new.q * old.margin, new.profit, 0)::DOUBLE) AS after_units,
  sum(coalesce(new.q * (new.price - old.discount - old.cost), new.profit, 0)::DOUBLE) AS after_prices,
  sum(coalesce(new.q * (new.price - new.discount - old.cost), new.profit, 0)::DOUBLE) AS after_discounts,
  CAST(sum(new.profit) AS DECIMAL(38,2)) AS profit
FROM new FULL JOIN old USING (month, product_id) GROUP BY month
"""
