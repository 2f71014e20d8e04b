"""Plain-SQL statements of what the cleaning jobs return, for checking the
DataFrame implementation with an independent engine (DuckDB dialect) over
the same tables registered as views under their names."""

# Export time text in full: month/day/year hour:minute, optional :ss and .fff.
_TS_PATTERN = r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(:(\d{2})(\.(\d{3}))?)?"


def _parts(col: str) -> str:
    p = _TS_PATTERN
    return f"""
      regexp_full_match({col}, '{p}') AS {col}__m,
      CAST(NULLIF(regexp_extract({col}, '{p}', 1), '') AS INTEGER) AS {col}__mo,
      CAST(NULLIF(regexp_extract({col}, '{p}', 2), '') AS INTEGER) AS {col}__d,
      CAST(NULLIF(regexp_extract({col}, '{p}', 3), '') AS INTEGER) AS {col}__y,
      CAST(NULLIF(regexp_extract({col}, '{p}', 4), '') AS INTEGER) AS {col}__h,
      CAST(NULLIF(regexp_extract({col}, '{p}', 5), '') AS INTEGER) AS {col}__mi,
      COALESCE(CAST(NULLIF(regexp_extract({col}, '{p}', 7), '') AS INTEGER), 0) AS {col}__s,
      COALESCE(CAST(NULLIF(regexp_extract({col}, '{p}', 9), '') AS INTEGER), 0) AS {col}__ms"""


def _ok(col: str) -> str:
    return f"""({col}__m AND {col}__h <= 23 AND {col}__mi <= 59 AND {col}__s <= 59
        AND TRY_CAST(printf('%04d-%02d-%02d', {col}__y, {col}__mo, {col}__d) AS DATE) IS NOT NULL)"""


def _valid(col: str) -> str:
    return f"({col} IS NULL OR COALESCE({_ok(col)}, FALSE))"


def _ts(col: str) -> str:
    return f"""CASE WHEN {_ok(col)} THEN
        CAST(make_timestamp({col}__y, {col}__mo, {col}__d, {col}__h, {col}__mi, 0)
             + CASE WHEN {col}__s * 1000 + {col}__ms >= 29999 THEN INTERVAL 1 MINUTE ELSE INTERVAL 0 MINUTE END
             AS TIMESTAMP) END"""


PARSED_ITEMS_SQL = f"""
SELECT *, {_parts('order_date_dateorders')}, {_parts('shipping_date_dateorders')}
FROM order_items
"""

CLEAN_ORDER_ITEMS_SQL = f"""
SELECT
  order_item_id, order_id, customer_id, order_status, delivery_status,
  order_item_discount, order_item_discount_rate, order_item_total, order_profit_per_order,
  customer_city, customer_state,
  CASE WHEN lower(rtrim(customer_country)) = 'ee. uu.' THEN 'United States' ELSE customer_country END AS customer_country,
  customer_segment, order_city, order_state,
  CASE WHEN lower(rtrim(order_country)) = 'estados unidos' THEN 'United States'
       WHEN lower(rtrim(order_country)) = 'reino unido' THEN 'United Kingdom'
       ELSE order_country END AS order_country,
  order_region,
  type AS payment_type,
  days_for_shipping_real AS shipment_days_actual,
  days_for_shipment_scheduled AS shipment_days_scheduled,
  category_name AS product_category,
  department_name AS product_department,
  market AS seller_market,
  order_item_cardprod_id AS product_id,
  sales AS order_item_sales,
  order_item_quantity, order_item_product_price, order_item_profit_ratio, product_name,
  {_ts('order_date_dateorders')} AS order_ts,
  {_ts('shipping_date_dateorders')} AS shipping_ts,
  CAST(order_item_total - order_profit_per_order AS DECIMAL(10,2)) AS order_cost,
  CASE lower(rtrim(order_status))
    WHEN 'complete' THEN 'Complete or Expecting'
    WHEN 'pending' THEN 'Complete or Expecting'
    WHEN 'closed' THEN 'Incomplete'
    WHEN 'payment_review' THEN 'Complete or Expecting'
    WHEN 'suspected_fraud' THEN 'Incomplete'
    WHEN 'on_hold' THEN 'Complete or Expecting'
    WHEN 'processing' THEN 'Complete or Expecting'
    WHEN 'canceled' THEN 'Incomplete'
    WHEN 'pending_payment' THEN 'Complete or Expecting'
  END AS status_group
FROM ({PARSED_ITEMS_SQL}) p
WHERE {_valid('order_date_dateorders')} AND {_valid('shipping_date_dateorders')}
"""

INVALID_DATE_ROWS_SQL = f"""
SELECT order_item_id, 'order_date' AS field, order_date_dateorders AS raw_text
FROM ({PARSED_ITEMS_SQL}) p WHERE NOT {_valid('order_date_dateorders')}
UNION ALL
SELECT order_item_id, 'shipping_date' AS field, shipping_date_dateorders AS raw_text
FROM ({PARSED_ITEMS_SQL}) p WHERE NOT {_valid('shipping_date_dateorders')}
"""

LIVE_ITEMS_SQL = f"""
SELECT order_item_id, order_id, customer_id, order_ts, order_status, status_group,
       order_item_sales, order_item_total, order_profit_per_order, order_cost
FROM ({CLEAN_ORDER_ITEMS_SQL}) c
WHERE status_group = 'Complete or Expecting'
"""

ORDER_STATUS_AUDIT_SQL = """
SELECT order_status, count(*) AS items,
  CASE lower(rtrim(order_status))
    WHEN 'complete' THEN 'Complete or Expecting'
    WHEN 'pending' THEN 'Complete or Expecting'
    WHEN 'closed' THEN 'Incomplete'
    WHEN 'payment_review' THEN 'Complete or Expecting'
    WHEN 'suspected_fraud' THEN 'Incomplete'
    WHEN 'on_hold' THEN 'Complete or Expecting'
    WHEN 'processing' THEN 'Complete or Expecting'
    WHEN 'canceled' THEN 'Incomplete'
    WHEN 'pending_payment' THEN 'Complete or Expecting'
  END AS status_group
FROM order_items GROUP BY order_status
"""

COUNTRY_SPELLING_AUDIT_SQL = """
SELECT 'customer_country' AS column_name, customer_country AS raw_value, count(*) AS items,
  CASE WHEN lower(rtrim(customer_country)) = 'ee. uu.' THEN 'United States' ELSE customer_country END AS cleaned_value
FROM order_items GROUP BY customer_country
UNION ALL
SELECT 'order_country', order_country, count(*),
  CASE WHEN lower(rtrim(order_country)) = 'estados unidos' THEN 'United States'
       WHEN lower(rtrim(order_country)) = 'reino unido' THEN 'United Kingdom'
       ELSE order_country END
FROM order_items GROUP BY order_country
"""


UNATTRIBUTED_ITEMS_SQL = f"""
SELECT order_item_id, order_id, customer_id, order_ts, status_group, order_profit_per_order,
  list_filter([CASE WHEN order_id IS NULL THEN 'order_id' END,
               CASE WHEN customer_id IS NULL THEN 'customer_id' END,
               CASE WHEN order_ts IS NULL THEN 'order_ts' END,
               CASE WHEN order_profit_per_order IS NULL THEN 'order_profit_per_order' END],
              lambda x: x IS NOT NULL) AS missing
FROM ({CLEAN_ORDER_ITEMS_SQL}) c
WHERE order_id IS NULL OR customer_id IS NULL OR order_ts IS NULL OR order_profit_per_order IS NULL
"""

DUPLICATE_REPORT_SQL = """
SELECT order_item_id, benefit_per_order, customer_id, customer_lname, customer_street, order_date_dateorders,
  order_customer_id, order_item_discount_rate, order_item_total, shipping_date_dateorders, duplicate_rank
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY benefit_per_order, customer_id, customer_lname, customer_street, order_date_dateorders,
                   order_customer_id, order_item_discount_rate, order_item_total, shipping_date_dateorders
      ORDER BY order_item_id) AS duplicate_rank
  FROM order_items) r
WHERE duplicate_rank > 1
"""

REEXPORTED_ITEM_GROUPS_SQL = """
WITH ids AS (SELECT DISTINCT * FROM order_items),
g AS (SELECT COLUMNS(* EXCLUDE (order_item_id)), list(order_item_id ORDER BY order_item_id) AS item_ids,
        CAST(count(*) AS INTEGER) AS copies
      FROM ids GROUP BY ALL)
SELECT item_ids[1] AS first_item_id, item_ids, copies FROM g WHERE copies >= 2
"""

RECOVER_UNATTRIBUTED_ITEMS_SQL = f"""
WITH clean AS ({CLEAN_ORDER_ITEMS_SQL}),
others AS (SELECT DISTINCT ON (order_item_id) order_item_id, order_customer_id, benefit_per_order FROM order_items),
orders AS (SELECT order_id, min(order_ts) AS first_ts,
             CASE WHEN count(DISTINCT customer_id) = 1 THEN min(customer_id) END AS only_customer
           FROM clean WHERE order_id IS NOT NULL GROUP BY order_id),
filled AS (SELECT c.order_item_id, c.order_id, coalesce(c.customer_id, order_customer_id, only_customer) AS customer_id,
             coalesce(c.order_ts, first_ts) AS order_ts,
             coalesce(c.order_profit_per_order, benefit_per_order,
                      CAST(round(order_item_total * order_item_profit_ratio, 2) AS DECIMAL(18,2))) AS order_profit_per_order
           FROM clean c JOIN others USING (order_item_id) LEFT JOIN orders o ON o.order_id = c.order_id
           WHERE c.order_id IS NULL OR c.customer_id IS NULL OR c.order_ts IS NULL OR c.order_profit_per_order IS NULL)
SELECT *, list_filter([CASE WHEN order_id IS NULL THEN 'order_id' END,
                       CASE WHEN customer_id IS NULL THEN 'customer_id' END,
                       CASE WHEN order_ts IS NULL THEN 'order_ts' END,
                       CASE WHEN order_profit_per_order IS NULL THEN 'order_profit_per_order' END],
                      lambda x: x IS NOT NULL) AS still_missing
FROM filled
"""

EXPORT_PROFIT_RECONCILIATION_SQL = f"""
WITH clean AS (SELECT DISTINCT order_item_id, status_group, order_ts FROM ({CLEAN_ORDER_ITEMS_SQL}) c),
judged AS (SELECT o.*, CASE WHEN c.order_item_id IS NULL THEN 'invalid_date'
             WHEN status_group IS NULL THEN 'unknown_status'
             WHEN status_group = 'Incomplete' THEN 'incomplete'
             WHEN order_id IS NULL OR customer_id IS NULL OR order_ts IS NULL OR order_profit_per_order IS NULL THEN 'unattributed'
             ELSE 'counted' END AS outcome
           FROM order_items o LEFT JOIN clean c USING (order_item_id))
SELECT outcome, count(order_item_id) AS items, count(order_item_id) - count(DISTINCT order_item_id) AS extra_copies,
  CAST(coalesce(sum(sales), 0) AS DECIMAL(38,2)) AS sales, CAST(coalesce(sum(order_profit_per_order), 0) AS DECIMAL(38,2)) AS profit
FROM unnest(['invalid_date', 'unknown_status', 'incomplete', 'unattributed', 'counted']) t(outcome)
LEFT JOIN judged USING (outcome) GROUP BY outcome
"""

DEDUPLICATED_ITEMS_SQL = f"""
WITH clean AS (SELECT DISTINCT * FROM ({CLEAN_ORDER_ITEMS_SQL}) c),
g AS (SELECT COLUMNS(* EXCLUDE (order_item_id)), min(order_item_id) AS kept, count(*) AS exported_rows,
        count(DISTINCT order_item_id) AS exported_ids
      FROM order_items GROUP BY ALL)
SELECT order_item_id, clean.order_id, clean.customer_id, order_ts, status_group, order_item_sales,
  clean.order_item_total, clean.order_profit_per_order, exported_rows, exported_ids
FROM g JOIN clean ON order_item_id = kept
"""

UNUSUAL_MARGIN_ITEMS_SQL = f"""
WITH items AS (SELECT DISTINCT order_item_id, product_id, order_item_profit_ratio, order_profit_per_order
               FROM ({CLEAN_ORDER_ITEMS_SQL}) c
               WHERE status_group = 'Complete or Expecting' AND product_id IS NOT NULL AND order_item_profit_ratio IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_item_profit_ratio) AS place,
             count(*) OVER (PARTITION BY product_id) AS n FROM items),
quartiles AS (SELECT product_id, max(CASE WHEN place = (n + 3) // 4 THEN order_item_profit_ratio END) AS q1,
                max(CASE WHEN place = (3 * n + 3) // 4 THEN order_item_profit_ratio END) AS q3
              FROM ranked GROUP BY product_id),
limits AS (SELECT product_id, CAST(q1 - 1.5 * (q3 - q1) AS DECIMAL(18,7)) AS low_limit,
             CAST(q3 + 1.5 * (q3 - q1) AS DECIMAL(18,7)) AS high_limit FROM quartiles)
SELECT items.*, low_limit, high_limit FROM items JOIN limits USING (product_id)
WHERE order_item_profit_ratio < low_limit OR order_item_profit_ratio > high_limit
"""
