"""Reference SQL for the order and customer queries, in a portable dialect.

Each constant states what the matching query returns, as plain SQL over the
landing tables registered as views (``order_landing``, ``customer_landing``).
It is written for DuckDB, so that an engine other than Spark checks the Spark
plans.  Processing-time columns (``_silver_ts``, ``last_updated_ts``) are
NULL here; they are not part of what a query promises.

Means of money are rounded half up from the exact quotient with integer
arithmetic, which is valid because cleaned amounts are never negative.
"""

from __future__ import annotations


def _exact_mean(x: str) -> str:
    """Half-up rounded mean of a non-negative DECIMAL(18,4) column, NULL if empty."""
    return (
        f"CASE WHEN COUNT({x}) > 0 THEN CAST(CAST((2 * CAST(SUM({x}) * 10000 AS HUGEINT) + COUNT({x})) "
        f"// (2 * COUNT({x})) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) END"
    )


def _initcap(x: str) -> str:
    return (
        f"array_to_string(list_transform(string_split(lower({x}), ' '), "
        f"lambda w: upper(w[1:1]) || w[2:]), ' ')"
    )


CLEAN_ORDERS_SQL = """
SELECT order_id, customer_id, product_id, quantity, unit_price,
       TRY_CAST(quantity * unit_price AS DECIMAL(18,4)) AS total_amount,
       order_status, order_date, order_ts, _bronze_path,
       CAST(NULL AS TIMESTAMP) AS _silver_ts,
       CASE WHEN unit_price IS NULL OR quantity IS NULL THEN FALSE
            WHEN order_status IS NULL THEN NULL
            ELSE order_status IN ('PENDING', 'CONFIRMED', 'SHIPPED', 'DELIVERED', 'CANCELLED') END AS dq_passed,
       _ingestion_ts
FROM (
  SELECT order_id, customer_id, product_id,
         CASE WHEN quantity >= 0 THEN quantity END AS quantity,
         CASE WHEN TRY_CAST(unit_price AS DECIMAL(18,4)) >= 0 THEN TRY_CAST(unit_price AS DECIMAL(18,4)) END AS unit_price,
         upper(trim(order_status, ' ')) AS order_status,
         CAST(timezone('UTC', order_ts) AS DATE) AS order_date,
         order_ts, _source_path AS _bronze_path, _ingestion_ts
  FROM order_landing
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
) c
"""

LATEST_ORDERS_SQL = f"""
SELECT * FROM ({CLEAN_ORDERS_SQL}) c
QUALIFY row_number() OVER (
  PARTITION BY order_id
  ORDER BY _ingestion_ts DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
           quantity DESC NULLS LAST, unit_price DESC NULLS LAST, order_status DESC NULLS LAST,
           order_ts DESC NULLS LAST, _bronze_path DESC NULLS LAST) = 1
"""

ORDER_COLUMNS = ("order_id, customer_id, product_id, quantity, unit_price, total_amount, order_status, "
                 "order_date, order_ts, _bronze_path, _silver_ts, dq_passed")

CLEAN_ORDERS_OUT_SQL = f"SELECT {ORDER_COLUMNS} FROM ({CLEAN_ORDERS_SQL}) c"
LATEST_ORDERS_OUT_SQL = f"SELECT {ORDER_COLUMNS} FROM ({LATEST_ORDERS_SQL}) l"

CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, full_name, email,
       CASE WHEN email IS NULL THEN NULL WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1)
            ELSE '' END AS email_domain,
       country, upper(substr(country, 1, 2)) AS country_code, signup_date,
       CAST(NULL AS TIMESTAMP) AS _silver_ts, _ingestion_ts, ingestion_date
FROM (
  SELECT customer_id, trim(concat_ws(' ', first_name, last_name), ' ') AS full_name,
         lower(trim(email, ' ')) AS email, {_initcap("trim(country, ' ')")} AS country,
         signup_date, _ingestion_ts, ingestion_date
  FROM customer_landing WHERE customer_id IS NOT NULL
) c
"""

LATEST_CUSTOMERS_SQL = f"""
SELECT * FROM ({CLEAN_CUSTOMERS_SQL}) c
QUALIFY row_number() OVER (
  PARTITION BY customer_id
  ORDER BY _ingestion_ts DESC, full_name DESC NULLS LAST, email DESC NULLS LAST,
           country DESC NULLS LAST, signup_date DESC NULLS LAST) = 1
"""

CUSTOMER_COLUMNS = "customer_id, full_name, email, email_domain, country, country_code, signup_date, _silver_ts"
CLEAN_CUSTOMERS_OUT_SQL = f"SELECT {CUSTOMER_COLUMNS} FROM ({CLEAN_CUSTOMERS_SQL}) c"
LATEST_CUSTOMERS_OUT_SQL = f"SELECT {CUSTOMER_COLUMNS} FROM ({LATEST_CUSTOMERS_SQL}) l"


def customer_daily_sql(day: str = "2024-01-15") -> str:
    return f"""
WITH o AS (SELECT * FROM ({LATEST_ORDERS_SQL}) l WHERE order_date = DATE '{day}'),
cust AS (SELECT * FROM ({LATEST_CUSTOMERS_SQL}) lc),
top AS (
  SELECT customer_id, product_id FROM (SELECT customer_id, product_id, count(*) AS n FROM o GROUP BY ALL) t
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_id ASC NULLS LAST) = 1
),
agg AS (
  SELECT customer_id,
         CAST(count(*) AS BIGINT) AS total_orders,
         CAST(count(*) FILTER (WHERE order_status = 'DELIVERED') AS BIGINT) AS completed_orders,
         CAST(count(*) FILTER (WHERE order_status = 'CANCELLED') AS BIGINT) AS cancelled_orders,
         CAST(sum(CASE WHEN order_status = 'DELIVERED' THEN total_amount END) AS DECIMAL(18,4)) AS total_revenue,
         {_exact_mean("CASE WHEN order_status = 'DELIVERED' THEN total_amount END")} AS avg_order_value,
         avg(CAST(dq_passed AS DOUBLE)) AS dq_pass_rate
  FROM o GROUP BY customer_id
)
SELECT DATE '{day}' AS report_date, a.customer_id, c.full_name, c.country, a.total_orders,
       a.completed_orders, a.cancelled_orders, a.total_revenue, a.avg_order_value,
       t.product_id AS top_product_id, a.dq_pass_rate
FROM agg a LEFT JOIN cust c USING (customer_id) LEFT JOIN top t USING (customer_id)
"""


CUSTOMER_LTV_SQL = f"""
WITH d AS (SELECT * FROM ({LATEST_ORDERS_SQL}) l WHERE order_status = 'DELIVERED'),
cust AS (SELECT * FROM ({LATEST_CUSTOMERS_SQL}) lc),
t AS (
  SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
         CAST(count(*) AS BIGINT) AS lifetime_orders,
         CAST(sum(total_amount) AS DECIMAL(18,4)) AS lifetime_revenue,
         {_exact_mean("total_amount")} AS avg_order_value
  FROM d GROUP BY customer_id
)
SELECT t.customer_id, c.full_name, c.country, c.email_domain, t.first_order_date, t.last_order_date,
       t.lifetime_orders, t.lifetime_revenue, t.avg_order_value,
       CASE WHEN t.lifetime_revenue >= 10000 THEN 'PLATINUM' WHEN t.lifetime_revenue >= 1000 THEN 'GOLD'
            WHEN t.lifetime_revenue >= 100 THEN 'SILVER' ELSE 'BRONZE' END AS customer_segment,
       CAST(NULL AS TIMESTAMP) AS last_updated_ts
FROM t LEFT JOIN cust c USING (customer_id)
"""


def product_daily_sql(day: str = "2024-01-15") -> str:
    return f"""
WITH p AS (
  SELECT order_date, product_id, CAST(sum(quantity) AS BIGINT) AS units_sold,
         CAST(sum(total_amount) AS DECIMAL(18,4)) AS gross_revenue, CAST(count(*) AS BIGINT) AS order_count,
         {_exact_mean("unit_price")} AS avg_unit_price
  FROM ({LATEST_ORDERS_SQL}) l
  WHERE order_date = DATE '{day}' AND order_status = 'DELIVERED'
  GROUP BY order_date, product_id
)
SELECT order_date AS report_date, product_id, units_sold, gross_revenue, order_count, avg_unit_price,
       CAST(rank() OVER (PARTITION BY order_date ORDER BY gross_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM p
"""


SEGMENT_SUMMARY_SQL = f"""
SELECT customer_segment, CAST(count(*) AS BIGINT) AS customer_count,
       CAST(sum(lifetime_revenue) AS DECIMAL(18,4)) AS total_revenue,
       avg(CAST(lifetime_orders AS DOUBLE)) AS avg_orders
FROM ({CUSTOMER_LTV_SQL}) ltv GROUP BY customer_segment
ORDER BY total_revenue DESC NULLS LAST, customer_segment
"""


def top_customers_sql(day: str = "2024-01-15") -> str:
    return f"""
SELECT customer_id, full_name, country, total_revenue, total_orders, completed_orders, dq_pass_rate
FROM ({customer_daily_sql(day)}) d
ORDER BY total_revenue DESC NULLS LAST, customer_id LIMIT 10
"""


def top_products_sql(day: str = "2024-01-15") -> str:
    return f"""
SELECT product_id, revenue_rank, gross_revenue, units_sold, order_count, avg_unit_price
FROM ({product_daily_sql(day)}) p
ORDER BY revenue_rank, product_id NULLS LAST LIMIT 10
"""


TOP_COUNTRIES_SQL = f"""
SELECT country, CAST(count(*) AS BIGINT) AS customer_count
FROM ({LATEST_CUSTOMERS_SQL}) c GROUP BY country
ORDER BY customer_count DESC, country NULLS LAST LIMIT 10
"""


def status_summary_sql(day: str = "2024-01-15") -> str:
    return f"""
SELECT order_date, order_status, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(18,4)) AS total_amount, avg(CAST(dq_passed AS DOUBLE)) AS pass_rate
FROM ({LATEST_ORDERS_SQL}) l WHERE order_date = DATE '{day}'
GROUP BY order_date, order_status ORDER BY order_date, order_status NULLS FIRST
"""


LANDED_BY_DAY_FORMAT_SQL = """
SELECT ingestion_date, _file_format, CAST(count(*) AS BIGINT) AS row_count
FROM order_landing GROUP BY ingestion_date, _file_format
ORDER BY ingestion_date DESC, _file_format
"""

LANDED_CUSTOMERS_BY_DAY_SQL = """
SELECT ingestion_date, CAST(count(*) AS BIGINT) AS row_count
FROM customer_landing GROUP BY ingestion_date ORDER BY ingestion_date DESC
"""

LATE_ARRIVALS_SQL = """
SELECT ingestion_date, order_date, CAST(ingestion_date - order_date AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM (SELECT ingestion_date, order_id, CAST(timezone('UTC', order_ts) AS DATE) AS order_date
      FROM order_landing WHERE order_ts IS NOT NULL) r
WHERE order_date < ingestion_date
GROUP BY ingestion_date, order_date
"""

REJECTED_ORDERS_SQL = """
SELECT *, CASE WHEN order_id IS NULL AND customer_id IS NULL THEN 'order_id and customer_id are null'
               WHEN order_id IS NULL THEN 'order_id is null' ELSE 'customer_id is null' END AS reason
FROM order_landing WHERE order_id IS NULL OR customer_id IS NULL
"""

CUSTOMER_VERSIONS_SQL = f"""
WITH loads AS (
  SELECT * FROM ({CLEAN_CUSTOMERS_SQL}) c
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, ingestion_date
    ORDER BY _ingestion_ts DESC, full_name DESC NULLS LAST, email DESC NULLS LAST,
             country DESC NULLS LAST, signup_date DESC NULLS LAST) = 1
),
marked AS (
  SELECT *, lag(struct_pack(full_name, email, country, signup_date)) OVER w AS prev
  FROM loads WINDOW w AS (PARTITION BY customer_id ORDER BY _ingestion_ts, ingestion_date)
),
kept AS (
  SELECT * FROM marked
  WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(full_name, email, country, signup_date)
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version_no, full_name, email, email_domain,
       country, country_code, signup_date, _ingestion_ts AS valid_from, lead(_ingestion_ts) OVER w AS valid_to,
       lead(_ingestion_ts) OVER w IS NULL AS is_current
FROM kept WINDOW w AS (PARTITION BY customer_id ORDER BY _ingestion_ts, ingestion_date)
"""
