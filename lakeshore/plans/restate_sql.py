"""Reference SQL for restated marts and deleted orders, over the landing tables."""

from __future__ import annotations

from lakeshore.plans.orders_sql import LATEST_ORDERS_SQL, ORDER_COLUMNS

ORDERS_WITHOUT_DELETED_SQL = f"""
SELECT {ORDER_COLUMNS} FROM ({LATEST_ORDERS_SQL}) l
WHERE NOT EXISTS (SELECT 1 FROM order_deletions d WHERE d.order_id = l.order_id AND d._ingestion_ts >= l._ingestion_ts)
"""


def restated_days_sql(day: str = "2024-01-15") -> str:
    """Order days touched by one landing day, with their totals before and after it was loaded."""
    before, after = (LATEST_ORDERS_SQL.replace("FROM order_landing\n  WHERE", f"FROM order_landing\n  WHERE ingestion_date {sign} DATE '{day}' AND")
                     for sign in ("<", "<="))
    totals = """SELECT order_date, count(*) AS orders, CAST(sum(CASE WHEN order_status = 'DELIVERED' THEN total_amount END) AS DECIMAL(18,4)) AS revenue
                FROM {} GROUP BY order_date"""
    return f"""
WITH before AS ({before}), after AS ({after}),
loaded AS (SELECT DISTINCT order_id FROM order_landing WHERE ingestion_date = DATE '{day}' AND order_id IS NOT NULL AND customer_id IS NOT NULL),
touched AS (SELECT order_date FROM before SEMI JOIN loaded USING (order_id) UNION SELECT order_date FROM after SEMI JOIN loaded USING (order_id)),
b AS ({totals.format('before')}), a AS ({totals.format('after')})
SELECT t.order_date AS report_date, coalesce(b.orders, 0) AS orders_before, coalesce(a.orders, 0) AS orders_after,
       b.revenue AS revenue_before, a.revenue AS revenue_after
FROM touched t LEFT JOIN b ON b.order_date = t.order_date LEFT JOIN a ON a.order_date = t.order_date
WHERE t.order_date IS NOT NULL
"""


def orders_without_files_sql(day: str = "2024-01-15", file_format: str = "avro") -> str:
    """The latest record of every order among the rows of all files but those of one day and format."""
    files = f"SELECT _source_path FROM order_landing WHERE ingestion_date = DATE '{day}' AND _file_format = '{file_format}'"
    rows = LATEST_ORDERS_SQL.replace("FROM order_landing\n  WHERE", f"FROM order_landing\n  WHERE _source_path NOT IN ({files}) AND")
    return f"SELECT {ORDER_COLUMNS} FROM ({rows})"


def layer_reconciliation_sql(day: str = "2024-01-15") -> str:
    """Rows of one landing day by what became of them."""
    before, after = (LATEST_ORDERS_SQL.replace("FROM order_landing\n  WHERE", f"FROM order_landing\n  WHERE ingestion_date {sign} DATE '{day}' AND")
                     for sign in ("<", "<="))
    return f"""
WITH before AS ({before}), after AS ({after}),
landed AS (SELECT order_id, order_id IS NULL OR customer_id IS NULL AS lacks FROM order_landing WHERE ingestion_date = DATE '{day}'),
loaded AS (SELECT DISTINCT order_id FROM landed WHERE NOT lacks),
counts AS (
  SELECT (SELECT count(*) FROM landed) AS raw_landed,
         (SELECT count(*) FROM landed WHERE lacks) AS raw_missing_key,
         (SELECT count(*) FROM landed WHERE NOT lacks) - (SELECT count(*) FROM loaded) AS raw_duplicate,
         (SELECT count(*) FROM before) AS refined_before,
         (SELECT count(*) FROM after) AS refined_after,
         (SELECT count(*) FROM loaded ANTI JOIN before USING (order_id)) AS refined_inserted,
         (SELECT count(*) FROM loaded SEMI JOIN before USING (order_id)) AS refined_updated,
         (SELECT count(*) FROM after SEMI JOIN loaded USING (order_id) WHERE order_date IS DISTINCT FROM DATE '{day}') AS refined_other_day,
         (SELECT count(*) FROM after ANTI JOIN loaded USING (order_id) WHERE order_date = DATE '{day}') AS refined_kept,
         (SELECT count(*) FROM after WHERE order_date = DATE '{day}') AS mart_orders,
         (SELECT count(DISTINCT customer_id) FROM after WHERE order_date = DATE '{day}') AS mart_rows
)
SELECT name AS measure, value AS row_count FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME name VALUE value)
"""
