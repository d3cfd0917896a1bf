"""Reference SQL for past states and the retained history of the refined tables."""

from __future__ import annotations

from lakeshore.plans.orders_sql import CLEAN_ORDERS_SQL, CUSTOMER_COLUMNS, LATEST_CUSTOMERS_SQL, LATEST_ORDERS_SQL, ORDER_COLUMNS

NTH_DAY = "(SELECT DISTINCT ingestion_date FROM order_landing ORDER BY 1 LIMIT 1 OFFSET {})"


def _orders_where(sql: str, condition: str) -> str:
    return sql.replace("WHERE order_id IS NOT NULL", f"WHERE {condition} AND order_id IS NOT NULL")


def orders_as_of_version_sql(version: int = 10) -> str:
    return f"SELECT {ORDER_COLUMNS} FROM ({_orders_where(LATEST_ORDERS_SQL, f'ingestion_date <= {NTH_DAY.format(version - 1)}')})"


def orders_as_of_time_sql(at: str = "2024-02-01") -> str:
    return f"SELECT {ORDER_COLUMNS} FROM ({_orders_where(LATEST_ORDERS_SQL, f"_ingestion_ts <= TIMESTAMPTZ '{at} 00:00:00+00'")})"


def customers_as_of_time_sql(at: str = "2024-02-01") -> str:
    sql = LATEST_CUSTOMERS_SQL.replace("WHERE customer_id IS NOT NULL", f"WHERE _ingestion_ts <= TIMESTAMPTZ '{at} 00:00:00+00' AND customer_id IS NOT NULL")
    return f"SELECT {CUSTOMER_COLUMNS} FROM ({sql})"


LOAD_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingestion_date) AS INTEGER) AS version, ingestion_date, 'UPSERT' AS operation, count(*) AS rows_landed,
       count(DISTINCT order_id) FILTER (WHERE customer_id IS NOT NULL) AS orders_upserted
FROM order_landing GROUP BY ingestion_date
"""

PREVIOUS_VERSION_COUNT_SQL = f"""
SELECT CAST(n - 1 AS INTEGER) AS version,
       (SELECT count(DISTINCT order_id) FROM order_landing WHERE customer_id IS NOT NULL
          AND ingestion_date < (SELECT max(ingestion_date) FROM order_landing)) AS row_count
FROM (SELECT count(DISTINCT ingestion_date) AS n FROM order_landing) WHERE n > 1
"""


def expired_history_sql(cutoff: str = "2024-03-25") -> str:
    daily = CLEAN_ORDERS_SQL.replace("_ingestion_ts\nFROM (", "_ingestion_ts, ingestion_date\nFROM (").replace(
        "AS _bronze_path, _ingestion_ts\n", "AS _bronze_path, _ingestion_ts, ingestion_date\n")
    latest = LATEST_ORDERS_SQL.replace(CLEAN_ORDERS_SQL, daily).replace("PARTITION BY order_id\n", "PARTITION BY order_id, ingestion_date\n")
    return f"""
SELECT order_id, ingestion_date, _ingestion_ts, order_status, total_amount, order_date, next IS NULL AS is_current
FROM (SELECT *, lead(_ingestion_ts) OVER (PARTITION BY order_id ORDER BY ingestion_date) AS next FROM ({latest}))
WHERE next IS NULL OR next > TIMESTAMPTZ '{cutoff} 00:00:00+00'
"""
