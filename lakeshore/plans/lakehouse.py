"""The order lakehouse layout: raw, refined and mart tables under one root.

``create_layers`` creates three databases (raw, refined, marts) and the
tables of each, idempotently.  Tables are Parquet folders under ``root``;
their catalog names carry a prefix so that several lakehouses can live in one
session.

Besides the seven data tables there are two history tables (one record per
key and load day, for as-of reads and retention), a load log (one row per
write: table, version, operation, rows), a list of order days whose marts
streams have to rebuild, and the validation report of every nightly run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from lakeshore.sources import tables as T

MONEY = "decimal(18,4)"

RAW_ORDERS = (
    ("order_id", "string"), ("customer_id", "string"), ("product_id", "string"), ("quantity", "int"),
    ("unit_price", "double"), ("order_status", "string"), ("order_ts", "timestamp"),
    ("_source_path", "string"), ("_file_format", "string"), ("_ingestion_ts", "timestamp"),
    ("ingestion_date", "date"),
)
RAW_CUSTOMERS = (
    ("customer_id", "string"), ("first_name", "string"), ("last_name", "string"), ("email", "string"),
    ("country", "string"), ("signup_date", "date"), ("_source_path", "string"), ("_file_format", "string"),
    ("_ingestion_ts", "timestamp"), ("ingestion_date", "date"),
)
REFINED_ORDERS = (
    ("order_id", "string"), ("customer_id", "string"), ("product_id", "string"), ("quantity", "int"),
    ("unit_price", MONEY), ("total_amount", MONEY), ("order_status", "string"), ("order_date", "date"),
    ("order_ts", "timestamp"), ("_bronze_path", "string"), ("_silver_ts", "timestamp"),
    ("dq_passed", "boolean"),
    # Landing time of the stored record: orders loads and guards against older records.
    ("_ingestion_ts", "timestamp"),
)
REFINED_CUSTOMERS = (
    ("customer_id", "string"), ("full_name", "string"), ("email", "string"), ("email_domain", "string"),
    ("country", "string"), ("country_code", "string"), ("signup_date", "date"), ("_silver_ts", "timestamp"),
    ("_ingestion_ts", "timestamp"),
)
HISTORY_EXTRA = (("_operation", "string"), ("ingestion_date", "date"))
DAILY_MART = (
    ("report_date", "date"), ("customer_id", "string"), ("full_name", "string"), ("country", "string"),
    ("total_orders", "bigint"), ("completed_orders", "bigint"), ("cancelled_orders", "bigint"),
    ("total_revenue", MONEY), ("avg_order_value", MONEY), ("top_product_id", "string"),
    ("dq_pass_rate", "double"),
)
LTV_MART = (
    ("customer_id", "string"), ("full_name", "string"), ("country", "string"), ("email_domain", "string"),
    ("first_order_date", "date"), ("last_order_date", "date"), ("lifetime_orders", "bigint"),
    ("lifetime_revenue", MONEY), ("avg_order_value", MONEY), ("customer_segment", "string"),
    ("last_updated_ts", "timestamp"),
)
PRODUCT_MART = (
    ("report_date", "date"), ("product_id", "string"), ("units_sold", "bigint"), ("gross_revenue", MONEY),
    ("order_count", "bigint"), ("avg_unit_price", MONEY), ("revenue_rank", "int"),
)
LOAD_LOG = (
    ("table_name", "string"), ("version", "int"), ("operation", "string"), ("load_date", "date"),
    ("rows_landed", "bigint"), ("rows_written", "bigint"), ("written_at", "timestamp"),
    # Set by retention: states before this time can no longer be read.
    ("retained_from", "timestamp"),
    # Set by compaction.
    ("files_before", "bigint"), ("files_after", "bigint"),
)
CHANGED_DAYS = (("report_date", "date"), ("cause", "string"))
NIGHT_REPORTS = (
    ("night", "date"), ("check_name", "string"), ("metric", "double"), ("threshold", "double"), ("passed", "boolean"),
    ("checked_at", "timestamp"),
)


@dataclass(frozen=True)
class Lakehouse:
    root: str
    raw_orders: T.Table
    raw_customers: T.Table
    refined_orders: T.Table
    refined_customers: T.Table
    orders_history: T.Table
    customers_history: T.Table
    daily_mart: T.Table
    ltv_mart: T.Table
    product_mart: T.Table
    load_log: T.Table
    changed_days: T.Table
    night_reports: T.Table

    @property
    def daily_tables(self) -> tuple[T.Table, ...]:
        return (self.daily_mart, self.product_mart)


def database_prefix(root: str) -> str:
    tail = re.sub(r"[^A-Za-z0-9]+", "_", root.rstrip("/").split("/")[-1]).strip("_").lower()
    return f"ls_{tail or 'lake'}"


def layout(root: str, prefix: str | None = None) -> Lakehouse:
    """Table definitions for a lakehouse under ``root`` (nothing is created)."""
    root = root.rstrip("/")
    p = prefix or database_prefix(root)
    raw, ref, mart = f"{p}_raw", f"{p}_refined", f"{p}_marts"

    def t(db, name, cols, part=None, required=(), loads=False):
        return T.Table(f"`{db}`.`{name}`", f"{root}/{db.split('_')[-1]}/{name}", cols, part, required, loads=loads)

    return Lakehouse(
        root=root,
        raw_orders=t(raw, "orders", RAW_ORDERS, "ingestion_date", loads=True),
        raw_customers=t(raw, "customers", RAW_CUSTOMERS, "ingestion_date", loads=True),
        refined_orders=t(ref, "orders", REFINED_ORDERS, "order_date", ("order_id", "customer_id")),
        refined_customers=t(ref, "customers", REFINED_CUSTOMERS, None, ("customer_id",)),
        orders_history=t(ref, "orders_history", REFINED_ORDERS + HISTORY_EXTRA, "ingestion_date",
                         ("order_id", "customer_id")),
        customers_history=t(ref, "customers_history", REFINED_CUSTOMERS + HISTORY_EXTRA, "ingestion_date",
                            ("customer_id",)),
        daily_mart=t(mart, "customer_daily", DAILY_MART, "report_date", ("report_date", "customer_id")),
        ltv_mart=t(mart, "customer_ltv", LTV_MART, None, ("customer_id",)),
        # The product id may be NULL: a NULL product forms its own group so that revenue adds up.
        product_mart=t(mart, "product_daily", PRODUCT_MART, "report_date", ("report_date",)),
        load_log=t(ref, "load_log", LOAD_LOG, None),
        changed_days=t(ref, "changed_days", CHANGED_DAYS, None),
        night_reports=t(ref, "night_reports", NIGHT_REPORTS, None),
    )


def create_layers(spark: SparkSession, root: str, prefix: str | None = None) -> Lakehouse:
    """Create the databases and tables of a lakehouse (idempotent)."""
    lake = layout(root, prefix)
    for table in (lake.raw_orders, lake.raw_customers, lake.refined_orders, lake.refined_customers,
                  lake.orders_history, lake.customers_history, lake.daily_mart, lake.ltv_mart,
                  lake.product_mart, lake.load_log, lake.changed_days, lake.night_reports):
        db = table.name.split(".")[0].strip("`")
        T.create_database(spark, db)
        T.create_table(spark, table)
    return lake
