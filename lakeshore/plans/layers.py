"""Jobs run against a fresh lakehouse built from the landing tables.

Each ``*_query`` builds a lakehouse under a new folder of the shared
checkpoint root, runs the jobs the query describes on the landing tables of
``data_dir``, and returns what the job left behind, read back from storage.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.calendar import as_date, as_utc_datetime, utc_date, utc_ts
from lakeshore.functions.cleaning import value_segment
from lakeshore.functions.money import money_mean, money_sum
from lakeshore.operators import checks as K
from lakeshore.operators import history as H
from lakeshore.operators.upsert import replace_rows_into
from lakeshore.plans import customers as CU
from lakeshore.plans import jobs as J
from lakeshore.plans import orders as O
from lakeshore.plans.lakehouse import Lakehouse, create_layers
from lakeshore.sources import landing as LD
from lakeshore.sources import layout as L
from lakeshore.sources import tables as T
from lakeshore.workspace import new_run_dir, read_source

DEFAULT_DAY = dt.date(2024, 1, 15)
DEFAULT_NOW = dt.datetime(2024, 4, 1)
SMALL_FILES = 4  # in each partition of a table that is to be compacted or clustered
ORDER_BUSINESS_COLUMNS = ("order_id", "customer_id", "product_id", "quantity", "unit_price", "order_status", "order_ts")
CUSTOMER_BUSINESS_COLUMNS = ("customer_id", "first_name", "last_name", "email", "country", "signup_date")


def landing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed order files, read with their embedded schema."""
    return LD.read_parquet_merged(spark, f"{data_dir.rstrip('/')}/order_landing.parquet", merge_schema=False)


def landing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed customer files, schemas merged across files."""
    return LD.read_parquet_merged(spark, f"{data_dir.rstrip('/')}/customer_landing.parquet")


def new_lakehouse(spark: SparkSession, label: str) -> Lakehouse:
    return create_layers(spark, new_run_dir(spark, label))


def landed_lakehouse(spark: SparkSession, data_dir: str, label: str) -> Lakehouse:
    lake = new_lakehouse(spark, label)
    J.ingest_batch(spark, lake, landing_orders(spark, data_dir), lake.raw_orders)
    J.ingest_batch(spark, lake, landing_customers(spark, data_dir), lake.raw_customers)
    return lake


def refined_lakehouse(spark: SparkSession, data_dir: str, label: str) -> Lakehouse:
    lake = landed_lakehouse(spark, data_dir, label)
    J.refine_orders(spark, lake)
    J.refine_customers(spark, lake)
    return lake


def published_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Everything landed and refined, with both daily marts and lifetime value."""
    lake = refined_lakehouse(spark, data_dir, "published")
    J.backfill_marts(spark, lake)
    orders, customers = J.refined_orders(spark, lake), J.refined_customers(spark, lake)
    replace_rows_into(lake.ltv_mart, O.customer_ltv(orders, customers), ["customer_id"])
    return lake


def _raw_orders(spark, lake):
    return T.read(spark, lake.raw_orders)


def ingest_orders_batch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = new_lakehouse(spark, "ingest-orders")
    J.ingest_batch(spark, lake, landing_orders(spark, data_dir), lake.raw_orders)
    return _raw_orders(spark, lake)


def ingest_customers_batch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = new_lakehouse(spark, "ingest-customers")
    J.ingest_batch(spark, lake, landing_customers(spark, data_dir), lake.raw_customers)
    return T.read(spark, lake.raw_customers)


def reload_landing_day_query(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    lake = landed_lakehouse(spark, data_dir, "reload-day")
    J.reload_landing_day(spark, lake, landing_orders(spark, data_dir), lake.raw_orders, day)
    return _raw_orders(spark, lake)


def refine_orders_query(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = landed_lakehouse(spark, data_dir, "refine-orders")
    J.refine_orders(spark, lake)
    return J.refined_orders(spark, lake)


def refine_customers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = landed_lakehouse(spark, data_dir, "refine-customers")
    J.refine_customers(spark, lake)
    return J.refined_customers(spark, lake)


def publish_marts_query(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    lake = refined_lakehouse(spark, data_dir, "publish")
    J.publish_marts(spark, lake, day)
    return J.daily_mart(spark, lake, day)


def backfill_marts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = refined_lakehouse(spark, data_dir, "backfill")
    J.backfill_marts(spark, lake)
    return J.daily_mart(spark, lake)


def maintain_table_query(spark: SparkSession, data_dir: str, now=DEFAULT_NOW) -> DataFrame:
    lake = refined_lakehouse(spark, data_dir, "maintain")
    J.maintain_orders(spark, lake, now)
    return J.refined_orders(spark, lake)


def expire_history_query(spark: SparkSession, data_dir: str, now=DEFAULT_NOW, days: int = J.RETENTION_DAYS) -> DataFrame:
    """The order history as retention leaves it in its table."""
    lake = new_lakehouse(spark, "expire")
    J.ingest_batch(spark, lake, landing_orders(spark, data_dir), lake.raw_orders)
    J.refine_orders(spark, lake)
    J.expire_orders_history(spark, lake, now, days)
    kept = H.with_superseded_at(T.read(spark, lake.orders_history), O.ORDER_KEY, "ingestion_date", O.LANDED_AT)
    return kept.select("order_id", "ingestion_date", O.LANDED_AT, "order_status", "total_amount", "order_date",
                       F.col("superseded_at").isNull().alias("is_current"))


def compacted_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Refined orders in many small files, compacted."""
    lake = refined_lakehouse(spark, data_dir, "compact")
    L.scatter(spark, lake.refined_orders, SMALL_FILES)
    J.compact_orders(spark, lake)
    return lake


def compact_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.refined_orders(spark, compacted_lakehouse(spark, data_dir))


def scattered_marts(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Marts of all days, the daily one with several files a day."""
    lake = refined_lakehouse(spark, data_dir, "cluster")
    J.backfill_marts(spark, lake)
    L.scatter(spark, lake.daily_mart, SMALL_FILES)
    return lake


def cluster_table_query(spark: SparkSession, data_dir: str,
                        columns=("customer_id", "top_product_id"), partitions=None) -> DataFrame:
    lake = scattered_marts(spark, data_dir)
    L.cluster(spark, lake.daily_mart, columns, partitions)
    return J.daily_mart(spark, lake)


def add_column_query(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = landed_lakehouse(spark, data_dir, "add-column")
    J.refine_orders(spark, lake)
    T.add_column(spark, lake.refined_orders, "discount_pct", "decimal(5,2)")
    return spark.table(lake.refined_orders.name).select(*O.REFINED_ORDER_COLUMNS, "discount_pct")


def rename_column_query(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = landed_lakehouse(spark, data_dir, "rename-column")
    J.refine_customers(spark, lake)
    renamed = T.rename_column(spark, lake.refined_customers, "country_code", "country_prefix",
                              new_location=lake.refined_customers.location + "-v2")
    cols = [("country_prefix" if c == "country_code" else c) for c in CU.REFINED_CUSTOMER_COLUMNS]
    return spark.table(renamed.name).select(*cols)


def export_landing_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "export")
    LD.export_avro(landing_orders(spark, data_dir).select(*ORDER_BUSINESS_COLUMNS), f"{root}/orders")
    LD.export_parquet(landing_customers(spark, data_dir).select(*CUSTOMER_BUSINESS_COLUMNS), f"{root}/customers")
    return LD.read_avro(spark, f"{root}/orders")


FRESH_NOW = dt.datetime(2024, 4, 1, 1, 30)


def land_fresh_files_query(spark: SparkSession, data_dir: str, now=FRESH_NOW) -> DataFrame:
    """The raw orders after newly delivered order and customer files have landed."""
    lake, root = new_lakehouse(spark, "fresh"), new_run_dir(spark, "delivery")
    LD.export_avro(landing_orders(spark, data_dir).select(*ORDER_BUSINESS_COLUMNS), f"{root}/orders")
    LD.export_parquet(landing_customers(spark, data_dir).select(*CUSTOMER_BUSINESS_COLUMNS), f"{root}/customers")
    J.land_fresh_files(spark, lake, f"{root}/orders", f"{root}/customers", utc_ts(now))
    return _raw_orders(spark, lake)


def describe_tables(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Every data table of the lakehouse, column by column."""
    parts = [T.describe(spark, table, label, columns) for label, table, columns in (
        ("raw_orders", lake.raw_orders, None), ("raw_customers", lake.raw_customers, None),
        ("refined_orders", lake.refined_orders, O.REFINED_ORDER_COLUMNS), ("refined_customers", lake.refined_customers, CU.REFINED_CUSTOMER_COLUMNS),
        ("daily_mart", lake.daily_mart, None), ("product_mart", lake.product_mart, None), ("ltv", lake.ltv_mart, None))]
    return reduce(DataFrame.unionByName, parts)


def describe_tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_tables(spark, published_lakehouse(spark, data_dir))


# ---------------------------------------------------------------- validation


def raw_order_checks() -> list[K.Check]:
    """Checks of the orders landed on a day."""
    return [K.at_least("raw_orders_rows", F.count(F.lit(1)), 1),
            K.at_most("raw_null_order_id_rate", F.coalesce(F.avg(F.col("order_id").isNull().cast("double")), F.lit(0.0)), 0.05)]


def refined_order_checks() -> list[K.Check]:
    """Checks of the refined orders of a day."""
    rows = F.count(F.lit(1))
    return [K.at_least("refined_orders_rows", rows, 1),
            K.at_most("refined_null_order_id", F.count_if(F.col("order_id").isNull()), 0),
            K.at_least("refined_pass_rate", F.coalesce(F.avg(F.col("dq_passed").cast("double")), F.lit(0.0)), 0.90),
            K.at_most("refined_duplicate_rate", F.coalesce(F.try_divide(rows - F.count_distinct("order_id"), rows), F.lit(0.0)), 0.01)]


def delivered_revenue() -> Column:
    return F.coalesce(F.sum(F.when(F.col("order_status") == "DELIVERED", F.col("total_amount"))), F.lit(0))


def revenue_gap_check() -> K.Check:
    """How far a day's revenue in the ``mart`` is from that of the ``refined`` orders, one row holding both."""
    return K.at_most("revenue_gap", F.first(F.abs(F.col("mart") - F.col("refined")) / F.greatest(F.col("refined"), F.lit(1))), 0.0001)


def layer_checks(spark: SparkSession, lake: Lakehouse, day) -> DataFrame:
    """Every layer check for landing/order day ``day``; never stops at a failure."""
    day = as_date(day)
    raw_day = _raw_orders(spark, lake).where(F.col("ingestion_date") == F.lit(day))
    refined_day = J.refined_orders(spark, lake).where(F.col("order_date") == F.lit(day))
    daily = J.daily_mart(spark, lake, day)
    product = T.read(spark, lake.product_mart).where(F.col("report_date") == F.lit(day))
    log = T.read(spark, lake.load_log)
    rows = F.count(F.lit(1))
    parts = [
        K.metric_checks(raw_day, raw_order_checks()),
        K.metric_checks(T.read(spark, lake.raw_customers), [K.at_least("raw_customers_rows", rows, 1)]),
        K.metric_checks(refined_day, refined_order_checks()),
        K.metric_checks(J.refined_customers(spark, lake), [K.at_least("refined_customers_rows", rows, 1)]),
        K.metric_checks(daily, [K.at_least("daily_mart_rows", rows, 1)]),
        K.metric_checks(T.read(spark, lake.ltv_mart), [K.at_least("ltv_rows", rows, 1)]),
        K.metric_checks(product, [K.at_least("product_mart_rows", rows, 1)]),
        K.metric_checks(log, [
            K.at_least("versions_raw_orders", F.count_if(F.col("table_name") == lake.raw_orders.name), 1),
            K.at_least("versions_refined_orders", F.count_if(F.col("table_name") == lake.refined_orders.name), 1),
            K.at_least("versions_daily_mart", F.count_if(F.col("table_name") == lake.daily_mart.name), 1),
        ]),
    ]
    mart_rev = daily.agg(F.coalesce(F.sum("total_revenue"), F.lit(0)).alias("mart"))
    refined_rev = refined_day.agg(delivered_revenue().alias("refined"))
    gap = mart_rev.join(refined_rev, how="cross")  # two one-row aggregates
    parts.append(K.metric_checks(gap, [revenue_gap_check()]))
    return K.report(parts)


def validate_layers_query(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    lake = refined_lakehouse(spark, data_dir, "validate")
    J.publish_marts(spark, lake, day)
    return layer_checks(spark, lake, day)


def freshness_query(spark: SparkSession, data_dir: str, now=DEFAULT_NOW, max_lag_hours: float = 48.0) -> DataFrame:
    return K.freshness([
        ("order_landing", read_source(spark, data_dir, "order_landing"), "_ingestion_ts"),
        ("customer_landing", read_source(spark, data_dir, "customer_landing"), "_ingestion_ts"),
        ("screening_events", read_source(spark, data_dir, "screening_events"), "_ingest_ts"),
    ], utc_ts(as_utc_datetime(now)), max_lag_hours)


# ---------------------------------------------------------------- lifetime value as kept by daily upserts


def ltv_as_upserted(raw_orders: DataFrame, raw_customers: DataFrame, clock=None) -> DataFrame:
    """Lifetime value table after one whole-row upsert per landing day, never deleting.

    Equivalent to running the daily upserts in order: a customer's surviving
    row comes from the last landing day on which it had a delivered order.
    Computed in one pass over the per-day order history: each record is the
    order's state from its landing day until the order's next record; the
    customer's last such day is found by aggregation, and the lifetime value is
    aggregated over the records in force on that day.
    """
    days = [r[0] for r in raw_orders.select("ingestion_date").distinct().collect() if r[0] is not None]
    if not days:
        return raw_orders.sparkSession.createDataFrame([], ", ".join(f"{c} {t}" for c, t in LTV_TYPES))
    versions = {d: i + 1 for i, d in enumerate(sorted(days))}
    last_version = len(days)
    history = O.latest_cleaned_orders(O.clean_orders_keeping_landing(raw_orders),
                                      keys=("order_id", "ingestion_date"))
    w = Window.partitionBy("order_id").orderBy("ingestion_date")
    spans = history.select(
        "*", H.version_of(F.col("ingestion_date"), versions).alias("v_from"),
        F.coalesce(H.version_of(F.lead("ingestion_date").over(w), versions), F.lit(last_version + 1)).alias("v_to"),
    ).where(F.col("order_status") == "DELIVERED")
    last_day = spans.groupBy("customer_id").agg((F.max("v_to") - 1).alias("v_last"))
    in_force = spans.join(last_day, "customer_id").where(
        (F.col("v_from") <= F.col("v_last")) & (F.col("v_last") < F.col("v_to")))
    totals = in_force.groupBy("customer_id", "v_last").agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("lifetime_orders"),
        money_sum(F.col("total_amount")).alias("lifetime_revenue"),
        money_mean(F.col("total_amount")).alias("avg_order_value"),
    )
    day_of = {v: d for d, v in versions.items()}
    pairs = []
    for v, d in day_of.items():
        pairs += [F.lit(v), F.lit(d)]
    end_of_day = F.timestamp_micros(
        (F.unix_date(F.element_at(F.create_map(*pairs), F.col("v_last"))).cast("long") + 1) * 86_400_000_000 - 1)
    cust = CU.clean_customers_keeping_landing(raw_customers)
    known = totals.select("customer_id", "v_last", end_of_day.alias("_eod")).join(cust, "customer_id").where(
        F.col(CU.LANDED_AT) <= F.col("_eod"))
    profile = CU.latest_cleaned_customers(known).select("customer_id", "full_name", "country", "email_domain")
    return totals.join(profile, "customer_id", "left").select(
        "customer_id", "full_name", "country", "email_domain", "first_order_date", "last_order_date",
        "lifetime_orders", "lifetime_revenue", "avg_order_value",
        value_segment(F.col("lifetime_revenue")).alias("customer_segment"),
        (F.current_timestamp() if clock is None else clock).alias("last_updated_ts"),
    )


LTV_TYPES = (
    ("customer_id", "string"), ("full_name", "string"), ("country", "string"), ("email_domain", "string"),
    ("first_order_date", "date"), ("last_order_date", "date"), ("lifetime_orders", "bigint"),
    ("lifetime_revenue", "decimal(18,4)"), ("avg_order_value", "decimal(18,4)"), ("customer_segment", "string"),
    ("last_updated_ts", "timestamp"),
)


def customer_ltv_upserted_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lifetime value table after the upserts of all landing days."""
    lake = new_lakehouse(spark, "ltv")
    value = ltv_as_upserted(read_source(spark, data_dir, "order_landing"), read_source(spark, data_dir, "customer_landing"))
    replace_rows_into(lake.ltv_mart, value, ["customer_id"])
    return T.read(spark, lake.ltv_mart)


def daily_ltv_upserts(spark: SparkSession, lake: Lakehouse, clock=None) -> DataFrame:
    """The same table built the slow, literal way: one upsert per landing day."""
    from lakeshore.plans import versions as V

    raw_o, raw_c = _raw_orders(spark, lake), T.read(spark, lake.raw_customers)
    for i, day in enumerate(V.landing_days(raw_o), start=1):
        orders = V.orders_as_of_version(raw_o, i)
        eod = dt.datetime(day.year, day.month, day.day, 23, 59, 59, 999999)
        customers = V.customers_as_of_time(raw_c, eod)
        replace_rows_into(lake.ltv_mart, O.customer_ltv(orders, customers, clock), ["customer_id"])
    return T.read(spark, lake.ltv_mart)
