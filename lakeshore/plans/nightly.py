"""The nightly job: land, refine, publish, validate and maintain, for one night or a backlog of them.

A night publishes the marts of its own day from what had landed by then, and
leaves other days alone.  What was known on a night follows from the history
tables, where a landing day's record of a key holds until the key lands again.
All nights of a run are therefore worked out together, so that catching up on a
year takes as many Spark jobs as one night does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakeshore.functions.calendar import as_date
from lakeshore.operators import checks as K
from lakeshore.operators import history as H
from lakeshore.operators.upsert import replace_rows_into
from lakeshore.plans import customers as CU
from lakeshore.plans import jobs as J
from lakeshore.plans import orders as O
from lakeshore.plans.lakehouse import Lakehouse
from lakeshore.plans.layers import (delivered_revenue, landing_customers, landing_orders, new_lakehouse, raw_order_checks,
                                    refined_order_checks, revenue_gap_check)
from lakeshore.sources import layout as L
from lakeshore.sources import tables as T
from lakeshore.workspace import cut_lineage

FOREVER = dt.date(9999, 12, 31)
# What marts, lifetime values and checks need of the history.
PUBLISHED_OF_ORDERS = ("order_id", "customer_id", "product_id", "quantity", "unit_price", "total_amount", "order_status", "order_date",
                       "dq_passed", "ingestion_date")
PUBLISHED_OF_CUSTOMERS = ("customer_id", "full_name", "country", "email_domain", "ingestion_date")


def known_records(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``history`` with ``known_until``, the landing day on which the key's next record replaced each one."""
    following = F.lead("ingestion_date").over(W.partitionBy(*keys).orderBy("ingestion_date"))
    return history.withColumn("known_until", F.coalesce(following, F.lit(FOREVER)))


def known_on(night: Column) -> Column:
    """Whether a record is the one known of its key after the load of ``night``."""
    return (F.col("ingestion_date") <= night) & (F.col("known_until") > night)


def land_nights(spark: SparkSession, lake: Lakehouse, landed: DataFrame, table: T.Table, nights: Sequence[dt.date]) -> None:
    """Add the rows landed on ``nights`` to a raw table, replacing those of nights that it holds already."""
    landed = landed.where(F.col("ingestion_date").isin(list(nights)))
    again = sorted(set(nights) & set(T.partitions(spark, table)))
    T.append(landed.where(~F.col("ingestion_date").isin(again)), table)
    if again:
        T.replace_partitions(landed.where(F.col("ingestion_date").isin(again)), table, values=again)
    rows = {row.ingestion_date: row["count"] for row in landed.groupBy("ingestion_date").count().collect()}
    J.log_loads(spark, lake, table, [{"operation": "APPEND", "load_date": night, "rows_written": rows[night]} for night in sorted(rows)])


def names_on_day(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(order_date, customer_id, full_name, country) as known on the day of each customer's ``orders``."""
    return (orders.select("order_date", "customer_id").distinct().join(customers, "customer_id").where(known_on(F.col("order_date")))
            .select("order_date", "customer_id", "full_name", "country"))


def lifetime_values(orders: DataFrame, customers: DataFrame, first: dt.date, clock: Column | None = None) -> DataFrame:
    """The rows that upserts of lifetime values on every night from ``first`` on leave.

    A customer's row is written for the last time on the last night that knows
    a delivered order of theirs: before the day ``lost`` on which the last of
    them changed to something else.
    """
    delivered = orders.where(F.col("order_status") == "DELIVERED")
    last = delivered.groupBy("customer_id").agg(F.max("known_until").alias("lost")).where(F.col("lost") > F.lit(first))

    def known(records: DataFrame) -> DataFrame:
        return records.join(last, "customer_id").where((F.col("ingestion_date") < F.col("lost")) & (F.col("known_until") >= F.col("lost")))

    return O.customer_ltv(known(delivered), known(customers), clock)


def table_sizes(spark: SparkSession, lake: Lakehouse, orders: DataFrame, customers: DataFrame, valued: DataFrame, nights: DataFrame) -> DataFrame:
    """Checks that whole tables had rows, or loads, after each of ``nights``.

    ``valued`` are the customers that had a lifetime value before these nights.
    """
    def gained(name: str, rows: DataFrame, day: str) -> DataFrame:
        return rows.groupBy(F.col(day).alias("night")).agg(F.count(F.lit(1)).alias("rows")).withColumn("check_name", F.lit(name))

    def first_day(records: DataFrame) -> DataFrame:
        return records.groupBy("customer_id").agg(F.min("ingestion_date").alias("day"))

    log = T.read(spark, lake.load_log)
    newly_valued = first_day(orders.where(F.col("order_status") == "DELIVERED")).join(valued, "customer_id", "left_anti")
    parts = [gained("raw_customers_rows", T.read(spark, lake.raw_customers), "ingestion_date"),
             gained("refined_customers_rows", first_day(customers), "day"),
             gained("ltv_rows", newly_valued.unionByName(valued.withColumn("day", F.lit(None).cast("date"))), "day")]
    parts += [gained(name, log.where(F.col("table_name") == table.name), "load_date") for name, table in (
        ("versions_raw_orders", lake.raw_orders), ("versions_refined_orders", lake.refined_orders), ("versions_daily_mart", lake.daily_mart))]
    names = ["raw_customers_rows", "refined_customers_rows", "ltv_rows", "versions_raw_orders", "versions_refined_orders", "versions_daily_mart"]
    # a row per check and night besides those that gained something; what has no day was there before
    parts.append(nights.select("night", F.lit(0).alias("rows"), F.explode(F.array(*map(F.lit, names))).alias("check_name")))
    daily = reduce(DataFrame.unionByName, parts).groupBy("check_name", "night").agg(F.sum("rows").alias("rows"))
    so_far = F.sum("rows").over(W.partitionBy("check_name").orderBy("night")).cast("double")
    return (daily.withColumn("metric", so_far).join(nights, "night", "left_semi")
            .select("night", "check_name", "metric", F.lit(1.0).alias("threshold"), (F.col("metric") >= 1).alias("passed")))


def night_checks(spark: SparkSession, lake: Lakehouse, of_day: DataFrame, sizes: DataFrame, nights: DataFrame) -> DataFrame:
    """Every layer check for each of ``nights``, as it stood then; never stops at a failure.

    ``of_day`` are the refined orders of each night's day as known then.
    """
    rows = F.count(F.lit(1))
    refined = of_day.withColumn("night", F.col("order_date"))
    daily, product = (T.read(spark, table).withColumnRenamed("report_date", "night") for table in lake.daily_tables)
    revenue = (nights.join(daily.groupBy("night").agg(F.sum("total_revenue").alias("mart")), "night", "left")
               .join(refined.groupBy("night").agg(delivered_revenue().alias("refined")), "night", "left").fillna(0, ["mart", "refined"]))
    raw = T.read(spark, lake.raw_orders).withColumnRenamed("ingestion_date", "night")
    return K.report([
        K.metric_checks(raw, raw_order_checks(), nights),
        K.metric_checks(refined, refined_order_checks(), nights),
        K.metric_checks(daily, [K.at_least("daily_mart_rows", rows, 1)], nights),
        K.metric_checks(product, [K.at_least("product_mart_rows", rows, 1)], nights),
        K.metric_checks(revenue, [revenue_gap_check()], nights),
        sizes,
    ], by=["night"])


def run_nights(spark: SparkSession, lake: Lakehouse, orders: DataFrame, customers: DataFrame, nights: Sequence[dt.date] | None = None,
               clock: Column | None = None) -> list[dt.date]:
    """Run the nightly job for ``nights``, or for every day on which ``orders`` or ``customers`` landed; returns these days.

    The tables end as if the nights had run one after the other, and running
    one again changes no row.  A night older than the retained history can't
    be published as it was known, and raises ``HistoryExpired``.
    """
    landed = orders.select("ingestion_date").union(customers.select("ingestion_date")).distinct()
    days = {row.ingestion_date for row in landed.where("ingestion_date IS NOT NULL").collect()}
    chosen = sorted(days if nights is None else days & {as_date(night) for night in nights})
    if not chosen:
        return []
    kept_from = J.retained_from(spark, lake, lake.orders_history)
    if kept_from and chosen[0] < kept_from.date():
        raise H.HistoryExpired(f"{chosen[0]} is before the retained history, which starts at {kept_from}")

    land_nights(spark, lake, orders, lake.raw_orders, chosen)
    land_nights(spark, lake, customers, lake.raw_customers, chosen)
    J.refine_orders(spark, lake, chosen, clock)
    J.refine_customers(spark, lake, chosen, clock)

    known_orders = cut_lineage(known_records(T.read(spark, lake.orders_history).select(*PUBLISHED_OF_ORDERS), O.ORDER_KEY))
    known_customers = cut_lineage(known_records(T.read(spark, lake.customers_history).select(*PUBLISHED_OF_CUSTOMERS), CU.CUSTOMER_KEY))
    of_day = known_orders.where(F.col("order_date").isin(chosen) & known_on(F.col("order_date")))
    for table, rows, columns in (
            (lake.daily_mart, O.customer_daily(of_day, names_on_day(of_day, known_customers), chosen), J.DAILY_CLUSTER_COLUMNS),
            (lake.product_mart, O.product_daily(of_day, chosen), J.PRODUCT_CLUSTER_COLUMNS)):
        T.replace_partitions(rows, table, values=chosen, sort_by=columns)
        L.cluster(spark, table, columns, partitions=chosen)
        J.log_loads(spark, lake, table, [{"operation": "REPLACE", "load_date": night} for night in chosen])
    valued = cut_lineage(T.read(spark, lake.ltv_mart).select("customer_id"))
    replace_rows_into(lake.ltv_mart, lifetime_values(known_orders, known_customers, chosen[0], clock), ["customer_id"])

    each = spark.createDataFrame([(night,) for night in chosen], "night date")
    sizes = table_sizes(spark, lake, known_orders, known_customers, valued, each)
    report = night_checks(spark, lake, of_day, sizes, each)
    T.append(report.withColumn("checked_at", F.current_timestamp() if clock is None else clock), lake.night_reports)
    J.maintain_orders(spark, lake, dt.datetime.combine(chosen[-1] + dt.timedelta(days=1), dt.time()))
    return chosen


def nightly_run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily customer mart as the nightly runs of all landing days leave it."""
    lake = new_lakehouse(spark, "nightly")
    run_nights(spark, lake, landing_orders(spark, data_dir), landing_customers(spark, data_dir))
    return J.daily_mart(spark, lake)
