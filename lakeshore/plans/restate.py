"""Keeping the marts right when the past changes: late orders, orders deleted at their source, and faulty files.

A daily mart is built from the refined orders of its day.  A landing day can
change orders of earlier days, a deletion notice removes orders altogether, and
a withdrawn file gives way to what landed before it.  Each job finds the order
days that are concerned, changes the refined table, and rebuilds these days'
marts only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.calendar import as_date, utc_date
from lakeshore.functions.money import money_sum
from lakeshore.plans import jobs as J
from lakeshore.plans import orders as O
from lakeshore.plans.lakehouse import Lakehouse
from lakeshore.plans.layers import DEFAULT_DAY, landed_lakehouse, landing_orders, published_lakehouse
from lakeshore.sources import tables as T
from lakeshore.workspace import cut_lineage, read_source


def day_totals(orders: DataFrame, days: Sequence[dt.date], suffix: str) -> DataFrame:
    """Orders and delivered revenue of each of ``days`` that has orders."""
    return (orders.where(F.col("order_date").isin(list(days))).groupBy(F.col("order_date").alias("report_date"))
            .agg(F.count(F.lit(1)).alias(f"orders_{suffix}"),
                 money_sum(F.when(F.col("order_status") == "DELIVERED", F.col("total_amount"))).alias(f"revenue_{suffix}")))


def restate_marts(spark: SparkSession, lake: Lakehouse, day) -> DataFrame:
    """Load landing day ``day`` and rebuild the daily marts of every order day it touched.

    Gives a row for each of these days: its orders and delivered revenue before
    and after.  A day is touched if an order of the load had it as its order
    day before, or has it now.  A day left without orders loses its marts' rows.
    """
    earlier = []

    def note(days: list) -> None:
        days = [d for d in days if d is not None]
        earlier.append((days, cut_lineage(day_totals(J.refined_orders(spark, lake), days, "before"))))

    J.refine_orders(spark, lake, day, before=note)
    J.refine_customers(spark, lake, day)
    days, before = earlier[0] if earlier else ([], day_totals(J.refined_orders(spark, lake), [], "before"))
    J.rebuild_days(spark, lake, days)
    after = day_totals(J.refined_orders(spark, lake), days, "after")
    touched = spark.createDataFrame([(d,) for d in sorted(days)], "report_date date")
    return touched.join(before, "report_date", "left").join(after, "report_date", "left").select(
        "report_date", *[F.coalesce(f"orders_{when}", F.lit(0)).alias(f"orders_{when}") for when in ("before", "after")],
        "revenue_before", "revenue_after")


def deleted_orders(orders: DataFrame, notices: DataFrame) -> DataFrame:
    """The refined ``orders`` that a notice withdraws: one that landed no earlier than what is stored of the order."""
    latest = notices.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.max("_ingestion_ts").alias("_noticed"))
    return orders.join(latest, "order_id").where(F.col("_noticed") >= F.col(O.LANDED_AT)).drop("_noticed")


def correct_lifetime_values(spark: SparkSession, lake: Lakehouse, customers: DataFrame) -> None:
    """Work out the lifetime value of ``customers(customer_id)`` anew; one left without deliveries has none."""
    theirs = J.refined_orders(spark, lake).join(customers, "customer_id", "left_semi")
    others = T.read(spark, lake.ltv_mart).join(customers, "customer_id", "left_anti")
    value = O.customer_ltv(theirs, J.refined_customers(spark, lake))
    T.overwrite(cut_lineage(others.unionByName(value)), lake.ltv_mart)


def apply_order_deletions(spark: SparkSession, lake: Lakehouse, notices: DataFrame) -> dict:
    """Remove the orders that ``notices`` withdraw from the refined table, the daily marts and lifetime value.

    An order that landed again after its last notice stays.  Only partitions
    that lose orders are rewritten, and one left without rows is emptied.
    Raw rows and the load history are kept, so that refining an old landing day
    again brings its orders back until the notices are applied once more.
    """
    orders = T.read(spark, lake.refined_orders)
    gone = cut_lineage(deleted_orders(orders, notices).select("order_id", "customer_id", "order_date"))
    days = [row.order_date for row in gone.select("order_date").distinct().collect()]
    if not days:
        return {"deleted": 0, "days": []}
    kept = orders.where(T.in_values(F.col("order_date"), days)).join(gone.select("order_id"), "order_id", "left_anti")
    T.replace_partitions(kept, lake.refined_orders, values=days)
    J.rebuild_days(spark, lake, days)
    correct_lifetime_values(spark, lake, gone.select("customer_id").distinct())

    deleted = gone.count()
    J.log_loads(spark, lake, lake.refined_orders, [{"operation": "DELETE", "rows_written": deleted}])
    return {"deleted": deleted, "days": T.sort_values(days)}


def withdraw_landing_files(spark: SparkSession, lake: Lakehouse, files: DataFrame) -> dict:
    """Remove the rows of the landing ``files(_source_path)`` and repair what was built on them.

    An order whose stored record came from such a file returns to the latest of
    its other records, and one without others disappears; the rest keep their
    rows.  The raw table, the history of the landing days, both daily marts of
    the order days concerned and lifetime values follow.  Files that never
    landed change nothing, and landing the same files again restores all.
    """
    files = files.select("_source_path").distinct()
    raw = T.read(spark, lake.raw_orders)
    landed = raw.join(files, "_source_path", "left_semi").groupBy("ingestion_date").count().collect()
    landing_days = [row.ingestion_date for row in landed]
    if not landing_days:
        return {"withdrawn": 0, "restored": 0, "removed": 0, "days": []}
    remaining = raw.join(files, "_source_path", "left_anti")

    orders = T.read(spark, lake.refined_orders)
    lost = cut_lineage(orders.join(files, orders["_bronze_path"] == files["_source_path"], "left_semi")
                       .select("order_id", "customer_id", "order_date"))
    restored = cut_lineage(O.latest_orders_keeping_landing(remaining.join(lost, "order_id", "left_semi")).drop("ingestion_date"))
    changed = lost.unionByName(restored.select(lost.columns))
    days = [row.order_date for row in changed.select("order_date").distinct().collect()]
    if days:
        kept = orders.where(T.in_values(F.col("order_date"), days)).join(lost, "order_id", "left_anti")
        T.replace_partitions(kept.unionByName(restored), lake.refined_orders, values=days)
        J.rebuild_days(spark, lake, days)
        correct_lifetime_values(spark, lake, changed.select("customer_id").distinct())

    of_days = remaining.where(T.in_values(F.col("ingestion_date"), landing_days))
    J.record_orders(lake, of_days, landing_days)
    T.replace_partitions(of_days, lake.raw_orders, values=landing_days)
    n_restored = restored.count()
    done = {"withdrawn": sum(row["count"] for row in landed), "restored": n_restored, "removed": lost.count() - n_restored}
    J.log_loads(spark, lake, lake.raw_orders, [{"operation": "WITHDRAW", "rows_written": done["withdrawn"]}])
    J.log_loads(spark, lake, lake.refined_orders, [{"operation": "WITHDRAW", "rows_written": n_restored}])
    return done | {"days": T.sort_values(days)}


def reconcile_day(spark: SparkSession, lake: Lakehouse, day) -> DataFrame:
    """Load landing day ``day``, publish its marts, and count its rows in every layer on the way.

    All counts come from the stored tables, so that rows lost between two
    layers break one of these equations:

        raw_landed - raw_missing_key - raw_duplicate = refined_inserted + refined_updated
        refined_inserted + refined_updated = mart_orders - refined_kept + refined_other_day
    """
    day = as_date(day)
    has_keys = F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
    raw = T.read(spark, lake.raw_orders).where(F.col("ingestion_date") == F.lit(day))
    stored = T.read(spark, lake.refined_orders)
    # orders of the day's rows that are stored already
    known = cut_lineage(stored.select("order_id").join(raw.where(has_keys), "order_id", "left_semi").withColumn("_known", F.lit(True)))
    before = cut_lineage(stored.agg(F.count(F.lit(1)).alias("refined_before")))

    J.refine_orders(spark, lake, day)
    J.refine_customers(spark, lake, day)
    J.rebuild_days(spark, lake, [day])

    loaded = utc_date(F.col(O.LANDED_AT)) == F.lit(day)
    on_day = F.coalesce(F.col("order_date") == F.lit(day), F.lit(False))
    usable = F.count_if(has_keys)
    counts = [
        raw.agg(F.count(F.lit(1)).alias("raw_landed"), F.count_if(~has_keys).alias("raw_missing_key"),
                (usable - F.count_distinct(F.when(has_keys, F.col("order_id")))).alias("raw_duplicate")),
        before,
        T.read(spark, lake.refined_orders).join(known, "order_id", "left").agg(
            F.count(F.lit(1)).alias("refined_after"), F.count_if(loaded & F.col("_known").isNull()).alias("refined_inserted"),
            F.count_if(loaded & F.col("_known")).alias("refined_updated"), F.count_if(loaded & ~on_day).alias("refined_other_day"),
            F.count_if(~loaded & on_day).alias("refined_kept")),
        J.daily_mart(spark, lake, day).agg(F.coalesce(F.sum("total_orders"), F.lit(0)).alias("mart_orders"), F.count(F.lit(1)).alias("mart_rows")),
    ]
    long = [c.unpivot([], c.columns, "measure", "row_count").select("measure", F.col("row_count").cast("long").alias("row_count")) for c in counts]
    return reduce(DataFrame.unionByName, long)


# ---------------------------------------------------------------- queries


def refined_before(spark: SparkSession, data_dir: str, day) -> Lakehouse:
    """All files landed, and the days before ``day`` refined."""
    lake = landed_lakehouse(spark, data_dir, "restate")
    for refine, raw in ((J.refine_orders, lake.raw_orders), (J.refine_customers, lake.raw_customers)):
        refine(spark, lake, [d for d in T.partitions(spark, raw) if d is not None and d < as_date(day)])
    return lake


def lakehouse_before(spark: SparkSession, data_dir: str, day) -> Lakehouse:
    """The same with both daily marts built from what is refined."""
    lake = refined_before(spark, data_dir, day)
    J.backfill_marts(spark, lake)
    return lake


def restate_marts_query(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """How the load of one landing day changed each order day that it touched."""
    return restate_marts(spark, lakehouse_before(spark, data_dir, day), day)


def apply_order_deletions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refined orders without those that their source has deleted."""
    lake = published_lakehouse(spark, data_dir)
    apply_order_deletions(spark, lake, read_source(spark, data_dir, "order_deletions"))
    return J.refined_orders(spark, lake)


def layer_reconciliation_query(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Where the order rows of one landing day went, from raw through refined to the daily mart."""
    return reconcile_day(spark, refined_before(spark, data_dir, day), day)


def files_of_day(landed: DataFrame, day=DEFAULT_DAY, file_format: str = "avro") -> DataFrame:
    """The landing files of one day and format."""
    return landed.where((F.col("ingestion_date") == F.lit(as_date(day))) & (F.col("_file_format") == file_format)).select("_source_path")


def withdraw_landing_files_query(spark: SparkSession, data_dir: str, day=DEFAULT_DAY, file_format: str = "avro") -> DataFrame:
    """The refined orders once one day's files of one format have been withdrawn."""
    lake = published_lakehouse(spark, data_dir)
    withdraw_landing_files(spark, lake, files_of_day(landing_orders(spark, data_dir), day, file_format))
    return J.refined_orders(spark, lake)
