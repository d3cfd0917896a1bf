"""As-of reads and load history derived from the append-only raw tables.

The raw tables keep every landed row, so the refined state at any past time or
load is a pure function of them: filter the raw rows landed by then (the
landing-day partition filter prunes files) and keep the latest record per key.
Load ``v`` is the v-th distinct landing day in ascending order.

The per-day history table written by the refine jobs supports the same reads
with retention (see ``lakeshore.plans.jobs``); these functions are its exact
reference and need no prior loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.calendar import as_utc_datetime, utc_date, utc_ts
from lakeshore.plans import customers as CU
from lakeshore.plans import orders as O
from lakeshore.workspace import read_source

DEFAULT_AS_OF = dt.datetime(2024, 2, 1)
DEFAULT_VERSION = 10


def landing_days(raw: DataFrame) -> list[dt.date]:
    """Distinct landing days in ascending order (small: one value per day)."""
    return [r[0] for r in raw.select("ingestion_date").distinct().orderBy("ingestion_date").collect()
            if r[0] is not None]


def _landed_by(raw: DataFrame, at: dt.datetime) -> DataFrame:
    at_col = utc_ts(at)
    # The partition filter prunes later landing days; the time filter is exact.
    return raw.where((F.col("ingestion_date") <= utc_date(at_col)) & (F.col("_ingestion_ts") <= at_col))


def orders_as_of_time(raw: DataFrame, at) -> DataFrame:
    """Refined orders as they stood at time ``at`` (UTC)."""
    return O.latest_orders(_landed_by(raw, as_utc_datetime(at)))


def customers_as_of_time(raw: DataFrame, at) -> DataFrame:
    """Refined customers as they stood at time ``at`` (UTC)."""
    return CU.latest_customers(_landed_by(raw, as_utc_datetime(at)))


def version_day(raw: DataFrame, version: int) -> dt.date:
    days = landing_days(raw)
    if version < 1 or version > len(days):
        raise ValueError(f"version {version} does not exist; versions are 1..{len(days)}")
    return days[version - 1]


def orders_as_of_version(raw: DataFrame, version: int) -> DataFrame:
    """Refined orders after the load of the ``version``-th landing day."""
    day = version_day(raw, version)
    return O.latest_orders(raw.where(F.col("ingestion_date") <= F.lit(day)))


def load_history(raw: DataFrame) -> DataFrame:
    """One row per load (landing day) of the refined orders, newest first."""
    ok = F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
    per_day = raw.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_distinct(F.when(ok, F.col("order_id"))).alias("orders_upserted"),
    )
    # One row per landing day: the unpartitioned window ranks a small table.
    w = Window.orderBy("ingestion_date")
    return per_day.select(
        F.row_number().over(w).cast("int").alias("version"), "ingestion_date",
        F.lit("UPSERT").alias("operation"), "rows_landed", "orders_upserted",
    ).orderBy(F.col("version").desc())


def previous_version_count(raw: DataFrame) -> DataFrame:
    """Row count of the refined orders at the second-newest version (no rows if none)."""
    days = landing_days(raw)
    spark = raw.sparkSession
    if len(days) < 2:
        return spark.createDataFrame([], "version int, row_count bigint")
    v = len(days) - 1
    state = O.latest_orders(raw.where(F.col("ingestion_date") <= F.lit(days[v - 1])))
    return state.agg(F.lit(v).cast("int").alias("version"), F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------- queries on a data folder


def _orders(spark, data_dir):
    return read_source(spark, data_dir, "order_landing")


def orders_as_of_time_query(spark: SparkSession, data_dir: str, at=DEFAULT_AS_OF) -> DataFrame:
    return orders_as_of_time(_orders(spark, data_dir), at)


def orders_as_of_version_query(spark: SparkSession, data_dir: str, version: int = DEFAULT_VERSION) -> DataFrame:
    return orders_as_of_version(_orders(spark, data_dir), version)


def customers_as_of_time_query(spark: SparkSession, data_dir: str, at=DEFAULT_AS_OF) -> DataFrame:
    return customers_as_of_time(read_source(spark, data_dir, "customer_landing"), at)


def load_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(_orders(spark, data_dir))


def previous_version_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return previous_version_count(_orders(spark, data_dir))
