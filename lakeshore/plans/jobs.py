"""Daily jobs of the order lakehouse.

* ``ingest_batch``: land files into a raw table (append; counts observed).
* ``reload_landing_day``: replace one landing day of a raw table.
* ``refine_orders`` / ``refine_customers``: clean, keep each landing day's
  latest record per key, record it in the history table as that day's
  version, and upsert the latest of them into the refined table.  Several days
  can be loaded in one run; the result equals loading them one at a time in
  ascending order because the upsert keeps the record with the greater landing
  time (a sequence guard), which also makes reruns change nothing.
* ``publish_marts``: rebuild a day's daily marts, recompute lifetime value,
  cluster the day's partitions.
* ``backfill_marts``: rebuild every day of both daily marts in one run.
* ``maintain_orders``: compact the refined orders, then expire history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.calendar import as_date, as_utc_datetime, utc_ts
from lakeshore.operators import history as H
from lakeshore.operators.upsert import replace_rows_into, upsert_into
from lakeshore.plans import customers as CU
from lakeshore.plans import orders as O
from lakeshore.plans.lakehouse import Lakehouse
from lakeshore.sources import landing as LD
from lakeshore.sources import layout as L
from lakeshore.sources import tables as T

ORDER_SEQUENCE = (O.LANDED_AT, *O.ORDER_TIE_COLUMNS)
CUSTOMER_SEQUENCE = (CU.LANDED_AT, *CU.CUSTOMER_TIE_COLUMNS)
DAILY_CLUSTER_COLUMNS = ("customer_id", "top_product_id")
PRODUCT_CLUSTER_COLUMNS = ("product_id",)
RETENTION_DAYS = 7
ROWS_PER_FILE = 1_000_000  # of a landing day's history, about


def _now(clock: Column | None) -> Column:
    return F.current_timestamp() if clock is None else clock


def log_loads(spark: SparkSession, lake: Lakehouse, table: T.Table, entries: Sequence[dict],
              clock: Column | None = None) -> None:
    """Append one load-log row per entry, numbering versions after the last one."""
    if not entries:
        return
    last = (T.read(spark, lake.load_log).where(F.col("table_name") == table.name)
            .agg(F.max("version")).first()[0] or 0)
    rows = [(table.name, last + i + 1, e.get("operation", "WRITE"), e.get("load_date"),
             e.get("rows_landed"), e.get("rows_written"), e.get("retained_from"), e.get("files_before"), e.get("files_after"))
            for i, e in enumerate(entries)]
    df = spark.createDataFrame(
        rows, "table_name string, version int, operation string, load_date date, rows_landed bigint, "
              "rows_written bigint, retained_from timestamp, files_before bigint, files_after bigint")
    T.append(df.withColumn("written_at", _now(clock)), lake.load_log)


def versions(spark: SparkSession, lake: Lakehouse, table: T.Table) -> DataFrame:
    """The load log of one table, newest version first."""
    return T.read(spark, lake.load_log).where(F.col("table_name") == table.name).orderBy(F.col("version").desc())


# ---------------------------------------------------------------- landing


def ingest_batch(spark: SparkSession, lake: Lakehouse, landed: DataFrame, table: T.Table) -> int:
    """Append every landed row once to a raw table; returns the rows appended."""
    rows = T.append(landed, table)
    log_loads(spark, lake, table, [{"operation": "APPEND", "rows_written": rows}])
    return rows


def reload_landing_day(spark: SparkSession, lake: Lakehouse, landed: DataFrame, table: T.Table, day) -> dict:
    """Replace landing day ``day`` of a raw table with the landed rows of that day."""
    day = as_date(day)
    stats = T.replace_partitions(landed.where(F.col("ingestion_date") == F.lit(day)), table, values=[day])
    log_loads(spark, lake, table, [{"operation": "RELOAD", "load_date": day, "rows_written": stats["rows"]}])
    return stats


def land_fresh_files(spark: SparkSession, lake: Lakehouse, orders: str, customers: str, now: Column | None = None,
                     orders_schema=None, customers_schema=None) -> dict:
    """Append the Avro order files and Parquet customer files of two folders to the raw tables; rows landed per table.

    The files' own schemas hold unless others are given.  Every row is stamped
    with its folder, format and landing time.
    """
    return {"orders": ingest_batch(spark, lake, LD.land_avro(spark, orders, orders_schema, now), lake.raw_orders),
            "customers": ingest_batch(spark, lake, LD.land_parquet(spark, customers, customers_schema, now), lake.raw_customers)}


# ---------------------------------------------------------------- refine


def _load_days(spark: SparkSession, raw_table: T.Table, days) -> list:
    if days is None:
        return [d for d in T.partitions(spark, raw_table) if d is not None]
    return sorted({as_date(d) for d in ([days] if isinstance(days, (str, dt.date)) else days)})


def _rows_of_days(records: DataFrame) -> dict[dt.date, int]:
    return {row["ingestion_date"]: row["count"] for row in records.groupBy("ingestion_date").count().collect()}


def _in_day_parts(records: DataFrame, key: str, rows: dict[dt.date, int]) -> DataFrame:
    """``records`` shuffled by landing day, and by a ``_part`` of the keys where a day has many ``rows``."""
    many = [F.lit(value) for day, n in rows.items() if day and n > ROWS_PER_FILE for value in (day, -(-n // ROWS_PER_FILE))]
    files = F.coalesce(F.element_at(F.create_map(*many), F.col("ingestion_date")), F.lit(1)) if many else F.lit(1)
    return records.withColumn("_part", F.pmod(F.xxhash64(key), files)).repartition("ingestion_date", "_part")


def _record_days(records: DataFrame, latest: Callable[..., DataFrame], key: str, table: T.Table, days: Sequence[dt.date],
                 landed: dict[dt.date, int]) -> DataFrame:
    """Store the ``latest`` of each landing day's cleaned ``records`` per key as the history of ``days``; gives what is stored.

    Rows are shuffled once, by day and by a part of the keys where a day has
    ``landed`` many rows, and a task writes what it has compared.
    """
    placed = _in_day_parts(records, key, landed)
    per_day = latest(placed, keys=("ingestion_date", "_part", key)).withColumn("_operation", F.lit("UPSERT"))
    T.replace_partitions(per_day, table, values=days, balance=False)
    return T.read(records.sparkSession, table).where(T.in_values(F.col("ingestion_date"), days))


def record_orders(lake: Lakehouse, raw: DataFrame, days: Sequence[dt.date], clock: Column | None = None,
                  landed: dict[dt.date, int] | None = None) -> DataFrame:
    """Store each landing day's latest record per order, from the ``raw`` rows of ``days``, as the history of these days."""
    return _record_days(O.clean_orders_keeping_landing(raw, clock), O.latest_cleaned_orders, "order_id", lake.orders_history, days,
                        _rows_of_days(raw) if landed is None else landed)


def refine_orders(spark: SparkSession, lake: Lakehouse, days=None, clock: Column | None = None,
                  before: Callable[[list], None] | None = None) -> dict:
    """Load landing days (all when ``days`` is None) into the refined orders table.

    ``before`` is told the order days that will change, before any does.
    """
    chosen = _load_days(spark, lake.raw_orders, days)
    if not chosen:
        return {"upserted": 0, "days": []}
    raw = T.read(spark, lake.raw_orders).where(F.col("ingestion_date").isin(chosen))
    landed = _rows_of_days(raw)
    chosen = [d for d in chosen if d in landed]
    if not chosen:
        return {"upserted": 0, "days": []}
    per_day = record_orders(lake, raw, chosen, clock, landed)
    current = O.latest_cleaned_orders(per_day).drop("ingestion_date", "_operation")
    stats = upsert_into(lake.refined_orders, current, O.ORDER_KEY, sequence=ORDER_SEQUENCE, before=before)
    written = _rows_of_days(per_day)
    log_loads(spark, lake, lake.refined_orders, [
        {"operation": "UPSERT", "load_date": d, "rows_landed": landed[d], "rows_written": written.get(d, 0)}
        for d in chosen])
    stats["days"] = chosen
    return stats


def refine_customers(spark: SparkSession, lake: Lakehouse, days=None, clock: Column | None = None) -> dict:
    """Load landing days (all when ``days`` is None) into the refined customers table."""
    chosen = _load_days(spark, lake.raw_customers, days)
    if not chosen:
        return {"upserted": 0, "days": []}
    raw = T.read(spark, lake.raw_customers).where(F.col("ingestion_date").isin(chosen))
    landed = _rows_of_days(raw)
    chosen = [d for d in chosen if d in landed]
    if not chosen:
        return {"upserted": 0, "days": []}
    per_day = _record_days(CU.clean_customers_keeping_landing(raw, clock), CU.latest_cleaned_customers, "customer_id",
                           lake.customers_history, chosen, landed)
    current = CU.latest_cleaned_customers(per_day).drop("ingestion_date", "_operation")
    stats = upsert_into(lake.refined_customers, current, CU.CUSTOMER_KEY, sequence=CUSTOMER_SEQUENCE)
    written = _rows_of_days(per_day)
    log_loads(spark, lake, lake.refined_customers, [
        {"operation": "UPSERT", "load_date": d, "rows_landed": landed[d], "rows_written": written.get(d, 0)}
        for d in chosen])
    stats["days"] = chosen
    return stats


def refined_orders(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """The refined orders in their published columns."""
    return T.read(spark, lake.refined_orders).select(*O.REFINED_ORDER_COLUMNS)


def refined_customers(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    return T.read(spark, lake.refined_customers).select(*CU.REFINED_CUSTOMER_COLUMNS)


# ---------------------------------------------------------------- marts


def publish_marts(spark: SparkSession, lake: Lakehouse, day, clock: Column | None = None,
                  cluster_columns: Sequence[str] = DAILY_CLUSTER_COLUMNS) -> dict:
    """Rebuild day ``day`` of both daily marts, recompute lifetime value, cluster the day."""
    day = as_date(day)
    orders, customers = refined_orders(spark, lake), refined_customers(spark, lake)
    daily = T.replace_partitions(O.customer_daily(orders, customers, day), lake.daily_mart, values=[day], sort_by=cluster_columns)
    product = T.replace_partitions(O.product_daily(orders, day), lake.product_mart, values=[day], sort_by=PRODUCT_CLUSTER_COLUMNS)
    ltv = replace_rows_into(lake.ltv_mart, O.customer_ltv(orders, customers, clock), ["customer_id"])
    L.cluster(spark, lake.daily_mart, cluster_columns, partitions=[day])
    L.cluster(spark, lake.product_mart, PRODUCT_CLUSTER_COLUMNS, partitions=[day])
    log_loads(spark, lake, lake.daily_mart, [{"operation": "REPLACE", "load_date": day, "rows_written": daily["rows"]}])
    log_loads(spark, lake, lake.product_mart, [{"operation": "REPLACE", "load_date": day,
                                                 "rows_written": product["rows"]}])
    log_loads(spark, lake, lake.ltv_mart, [{"operation": "UPSERT", "rows_written": ltv["rows"]}])
    return {"daily": daily, "product": product, "ltv": ltv}


def rebuild_days(spark: SparkSession, lake: Lakehouse, days: Sequence[dt.date]) -> dict:
    """Rebuild both daily marts for the given order days; other days keep their rows, and a day without orders ends empty."""
    days = sorted(d for d in set(days) if d is not None)
    if not days:
        return {}
    orders, customers = refined_orders(spark, lake), refined_customers(spark, lake)
    out = {}
    for table, rows in ((lake.daily_mart, O.customer_daily(orders, customers, days)), (lake.product_mart, O.product_daily(orders, days))):
        # Ranking has brought each day's products together already.
        out[table.name] = T.replace_partitions(rows, table, values=days, balance=table != lake.product_mart)
        log_loads(spark, lake, table, [{"operation": "REBUILD", "rows_written": out[table.name]["rows"]}])
    return out


def backfill_marts(spark: SparkSession, lake: Lakehouse) -> dict:
    """Rebuild every order day of both daily marts; days without orders end empty."""
    orders, customers = refined_orders(spark, lake), refined_customers(spark, lake)
    order_days = [d for d in T.partitions(spark, lake.refined_orders) if d is not None]
    out = {}
    for table, rows in ((lake.daily_mart, O.customer_daily(orders, customers, None)),
                        (lake.product_mart, O.product_daily(orders, None))):
        days = sorted(set(order_days) | {d for d in T.partitions(spark, table) if d is not None})
        # Ranking has brought each day's products together already.
        out[table.name] = T.replace_partitions(rows, table, values=days, balance=table != lake.product_mart)
        log_loads(spark, lake, table, [{"operation": "BACKFILL", "rows_written": out[table.name]["rows"]}])
    return out


def daily_mart(spark: SparkSession, lake: Lakehouse, day=None) -> DataFrame:
    df = T.read(spark, lake.daily_mart)
    return df if day is None else df.where(F.col("report_date") == F.lit(as_date(day)))


# ---------------------------------------------------------------- history and upkeep


def orders_history(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Every retained record with the version that brought it: its landing day's place among all that have landed."""
    versions_of = H.version_map([d for d in T.partitions(spark, lake.raw_orders) if d is not None])
    return T.read(spark, lake.orders_history).withColumn("_version", H.version_of(F.col("ingestion_date"), versions_of))


def retained_from(spark: SparkSession, lake: Lakehouse, table: T.Table) -> dt.datetime | None:
    return (T.read(spark, lake.load_log).where(F.col("table_name") == table.name)
            .agg(F.max("retained_from")).first()[0])


def expire_orders_history(spark: SparkSession, lake: Lakehouse, now, days: int = RETENTION_DAYS) -> dict:
    """Drop history records superseded by ``now - days``; current contents stay.

    Only landing days that lose records are rewritten.  What was superseded
    follows from keys and times alone; whole records are shuffled once, and a
    task writes those it keeps.
    """
    cutoff_value = as_utc_datetime(now) - dt.timedelta(days=days)
    history = T.read(spark, lake.orders_history)
    record = [*O.ORDER_KEY, "ingestion_date", O.LANDED_AT]
    marked = H.with_superseded_at(history.select(*record), O.ORDER_KEY, "ingestion_date", O.LANDED_AT)
    expired = marked.where(F.col("superseded_at") <= utc_ts(cutoff_value)).select(*record).withColumn("_expired", F.lit(True))
    losing = [row.ingestion_date for row in expired.select("ingestion_date").distinct().collect()]
    stats = {"rows": 0, "partitions": [], "cleared": []}
    if losing:
        losers = history.where(T.in_values(F.col("ingestion_date"), losing))
        both = losers.withColumn("_expired", F.lit(False)).unionByName(expired, allowMissingColumns=True)
        same_record = Window.partitionBy("ingestion_date", "_part", *O.ORDER_KEY, O.LANDED_AT)
        kept = (_in_day_parts(both, O.ORDER_KEY[0], _rows_of_days(losers))
                .withColumn("_expired", F.max("_expired").over(same_record)).where(~F.col("_expired")))
        stats = T.replace_partitions(kept, lake.orders_history, values=losing, balance=False)
    log_loads(spark, lake, lake.orders_history, [{"operation": "EXPIRE", "rows_written": stats["rows"],
                                                   "retained_from": cutoff_value}])
    return {"cutoff": cutoff_value, **stats}


def orders_as_of(spark: SparkSession, lake: Lakehouse, at) -> DataFrame:
    """Refined orders as they stood at time ``at``, from the history table.

    Raises ``HistoryExpired`` for a time before the retained history.
    """
    at_value = as_utc_datetime(at)
    keep_from = retained_from(spark, lake, lake.orders_history)
    state = H.state_at_time(orders_history(spark, lake), O.ORDER_KEY, utc_ts(at_value), ORDER_SEQUENCE,
                            O.LANDED_AT, retained_from=keep_from, at_value=at_value)
    return state.select(*O.REFINED_ORDER_COLUMNS)


def compact_orders(spark: SparkSession, lake: Lakehouse) -> dict:
    """Compact the refined orders table; its file counts before and after also go to the load log."""
    done = L.compact(spark, lake.refined_orders)
    log_loads(spark, lake, lake.refined_orders, [{"operation": "COMPACT", **done}])
    return done


def maintain_orders(spark: SparkSession, lake: Lakehouse, now, days: int = RETENTION_DAYS) -> dict:
    """Compact the refined orders table, then expire history older than ``days``."""
    compacted = L.compact(spark, lake.refined_orders)
    expired = expire_orders_history(spark, lake, now, days)
    return {"compact": compacted, "expire": expired}
