"""Order tables kept current by streams, from landed files to daily marts.

Five streams hand over to each other through stored tables, so that any of
them can stop and resume on its own:

* order and customer files are appended to the raw tables that the batch jobs read as well;
* the raw tables are read as streams, and their rows are refined, an older
  record never replacing a newer one;
* refinement lists the order days whose marts have changed, and the last stream rebuilds these days.

A batch that is repeated after a failure changes nothing: raw rows are stored
by stream and batch, upserts keep the newest record, and a mart's day is
always built whole.  Refinement notes the days before it changes them, so that
a day that an order left is not forgotten when the batch has to be repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.upsert import upsert_into
from lakeshore.plans import customers as CU
from lakeshore.plans import jobs as J
from lakeshore.plans import orders as O
from lakeshore.plans.lakehouse import Lakehouse
from lakeshore.sources import tables as T
from lakeshore.streaming import files as S
from lakeshore.workspace import path_exists

QUERY_ID = "sql.streaming.queryId"  # the same for all runs of a checkpoint
PROGRESS = "batch_id bigint, files_read bigint, input_rows bigint, rows_written bigint"


def land_files(spark: SparkSession, landing: str, table: T.Table, checkpoint: str, fmt: str, trigger: str | None = None,
               max_files_per_trigger: int | None = None):
    """Append landed files to a raw table, exactly once, and record what every micro-batch read and wrote."""
    schema = S.remembered_schema(spark, landing, fmt, f"{checkpoint}/_schema")
    stream = S.file_stream(spark, landing, fmt, schema, max_files_per_trigger).withColumn("_file", F.col("_metadata.file_path"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        read = Observation(f"read_{batch_id}")
        seen = batch.observe(read, F.count(F.lit(1)).alias("rows"), F.collect_set("_file").alias("files"))
        stream_id = batch.sparkSession.sparkContext.getLocalProperty(QUERY_ID)
        written = T.replace_load(seen.drop("_file"), table, f"{stream_id}-{batch_id}")
        entry = [(batch_id, len(read.get["files"]), read.get["rows"], written)]
        spark.createDataFrame(entry, PROGRESS).coalesce(1).write.mode("overwrite").parquet(f"{checkpoint}/_progress/{batch_id}")

    return _finish(S.start(spark, stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint), trigger), trigger)


def stream_progress(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(batch_id, files_read, input_rows, rows_written) for every micro-batch that ``land_files`` has run with this checkpoint."""
    if not path_exists(spark, f"{checkpoint}/_progress"):
        return spark.createDataFrame([], PROGRESS)
    return spark.read.schema(PROGRESS).option("recursiveFileLookup", "true").parquet(f"{checkpoint}/_progress")


def _finish(query, trigger: str | None):
    return S.run_to_end(query) if trigger is None else query


def _announce(spark: SparkSession, lake: Lakehouse, days: Sequence, cause: str) -> None:
    """List order days whose marts have to be rebuilt."""
    rows = [(d, cause) for d in sorted(d for d in set(days) if d is not None)]
    if rows:
        T.append(spark.createDataFrame(rows, "report_date date, cause string").coalesce(1), lake.changed_days)


def refine_orders(spark: SparkSession, lake: Lakehouse, checkpoint: str, trigger: str | None = None):
    """Keep the refined orders current with the raw orders, and list the order days that change."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        noted = f"{checkpoint}/_days/{batch_id}"

        def note(days: list) -> None:
            spark.createDataFrame([(d,) for d in days], "day date").coalesce(1).write.mode("append").parquet(noted)

        current = O.latest_cleaned_orders(O.clean_orders_keeping_landing(batch)).drop("ingestion_date")
        upsert_into(lake.refined_orders, current, O.ORDER_KEY, sequence=J.ORDER_SEQUENCE, before=note)
        _announce(spark, lake, [row.day for row in spark.read.schema("day date").parquet(noted).distinct().collect()], "orders")

    return _refine(T.read_stream(spark, lake.raw_orders), apply, checkpoint, trigger)


def refine_customers(spark: SparkSession, lake: Lakehouse, checkpoint: str, trigger: str | None = None):
    """Keep the refined customers current, and list the order days on which a customer of the batch ordered."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = CU.latest_cleaned_customers(CU.clean_customers_keeping_landing(batch)).drop("ingestion_date")
        upsert_into(lake.refined_customers, current, CU.CUSTOMER_KEY, sequence=J.CUSTOMER_SEQUENCE)
        theirs = J.refined_orders(spark, lake).join(current.select("customer_id"), "customer_id", "left_semi")
        _announce(spark, lake, [row.order_date for row in theirs.select("order_date").distinct().collect()], "customers")

    return _refine(T.read_stream(spark, lake.raw_customers), apply, checkpoint, trigger)


def refresh_marts(spark: SparkSession, lake: Lakehouse, checkpoint: str, trigger: str | None = None):
    """Rebuild both daily marts of every order day that refinement lists."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        J.rebuild_days(spark, lake, [row.report_date for row in batch.select("report_date").distinct().collect()])

    return _refine(T.read_stream(spark, lake.changed_days), apply, checkpoint, trigger)


def _refine(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, trigger: str | None):
    return _finish(S.refine_stream(stream, checkpoint, apply, trigger), trigger)


def run_live(spark: SparkSession, lake: Lakehouse, orders_landing: str, customers_landing: str, checkpoints: str,
             trigger: str | None = None, orders_format: str = "avro", customers_format: str = "parquet") -> list:
    """Start or resume all five streams.

    Without a ``trigger`` each takes what is there and ends before the next
    begins; with one, as "2 minutes", all keep running, and are returned.
    """
    return [
        land_files(spark, orders_landing, lake.raw_orders, f"{checkpoints}/land-orders", orders_format, trigger),
        land_files(spark, customers_landing, lake.raw_customers, f"{checkpoints}/land-customers", customers_format, trigger),
        refine_customers(spark, lake, f"{checkpoints}/refine-customers", trigger),
        refine_orders(spark, lake, f"{checkpoints}/refine-orders", trigger),
        refresh_marts(spark, lake, f"{checkpoints}/marts", trigger),
    ]
