"""Streaming jobs of the lakehouse and the clinical sources.

Each job takes landing folders and output locations and starts (or resumes)
a streaming query with its checkpoint; with the default trigger it processes
what has landed and stops, so a scheduler can run it like a batch job, and
with an interval trigger it runs continuously.

* ``ingest_orders_stream`` / ``ingest_customers_stream``: landing files to the
  raw tables, exactly once.
* ``ingest_clinical_sources``: the six clinical sources, each to its own raw
  table with the file and micro-batch of every row.
* ``stream_refine_orders``: landed orders cleaned and reduced per micro-batch
  and upserted with the landing-time sequence guard, so replays and late files
  never overwrite newer records.
* ``curate_screenings`` / ``dedup_screenings_watermark``: streaming cleaning of
  screening events with unbounded or watermark-bounded deduplication.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.calendar import utc_date
from lakeshore.operators.upsert import upsert_into, upsert_stored
from lakeshore.plans import care as C
from lakeshore.plans import jobs as J
from lakeshore.plans import orders as O
from lakeshore.plans.lakehouse import Lakehouse
from lakeshore.sources import tables as T
from lakeshore.streaming import files as S
from lakeshore.workspace import path_exists

CLINICAL_SOURCES = ("screening_events", "appointments", "therapy_sessions", "medication_fills",
                    "helpline_contacts", "program_referrals")


def _finish(query, trigger: str | None):
    """With the default trigger wait for the run and give rows per micro-batch; else the running query."""
    return S.run_to_end(query) if trigger is None else query


def ingest_orders_stream(spark: SparkSession, landing: str, raw_path: str, checkpoint: str,
                         trigger: str | None = None, fmt: str = "avro"):
    """Land order files (Avro by default) into the raw orders table."""
    return _finish(S.land_files(spark, landing, fmt, raw_path, checkpoint, trigger), trigger)


def ingest_customers_stream(spark: SparkSession, landing: str, raw_path: str, checkpoint: str,
                            trigger: str | None = None, fmt: str = "parquet"):
    """Land customer files (Parquet by default) into the raw customers table."""
    return _finish(S.land_files(spark, landing, fmt, raw_path, checkpoint, trigger), trigger)


def raw_table(spark: SparkSession, raw_path: str, columns) -> DataFrame:
    """The landed rows in the given column order (added lineage columns left out)."""
    return S.read_raw(spark, raw_path).select(*columns)


def ingest_clinical_sources(spark: SparkSession, landings: Mapping[str, str], root: str,
                            fmt: str = "parquet") -> DataFrame:
    """Land each clinical source into ``root/<source>`` with source file and batch id; rows per source."""
    counts = []
    for name in CLINICAL_SOURCES:
        if name not in landings:
            continue
        S.run_to_end(S.land_files(spark, landings[name], fmt, f"{root}/raw/{name}", f"{root}/checkpoints/{name}",
                                  with_source_file=True))
        counts.append(S.read_raw(spark, f"{root}/raw/{name}").agg(F.count(F.lit(1)).alias("rows_landed"))
                      .select(F.lit(name).alias("source"), "rows_landed"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def stream_refine_orders(spark: SparkSession, landing: str, lake: Lakehouse, checkpoint: str,
                         fmt: str = "avro", trigger: str | None = None, max_files_per_trigger: int | None = None):
    """Clean, reduce and upsert each micro-batch of landed orders into the refined orders table.

    With a trigger every batch is upserted at once.  With the default one, which
    ends with what has landed, batches are stored beside the checkpoint and
    upserted together at the end: an order day is rewritten once, not once for
    every batch.  What a stopped run has stored is upserted by the next.
    """
    schema = S.remembered_schema(spark, landing, fmt, f"{checkpoint}/_schema")
    stream = S.file_stream(spark, landing, fmt, schema, max_files_per_trigger)
    store = S.append_batches(f"{checkpoint}/_batches")

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = O.latest_cleaned_orders(O.clean_orders_keeping_landing(batch)).drop("ingestion_date")
        if trigger is None:
            store(current, batch_id)
        else:
            upsert_into(lake.refined_orders, current, O.ORDER_KEY, sequence=J.ORDER_SEQUENCE)

    if trigger is not None:
        _upsert_batches(spark, lake, checkpoint)
        return S.refine_stream(stream, checkpoint, apply, trigger)
    rows = S.run_to_end(S.refine_stream(stream, checkpoint, apply))
    _upsert_batches(spark, lake, checkpoint)
    return rows


def _upsert_batches(spark: SparkSession, lake: Lakehouse, checkpoint: str) -> None:
    """Upsert the stored batches of refined orders that have not been yet, then note the last of them."""
    batches, noted = f"{checkpoint}/_batches", f"{checkpoint}/_upserted"
    if not path_exists(spark, batches):
        return
    last = F.max(S.BATCH_COLUMN)
    done = spark.read.schema(f"{S.BATCH_COLUMN} bigint").parquet(noted).agg(last).first()[0] if path_exists(spark, noted) else -1
    schema = T.read(spark, lake.refined_orders).schema.add(S.BATCH_COLUMN, "long")
    stored = spark.read.schema(schema).parquet(batches).where(F.col(S.BATCH_COLUMN) > done)
    newest = stored.agg(last).first()[0]
    if newest is not None:
        upsert_stored(lake.refined_orders, stored.drop(S.BATCH_COLUMN), O.ORDER_KEY, J.ORDER_SEQUENCE)
        spark.createDataFrame([(newest,)], f"{S.BATCH_COLUMN} bigint").coalesce(1).write.mode("append").parquet(noted)


def curate_screenings(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                      fmt: str = "parquet", trigger: str | None = None) -> dict:
    """Curate screening events as a stream into ``out_path``; totals of the quality counts of this run."""
    schema = S.remembered_schema(spark, landing, fmt, f"{checkpoint}/_schema")
    curated = S.curated_screenings(S.file_stream(spark, landing, fmt, schema), C.SCREENING_KEY, C.valid_phq9)
    curated = curated.select(*C.SCREENING_COLUMNS[:-1], utc_date(F.col("event_ts")).alias("event_date"))
    query = S.write_table_stream(curated, out_path, checkpoint, trigger)
    if trigger is not None:
        return {"query": query}
    S.run_to_end(query)
    return S.observed_totals(query, "dropped", "kept")


def dedup_screenings_watermark(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                               delay: str = "7 days", fmt: str = "parquet", trigger: str | None = None):
    """Deduplicate screening events within an event-time watermark into ``out_path``."""
    schema = S.remembered_schema(spark, landing, fmt, f"{checkpoint}/_schema")
    deduped = S.dedup_within_watermark(S.file_stream(spark, landing, fmt, schema), C.SCREENING_KEY, "event_ts",
                                       delay)
    deduped = deduped.select(*C.SCREENING_COLUMNS[:-1], utc_date(F.col("event_ts")).alias("event_date"))
    return _finish(S.write_table_stream(deduped, out_path, checkpoint, trigger), trigger)
