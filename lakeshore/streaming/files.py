"""Structured Streaming jobs over landing folders.

* ``land_files``: a file stream from a landing folder appended to a raw
  Parquet table.  Each micro-batch is written by ``foreachBatch`` into its
  own ``batch_id=<n>`` folder with overwrite, so a batch that Spark replays
  after a failure rewrites the same folder and adds nothing: exactly once
  across stops, restarts and replays, with the checkpoint holding the progress.
  The input schema is remembered next to the checkpoint; on every start new
  columns found in the files are appended to it, so a column that appears in
  later files shows up after a restart (NULL in older rows).
* ``refine_stream``: a stream whose micro-batches are cleaned, reduced to one
  row per key and upserted with a sequence guard; replays and any arrival
  order give the same table.
* ``curate_screenings``: streaming cleaning with state-store deduplication and
  observed quality counts; ``dedup_within_watermark`` bounds the state by an
  event-time watermark.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.types import StructType

from lakeshore.sources.landing import AVRO
from lakeshore.workspace import path_exists

FORMATS = {"avro": AVRO, "parquet": "parquet"}
BATCH_COLUMN = "batch_id"
SOURCE_FILE_COLUMN = "source_file"


def _fmt(fmt: str) -> str:
    return FORMATS.get(fmt, fmt)


def remembered_schema(spark: SparkSession, landing: str, fmt: str, schema_dir: str,
                      given: StructType | None = None) -> StructType:
    """The stream's input schema: the stored one plus any new columns of the files."""
    stored = None
    if path_exists(spark, schema_dir):
        text = spark.read.text(schema_dir).first()
        stored = StructType.fromJson(json.loads(text.value)) if text else None
    found = given or spark.read.format(_fmt(fmt)).option("mergeSchema", "true").load(landing).schema
    if stored is None:
        merged = found
    else:
        merged = StructType(list(stored.fields) + [f for f in found.fields if f.name not in stored.fieldNames()])
    if stored is None or merged != stored:
        spark.createDataFrame([(json.dumps(merged.jsonValue()),)], "value string").coalesce(1).write.mode(
            "overwrite").text(schema_dir)
    return merged


def file_stream(spark: SparkSession, landing: str, fmt: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.format(_fmt(fmt)).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


class BatchReports(StreamingQueryListener):
    """Keeps the progress of every micro-batch; a query itself only remembers its latest ones."""

    def __init__(self) -> None:
        self.rows: dict[tuple[str, int], int] = {}
        self.observed: dict[tuple[str, int], dict] = {}
        self.ended: set[str] = set()
        self.change = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        # a batch may report progress more than once; count it once
        self.rows[str(p.runId), p.batchId] = p.numInputRows
        metrics = {name: row.asDict() for name, row in p.observedMetrics.items()}
        if metrics:
            self.observed[str(p.runId), p.batchId] = metrics

    def onQueryTerminated(self, event) -> None:
        with self.change:
            self.ended.add(str(event.runId))
            self.change.notify_all()

    def wait(self, run: str, seconds: float = 300) -> None:
        """Until all reports of a run that has ended are here."""
        with self.change:
            if not self.change.wait_for(lambda: run in self.ended, seconds):
                raise TimeoutError(f"no end reported for stream run {run}")


def start(spark: SparkSession, writer, trigger: str | None) -> StreamingQuery:
    """``None`` or 'available-now' processes what is there once; otherwise an interval like '2 minutes'."""
    if trigger not in (None, "available-now"):
        return writer.trigger(processingTime=trigger).start()
    reports = BatchReports()
    spark.streams.addListener(reports)
    try:
        query = writer.trigger(availableNow=True).start()
    except Exception:
        spark.streams.removeListener(reports)
        raise
    query.reports = reports
    return query


def append_batches(raw_path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: overwrite folder ``batch_id=<n>`` with the batch.

    A stateless file stream only runs batches that have new files, and the
    write is the batch's single action, so the files are read once.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{raw_path}/{BATCH_COLUMN}={batch_id}")

    return sink


def land_files(spark: SparkSession, landing: str, fmt: str, raw_path: str, checkpoint: str,
               trigger: str | None = None, with_source_file: bool = False, schema: StructType | None = None,
               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start landing ``landing`` into the raw table at ``raw_path``; returns the running query."""
    schema = remembered_schema(spark, landing, fmt, f"{checkpoint}/_schema", schema)
    stream = file_stream(spark, landing, fmt, schema, max_files_per_trigger)
    if with_source_file:
        stream = stream.withColumn(SOURCE_FILE_COLUMN, F.col("_metadata.file_path"))
    writer = (stream.writeStream.foreachBatch(append_batches(raw_path))
              .option("checkpointLocation", checkpoint))
    return start(spark, writer, trigger)


def run_to_end(query: StreamingQuery) -> list[int]:
    """Wait for an available-now query started here; the input rows of each of its micro-batches."""
    try:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
        query.reports.wait(str(query.runId))
    finally:
        SparkSession.active().streams.removeListener(query.reports)
    return [rows for (run, _), rows in sorted(query.reports.rows.items()) if run == str(query.runId)]


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table written by ``land_files``, columns of every batch merged."""
    return spark.read.option("mergeSchema", "true").parquet(raw_path)


# ---------------------------------------------------------------- streaming refinement


def refine_stream(stream: DataFrame, checkpoint: str, apply_batch: Callable[[DataFrame, int], None],
                  trigger: str | None = None) -> StreamingQuery:
    """Run ``apply_batch`` on every micro-batch and its number (it must be idempotent).

    The batch is persisted for the call so its several actions read the
    landed files once.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            apply_batch(kept, batch_id)
        finally:
            kept.unpersist()

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return start(stream.sparkSession, writer, trigger)


# ---------------------------------------------------------------- screening curation


def curated_screenings(stream: DataFrame, keys: Sequence[str], phq9_valid) -> DataFrame:
    """Drop rows without a patient and repeats of ``keys``, and keep invalid PHQ-9 scores.

    What is dropped for its patient is counted per micro-batch under the name
    ``dropped``, and what is kept with an invalid score under ``kept``.
    """
    invalid = ~F.coalesce(phq9_valid(F.col("phq9_score")), F.lit(False))
    return (stream.observe("dropped", F.count_if(F.col("patient_id").isNull()).alias("dropped_null_patient"))
            .where(F.col("patient_id").isNotNull()).dropDuplicates(list(keys))
            .observe("kept", F.count_if(invalid).alias("kept_invalid_phq9")))


def dedup_within_watermark(stream: DataFrame, keys: Sequence[str], event_time: str, delay: str) -> DataFrame:
    """Drop repeats of ``keys`` seen within ``delay`` of event time; rows behind the watermark are dropped."""
    return (stream.where(F.col("patient_id").isNotNull()).withWatermark(event_time, delay)
            .dropDuplicatesWithinWatermark(list(keys)))


def write_table_stream(df: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder; the file sink's log makes it exactly once."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return start(df.sparkSession, writer.outputMode("append"), trigger)


def observed_totals(query: StreamingQuery, *names: str) -> dict:
    """Sums of the metrics observed under ``names`` over all micro-batches of a query that ``run_to_end`` waited for."""
    totals: dict = {}
    for (run, _), metrics in query.reports.observed.items():
        for name in names if run == str(query.runId) else ():
            for k, v in metrics.get(name, {}).items():
                totals[k] = totals.get(k, 0) + int(v)
    return totals
