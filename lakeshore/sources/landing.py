"""Landing files: Avro orders, Parquet customers, audit columns and exports.

Avro is addressed by its data source class name, which works wherever the
spark-avro module is on the class path, also where the short name ``avro`` is
not registered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.functions.calendar import utc_date

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

AUDIT_COLUMNS = ("_source_path", "_file_format", "_ingestion_ts", "ingestion_date")


def with_audit_columns(df: DataFrame, source_path: str, file_format: str, clock: Column | None = None) -> DataFrame:
    """Add the landing audit columns; no row is dropped.

    ``_source_path`` is the folder read, ``_ingestion_ts`` the clock (processing
    time unless given) and ``ingestion_date`` its UTC date.
    """
    ts = F.current_timestamp() if clock is None else clock
    return df.withColumns({
        "_source_path": F.lit(source_path),
        "_file_format": F.lit(file_format),
        "_ingestion_ts": ts,
        "ingestion_date": utc_date(ts),
    })


def _reader(spark: SparkSession, schema: StructType | str | None):
    reader = spark.read
    return reader.schema(schema) if schema is not None else reader


def read_avro(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Avro files under ``path`` (a folder or glob), embedded or given schema."""
    return _reader(spark, schema).format(AVRO).load(path)


def read_parquet_merged(spark: SparkSession, path: str, schema: StructType | str | None = None,
                        merge_schema: bool = True) -> DataFrame:
    """Parquet files under ``path`` with the union of their schemas (or a given one)."""
    return _reader(spark, schema).option("mergeSchema", str(merge_schema).lower()).parquet(path)


def land_avro(spark: SparkSession, path: str, schema=None, clock: Column | None = None) -> DataFrame:
    """Read Avro landing files and stamp the audit columns."""
    return with_audit_columns(read_avro(spark, path, schema), path, "avro", clock)


def land_parquet(spark: SparkSession, path: str, schema=None, clock: Column | None = None) -> DataFrame:
    """Read Parquet landing files (schemas merged) and stamp the audit columns."""
    return with_audit_columns(read_parquet_merged(spark, path, schema), path, "parquet", clock)


def export_avro(df: DataFrame, path: str) -> None:
    """Replace the contents of folder ``path`` with ``df`` as Avro files."""
    df.write.mode("overwrite").format(AVRO).save(path)


def export_parquet(df: DataFrame, path: str) -> None:
    """Replace the contents of folder ``path`` with ``df`` as Parquet files."""
    df.write.mode("overwrite").parquet(path)
