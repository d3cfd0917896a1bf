"""Catalog tables over Parquet folders.

A table is a session-catalog table stored as Parquet at a chosen location and
optionally partitioned by one column.  Writes go through the catalog so that
partition metadata stays current:

* ``append``: add rows; the row count is observed during the write.
* ``replace_partitions``: dynamic partition overwrite for the partitions the
  rows fall in, and, when the caller names partitions, an explicit clear of
  each named partition that received no rows (a dynamic overwrite with no rows
  would leave it untouched).

* ``replace_load``: write the rows of one named load, again if it is repeated.
  Tables whose ``loads`` are told apart keep each load of a partition in a
  folder of its own, so that a stream can repeat a batch without adding rows.

Parquet tables do not enforce ``NOT NULL``; ``conform`` casts to the declared
types and makes a NULL in a required column fail the write.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeshore.workspace import make_folder


LOAD = "_load"
BATCH_LOAD = "batch"  # the load of all rows that no stream wrote
OPEN_FILES = 400  # that a task may write at once, one for each partition its rows fall in


@dataclass(frozen=True)
class Table:
    """A catalog table: identifier, location, columns and layout."""

    name: str
    location: str
    columns: tuple[tuple[str, str], ...]
    partition_by: str | None = None
    required: tuple[str, ...] = ()
    properties: dict = field(default_factory=dict, compare=False, hash=False)
    loads: bool = False  # whether loads are told apart within a partition

    @property
    def column_names(self) -> tuple[str, ...]:
        return tuple(c for c, _ in self.columns)

    @property
    def storage_columns(self) -> tuple[tuple[str, str], ...]:
        """Columns in stored order: Parquet tables keep partition columns last."""
        if not self.partition_by:
            return self.columns
        return tuple(c for c in self.columns if c[0] != self.partition_by) + tuple(
            c for c in self.columns if c[0] == self.partition_by) + (((LOAD, "string"),) if self.loads else ())

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]


def _ddl(columns: Iterable[tuple[str, str]]) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in columns)


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")


def create_table(spark: SparkSession, table: Table) -> Table:
    """Create the table if it does not exist (idempotent)."""
    parts = f" PARTITIONED BY (`{table.partition_by}`{f', `{LOAD}`' if table.loads else ''})" if table.partition_by else ""
    props = ""
    if table.properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in table.properties.items()) + ")"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table.name} ({_ddl(table.storage_columns)}) USING parquet"
        f"{parts} LOCATION '{table.location}'{props}"
    )
    return table


def describe(spark: SparkSession, table: Table, label: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column of a table: its type, whether it partitions the table, all rows, and those without a value."""
    rows = read(spark, table).select(*(columns or table.column_names))
    counts = rows.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in rows.columns])
    return counts.select(F.inline(F.array(*[F.struct(
        F.lit(label).alias("table_name"), F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"),
        F.lit(c == table.partition_by).alias("is_partition"), F.col("_rows").alias("row_count"), F.col(c).alias("null_count"))
        for c, kind in rows.dtypes])))


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in order, cast to declared types.

    A NULL in a required column raises when the rows are written.
    """
    out = []
    for name, typ in table.storage_columns:
        col = F.col(name).cast(typ) if name in df.columns else F.lit(BATCH_LOAD if name == LOAD else None).cast(typ)
        if name in table.required:
            col = F.when(col.isNull(), F.raise_error(F.lit(f"{table.name}: {name} must not be NULL"))).otherwise(col)
        out.append(col.alias(name))
    return df.select(*out)


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session option for the duration of a block."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def _balanced(df: DataFrame, table: Table) -> DataFrame:
    """Group rows of a partition into few, evenly sized write tasks.

    The ``rebalance`` hint lets adaptive execution split a large partition over
    several tasks and merge small ones, so files stay near the advisory size
    whether a landing day holds a hundred rows or a third of the table.
    """
    return df.hint("rebalance", table.partition_by) if table.partition_by else df


def append(df: DataFrame, table: Table) -> int:
    """Append rows; returns the number written (counted during the write).

    Each task writes the rows it has read, without a shuffle or a sort, to a
    file for each partition that they fall in.
    """
    obs = Observation(f"append_{uuid.uuid4().hex}")
    with session_conf(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
        conform(df, table).observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(table.name)
    return int(obs.get["rows"])


def _literal(value, typ: str) -> str:
    if value is None:
        return "null"
    if typ == "date":
        return f"DATE'{value.isoformat() if isinstance(value, dt.date) else value}'"
    if typ in ("int", "bigint", "smallint", "tinyint"):
        return str(int(value))
    return "'" + str(value).replace("'", "\\'") + "'"


def clear_partition(spark: SparkSession, table: Table, value, keep_load: str | None = None) -> None:
    """Empty one partition (static overwrite with no rows), or all of its loads but ``keep_load``."""
    pcol = table.partition_by
    others = ", ".join(f"CAST(NULL AS {t}) AS `{c}`" for c, t in table.columns if c != pcol)
    loads = [load for at, load in _stored_partitions(spark, table) if at == value and load != keep_load] if table.loads else [None]
    for load in loads:
        named = f", `{LOAD}` = '{load}'" if table.loads else ""
        spark.sql(
            f"INSERT OVERWRITE TABLE {table.name} PARTITION (`{pcol}` = {_literal(value, table.type_of(pcol))}{named}) "
            f"SELECT {others} WHERE false"
        )


def replace_load(df: DataFrame, table: Table, load: str) -> int:
    """Write the rows of one load; returns their number.

    A repeated load must bring the same rows, which then replace those it left before.
    """
    obs = Observation(f"load_{uuid.uuid4().hex}")
    data = _balanced(conform(df.withColumn(LOAD, F.lit(load)), table), table)
    with session_conf(df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        data.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(table.name, overwrite=True)
    return int(obs.get["rows"])


def replace_partitions(df: DataFrame, table: Table, values: Sequence | None = None, balance: bool = True,
                       sort_by: Sequence[str] = ()) -> dict:
    """Replace the partitions present in ``df``; with ``values``, exactly those.

    Returns ``{"rows": n, "partitions": [...written], "cleared": [...]}``.
    Rows outside ``values`` are rejected when ``values`` is given.  With
    ``balance=False`` the caller's partitioning decides the files written.
    Rows of a file are sorted by ``sort_by``.
    """
    spark = df.sparkSession
    pcol = table.partition_by
    if pcol is None:
        raise ValueError(f"{table.name} is not partitioned")
    data = conform(df, table)
    if values is not None:
        values = sort_values(set(values))
        inside = in_values(F.col(pcol), values)
        data = data.withColumn(pcol, F.when(inside, F.col(pcol)).otherwise(
            F.raise_error(F.lit(f"{table.name}: row outside the partitions being replaced"))))
    obs = Observation(f"replace_{uuid.uuid4().hex}")
    data = _balanced(data, table) if balance else data
    if sort_by:
        data = data.sortWithinPartitions(pcol, *sort_by)
    observed = data.observe(obs, F.count(F.lit(1)).alias("rows"), F.collect_set(pcol).alias("parts"),
                            F.count_if(F.col(pcol).isNull()).alias("null_rows"))
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        observed.write.insertInto(table.name, overwrite=True)
    metrics = obs.get
    written = sort_values(list(metrics["parts"] or []) + ([None] if metrics["null_rows"] else []))
    for v in written if table.loads else []:
        clear_partition(spark, table, v, keep_load=BATCH_LOAD)
    cleared = []
    if values is not None:
        for v in values:
            if v not in written:
                clear_partition(spark, table, v)
                cleared.append(v)
    return {"rows": int(metrics["rows"]), "partitions": written, "cleared": cleared}


def overwrite(df: DataFrame, table: Table) -> int:
    """Replace an unpartitioned table's rows; returns the row count."""
    if table.partition_by:
        raise ValueError("use replace_partitions for partitioned tables")
    obs = Observation(f"overwrite_{uuid.uuid4().hex}")
    conform(df, table).observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(table.name, overwrite=True)
    return int(obs.get["rows"])


def sort_values(values) -> list:
    """Partition values sorted, NULL first."""
    return sorted(values, key=lambda v: (v is not None, v if v is not None else 0))


def in_values(col, values) -> "F.Column":
    """``col`` is one of ``values``, where a None in ``values`` matches NULL."""
    present = [v for v in values if v is not None]
    cond = col.isin(present) if present else F.lit(False)
    return cond | col.isNull() if None in values else cond


def _stored_partitions(spark: SparkSession, table: Table) -> list[tuple]:
    """(typed partition value, load) of every stored partition; the load is None where loads aren't told apart."""
    typ, out = table.type_of(table.partition_by), []
    for row in spark.sql(f"SHOW PARTITIONS {table.name}").collect():
        text, _, load = row[0].split("=", 1)[1].partition(f"/{LOAD}=")
        if text == "__HIVE_DEFAULT_PARTITION__":
            value = None
        elif typ == "date":
            value = dt.date.fromisoformat(text)
        elif typ in ("int", "bigint"):
            value = int(text)
        else:
            value = text
        out.append((value, load or None))
    return out


def partitions(spark: SparkSession, table: Table) -> list:
    """Partition values of the table, typed (dates for date columns)."""
    return sort_values({value for value, _ in _stored_partitions(spark, table)}) if table.partition_by else []


def read(spark: SparkSession, table: Table) -> DataFrame:
    """The table's rows with columns in declared order, those included that another session wrote, as streams do."""
    spark.catalog.refreshTable(table.name)
    return spark.table(table.name).select(*table.column_names)


def read_stream(spark: SparkSession, table: Table, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table's rows as a stream: those stored already, then all that are written later.

    Rows that are written anew, as by a repeated load, come again.
    """
    make_folder(spark, table.location)
    reader = spark.readStream.option("ignoreMissingFiles", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.table(table.name).select(*table.column_names)


def add_column(spark: SparkSession, table: Table, name: str, typ: str) -> Table:
    """Add a nullable column at the end; rows already stored read it as NULL."""
    if name in spark.table(table.name).columns:
        raise ValueError(f"{table.name} already has a column {name}")
    spark.sql(f"ALTER TABLE {table.name} ADD COLUMNS (`{name}` {typ})")
    cols = list(table.columns) + [(name, typ)]
    return Table(table.name, table.location, tuple(cols), table.partition_by, table.required, table.properties)


def rename_column(spark: SparkSession, table: Table, old: str, new: str, new_location: str) -> Table:
    """Rename a column, keeping values and position.

    Parquet tables cannot rename in place, so the rows are rewritten to
    ``new_location`` and the table is re-pointed there.
    """
    current = spark.table(table.name)
    if old not in current.columns:
        raise ValueError(f"{table.name} has no column {old}")
    if new in current.columns:
        raise ValueError(f"{table.name} already has a column {new}")
    if old == table.partition_by:
        raise ValueError("renaming the partition column is not supported")
    cols = tuple((new if c == old else c, t) for c, t in table.columns)
    renamed = Table(table.name, new_location, cols, table.partition_by,
                    tuple(new if c == old else c for c in table.required), table.properties)
    writer = current.withColumnRenamed(old, new).select(*renamed.column_names).write.mode("errorifexists")
    if table.partition_by:
        writer = writer.partitionBy(table.partition_by)
    writer.parquet(new_location)
    spark.sql(f"DROP TABLE {table.name}")
    create_table(spark, renamed)
    if table.partition_by:
        spark.sql(f"ALTER TABLE {table.name} RECOVER PARTITIONS")
    return renamed
