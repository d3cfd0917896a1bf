"""Upserts on plain Parquet tables.

``merge_rows`` states the result of an upsert as a DataFrame: the target
slice and the source rows are unioned and one row per key is kept, either the
source row (last write wins) or, with a sequence guard, the row with the
greater sequence columns (an older record never replaces a newer one).

``upsert_into`` applies it to a catalog table.  For a partitioned table only
the affected partitions are rewritten: those of the source rows and those others
that currently hold a matched key (found by a semi-join that reads only their key
and partition column).  Partitions emptied because a key moved elsewhere are
cleared.  An unpartitioned table is rewritten from a checkpoint of the merged
rows, since Spark cannot overwrite a table while reading it.  A table without
rows takes the source rows as they are.

``upsert_stored`` takes many stored batches at once, so that the partitions they
share are rewritten once and not for every batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakeshore.operators.dedup import latest_per_key
from lakeshore.sources import tables as T
from lakeshore.workspace import cut_lineage

SOURCE_FLAG = "_from_source"


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str],
               sequence: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``target`` after upserting ``source`` (one row per key in ``source``).

    Matched rows take every source column, NULLs included; target columns the
    source lacks keep their values; unmatched source rows are inserted.  With
    ``sequence``, a stored row is replaced only by a greater sequence.
    """
    cols = list(target.columns)
    src = source
    for c in cols:
        if c not in src.columns:
            src = src.withColumn(c, F.lit(None).cast(target.schema[c].dataType))
    src_only = [c for c in src.columns if c not in cols]
    if src_only:
        raise ValueError(f"source has columns the target lacks: {src_only}")
    both = (
        target.select(*cols, F.lit(False).alias(SOURCE_FLAG))
        .unionByName(src.select(*cols, F.lit(True).alias(SOURCE_FLAG)))
    )
    order = [*sequence, SOURCE_FLAG] if sequence else [SOURCE_FLAG]
    merged = latest_per_key(both, keys, order).drop(SOURCE_FLAG)
    keep = [c for c in cols if c not in source.columns]
    if keep:
        # Columns only the target has keep their stored values on matched rows.
        old = target.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in keep])
        merged = merged.join(old, list(keys), "left").select(
            *[F.coalesce(F.col(f"_old_{c}"), F.col(c)).alias(c) if c in keep else F.col(c) for c in cols])
    return merged


def replace_whole_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` with every keyed row of ``source`` replacing or adding a whole row."""
    return target.join(source.select(*keys), list(keys), "left_anti").unionByName(
        source.select(*target.columns))


def upsert_into(table: T.Table, source: DataFrame, keys: Sequence[str],
                sequence: Sequence[str] | None = None, before: Callable[[list], None] | None = None) -> dict:
    """Upsert ``source`` (unique keys) into ``table``; returns write statistics.

    ``{"upserted": source rows, "rows": rows rewritten, "partitions": [...], "cleared": [...]}``
    ``before`` is told the partitions of a partitioned table that rows will
    join, change in or leave, before anything is written.
    """
    spark = source.sparkSession
    obs = Observation(f"upsert_{uuid.uuid4().hex}")
    source = source.observe(obs, F.count(F.lit(1)).alias("upserted"))
    target = T.read(spark, table)
    if before is None and set(source.columns) <= set(target.columns) and target.isEmpty():
        stats = (T.replace_partitions(source, table) if table.partition_by
                 else {"rows": T.overwrite(source, table), "partitions": []}) | {"cleared": []}
    elif table.partition_by:
        stats = _rewrite_affected(table, cut_lineage(source), keys, sequence, before)
    else:
        merged = cut_lineage(merge_rows(target, source, keys, sequence))
        stats = {"rows": T.overwrite(merged, table), "partitions": [], "cleared": []}
    stats["upserted"] = int(obs.get["upserted"])
    return stats


def _rewrite_affected(table: T.Table, staged: DataFrame, keys: Sequence[str], sequence: Sequence[str] | None,
                      before: Callable[[list], None] | None = None) -> dict:
    """Merge ``staged`` rows into the partitions that they fall in or whose rows they match."""
    spark, p = staged.sparkSession, table.partition_by
    target = T.read(spark, table)
    affected = [r[0] for r in staged.select(p).distinct().collect()]
    others = [value for value in T.partitions(spark, table) if value not in affected]
    if others:
        stored = target.where(T.in_values(F.col(p), others)).select(*keys, p)
        matched = stored.join(staged.select(*keys), list(keys), "left_semi")
        affected += [r[0] for r in matched.select(p).distinct().collect()]
    if before:
        before(affected)
    touched = target.where(T.in_values(F.col(p), affected))
    return T.replace_partitions(merge_rows(touched, staged, keys, sequence), table, values=affected)


def upsert_stored(table: T.Table, source: DataFrame, keys: Sequence[str], sequence: Sequence[str]) -> dict:
    """Upsert rows read from storage, maybe several of a key, into a partitioned table; per key the greatest ``sequence`` stays."""
    if T.read(source.sparkSession, table).isEmpty():
        return T.replace_partitions(latest_per_key(source, keys, sequence), table)
    return _rewrite_affected(table, source, keys, sequence)


def replace_rows_into(table: T.Table, source: DataFrame, keys: Sequence[str]) -> dict:
    """Whole-row upsert into an unpartitioned table; nothing is deleted."""
    target = T.read(source.sparkSession, table)
    if target.isEmpty():
        return {"rows": T.overwrite(source.select(*target.columns), table)}
    merged = cut_lineage(replace_whole_rows(target, source, keys))
    return {"rows": T.overwrite(merged, table)}
