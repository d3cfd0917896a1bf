"""Physical layout of Parquet tables: file statistics, compaction, clustering.

All statistics come from Spark's hidden ``_metadata`` column, so they are
computed by executors and only one small row per partition (or per file)
reaches the driver.

* ``compact`` rewrites partitions into about one file per target size: each
  row gets a bucket in ``[0, n_p)`` for its partition ``p`` and the rows are
  shuffled on (partition, bucket), so every task writes one file per bucket.
* ``cluster`` rewrites partitions so that rows close in the chosen columns
  share files.  Each column is mapped to ordered bucket ids from sampled
  bounds; with two or more columns the bucket ids are bit-interleaved
  (a Z-order curve), then each partition's rows are cut into ranges of the
  z-value, one for each of its files, and sorted within.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.sources import tables as T
from lakeshore.workspace import cut_lineage

TARGET_FILE_BYTES = 128 * 1024 * 1024


def file_stats(spark: SparkSession, table: T.Table) -> DataFrame:
    """One row per data file: partition value, path, size and rows."""
    df = spark.table(table.name)
    cols = [F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size")]
    if table.partition_by:
        cols.insert(0, F.col(table.partition_by).alias("partition"))
    else:
        cols.insert(0, F.lit(None).cast("string").alias("partition"))
    return df.select(*cols).groupBy("partition", "file_path", "file_size").agg(F.count(F.lit(1)).alias("rows"))


def partition_stats(spark: SparkSession, table: T.Table) -> DataFrame:
    """One row per partition: files, bytes and rows."""
    return file_stats(spark, table).groupBy("partition").agg(
        F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"), F.sum("rows").alias("rows"))


def file_count(spark: SparkSession, table: T.Table) -> int:
    return file_stats(spark, table).count()


def _selected(df: DataFrame, table: T.Table, values) -> DataFrame:
    if values is None or not table.partition_by:
        return df
    return df.where(T.in_values(F.col(table.partition_by), list(values)))


def compact(spark: SparkSession, table: T.Table, target_bytes: int = TARGET_FILE_BYTES,
            partitions: Sequence | None = None, strategy: str = "binpack") -> dict:
    """Rewrite partitions into fewer, larger files without changing rows.

    Each partition ends with at most as many files as before and at most one
    file per ``target_bytes`` plus one; those that have no more files than that
    stay as they are.  Returns file counts before and after.
    ``strategy`` is recorded only; bin-packing is the one strategy.
    """
    stats = partition_stats(spark, table)
    if table.partition_by and partitions is not None:
        stats = stats.where(T.in_values(F.col("partition"), list(partitions)))
    plan = {r["partition"]: (r["files"], max(1, min(r["files"], math.ceil(r["bytes"] / target_bytes))))
            for r in stats.collect()}
    before = sum(f for f, _ in plan.values())
    kept = sum(f for f, n in plan.values() if f <= n)
    plan = {value: (f, n) for value, (f, n) in plan.items() if f > n}
    if not plan:
        return {"strategy": strategy, "files_before": before, "files_after": before}
    df = _selected(spark.table(table.name), table, plan.keys() if table.partition_by else None)
    if table.partition_by:
        p = table.partition_by
        pairs = []
        for value, (_, n) in plan.items():
            if value is not None:
                pairs += [F.lit(value), F.lit(n)]
        null_n = plan.get(None, (1, 1))[1]
        n_col = F.coalesce(F.element_at(F.create_map(*pairs), F.col(p)), F.lit(null_n)) if pairs else F.lit(null_n)
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), n_col)
        total = sum(n for _, n in plan.values())
        out = df.withColumn("_bucket", bucket).repartition(total, p, "_bucket").drop("_bucket")
        T.replace_partitions(out, table, values=list(plan.keys()), balance=False)
    else:
        n = next(iter(plan.values()))[1]
        T.overwrite(cut_lineage(df.repartition(n)), table)
    after = partition_stats(spark, table)
    if table.partition_by:
        after = after.where(T.in_values(F.col("partition"), list(plan.keys())))
    files_after = after.agg(F.sum("files")).first()[0] or 0
    return {"strategy": strategy, "files_before": before, "files_after": kept + int(files_after)}


CUTS = 100  # quantiles of the clustering order that are known for each partition, at least


def scatter(spark: SparkSession, table: T.Table, files: int) -> None:
    """Rewrite a partitioned table with up to ``files`` files in each partition, as many small loads leave it."""
    T.replace_partitions(T.read(spark, table).repartition(files), table, values=T.partitions(spark, table), balance=False)


def _bucket_ids(df: DataFrame, column: str, bits: int, sample_rows: int = 20000) -> Column:
    """Ordered bucket id in [0, 2**bits) of ``column`` from sampled quantile bounds.

    The sample is bounded (about ``sample_rows`` values), so the bounds list is
    small whatever the table size; strings and numbers alike keep their order.
    """
    total = df.count()
    fraction = min(1.0, sample_rows / max(total, 1))
    values = sorted(
        r[0] for r in df.select(column).where(F.col(column).isNotNull()).sample(False, fraction, seed=17).collect()
    )
    n = 2 ** bits
    bounds = sorted({values[(i * len(values)) // n] for i in range(1, n)}) if values else []
    if not bounds:
        return F.lit(0)
    # Number of bounds below the value, which is looked for among every ``step``-th bound and then among those after it.
    step = math.isqrt(len(bounds))
    value, groups = F.col(column), [bounds[i:i + step] for i in range(0, len(bounds), step)]

    def below(some: Column) -> Column:
        return F.size(F.filter(some, lambda b: b < value))

    first = below(F.array(*[F.lit(group[0]) for group in groups]))
    group = F.element_at(F.array(*[F.array(*map(F.lit, group)) for group in groups]), F.greatest(first, F.lit(1)))
    # NULL sorts first.
    return F.when(value.isNull(), F.lit(0)).otherwise(F.greatest(first - 1, F.lit(0)) * step + below(group))


def z_value(ids: Sequence[Column], bits: int) -> Column:
    """Interleave the bits of bucket ids (a Z-order curve); one column is itself."""
    if len(ids) == 1:
        return ids[0].cast("long")
    z = F.lit(0).cast("long")
    k = len(ids)
    for bit in range(bits):
        for j, col in enumerate(ids):
            z = z + F.shiftleft(F.bit_get(col.cast("long"), F.lit(bit)).cast("long"), bit * k + j)
    return z


def cluster(spark: SparkSession, table: T.Table, columns: Sequence[str], partitions: Sequence | None = None,
            bits: int = 8) -> dict:
    """Rewrite (selected partitions of) a table clustered on ``columns``.

    Each partition is cut into as many ranges of the clustering order as it
    has files, at its own quantiles.  Partitions that aren't selected, or have
    a single file, stay as they are.
    """
    base = _selected(spark.table(table.name), table, partitions)
    stats = partition_stats(spark, table)
    if table.partition_by and partitions is not None:
        stats = stats.where(T.in_values(F.col("partition"), list(partitions)))
    plan = {r["partition"]: r["files"] for r in stats.collect() if r["files"] > 1}
    if not plan:
        return {"partitions": [], "files": 0}
    if table.partition_by:
        base = base.where(T.in_values(F.col(table.partition_by), list(plan)))
    most = max(plan.values())
    bits = max(bits, math.ceil(math.log2(4 * most) / len(columns)))  # so that there are more z-values than files
    ids = [_bucket_ids(base, c, bits, max(20000, 5 * 2 ** bits)) for c in columns]
    z = z_value(ids, bits)
    total = max(1, sum(plan.values()))
    if table.partition_by:
        p = table.partition_by
        placed = base.withColumn("_z", z)
        known = max(CUTS, most)
        steps = [i / known for i in range(1, known)]
        cuts = placed.groupBy(F.col(p).alias("_of")).agg(F.percentile_approx("_z", steps, max(10000, 10 * known)).alias("_cuts"))
        starts = dict(zip(plan, accumulate(plan.values(), initial=0)))  # number of each partition's first file
        files, first = (F.coalesce(*[F.when(F.col("_of").eqNullSafe(F.lit(value)), n) for value, n in of.items()]) for of in (plan, starts))
        # of a partition's quantiles, those at which its next file starts
        edges = F.transform(F.sequence(F.lit(1), files - 1), lambda i: F.element_at("_cuts", F.ceil(i * known / files).cast("int")))
        cuts = cuts.select("_of", edges.alias("_cuts"), first.alias("_first"))
        below = F.size(F.filter("_cuts", lambda cut: cut < F.col("_z")))
        out = (placed.join(cuts, F.col(p).eqNullSafe(F.col("_of"))).withColumn("_file", F.col("_first") + below)
               .repartitionById(total, "_file").sortWithinPartitions(p, "_z").drop("_z", "_of", "_cuts", "_first", "_file"))
        T.replace_partitions(out, table, values=list(plan.keys()), balance=False)
    else:
        out = base.withColumn("_z", z).repartitionByRange(total, F.col("_z")).sortWithinPartitions("_z").drop("_z")
        T.overwrite(cut_lineage(out), table)
    return {"partitions": list(plan.keys()), "files": total}


def overlap_depth(spark: SparkSession, table: T.Table, column: str) -> float:
    """Mean number of files of the same partition whose [min, max] range of
    ``column`` covers a file's minimum: 1.0 means no overlap.

    A sweep over per-file ranges: only two events per file, no pairs.
    """
    df = spark.table(table.name)
    part = F.col(table.partition_by) if table.partition_by else F.lit(None).cast("string")
    ranges = (df.select(part.alias("partition"), F.col("_metadata.file_path").alias("f"), F.col(column).alias("v"))
              .where(F.col("v").isNotNull())
              .groupBy("partition", "f").agg(F.min("v").alias("lo"), F.max("v").alias("hi")))
    events = ranges.select("partition", F.col("lo").alias("v"), F.lit(0).alias("kind"), F.lit(1).alias("d")).unionByName(
        ranges.select("partition", F.col("hi").alias("v"), F.lit(1).alias("kind"), F.lit(-1).alias("d")))
    w = Window.partitionBy("partition").orderBy("v", "kind").rowsBetween(Window.unboundedPreceding, 0)
    depth = events.withColumn("open", F.sum("d").over(w)).where(F.col("kind") == 0)
    value = depth.agg(F.avg("open")).first()[0]
    return float(value) if value is not None else 0.0
