"""Order statistics that never put a whole group into one task.

A window ``partitionBy(g).orderBy(x)`` runs each group ``g`` in a single task,
and a window without ``partitionBy`` runs the whole table in one.  The
operators here split the work by value range instead:

1. the rows are range-partitioned on ``(g, x)`` and sorted inside each
   partition, so a large group spreads over many tasks;
2. one small aggregate gives the total of each ``(partition, g)`` piece; the
   offset of a piece is the sum of the pieces of ``g`` in earlier partitions
   (a table of at most partitions × groups-per-partition rows);
3. a window over each piece of a group adds the running sum to its offset.

On top of ``running_total`` sit exact percentiles with linear interpolation,
exact ranks over a whole table, and the exact area under the ROC curve; each
first collapses equal values to one weighted row (a partial aggregate), so
repeated values cost nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakeshore.workspace import cut_lineage

PIECE = "_piece"


def _in_pieces(df: DataFrame, keys: Sequence[str], partitions: int | None) -> DataFrame:
    """``df``, stored, with the number of the range of ``keys`` that each row falls into."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys])
    return cut_lineage(ranged.withColumn(PIECE, F.spark_partition_id()))


def _with_piece_values(ranged: DataFrame, pieces: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """``ranged`` with the ``value`` that ``pieces`` holds for each row's piece of its group."""
    r, p = ranged.alias("r"), pieces.alias("p")
    same = [F.col(f"r.{PIECE}") == F.col(f"p.{PIECE}")] + [F.col(f"r.{g}").eqNullSafe(F.col(f"p.{g}")) for g in group_cols]
    return r.join(p, same, "left").select("r.*", f"p.{value}")


def _within_piece(group_cols: Sequence[str], order_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(PIECE, *group_cols).orderBy(*[F.col(k).asc_nulls_first() for k in order_cols])


def running_total(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_col: str,
                  out_col: str = "running_total", partitions: int | None = None) -> DataFrame:
    """Inclusive running sum of the integer ``value_col`` per group, in ascending ``order_cols``.

    Rows equal in ``(group_cols, order_cols)`` should have been collapsed
    first; among such rows the order is arbitrary.  Spark chooses how
    to join the piece offsets by their size.
    """
    ranged = _in_pieces(df, [*group_cols, *order_cols], partitions)
    pieces = ranged.groupBy(PIECE, *group_cols).agg(F.sum(value_col).cast("bigint").alias("_piece_total"))
    before = Window.partitionBy(*group_cols).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(PIECE, *group_cols, F.sum("_piece_total").over(before).alias("_offset"))
    so_far = _within_piece(group_cols, order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(value_col).over(so_far) + F.coalesce("_offset", F.lit(0))
    return (_with_piece_values(ranged, offsets, group_cols, "_offset")
            .withColumn(out_col, total.cast("bigint")).drop(PIECE, "_offset"))


def neighbour_values(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                     value_cols: dict[str, str], forward: bool = False, partitions: int | None = None) -> DataFrame:
    """SQL ``lag(c)`` (or ``lead(c)`` when ``forward``) per group in ascending ``order_cols``.

    ``value_cols`` maps each source column to its output column.  Like
    ``running_total`` the rows are range-partitioned on ``(group, order)``,
    so one large group spreads over many tasks; the value crossing each
    partition boundary comes from a small table of piece edges.  The order
    should be total; among equal rows it is arbitrary.
    """
    ranged = _in_pieces(df, [*group_cols, *order_cols], partitions)
    picked, order = F.struct(*value_cols), F.struct(*order_cols)
    shift, outermost = (F.lead, F.min_by) if forward else (F.lag, F.max_by)
    # a piece takes the first row of its group's next piece, or the last row of the one before
    edges = ranged.groupBy(PIECE, *group_cols).agg(outermost(picked, order).alias("_edge"))
    carried = edges.select(PIECE, *group_cols, shift("_edge").over(Window.partitionBy(*group_cols).orderBy(PIECE)).alias("_carried"))
    near = F.coalesce(shift(picked).over(_within_piece(group_cols, order_cols)), F.col("_carried"))
    return (_with_piece_values(ranged, carried, group_cols, "_carried").withColumn("_near", near)
            .withColumns({name: F.col(f"_near.{c}") for c, name in value_cols.items()}).drop(PIECE, "_carried", "_near"))


def weighted_values(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """``(group, value, weight)``: non-NULL values collapsed to one row per distinct value."""
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_weight")))


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                      quantiles: dict[str, float]) -> DataFrame:
    """Per group (at least one group column), percentiles of ``value_col`` with linear interpolation.

    For ``n`` sorted values the ``q`` percentile sits at position ``(n-1)·q``
    from 0, interpolated between its two neighbours.  One output column per
    entry of ``quantiles`` (name → q).
    """
    weighted = weighted_values(df, group_cols, value_col)
    cum = running_total(weighted, group_cols, [value_col], "_weight", "_upto")
    # a value occupies positions [_upto - _weight, _upto - 1]
    cum = cut_lineage(cum.withColumn("_from", F.col("_upto") - F.col("_weight")))
    sizes = cum.groupBy(*group_cols).agg(F.max("_upto").alias("_n"))
    out = sizes
    out_cols = ["_n"]
    for name, q in quantiles.items():
        pos = (F.col("_n") - 1) * F.lit(float(q))
        targets = sizes.select(*group_cols, F.floor(pos).cast("bigint").alias("_lo"),
                               (pos - F.floor(pos)).alias("_frac"))
        lo_pos = targets.select(*group_cols, F.col("_lo").alias("_at"), "_frac", F.lit(0).alias("_side"))
        hi_pos = targets.select(*group_cols, (F.col("_lo") + 1).alias("_at"), "_frac", F.lit(1).alias("_side"))
        # two positions per group: broadcast them while the groups are few, so
        # the sorted values stay spread out; otherwise an inner shuffle join,
        # whose skewed partitions adaptive execution splits on either side
        wanted = lo_pos.unionByName(hi_pos).alias("w")
        c = cum.alias("c")
        cond = [F.col(f"c.{g}").eqNullSafe(F.col(f"w.{g}")) for g in group_cols] + [
            F.col("w._at") >= F.col("c._from"), F.col("w._at") < F.col("c._upto")]
        # the position past the end (q = 1) finds no value and is simply absent
        found = wanted.join(c, cond, "inner").select(
            *[F.col(f"w.{g}").alias(g) for g in group_cols], F.col("w._side").alias("_side"),
            F.col("w._frac").alias("_frac"), F.col(f"c.{value_col}").alias("_v"))
        picked = found.groupBy(*group_cols).agg(
            F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("_lo_v"),
            F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("_hi_v"),
            F.first("_frac").alias("_frac"))
        value = F.when(F.col("_hi_v").isNull(), F.col("_lo_v")).otherwise(
            F.col("_lo_v") + F.col("_frac") * (F.col("_hi_v") - F.col("_lo_v")))
        picked = picked.select(*group_cols, value.cast("double").alias(name)).alias("p")
        out = out.alias("o").join(picked, [F.col(f"o.{g}").eqNullSafe(F.col(f"p.{g}")) for g in group_cols], "left")
        out = out.select(*[F.col(f"o.{g}").alias(g) for g in group_cols],
                         *[F.col(f"o.{c}") for c in out_cols], F.col(f"p.{name}"))
        out_cols.append(name)
    return out.drop("_n")


def rank_descending(df: DataFrame, value_col: str, out_col: str = "rank") -> DataFrame:
    """SQL ``rank()`` by ``value_col`` descending over the whole table, computed in parallel.

    rank = 1 + number of rows with a strictly greater value; NULL values rank last.
    """
    weighted = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_weight")).withColumn(
        "_neg", -F.col(value_col))
    cum = running_total(weighted.where(F.col(value_col).isNotNull()), [], ["_neg"], "_weight", "_upto")
    ranks = cum.select(value_col, (F.col("_upto") - F.col("_weight") + 1).cast("int").alias(out_col))
    # NULLs come after all non-NULL rows: a one-row aggregate holds their rank
    null_rank = weighted.where(F.col(value_col).isNotNull()).agg(
        F.lit(None).cast(df.schema[value_col].dataType).alias(value_col),
        (F.coalesce(F.sum("_weight"), F.lit(0)) + 1).cast("int").alias(out_col))
    ranks = ranks.unionByName(null_rank)
    return df.join(ranks, df[value_col].eqNullSafe(ranks[value_col]), "left").drop(ranks[value_col])


def percent_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str) -> DataFrame:
    """``(group, value, percent rank)`` for each distinct non-NULL value, ascending, per group.

    SQL ``percent_rank()``: ``(r − 1) ÷ (n − 1)`` with the lowest rank on ties,
    0 when a group has one row.  At least one group column; rank a whole
    table by grouping on a constant.  One running total gives the rows below
    each value and a grouped count gives ``n``, so no step sees a whole group.
    """
    weighted = weighted_values(df, group_cols, value_col)
    cum = running_total(weighted, group_cols, [value_col], "_weight", "_upto")
    sizes = weighted.groupBy(*group_cols).agg(F.sum("_weight").alias("_n"))
    c, s = cum.alias("c"), sizes.alias("s")
    below = F.col("c._upto") - F.col("c._weight")
    return c.join(s, [F.col(f"c.{g}").eqNullSafe(F.col(f"s.{g}")) for g in group_cols]).select(
        *[F.col(f"c.{g}").alias(g) for g in group_cols], F.col(f"c.{value_col}").alias(value_col),
        F.when(F.col("s._n") == 1, F.lit(0.0)).otherwise(below / (F.col("s._n") - 1)).alias(out_col))


def auc_by_group(scored: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str) -> DataFrame:
    """Exact area under the ROC curve per group: P(positive scores above negative), ties half.

    NULL when a group lacks either class.  Equal scores are collapsed first;
    the running count of negatives below each score comes from
    ``running_total``.
    """
    counts = (scored.where(F.col(label_col).isNotNull() & F.col(score_col).isNotNull())
              .groupBy(*group_cols, score_col)
              .agg(F.count_if(F.col(label_col) == 1).alias("_pos"), F.count_if(F.col(label_col) != 1).alias("_neg")))
    cum = running_total(counts, group_cols, [score_col], "_neg", "_neg_upto")
    # negatives strictly below this score, and half of those equal to it
    wins = F.col("_pos") * (F.col("_neg_upto") - F.col("_neg")) + 0.5 * F.col("_pos") * F.col("_neg")
    agg = cum.groupBy(*group_cols).agg(
        F.sum(wins.cast("double")).alias("_wins"), F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    return agg.select(*group_cols, F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                                          F.col("_wins") / (F.col("_P") * F.col("_N"))).alias("auc"))
