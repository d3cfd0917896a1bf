"""Mixing sources to target weights by Pareto order sampling.

A source's target is a number of words.  Dividing it by the source's size
gives the copies due to each of its documents: the whole part is certain, the
rest is an inclusion probability.  Documents are ranked by random odds divided
by their inclusion odds, and the extra copies go to the first of that order
until the words of the target are used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakeshore.llm.common import WORD, uniform
from lakeshore.workspace import cut_lineage, read_source

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: int) -> DataFrame:
    """(source, source_size, target) from ``sizes(source, source_size)``, one row per source.

    Sources in code point order, NULL last, take the ``weights`` in turn.  A
    target stops at ``most`` times the source's size; what it leaves is shared
    again among the others by weight.  With the sources ordered by how soon
    they are full, each one's level is what is left for it and its successors
    per unit of weight, and the first that isn't full sets the level for the rest.
    """
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    full_at = F.col("_limit") / F.col("_weight")
    order = W.orderBy(full_at, F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    before = order.rowsBetween(W.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0))
    weight_left = F.sum("_weight").over(order.rowsBetween(0, W.unboundedFollowing))
    return (sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
            .withColumn("_limit", (most * F.col("source_size")).cast("double"))
            .withColumn("_level", left / weight_left)
            .withColumn("_level", -F.min(F.when(full_at > F.col("_level"), F.struct(full_at, -F.col("_level")))).over(everything)["col2"])
            .select("source", "source_size",
                    F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))).alias("target")))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES,
                seed: int = 0) -> DataFrame:
    """``docs`` with the columns size, source_size, target, copies and taken.

    The mix takes a document ``copies`` times, which makes ``taken`` words; no
    document is taken more than ``most`` times.  The choice depends only on
    keys, sources, sizes and ``seed``, so a rerun agrees.  A NULL source is a
    source of its own, and a text without words is never taken.  Columns of the
    result names are replaced.
    """
    sized = docs.drop("size", "source_size", "target", "copies", "taken").withColumn("size", word_count(F.col(text)))
    small = cut_lineage(sized.select(F.col(key).alias("key"), F.col(source).alias("source"), "size"))
    totals = small.groupBy("source").agg(F.sum("size").alias("source_size"))
    cuts = cut_lineage(_cuts(small, source_targets(totals, weights, share, most), seed))
    names = {c: F.col(f"_{c}") for c in ("source_size", "target")}
    cuts = cuts.select(*[F.col(c).alias(f"_{c}") for c in cuts.columns])
    extra = F.coalesce(F.struct(_rank(F.col("_share"), key, seed).alias("rank"), F.col(key).alias("key")) <= F.col("_cut"),
                       F.lit(False))
    return (sized.join(cuts, F.col(source).eqNullSafe(F.col("_source")))
            .withColumns(names)
            .withColumn("copies", F.when(F.col("size") > 0, F.col("_whole") + extra.cast("int")).otherwise(0))
            .withColumn("taken", F.col("size") * F.col("copies"))
            .drop(*cuts.columns))


def _rank(inclusion: Column, key: str, seed: int) -> Column:
    """Random odds over inclusion odds; NULL where nothing is to be included."""
    draw = uniform(key, seed=seed)
    return F.try_divide(draw / (1 - draw), inclusion / (1 - inclusion))


def _cuts(small: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Per source its certain copies, inclusion share and the last (rank, key) that gets an extra copy.

    No source is put in order in one piece: words are summed over bins of the
    rank, and only the bin in which the target is reached is ordered document
    by document.  With as many bins as the square root of the documents, both
    the bins of a source and the documents of a bin stay few.
    """
    bins = max(1, int(small.count() ** 0.5))
    due = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = cut_lineage(targets.withColumn("whole", F.floor(due).cast("int")).withColumn("share", due - F.floor(due))
                          .withColumn("need", F.col("target") - F.col("whole") * F.col("source_size")))
    side = targets.select(F.col("source").alias("_of"), "share", "need")
    rank = _rank(F.col("share"), "key", seed)
    ranked = (small.where("size > 0").join(side, F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
              .withColumn("rank", rank).where("rank is not null")
              .withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * bins)))
    in_order = W.partitionBy("source").orderBy("bin")
    edges = (ranked.groupBy("source", "need", "bin").agg(F.sum("size").alias("words"))
             .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
             .where("before <= need").groupBy("source").agg(F.max("bin").alias("_edge"), F.max("before").alias("_before")))
    edges = cut_lineage(edges.withColumnRenamed("source", "_of"))
    within = W.partitionBy("source").orderBy("rank", "key")
    last = (ranked.join(edges, F.col("source").eqNullSafe(F.col("_of")) & (F.col("bin") == F.col("_edge")))
            .withColumn("reached", F.col("_before") + F.sum("size").over(within))
            .groupBy("source").agg(
                F.max(F.when(F.col("reached") - F.col("size") / 2 <= F.col("need"), F.struct("rank", "key"))).alias("chosen"),
                F.min(F.struct("rank", F.when(F.lit(False), F.col("key")).alias("key"))).alias("before_all"))
            .select(F.col("source").alias("_of"), F.coalesce("chosen", "before_all").alias("cut")))
    return targets.join(last, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of", "need")


def mix_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times all documents takes from each of them."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
