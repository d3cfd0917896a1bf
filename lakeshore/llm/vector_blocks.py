"""Comparing a set of query vectors with every row of a table, block by block.

Rows are dealt into chunks and queries into blocks by hashes of their ids, and
every (chunk, block) pair is one group of bounded size.  A search inside a
group returns the best rows for each of its queries; merging these gives each
query's best rows of all.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakeshore.workspace import cut_lineage

ROWS_PER_CHUNK = 100_000
QUERIES_PER_BLOCK = 20_000

# (rows, row ids, queries, query ids) -> positions of (query, row) pairs and their scores
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))


def search_blocks(rows: DataFrame, is_query: Column, search: Search, k: int, best: Callable[[str], Column],
                  score_type: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best rows for every query among ``rows(id, vector)``.

    ``best`` orders scores, best first; equal scores go to the smaller id.
    Only vectors with as many components as the query are compared with it.
    """
    rows = cut_lineage(rows.select("id", "vector", is_query.alias("is_query")))
    sizes = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    # at least as many chunks as Spark has shuffle partitions, so that every core takes part
    chunks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(sizes[0] / ROWS_PER_CHUNK))
    blocks = max(1, ceil(sizes[1] / QUERIES_PER_BLOCK))
    dealt = rows.select("id", "vector", F.size("vector").alias("width"))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    left = dealt.withColumn("chunk", part(chunks)).withColumn("block", every(blocks))
    right = (rows.where("is_query").select("id", "vector", F.size("vector").alias("width"))
             .withColumn("block", part(blocks)).withColumn("chunk", every(chunks)))

    def compare(some: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if some.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        some = some.sort_values("id", kind="stable")
        ids, query_ids = some["id"].to_numpy(), queries["id"].to_numpy()
        asked, found, scores = search(np.stack(some["vector"]), ids, np.stack(queries["vector"]), query_ids)
        return pd.DataFrame({"query_id": query_ids[asked], "vec_id": ids[found], "score": scores})

    keys = ["chunk", "block", "width"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        compare, f"query_id long, vec_id long, score {score_type}")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(best("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
