"""Exact top-k search by inner product with bounds from segment statistics.

Cutting a vector into equal segments and keeping each one's mean and deviation
bounds an inner product from above: a segment adds at most its length times
(product of the means + product of the deviations), which is the lower bound on
the distance in other words.  Bounds go from few long segments to many short
ones, each dropping rows that can't reach the best k, and the rows that are
left are compared exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.vector_blocks import search_blocks, usable
from lakeshore.workspace import read_source

SCALE = 1024
LEVELS = (4, 16, 32)
NEAREST = 10
LONG_LIMITS = (-(2 ** 63), 2 ** 63 - 1)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that two rows' product bounds their inner product."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    return np.column_stack([stat(p, axis=1) * p.shape[1] ** 0.5 for p in parts for stat in (np.mean, np.std)])


def top_products(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int = NEAREST
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the ``k`` rows of highest inner product and different id, as positions and whole-number scores.

    ``rows`` are ordered by id, so that equal scores go to the smaller id.
    Sums that double precision can't hold exactly are computed with Python's
    integers and kept within the range of a long.
    """
    largest = max(np.abs(rows).max(), np.abs(queries).max())
    exact = rows if largest ** 2 * rows.shape[1] < 2 ** 53 else np.vectorize(int, otypes=[object])(rows)
    levels = [(segment_statistics(rows, n), segment_statistics(queries, n)) for n in LEVELS]
    slack = 1e-9 * largest ** 2 * rows.shape[1]
    asked, found, scores = [], [], []
    for q, query_id in enumerate(query_ids):
        query = queries[q] if exact is rows else np.array([int(x) for x in queries[q]], object)
        left = np.flatnonzero(ids != query_id)
        floor = None
        for stats, of_queries in levels:
            bounds = stats[left] @ of_queries[q] + slack
            if floor is None and len(left) > k:  # the most promising rows set a score to beat
                likely = left[np.argpartition(-bounds, k - 1)[:k]]
                floor = (exact[likely] @ query).min()
            if floor is not None:
                left = left[bounds >= float(floor)]
        products = exact[left] @ query
        top = np.argsort(-products, kind="stable")[:k]
        asked.append(np.full(len(top), q))
        found.append(left[top])
        scores += [min(max(int(s), LONG_LIMITS[0]), LONG_LIMITS[1]) for s in products[top]]
    return np.concatenate(asked), np.concatenate(found), np.array(scores, np.int64)


def search_products(rows: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ten rows of highest integer inner product for every query row.

    Components are multiplied by 1024 and rounded down first.  Every row but
    the query's own is a candidate.  Vectors that are NULL, empty or hold a
    NULL or non-finite component take no part, and vectors of another length
    are never compared.
    """
    scaled = F.transform(F.col(vector), lambda x: x.cast("double") * SCALE)
    vectors = rows.select(F.col(key).alias("id"), scaled.alias("vector"), is_query.alias("asked")).where(usable(F.col("vector")))

    def search(some, ids, queries, query_ids):
        return top_products(np.floor(some), ids, np.floor(queries), query_ids)

    return search_blocks(vectors, F.col("asked"), search, NEAREST, F.desc, "long")


def exact_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings of highest inner product for every hundredth one."""
    return search_products(read_source(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
