"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table's hash cuts a few random projections into equal cells; the cells a
vector falls into name its bucket.  A query visits its own bucket and those
around it, in the order of how likely they hold a neighbour: moving a
projection into the next cell costs the squared distance to that cell's edge.
What all tables' buckets hold is then ranked by exact distance.  Buckets miss
rows the more often the farther these are, so that a query that finds too few
neighbours within their reach in the whole table, as in a small table or far
from all others, is compared with every row afterwards.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import bounded_sample
from lakeshore.llm.vector_blocks import search_blocks, usable
from lakeshore.workspace import cut_lineage, read_source

TABLES = 8
PROJECTIONS = 7
PROBES = 700
CELL_WIDTH = 1.0   # in units of the typical distance between two vectors
REACH = 0.85       # in the same units; the probed buckets hold 96 % of the rows at this distance, and more of nearer ones
SAMPLE_ROWS = 1000
NEAREST = 10


def typical_distance(vectors: np.ndarray) -> float:
    """Median distance of consecutive rows; 1 if there are none or they are equal."""
    gaps = np.linalg.norm(np.diff(vectors, axis=0), axis=1)
    gaps = gaps[gaps > 0]
    return float(np.median(gaps)) if len(gaps) else 1.0


class Table:
    """One hash table over rows: random lines, and the bucket each row falls into."""

    def __init__(self, rows: np.ndarray, cell: float, projections: int, rng: np.random.Generator) -> None:
        self.lines = rng.standard_normal((rows.shape[1], projections)) / cell
        self.shift = rng.random(projections)
        self.mix = rng.integers(1, 2 ** 62, projections)  # names a bucket by one number
        cells = np.floor(rows @ self.lines + self.shift).astype(np.int64)
        self.buckets, self.bucket_of = np.unique(cells @ self.mix, return_inverse=True)
        self.moves = np.array(list(product((-1, 0, 1), repeat=projections)))

    def probe(self, query: np.ndarray, probes: int) -> np.ndarray:
        """Which rows lie in the ``probes`` buckets most likely to hold the query's neighbours."""
        at = query @ self.lines + self.shift
        home = np.floor(at)
        costs = (self.moves == -1) @ (at - home) ** 2 + (self.moves == 1) @ (home + 1 - at) ** 2
        visits = np.argsort(costs, kind="stable")[:probes]
        names = (home.astype(np.int64) + self.moves[visits]) @ self.mix
        return np.isin(self.buckets, names)[self.bucket_of]


def near_rows(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, scale: float,
              tables: int = TABLES, projections: int = PROJECTIONS, probes: int = PROBES, width: float = CELL_WIDTH,
              k: int = NEAREST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the ``k`` nearest rows of other ids among those in its probed buckets; all rows without ``tables``.

    ``rows`` are ordered by id, so that equal distances go to the smaller id.
    The tables' lines are the same in every call, so that parts of a table can be searched one by one.
    """
    rng = np.random.default_rng(20)
    index = [Table(rows, scale * width, projections, rng) for _ in range(tables)]
    asked, found, distances = [], [], []
    for q, query in enumerate(queries):
        near = ids != query_ids[q]
        if index:
            near &= np.logical_or.reduce([table.probe(query, probes) for table in index])
        near = np.flatnonzero(near)
        far = np.sqrt(((rows[near] - query) ** 2).sum(axis=1))
        top = np.argsort(far, kind="stable")[:k]
        asked.append(np.full(len(top), q))
        found.append(near[top])
        distances.append(far[top])
    return np.concatenate(asked), np.concatenate(found), np.concatenate(distances)


def search_nearest(rows: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score, probed): the ten nearest rows found for every query row, by Euclidean distance.

    ``probed`` says that the buckets gave them, and not a comparison with all
    rows, which follows for queries with fewer than ten rows found within
    ``REACH``.  Every row but the query's own is a candidate.  Vectors that are
    NULL, empty, zero or hold a NULL or non-finite component take no part, and
    vectors of another length are never compared.  Rows that repeat an id
    aren't each other's neighbours, and those without an id ask nothing.  Cell
    widths follow the typical distance in a sample of about ``SAMPLE_ROWS`` rows.
    """
    vectors = (rows.where(usable(F.col(vector)) & F.exists(vector, lambda x: x != 0))
               .select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                       (is_query & F.col(key).isNotNull()).alias("asked")))
    widths: dict[int, list] = {}
    for (sampled,) in bounded_sample(vectors, "id", SAMPLE_ROWS).orderBy("id").select("vector").collect():
        widths.setdefault(len(sampled), []).append(sampled)
    scales = {n: typical_distance(np.array(v)) for n, v in widths.items()}

    def search(tables):
        def run(some, ids, queries, query_ids):
            return near_rows(some, ids, queries, query_ids, scales.get(some.shape[1], 1.0), tables)
        return run

    found = cut_lineage(search_blocks(vectors, F.col("asked"), search(TABLES), NEAREST, F.asc, "double"))
    reach = F.lit(REACH)
    for n, scale in scales.items():
        reach = F.when(F.size("vector") == n, REACH * scale).otherwise(reach)
    asked = vectors.where("asked").select(F.col("id").alias("query_id"), reach.alias("reach")).distinct()
    tenth = found.where(F.col("rank") == NEAREST).select("query_id", "score")
    wanting = cut_lineage(asked.join(tenth, "query_id", "left").where(F.coalesce(F.col("score") > F.col("reach"), F.lit(True)))
                          .select("query_id").distinct())
    found = found.withColumn("probed", F.lit(True))
    if wanting.isEmpty():
        return found
    again = vectors.join(wanting.select(F.col("query_id").alias("id"), F.lit(True).alias("wanting")), "id", "left")
    compared = search_blocks(again, F.coalesce("wanting", F.lit(False)), search(0), NEAREST, F.asc, "double")
    return found.join(wanting, "query_id", "left_anti").unionByName(compared.withColumn("probed", F.lit(False)))


def nearest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings for every hundredth one."""
    return search_nearest(read_source(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
