"""Exact nearest vectors by inner product, with a coarse first look at every candidate.

Each block of candidates gets an approximation file: one cell number per component.
A query scans the cells for the highest score each candidate can possibly reach,
then reads exact vectors from the most promising down, until the next bound cannot
beat the worst of its best ``k``. No vector that could belong to the result is left out.

Queries and candidates are both dealt into blocks, and every block of queries meets
every block of candidates in a task of its own, so memory stays the same at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promorank.llm.corpus import corpus_table, settle

CELLS = 16
QUERY_BLOCK = 1000
CANDIDATE_BLOCK = 20_000
#: Exact vectors are read so many at a time.
READ = 64


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component, or null if the vector or a component is missing or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> Iterator[tuple[int, int, int]]:
    """(query, vector, score) of each query's ``k`` best candidates in one block; ties go to smaller ids."""
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    width = np.maximum((high - low) // CELLS + 1, 1)
    cells = ((vectors - low) // width).astype(np.uint8)
    bottom = (low + cells * width).astype(float)
    top = np.minimum(bottom + width - 1, high)
    up = np.maximum(queries, 0).astype(float)
    down = np.minimum(queries, 0).astype(float)
    bounds = up @ top.T + down @ bottom.T
    bounds += 1 + 1e-9 * np.abs(bounds)  # rounding must not hide a candidate
    for q, query in enumerate(queries):
        order = np.argsort(-bounds[q], kind="stable")
        found_ids, found_scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for at in range(0, len(order), READ):
            if len(found_ids) >= k and bounds[q, order[at]] < found_scores[k - 1]:
                break
            part = order[at:at + READ]
            part = part[ids[part] != query_ids[q]]
            found_ids = np.concatenate([found_ids, ids[part]])
            found_scores = np.concatenate([found_scores, vectors[part] @ query])
            best = np.lexsort((found_ids, -found_scores))[:k]
            found_ids, found_scores = found_ids[best], found_scores[best]
        yield from zip([int(query_ids[q])] * len(found_ids), found_ids.tolist(), found_scores.tolist())


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best candidates of each query.

    ``vectors`` has ``vec_id`` and ``embedding``; components become whole numbers
    first. All rows but those with the query's own id are candidates. Vectors that
    are null, empty, or hold null or non-finite components take no part; only
    vectors of the same length are compared. Equal scores are ranked by the smaller
    id. Rows repeated with one id count as one. An empty table gives no rows.
    """
    rows = (vectors.select("vec_id", whole_numbers(F.col("embedding"), scale).alias("v"), is_query.alias("asks"))
            .filter(F.col("vec_id").isNotNull() & (F.size("v") > 0)).dropDuplicates(["vec_id"]))
    rows = settle(rows.withColumn("dim", F.size("v")))
    size = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    query_blocks, blocks = size[1] // QUERY_BLOCK + 1, size[0] // CANDIDATE_BLOCK + 1

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asking = (rows.filter("asks").select("dim", block(query_blocks).alias("qb"), every(blocks).alias("cb"), "vec_id", "v"))
    offered = rows.select("dim", every(query_blocks).alias("qb"), block(blocks).alias("cb"), "vec_id", "v")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            found = best_in_block(np.stack(left["v"]), left["vec_id"].to_numpy(),
                                  np.stack(right["v"]), right["vec_id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    keys = ["dim", "qb", "cb"]
    found = asking.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    return exact_top_k(corpus_table(spark, root, "embeddings"), F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)))
