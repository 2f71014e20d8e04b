"""Nearest vectors by cosine, from int8 products with error bounds.

Vectors are scaled to length one and rounded to int8. The product of two
rounded vectors differs from the true cosine by no more than a bound known from
their rounding errors, so most pairs are ruled out for sure. The others are
computed again from the original vectors in double precision. Queries and
vectors meet in blocks; each block keeps the best of every query in a heap, and
the blocks' results are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginwatch.llm.tables import read_table

BLOCK = 8192  # vectors of a block
QUERIES = 16384  # queries of a block
TILE = 1024  # queries multiplied at once


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 form of each row at length one, its scale, and the length of the
    rounding error."""
    unit = x / np.sqrt((x * x).sum(1))[:, None]
    scale = np.abs(unit).max(1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.sqrt(((unit - small * scale[:, None]) ** 2).sum(1)) + 1e-7


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``; equal rows give
    equal results wherever they stand."""
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def first_of_equals(x: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the rows that are among the ``k`` smallest ids of their equals."""
    order = np.lexsort((ids, *x.T))
    new = np.concatenate(([True], (x[order[1:]] != x[order[:-1]]).any(1)))
    start = np.maximum.accumulate(np.where(new, np.arange(len(x)), 0))
    return np.sort(order[np.arange(len(x)) - start < k])


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> list[tuple]:
    """(query id, id, cosine) of each query's ``k`` nearest other rows of ``x``,
    ties to the smaller id."""
    kept = first_of_equals(x, ids, k + 1)  # one more, as the query itself may be among them
    ids, x = ids[kept], x[kept]
    small, scale, error = quantise(x)
    small = small.astype(np.float32)  # products of int8 stay exact in float32 up to 1,000 dimensions
    out = []
    for start in range(0, len(queries), TILE):
        q = queries[start : start + TILE]
        q_small, q_scale, q_error = quantise(q)
        near = (q_small.astype(np.float32) @ small.T) * q_scale[:, None] * scale
        bound = (1 + q_error)[:, None] * error + q_error[:, None]
        low = near - bound
        low[query_ids[start : start + TILE, None] == ids] = -np.inf
        rank = min(k, len(ids)) - 1
        floor = -np.partition(-low, rank, axis=1)[:, rank]
        for i, hits in enumerate(near + bound >= floor[:, None]):
            number = query_ids[start + i]
            at = np.flatnonzero(hits & (ids != number))
            scores = cosine(np.broadcast_to(q[i], (len(at), x.shape[1])), x[at])
            best = heapq.nsmallest(k, zip((-scores).tolist(), ids[at].tolist()))
            out += [(number, other, -score) for score, other in best]
    return out


def usable(vector) -> F.Column:
    """Whether a vector has only finite components, and one that is not 0."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: F.Column, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's nearest vectors.

    ``vectors`` has a unique vec_id and embedding; rows for which ``is_query``
    holds are looked up among all others. Vectors that are null, zero or not
    finite take no part, and vectors of different lengths are not compared. A
    query with fewer than ``k`` others gets them all.
    """
    vectors = vectors.where(usable(F.col("embedding")))
    count, queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    parallel = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, -(-count // BLOCK), min(parallel, count // 256))
    query_blocks = max(1, -(-queries // QUERIES))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    query_block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    size = F.size("embedding").alias("size")
    data = vectors.select("vec_id", "embedding", size, F.lit(False).alias("query"), block.alias("i"), every(query_blocks).alias("j"))
    asked = vectors.where(is_query).select(
        "vec_id", "embedding", size, F.lit(True).alias("query"), every(blocks).alias("i"), query_block.alias("j")
    )

    def search(table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        x = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        x = x.astype(float).reshape(len(ids), -1)
        asks = table.column("query").to_numpy(zero_copy_only=False).astype(bool)
        found = nearest(ids[asks], x[asks], ids[~asks], x[~asks], k) if asks.any() and not asks.all() else []
        columns = zip(*found) if found else ([], [], [])
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    found = data.union(asked).groupBy("i", "j", "size").applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding by id."""
    vectors = read_table(spark, base_dir, "embeddings", "vec_id", "embedding")
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)
