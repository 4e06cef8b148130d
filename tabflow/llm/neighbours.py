"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order of a few pivots, nearest first. The index
has a posting list per pivot, which holds the rank that every vector of a block
gives to it. Walking the lists adds up the footrule distance, the sum of the rank
differences between the query's order and each vector's. The vectors with the
smallest distances are then ranked by their exact inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.session import share_package

FOUND = "query_id long, vec_id long, score double"
#: Rows that meet in one task.
VECTORS, QUERIES = 16_384, 8_192


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def pivot_ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Posting lists: for each pivot its rank in every vector's order."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    ranks = np.empty(order.shape, dtype=np.int16)
    np.put_along_axis(ranks, order, np.arange(len(pivots), dtype=np.int16)[None], axis=1)
    return np.ascontiguousarray(ranks.T)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks()
    ids = table.column("id").to_numpy()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return ids, flat.reshape(len(ids), -1)


def _searcher(pivots: np.ndarray, neighbours: int, share: float):
    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(queries) and len(block):
            query_ids, wanted = _matrix(queries)
            ids, vectors = _matrix(block)
            postings, own = pivot_ranks(vectors, pivots), pivot_ranks(wanted, pivots).T
            limit = min(len(ids), max(int(np.ceil(share * len(ids))), 10 * neighbours) + 1)
            for query_id, query, ranks in zip(query_ids.tolist(), wanted, own, strict=True):
                footrule = np.zeros(len(ids), dtype=np.int16)
                for posting, rank in zip(postings, ranks, strict=True):
                    footrule += np.abs(posting - rank)
                near = np.argpartition(footrule, limit - 1)[:limit]
                near = near[ids[near] != query_id]
                scores = vectors[near] @ query
                best = np.lexsort((ids[near], -scores))[:neighbours]
                found.append((np.full(len(best), query_id), ids[near][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0)] * 3
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c).cast(kind) for c, kind in zip(columns, kinds, strict=True)], ["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    neighbours: int = 20,
    pivots: int = 128,
    share: float = 0.2,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """For each vector where `is_query` holds, the nearest other vectors.

    Nearness is the inner product in double precision. Returns query_id, rank
    from 1, vec_id and score; ties go to the smaller id. The pivots are a fixed
    number of vectors, picked by a hash of their id. In each block of the index
    the `share` of vectors with the smallest footrule distance is reranked, so
    recall doesn't fall as the table grows. Vectors in random directions, the hardest
    case, need as many pivots as this: with 64 of them a sixth of the neighbours was
    missed.

    Null and zero vectors, and those with null or non-finite components, take no
    part; nor do vectors whose length differs from the first pivot's, or rows
    without an id. Of rows that repeat a query's id one is searched for. Other
    columns are ignored.
    """
    share_package(vectors.sparkSession)
    rows = vectors.where(F.col(id_column).isNotNull() & usable(F.col(vector_column)))
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    chosen = [r.vector for r in rows.orderBy(F.xxhash64("id", F.lit(11)), "id").limit(pivots).collect()]
    chosen = np.array([v for v in chosen if len(v) == len(chosen[0])], dtype=np.float64)
    rows = rows.where(F.size("vector") == (chosen.shape[1] if len(chosen) else 0))
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = max(1, -(-count // VECTORS)), max(1, -(-asking // QUERIES))

    def dealt(among: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(among)).cast("int")

    def every(among: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(among - 1)))

    queries = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    queries = queries.select("id", "vector", dealt(query_blocks, 1).alias("q"), every(blocks).alias("b"))
    index = rows.select("id", "vector", dealt(blocks, 2).alias("b"), every(query_blocks).alias("q"))
    found = queries.groupBy("q", "b").cogroup(index.groupBy("q", "b")).applyInArrow(_searcher(chosen, neighbours, share), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")
