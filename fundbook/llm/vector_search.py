"""Exact top-k search by inner product, with pivot-table elimination.

Every vector stores its distances to a few pivots.  By the triangle
inequality the largest difference of two vectors' pivot distances is a
lower bound on their distance, and so bounds their inner product from
above.  A query takes candidates in the order of their bounds, and stops
when no bound left can reach its k-th best score.

Queries and candidates meet in blocks of bounded size, spread over all
tasks; each block returns at most k rows for a query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PIVOTS = 32
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 4096
#: Candidates that a query scores at a time.
STEP = 512

FOUND = "query_id long, query_key long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray | pa.ListArray, n: int) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy().reshape(n, -1).astype(float)


def _with_pivots(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each vector with its distances to the pivots."""
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        vectors = _matrix(batch.column("vector"), n)
        squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
        distances = np.sqrt(np.maximum(squares, 0))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * len(pivots)), pa.array(distances.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), lists], ["vec_id", "vector", "pivots"])


def search_block(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Each query's best ``k`` candidates of one block, except itself."""
    schema = pa.schema([("query_id", pa.int64()), ("query_key", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
    n, m = candidates.num_rows, queries.num_rows
    if not n or not m:
        return schema.empty_table()
    ids, vectors, table = (
        candidates.column("vec_id").to_numpy(), _matrix(candidates.column("vector"), n), _matrix(candidates.column("pivots"), n)
    )
    norms = (vectors**2).sum(1)
    wanted, targets = _matrix(queries.column("vector"), m), _matrix(queries.column("pivots"), m)
    found = []
    for query_id, key, q, to_pivots in zip(
        queries.column("vec_id").to_pylist(), queries.column("query_key").to_pylist(), wanted, targets
    ):
        apart = np.abs(table - to_pivots).max(1)
        bounds = (norms + q @ q - apart**2) / 2
        bounds += 1e-6 * (1 + norms + q @ q)  # rounding must not cost a candidate
        order = np.argsort(-bounds, kind="stable")
        order = order[ids[order] != query_id]
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        for at in range(0, len(order), STEP):
            if len(best) == k and bounds[order[at]] < best[-1]:
                break
            step = order[at : at + STEP]
            scores = vectors[step] @ q  # sums of whole numbers below 2**53 are exact
            if len(best) == k:
                near = scores >= best[-1]
                step, scores = step[near], scores[near]
            best, best_ids = np.append(best, scores), np.append(best_ids, ids[step])
            top = np.lexsort((best_ids, -best))[:k]
            best, best_ids = best[top], best_ids[top]
        found.append((np.full(len(best), query_id), np.full(len(best), key), best_ids, best.astype(np.int64)))
    return pa.table([np.concatenate(c) for c in zip(*found)], schema=schema)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` highest integer inner products of each query among all rows
    with another vec_id: (query_id, rank from 1, vec_id, score), ties to the
    smaller vec_id.

    ``vectors`` has vec_id and ``vector``, an array of whole numbers as
    doubles; scores must stay below 2**53.  Rows with a null id or vector, or
    with null or non-finite components, take no part; vectors of different
    lengths don't meet.  Equal rows count once as a query and each as a
    candidate.  An empty table gives an empty result.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), "vector").where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    dims, found = rows.groupBy(F.size("vector").alias("dim")).count().collect(), []  # a row per vector length
    for dim, n in dims:
        same = rows.where(F.size("vector") == dim)
        chosen = np.array([r.vector for r in same.orderBy(F.xxhash64("vec_id", "vector")).limit(pivots).collect()], float)
        table = same.mapInArrow(lambda b, p=chosen: _with_pivots(b, p), "vec_id long, vector array<double>, pivots array<double>")
        queries = table.where(is_query).distinct().withColumn("query_key", F.xxhash64("vector"))
        q_blocks, c_blocks = (max(1, -(-count // size)) for count, size in ((queries.count(), QUERY_BLOCK), (n, CANDIDATE_BLOCK)))
        block = lambda blocks: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int")
        every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        left = table.withColumn("c", block(c_blocks)).withColumn("q", every(q_blocks))
        right = queries.withColumn("q", block(q_blocks)).withColumn("c", every(c_blocks))
        found.append(
            left.groupBy("c", "q").cogroup(right.groupBy("c", "q")).applyInArrow(lambda a, b: search_block(a, b, k), FOUND)
        )
    best = Window.partitionBy("query_id", "query_key").orderBy(F.col("score").desc(), "vec_id")
    merged = vectors.sparkSession.createDataFrame([], FOUND) if not found else found[0]
    for more in found[1:]:
        merged = merged.unionByName(more)
    return merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one, all rows
    searched; components count in steps of 1/256."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    whole = F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(None)).otherwise(F.floor(256 * x.cast("double"))).cast("double"))
    return top_k(rows.select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0)
