"""Exact search for the vectors with the largest inner product, by branch and bound over blocks of dimensions.

Vectors lie column by column. For each query, products accumulate one block
of dimensions at a time. What the remaining dimensions can still add is
bounded by the lengths of the remaining parts, so candidates that can't reach
the k-th best score leave early, and later blocks only touch the survivors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermart.llm.textio import checkpoint, read_table

SCALE = 1024
DIMENSION_BLOCK = 8
SHARD_VECTORS = 16_384
QUERY_BLOCK = 1024
_EXACT = 2.0 ** 53


def top_scores(query: np.ndarray, columns: np.ndarray, ids: np.ndarray, rest: np.ndarray, own: int,
               k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best of ``columns`` (dimensions x vectors), ties to smaller ids.

    ``rest[b]`` holds the lengths of the vectors' parts from dimension block ``b`` on.
    """
    alive = np.flatnonzero(ids != own)
    partial = np.zeros(len(alive))
    for b, start in enumerate(range(0, len(query), DIMENSION_BLOCK)):
        if len(alive) <= k:
            partial = query @ columns[:, alive]
            break
        part = slice(start, start + DIMENSION_BLOCK)
        partial = partial + query[part] @ (columns[part] if len(alive) == columns.shape[1] else columns[part, alive])
        ahead = query[start + DIMENSION_BLOCK:]
        if not len(ahead):
            break
        leaders = np.argpartition(partial, -k)[-k:]
        reached = (query @ columns[:, alive[leaders]]).min()
        most = partial + np.sqrt(ahead @ ahead) * rest[b + 1][alive] * (1 + 1e-9) + 0.5
        stay = most >= reached
        alive, partial = alive[stay], partial[stay]
    order = np.lexsort((ids[alive], -partial))[:k]
    return ids[alive][order], partial[order]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and whole-number components, one column per vector."""
    ids = table.column("vec_id").to_numpy()
    values = table.column("vector").combine_chunks()
    values = values.flatten().to_numpy(zero_copy_only=False).astype(float)
    return ids, np.floor(values * SCALE).reshape(len(ids), -1).T.copy()


def _search(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return schema.empty_table()
        query_ids, wanted = _matrix(queries)
        ids, columns = _matrix(candidates)
        starts = range(0, len(columns) + DIMENSION_BLOCK, DIMENSION_BLOCK)
        exact = len(columns) * np.abs(wanted).max(initial=0) * np.abs(columns).max(initial=0) < _EXACT
        rest = [np.sqrt((columns[start:] ** 2).sum(axis=0)) for start in starts] if exact else []
        out = []
        for own, query in zip(query_ids, wanted.T):
            if exact:
                found, scores = top_scores(query, columns, ids, rest, own, k)
            else:  # beyond doubles: whole numbers of any size, held to the range of the result
                whole = np.array([int(x) for x in query], object)
                sums = [int(whole @ np.array([int(x) for x in column], object)) for column in columns.T]
                best = sorted((-s, int(i)) for s, i in zip(sums, ids) if i != own)[:k]
                found = np.array([i for _, i in best], np.int64)
                scores = np.array([min(max(-s, -2 ** 63), 2 ** 63 - 1) for s, _ in best], np.int64)
            out.append((np.full(len(found), own), found, scores.astype(np.int64)))
        return pa.table([pa.array(np.concatenate(column), pa.int64()) for column in zip(*out)], schema=schema)

    return cell


def nearest_by_product(vectors: DataFrame, queries: Column, k: int = 10, shard_vectors: int = SHARD_VECTORS,
                       query_block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is a condition on ``vec_id``. A component ``x``
    counts as ``floor(1024 * x)``. Vectors that are null or hold null or non-finite components take no part;
    vectors of different lengths are never compared; rows repeating an id count once, with the smallest vector.
    Each task compares one block of queries with one shard of vectors, both of bounded size.
    """
    usable = F.col("embedding").isNotNull() & F.coalesce(F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = checkpoint(vectors.where(F.col("vec_id").isNotNull() & usable).groupBy(F.col("vec_id").cast("bigint"))
                      .agg(F.min(F.col("embedding").cast("array<double>")).alias("vector"))
                      .withColumn("width", F.size("vector")))
    n, asked = rows.agg(F.count("*"), F.count_if(queries)).first()
    shards, query_blocks = max(1, math.ceil(n / shard_vectors)), max(1, math.ceil(asked / query_block))

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    spread = F.xxhash64("vec_id", F.lit(1))
    asking = rows.where(queries).withColumn("block", F.pmod(spread, F.lit(query_blocks)).cast("int")).withColumn(
        "shard", numbers(shards))
    stored = rows.withColumn("shard", F.pmod(spread, F.lit(shards)).cast("int")).withColumn(
        "block", numbers(query_blocks))
    keys = ["width", "block", "shard"]
    found = asking.groupBy(keys).cogroup(stored.groupBy(keys)).applyInArrow(
        _search(k), "query_id bigint,vec_id bigint,score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector."""
    return nearest_by_product(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)
