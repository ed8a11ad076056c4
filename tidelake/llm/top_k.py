"""Exact top-k search by inner product, with the NRA algorithm (Fagin, Lotem and Naor, 2001).

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
searches one shard for one block, and each query's results are merged across shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.workspace import get_parallelism

SHARD_COMPONENTS = 2**19

# Scan depths, as fractions of the sorted lists, at which the score bounds are updated.
_DEPTHS = (1 / 16, 1 / 2, 15 / 16, 255 / 256, 1)
_QUERY_BATCH_SIZE = 64


def quantize(embedding: Column | str, scale: int) -> Column:
    """Map each component x to `floor(scale * x)`. Return null if any is null or not finite."""
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    is_finite = F.forall(scaled, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(scaled, lambda x: F.floor(x)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both DataFrames need `vec_id` and `vector`, an integer array. Ties go to the smaller id, and a
    query never matches its own id. Rows with a null id, vector or component are dropped, and
    identical rows are deduplicated. Different queries with the same id share a ranking. Shorter
    vectors are zero-padded. Raises `OverflowError` if a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError(f"expected a positive k, got {k}")
    rows = _select_valid_vectors(queries, True).union(
        _select_valid_vectors(candidates, False)
    )
    n_queries, n_rows, width = rows.selectExpr(
        "count_if(is_query)", "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    rows_per_partition = max(1, shard_components // width)
    n_blocks, n_shards = (
        n // rows_per_partition + 1 for n in (n_queries, n_rows - n_queries)
    )

    def partition_or_replicate(is_partitioned: Column, n_partitions: int) -> Column:
        hash_partition = F.pmod(F.hash("vec_id", "vector"), F.lit(n_partitions))
        all_partitions = F.sequence(F.lit(0), F.lit(n_partitions - 1))
        return F.explode(
            F.when(is_partitioned, F.array(hash_partition)).otherwise(all_partitions)
        )

    def search_group(group: pa.Table) -> pa.Table:
        return _search_shard(group, width, k)

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        rows.distinct()
        .withColumn("block", partition_or_replicate(F.col("is_query"), n_blocks))
        .withColumn("shard", partition_or_replicate(~F.col("is_query"), n_shards))
        .repartition(get_parallelism(rows.sparkSession), "block", "shard")
        .groupBy("block", "shard")
        .applyInArrow(search_group, "query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _select_valid_vectors(rows: DataFrame, is_query: bool) -> DataFrame:
    vector = F.explode(F.array(F.col("vector").cast("array<long>"))).alias("vector")
    return (
        rows.select(F.col("vec_id").cast("long"), vector)
        .filter(
            "vec_id IS NOT NULL AND size(array_compact(vector)) = array_size(vector)"
        )
        .withColumn("is_query", F.lit(is_query))
    )


def _search_shard(group: pa.Table, width: int, k: int) -> pa.Table:
    query_ids, queries = _as_matrix(group.filter(group["is_query"]), width)
    ids, vectors = _as_matrix(
        group.filter(pc.invert(group["is_query"])).sort_by("vec_id"), width
    )
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(vectors):
        for query_idx, match_idx in nra_top_k(queries, query_ids, vectors, ids, k):
            scores = np.einsum("ij,ij->i", queries[query_idx], vectors[match_idx])
            results.append(np.stack([query_ids[query_idx], ids[match_idx], scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _as_matrix(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    vectors = rows["vector"].combine_chunks()
    matrix = np.zeros((len(rows), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return rows["vec_id"].to_numpy(), matrix


def nra_top_k(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of queries and their top-k `vectors` as soon as they are final.

    Each dimension has two sorted lists, one for positive and one for negative weights. The entries
    scanned so far give lower and upper bounds on every score. A query terminates once no other
    vector's upper bound reaches its `k` highest lower bounds. Ties go to the earlier row.
    """
    reach = (
        np.abs(queries.astype(float)).sum(axis=1).max()
        * np.abs(vectors.astype(float)).max()
    )
    dtype = _select_exact_dtype(reach)
    weights = np.maximum(np.hstack([queries, -queries]), 0).astype(dtype)
    sentinel_score = dtype(-2 * reach - 1)
    batches = np.array_split(
        np.arange(len(queries)), math.ceil(len(queries) / _QUERY_BATCH_SIZE)
    )
    pending = [(query_idx, np.arange(len(vectors))) for query_idx in batches]

    for low, high, exhausted in _read_lists(
        np.hstack([vectors, -vectors]).astype(dtype)
    ):
        batches, pending = pending, []
        for query_idx, candidate_idx in batches:
            rows = candidate_idx if len(candidate_idx) < len(vectors) else slice(None)
            lower = weights[query_idx] @ low[rows].T
            upper = weights[query_idx] @ high[rows].T
            is_eligible = query_ids[query_idx, None] != ids[rows]
            lower[~is_eligible] = sentinel_score
            kth = max(0, len(candidate_idx) - k)
            cutoff = np.partition(lower, kth)[:, kth, None]
            is_viable = (upper >= cutoff) & is_eligible
            done = (np.count_nonzero(is_viable, axis=1) <= k) | exhausted

            above = lower[done] > cutoff[done]
            tied = (lower[done] == cutoff[done]) & is_eligible[done]
            n_remaining = k - above.sum(axis=1, keepdims=True)
            query_pos, match_pos = np.nonzero(
                above | tied & (tied.cumsum(axis=1) <= n_remaining)
            )
            yield query_idx[done][query_pos], candidate_idx[match_pos]
            if not done.all():
                pending.append(
                    (query_idx[~done], candidate_idx[is_viable[~done].any(axis=0)])
                )
        if not pending:
            return


def _read_lists(values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Scan each column in descending order, yielding (lower bounds, upper bounds, exhausted)."""
    order = np.argsort(-values, axis=0)
    sorted_values = np.take_along_axis(values, order, axis=0)
    low = np.tile(sorted_values[-1], (len(values), 1))
    prev_depth = 0
    for depth in sorted({math.ceil(fraction * len(values)) for fraction in _DEPTHS}):
        np.put_along_axis(
            low, order[prev_depth:depth], sorted_values[prev_depth:depth], axis=0
        )
        prev_depth = depth
        yield low, np.maximum(low, sorted_values[depth - 1]), depth == len(values)


def _select_exact_dtype(reach: float) -> type:
    """Return the fastest dtype that exactly represents integers up to `2 * reach` in magnitude."""
    for bits, dtype in ((24, np.float32), (53, np.float64), (63, np.int64)):
        if 2 * reach + 1 < 2**bits:
            return dtype
    raise OverflowError("the vectors are too large for scores of 64 bits")
