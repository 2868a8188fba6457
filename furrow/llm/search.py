"""Exact top-k search by inner product.

Queries are partitioned into blocks and candidates into shards, both of bounded size, so neither side is
broadcast. Each task runs a tiled matrix multiplication of one block and one shard, keeping a running top k
per query. The per-shard results are then merged with a tree reduction.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096
_INT64_LIMITS = np.iinfo(np.int64)


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null and all its components are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_self: bool = True,
    block_rows: int = 16_384,
    shard_rows: int = 8_192,
    fan_in: int = 64,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties are broken by ascending
    ``vec_id``. With ``exclude_self``, candidates with the query's ID are skipped. If both inputs hold integer
    vectors, scores are exact longs clamped to the int64 range; otherwise they are doubles.

    Rows with a null ID, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Duplicate candidates are listed once per occurrence, duplicate queries are deduplicated,
    and distinct queries with the same ID share one result list. If either input is empty, no rows are returned.
    """
    if min(k, block_rows, shard_rows, fan_in - 1) < 1:
        raise ValueError("k and the sizes must be positive, and fan_in at least 2")
    inputs = (queries, candidates)
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in inputs
    )
    numeric_type = "long" if is_integral else "double"
    queries = _prepare_vectors(queries, numeric_type).distinct()
    candidates = _prepare_vectors(candidates, numeric_type)
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))

    def assign_bucket(num_buckets: int, *salt: Column) -> Column:
        return F.pmod(
            F.xxhash64("vec_id", "embedding", *salt), F.lit(num_buckets)
        ).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def search_cogroup(group_key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = _search_shard(block, shard, k, exclude_self)
        return hits.append_column("node", pa.repeat(group_key[1], len(hits)))

    query_blocks = queries.select(
        "*",
        assign_bucket(num_blocks).alias("block"),
        explode_buckets(num_shards).alias("shard"),
    )
    # Salt with the input partition ID to spread heavily duplicated rows across shards.
    sharded = candidates.withColumn(
        "shard", assign_bucket(num_shards, F.spark_partition_id())
    )
    candidate_shards = sharded.withColumn("block", explode_buckets(num_blocks))
    cogrouped = query_blocks.groupBy("block", "shard").cogroup(
        candidate_shards.groupBy("block", "shard")
    )
    hits = cogrouped.applyInArrow(
        search_cogroup, f"query_id long, vec_id long, score {numeric_type}, node int"
    )
    return _merge_top_k(hits, k, num_shards, fan_in, is_integral)


def _prepare_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_valid_vector("embedding"))
    return valid_df.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast(f"array<{numeric_type}>").alias("embedding"),
    )


def _merge_top_k(
    hits: DataFrame, k: int, num_nodes: int, fan_in: int, is_integral: bool
) -> DataFrame:
    """Merge each query's top-k lists ``fan_in`` at a time, so that no group holds more than ``fan_in * k`` hits."""
    descending_key = F.bitwise_not("score") if is_integral else -F.col("score")
    hit = F.struct(descending_key.alias("order"), "vec_id", "score")
    top_hits = hits.select("query_id", "node", F.array(hit).alias("best"))
    while True:
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        top_hits = top_hits.groupBy(
            "query_id", F.floor(F.col("node") / fan_in).alias("node")
        ).agg(merged.alias("best"))
        num_nodes = math.ceil(num_nodes / fan_in)
        if num_nodes == 1:
            break
    ranked = top_hits.select("query_id", F.posexplode("best").alias("place", "hit"))
    return ranked.select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    dim = min(_vector_dimensions(table).max(initial=0) for table in (block, shard))
    query_ids = block["vec_id"].to_numpy()
    queries = _to_matrix(block, dim)
    candidate_ids = shard["vec_id"].to_numpy()
    candidates = _to_matrix(shard, dim)
    empty_hits = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, candidates.dtype),
    )
    results = [empty_hits]
    for row_start in range(0, len(queries), _TILE_QUERIES):
        row_slice = slice(row_start, row_start + _TILE_QUERIES)
        hits = empty_hits
        for col_start in range(0, len(candidates), _TILE_CANDIDATES):
            col_slice = slice(col_start, col_start + _TILE_CANDIDATES)
            scores = _inner_products(queries[row_slice], candidates[col_slice])
            is_eligible = (
                query_ids[row_slice, None] != candidate_ids[None, col_slice]
            ) | (not exclude_self)
            row, col = _top_k_indices(scores, is_eligible, k)
            hits = _take_top_k(
                *map(
                    np.concatenate,
                    zip(hits, (row + row_start, col + col_start, scores[row, col])),
                ),
                k,
            )
        results.append(hits)
    row, col, score = map(np.concatenate, zip(*results))
    return pa.table(
        {"query_id": query_ids[row], "vec_id": candidate_ids[col], "score": score}
    )


def _vector_dimensions(table: pa.Table) -> np.ndarray:
    return table["embedding"].combine_chunks().value_lengths().to_numpy()


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    """Stack the vectors, zero-padded or truncated to ``dim``. Truncated components would only be multiplied by zero."""
    lengths = _vector_dimensions(table)
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    if (lengths == dim).all():
        return values.reshape(len(lengths), dim)
    matrix = np.zeros((len(lengths), dim), values.dtype)
    row, col = np.nonzero(np.arange(dim) < lengths[:, None])
    matrix[row, col] = values[(np.cumsum(lengths) - lengths)[row] + col]
    return matrix


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    left = queries.astype(np.float64)
    right = candidates.astype(np.float64)
    if queries.dtype.kind == "f":
        return np.nan_to_num(left @ right.T, copy=False)
    # Doubles represent every integer below 2**53 exactly, and float matmul is far faster than integer matmul.
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**52:
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ candidates.astype(object).T,
        _INT64_LIMITS.min,
        _INT64_LIMITS.max,
    ).astype(np.int64)


def _top_k_indices(
    scores: np.ndarray, is_eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` eligible scores without sorting. Ties go to the lowest column index."""
    min_score = _INT64_LIMITS.min if scores.dtype.kind == "i" else -np.inf
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(np.where(is_eligible, scores, min_score), kth, axis=1)[
        :, kth, None
    ]
    is_above = is_eligible & (scores > threshold)
    is_tied = is_eligible & (scores == threshold)
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )


def _take_top_k(
    row: np.ndarray, col: np.ndarray, score: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((-col, score, -row))[::-1]
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(row[order], row[order]) < k
    ]
    return row[top_indices], col[top_indices], score[top_indices]
