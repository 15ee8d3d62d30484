"""Exact top-k search by inner product, with block-max pruning.

Each dimension maps to two terms, one for positive and one for negative values. Vectors are sorted
by id and split into blocks that store the maximum of each term. A query visits the blocks in
descending order of their score upper bound, scores each through its forward index, and stops once
the bound falls below its k-th best score. See Mallia, Suel and Tonellotto, "Faster Learned Sparse
Retrieval with Block-Max Pruning" (2024).

Neither side is broadcast: each task searches one shard of the vectors for one batch of the queries.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.times import time_bucket
from stridelake.llm.tasks import Columns, map_groups
from stridelake.operators.bags import union_with_label

_LONG_RANGE = -(2**63), 2**63 - 1


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    values = vector.cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(values, lambda x: F.floor(scale * x)))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    skip_own_id: bool = False,
    block_rows: int = 16,
    shard_rows: int = 16_384,
    batch_rows: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` vectors for each query: query_id, rank (1-based), vec_id and score.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are
    broken by the smaller id. Rows with a null id, vector or component are dropped, and duplicate
    ids keep only the lexicographically greatest vector. Short vectors are zero-padded. Scores are
    clamped to the int64 range. If either input is empty, so is the result.
    """
    if min(k, block_rows, shard_rows, batch_rows) < 1:
        raise ValueError("k and all sizes must be positive")
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    n_batches = -(-queries.count() // batch_rows)
    n_shards = -(-vectors.count() // shard_rows)
    query_batches = _shard_and_replicate(
        queries, 1, "batch", n_batches, "shard", n_shards
    )
    vector_shards = _shard_and_replicate(
        vectors, 4 * block_rows, "shard", n_shards, "batch", n_batches
    )
    candidates = map_groups(
        union_with_label("is_query", {True: query_batches, False: vector_shards}),
        ["batch", "shard"],
        partial(_search_shard, k, skip_own_id, block_rows),
        "query_id long, vec_id long, score long",
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


@dataclass
class BlockIndex:
    """Block-max index that stores vectors in blocks of consecutive ids with per-term maxima."""

    ids: np.ndarray
    forward: np.ndarray
    maxima: np.ndarray
    scored_blocks: int = 0

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, block_rows: int) -> "BlockIndex":
        """Build an index from ``vectors``, which must be non-empty and aligned with ``ids``."""
        n_blocks = -(-len(ids) // block_rows)
        # Pad the last block by repeating its last vector, so its maxima are unchanged.
        padded = vectors[np.minimum(np.arange(n_blocks * block_rows), len(ids) - 1)]
        forward = padded.reshape(n_blocks, block_rows, vectors.shape[1])
        return cls(ids, forward, np.hstack([forward.max(axis=1), -forward.min(axis=1)]))

    def search(
        self, query: np.ndarray, k: int, skip_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, excluding ``skip_id``."""
        upper_bounds = _as_long(
            self.maxima @ np.maximum(np.concatenate([query, -query]), 0)
        )
        pending = np.argsort(upper_bounds)[::-1]
        block_rows = self.forward.shape[1]
        rows = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        step = 1
        while len(pending):
            blocks, pending = pending[:step], pending[step:]
            self.scored_blocks += len(blocks)
            new_rows = (blocks[:, None] * block_rows + np.arange(block_rows)).ravel()
            new_scores = _as_long(
                self.forward[blocks].reshape(len(new_rows), len(query)) @ query
            )
            mask = (new_rows < len(self.ids)) & (
                self.ids.take(new_rows, mode="clip") != skip_id
            )
            if len(rows) == k:
                mask &= new_scores >= scores[-1]
            rows = np.append(rows, new_rows[mask])
            scores = np.append(scores, new_scores[mask])
            top_indices = np.lexsort((rows, ~scores))[:k]
            rows = rows[top_indices]
            scores = scores[top_indices]
            if len(rows) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
            # Doubling the step scores at most twice as many blocks, in far fewer calls.
            step *= 2
        return self.ids[rows], scores


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _shard_and_replicate(
    rows: DataFrame,
    bucket_size: int,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash-partition buckets of consecutive ids and replicate rows to the other side's partitions."""
    partitioned = rows.withColumn(
        partition_col,
        F.pmod(F.hash(time_bucket("vec_id", bucket_size)), F.lit(max(n_partitions, 1))),
    )
    return partitioned.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(max(n_replicas, 1) - 1)))
    )


def _as_long(scores: np.ndarray) -> np.ndarray:
    return (np.clip(scores, *_LONG_RANGE) if scores.dtype == object else scores).astype(
        np.int64
    )


def _to_matrix(rows: pa.Table, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and a matrix with one zero-padded vector per id."""
    ids = rows["vec_id"].to_numpy()
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    vectors = np.zeros((len(rows), n_dims), np.int64)
    vectors[np.arange(n_dims) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    order = np.lexsort([*~vectors.T[::-1], ids])
    distinct_ids, first_indices = np.unique(ids[order], return_index=True)
    return distinct_ids, vectors[order[first_indices]]


def _search_shard(
    k: int, skip_own_id: bool, block_rows: int, rows: pa.Table
) -> Columns:
    n_dims = pc.max(pc.list_value_length(rows["vector"])).as_py()
    query_ids, queries = _to_matrix(rows.filter(rows["is_query"]), n_dims)
    ids, vectors = _to_matrix(rows.filter(pc.invert(rows["is_query"])), n_dims)
    results = {"query_id": [], "vec_id": [], "score": []}
    if not len(ids):
        return results
    # Floats are fastest, and are exact as long as every sum fits in the mantissa.
    score_bound = np.abs(queries, dtype=float).sum(axis=1).max(initial=1)
    score_bound *= np.abs(vectors, dtype=float).max(initial=1)
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**52 else object
    )
    index = BlockIndex.of(ids, vectors.astype(dtype), block_rows)
    for query_id, query in zip(query_ids.tolist(), queries.astype(dtype)):
        top_ids, scores = index.search(query, k, query_id if skip_own_id else None)
        results["query_id"] += [query_id] * len(top_ids)
        results["vec_id"] += top_ids.tolist()
        results["score"] += scores.tolist()
    return results
