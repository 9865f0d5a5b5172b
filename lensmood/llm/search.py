"""Exact top-k search by integer inner product.

Queries are hash-partitioned into blocks and candidates into shards. Each task multiplies one block by
one shard and keeps the top k per query, then the partial results are merged by tree aggregation.
Neither side is broadcast, so both can be arbitrarily large.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from lensmood.workspace import materialize

COMPONENTS_PER_TILE_SIDE = 4 << 20
MAX_SCORES_PER_BATCH = 2 << 20
MAX_SCORE = (1 << 63) - 1


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert (`vec_id`, `embedding`) to (`vec_id`, `vector`), mapping each component x to floor(`scale` * x).

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Rows are deduplicated
    by id, keeping the greatest embedding if they differ. Other columns are ignored.
    """
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    deduplicated = valid.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )
    return materialize(
        deduplicated.select(
            "vec_id", transform(embedding, lambda x: floor(scale * x)).alias("vector")
        )
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tile_rows: int | None = None,
    fan_in: int = 32,
) -> DataFrame:
    """Return the top `k` candidates for each query as (`query_id`, `rank`, `vec_id`, `score`).

    Both inputs must come from `quantise_embeddings`. A query never matches its own id. Ties are broken by the
    smaller id, and all candidates are returned if there are fewer than `k`. Shorter vectors, including empty
    ones, are zero-padded. Scores are exact within the 64-bit range and are clipped beyond it. The result is
    empty if either input is empty. `tile_rows` defaults to the number of rows that fit in 32 MB.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2.")
    n_blocks = _count_tiles(queries, tile_rows)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        _count_tiles(candidates, tile_rows), math.ceil(parallelism / n_blocks)
    )
    blocks = queries.select(
        _hash_partition_id(n_blocks).alias("block"),
        _explode_partition_ids(n_shards).alias("shard"),
        *_realias_columns()
    )
    shards = candidates.select(
        _explode_partition_ids(n_blocks).alias("block"),
        _hash_partition_id(n_shards).alias("shard"),
        *_realias_columns()
    )
    tiles = blocks.groupBy("block", "shard").cogroup(shards.groupBy("block", "shard"))
    hit_lists = tiles.applyInArrow(
        lambda tile_key, block, shard: _search_tile(
            block, shard, tile_key[1].as_py(), k
        ),
        "query_id long, branch long, hits array<struct<loss: long, vec_id: long>>",
    )
    merged_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k)
    n_levels = next(levels for levels in count(1) if fan_in**levels >= n_shards)
    for _ in range(n_levels):
        hit_lists = hit_lists.groupBy(
            "query_id", floor(col("branch") / fan_in).alias("branch")
        ).agg(merged_hits.alias("hits"))
    ranked = hit_lists.select("query_id", posexplode("hits").alias("place", "hit"))
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "-hit.loss AS score"
    )


def _count_tiles(vectors: DataFrame, tile_rows: int | None) -> int:
    n_rows, n_dims = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    return max(
        math.ceil(n_rows / (tile_rows or COMPONENTS_PER_TILE_SIDE / (n_dims or 1))), 1
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _realias_columns() -> list[Column]:
    """Create fresh aliases to avoid ambiguous column references when both sides of a cogroup share a source."""
    return [col("vec_id").alias("id"), col("vector").alias("components")]


def _search_tile(block: pa.Table, shard: pa.Table, branch: int, k: int) -> pa.Table:
    """Return each query's top hits in one shard. `loss` is the negated score, so hits sort best first, then by id."""
    shard = shard.sort_by("id")
    query_ids = block["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    query_matrix, candidate_matrix = _cast_to_exact_dtype(
        _to_matrix(block["components"]), _to_matrix(shard["components"])
    )
    # Select k + 1 hits because the query itself may be among them.
    n_hits = min(k + 1, len(candidate_ids))
    indices, scores = np.zeros((2, len(query_matrix), n_hits), np.int64)
    batch_size = MAX_SCORES_PER_BATCH // max(len(candidate_ids), 1) + 1
    for start in range(0, len(query_matrix) if n_hits else 0, batch_size):
        batch_scores = query_matrix[start : start + batch_size] @ candidate_matrix.T
        if batch_scores.dtype == object:
            batch_scores = batch_scores.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)
        indices[start : start + batch_size] = top_indices = _top_k_indices(
            batch_scores, n_hits
        )
        scores[start : start + batch_size] = np.take_along_axis(
            batch_scores, top_indices, axis=1
        )
    is_not_self = candidate_ids[indices] != query_ids[:, None]
    hits = pa.StructArray.from_arrays(
        [-scores[is_not_self], candidate_ids[indices][is_not_self]], ["loss", "vec_id"]
    )
    hit_lists = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(is_not_self.sum(axis=1))).astype(np.int32), hits
    )
    return pa.table(
        {
            "query_id": query_ids,
            "branch": np.full(len(query_ids), branch),
            "hits": hit_lists,
        }
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _cast_to_exact_dtype(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to the fastest dtype that represents every partial sum exactly."""
    n_dims = min(left.shape[1], right.shape[1])
    max_abs_sum = n_dims * math.prod(
        max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
        for matrix in (left, right)
    )
    exact_limits = {np.float32: 1 << 24, np.float64: 1 << 53, np.int64: 1 << 63}
    dtype = next(
        (dtype for dtype, limit in exact_limits.items() if max_abs_sum < limit), object
    )
    return left[:, :n_dims].astype(dtype), right[:, :n_dims].astype(dtype)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's `k` highest scores, without sorting. Ties go to the lowest index."""
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    is_selected = scores >= cutoff
    n_excess = is_selected.sum(axis=1) - k
    for row in np.flatnonzero(n_excess):
        is_selected[
            row, np.flatnonzero(scores[row] == cutoff[row])[-n_excess[row] :]
        ] = False
    return np.nonzero(is_selected)[1].reshape(-1, k)
