"""Exact top-k inner product search, using one KD-tree per vector shard.

Each query first searches one shard. Its k-th result becomes a lower bound for all other shards,
which use it to prune their trees from the root and return only better results. Each task holds one
shard and one block of queries; neither side is broadcast or collected.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.llm.kd_tree import NO_SCORE, KdTree
from tenderlens.storage.workspace import materialize, stored_result

SHARD_ROWS = 65_536
BLOCK_ROWS = 16_384

# The inner product of two vectors cannot overflow a long if both squared norms are below this.
_MAX_SQUARED_NORM = 9e18
_BOUND_COLUMNS = ("kth_score", "kth_id")


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component to `floor(scale * x)`.

    Returns null if the vector or a component is null or non-finite, or if scores could overflow.
    """
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    floored = F.transform(scaled, lambda x: F.floor(x))
    return F.when(squared_norm < _MAX_SQUARED_NORM, floored)


@stored_result
def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    skip_own_id: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to `k` vectors per query by highest inner product, breaking ties by smaller id.

    Both inputs need `vec_id` and an integer array `vector`; other columns are ignored. The output
    has `query_id`, a 1-based `rank`, `vec_id` and `score`. Rows with a null id or vector are
    dropped, and ids are deduplicated by keeping the minimum vector. Shorter vectors are
    zero-padded. The result is empty if either input is empty. `shard_rows` and `block_rows` control
    task size and never affect the result.
    """
    queries, vectors = _prepare_vectors(queries), _prepare_vectors(vectors)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, ceil(vectors.count() / shard_rows))
    num_blocks = queries.count() / block_rows
    assigned_shard = F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
    vectors = vectors.withColumn("shard", assigned_shard)

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, skip_own_id)

    def run_search_pass(
        routed_queries: DataFrame, blocks_per_shard: float
    ) -> DataFrame:
        num_replicas = max(1, ceil(blocks_per_shard))
        vector_groups = vectors.withColumn(
            "block", _explode_range(num_replicas)
        ).groupBy("shard", "block")
        query_blocks = routed_queries.withColumn(
            "block", F.pmod(F.hash("vec_id"), F.lit(num_replicas))
        )
        cogrouped = vector_groups.cogroup(query_blocks.groupBy("shard", "block"))
        return cogrouped.applyInArrow(
            search_block, "query_id long, vec_id long, score long"
        )

    null_bounds = dict.fromkeys(_BOUND_COLUMNS, F.lit(None).cast("long"))
    first_pass = materialize(
        run_search_pass(
            queries.withColumns({"shard": assigned_shard, **null_bounds}),
            num_blocks / num_shards,
        )
    )
    kth_results = _rank_results(first_pass).filter(F.col("rank") == k)
    bounds = kth_results.select("query_id", "score", "vec_id").toDF(
        "vec_id", *_BOUND_COLUMNS
    )
    replicated_queries = queries.join(bounds, "vec_id", "left").withColumn(
        "shard", _explode_range(num_shards)
    )
    second_pass = run_search_pass(
        replicated_queries.filter(F.col("shard") != assigned_shard), num_blocks
    )
    return _rank_results(first_pass.union(second_pass)).filter(F.col("rank") <= k)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    valid_df = typed_df.filter(~F.exists("vector", F.isnull))
    return materialize(valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _explode_range(stop: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(stop - 1)))


def _rank_results(results: DataFrame) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(window).alias("rank")
    return results.select("query_id", rank, "vec_id", "score")


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    query_ids = block["vec_id"].to_numpy()
    bounds = [
        block[name].fill_null(NO_SCORE).to_numpy()[:, None] for name in _BOUND_COLUMNS
    ]
    scores, ids = (np.repeat(bound, k, axis=1) for bound in bounds)
    if len(shard) and len(block):
        points, queries = _to_matrices(shard["vector"], block["vector"])
        tree = KdTree(points, shard["vec_id"].to_numpy())
        tree.search(queries, query_ids if skip_own_id else None, scores, ids)
    is_new = (scores != bounds[0]) | (ids != bounds[1])
    result_query_ids = np.repeat(query_ids, is_new.sum(axis=1))
    return pa.table(
        {"query_id": result_query_ids, "vec_id": ids[is_new], "score": scores[is_new]}
    )


def _to_matrices(left: pa.ChunkedArray, right: pa.ChunkedArray) -> list[np.ndarray]:
    vectors = pa.concat_arrays([*left.chunks, *right.chunks])
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return np.split(matrix, [len(left)])
